"""Count the links in a dense cluster of near-duplicates without pairwise comparison.

Jaccard and angular distance satisfy the triangle inequality, so the members of a component within half the distance
threshold of its centroid (its *core*) form a clique, and a single aggregation counts their links. Only the remaining
members (the *fringe*) need to be compared. The choice of centroid affects performance, not the result.

Member rows have ``id``, ``component_id`` and ``copies``, the number of exact duplicates that the row represents.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from matchloom.functions.expressions import exprs
from matchloom.llm.arrays import unpack_binary
from matchloom.operators.skew import join_lookup
from matchloom.scratch import keeps_only_result, materialize

COMPONENT_KEY = ["component_id"]
_MEMBER_COLUMNS = ["id", "component_id", "copies"]

# Well above the rounding error of cosine similarity, so any two core vectors would also match if compared directly.
_MARGIN = 1e-9


@keeps_only_result
def set_cores(members: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the core members among token sets, given each set's ``size`` and packed ``tokens`` shared with any other.

    The centroid holds the tokens found in a majority of the component's sets, so it is at most twice their mean size.
    """
    unpack_tokens = arrow_udf(_unpack_token_lists, "array<bigint>")
    member_tokens = members.select(
        *_MEMBER_COLUMNS, "size", explode(unpack_tokens("tokens")).alias("token")
    )
    set_counts = members.groupBy(COMPONENT_KEY).agg(*exprs("count(*) AS n_sets"))
    centroids = materialize(
        join_lookup(
            member_tokens.groupBy(*COMPONENT_KEY, "token").count(),
            set_counts,
            COMPONENT_KEY,
        ).filter("2 * count > n_sets")
    )
    overlaps = (
        join_lookup(member_tokens, centroids, [*COMPONENT_KEY, "token"], "left_semi")
        .groupBy(*_MEMBER_COLUMNS, "size")
        .agg(*exprs("count(*) AS overlap"))
    )
    core_threshold = (1 + ratio) / 2
    return (
        join_lookup(
            overlaps,
            centroids.groupBy(COMPONENT_KEY).agg(*exprs("count(*) AS centre_size")),
            COMPONENT_KEY,
        )
        .filter(
            f"{core_threshold.denominator} * overlap >= {core_threshold.numerator} * (size + centre_size - overlap)"
        )
        .select(_MEMBER_COLUMNS)
    )


@keeps_only_result
def vector_cores(members: DataFrame, threshold: float) -> DataFrame:
    """Return the core members among vectors. Each ``embedding`` must be finite and non-zero.

    The centroid is the mean of the component's vectors, each scaled to a maximum absolute value of 1.
    """
    scaled = materialize(
        members.selectExpr(
            "*", "array_max(transform(embedding, x -> abs(double(x)))) AS scale"
        )
    )
    centroids = (
        scaled.selectExpr(*COMPONENT_KEY, "scale", "posexplode(embedding) AS (axis, x)")
        .groupBy(*COMPONENT_KEY, "axis")
        .agg(*exprs("avg(x / scale) AS mean"))
        .groupBy(COMPONENT_KEY)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(axis, mean))).mean AS centre",
                "sqrt(sum(mean * mean)) AS norm",
            )
        )
        .filter(f"norm > {_MARGIN}")
    )
    projection = "aggregate(zip_with(embedding, centre, (x, y) -> x / scale * y / norm), 0D, (total, x) -> total + x)"
    l2_norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + pow(x / scale, 2)))"
    core_threshold = math.cos(math.acos(threshold) / 2) + _MARGIN
    return (
        join_lookup(scaled, centroids, COMPONENT_KEY, "inner")
        .filter(f"{projection} >= {core_threshold!r}D * {l2_norm}")
        .select(_MEMBER_COLUMNS)
    )


def count_core_links(cores: DataFrame) -> DataFrame:
    """Return each core member's ``id``, ``root`` (the core's smallest id) and ``n_links`` to the other members."""
    totals = cores.groupBy(COMPONENT_KEY).agg(
        *exprs("min(id) AS root", "sum(copies) AS total")
    )
    return join_lookup(cores, totals, COMPONENT_KEY).selectExpr(
        "id", "root", "total - copies AS n_links"
    )


def _unpack_token_lists(packed: pa.Array) -> pa.Array:
    tokens, bounds = unpack_binary(packed, np.int64)
    return pa.ListArray.from_arrays(bounds, tokens)
