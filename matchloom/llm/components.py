"""Distributed connected components over the links (edges) found by individual tasks.

Each task emits its links as *star graphs*: every linked id points to the smallest id in its task-local component.
This preserves connectivity with one row per id, however dense the graph is.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchloom.functions.expressions import exprs
from matchloom.operators.skew import join_lookup, get_slice_width
from matchloom.scratch import materialize, materialize_with_metrics

# The remaining graph is solved in a single task once its link count is at most this multiple of the slice width.
_LINKS_PER_ROW = 16


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its component, given links between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def merge_stars(stars: DataFrame) -> DataFrame:
    """Merge materialized ``(id, root)`` rows into ``id`` and ``component_id``, the smallest id in its component."""
    parents = materialize(stars.groupBy("id").agg(*exprs("min(root) AS parent")))
    root_links = (
        join_lookup(stars, parents, ["id"])
        .filter("root <> parent")
        .selectExpr("root AS one", "parent AS other")
    )
    components = _contract_components(root_links).withColumnRenamed("id", "parent")
    return join_lookup(parents, components, ["parent"]).selectExpr(
        "id", "coalesce(component_id, parent) AS component_id"
    )


def _contract_components(links: DataFrame, level: int = 0) -> DataFrame:
    """Recursively contract each id into its lowest-hash neighbour (Łącki, Mirrokni and Włodarczyk, 2018)."""
    links, metrics = materialize_with_metrics(links.distinct(), n="count(*)")
    if not metrics["n"]:
        return links.limit(0).toDF("id", "component_id")
    if metrics["n"] <= _LINKS_PER_ROW * get_slice_width(links):
        return materialize(
            links.groupBy().applyInArrow(
                _find_local_components, "id bigint, component_id bigint"
            )
        )

    hubs = materialize(
        links.selectExpr(
            "explode(array(one, other)) AS id",
            f"if(xxhash64({level}, one) < xxhash64({level}, other), one, other) AS hub",
        )
        .groupBy("id")
        .agg(*exprs(f"min_by(hub, xxhash64({level}, hub)) AS hub"))
    )
    for _ in range(2):
        links = join_lookup(
            links, hubs.withColumnRenamed("id", "one"), ["one"]
        ).selectExpr("other AS one", "hub AS other")
    hub_labels = _contract_components(links.filter("one <> other"), level + 1).toDF(
        "hub", "label"
    )
    labelled = materialize(
        join_lookup(hubs, hub_labels, ["hub"]).selectExpr(
            "id", "coalesce(label, hub) AS label"
        )
    )
    component_ids = labelled.groupBy("label").agg(*exprs("min(id) AS component_id"))
    return materialize(
        join_lookup(labelled, component_ids, ["label"]).select("id", "component_id")
    )


def _find_local_components(links: pa.Table) -> pa.Table:
    ids, nodes = np.unique(
        np.append(links["one"].to_numpy(), links["other"].to_numpy()),
        return_inverse=True,
    )
    return pa.table(
        {
            "id": ids,
            "component_id": ids[label_components(len(ids), *nodes.reshape(2, -1))],
        }
    )
