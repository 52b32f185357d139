"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and set-relation skipping.

1. Shingles are counted across the corpus, and each set is sorted by ascending frequency. Two similar sets must then
   share a token in their short *prefixes*. Identical sets are deduplicated before the join.
2. Sets with the same short MinHash signature form a *family*, which co-locates near-duplicates so they can reuse
   each other's results. Families only partition the work: any two that share a prefix token are joined, with the
   higher-weight family as the *host* (build side) and the other as the *guest* (probe side).
3. A host family and its guests are partitioned into a grid of bounded *cells*, which ``skipping`` joins. A cell
   returns a root and a link count for each set, never the individual pairs.

A set is *diluted* if it has so many unique shingles that it can only be similar to a smaller set. Two diluted sets
never link, so they are not compared, even when many pages wrap a little unique text in the same template.
"""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull

from matchloom.functions.expressions import exprs
from matchloom.llm import arrays
from matchloom.llm.components import merge_stars, label_components
from matchloom.llm.cores import count_core_links, set_cores
from matchloom.llm.exchange import (
    CountLookup,
    deal,
    shard_documents,
    deduplicate_by_id,
    with_global_counts,
)
from matchloom.llm.selection import exclude_documents
from matchloom.llm.skipping import (
    TokenSets,
    min_required_overlap,
    min_similar_size,
    find_similar_sets,
)
from matchloom.llm.words import ngram_hashes, split_words
from matchloom.operators.skew import join_lookup, get_slice_width
from matchloom.scratch import keeps_only_result, materialize, materialize_with_metrics

_SETS_SCHEMA = "id bigint, size bigint, digest binary, family bigint, diluted boolean, prefix array<bigint>, tokens binary"
_STARS_SCHEMA = "id bigint, root bigint, n_links bigint"
_FAMILY_HASHES = 4

# A set's weight is its size, with a floor. This bounds both the number of sets and the number of tokens per cell.
_WEIGHT_EXPR = "greatest(size, 512)"
_CELL_WEIGHT_PER_ROW = 32
_SHARD_WEIGHT = 1 << 19


@keeps_only_result
def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and, with
    ``count_links``, ``n_links``. Counting takes linear time for a tight cluster of near-duplicates; for a loose
    cluster, the pairwise comparisons are spread across many tasks. Without counting, the components are the same,
    but sets that are already connected are never compared.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are identified by 64-bit hashes. A text
    shorter than ``shingle_words`` yields a single shingle; a null or blank text has no shingles or links. Rows with
    a null id are dropped. Rows are deduplicated by id, keeping the text that sorts last. Each text is processed
    whole, so task memory grows with the longest text.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    shingled = materialize(
        with_global_counts(
            shard_documents(docs),
            partial(_list_shingles, shingle_words),
            partial(_build_ordered_sets, ratio),
            _SETS_SCHEMA,
        )
    )
    linkable = shingled.filter("digest IS NOT NULL")
    distinct_sets = materialize(
        linkable.groupBy("digest").agg(*exprs("min(id) AS id", "count(*) AS copies"))
    )
    sets = linkable.drop("digest").join(distinct_sets.drop("digest"), "id")

    entries = sets.selectExpr(
        "id", "family", "size", "diluted", "explode(prefix) AS token"
    )
    shared_tokens = (
        entries.groupBy("token")
        .agg(*exprs("count(*) > 1 AND NOT every(diluted) AS links"))
        .filter("links")
    )
    entries = materialize(join_lookup(entries, shared_tokens, ["token"], "left_semi"))
    sets = materialize(
        sets.drop("prefix").join(
            entries.selectExpr("id", "false AS connected").distinct(), "id"
        )
    )
    stars = _link_sets(sets, entries, ratio, count_links)

    components_by_digest = (
        distinct_sets.join(merge_stars(stars), "id", "left")
        .join(stars.groupBy("id").agg(*exprs("sum(n_links) AS n_links")), "id", "left")
        .selectExpr(
            "digest",
            "coalesce(component_id, id) AS root",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
    )
    linked = join_lookup(linkable, components_by_digest, ["digest"]).select(
        "id", "size", "root", "n_links"
    )
    singletons = shingled.filter("digest IS NULL").selectExpr(
        "id", "size", "id AS root", "0L AS n_links"
    )
    groups = linked.union(singletons).toDF(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each of the ``jaccard_groups`` or a null id, preserving all columns."""
    groups = jaccard_groups(docs, shingle_words, threshold, count_links=False)
    return exclude_documents(docs, groups.filter("doc_id <> component_id"))


def _link_sets(
    sets: DataFrame, entries: DataFrame, ratio: Fraction, count_links: bool
) -> DataFrame:
    """Return star graphs with the same components as the similarity graph, in linear time for a tight cluster.

    The first row of each grid connects most of such a cluster. Each large component found so far then becomes a
    ``connected`` family, which needs no self-join. When counting links, only the component's core becomes one.
    """
    stars, n_rows = _join_families(sets, entries, ratio, first_row_only=True)
    if n_rows <= 1:
        return stars
    members = materialize(sets.select("id", "size").join(merge_stars(stars), "id"))
    large_components = (
        members.groupBy("component_id")
        .agg(*exprs(f"sum({_WEIGHT_EXPR}) AS weight"))
        .filter(f"weight > {_cell_capacity(sets)}")
    )
    members = materialize(
        join_lookup(members, large_components, ["component_id"], "left_semi").drop(
            "size"
        )
    )
    if count_links:
        cores = set_cores(sets.join(members, "id"), ratio)
        members, stars = cores.drop("copies"), materialize(count_core_links(cores))
    family_columns = {
        "family": coalesce("component_id", "family"),
        "connected": isnotnull("component_id"),
    }
    sets, entries = (
        df.join(members, "id", "left").withColumns(family_columns)
        for df in (sets, entries)
    )
    return stars.union(_join_families(sets, entries, ratio)[0])


def _cell_capacity(sets: DataFrame) -> int:
    """Return the weight capacity of a cell, which applies separately to its hosts and its guests."""
    return _CELL_WEIGHT_PER_ROW * get_slice_width(sets)


def _join_families(
    sets: DataFrame, entries: DataFrame, ratio: Fraction, first_row_only: bool = False
) -> tuple[DataFrame, int]:
    """Join each family with its guests. Return the links as star graphs, and the maximum row count of any grid."""
    capacity = _cell_capacity(sets)
    family_aggs = exprs(
        f"sum(least({_WEIGHT_EXPR}, {capacity})) AS weight",
        "every(connected) OR every(diluted) AS settled",
    )
    families = materialize(sets.groupBy("family").agg(*family_aggs))
    self_pairs = families.selectExpr(
        "family",
        "family AS host",
        "weight AS host_weight",
        "if(settled, 0, weight) AS weight",
    )
    family_pairs = materialize(
        _candidate_family_pairs(entries, families.drop("settled"), ratio).unionByName(
            self_pairs
        )
    )

    rows_used = "1L" if first_row_only else "n_rows"
    grids, metrics = materialize_with_metrics(
        family_pairs.groupBy("host", "host_weight")
        .agg(*exprs("sum(weight) AS guest_weight"))
        .filter("guest_weight > 0")
        .selectExpr(
            "*",
            f"ceil(host_weight / {capacity}) AS n_rows",
            f"ceil(guest_weight / {capacity}) AS n_columns",
        ),
        n_rows="max(n_rows)",
        weight=f"sum({rows_used} * (host_weight / n_rows * n_columns + guest_weight))",
    )
    # Replicate each host across its grid row and each guest across its column, so each pair shares exactly one cell.
    cell_assignments = (
        join_lookup(
            sets,
            join_lookup(family_pairs, grids, ["host", "host_weight"], "inner"),
            ["family"],
            "inner",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(id), n_rows) AS own_row",
            "pmod(xxhash64(id, 1), n_columns) AS own_column",
        )
        .selectExpr(
            "*",
            f"""inline(array_union(
                if(weight > 0, transform(sequence(0, {rows_used} - 1), i -> struct(i, own_column AS j)), array()),
                if(family = host AND own_row < {rows_used},
                   transform(sequence(0, n_columns - 1), j -> struct(own_row AS i, j)), array())
            )) AS (i, j)""",
        )
        .selectExpr(
            *("id", "size", "copies", "family", "tokens"),
            "xxhash64(host, i, j) AS cell",
            f"family = host AND own_row < {rows_used} AS at_home",
            "family = host AND i = own_row AS is_host",
            "weight > 0 AND j = own_column AS is_guest",
        )
    )
    shards = deal(
        cell_assignments, "cell", metrics["weight"], _SHARD_WEIGHT
    ).rows.groupBy("shard")
    return (
        materialize(
            shards.applyInArrow(lambda shard: _join_cells(ratio, shard), _STARS_SCHEMA)
        ),
        metrics["n_rows"] or 0,
    )


def _candidate_family_pairs(
    entries: DataFrame, families: DataFrame, ratio: Fraction
) -> DataFrame:
    """Pair each ``family`` with every higher-weight ``host`` that shares a prefix token and passes the size filter."""
    postings = entries.groupBy("token", "family").agg(
        *exprs(
            "min(size) AS smallest", "max(size) AS largest", "every(diluted) AS diluted"
        )
    )
    undiluted = (
        postings.filter("NOT diluted")
        .drop("diluted")
        .toDF("token", "other", "other_smallest", "other_largest")
    )
    size_filter = (
        f"{ratio.denominator} * {{0}}largest >= {ratio.numerator} * {{1}}smallest"
    )
    pairs = (
        postings.join(undiluted, "token")
        .filter("family < other OR family > other AND diluted")
        .filter(
            f"{size_filter.format('', 'other_')} AND {size_filter.format('other_', '')}"
        )
        .selectExpr("stack(2, family, other, other, family) AS (guest, host)")
        .toDF("family", "host")
        .distinct()
    )
    weighted_pairs = join_lookup(
        join_lookup(pairs, families, ["family"]),
        families.toDF("host", "host_weight"),
        ["host"],
    )
    return weighted_pairs.filter(
        "weight < host_weight OR weight = host_weight AND family < host"
    )


def _list_shingles(length: int, shard: pa.Table) -> tuple[np.ndarray, tuple]:
    """Return the distinct shingles of each document, sorted by hash."""
    docs = deduplicate_by_id(shard)
    words = split_words(pc.ascii_lower(docs["text"]))
    n_words = np.diff(words.bounds)
    padding = np.where(n_words > 0, np.maximum(length - n_words, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    n_shingles = np.maximum(n_words + padding - length + 1, 0)
    tokens = ngram_hashes(hashes, length)[
        arrays.concat_ranges(
            arrays.lengths_to_bounds(n_words + padding)[:-1], n_shingles
        )
    ]

    bounds = arrays.lengths_to_bounds(n_shingles)
    for doc_tokens in np.split(tokens, bounds[1:-1]):
        doc_tokens.sort()
    run_starts = arrays.run_bounds(tokens, arrays.row_indices(bounds))[:-1]
    tokens = tokens[run_starts]
    return tokens, (docs["doc_id"], tokens, np.searchsorted(run_starts, bounds))


def _build_ordered_sets(
    ratio: Fraction, listed: tuple, count_of: CountLookup
) -> pa.Table:
    """Build one frequency-ordered set per document. Sets with too few shared tokens get only ``id`` and ``size``."""
    ids, tokens, bounds = listed
    counts, sizes = count_of(tokens), np.diff(bounds)
    n_shared = np.diff(arrays.lengths_to_bounds(counts > 1)[bounds])
    n_prefix = n_shared - min_similar_size(sizes, ratio) + 1
    can_link = (n_prefix > 0) & (sizes > 0)
    digests = [
        hashlib.sha256(tokens[bounds[row] : bounds[row + 1]]).digest()[:16]
        for row in np.flatnonzero(can_link)
    ]

    token_mask = (counts > 1) & np.repeat(can_link, sizes)
    bounds, n_prefix = arrays.lengths_to_bounds(n_shared[can_link]), n_prefix[can_link]
    tokens = tokens[token_mask][
        np.argsort(
            (arrays.row_indices(bounds) << 40) + counts[token_mask], kind="stable"
        )
    ]
    prefixes = tokens[arrays.concat_ranges(bounds[:-1], n_prefix)].view(np.int64)
    is_diluted = (n_shared < min_required_overlap(2 * sizes, ratio))[can_link]
    linkable = {
        "id": ids.filter(can_link),
        "size": sizes[can_link],
        "digest": pa.array(digests, pa.binary()),
        "family": _minhash_families(
            tokens, bounds[1:], min_similar_size(sizes[can_link], ratio)
        )
        ^ is_diluted,
        "diluted": is_diluted,
        "prefix": pa.ListArray.from_arrays(
            arrays.lengths_to_bounds(n_prefix), prefixes
        ),
        "tokens": arrays.pack_binary(tokens, bounds),
    }
    singletons = {"id": ids.filter(~can_link), "size": sizes[~can_link]}
    return pa.concat_tables(
        [pa.table(linkable), pa.table(singletons)], promote_options="default"
    )


def _minhash_families(
    tokens: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """MinHash each set's most frequent tokens. Rare tokens come from edits and would fragment a cluster."""
    families = np.zeros(len(ends), np.uint64)
    hashes = tokens[arrays.concat_ranges(ends - lengths, lengths)]
    for _ in range(_FAMILY_HASHES):
        hashes = arrays.mix_hash(hashes)
        families = arrays.combine_hashes(
            families,
            np.minimum.reduceat(hashes, arrays.lengths_to_bounds(lengths)[:-1]),
        )
    return families.view(np.int64)


def _join_cells(ratio: Fraction, shard: pa.Table) -> pa.Table:
    """Join all cells of a shard at once. Tokens are salted by cell, so sets in different cells never overlap."""
    shard = shard.sort_by(
        [(column, "ascending") for column in ("cell", "family", "id")]
    )
    ids, copies, cells = (
        shard[column].to_numpy() for column in ("id", "copies", "cell")
    )
    tokens, bounds = arrays.unpack_binary(shard["tokens"], np.int64)
    tokens = np.unique(tokens ^ np.repeat(cells, np.diff(bounds)), return_inverse=True)[
        1
    ]
    build_rows = np.flatnonzero(shard["is_host"].to_numpy())
    probe_rows = np.flatnonzero(shard["is_guest"].to_numpy())
    # A pair within one family occurs twice, once in each direction. Only the smaller id probes for the larger.
    min_build_rows = (probe_rows + 1) * shard["at_home"].to_numpy()[probe_rows]
    matches = list(
        find_similar_sets(
            TokenSets(tokens, bounds, shard["size"].to_numpy()),
            build_rows,
            probe_rows,
            min_build_rows,
            ratio,
        )
    )

    left = np.repeat(probe_rows, [len(neighbors) for neighbors in matches])
    right = np.concatenate([build_rows[:0], *matches])
    ids, nodes = np.unique(ids, return_inverse=True)
    n_links = np.bincount(nodes[left], copies[right], len(ids)) + np.bincount(
        nodes[right], copies[left], len(ids)
    )
    roots = ids[label_components(len(ids), nodes[left], nodes[right])]
    return pa.table(
        {"id": ids, "root": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)
