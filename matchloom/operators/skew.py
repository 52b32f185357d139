"""Skew-resistant windows and joins, for when one tournament holds a large share of all rows.

A window partitioned by tournament would sort such a tournament in a single task. Instead, a large group is
split into *slices* of consecutive sequence numbers. Rows are sorted only within their slice, and the totals
of earlier slices come from a summary with one row per slice. If the summary is itself too large, because
the group is huge or its sequence numbers are sparse, it is sliced recursively.

Groups are column names; slices and sort keys are SQL expressions. They must be non-null and sort ascending:
use ``-wins`` for most wins first. These helpers scan their input up to three times: once to count the groups,
and once each for the small and the large groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from matchloom.functions.expressions import TOURNAMENT_KEY, exprs
from matchloom.scratch import materialize, materialize_with_metrics

SLICE_BITS_SETTING = "spark.matchloom.sliceBits"
DEFAULT_SLICE_BITS = 14

# Summary rows are narrow, so one task can sort 16 times as many of them as a slice holds.
_SUMMARY_EXTRA_BITS = 4

# Broadcast threshold for narrow numeric tables, in slices: about two million rows by default.
_MAX_BROADCAST_SLICES = 128

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_COMBINE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}
_NO_LIMIT = 2**30


def slice_bits(rows: DataFrame) -> int:
    """Return log2 of the configured slice width. The setting never changes an exact result."""
    return int(rows.sparkSession.conf.get(SLICE_BITS_SETTING, str(DEFAULT_SLICE_BITS)))


def get_slice_width(rows: DataFrame) -> int:
    """Return how many sequence numbers a slice spans, which is its maximum row count."""
    return 1 << slice_bits(rows)


def slice_expr(rows: DataFrame, seq_col: str) -> str:
    """Build the SQL expression that maps a sequence number to its slice."""
    return f"shiftright({seq_col}, {slice_bits(rows)})"


def choose_num_partitions(rows: DataFrame, n_rows: int) -> int:
    """Choose a cached table's partition count from its row count, since AQE does not coalesce cached partitions."""
    return min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_rows // (4 * get_slice_width(rows)) + 1,
    )


def can_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether a narrow numeric table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= _MAX_BROADCAST_SLICES * get_slice_width(df)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a small table. Without it, Spark may only broadcast after shuffling the other side."""
    return broadcast(df) if can_broadcast(df, n_rows) else df


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup``, which has one row per key, to ``rows``, whose keys may be skewed.

    Spark broadcasts the lookup table if it is small, and otherwise splits the skewed partitions of ``rows``.
    However, it skips that optimisation when a join inherits its partitioning from an aggregate or the next
    operator reuses it. A no-op ``coalesce`` prevents both cases without a shuffle.
    """
    if how in ("left_semi", "left_anti"):
        # The optimiser would push semi and anti joins below an earlier lookup's ``coalesce``.
        flagged = join_lookup(
            rows, lookup.selectExpr(*join_keys, "true AS _found"), join_keys
        )
        return flagged.filter(
            "_found" if how == "left_semi" else "_found IS NULL"
        ).drop("_found")
    return rows.join(lookup.coalesce(_NO_LIMIT), list(join_keys), how).coalesce(
        _NO_LIMIT
    )


def filter_tournaments(rows: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Keep the rows whose tournament appears in ``tournaments``."""
    return join_lookup(
        rows, tournaments.select(TOURNAMENT_KEY).distinct(), TOURNAMENT_KEY, "left_semi"
    )


def exclude_tournaments(rows: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Drop the rows whose tournament appears in ``tournaments``."""
    return join_lookup(
        rows, tournaments.select(TOURNAMENT_KEY).distinct(), TOURNAMENT_KEY, "left_anti"
    )


def prefilter_tournaments(
    rows: DataFrame, tournaments: DataFrame, n_tournaments: int
) -> DataFrame:
    """Filter to the given distinct tournaments if they can be broadcast; otherwise return all rows to avoid a shuffle."""
    if not can_broadcast(tournaments, n_tournaments):
        return rows
    return join_lookup(rows, broadcast(tournaments), TOURNAMENT_KEY, "left_semi")


def over_clause(
    group_cols: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_by = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    slice_exprs: Sequence[str],
    order: Sequence[str],
    census: DataFrame | None = None,
    **totals: tuple[str, str],
) -> DataFrame:
    """Add running totals per group, ordered by ``slice_exprs + order`` and including the current row.

    Specify each total as ``name=(function, expression)``, where the function is ``sum``, ``min`` or ``max``.
    Without ``slice_exprs`` this is a plain window, for groups known to be small. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame whose groups are at least as large as ``census``. It is used to estimate
    group sizes, so ``rows`` is computed only once.
    """
    values = rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, (_, expr) in totals.items())
    )
    agg_funcs = {name: func for name, (func, _) in totals.items()}
    if not (group_cols and slice_exprs):
        return _accumulate(
            values, group_cols, slice_exprs, order, agg_funcs, _CUMULATIVE_FRAME
        )
    large = _find_large_groups(rows if census is None else census, group_cols)
    if large is None:
        return _accumulate(
            values, group_cols, [], [*slice_exprs, *order], agg_funcs, _CUMULATIVE_FRAME
        )

    flagged = join_lookup(
        values if census is None else materialize(values), large, group_cols
    )
    small, large = (
        flagged.filter(predicate).select(values.columns)
        for predicate in ("_large IS NULL", "_large")
    )
    small_totals = _accumulate(
        small, group_cols, [], [*slice_exprs, *order], agg_funcs, _CUMULATIVE_FRAME
    )
    return small_totals.union(
        _accumulate(
            materialize(large),
            group_cols,
            slice_exprs,
            order,
            agg_funcs,
            _CUMULATIVE_FRAME,
        )
    )


def slice_large_groups(
    rows: DataFrame, group_cols: Sequence[str], seq_col: str
) -> tuple[DataFrame, list[str]]:
    """Return the rows and slice expressions for groups that are usually small, such as one player's matches.

    Slicing small groups would only fragment them, so the groups are counted and only the rare large ones are
    sliced. If there are none, the list of slice expressions is empty.
    """
    large_groups = _find_large_groups(rows, group_cols)
    if large_groups is None:
        return rows, []
    return join_lookup(rows, large_groups, group_cols), [
        f"if(_large, {slice_expr(rows, seq_col)}, 0)"
    ]


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    seq_col: str,
    output_col: str,
    scores: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by the low-cardinality ``scores`` and then by ``seq_col``."""
    return with_running_totals(
        rows,
        group_cols,
        [*scores, slice_expr(rows, seq_col)],
        [seq_col],
        census,
        **{output_col: ("sum", "1")},
    )


def compute_score_ranks(
    rows: DataFrame, group_cols: Sequence[str], scores: Sequence[str], output_col: str
) -> DataFrame:
    """Return one row per group and distinct score, with ``n_tied`` and the shared rank, highest score first."""
    counts = rows.groupBy(*group_cols, *scores).agg(*exprs("count(*) AS n_tied"))
    *leading_keys, last_key = (f"-{score}" for score in scores)
    ranked = with_running_totals(
        counts, group_cols, leading_keys, [last_key], _so_far=("sum", "n_tied")
    )
    return ranked.selectExpr(*counts.columns, f"_so_far - n_tied + 1 AS {output_col}")


def rank_rows(
    rows: DataFrame, group_cols: Sequence[str], scores: Sequence[str], output_col: str
) -> DataFrame:
    """Add a rank (1 plus the number of rows in the group with higher ``scores``) without sorting the rows."""
    ranks = compute_score_ranks(rows, group_cols, scores, output_col)
    return join_lookup(rows, ranks, [*group_cols, *scores]).select(
        *rows.columns, output_col
    )


def explode_range(rows: DataFrame, first: str, last: str, output_col: str) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive. Long ranges are spread across tasks."""
    width = get_slice_width(rows)
    return (
        rows.filter(f"{first} <= {last}")
        .selectExpr("*", f"explode(sequence({first}, {last}, {width})) AS _start")
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            *rows.columns,
            f"explode(sequence(_start, least(_start + {width - 1}, {last}))) AS {output_col}",
        )
    )


def _find_large_groups(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame | None:
    """Return the groups with more rows than a slice holds, flagged ``_large``, or None if there are none."""
    large_groups = (
        rows.groupBy(*group_cols)
        .count()
        .filter(f"count > {get_slice_width(rows)}")
        .selectExpr(*group_cols, "true AS _large")
    )
    large_groups, metrics = materialize_with_metrics(large_groups, n="count(*)")
    return broadcast_if_small(large_groups, metrics["n"]) if metrics["n"] else None


def _accumulate(
    rows: DataFrame,
    group_cols: Sequence[str],
    slice_exprs: Sequence[str],
    order: Sequence[str],
    agg_funcs: dict[str, str],
    frame: str,
    level: int = 0,
) -> DataFrame:
    """Replace each column in ``agg_funcs`` with its aggregate over the window ``frame``, across all slices of the group."""
    slice_cols = [f"_slice{level}_{i}" for i in range(len(slice_exprs))]
    slice_key = [*group_cols, *slice_cols]
    passthrough_cols = [column for column in rows.columns if column not in agg_funcs]
    sliced = rows.selectExpr(
        "*", *(f"{expr} AS {name}" for expr, name in zip(slice_exprs, slice_cols))
    )
    window_exprs = (
        f"{func}({name}) {over_clause(slice_key, order, frame)} AS {name}"
        for name, func in agg_funcs.items()
    )
    local_totals = sliced.selectExpr(*passthrough_cols, *slice_cols, *window_exprs)
    if not slice_exprs:
        return local_totals

    slice_aggs = exprs(
        *(f"{func}({name}) AS {name}" for name, func in agg_funcs.items())
    )
    summary, metrics = materialize_with_metrics(
        sliced.groupBy(slice_key).agg(*slice_aggs), n="count(*)"
    )
    bits = slice_bits(rows) + _SUMMARY_EXTRA_BITS
    is_oversized = (
        metrics["n"] > 2**bits
        and not summary.groupBy(*group_cols)
        .count()
        .filter(f"count > {2**bits}")
        .isEmpty()
    )
    summary_slices = (
        [*slice_cols[:-1], f"shiftright({slice_cols[-1]}, {bits})"]
        if is_oversized and level * bits < 64
        else []
    )
    preceding_totals = (
        _accumulate(
            summary,
            group_cols,
            summary_slices,
            slice_cols,
            agg_funcs,
            PRECEDING_FRAME,
            level + 1,
        )
        .dropna(how="all", subset=list(agg_funcs))
        .withColumnsRenamed({name: f"_{name}" for name in agg_funcs})
    )
    combined_exprs = (
        f"{_COMBINE_EXPRS[func].format(name, f'_{name}')} AS {name}"
        for name, func in agg_funcs.items()
    )
    return local_totals.join(preceding_totals, slice_key, "left").selectExpr(
        *passthrough_cols, *combined_exprs
    )
