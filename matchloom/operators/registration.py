"""Creation of player records from registration entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.expressions import REQUEST_KEY, TOURNAMENT_KEY
from matchloom.operators.skew import join_lookup, number_rows


def assign_ids(
    requests: DataFrame,
    existing: DataFrame,
    id_col: str,
    group_cols: Sequence[str] = (),
    order: str = "seq",
) -> DataFrame:
    """Assign consecutive ids in ``id_col`` by the sequence column ``order``, after each group's highest existing id."""
    numbered = number_rows(requests, group_cols, order, "_position")
    max_ids = existing.groupBy(*group_cols).agg(F.max(id_col).alias("_highest"))
    numbered = (
        join_lookup(numbered, max_ids, group_cols)
        if group_cols
        else numbered.withColumn("_highest", max_ids.scalar())
    )
    return numbered.selectExpr(
        *requests.columns, f"coalesce(_highest, 0) + _position AS {id_col}"
    )


def build_new_players(players: DataFrame, entries: DataFrame) -> DataFrame:
    """Create one player per distinct entry, retaining its ``seq``. Names are unmodified and need not be unique."""
    entrants = entries.dropDuplicates(REQUEST_KEY).selectExpr(
        *REQUEST_KEY, "name", "member_id", "false AS had_bye"
    )
    return assign_ids(entrants, players, "player_id", TOURNAMENT_KEY)
