"""Resolve the pairs that cross block boundaries in a large pool.

Pairing is sequential, so each block depends on the queue of unpaired players left by the previous one.
To process blocks in parallel, each is evaluated speculatively for its candidate input queues. There are
few candidates, since queued players have all played each other and directly precede the boundary. A
sequential scan of the resulting small transition table then selects the actual queues. Any queue missing
from the table is evaluated in another pass, so the result always equals that of a sequential run.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr

from matchloom.functions.arrays import array_udf
from matchloom.functions.expressions import TOURNAMENT_KEY
from matchloom.operators.pairing.blocks import BLOCK_KEY
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.pairing.matching import (
    pair_brackets_bottom_up,
    build_opponent_map,
    pair_greedily,
)
from matchloom.scratch import materialize, materialize_with_metrics

# Maximum candidate queues per boundary. A higher limit saves passes but never changes the result.
FORESEEN_QUEUES = 256

# Number of players to process between deduplications of the queue states.
_STRIDE = 128

_IDS_TYPE = "array<bigint>"
_QUEUES_TYPE = f"array<{_IDS_TYPE}>"
_BOUNDARY_COLUMNS = ["taken", "hosts", "guests"]


def with_block_boundaries(fields: Fields, blocks: DataFrame, widen: bool) -> DataFrame:
    """Add the columns that describe each block's cross-boundary pairs.

    ``taken`` lists the players paired into the previous block. ``hosts`` lists those paired into the
    next block, and ``guests`` their opponents.
    """
    empty_ids = array().cast(_IDS_TYPE)
    if not fields.has_large_pools:
        return blocks.withColumns(dict.fromkeys(_BOUNDARY_COLUMNS, empty_ids))
    blocks = materialize(blocks)
    boundaries = _resolve_boundaries(blocks.filter("size(ids) < pool_size"), widen)
    return blocks.join(boundaries, BLOCK_KEY, "left").withColumns(
        {name: coalesce(name, empty_ids) for name in _BOUNDARY_COLUMNS}
    )


def _resolve_boundaries(blocks: DataFrame, widen: bool) -> DataFrame:
    candidate_queues_udf = array_udf(
        partial(_candidate_queues, limit=FORESEEN_QUEUES), f"queues {_QUEUES_TYPE}"
    )
    transitions_udf = array_udf(
        partial(_compute_transitions, widen=widen),
        f"taken {_QUEUES_TYPE}, waiting {_QUEUES_TYPE}",
    )
    boundary_schema = blocks.selectExpr(
        *BLOCK_KEY, *(f"ids AS {name}" for name in [*_BOUNDARY_COLUMNS, "unforeseen"])
    ).schema.toNullable()

    next_block_queues = blocks.filter("block + size(ids) < pool_size").select(
        "tournament_id",
        expr("block + size(ids) AS block"),
        candidate_queues_udf("ids", "lows", "highs", "played")["queues"].alias(
            "queues"
        ),
    )
    pending_queues = (
        blocks.filter("block = 0")
        .selectExpr(*BLOCK_KEY, "array(array()) AS queues")
        .unionByName(next_block_queues)
    )
    transitions = None
    while True:
        new_transitions = (
            blocks.join(pending_queues, BLOCK_KEY)
            .select(
                *BLOCK_KEY,
                "queues",
                transitions_udf("ids", "wins", "lows", "highs", "queues").alias(
                    "after"
                ),
            )
            .select(*BLOCK_KEY, "queues", "after.*")
        )
        transitions = materialize(
            new_transitions
            if transitions is None
            else transitions.unionByName(new_transitions)
        )
        boundaries, metrics = materialize_with_metrics(
            transitions.groupBy(TOURNAMENT_KEY).applyInArrow(
                _trace_transitions, boundary_schema
            ),
            gaps="count(unforeseen)",
        )
        if not metrics["gaps"]:
            return boundaries.drop("unforeseen")
        pending_queues = boundaries.filter("unforeseen IS NOT NULL").selectExpr(
            *BLOCK_KEY, "array(unforeseen) AS queues"
        )


def _candidate_queues(
    ids: list, lows: list, highs: list, played: int, limit: int
) -> tuple:
    """Return even-sized cliques of past opponents at the end of a block.

    Only the tail is searched, since a queued player can be skipped at most ``played`` times.
    """
    tail = ids[-played - 1 :]
    past_opponents = build_opponent_map(
        pair for pair in zip(lows, highs) if pair[0] >= tail[0]
    )
    queues = [[]]
    for player in reversed(tail):
        queues = (
            queues
            + [
                [player, *queue]
                for queue in queues
                if past_opponents[player].issuperset(queue)
            ]
        )[:limit]
    return ([queue for queue in queues if len(queue) % 2 == 0],)


def _compute_transitions(
    ids: list, wins: list, lows: list, highs: list, queues: list, widen: bool
) -> tuple:
    """For each input queue, return the block's players paired with it and the resulting output queue."""
    past_opponents = build_opponent_map(zip(lows, highs))
    taken = []
    for queue in queues:
        lookahead = len(queue) + max(
            (len(past_opponents[player]) for player in queue), default=0
        )
        pairs, _ = pair_greedily(ids[:lookahead], past_opponents, queue)
        taken.append([opponent for _, opponent in pairs[: len(queue)]])

    start, states = 0, [tuple(queue) for queue in queues]
    if wins[0] != wins[-1]:
        *_, (start, _) = pair_brackets_bottom_up(ids, wins, past_opponents, widen)
        states = [()] * len(queues)
    for offset in range(start, len(ids), _STRIDE):
        next_states = {
            state: pair_greedily(ids[offset : offset + _STRIDE], past_opponents, state)[
                1
            ]
            for state in set(states)
        }
        states = [next_states[state] for state in states]
    return taken, [list(state) for state in states]


def _trace_transitions(transitions: pa.Table) -> pa.Table:
    """Scan one pool's transitions in block order to find the actual queue at each boundary.

    A queue with no computed transition falls back to that of the empty queue. The two usually converge
    by the end of the block, so a single scan finds nearly all missing transitions.
    """
    outcomes_by_block = {}
    for row in transitions.drop_columns(TOURNAMENT_KEY).to_pylist():
        outcomes = zip(map(tuple, row["queues"]), zip(row["taken"], row["waiting"]))
        outcomes_by_block.setdefault(row["block"], {}).update(outcomes)

    boundaries, queue = [], ()
    for block, outcomes in sorted(outcomes_by_block.items()):
        taken, next_queue = outcomes.get(queue, outcomes[()])
        if boundaries:
            boundaries[-1] |= {"hosts": queue, "guests": taken}
        missing_queue = None if queue in outcomes else queue
        boundaries.append(
            {
                "block": block,
                "taken": taken,
                "hosts": [],
                "guests": [],
                "unforeseen": missing_queue,
            }
        )
        queue = tuple(next_queue)

    list_fields = [
        (name, pa.list_(pa.int64())) for name in [*_BOUNDARY_COLUMNS, "unforeseen"]
    ]
    table = pa.Table.from_pylist(
        boundaries, pa.schema([("block", pa.int64()), *list_fields])
    )
    return table.add_column(
        0, "tournament_id", transitions["tournament_id"].slice(0, len(boundaries))
    )
