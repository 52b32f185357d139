"""Graph algorithms on each tournament's opponent graph and win graph.

A tournament with few enough edges is processed in a single task. Larger graphs are contracted
iteratively with joins until they also fit in a single task.
"""

from collections import defaultdict
from functools import reduce
from heapq import heappop, heappush

from pyspark.sql import DataFrame

from matchloom.functions.arrays import array_udf
from matchloom.functions.expressions import (
    IS_DECISIVE,
    PLAYER_KEY,
    TOURNAMENT_KEY,
    HAS_DISTINCT_PLAYERS,
    exprs,
    unordered_pair,
)
from matchloom.operators.meetings import (
    filter_registered,
    join_player_column,
    get_played_pairs,
)
from matchloom.operators.progress import count_rows_by_tournament
from matchloom.operators.skew import join_lookup, get_slice_width
from matchloom.operators.standings import with_wins
from matchloom.scratch import (
    drop_temporary_table,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

# A tournament fits in a single task if its edge count is at most this multiple of the slice width.
_LINKS_PER_PLAYER = 8

# Each search iteration rewrites the remaining edges, so look ahead this many hops to amortize the write.
_LOOKAHEAD_HOPS = 3

# Upper bound on path length. Without it, edges in an unreachable cycle would double in length indefinitely.
_INFINITE_DISTANCE = 2**48


def get_win_edges(matches: DataFrame) -> DataFrame:
    """Return the distinct ``winner_id`` to ``loser_id`` edges from decisive matches between two players."""
    return (
        matches.filter(f"{HAS_DISTINCT_PLAYERS} AND {IS_DECISIVE}")
        .select(*TOURNAMENT_KEY, "winner_id", "loser_id")
        .distinct()
    )


def circular_wins(matches: DataFrame) -> DataFrame:
    """Find 3-cycles in which ``id1`` beat ``id2``, ``id2`` beat ``id3`` and ``id3`` beat ``id1``, the lowest id.

    Each cycle is enumerated only from its lowest-degree vertex, which avoids generating every pair
    of a high-degree player's opponents.
    """
    edges = materialize(get_win_edges(matches))
    endpoints = edges.selectExpr(
        "tournament_id", "explode(array(winner_id, loser_id)) AS player_id"
    )
    with_degrees = join_player_column(
        edges,
        endpoints.groupBy(PLAYER_KEY).count(),
        "count",
        winner_links="winner_id",
        loser_links="loser_id",
    )
    oriented_edges = materialize(
        with_degrees.selectExpr(
            *edges.columns,
            "winner_links < loser_links OR winner_links = loser_links AND winner_id < loser_id AS to_busier",
        )
    )
    outgoing = oriented_edges.filter("to_busier").selectExpr(
        "tournament_id", "winner_id AS pivot", "loser_id AS winner_id"
    )
    incoming = oriented_edges.filter("NOT to_busier").selectExpr(
        "tournament_id", "loser_id AS pivot", "winner_id AS loser_id"
    )
    paths = outgoing.join(incoming, [*TOURNAMENT_KEY, "pivot"])
    return (
        join_lookup(paths, edges, edges.columns, "left_semi")
        .selectExpr(
            "tournament_id",
            "array(pivot, winner_id, loser_id, pivot, winner_id) AS ring",
        )
        .selectExpr(
            "tournament_id",
            "slice(ring, int(array_position(ring, array_min(ring))), 3) AS ids",
        )
        .selectExpr("tournament_id", "ids[0] AS id1", "ids[1] AS id2", "ids[2] AS id3")
    )


@keeps_only_result
def meeting_components(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the id (lowest player id) and size of each player's connected component in the opponent graph."""
    links = filter_registered(get_played_pairs(matches), players, "id_lo", "id_hi")
    labelled = materialize(
        players.join(_component_labels(links), PLAYER_KEY, "left").selectExpr(
            *PLAYER_KEY, "coalesce(label, player_id) AS label"
        )
    )
    component_key = [*TOURNAMENT_KEY, "label"]
    components = labelled.groupBy(component_key).agg(
        *exprs("min(player_id) AS component_id", "count(*) AS component_size")
    )
    return join_lookup(labelled, components, component_key).drop("label")


@keeps_only_result
def victory_chains(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's nearest tournament leader in the win graph and the shortest-path distance from that leader.

    The search operates on ``steps``: paths of a given ``length`` that end at ``loser_id``. A step is either an edge from
    ``winner_id`` or, once that player's distance is settled, a candidate path from ``leader_id``.
    """
    winners = with_wins(players.select(PLAYER_KEY), matches).filter("wins > 0")
    max_wins = winners.groupBy(TOURNAMENT_KEY).agg(*exprs("max(wins) AS wins"))
    leaders = join_lookup(winners, max_wins, [*TOURNAMENT_KEY, "wins"], "left_semi")
    candidates = leaders.selectExpr(
        "tournament_id",
        "player_id AS loser_id",
        "0L AS length",
        "player_id AS leader_id",
    )
    edges = filter_registered(get_win_edges(matches), players, "loser_id").selectExpr(
        "*", "1L AS length"
    )

    steps = edges.unionByName(candidates, allowMissingColumns=True)
    partial_results = []
    stale_tables = []
    while True:
        steps = materialize(steps)
        for table in stale_tables:
            drop_temporary_table(table)
        small_graphs, large_graphs = _split_by_size(steps)
        if large_graphs is None:
            distances = reduce(
                DataFrame.unionByName,
                partial_results,
                _resolve_chains_locally(small_graphs),
            )
            return players.select(PLAYER_KEY).join(distances, PLAYER_KEY, "left")
        vertex_states = materialize(_look_ahead(large_graphs))
        settled = vertex_states.filter("is_settled").selectExpr(
            *PLAYER_KEY, "offer.length AS hops", "offer.leader_id"
        )
        partial_results.append(
            materialize(_resolve_chains_locally(small_graphs).unionByName(settled))
        )
        steps, stale_tables = _prune_edges(large_graphs, vertex_states), [
            steps,
            vertex_states,
        ]


def _look_ahead(steps: DataFrame) -> DataFrame:
    """Propagate candidate paths a few hops and return each player's best candidate (``offer``) and ``is_settled`` flag.

    A player is settled if no unexplored path could be as short. ``only_way`` is the incoming edge of a player with a
    single predecessor. A tournament without candidate paths has converged and produces no rows.
    """
    candidates = steps.filter("leader_id IS NOT NULL")
    edges = steps.filter("leader_id IS NULL")
    target_key = exprs("tournament_id", "loser_id AS player_id")
    best_candidate_expr = "min(struct(length, leader_id))"
    min_distances = candidates.groupBy(TOURNAMENT_KEY).agg(
        *exprs("min(length) AS nearest")
    )
    paths = steps.selectExpr("*", "leader_id IS NOT NULL AS was_offered")
    for _ in range(_LOOKAHEAD_HOPS):
        frontier = candidates.groupBy(*target_key).agg(
            *exprs(f"{best_candidate_expr} AS offer")
        )
        candidates = join_player_column(
            edges, frontier, "offer", offer="winner_id"
        ).selectExpr(
            "tournament_id",
            "loser_id",
            "offer.length + length AS length",
            "offer.leader_id",
        )
        paths = paths.unionByName(candidates, allowMissingColumns=True)
    vertex_states = paths.groupBy(*target_key).agg(
        *exprs(
            f"{best_candidate_expr} FILTER (WHERE leader_id IS NOT NULL) AS offer",
            "min(struct(length, winner_id)) FILTER (WHERE leader_id IS NULL) AS link",
            "min(winner_id) = max(winner_id) AND NOT any(was_offered) AS is_only",
        )
    )
    return join_lookup(
        vertex_states, min_distances, TOURNAMENT_KEY, "inner"
    ).selectExpr(
        *PLAYER_KEY,
        "offer",
        f"(link IS NULL OR offer.length <= nearest + {_LOOKAHEAD_HOPS}) IS TRUE AS is_settled",
        "if(is_only AND NOT is_settled, link, NULL) AS only_way",
    )


def _prune_edges(steps: DataFrame, vertex_states: DataFrame) -> DataFrame:
    """Keep steps to unsettled players, convert edges from settled players to candidate paths, and drop dead ends.

    An edge from a player with a single predecessor is merged with that player's incoming edge. This is pointer
    doubling: edges along an unbranched path double in length on every iteration.
    """
    unsettled = join_player_column(
        steps,
        vertex_states.filter("NOT is_settled"),
        "is_settled",
        is_settled="loser_id",
    ).select(steps.columns)
    edges = join_player_column(
        unsettled.filter("leader_id IS NULL"),
        vertex_states,
        "only_way",
        way="winner_id",
    ).selectExpr(
        "tournament_id",
        "coalesce(way.winner_id, winner_id) AS winner_id",
        "loser_id",
        "coalesce(way.length, 0) + length AS length",
    )
    edges = edges.filter(f"winner_id <> loser_id AND length < {_INFINITE_DISTANCE}")
    extended = join_player_column(
        edges, vertex_states, "if(is_settled, offer, NULL)", offer="winner_id"
    ).selectExpr(
        "tournament_id",
        "if(offer IS NULL, winner_id, NULL) AS winner_id",
        "loser_id",
        "coalesce(offer.length, 0) + length AS length",
        "offer.leader_id",
    )
    return extended.unionByName(unsettled.filter("leader_id IS NOT NULL"))


def _split_by_size(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized edges into tournaments that fit in a single task and oversized ones (``None`` if there are none)."""
    oversized = count_rows_by_tournament(links, "n").filter(
        f"n > {_LINKS_PER_PLAYER * get_slice_width(links)}"
    )
    oversized, metrics = materialize_with_metrics(oversized, n="count(*)")
    if not metrics["n"]:
        return links, None
    return join_lookup(links, oversized, TOURNAMENT_KEY, "left_anti"), join_lookup(
        links, oversized, TOURNAMENT_KEY, "left_semi"
    )


def _component_labels(links: DataFrame, depth: int = 0) -> DataFrame:
    """Assign a connected component ``label`` to each player that has an edge.

    In a large tournament, each player is merged into the neighbour with the lowest hash (possibly themselves),
    which contracts the graph by at least a constant factor (Lacki, Mirrokni and Wlodarczyk, 2018).
    """
    small_graphs, large_graphs = _split_by_size(materialize(links))
    union_find_udf = array_udf(_union_find, "ids array<bigint>, labels array<bigint>")
    labels = (
        small_graphs.groupBy(TOURNAMENT_KEY)
        .agg(*exprs("collect_list(struct(id_lo, id_hi)) AS links"))
        .select(
            "tournament_id", union_find_udf("links.id_lo", "links.id_hi").alias("found")
        )
        .selectExpr(
            "tournament_id",
            "inline(arrays_zip(found.ids, found.labels)) AS (player_id, label)",
        )
    )
    if large_graphs is None:
        return labels
    representatives = materialize(
        large_graphs.selectExpr(
            "tournament_id",
            f"if(xxhash64({depth}, id_lo) < xxhash64({depth}, id_hi), id_lo, id_hi) AS hub",
            "explode(array(id_lo, id_hi)) AS player_id",
        )
        .groupBy(PLAYER_KEY)
        .agg(*exprs(f"min_by(hub, xxhash64({depth}, hub)) AS hub"))
    )
    contracted_edges = (
        join_player_column(
            large_graphs, representatives, "hub", hub_lo="id_lo", hub_hi="id_hi"
        )
        .filter("hub_lo <> hub_hi")
        .selectExpr("tournament_id", *unordered_pair("hub_lo", "hub_hi"))
        .distinct()
    )
    merged = join_player_column(
        representatives,
        materialize(_component_labels(contracted_edges, depth + 1)),
        "label",
        "left",
        label="hub",
    )
    return labels.unionByName(
        merged.selectExpr(*PLAYER_KEY, "coalesce(label, hub) AS label")
    )


def _union_find(lows: list, highs: list) -> tuple:
    """Run union-find with the lowest id as the root, so labels are deterministic across task retries."""
    parent = {player: player for player in lows + highs}

    def find_root(player: int) -> int:
        while parent[player] != player:
            parent[player] = parent[parent[player]]
            player = parent[player]
        return player

    for low, high in zip(lows, highs):
        min_root, max_root = sorted((find_root(low), find_root(high)))
        parent[max_root] = min_root
    return list(parent), [find_root(player) for player in parent]


def _resolve_chains_locally(steps: DataFrame) -> DataFrame:
    """Compute the remaining shortest paths of each small tournament within a single task."""
    dijkstra_udf = array_udf(
        _run_dijkstra,
        "found array<struct<player_id bigint, hops bigint, leader_id bigint>>",
    )
    candidate_columns = (
        f"offers.{field}" for field in ("length", "leader_id", "loser_id")
    )
    edge_columns = (f"links.{field}" for field in ("length", "winner_id", "loser_id"))
    return (
        steps.groupBy(TOURNAMENT_KEY)
        .agg(
            *exprs(
                "collect_list(struct(length, leader_id, loser_id)) FILTER (WHERE leader_id IS NOT NULL) AS offers",
                "collect_list(struct(length, winner_id, loser_id)) FILTER (WHERE leader_id IS NULL) AS links",
            )
        )
        .withColumn("chains", dijkstra_udf(*candidate_columns, *edge_columns))
        .selectExpr("tournament_id", "inline(chains.found)")
    )


def _run_dijkstra(*columns: list) -> tuple:
    """Run Dijkstra's algorithm on three candidate path columns and three edge columns. Ties go to the lowest leader id."""
    queue = sorted(zip(*columns[:3]))
    adjacency = defaultdict(list)
    settled = {}
    for length, winner, loser in zip(*columns[3:]):
        adjacency[winner].append((length, loser))
    while queue:
        hops, leader, player = heappop(queue)
        if player not in settled:
            settled[player] = (player, hops, leader)
            for length, loser in adjacency[player]:
                heappush(queue, (hops + length, leader, loser))
    return (list(settled.values()),)
