"""Matching algorithms that pair players within a single task while avoiding rematches.

``players`` is a list of ids in pairing order. ``past_opponents`` maps each id to the ids it has played.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

OpponentMap = dict[int, set[int]]
Pair = tuple[int, int]


def build_opponent_map(played_pairs: Iterable[Pair]) -> OpponentMap:
    past_opponents = defaultdict(set)
    for player, opponent in played_pairs:
        past_opponents[player].add(opponent)
        past_opponents[opponent].add(player)
    return past_opponents


def pair_greedily(
    players: Sequence[int], past_opponents: OpponentMap, queue: Sequence[int] = ()
) -> tuple[list[Pair], tuple[int, ...]]:
    """Pair each player with the first queued player they have not played, or enqueue them if there is none.

    Return the pairs ordered by their earlier player, and the remaining queue, whose players have all
    played each other.
    """
    queue = list(queue)
    mate = dict.fromkeys(queue)
    for player in players:
        for candidate in queue:
            if candidate not in past_opponents[player]:
                mate[candidate] = player
                queue.remove(candidate)
                break
        else:
            mate[player] = None
            queue.append(player)
    return [pair for pair in mate.items() if pair[1] is not None], tuple(queue)


def find_maximum_matching(
    players: Sequence[int], past_opponents: OpponentMap
) -> list[Pair]:
    """Return a maximum-cardinality matching with no rematches."""
    pairs, unmatched = pair_greedily(players, past_opponents)
    mate = dict(pairs) | {second: first for first, second in pairs}
    for player in unmatched:
        if player not in mate:
            _augment_matching(player, players, past_opponents, mate)
    return [pair for pair in mate.items() if pair[0] < pair[1]]


def find_first_perfect_matching(
    players: Sequence[int], past_opponents: OpponentMap
) -> list[Pair] | None:
    """Return the lexicographically first perfect matching in pairing order, or None if none exists."""
    pairs, remaining = _split_safe_pairs(players, past_opponents)
    if not _has_perfect_matching(remaining, past_opponents):
        return None
    while remaining:
        current = remaining.pop(0)
        opponent = next(
            opponent
            for opponent in remaining
            if opponent not in past_opponents[current]
            and _has_perfect_matching(
                [player for player in remaining if player != opponent], past_opponents
            )
        )
        remaining.remove(opponent)
        pairs.append((current, opponent))
    return pairs


def pair_brackets_bottom_up(
    players: Sequence[int],
    wins: Sequence[int],
    past_opponents: OpponentMap,
    widen: bool,
) -> Iterator[tuple[int, list[Pair] | None]]:
    """Yield each bracket's start index and pairs (None if infeasible), in ascending order of wins."""
    start = 0
    while start < len(players):
        end = bisect_right(wins, wins[start])
        end += end % 2
        pairs = find_first_perfect_matching(players[start:end], past_opponents)
        while widen and pairs is None and end < len(players):
            end += 2
            pairs = find_first_perfect_matching(players[start:end], past_opponents)
        yield start, pairs
        start = end


def find_closest_matching(
    players: Sequence[int], wins: Sequence[int], past_opponents: OpponentMap
) -> list[Pair]:
    """Return a maximum matching in which no swap between two pairs reduces the total win difference."""
    wins_by_player = dict(zip(players, wins))

    def total_win_difference(*pairs: Pair) -> int:
        return sum(
            abs(wins_by_player[player] - wins_by_player[opponent])
            for player, opponent in pairs
        )

    pairs, remaining = _split_safe_pairs(players, past_opponents)
    pairs += find_maximum_matching(remaining, past_opponents)
    # Only check the few pairs with unequal wins: splitting an equal pair never reduces the difference.
    unequal_indices = [
        index
        for index, (player, opponent) in enumerate(pairs)
        if wins_by_player[player] != wins_by_player[opponent]
    ]
    improved = True
    while improved:
        improved = False
        for i, j in combinations(unequal_indices, 2):
            (a, b), (c, d) = pairs[i], pairs[j]
            for swap in (((a, c), (b, d)), ((a, d), (b, c))):
                if total_win_difference(*swap) < total_win_difference(
                    pairs[i], pairs[j]
                ) and not any(y in past_opponents[x] for x, y in swap):
                    pairs[i], pairs[j] = swap
                    improved = True
    return pairs


def _has_perfect_matching(players: Sequence[int], past_opponents: OpponentMap) -> bool:
    return 2 * len(find_maximum_matching(players, past_opponents)) == len(players)


def _split_safe_pairs(
    players: Sequence[int], past_opponents: OpponentMap
) -> tuple[list[Pair], list[int]]:
    """Return the greedy pairs that need no backtracking, and the remaining players.

    If no player has more than r past opponents, any even-sized set of at least 2r + 2 players has a
    perfect matching (Dirac, 1952). Only the last 2r + 2 players of a greedy pass may need re-pairing.
    """
    pairs, unmatched = pair_greedily(players, past_opponents)
    if not unmatched:
        return pairs, []
    n_reserved_pairs = max(len(past_opponents[player]) for player in players) + 1
    safe_pairs = pairs[: max(0, len(players) // 2 - n_reserved_pairs)]
    matched = {player for pair in safe_pairs for player in pair}
    return safe_pairs, [player for player in players if player not in matched]


def _augment_matching(
    root: int, players: Sequence[int], past_opponents: OpponentMap, mate: dict[int, int]
) -> None:
    """Update ``mate`` along an augmenting path from ``root``, if any (blossom algorithm; Edmonds, 1965)."""
    base = {player: player for player in players}
    parent = {}
    outer_vertices = [root]

    def trace_bases_to_root(player: int) -> list[int]:
        path = [base[player]]
        while path[-1] in mate:
            path.append(base[parent[mate[path[-1]]]])
        return path

    def contract_blossom(u: int, v: int) -> None:
        ancestors = set(trace_bases_to_root(u))
        blossom_base = next(
            player for player in trace_bases_to_root(v) if player in ancestors
        )
        blossom = set()
        for player, child in ((u, v), (v, u)):
            while base[player] != blossom_base:
                blossom |= {base[player], base[mate[player]]}
                parent[player] = child
                child = mate[player]
                player = parent[child]
        for player in players:
            if base[player] in blossom:
                base[player] = blossom_base
                if player not in outer_vertices:
                    outer_vertices.append(player)

    for vertex in outer_vertices:
        for candidate in players:
            if (
                base[candidate] == base[vertex]
                or candidate in past_opponents[vertex]
                or mate.get(vertex) == candidate
            ):
                continue
            if candidate in outer_vertices:
                contract_blossom(vertex, candidate)
            elif candidate not in parent:
                parent[candidate] = vertex
                if candidate in mate:
                    outer_vertices.append(mate[candidate])
                    continue
                while candidate is not None:
                    predecessor = parent[candidate]
                    previous_mate = mate.get(predecessor)
                    mate[candidate], mate[predecessor] = predecessor, candidate
                    candidate = previous_mate
                return
