"""Check the matching algorithms that run within a single task against exhaustive search."""

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from matchloom.operators.pairing.matching import (
    find_closest_matching,
    find_first_perfect_matching,
    find_maximum_matching,
    build_opponent_map,
)
from tests.by_hand import find_first_pairing, count_max_pairs

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@st.composite
def fields(draw):
    rng = draw(st.randoms(use_true_random=True))
    players = rng.sample(range(100), 2 * draw(st.integers(0, 7)))
    density = draw(st.sampled_from([0.1, 0.4, 0.6, 0.75, 0.85]))
    return players, [
        pair for pair in combinations(players, 2) if rng.random() < density
    ]


def assert_no_better_swap(pairs, wins, played_pairs):
    def sum_win_gaps(*candidate_pairs):
        return sum(abs(wins[a] - wins[b]) for a, b in candidate_pairs)

    for (a, b), (c, d) in combinations(pairs, 2):
        for swap in (((a, c), (b, d)), ((a, d), (b, c))):
            assert sum_win_gaps(*swap) >= sum_win_gaps((a, b), (c, d)) or any(
                frozenset(pair) in played_pairs for pair in swap
            )


def assert_maximum_matching(pairs, players, played_pairs):
    paired_players = [player for pair in pairs for player in pair]
    assert len(set(paired_players)) == len(paired_players) and set(
        paired_players
    ) <= set(players)
    assert not any(frozenset(pair) in played_pairs for pair in pairs)
    assert len(pairs) == count_max_pairs(players, played_pairs)


@HYPOTHESIS_SETTINGS
@given(fields())
def test_first_perfect_matching_agrees_with_exhaustive_search(field):
    players, played_pairs = field
    assert find_first_perfect_matching(
        players, build_opponent_map(played_pairs)
    ) == find_first_pairing(players, set(map(frozenset, played_pairs)))


@HYPOTHESIS_SETTINGS
@given(fields())
def test_maximum_matching_minimizes_unpaired_players(field):
    players, played_pairs = field
    assert_maximum_matching(
        find_maximum_matching(players, build_opponent_map(played_pairs)),
        players,
        set(map(frozenset, played_pairs)),
    )


@HYPOTHESIS_SETTINGS
@given(fields())
def test_closest_matching_cannot_be_improved_by_a_swap(field):
    players, past_matches = field
    wins = sorted(player % 6 for player in players)
    played_pairs = set(map(frozenset, past_matches))
    pairs = find_closest_matching(players, wins, build_opponent_map(past_matches))
    assert_maximum_matching(pairs, players, played_pairs)
    assert_no_better_swap(pairs, dict(zip(players, wins)), played_pairs)


def test_two_odd_components_are_detected_as_unpairable_without_exhaustive_search():
    players = list(range(82))
    cross_component_pairs = [(a, b) for a in players[::2] for b in players[1::2]]
    assert (
        find_first_perfect_matching(players, build_opponent_map(cross_component_pairs))
        is None
    )
    assert (80, 81) in find_first_perfect_matching(
        players, build_opponent_map(cross_component_pairs[:-1])
    )
