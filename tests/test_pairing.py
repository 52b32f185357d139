"""Check the pairing jobs against a pure-Python reference implementation of the rules."""

import random
from collections import defaultdict

import pytest

from matchloom.operators.pairing import blocks, seams
from matchloom.operators.pairing.fields import Fields
from matchloom.plans import audits, pairing, recording
from matchloom.sources.store import Store
from matchloom.sources.tables import read_players_and_matches
from tests.awkward import write_source
from tests.by_hand import Tournament, feed, load_tournaments
from tests.comparing import assert_rows_equal, collect_tuples
from tests.test_matching import assert_maximum_matching, assert_no_better_swap

# Each case holds the player count, results ("1>2" is a win, "5" is a bye), and expected boards or outcome.
WORKED_CASES = {
    "neighbours": (4, "1>2 3>4", [(2, 4), (1, 3)]),
    "bye and odd group": (5, "1>2 3>4 5", [(2, 2), (4, 1), (3, 5)]),
    "unfinished round": (4, "1>2", "INCOMPLETE"),
    "sole leader": (4, "1>2 3>4 1>3 2>4", "DECIDED"),
    "rematch avoided": (4, "1>2 3>4 2>3 4>1", [(1, 3), (2, 4)]),
    "nobody left to meet": (2, "1>2 2>1", "NO_VALID_PAIRING"),
    "bracket widened": (6, "1>2 3>4 5>6 1>4 3>6 2>5", [(4, 6), (2, 3), (5, 1)]),
    "empty middle group": (6, "1>4 2>5 3>6 1>5 2>6 3>4", [(4, 5), (6, 1), (2, 3)]),
    "widened twice": (
        6,
        "1>6 2>5 3>4 2>6 3>5 4>1 5>6 1>3 4>2",
        [(6, 3), (5, 4), (1, 2)],
    ),
    "top bracket fails": (6, "3>2 4>1 6>5 1>3 2>5 6>4 1>2 3>6 5>4", "NO_VALID_PAIRING"),
    "byes used up": (3, "1>2 3 2>3 1 3>1 2", "NO_BYE_CANDIDATE"),
}


def write_tournament_source(source_dir, fields):
    """Write a source with one tournament per (player count, results) pair."""
    players, matches = [], []
    for tournament_id, (size, results) in enumerate(fields):
        byes = {result[0] for result in results if len(result) == 1}
        players += [
            (tournament_id, player, f"P{player}", player in byes)
            for player in range(1, size + 1)
        ]
        matches += [
            (tournament_id, match_id, *result)
            for match_id, result in enumerate(results, 1)
        ]
    return write_source(source_dir, players=players, match_records=matches)


def get_expected_boards(source):
    return [
        (t.number, *row, row[1] == row[3])
        for t in load_tournaments(source).values()
        for row in t.named_boards()
    ]


def generate_ring_results(size, offsets):
    """Generate a ring where each player beats those at the given offsets, giving equal wins and nearby opponents."""
    return size, [
        (player + 1, (player + offset) % size + 1)
        for offset in offsets
        for player in range(size)
    ]


def generate_rematch_prone_rounds(size, rounds, seed):
    """Generate mostly drawn rounds between nearby players so that pairing often encounters potential rematches."""
    rng, results = random.Random(seed), []
    for _ in range(rounds):
        order = sorted(
            range(1, size + 1), key=lambda player: player + rng.uniform(0, 4)
        )
        results += [(a, b, rng.random() < 0.8) for a, b in zip(order[::2], order[1::2])]
    return size, results


def generate_unpairable_field(size):
    """Generate a field whose only two leaders have already played each other."""
    draws = [(player, player + 1, True) for player in range(3, size, 2)]
    return size, [(1, 2), (2, 1), *draws, *draws]


@pytest.fixture(scope="module")
def large_fields(tmp_path_factory):
    fields = [
        generate_ring_results(200, [1]),
        generate_ring_results(203, [1]),
        generate_ring_results(302, [1, 2]),
        generate_ring_results(400, [1, 2, 3]),
        generate_unpairable_field(120),
    ]
    fields += [
        generate_rematch_prone_rounds(400, rounds, seed)
        for rounds in (2, 3, 5)
        for seed in range(8)
    ]
    return write_tournament_source(tmp_path_factory.mktemp("large"), fields)


def test_worked_cases(spark, tmp_path, store):
    fields = [
        (size, [tuple(map(int, result.split(">"))) for result in results.split()])
        for size, results, _ in WORKED_CASES.values()
    ]
    actual = defaultdict(list)
    for tournament_id, _, id1, _, id2, *_ in sorted(
        collect_tuples(
            pairing.swiss_pairings(
                spark, write_tournament_source(tmp_path, fields), store
            )
        )
    ):
        actual[tournament_id].append((id1, id2))
    for tournament_id, outcome, _ in collect_tuples(
        Store(spark, store).read("unpaired_tournaments")
    ):
        assert actual.setdefault(tournament_id, outcome) == outcome
    assert {
        name: actual[tournament_id] for tournament_id, name in enumerate(WORKED_CASES)
    } == {name: case[2] for name, case in WORKED_CASES.items()}


def test_first_round_pairings_are_determined_by_seed(spark, tmp_path):
    source = write_source(
        tmp_path, players=[(1, player, None, True) for player in (5, 3, 1, 2, 4)]
    )

    def get_pairings(seed):
        return sorted(
            collect_tuples(
                pairing.first_round_pairings(spark, source, seed).select(
                    "board", "id1", "id2"
                )
            )
        )

    assert get_pairings(42) == [(1, 2, 2), (2, 5, 1), (3, 3, 4)] != get_pairings(7)


def test_pack_blocks_deduplicates_played_pairs(spark, tmp_path):
    players, matches = read_players_and_matches(
        spark, write_tournament_source(tmp_path, [(2, [(1, 2), (2, 1)] * 20_000)])
    )
    packed_blocks = blocks.pack_blocks(Fields.from_matches(players, matches), matches)
    assert collect_tuples(packed_blocks.select("ids", "lows", "highs")) == [
        ([1, 2], [1], [2])
    ]


def test_swiss_pairings(spark, source):
    assert_rows_equal(
        pairing.swiss_pairings(spark, source), get_expected_boards(source)
    )


def test_pairing_outcomes(spark, source):
    sheets = [(t, *t.sheet()) for t in load_tournaments(source).values()]
    assert len({outcome for _, outcome, _ in sheets}) == 6
    expected = [
        (t.number, outcome, len(t.names), len(boards)) for t, outcome, boards in sheets
    ]
    assert_rows_equal(pairing.pairing_outcomes(spark, source), expected)


@pytest.mark.parametrize(
    ("job", "widen"), [(pairing.pair_brackets, False), (pairing.widen_brackets, True)]
)
def test_brackets(spark, source, job, widen):
    expected = [
        (t.number, *row)
        for t in load_tournaments(source).values()
        for row in t.bracket_rows(widen)
    ]
    assert_rows_equal(job(spark, source), expected)


def assert_whole_fields_paired(spark, source):
    actual = defaultdict(dict)
    for tournament_id, player, *values in collect_tuples(
        pairing.whole_field_pairings(spark, source)
    ):
        assert actual[tournament_id].setdefault(player, values) is values
    for tournament_id, tournament in load_tournaments(source).items():
        rows, wins, pool = (
            actual[tournament_id],
            tournament.wins(),
            tournament.bye_and_pool()[1],
        )
        assert {player: row[0] for player, row in rows.items()} == {
            player: wins[player] for player in pool
        }
        opponents = {
            player: row[2] for player, row in rows.items() if row[2] is not None
        }
        assert all(
            opponents[opponent] == player for player, opponent in opponents.items()
        )
        pairs = [pair for pair in opponents.items() if pair[0] < pair[1]]
        assert all(row[1] == len(pairs) for row in rows.values())
        assert_maximum_matching(pairs, pool, tournament.met())
        assert_no_better_swap(pairs, wins, tournament.met())


def test_whole_field_pairings(spark, source):
    assert_whole_fields_paired(spark, source)


def test_advance_round(spark, source):
    tournaments = load_tournaments(source)
    for tournament_id, _, name, *_ in feed(source, "entries"):
        tournament = tournaments.setdefault(tournament_id, Tournament(tournament_id))
        tournament.register(max(tournament.names, default=0) + 1, name)
    for tournament_id, _, winner, loser, is_draw, *_ in feed(source, "result_reports"):
        if tournament_id in tournaments:
            tournaments[tournament_id].report(winner, loser, is_draw)
    assert_rows_equal(
        recording.advance_round(spark, source),
        [seat for t in tournaments.values() for seat in t.seats()],
    )


def test_compare_pairing_sheets(spark, source):
    tournaments = load_tournaments(source)
    sheets = defaultdict(set)
    expected = []
    for tournament_id, _, *ids, _ in feed(source, "proposed_pairs"):
        sheets[tournament_id].add(frozenset(ids))
    for tournament_id in sheets.keys() & tournaments.keys():
        tournament = tournaments[tournament_id]
        wins, (outcome, boards) = tournament.wins(), tournament.sheet()
        proposed = {
            pair for pair in sheets[tournament_id] if pair <= tournament.names.keys()
        }
        reference = set(map(frozenset, boards))
        win_gaps = [
            sum(abs(wins[min(pair)] - wins[max(pair)]) for pair in sheet)
            for sheet in (proposed, reference)
        ]
        expected.append(
            (
                tournament_id,
                outcome,
                len(proposed),
                len(reference),
                len(proposed & reference),
                *win_gaps,
            )
        )
    assert_rows_equal(audits.compare_pairing_sheets(spark, source), expected)


@pytest.mark.usefixtures("tiny_slices")
class TestFieldsCutIntoBlocks:
    def test_blocks_have_bounded_even_sizes_and_cover_pool(self, spark, large_fields):
        players, matches = read_players_and_matches(spark, large_fields)
        packed_blocks = blocks.pack_blocks(
            Fields.from_matches(players, matches), matches
        )
        pools = defaultdict(list)
        for tournament_id, block, played, ids in sorted(
            collect_tuples(packed_blocks.select(*blocks.BLOCK_KEY, "played", "ids"))
        ):
            assert block == len(pools[tournament_id]) and len(ids) % 2 == 0
            assert 2 * played + 2 <= len(ids) <= 30 * played
            pools[tournament_id] += ids
        for tournament_id, tournament in load_tournaments(large_fields).items():
            assert pools[tournament_id] == tournament.bye_and_pool()[1]

    def test_pairings_match_unpartitioned_reference(self, spark, large_fields):
        assert_rows_equal(
            pairing.swiss_pairings(spark, large_fields),
            get_expected_boards(large_fields),
        )

    def test_pairings_are_correct_when_queues_are_not_precomputed(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(seams, "FORESEEN_QUEUES", 1)
        source = write_tournament_source(
            tmp_path,
            [
                generate_ring_results(100, [1, 2]),
                generate_rematch_prone_rounds(400, 4, seed=0),
            ],
        )
        assert_rows_equal(
            pairing.swiss_pairings(spark, source), get_expected_boards(source)
        )

    def test_outcomes(self, spark, large_fields):
        expected = [
            (t.number, t.sheet()[0]) for t in load_tournaments(large_fields).values()
        ]
        assert_rows_equal(
            pairing.pairing_outcomes(spark, large_fields).select(
                "tournament_id", "status"
            ),
            expected,
        )

    def test_whole_field_pairings(self, spark, large_fields):
        assert_whole_fields_paired(spark, large_fields)
