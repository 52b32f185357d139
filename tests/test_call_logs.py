"""Test call log parsing and replay against a sequential reference implementation."""

from matchloom.plans import offsite
from matchloom.sources.calls import parse_calls
from matchloom.sources.store import Store
from matchloom.sources.tables import read_table
from tests import by_hand
from tests.awkward import INVALID_CALLS, EDGE_CASE_CALLS, write_source
from tests.comparing import assert_rows_equal


def write_call_log(directory, bodies):
    return write_source(
        directory, call_log=[(1, seq, body) for seq, body in enumerate(bodies)]
    )


def assert_replay_matches_reference(spark, source, store):
    tournaments, rejected_calls, _ = by_hand.replay_calls(source)
    expected = [
        (
            t.number,
            player,
            name,
            t.had_bye[player],
            t.wins()[player],
            t.played()[player],
        )
        for t in tournaments.values()
        for player, name in t.names.items()
    ]
    assert_rows_equal(offsite.replay_call_log(spark, source, store), expected)
    assert_rows_equal(Store(spark, store).read("refused_calls"), rejected_calls)


def test_call_bodies_are_parsed_as_strict_json(spark, tmp_path):
    bodies = INVALID_CALLS + EDGE_CASE_CALLS
    expected = [
        (1, seq, *by_hand.parse_call(body), body) for seq, body in enumerate(bodies)
    ]
    assert [row[-1] for row in expected if row[2] == "OK"] == EDGE_CASE_CALLS
    assert_rows_equal(
        parse_calls(read_table(spark, write_call_log(tmp_path, bodies), "call_log")),
        expected,
    )


def test_replay_matches_reference(spark, source, store):
    assert_replay_matches_reference(spark, source, store)


def test_replay_handles_chain_of_dependent_deletes(spark, tmp_path, store, tiny_slices):
    # Each report references the player removed by the previous delete, so it never blocks the next delete.
    bodies = []
    for player in range(14):
        bodies += [
            '{"call":"register"}',
            f'{{"call":"report","winner":{player}}}',
            '{"call":"delete_players"}',
        ]
    assert_replay_matches_reference(
        spark, write_call_log(tmp_path, [*bodies, '{"call":"register"}']), store
    )


def test_responses_match_reference(spark, source):
    assert_rows_equal(
        offsite.answer_logged_calls(spark, source), by_hand.replay_calls(source)[2]
    )


def test_repeated_query_reuses_response_when_state_is_unchanged(spark, tmp_path):
    register = '{"call":"register"}'
    query = '{"call":"pairings"}'
    invalid_report = '{"call":"report","winner":9}'
    source = write_call_log(
        tmp_path, [register, register, query, invalid_report, query, register, query]
    )
    responses_df = offsite.answer_logged_calls(spark, source)
    expected = [
        (2, 0, 2),
        (2, 1, None),
        (4, 0, 2),
        (6, 0, 6),
        (6, 1, None),
        (6, 2, None),
    ]
    assert_rows_equal(responses_df.select("seq", "line_no", "answer_seq"), expected)
