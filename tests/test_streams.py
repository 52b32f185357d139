"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries or restarts."""

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from matchloom.sources.files import Files
from matchloom.sources.store import Store
from matchloom.streaming import desks, monitors, play, results_sql
from matchloom.streaming.runner import Pace
from tests import by_hand
from tests.awkward import START_TIME, add_file, write_source
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    read_source_rows,
    collect_tuples,
)

STREAMS = [
    (play.stream_standings, ["match_records"], results_sql.LIVE_STANDINGS),
    (play.stream_playing_sessions, ["match_records"], results_sql.PLAYING_SESSIONS),
    (
        desks.stream_report_matches,
        ["result_reports"],
        results_sql.RECORDS_AFTER_REPORTS,
    ),
    (monitors.stream_rematch_alerts, ["result_reports"], results_sql.REMATCH_ALERTS),
    (monitors.stream_report_rates, ["result_reports"], results_sql.REPORT_RATES),
    (
        monitors.stream_board_results,
        ["proposed_pairs", "result_reports"],
        results_sql.BOARD_RESULTS,
    ),
]
parametrize_streams = pytest.mark.parametrize(
    ("job", "feeds", "sql"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)


@pytest.fixture
def in_instalments(spark, tmp_path, store, awkward_rows, tiny_slices):
    """Provide a runner that processes a third of each feed, then restarts the job with two more files per feed.

    The runner returns the source, the initial result and the final result.
    """

    def run(job, feeds):
        source = write_source(
            tmp_path, **awkward_rows | {feed: awkward_rows[feed][::3] for feed in feeds}
        )
        initial_df = job(spark, source, store)
        for feed in feeds:
            add_file(tmp_path, feed, awkward_rows[feed][1::3])
            add_file(tmp_path, feed, awkward_rows[feed][2::3])
        return source, initial_df, job(spark, source, store, Pace(files_per_batch=1))

    return run


@parametrize_streams
def test_single_batch_matches_sql(spark, sample, job, feeds, sql):
    assert_matches_sql(job(spark, sample), sql, sample)


@parametrize_streams
def test_multiple_batches_with_restart_match_sql(in_instalments, job, feeds, sql):
    source, _, result_df = in_instalments(job, feeds)
    assert_matches_sql(result_df, sql, source)


def test_registration_assigns_stable_consecutive_player_ids(in_instalments):
    source, initial_df, result_df = in_instalments(
        desks.stream_register_players, ["entries"]
    )
    rows = collect_tuples(result_df)
    assert set(collect_tuples(initial_df)) < set(rows)
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*entry[:4], False) for entry in by_hand.feed(source, "entries")],
    )
    existing_ids = defaultdict(list)
    new_id_offsets = defaultdict(list)
    for tournament_id, player_id, *_ in read_source_rows(source, "players"):
        existing_ids[tournament_id].append(player_id)
    for tournament_id, *_, player_id in rows:
        new_id_offsets[tournament_id].append(
            player_id - max(existing_ids[tournament_id], default=0)
        )
    assert all(
        sorted(offsets) == list(range(1, len(offsets) + 1))
        for offsets in new_id_offsets.values()
    )


def test_calls_are_parsed_exactly_once(in_instalments):
    source, _, result_df = in_instalments(desks.stream_parse_calls, ["call_log"])
    assert_rows_equal(
        result_df,
        [
            (*call[:2], *by_hand.parse_call(call[2]))
            for call in by_hand.feed(source, "call_log")
        ],
    )


def test_final_pairings_match_full_recomputation(in_instalments):
    source, _, result_df = in_instalments(play.stream_next_rounds, ["match_records"])
    assert_rows_equal(
        result_df,
        [seat for t in by_hand.load_tournaments(source).values() for seat in t.seats()],
    )


def test_pairings_are_published_between_rounds_and_retracted_mid_round(
    spark, tmp_path, store
):
    source = write_source(
        tmp_path, players=[(1, player_id, None, False) for player_id in range(1, 5)]
    )

    def get_opponents_after(*matches):
        add_file(tmp_path, "match_records", [(1, *match) for match in matches])
        return [
            row[-1]
            for row in sorted(
                collect_tuples(play.stream_next_rounds(spark, source, store))
            )
        ]

    assert None not in get_opponents_after()
    assert get_opponents_after((1, 1, 2), (2, 3, 4)) == [3, 4, 1, 2]
    assert get_opponents_after((3, 1, 3)) == [None] * 4


def test_late_arriving_match_merges_two_sessions(spark, tmp_path, store):
    def make_timestamp(hour):
        return START_TIME + timedelta(hours=hour)

    source = write_source(
        tmp_path,
        match_records=[(1, hour, 1, 2, False, make_timestamp(hour)) for hour in (0, 4)],
    )
    assert play.stream_playing_sessions(spark, source, store).count() == 2
    add_file(tmp_path, "match_records", [(1, 2, 1, 2, False, make_timestamp(2))])
    assert_rows_equal(
        play.stream_playing_sessions(spark, source, store),
        [(1, make_timestamp(0), make_timestamp(4), 3)],
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, store):
    source = write_source(tmp_path, call_log=[(1, 1, '{"call":"count"}')])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while Store(spark, store).last_batch("calls") < batch_id:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            desks.stream_parse_calls, spark, source, store, Pace(every="1 second")
        )
        try:
            wait_for_batch(0)
            add_file(tmp_path, "call_log", [(1, 2, "")])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(
        stream_future.result().select("seq", "status"), [(1, "OK"), (2, "MALFORMED")]
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_failure_around_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, store, monkeypatch, after_publishing
):
    calls = [(1, seq, '{"call":"count"}') for seq in range(5)]
    source = write_source(tmp_path, call_log=calls[:3])
    original_create = Files.create

    def interrupt_commit(*args):
        if after_publishing:
            original_create(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "create", interrupt_commit)
        desks.stream_parse_calls(spark, source, store)
    assert ("calls" in Store(spark, store)) == after_publishing
    add_file(tmp_path, "call_log", calls)
    assert_rows_equal(
        desks.stream_parse_calls(spark, source, store).select("seq"),
        [(seq,) for seq in range(5)],
    )
