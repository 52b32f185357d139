"""Check that approximate results stay within their stated error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

from matchloom.plans import audits_sql, estimates
from matchloom.plans.shared_sql import PLAY_MONTH_EXPR, RECORDS_CTE
from matchloom.sources.store import Store
from tests.awkward import write_source
from tests.comparing import assert_rows_equal, run_sql, read_source_rows, collect_tuples


def test_active_members(spark, source):
    sql = f"""
        WITH {RECORDS_CTE}, active AS (
            SELECT coalesce(discipline, 'unknown') AS d, unnest([{PLAY_MONTH_EXPR}, 'all']) AS m, member_id
            FROM records_mentions JOIN players USING (tournament_id, player_id)
            LEFT JOIN tournaments USING (tournament_id) WHERE played_at IS NOT NULL AND member_id IS NOT NULL
        )
        SELECT d, m, count(*), count(DISTINCT member_id) FROM active GROUP BY ALL
    """
    exact = sorted(collect_tuples(run_sql(sql, source)))
    estimated = sorted(collect_tuples(estimates.approx_active_members(spark, source)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for actual, expected in zip(estimated, exact)
    )


def test_report_delays(spark, source):
    sql = """
        SELECT coalesce(discipline, 'unknown'), list_sort(list(epoch_us(received_at) - epoch_us(played_at)))
        FROM (SELECT DISTINCT * FROM result_reports) LEFT JOIN tournaments USING (tournament_id)
        WHERE played_at IS NOT NULL GROUP BY ALL
    """
    delays = dict(collect_tuples(run_sql(sql, source)))
    estimated = collect_tuples(estimates.approx_report_delays(spark, source))
    assert_rows_equal(
        [row[:2] for row in estimated],
        [(discipline, len(values)) for discipline, values in delays.items()],
    )
    for discipline, n, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(delays[discipline], value) + 1,
                bisect_right(delays[discipline], value) + 1,
            )
            assert any(abs(rank - probability * n) <= 0.002 * n + 1 for rank in ranks)


def assert_busiest_members_found(spark, source):
    counts = Counter(
        row[4] for row in read_source_rows(source, "players") if row[4] is not None
    )
    total = counts.total()
    heavy_hitters = collect_tuples(estimates.approx_busiest_members(spark, source))
    assert {row[0] for row in heavy_hitters} >= {
        member for member, count in counts.items() if count >= 0.001 * total
    }
    for member, reported_total, estimate in heavy_hitters:
        assert reported_total == total and counts[member] >= 0.0005 * total
        assert abs(estimate - counts[member]) <= 0.0005 * total


def test_busiest_members(spark, source):
    assert_busiest_members_found(spark, source)


def test_busiest_members_with_far_more_members_than_counters(spark, tmp_path):
    members = [
        *range(10**6, 10**6 + 150_000),
        *(member for member in range(60, 260, 5) for _ in range(member)),
    ]
    random.Random(0).shuffle(members)
    players = [
        (1, player, None, False, member) for player, member in enumerate(members)
    ]
    assert_busiest_members_found(spark, write_source(tmp_path, players=players))


def test_rematch_screen(spark, source, store):
    exact = sorted(collect_tuples(run_sql(audits_sql.FLAG_REMATCHES, source)))
    screened = sorted(
        collect_tuples(estimates.approx_rematch_screen(spark, source, store))
    )
    assert [row[:4] for row in screened] == [row[:4] for row in exact]
    assert all(
        actual[4] is True for actual, expected in zip(screened, exact) if expected[4]
    )
    assert all(actual[4] is False for actual in screened if None in actual[:4])
    false_positive_flags = [
        actual[4]
        for actual, expected in zip(screened, exact)
        if not expected[4] and None not in expected
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5

    files = [
        file
        for path in Store(spark, store).paths("rematch_screen")
        for file in Path(path).glob("*.parquet")
    ]
    assert (
        sum(file.stat().st_size for file in files)
        < 3 * len(read_source_rows(source, "match_records")) + 4096
    )
