"""DuckDB reference queries for the streaming output tables after all input has been processed."""

from matchloom.plans.shared_sql import (
    VALIDATED_REPORTS_CTE,
    RECORDS_CTE,
    build_records_cte,
)

LIVE_STANDINGS = f"WITH {RECORDS_CTE} SELECT tournament_id, player_id, name, wins, matches FROM records"

RECORDS_AFTER_REPORTS = f"""
WITH {VALIDATED_REPORTS_CTE}, {build_records_cte("players", "all_matches", "merged")}
SELECT r.tournament_id, player_id, if(bye.is_new, true, had_bye) AS had_bye, wins, matches
FROM merged r
LEFT JOIN (FROM all_matches WHERE is_new AND loser_id IS NULL) bye
  ON bye.tournament_id = r.tournament_id AND winner_id = player_id
"""

REMATCH_ALERTS = """
SELECT tournament_id, least(winner_id, loser_id) AS id_lo, greatest(winner_id, loser_id) AS id_hi,
       count(match_id) AS stored_meetings, count(DISTINCT seq) AS reported_meetings, max(seq) AS last_seq
FROM (FROM match_records UNION ALL BY NAME FROM result_reports) WHERE winner_id <> loser_id
GROUP BY 1, 2, 3 HAVING reported_meetings > 0 AND stored_meetings + reported_meetings > 1
"""

BOARD_RESULTS = """
WITH answers AS (
    SELECT tournament_id, seq, received_at, winner_id AS id1, coalesce(loser_id, winner_id) AS id2
    FROM result_reports WHERE winner_id IS DISTINCT FROM loser_id
    UNION SELECT tournament_id, seq, received_at, loser_id, winner_id FROM result_reports WHERE winner_id <> loser_id
)
SELECT b.tournament_id, board, count(DISTINCT seq) AS n_reports, min(received_at) AS first_received_at,
       count(posted_at) > 0 AND n_reports = 0 AS is_overdue
FROM proposed_pairs b
LEFT JOIN answers a ON a.tournament_id = b.tournament_id AND a.id1 = b.id1 AND a.id2 = b.id2
                   AND received_at BETWEEN posted_at AND posted_at + INTERVAL 6 HOURS
GROUP BY 1, 2
"""

REPORT_RATES = """
SELECT time_bucket(INTERVAL 1 HOUR, coalesce(played_at, received_at)) AS hour_start, count(*) AS n_reports,
       count(winner_id) FILTER (loser_id IS NULL) AS n_byes, count(*) FILTER (is_draw) AS n_draws,
       count(*) FILTER (received_at > played_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM result_reports) GROUP BY ALL
"""

PLAYING_SESSIONS = """
WITH paused AS (
    SELECT *, played_at > lag(played_at) OVER (PARTITION BY tournament_id ORDER BY played_at) + INTERVAL 2 HOURS
                  AS opens
    FROM match_records WHERE played_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tournament_id ORDER BY played_at) AS session_no FROM paused
)
SELECT tournament_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS n_matches
FROM numbered GROUP BY tournament_id, session_no
"""
