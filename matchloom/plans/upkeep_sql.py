"""DuckDB SQL equivalents of the maintenance jobs."""

from matchloom.plans.shared_sql import FIELDS_CTE, RECORDS_CTE

RELATION_COUNTS = f"""
WITH {RECORDS_CTE}, filled (relation_name, n_rows, total_wins, total_matches) AS (
    SELECT 'players', count(*), 0, 0 FROM players
    UNION ALL SELECT 'match_records', count(*), 0, 0 FROM match_records
    UNION ALL SELECT 'num_wins', count(*), sum(wins), 0 FROM records
    UNION ALL SELECT 'num_matches', count(*), 0, sum(matches) FROM records
    UNION ALL SELECT 'num_matches_wins', count(*), sum(wins), sum(matches) FROM records
)
SELECT 'filled' AS stage, relation_name, n_rows, coalesce(total_wins, 0)::BIGINT AS total_wins,
       coalesce(total_matches, 0)::BIGINT AS total_matches
FROM filled
UNION ALL SELECT 'created', relation_name, 0, 0, 0 FROM filled
"""

REMAINING_MATCHES = """
SELECT * FROM match_records
WHERE tournament_id NOT IN (SELECT tournament_id FROM reset_requests WHERE wipe = 'matches')
"""

REMAINING_PLAYERS = f"""
WITH {FIELDS_CTE}
SELECT players.*, tournament_id IN (SELECT tournament_id FROM reset_requests WHERE wipe = 'players') AS delete_refused
FROM players JOIN fields USING (tournament_id) WHERE max_matches > 0 OR NOT delete_refused
"""

RESET_OUTCOMES = f"""
WITH RECURSIVE {FIELDS_CTE}, requests AS (
    SELECT *, row_number() OVER (PARTITION BY tournament_id ORDER BY seq) AS n
    FROM (SELECT DISTINCT * FROM reset_requests)
), steps (tournament_id, n, seq, wipe, outcome, rows_removed, players_left, matches_left, in_use) AS (
    SELECT tournament_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, 0::BIGINT, coalesce(n_players, 0),
           (SELECT count(*) FROM match_records m WHERE m.tournament_id = r.tournament_id), coalesce(max_matches, 0) > 0
    FROM requests r LEFT JOIN fields USING (tournament_id) WHERE n = 1
    UNION ALL
    SELECT r.tournament_id, r.n, r.seq, r.wipe,
           CASE r.wipe WHEN 'matches' THEN 'DONE' WHEN 'players' THEN if(in_use, 'REFUSED', 'DONE') ELSE 'INVALID' END,
           CASE r.wipe WHEN 'matches' THEN matches_left WHEN 'players' THEN if(in_use, 0, players_left) ELSE 0 END,
           if(r.wipe = 'players' AND NOT in_use, 0, players_left), if(r.wipe = 'matches', 0, matches_left),
           if(r.wipe = 'matches', false, in_use)
    FROM steps s JOIN requests r ON r.tournament_id = s.tournament_id AND r.n = s.n + 1
)
SELECT * EXCLUDE (n, in_use) FROM steps WHERE n > 0
"""

BYE_FLAG_FINDINGS = """
WITH counted AS (
    SELECT p.tournament_id, player_id, had_bye, count(match_id) AS n
    FROM players p
    LEFT JOIN match_records m ON m.tournament_id = p.tournament_id AND winner_id = player_id AND loser_id IS NULL
    GROUP BY ALL
)
SELECT tournament_id, player_id,
       CASE WHEN n > 0 AND had_bye IS NOT TRUE THEN 'MISSING_FLAG' WHEN n = 0 AND had_bye IS NULL THEN 'NULL_FLAG'
            WHEN n = 0 AND had_bye THEN 'FLAG_ONLY' END AS finding,
       n AS recorded_byes, had_bye AS old_had_bye, n > 0 OR had_bye IS TRUE AS new_had_bye
FROM counted WHERE finding IS NOT NULL
"""

ARCHIVE_WHEREABOUTS = f"""
WITH {FIELDS_CTE}, stored AS (
    SELECT tournament_id, true AS is_player FROM players UNION ALL SELECT tournament_id, false FROM match_records
)
SELECT tournament_id, if(player_id IS NULL, 'live', 'archive') AS kept_in, count(*) FILTER (is_player) AS n_players,
       count(*) FILTER (NOT is_player) AS n_matches, player_id AS champion_id
FROM stored LEFT JOIN champions USING (tournament_id) GROUP BY ALL
"""
