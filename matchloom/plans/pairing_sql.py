"""DuckDB SQL equivalents of the pairing jobs that do not require a search."""

from matchloom.plans.shared_sql import FIELDS_CTE, RECORDS_CTE

FIRST_ROUND_PAIRINGS = """
WITH drawn AS (
    SELECT tournament_id, player_id, name, count(*) OVER (PARTITION BY tournament_id) % 2 AS odd,
           row_number() OVER by_lot AS pos, lead(player_id) OVER by_lot AS next_id,
           lead(name) OVER by_lot AS next_name
    FROM players
    WINDOW by_lot AS (PARTITION BY tournament_id ORDER BY md5(concat_ws(':', 42, tournament_id, player_id)))
)
SELECT tournament_id, 1::BIGINT AS board, player_id AS id1, name AS name1, player_id AS id2,
       'Give a Bye' AS name2, true AS is_bye
FROM drawn WHERE odd = 1 AND pos = 1
UNION ALL
SELECT tournament_id, pos // 2 + 1, player_id, name, next_id, next_name, false FROM drawn WHERE pos % 2 <> odd
"""

BYE_ELIGIBLE = (
    "SELECT tournament_id, player_id, name FROM players WHERE had_bye = false"
)

SELECT_BYES = f"""
WITH {FIELDS_CTE}, chosen AS (
    SELECT *, count(*) OVER (PARTITION BY tournament_id) AS n FROM records WHERE had_bye = false
    QUALIFY row_number() OVER (PARTITION BY tournament_id ORDER BY wins, player_id) = 1
)
SELECT tournament_id, player_id, name, wins, coalesce(n, 0) AS n_candidates
FROM fields LEFT JOIN chosen USING (tournament_id) WHERE n_players % 2 = 1
"""

BALANCE_BRACKETS = f"""
WITH {FIELDS_CTE}, byes AS ({SELECT_BYES})
SELECT r.tournament_id, r.player_id, r.wins, row_number() OVER upwards AS pos,
       if(pos % 2 = 0, lag(r.wins) OVER upwards, r.wins) AS bracket
FROM records r JOIN fields USING (tournament_id) LEFT JOIN byes USING (tournament_id)
WHERE status = 'READY' AND (n_players % 2 = 0 OR r.player_id <> byes.player_id)
WINDOW upwards AS (PARTITION BY r.tournament_id ORDER BY r.wins, r.player_id)
"""

OPEN_OPPONENTS = f"""
WITH {RECORDS_CTE}, counted AS (
    SELECT r.tournament_id, r.player_id, r.wins, count(DISTINCT o.player_id) AS met,
           count(DISTINCT o.player_id) FILTER (o.wins = r.wins) AS met_in_group
    FROM records r
    LEFT JOIN records_mentions m
      ON m.tournament_id = r.tournament_id AND m.player_id = r.player_id AND m.opponent_id <> r.player_id
    LEFT JOIN records o ON o.tournament_id = r.tournament_id AND o.player_id = m.opponent_id
    GROUP BY ALL
)
SELECT tournament_id, player_id, wins, met,
       count(*) OVER (PARTITION BY tournament_id) - 1 - met AS open_in_field,
       count(*) OVER (PARTITION BY tournament_id, wins) - 1 - met_in_group AS open_in_group
FROM counted
"""

PAIRING_QUALITY = f"""
WITH {RECORDS_CTE}, sides AS (
    SELECT *, count(*) FILTER (won) OVER (
        PARTITION BY tournament_id, player_id ORDER BY match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_wins
    FROM records_mentions
), gaps AS (
    SELECT tournament_id, w.won, w.earlier_wins - l.earlier_wins AS gap
    FROM sides w JOIN sides l USING (tournament_id, match_id)
    WHERE w.side = 0 AND l.side = 1 AND w.player_id <> l.player_id
)
SELECT tournament_id, count(*) AS n_games, count(*) FILTER (gap = 0) AS level_games, max(abs(gap)) AS max_gap,
       avg(abs(gap)) AS mean_gap, count(*) FILTER (won AND gap < 0) AS upsets
FROM gaps GROUP BY ALL
"""
