"""DuckDB SQL equivalents of the standings jobs."""

from matchloom.plans.shared_sql import FIELDS_CTE, RECORDS_CTE

PLAYER_STANDINGS = f"""
WITH {RECORDS_CTE}
SELECT tournament_id, player_id, name, wins, matches,
       row_number() OVER (PARTITION BY tournament_id ORDER BY wins DESC, player_id) AS place
FROM records
"""

STANDINGS_WITH_DRAWS = f"""
WITH {RECORDS_CTE}
SELECT tournament_id, player_id, name, wins, draws, matches, wins + draws / 2 AS points,
       row_number() OVER (PARTITION BY tournament_id ORDER BY points DESC, player_id) AS place
FROM records
"""

TIEBREAK_STANDINGS = f"""
WITH {RECORDS_CTE}, scores AS (
    SELECT r.tournament_id, r.player_id, r.wins,
           coalesce(sum(o.wins), 0)::BIGINT AS opponent_wins,
           coalesce(sum(o.wins) FILTER (m.won), 0)::BIGINT AS beaten_wins,
           count(*) FILTER (m.won AND o.wins = r.wins) AS direct_wins
    FROM records r
    LEFT JOIN records_mentions m
      ON m.tournament_id = r.tournament_id AND m.player_id = r.player_id AND m.opponent_id <> r.player_id
    LEFT JOIN records o ON o.tournament_id = r.tournament_id AND o.player_id = m.opponent_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY tournament_id
    ORDER BY wins DESC, opponent_wins DESC, beaten_wins DESC, direct_wins DESC, player_id
) AS place
FROM scores
"""

STANDINGS_BY_ROUND = f"""
WITH {RECORDS_CTE}, scores AS (
    SELECT tournament_id, player_id, row_number() OVER so_far AS round_no, match_id,
           count(*) FILTER (won) OVER so_far AS wins
    FROM records_mentions JOIN players USING (tournament_id, player_id)
    WINDOW so_far AS (PARTITION BY tournament_id, player_id ORDER BY match_id, side)
)
SELECT *, rank() OVER (PARTITION BY tournament_id, round_no ORDER BY wins DESC) AS win_rank FROM scores
"""

PODIUM_PLACES = f"""
WITH {RECORDS_CTE}
SELECT tournament_id, player_id, name, wins,
       rank() OVER (PARTITION BY tournament_id ORDER BY wins DESC) AS win_rank,
       count(*) OVER (PARTITION BY tournament_id, wins) AS n_tied
FROM records QUALIFY wins > 0 AND win_rank <= 3
"""

CROSSTABLES = f"""
WITH {RECORDS_CTE}, placed AS (
    SELECT *, row_number() OVER (PARTITION BY tournament_id ORDER BY wins DESC, player_id) AS place FROM records
)
SELECT p.tournament_id, p.player_id, p.name, p.place, p.wins,
       string_agg(
           concat(CASE WHEN is_draw THEN 'D' WHEN loser_id IS NULL THEN 'B' WHEN side = 0 THEN 'W' ELSE 'L' END,
                  o.place),
           ' ' ORDER BY match_id, side
       ) FILTER (match_id IS NOT NULL) AS results
FROM placed p
LEFT JOIN records_mentions m ON m.tournament_id = p.tournament_id AND m.player_id = p.player_id
LEFT JOIN placed o ON o.tournament_id = p.tournament_id AND o.player_id = m.opponent_id
GROUP BY ALL
"""

APPEARANCES = f"""
WITH {RECORDS_CTE}
SELECT tournament_id, match_id, if(side = 0, 'winner', 'loser') AS side, player_id, opponent_id, won,
       is_draw IS TRUE AS is_draw
FROM records_mentions
"""

WIN_COUNTS = f"WITH {RECORDS_CTE} SELECT tournament_id, player_id, wins FROM records"

MATCH_COUNTS = (
    f"WITH {RECORDS_CTE} SELECT tournament_id, player_id, matches FROM records"
)

PLAYER_RECORDS = (
    f"WITH {RECORDS_CTE} SELECT tournament_id, player_id, wins, matches FROM records"
)

PLAYERS_WITH_WINS = f"WITH {RECORDS_CTE} SELECT tournament_id, player_id, name FROM records WHERE wins = 2"

WIN_GROUPS = f"""
WITH {FIELDS_CTE}, levels AS (SELECT tournament_id, unnest(range(max_wins + 1)) AS wins FROM fields)
SELECT tournament_id, wins,
       count(player_id) OVER (PARTITION BY tournament_id, wins ORDER BY player_id) AS place, player_id,
       count(player_id) OVER (PARTITION BY tournament_id, wins) AS n_players
FROM levels LEFT JOIN records USING (tournament_id, wins)
"""

COUNT_PLAYERS = """
SELECT tournament_id, count(player_id) AS n_players
FROM tournaments FULL JOIN players USING (tournament_id) GROUP BY ALL
"""

ROUND_STATUS = f"""
WITH {FIELDS_CTE}
SELECT tournament_id, status, n_players, min_matches, max_matches, max_wins, n_leaders FROM fields
UNION ALL
SELECT tournament_id, 'FIRST_ROUND', 0, 0, 0, 0, 0 FROM tournaments ANTI JOIN fields USING (tournament_id)
"""

OUTRIGHT_WINNERS = f"WITH {FIELDS_CTE} SELECT tournament_id, player_id, name, wins, matches FROM champions"
