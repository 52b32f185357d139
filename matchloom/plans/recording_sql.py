"""DuckDB SQL equivalents of the recording jobs."""

from matchloom.plans.shared_sql import (
    VALIDATED_REPORTS_CTE,
    RECORDS_CTE,
    build_records_cte,
)

REGISTERED_PLAYERS = """
SELECT *, false AS is_new FROM players
UNION ALL
SELECT tournament_id,
       (SELECT coalesce(max(player_id), 0) FROM players p WHERE p.tournament_id = e.tournament_id)
           + row_number() OVER (PARTITION BY tournament_id ORDER BY seq),
       name, false, member_id, true
FROM (SELECT DISTINCT * FROM entries) e
"""

RECORDED_MATCHES = f"WITH {VALIDATED_REPORTS_CTE} SELECT * FROM all_matches"

GRANTED_BYES = f"""
WITH {VALIDATED_REPORTS_CTE}, requests AS (
    SELECT tournament_id, winner_id AS player_id, max(seq) FILTER (reason IS NULL) AS granted_seq,
           count(reason) AS refused
    FROM judged WHERE loser_id IS NULL GROUP BY ALL
), byes AS (
    SELECT tournament_id, winner_id AS player_id, count(*) AS n FROM all_matches WHERE loser_id IS NULL GROUP BY ALL
)
SELECT tournament_id, player_id, if(granted_seq IS NULL, had_bye, true) AS had_bye, granted_seq,
       coalesce(refused, 0) AS refused_requests, coalesce(n, 0) AS recorded_byes
FROM players LEFT JOIN requests USING (tournament_id, player_id) LEFT JOIN byes USING (tournament_id, player_id)
"""

REJECTED_REPORTS = f"""
WITH {VALIDATED_REPORTS_CTE}
SELECT tournament_id, seq, winner_id, loser_id, received_at, reason FROM judged WHERE reason IS NOT NULL
"""

RANK_MOVES = f"""
WITH {VALIDATED_REPORTS_CTE}, {RECORDS_CTE}, {build_records_cte("players", "all_matches", "merged")}
SELECT tournament_id, player_id, o.wins AS old_wins, o.matches AS old_matches,
       rank() OVER (PARTITION BY tournament_id ORDER BY o.wins DESC) AS old_win_rank, n.wins, n.matches,
       rank() OVER (PARTITION BY tournament_id ORDER BY n.wins DESC) AS win_rank
FROM records o JOIN merged n USING (tournament_id, player_id)
QUALIFY o.wins <> n.wins OR o.matches <> n.matches OR old_win_rank <> win_rank
"""

SETTLED_BOARDS = """
WITH boards AS (SELECT DISTINCT tournament_id, board, id1, id2 FROM proposed_pairs), seats AS (
    SELECT *, count(*) OVER (PARTITION BY tournament_id, id) AS n_seats
    FROM (SELECT DISTINCT *, unnest([id1, id2]) AS id FROM boards)
), judged AS (
    SELECT s.tournament_id, board, id1, id2,
           bool_and(player_id IS NOT NULL AND n_seats = 1 AND (id1 = id2 AND had_bye) IS NOT TRUE) AS sound
    FROM seats s LEFT JOIN players p ON p.tournament_id = s.tournament_id AND player_id = id GROUP BY ALL
), answered AS (
    SELECT b.tournament_id, board, count(seq) AS n_reports,
           CASE WHEN NOT bool_and(sound) THEN 'BAD_BOARD' WHEN count(seq) = 0 THEN 'MISSING'
                WHEN count(DISTINCT if(drawn, 'draw', winner_id::VARCHAR)) > 1 THEN 'DISPUTED'
                ELSE 'RECORDED' END AS outcome,
           if(outcome = 'RECORDED', arg_min({winner_id: winner_id, loser_id: loser_id, is_draw: drawn}, seq), NULL) AS m
    FROM judged b
    LEFT JOIN (SELECT DISTINCT *, is_draw IS TRUE AND loser_id IS NOT NULL AS drawn FROM result_reports) r
      ON r.tournament_id = b.tournament_id AND sound AND winner_id IN (id1, id2)
     AND if(id1 = id2, loser_id IS NULL, loser_id IN (id1, id2) AND loser_id <> winner_id)
    GROUP BY 1, 2
)
SELECT tournament_id, board, outcome, n_reports,
       if(m IS NULL, NULL, count(m) OVER (PARTITION BY tournament_id ORDER BY board))
           + (SELECT coalesce(max(match_id), 0) FROM match_records WHERE tournament_id = a.tournament_id) AS match_id,
       m.winner_id, m.loser_id, m.is_draw
FROM answered a
"""
