"""DuckDB SQL reference queries for the audit jobs."""

from matchloom.plans.shared_sql import RECORDS_CTE

PLAYER_NAMES = """
SELECT s.tournament_id, s.player_id, name, p.player_id IS NOT NULL AS is_registered
FROM (SELECT DISTINCT tournament_id, unnest([id1, id2]) AS player_id FROM proposed_pairs) s
LEFT JOIN players p ON p.tournament_id = s.tournament_id AND p.player_id = s.player_id
WHERE s.player_id IS NOT NULL
"""

FLAG_REMATCHES = """
SELECT DISTINCT tournament_id, board, id1, id2,
       EXISTS (FROM match_records m WHERE m.tournament_id = b.tournament_id AND winner_id = id1 AND loser_id = id2)
       OR EXISTS (FROM match_records m WHERE m.tournament_id = b.tournament_id AND winner_id = id2 AND loser_id = id1)
       AS is_rematch
FROM proposed_pairs b
"""

SHEET_FAULTS = f"""
WITH boards AS ({FLAG_REMATCHES}), by_board AS (
    SELECT b.tournament_id, count(*) AS n_boards,
           count(*) FILTER (p.player_id IS NULL OR q.player_id IS NULL) AS bad_boards,
           count(*) FILTER (is_rematch AND id1 <> id2) AS rematch_boards,
           count(*) FILTER (id1 = id2) AS bye_boards, count(*) FILTER (id1 = id2 AND p.had_bye) AS repeat_byes
    FROM boards b
    LEFT JOIN players p ON p.tournament_id = b.tournament_id AND p.player_id = id1
    LEFT JOIN players q ON q.tournament_id = b.tournament_id AND q.player_id = id2
    GROUP BY ALL
), seats AS (
    SELECT tournament_id, player_id, count(DISTINCT board) AS n
    FROM players
    LEFT JOIN (SELECT *, unnest([id1, id2]) AS player_id FROM boards) USING (tournament_id, player_id)
    GROUP BY ALL
), counted AS (
    SELECT by_board.*, count(*) FILTER (n = 0) AS unseated, count(*) FILTER (n > 1) AS double_seated,
           count(n) AS n_players
    FROM by_board LEFT JOIN seats USING (tournament_id) GROUP BY ALL
)
SELECT * EXCLUDE (n_players),
       greatest(bad_boards, rematch_boards, repeat_byes, unseated, double_seated) = 0
       AND bye_boards = n_players % 2 AS is_valid
FROM counted
"""

MATCH_FINDINGS = """
WITH checked AS (
    SELECT m.*, w.player_id AS known_winner, l.player_id AS known_loser, min(match_id) OVER (
        PARTITION BY m.tournament_id, least(winner_id, loser_id), greatest(winner_id, loser_id),
                     winner_id IS NULL, loser_id IS NULL
    ) AS first_id
    FROM match_records m
    LEFT JOIN players w ON w.tournament_id = m.tournament_id AND w.player_id = winner_id
    LEFT JOIN players l ON l.tournament_id = m.tournament_id AND l.player_id = loser_id
), findings AS (
    SELECT *, unnest([
        if(known_winner IS DISTINCT FROM winner_id, 'UNKNOWN_WINNER', NULL),
        if(known_loser IS DISTINCT FROM loser_id, 'UNKNOWN_LOSER', NULL),
        if(winner_id IS NULL, 'NO_WINNER', NULL),
        if(winner_id = loser_id, 'SELF_MATCH', NULL),
        if(winner_id <> loser_id AND first_id < match_id, 'REMATCH', NULL),
        if(winner_id IS NOT NULL AND loser_id IS NULL AND first_id < match_id, 'SECOND_BYE', NULL)
    ]) AS finding
    FROM checked
)
SELECT tournament_id, match_id, finding, winner_id, loser_id,
       if(finding IN ('REMATCH', 'SECOND_BYE'), first_id, NULL) AS first_match_id
FROM findings WHERE finding IS NOT NULL
"""

BYE_VERDICTS = f"""
WITH {RECORDS_CTE}, states AS (
    SELECT tournament_id, match_id, player_id, count(*) OVER earlier + 1 AS round_no,
           count(*) FILTER (won) OVER earlier AS wins_before,
           count(*) FILTER (loser_id IS NULL) OVER earlier AS byes_before, loser_id
    FROM records_mentions
    WINDOW earlier AS (
        PARTITION BY tournament_id, player_id ORDER BY match_id, side ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), weakest AS (
    SELECT tournament_id, round_no, min(wins_before) AS fewest_wins
    FROM (
        SELECT tournament_id, round_no, wins_before
        FROM states JOIN players USING (tournament_id, player_id) WHERE byes_before = 0
        UNION ALL
        SELECT tournament_id, matches + 1, wins
        FROM records ANTI JOIN (FROM states WHERE loser_id IS NULL) USING (tournament_id, player_id)
    )
    GROUP BY ALL
)
SELECT s.* EXCLUDE (byes_before, loser_id), fewest_wins,
       CASE WHEN p.player_id IS NULL THEN 'UNKNOWN_PLAYER' WHEN byes_before > 0 THEN 'SECOND_BYE'
            WHEN wins_before = fewest_wins THEN 'FAIR' ELSE 'NOT_WEAKEST' END AS verdict
FROM states s
LEFT JOIN weakest w ON w.tournament_id = s.tournament_id AND w.round_no = s.round_no
LEFT JOIN players p ON p.tournament_id = s.tournament_id AND p.player_id = s.player_id
WHERE loser_id IS NULL
"""

MISSING_RESULTS = f"""
WITH {RECORDS_CTE}, lagging AS (
    SELECT tournament_id, player_id, name, matches, max(matches) OVER (PARTITION BY tournament_id) - matches AS behind
    FROM records QUALIFY behind > 0
)
SELECT lagging.*, count(DISTINCT seq) AS waiting_reports
FROM lagging
LEFT JOIN (SELECT *, unnest([winner_id, loser_id]) AS player_id FROM result_reports) USING (tournament_id, player_id)
GROUP BY ALL
"""

DISPUTED_REPORTS = """
SELECT tournament_id, least(winner_id, loser_id) AS id_lo, greatest(winner_id, loser_id) AS id_hi,
       count(*) FILTER (is_draw IS NOT TRUE AND winner_id < loser_id) AS lo_wins,
       count(*) FILTER (is_draw IS NOT TRUE AND winner_id > loser_id) AS hi_wins,
       count(*) FILTER (is_draw) AS draws, sign(lo_wins) + sign(hi_wins) + sign(draws) > 1 AS is_conflict,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT DISTINCT * FROM result_reports) WHERE winner_id <> loser_id
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DUPLICATE_REGISTRATIONS = r"""
WITH plain AS (
    SELECT *, nullif(trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS plain_name FROM players
)
SELECT tournament_id, player_id, name,
       if(member_id IS NULL, NULL, nullif(min(player_id) OVER (PARTITION BY tournament_id, member_id), player_id))
           AS same_member_as,
       if(plain_name IS NULL, NULL, nullif(min(player_id) OVER (PARTITION BY tournament_id, plain_name), player_id))
           AS same_name_as
FROM plain QUALIFY coalesce(same_member_as, same_name_as) IS NOT NULL
"""
