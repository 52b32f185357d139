"""DuckDB common table expressions (CTEs) shared by the jobs' SQL queries."""


def build_records_cte(players_table: str, matches_table: str, cte_name: str) -> str:
    """Build the CTEs that add win, draw and match counts to each player row."""
    return f"""
{cte_name}_mentions AS (
    SELECT *, 0 AS side, winner_id AS player_id, loser_id AS opponent_id, is_draw IS NOT TRUE AS won
    FROM {matches_table} WHERE winner_id IS NOT NULL
    UNION ALL
    SELECT *, 1, loser_id, winner_id, false FROM {matches_table} WHERE loser_id IS NOT NULL
), {cte_name} AS (
    SELECT p.*, count(*) FILTER (won) AS wins, count(*) FILTER (is_draw) AS draws, count(side) AS matches
    FROM {players_table} p LEFT JOIN {cte_name}_mentions USING (tournament_id, player_id)
    GROUP BY ALL
)"""


RECORDS_CTE = build_records_cte("players", "match_records", "records")

FIELDS_CTE = f"""{RECORDS_CTE}, fields AS (
    SELECT tournament_id, count(*) AS n_players, min(matches) AS min_matches, max(matches) AS max_matches,
           max(wins) AS max_wins, count(*) FILTER (wins = best) AS n_leaders,
           CASE WHEN max_matches = 0 THEN 'FIRST_ROUND' WHEN min_matches < max_matches THEN 'INCOMPLETE'
                WHEN n_leaders = 1 THEN 'DECIDED' ELSE 'READY' END AS status
    FROM (SELECT *, max(wins) OVER (PARTITION BY tournament_id) AS best FROM records)
    GROUP BY tournament_id
), champions AS (
    SELECT records.* FROM records JOIN fields USING (tournament_id) WHERE status = 'DECIDED' AND wins = max_wins
)"""

VALIDATED_REPORTS_CTE = """
judged AS (
    SELECT r.*, CASE
        WHEN r.winner_id IS NULL AND r.loser_id IS NULL OR w.player_id IS DISTINCT FROM r.winner_id
          OR l.player_id IS DISTINCT FROM r.loser_id THEN 'UNKNOWN_PLAYER'
        WHEN r.loser_id IS NULL AND (
            w.had_bye OR r.seq > min(r.seq) OVER (PARTITION BY r.tournament_id, r.winner_id, r.loser_id)
        ) THEN 'ALREADY_HAD_BYE' END AS reason
    FROM (SELECT DISTINCT * FROM result_reports) r
    LEFT JOIN players w ON w.tournament_id = r.tournament_id AND w.player_id = r.winner_id
    LEFT JOIN players l ON l.tournament_id = r.tournament_id AND l.player_id = r.loser_id
), all_matches AS (
    SELECT *, false AS is_new FROM match_records
    UNION ALL
    SELECT tournament_id,
           (SELECT coalesce(max(match_id), 0) FROM match_records m WHERE m.tournament_id = j.tournament_id)
               + row_number() OVER (PARTITION BY tournament_id ORDER BY seq),
           winner_id, loser_id, is_draw IS TRUE AND loser_id IS NOT NULL, played_at, true
    FROM judged j WHERE reason IS NULL
)"""

GAMES_CTE = """
games AS (
    SELECT m.*, w.member_id AS winner, l.member_id AS loser
    FROM match_records m
    JOIN players w ON w.tournament_id = m.tournament_id AND w.player_id = m.winner_id
    JOIN players l ON l.tournament_id = m.tournament_id AND l.player_id = m.loser_id
    WHERE w.member_id <> l.member_id
)"""

PLAY_MONTH_EXPR = "strftime(played_at AT TIME ZONE 'UTC', '%Y-%m')"
