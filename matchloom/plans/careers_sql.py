"""DuckDB reference queries for the season and career jobs."""

from matchloom.plans.shared_sql import FIELDS_CTE, GAMES_CTE, PLAY_MONTH_EXPR

SEASON_ROLLUP = f"""
WITH labelled AS (
    SELECT m.*, coalesce(discipline, 'unknown') AS d, coalesce({PLAY_MONTH_EXPR}, 'unknown') AS m,
           unnest(['both', 'discipline', 'month', 'total']) AS grain
    FROM match_records m LEFT JOIN tournaments USING (tournament_id)
)
SELECT grain, if(grain IN ('both', 'discipline'), d, 'all') AS discipline,
       if(grain IN ('both', 'month'), m, 'all') AS play_month, count(*) AS n_matches,
       count(winner_id) FILTER (loser_id IS NULL) AS n_byes, count(*) FILTER (is_draw) AS n_draws,
       count(DISTINCT tournament_id) AS n_tournaments
FROM labelled GROUP BY ALL
"""

SEASON_LEADERBOARDS = f"""
WITH counted AS (
    SELECT coalesce(discipline, 'unknown') AS discipline, {PLAY_MONTH_EXPR} AS play_month, member_id, count(*) AS wins
    FROM match_records m
    JOIN players p ON p.tournament_id = m.tournament_id AND player_id = winner_id
    LEFT JOIN tournaments t ON t.tournament_id = m.tournament_id
    WHERE played_at IS NOT NULL AND is_draw IS NOT TRUE AND member_id IS NOT NULL
    GROUP BY ALL
)
SELECT discipline, play_month,
       row_number() OVER (PARTITION BY discipline, play_month ORDER BY wins DESC, member_id) AS place, member_id, wins
FROM counted QUALIFY place <= 10
"""

CAREER_RECORDS = f"""
WITH {FIELDS_CTE}
SELECT r.member_id, count(DISTINCT tournament_id) AS n_tournaments, sum(r.wins)::BIGINT AS wins,
       sum(r.draws)::BIGINT AS draws, sum(r.matches)::BIGINT AS matches, count(c.wins) AS titles
FROM records r LEFT JOIN champions c USING (tournament_id, player_id)
WHERE r.member_id IS NOT NULL GROUP BY ALL
"""

HEAD_TO_HEAD_RECORDS = f"""
WITH {GAMES_CTE}
SELECT least(winner, loser) AS member_lo, greatest(winner, loser) AS member_hi, count(*) AS n_games,
       count(*) FILTER (is_draw IS NOT TRUE AND winner < loser) AS lo_wins,
       count(*) FILTER (is_draw IS NOT TRUE AND winner > loser) AS hi_wins,
       count(*) FILTER (is_draw) AS draws, max(played_at) AS last_played_at
FROM games GROUP BY ALL
"""

WIN_STREAKS = f"""
WITH {GAMES_CTE}, sides AS (
    SELECT tournament_id, match_id, played_at, unnest([winner, loser]) AS member_id,
           unnest([is_draw IS NOT TRUE, false]) AS won
    FROM games WHERE played_at IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY played_at, tournament_id, match_id) AS n FROM sides
), streaks AS (
    SELECT *, n - max(if(won, 0, n)) OVER (PARTITION BY member_id ORDER BY n) AS streak FROM numbered
), totals AS (
    SELECT member_id, count(*) AS n_games, max(streak) AS longest_streak, arg_max(streak, n) AS current_streak,
           first(n - streak + 1 ORDER BY streak DESC, n) FILTER (won) AS n
    FROM streaks GROUP BY member_id
)
SELECT member_id, n_games, longest_streak, played_at AS streak_started_at, current_streak
FROM totals LEFT JOIN numbered USING (member_id, n)
"""
