"""DuckDB reference queries for the graph jobs."""

from matchloom.plans.shared_sql import FIELDS_CTE

CIRCULAR_WINS = """
WITH beat AS (
    SELECT DISTINCT tournament_id, winner_id, loser_id FROM match_records
    WHERE is_draw IS NOT TRUE AND winner_id <> loser_id
)
SELECT a.tournament_id, a.winner_id AS id1, b.winner_id AS id2, c.winner_id AS id3
FROM beat a
JOIN beat b ON b.tournament_id = a.tournament_id AND b.winner_id = a.loser_id
JOIN beat c ON c.tournament_id = a.tournament_id AND c.winner_id = b.loser_id AND c.loser_id = a.winner_id
WHERE a.winner_id < least(b.winner_id, c.winner_id)
"""

_LINKS_CTE = """
links AS (
    SELECT m.* FROM match_records m
    JOIN players w ON w.tournament_id = m.tournament_id AND w.player_id = m.winner_id
    JOIN players l ON l.tournament_id = m.tournament_id AND l.player_id = m.loser_id
)"""

MEETING_COMPONENTS = f"""
WITH RECURSIVE {_LINKS_CTE}, both_ways AS (
    SELECT tournament_id, winner_id AS here, loser_id AS there FROM links
    UNION SELECT tournament_id, loser_id, winner_id FROM links
), labels (tournament_id, player_id, component_id) USING KEY (tournament_id, player_id) AS (
    SELECT tournament_id, player_id, player_id FROM players
    UNION ALL
    SELECT e.tournament_id, e.there, min(changed.component_id)
    FROM labels changed
    JOIN both_ways e ON e.tournament_id = changed.tournament_id AND e.here = changed.player_id
    JOIN recurring.labels known ON known.tournament_id = e.tournament_id AND known.player_id = e.there
    WHERE changed.component_id < known.component_id
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY tournament_id, component_id) AS component_size FROM labels
"""

VICTORY_CHAINS = f"""
WITH RECURSIVE {FIELDS_CTE}, {_LINKS_CTE},
reached (tournament_id, player_id, hops, leader_id) USING KEY (tournament_id, player_id) AS (
    SELECT tournament_id, player_id, 0::BIGINT, player_id
    FROM records JOIN fields USING (tournament_id) WHERE wins = max_wins AND wins > 0
    UNION ALL
    SELECT e.tournament_id, e.loser_id, min(frontier.hops) + 1, min(frontier.leader_id)
    FROM reached frontier
    JOIN links e ON e.tournament_id = frontier.tournament_id AND e.winner_id = frontier.player_id
    ANTI JOIN recurring.reached known ON known.tournament_id = e.tournament_id AND known.player_id = e.loser_id
    WHERE is_draw IS NOT TRUE
    GROUP BY ALL
)
SELECT tournament_id, player_id, hops, leader_id FROM players LEFT JOIN reached USING (tournament_id, player_id)
"""
