"""DuckDB reference queries for the CSV import and export jobs."""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'

PARSED_LINES = f"""
WITH split AS (
    SELECT *, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}') AS three,
           [regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 1),
            regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 2),
            regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 3)] AS raw
    FROM dump_lines WHERE line_no <> 1
), unquoted AS (
    SELECT *, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f FROM split
), checked AS (
    SELECT *, [x IS NULL OR regexp_full_match(x, '[0-9]{{1,18}}') FOR x IN f] AS is_id FROM unquoted
), judged AS (
    SELECT *, coalesce(three AND is_id[1] AND source_table = 'players' AND coalesce(f[3], 't') IN ('t', 'f'), false)
                  AS is_player,
           coalesce(three AND is_id[1] AND source_table = 'matches' AND is_id[2] AND is_id[3], false) AS is_match
    FROM checked
)
SELECT tournament_id, source_table, line_no, is_player OR is_match AS well_formed,
       if(is_player OR is_match, f[1], NULL)::BIGINT AS row_id, if(is_player, f[2], NULL) AS name,
       if(is_player, f[3] = 't', NULL) AS had_bye, if(is_match, f[2], NULL)::BIGINT AS winner_id,
       if(is_match, f[3], NULL)::BIGINT AS loser_id
FROM judged
"""

KEY_VIOLATIONS = f"""
WITH used AS (
    SELECT *, count(row_id) OVER (PARTITION BY tournament_id, source_table, row_id) AS copies
    FROM ({PARSED_LINES}) WHERE well_formed
), ids AS (
    SELECT DISTINCT tournament_id, row_id AS id FROM used WHERE source_table = 'players'
), violations AS (
    SELECT u.tournament_id, source_table, line_no, unnest([
        if(row_id IS NULL, 'NULL_KEY', NULL), if(copies > 1, 'DUPLICATE_KEY', NULL),
        if(w.id IS DISTINCT FROM winner_id, 'UNKNOWN_WINNER', NULL),
        if(l.id IS DISTINCT FROM loser_id, 'UNKNOWN_LOSER', NULL)
    ]) AS violation, row_id
    FROM used u
    LEFT JOIN ids w ON w.tournament_id = u.tournament_id AND w.id = winner_id
    LEFT JOIN ids l ON l.tournament_id = u.tournament_id AND l.id = loser_id
)
SELECT * FROM violations WHERE violation IS NOT NULL
"""

IMPORT_OUTCOMES = f"""
WITH lines AS ({PARSED_LINES}), faulty AS (
    SELECT tournament_id FROM lines WHERE NOT well_formed UNION SELECT tournament_id FROM ({KEY_VIOLATIONS})
), outcomes AS (
    SELECT tournament_id,
           CASE WHEN tournament_id IN (FROM faulty) THEN 'REFUSED'
                WHEN tournament_id IN (SELECT tournament_id FROM dump_lines) THEN 'ADMITTED'
                ELSE 'NO_EXPORT' END AS outcome
    FROM (SELECT tournament_id FROM dump_lines UNION SELECT tournament_id FROM players
          UNION SELECT tournament_id FROM match_records)
), candidates AS (
    SELECT tournament_id, source_table, true AS exported FROM lines
    UNION ALL SELECT tournament_id, 'players', false FROM players
    UNION ALL SELECT tournament_id, 'matches', false FROM match_records
)
SELECT o.tournament_id, outcome, count(*) FILTER (source_table = 'players') AS n_players,
       count(*) FILTER (source_table = 'matches') AS n_matches
FROM outcomes o LEFT JOIN candidates c ON c.tournament_id = o.tournament_id AND exported = (outcome = 'ADMITTED')
GROUP BY ALL
"""

EXPORTED_LINES = r"""
WITH refused AS (
    SELECT tournament_id FROM players WHERE player_id < 0 OR length(player_id::VARCHAR) > 18
    UNION SELECT tournament_id FROM match_records WHERE is_draw OR match_id < 0 OR length(match_id::VARCHAR) > 18
    UNION SELECT tournament_id FROM (SELECT *, unnest([winner_id, loser_id]) AS player_id FROM match_records)
          ANTI JOIN players USING (tournament_id, player_id) WHERE player_id IS NOT NULL
), lines (tournament_id, source_table, id, line_text) AS (
    SELECT tournament_id, unnest(['players', 'matches']), -1, unnest(['id,name,had_bye', 'id,winner_id,loser_id'])
    FROM (SELECT tournament_id FROM players UNION SELECT tournament_id FROM match_records)
    UNION ALL
    SELECT tournament_id, 'players', player_id, concat(
        player_id, ',', if(name = '' OR regexp_matches(name, '[,"\r\n]'), '"' || replace(name, '"', '""') || '"', name),
        ',', left(had_bye::VARCHAR, 1)
    ) FROM players
    UNION ALL
    SELECT tournament_id, 'matches', match_id, concat(match_id, ',', winner_id, ',', loser_id) FROM match_records
)
SELECT tournament_id, source_table, row_number() OVER (PARTITION BY tournament_id, source_table ORDER BY id) AS line_no,
       line_text
FROM lines ANTI JOIN refused USING (tournament_id)
"""
