"""Brute-force DuckDB reference queries for the corpus jobs, intended for samples of the tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEMPLATE = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')"
_TEXT_EXPR = "coalesce(text, '')"
_WORDS_TEMPLATE = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

# Requires two preceding CTEs: ``ids(id)`` with the nodes, and ``links(one, other)`` with edges in both directions.
_COMPONENTS_CTE = """
    reachable(id, other) AS (
        SELECT id, id FROM ids
        UNION
        SELECT id, links.other FROM reachable JOIN links ON links.one = reachable.other
    ),
    components AS (
        SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE one = id) AS n_links
        FROM reachable GROUP BY id
    )
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
parsed AS (
    SELECT page_id, url, {_LOWER_TEMPLATE.format("parts.host")} AS host, parts.path AS path
    FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages)
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict, url
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS_TEMPLATE.format(_TEXT_EXPR)} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, md5(string_agg(word, ' ') OVER ahead) AS digest FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY digest) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_TEMPLATE.format(_LOWER_TEMPLATE.format(_TEXT_EXPR))} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
ids AS (SELECT doc_id AS id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN ids a ON a.id = one JOIN ids b ON b.id = other
    WHERE 100 * n >= 90 * (a.size + b.size - n)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM ids JOIN components USING (id)
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM ids
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""

EQUAL_DOCUMENTS = f"""
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWER_TEMPLATE.format(_TEXT_EXPR)}) AS text_sha256 FROM documents)
WINDOW equals AS (PARTITION BY text_sha256)
"""
