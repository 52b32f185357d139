"""DuckDB reference queries for the menu jobs."""

_REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT * FROM menu_requests
), found AS (
    SELECT seq, verb, count(i.item_id) AS n_found, min(i.item_id) AS item_id
    FROM requests r
    LEFT JOIN menu_items i ON i.name = r.name AND (r.restaurant_id IS NULL OR i.restaurant_id = r.restaurant_id)
    WHERE verb IN ('find', 'delete') GROUP BY ALL
), deleted AS (
    SELECT item_id FROM found WHERE verb = 'delete' AND n_found = 1
), repriced AS (
    SELECT i.* REPLACE (if(seq IS NULL, i.price, r.price) AS price), seq AS applied_seq
    FROM menu_items i LEFT JOIN requests r ON r.item_id = i.item_id AND verb = 'set_price'
    QUALIFY row_number() OVER (PARTITION BY i.item_id ORDER BY seq DESC) = 1
), added AS (
    SELECT seq, r.name, description, course, price, r.restaurant_id IS NULL AS opens,
           (SELECT coalesce(max(item_id), 0) FROM menu_items) + row_number() OVER (ORDER BY seq) AS item_id,
           coalesce(r.restaurant_id, (SELECT coalesce(max(restaurant_id), 0) FROM restaurants)
                                     + count(*) FILTER (opens) OVER (ORDER BY seq)) AS restaurant_id,
           if(opens, restaurant_name, s.name) AS restaurant_name
    FROM requests r LEFT JOIN restaurants s ON s.restaurant_id = r.restaurant_id
    WHERE verb = 'add' AND (s.restaurant_id IS NOT NULL OR r.restaurant_id IS NULL AND restaurant_name IS NOT NULL)
)"""

LISTED_ITEMS = """
SELECT i.*, r.name AS restaurant_name FROM menu_items i LEFT JOIN restaurants r USING (restaurant_id)
"""

FOUND_ITEMS = f"""
WITH {_REQUESTS_CTE}
SELECT seq, ['NONE', 'ONE', 'MANY'][least(n_found, 2) + 1] AS outcome, n_found, item_id, price, restaurant_name
FROM found LEFT JOIN ({LISTED_ITEMS}) USING (item_id) WHERE verb = 'find'
"""

DISH_PRICES = rf"""
WITH priced AS (
    SELECT *, (if(regexp_full_match(trim(price, ' '), '\$?[0-9]{{1,9}}(\.[0-9][0-9])?'), trim(price, ' $'), NULL)
               ::DECIMAL(18, 2) * 100)::BIGINT AS cents
    FROM ({LISTED_ITEMS}) WHERE name IS NOT NULL
)
SELECT name, count(*) AS n_items, count(cents) AS n_priced, min(cents) AS min_cents, max(cents) AS max_cents,
       first(item_id ORDER BY cents, item_id) FILTER (cents IS NOT NULL) AS cheapest_item_id,
       first(restaurant_name ORDER BY cents, item_id) FILTER (cents IS NOT NULL) AS cheapest_restaurant
FROM priced GROUP BY name
"""

ADDITION_OUTCOMES = f"""
WITH {_REQUESTS_CTE}
SELECT seq, CASE opens WHEN true THEN 'ADDED_WITH_RESTAURANT' WHEN false THEN 'ADDED' ELSE 'UNKNOWN_RESTAURANT' END
           AS outcome,
       a.item_id, a.restaurant_id, a.restaurant_name, r.name, r.price
FROM requests r LEFT JOIN added a USING (seq) WHERE verb = 'add'
"""

REPRICED_ITEMS = f"WITH {_REQUESTS_CTE} SELECT * FROM repriced"

REMAINING_ITEMS = (
    f"WITH {_REQUESTS_CTE} SELECT * FROM menu_items ANTI JOIN deleted USING (item_id)"
)

MERGED_ITEMS = f"""
WITH {_REQUESTS_CTE}
SELECT * EXCLUDE (applied_seq), if(applied_seq IS NULL, 'KEPT', 'REPRICED') AS change_kind
FROM repriced ANTI JOIN deleted USING (item_id)
UNION ALL SELECT item_id, name, description, course, price, restaurant_id, 'ADDED' FROM added
"""
