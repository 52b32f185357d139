"""Batch processing of requests to add, find, reprice and delete restaurant menu items.

Requests are validated against the pre-batch state of the tables. Verbs and names must match exactly.
The ``validate_*`` functions return each distinct request with a ``reason``, which is null if it is accepted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from matchloom.functions.expressions import exprs
from matchloom.functions.text import parse_price_cents
from matchloom.operators.registration import assign_ids
from matchloom.operators.skew import join_lookup
from matchloom.scratch import materialize

VERBS = ("add", "find", "set_price", "delete")


def with_restaurant_name(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add ``restaurant_name``, which is null if the row's restaurant is null or unknown."""
    restaurant_names = restaurants.withColumnRenamed("name", "restaurant_name")
    return join_lookup(df, restaurant_names, ["restaurant_id"]).select(
        *df.columns, "restaurant_name"
    )


def find_items(
    restaurants: DataFrame, items: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the match count for each ``find`` request, plus the lowest-id match and its restaurant."""
    matched = _match_names(items, _filter_by_verb(requests, "find")).select(
        "seq", "n_found", "item_id"
    )
    return with_restaurant_name(
        join_lookup(matched, items, ["item_id"]), restaurants
    ).selectExpr(
        "seq",
        "CASE n_found WHEN 0 THEN 'NONE' WHEN 1 THEN 'ONE' ELSE 'MANY' END AS outcome",
        "n_found",
        "item_id",
        "price",
        "restaurant_name",
    )


def validate_additions(
    restaurants: DataFrame, items: DataFrame, requests: DataFrame
) -> DataFrame:
    """Validate ``add`` requests and assign ids to the accepted ones.

    A request with a restaurant name but no restaurant id creates one, flagged by ``opens_restaurant``.
    """
    existing_restaurants = restaurants.selectExpr("restaurant_id", "true AS listed")
    validated = materialize(
        join_lookup(
            _filter_by_verb(requests, "add"), existing_restaurants, ["restaurant_id"]
        )
        .selectExpr(
            "*",
            "restaurant_id IS NULL AND restaurant_name IS NOT NULL AS opens_restaurant",
        )
        .selectExpr(
            "* EXCEPT (listed)",
            "if(listed OR opens_restaurant, NULL, 'UNKNOWN_RESTAURANT') AS reason",
        )
    )
    new_item_ids = assign_ids(
        validated.filter("reason IS NULL").select("seq"), items, "item_id"
    )
    new_restaurant_ids = assign_ids(
        validated.filter("opens_restaurant").select("seq"), restaurants, "restaurant_id"
    )
    return (
        validated.drop("item_id")
        .join(new_item_ids, "seq", "left")
        .join(
            new_restaurant_ids.withColumnRenamed("restaurant_id", "opened_id"),
            "seq",
            "left",
        )
        .withColumn("restaurant_id", coalesce("restaurant_id", "opened_id"))
        .select(*requests.columns, "opens_restaurant", "reason")
    )


def validate_price_changes(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate that each ``set_price`` request references an existing item."""
    joined = join_lookup(
        _filter_by_verb(requests, "set_price"),
        items.selectExpr("item_id", "true AS listed"),
        ["item_id"],
    )
    return _with_reason(joined, requests, "if(listed, NULL, 'UNKNOWN_ITEM')")


def validate_deletions(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate that each ``delete`` request matches exactly one item by name, and fill in that item's id."""
    matched = _match_names(items, _filter_by_verb(requests, "delete"))
    resolved = matched.withColumn("item_id", expr("if(n_found = 1, item_id, NULL)"))
    return _with_reason(
        resolved,
        requests,
        "CASE WHEN n_found = 0 THEN 'NO_MATCH' WHEN n_found > 1 THEN 'AMBIGUOUS' END",
    )


def reject_unknown_verbs(requests: DataFrame) -> DataFrame:
    """Reject requests whose verb is null or not in ``VERBS``."""
    invalid_requests = requests.filter(
        f"verb IS NULL OR verb NOT IN {VERBS}"
    ).dropDuplicates(["seq"])
    return _with_reason(invalid_requests, requests, "'UNKNOWN_VERB'")


def filter_accepted(validated: DataFrame, verb: str) -> DataFrame:
    """Return the accepted requests with the given verb."""
    return validated.filter(validated.reason.isNull() & (validated.verb == verb))


def latest_prices(validated: DataFrame) -> DataFrame:
    """Return ``new_price`` and ``applied_seq`` from the latest accepted price change for each item."""
    aggregations = exprs("max_by(price, seq) AS new_price", "max(seq) AS applied_seq")
    return filter_accepted(validated, "set_price").groupBy("item_id").agg(*aggregations)


def drop_stale_price_changes(validated: DataFrame, history: DataFrame) -> DataFrame:
    """Return accepted price changes, excluding late arrivals superseded by an already applied request."""
    with_applied_seq = join_lookup(
        filter_accepted(validated, "set_price"), latest_prices(history), ["item_id"]
    )
    return with_applied_seq.filter("applied_seq IS NULL OR seq > applied_seq").select(
        validated.columns
    )


def apply_price_changes(
    items: DataFrame, validated: DataFrame, how: str = "left"
) -> DataFrame:
    """Return the items with updated prices. An ``inner`` join returns only the repriced items."""
    joined = items.join(latest_prices(validated), "item_id", how)
    return joined.withColumn(
        "price", expr("if(applied_seq IS NULL, price, new_price)")
    ).select(items.columns)


def classify_changes(validated: DataFrame) -> DataFrame:
    """Label each added or repriced item as ``ADDED`` or ``REPRICED``, with ``ADDED`` taking precedence."""
    changes = validated.filter("reason IS NULL AND verb IN ('add', 'set_price')")
    return changes.groupBy("item_id").agg(
        *exprs("if(any(verb = 'add'), 'ADDED', 'REPRICED') AS change_kind")
    )


def compare_dish_prices(restaurants: DataFrame, items: DataFrame) -> DataFrame:
    """Return the range of parseable prices and the cheapest item for each dish name."""
    price_stats = (
        items.filter("name IS NOT NULL")
        .withColumn("cents", parse_price_cents("price"))
        .groupBy("name")
        .agg(
            *exprs(
                "count(*) AS n_items",
                "count(cents) AS n_priced",
                "min(cents) AS min_cents",
                "max(cents) AS max_cents",
                "min(struct(cents, item_id, restaurant_id)) FILTER (WHERE cents IS NOT NULL) AS cheapest",
            )
        )
        .selectExpr(
            "* EXCEPT (cheapest)",
            "cheapest.item_id AS cheapest_item_id",
            "cheapest.restaurant_id",
        )
    )
    enriched = with_restaurant_name(price_stats, restaurants).drop("restaurant_id")
    return enriched.withColumnRenamed("restaurant_name", "cheapest_restaurant")


def _filter_by_verb(requests: DataFrame, verb: str) -> DataFrame:
    return requests.filter(requests.verb == verb).dropDuplicates(["seq"])


def _with_reason(df: DataFrame, requests: DataFrame, reason_expr: str) -> DataFrame:
    return df.selectExpr(
        *requests.columns, "false AS opens_restaurant", f"{reason_expr} AS reason"
    )


def _match_names(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``n_found`` and the lowest ``item_id`` matching the request's name, scoped to its restaurant if set.

    Items are pre-aggregated by name to avoid join fan-out on common dish names.
    """
    join_keys = ["name", "anywhere", "scope"]
    scope_expr = "if(anywhere, 0, restaurant_id) AS scope"
    name_lookup = (
        items.selectExpr("*", "explode(array(true, false)) AS anywhere")
        .selectExpr("*", scope_expr)
        .groupBy(join_keys)
        .agg(*exprs("count(*) AS n_found", "min(item_id) AS item_id"))
    )
    keyed_requests = (
        requests.drop("item_id")
        .selectExpr("*", "restaurant_id IS NULL AS anywhere")
        .selectExpr("*", scope_expr)
    )
    return join_lookup(keyed_requests, name_lookup, join_keys).fillna(0, ["n_found"])
