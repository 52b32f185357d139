"""Jobs that query and update restaurant menus.

Processed requests are recorded in the store's ``menu_ledger`` so that each is applied only once. Rejected
requests are also copied to ``refused_menu_requests`` with the rejection reason.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators import menus
from matchloom.scratch import materialize_with_metrics
from matchloom.sources.store import Append, Replace, Store, Upsert, read_current_tables


def list_menu_items(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return all menu items with their restaurant name."""
    return menus.with_restaurant_name(
        *read_current_tables(spark, source, store, "menu_items", "restaurants")
    )


def find_rows(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Look up menu items by name for each find request.

    A request may be limited to one restaurant. The outcome is ``NONE``, ``ONE`` or ``MANY``, with the price and
    restaurant of the matching item with the lowest id.
    """
    return menus.find_items(
        *read_current_tables(
            spark, source, store, "restaurants", "menu_items", "menu_requests"
        )
    )


def compare_dish_prices(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compare prices across restaurants by dish name and identify the cheapest restaurant.

    Prices are stored as strings. Only those formatted like ``$7.50`` or ``12`` are compared; ``n_priced`` counts them.
    """
    return menus.compare_dish_prices(
        *read_current_tables(spark, source, store, "restaurants", "menu_items")
    )


def insert_rows(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Insert the requested items, creating restaurants where requested, and return each request's outcome.

    The outcome is ``ADDED``, ``ADDED_WITH_RESTAURANT`` or ``UNKNOWN_RESTAURANT``. New ids are assigned in ``seq``
    order, continuing from the maximum stored id.
    """
    table_store, items, requests = _open(spark, source, store)
    _apply_requests(
        table_store,
        menus.validate_additions(table_store.read("restaurants"), items, requests),
    )
    outcomes = (
        _get_request_outcomes(table_store)
        .filter("verb = 'add'")
        .selectExpr(
            "seq",
            "coalesce(reason, if(opens_restaurant, 'ADDED_WITH_RESTAURANT', 'ADDED')) AS outcome",
            "item_id",
            "if(reason IS NULL, restaurant_id, NULL) AS restaurant_id",
            "name",
            "price",
        )
    )
    enriched_outcomes = menus.with_restaurant_name(
        outcomes, table_store.read("restaurants")
    )
    return enriched_outcomes.select(
        "seq", "outcome", "item_id", "restaurant_id", "restaurant_name", "name", "price"
    )


def update_rows(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Apply price updates and return all items, with the request that last set each price.

    An out-of-order request is ignored if a newer one has already been applied to the same item.
    """
    table_store, items, requests = _open(spark, source, store)
    _apply_requests(table_store, menus.validate_price_changes(items, requests))
    latest_updates = menus.latest_prices(table_store.read("menu_ledger")).drop(
        "new_price"
    )
    return table_store.read("menu_items").join(latest_updates, "item_id", "left")


def delete_rows(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Delete each item that a request uniquely identifies, and return the remaining items.

    A request whose name matches multiple items deletes nothing and is rejected as ``AMBIGUOUS``.
    """
    table_store, items, requests = _open(spark, source, store)
    _apply_requests(table_store, menus.validate_deletions(items, requests))
    return table_store.read("menu_items")


def apply_menu_requests(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Apply inserts, price updates and deletes in one batch, and return the items with their change type.

    ``change_kind`` is ``ADDED``, ``REPRICED`` or ``KEPT``. All requests are evaluated against the pre-batch
    snapshot, and a delete takes precedence over a price update for the same item.
    """
    table_store, items, requests = _open(spark, source, store)
    _apply_requests(
        table_store,
        menus.validate_additions(table_store.read("restaurants"), items, requests),
        menus.validate_price_changes(items, requests),
        menus.validate_deletions(items, requests),
        menus.reject_unknown_verbs(requests),
    )
    changes = menus.classify_changes(_get_request_outcomes(table_store))
    return (
        table_store.read("menu_items")
        .join(changes, "item_id", "left")
        .fillna("KEPT", ["change_kind"])
    )


def _open(
    spark: SparkSession, source: str, store: str | None
) -> tuple[Store, DataFrame, DataFrame]:
    """Open the store and return it with its menu items and unprocessed requests."""
    table_store = Store(spark, store, source)
    return (
        table_store,
        table_store.read("menu_items"),
        table_store.unseen(table_store.read("menu_requests"), "menu_ledger", ["seq"]),
    )


def _get_request_outcomes(tables: Store) -> DataFrame:
    """Return the ledger entries for the source's requests, excluding other batches."""
    return tables.read("menu_ledger", among=tables.read("menu_requests").select("seq"))


def _apply_requests(tables: Store, *validation_results: DataFrame) -> None:
    """Apply validated requests to the store. Only deletes require a full rewrite of the stored items."""
    validated, metrics = materialize_with_metrics(
        reduce(DataFrame.unionByName, validation_results),
        additions="count_if(verb = 'add')",
        deletions="count_if(verb = 'delete' AND reason IS NULL)",
    )
    items = tables.read("menu_items")
    inserts = menus.filter_accepted(validated, "add")
    prices = (
        menus.drop_stale_price_changes(validated, tables.read("menu_ledger"))
        if "menu_ledger" in tables
        else validated
    )
    changes = {
        "menu_ledger": Append(validated),
        "refused_menu_requests": Append(
            validated.filter("reason IS NOT NULL").drop("opens_restaurant")
        ),
    }
    if metrics["deletions"] or "menu_items" not in tables:
        remaining_items = items.join(
            menus.filter_accepted(validated, "delete").select("item_id").distinct(),
            "item_id",
            "left_anti",
        )
        changes["menu_items"] = Replace(
            menus.apply_price_changes(remaining_items, prices).union(
                inserts.select(items.columns)
            )
        )
    else:
        upserts = menus.apply_price_changes(items, prices, "inner").union(
            inserts.select(items.columns)
        )
        changes["menu_items"] = Upsert(upserts, ["item_id"])
    if metrics["additions"]:
        new_restaurants = inserts.filter("opens_restaurant").selectExpr(
            "restaurant_id", "restaurant_name AS name"
        )
        changes["restaurants"] = Append(new_restaurants)
    tables.write(**changes)
