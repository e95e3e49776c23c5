"""Responses of the order API, polled every few seconds per feed.

A poll counts when its HTTP status is 200 and its body is a JSON object
holding a non-empty ``orders`` array, newest order last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _orders(body: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(body), "$.orders", "array<variant>")


def _field(order: Column, key: str, kind: str) -> Column:
    """A field of one order; null when absent or of the wrong JSON type."""
    k = F.schema_of_variant(F.variant_get(order, f"$.{key}", "variant"))
    if kind == "bigint":
        ok = k.isin(*_INTEGRAL)
    else:
        ok = k == F.lit("STRING")
    return F.when(ok, F.try_variant_get(order, f"$.{key}", kind))


def accepted_polls(polls: DataFrame) -> DataFrame:
    """Successful polls with their orders array (at least one element)."""
    arr = _orders(F.col("body"))
    return polls.where(F.col("http_status") == 200).select(
        "feed_id", "poll_seq", "polled_at", arr.alias("orders")
    ).where(F.coalesce(F.size("orders") > 0, F.lit(False)))


def latest_order_per_poll(polls: DataFrame) -> DataFrame:
    """The newest (last) order of every successful poll."""
    last = F.try_element_at(F.col("orders"), F.lit(-1))
    return accepted_polls(polls).select(
        "feed_id",
        "poll_seq",
        "polled_at",
        _field(last, "Order_Item_Id", "bigint").alias("order_item_id"),
        _field(last, "Order_Id", "bigint").alias("order_id"),
        _field(last, "Order_Status", "string").alias("order_status"),
    )


def all_orders_per_poll(polls: DataFrame) -> DataFrame:
    """Every order of every successful poll, with its 1-based position."""
    exploded = accepted_polls(polls).select("feed_id", "poll_seq", F.posexplode("orders").alias("pos", "o"))
    return exploded.select(
        "feed_id",
        "poll_seq",
        (F.col("pos") + 1).cast("int").alias("position"),
        _field(F.col("o"), "Order_Item_Id", "bigint").alias("order_item_id"),
        _field(F.col("o"), "Order_Id", "bigint").alias("order_id"),
    )


def shown_items(polls: DataFrame) -> DataFrame:
    """Every poll with its time, the item id it shows (null when it shows none)
    and that order's record as JSON, in one pass over the polls."""
    last = F.try_element_at(_orders(F.col("body")), F.lit(-1))
    shown = F.when(F.col("http_status") == 200, _field(last, "Order_Item_Id", "bigint"))
    return polls.select(
        "feed_id", "poll_seq", "polled_at", shown.alias("shown"), F.when(shown.isNotNull(), F.to_json(last)).alias("record"))
