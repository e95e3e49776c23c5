"""The star view, an order-grain view, and the measures defined on them.

Measures aggregate *weighted* rows: every row carries ``lines`` (how many
order-item rows of the star view it stands for), ``revenue`` (their summed
sales) and ``profit`` (their summed order profit). The star view itself has
one line per row. The order-grain view pre-aggregates the order-item fact per
order before the large join to order attributes, so reports that slice by
order-level attributes shuffle one row per order instead of one per line.
Both views give identical measures. Shares are fractions; a zero denominator
gives null rather than an error.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.operators.relational import lookup

CANCELLED_STATUS = "CANCELED"
IN_FULL_STATUSES = ("COMPLETE", "CLOSED")

Marts = Mapping[str, DataFrame]


#: Attributes of an order by the mart that holds them: (mart, key of the order, key of the mart, attributes).
ORDER_LOOKUPS = [
    ("dim_date", "order_date_key", "date_key", {"order_date": "full_date"}),
    ("dim_customer", "customer_key", "customer_key", {"customer_segment": "customer_segment", "customer_country": "customer_country"}),
    ("dim_order_geography", "order_geography_key", "order_geography_key",
     {"market": "market", "order_region": "order_region", "order_country": "order_country"}),
    ("dim_shipping_mode", "shipping_mode_key", "shipping_mode_key", {"shipping_mode": "shipping_mode"}),
    ("dim_order_status", "order_status_key", "order_status_key", {"order_status": "order_status"}),
    ("dim_delivery_status", "delivery_status_key", "delivery_status_key", {"delivery_status": "delivery_status"}),
    ("dim_payment", "payment_key", "payment_key", {"payment_type": "type"}),
    ("fact_shipping_performance", "order_key", "order_key", {
        n: n for n in ("days_for_shipping_real", "days_for_shipment_scheduled", "delay_between_real_scheduled", "late_delivery_risk")}),
]


def order_attributes(marts: Marts, wanted: Collection[str] | None = None) -> DataFrame:
    """One row per stored order with its ids and the ``wanted`` attributes, by default all.

    Only marts that hold a wanted attribute are joined. All per-order tables
    are joined here, so the order-item fact meets them in a single join keyed
    by order.
    """
    used = [(*names, {a: c for a, c in held.items() if wanted is None or a in wanted}) for *names, held in ORDER_LOOKUPS]
    used = [x for x in used if x[3]]
    ids = ["order_key", "order_id", "customer_key"]
    o = marts["dim_order"].select(*dict.fromkeys([*ids, *(key for _, key, _, _ in used)]))
    for mart, key, own, held in used:
        o = lookup(o, marts[mart].select(F.col(own).alias(key), *[F.col(c).alias(a) for a, c in held.items()]), [key])
    return o.select(*ids, *[a for *_, held in used for a in held])


def product_attributes(marts: Marts) -> DataFrame:
    """Product name, category and department per product dimension row."""
    p = marts["dim_product"].select("product_key", "product_name", "category_key", "department_key")
    p = lookup(p, marts["dim_category"], ["category_key"])
    p = lookup(p, marts["dim_department"], ["department_key"])
    return p.drop("category_key", "department_key")


STAR_VIEW_COLUMNS = [
    "order_item_key",
    "order_item_id",
    "order_key",
    "order_id",
    "order_date",
    "customer_key",
    "customer_segment",
    "customer_country",
    "market",
    "order_region",
    "order_country",
    "product_key",
    "product_name",
    "category_name",
    "department_name",
    "shipping_mode",
    "order_status",
    "delivery_status",
    "payment_type",
    "sales",
    "order_item_total",
    "order_item_discount",
    "order_item_discount_rate",
    "order_profit_per_order",
    "order_item_quantity",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "delay_between_real_scheduled",
    "late_delivery_risk",
]


def star_view(marts: Marts) -> DataFrame:
    """The order-item fact with its order, customer, geography, product,
    category, department, status and shipping attributes.

    Every join is a left join on an equal key: a null key leaves the
    attributes null and a key held by several rows repeats the fact row.
    Customer email and password are not exposed.
    """
    items = marts["fact_order_item"].select(
        "order_item_key",
        "order_item_id",
        "order_key",
        "product_key",
        "sales",
        "order_item_total",
        "order_item_discount",
        "order_item_discount_rate",
        "order_profit_per_order",
        "order_item_quantity",
    )
    v = lookup(items, order_attributes(marts), ["order_key"])
    v = lookup(v, product_attributes(marts), ["product_key"])
    return v.select(*STAR_VIEW_COLUMNS)


def weighted_lines(view: DataFrame) -> DataFrame:
    """The star view as weighted rows: one line each."""
    return view.select(
        "*",
        F.lit(1).cast("long").alias("lines"),
        F.col("sales").alias("revenue"),
        F.col("order_profit_per_order").alias("profit"),
    )


def product_lines(marts: Marts) -> DataFrame:
    """Weighted order lines with their order's key and their product attributes only."""
    items = marts["fact_order_item"].select("order_key", "product_key", "sales", "order_profit_per_order")
    return weighted_lines(lookup(items, product_attributes(marts), ["product_key"]))


def order_grain(marts: Marts, wanted: Collection[str] | None = None) -> DataFrame:
    """One weighted row per order (and per copy of its attributes), with the
    ``wanted`` attributes, by default all.

    A line counts once per product dimension row its product key matches
    (at least once), exactly as the star view repeats it. The per-order
    aggregate is partial on the map side, and joins the order attributes
    one row per order; the null order key is a single row here, so that
    join needs no null spreading.
    """
    copies = marts["dim_product"].groupBy("product_key").agg(F.count(F.lit(1)).alias("__copies"))
    items = marts["fact_order_item"].select("order_key", "product_key", "sales", "order_profit_per_order")
    weighted = lookup(items, copies, ["product_key"])
    n = F.coalesce(F.col("__copies"), F.lit(1))
    per_order = weighted.groupBy("order_key").agg(
        F.sum(n).cast("long").alias("lines"),
        F.sum(F.col("sales") * n).cast("decimal(28,2)").alias("revenue"),
        F.sum(F.col("order_profit_per_order") * n).cast("decimal(28,2)").alias("profit"),
    )
    return lookup(per_order, order_attributes(marts, wanted), ["order_key"], spread_nulls=False)


def is_cancelled(status: str = "order_status") -> Column:
    return F.col(status) == F.lit(CANCELLED_STATUS)


def is_on_time(delay: str = "delay_between_real_scheduled", status: str = "order_status") -> Column:
    """Delivered no later than scheduled and not cancelled."""
    return (F.col(delay) >= 0) & F.col(status).isNotNull() & ~is_cancelled(status)


def is_in_full(status: str = "order_status") -> Column:
    return F.col(status).isin(*IN_FULL_STATUSES)


def total_lines() -> Column:
    return F.sum("lines").cast("long")


def total_orders() -> Column:
    """Counts order-item rows, not distinct orders."""
    return total_lines().alias("total_orders")


def revenue() -> Column:
    """Sum of ``sales``."""
    return F.sum("revenue").cast("decimal(28,2)").alias("revenue")


def share(cond: Column) -> Column:
    """Fraction of lines meeting ``cond``; null over no lines."""
    hits = F.coalesce(F.sum(F.when(cond, F.col("lines"))), F.lit(0))
    return F.try_divide(hits.cast("double"), total_lines().cast("double"))


def delivery_shares() -> list[Column]:
    return [
        share(is_on_time() & is_in_full()).alias("otif_pct"),
        share(is_on_time()).alias("otd_pct"),
        share(is_cancelled()).alias("cancelled_pct"),
    ]


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def register_star_view(marts: Marts, name: str = "star_view") -> DataFrame:
    """Expose the star view to SQL as a temporary view; returns it."""
    view = star_view(marts)
    view.createOrReplaceTempView(name)
    return view
