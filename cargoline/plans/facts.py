"""The three facts: order items, per-order shipping and stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.functions.keys import date_key, key_if_present, surrogate_key
from cargoline.operators.relational import first_per_key, lookup
from cargoline.plans.dimensions import PRODUCT_NATURAL, WAREHOUSE_KEY_PARTS

ORDER_ITEM_MEASURES = [
    "product_price",
    "sales",
    "sales_per_customer",
    "order_item_quantity",
    "order_item_product_price",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_total",
    "order_item_profit_ratio",
    "order_profit_per_order",
    "benefit_per_order",
]


def fact_order_item(stg: DataFrame, products: DataFrame) -> DataFrame:
    """One row per staged line and matching product row.

    The product is found by plain equality on its four natural columns, so a
    line with a null part gets a null product key, and a product listed under
    two categories doubles its lines.
    """
    prod = products.select(*PRODUCT_NATURAL, "product_key")
    lines = stg.select("order_item_id", "order_id", *PRODUCT_NATURAL, *ORDER_ITEM_MEASURES)
    joined = lookup(lines, prod, PRODUCT_NATURAL)
    return joined.select(
        surrogate_key("order_item_id").alias("order_item_key"),
        "order_item_id",
        key_if_present("order_id").alias("order_key"),
        "product_key",
        *ORDER_ITEM_MEASURES,
    )


def fact_shipping_performance(stg: DataFrame) -> DataFrame:
    """One row per order, from its line with the lowest item id.

    The delay is scheduled minus real days: negative means late.
    """
    cols = ["order_id", "order_item_id", "days_for_shipping_real", "days_for_shipment_scheduled", "late_delivery_risk"]
    first = first_per_key(stg.select(*cols), ["order_id"], ["order_item_id"])
    return first.select(
        surrogate_key("order_id").alias("shipping_performance_key"),
        key_if_present("order_id").alias("order_key"),
        "days_for_shipping_real",
        "days_for_shipment_scheduled",
        (F.col("days_for_shipment_scheduled") - F.col("days_for_shipping_real")).alias("delay_between_real_scheduled"),
        "late_delivery_risk",
    )


def fact_inventory_movement(
    stg: DataFrame, order_items: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """One row per staged line, even without movement data, and per
    combination of its matches in the order-item fact, the product and the
    warehouse dimensions.

    The order-item fact is first reduced to one row per item id with its
    number of rows, so the large-to-large join carries two numbers per item;
    the lines are then repeated by that count. Products and warehouses are
    looked up before it, so it shuffles their keys instead of all their names.
    Item, calendar and movement-type keys are computed from the line: the fact
    derives its key from the item id, and both dimensions hold every non-null
    member.
    """
    items = (
        order_items.where(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id")
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    lines = stg.select(
        "order_item_id",
        "movement_date",
        *PRODUCT_NATURAL,
        *WAREHOUSE_KEY_PARTS,
        "movement_type_name",
        "movement_direction",
        "quantity_moved",
        "unit_cost_at_movement",
        "stock_on_hand_after_movement",
    )
    with_prod = lookup(lines, products.select(*PRODUCT_NATURAL, "product_key"), PRODUCT_NATURAL).drop(*PRODUCT_NATURAL)
    with_wh = lookup(with_prod, warehouses.select(*WAREHOUSE_KEY_PARTS, "warehouse_key"), WAREHOUSE_KEY_PARTS)
    with_item = lookup(with_wh.drop("warehouse_city", "warehouse_country"), items, ["order_item_id"])
    repeated = with_item.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("__copies"), F.lit(1)))))
    return repeated.select(
        surrogate_key("order_item_id", "movement_date", "warehouse_name").alias("inventory_movement_key"),
        F.when(F.col("__copies").isNotNull(), surrogate_key("order_item_id")).alias("order_item_key"),
        "product_key",
        "warehouse_key",
        date_key("movement_date").alias("movement_date_key"),
        key_if_present("movement_type_name", "movement_direction").alias("movement_type_key"),
        "quantity_moved",
        "unit_cost_at_movement",
        "stock_on_hand_after_movement",
    )
