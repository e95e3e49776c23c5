"""Inventory reports over staged stock movements.

Stock on hand is a level, never summed over time: each warehouse-product
pair contributes its latest level only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.plans.dimensions import WAREHOUSE_ATTRS


def warehouse_stock_levels(stg: DataFrame) -> DataFrame:
    """Current stock per warehouse: the latest level of each product there
    (by movement date, then item id, nulls lowest; among tied lines the
    highest level), summed."""
    moved = stg.where(F.col("warehouse_name").isNotNull())
    latest_line = F.max(F.struct("movement_date", "order_item_id", "stock_on_hand_after_movement"))
    latest = moved.groupBy(*WAREHOUSE_ATTRS, "product_name").agg(
        latest_line["stock_on_hand_after_movement"].alias("stock")
    )
    return latest.groupBy(*WAREHOUSE_ATTRS).agg(
        F.count("product_name").alias("products"), F.sum("stock").alias("stock_on_hand")
    )


def capacity_utilization(stock_levels: DataFrame) -> DataFrame:
    """Each warehouse's current stock over its capacity; above 1 is kept."""
    util = F.try_divide(F.col("stock_on_hand").cast("double"), F.col("warehouse_capacity").cast("double"))
    return stock_levels.select(*WAREHOUSE_ATTRS, "stock_on_hand", util.alias("utilization"))


def _movement_cost():
    return (F.col("quantity_moved") * F.col("unit_cost_at_movement")).cast("decimal(38,2)")


def movement_breakdown(stg: DataFrame) -> DataFrame:
    """Movements, quantity and cost per movement type and direction."""
    return stg.groupBy("movement_type_name", "movement_direction").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("quantity_moved").alias("quantity"),
        F.sum(_movement_cost()).cast("decimal(38,2)").alias("cost"),
    )


def inventory_turnover(stg: DataFrame) -> DataFrame:
    """Monthly cost of outbound goods over the average stock value of the
    warehouse-product pairs moved that month."""
    dated = stg.where(F.col("movement_date").isNotNull()).select(
        F.year("movement_date").alias("year"),
        F.month("movement_date").alias("month"),
        "warehouse_name",
        "warehouse_city",
        "warehouse_country",
        "product_name",
        F.when(F.col("movement_direction") == "OUT", _movement_cost()).alias("out_cost"),
        (F.col("stock_on_hand_after_movement") * F.col("unit_cost_at_movement")).alias("stock_value"),
    )
    pairs = dated.groupBy("year", "month", "warehouse_name", "warehouse_city", "warehouse_country", "product_name").agg(
        F.sum("out_cost").alias("out_cost"), F.avg("stock_value").alias("mean_value")
    )
    monthly = pairs.groupBy("year", "month").agg(
        F.sum("out_cost").cast("decimal(38,2)").alias("cogs"),
        F.sum(F.col("mean_value").cast("double")).alias("avg_inventory_value"),
    )
    return monthly.select(
        "year",
        "month",
        "cogs",
        "avg_inventory_value",
        F.when(F.col("avg_inventory_value") != 0, F.col("cogs").cast("double") / F.col("avg_inventory_value")).alias(
            "turnover"
        ),
    )
