"""The staging and mart test suites, and checks the source leaves untested.

The suites encode the assertions declared for the staging table (35) and the
marts (108); reports list one row per assertion with its failure count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.operators import quality as Q
from cargoline.schemas import STAGING_NAMES

STAGING_TABLE = "stg_supply_chain"

# Staging columns that carry no not-null assertion.
STAGING_NULLABLE = {
    "customer_lname",
    "customer_state",
    "customer_zipcode",
    "order_id",
    "order_item_id",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_profit_ratio",
    "order_profit_per_order",
    "order_zipcode",
    "product_image",
    "product_status",
    "movement_date",
    "quantity_moved",
    "unit_cost_at_movement",
    "stock_on_hand_after_movement",
    "movement_type_name",
    "movement_direction",
    "warehouse_name",
    "warehouse_type",
    "warehouse_city",
    "warehouse_country",
    "warehouse_capacity",
}

STAGING_NOT_NULL = [c for c in STAGING_NAMES if c not in STAGING_NULLABLE]


def staging_quality_report(stg: DataFrame) -> DataFrame:
    """34 not-null checks and the 0/1 check of the late-delivery flag."""
    nn = Q.check_not_null(stg, STAGING_TABLE, STAGING_NOT_NULL)
    av = Q.check_accepted_values(stg, STAGING_TABLE, "late_delivery_risk", [0, 1])
    return nn.unionByName(av).select("table_name", "column_name", "check_name", "failures")


# The mart assertions: (table, column, check, parent "table.column" or None).
MART_ASSERTIONS: list[tuple[str, str, str, str | None]] = [
    ("dim_customer_geography", "customer_geography_key", "unique", None),
    ("dim_customer_geography", "customer_geography_key", "not_null", None),
    ("dim_customer_geography", "customer_street", "not_null", None),
    ("dim_customer_geography", "customer_country", "not_null", None),
    ("dim_customer_geography", "customer_city", "not_null", None),
    ("dim_customer", "customer_key", "unique", None),
    ("dim_customer", "customer_key", "not_null", None),
    ("dim_customer", "customer_geography_key", "relationships", "dim_customer_geography.customer_geography_key"),
    ("dim_customer", "customer_fname", "not_null", None),
    ("dim_customer", "customer_email", "not_null", None),
    ("dim_customer", "customer_password", "not_null", None),
    ("dim_customer", "customer_segment", "not_null", None),
    ("dim_category", "category_key", "unique", None),
    ("dim_category", "category_key", "not_null", None),
    ("dim_category", "category_name", "not_null", None),
    ("dim_category", "category_name", "unique", None),
    ("dim_department", "department_key", "unique", None),
    ("dim_department", "department_key", "not_null", None),
    ("dim_department", "department_name", "not_null", None),
    ("dim_department", "department_name", "unique", None),
    ("dim_product", "product_key", "unique", None),
    ("dim_product", "product_key", "not_null", None),
    ("dim_product", "product_name", "not_null", None),
    ("dim_product", "product_description", "not_null", None),
    ("dim_product", "category_key", "not_null", None),
    ("dim_product", "category_key", "relationships", "dim_category.category_key"),
    ("dim_product", "department_key", "not_null", None),
    ("dim_product", "department_key", "relationships", "dim_department.department_key"),
    ("dim_order_geography", "order_geography_key", "unique", None),
    ("dim_order_geography", "order_geography_key", "not_null", None),
    ("dim_order_geography", "order_city", "not_null", None),
    ("dim_order_geography", "order_state", "not_null", None),
    ("dim_order_geography", "order_country", "not_null", None),
    ("dim_order_geography", "order_region", "not_null", None),
    ("dim_order_geography", "market", "not_null", None),
    ("dim_order_geography", "latitude", "not_null", None),
    ("dim_order_geography", "longitude", "not_null", None),
    ("dim_shipping_mode", "shipping_mode_key", "unique", None),
    ("dim_shipping_mode", "shipping_mode_key", "not_null", None),
    ("dim_shipping_mode", "shipping_mode", "not_null", None),
    ("dim_shipping_mode", "shipping_mode", "unique", None),
    ("dim_delivery_status", "delivery_status_key", "unique", None),
    ("dim_delivery_status", "delivery_status_key", "not_null", None),
    ("dim_delivery_status", "delivery_status", "not_null", None),
    ("dim_delivery_status", "delivery_status", "unique", None),
    ("dim_order_status", "order_status_key", "unique", None),
    ("dim_order_status", "order_status_key", "not_null", None),
    ("dim_order_status", "order_status", "not_null", None),
    ("dim_order_status", "order_status", "unique", None),
    ("dim_payment", "payment_key", "unique", None),
    ("dim_payment", "payment_key", "not_null", None),
    ("dim_payment", "type", "not_null", None),
    ("dim_payment", "type", "unique", None),
    ("dim_movement_type", "movement_type_key", "unique", None),
    ("dim_movement_type", "movement_type_key", "not_null", None),
    ("dim_movement_type", "movement_type_name", "not_null", None),
    ("dim_movement_type", "movement_direction", "not_null", None),
    ("dim_warehouse", "warehouse_key", "unique", None),
    ("dim_warehouse", "warehouse_key", "not_null", None),
    ("dim_warehouse", "warehouse_name", "not_null", None),
    ("dim_warehouse", "warehouse_city", "not_null", None),
    ("dim_warehouse", "warehouse_country", "not_null", None),
    ("dim_date", "date_key", "unique", None),
    ("dim_date", "date_key", "not_null", None),
    ("dim_date", "full_date", "unique", None),
    ("dim_date", "full_date", "not_null", None),
    ("dim_date", "day", "not_null", None),
    ("dim_date", "month", "not_null", None),
    ("dim_date", "quarter", "not_null", None),
    ("dim_date", "year", "not_null", None),
    ("dim_date", "day_name", "not_null", None),
    ("dim_date", "month_name", "not_null", None),
    ("dim_order", "order_key", "unique", None),
    ("dim_order", "order_key", "not_null", None),
    ("dim_order", "order_id", "unique", None),
    ("dim_order", "order_id", "not_null", None),
    ("dim_order", "customer_key", "relationships", "dim_customer.customer_key"),
    ("dim_order", "order_geography_key", "relationships", "dim_order_geography.order_geography_key"),
    ("dim_order", "shipping_mode_key", "relationships", "dim_shipping_mode.shipping_mode_key"),
    ("dim_order", "delivery_status_key", "relationships", "dim_delivery_status.delivery_status_key"),
    ("dim_order", "order_status_key", "relationships", "dim_order_status.order_status_key"),
    ("dim_order", "order_date_key", "relationships", "dim_date.date_key"),
    ("dim_order", "shipping_date_key", "relationships", "dim_date.date_key"),
    ("dim_order", "payment_key", "relationships", "dim_payment.payment_key"),
    ("fact_order_item", "order_item_key", "unique", None),
    ("fact_order_item", "order_item_key", "not_null", None),
    ("fact_order_item", "order_item_id", "not_null", None),
    ("fact_order_item", "order_key", "not_null", None),
    ("fact_order_item", "order_key", "relationships", "dim_order.order_key"),
    ("fact_order_item", "product_key", "relationships", "dim_product.product_key"),
    ("fact_order_item", "product_price", "not_null", None),
    ("fact_order_item", "sales", "not_null", None),
    ("fact_order_item", "sales_per_customer", "not_null", None),
    ("fact_order_item", "order_item_quantity", "not_null", None),
    ("fact_order_item", "order_item_product_price", "not_null", None),
    ("fact_order_item", "order_item_discount", "not_null", None),
    ("fact_order_item", "order_item_discount_rate", "not_null", None),
    ("fact_order_item", "order_item_total", "not_null", None),
    ("fact_order_item", "order_item_profit_ratio", "not_null", None),
    ("fact_shipping_performance", "shipping_performance_key", "unique", None),
    ("fact_shipping_performance", "shipping_performance_key", "not_null", None),
    ("fact_shipping_performance", "order_key", "not_null", None),
    ("fact_shipping_performance", "order_key", "unique", None),
    ("fact_shipping_performance", "order_key", "relationships", "dim_order.order_key"),
    ("fact_shipping_performance", "days_for_shipping_real", "not_null", None),
    ("fact_shipping_performance", "days_for_shipment_scheduled", "not_null", None),
    ("fact_shipping_performance", "delay_between_real_scheduled", "not_null", None),
    ("fact_shipping_performance", "late_delivery_risk", "not_null", None),
]

# Checks on the stock movement fact, which the declared suites leave out.
INVENTORY_MOVEMENT_ASSERTIONS: list[tuple[str, str, str, str | None]] = [
    ("fact_inventory_movement", "inventory_movement_key", "not_null", None),
    ("fact_inventory_movement", "inventory_movement_key", "unique", None),
    ("fact_inventory_movement", "order_item_key", "relationships", "fact_order_item.order_item_key"),
    ("fact_inventory_movement", "product_key", "relationships", "dim_product.product_key"),
    ("fact_inventory_movement", "warehouse_key", "relationships", "dim_warehouse.warehouse_key"),
    ("fact_inventory_movement", "movement_date_key", "relationships", "dim_date.date_key"),
    ("fact_inventory_movement", "movement_type_key", "relationships", "dim_movement_type.movement_type_key"),
]


def run_assertions(marts: dict[str, DataFrame], assertions: list[tuple[str, str, str, str | None]]) -> DataFrame:
    """Evaluate assertions over the marts; one result row per assertion."""
    parts: list[DataFrame] = []
    not_null: dict[str, list[str]] = {}
    for table, column, check, _ in assertions:
        if check == "not_null":
            not_null.setdefault(table, []).append(column)
    for table, cols in not_null.items():
        parts.append(Q.check_not_null(marts[table], table, cols))
    parts.append(Q.check_keys(marts, [a for a in assertions if a[2] != "not_null"]))
    return Q.union_all(parts)


def mart_quality_report(marts: dict[str, DataFrame]) -> DataFrame:
    """The 108 declared mart assertions: 69 not-null, 25 unique, 14 relationships."""
    return run_assertions(marts, MART_ASSERTIONS)


def inventory_movement_quality(marts: dict[str, DataFrame]) -> DataFrame:
    """Key and five relationships of the stock movement fact."""
    return run_assertions(marts, INVENTORY_MOVEMENT_ASSERTIONS)


FOREIGN_KEYS: list[tuple[str, str]] = [
    ("dim_customer", "customer_geography_key"),
    ("dim_order", "customer_key"),
    ("dim_order", "order_geography_key"),
    ("dim_order", "shipping_mode_key"),
    ("dim_order", "delivery_status_key"),
    ("dim_order", "order_status_key"),
    ("dim_order", "order_date_key"),
    ("dim_order", "shipping_date_key"),
    ("dim_order", "payment_key"),
    ("dim_product", "category_key"),
    ("dim_product", "department_key"),
    ("fact_order_item", "order_key"),
    ("fact_order_item", "product_key"),
    ("fact_shipping_performance", "order_key"),
    ("fact_inventory_movement", "order_item_key"),
    ("fact_inventory_movement", "product_key"),
    ("fact_inventory_movement", "warehouse_key"),
    ("fact_inventory_movement", "movement_date_key"),
    ("fact_inventory_movement", "movement_type_key"),
]


def unresolved_key_report(marts: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: the table's rows and the rows whose key is null."""
    by_table: dict[str, list[str]] = {}
    for table, col in FOREIGN_KEYS:
        by_table.setdefault(table, []).append(col)
    parts = []
    for table, cols in by_table.items():
        counts = marts[table].agg(
            F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_keys")) for c in cols])),
                "__rows",
            ).select("table_name", "column_name", F.col("__rows").alias("rows"), F.col("null_keys").cast("long"))
        )
    return Q.union_all(parts)


def dimension_key_collisions(marts: dict[str, DataFrame], dimensions: list[str]) -> DataFrame:
    """Dimension keys held by two or more rows, such as a product listed under
    two categories; null keys are ignored."""
    parts = []
    for name in dimensions:
        df = marts[name]
        key = df.columns[0]
        parts.append(
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows")
        )
    return Q.union_all(parts)


def item_differences(staging: DataFrame, items: DataFrame) -> DataFrame:
    """Order items whose number of rows or summed sales differs between staging
    and the order-item fact, or that only one of them has.

    Rows without an item id form one group. Both sides are tagged and summed in
    a single aggregation, so a null or repeated id needs no join.
    """
    sides = [("staged", staging), ("mart", items)]
    rows = Q.union_all([df.select("order_item_id", F.col("sales").cast("decimal(18,2)").alias("sales"), F.lit(side).alias("side")) for side, df in sides])
    sums = [column for side, _ in sides for column in (
        F.count_if(F.col("side") == side).alias(f"{side}_rows"),
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col("sales"))), F.lit(0)).cast("decimal(28,2)").alias(f"{side}_sales"))]
    return rows.groupBy("order_item_id").agg(*sums).where("staged_rows <> mart_rows or staged_sales <> mart_sales").select(
        "order_item_id", "staged_rows", "mart_rows", "staged_sales", "mart_sales")
