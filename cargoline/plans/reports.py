"""Report datasets: delivery, revenue, shipping, profit and reach.

Each report is one or two aggregations over the star view or a fact.
Distinct counts that several measures share are computed by grouping on the
distinct key first, so Spark combines on the map side instead of expanding
rows per distinct column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoline.operators.relational import lookup
from cargoline.plans import measures as M


def overview_kpis(rows: DataFrame) -> DataFrame:
    """One row: order lines, revenue and the on-time-in-full, on-time and
    cancelled shares of the lines."""
    return rows.agg(M.total_orders(), M.revenue(), *M.delivery_shares()).select(
        "total_orders", "revenue", "otif_pct", "otd_pct", "cancelled_pct"
    )


def order_value_kpis(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: revenue per line, per distinct order, average summed profit
    per order, and revenue per customer of the customer dimension."""
    per_order = rows.groupBy("order_key").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("order_revenue"),
        F.sum("profit").alias("order_profit"),
    )
    totals = per_order.agg(
        F.sum("order_revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.count("order_key").alias("orders"),
        F.avg(F.col("order_profit").cast("double")).alias("avg_profit"),
    )
    n_customers = customers.agg(F.count_distinct("customer_key")).scalar()
    return totals.select(
        M.ratio(F.col("revenue"), F.col("lines")).alias("revenue_per_order"),
        M.ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
        F.col("avg_profit").cast("double").alias("avg_profit_per_order"),
        M.ratio(F.col("revenue"), n_customers).alias("revenue_per_customer"),
    )


def monthly_trend(rows: DataFrame) -> DataFrame:
    """Order lines and revenue per year and month of the order date."""
    return rows.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(M.total_orders(), M.revenue())


def segment_breakdown(rows: DataFrame) -> DataFrame:
    """Order lines and revenue per customer segment; unresolved customers
    form the null segment."""
    return rows.groupBy("customer_segment").agg(M.total_orders(), M.revenue())


def delivery_kpis_by_market(rows: DataFrame) -> DataFrame:
    """Order lines and on-time, on-time-in-full and cancelled shares per market."""
    return rows.groupBy("market").agg(M.total_orders(), *M.delivery_shares()).select(
        "market", "total_orders", "otd_pct", "otif_pct", "cancelled_pct"
    )


def profit_margin_by_category(rows: DataFrame) -> DataFrame:
    """Revenue, profit and profit over revenue per product category."""
    agg = rows.groupBy("category_name").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("profit").cast("decimal(28,2)").alias("profit")
    )
    return agg.select("category_name", "revenue", "profit", M.ratio(F.col("profit"), F.col("revenue")).alias("profit_margin"))


def profitability_slices(rows: DataFrame) -> DataFrame:
    """Revenue, average order value, revenue per customer and margin by
    category, by segment, by market and by month, in one result.

    Each row is fanned out to its four slices, pre-aggregated per slice and
    order (one customer per order), and then rolled up per slice.
    """
    slices = F.array(
        F.struct(F.lit("category").alias("slice_type"), F.col("category_name").alias("slice_value")),
        F.struct(F.lit("segment").alias("slice_type"), F.col("customer_segment").alias("slice_value")),
        F.struct(F.lit("market").alias("slice_type"), F.col("market").alias("slice_value")),
        F.struct(F.lit("month").alias("slice_type"), F.date_format("order_date", "yyyy-MM").alias("slice_value")),
    )
    fanned = rows.select(F.inline(slices), "order_key", "customer_key", "revenue", "profit")
    per_order = fanned.groupBy("slice_type", "slice_value", "order_key", "customer_key").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    agg = per_order.groupBy("slice_type", "slice_value").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count("order_key").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("profit").alias("profit"),
    )
    return agg.select(
        "slice_type",
        "slice_value",
        "revenue",
        M.ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
        M.ratio(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
        M.ratio(F.col("profit"), F.col("revenue")).alias("profit_margin"),
    )


def approx_distinct_customers_by_market(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per market with HyperLogLog++ sketches.

    Sketches merge on the map side, so the estimate costs one small shuffle
    whatever the number of customers. ``rsd`` is the relative standard
    deviation; the default keeps estimates well within 5%.
    """
    return rows.groupBy("market").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers_estimate")
    )


def discount_impact(order_items: DataFrame) -> DataFrame:
    """Items, revenue, discount and profit per five-point discount-rate band."""
    band = F.floor(F.col("order_item_discount_rate") * 20).cast("int").alias("band")
    return order_items.groupBy(band).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("sales").alias("revenue"),
        F.sum("order_item_discount").alias("discount"),
        F.sum("order_profit_per_order").alias("profit"),
    )


def _orders_with(marts: dict[str, DataFrame], *attrs: str) -> DataFrame:
    """The shipping fact with order attributes reached through ``dim_order``."""
    ship = marts["fact_shipping_performance"].select(
        "order_key",
        "days_for_shipping_real",
        "days_for_shipment_scheduled",
        "delay_between_real_scheduled",
        "late_delivery_risk",
    )
    orders = marts["dim_order"].select("order_key", "order_geography_key", "shipping_mode_key")
    if "shipping_mode" in attrs:
        orders = lookup(orders, marts["dim_shipping_mode"], ["shipping_mode_key"])
    if "market" in attrs or "order_region" in attrs:
        orders = lookup(
            orders,
            marts["dim_order_geography"].select("order_geography_key", "market", "order_region"),
            ["order_geography_key"],
        )
    return lookup(ship, orders.select("order_key", *attrs), ["order_key"])


def late_delivery_risk_by_market(marts: dict[str, DataFrame]) -> DataFrame:
    """Orders and the share flagged at risk of late delivery, per market."""
    s = _orders_with(marts, "market")
    return s.groupBy("market").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("late_delivery_risk").cast("double").alias("late_risk_share")
    )


def shipping_mode_analysis(marts: dict[str, DataFrame]) -> DataFrame:
    """Orders, share of all orders and late rate per shipping mode.

    The share divides by a total over the small per-mode result, not over
    the fact.
    """
    s = _orders_with(marts, "shipping_mode")
    agg = s.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("late_delivery_risk").cast("double").alias("late_rate")
    )
    total = F.sum("orders").over(Window.partitionBy())
    return agg.select("shipping_mode", "orders", M.ratio(F.col("orders"), total).alias("share_of_orders"), "late_rate")


def scheduled_vs_actual(marts: dict[str, DataFrame]) -> DataFrame:
    """Mean scheduled days, real days and delay per shipping mode."""
    s = _orders_with(marts, "shipping_mode")
    return s.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("days_for_shipment_scheduled").cast("double").alias("avg_scheduled_days"),
        F.avg("days_for_shipping_real").cast("double").alias("avg_real_days"),
        F.avg("delay_between_real_scheduled").cast("double").alias("avg_delay"),
    )


def regional_late_rates(marts: dict[str, DataFrame]) -> DataFrame:
    """Orders and late-risk rate per market and order region."""
    s = _orders_with(marts, "market", "order_region")
    return s.groupBy("market", "order_region").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("late_delivery_risk").cast("double").alias("late_rate")
    )


def kpis_by(rows: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every headline measure per slice ``by`` (one row when empty).

    Lines, revenue, on-time-in-full, on-time and cancelled shares, revenue
    per line, average order value, average summed profit per order and
    revenue per customer present in the slice. Rows are first combined per
    slice and order (one customer per order), so distinct orders and
    customers come from a small second aggregation.
    """
    by = list(by)
    per_order = rows.groupBy(*by, "order_key", "customer_key").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum(F.when(M.is_on_time() & M.is_in_full(), F.col("lines"))).alias("otif_lines"),
        F.sum(F.when(M.is_on_time(), F.col("lines"))).alias("otd_lines"),
        F.sum(F.when(M.is_cancelled(), F.col("lines"))).alias("cancelled_lines"),
    )
    grouped = per_order.groupBy(*by) if by else per_order.groupBy()
    agg = grouped.agg(
        F.sum("lines").cast("long").alias("total_orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("otif_lines"), F.lit(0)).alias("otif_lines"),
        F.coalesce(F.sum("otd_lines"), F.lit(0)).alias("otd_lines"),
        F.coalesce(F.sum("cancelled_lines"), F.lit(0)).alias("cancelled_lines"),
        F.count("order_key").alias("orders"),
        F.avg(F.col("profit").cast("double")).alias("avg_profit_per_order"),
        F.count_distinct("customer_key").alias("customers"),
    )
    return agg.select(
        *by,
        "total_orders",
        "revenue",
        M.ratio(F.col("otif_lines"), F.col("total_orders")).alias("otif_pct"),
        M.ratio(F.col("otd_lines"), F.col("total_orders")).alias("otd_pct"),
        M.ratio(F.col("cancelled_lines"), F.col("total_orders")).alias("cancelled_pct"),
        M.ratio(F.col("revenue"), F.col("total_orders")).alias("revenue_per_order"),
        M.ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
        "avg_profit_per_order",
        M.ratio(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
    )
