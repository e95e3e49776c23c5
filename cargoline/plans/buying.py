"""How customers come back, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoline.operators.relational import lookup

#: What tells one customer from another.
CUSTOMER = ["customer_fname", "customer_lname", "customer_segment", "customer_street", "customer_country"]


def customer_retention(stg: DataFrame) -> DataFrame:
    """Per month of first order and month since: the customers who buy, their spending, and their share of all who started then.

    Lines without an order date or a full customer are left out. Lines are
    summed by customer and month first, so a customer with many lines is a few
    dozen rows in everything that follows.
    """
    known = stg.where(" and ".join(f"{c} is not null" for c in ["order_date", *CUSTOMER]))
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    monthly = known.groupBy(*CUSTOMER, month).agg(F.sum("sales").alias("revenue"))
    first = F.min("month").over(Window.partitionBy(*CUSTOMER))
    cohorts = monthly.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    started = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return cohorts.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int")).alias("cohort_month"),
        F.col("months_since").cast("int"), "customers", "revenue", (F.col("customers") / started).alias("retention"))


def products_bought_together(stg: DataFrame) -> DataFrame:
    """Every pair of products that an order holds together, how many orders do, and how much more often than chance.

    Repeated lines and quantities don't count. Orders with the same products
    are counted as one basket before pairs are formed, so common baskets are
    taken apart only once.
    """
    lines = stg.where("order_id is not null and product_name is not null").select("order_id", "product_name").distinct()
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_list("product_name")).alias("products")).groupBy("products").agg(
        F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.sum("orders")).scalar()
    alone = baskets.select("orders", F.explode("products").alias("product")).groupBy("product").agg(F.sum("orders").alias("held"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = baskets.select("orders", "products", F.posexplode("products").alias("at", "product_a")).select(
        "orders", "product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    for side in ("a", "b"):
        pairs = lookup(pairs, alone.select(F.col("product").alias(f"product_{side}"), F.col("held").alias(f"held_{side}")), [f"product_{side}"])
    lift = F.col("orders_together").cast("double") * total / (F.col("held_a").cast("double") * F.col("held_b"))
    return pairs.select("product_a", "product_b", "orders_together", lift.alias("lift"))
