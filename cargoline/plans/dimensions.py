"""The fourteen dimensions of the model, each built from staging rows.

Keys are MD5 surrogate keys of natural columns, so they are deterministic
and need no shared sequence: the same member gets the same key in every run
and on every executor. Distinct members are aggregates with map-side
combining, which keeps a hot member from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.functions.keys import date_key, key_if_present, surrogate_key
from cargoline.operators.relational import first_per_key


def _single_attribute(stg: DataFrame, col: str, key: str, name: str | None = None) -> DataFrame:
    out = name or col
    members = stg.select(F.col(col).alias(out)).distinct()
    return members.select(surrogate_key(out).alias(key), out)


def dim_category(stg: DataFrame) -> DataFrame:
    """One row per distinct category name (null is a member)."""
    return _single_attribute(stg, "category_name", "category_key")


def dim_department(stg: DataFrame) -> DataFrame:
    """One row per distinct department name."""
    return _single_attribute(stg, "department_name", "department_key")


def dim_shipping_mode(stg: DataFrame) -> DataFrame:
    """One row per distinct shipping mode."""
    return _single_attribute(stg, "shipping_mode", "shipping_mode_key")


def dim_delivery_status(stg: DataFrame) -> DataFrame:
    """One row per distinct delivery status; the value is not trimmed by staging."""
    return _single_attribute(stg, "delivery_status", "delivery_status_key")


def dim_order_status(stg: DataFrame) -> DataFrame:
    """One row per distinct order status."""
    return _single_attribute(stg, "order_status", "order_status_key")


def dim_payment(stg: DataFrame) -> DataFrame:
    """One row per distinct order type, named ``type``."""
    return _single_attribute(stg, "order_type", "payment_key", name="type")


def dim_movement_type(stg: DataFrame) -> DataFrame:
    """One row per distinct movement type and direction pair."""
    pairs = stg.select("movement_type_name", "movement_direction").distinct()
    return pairs.select(
        surrogate_key("movement_type_name", "movement_direction").alias("movement_type_key"),
        "movement_type_name",
        "movement_direction",
    )


WAREHOUSE_ATTRS = ["warehouse_name", "warehouse_type", "warehouse_city", "warehouse_country", "warehouse_capacity"]
WAREHOUSE_KEY_PARTS = ["warehouse_name", "warehouse_city", "warehouse_country"]


def dim_warehouse(stg: DataFrame) -> DataFrame:
    """One row per distinct warehouse; the key covers name, city and country
    only, so two rows may share it."""
    members = stg.select(*WAREHOUSE_ATTRS).distinct()
    return members.select(surrogate_key(*WAREHOUSE_KEY_PARTS).alias("warehouse_key"), *WAREHOUSE_ATTRS)


CUSTOMER_ADDRESS = ["customer_street", "customer_state", "customer_zipcode", "customer_country", "customer_city"]


def dim_customer_geography(stg: DataFrame) -> DataFrame:
    """One row per distinct customer address."""
    members = stg.select(*CUSTOMER_ADDRESS).distinct()
    return members.select(surrogate_key(*CUSTOMER_ADDRESS).alias("customer_geography_key"), *CUSTOMER_ADDRESS)


CUSTOMER_NATURAL = ["customer_fname", "customer_lname", "customer_segment", "customer_street", "customer_country"]


def dim_customer(stg: DataFrame) -> DataFrame:
    """One row per customer name, segment and address.

    Email, password and the address link come from one row of the group: the
    lowest by state, zip code, city, email and password. The address link is
    the address row's key when all five address parts are present, as a
    plain-equality lookup into the address dimension would find it.
    """
    cols = CUSTOMER_NATURAL + ["customer_state", "customer_zipcode", "customer_city", "customer_email", "customer_password"]
    picked = first_per_key(
        stg.select(*cols),
        CUSTOMER_NATURAL,
        ["customer_state", "customer_zipcode", "customer_city", "customer_email", "customer_password"],
    )
    return picked.select(
        surrogate_key(*CUSTOMER_NATURAL).alias("customer_key"),
        key_if_present(*CUSTOMER_ADDRESS).alias("customer_geography_key"),
        "customer_fname",
        "customer_lname",
        "customer_street",
        "customer_country",
        "customer_email",
        "customer_password",
        "customer_segment",
    )


ORDER_GEOGRAPHY = ["order_city", "order_state", "order_country", "order_region", "order_zipcode"]


def dim_order_geography(stg: DataFrame) -> DataFrame:
    """One row per destination; market and coordinates come from the lowest
    row of the group by market, latitude and longitude."""
    picked = first_per_key(
        stg.select(*ORDER_GEOGRAPHY, "market", "latitude", "longitude"),
        ORDER_GEOGRAPHY,
        ["market", "latitude", "longitude"],
    )
    return picked.select(
        surrogate_key(*ORDER_GEOGRAPHY).alias("order_geography_key"),
        *ORDER_GEOGRAPHY,
        "market",
        "latitude",
        "longitude",
    )


PRODUCT_NATURAL = ["product_name", "product_description", "product_image", "product_status"]


def dim_product(stg: DataFrame) -> DataFrame:
    """One row per distinct product, category and department.

    The key covers the four product columns only, so a product listed under
    two categories gives two rows with one key.
    """
    members = stg.select(*PRODUCT_NATURAL, "category_name", "department_name").distinct()
    return members.select(
        surrogate_key(*PRODUCT_NATURAL).alias("product_key"),
        *PRODUCT_NATURAL,
        key_if_present("category_name").alias("category_key"),
        key_if_present("department_name").alias("department_key"),
    )


def dim_order(stg: DataFrame) -> DataFrame:
    """One row per order, from its line with the lowest item id, with eight
    foreign keys resolved by equality on the order's attributes."""
    cols = (
        ["order_id", "order_item_id"]
        + CUSTOMER_NATURAL
        + ["order_city", "order_state", "order_country", "order_region", "order_zipcode"]
        + ["shipping_mode", "delivery_status", "order_status", "order_type", "order_date", "shipping_date"]
    )
    first = first_per_key(stg.select(*cols), ["order_id"], ["order_item_id"])
    return first.select(
        surrogate_key("order_id").alias("order_key"),
        "order_id",
        key_if_present(*CUSTOMER_NATURAL).alias("customer_key"),
        key_if_present(*ORDER_GEOGRAPHY, required=tuple(ORDER_GEOGRAPHY[:4])).alias("order_geography_key"),
        key_if_present("shipping_mode").alias("shipping_mode_key"),
        key_if_present("delivery_status").alias("delivery_status_key"),
        key_if_present("order_status").alias("order_status_key"),
        date_key("order_date").alias("order_date_key"),
        date_key("shipping_date").alias("shipping_date_key"),
        key_if_present("order_type").alias("payment_key"),
    )


def dim_date(stg: DataFrame, pad_years: int = 5) -> DataFrame:
    """Every day from 1 January ``pad_years`` before the earliest year of the
    order, shipping and movement dates to 31 December ``pad_years`` after
    the latest. No dates give no rows; there is no row cap.

    The bounds are one aggregate pass; the days are generated from a one-row
    result, one row per year first, so no single row expands unboundedly.
    """
    years = [F.year(c) for c in ("order_date", "shipping_date", "movement_date")]
    bounds = stg.agg(
        F.min(F.least(*years)).alias("y0"),
        F.max(F.greatest(*years)).alias("y1"),
    )
    per_year = bounds.select(
        F.explode(F.sequence(F.col("y0") - pad_years, F.col("y1") + pad_years)).alias("y")
    )
    days = per_year.select(
        F.explode(F.sequence(F.make_date("y", F.lit(1), F.lit(1)), F.make_date("y", F.lit(12), F.lit(31)))).alias(
            "full_date"
        )
    )
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        F.date_format("full_date", "EEE").alias("day_name"),
        F.date_format("full_date", "MMM").alias("month_name"),
    )
