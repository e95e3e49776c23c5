"""Runnable jobs: each takes a session and the folder holding the input
tables, runs one piece of the pipeline end to end and returns its result.

Jobs that must write tables write them into a fresh folder under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoline.operators.quality import check_not_empty
from cargoline.operators.relational import after_high_water_mark
from cargoline.plans import buying as B
from cargoline.plans import inventory as INV
from cargoline.plans import measures as M
from cargoline.plans import quality as QA
from cargoline.plans import refresh as RF
from cargoline.plans import replication as REP
from cargoline.plans import reports as R
from cargoline.plans.dashboards import refresh_dashboards
from cargoline.plans.model import (
    DIMENSION_BUILDERS,
    LazyMarts,
    lazy_marts,
    refresh_marts,
    stored_marts,
    write_mart,
)
from cargoline.plans.staging import stage_raw
from cargoline.schemas import DROPPED_RAW_IDS, RAW_NAMES
from cargoline.sources import csv_feed as CSV
from cargoline.sources import polls as POLL
from cargoline.sources.feed import (
    MESSAGES_SCHEMA,
    POLLS_SCHEMA,
    read_feed_lines,
    read_polls,
    read_raw_feed,
    table_path,
)
from cargoline.sources.mapping import combine_feeds, copy_mapped
from cargoline.sources.tables import TableStore
from cargoline.sources.workspace import new_run_folder
from cargoline.streaming import ingest as IN
from cargoline.streaming import messages as SM
from cargoline.streaming import polls as SP
from cargoline.streaming.sources import file_stream, single_file_glob


def staged_feed(spark: SparkSession, folder: str, table: str = "order_feed", lenient: bool = False) -> DataFrame:
    """Staging rows of one raw feed table, unevaluated."""
    return stage_raw(read_raw_feed(spark, table_path(folder, table)), lenient=lenient)


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, purpose))


def feed_marts(spark: SparkSession, folder: str) -> LazyMarts:
    """The 17 marts of a full build over the order feed, unevaluated.

    Staging is not written first: each mart's branch of the plan scans only
    the raw columns it needs and cleans only those, which reads less than
    writing and re-reading all 57 staging columns would.
    """
    return lazy_marts(staged_feed(spark, folder))


def feed_view(spark: SparkSession, folder: str) -> DataFrame:
    return M.star_view(feed_marts(spark, folder))


# Dimensions -----------------------------------------------------------------


def _dimension_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        store = new_store(spark, name)
        return write_mart(store, name, DIMENSION_BUILDERS[name](staged_feed(spark, folder)), incremental=True)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Build ``{name}`` from the order feed and write it, adding only unseen keys."
    return job


dim_category_job = _dimension_job("dim_category")
dim_department_job = _dimension_job("dim_department")
dim_shipping_mode_job = _dimension_job("dim_shipping_mode")
dim_delivery_status_job = _dimension_job("dim_delivery_status")
dim_order_status_job = _dimension_job("dim_order_status")
dim_payment_job = _dimension_job("dim_payment")
dim_movement_type_job = _dimension_job("dim_movement_type")
dim_warehouse_job = _dimension_job("dim_warehouse")
dim_customer_geography_job = _dimension_job("dim_customer_geography")
dim_customer_job = _dimension_job("dim_customer")
dim_order_geography_job = _dimension_job("dim_order_geography")
dim_product_job = _dimension_job("dim_product")
dim_order_job = _dimension_job("dim_order")
dim_date_job = _dimension_job("dim_date")


# Reports over the star view -----------------------------------------------------


def star_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """The order-item fact joined to every dimension it slices by."""
    return feed_view(spark, folder)


def feed_orders(spark: SparkSession, folder: str, *wanted: str) -> DataFrame:
    """Weighted per-order rows over the order feed, with the wanted attributes."""
    return M.order_grain(feed_marts(spark, folder), wanted)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted per-line rows of the star view over the order feed."""
    return M.weighted_lines(feed_view(spark, folder))


def overview_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.overview_kpis(feed_orders(spark, folder, "order_status", "delay_between_real_scheduled"))


def order_value_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    marts = feed_marts(spark, folder)
    return R.order_value_kpis(M.order_grain(marts, ()), marts["dim_customer"])


def monthly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_trend(feed_orders(spark, folder, "order_date"))


def segment_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines and revenue per customer segment."""
    return R.segment_breakdown(feed_orders(spark, folder, "customer_segment"))


def delivery_kpis_by_market_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.delivery_kpis_by_market(feed_orders(spark, folder, "market", "order_status", "delay_between_real_scheduled"))


def profit_margin_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_margin_by_category(M.product_lines(feed_marts(spark, folder)))


def profitability_slices_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.profitability_slices(feed_lines(spark, folder))


def approx_distinct_customers_by_market_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_customers_by_market(feed_orders(spark, folder, "market"))


def discount_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.discount_impact(feed_marts(spark, folder)["fact_order_item"])


def customer_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month buy again in later months, and what they spend."""
    return B.customer_retention(staged_feed(spark, folder))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products that are ordered together, and how much more often than chance."""
    return B.products_bought_together(staged_feed(spark, folder))


# Shipping reports ------------------------------------------------------------------


def late_delivery_risk_by_market_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_delivery_risk_by_market(feed_marts(spark, folder))


def shipping_mode_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.shipping_mode_analysis(feed_marts(spark, folder))


def scheduled_vs_actual_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.scheduled_vs_actual(feed_marts(spark, folder))


def regional_late_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.regional_late_rates(feed_marts(spark, folder))


# Inventory reports ---------------------------------------------------------------


def warehouse_stock_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    return INV.warehouse_stock_levels(staged_feed(spark, folder))


def capacity_utilization_job(spark: SparkSession, folder: str) -> DataFrame:
    return INV.capacity_utilization(INV.warehouse_stock_levels(staged_feed(spark, folder)))


def movement_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    return INV.movement_breakdown(staged_feed(spark, folder))


def inventory_turnover_job(spark: SparkSession, folder: str) -> DataFrame:
    return INV.inventory_turnover(staged_feed(spark, folder))


# Quality ------------------------------------------------------------------------------


def staging_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return QA.staging_quality_report(staged_feed(spark, folder))


def built_marts(spark: SparkSession, folder: str, purpose: str) -> dict[str, DataFrame]:
    """Build and store every mart from the order feed; the stored tables.

    Checks run over stored marts, so each mart is computed once however many
    assertions read it, and each assertion reads only its columns.
    """
    store = new_store(spark, purpose)
    refresh_marts(store, staged_feed(spark, folder), incremental=False)
    return stored_marts(store)


def mart_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 108 mart assertions over a build of the order feed."""
    return QA.mart_quality_report(built_marts(spark, folder, "mart_quality_report"))


def inventory_movement_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key and relationship checks of the stock movement fact."""
    return QA.inventory_movement_quality(built_marts(spark, folder, "inventory_movement_quality"))


def unresolved_key_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per foreign key whose lookup found nothing."""
    return QA.unresolved_key_report(built_marts(spark, folder, "unresolved_key_report"))


def dimension_key_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys held by more than one row."""
    return QA.dimension_key_collisions(built_marts(spark, folder, "dimension_key_collisions"), list(DIMENSION_BUILDERS))


# Facts ------------------------------------------------------------------------------


def _facts_job(name: str, needs: list[str]):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        store = new_store(spark, name)
        return refresh_marts(store, staged_feed(spark, folder), incremental=True, names=needs + [name])[name]

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Build ``{name}`` and the marts it looks up from the order feed, and write them."
    return job


fact_order_item_job = _facts_job("fact_order_item", ["dim_product"])
fact_shipping_performance_job = _facts_job("fact_shipping_performance", [])
fact_inventory_movement_job = _facts_job("fact_inventory_movement", ["dim_product", "dim_warehouse", "fact_order_item"])


# Staging and refreshes -----------------------------------------------------------------


def staging_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the order feed into the staging table and write it."""
    store = new_store(spark, "staging_build")
    return RF.build_staging(store, read_raw_feed(spark, table_path(folder, "order_feed")))


def staging_build_lenient_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging the lenient way: bad dates and empty states become null; full overwrite."""
    store = new_store(spark, "staging_build_lenient")
    return RF.build_staging(store, read_raw_feed(spark, table_path(folder, "order_feed")), lenient=True)


def staging_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed, then merge the later batch into it by order item id."""
    store = new_store(spark, "staging_upsert")
    RF.build_staging(store, read_raw_feed(spark, table_path(folder, "order_feed")))
    return RF.merge_into_staging(store, staged_feed(spark, folder, "order_updates")).staging


def high_water_mark_increment_job(spark: SparkSession, folder: str) -> DataFrame:
    """New-batch lines dated strictly after the latest staged order date."""
    return after_high_water_mark(
        staged_feed(spark, folder, "order_updates"), staged_feed(spark, folder), "order_date"
    )


def raw_not_empty_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the raw feed and whether a refresh may proceed."""
    return check_not_empty(read_raw_feed(spark, table_path(folder, "order_feed")), "order_feed")


def mart_incremental_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build all marts from the feed, then refresh them with the later batch."""
    store = new_store(spark, "mart_incremental_refresh")
    RF.initial_build(store, read_raw_feed(spark, table_path(folder, "order_feed")))
    return RF.incremental_refresh(store, read_raw_feed(spark, table_path(folder, "order_updates")))["fact_order_item"]


def mart_full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later batch into staging, then rebuild every mart in full."""
    store = new_store(spark, "mart_full_refresh")
    RF.build_staging(store, read_raw_feed(spark, table_path(folder, "order_feed")))
    RF.merge_into_staging(store, staged_feed(spark, folder, "order_updates"))
    return RF.full_refresh(store)["fact_order_item"]


def gated_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The gated batch refresh with its step log."""
    store = new_store(spark, "gated_refresh")
    log = RF.gated_refresh(store, read_raw_feed(spark, table_path(folder, "order_feed")))
    return spark.createDataFrame(log, RF.STEP_SCHEMA)


def mirror_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts, snapshot them to a replica and verify the copies."""
    source = new_store(spark, "mirror_source")
    RF.initial_build(source, read_raw_feed(spark, table_path(folder, "order_feed")))
    replica = new_store(spark, "mirror_replica")
    return REP.mirror(source, replica)


def cdc_sync_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate a first build, rebuild after the later batch and apply only
    the inserted and updated rows of each mart to the replica."""
    source = new_store(spark, "cdc_source")
    RF.initial_build(source, read_raw_feed(spark, table_path(folder, "order_feed")))
    replica = new_store(spark, "cdc_replica")
    REP.mirror(source, replica).collect()
    RF.merge_into_staging(source, staged_feed(spark, folder, "order_updates"))
    RF.full_refresh(source)
    return REP.sync_all(source, replica)


# Landed CSV files ------------------------------------------------------------------------


def csv_load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines parsed, loaded and rejected by the positional load."""
    return CSV.load_report(read_feed_lines(spark, table_path(folder, "feed_lines")))


def raw_csv_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw rows of the landed files' well-formed lines."""
    run = new_run_folder(spark, "raw_csv_load")
    return CSV.csv_load(read_feed_lines(spark, table_path(folder, "feed_lines")), run)[0]


def by_name_load_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lines of the files landed for loading by header name; the rejected ones with their reason."""
    lines = read_feed_lines(spark, table_path(folder, "lakehouse_lines"))
    return CSV.load_lines_by_name(lines, new_run_folder(spark, "by_name_load"))[1]


def _staged_columns(raw: DataFrame) -> DataFrame:
    """The raw columns that staging keeps, under lower-case names."""
    return raw.select(*[F.col(c).alias(c.lower()) for c in raw.columns if c not in DROPPED_RAW_IDS])


def csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order feed as headed CSV files and read them back."""
    landing = new_run_folder(spark, "csv_export")
    CSV.csv_export(read_raw_feed(spark, table_path(folder, "order_feed")), landing)
    return _staged_columns(CSV.read_exported(spark, landing))


def copy_mapped_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the order feed into the second warehouse's raw table."""
    copied = copy_mapped(read_raw_feed(spark, table_path(folder, "order_feed")))
    return _staged_columns(new_store(spark, "copy_mapped").overwrite("raw_supply_chain", copied))


def combine_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """One raw table of the lines loaded from files and the messages landed from the stream."""
    streamed = stream_land_messages_job(spark, folder).select(*RAW_NAMES)
    return _staged_columns(new_store(spark, "combine_feeds").overwrite(
        "raw_supply_chain", combine_feeds(raw_csv_load_job(spark, folder), streamed)))


# API polls and the order stream ----------------------------------------------------------


def poll_latest_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest order of every successful poll."""
    return POLL.latest_order_per_poll(read_polls(spark, table_path(folder, "poll_responses")))


def poll_all_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of every successful poll."""
    return POLL.all_orders_per_poll(read_polls(spark, table_path(folder, "poll_responses")))


def ended_polls(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """The stored polls as a stream that ends with them."""
    IN.closing_poll(read_polls(spark, table_path(folder, "poll_responses"))).write.parquet(f"{run}/closing")
    polls = file_stream(spark, single_file_glob(folder, "poll_responses"), POLLS_SCHEMA)
    return polls.unionByName(file_stream(spark, f"{run}/closing", POLLS_SCHEMA))


def live_order_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Carry new orders from the polls through the message stream and landed
    CSV files into the raw table; return the table's staged columns."""
    run = new_run_folder(spark, "live_order_ingest")
    IN.publish_new_orders(ended_polls(spark, folder, run), f"{run}/topic", f"{run}/_published").awaitTermination()
    IN.ingest_orders(file_stream(spark, f"{run}/topic", IN.BROKER_SCHEMA), run, f"{run}/_ingested").awaitTermination()
    return _staged_columns(IN.ingested(spark, run))


def poll_change_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the polls through per-feed change detection; publish emitted
    orders as JSON and return the emitted rows."""
    run = new_run_folder(spark, "poll_change_detection")
    emitted = SP.detect_new_orders_stream(ended_polls(spark, folder, run))
    query = SP.start_publishing(emitted, f"{run}/emitted", f"{run}/messages", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/emitted").select("feed_id", "poll_seq", "order_item_id")


def stream_publish_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the later batch as JSON messages to a folder standing in for
    the topic, and return the published values."""
    run = new_run_folder(spark, "stream_publish_orders")
    SM.publish(read_raw_feed(spark, table_path(folder, "order_updates")), "text", f"{run}/topic")
    return spark.read.text(f"{run}/topic")


def stream_decode_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the order stream; return the rejected messages' positions."""
    run = new_run_folder(spark, "stream_decode_messages")
    messages = file_stream(spark, single_file_glob(folder, "order_messages"), MESSAGES_SCHEMA)
    SM.decode_and_land(messages, f"{run}/landed", f"{run}/checkpoint").awaitTermination()
    return SM.landed(spark, f"{run}/landed", rejected=True).select("topic_partition", "msg_offset", "arrival_ts")


def stream_refresh_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts from the feed, then upsert and refresh per micro-batch
    of the order stream; return the shipping fact once the stream is drained."""
    store = new_store(spark, "stream_refresh_marts")
    raw = read_raw_feed(spark, table_path(folder, "order_feed"))
    store.overwrite(RF.RAW_TABLE, raw, key="Order_Item_Id")
    RF.initial_build(store, store.read(RF.RAW_TABLE))
    messages = file_stream(spark, single_file_glob(folder, "order_messages"), MESSAGES_SCHEMA)
    SM.refresh_from_stream(messages, store, f"{store.root}/_checkpoint").awaitTermination()
    return store.read("fact_shipping_performance")


def stream_land_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the order stream and return the landed raw rows with their
    stream position; rejected messages are set aside."""
    run = new_run_folder(spark, "stream_land_messages")
    messages = file_stream(spark, single_file_glob(folder, "order_messages"), MESSAGES_SCHEMA)
    SM.decode_and_land(messages, f"{run}/landed", f"{run}/checkpoint").awaitTermination()
    return SM.landed(spark, f"{run}/landed", rejected=False)


def stream_upsert_raw_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every micro-batch of decoded messages into the raw table (the
    order feed to start with) by item id; return the raw table afterwards."""
    store = new_store(spark, "stream_upsert_raw")
    store.overwrite(RF.RAW_TABLE, read_raw_feed(spark, table_path(folder, "order_feed")), key="Order_Item_Id")
    messages = file_stream(spark, single_file_glob(folder, "order_messages"), MESSAGES_SCHEMA)
    SM.upsert_from_stream(messages, store, f"{store.root}/_checkpoint").awaitTermination()
    return store.read(RF.RAW_TABLE)


def headline_kpis_by_market_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every headline measure (lines, revenue, delivery shares, order value,
    profit per order, revenue per customer) per market."""
    return R.kpis_by(feed_orders(spark, folder, "market", "order_status", "delay_between_real_scheduled"), ["market"])


def expire_table_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild staging and the marts after a later batch, then delete the data
    files that the current tables don't use; what each table holds afterwards."""
    store = new_store(spark, "expire_table_versions")
    RF.initial_build(store, read_raw_feed(spark, table_path(folder, "order_feed")))
    RF.merge_into_staging(store, staged_feed(spark, folder, "order_updates"))
    RF.full_refresh(store)
    return RF.expire_versions(store)


def staging_mart_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order items whose lines or sales differ between staging and the
    order-item fact after a later batch was merged and the marts refreshed."""
    store = new_store(spark, "staging_mart_reconciliation")
    RF.initial_build(store, read_raw_feed(spark, table_path(folder, "order_feed")))
    RF.incremental_refresh(store, read_raw_feed(spark, table_path(folder, "order_updates")))
    return QA.item_differences(store.read(RF.STAGING_TABLE), store.read("fact_order_item"))


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts, write the dataset of every dashboard page as a table
    and return each one's page and row count."""
    store = new_store(spark, "dashboard_refresh")
    staging = RF.build_staging(store, read_raw_feed(spark, table_path(folder, "order_feed")))
    refresh_marts(store, staging, incremental=False)
    return refresh_dashboards(store, staging)
