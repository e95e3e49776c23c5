"""Physical-plan properties of the batch jobs: no Python evaluation, narrow
scans, and no window over a whole unpartitioned table."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cargoline import jobs
from cargoline.operators.relational import lookup
from cargoline.plans.facts import fact_inventory_movement
from tests.test_reference_parity import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_batch_jobs_run_without_python(spark, tiny_dir, name):
    job, _ = CASES[name]
    plan = _plan(job(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_dimension_reads_only_its_columns(spark, tiny_dir):
    marts = jobs.feed_marts(spark, tiny_dir)
    plan = marts["dim_category"]._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", marts["dim_category"]._jdf.queryExecution().simpleString())
    assert schemas and all(s.lower() == "struct<category_name:string>" for s in schemas), (schemas, plan)


def test_no_window_over_a_whole_table(spark, tiny_dir):
    for name in ("segment_breakdown", "overview_kpis", "profitability_slices", "star_view", "fact_inventory_movement"):
        plan = _plan(CASES[name][0](spark, tiny_dir))
        for m in re.finditer(r"Window \[[^\n]*\], \[([^\]]*)\]", plan):
            assert m.group(1).strip(), f"{name}: unpartitioned window"


def test_null_keys_are_spread_over_partitions(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(8000).select(F.lit(None).cast("string").alias("k"), "id")
        dim = spark.range(100).select(F.col("id").cast("string").alias("k"), F.lit("x").alias("v"))
        sizes = [r["n"] for r in lookup(rows, dim, ["k"]).groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
        assert sum(sizes) == 8000 and max(sizes) < 2000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_reports_scan_only_the_tables_they_need(spark, tiny_dir):
    def scans(report):
        return report._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
    assert scans(jobs.segment_breakdown_job(spark, tiny_dir)) <= 5
    assert scans(jobs.monthly_trend_job(spark, tiny_dir)) <= 7


def test_stock_movements_need_only_the_ids_of_the_order_items(spark, tiny_dir):
    marts = jobs.feed_marts(spark, tiny_dir)
    items = marts["fact_order_item"].where("order_item_id is not null")
    moves = fact_inventory_movement(marts.stg, items.select("order_item_id"), marts["dim_product"], marts["dim_warehouse"])
    keys = moves.where("order_item_key is not null").select("order_item_key").distinct()
    assert sorted(keys.collect()) == sorted(items.select("order_item_key").distinct().collect())
