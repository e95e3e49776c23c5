"""Shards are even, gapless and whole, also when one value fills most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargoline.llm import sharding


def sharded(docs, shards):
    rows = sharding.with_coordinates(docs, ["size", "source"], F.xxhash64("doc_id")).withColumn("__weight", F.col("size"))
    return sharding.assign_shards(rows, sharding.fit_tree(rows, shards))


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_bytes_are_even(spark, shards):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), (1 + F.pmod(F.xxhash64("id"), F.lit(900))).alias("size"),
                                     F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 7 > 0, F.concat(F.lit("s"), F.col("id") % 9)).alias("source"))
    weights = [r["w"] for r in sharded(docs, shards).groupBy("shard").agg(F.sum("size").alias("w")).collect()]
    assert len(weights) == shards
    assert max(weights) < 1.02 * min(weights)


def test_splits_follow_metadata(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit(10).cast("long").alias("size"), F.concat(F.lit("s"), F.col("id") % 2).alias("source"))
    assert sharded(docs, 2).select("shard", "source").distinct().count() <= 3


def test_long_names_are_told_apart(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit(10).cast("long").alias("size"),
                                    F.concat(F.lit("https://www.site"), F.col("id") % 4).alias("source"))
    assert sharded(docs, 4).select("shard", "source").distinct().count() <= 7


def test_values_are_ranked_in_order(spark):
    docs = spark.createDataFrame([("b",), ("a",), (None,), ("é",), ("a",), ("",), ("B",)], "source string")
    assert sorted(map(tuple, sharding.value_ranks(docs, "source").collect())) == [("", 1), ("B", 2), ("a", 3), ("b", 4), ("é", 5)]


def test_assignment_runs_no_python(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "id as size", "string(id % 3) as source")
    assert "Python" not in sharded(docs, 4)._jdf.queryExecution().toString()


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(None, 5, None), (1, 5, "a"), (1, 5, "a")], "doc_id long, size long, source string")
    assert sharded(docs, 16).count() == 3
    assert sharded(docs.limit(0), 16).count() == 0
    assert sharding.shards_for(1000, 300) == 4
