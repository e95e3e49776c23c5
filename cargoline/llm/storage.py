"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargoline.sources.workspace import new_run_folder

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    The table outlives a lost executor, and later steps read it instead of
    computing it again. While it is written, Python workers get at most 1,000
    rows at once: whole texts by the ten thousand would fill their memory.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    rows = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, 1000)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, rows)
    return spark.read.schema(df.schema).parquet(path)
