"""Streaming sources and micro-batch sinks.

Sources are ordinary ``readStream`` frames: a message broker in production,
or files landed in a folder. Sinks written from ``foreachBatch`` put each
batch into its own sub-folder named by batch id and replace it on replay, so
a batch retried after a failure is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a glob) as a stream."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def broker_stream(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """A message-broker topic as a stream, e.g. ``fmt='kafka'`` with its
    ``kafka.bootstrap.servers`` and ``subscribe`` options. New consumers
    start from the latest offset unless ``startingOffsets`` says otherwise."""
    opts = {"startingOffsets": "latest", **options}
    return broker_messages(spark.readStream.format(fmt).options(**opts).load())


def broker_messages(records: DataFrame) -> DataFrame:
    """A connector's records under the names and types that the message decoder reads."""
    return records.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch idempotently: a replay replaces its own folder."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def single_file_glob(folder: str, name: str) -> str:
    """A glob matching exactly the Parquet file ``name`` in ``folder``.

    File stream sources take folders or globs, not single file paths.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
