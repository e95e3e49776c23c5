"""New orders from the polled API into the raw table, through the message stream.

Two queries run one after the other or side by side. The first publishes every
new order as a message; the second decodes the messages, lands the orders as
CSV files and loads these into the raw table. The first writes through Spark's
file sink, whose log the second reads, so a message is handed over exactly
once; the second replaces a batch's folders when it repeats the batch. Either
may stop at any point and go on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoline.schemas import RAW_COLUMNS, RAW_NAMES, RAW_SCHEMA
from cargoline.sources.csv_feed import csv_export, read_exported
from cargoline.sources.workspace import read_batches
from cargoline.streaming.messages import land_batch
from cargoline.streaming.polls import PATIENCE, detect_new_orders_stream
from cargoline.streaming.sources import broker_messages

#: The form in which a broker delivers a message.
BROKER_SCHEMA = T.StructType([
    T.StructField("value", T.BinaryType()), T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])


def closing_poll(polls: DataFrame) -> DataFrame:
    """One poll of no feed, long after all others.

    Added to polls that nothing will follow, it moves event time on, so feeds
    stop waiting for polls that are missing.
    """
    late = F.expr(f"interval {PATIENCE}") * 2
    return polls.agg((F.max("polled_at") + late).alias("polled_at")).select(
        *[F.col("polled_at") if f.name == "polled_at" else F.lit(0 if f.name == "poll_seq" else None).cast(f.dataType).alias(f.name)
          for f in polls.schema]).where(F.col("polled_at").isNotNull())


def publish_new_orders(polls: DataFrame, topic: str, checkpoint: str):
    """Start a query that publishes the order of every emitted poll, whole, as one JSON message.

    Every feed is a partition of the topic, and the number of the poll its offset.
    """
    messages = detect_new_orders_stream(polls).select(
        F.encode("record", "UTF-8").alias("value"), F.lit("orders").alias("topic"),
        F.pmod("feed_id", F.lit((1 << 31) - 1)).cast("int").alias("partition"), F.col("poll_seq").alias("offset"),
        F.current_timestamp().alias("timestamp"))
    return (
        messages.writeStream.format("parquet")
        .option("path", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def load_landed_orders(spark: SparkSession, files: str) -> DataFrame:
    """Raw rows of landed CSV files; empty text is null."""
    rows = read_exported(spark, files)
    return rows.select(*[F.nullif(F.col(n), F.lit("")).alias(n) if isinstance(dt, T.StringType) else F.col(n) for n, dt in RAW_COLUMNS])


def ingest_orders(messages: DataFrame, folder: str, checkpoint: str):
    """Start a query that carries a topic's messages into the raw table.

    Per micro-batch, messages are decoded once; rejected ones are set aside
    with their text under ``folder/messages``, accepted orders land as headed
    CSV under ``folder/landing``, and the landed files are appended to the raw
    table under ``folder/raw``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        orders, _ = land_batch(broker_messages(batch), f"{folder}/messages", batch_id)
        landing = f"{folder}/landing/batch={batch_id}"
        csv_export(orders, landing)
        load_landed_orders(batch.sparkSession, landing).write.mode("overwrite").parquet(f"{folder}/raw/batch={batch_id}")

    return (
        messages.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table that ``ingest_orders`` fills."""
    return read_batches(spark, f"{folder}/raw", RAW_SCHEMA).select(*RAW_NAMES)
