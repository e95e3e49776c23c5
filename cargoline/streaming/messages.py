"""The order stream: decode, land, upsert into raw and refresh the marts.

Each micro-batch is handled in ``foreachBatch`` with ordinary DataFrame
jobs. Every write is idempotent (batch folders replaced on replay, keyed
upserts, insert-only marts), so a batch replayed after a failure adds
nothing twice. Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoline.operators.relational import one_row_per_key, split_null_keys
from cargoline.plans.refresh import RAW_BATCH_TABLE, RAW_TABLE, merge_and_refresh
from cargoline.plans.staging import stage_raw
from cargoline.schemas import RAW_NAMES, RAW_SCHEMA
from cargoline.sources.csv_feed import typed_from_text
from cargoline.sources.feed import MESSAGES_SCHEMA
from cargoline.sources.json_feed import decode_records, encode_record
from cargoline.sources.tables import TableStore
from cargoline.sources.workspace import read_batches

POSITION = ["topic_partition", "msg_offset", "arrival_ts"]
LANDED = "landed"
REJECTED = "rejected"


def _landing_schema(*origin: T.StructField) -> T.StructType:
    """Where a record came from, its text if it was rejected, its raw columns, and the outcome."""
    return T.StructType([*origin, *RAW_SCHEMA.fields, T.StructField("outcome", T.StringType())])


MESSAGE_LANDING = _landing_schema(*MESSAGES_SCHEMA.fields)
FILE_LANDING = _landing_schema(T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType()))


def land_batch(batch: DataFrame, folder: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Decode one micro-batch and write it once, split by outcome.

    Accepted messages keep their position and the 64 raw columns; rejected
    ones keep their position and text. The single write (partitioned by
    ``outcome``) decodes each message exactly once, and a replay replaces
    the batch's folder. Returns (accepted rows, rejected messages) read back.
    """
    decoded = decode_records(batch, "value", keep=POSITION)
    out = decoded.select(
        *POSITION,
        F.when(F.col("rejected"), F.col("value")).alias("value"),
        *RAW_NAMES,
        F.when(F.col("rejected"), F.lit(REJECTED)).otherwise(F.lit(LANDED)).alias("outcome"),
    )
    path = f"{folder}/batch={batch_id}"
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = batch.sparkSession.read.schema(out.schema).parquet(path)
    good = written.where(F.col("outcome") == LANDED).select(*POSITION, *RAW_NAMES)
    bad = written.where(F.col("outcome") == REJECTED).select(*POSITION, "value")
    return good, bad


def decode_and_land(messages: DataFrame, landing: str, checkpoint: str):
    """Start a query that lands every message of the stream, decoded into
    raw rows or set aside with its position and text.

    Each batch lands under ``landing/batch=<id>/outcome=<landed|rejected>``; every
    message ends up in exactly one of the two parts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, landing, batch_id)

    return (
        messages.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed(spark: SparkSession, landing: str, rejected: bool) -> DataFrame:
    """Accepted rows (``rejected=False``) or rejected messages of a landing folder."""
    rows = read_batches(spark, landing, MESSAGE_LANDING).where(F.col("outcome") == (REJECTED if rejected else LANDED))
    if rejected:
        return rows.select(*POSITION, "value")
    return rows.select(*POSITION, *RAW_NAMES)


def upsert_raw(store: TableStore, rows: DataFrame, key: str = "Order_Item_Id") -> DataFrame:
    """Upsert decoded raw rows into the stored raw table by item id; the latest
    arrival of an item within the batch wins. Returns the batch rows kept.
    Only the buckets of the raw table that hold these items are rewritten."""
    keyed, _ = split_null_keys(rows, key)
    batch = one_row_per_key(keyed, key, latest_by=["arrival_ts", "topic_partition", "msg_offset"])
    kept = store.overwrite(RAW_BATCH_TABLE, batch.select(*RAW_NAMES))
    store.merge(RAW_TABLE, kept, key)
    return kept


def refresh_from_stream(messages: DataFrame, store: TableStore, checkpoint: str):
    """Start a query that, per micro-batch, upserts decoded messages into raw,
    merges them into staging and appends unseen keys to every mart
    (dimensions before facts; the calendar is regenerated).

    The store must already hold the raw table, staging and the marts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, _ = land_batch(batch, f"{store.root}/landed_messages", batch_id)
        fresh = upsert_raw(store, good)
        if not fresh.isEmpty():
            merge_and_refresh(store, stage_raw(fresh))

    return (
        messages.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def upsert_from_stream(messages: DataFrame, store: TableStore, checkpoint: str):
    """Start a query that lands each micro-batch and upserts its decoded rows
    into the stored raw table by item id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, _ = land_batch(batch, f"{store.root}/landed_messages", batch_id)
        upsert_raw(store, good)

    return (
        messages.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def load_files_stream(files: DataFrame, store: TableStore, checkpoint: str):
    """Start a query that appends the rows of each newly landed CSV file to
    the stored raw table; malformed lines go to a rejects table with their
    text. A replayed batch replaces its own rejects and its rows in a
    per-batch folder, so nothing is appended twice."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        text = F.coalesce("__corrupt", F.to_csv(F.struct(*RAW_NAMES), {"escape": '"'}))
        typed = typed_from_text(batch.withColumn("line", text), keep=["file_name", "line"])
        path = f"{store.root}/landed_files/batch={batch_id}"
        out = typed.select(
            "file_name",
            F.when(F.col("rejected"), F.col("line")).alias("line"),
            *RAW_NAMES,
            F.when(F.col("rejected"), F.lit(REJECTED)).otherwise(F.lit(LANDED)).alias("outcome"),
        )
        out.write.mode("overwrite").partitionBy("outcome").parquet(path)

    return (
        files.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed_files(spark: SparkSession, store: TableStore) -> DataFrame:
    """Raw rows appended from landed files so far (every batch folder)."""
    rows = read_batches(spark, f"{store.root}/landed_files", FILE_LANDING)
    return rows.where(F.col("outcome") == LANDED).select(*RAW_NAMES)


def rejected_lines(spark: SparkSession, store: TableStore) -> DataFrame:
    """File and text of the malformed lines of landed files so far."""
    rows = read_batches(spark, f"{store.root}/landed_files", FILE_LANDING)
    return rows.where(F.col("outcome") == REJECTED).select("file_name", "line")


def publish(df: DataFrame, fmt: str, path: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Publish rows as unkeyed UTF-8 JSON messages with all raw fields.

    ``fmt='kafka'`` writes to a topic given in ``options``; ``fmt='text'``
    writes the messages to a folder that stands in for the topic. Returns
    the published messages.
    """
    messages = df.select(encode_record().alias("value"))
    w = messages.write.format(fmt).options(**(options or {}))
    if fmt == "text":
        w.mode("append").save(path)
    else:
        w.save()
    return messages

