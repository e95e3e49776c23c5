"""Typed reads of the order-feed tables.

Every read passes an explicit schema, so a file with drifted types fails
loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cargoline.schemas import RAW_SCHEMA

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

POLLS_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("poll_seq", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """The Parquet file of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """The 64-column raw order feed (or a later batch of it)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of landed CSV files: file name, 1-based line number, text."""
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Order-stream messages with their topic position and arrival time."""
    return spark.read.schema(MESSAGES_SCHEMA).parquet(path)


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Responses of the order API, one per feed and poll sequence number."""
    return spark.read.schema(POLLS_SCHEMA).parquet(path)
