"""Copying raw rows into a second warehouse's raw layout.

The second warehouse stores the order zip code as text and the two order dates
under lower-case names. Text keeps its full length and numbers their 64 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.schemas import RAW_NAMES

RENAMED = {"Order_Date": "order_date", "Shipping_Date": "shipping_date"}
AS_TEXT = ("Order_Zipcode",)


def copy_mapped(df: DataFrame) -> DataFrame:
    """The 64 raw columns in order under the second warehouse's names and types."""
    return df.select(*[(F.col(n).cast("string") if n in AS_TEXT else F.col(n)).alias(RENAMED.get(n, n)) for n in RAW_NAMES])


def combine_feeds(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """One raw table of batch-loaded and streamed rows, duplicates kept."""
    return batch.unionByName(streamed)
