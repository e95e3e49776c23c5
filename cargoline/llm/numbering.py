"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Hash slices that a large group is dealt into. The number is fixed, so that the order of rows in a group depends on no setting.
SLICES = 256


def part_counts(df: DataFrame, group: str, part: str, *sums: Column) -> DataFrame:
    """Rows (and other sums) of every part of every group."""
    return df.groupBy(group, part).agg(F.count(F.lit(1)).alias("rows"), *sums)


def numbered(df: DataFrame, counts: DataFrame, group: str, part: str, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the position of each row in its group, from 0, without gaps.

    ``part`` cuts a group into ordered parts, each small enough for one task;
    ``counts`` holds their rows. Rows are numbered inside their part, and
    every part starts where the parts before it end, so no task ever sees a
    whole group. ``group`` and ``part`` must not hold nulls.
    """
    upto = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select(group, part, (F.sum("rows").over(upto) - F.col("rows")).alias("__start"))
    inside = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    return (
        df.withColumn("__inside", inside)
        .join(starts, [group, part])
        .withColumn(name, F.col("__start") + F.col("__inside"))
        .drop("__start", "__inside")
    )
