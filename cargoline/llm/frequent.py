"""Choosing frequent values from a table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Classes of counts between one power of two and the next.
_CLASSES = 32


def most_frequent(counted: DataFrame, most: int, n: str = "n") -> DataFrame:
    """At most ``most`` rows of ``counted``: those with the highest counts.

    Rows are first counted by classes of like counts, of which there are at
    most two thousand. The classes that fit whole, from the highest on, give
    the least count to keep, so no task has to gather and sort candidates.
    """
    level = F.floor(F.log2(n) * _CLASSES)
    kept, least = 0, None
    for row in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > most:
            break
        least = row["level"]
    return counted.where(F.lit(False) if least is None else level >= least)
