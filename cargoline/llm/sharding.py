"""Sharding by a k-d tree over document metadata.

The tree halves the corpus again and again at the weighted median of the
dimension in which a node is widest. Shards get nearly equal bytes and hold
documents of like metadata, so a reader that filters on it skips shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cargoline.llm.numbering import numbered, part_counts
from cargoline.llm.storage import stored
from cargoline.operators.relational import lookup

BINS = 4096
_TIE_BITS = 20


@dataclass(frozen=True)
class Split:
    """Rows of shards from ``first`` on move to ``upper`` where ``dimension`` exceeds ``most``."""

    first: int
    upper: int
    dimension: int
    most: int


def value_ranks(docs: DataFrame, name: str) -> DataFrame:
    """Every value of a column but null, and its ``rank`` from 1 in sorted order.

    The values are sorted by ranges, so any number of them may differ.
    """
    values = stored(docs.where(F.col(name).isNotNull()).select(name).distinct().repartitionByRange(name).withColumns(
        {"__all": F.lit(0), "__part": F.spark_partition_id()}), "values")
    ranked = numbered(values, part_counts(values, "__all", "__part"), "__all", "__part", [F.col(name)], "rank")
    return ranked.select(name, (F.col("rank") + 1).alias("rank"))


def with_coordinates(docs: DataFrame, dimensions: Sequence[str], identity: Column) -> DataFrame:
    """Add ``__at``, an array with one whole number per dimension that sorts as its values do.

    Numbers are placed by logarithm and texts by their rank among all values;
    null is lowest. The low bits come from a hash of ``identity``, so a value
    that many rows share can still be cut anywhere.
    """
    places = []
    for i, name in enumerate(dimensions):
        if isinstance(docs.schema[name].dataType, StringType):
            docs = lookup(docs, value_ranks(docs, name).withColumnRenamed("rank", f"__rank{i}"), [name])
            value = F.col(f"__rank{i}")
        else:
            value = (F.log2(F.greatest(F.col(name), F.lit(0)) + 1) * (1 << 34)).cast("long")
        places.append(F.coalesce(value, F.lit(0)) * (1 << _TIE_BITS) + F.pmod(identity, F.lit(1 << _TIE_BITS)))
    return docs.withColumn("__at", F.array(*places)).drop(*[f"__rank{i}" for i in range(len(dimensions))])


def _by_shard(values: dict[int, float], kind: str) -> Column:
    """The value of a row's shard, from one literal array in the plan; null for shards without one."""
    known = ", ".join(str(values.get(shard, "null")) for shard in range(max(values, default=0) + 1))
    return F.expr(f"get(cast(array({known}) as array<{kind}>), __shard)")


def _descend(rows: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Move rows one level down. There is at most one split per shard."""
    dimension, most, upper = (
        _by_shard({s.first: getattr(s, name) for s in splits}, kind) for name, kind in (("dimension", "int"), ("most", "long"), ("upper", "int")))
    return rows.withColumn("__shard", F.when(F.get("__at", dimension) > most, upper).otherwise(F.col("__shard")))


def _medians(rows: DataFrame, nodes: dict[int, dict], slack: float) -> dict[int, int]:
    """For each node, the coordinate up to which its lower part reaches.

    Weights are summed in equal bins between the lowest and highest coordinate
    in question, and the bin that holds the median is cut into bins again,
    until it weighs less than ``slack`` of the node. A task sees sums of at
    most ``BINS`` bins per node, never the rows.
    """
    found: dict[int, int] = {}
    while nodes:
        of = lambda name, kind: _by_shard({n: x[name] for n, x in nodes.items()}, kind)
        at = F.get("__at", of("dimension", "int"))
        placed = rows.select("__shard", "__weight", at.alias("at"), of("low", "long").alias("lowest"), of("high", "long").alias("highest"))
        bins = (
            placed.where("at between lowest and highest")
            .groupBy("__shard", F.expr(f"(at - lowest) div ((highest - lowest) div {BINS} + 1)").alias("bin"))
            .agg(F.sum("__weight").cast("double").alias("weight"), F.min("at").alias("low"), F.max("at").alias("high"))
            .withColumn("goal", of("goal", "double"))
        )
        upto = F.sum("weight").over(Window.partitionBy("__shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
        middle = bins.withColumn("upto", upto).where("upto >= goal").groupBy("__shard").agg(
            F.min(F.struct("bin", "weight", "low", "high", "upto")).alias("m")).select("__shard", "m.*").collect()
        for m in middle:
            node = nodes[m["__shard"]]
            if m["low"] == m["high"] or m["weight"] <= slack * node["total"]:
                found[m["__shard"]] = m["high"]
                del nodes[m["__shard"]]
            else:
                node |= {"low": m["low"], "high": m["high"], "goal": node["goal"] - (m["upto"] - m["weight"])}
    return found


def fit_tree(rows: DataFrame, shards: int, slack: float = 0.001) -> list[list[Split]]:
    """The splits of each level. ``rows`` has ``__at`` (coordinates) and ``__weight`` (bytes).

    A node for several shards is cut where its lower part weighs as much as
    the shards that it will hold. Only sums per node reach the caller.
    """
    levels: list[list[Split]] = []
    held = {0: shards}
    rows = rows.withColumn("__shard", F.lit(0))
    scale: list[float] = []
    while any(n > 1 for n in held.values()):
        width = len(scale) or len(rows.select("__at").first()["__at"] if rows.head(1) else [])
        if not width:
            return []
        ends = [f(F.get("__at", F.lit(d))).alias(f"{k}{d}") for d in range(width) for k, f in (("low", F.min), ("high", F.max))]
        stats = {r["__shard"]: r for r in rows.groupBy("__shard").agg(F.sum("__weight").alias("total"), *ends).collect()}
        span = lambda s, d: (s[f"high{d}"] >> _TIE_BITS) - (s[f"low{d}"] >> _TIE_BITS)
        scale = scale or [max(1, span(stats[0], d)) for d in range(width)]
        nodes = {}
        for first, count in held.items():
            if count > 1 and first in stats:
                s = stats[first]
                widest = max(range(width), key=lambda d: span(s, d) / scale[d])
                total = float(s["total"])
                nodes[first] = {"dimension": widest, "low": s[f"low{widest}"], "high": s[f"high{widest}"],
                                "total": total, "goal": total * (count // 2) / count}
        dimension = {n: x["dimension"] for n, x in nodes.items()}
        splits = [Split(n, n + held[n] // 2, dimension[n], most) for n, most in _medians(rows, nodes, slack).items()]
        levels.append(splits)
        held = {k: v for n, c in held.items() for k, v in (((n, c // 2), (n + c // 2, c - c // 2)) if c > 1 else ((n, c),))}
        rows = _descend(rows, splits)
    return levels


def shards_for(total_bytes: int, target_bytes: int) -> int:
    """How many shards bring each down to the target size."""
    return max(1, math.ceil(total_bytes / target_bytes))


def assign_shards(rows: DataFrame, tree: list[list[Split]], name: str = "shard") -> DataFrame:
    """Add each row's shard; ``rows`` has ``__at``, which goes. No shuffle."""
    rows = rows.withColumn("__shard", F.lit(0))
    for splits in tree:
        rows = _descend(rows, splits)
    return rows.withColumn(name, F.col("__shard")).drop("__at", "__shard")
