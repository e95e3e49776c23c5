"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoline.llm.numbering import SLICES, numbered, part_counts
from cargoline.llm.storage import stored
from cargoline.llm.words import word_count


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words wanted of each source, from ``source`` and ``source_size``.

    Sources in the order of their names, null last, take the weights in turn.
    Together they get the size of the whole corpus, but none more than
    ``most`` times its own; what is cut off goes to the others by weight.
    The sources that reach their limit are those with the lowest limit per
    unit of weight, so one pass over the sources in that order finds the level
    at which the rest share. There is one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights))).withColumns({
        "limit": most * F.col("source_size"), "per_weight": most * F.col("source_size") / F.col("weight")})
    before = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.sum("limit").over(before) + F.col("limit")) / F.sum("weight").over(after)
    return ranked.withColumn("level", level).withColumn("level", F.min(
        F.when(F.col("level") <= F.col("per_weight") * (1 + 1e-12), F.struct("per_weight", "source", "level"))
    ).over(everything)["level"]).select(
        "source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 0,
    id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every document.

    A document's expected number of copies is its source's target over its
    source's size. The expectations are summed along the source in order of
    size, from one random offset, and a document is taken once for each whole
    number that the sum passes on it. So sizes are represented evenly, no
    document is taken more than ``most`` times (rounded up), and the same
    input and seed give the same mix.

    Documents without words count as size 0. A null source is a source of its
    own. Repeated rows are sampled each for itself. Columns of the four names
    are replaced.
    """
    octave = F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
    sized = docs.drop("source_size", "target", "copies").withColumns({
        "size": word_count(F.col(text)),
        "__source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
        "__identity": F.xxhash64(F.lit(seed), F.col(id), F.col(text)),
    }).withColumn("__part", octave * SLICES + F.pmod("__identity", F.lit(SLICES)).cast("int"))
    parts = stored(part_counts(sized, "__source", "__part", F.sum("size").alias("size")), "mixture")
    sizes = parts.groupBy(F.when(F.col("__source") != "", F.substring("__source", 2, 2**31 - 1)).alias("source")).agg(
        F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("__source"), "source_size", "target")
    placed = numbered(sized, parts, "__source", "__part", [F.col("size"), F.col("__identity")], "__place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("__source")), F.lit(1 << 20)) / float(1 << 20)
    return placed.join(targets, "__source").withColumn(
        "copies", (F.floor(rate * (F.col("__place") + 1) + offset) - F.floor(rate * F.col("__place") + offset)).cast("int")
    ).drop("__source", "__part", "__place", "__identity")


def copied(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes."""
    return mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("__copy")
