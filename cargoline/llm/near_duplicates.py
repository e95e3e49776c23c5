"""Classes of texts that are copies of each other or nearly so.

Two texts are linked if the multisets of their five-word shingles overlap by
0.8 or more (weighted Jaccard), and a class is everything that links connect.
Texts that share a band of their BagMinHash signatures with others are searched
for links: first each bucket's most central text is compared to the rest, then
texts of different classes that share one of their rarest shingles are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.shingles import band_keys, overlap, shingles
from cargoline.llm.storage import stored

SIMILARITY = 0.8
#: Shingles are ordered by how often their slot of this many is used.
_SLOT_BITS = 20
#: Bytes of text that get their signatures together.
_CHUNK = 1_000_000


def _keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        keys, chunk, size = [], [], 0
        for text in texts:
            chunk.append(text.as_py())
            size += len(chunk[-1])
            if size > _CHUNK:
                keys += band_keys(chunk)
                chunk, size = [], 0
        yield pa.array(keys + (band_keys(chunk) if chunk else []), pa.list_(pa.int64()))


def _overlaps(one: pa.Array, other: pa.Array) -> pa.Array:
    """Similarity of texts in pairs; neighbours often share the first text."""
    known, own, found = None, None, []
    for a, b in zip(one, other):
        if a.as_py() != known:
            known = a.as_py()
            own = shingles([known])[1:]
        found.append(overlap(own, shingles([b.as_py()])[1:]))
    return pa.array(found, pa.float64())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a`` - ``b``.

    Every node moves to the lowest of itself and its neighbours, and links
    follow their ends, until none is left between different nodes. Nodes are
    hashes, so their order is random and a constant share of them goes each
    time, also along chains.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    roots = None
    while links.head(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select(
            "node", F.least("node", "to").alias("to")), "moves")
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            roots = stored(roots.join(moves, F.col("root") == moves["node"], "left").select(
                roots["node"], F.coalesce("to", "root").alias("root")), "roots")
        a, b = (moves.select(F.col("node").alias(x), F.col("to").alias(f"{x}_to")) for x in "ab")
        links = stored(links.join(a, "a").join(b, "b").where("a_to <> b_to").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs with ``similarity``, computed from the texts of both."""
    similarity = F.arrow_udf(_overlaps, "double")
    a, b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", similarity("a_text", "b_text").alias("similarity"))


def _passages(text: bytes) -> np.ndarray:
    """A hash for every shingle of a text; repeats of a shingle are numbered, so all differ."""
    _, grams, counts = shingles([text])
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (np.repeat(grams, counts) + repeat.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


def _slots(passages: np.ndarray) -> np.ndarray:
    return (passages >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _slot_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(1 << _SLOT_BITS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            np.add.at(uses, _slots(_passages(text.as_py())), 1)
    used = np.flatnonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["slot", "uses"])


def _sharing_rare_passages(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``texts`` (``node``, ``root``, ``text``) with different roots: all that can be similar.

    Put the passages of all texts in one order. Texts of m and n passages that
    overlap by ``SIMILARITY`` s share at least s / (1 + s) * (m + n) of them. So
    from the first one that they share, both texts must have that many left. No
    such pair is left out, whatever the order. With rare passages first, pages
    that share only a template seldom pass.
    """
    counted = texts.select("text").mapInArrow(_slot_uses, "slot long, uses long").groupBy("slot").agg(
        F.sum("uses").alias("uses")).where("uses > 1").toArrow()
    uses = np.ones(1 << _SLOT_BITS, np.int32)
    uses[counted["slot"].to_numpy()] = np.minimum(counted["uses"].to_numpy(), 2**31 - 1)

    @F.arrow_udf("struct<size: long, skipped: long, passages: array<long>>")
    def rarest(bodies: pa.Array) -> pa.Array:
        rows = []
        for body in bodies:
            passages = _passages(body.as_py())
            often, n = uses[_slots(passages)], len(passages)
            order = np.lexsort((passages, often))
            skipped = int((often == 1).sum())
            end = n - int(np.ceil(SIMILARITY * n - 1e-6)) + 1
            rows.append({"size": n, "skipped": skipped, "passages": passages[order[skipped:end]].view(np.int64)})
        return pa.array(rows, pa.struct([("size", pa.int64()), ("skipped", pa.int64()), ("passages", pa.list_(pa.int64()))]))

    # Spark would repeat a deterministic function below the filter that posexplode implies, in Python workers of its own.
    known = texts.select("node", "root", rarest.asNondeterministic()("text").alias("p")).select("node", "root", "p.*")
    rows = stored(known.select("node", "root", "size", "skipped", F.posexplode("passages").alias("at", "passage")).select(
        "node", "root", "size", "passage", (F.col("size") - F.col("skipped") - F.col("at")).alias("left")), "passages")
    share = SIMILARITY / (1 + SIMILARITY)
    small, large = rows.where(F.col("left") >= 2 * share * F.col("size") - 1e-6).alias("small"), rows.alias("large")
    return small.join(large, F.expr(
        "small.passage = large.passage and small.root <> large.root"
        " and (small.size < large.size or small.size = large.size and small.node < large.node)"
        f" and least(small.left, large.left) >= {share!r}D * (small.size + large.size) - 1e-6")).select(
        F.col("small.node").alias("a"), F.col("large.node").alias("b")).distinct()


def _node(text: str) -> Column:
    """The MD5 of a text in UTF-8; null counts as empty."""
    return F.unhex(F.md5(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")))


def _first_rows(docs: DataFrame, wanted: DataFrame, id: str, text: str) -> DataFrame:
    """One document for each ``node`` in ``wanted``: one that has its ``first_id``.

    The id is part of the key, so copies of one text are spread before they go.
    """
    wanted = wanted.select(F.struct("node", F.col("first_id").alias("id")).alias("__at"))
    return docs.withColumn("__at", F.struct(_node(text).alias("node"), F.col(id).alias("id"))).join(
        wanted, "__at", "left_semi").dropDuplicates(["__at"]).drop("__at")


def text_classes(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: ``node``, its MD5; ``first_id``, the lowest id that has it; ``root``, its class.

    Equal texts are one node from the start, so any number of copies costs one
    comparison. In the bucket of every band value, the text that meets most
    others in all its buckets is compared to the rest: among edited copies it
    is the one closest to their original, to which they are linked if to any.
    Texts of buckets that still hold several classes are then compared to all
    texts of other classes with which they share one of their rarest shingles.
    That leaves out no link between them, so a link is missed only if its texts
    share no band: at similarity 0.8 with a probability of 7e-5.

    A null text counts as empty. Texts without words are alike only if equal.
    """
    keys = F.arrow_udf(_keys, "array<long>")
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    signed = stored(docs.select(F.col(id).alias("id"), _node(text).alias("node"), keys(body).alias("keys")), "signatures")
    nodes = signed.groupBy("node").agg(F.min("id").alias("first_id"))
    buckets = signed.select("node", F.explode("keys").alias("key")).distinct()
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(buckets.join(shared, "key"), "buckets")
    central = stored(met.groupBy("node").agg((-F.sum("n")).alias("far")), "central")
    placed = met.join(central, "node").select("key", "node", "far")
    wanted = nodes.join(central, "node")
    texts = stored(_first_rows(docs, wanted, id, text).select(_node(text).alias("node"), body.alias("text")), "texts")
    leaders = placed.groupBy("key").agg(F.min(F.struct("far", "node")).alias("lead"))
    pairs = placed.join(leaders, "key").where(F.col("node") != F.col("lead.node")).select(
        F.col("lead.node").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_similar(pairs, texts).where(F.col("similarity") >= SIMILARITY).select("a", "b"), "similar")
    placed = stored(met.join(connected(links), "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")), "placed")
    several = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = stored(texts.join(placed.join(several, "key", "left_semi").select("node", "root").distinct(), "node"), "apart")
    pairs = stored(_sharing_rare_passages(apart), "pairs")
    more = stored(_similar(pairs, texts).where(F.col("similarity") >= SIMILARITY).select("a", "b"), "similar")
    roots = connected(links.unionByName(more))
    return stored(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "classes")


def with_classes(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``class_id`` to every document: the lowest id among the documents of its class.

    All rows stay, repeated ones and null ids included; a class whose ids are
    all null has a null ``class_id``. An existing column of that name is replaced.
    """
    classes = text_classes(docs, id, text)
    lowest = classes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = classes.join(lowest, "root").select(F.col("node").alias("__node"), "class_id")
    return docs.drop("class_id").withColumn("__node", _node(text)).join(named, "__node").drop("__node")


def one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each class, one with the lowest id stays.

    Of repeated rows one stays. Columns are those of ``docs``.
    """
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("k")
    kept = text_classes(docs, id, text).groupBy("root").agg(first).select("k.node", "k.first_id")
    return _first_rows(docs, kept, id, text)
