"""A toxicity classifier over character n-grams.

Each n-gram that a text contains counts once, scaled by the log ratio of its
frequency in toxic and in other training texts, and a logistic regression
weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.storage import stored

#: Lengths of the n-grams, in characters. The long ones hold most of a word, which tells it from others built of the same syllables.
SHORTEST, LONGEST = 3, 8
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
#: Buckets whose counts travel together.
BLOCK = 1 << 16
#: The classifier learns from at most this many labelled documents, taken by a hash of their id.
TRAINING_DOCUMENTS = 10_000
#: N-grams that the classifier weighs: those that tell the classes apart most surely.
FEATURES = 4096

_STEP, _MIX = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


def ngrams(text: bytes | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct buckets of the text's character n-grams; with ``wanted``, only those that it marks.

    Case doesn't count, and any run of white space is one blank.
    """
    words = (text or b"").decode("utf-8", "replace").lower().split()
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    grams, found = codes, []
    for order in range(2, min(LONGEST, len(codes)) + 1):
        grams = grams[:-1] * _STEP + codes[order - 1:]
        if order >= SHORTEST:
            buckets = ((grams ^ np.uint32(order)) * _MIX >> np.uint32(32 - BUCKET_BITS)).view(np.int32)
            found.append(buckets if wanted is None else buckets[wanted[buckets]])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Buckets with their weights, and the score that a text without any of them gets."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of buckets, the texts of each class that contain each, summed within a task."""
    counts = np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        for text, toxic in zip(*batch.columns):
            counts[int(toxic.as_py())][ngrams(text.as_py())] += 1
    for block in range(0, BUCKETS, BLOCK):
        part = counts[:, block:block + BLOCK]
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part.tobytes()])], names=["block", "counts"])


def _surest(clean_texts: int, toxic_texts: int) -> Callable[[pa.Table], pa.Table]:
    """Picks the buckets of a block that tell the classes apart most surely, with their log ratio."""
    def choose(parts: pa.Table) -> pa.Table:
        clean, toxic = sum(np.frombuffer(c.as_py(), np.int32) for c in parts["counts"]).reshape(2, BLOCK)
        in_clean, in_toxic = (clean + 1) / (clean_texts + 2), (toxic + 1) / (toxic_texts + 2)
        both = (clean + toxic + 1) / (clean_texts + toxic_texts + 2)
        surety = np.where(clean + toxic > 0, np.abs(in_toxic - in_clean) / np.sqrt(both * (1 - both)), -1.0)
        best = np.argsort(-surety, kind="stable")[:FEATURES]
        best = best[surety[best] >= 0]
        return pa.table({"bucket": best + parts["block"][0].as_py(), "ratio": np.log(in_toxic / in_clean)[best], "surety": surety[best]})

    return choose


def _fit(present: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent.

    ``present`` holds the positions of each text's features, whose values are in ``scale``.
    """
    row, feature = np.repeat(np.arange(len(present)), [len(p) for p in present]), np.concatenate(present)
    value = scale[feature]
    rate = 4 / (1 + float(value @ value) / len(labels))
    weights = ahead = np.zeros(len(scale) + 1)
    for step in range(steps):
        sums = np.bincount(row, value * ahead[feature], len(labels)) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels
        slope = np.append(np.bincount(feature, value * error[row], len(scale)), error.sum()) / len(labels)
        moved = ahead - rate * (slope + penalty * np.append(ahead[:-1], 0))
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    return weights[:-1], float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents; rows without id or label are left out.

    Frequencies are summed by Spark over the sample, and only the chosen
    features and the sample's values of them reach the caller. Without
    documents of both classes, every text gets the smoothed share of toxic ones.
    """
    known = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(id).alias("__id")).agg(
        (F.max(label) > 0).cast("int").alias("__toxic"))
    sample = known.orderBy(F.xxhash64("__id"), "__id").limit(TRAINING_DOCUMENTS)
    rows = stored(docs.join(F.broadcast(sample), F.col(id) == F.col("__id")).select(
        F.encode(text, "UTF-8").alias("text"), F.col("__toxic").alias("toxic")), "toxicity")
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bias = float(np.log((n.get(1, 0) + 1) / (n.get(0, 0) + 1)))
    if len(n) < 2:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), bias)
    chosen = rows.mapInArrow(_frequencies, "block long, counts binary").groupBy("block").applyInArrow(
        _surest(n[0], n[1]), "bucket long, ratio double, surety double").orderBy(F.desc("surety"), "bucket").limit(FEATURES).collect()
    chosen = sorted((r["bucket"], r["ratio"]) for r in chosen)
    buckets, ratios = np.array([b for b, _ in chosen], np.int32), np.array([r for _, r in chosen])
    wanted = np.zeros(BUCKETS, bool)
    wanted[buckets] = True

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([np.searchsorted(buckets, ngrams(t.as_py(), wanted)) for t in texts], pa.list_(pa.int32()))

    examples = rows.select("toxic", present("text").alias("features")).toArrow()
    found = [features.values.to_numpy() for features in examples["features"]]
    weights, bias = _fit(found, ratios, examples["toxic"].to_numpy())
    return ToxicityModel(buckets, weights * ratios, bias)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """From 0 to 1, how likely a text is toxic; null scores as an empty text."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        wanted = np.zeros(BUCKETS, bool)
        wanted[model.buckets] = True
        for texts in batches:
            sums = [float(model.weights[np.searchsorted(model.buckets, ngrams(t.as_py(), wanted))].sum()) for t in texts]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums) + model.bias, -500, 500))), pa.float64())

    return score(F.encode(text, "UTF-8"))
