"""The toxicity classifier on documents that it has not seen."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from cargoline.llm import jobs, toxicity


def test_held_out_accuracy(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    scores = jobs.toxicity_job(spark, folder).where("held_out")
    labels, docs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("labels", "documents"))
    joined = scores.join(labels, "doc_id").where("toxic is not null").join(docs.select("doc_id", "lang"), "doc_id")
    hits = Counter({(r["lang"], r["toxic"], r["predicted"]): r["count"] for r in joined.groupBy("lang", "toxic", "predicted").count().collect()})
    found, missed = ({lang: hits[lang, 1, p] for lang in ("en", "fr", "de", "es")} for p in (1, 0))
    assert sum(found.values()) >= 0.85 * sum([*found.values(), *missed.values()])
    for lang, least in {"en": 0.85, "fr": 0.95, "de": 0.7, "es": 0.65}.items():
        assert found[lang] >= least * (found[lang] + missed[lang]), (lang, found, missed)
    assert sum(n for (_, *pair), n in hits.items() if pair == [0, 1]) <= 0.01 * sum(n for (_, *pair), n in hits.items() if pair == [0, 0])


def test_odd_rows_and_missing_classes(spark):
    docs = spark.createDataFrame([(1, "fine words"), (2, None), (None, ""), (1, "fine words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, None), (None, 1), (2, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 0"), labels.limit(0)):
        model = toxicity.train_toxicity(docs, known)
        rows = docs.select(toxicity.toxicity_score(model, F.col("text")).alias("score")).collect()
        assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
    assert docs.limit(0).select(toxicity.toxicity_score(model, F.col("text"))).count() == 0
