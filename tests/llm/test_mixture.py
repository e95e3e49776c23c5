"""The mix against targets found by repeated resharing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargoline.llm import mixture


def reshared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while True:
        rest = sum(sizes.values()) - sum(target.values())
        level = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if level[s] > most * sizes[s]}
        if not over:
            return target | level
        target |= {s: most * sizes[s] for s in over}
        free -= over


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7919 % 400)), f"s{i * i % 11}" if i % 3 else "s0") for i in range(6000)]
    rows += [(None, None, None), (7, "", "void"), (8, "a b", None), (8, "a b", None), (9, " ", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_and_taken_words(docs):
    mixed = mixture.mix_sources(docs)
    rows = mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    expected = reshared({r["source"]: r["size"] for r in rows})
    for r in rows:
        assert r["size"] == r["source_size"]
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert r["most"] <= 3
        if r["size"] > 1000:
            assert r["taken"] == pytest.approx(r["target"], rel=0.02)
    assert mixed.count() == docs.count()


def test_result_depends_on_no_setting(spark, docs):
    setting = "spark.sql.shuffle.partitions"
    before, found = spark.conf.get(setting), []
    for n in (8, 16):
        spark.conf.set(setting, n)
        found.append(sorted(map(repr, mixture.mix_sources(docs).select("doc_id", "source", "size", "copies").collect())))
    spark.conf.set(setting, before)
    assert found[0] == found[1]


def test_every_size_is_represented_alike(docs):
    """Within any stretch of sizes, a source's documents come as often as its target asks for, give or take few."""
    rows = mixture.mix_sources(docs).where("source = 's1'").orderBy("size").collect()
    rate = rows[0]["target"] / rows[0]["source_size"]
    for start in range(0, len(rows) - 100, 100):
        part = rows[start:start + 100]
        assert abs(sum(r["copies"] for r in part) - rate * len(part)) < 8


def test_reruns_agree_and_copies_are_written_out(docs):
    first, again = (mixture.mix_sources(d).select("doc_id", "copies") for d in (docs, docs.repartition(5)))
    assert first.exceptAll(again).count() == 0
    assert mixture.copied(first).count() == first.agg(F.sum("copies")).first()[0]


def test_empty_table(docs):
    assert mixture.mix_sources(docs.limit(0)).count() == 0
