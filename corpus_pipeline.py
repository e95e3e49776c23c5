"""From raw documents to packed token ids, one written stage after the other.

Every stage takes the session, the documents that the stage before it kept and
the folder of the input tables. All but the last return documents with their
columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoline.llm import decontamination, mixture, near_duplicates, packing, token_counts, toxicity
from cargoline.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't find toxic."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that repeat a benchmark item.

    A document of which at least half repeats benchmark items is dropped.
    """
    found = decontamination.find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    left = found.where((F.col("n_hit") == 0) | (2 * F.col("n_hit") < F.col("n_words")))
    return left.withColumns({"text": F.col("clean_text"), "n_chars": F.when(F.col("n_hit") > 0, F.length("clean_text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, some several times, in the proportions that the source weights ask for."""
    return mixture.copied(mixture.mix_sources(docs)).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 token ids with the documents they hold."""
    return packing.pack_documents(docs, token_counts.tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_to_weights),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading each stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
