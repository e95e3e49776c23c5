"""The operators applied to the tables of a corpus folder.

Each job takes a session and the folder that holds ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet, works on whole tables and whole texts,
and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoline.llm import decontamination, filter_audit, language_model, mixture, near_duplicates, packing, quality_rules, secret_formats, sharding, token_counts, toxicity, url_rules
from cargoline.llm.numbering import SLICES, numbered, part_counts
from cargoline.llm.storage import stored
from cargoline.operators.relational import lookup

#: Hosts and paths that the URL job allows or blocks.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

SHARDS = 16


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_ledger_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measurements, failed rules and the strict policy's verdict for every document."""
    ledger = quality_rules.quality_ledger(_table(spark, sf_dir, "documents"))
    base_failed = ~quality_rules.passes(quality_rules.BASE)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & quality_rules.passes(quality_rules.STRICT)).alias("kept"), "failures")


def url_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The longest fitting rule and the verdict for every page's URL."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in zip(("host", "path", "verdict"), rule)]) for rule in URL_RULES])))
    return url_rules.judge_urls(_table(spark, sf_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 takes."""
    mixed = mixture.mix_sources(_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def metadata_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, cut along size, source and language."""
    docs = _table(spark, sf_dir, "documents")
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.select("doc_id", "source", "lang", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    placed = sharding.with_coordinates(sized, ["size", "source", "lang"], F.xxhash64("doc_id", "text_crc32"))
    rows = stored(placed.select("doc_id", "size", "text_crc32", "__at", F.col("size").alias("__weight")), "shards")
    sharded = sharding.assign_shards(rows, sharding.fit_tree(rows, SHARDS)).withColumn(
        "__part", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int"))
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return numbered(sharded, part_counts(sharded, "shard", "__part"), "shard", "__part", order, "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _remainder(n: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo ``n``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(0))


def benchmark_overlap_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_benchmark_text(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as packed sequences of 2048 token ids."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), token_counts.tokenizer_path("byte_bpe_50k.tiktoken"))


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the ids is never learned from."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, sf_dir, "labels").where(_remainder(5) != 0))
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return token_counts.with_token_counts(docs, token_counts.tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, named by its lowest id."""
    return near_duplicates.with_classes(_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id")


def language_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log probability of every document under a model that a tenth of them is held out from."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", (_remainder(10) == 0).alias("held_out"))
    model, vocabulary = language_model.train_language_model(docs.where(~F.col("held_out")))
    return language_model.score_texts(docs, model, vocabulary).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def filter_audit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from every source at each step of each order."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    labels = _table(spark, sf_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = lookup(filter_audit.with_failures(docs), labels, ["doc_id"])
    return filter_audit.audit_filters(judged, "part", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def secret_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document: how many each rule finds, and where all of them are."""
    found = secret_formats.find_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    by_rule = F.filter("spans", lambda x: x["kind"] != secret_formats.BY_FORMAT)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_formats.RULES]
    return found.select("doc_id", *counts, F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
