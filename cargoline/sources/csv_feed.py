"""Landed CSV files of the raw feed.

Two loaders, as the two warehouses load them:

* by position: every data line binds its fields to the 64 raw columns in
  file order, skipping each file's header line; a malformed line is set
  aside as a reject instead of failing the load;
* by header name: files are read recursively, fields bind by the header's
  column names, backslash escapes quotes, and the text is converted to the
  raw types.

Lines are parsed with Spark's own CSV parser (``from_csv``), one line per
row, so any number of files and lines is spread over the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoline.schemas import RAW_COLUMNS, RAW_NAMES

# Field texts read as null; ``Null`` and other spellings stay values.
NULL_TOKENS = ("NULL", "null")

_TEXT_SCHEMA = ", ".join(f"`{n}` string" for n in RAW_NAMES) + ", `__corrupt` string"
_POSITIONAL_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "__corrupt",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _null_tokens(c: Column) -> Column:
    return F.when(~c.isin(*NULL_TOKENS), c)


def _typed(c: Column, dt: T.DataType) -> Column:
    return c if isinstance(dt, T.StringType) else c.try_cast(dt)


def _parsed(lines: DataFrame, keep: list[str]) -> tuple[DataFrame, dict, Column]:
    """Lines with their fields parsed into ``__f``; typed fields and the
    reject condition as expressions over it."""
    parsed = lines.select(*keep, F.from_csv(F.col("line"), _TEXT_SCHEMA, _POSITIONAL_OPTIONS).alias("__f"))
    texts = {n: _null_tokens(F.col(f"__f.{n}")) for n in RAW_NAMES}
    typed = {n: _typed(texts[n], dt) for n, dt in RAW_COLUMNS}
    misfit = [texts[n].isNotNull() & typed[n].isNull() for n, dt in RAW_COLUMNS if not isinstance(dt, T.StringType)]
    bad = F.col("__f.__corrupt").isNotNull() | reduce(lambda a, b: a | b, misfit)
    return parsed, typed, bad


def parse_lines_by_position(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse data lines of landed files into typed raw rows, marking rejects.

    ``lines`` holds ``file_name``, ``line_no`` (1-based) and ``line``; line 1
    of every file is its header and is skipped. The result keeps
    ``file_name`` and ``line_no`` (and the text with ``keep_text``), the 64
    raw columns and ``rejected``, true for a line with the wrong number of
    fields or a value that does not fit its column's type.
    """
    keep = ["file_name", "line_no"] + (["line"] if keep_text else [])
    parsed, typed, bad = _parsed(lines.where(F.col("line_no") != 1), keep + ([] if keep_text else ["line"]))
    return parsed.select(*keep, *[typed[n].alias(n) for n in RAW_NAMES], bad.alias("rejected"))


LOADED = "loaded"
REJECTED = "rejected"


def csv_load(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Positional load into ``folder``: (typed raw rows, rejected lines).

    Lines are parsed once and written once, split by outcome, so each line
    is parsed a single time however the two results are used. Rejected
    lines keep their file, line number and text.
    """
    parsed = parse_lines_by_position(lines, keep_text=True)
    out = parsed.select(
        "file_name",
        "line_no",
        F.when(F.col("rejected"), F.col("line")).alias("line"),
        *RAW_NAMES,
        F.when(F.col("rejected"), F.lit(REJECTED)).otherwise(F.lit(LOADED)).alias("outcome"),
    )
    out.write.mode("overwrite").partitionBy("outcome").parquet(folder)
    written = lines.sparkSession.read.schema(out.schema).parquet(folder)
    good = written.where(F.col("outcome") == LOADED).select(*RAW_NAMES)
    rejects = written.where(F.col("outcome") == REJECTED).select("file_name", "line_no", "line")
    return good, rejects


def load_report(lines: DataFrame) -> DataFrame:
    """Per landed file: data lines parsed, rows loaded and lines rejected.

    One pass and one aggregation over all lines: the header line counts
    toward its file (so a header-only file reports zeros) but is not parsed.
    """
    parsed, _, bad = _parsed(lines, ["file_name", "line_no", "line"])
    flags = parsed.select(
        "file_name",
        (F.col("line_no") != 1).alias("is_data"),
        F.when(F.col("line_no") != 1, bad).alias("rejected"),
    )
    return flags.groupBy("file_name").agg(
        F.count_if(F.col("is_data")).cast("long").alias("lines_parsed"),
        F.count_if(F.col("is_data") & ~F.col("rejected")).cast("long").alias("rows_loaded"),
        F.count_if(F.col("is_data") & F.col("rejected")).cast("long").alias("rows_rejected"),
    )


def numbered_lines(spark: SparkSession, path: str, work_folder: str) -> DataFrame:
    """Lines of landed files with their number, as ``file_name``, ``line_no`` and ``line``.

    Files are found recursively and read in splits, in parallel. Lines are
    written once, with the split that they came from; a split's first number
    follows from the lines in the splits before it, so no file is held whole.
    """
    read = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))
    read.write.mode("overwrite").parquet(work_folder)
    rows = spark.read.parquet(work_folder)
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("file_name", "split").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("lines")).withColumn(
        "before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    return rows.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("before") + F.col("seq") - F.col("first") + 1).alias("line_no"), "line")


#: Closes every line while it is parsed. Where it turns up tells how many fields the line has; an open quotation mark swallows it.
_LINE_END = "\x01end of line\x01"
#: Why a line can't be loaded by name.
BAD_FIELDS, BAD_VALUE = "fields", "value"


def parse_lines_by_name(lines: DataFrame) -> DataFrame:
    """Bind the data lines of landed files to the raw columns by each file's own header.

    Fields may be quoted, and a backslash escapes a quotation mark. Raw columns
    are found by exact name in any order; one that the header lacks is null,
    and other columns are ignored. An empty field is null, while NULL is text.
    Adds the typed raw columns and ``reason``, null for a line that loads:
    ``fields`` if a quotation mark stays open or the number of fields isn't the
    header's, else ``value`` if a number column holds no such number.
    """
    heads = lines.where("line_no = 1")
    width = heads.agg(F.max(F.regexp_count("line", F.lit(",")))).first()[0]
    schema = ", ".join(f"_c{i} string" for i in range((width or 0) + 2))
    options = {"escape": "\\", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = F.from_csv(F.concat("line", F.lit(f",{_LINE_END}")), schema, options)
    split = lines.withColumn("__row", parsed).withColumn("__fields", F.array(*[F.col(f"__row._c{i}") for i in range((width or 0) + 2)])).withColumn(
        "__n", F.array_position("__fields", F.lit(_LINE_END)) - 1).drop("__row")
    raw_names = F.array(*[F.lit(n) for n in RAW_NAMES])
    headers = split.where("line_no = 1").select("file_name", F.col("__n").alias("__wanted"), F.transform(
        raw_names, lambda n: (F.array_position("__fields", n) - 1).cast("int")).alias("__places"))
    data = split.where("line_no != 1").join(headers, "file_name")
    texts = {n: F.nullif(F.get("__fields", F.get("__places", F.lit(i))), F.lit("")) for i, n in enumerate(RAW_NAMES)}
    texts = {n: F.when(F.get("__places", F.lit(i)) >= 0, texts[n]) for i, n in enumerate(RAW_NAMES)}
    bound = data.select("file_name", "line_no", "line", (F.col("__n") == F.col("__wanted")).alias("__whole"), *[t.alias(n) for n, t in texts.items()])
    numbers = [(n, dt) for n, dt in RAW_COLUMNS if not isinstance(dt, T.StringType)]
    misfit = reduce(lambda a, b: a | b, [F.col(n).isNotNull() & F.col(n).try_cast(dt).isNull() for n, dt in numbers])
    reason = F.when(~F.coalesce("__whole", F.lit(False)), BAD_FIELDS).when(misfit, BAD_VALUE)
    return bound.select("file_name", "line_no", "line", reason.alias("reason"), *[_typed(F.col(n), dt).alias(n) for n, dt in RAW_COLUMNS])


def load_lines_by_name(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load landed lines by header name into ``folder``: (typed raw rows, rejected lines with their reason).

    Every line is parsed once and written once, as a row or into quarantine.
    """
    parsed = parse_lines_by_name(lines)
    bad = F.col("reason").isNotNull()
    out = parsed.select(
        "file_name", "line_no", F.when(bad, F.col("line")).alias("line"), "reason", *[F.when(~bad, F.col(n)).alias(n) for n in RAW_NAMES],
        F.when(bad, F.lit(REJECTED)).otherwise(F.lit(LOADED)).alias("outcome"))
    out.write.mode("overwrite").partitionBy("outcome").parquet(folder)
    written = lines.sparkSession.read.schema(out.schema).parquet(folder)
    return (written.where(F.col("outcome") == LOADED).select(*RAW_NAMES),
            written.where(F.col("outcome") == REJECTED).select("file_name", "line_no", "reason", "line"))


def csv_load_by_name(spark: SparkSession, path: str, work_folder: str) -> tuple[DataFrame, DataFrame]:
    """Load landed CSV files by header name: (typed raw rows, rejected lines with their reason)."""
    return load_lines_by_name(numbered_lines(spark, path, f"{work_folder}/lines"), f"{work_folder}/rows")


def csv_export(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write raw rows as headed CSV files in raw column order.

    Text is double-quoted when needed with quotes doubled inside; nulls are
    empty fields; leading and trailing spaces are kept. Text may hold line
    breaks, so a reader can't split a file; a partition therefore goes into
    several files of at most ``rows_per_file`` rows.
    """
    (
        df.select(*RAW_NAMES)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows of headed CSV files in raw column order; text may hold line breaks."""
    text = T.StructType([T.StructField(n, T.StringType()) for n in [*RAW_NAMES, "__corrupt"]])
    rows = (
        spark.read.schema(text)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("columnNameOfCorruptRecord", "__corrupt")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return typed_from_text(rows).where(~F.col("rejected")).select(*RAW_NAMES)


def typed_from_text(text: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed raw columns plus ``rejected`` from 64 text columns in raw order
    (and a ``__corrupt`` column marking lines with a wrong field count)."""
    keep = keep or []
    texts = {n: _null_tokens(F.col(f"`{n}`")) for n in RAW_NAMES}
    typed = {n: _typed(texts[n], dt) for n, dt in RAW_COLUMNS}
    misfit = [texts[n].isNotNull() & typed[n].isNull() for n, dt in RAW_COLUMNS if not isinstance(dt, T.StringType)]
    bad = F.col("__corrupt").isNotNull() | reduce(lambda a, b: a | b, misfit)
    return text.select(*keep, *[typed[n].alias(n) for n in RAW_NAMES], bad.alias("rejected"))


def stream_landed_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Newly landed CSV files under ``path`` as a stream of text rows bound
    by position (each file's header line skipped), with their file name.

    A micro-batch takes all new files, or as many as one of the two limits
    allows. Where many small files land, limit their bytes: a limit on their
    number would make a batch of every few lines.
    """
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in RAW_NAMES] + [T.StructField("__corrupt", T.StringType())]
    )
    r = (
        spark.readStream.schema(schema)
        .option("header", "true")
        .option("recursiveFileLookup", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "__corrupt")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        r = r.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return r.csv(path).select("*", F.col("_metadata.file_path").alias("file_name"))
