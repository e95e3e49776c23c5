"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and the start of a path, and fits that host and all its
subdomains. Written with the host's labels reversed and the path after them,
all URLs that a rule fits under one host lie in one interval of the sorted
keys, and intervals are either nested or apart. Sorting rules and URLs
together therefore leaves, at every URL, the rules that may still be open:
the last rule that began and those that enclose it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoline.llm.numbering import SLICES

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host after the first ``://``, in lower case; empty for null or without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path between the host and a query or fragment; empty for null or without a host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _site(host: Column, labels: Column) -> Column:
    """The last ``labels`` labels of a host, in reverse order."""
    return F.concat_ws(".", F.slice(F.reverse(F.split(host, r"\.")), F.lit(1), labels))


def _open_rules(rules: DataFrame) -> DataFrame:
    """Per rule, the stack of rules open where it begins: those whose path begins its own, and itself.

    Of rules with equal host and path, one that blocks wins.
    """
    distinct = rules.where("host is not null and path is not null").groupBy("host", "path").agg(
        F.min(F.col("verdict") != "block").alias("allows"))
    rule = distinct.select(
        _site("host", F.size(F.split("host", r"\."))).alias("site"), "path",
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "path",
                 F.when(F.col("allows"), "allow").otherwise("block").alias("verdict")).alias("entry"))
    starts = rule.select("site", "path", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))).alias("start"))
    outer = rule.select("site", F.col("path").alias("start"), "entry")
    return starts.join(outer, ["site", "start"]).groupBy("site", "path").agg(F.collect_list("entry").alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). The
    longest rule that fits decides; between equally long ones, that with the
    longer host. Pages that no rule fits, null URLs included, have a null rule
    and the ``default`` verdict. Columns of these four names are replaced, and
    no page is lost or repeated, whatever its id.

    Each distinct URL is placed once under each of its host suffixes that
    carry rules. A suffix with many URLs is dealt over as many sweeps as its
    share of all URLs calls for, each with its own copy of that host's rules.
    The rows are dealt by sweep explicitly: Spark would otherwise keep those of
    one host together, as the join with the host's share leaves them.
    """
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    urls = judged.select("host", "path").distinct()
    stacks = _open_rules(rules)
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.least(F.size(F.split("host", r"\.")), F.lit(deepest))
    points = urls.where(F.lit(deepest > 0)).select(
        "host", "path", F.explode(F.transform(F.sequence(F.lit(1), labels), lambda n: _site(F.col("host"), n))).alias("site"))
    points = points.join(stacks.select("site").distinct(), "site", "left_semi")
    total = max(1, urls.count())
    share = points.groupBy("site").agg(F.ceil(F.count(F.lit(1)) * SLICES / total).cast("int").alias("sweeps"))

    begun = stacks.join(share, "site").select(
        "site", F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)).alias("sweep"), "path", "stack",
        F.lit(None).cast("string").alias("host"))
    placed = points.join(share, "site").select(
        "site", F.pmod(F.xxhash64("host", "path"), F.col("sweeps")).cast("int").alias("sweep"), "path",
        F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"), "host")
    sweep = Window.partitionBy("site", "sweep").orderBy("path", F.col("host").isNotNull())
    open_here = begun.unionByName(placed).repartition("site", "sweep").withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    fitting = open_here.where("host is not null").select("host", "path", F.array_max(
        F.filter("stack", lambda x: F.startswith(F.col("path"), x["path"]))).alias("entry"))
    best = fitting.groupBy("host", "path").agg(F.max("entry").alias("__entry"))
    return judged.drop("rule", "verdict").join(best, ["host", "path"], "left").withColumns({
        "rule": F.col("__entry.rule"), "verdict": F.coalesce("__entry.verdict", F.lit(default))}).drop("__entry")
