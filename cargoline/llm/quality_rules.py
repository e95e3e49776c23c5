"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a policy, which is a set of rules, is applied
later by masking bits, and the effect of leaving out a rule is read from the
counts of the bit patterns. No text is read again for either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.words import WHITE_SPACE, words

SYMBOLS = "#*$%&|<>"

#: Failure condition of each rule over the measurements; the position is its bit.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
    "no_text": "n_words = 0",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
STRICT = Policy("strict-1", tuple(RULES))


def _with(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more.

    A window becomes one number: its hash in the high bits, its position in as
    many low bits as the text needs. Sorted, repeats are neighbours, and their
    positions in order give the number of words that they cover together.
    Twenty thousand words leave 49 bits to the hash, so two different windows
    meet in fewer than one of a million such texts.
    """
    places = F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(F.size(tokens))).cast("int")) - 1

    def positions(mask: Column) -> Column:
        windows = F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(tokens) - 3),
            lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).bitwiseOR(mask) - mask + i))
        return _with(windows, lambda w: F.sort_array(F.transform(
            F.filter(w, lambda x, i: (F.get(w, i - 1).bitwiseOR(mask) == x.bitwiseOR(mask))
                     | (F.get(w, i + 1).bitwiseOR(mask) == x.bitwiseOR(mask))),
            lambda x: x.bitwiseAND(mask).cast("int"))))

    covered = F.aggregate(
        _with(places, positions), F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")))
    return F.when(F.size(tokens) < 4, F.lit(0)).otherwise(covered["n"])


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules read. A null text measures as an empty one.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines``, the lines that hold a word; ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, the words inside three-word windows that
    occur more than once. Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    found = F.struct(
        _with(words(body), lambda w: F.struct(F.size(w).alias("n"), _repeated(w).alias("repeated"))).alias("words"),
        _with(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("unique"))).alias("lines"),
        F.length(F.translate(body, WHITE_SPACE, "")).alias("chars"),
        F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).alias("symbols"))
    m = F.col("__measured")
    return docs.withColumn("__measured", found).withColumns({
        "n_words": m["words"]["n"].cast("long"),
        "word_chars": m["chars"].cast("long"),
        "n_symbols": m["symbols"].cast("long"),
        "n_lines": m["lines"]["n"].cast("long"),
        "n_dup_lines": (m["lines"]["n"] - m["lines"]["unique"]).cast("long"),
        "n_repeat_words": m["words"]["repeated"].cast("long"),
    }).drop("__measured")


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failures``: the bits of the rules that each document fails.

    Documents are neither dropped nor joined, so repeated rows and null ids
    stay as they are; an empty table gives an empty ledger.
    """
    bits = " + ".join(f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(RULES.values()))
    return measured(docs, text).withColumn("failures", F.expr(bits))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by bit pattern, of which there are at most two
    to the number of rules, so the shuffle does not grow with the ledger.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, rule in enumerate(RULES) if rule in policy.rules])
    fails = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return patterns.select("bits", "count", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule"))
