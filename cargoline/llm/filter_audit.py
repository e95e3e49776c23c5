"""How the filters of a corpus interact: what each removes in every order.

A set of filters removes a document if any of them rejects it. Counted for all
sets of filters, these removals tell what happens at each step of each order,
and their Hart-Mas-Colell potential gives every filter's fair share, so no
order has to be run.
"""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.storage import stored
from cargoline.llm.words import words
from cargoline.operators.relational import lookup

#: The audited filters; each one's position is its bit. The last rejects copies, the others read the text alone.
FILTERS = "ABCDE"


def _text_failures(text: Column) -> Column:
    """The bits of the filters A to D that reject a text."""
    n_words, distinct = F.size(words(text)), F.size(F.array_distinct(words(text)))
    rejects = [
        n_words < 200,
        100 * distinct < 50 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(found, 1 << bit).otherwise(0) for bit, found in enumerate(rejects)), F.lit(0))


def with_failures(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace the text of every document by ``failures``, the bits of the filters that reject it.

    A document is a copy if a smaller id anywhere in the table has the same
    text. The smallest id of each text is found first, which combines copies
    before the shuffle; looking it up by id then spreads the copies of one
    text over all tasks. A null text counts as empty, a null id is neither
    smaller nor larger than another, and repeated rows stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.drop("failures").withColumns({
        "__alone": _text_failures(body), "__digest": F.unhex(F.sha2(body, 256))}).drop(text), "filter-audit")
    first = rows.groupBy("__digest").agg(F.min(id).alias(id)).where(F.col(id).isNotNull()).withColumn("__first", F.lit(True))
    copied = F.col("__first").isNull() & F.col(id).isNotNull()
    return lookup(rows, first, [id, "__digest"]).withColumn(
        "failures", F.col("__alone") + F.when(copied, 1 << FILTERS.index("E")).otherwise(0)).drop("__alone", "__digest", "__first")


def _potentials(removed: str) -> str:
    """SQL for the potential of every set of filters, times 120, from the documents that each set removes.

    The potential of a set is what it removes, plus the potentials of the sets
    that lack one of its filters, divided by its number of filters. These sets
    have smaller numbers, so one pass in order of number finds them all. Times
    120, every potential is a whole number.
    """
    n = len(FILTERS)
    smaller = " + ".join(f"if(s & {1 << bit} != 0, p[s ^ {1 << bit}], 0L)" for bit in range(n))
    return (f"aggregate(sequence(1, {(1 << n) - 1}), array(0L), "
            f"(p, s) -> concat(p, array(({math.factorial(n)} * {removed}[s] + {smaller}) div bit_count(s))))")


def audit_filters(rows: DataFrame, part: str, losses: dict[str, Column]) -> DataFrame:
    """What each filter removes at each step of each order, per value of ``part``.

    ``rows`` has ``failures``; ``losses`` names columns that count the removed
    rows where a condition holds. One row per part, order and step, with

    * ``kept`` and ``removed``: rows left after the step, and taken by it;
    * ``redundant``: rows that the step's filter rejects but an earlier one took;
    * ``unique_fails``: rows that no other filter rejects;
    * ``shapley``: rows that the filter removes, summed over all orders.

    Rows are counted by part and bits first, of which there are 32 to a part.
    A null part is a part of its own; without rows there are no parts.
    """
    n, everything = len(FILTERS), (1 << len(FILTERS)) - 1
    counts = {"removed": F.lit(True), **losses}
    patterns = rows.groupBy(F.col(part), F.col("failures").alias("__bits")).agg(
        *[F.count_if(found).alias(f"__{name}") for name, found in counts.items()])
    by_set = [F.array(*[F.coalesce(F.sum(F.when(F.col("__bits").bitwiseAND(F.lit(s)) != 0, F.col(f"__{name}"))), F.lit(0))
                        for s in range(everything + 1)]).alias(f"__{name}") for name in counts]
    parts = patterns.groupBy(part).agg(F.sum("__removed").alias("__rows"), *by_set).withColumn(
        "__potential", F.expr(_potentials("__removed")))
    orders = ", ".join(f"'{''.join(order)}'" for order in permutations(FILTERS))
    steps = parts.selectExpr("*", f"explode(array({orders})) as filter_order").selectExpr(
        "*", f"explode(sequence(1, {n})) as step").selectExpr(
        "*", f"shiftleft(1, instr('{FILTERS}', substr(filter_order, step, 1)) - 1) as __own",
        f"aggregate(sequence(1, step), 0, (s, k) -> s | shiftleft(1, instr('{FILTERS}', substr(filter_order, k, 1)) - 1)) as __after")
    change = {name: f"__{name}[__after] - __{name}[__after ^ __own]" for name in counts}
    return steps.selectExpr(
        f"`{part}`", "filter_order", "step", "__rows - __removed[__after] as kept", f"{change['removed']} as removed",
        f"__removed[__own] - ({change['removed']}) as redundant",
        f"__removed[{everything}] - __removed[{everything} ^ __own] as unique_fails",
        *[f"{change[name]} as {name}" for name in losses],
        f"__potential[{everything}] - __potential[{everything} ^ __own] as shapley")
