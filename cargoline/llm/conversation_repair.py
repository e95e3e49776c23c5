"""Repairing the order of roles in conversations at least cost.

A repaired conversation is empty or alternates between user and assistant,
ending with the assistant, after an optional system turn. Every turn is kept,
given another role or deleted, and missing turns are inserted. What one turn
costs between two states of the pattern is a small matrix, in which costs add
up along a path and the cheapest path counts. Such matrices combine in any
grouping: equal neighbours are a power of one matrix, and long conversations
are cut into pieces that are solved apart and then joined.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoline.llm.storage import stored
from cargoline.llm.words import WHITE_SPACE

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Positions are cut into pieces of two to this power, so no task holds more turns of a conversation.
PIECE_BITS = 12

#: The states before a turn: nothing yet, after the system turn, after the user, after the assistant.
#: Each has the state that a role leads to.
_MOVES = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: The role that may be inserted, or given to a turn, in each state.
_NEXT = ["u", "u", "a", "u"]
_STATES = range(4)
_FAR = 1 << 60
_ROLES = {"u": "user", "a": "assistant"}

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


def _with_inserts(costs: Vector) -> Vector:
    """Costs from each state on, if missing turns may be inserted first."""
    costs = [min(c, _FAR) for c in costs]
    for _ in _STATES:
        for s in _STATES:
            costs[s] = min(costs[s], INSERT + costs[_MOVES[s][_NEXT[s]]])
    return tuple(costs)


#: Costs at the end of a conversation.
END = _with_inserts((0, _FAR, _FAR, 0))


def _choices(turn: str, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn: letter, cost and next state, in order of the letters.

    ``turn`` is the initial of the role and the fault: b (blank), d
    (duplicate), t (truncated) or a point.
    """
    role, fault = turn
    choices = [("D", DELETE, state)]
    if fault in ".t":
        extra = TRUNCATED if fault == "t" else 0
        if role in _MOVES[state]:
            choices.append(("K", extra, _MOVES[state][role]))
        choices.append(("R", REROLE + extra, _MOVES[state][_NEXT[state]]))
    return choices


@lru_cache(maxsize=100_000)
def _costs_before(turn: str, after: Vector) -> Vector:
    """Costs from each state before a turn, from those after it."""
    return _with_inserts(tuple(min(cost + after[to] for _, cost, to in _choices(turn, s)) for s in _STATES))


def _combined(first: Matrix, second: Matrix) -> Matrix:
    return tuple(tuple(min(_FAR, *(row[k] + second[k][j] for k in _STATES)) for j in _STATES) for row in first)


@lru_cache(maxsize=None)
def _power(turn: str, bit: int) -> Matrix:
    """The matrix of two to the power of ``bit`` equal turns."""
    if bit:
        half = _power(turn, bit - 1)
        return _combined(half, half)
    columns = [_costs_before(turn, tuple(0 if s == end else _FAR for s in _STATES)) for end in _STATES]
    return tuple(zip(*columns))


def _runs(roles: str, faults: str) -> list[tuple[str, int]]:
    """Equal neighbours as one turn and their number. Turns that must go are equal whatever their role."""
    runs: list[tuple[str, int]] = []
    for role, fault in zip(roles, faults):
        turn = "-b" if fault in "bd" else role + fault
        if runs and runs[-1][0] == turn:
            runs[-1] = (turn, runs[-1][1] + 1)
        else:
            runs.append((turn, 1))
    return runs


@lru_cache(maxsize=10_000)
def piece_matrix(roles: str, faults: str) -> Matrix:
    """The least cost of a piece between every two states."""
    total: Matrix = tuple(tuple(0 if i == j else _FAR for j in _STATES) for i in _STATES)
    for turn, n in _runs(roles, faults):
        for bit in range(n.bit_length()):
            if n >> bit & 1:
                total = _combined(total, _power(turn, bit))
    return total


def costs_after(pieces: list[Matrix]) -> list[Vector]:
    """The costs from each state on, before the first piece and after each."""
    costs = [END]
    for matrix in reversed(pieces):
        costs.append(tuple(min(row[k] + costs[-1][k] for k in _STATES) for row in matrix))
    return costs[::-1]


@lru_cache(maxsize=100_000)
def _decided(turn: str, after: Vector, state: int) -> tuple[str, int]:
    """The letters, least first, of the cheapest edits up to and with one turn, and the state they lead to."""
    before, letters = _costs_before(turn, after), ""
    while True:
        best = {letter: to for letter, cost, to in _choices(turn, state) if cost + after[to] == before[state]}
        step = _MOVES[state][_NEXT[state]]
        if INSERT + before[step] == before[state]:
            best["I"] = step
        letter = min(best)
        letters, state = letters + letter, best[letter]
        if letter != "I":
            return letters, state


def edits(roles: str, faults: str, after: Vector, state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits of a piece entered in ``state``, one letter each, and the state it is left in.

    Of equally cheap edits, those whose letters come first in order.
    """
    turns = [turn for turn, n in _runs(roles, faults) for _ in range(n)]
    ahead, costs = [], after
    for turn in reversed(turns):
        # Only differences between states matter, and there are few of them to remember.
        costs = tuple(c - min(costs) for c in costs)
        ahead.append(costs)
        costs = _costs_before(turn, costs)
    letters = []
    for turn in turns:
        found, state = _decided(turn, ahead.pop(), state)
        letters.append(found)
    while last and after[state]:
        letters.append("I")
        state = _MOVES[state][_NEXT[state]]
    return "".join(letters), state


def resulting_turns(letters: str, roles: str, state: int) -> list[dict]:
    """The turns that edits leave: place of the turn in the piece, step before it, new role if any, and whether it is inserted."""
    turns, place, step = [], 0, 0
    for letter in letters:
        if letter != "D":
            role = roles[place] if letter == "K" else _NEXT[state]
            turns.append({"place": place, "step": step, "role": None if letter == "K" else _ROLES[role], "inserted": letter == "I"})
            state = _MOVES[state][role]
        place, step = (place, step + 1) if letter == "I" else (place + 1, 0)
    return turns


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with ``__at``, a number that rises by one from turn to turn within each piece of the table.

    Turns go by their number, null first, then by role and text. Sorting by
    ranges spreads one long conversation over many tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in ("__id", "__turn", "__role")]
    start = F.substring("__text", 1, 64).asc_nulls_first()
    placed = turns.repartitionByRange(*order, start).sortWithinPartitions(*order, F.col("__text").asc_nulls_first())
    return stored(placed.withColumn("__at", F.monotonically_increasing_id()), "conversation-turns")


def _judged(ordered: DataFrame) -> DataFrame:
    """The initial of each turn's role, and its first fault."""
    shown = F.btrim(F.coalesce("__text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.substring("__role", 1, 1)
    turns = ordered.select(
        "__id", "__turn", "__at", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
        F.when(shown == "", "b").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".").alias("fault"))
    first = ordered.groupBy("__id", "__role", F.sha2("__text", 256)).agg(F.min("__at").alias("__at")).select("__at", F.lit(True).alias("first"))
    return turns.join(first, "__at", "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))).drop("first")


def _pieces(judged: DataFrame) -> DataFrame:
    """One row for each piece of a conversation: its roles and faults as strings, its counts and its matrix."""
    @F.arrow_udf("array<array<long>>")
    def matrix(roles: pa.Array, faults: pa.Array) -> pa.Array:
        return pa.array([piece_matrix(r, f) for r, f in zip(roles.to_pylist(), faults.to_pylist())], pa.list_(pa.list_(pa.int64())))

    def wrong(one: Column, other: Column) -> Column:
        return ~F.concat(one, other).isin("su", "ua", "au")

    turns = F.sort_array(F.collect_list(F.struct("__at", "role", "fault", "__turn")))
    text = lambda name: F.array_join(F.transform("t", lambda x: x[name]), "")
    known = F.array_compact(F.transform("t", lambda x: x["__turn"]))
    pieces = judged.groupBy("__id", F.shiftright("__at", PIECE_BITS).alias("piece")).agg(turns.alias("t")).select(
        "__id", F.col("t")[0]["__at"].alias("start"), text("role").alias("roles"), text("fault").alias("faults"),
        F.size(F.filter("t", lambda x, i: (i > 0) & wrong(F.get("t", i - 1)["role"], x["role"]))).alias("wrong"),
        F.size(F.array_distinct(known)).alias("numbers"), F.array_min(known).alias("low"), F.array_max(known).alias("high"))
    row = Window.partitionBy("__id").orderBy("start")
    before = row.rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumns({
        "wrong": F.col("wrong") + F.coalesce(wrong(F.right(F.lag("roles").over(row), F.lit(1)), F.left("roles", F.lit(1))).cast("int"), F.lit(0)),
        "numbers": F.col("numbers") - F.coalesce((F.max("high").over(before) == F.col("low")).cast("int"), F.lit(0)),
    }).withColumn("matrix", matrix("roles", "faults"))


def repair_conversations(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Audit every conversation, and repair its turns.

    A turn's role is told by its initial: s, u or a. Its first fault counts:
    blank, duplicate (role and text came earlier in the conversation) or
    truncated (the last character is no full stop, exclamation or question
    mark). Blank and duplicate turns must go; a truncated turn that stays costs
    ``TRUNCATED``.

    Returns one row per conversation with ``gaps`` in the turn numbers,
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles
    can't follow each other), the ``cost`` of the repair and its ``audit``: K
    (keep), R (new role), D (delete) or I (insert) in order, least in order of
    letters among the cheapest. And the repaired turns with their role and
    text, ordered by ``place`` and ``step``; inserted ones are empty, without a
    number. Turns with equal numbers go by role and text. A null id is a
    conversation of its own; null roles fit nowhere, and null texts are blank.
    Other columns are left out. An empty table gives two.
    """
    ordered = _in_order(turns.select(*[F.col(c).alias(f"__{n}") for n, c in zip(("id", "turn", "role", "text"), (id, turn, role, text))]))
    pieces = stored(_pieces(_judged(ordered)), "conversation-pieces")

    @F.arrow_udf("array<array<long>>")
    def costs(matrices: pa.Array) -> pa.Array:
        return pa.array([costs_after(m) for m in matrices.to_pylist()], pa.list_(pa.list_(pa.int64())))

    @F.arrow_udf("array<struct<letters: string, to: int>>")
    def paths(roles: pa.Array, faults: pa.Array, after: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (roles, faults, after, first, last)))
        return pa.array([[dict(zip(("letters", "to"), edits(r, f, tuple(a), s, end))) for s in (range(1) if start else _STATES)]
                         for r, f, a, start, end in rows], pa.list_(pa.struct([("letters", pa.string()), ("to", pa.int32())])))

    @F.arrow_udf("array<int>")
    def states(ends: pa.Array) -> pa.Array:
        found = []
        for pieces in ends.to_pylist():
            entered = [0]
            for to in pieces:
                entered.append(to[entered[-1]])
            found.append(entered)
        return pa.array(found, pa.list_(pa.int32()))

    @F.arrow_udf("array<struct<place: int, step: int, role: string, inserted: boolean>>")
    def left(letters: pa.Array, roles: pa.Array, state: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (letters, roles, state)))
        kind = pa.struct([("place", pa.int32()), ("step", pa.int32()), ("role", pa.string()), ("inserted", pa.bool_())])
        return pa.array([resulting_turns(*row) for row in rows], pa.list_(kind))

    chains = pieces.groupBy("__id").agg(F.sort_array(F.collect_list(F.struct("start", "matrix"))).alias("chain")).withColumn(
        "costs", costs(F.transform("chain", lambda x: x["matrix"])))
    ahead = chains.select(F.inline(F.transform("chain", lambda x, i: F.struct(
        x["start"].alias("start"), F.get("costs", i + 1).alias("after"), (i == 0).alias("first"), (i == F.size("chain") - 1).alias("last"),
        F.when(i == 0, F.get(F.get("costs", F.lit(0)), F.lit(0))).alias("cost")))))
    solved = pieces.drop("matrix").join(ahead, "start").withColumn("paths", paths("roles", "faults", "after", "first", "last"))
    count = lambda fault: F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(fault), F.lit("")))).alias(fault)
    whole = stored(solved.groupBy("__id").agg(
        F.sort_array(F.collect_list(F.struct("start", "roles", "paths"))).alias("chain"), F.sum("cost").alias("cost"), count("b"), count("d"), count("t"),
        F.sum("wrong").alias("illegal"), F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    ).withColumn("states", states(F.transform("chain", lambda x: F.transform(x["paths"], lambda p: p["to"])))), "conversation-repairs")

    chosen = F.transform("chain", lambda x, i: F.get(x["paths"], F.get("states", i))["letters"])
    audits = whole.select(
        F.col("__id").alias(id), "gaps", F.col("b").alias("blank"), F.col("d").alias("duplicate"), F.col("t").alias("truncated"),
        "illegal", "cost", F.array_join(chosen, "").alias("audit"))
    changes = whole.select("__id", F.inline(F.transform("chain", lambda x, i: F.struct(
        x["start"].alias("start"), x["roles"].alias("roles"), F.get("states", i).alias("state"),
        F.get(x["paths"], F.get("states", i))["letters"].alias("letters"))))).select(
        "__id", "start", F.explode(left("letters", "roles", "state")).alias("x")).select(
        "__id", (F.col("start") + F.col("x.place")).alias("__at"), "x.step", "x.role", "x.inserted")
    kept = ordered.join(changes.where("not inserted").select("__at", "step", "role"), "__at").select(
        "__id", "__turn", F.coalesce("role", "__role").alias("role"), "__text", "__at", "step")
    added = changes.where("inserted").select(
        "__id", F.lit(None).cast(ordered.schema["__turn"].dataType).alias("__turn"), "role", F.lit("").alias("__text"), "__at", "step")
    repaired = kept.unionByName(added).select(
        F.col("__id").alias(id), F.col("__turn").alias(turn), F.col("role").alias(role), F.col("__text").alias(text), F.col("__at").alias("place"), "step")
    return audits, repaired
