"""Secrets in texts, found by rule and by format.

Three rules find assigned passwords and tokens, access keys and long hex
strings. What they find is labelled by its rule, and from these credentials the
grammar of each format is inferred: the tree of all their prefixes is folded
into a small probabilistic automaton by merging states whose continuations
don't differ more than chance allows. The automata then score the remaining
strings that could be credentials, which finds secrets that no rule names.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.llm.storage import stored

#: The rules in their order: pattern, group of the credential, and its least length.
RULES = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
#: The kind of spans that the automata add.
BY_FORMAT = "format"
KINDS = [*RULES, BY_FORMAT]

#: Other strings of this many characters or more are scored.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
#: Each automaton learns from at most this many distinct strings, taken by their hash, none longer than the second number.
TRAINING_STRINGS, TRAINING_LENGTH = 1000, 256
#: A candidate is a secret if a format makes it this many times (as a power of ten) likelier than the strings that no rule finds do,
#: and than drawing its characters at random.
MARGIN = 3.0

_AT_RANDOM = 1 / 67
#: The share of moves that an automaton leaves to chance, so that no string is impossible.
_CHANCE = 0.01

_FIELDS = ["kind", "start", "end", "value"]
_FOUND = "array<struct<kind: int, start: int, end: int, value: string>>"
_FOUND_ARROW = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def spans_of(text: str | None) -> list[tuple[int, int, int, str]]:
    """Kind, start, end and credential of what the rules find, then the candidates apart from it."""
    text = text or ""
    found = []
    for kind, (pattern, group, least) in enumerate(RULES.values()):
        found += [(kind, *m.span(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = sorted((start, end) for _, start, end, _ in found)
    others, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            others.append((len(RULES), *m.span(), m[0]))
    return found + others


@dataclass(frozen=True)
class Automaton:
    """States with the strings that visit and end in them, and their moves: symbol to state and count."""

    visits: list[int]
    ends: list[int]
    moves: list[dict[str, tuple[int, int]]]

    def likelihood(self, text: str) -> float:
        """The decimal logarithm of the text's probability. An unknown move starts over."""
        state, total = 0, 0.0
        for symbol in text:
            to, count = self.moves[state].get(symbol, (0, 0))
            total += math.log10((1 - _CHANCE) * count / self.visits[state] + _CHANCE * _AT_RANDOM)
            state = to
        return total + math.log10((1 - _CHANCE) * self.ends[state] / self.visits[state] + _CHANCE * _AT_RANDOM)


def _class_of(symbol: str) -> str:
    return "digit" if symbol.isdigit() else "capital" if symbol.isupper() else "letter" if symbol.islower() else "mark"


def _shares(visits: int, ends: int, taken: dict[str, int]) -> dict[str, float]:
    """How the strings in a state go on: by end, by symbol and by class of symbol."""
    shares = {"end": ends / visits}
    for symbol, count in taken.items():
        shares[symbol] = count / visits
        shares[_class_of(symbol)] = shares.get(_class_of(symbol), 0) + count / visits
    return shares


def infer_automaton(strings: Iterable[str], doubt: float = 0.05) -> Automaton:
    """Merge the compatible states of the strings' prefix tree.

    States are settled from the root on. One that is compatible with a settled
    state, first of all with its parent, is merged into it, with all that
    follows; another is settled itself.
    Two states are compatible if the shares of strings that end in them, and
    that go on with each symbol and class of symbols, differ by less than
    Hoeffding's bound, there and wherever both go on.
    """
    visits, ends, moves = [0], [0], [{}]
    for text in strings:
        at = 0
        visits[0] += 1
        for symbol in text:
            if symbol not in moves[at]:
                moves[at][symbol] = len(visits)
                visits.append(0)
                ends.append(0)
                moves.append({})
            at = moves[at][symbol]
            visits[at] += 1
        ends[at] += 1
    taken = [{symbol: visits[to] for symbol, to in move.items()} for move in moves]
    spread = math.sqrt(math.log(2 / doubt) / 2)

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            bound = spread * (visits[a] ** -0.5 + visits[b] ** -0.5)
            one, other = _shares(visits[a], ends[a], taken[a]), _shares(visits[b], ends[b], taken[b])
            if any(abs(one.get(k, 0) - other.get(k, 0)) >= bound for k in one.keys() | other.keys()):
                return False
            pairs += [(moves[a][symbol], moves[b][symbol]) for symbol in moves[a].keys() & moves[b].keys()]
        return True

    def fold(into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            visits[a] += visits[b]
            ends[a] += ends[b]
            for symbol, to in moves[b].items():
                taken[a][symbol] = taken[a].get(symbol, 0) + taken[b][symbol]
                if symbol in moves[a]:
                    pairs.append((moves[a][symbol], to))
                else:
                    moves[a][symbol] = to

    settled, ahead = [0], deque((0, symbol) for symbol in sorted(moves[0]))
    known = {0}
    while ahead:
        parent, symbol = ahead.popleft()
        state = moves[parent][symbol]
        if state in known:
            continue
        match = next((s for s in (parent, *reversed(settled)) if compatible(s, state)), None)
        if match is None:
            settled.append(state)
            known.add(state)
            ahead.extend((state, s) for s in sorted(moves[state]))
        else:
            moves[parent][symbol] = match
            fold(match, state)
            ahead.extend((s, c) for s in settled for c in sorted(moves[s]) if moves[s][c] not in known)
    number = {state: i for i, state in enumerate(settled)}
    return Automaton([visits[s] for s in settled], [ends[s] for s in settled], [
        {c: (number[to], taken[s][c]) for c, to in moves[s].items()} for s in settled])


def train_formats(found: DataFrame) -> dict[str, Automaton]:
    """An automaton per kind of string that the texts hold, from a bounded sample of each."""
    strings = found.select(F.explode("__found").alias("f")).select("f.kind", "f.value").where(F.length("value") <= TRAINING_LENGTH).distinct()
    formats = {}
    for kind, name in enumerate(KINDS):
        sample = strings.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(TRAINING_STRINGS).collect()
        if sample:
            formats[name] = infer_automaton(r["value"] for r in sample)
    return formats


def is_secret(formats: dict[str, Automaton], text: str) -> bool:
    """Whether a credential format explains the string far better than other strings and chance do."""
    others = max(formats[BY_FORMAT].likelihood(text), math.log10(_AT_RANDOM) * (len(text) + 1))
    return any(formats[name].likelihood(text) - others >= MARGIN for name in RULES if name in formats)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text of every document by ``spans``: kind, start and end of each secret.

    Positions count characters, and the end is exclusive. Spans are in order of
    their start, then of ``KINDS``. Spans by rule may overlap each other; those
    by format overlap none. Texts are read once, whole; the credentials and
    candidates in them are written, learned from and scored. A null text is
    empty. Documents are neither joined nor dropped, so repeated rows and null
    ids stay; a column named ``spans`` is replaced. Where no text has a
    credential, there is no format to find others by.
    """
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(_FIELDS, span)) for span in spans_of(t.as_py())] for t in texts], _FOUND_ARROW)

    found = stored(docs.withColumn("__found", search(F.col(text))).drop(text), "secrets")
    formats = train_formats(found)
    learned = BY_FORMAT in formats and len(formats) > 1

    @F.arrow_udf("array<boolean>")
    def judged(values: pa.Array) -> pa.Array:
        return pa.array([[learned and is_secret(formats, s) for s in strings.as_py()] for strings in values], pa.list_(pa.bool_()))

    others = F.filter("__found", lambda x: x["kind"] == KINDS.index(BY_FORMAT))
    secret = judged(F.transform(others, lambda x: x["value"]))
    kept = F.concat(
        F.filter("__found", lambda x: x["kind"] < KINDS.index(BY_FORMAT)),
        F.filter(others, lambda x, i: F.get("__secret", i)))
    in_order = F.sort_array(F.transform(kept, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("number"), x["end"].alias("end"))))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return found.withColumn("__secret", secret).withColumn("spans", F.transform(in_order, lambda x: F.struct(
        F.get(names, x["number"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))).drop("__found", "__secret")
