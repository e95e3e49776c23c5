"""Removing benchmark passages from training text.

All benchmark items go into one suffix automaton over words. A document is
streamed through it word by word, and the automaton's state always stands for
the longest run of words up to here that some item contains. Where that run
covers a window of an item, its words are marked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.storage import stored

#: Lower-cases A-Z and blanks what belongs to no word: all ASCII but letters and digits.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("clean", pa.string())])


def folded_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and other than ASCII characters; A-Z in lower case."""
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton of many items that knows where their windows end.

    ``ends[state]`` lists the windows that end wherever the state is reached
    by a long enough match: pairs of a length and the items that hold them.
    """

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        texts = [(item, folded_words(text)) for item, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        own: dict[int, dict[int, set[str]]] = {}
        for item, words in texts:
            size = min(window, len(words))
            state = matched = 0
            for at, word in enumerate(words, 1):
                state, matched = self.next[state][word], matched + 1
                while self.length[self.link[state]] >= size > 0:
                    state = self.link[state]
                    matched = self.length[state]
                if at >= size:
                    own.setdefault(state, {}).setdefault(size, set()).add(item)
        self.ends: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            inherited = self.ends[self.link[state]]
            mine = tuple((n, frozenset(found)) for n, found in sorted(own.get(state, {}).items()))
            self.ends[state] = inherited + mine if mine else inherited

    def _add(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the item so far with one more word."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._add(self.length[last] + 1, {}, 0)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at == -1:
            return new
        to = self.next[at][word]
        if self.length[to] != self.length[at] + 1:
            copy = self._add(self.length[at] + 1, dict(self.next[to]), self.link[to])
            self.link[to] = copy
            while at != -1 and self.next[at].get(word) == to:
                self.next[at][word] = copy
                at = self.link[at]
            to = copy
        if new is None:
            return to
        self.link[new] = to
        return new

    def spans(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged spans of words that lie in an item's window, and the items."""
        follow, link, length, ends = self.next, self.link, self.length, self.ends
        spans: list[list[int]] = []
        items: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
                covered = 0
                for size, found in ends[state]:
                    if size <= matched:
                        covered = max(covered, size)
                        items |= found
                if covered:
                    spans.append([at - covered, at])
        return merged(spans), items


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, joined where they touch."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    return joined


def without_spans(text: bytes, spans: list[int]) -> str:
    """The text without the words from every even to the next odd place in ``spans``."""
    places = [m.span() for m in _WORD.finditer(text)]
    cuts = [0, *(places[at - (i % 2)][i % 2] for i, at in enumerate(spans)), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()


def _examine(automaton: Broadcast) -> Callable[..., Column]:
    """Searches texts for items, given the spans found before; ``clean`` is null where there are no spans.

    Spark repeats deterministic functions below a filter on their result. Each
    repetition would search all texts again, in Python workers of its own.
    """
    @F.arrow_udf("n_words long, n_hit long, spans array<int>, items array<string>, clean string")
    def examine(texts: pa.Array, known: pa.Array) -> pa.Array:
        rows = []
        for text, before in zip(texts, known):
            text, before = text.as_py() or b"", before.as_py()
            words = folded_words(text)
            spans, items = automaton.value.spans(words)
            if spans and before:
                spans = merged(spans + [before[i:i + 2] for i in range(0, len(before), 2)])
            spans = [x for s in spans for x in s] or before
            rows.append({"n_words": len(words), "n_hit": sum(spans[1::2]) - sum(spans[::2]), "spans": spans, "items": sorted(items),
                         "clean": without_spans(text, spans) if spans else None})
        return pa.array(rows, _FOUND)

    return examine.asNondeterministic()


def _blocks(benchmark: DataFrame, item: str, text: str, most: int) -> Iterator[list[tuple[str, bytes]]]:
    """Items in blocks of at most ``most`` bytes, or one item, so an automaton's size is bounded."""
    block, size = [], 0
    rows = benchmark.where(F.col(text).isNotNull()).select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.encode(text, "UTF-8"))
    for name, body in rows.toLocalIterator():
        if block and size + len(body) > most:
            yield block
            block, size = [], 0
        block.append((name, bytes(body)))
        size += len(body)
    yield block


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, item: str = "item_id", text: str = "text", block_bytes: int = 16_000_000,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``clean_text`` to every document.

    A window is ``window`` consecutive words of an item, or a shorter item as
    a whole. ``n_hit`` counts the document's words inside any occurrence of a
    window, ``item_ids`` names the items whose windows occur, and
    ``clean_text`` is the text without those words, or the text as it is.

    A null text has no words and stays null; null item ids count as one empty
    id and items with equal ids as one. Columns of the four names are replaced,
    and no document is lost. The automaton is sent to all executors; a
    benchmark beyond ``block_bytes`` is searched for in blocks, one after the other.
    """
    docs = docs.withColumns({"item_ids": F.array().cast("array<string>"), "__spans": F.array().cast("array<int>")})
    for number, block in enumerate(_blocks(benchmark, item, text, block_bytes)):
        if number:
            docs = stored(docs, "benchmark-text")
        examine = _examine(docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window)))
        found = F.col("__found")
        docs = docs.withColumn("__found", examine(F.encode(text, "UTF-8"), "__spans")).withColumns({
            "n_words": found["n_words"], "n_hit": found["n_hit"], "__spans": found["spans"], "item_ids": F.array_union("item_ids", found["items"]),
            "__clean": found["clean"],
        }).drop("__found")
    return docs.withColumns({
        "item_ids": F.array_sort("item_ids"), "clean_text": F.coalesce("__clean", F.col(text)),
    }).drop("__spans", "__clean")
