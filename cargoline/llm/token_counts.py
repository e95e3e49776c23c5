"""Exact token counts without token ids.

A tokenizer of this kind cuts a normalised text into pre-tokens and encodes
each by itself, so a pre-token has the same number of pieces wherever it
stands. Every distinct pre-token of the corpus is encoded once. A text's count
is then the sum, over its pre-tokens, of their frequency times their pieces.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargoline.llm.frequent import most_frequent
from cargoline.llm.storage import stored

#: Pre-tokens whose piece counts go to all executors; the others are joined.
FREQUENT = 100_000
#: Distinct stretches of text that a task remembers at once.
HELD = 300_000
_ROWS = 50_000


class PreTokenizer:
    """Cuts texts as the tokenizer of a ``tokenizers`` file does.

    Its normalizer must compose and lower-case characters, and its
    pre-tokenizer must keep the matches of a pattern that matches no space or
    line feed. Texts are therefore cut at those first, and the pattern is
    applied once to each distinct stretch between them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or r"(?!)")

    def stretches(self, text: str | None) -> tuple[list[str], int]:
        """What stands between spaces and line feeds, normalised, and how many special tokens' strings the text has."""
        parts = self.special.split(text or "")
        plain = [unicodedata.normalize("NFC", part).replace("Σ", "σ").lower() for part in parts]
        return " ".join(plain).replace("\n", " ").split(" "), len(parts) - 1


class KnownPieces(dict):
    """For each stretch of text, the pieces of its frequent pre-tokens, and its rare ones."""

    def __init__(self, cut: PreTokenizer, pieces: dict[str, int]):
        super().__init__()
        self.cut, self.pieces = cut, pieces

    def __missing__(self, stretch: str) -> tuple[int, list[str]]:
        words = self.cut.pattern.findall(stretch)
        found = self[stretch] = sum(self.pieces.get(w, 0) for w in words), [w for w in words if w not in self.pieces]
        return found


def tokenizer_path(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_pieces(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Every distinct pre-token of the texts: ``word``, its frequency ``n`` and its ``pieces``."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen = PreTokenizer(path), Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            total = Counter()
            for stretch, n in seen.items():
                for word in cut.pattern.findall(stretch):
                    total[word] += n
            seen.clear()
            yield from pa.table({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())}).to_batches(_ROWS)

        for batch in batches:
            for body in batch.column(0):
                seen.update(cut.stretches(body.as_py())[0])
                if len(seen) > HELD:
                    yield from counted()
        yield from counted()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(path)
        for batch in batches:
            pieces = [len(tokenizer.encode(word.as_py(), add_special_tokens=False).ids) for word in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], names=["word", "n", "pieces"])

    words = docs.select(text).mapInArrow(frequencies, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return words.mapInArrow(encoded, "word string, n long, pieces long")


def with_token_counts(docs: DataFrame, path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """The exact token count of every row, beside its columns other than the text.

    ``path`` is a ``tokenizers`` file that every executor can read. A special
    token's string inside a text is that one token. Frequent pre-tokens are
    summed where the text is read. The rare ones of each document travel with
    their frequencies to the table of pieces, and their sums back.

    A null text counts as empty, which has no tokens. Repeated rows are counted
    each for itself, and an empty table stays empty. A column ``name`` is replaced.
    """
    pieces = stored(count_pieces(docs, path, text), "pieces")
    frequent = most_frequent(pieces, FREQUENT).select("word", "pieces").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent["word"].to_pylist(), frequent["pieces"].to_pylist())))

    @F.arrow_udf("known long, rare array<struct<word: string, times: long>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cut = PreTokenizer(path)
        pieces_of = KnownPieces(cut, shared.value)
        for texts in batches:
            known, ends, words, times = [], [0], [], []
            for body in texts:
                stretches, total = cut.stretches(body.as_py())
                others = []
                for pieces, rare in map(pieces_of.__getitem__, stretches):
                    total += pieces
                    others += rare
                found = Counter(others)
                words += found.keys()
                times += found.values()
                known.append(total)
                ends.append(len(words))
                if len(pieces_of) > HELD:
                    pieces_of.clear()
            rare = pa.StructArray.from_arrays([pa.array(words, pa.string()), pa.array(times, pa.int64())], names=["word", "times"])
            yield pa.StructArray.from_arrays([pa.array(known, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)],
                                             names=["known", "rare"])

    rows = stored(docs.withColumns({"__counted": counted(text), "__row": F.monotonically_increasing_id()}).drop(text), "token-counts")
    rare = rows.select("__row", F.inline("__counted.rare")).join(pieces.select("word", "pieces"), "word").groupBy("__row").agg(
        F.sum(F.col("times") * F.col("pieces")).alias("__rare"))
    return rows.join(rare, "__row", "left").withColumn(name, F.col("__counted.known") + F.coalesce("__rare", F.lit(0))).drop(
        "__row", "__counted", "__rare")
