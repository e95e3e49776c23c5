"""A hidden Markov language model over words, trained on a whole corpus.

The model emits symbols: every frequent word is one, and rare words share a
symbol with those that end alike. A rare word then has its share of the
symbol's corpus count, so every word gets a proper probability however large
the vocabulary grows. Latent states come to stand for kinds of text, such as
languages, in which words have frequencies of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.llm.frequent import most_frequent
from cargoline.llm.shingles import hashed_words
from cargoline.llm.storage import stored

STATES = 8
#: Words with a symbol of their own: the most frequent ones.
FREQUENT = 100_000
#: Symbols that rare words share, by their last two bytes.
ENDINGS = 1024
#: Documents on which the states are set apart before the whole corpus is read.
FIRST_DOCUMENTS = 2000
#: The longest text, in bytes, among these documents; all others are learned from afterwards.
FIRST_BYTES = 20_000
#: Tokens whose states' probabilities training holds at once for each document.
STRETCH = 512
#: Tokens whose expected counts are added up together.
SUMMED = 1 << 16
#: Count that every word has beyond its own, also an unknown one.
EXTRA = 0.1
_CHUNK = 4_000_000
#: Texts of more bytes are learned from together, four times as many at once: their number of steps is that of the longest.
_LONG = 12_000


@dataclass(frozen=True)
class LanguageModel:
    """Counts of frequent words, totals of the corpus and of each ending, and the states' probabilities."""

    words: np.ndarray
    counts: np.ndarray
    texts: int
    tokens: int
    distinct: int
    ending_totals: np.ndarray
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @property
    def end(self) -> int:
        """The symbol that ends every text."""
        return len(self.words) + ENDINGS


def _chunks(batches: Iterator[pa.Array]) -> Iterator[list[bytes]]:
    """Lower-cased texts in lists of bounded size; null is empty."""
    for texts in batches:
        chunk, size = [], 0
        for text in texts:
            chunk.append((text.as_py() or b"").lower())
            size += len(chunk[-1])
            if size > _CHUNK:
                yield chunk
                chunk, size = [], 0
        if chunk:
            yield chunk


def _by_length(chunks: Iterator[list[bytes]]) -> Iterator[list[bytes]]:
    """The same texts, long ones apart from the others."""
    held = []
    for chunk in chunks:
        yield [text for text in chunk if len(text) <= _LONG]
        held += [text for text in chunk if len(text) > _LONG]
        if sum(map(len, held)) > 4 * _CHUNK:
            yield held
            held = []
    yield held


def _ending(last: np.ndarray) -> np.ndarray:
    return (last >> 8 << 5 ^ last) % ENDINGS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _chunks(b.column(0) for b in batches):
        _, words, last = hashed_words(texts)
        distinct, first, counts = np.unique(words.view(np.int64), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(_ending(last)[first]), pa.array(counts)], names=["word", "ending", "n"])


def _symbols(model: LanguageModel, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, each closed by the end; the texts' lengths; text and word of the rare ones."""
    text, words, last = hashed_words(texts)
    words = words.view(np.int64)
    at = np.minimum(np.searchsorted(model.words, words), max(0, len(model.words) - 1))
    frequent = model.words[at] == words if len(model.words) else np.zeros(len(words), bool)
    own = np.where(frequent, at, len(model.words) + _ending(last))
    lengths = np.bincount(text, minlength=len(texts)) + 1
    symbols = np.full(lengths.sum(), model.end)
    symbols[np.arange(len(words)) + text] = own
    return symbols, lengths, text[~frequent], words[~frequent]


def log_likelihoods(model: LanguageModel, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log of each sequence's probability, by the forward recursion scaled at every step."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    found = np.zeros(len(lengths))
    forward = np.tile(model.start, (len(lengths), 1))
    for t, n in enumerate(active):
        forward = (forward[:n] @ model.move if t else forward[:n]) * model.emit[symbols[starts[:n] + t]]
        scale = forward.sum(axis=1)
        found[:n] += np.log(scale)
        forward /= scale[:, None]
    result = np.empty(len(lengths))
    result[order] = found
    return result


def expected_counts(model: LanguageModel, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: expected starts, moves and emissions of the states, summed over the sequences.

    A first run forward keeps the probabilities of the states at the start of
    every stretch of a long sequence. The run back computes each stretch anew
    from there, so memory is bounded by the stretch, not by the sequence.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")

    def step(before: np.ndarray, t: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The states' probabilities after symbol ``t`` of the ``n`` longest sequences, and the symbol's scaled share in them."""
        seen = model.emit[symbols[starts[:n] + t]]
        now = (before[:n] @ model.move if t else model.start) * seen
        scale = now.sum(axis=1, keepdims=True)
        return now / scale, seen / scale

    begins = range(0, len(active), STRETCH)
    kept = [np.empty((0, len(model.start)))]
    for begin in begins[1:]:
        now = kept[-1][:active[begin]]
        for t in range(begin - STRETCH, begin):
            now, _ = step(now, t, active[begin])
        kept.append(now)
    moves, emitted = np.zeros_like(model.move), np.zeros_like(model.emit)
    later = np.ones((len(lengths), len(model.start)))
    for begin in reversed(begins):
        times = range(begin, min(len(active), begin + STRETCH))
        steps = [(kept.pop(), None)]
        for t in times:
            steps.append(step(steps[-1][0], t, active[t]))
        before, after, shares, at = [], [], [], []
        for t in reversed(times):
            now, seen = steps.pop()
            n = active[t]
            shares.append(now * later[:n])
            at.append(symbols[starts[:n] + t])
            if t:
                before.append(steps[-1][0][:n])
                after.append(seen * later[:n])
                later[:n] = after[-1] @ model.move.T
            if t == begin or sum(map(len, at)) >= SUMMED:
                if before:
                    moves += model.move * (np.concatenate(before).T @ np.concatenate(after))
                used, place = np.unique(np.concatenate(at), return_inverse=True)
                share = np.concatenate(shares)
                emitted[used] += np.stack([np.bincount(place, share[:, k], len(used)) for k in range(len(model.start))], axis=1)
                first = shares[-1]
                before, after, shares, at = [], [], [], []
    return first.sum(axis=0) if len(active) else np.zeros(len(model.start)), moves, emitted


def _updated(model: LanguageModel, starts: np.ndarray, moves: np.ndarray, emitted: np.ndarray, overall: np.ndarray) -> LanguageModel:
    """Probabilities from expected counts. Each state also has seen ten symbols in proportion to the corpus."""
    emit = emitted + 10 * overall[:, None]
    return replace(model, start=(starts + 1) / (starts + 1).sum(),
                   move=(moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emit=emit / emit.sum(axis=0))


def train_language_model(docs: DataFrame, id: str = "doc_id", text: str = "text", passes: int = 2, seed: int = 0) -> tuple[LanguageModel, DataFrame]:
    """The model and the table of all words: ``word`` (hash), ``ending`` and ``n``.

    Words are counted over all documents. The states are first set apart on
    ``FIRST_DOCUMENTS`` short ones; then every pass sums the expected counts of
    all documents over the partitions and updates the model. What reaches the
    caller is bounded by the number of symbols.
    """
    bodies = docs.select(F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("text"))
    vocabulary = stored(bodies.mapInArrow(_count_words, "word long, ending long, n long").groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n")), "vocabulary")
    frequent = most_frequent(vocabulary, FREQUENT).toArrow().sort_by("word")
    words, counts = frequent["word"].to_numpy(), frequent["n"].to_numpy()
    totals = np.zeros((ENDINGS, 2))
    for r in vocabulary.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        totals[r["ending"]] = r["n"], r["words"]
    ends = bodies.count()
    tokens, distinct = int(totals[:, 0].sum()) + ends, int(totals[:, 1].sum()) + (ends > 0)
    if len(words):
        totals -= np.stack([np.bincount(frequent["ending"].to_numpy(), w, ENDINGS) for w in (counts, np.ones(len(counts)))], axis=1)
    overall = np.concatenate([counts, totals[:, 0], [ends]]) + EXTRA
    overall /= overall.sum()
    random = np.random.default_rng(seed)
    emit = overall[:, None] * random.uniform(0.5, 1.5, (len(overall), STATES))
    model = LanguageModel(
        words, counts, ends, tokens, distinct, totals[:, 0] + EXTRA * (totals[:, 1] + 1), np.full(STATES, 1 / STATES),
        np.full((STATES, STATES), 0.02 / STATES) + 0.98 * np.eye(STATES), emit / emit.sum(axis=0))
    chosen = F.pmod(F.xxhash64(F.col(id), F.col(text)), F.lit(max(1, ends // FIRST_DOCUMENTS))) == 0
    body = F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("text")
    sample = [bytes(r["text"]).lower() for r in docs.where(chosen & (F.octet_length(body) <= FIRST_BYTES)).select(body).limit(
        FIRST_DOCUMENTS).toLocalIterator()]
    symbols, lengths, *_ = _symbols(model, sample)
    for _ in range(15 if sample else 0):
        model = _updated(model, *expected_counts(model, symbols, lengths), overall)
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(passes if sample else 0):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(shared.value.emit) + STATES + 1, STATES))
            for texts in _by_length(_chunks(b.column(0) for b in batches)):
                starts, moves, emitted = expected_counts(shared.value, *_symbols(shared.value, texts)[:2])
                total += np.vstack([emitted, moves, starts])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(STATES))], names=["symbol", *names])

        summed = bodies.mapInArrow(expect, "symbol long, " + ", ".join(f"{n} double" for n in names)).groupBy("symbol").agg(
            *[F.sum(n).alias(n) for n in names]).toArrow()
        total = np.zeros((len(model.emit) + STATES + 1, STATES))
        total[summed["symbol"].to_numpy()] = np.stack([summed[n].to_numpy() for n in names], axis=1)
        model = _updated(model, total[-1], total[-1 - STATES:-1], total[:-1 - STATES], overall)
    return model, vocabulary


_SCORED = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts_log", pa.float64()), ("model_log", pa.float64()),
                     ("rare", pa.list_(pa.int64()))])


def _scores(model: LanguageModel, texts: list[bytes]) -> pa.Array:
    """What a text's scores consist of, but for the counts of its rare words."""
    symbols, lengths, rare_text, rare = _symbols(model, texts)
    text = np.repeat(np.arange(len(texts)), lengths)
    count = np.concatenate([np.log10(model.counts + EXTRA), np.zeros(ENDINGS), [np.log10(model.texts + EXTRA)]])
    share = np.concatenate([np.zeros(len(model.words)), np.log10(model.ending_totals), [0]])
    rares = np.bincount(rare_text, minlength=len(texts))
    return pa.StructArray.from_arrays([
        pa.array(lengths), pa.array(lengths - rares - (model.texts == 0)),
        pa.array(np.bincount(text, count[symbols], len(texts))),
        pa.array(log_likelihoods(model, symbols, lengths) / np.log(10) - np.bincount(text, share[symbols], len(texts))),
        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rares)]).astype(np.int32), pa.array(rare)),
    ], fields=list(_SCORED))


def score_texts(docs: DataFrame, model: LanguageModel, vocabulary: DataFrame, text: str = "text") -> DataFrame:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every document, beside its columns other than the text.

    ``score`` is the log10 probability that the model gives the whole text and
    its end; ``base_score`` that of independent words with smoothed corpus
    counts. Frequent words are looked up where the text is read. Rare ones are
    joined to the vocabulary by their hash and summed per document.

    A null text counts as empty, which is one token, the end. Repeated rows are
    scored each for itself. Columns of the four names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("n_tokens long, n_known long, counts_log double, model_log double, rare array<long>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([_scores(shared.value, chunk) for chunk in _chunks(iter([texts]))] or [pa.array([], _SCORED)])

    rows = stored(docs.withColumns({"__scored": scored(F.encode(text, "UTF-8")), "__row": F.monotonically_increasing_id()}).drop(text), "scores")
    rare = rows.select("__row", F.explode("__scored.rare").alias("word")).join(vocabulary.select("word", "n"), "word", "left").groupBy("__row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + EXTRA)).alias("__log"), F.count("n").alias("__known"))
    part, rest = F.col("__scored"), F.coalesce("__log", F.lit(0.0))
    total = float(np.log10(model.tokens + EXTRA * (model.distinct + 1)))
    return rows.join(rare, "__row", "left").withColumns({
        "n_tokens": part["n_tokens"], "n_known": part["n_known"] + F.coalesce("__known", F.lit(0)),
        "base_score": part["counts_log"] + rest - part["n_tokens"] * F.lit(total), "score": part["model_log"] + rest,
    }).drop("__row", "__scored", "__log", "__known")
