"""Hashes of five-word shingles and BagMinHash signatures of texts."""

from __future__ import annotations

import functools

import numpy as np

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 5
REGISTERS = BANDS * BAND_ROWS

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text whose words are hashed together.
_BLOCK = 1 << 18
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts in order: the text's position, the word's hash and its last two bytes.

    Words are separated by white space. The hash is a polynomial over the
    word's bytes, read as the difference of two running sums. These cover a
    block of words at a time, so their memory doesn't grow with the texts.
    """
    codes = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[codes])) + 1
    starts, ends = edges[::2], edges[1::2]
    words = np.empty(len(starts), np.uint64)
    last = 0
    while last < len(starts):
        first, begin = last, starts[last]
        last = max(first + 1, int(np.searchsorted(ends, begin + _BLOCK, "right")))
        block, at = codes[begin:ends[last - 1]], starts[first:last] - begin
        size = 1 << len(block).bit_length()
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((block + np.uint64(1)) * _powers(_BASE, size)[:len(block)])])
        words[first:last] = _mixed((sums[ends[first:last] - begin] - sums[at]) * _powers(_INVERSE, size)[at])
    text = np.searchsorted(np.cumsum([1, *(len(t) + 1 for t in texts)]), starts, "right") - 1
    return text, words, codes[ends - 1].astype(np.int64) << 8 | codes[ends - 2]


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's position, the shingle's hash and its count.

    A text of fewer than five words is one shingle, one without words has none.
    """
    text, words, _ = hashed_words(texts)
    count = np.bincount(text, minlength=len(texts))
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        grams = grams * np.uint64(_BASE) + words[k:k + n]
    whole = text[:n] == text[len(text) - n:]
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    first = np.searchsorted(text, short)
    few = np.array([sum(int(w) * _BASE ** k for k, w in enumerate(words[a:a + c])) % (1 << 64) for a, c in zip(first, count[short])], np.uint64)
    text, grams = np.concatenate([text[:n][whole], short]), _mixed(np.concatenate([grams[whole], few]))
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])])[:len(text)])
    return text[new], grams[new], np.diff(np.append(new, len(text)))


def _registers(text: np.ndarray, gram: np.ndarray, count: np.ndarray, texts: int, reach: float) -> np.ndarray:
    """The earliest point in each register of each text.

    A shingle's counts are cut into the intervals (0, 1], (1, 2], (2, 4], and
    so on. Each interval has a Poisson process of points with a time, a
    register and a place in the interval, drawn from the shingle's hash alone.
    A text sees the points placed within its count of the shingle, so two
    texts agree on a register with the probability of their weighted Jaccard
    similarity. Points later than any register's earliest are not generated:
    ``reach`` sets how late a text looks, and texts with an empty register
    look twice as far again.
    """
    first = np.full(texts * REGISTERS, np.inf)
    late = (np.log(REGISTERS) + reach) / np.maximum(1, np.bincount(text, count, minlength=texts))
    streams = [(text, gram, count, np.zeros(len(text)), np.ones(len(text)))]
    low = 1
    while (more := count > low).any():
        streams.append((text[more], gram[more] + np.uint64(low), count[more], np.full(more.sum(), low), np.full(more.sum(), low)))
        low *= 2
    owner, state, most, start, length = map(np.concatenate, zip(*streams))
    time = np.zeros(len(owner))
    while len(owner):
        state = _mixed(state + np.uint64(_BASE))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0 ** 53) / (length * REGISTERS)
        alive = time <= late[owner]
        owner, state, most, start, length, time = (x[alive] for x in (owner, state, most, start, length, time))
        drawn = _mixed(state)
        seen = start + np.floor((drawn >> np.uint64(32)).astype(np.float64) / 2.0 ** 32 * length) < most
        register = (drawn & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)
        np.minimum.at(first, (owner * REGISTERS + register.astype(np.int64))[seen], time[seen])
    first = first.reshape(texts, REGISTERS)
    empty = np.isinf(first).any(axis=1) & (np.bincount(text, minlength=texts) > 0)
    if empty.any():
        again = empty[text]
        place = np.cumsum(empty) - 1
        first[empty] = _registers(place[text[again]], gram[again], count[again], int(empty.sum()), 2 * reach + 1)
    return first


def signatures(texts: list[bytes]) -> np.ndarray:
    """One row of registers per text; infinite for texts without words."""
    return _registers(*shingles(texts), len(texts), 3.0)


def band_keys(texts: list[bytes]) -> list[np.ndarray]:
    """Per text, a hash of each band of its signature; none for texts without words."""
    rows = signatures(texts)
    bands = rows.view(np.uint64).reshape(len(texts), BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(texts), 1), np.uint64)
    for k in range(BAND_ROWS):
        keys = _mixed(keys * np.uint64(_BASE) + bands[:, :, k])
    return [key if np.isfinite(row[0]) else key[:0] for row, key in zip(rows, keys.view(np.int64))]


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two shingle multisets, given as hashes in order and counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))
