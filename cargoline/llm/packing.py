"""Packing tokenized documents into sequences of one length.

Documents are cut into segments of at most the sequence length, and segments
are packed best fit decreasing: the longest first, each into the sequence with
the least room that still holds it.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

#: How byte-level BPE of this family cuts text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that a task gathers before it packs them.
WINDOW_TOKENS = 8_000_000


@functools.lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one token in base 64 and its id per line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Rooms:
    """Open sequences by the room they have left, searched with a segment tree.

    A node tells whether any sequence below it has room; leaves are amounts of
    room, so the first leaf from ``n`` on is the best fit for ``n`` tokens.
    """

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]
        self.some = [False] * (2 * self.leaves)

    def _update(self, room: int) -> None:
        node = room + self.leaves
        self.some[node] = bool(self.open[room])
        while node > 1:
            node //= 2
            self.some[node] = self.some[2 * node] or self.some[2 * node + 1]

    def put(self, room: int, sequence: int) -> None:
        """Note a sequence's room."""
        self.open[room].append(sequence)
        if len(self.open[room]) == 1:
            self._update(room)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``need``, and that room."""
        node = need + self.leaves
        while not self.some[node]:
            while node & 1:
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.some[2 * node])
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._update(room)
        return sequence, room


def best_fit(lengths: Iterable[int], most: int) -> list[list[int]]:
    """Positions of the lengths that share each sequence of at most ``most`` tokens."""
    lengths = list(lengths)
    rooms, sequences = Rooms(most), []
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take(lengths[at])
        if found is None:
            found = len(sequences), most
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(at)
        if room > lengths[at]:
            rooms.put(room - lengths[at], sequence)
    return sequences


def pack_documents(
    docs: DataFrame, ranks: str, length: int = 2048, end_id: int = 50256, id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Packed sequences of token ids, ready to be read as rows of a matrix.

    - ``input_ids``: ``length`` ids as little-endian uint16, filled up with ``end_id``;
    - ``cu_seqlens``: 0 and the cumulative lengths of the segments;
    - ``position_resets``: where positions start again at 0, one per segment;
    - ``doc_ids`` and ``doc_offsets``: each segment's document and the place in
      that document's tokens where it begins, from which documents can be put
      together again.

    Every document ends with ``end_id``, so one without text, null included,
    is a single token and none is lost. Repeated rows are packed each for
    itself; other columns are not carried. Each task packs its own documents in
    windows of bounded size, so nothing is shuffled.
    """
    schema = StructType([
        StructField("input_ids", BinaryType()), StructField("cu_seqlens", ArrayType(IntegerType())),
        StructField("position_resets", ArrayType(IntegerType())), StructField("doc_ids", ArrayType(docs.schema[id].dataType)),
        StructField("doc_offsets", ArrayType(LongType()))])

    def packed(segments: list[tuple], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        sequences = best_fit((len(s[2]) for s in segments), length)
        for start in range(0, len(sequences), 1000):
            rows = [[segments[i] for i in sequence] for sequence in sequences[start:start + 1000]]
            ends = [np.cumsum([0, *(len(s[2]) for s in row)]).tolist() for row in rows]
            fill = np.full(length, end_id, "<u2")
            yield pa.RecordBatch.from_arrays([
                pa.array([b"".join(s[2].tobytes() for s in row) + fill[end[-1]:].tobytes() for row, end in zip(rows, ends)], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([end[:-1] for end in ends], pa.list_(pa.int32())),
                pa.array([[s[0] for s in row] for row in rows], pa.list_(id_type)),
                pa.array([[s[1] for s in row] for row in rows], pa.list_(pa.int64())),
            ], names=schema.fieldNames())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks)
        segments, held = [], 0
        for batch in batches:
            for doc, body in zip(*batch.columns):
                ids = np.array([*encoding.encode_ordinary(body.as_py() or ""), end_id], "<u2")
                segments += [(doc.as_py(), at, ids[at:at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= WINDOW_TOKENS:
                    yield from packed(segments, batch.schema.types[0])
                    segments, held = [], 0
        if segments:
            yield from packed(segments, batch.schema.types[0])

    return docs.select(F.col(id), F.col(text)).mapInArrow(pack, schema)
