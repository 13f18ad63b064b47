"""Packing documents into training sequences by vector best fit.

A piece takes three things from a sequence: tokens, one place for a document,
and attention cost, the square of its length. Pieces are placed longest first.
Each goes to the open sequence that it leaves with the smallest weighted
residual norm, among those with room in all three; if none has room, a new
sequence is opened.

All three demands follow from a piece's length, so pieces of equal length are
interchangeable. The placing therefore runs over the counts of each length,
moving whole ranges of equal sequences at a time: its input is at most one
count per length and part, whatever the size of the corpus. The pieces then
look up their places in parallel, by their rank among those of their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexlore.llm.chunk_ids import bpe_ids

PARTS = 64
BATCH_PIECES = 2000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold. Without limits on documents or attention, only the tokens bind."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], np.int64)


@dataclass(frozen=True)
class Places:
    """Ranges of ranks, sorted by length and first rank, with the places they get.

    The piece of rank r in a range goes to sequence ``sequence + (r - rank) // each``,
    at ``offset + (r - rank) % each * length``.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequences and offsets of pieces."""
        found = np.empty(length.size, np.int64)
        for value in np.unique(length):
            first, end = np.searchsorted(self.length, [value, value + 1])
            rows = length == value
            found[rows] = first + np.searchsorted(self.rank[first:end], rank[rows], side="right") - 1
        past = rank - self.rank[found]
        return self.sequence[found] + past // self.each[found], self.offset[found] + past % self.each[found] * length


def place_lengths(counts: dict[int, int], capacity: Capacity) -> Places:
    """Places counted lengths by vector best fit, longest first."""
    limits = capacity.limits()
    scale = np.array(capacity.weights) / limits
    # Groups of equal open sequences: what is left of each capacity, first sequence, number of sequences, tokens used.
    left, groups, n_open, rows = np.empty((0, 3), np.int64), np.empty((0, 3), np.int64), 0, []
    smallest = min(counts, default=0)
    for length in sorted(counts, reverse=True):
        need, n, rank = np.array([length, 1, length * length]), counts[length], 0
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        while n:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if fits.size:
                k = fits[np.argmin(np.square((left[fits] - need) * scale).sum(axis=1))]
                room, (first, size, used) = left[k], groups[k].tolist()
                left, groups = np.delete(left, k, 0), np.delete(groups, k, 0)
            else:
                room, first, used = limits, n_open, 0
                size = -(-n // int((limits // need).min()))
                n_open += size
            # A sequence that just took a piece fits the next equal one best, so it takes all that it has room for.
            each = min(n, int((room // need).min()))
            taken = min(size, n // each)
            rows.append((length, rank, first, each, used))
            rank, n = rank + taken * each, n - taken * each
            parts = [(room - each * need, (first, taken, used + each * length)), (room, (first + taken, size - taken, used))]
            parts = [(r, g) for r, g in parts if g[1] and r[0] >= smallest]
            if parts:
                left = np.vstack([left, *(r for r, _ in parts)])
                groups = np.vstack([groups, *(np.array(g) for _, g in parts)])
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Places(*table.T)


def encode_pieces(documents: DataFrame, tokenizer: bytes, end_id: int, longest: int) -> DataFrame:
    """Encodes whole texts, each followed by an end id, and cuts those longer than ``longest`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A NULL text counts as empty and gives one piece with the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = bpe_ids(tokenizer).encode
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                              ["doc_id", "piece", "start", "length", "ids"])

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=True):
                ids = np.append(ids.astype("<u4"), np.uint32(end_id))
                rows += [(doc_id, k, start, min(longest, ids.size - start), ids[start:start + longest].tobytes())
                         for k, start in enumerate(range(0, ids.size, longest))]
                if len(rows) >= BATCH_PIECES:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a stored table of pieces with ``doc_id``, ``piece`` and ``length``.

    Other columns are carried along; ``sequence_id`` and ``offset`` replace
    columns of those names. Equal rows are packed as separate pieces. The table
    is read twice, so it must give the same rows each time.
    """
    kept = [name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")]
    parted = pieces.select(*kept, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int").alias("_part"))
    # At most one count per length and part: bounded by the capacity.
    counted = parted.groupBy("length", "_part").count().toPandas()
    longest = capacity.tokens
    by_part = np.zeros((longest + 1, PARTS), np.int64)
    by_part[counted["length"], counted["_part"]] = counted["count"]
    first_rank = np.cumsum(by_part, axis=1) - by_part
    totals = by_part.sum(axis=1)
    places = place_lengths({int(n): int(totals[n]) for n in np.flatnonzero(totals)}, capacity)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, number = (batch.column(name).to_numpy() for name in ("length", "_part", "_number"))
            sequence, offset = places.find(length, first_rank[length, part] + number - 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(sequence), pa.array(offset)],
                                             [*kept, "sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece"))
    schema = pieces.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return parted.withColumn("_number", rank).mapInArrow(find, schema)
