"""Compressing vectors to one code byte a part, with codebooks fitted by Lloyd's rounds.

Vectors are cut into equal parts, and every part position has a codebook. A
round assigns each part to the nearest entry, then moves entries to the mean of
their parts. All arithmetic is on integers, so results do not depend on how
rows are split over tasks.

Later rounds do little. A part keeps the exact distance to its entry. If that
entry did not move, no other entry that stayed can have come closer, so only
the entries that moved are compared; all other parts are compared with every
entry. Ties go to the lower index either way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlore.session import stored

SCALE = 256
LARGEST = 1 << 24  # scaled components below this keep every squared distance and sum within 64 bits
BLOCK = 4096


@dataclass(frozen=True)
class Coding:
    parts: int = 16
    entries: int = 64  # at most 256
    rounds: int = 2


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry."""
    total = np.zeros((len(parts), len(entries)), np.int64)
    for place in range(parts.shape[1]):
        apart = parts[:, place, None] - entries[None, :, place]
        total += apart * apart
    return total


def assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its distance."""
    apart = distances(parts, entries)
    codes = apart.argmin(axis=1)
    return codes, apart[np.arange(len(parts)), codes]


def reassign(parts: np.ndarray, codes: np.ndarray, errors: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``assign`` for parts whose codes and distances before some entries moved are known."""
    codes, errors = codes.copy(), errors.copy()
    active = np.flatnonzero(moved)
    if not active.size:
        return codes, errors
    lost = moved[codes]
    codes[lost], errors[lost] = assign(parts[lost], entries)
    stayed = np.flatnonzero(~lost)
    rivals, apart = assign(parts[stayed], entries[active])
    rivals = active[rivals]
    closer = (apart < errors[stayed]) | ((apart == errors[stayed]) & (rivals < codes[stayed]))
    codes[stayed[closer]], errors[stayed[closer]] = rivals[closer], apart[closer]
    return codes, errors


def _coded(books: np.ndarray, moved: np.ndarray | None):
    """Assigns the parts of all vectors, from the last codes where there are any."""
    n_parts, _, width = books.shape

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                rows = batch.column("parts").flatten().to_numpy().astype(np.int64).reshape(-1, n_parts, width)
                codes, errors = np.zeros((2, batch.num_rows, n_parts), np.int64)
                if moved is not None:
                    codes[:] = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(codes.shape)
                    errors[:] = batch.column("errors").flatten().to_numpy().reshape(errors.shape)
                for part in range(n_parts):
                    if moved is None:
                        codes[:, part], errors[:, part] = assign(rows[:, part], books[part])
                    else:
                        codes[:, part], errors[:, part] = reassign(rows[:, part], codes[:, part], errors[:, part], books[part], moved[part])
                offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * n_parts
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), batch.column("parts"),
                     pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()), pa.ListArray.from_arrays(offsets, errors.ravel())],
                    ["vec_id", "label", "parts", "code", "errors"])
    return each


def _sums(n_parts: int, n_entries: int, width: int):
    """One row for each part position and entry that a task used: how many parts it has, and their sum."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = n_parts * n_entries
        counts, sums = np.zeros(slots, np.int64), np.zeros((slots, width), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column("parts").flatten().to_numpy().astype(np.int64).reshape(-1, width)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, n_parts)
            slot = (codes + np.arange(n_parts) * n_entries).ravel()
            order = np.argsort(slot, kind="stable")
            used, starts = np.unique(slot[order], return_index=True)
            counts[used] += np.diff(np.append(starts, slot.size))
            sums[used] += np.add.reduceat(rows[order], starts, axis=0)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))],
                                         ["slot", "count", "sums"])
    return each


def _means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Entries moved to the rounded-down mean of their parts; those without parts stay."""
    n_parts, n_entries, width = books.shape
    totals = (coded.select("parts", "code").mapInArrow(_sums(n_parts, n_entries, width), "slot bigint, count bigint, sums array<bigint>")
              .groupBy("slot").agg(F.sum("count"), *(F.sum(F.col("sums")[place]) for place in range(width))))
    found = books.reshape(-1, width).copy()
    for slot, count, *sums in totals.collect():  # one row for each codebook entry
        found[slot] = [total // count for total in sums]
    return found.reshape(books.shape)


def compress(embeddings: DataFrame, coding: Coding = Coding()) -> DataFrame:
    """Returns ``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Components are scaled by 256 and rounded down. Codebooks start as the parts
    of the vectors with the smallest ``vec_id``; of rows with the same id, those
    with smaller components come first, and rows without one come last. ``code``
    holds one byte a part in hex, ``error`` the squared distances summed over
    parts, ``label_error`` their sum over equal labels, rows without a label
    together. ``codebooks_sha256`` is the digest of the final entries.

    Vectors that are NULL or hold NULL or non-finite components are dropped.
    The vector with the smallest id sets the dimension, filled up with zeros to
    a multiple of the parts. Vectors of another dimension, and those with
    components of 65,536 or more, cannot be coded: they stay, with a NULL code
    and error, and do not shape the codebooks. An empty table gives an empty
    result. Columns besides ``vec_id``, ``embedding`` and ``label`` are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    small = F.forall("embedding", lambda x: F.abs(x.cast("double")) * SCALE < LARGEST) & (F.size("embedding") > 0)
    kept = embeddings.where(finite).select("vec_id", "label", F.when(small, whole).alias("parts"))
    coded, rest = kept.where("parts is not null"), kept.where("parts is null")
    by_id = (F.col("vec_id").asc_nulls_last(), F.col("parts"))
    first = coded.orderBy(*by_id).select(F.size("parts").alias("dimension")).first()
    digest = hashlib.sha256(b"").hexdigest()
    if first:
        dimension = first.dimension
        width = -(-dimension // coding.parts)
        rest = rest.unionByName(coded.where(F.size("parts") != dimension))
        fill = F.array_repeat(F.lit(0), width * coding.parts - dimension)
        coded = coded.where(F.size("parts") == dimension).withColumn("parts", F.concat("parts", fill))
        seeds = [row.parts for row in coded.orderBy(*by_id).select("parts").limit(coding.entries).collect()]
        books = np.array(seeds, np.int64).reshape(len(seeds), coding.parts, width).transpose(1, 0, 2)
        schema = coded.withColumn("code", F.lit(b"")).withColumn("errors", F.array(F.lit(0).cast("long"))).schema
        moved = None
        for _ in range(coding.rounds):
            coded = stored(coded.mapInArrow(_coded(books, moved), schema), "vector_codes")
            before, books = books, _means(coded, books)
            moved = (books != before).any(axis=2)
        coded = coded.mapInArrow(_coded(books, moved), schema)
        digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
        coded = coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"),
                             F.aggregate("errors", F.lit(0).cast("long"), lambda total, error: total + error).alias("error"))
    else:
        coded = coded.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error"))
    missing = rest.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error"))
    found = stored(coded.unionByName(missing), "coded_vectors")
    by_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (found.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
