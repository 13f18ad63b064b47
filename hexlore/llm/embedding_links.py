"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is
the axis it then lies closest to. A bucket joins the axes of two or more
independent rotations: the larger the table, the more of them, so that buckets
stay small. In every table a vector enters not only its own bucket but also the
next ones, those it missed by the least, which finds most close pairs with few
tables.

Buckets first compare 128-bit sketches. Only vectors with a likely partner are
then sent to a bucket, and only to the first of those in which their partners
are the same. There they are compared exactly, in double precision.

A pair may share several buckets. It counts in the first of them only, so
links are counted without listing the pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexlore.llm.buckets import in_groups, spanning_links, whole_groups
from hexlore.operators.components import connected_components
from hexlore.session import stored

BLOCK = 1024
ROUNDS = 3  # sign flips and transforms of one rotation
CLOSEST = 3  # axes of each rotation that further probes may use
BUCKET_ROWS = 16  # unrelated vectors that a bucket may hold on average
SKETCH_BITS = 128
DOUBT = 6  # standard deviations by which the sketches of a close pair may differ too much


@dataclass(frozen=True)
class Hashing:
    """With two axes and three probes a pair at cosine 0.95 in 64 dimensions is found in well over 99.9% of cases."""

    tables: int = 5
    axes: int = 2
    probes: int = 3
    seed: int = 7


def hashing_for(rows: int, dimension: int) -> Hashing:
    """Enough axes that buckets do not grow with the table, and probes to make up for the pairs that each axis parts."""
    sides, axes = 2 * max(2, dimension), 2
    while sides ** axes * BUCKET_ROWS < rows and axes < 6:
        axes += 1
    return Hashing(axes=axes, probes=3 * 2 ** (axes - 2))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    width, step = rows.shape[1], 1
    while step < width:
        halves = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(rows), width)
        step *= 2
    return rows / np.sqrt(width)


def buckets(rows: np.ndarray, hashing: Hashing) -> np.ndarray:
    """Buckets of each unit vector, ``tables * probes`` in ascending order."""
    dimension = rows.shape[1]
    width = 1 << max(0, (dimension - 1).bit_length())
    padded = np.pad(rows, ((0, 0), (0, width - dimension)))
    random = np.random.default_rng([hashing.seed, dimension])
    closest = min(CLOSEST, width)
    choices = np.array(list(product(range(closest), repeat=hashing.axes)))
    found = []
    for table in range(hashing.tables):
        codes, missed = np.zeros((len(rows), len(choices)), np.int64), np.zeros((len(rows), len(choices)))
        for axis in range(hashing.axes):
            turned = padded
            for _ in range(ROUNDS):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            nearest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :closest]
            values = np.take_along_axis(turned, nearest, 1)
            sides, sizes = 2 * nearest + (values < 0), np.abs(values)
            codes = codes * 2 * width + sides[:, choices[:, axis]]
            missed += np.square(sizes[:, :1] - sizes[:, choices[:, axis]])
        order = np.argsort(missed, axis=1, kind="stable")[:, :hashing.probes]
        found.append((np.take_along_axis(codes, order, 1) * hashing.tables + table) * 65_537 + dimension)
    return np.sort(np.concatenate(found, axis=1), axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sketches(rows: np.ndarray, seed: int) -> np.ndarray:
    """On which side of random planes each vector lies, as bits of unsigned numbers."""
    planes = np.random.default_rng([seed, rows.shape[1], SKETCH_BITS]).normal(size=(rows.shape[1], SKETCH_BITS))
    return np.packbits(rows @ planes > 0, axis=1).view(np.uint64)


def most_differing(least: float) -> int:
    """Bits in which the sketches of two vectors at cosine ``least`` differ at most, but for about one pair in a million."""
    share = np.arccos(np.clip(least, -1, 1)) / np.pi
    return int(SKETCH_BITS * share + DOUBT * np.sqrt(SKETCH_BITS * share * (1 - share)))


def _hashed(hashing: Hashing):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):  # vectors of one dimension at a time
                part = batch.filter(pa.array(sizes == size))
                given = part.column("vector").flatten().to_numpy().reshape(-1, size)
                rows = _unit(given)
                found, sides = buckets(rows, hashing), sketches(rows, hashing.seed)
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), pa.array([row.tobytes() for row in given], pa.binary()),
                     pa.ListArray.from_arrays(offsets, found.ravel()), *(pa.array(half.copy().view(np.int64)) for half in sides.T)],
                    ["id", "copies", "vector", "buckets", "sketch_a", "sketch_b"])
    return each


def _apart(near: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Leaves out each row itself and, where two blocks of a large bucket meet, pairs of one block, which meet elsewhere."""
    np.fill_diagonal(near, False)
    if sides.min() != sides.max():
        near &= sides[:, None] != sides
    return near


def _likely(most: int):
    """Rows that have a likely partner in a bucket, with a sum that tells which partners these are."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches):
            ids, sides, keys, a_half, b_half = (table.column(name).to_numpy() for name in ("id", "own_block", "bucket", "sketch_a", "sketch_b"))
            a_half, b_half = a_half.view(np.uint64), b_half.view(np.uint64)
            marks = (ids.view(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            marks ^= marks >> np.uint64(29)
            rows, partners = [], []
            for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True):
                if b - a < 2:
                    continue
                differing = np.bitwise_count(a_half[a:b, None] ^ a_half[a:b]) + np.bitwise_count(b_half[a:b, None] ^ b_half[a:b])
                near = _apart(differing <= most, sides[a:b])
                some = np.flatnonzero(near.any(axis=1))
                rows.append(some + a)
                partners.append(np.where(near[some], marks[a:b], np.uint64(0)).sum(axis=1, dtype=np.uint64) >> np.uint64(16))
            at = np.concatenate([np.empty(0, np.int64), *rows])
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(keys[at]), pa.array(np.concatenate([marks[:0], *partners]).view(np.int64))],
                                             ["id", "bucket", "partners"])
    return compare


def _linked(least: float, kind: type):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches):
            starts = np.append(0, ends[:-1])
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            sides, keys = table.column("own_block").to_numpy(), table.column("bucket").to_numpy()
            vectors, all_buckets = table.column("vector"), table.column("buckets")
            out = [[], [], []]
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                if b - a < 2:
                    continue
                rows = _unit(np.frombuffer(b"".join(vectors.slice(a, b - a).to_pylist()), kind).reshape(b - a, -1))
                near = _apart(rows @ rows.T >= least, sides[a:b])
                if not near.any():
                    continue
                own = np.concatenate([x.flatten().to_numpy() for x in all_buckets.slice(a, b - a).chunks]).reshape(b - a, -1)
                left, right = np.nonzero(near)
                first = np.ones(left.size, bool)
                for k in range(own.shape[1]):
                    earlier = np.flatnonzero(first & (own[left, k] < keys[a]))
                    first[earlier] = ~(own[left[earlier], k, None] == own[right[earlier]]).any(axis=1)
                counted = np.bincount(left[first], copies[a:b][right[first]], b - a).astype(np.int64)
                src, dst = spanning_links(b - a, lambda row, rest, near=near: near[row, rest])
                some = np.flatnonzero(counted)
                out[0] += [ids[a:b][some], ids[a:b][src]]
                out[1] += [ids[a:b][some], ids[a:b][dst]]
                out[2] += [counted[some], np.zeros(len(src), np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids[:0], *x]), pa.int64()) for x in out], ["src", "dst", "n_links"])
    return compare


def likely_buckets(hashed: DataFrame, least: float) -> DataFrame:
    """For each ``id`` with a likely partner, the buckets in which to compare it.

    Of buckets in which it has the same partners only the first is kept. That
    loses no pair: the first bucket that two vectors share is never left out,
    as an earlier one with the same partners would be shared too.
    """
    probed = hashed.select("id", "sketch_a", "sketch_b", F.explode("buckets").alias("bucket"))
    likely = in_groups(probed, BLOCK).mapInArrow(_likely(most_differing(least)), "id bigint, bucket bigint, partners bigint")
    # A large bucket gives a row for each of its blocks; 48-bit sums of fewer than 32,768 blocks stay within 64 bits.
    return (likely.repartition("id").groupBy("id", "bucket").agg(F.sum("partners").alias("partners"))
            .groupBy("id", "partners").agg(F.min("bucket").alias("bucket")).select("id", "bucket"))


def link_embeddings(embeddings: DataFrame, least: float = 0.95, hashing: Hashing | None = None) -> DataFrame:
    """Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors are linked at a cosine of ``least`` or more. ``n_links`` counts the
    other rows linked directly, equal vectors included; ``component_id`` is the
    smallest ``vec_id`` reachable, and the row that has it is ``kept``. Vectors
    that are NULL, zero or hold NULL or non-finite components, and vectors of
    different dimensions, are not linked. Columns besides ``vec_id`` and
    ``embedding`` are ignored. ``hashing`` is by default chosen by the number
    of rows.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    valid = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    # Equal vectors are found by 128 bits of hashes over their components.
    rows = embeddings.select("vec_id", F.when(valid, F.xxhash64("embedding")).alias("_a"),
                             F.when(valid, F.xxhash64(F.lit(1), F.reverse("embedding"))).alias("_b"), vector.alias("vector"))
    distinct = rows.where("_a is not null").groupBy("_a", "_b").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    if hashing is None:
        size = rows.where("_a is not null").agg(F.count(F.lit(1)).alias("rows"), F.min(F.size("vector")).alias("dimension")).first()
        hashing = hashing_for(size.rows, size.dimension or 1)
    hashed = stored(distinct.select("id", "copies", "vector").mapInArrow(
        _hashed(hashing), "id bigint, copies bigint, vector binary, buckets array<bigint>, sketch_a bigint, sketch_b bigint"), "hashed_vectors")
    single = embeddings.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    compared = hashed.select("id", "copies", "vector", "buckets").join(stored(likely_buckets(hashed, least), "likely_buckets"), "id")
    found = stored(in_groups(compared, BLOCK).mapInArrow(_linked(least, np.float32 if single else np.float64), "src bigint, dst bigint, n_links bigint"), "vector_links")
    classes = connected_components(found.where("src <> dst")).withColumnRenamed("node", "id")
    counts = found.groupBy(F.col("src").alias("id")).agg(F.sum("n_links").alias("n_links"))
    copies = rows.where("_a is not null").groupBy("_a", "_b").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    linked = copies.join(counts, "id", "left").join(classes, "id", "left").select(
        "_a", "_b", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (rows.select("vec_id", "_a", "_b").join(linked, ["_a", "_b"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
