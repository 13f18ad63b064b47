"""Approximate nearest neighbours by an index of vector clusters.

Stored vectors are grouped around centres fitted on a bounded sample, and every
vector is indexed. A query only meets the clusters whose centres lie closest to
it, through a join on the cluster, so a shrinking share of all pairs is scored
as the table grows. Distances returned are exact; only neighbours in clusters
that a query did not probe can be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexlore.operators import search as SR
from hexlore.session import stored as store

SAMPLE = 32_768  # vectors that the centres are fitted on, at most
LEAST_SAMPLES = 8  # of them for each centre
ROUNDS = 8


@dataclass(frozen=True)
class ClusterIndex:
    """Unit centres, how many vectors each cluster has, and the stored vectors with their ``cluster``."""

    centres: np.ndarray
    sizes: np.ndarray
    vectors: DataFrame


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.nan_to_num(vectors, posinf=0, neginf=0)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _likeness(vectors: pa.Array, centres: np.ndarray) -> np.ndarray:
    """Cosine of each vector with each centre; 0 for NULL vectors, and where no stored vector gave the centres a dimension."""
    width = centres.shape[1]
    return _unit(SR.matrix(vectors, width)) @ centres.T if width else np.zeros((len(vectors), len(centres)), np.float32)


def fit_centres(sample: np.ndarray, clusters: int, rounds: int = ROUNDS) -> np.ndarray:
    """Unit centres of clusters of unit vectors, by spherical k-means from evenly spread rows."""
    centres = sample[np.linspace(0, len(sample) - 1, clusters).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[used] = _unit(np.add.reduceat(sample[order], starts, axis=0))
    return centres


def _clustered(centres: np.ndarray):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _likeness(batch.column("vector"), centres).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32))], [*batch.schema.names, "cluster"])
    return each


def build_index(vectors: DataFrame, *, sid: str, svec: str, sample: int = SAMPLE) -> ClusterIndex:
    """Indexes all vectors, in about twice as many clusters as the square root of their number.

    Centres are fitted on the ``sample`` rows with the smallest hashes of their
    ids, which also limits the number of clusters. NULL vectors count as zero.
    """
    held = store(vectors.select(F.col(sid).alias("key"), F.col(svec).alias("vector")), "vectors")
    count = held.count()
    drawn = _unit(SR.matrix(held.where("vector is not null").orderBy(F.xxhash64("key"), "key").limit(sample).toArrow().column("vector")))
    clusters = max(1, min(math.ceil(2 * math.sqrt(count)), max(len(drawn) // LEAST_SAMPLES, math.isqrt(len(drawn)))))
    centres = fit_centres(drawn, clusters) if len(drawn) else np.zeros((1, 0), np.float32)
    schema = T.StructType([*held.schema, T.StructField("cluster", T.IntegerType())])
    # Sorted by cluster, a table's files hold few clusters each.
    indexed = store(held.mapInArrow(_clustered(centres), schema).repartitionByRange("cluster", F.xxhash64("key")).sortWithinPartitions("cluster"), "cluster_index")
    sizes = np.zeros(len(centres), np.int64)
    for cluster, rows in indexed.groupBy("cluster").count().collect():  # one row for each centre
        sizes[cluster] = rows
    return ClusterIndex(centres, sizes, indexed)


def _probes(index: ClusterIndex, k: int, probes: int, blocks: np.ndarray):
    """Blocks of the clusters closest to each query: ``probes`` of them, and more while they hold fewer than ``k`` vectors."""
    centres, sizes = index.centres, index.sizes

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            closest = np.argsort(-_likeness(batch.column("vector"), centres), axis=1, kind="stable")
            held = np.cumsum(sizes[closest], axis=1) - sizes[closest]
            row, place = np.nonzero((np.arange(closest.shape[1]) < probes) | (held < k))
            cluster = closest[row, place]
            parts = blocks[cluster]
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            rows, cluster = batch.take(pa.array(np.repeat(row, parts))), np.repeat(cluster, parts)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cluster.astype(np.int32)), pa.array(part.astype(np.int32))],
                                             [*batch.schema.names, "cluster", "part"])
    return each


def probe_index(index: ClusterIndex, queries: DataFrame, k: int, *, qid: str, qvec: str, sid: str, probes: int | None = None, block: int = SR.BLOCK) -> DataFrame:
    """(qid, rank, sid, distance): about the ``k`` nearest vectors of each query, from the clusters closest to it.

    Every query gets ``k`` rows if the index has as many. By default the number
    of clusters probed grows with the square root of how many there are.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    probes = probes or math.ceil(3 * math.sqrt(len(index.sizes)))
    asked = store(queries.select(F.col(qid).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(qvec).alias("vector")), "queries")
    # A group has one block of a cluster and one of the queries, so none grows with either table.
    blocks, shares = -(-index.sizes // block), max(1, math.ceil(asked.count() / block))
    given = asked.select(F.col("row").alias("key"), "vector")
    schema = T.StructType([*given.schema, T.StructField("cluster", T.IntegerType()), T.StructField("part", T.IntegerType())])
    probing = given.mapInArrow(_probes(index, k, probes, blocks), schema).withColumn("share", F.pmod(F.xxhash64("key"), F.lit(shares)))
    part = F.pmod(F.xxhash64("key"), F.get(F.lit(np.maximum(blocks, 1).tolist()), F.col("cluster"))).cast("int")
    held = (index.vectors.join(probing.select("cluster").distinct(), "cluster", "left_semi").withColumn("part", part)
            .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))))
    group = ["cluster", "part", "share"]
    found = probing.groupBy(*group).cogroup(held.groupBy(*group)).applyInArrow(SR.best_matches(k), SR.match_schema(held.schema["key"].dataType))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy("order", "key"))).where(F.col("rank") <= k)
    return ranked.join(asked.select("id", "row"), "row").select(
        F.col("id").alias(qid), F.col("rank").cast("int").alias("rank"), F.col("key").alias(sid), F.when(~F.isnan("distance"), F.col("distance")).alias("distance"))
