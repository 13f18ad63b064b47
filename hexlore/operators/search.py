"""Exact cosine search of many query vectors against many stored vectors.

Search is a matrix product in blocks. The smaller side, queries or stored
vectors, is sent to the larger one in blocks of bounded size; the larger side
stays where it is, neither copied nor shuffled. Each task merges its matches
into one list of the ``k`` best for every query, so only those short lists
meet for the last ranking. No pair of rows is written out unless the caller
asks for all pairs.

Distances follow one rule everywhere: ``1 - u.v / (|u| |v|)`` in double,
NULL when either norm is 0, clamped to [0, 2]. Distances within 1e-9 tie
(they are ranked on a 1e-9 grid) and ties go to the smaller key; NULL ranks
last.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexlore.session import stored as store

TIE = 1e-9
BLOCK = 8192  # rows of the smaller side that are sent to all tasks at a time
SLICE = 2048  # rows of either side in one matrix product
_NULL_ORDER = np.iinfo(np.int64).max - 1


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Vectors as a float64 matrix; a NULL vector becomes zeros, so its distances are NULL."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    there = vectors.is_valid().to_numpy(zero_copy_only=False)
    lengths = set(pc.list_value_length(vectors).drop_null().unique().to_pylist()) | ({width} if width is not None else set())
    if len(lengths) > 1:
        raise ValueError(f"vectors of unequal length: {sorted(lengths)}")
    out = np.zeros((len(vectors), lengths.pop() if lengths else 0))
    if there.any():
        out[there] = vectors.flatten().to_numpy(zero_copy_only=False).reshape(int(there.sum()), -1)
    return out


def distances(q: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Cosine distances, NaN where a norm is 0, clamped to [0, 2]."""
    if not q.shape[1] or not s.shape[1]:  # a side on which every vector is NULL
        return np.full((len(q), len(s)), np.nan)
    qn = np.sqrt(np.einsum("ij,ij->i", q, q))
    sn = np.sqrt(np.einsum("ij,ij->i", s, s))
    with np.errstate(invalid="ignore", divide="ignore"):
        d = 1.0 - (q @ s.T) / np.outer(qn, sn)
    d[(qn == 0)[:, None] | (sn == 0)[None, :]] = np.nan
    return np.clip(d, 0.0, 2.0)


def order_key(d: np.ndarray) -> np.ndarray:
    """Distances on the tie grid, NULL last."""
    out = np.full(d.shape, _NULL_ORDER, dtype=np.int64)
    known = ~np.isnan(d)
    out[known] = np.floor(d[known] / TIE + 0.5).astype(np.int64)
    return out


def order_key_col(d: Column) -> Column:
    """The same grid as :func:`order_key`, as a Spark expression."""
    return F.coalesce(F.floor(d / F.lit(TIE) + F.lit(0.5)).cast("long"), F.lit(int(_NULL_ORDER)))


def best_columns(order: np.ndarray, take: int) -> np.ndarray:
    """Per row, the columns of the ``take`` smallest keys in ascending order; ties go to the earlier column."""
    n = order.shape[1]
    if take == 1:
        return order.argmin(axis=1)[:, None]
    # Keys stay below 2**32 on the tie grid, so key and column fit one integer, which leaves no ties.
    unique = np.minimum(order, 1 << 33) * n + np.arange(n)
    if take < n:
        part = np.argpartition(unique, take - 1, axis=1)[:, :take]
        return np.take_along_axis(part, np.take_along_axis(unique, part, 1).argsort(axis=1), 1)
    return unique.argsort(axis=1)


@dataclass
class Side:
    """Rows of one side of a search, in order of their keys."""

    keys: pa.Array
    vectors: np.ndarray
    more: dict[str, np.ndarray]  # columns that restrict which rows may match

    @staticmethod
    def of(rows: pa.Table, width: int | None = None) -> Side:
        rows = rows.sort_by("key").combine_chunks()
        more = {name: rows.column(name).to_numpy() for name in rows.column_names if name not in ("key", "vector")}
        vectors = matrix(rows.column("vector"), width)
        if "at" in more:  # the same question is often asked at several times
            numbers: dict[bytes, int] = {}
            more["same"] = np.array([numbers.setdefault(vector.tobytes(), len(numbers)) for vector in vectors], dtype=np.int64)
        return Side(rows.column("key").combine_chunks(), vectors, more)

    def width(self) -> int | None:
        return self.vectors.shape[1] or None


def _together(queries: Side, stored: Side) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of both sides that may match: those of the same group, in slices."""
    if "group" in queries.more:
        a, b = queries.more["group"], stored.more["group"]
        shared = [(np.flatnonzero(a == group), np.flatnonzero(b == group)) for group in set(a) & set(b) - {None}]
    else:
        shared = [(np.arange(len(queries.keys)), np.arange(len(stored.keys)))]
    if "same" in queries.more:
        shared = [(rows[queries.more["same"][rows].argsort(kind="stable")], columns) for rows, columns in shared]
    for rows, columns in shared:
        for a in range(0, len(rows), SLICE):
            for b in range(0, len(columns), SLICE):
                yield rows[a:a + SLICE], columns[b:b + SLICE]


def _at_once(queries: Side, stored: Side, rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``rows`` of queries with the same time, and in ``columns`` of the stored rows that they meet."""
    if "at" not in queries.more:
        yield np.arange(len(rows)), np.arange(len(columns))
        return
    moments, after, until = queries.more["at"][rows], stored.more["after"][columns], stored.more["until"][columns]
    for moment in np.unique(moments):
        yield np.flatnonzero(moments == moment), np.flatnonzero((after < moment) & (moment <= until))


def _matches(queries: Side, stored: Side, k: int | None) -> Iterator[pa.Table]:
    for rows, columns in _together(queries, stored):
        # Queries with equal vectors share their distances, whatever their times.
        first, line = np.arange(len(rows)), np.arange(len(rows))
        if "same" in queries.more:
            _, first, line = np.unique(queries.more["same"][rows], return_index=True, return_inverse=True)
        apart = distances(queries.vectors[rows[first]], stored.vectors[columns])
        order, found = order_key(apart), []
        for asked, there in _at_once(queries, stored, rows, columns):
            take = len(there) if k is None else min(k, len(there))
            if take:
                met = order if "at" not in queries.more else order[np.ix_(line[asked], there)]
                found.append((np.repeat(asked, take), there[best_columns(met, take).ravel()]))
        row, column = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        at = line[row], column
        yield pa.table({"row": queries.keys.take(pa.array(rows[row])), "key": stored.keys.take(pa.array(columns[column])),
                        "distance": apart[at], "order": order[at]})


def _shortened(matches: list[pa.Table], k: int) -> pa.Table:
    """The ``k`` best of each query's matches."""
    rows = pa.concat_tables(matches).sort_by([("row", "ascending"), ("order", "ascending"), ("key", "ascending")])
    keys = rows.column("row").to_numpy()
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    place = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return rows.filter(pa.array(place < k))


def _nearest_of(queries: pa.Table, k: int | None) -> Callable:
    """Passes stored rows by a block of queries."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = Side.of(queries), []
        for batch in batches:
            for found in _matches(block, Side.of(pa.table(batch), block.width()), k):
                if k is None:
                    yield from found.to_batches()
                else:
                    best = [_shortened([*best, found], k)]
        for found in best:
            yield from found.to_batches()
    return each


def _nearest_in(stored: pa.Table, k: int | None) -> Callable:
    """Passes queries by a block of stored rows."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Side.of(stored)
        for batch in batches:
            found = _matches(Side.of(pa.table(batch), block.width()), block, k)
            if k is not None:
                lists = list(found)
                found = [_shortened(lists, k)] if lists else []
            for part in found:
                yield from part.to_batches()
    return each


def best_matches(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds the ``k`` best matches within a group of queries and stored rows."""
    def of(queries: pa.Table, stored: pa.Table) -> pa.Table:
        asked = Side.of(queries.select(["key", "vector"]))
        found = list(_matches(asked, Side.of(stored.select(["key", "vector"]), asked.width()), k))
        return _shortened(found, k) if found else pa.table({"row": pa.array([], pa.int64()), "key": stored.column("key").slice(0, 0),
                                                            "distance": pa.array([], pa.float64()), "order": pa.array([], pa.int64())})
    return of


def match_schema(key: T.DataType, row: T.DataType | None = None) -> T.StructType:
    return T.StructType([T.StructField("row", row or T.LongType()), T.StructField("key", key), T.StructField("distance", T.DoubleType()), T.StructField("order", T.LongType())])


def pass_by_blocks(small: DataFrame, large: DataFrame, work: Callable[[pa.Table], Callable], schema: T.StructType, size: int = BLOCK) -> DataFrame:
    """Runs ``work(block)`` over the rows of ``large``, for every block of at most about ``size`` rows of ``small``.

    A block passes through the driver, so ``size`` bounds what it holds. With
    several blocks, both sides and each block's result are stored, so nothing
    is computed twice and a lost executor costs one block.
    """
    blocks = max(1, math.ceil(small.count() / size))
    if blocks == 1:
        return large.mapInArrow(work(small.toArrow()), schema)
    split = store(small.withColumn("_block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks))), "search_blocks")
    large = store(large, "searched")
    return reduce(DataFrame.unionByName, (
        store(large.mapInArrow(work(split.where(F.col("_block") == block).drop("_block").toArrow()), schema), "matches") for block in range(blocks)))


def _searched(queries: DataFrame, stored: DataFrame, k: int | None, key: Column, *, qvec: str, sid: str, svec: str,
              within: str | None = None, during: tuple[str, str, str] | None = None, block: int = BLOCK) -> DataFrame:
    """Matches of queries, which ``key`` names in column ``row``, and stored rows; for the options see :func:`block_search`."""
    group = [F.col(within).alias("group")] if within else []
    at = [F.col(during[0]).cast("long").alias("at")] if during else []
    valid = [F.col(during[1]).cast("long").alias("after"), F.coalesce(F.col(during[2]), F.lit(1 << 62)).cast("long").alias("until")] if during else []
    asked = queries.select(key.alias("key"), F.col(qvec).alias("vector"), *group, *at)
    held = stored.select(F.col(sid).alias("key"), F.col(svec).alias("vector"), *group, *valid)
    schema = match_schema(held.schema["key"].dataType, asked.schema["key"].dataType)
    if k == 0:
        return asked.sparkSession.createDataFrame([], schema)
    if asked.count() <= held.count():
        return pass_by_blocks(asked, held, lambda part: _nearest_of(part, k), schema, block)
    return pass_by_blocks(held, asked, lambda part: _nearest_in(part, k), schema, block)


def block_search(queries: DataFrame, stored: DataFrame, k: int, *, qid: str, qvec: str, sid: str,
                 within: str | None = None, during: tuple[str, str, str] | None = None, **options) -> DataFrame:
    """For every query, its ``k`` nearest stored rows.

    With ``within``, a column of both sides, queries only meet stored rows that
    have the same value there. ``during`` names whole-number columns: the time
    of a query, and two of stored rows, which it meets if its time lies after
    the first and not after the second (NULL: no end). Returns (qid, _row, sid,
    distance, _ord) where ``_ord`` is the grid distance and ``_row`` tells apart
    queries that share an id. Lists of several tasks are not merged yet.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    # Rows are numbered once, as both the search and the join below use the numbers.
    used = dict.fromkeys([qvec, *([within] if within else []), *(during[:1] if during else [])])
    numbered = store(queries.select(F.col(qid).alias("_qid"), F.monotonically_increasing_id().alias("_row"), *used), "queries")
    found = _searched(numbered, stored, k, F.col("_row"), qvec=qvec, sid=sid, within=within, during=during, **options)
    return found.join(numbered.select("_qid", F.col("_row").alias("row")), "row").select(
        F.col("_qid").alias(qid), F.col("row").alias("_row"), F.col("key").alias(sid), "distance", F.col("order").alias("_ord"))


def nearest(queries: DataFrame, stored: DataFrame, k: int, *, qid: str, qvec: str, sid: str, svec: str, **options) -> DataFrame:
    """(qid, rank, sid, distance): each query row's ``k`` nearest stored rows, ranked from 1."""
    hits = block_search(queries, stored, k, qid=qid, qvec=qvec, sid=sid, svec=svec, **options)
    w = Window.partitionBy(qid, "_row").orderBy("_ord", sid)
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(qid, F.col("rank").cast("int"), sid,
                         F.when(~F.isnan("distance"), F.col("distance")).alias("distance"))


def all_distances(queries: DataFrame, stored: DataFrame, *, qid: str, qvec: str, sid: str, svec: str, **options) -> DataFrame:
    """(qid, sid, distance) for every pair of a query and a stored row.

    The search itself gives each pair its query's id, so the pairs, which may be
    far more than the rows of either side, are never joined or shuffled.
    """
    pairs = _searched(queries, stored, None, F.col(qid), qvec=qvec, sid=sid, svec=svec, **options)
    return pairs.select(F.col("row").alias(qid), F.col("key").alias(sid), F.when(~F.isnan("distance"), F.col("distance")).alias("distance"))


def cosine_distance(u: Column, v: Column) -> Column:
    """Distance of two array columns as native expressions; raises on unequal lengths."""
    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                           F.lit(0.0), lambda acc, x: acc + x)
    checked = F.when(F.size(u) != F.size(v), F.raise_error(F.lit("vectors of unequal length")))
    norm = F.sqrt(dot(u, u)) * F.sqrt(dot(v, v))
    d = F.lit(1.0) - F.try_divide(dot(u, v), F.when(norm != 0, norm))
    clamped = F.when(d.isNotNull() & ~F.isnan(d), F.least(F.greatest(d, F.lit(0.0)), F.lit(2.0))).otherwise(d)
    return F.coalesce(checked.cast("double"), clamped)


def render_context(questions: DataFrame, hits: DataFrame, *, qid: str, question: str,
                   hit_text: str) -> DataFrame:
    """(qid, context): 'User prompt: <question>', a blank line, then '- <hit>' lines in rank order."""
    lines = hits.groupBy(qid).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col(hit_text).alias("_t")))).alias("_hits"))
    body = F.coalesce(F.array_join(F.transform("_hits", lambda h: F.concat(
        F.lit("- "), F.coalesce(h["_t"], F.lit("")), F.lit("\n"))), ""), F.lit(""))
    return (questions.select(qid, question).join(lines, qid, "left")
            .select(qid, F.concat(F.lit("User prompt: "), F.coalesce(F.col(question), F.lit("")),
                                  F.lit("\n\n"), body).alias("context")))


def _ranks_in(stored: pa.Table) -> Callable:
    """Counts the rows of a block that rank ahead of each query's own row, and finds the block's best."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Side.of(stored)
        names = np.array(block.keys.to_pylist())
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                keys, own = np.array(rows.column("key").to_pylist()), rows.column("own").to_numpy()[:, None]
                order = order_key(distances(matrix(rows.column("vector"), block.width()), block.vectors))
                ahead = (order < own) | ((order == own) & (names[None, :] < keys[:, None]))
                best = order.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(ahead.sum(axis=1)), block.keys.take(pa.array(best)),
                                                  pa.array(order[np.arange(len(best)), best])], ["key", "ahead", "best", "order"])
    return each


def nearest_with_own_rank(queries: DataFrame, stored: DataFrame, *, qid: str, qvec: str, sid: str, svec: str, block: int = BLOCK) -> DataFrame:
    """For queries that are themselves stored rows (``qid`` values among ``sid``): the rank of
    the query's own row, its distance, and the rank-1 row.

    The own distance is computed first by a key join; each block then counts
    the rows ranked ahead of it, so no block needs the others.
    """
    own = queries.join(stored.select(F.col(sid).alias(qid), F.col(svec).alias("_own_v")), qid)
    own = store(own.select(F.col(qid).alias("key"), F.col(qvec).alias("vector"), cosine_distance(F.col(qvec), F.col("_own_v")).alias("own_distance"))
                .withColumn("own", order_key_col(F.col("own_distance"))), "own_distances")
    held = stored.select(F.col(sid).alias("key"), F.col(svec).alias("vector"))
    name = held.schema["key"].dataType
    schema = T.StructType([T.StructField("key", name), T.StructField("ahead", T.LongType()), T.StructField("best", name), T.StructField("order", T.LongType())])
    merged = pass_by_blocks(held, own.drop("own_distance"), _ranks_in, schema, block).groupBy("key").agg(
        (F.sum("ahead") + 1).cast("int").alias("own_rank"), F.min_by("best", F.struct("order", "best")).alias("best_" + sid))
    return merged.join(own.select("key", "own_distance"), "key").withColumnRenamed("key", qid)
