"""Numbering rows within groups, however large a group is.

A window function sorts each group in one task. Here rows are sorted by range
over all tasks; each task numbers its part of every group, and the few groups
that continue from one task to the next get an offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexlore.session import stored


def _numbered(within: list[str]):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = np.zeros(batch.num_rows, bool)
            for name in within:
                codes = batch.column(name).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
                starts[1:] |= codes[1:] != codes[:-1]
            first, end = (tuple(batch.column(name)[at].as_py() for name in within) for at in (0, batch.num_rows - 1))
            starts[0] = first != last
            rows = np.arange(batch.num_rows)
            begun = np.maximum.accumulate(np.where(starts, rows, -1))
            positions = np.where(begun < 0, rows + seen, rows - begun)
            last, seen = end, int(positions[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(positions)], [*batch.schema.names, "position"])
    return each


def numbered(rows: DataFrame, within: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Adds ``position``, counted from 0 in ascending ``order`` within each group.

    Rows that are equal in ``order`` are numbered in any order. NULLs come
    first, and rows whose group is NULL form a group. The numbered rows are
    stored under ``name``, so later steps see the same numbers.
    """
    ordered = rows.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order).withColumn("_task", F.spark_partition_id())
    schema = T.StructType([*ordered.schema, T.StructField("position", T.LongType())])
    parts = stored(ordered.mapInArrow(_numbered(within), schema), name)
    # A group has at most one row here for each task that holds some of it.
    sizes = parts.groupBy(*within, "_task").agg((F.max("position") + 1).alias("_rows"))
    before = Window.partitionBy(*within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_task", *(F.col(key).alias(f"_{key}") for key in within), F.sum("_rows").over(before).alias("_before"))
    # Only a task's first group can continue from an earlier task, so there are fewer offsets than tasks.
    offsets = offsets.where("_before > 0").withColumnRenamed("_task", "_part")
    same = F.col("_task") == F.col("_part")
    for key in within:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return (parts.join(F.broadcast(offsets), same, "left")
            .select(*rows.columns, (F.col("position") + F.coalesce("_before", F.lit(0))).alias("position")))
