"""Comparing the rows that share a bucket, without gathering a large bucket in one task.

A bucket with more than ``block`` rows is dealt into blocks, and every two of
its blocks meet in a group of their own. Groups arrive in Python as sorted
Arrow data, so a task holds one group at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["bucket", "low_block", "high_block"]


def in_groups(rows: DataFrame, block: int) -> DataFrame:
    """Adds the groups in which rows with a ``bucket`` and an ``id`` are compared, and sorts by them.

    ``own_block`` tells the two sides of a group apart.
    """
    large = (rows.groupBy("bucket").count().where(F.col("count") > block)
             .select("bucket", F.ceil(F.col("count") / block).cast("int").alias("_blocks")))
    dealt = (rows.join(large, "bucket", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
             .withColumn("own_block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("low_block", F.least("own_block", "_other"))
             .withColumn("high_block", F.greatest("own_block", "_other")).drop("_blocks", "_other"))
    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP, "id")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cuts sorted batches so that no group is split; gives each table with the ends of its groups."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in GROUP], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        starts_new = last is not None and (keys[0] != last).any()
        first = 0 if starts_new else (cuts[-1] if cuts.size else None)
        last = keys[-1]
        if first is None:
            waiting.append(batch)
            continue
        end = int(cuts[-1]) if cuts.size else 0
        yield _with_ends([*waiting, batch.slice(0, end)])
        waiting = [batch.slice(end)]
    if waiting:
        yield _with_ends(waiting)


def _with_ends(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    keys = np.stack([table.column(name).to_numpy() for name in GROUP], axis=1)
    return table, np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys))


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect what ``near`` connects, at most one for each row.

    ``near(row, others)`` tells which of the others are linked to a row. A row
    that was reached is not compared again with those reached before it, so a
    dense group takes about as many steps as it has rows.
    """
    rest, ends, starts = np.arange(size), [], []
    while rest.size > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and rest.size:
            row = reached.pop()
            found = near(row, rest)
            taken = rest[found].tolist()
            ends += taken
            starts += [row] * len(taken)
            reached += taken
            rest = rest[~found]
    return starts, ends
