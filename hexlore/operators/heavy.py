"""Heavy hitters in one pass with bounded memory: mergeable Misra-Gries summaries.

Every task keeps at most ``counters`` (key, count) pairs over its rows, batch
by batch; the summaries of all tasks are then added by key. A key's estimate
falls short of its true count by at most N / (counters + 1) over all tasks
together, and never exceeds it. With the default 200 counters that is 0.5%
of the rows, so every key holding 2% or more is kept and none under 1% passes
the 1.5% threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shrink(counts: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (counters+1)-th largest count and keep positives."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def heavy_hitters(df: DataFrame, key: str, top: int = 50, counters: int = 200,
                  threshold: float = 0.015) -> DataFrame:
    """(key, est_rows) of at most ``top`` keys whose estimated share is at least ``threshold``."""
    total = df.agg(F.count(F.lit(1))).scalar()

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts()
            summary = _shrink(summary.add(counts, fill_value=0).astype("int64"), counters)
        yield pd.DataFrame({key: summary.index.astype(object), "est_rows": summary.to_numpy(dtype="int64")})

    schema = f"{key} {df.schema[key].dataType.simpleString()}, est_rows bigint"
    parts = df.select(key).where(F.col(key).isNotNull()).mapInPandas(summarise, schema)
    merged = parts.groupBy(key).agg(F.sum("est_rows").cast("bigint").alias("est_rows"))
    return merged.where(F.col("est_rows") >= F.lit(threshold) * total) \
        .orderBy(F.desc("est_rows"), key).limit(top)
