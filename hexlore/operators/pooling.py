"""Mask-weighted mean pooling of vectors per group.

pooled[j] = sum over rows of mask * v[j], divided by max(sum of mask, 1e-9),
in double and returned as float. A NULL vector adds nothing to the sums. Element sums are a ``groupBy`` on (group,
position), which combines map-side, so a huge group never sits in one task;
only the ``dim`` sums of each group are gathered at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def masked_mean_by_group(df: DataFrame, group: str, vector: str, mask: str) -> DataFrame:
    sizes = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("states"),
        F.sum(F.col(mask)).cast("int").alias("kept"),
        F.min(F.when(F.col(vector).isNotNull(), F.size(vector))).alias("_lo"),
        F.max(F.when(F.col(vector).isNotNull(), F.size(vector))).alias("_hi"))
    sizes = sizes.withColumn("_check", F.when(F.col("_lo") != F.col("_hi"), F.raise_error(
        F.concat(F.lit("vectors of unequal length in group "), F.col(group).cast("string")))))
    elems = df.select(group, mask, F.posexplode(vector).alias("pos", "x"))
    sums = elems.groupBy(group, "pos").agg(F.sum(F.col("x").cast("double") * F.col(mask)).alias("s"))
    vecs = sums.groupBy(F.col(group).alias("_g")).agg(F.array_sort(F.collect_list(F.struct("pos", "s"))).alias("_e"))
    # A NULL group is a group of its own, so the join is NULL-safe.
    out = sizes.join(vecs, sizes[group].eqNullSafe(vecs["_g"]), "left").withColumn(
        "pooled", F.transform(F.coalesce("_e", F.array()), lambda e: (e["s"] / F.greatest(
            F.col("kept").cast("double"), F.lit(1e-9))).cast("float")))
    checked = F.coalesce(F.col("_check").cast("array<float>"), F.col("pooled"))
    return out.select(group, "states", "kept", checked.alias("pooled"))
