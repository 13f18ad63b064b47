"""Safety by cell without the raters' own leanings: some devices rate every street higher than others.

Every cell gets a level and every device an offset that together fit the
ratings best, with a penalty on offsets. The levels follow from the offsets, so
only these are solved for, by conjugate gradients. The ratings are first summed
by cell and device. Each step joins these sums to one row per device and stores
the result, so a step that loses executors repeats only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlore.session import stored

PENALTY = 10.0
TOLERANCE = 1e-5  # largest error of a level, in points of the safety scale
MAX_STEPS = 200


def _weighted(pairs: DataFrame, offsets: DataFrame, value: str) -> DataFrame:
    """Per device, the sum over its ratings of the mean ``value`` of all devices that rated the same cell."""
    means = pairs.join(offsets.select("device_id", value), "device_id").groupBy("h3_index").agg(
        (F.sum(F.col("n") * F.col(value)) / F.sum("n")).alias("_mean"))
    return pairs.join(means, "h3_index").groupBy("device_id").agg(F.sum(F.col("n") * F.col("_mean")).alias("_shared"))


def adjusted_levels(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per cell: ``ratings``, their plain mean ``avg_safety``, and ``adjusted_safety``.

    ``ratings`` has ``h3_index``, ``device_id`` and ``safety_score``, none of
    them NULL. The levels c and offsets d make the sum of (safety_score - c -
    d)^2 over all ratings, plus ``penalty`` times the sum of d^2 over devices,
    smallest. No level is off by more than ``tolerance``.
    """
    pairs = stored(ratings.groupBy("h3_index", "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("safety_score").cast("double")).alias("total")), "ratings_by_cell_and_device")
    cells = pairs.groupBy("h3_index").agg(F.sum("n").alias("ratings"), (F.sum("total") / F.sum("n")).alias("avg_safety"))

    # The residual of all offsets 0: how far each device's ratings lie above the means of their cells.
    above = pairs.join(cells, "h3_index").groupBy("device_id").agg(
        (F.sum("n") + penalty).alias("weight"), F.sum(F.col("total") - F.col("n") * F.col("avg_safety")).alias("residual"))
    state = above.select("*", F.lit(0.0).alias("offset"), (F.col("residual") / F.col("weight")).alias("direction"))
    for _ in range(MAX_STEPS):
        change = F.col("weight") * F.col("direction") - F.col("_shared")
        step = stored(state.join(_weighted(pairs, state, "direction"), "device_id").withColumn("change", change).drop("_shared"), "device_steps")
        r, q, w = F.col("residual"), F.col("change"), F.col("weight")
        sums = step.agg(F.sum(r * r).alias("rr"), F.sum(r * r / w).alias("rz"), F.sum(r * q / w).alias("rq"), F.sum(q * q / w).alias("qq"),
                        F.sum(F.col("direction") * q).alias("curve")).first()
        # The penalty bounds the equations from below, so the residual bounds the error of every offset, and of every level.
        if not sums.rr or sums.rr ** 0.5 <= penalty * tolerance:
            break
        length = sums.rz / sums.curve
        turn = max(sums.rz - 2 * length * sums.rq + length ** 2 * sums.qq, 0.0) / sums.rz
        left = r - length * q
        state = step.select("device_id", "weight", left.alias("residual"), (F.col("offset") + length * F.col("direction")).alias("offset"),
                            (left / w + turn * F.col("direction")).alias("direction"))
    else:
        raise RuntimeError(f"the offsets have not settled after {MAX_STEPS} steps")
    leaning = pairs.join(state.select("device_id", "offset"), "device_id").groupBy("h3_index").agg((F.sum(F.col("n") * F.col("offset")) / F.sum("n")).alias("_leaning"))
    return cells.join(leaning, "h3_index").select("h3_index", "ratings", "avg_safety", (F.col("avg_safety") - F.col("_leaning")).alias("adjusted_safety"))
