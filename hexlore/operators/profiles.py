"""Profiles of Silver and Bronze: per-cell, per-device, per-batch and per-class summaries.

All are single ``groupBy`` aggregations with map-side partial aggregation,
so a hot key (the fixed camera, a busy street) is combined inside each task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexlore.functions.h3cells import cells_of_points, h3_neighbours
from hexlore.functions.text import session_time_zone, utc_wall_clock
from hexlore.sources.feeds import point_columns

RATED = ("well-lit", "unlit", "partly-lit")


def _n():
    return F.count(F.lit(1))


def cell_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("h3_index").agg(
        _n().alias("rows"),
        F.count_distinct("obs_id").alias("distinct_obs"),
        F.count_distinct("device_id").alias("devices"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )


def busiest_cells(silver: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` cells by row count (ties by id), with their share of all rows."""
    total = silver.agg(_n()).scalar()
    counts = silver.groupBy("h3_index").agg(_n().alias("rows"))
    best = counts.orderBy(F.desc("rows"), "h3_index").limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("rows"), "h3_index")).cast("int").alias("rank"),
        "h3_index", "rows", (F.col("rows") / total).alias("share"))


def road_class_mix(silver: DataFrame) -> DataFrame:
    pairs = silver.groupBy("h3_index", "highway").agg(_n().alias("rows"))
    return pairs.withColumn("share_of_cell", F.col("rows") / F.sum("rows").over(Window.partitionBy("h3_index")))


def safety_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("h3_index").agg(
        _n().alias("rows"),
        F.count("safety_score").alias("scored_rows"),
        F.min("safety_score").alias("min_safety"),
        F.max("safety_score").alias("max_safety"),
        F.avg(F.col("safety_score").cast("double")).alias("avg_safety"),
    )


def device_coverage(cells: DataFrame) -> DataFrame:
    """Per device over all rows; ``cells`` is the feed with h3_index NULL for invalid points."""
    return cells.groupBy("device_id").agg(
        _n().alias("rows"),
        F.count("h3_index").alias("valid_rows"),
        F.count_distinct("h3_index").alias("cells"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )


def feed_coverage(obs_silver: DataFrame, survey_silver: DataFrame) -> DataFrame:
    """Rows of each feed per cell, by one union and one aggregation (no join)."""
    both = obs_silver.select("h3_index", F.lit(1).alias("o"), F.lit(0).alias("s")).unionByName(
        survey_silver.select("h3_index", F.lit(0).alias("o"), F.lit(1).alias("s")))
    return both.groupBy("h3_index").agg(F.sum("o").cast("bigint").alias("observation_rows"),
                                        F.sum("s").cast("bigint").alias("survey_rows"))


def approx_distinct(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    return silver.groupBy("h3_index").agg(
        F.approx_count_distinct("obs_id", rsd).alias("approx_observations"),
        F.approx_count_distinct("device_id", rsd).alias("approx_devices"))


def safety_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    scored = silver.where(F.col("safety_score").isNotNull())
    q = F.percentile_approx(F.col("safety_score").cast("double"), [0.5, 0.9], accuracy)
    return scored.groupBy("highway").agg(_n().alias("scored_rows"), q.alias("_q")).select(
        "highway", "scored_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def _all_resolutions(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for lat, lon in batches:
        la = lat.to_numpy(dtype=float, na_value=np.nan)
        lo = lon.to_numpy(dtype=float, na_value=np.nan)
        ids = np.stack([cells_of_points(la, lo, r) for r in range(16)], axis=1)
        yield pd.Series(list(ids))


def cells_by_resolution(silver: DataFrame) -> DataFrame:
    """Rows, distinct cells and the largest cell's rows at every resolution 0-15.

    Points are first reduced to distinct coordinates with their row counts,
    so each point's sixteen cells are computed once per distinct point.
    """
    lat, lon = point_columns(silver)
    points = silver.groupBy(lat.alias("_lat"), lon.alias("_lon")).agg(_n().alias("_rows"))
    udf = F.pandas_udf(_all_resolutions, "array<long>")
    per = points.select("_rows", F.posexplode(udf("_lat", "_lon")).alias("resolution", "_cell"))
    cells = per.groupBy("resolution", "_cell").agg(F.sum("_rows").alias("_rows"))
    return cells.groupBy("resolution").agg(
        F.sum("_rows").cast("bigint").alias("rows"), _n().alias("cells"),
        F.max("_rows").cast("bigint").alias("max_rows_in_cell"),
    ).select(F.col("resolution").cast("int"), "rows", "cells", "max_rows_in_cell")


def noise_summary(survey_silver: DataFrame) -> DataFrame:
    return survey_silver.groupBy("h3_index").agg(
        _n().alias("survey_rows"), F.count("noise_db").alias("measured_rows"),
        F.avg("noise_db").alias("avg_noise_db"), F.max("noise_db").alias("max_noise_db"))


def rows_by_highway(silver: DataFrame) -> DataFrame:
    return silver.groupBy("highway").agg(_n().alias("rows"), F.count_distinct("h3_index").alias("cells"))


def tag_counts(silver: DataFrame) -> DataFrame:
    cells = silver.groupBy("h3_index").agg(_n().alias("_cell_rows"))
    tags = silver.select("h3_index", F.explode(F.array_distinct(
        F.filter("tags", lambda t: t.isNotNull()))).alias("tag"))
    counts = tags.groupBy("h3_index", "tag").agg(_n().alias("rows"))
    return counts.join(cells, "h3_index").select(
        "h3_index", "tag", "rows", (F.col("rows") / F.col("_cell_rows")).alias("share_of_cell"))


def lighting_mix(silver: DataFrame) -> DataFrame:
    lit = F.col("lighting")
    agg = silver.groupBy("h3_index").agg(
        _n().alias("rows"),
        F.count_if(lit == "well-lit").alias("well_lit"),
        F.count_if(lit == "unlit").alias("unlit"),
        F.count_if(lit == "partly-lit").alias("partly_lit"))
    rated = F.col("well_lit") + F.col("unlit") + F.col("partly_lit")
    return agg.select("h3_index", "rows", "well_lit", "unlit", "partly_lit",
                      (F.col("rows") - rated).alias("unknown"),
                      F.when(rated > 0, F.col("unlit") / rated).alias("unlit_share"))


def daily_counts(silver: DataFrame) -> DataFrame:
    day = F.to_date(utc_wall_clock(F.col("captured_at"), session_time_zone(silver)))
    return silver.groupBy("h3_index", day.alias("day")).agg(
        _n().alias("rows"), F.count_distinct("device_id").alias("devices"))


def weekly_safety(silver: DataFrame) -> DataFrame:
    day = F.to_date(utc_wall_clock(F.col("captured_at"), session_time_zone(silver)))
    # dayofweek counts Sunday as 1, so (dayofweek + 5) mod 7 is the number of days since Monday.
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7))).alias("week")
    return silver.groupBy("h3_index", week).agg(
        _n().alias("rows"), F.count("safety_score").alias("scored_rows"),
        F.avg(F.col("safety_score").cast("double")).alias("avg_safety"))


def lighting_agreement(obs_silver: DataFrame, survey_silver: DataFrame) -> DataFrame:
    rated = F.col("lighting").isin(*RATED)
    votes = obs_silver.where(rated).groupBy("h3_index", "lighting").agg(_n().alias("_v"))
    # Most votes first, ties to the alphabetically first value: max of (votes, reversed order).
    majority = votes.groupBy("h3_index").agg(
        F.min_by("lighting", F.struct(F.lit(0) - F.col("_v"), F.col("lighting"))).alias("obs_majority"))
    survey = survey_silver.where(rated).select("h3_index", "lighting")
    joined = survey.join(majority.select("h3_index", "obs_majority"), "h3_index")
    out = joined.groupBy("h3_index", "obs_majority").agg(
        _n().alias("survey_points"), F.count_if(F.col("lighting") == F.col("obs_majority")).alias("agreeing"))
    return out.withColumn("agreement", F.col("agreeing") / F.col("survey_points"))


def neighbour_safety(silver: DataFrame, res: int = 8) -> DataFrame:
    """Each cell's mean safety and the mean over its disk (itself and the six cells touching it).

    A cell's totals are sent to every cell of its own disk; disks are symmetric,
    so each disk then sums exactly the rows of its cells.
    """
    lat, lon = point_columns(silver)
    per = silver.groupBy("h3_index").agg(
        F.count("safety_score").alias("scored_rows"),
        F.sum(F.col("safety_score").cast("double")).alias("_sum"),
        F.min_by(F.struct(lat.alias("la"), lon.alias("lo")), F.struct("obs_id", "ingested_at")).alias("_p"))
    disk = per.select("h3_index", "scored_rows", "_sum", F.explode(F.array_union(
        F.array("h3_index"), h3_neighbours(F.col("_p.la"), F.col("_p.lo"), res))).alias("_target"))
    sums = disk.groupBy("_target").agg(F.sum("scored_rows").alias("disk_scored_rows"),
                                       F.sum("_sum").alias("_dsum"))
    return per.join(sums, per.h3_index == sums._target).select(
        "h3_index", "scored_rows",
        F.when(F.col("scored_rows") > 0, F.col("_sum") / F.col("scored_rows")).alias("avg_safety"),
        F.col("disk_scored_rows").cast("bigint"),
        F.when(F.col("disk_scored_rows") > 0, F.col("_dsum") / F.col("disk_scored_rows")).alias("disk_avg_safety"))


def ingest_lag(bronze: DataFrame) -> DataFrame:
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("captured_at")
    return bronze.groupBy("batch_id").agg(
        _n().alias("rows"), F.count_distinct("obs_id").alias("distinct_obs"),
        F.min("captured_at").alias("min_captured_at"), F.max("captured_at").alias("max_captured_at"),
        (F.max(lag_us) / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
        F.count_if(lag_us > F.lit(24 * 3_600_000_000)).alias("late_rows"))


def latest_versions(bronze: DataFrame) -> DataFrame:
    """The most recently ingested row of each obs_id, all columns as delivered."""
    cols = bronze.columns
    latest = bronze.groupBy("obs_id").agg(F.max_by(F.struct(*cols), "ingested_at").alias("_r"))
    return latest.select("_r.*")


def exact_copies(bronze: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Groups of rows delivered more than once as exact copies, with their size.

    With ``identity`` (columns that the feed guarantees to determine the whole
    row, such as obs_id and ingested_at), only those columns are shuffled.
    Without it, rows are grouped on every column: NULL equals NULL, NaN equals
    NaN, and lists and structs compare element by element.
    """
    keys = identity or bronze.columns
    groups = bronze.groupBy(*keys).agg(_n().alias("copies")).where(F.col("copies") > 1)
    return groups.select("obs_id", "ingested_at", "copies")
