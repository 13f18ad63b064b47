"""Connected areas of busy cells: cells that touch form one area, labelled by its smallest cell id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlore.functions.h3cells import h3_neighbours
from hexlore.operators.components import connected_components
from hexlore.session import stored
from hexlore.sources.feeds import point_columns


def busy_links(silver: DataFrame, min_rows: int, res: int = 8) -> tuple[DataFrame, DataFrame]:
    """(busy cells with their rows, links between busy cells at grid distance 1)."""
    lat, lon = point_columns(silver)
    cells = silver.groupBy("h3_index").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by(F.struct(lat.alias("la"), lon.alias("lo")), F.struct("obs_id", "ingested_at")).alias("_p"))
    busy = cells.where(F.col("rows") >= min_rows)
    near = busy.select(F.col("h3_index").alias("src"),
                       F.explode(h3_neighbours(F.col("_p.la"), F.col("_p.lo"), res)).alias("dst"))
    links = near.join(busy.select(F.col("h3_index").alias("dst")), "dst", "left_semi").where("src != dst")
    return busy.select("h3_index", "rows"), links.select("src", "dst")


def busy_areas(silver: DataFrame, min_rows: int = 50, res: int = 8) -> DataFrame:
    busy, links = busy_links(silver, min_rows, res)
    busy = stored(busy, "busy_cells")
    labels = connected_components(links).select(F.col("node").alias("h3_index"), F.col("component").alias("label"))
    tagged = busy.join(labels, "h3_index", "left").withColumn("label", F.coalesce("label", "h3_index"))
    areas = tagged.groupBy("label").agg(F.count(F.lit(1)).alias("area_cells"),
                                        F.sum("rows").cast("bigint").alias("area_rows"))
    return tagged.join(areas, "label").select("h3_index", F.col("label").alias("area_id"),
                                              "area_cells", "area_rows")
