"""Bronze to Silver: keep valid points, give each its H3 cell, store by road class.

The work is one narrow pass: a native validity predicate (which reaches the
Parquet scan as a filter on the coordinate columns), the vectorised cell
assignment, and a write partitioned by ``highway``. Nothing shuffles, so the
job scales with the number of input splits. Row counts come from
``DataFrame.observe`` on the same pass instead of extra count jobs.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hexlore.functions.h3cells import _check_res, h3_cell, valid_point
from hexlore.sources.feeds import check_feed, invalid_reason, point_columns

ROAD = "highway"
QUOTE = '"'  # put before an empty road class in partition values, which cannot tell it from NULL


@dataclass
class StageReport:
    """What one stage did: its status, row counts and duration."""
    stage: str
    status: str = "success"
    rows_read: int = 0
    rows_kept: int = 0
    rows_dropped: int = 0
    seconds: float = 0.0
    extra: dict = field(default_factory=dict)


def assign_cells(df: DataFrame, res: int = 8, out: str = "h3_index") -> DataFrame:
    """Every row, with ``out`` the H3 cell of its point; NULL when the point is not valid."""
    _check_res(res)
    lat, lon = point_columns(df)
    return df.withColumn(out, h3_cell(lat, lon, res))


def silver_rows(bronze: DataFrame, res: int = 8, road: str = ROAD) -> DataFrame:
    """Rows whose point is valid, every column as delivered, plus ``h3_index``.

    Fails before any work when a coordinate axis or the road class is missing
    or the resolution is outside 0-15.
    """
    _check_res(res)
    check_feed(bronze, road)
    lat, lon = point_columns(bronze)
    # Filter on the native predicate, not on the cell id, so the UDF runs once per kept row.
    return bronze.where(valid_point(lat, lon)).withColumn("h3_index", h3_cell(lat, lon, res))


def by_road_class(rows: DataFrame, road: str = ROAD) -> DataFrame:
    """Rows as they are stored under partitions of the road class; ``as_delivered`` turns the class back."""
    marked = (F.col(road) == "") | F.col(road).startswith(QUOTE)
    return rows.withColumn(road, F.when(marked, F.concat(F.lit(QUOTE), road)).otherwise(F.col(road)))


def as_delivered(stored: DataFrame, road: str = ROAD) -> DataFrame:
    """Stored rows with their road class as delivered; filters on it still read only the partitions they need."""
    return stored.withColumn(road, F.when(F.col(road).startswith(QUOTE), F.substring(road, 2, 1 << 30)).otherwise(F.col(road)))


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Rows whose point is not valid, every column as delivered, plus ``reason``."""
    lat, lon = point_columns(bronze)
    return bronze.withColumn("reason", invalid_reason(lat, lon)).where(F.col("reason").isNotNull())


def row_counts(bronze: DataFrame, road: str = ROAD) -> DataFrame:
    """One row: rows read, kept, dropped, and kept rows with NULL road class."""
    lat, lon = point_columns(bronze)
    valid = valid_point(lat, lon)
    return bronze.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(valid).alias("rows_kept"),
        F.count_if(~valid).alias("rows_dropped"),
        F.count_if(valid & F.col(road).isNull()).alias("null_highway_kept"),
    )


def ensure_namespace(spark: SparkSession, table: str) -> None:
    if "." in table:
        ns = table.rsplit(".", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(ns)}")


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def write_table(df: DataFrame, table: str, location: str, partition_by: list[str],
                mode: str = "overwrite") -> None:
    """Writes Parquet at ``location``, registered as ``table`` in the session catalog."""
    spark = df.sparkSession
    ensure_namespace(spark, table)
    writer = df.write.format("parquet").mode(mode).option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(quote(table))


def build_silver(spark: SparkSession, bronze: DataFrame, table: str, location: str,
                 res: int = 8, road: str = ROAD,
                 quarantine: tuple[str, str] | None = None) -> StageReport:
    """Replaces the Silver table with the valid, indexed rows of ``bronze``.

    The old Silver stays when the input is empty or no row is valid. With
    ``quarantine`` as (table, location), rejected rows are written there too.
    """
    start = time.time()
    report = StageReport("silver")
    rows = silver_rows(bronze, res, road)
    if bronze.isEmpty() or rows.isEmpty():
        report.status = "skipped"
        report.rows_read = bronze.count()
        report.rows_dropped = report.rows_read
        report.seconds = time.time() - start
        return report
    lat, lon = point_columns(bronze)
    obs = Observation("silver_counts")
    counted = bronze.observe(obs, F.count(F.lit(1)).alias("read"),
                             F.count_if(valid_point(lat, lon)).alias("kept"))
    # Rebalancing gives each road class files of a useful size, and large classes several.
    write_table(by_road_class(silver_rows(counted, res, road), road).hint("rebalance", road), table, location, [road])
    metrics = obs.get
    report.rows_read, report.rows_kept = int(metrics["read"]), int(metrics["kept"])
    report.rows_dropped = report.rows_read - report.rows_kept
    if quarantine:
        write_table(rejected_rows(bronze), quarantine[0], quarantine[1], [])
    report.seconds = time.time() - start
    return report


def read_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """The table's current rows, optionally in a given column order."""
    df = spark.table(quote(table))
    if ROAD in df.columns:
        df = as_delivered(df)
    return df.select(*columns) if columns else df
