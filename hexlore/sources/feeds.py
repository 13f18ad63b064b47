"""Raw (Bronze) feeds: reading, schema checks, coordinates and schema merging.

Feeds are Parquet datasets read with the schema their files carry. Their
coordinate columns differ: the camera feed names them ``latitude`` and
``longitude`` as doubles, the survey feed ``lat`` and ``lon`` as typed text.
Each axis resolves on its own, case-sensitively, with the long name first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexlore.functions.h3cells import valid_point
from hexlore.functions.text import WHITE_SPACE

LAT_NAMES = ("latitude", "lat")
LON_NAMES = ("longitude", "lon")
ROAD_COLUMN = "highway"
# A coordinate typed as text counts only as a plain decimal: optional sign, digits, optional point.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


class FeedSchemaError(ValueError):
    """A feed lacks a coordinate axis or the road class."""


def read_feed(spark: SparkSession, path: str, lineage: bool = False) -> DataFrame:
    """The feed's rows; with ``lineage``, also each row's source file and 0-based row position."""
    df = spark.read.parquet(path)
    if lineage:
        df = df.select("*", F.col("_metadata.file_path").alias("source_file"),
                       F.col("_metadata.row_index").alias("source_row"))
    return df


def coordinate_columns(columns: list[str]) -> tuple[str | None, str | None]:
    lat = next((c for c in LAT_NAMES if c in columns), None)
    lon = next((c for c in LON_NAMES if c in columns), None)
    return lat, lon


def check_feed(df: DataFrame, road: str = ROAD_COLUMN) -> tuple[str, str]:
    """The feed's (latitude, longitude) column names; raises when an axis or the road class is missing."""
    lat, lon = coordinate_columns(df.columns)
    missing = [name for name, found in (("latitude/lat", lat), ("longitude/lon", lon)) if found is None]
    if road not in df.columns:
        missing.append(road)
    if missing:
        raise FeedSchemaError(f"feed lacks column(s): {', '.join(missing)}")
    return lat, lon


def schema_report(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed: its coordinate columns, whether it has the road class, and whether it can be built."""
    rows = []
    for name, df in feeds.items():
        lat, lon = coordinate_columns(df.columns)
        has_road = ROAD_COLUMN in df.columns
        rows.append((name, lat, lon, has_road, lat is not None and lon is not None and has_road))
    schema = "feed string, lat_column string, lon_column string, has_highway boolean, ok boolean"
    return spark.createDataFrame(rows, schema)


def coordinate_value(col: Column, dtype: T.DataType) -> Column:
    """A coordinate as a double: numbers cast, text read only when it is a plain decimal."""
    if isinstance(dtype, T.StringType):
        trimmed = F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
        return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
    return col.try_cast("double")


def with_coordinates(df: DataFrame, lat_out: str = "lat_value", lon_out: str = "lon_value",
                     valid_out: str | None = "valid") -> DataFrame:
    """Adds the row's coordinates as doubles and, optionally, whether the point is valid."""
    lat, lon = check_coordinates(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.withColumn(lat_out, coordinate_value(F.col(lat), types[lat])) \
            .withColumn(lon_out, coordinate_value(F.col(lon), types[lon]))
    if valid_out:
        out = out.withColumn(valid_out, valid_point(F.col(lat_out), F.col(lon_out)))
    return out


def check_coordinates(df: DataFrame) -> tuple[str, str]:
    lat, lon = coordinate_columns(df.columns)
    if lat is None or lon is None:
        raise FeedSchemaError("feed lacks a coordinate axis: need latitude or lat, and longitude or lon")
    return lat, lon


def point_columns(df: DataFrame) -> tuple[Column, Column]:
    """The row's latitude and longitude as double columns."""
    lat, lon = check_coordinates(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    return coordinate_value(F.col(lat), types[lat]), coordinate_value(F.col(lon), types[lon])


def invalid_reason(lat: Column, lon: Column) -> Column:
    """Why a point is not valid: missing, not_finite or out_of_range; NULL when valid."""
    inf = float("inf")
    not_finite = F.isnan(lat) | F.isnan(lon) | lat.isin(inf, -inf) | lon.isin(inf, -inf)
    return (F.when(lat.isNull() | lon.isNull(), "missing")
            .when(not_finite, "not_finite")
            .when(~valid_point(lat, lon), "out_of_range"))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Rows of all feeds under the union of their columns, matched by name; missing columns NULL.

    Columns keep the first feed's order, then each later feed's new columns in
    its order. A shared name with differing types is an error, so no value is
    ever cast silently.
    """
    seen: dict[str, T.DataType] = {}
    for df in feeds:
        for f in df.schema.fields:
            if f.name in seen and seen[f.name] != f.dataType:
                raise TypeError(f"column {f.name} has types {seen[f.name].simpleString()} "
                                f"and {f.dataType.simpleString()}")
            seen.setdefault(f.name, f.dataType)
    out = feeds[0]
    for df in feeds[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*seen.keys())
