"""Points that lie outside the city because their coordinates were mistyped or swapped, and their repair.

A point is in the city if it is close to an address of the register. To decide
that for many rows, space is cut into cubes. Most cubes lie wholly within reach
of an address or wholly beyond it, which settles all points in them; only
points in the cubes between are measured against single addresses. The cubes
to compare depend on the size of the city, not on the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hexlore.functions.h3cells import h3_cell, valid_point
from hexlore.functions.text import WHITE_SPACE
from hexlore.operators.addresses import EARTH_RADIUS_M, ROUNDING_M, great_circle, position
from hexlore.session import stored
from hexlore.sources.feeds import check_coordinates, coordinate_value, merge_feeds, point_columns

CITY_M = 10_000.0
FINE = 8  # cubes to the search distance
CUBE = ["_i", "_j", "_k"]
OTHER = ["_oi", "_oj", "_ok"]


def _cubes(lat: Column, lon: Column, side: float, names: list[str]) -> list[Column]:
    """The cube of a point; NULL if the point is not valid."""
    return [F.when(valid_point(lat, lon), F.floor(p / side)).alias(name) for p, name in zip(position(lat, lon), names, strict=True)]


def _cube_pairs(points: DataFrame, places: DataFrame, within_m: float) -> DataFrame:
    """Cubes of points with the cubes of addresses that may be in reach, and whether all their points are (``sure``)."""
    side, wide = within_m / FINE, 2 * FINE
    slack = math.sqrt(3) * side  # points of two cubes are at most this much closer or farther than the cubes' centres
    reach = math.ceil((within_m + slack) / side)
    far, block = places.select(*OTHER).distinct(), ["_bi", "_bj", "_bk"]
    for name, b in zip(OTHER, block, strict=True):
        far = far.withColumn(b, F.explode(F.sequence(F.floor((F.col(name) - reach) / wide), F.floor((F.col(name) + reach) / wide))))
    near = points.select(*CUBE).where("_i is not null").distinct().select("*", *(F.floor(F.col(c) / wide).alias(b) for c, b in zip(CUBE, block, strict=True)))
    apart = side * F.sqrt(sum(F.pow(F.col(a) - F.col(b), 2) for a, b in zip(CUBE, OTHER, strict=True)))
    straight = 2 * EARTH_RADIUS_M * math.sin(within_m / 2 / EARTH_RADIUS_M)  # the distance through the earth
    pairs = near.join(far, block).where(apart - slack <= within_m + ROUNDING_M)
    return pairs.select(*CUBE, *OTHER, (apart + slack <= straight - ROUNDING_M).alias("sure"))


def near_addresses(rows: DataFrame, addresses: DataFrame, within_m: float = CITY_M) -> DataFrame:
    """Adds ``near``: whether the point in ``_lat`` and ``_lon`` is at most ``within_m`` metres from an address."""
    side = within_m / FINE
    lat, lon = F.col("latitude"), F.col("longitude")
    places = addresses.where(valid_point(lat, lon)).select(lat.alias("_alat"), lon.alias("_alon")).distinct()
    places = places.select("*", *_cubes(F.col("_alat"), F.col("_alon"), side, OTHER))
    placed = rows.select("*", *_cubes(F.col("_lat"), F.col("_lon"), side, CUBE))
    pairs = stored(_cube_pairs(placed, places, within_m), "cube_pairs")
    settled = pairs.where("sure").select(*CUBE).distinct()
    between = placed.select("_lat", "_lon", *CUBE).join(pairs.join(settled, CUBE, "left_anti"), CUBE).select("_lat", "_lon", *OTHER).distinct()
    measured = between.join(places, OTHER).where(great_circle(F.col("_lat"), F.col("_lon"), F.col("_alat"), F.col("_alon")) <= within_m)
    found = measured.select("_lat", "_lon").distinct().withColumn("_measured", F.lit(True))
    return (placed.join(settled.withColumn("_settled", F.lit(True)), CUBE, "left").join(found, ["_lat", "_lon"], "left")
            .withColumn("near", F.coalesce("_settled", "_measured", F.lit(False))).select(*rows.columns, "near"))


def reread(typed: Column, positive: str, negative: str) -> Column:
    """A typed coordinate with a decimal comma or a final compass letter, as a number; NULL if it is none."""
    text = F.regexp_replace(typed, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    letter = F.upper(F.right(text, F.lit(1)))
    bare = F.when(letter.isin(positive, negative), F.left(text, F.length(text) - 1)).otherwise(text)
    value = coordinate_value(F.translate(bare, ",", "."), StringType())
    return F.when(letter == negative, -value).otherwise(value)


def _candidates(feed: DataFrame) -> DataFrame:
    """Rows with their delivered point in ``_lat`` and ``_lon`` and the points to try instead, in order, in ``_tries``."""
    lat, lon = point_columns(feed)
    names = check_coordinates(feed)
    typed = all(isinstance(feed.schema[name].dataType, StringType) for name in names)
    again = (reread(F.col(names[0]), "N", "S"), reread(F.col(names[1]), "E", "W")) if typed else (lat, lon)

    def attempt(repair: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(repair).alias("repair"), a.alias("lat"), b.alias("lon"))
    tries = ([attempt("reread", *again)] if typed else []) + [attempt("swapped", again[1], again[0])]
    return feed.select("*", lat.alias("_lat"), lon.alias("_lon"), F.array(*tries).alias("_tries"))


def repaired_points(feeds: dict[str, DataFrame], addresses: DataFrame, within_m: float = CITY_M, res: int = 8) -> DataFrame:
    """All rows of some feeds whose delivered point is not in the city, with the first repair that puts it there.

    Besides the feeds' own columns, rows have ``feed``, ``repair`` ("reread",
    "swapped" or NULL), ``repaired_latitude``, ``repaired_longitude`` and
    ``h3_index``. Repeated rows are all kept.
    """
    rows = merge_feeds(*(_candidates(feed.withColumn("feed", F.lit(name))) for name, feed in feeds.items()))
    lost = near_addresses(rows, addresses, within_m).where("not near").drop("near", "_lat", "_lon")
    lost = stored(lost, "points_outside_the_city")
    # Equal attempts are decided once, whatever the number of rows that need them.
    attempts = lost.select(F.explode("_tries").alias("_try")).distinct().select("_try", F.col("_try.lat").alias("_lat"), F.col("_try.lon").alias("_lon"))
    helps = near_addresses(attempts.where(valid_point(F.col("_lat"), F.col("_lon"))), addresses, within_m).where("near")
    points = helps.select("_lat", "_lon").distinct()
    for n, name in enumerate(("_first", "_second")):
        tried = F.get("_tries", F.lit(n))
        match = points.select(F.col("_lat").alias(f"{name}_lat"), F.col("_lon").alias(f"{name}_lon"), F.lit(True).alias(name))
        lost = lost.join(match, (tried["lat"] == F.col(f"{name}_lat")) & (tried["lon"] == F.col(f"{name}_lon")), "left").drop(f"{name}_lat", f"{name}_lon")
    best = F.when(F.col("_first"), F.get("_tries", F.lit(0))).when(F.col("_second"), F.get("_tries", F.lit(1)))
    out = lost.withColumn("_best", best).withColumn("repair", F.col("_best.repair"))
    out = out.withColumn("repaired_latitude", F.col("_best.lat")).withColumn("repaired_longitude", F.col("_best.lon"))
    return out.withColumn("h3_index", h3_cell(F.col("repaired_latitude"), F.col("repaired_longitude"), res)).drop("_tries", "_first", "_second", "_best")
