import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexlore.operators.repairs import near_addresses, reread
from hexlore.plans import jobs

RADIUS = 6371008.8
PLAIN = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"


def _city(rows):
    known = [(r.latitude, r.longitude) for r in rows if _valid(r.latitude, r.longitude)]
    lats, lons = np.radians(np.array(known)).T
    units = np.stack([np.cos(lats) * np.cos(lons), np.cos(lats) * np.sin(lons), np.sin(lats)])

    def inside(lat, lon, metres=10_000):
        if not _valid(lat, lon):
            return False
        a, b = np.radians(lat), np.radians(lon)
        chord = np.linalg.norm(units - np.array([[np.cos(a) * np.cos(b)], [np.cos(a) * np.sin(b)], [np.sin(a)]]), axis=0).min()
        return 2 * RADIUS * np.arcsin(min(chord / 2, 1)) <= metres
    return inside


def _valid(lat, lon):
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def _number(text):
    text = (text or "").strip()
    return float(text) if re.fullmatch(PLAIN, text) else None


def _typed(text, negative, positive):
    text = (text or "").strip().replace(",", ".")
    sign = -1 if text[-1:].upper() == negative else 1
    value = _number(text[:-1] if text[-1:].upper() in (negative, positive) and text else text)
    return None if value is None else sign * value


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_repairs_match_row_by_row_repairs(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    inside = _city(spark.read.parquet(f"{folder}/addresses.parquet").collect())
    want = []
    for r in spark.read.parquet(f"{folder}/observations.parquet").select("obs_id", "batch_id", "latitude", "longitude").collect():
        if not inside(r.latitude, r.longitude):
            good = inside(r.longitude, r.latitude)
            want.append(("observations", r.obs_id, r.batch_id, *(("swapped", r.longitude, r.latitude) if good else (None,) * 3)))
    for r in spark.read.parquet(f"{folder}/survey_points.parquet").collect():
        if not inside(_number(r.lat), _number(r.lon)):
            lat, lon = _typed(r.lat, "S", "N"), _typed(r.lon, "W", "E")
            found = ("reread", lat, lon) if inside(lat, lon) else ("swapped", lon, lat) if inside(lon, lat) else (None,) * 3
            want.append(("survey_points", r.point_id, r.batch_id, *found))
    got = jobs.repair_points(spark, folder).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:6]) for r in got)
    assert {r.repair for r in got} >= {"swapped", "reread", None} or tables == "odd"
    assert all((r.h3_index is None) == (r.repair is None) for r in got)
    assert spark.table("silver.repaired_points").count() == sum(r.repair is not None for r in got)


def test_points_around_the_limit(spark):
    rng = np.random.default_rng(7)
    places = spark.createDataFrame([(47.0, 179.99), (47.03, -179.98), (None, 8.0)], "latitude double, longitude double")
    points = [(float(47 + a), float((180 + b + 180) % 360 - 180)) for a, b in rng.uniform(-0.2, 0.2, (3000, 2))]
    inside = _city(places.collect())
    rows = spark.createDataFrame([*points, (None, 1.0), (float("nan"), 1.0), (95.0, 1.0)], "_lat double, _lon double")
    got = near_addresses(rows, places).collect()
    assert len(got) == len(points) + 3 and 100 < sum(r.near for r in got) < len(points)
    assert all(r.near == (r._lat == r._lat and inside(r._lat, r._lon)) for r in got)


def test_typed_coordinates(spark):
    texts = {" 47,05 ": 47.05, "47.05n": 47.05, "47,05 S": -47.05, "-1S": 1.0, "47.05E": None, "": None, "N": None, None: None, "1,2,3": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", reread(F.col("t"), "N", "S").alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts
