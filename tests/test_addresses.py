import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from hexlore.plans import jobs

RADIUS = 6371008.8


def _metres(lat, lon, lats, lons):
    """Great-circle distances from the angle between unit vectors, not from the formula under test."""
    def unit(a, b):
        a, b = np.radians(a), np.radians(b)
        return np.stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a) + 0 * b], axis=-1)
    u, v = unit(np.asarray(lat), np.asarray(lon)), unit(np.asarray(lats), np.asarray(lons))
    return RADIUS * 2 * np.arcsin(np.minimum(np.linalg.norm(u - v, axis=-1) / 2, 1))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_nearest_addresses_match_brute_force(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    known = [r for r in spark.read.parquet(f"{folder}/addresses.parquet").collect()
             if r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180]
    known.sort(key=lambda r: r.address_id)
    lats, lons = np.array([r.latitude for r in known]), np.array([r.longitude for r in known])
    silver = jobs.build_silver(spark, folder)
    points = {(r.obs_id, r.ingested_at): (r.latitude, r.longitude) for r in silver.collect()}
    found = jobs.observation_addresses(spark, folder).collect()
    assert len(found) == silver.count() and any(r.address_id is not None for r in found)
    for r in found:
        metres = _metres(*points[r.obs_id, r.ingested_at], lats, lons)
        best = int(metres.round(5).argmin())
        if metres[best] > 100:
            assert (r.address_id, r.street, r.house_number, r.distance_m) == (None,) * 4
        else:
            assert (r.address_id, r.street, r.house_number) == (known[best].address_id, known[best].street, known[best].house_number)
            assert abs(r.distance_m - metres[best]) < 1e-3


def _tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _mean(values):
    values = [float(v) for v in values if v is not None]
    return sum(values) / len(values) if values else None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_area_report_matches_plain_sums(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    from hexlore.operators.silver import assign_cells
    addresses = assign_cells(spark.read.parquet(f"{folder}/addresses.parquet")).collect()
    seen = jobs.build_silver(spark, folder).select("h3_index", "safety_score", "lighting").collect()
    heard = jobs.build_silver_survey(spark, folder).select("h3_index", F.col("noise_db")).collect()
    asked = {r.query_id: f" {' '.join(_tokens(r.query_text))} " for r in spark.read.parquet(f"{folder}/questions.parquet").collect()}
    areas = {}
    for r in addresses:
        if _tokens(r.area):
            areas.setdefault(" ".join(_tokens(r.area)), []).append(r.h3_index)
    report = {r.area: r for r in jobs.area_street_report(spark, folder).collect()}
    assert report.keys() == areas.keys()
    for area, given in areas.items():
        r, cells = report[area], set(given) - {None}
        rows = [o for o in seen if o.h3_index in cells]
        lit = [o.lighting == "unlit" for o in rows if o.lighting in ("well-lit", "unlit", "partly-lit")]
        assert (r.addresses, r.cells, r.observation_rows) == (len(given), len(cells), len(rows))
        assert r.questions == sum(f" {area} " in text for text in asked.values())
        want = (_mean(o.safety_score for o in rows), _mean(lit), _mean(s.noise_db for s in heard if s.h3_index in cells))
        for value, expected in zip((r.avg_safety, r.unlit_share, r.avg_noise_db), want, strict=True):
            assert value == expected if expected is None else value == pytest.approx(expected)
