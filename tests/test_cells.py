from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hexlore.functions import h3cells, h3grid
from hexlore.operators.heavy import heavy_hitters
from hexlore.plans import jobs


def _silver(spark, d):
    return jobs.build_silver(spark, d).toPandas()


def test_cell_profiles_match_pandas(spark, odd):
    sv = _silver(spark, odd)
    got = jobs.cell_observation_counts(spark, odd).toPandas().set_index("h3_index").sort_index()
    g = sv.groupby("h3_index")
    assert list(got["rows"]) == list(g.size().sort_index())
    assert list(got["distinct_obs"]) == list(g.obs_id.nunique().sort_index())
    assert list(got["devices"]) == list(g.device_id.nunique().sort_index())
    light = jobs.cell_lighting_mix(spark, odd).toPandas().set_index("h3_index").sort_index()
    assert list(light.unlit) == list(g.lighting.apply(lambda s: (s == "unlit").sum()).sort_index())
    assert (light.well_lit + light.unlit + light.partly_lit + light.unknown == light.rows).all()
    mix = jobs.cell_road_class_mix(spark, odd).toPandas()
    assert (mix.groupby("h3_index").share_of_cell.sum() - 1).abs().max() < 1e-12
    busy = jobs.busy_cells(spark, odd).toPandas()
    want = g.size().reset_index(name="rows").sort_values(["rows", "h3_index"], ascending=[False, True]).head(20)
    assert list(busy.h3_index) == list(want.h3_index)


def test_tags_daily_weekly(spark, odd):
    sv = _silver(spark, odd)
    tags = jobs.cell_tag_counts(spark, odd).toPandas()
    rows = sv[sv.tags.notna()].copy()
    rows["tag"] = rows.tags.apply(lambda t: sorted({x for x in t if x is not None}))
    want = rows.explode("tag").dropna(subset=["tag"]).groupby(["h3_index", "tag"]).size()
    assert dict(tags.set_index(["h3_index", "tag"])["rows"]) == dict(want)
    daily = jobs.daily_cell_counts(spark, odd).toPandas()
    sv["day"] = pd.to_datetime(sv.captured_at, utc=True).dt.date
    assert len(daily) == sv.groupby(["h3_index", "day"]).ngroups
    weekly = jobs.weekly_cell_safety(spark, odd).toPandas()
    assert all(pd.Timestamp(w).dayofweek == 0 for w in weekly.week)


def test_resolutions(spark, odd):
    res = jobs.cell_count_by_resolution(spark, odd).toPandas().sort_values("resolution")
    assert list(res.resolution) == list(range(16))
    assert res.cells.is_monotonic_increasing
    assert res.cells.iloc[8] == jobs.build_silver(spark, odd).select("h3_index").distinct().count()


def test_busy_areas_cover_busy_cells(spark, small):
    areas = jobs.busy_area_components(spark, small).toPandas()
    sv = jobs.build_silver(spark, small).groupBy("h3_index").count().toPandas()
    assert set(areas.h3_index) == set(sv[sv["count"] >= 50].h3_index)
    assert (areas.area_id <= areas.h3_index).all()


def test_heavy_hitters_bounds(spark):
    keys = ["hot"] * 3000 + ["warm"] * 400 + [f"k{i}" for i in range(6600)]
    df = spark.createDataFrame([(k,) for k in keys], "c string").repartition(8)
    got = {r.c: r.est_rows for r in heavy_hitters(df, "c", 50).collect()}
    n = len(keys)
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.005 * n and abs(got["warm"] - 400) <= 0.005 * n


def test_approx_distinct_within_bounds(spark, odd):
    sv = _silver(spark, odd)
    got = jobs.approx_distinct_per_cell(spark, odd).toPandas().set_index("h3_index")
    exact = sv.groupby("h3_index").obs_id.nunique()
    for cell, e in exact.items():
        a = got.loc[cell, "approx_observations"]
        assert abs(a - e) <= (2 if e < 20 else 0.1 * e)


def test_history_as_of_and_rerun(spark, odd):
    hist = jobs.build_silver_by_batch(spark, odd)
    sv = jobs.build_silver(spark, odd)
    assert hist.count() == sv.count()
    assert hist.where(F.col("run_id") != F.col("batch_id")).count() == 0
    asof = jobs.read_silver_as_of(spark, odd)
    assert asof.count() == sv.where("batch_id <= 30").count()


def _sphere(n):
    points = np.random.default_rng(5).normal(size=(n, 3))
    return points / np.linalg.norm(points, axis=1)[:, None]


def test_cells_cover_the_sphere():
    points = _sphere(200_000)
    for res in (0, 1, 2):
        assert len(set(h3cells.cells_of_vectors(points, res))) == 2 + 120 * 7 ** res


def test_neighbours_are_the_cells_across_the_borders():
    # Around a corner of the icosahedron, where a pentagon lies and five lattices meet.
    corner = h3grid.face_axes(0)[0][0] + 2 * h3grid.face_axes(0)[1][0]
    corner /= np.linalg.norm(corner)
    for res in (7, 8):
        unit = np.linalg.norm(h3grid.face_axes(res)[1][0])
        near = corner + (_sphere(200_000) * np.random.default_rng(6).uniform(0, 3, (200_000, 1))) * unit
        own = h3cells.cells_of_vectors(near, res)
        beyond = h3cells.cells_of_vectors(near + _sphere(200_000)[::-1] * unit / 50, res)
        borders = Counter(frozenset(pair) for pair in zip(own[own != beyond], beyond[own != beyond], strict=True))
        lat, lon = np.degrees(np.arcsin(near[:, 2] / np.linalg.norm(near, axis=1))), np.degrees(np.arctan2(near[:, 1], near[:, 0]))
        inner = np.linalg.norm(near - corner, axis=1) < unit
        checked = set()
        for cell, found in zip(own[inner], h3cells.neighbour_cells_of_points(lat[inner], lon[inner], res), strict=True):
            if cell not in checked:
                want = {other for pair, n in borders.items() if cell in pair and n > 20 for other in pair} - {cell}
                assert set(found) == want
                checked.add(cell)
        assert len(checked) >= 6  # the pentagon and the cells around it
