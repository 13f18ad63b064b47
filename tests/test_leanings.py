import numpy as np
import pytest

from hexlore.operators.leanings import adjusted_levels
from hexlore.plans import jobs


def _solved(ratings, penalty=10.0):
    """Levels from the normal equations of all cells and devices at once."""
    cells, devices = sorted({c for c, _, _ in ratings}), sorted({d for _, d, _ in ratings})
    size = len(cells) + len(devices)
    at = {("c", c): i for i, c in enumerate(cells)} | {("d", d): len(cells) + i for i, d in enumerate(devices)}
    left, right = np.zeros((size, size)), np.zeros(size)
    for d in devices:
        left[at["d", d], at["d", d]] = penalty
    for c, d, score in ratings:
        pair = [at["c", c], at["d", d]]
        left[np.ix_(pair, pair)] += 1
        right[pair] += score
    return dict(zip(cells, np.linalg.solve(left, right), strict=False))


def _levels(spark, ratings):
    return {r.h3_index: r for r in adjusted_levels(spark.createDataFrame(ratings, "h3_index string, device_id long, safety_score double")).collect()}


def test_levels_of_all_observations_match_a_direct_solution(spark, small):
    newest = {}
    for r in jobs.assign_h3_cells(spark, small).join(spark.read.parquet(f"{small}/observations.parquet").select(
            "obs_id", "ingested_at", "device_id", "safety_score").distinct(), ["obs_id", "ingested_at"]).collect():
        if r.obs_id not in newest or r.ingested_at > newest[r.obs_id].ingested_at:
            newest[r.obs_id] = r
    ratings = [(r.h3_index, r.device_id, float(r.safety_score)) for r in newest.values() if r.h3_index and r.safety_score is not None]
    want, got = _solved(ratings), {r.h3_index: r for r in jobs.observer_adjusted_safety(spark, small).collect()}
    assert got.keys() == want.keys() and sum(r.ratings for r in got.values()) == len(ratings)
    for cell, level in want.items():
        assert got[cell].adjusted_safety == pytest.approx(level, abs=1e-5)
        assert got[cell].avg_safety == pytest.approx(np.mean([score for c, _, score in ratings if c == cell]))


def test_one_device_has_no_leaning_and_islands_stay_apart(spark):
    alone = [("a", 1, 2.0), ("a", 1, 4.0), ("b", 1, 9.0)]
    got = _levels(spark, alone)
    assert {c: r.adjusted_safety for c, r in got.items()} == pytest.approx({"a": 3.0, "b": 9.0}, abs=1e-5)
    both = alone + [("x", 7, 1.0), ("x", 8, 5.0), ("y", 8, 6.0)] * 9
    got = _levels(spark, both)
    assert {c: r.adjusted_safety for c, r in got.items()} == pytest.approx(_solved(both), abs=1e-5)
    assert got["a"].adjusted_safety == pytest.approx(3.0, abs=1e-5) and got["y"].adjusted_safety < 5.9


def test_no_ratings(spark):
    assert _levels(spark, []) == {}
