import re

import pytest

from hexlore.operators.figures import answers_with_figures
from hexlore.operators.silver import assign_cells
from hexlore.plans import jobs


def _name(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_figures_match_plain_sums(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    cells = {}
    for r in assign_cells(spark.read.parquet(f"{folder}/addresses.parquet")).collect():
        if _name(r.area):
            cells.setdefault(_name(r.area), set()).add(r.h3_index)
    classes = {_name(r.highway) for r in spark.read.parquet(f"{folder}/observations.parquet").select("highway").distinct().collect()} - {""}
    rows = [(r.h3_index, _name(r.highway), r.safety_score, r.lighting) for r in
            jobs.build_silver(spark, folder).select("h3_index", "highway", "safety_score", "lighting").collect()]
    want = set()
    for q in spark.read.parquet(f"{folder}/questions.parquet").collect():
        text = f" {_name(q.query_text)} "
        named = {c for c in classes if f" {c} " in text or f" {c}s " in text} or {""}
        for area in (a for a in cells if f" {a} " in text):
            for road in named:
                want.add((q.query_id, area, road))
    figures = {}
    for area, road in {key[1:] for key in want}:
        held = [r for r in rows if r[0] in cells[area] and road in ("", r[1])]
        scores, lit = [float(r[2]) for r in held if r[2] is not None], [r[3] == "unlit" for r in held if r[3] in ("well-lit", "unlit", "partly-lit")]
        figures[area, road] = (len(held), sum(scores) / len(scores) if scores else None, sum(lit) / len(lit) if lit else None)
    got = jobs.answer_with_figures(spark, folder).collect()
    assert len(got) == len(want) and {(r.query_id, r.area, r.road_class) for r in got} == want
    for r in got:
        rows_held, safety, unlit = figures[r.area, r.road_class]
        assert r.rows == rows_held
        assert r.avg_safety == (safety if safety is None else pytest.approx(safety)) and r.unlit_share == (unlit if unlit is None else pytest.approx(unlit))


def test_plural_and_unmeasured_road_classes(spark):
    questions = spark.createDataFrame([(1, "Are the Living  Streets of OLD TOWN safe?"), (2, "old town"), (3, "living street"), (4, None)],
                                      "query_id long, query_text string")
    addresses = spark.createDataFrame([("Old-Town", "c1"), ("old town", None), ("", "c2")], "area string, h3_index string")
    bronze = spark.createDataFrame([("living_street",), (None,)], "highway string")
    silver = spark.createDataFrame([("c1", None, 4.0, "unlit"), ("c2", "living_street", 1.0, None)], "h3_index string, highway string, safety_score double, lighting string")
    got = {tuple(r) for r in answers_with_figures(questions, addresses, bronze, silver).collect()}
    assert got == {(1, "old town", "living street", 0, None, None), (2, "old town", "", 1, 4.0, 1.0)}
