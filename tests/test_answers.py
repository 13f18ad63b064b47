"""Answers and their sources, compared with values worked out in pandas and NumPy."""
import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hexlore.functions.h3cells import cells_of_points
from hexlore.functions.text import NARRATIVE_SEPARATOR
from hexlore.plans import jobs
from hexlore.session import fresh_folder


def _vector(text):
    out, words = np.zeros(384), re.findall(r"[^\W_]+", (text or "").lower())[:512]
    for word in words:
        number = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
        out[number % 384] += 1 if number < 2 ** 31 else -1
    return out


def _distance(u, v):
    if u is None or v is None or not np.any(u) or not np.any(v):
        return None
    u, v = np.asarray(u, float), np.asarray(v, float)
    return min(2.0, max(0.0, 1 - u @ v / np.linalg.norm(u) / np.linalg.norm(v)))


def _same(a, b):
    return (a is None) == (b is None) and (a is None or abs(a - b) < 1e-6)


def test_lineage_names_the_raw_rows_of_each_answer(spark, odd):
    raw = pd.read_parquet(f"{odd}/observations.parquet")
    ids = cells_of_points(raw.latitude.to_numpy(float), raw.longitude.to_numpy(float), 8)
    raw = raw.assign(cell=[format(i, "x") if i >= 0 else None for i in ids], place=np.arange(len(raw))).dropna(subset=["cell"])
    runs = {key: (len(g), g.place.min(), g.place.max()) for key, g in raw.groupby(["cell", "batch_id"])}
    got = jobs.trace_lineage(spark, odd).collect()
    assert {r.query_id for r in got} == set(pd.read_parquet(f"{odd}/questions.parquet").query_id)
    want = {(r.query_id, cell, run, *figures) for r in got for (cell, run), figures in runs.items() if cell == r.h3_index}
    assert {(r.query_id, r.h3_index, r.run_id, r.rows, r.first_source_row, r.last_source_row) for r in got} == want


def test_context_holds_the_question_and_its_nearest_narrative(spark, odd):
    questions = dict(pd.read_parquet(f"{odd}/questions.parquet")[["query_id", "query_text"]].itertuples(index=False))
    hits = {r.query_id: r.sector_narrative for r in jobs.semantic_search(spark, odd).collect()}
    got = {r.query_id: r.context for r in jobs.explain_search(spark, odd).collect()}
    assert got == {i: f"User prompt: {text or ''}\n\n- {hits[i]}\n" for i, text in questions.items()}


def test_nearest_documents(spark, odd):
    docs = pd.read_parquet(f"{odd}/documents.parquet", columns=["doc_id", "text"])
    items = pd.read_parquet(f"{odd}/benchmark.parquet")
    vectors = [(doc_id, _vector(text)) for doc_id, text in docs.itertuples(index=False)]
    got = {}
    for r in jobs.search_documents(spark, odd).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.distance))
    texts = items.groupby("item_id").text.agg(list)
    for item, hits in got.items():
        want = []
        for text in texts[item]:
            asked = _vector(text)
            near = sorted((_distance(asked, v) for _, v in vectors), key=lambda d: (d is None, d))
            want += enumerate(near[:5], start=1)
        hits, want = (sorted(found, key=lambda hit: (hit[0], hit[1] is None, hit[1] or 0)) for found in (hits, want))
        assert len(hits) == len(want)
        assert all(a[0] == b[0] and _same(a[1], b[1]) for a, b in zip(hits, want, strict=True))
    assert set(got) == set(texts.index)


def test_all_cosine_distances(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = sorted(((a, b, _distance(u, v)) for a, u in rows if a is not None and a < 10 for b, v in rows), key=repr)
    got = sorted(map(tuple, jobs.cosine_distances(spark, odd).collect()), key=repr)
    assert len(got) == len(want)
    exact = {}
    for a, b, d in want:
        exact.setdefault((a, b), []).append(d)
    assert all(any(_same(d, e) for e in exact[a, b]) for a, b, d in got)


def test_coordinates_typed_as_text(spark, odd):
    raw = spark.read.parquet(f"{odd}/survey_points.parquet").select("point_id", F.col("lat").cast("string"), F.col("lon").cast("string"))

    def number(text):
        text = (text or "").strip(" ")
        return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text) else None
    want = []
    for point, lat, lon in raw.collect():
        la, lo = number(lat), number(lon)
        want.append((point, la, lo, la is not None and lo is not None and abs(la) <= 90 and abs(lo) <= 180))
    assert sorted(map(tuple, jobs.resolve_coordinates(spark, odd).collect()), key=repr) == sorted(want, key=repr)


def test_hits_are_counted_without_joining_narratives(spark, small):
    found = jobs.search_hits_by_cell(spark, small)
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sum(r.first_hits for r in found.collect()) == spark.read.parquet(f"{small}/questions.parquet").count()


def test_lineage_is_traced_without_joining_narratives(spark, small):
    assert "LeftSemi" not in jobs.trace_lineage(spark, small)._jdf.queryExecution().optimizedPlan().toString()
