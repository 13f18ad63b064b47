"""Questions answered from chunks: within named areas, and day by day from a stored knowledge base."""
import datetime as dt
import re

import numpy as np
import pytest
from hexlore.operators import silver as S
from hexlore.plans import jobs
from hexlore.session import fresh_folder


def _tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _nearest(vector, chunks):
    """The nearest of (cell, chunk number, vector), by plain comparison with every chunk."""
    if not chunks:
        return None
    held = np.array([chunk[2] for chunk in chunks])
    norms = np.linalg.norm(held, axis=1) * np.linalg.norm(vector)
    apart = np.where(norms > 0, np.round(np.clip(1 - held @ vector / np.where(norms > 0, norms, 1), 0, 2), 9), 9)
    return min((d, *chunk[:2]) for d, chunk in zip(apart, chunks, strict=True))[1:]


def _chunks(rows):
    return [(r.h3_index, r.chunk_no, np.array(r.vector_embedding, float)) for r in rows]


def _vectors(spark, tables):
    return {r.query_id: np.array(r.embedding, float) for r in jobs.embed_questions(spark, tables).collect()}


def test_search_within_named_areas(spark, small, odd):
    for tables in (small, odd):
        chunks, vectors = _chunks(jobs.narrative_chunks(spark, tables).collect()), _vectors(spark, tables)
        cells = {}
        for r in S.assign_cells(spark.read.parquet(f"{tables}/addresses.parquet")).collect():
            if r.h3_index and _tokens(r.area):
                cells.setdefault(tuple(_tokens(r.area)), set()).add(r.h3_index)
        want = {}
        for r in spark.read.parquet(f"{tables}/questions.parquet").collect():
            words = _tokens(r.query_text)
            named = [area for area in cells if any(tuple(words[i:i + len(area)]) == area for i in range(len(words)))]
            inside = set().union(*(cells[area] for area in named))
            found = _nearest(vectors[r.query_id], [c for c in chunks if c[0] in inside])
            if found:
                want[r.query_id] = found
        got = jobs.cell_text_search_by_area(spark, tables).collect()
        assert {r.query_id: (r.h3_index, r.chunk_no) for r in got} == want and len(got) == len(want) > 5


FEED = "obs_id long, batch_id int, ingested_at timestamp, latitude double, longitude double, highway string, note string"
WORDS = ["quiet", "lit", "busy", "steep", "narrow", "green"]


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up observations: two places, a busy one and one seen on a few days; a day without valid rows."""
    rows = []
    for i in range(60):
        batch = 1 + i * 7 // 60
        place = 47.05 if i % 5 else 47.35
        rows.append((i, batch, dt.datetime(2026, 3, batch), None if batch == 5 else place, 8.3, "path", f"{WORDS[i % 6]} {WORDS[i // 6 % 6]}"))
    return spark.createDataFrame(rows, FEED)


@pytest.fixture(scope="module")
def asked(spark):
    texts = ["quiet path", "steep green", "busy", None, " ", "QUIET  path", "narrow lit path", "green"]
    rows = [(i, text, dt.datetime(2026, 3, 1) + dt.timedelta(days=day, minutes=i))
            for i, (text, day) in enumerate(zip(texts, [0, 1, 1, 3, 4, 5, 6, 9], strict=True))]
    return spark.createDataFrame(rows, "query_id long, query_text string, asked_at timestamp")


def _answers(rows):
    return sorted((r.query_id, r.as_of_batch, r.h3_index, r.chunk_no, r.chunk_text) for r in rows.collect())
