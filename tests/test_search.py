import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hexlore.operators import search as SR
from hexlore.plans import jobs


def brute(qs, ss, k):
    """Brute-force ranking: distance on the 1e-9 grid, NULL last, ties by key."""
    out = {}
    for qid, u in qs:
        scored = []
        for sid, v in ss:
            nu, nv = np.linalg.norm(u), np.linalg.norm(v)
            d = None if nu == 0 or nv == 0 else float(np.clip(1 - np.dot(u, v) / (nu * nv), 0, 2))
            key = (1, 0) if d is None else (0, int(np.floor(d / 1e-9 + 0.5)))
            scored.append((key, sid, d))
        scored.sort()
        out[qid] = [(sid, d) for _, sid, d in scored[:k]]
    return out


def _frames(spark, rng, nq=37, ns=53, dim=6):
    qs = [(i, [float(x) for x in rng.integers(-2, 3, dim)]) for i in range(nq)]
    ss = [(f"c{j:03d}", [float(x) for x in rng.integers(-2, 3, dim)]) for j in range(ns)]
    qs.append((nq, [0.0] * dim))  # a zero query: every distance NULL
    ss.append(("c999", [0.0] * dim))  # a zero stored vector ranks last
    ss.append(("c000dup", ss[0][1]))  # an exact copy ties with its original
    qdf = spark.createDataFrame(qs, "qid bigint, qv array<double>")
    sdf = spark.createDataFrame(ss, "sid string, sv array<double>")
    return qs, ss, qdf, sdf


@pytest.mark.parametrize("blocks", [{}, {"block": 7}])
@pytest.mark.parametrize("k", [1, 3, 60])
def test_nearest_matches_brute_force(spark, blocks, k):
    rng = np.random.default_rng(7)
    qs, ss, qdf, sdf = _frames(spark, rng)
    got = SR.nearest(qdf, sdf, k, qid="qid", qvec="qv", sid="sid", svec="sv", **blocks).collect()
    want = brute([(q, np.array(v)) for q, v in qs], [(s, np.array(v)) for s, v in ss], k)
    by_q = {}
    for r in got:
        by_q.setdefault(r.qid, []).append((r.rank, r.sid, r.distance))
    assert set(by_q) == set(want)
    for q, hits in by_q.items():
        hits.sort()
        assert [h[0] for h in hits] == list(range(1, len(want[q]) + 1))
        assert [h[1] for h in hits] == [w[0] for w in want[q]]
        for (_, _, d), (_, wd) in zip(hits, want[q]):
            assert (d is None and wd is None) or abs(d - wd) < 1e-9


@pytest.mark.parametrize("size", [3, 100])
@pytest.mark.parametrize("more_queries", [True, False])
def test_search_within_groups(spark, size, more_queries):
    rng = np.random.default_rng(11)
    qs, ss, qdf, sdf = _frames(spark, rng, nq=40 if more_queries else 12, ns=12 if more_queries else 40)
    group = {r[0]: ["a", "b", None][i % 3] for rows in (qs, ss) for i, r in enumerate(rows)}
    sides = [df.join(spark.createDataFrame([(r[0], group[r[0]]) for r in rows], f"{key} {kind}, part string"), key)
             for df, rows, key, kind in ((qdf, qs, "qid", "bigint"), (sdf, ss, "sid", "string"))]
    got = {}
    for r in SR.nearest(*sides, 4, qid="qid", qvec="qv", sid="sid", svec="sv", within="part", block=size).orderBy("rank").collect():
        got.setdefault(r.qid, []).append(r.sid)
    want = {}
    for part in ("a", "b"):
        want |= brute(*([(i, np.array(v)) for i, v in rows if group[i] == part] for rows in (qs, ss)), 4)
    assert got == {q: [sid for sid, _ in hits] for q, hits in want.items()}


def test_all_pairs_and_zero_k(spark):
    rng = np.random.default_rng(3)
    qs, ss, qdf, sdf = _frames(spark, rng, nq=4, ns=5)
    pairs = SR.all_distances(qdf, sdf, qid="qid", qvec="qv", sid="sid", svec="sv", block=2)
    assert pairs.count() == len(qs) * len(ss)
    assert SR.nearest(qdf, sdf, 0, qid="qid", qvec="qv", sid="sid", svec="sv").count() == 0
    with pytest.raises(ValueError):
        SR.nearest(qdf, sdf, -1, qid="qid", qvec="qv", sid="sid", svec="sv")


@pytest.mark.parametrize("size", [2, 100])
def test_all_pairs_carry_the_ids_of_their_queries(spark, size):
    queries = spark.createDataFrame([(7, [1.0, 0.0]), (7, [0.0, 1.0]), (None, [1.0, 0.0]), (3, None)], "qid bigint, qv array<double>")
    stored = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0]), ("b", [-1.0, 0.0])], "sid string, sv array<double>")
    pairs = SR.all_distances(queries, stored, qid="qid", qvec="qv", sid="sid", svec="sv", block=size)
    want = [(q, s, d) for q, row in ((7, (0.0, 1.0, 2.0)), (7, (1.0, 0.0, 1.0)), (None, (0.0, 1.0, 2.0)), (3, (None,) * 3)) for s, d in zip("abb", row, strict=True)]
    assert sorted(map(str, map(tuple, pairs.collect()))) == sorted(map(str, want))
    assert "Join" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_all_pairs_are_passed_on_slice_by_slice(monkeypatch):
    compared, distances = [], SR.distances
    monkeypatch.setattr(SR, "SLICE", 2)
    monkeypatch.setattr(SR, "distances", lambda q, s: compared.append(len(q)) or distances(q, s))
    side = pa.table({"key": list(range(6)), "vector": [[1.0, float(i)] for i in range(6)]})
    pairs = SR._nearest_in(side, None)(iter(side.to_batches()))
    assert next(pairs).num_rows == 4 and compared == [2]
    assert sum(batch.num_rows for batch in pairs) == 32


def test_unequal_lengths_fail(spark):
    qdf = spark.createDataFrame([(1, [1.0, 0.0])], "qid bigint, qv array<double>")
    sdf = spark.createDataFrame([("a", [1.0, 0.0, 1.0])], "sid string, sv array<double>")
    with pytest.raises(Exception):
        SR.nearest(qdf, sdf, 1, qid="qid", qvec="qv", sid="sid", svec="sv").collect()


def test_native_cosine_distance(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [-1.0, 0.0]), ([0.0, 0.0], [1.0, 2.0])],
                               "u array<double>, v array<double>")
    got = [r.d for r in df.select(SR.cosine_distance(F.col("u"), F.col("v")).alias("d")).collect()]
    assert got[0] == 0.0 and got[1] == 2.0 and got[2] is None


def test_null_vectors_rank_last(spark):
    qdf = spark.createDataFrame([(1, [1.0, 0.0])], "qid bigint, qv array<double>")
    sdf = spark.createDataFrame([("a", None), ("b", [0.0, 1.0]), ("c", [1.0, 0.1])], "sid string, sv array<double>")
    got = [(r.sid, r.distance) for r in SR.nearest(qdf, sdf, 3, qid="qid", qvec="qv", sid="sid", svec="sv")
           .orderBy("rank").collect()]
    assert [g[0] for g in got] == ["c", "b", "a"] and got[2][1] is None


def test_mean_pool_matches_numpy(spark, odd):
    from hexlore.plans import jobs
    emb = spark.read.parquet(f"{odd}/embeddings.parquet").toPandas()
    got = {r.label: r for r in jobs.mean_pool(spark, odd).collect()}
    for label, g in emb.groupby(emb.label.fillna(-1)):
        mask = (g.vec_id % 4 != 0).astype(float).to_numpy()
        vecs = np.stack([np.zeros(64) if v is None else np.asarray(v, dtype=float) for v in g.embedding])
        want = (vecs * mask[:, None]).sum(axis=0) / max(mask.sum(), 1e-9)
        r = got[None if label == -1 else label]
        assert r.states == len(g) and r.kept == int(mask.sum())
        assert np.allclose(r.pooled, want, atol=1e-5)


def test_a_question_asked_at_several_times_is_compared_once(monkeypatch):
    compared, distances = [], SR.distances
    monkeypatch.setattr(SR, "distances", lambda q, s: compared.append((len(q), len(s))) or distances(q, s))
    queries = SR.Side.of(pa.table({"key": [0, 1, 2, 3], "vector": [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 0.0]], "at": [1, 2, 2, 9]}))
    stored = SR.Side.of(pa.table({"key": ["a", "b", "c"], "vector": [[1.0, 0.1], [1.0, 0.0], [0.0, 1.0]], "after": [0, 1, 1], "until": [5, 5, 2]}))
    found = [row for table in SR._matches(queries, stored, 1) for row in table.select(["row", "key"]).to_pylist()]
    assert compared == [(2, 3)]
    assert {row["row"]: row["key"] for row in found} == {0: "a", 1: "c", 2: "b"}


def test_narratives_are_joined_and_written_row_by_row(spark, tmp_path, capsys):
    # Made-up cells with long narratives, which all questions hit.
    cells = spark.range(40).select(F.format_string("cell %02d", "id").alias("h3_index"), F.lit(0).alias("part"), F.repeat(F.concat(F.lit("path "), F.col("id").cast("string"), F.lit(" ")), 30_000).alias("sector_narrative"),
                                   F.transform(F.sequence(F.lit(1), F.lit(384)), lambda i: (i % (F.col("id") + 2)).cast("float")).alias("vector_embedding"))
    questions = spark.createDataFrame([(i, f"path {i}") for i in range(5)], "query_id long, query_text string")
    hits = jobs._search(spark, cells, questions, 40)
    capsys.readouterr()
    hits.explain("simple")
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]
    hits.coalesce(1).write.option("parquet.block.size", 1 << 20).parquet(str(tmp_path / "hits"))
    (file,) = (tmp_path / "hits").glob("*.parquet")
    stored = pq.ParquetFile(file).metadata
    assert stored.num_rows == 200 and stored.num_row_groups > 20
