import hashlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from hexlore.functions import encoder as E
from hexlore.plans import jobs

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def python_vector(text, dim=384, limit=512):
    """Plain-Python statement of the hashing encoder, for comparison."""
    if text is None:
        return np.zeros(dim)
    toks = TOKEN.findall(text.lower())[:limit]
    v = np.zeros(dim)
    for t in toks:
        h = int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16)
        v[h % dim] += 1.0 if h < 2 ** 31 else -1.0
    return v / len(toks) if toks else v


def test_documented_example(spark):
    v = spark.createDataFrame([("Safe cycleway",)], "t string").select(
        E.hashing_vector(F.col("t")).alias("v")).first().v
    nz = {i: x for i, x in enumerate(v) if x != 0}
    assert nz == {78: -0.5, 95: 0.5}


def test_edge_texts(spark):
    texts = [None, "", "   ", "!!! ---", "Straße ÉTÉ café 42", "a " * 600 + "zzz", "İstanbul"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string") \
        .select("i", E.hashing_vector(F.col("t")).alias("v")).orderBy("i").collect()
    for r in rows:
        assert len(r.v) == 384
        assert np.allclose(r.v, python_vector(texts[r.i]), atol=1e-7), texts[r.i]


def test_documents_match_python(spark, odd):
    got = jobs.embed_documents(spark, odd).join(
        spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"), "doc_id").collect()
    assert got
    for r in got:
        assert np.allclose(r.embedding, python_vector(r.text), atol=1e-6)


def test_tokenize_truncate(spark, odd):
    rows = jobs.tokenize_truncate(spark, odd).join(
        spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"), "doc_id").collect()
    for r in rows:
        toks = TOKEN.findall(r.text.lower()) if r.text else []
        assert r.tokens == toks[:512]
        assert r.total_tokens == len(toks) and r.n_tokens == min(512, len(toks))
        assert r.truncated == (len(toks) > 512)


def test_question_vector_ignores_case_and_space(spark):
    df = spark.createDataFrame([("Safe Cycleways?",), ("  safe\tcycleways ? ",)], "t string")
    a, b = [r.v for r in df.select(E.hashing_vector(F.col("t")).alias("v")).collect()]
    assert a == b


def test_masked_mean():
    states = np.arange(24, dtype=np.float32).reshape(2, 3, 4)
    mask = np.array([[1, 1, 0], [0, 0, 0]])
    out = E.masked_mean(states, mask)
    assert np.allclose(out[0], states[0, :2].mean(axis=0))
    assert np.allclose(out[1], 0)


def test_model_encoder_batching_changes_nothing(spark):
    # Defined inside the test so that it is shipped to the Python workers by value.
    def _stand_in_model():
        """A made-up encoder for the test: token states are a fixed projection of byte values."""
        rng = np.random.default_rng(0)
        table = rng.normal(size=(256, 8)).astype(np.float32)

        def encode_batch(texts):
            ids = [[1] + list(t.encode("utf-8"))[:10] + [2] for t in texts]
            width = max(len(x) for x in ids)
            mask = np.array([[1] * len(x) + [0] * (width - len(x)) for x in ids])
            padded = np.array([x + [0] * (width - len(x)) for x in ids])
            return table[padded], mask
        return encode_batch, 8

    texts = [None, "", "a", "a much longer text than the others", " ", "mid size"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    one = E.ModelEncoder(_stand_in_model, dim=8, batch_size=1).vector(F.col("t"))
    many = E.ModelEncoder(_stand_in_model, dim=8, batch_size=4).vector(F.col("t"))
    rows = df.select("i", one.alias("a"), many.alias("b")).orderBy("i").collect()
    for r in rows:
        assert np.allclose(r.a, r.b, atol=1e-6)
    assert rows[0].a == [0.0] * 8 and rows[1].a == [0.0] * 8
    assert any(x != 0 for x in rows[4].a)


def test_repeated_tokens_are_hashed_once(monkeypatch):
    hashed = []
    monkeypatch.setattr(E, "md5", lambda token, **options: hashed.append(token) or hashlib.md5(token, **options))
    found = E.token_hashes(pa.array(["tree", "été", "tree", "tree"]))
    assert sorted(hashed) == sorted([b"tree", "été".encode()])
    assert found.tolist() == [int(hashlib.md5(t.encode()).hexdigest()[:8], 16) for t in ("tree", "été", "tree", "tree")]
