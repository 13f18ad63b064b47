import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hexlore.functions import encoder as E
from hexlore.functions.text import NARRATIVE_SEPARATOR
from hexlore.operators import gold as G
from hexlore.plans import jobs


def _multisets(df):
    return {r.h3_index: sorted(r.sector_narrative.split(NARRATIVE_SEPARATOR)) for r in df.collect()}


def test_gold_vectors_are_vectors_of_stored_narratives(spark, small):
    kb = jobs.build_gold(spark, small)
    again = kb.select("h3_index", "vector_embedding", E.hashing_vector(F.col("sector_narrative")).alias("v"))
    for r in again.collect():
        assert np.allclose(r.vector_embedding, r.v, atol=1e-7)
    checks = jobs.knowledge_base_checks(spark, small).first()
    assert checks.cells == kb.count() and checks.duplicate_cells == 0 and checks.wrong_length == 0
    assert checks.non_finite == 0 and checks.zero_vectors == 0 and checks.empty_narratives == 0


def test_gold_sentences_are_the_silver_sentences(spark, odd):
    kb = _multisets(jobs.build_gold(spark, odd))
    rows = jobs.describe_rows(spark, odd).groupBy("h3_index").agg(
        F.collect_list("descriptive_text").alias("s")).collect()
    assert kb == {r.h3_index: sorted(r.s) for r in rows}


def test_incremental_and_streamed_gold_equal_batch_gold(spark, odd):
    want = _multisets(jobs.build_gold(spark, odd))
    assert _multisets(jobs.upsert_gold_cells(spark, odd)) == want
    assert _multisets(jobs.stream_gold_refresh(spark, odd)) == want


def test_capped_and_overflow(spark, odd):
    capped = jobs.capped_sector_narratives(spark, odd).collect()
    full = _multisets(jobs.build_gold(spark, odd))
    for r in capped:
        parts = r.sector_narrative.split(NARRATIVE_SEPARATOR)
        assert len(parts) == r.kept_sentences == min(64, r.n_sentences) == min(64, len(full[r.h3_index]))
    from hexlore.operators import gold as G
    sv = G.with_sentences(jobs.build_silver(spark, odd)).select(
        "h3_index", "captured_at", "obs_id", "ingested_at", "descriptive_text")
    first = {}
    for r in sorted(sv.collect(), key=lambda r: (r.captured_at, r.obs_id, r.ingested_at, r.descriptive_text)):
        first.setdefault(r.h3_index, []).append(r.descriptive_text)
    for r in capped:
        assert r.sector_narrative == NARRATIVE_SEPARATOR.join(first[r.h3_index][:64])
    over = {r.h3_index: r for r in jobs.narrative_token_overflow(spark, odd).collect()}
    kb = jobs.build_gold(spark, odd).select(
        "h3_index", F.char_length("sector_narrative").alias("n"),
        F.size(E.all_tokens(F.col("sector_narrative"))).alias("t")).collect()
    for r in kb:
        assert over[r.h3_index].narrative_chars == r.n and over[r.h3_index].tokens == r.t


def test_self_retrieval(spark, small):
    rows = jobs.self_retrieval_check(spark, small).collect()
    assert rows and all(r.own_rank == 1 and r.best_h3_index == r.h3_index and r.own_distance < 1e-6
                        for r in rows)


def test_search_jobs_agree(spark, small):
    top1 = {r.query_id: r.h3_index for r in jobs.semantic_search(spark, small).collect()}
    top10 = jobs.top_cells_per_question(spark, small)
    assert {r.query_id: r.h3_index for r in top10.where("rank = 1").collect()} == top1
    streamed = {r.query_id: r.h3_index for r in jobs.stream_question_answers(spark, small).collect()}
    assert streamed == top1
    q = spark.read.parquet(f"{small}/questions.parquet").count()
    hits = jobs.search_hits_by_cell(spark, small)
    assert hits.agg(F.sum("first_hits")).first()[0] == q


def test_streamed_silver_equals_batch_silver(spark, odd):
    batch = jobs.build_silver(spark, odd)
    streamed = jobs.stream_silver(spark, odd)
    assert streamed.columns == batch.columns
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_neighbours_are_symmetric(spark, small):
    from hexlore.functions.h3cells import h3_cell, h3_neighbours
    pts = spark.read.parquet(f"{small}/observations.parquet").where(
        "latitude between 46 and 48 and longitude between 14 and 17").limit(200)
    cells = pts.select(h3_cell(F.col("latitude"), F.col("longitude")).alias("c"),
                       h3_neighbours(F.col("latitude"), F.col("longitude")).alias("n")).collect()
    ring = {r.c: set(r.n) for r in cells}
    assert ring
    assert all(len(n) == 6 and c not in n for c, n in ring.items())
    for c, n in ring.items():
        for m in n:
            if m in ring:
                assert c in ring[m]


def test_repeated_questions_share_hits(spark, small):
    from hexlore.operators import search as SR
    kb = jobs.build_gold(spark, small)
    q = spark.read.parquet(f"{small}/questions.parquet")
    direct = SR.nearest(q.select("query_id", E.hashing_vector(F.col("query_text")).alias("v")), kb, 3,
                        qid="query_id", qvec="v", sid="h3_index", svec="vector_embedding")
    want = {(r.query_id, r.rank): (r.h3_index, r.distance) for r in direct.collect()}
    got = {(r.query_id, r.rank): (r.h3_index, r.distance) for r in jobs._search(spark, kb, q, 3).collect()}
    assert got.keys() == want.keys()
    for key, (cell, d) in want.items():
        assert got[key][0] == cell
        assert (d is None and got[key][1] is None) or abs(got[key][1] - d) < 1e-12


def test_vectors_of_short_sentences_read_all_their_tokens(spark):
    rows = spark.createDataFrame([("a", i, f"w{i}") for i in range(700)] + [("b", 1, "..."), ("b", 2, "word")], "h3_index string, obs_id int, words string")
    from hexlore.operators.gold import narratives
    kb = narratives(rows, text="words").select("vector_embedding", E.hashing_vector(F.col("sector_narrative")).alias("v")).collect()
    assert len(kb) == 2 and all(r.vector_embedding == r.v for r in kb)


def test_busy_cells_are_stored_in_parts(spark, tmp_path):
    rows = spark.range(2500).select(F.lit("busy").alias("h3_index"), F.lit("path").alias("highway"), F.col("id").alias("obs_id"))
    rows = rows.unionByName(spark.createDataFrame([("quiet", "path", 1)], rows.schema))
    assert G.write_knowledge_base(G.gold_parts(rows), str(tmp_path / "kb"), rows)
    stored = [r[0].split(NARRATIVE_SEPARATOR) for r in spark.read.parquet(str(tmp_path / "kb")).select("sector_narrative").where("sector_narrative is not null").collect()]
    assert sorted(map(len, stored)) == [1, 2500 - 2 * G.PART_SENTENCES, G.PART_SENTENCES, G.PART_SENTENCES]
    kb = G.read_knowledge_base(spark, str(tmp_path / "kb"))
    assert _multisets(kb) == {r[0]: sorted(r[1]) for r in G.with_sentences(rows).groupBy("h3_index").agg(F.collect_list("descriptive_text")).collect()}
    for r in kb.select("vector_embedding", E.hashing_vector(F.col("sector_narrative")).alias("v")).collect():
        assert r.vector_embedding == r.v


def test_parts_are_joined_in_order_in_batches_of_one_cell(spark):
    parts = spark.createDataFrame([("a", 1, "two", None), ("a", None, None, [1.0, 2.0]), ("b", 0, "only", None), ("a", 10, "four", None), ("a", 2, "three", None),
                                   ("a", 0, "one", None), ("b", None, None, [3.0, None])], "h3_index string, part int, sector_narrative string, vector_embedding array<float>")
    want = {"a": (NARRATIVE_SEPARATOR.join(["one", "two", "three", "four"]), [1.0, 2.0]), "b": ("only", [3.0, None])}
    assert {r[0]: (r[1], r[2]) for r in G.whole_cells(parts).collect()} == want
    assert [batch.num_rows for batch in G._join_parts(parts.toArrow().to_batches())] == [1, 1]
    assert G.whole_cells(parts.drop("vector_embedding")).columns == ["h3_index", "sector_narrative"]


def test_stored_narratives_have_neither_dictionary_nor_statistics(spark, tmp_path):
    """A Parquet writer holds further copies of a text for both, which a narrative of a busy cell has no room for."""
    parts = spark.createDataFrame([("a", 0, "one", [1.0])], "h3_index string, part int, sector_narrative string, vector_embedding array<float>")
    G.whole_cells(parts).write.parquet(str(tmp_path / "kb"))
    file, = (tmp_path / "kb").glob("*.parquet")
    column = pq.ParquetFile(file).metadata.row_group(0).column(1)
    assert column.path_in_schema == "sector_narrative" and column.compression == "ZSTD"
    assert not column.has_dictionary_page and column.statistics is None


def test_an_exported_busy_cell_comes_back_as_one_narrative_for_long_texts(spark, tmp_path):
    rows = spark.range(2100).selectExpr("id as obs_id", "timestamp'2026-03-01' as captured_at", "40.0D as latitude", "8.3D as longitude", "'path' as highway")
    rows.write.parquet(str(tmp_path / "observations.parquet"))
    jobs.export_knowledge_base(spark, str(tmp_path)).write.parquet(str(tmp_path / "copy"))
    (cell, sentences), = _multisets(spark.read.parquet(str(tmp_path / "copy"))).items()
    assert len(sentences) == len(set(sentences)) == 2100
    columns = [pq.ParquetFile(f).metadata.row_group(0).column(1) for f in (tmp_path / "copy").glob("*.parquet") if pq.ParquetFile(f).metadata.num_rows]
    assert [(c.has_dictionary_page, c.statistics) for c in columns] == [(False, None)]
