from pyspark.sql import functions as F

from hexlore.functions import encoder as E
from hexlore.functions.text import NARRATIVE_SEPARATOR
from hexlore.operators import gold as G
from hexlore.plans import jobs
from hexlore.session import fresh_folder


def _expected(silver, size=8):
    """Chunks made row by row in plain Python."""
    cells = {}
    for r in sorted(G.with_sentences(silver).collect(), key=lambda r: (r.batch_id, r.ingested_at, r.obs_id)):
        cells.setdefault(r.h3_index, []).append(r.descriptive_text)
    return {(cell, i // size + 1): (len(texts[i:i + size]), NARRATIVE_SEPARATOR.join(texts[i:i + size]))
            for cell, texts in cells.items() for i in range(0, len(texts), size)}


def _found(chunks):
    return {(r.h3_index, r.chunk_no): (r.sentences, r.chunk_text) for r in chunks.collect()}


def test_chunks_hold_every_sentence_once_in_order(spark, small, odd):
    for tables in (small, odd):
        chunks = jobs.narrative_chunks(spark, tables)
        assert _found(chunks) == _expected(jobs.build_silver(spark, tables))
        assert chunks.where(F.col("vector_embedding") != E.hashing_vector(F.col("chunk_text"))).isEmpty()


def test_stored_chunks_stay_when_no_row_is_valid(spark, small, tmp_path):
    stored = _found(jobs.narrative_chunks(spark, small))
    spark.read.parquet(f"{small}/observations.parquet").limit(5).withColumn("latitude", F.lit(None).cast("double")) \
        .write.parquet(f"{tmp_path}/observations.parquet")
    assert _found(jobs.narrative_chunks(spark, str(tmp_path))) == stored


def test_a_stored_knowledge_base_answers_several_tables_of_questions(spark, small):
    path = fresh_folder(spark, "gold", "asked_twice")
    G.write_knowledge_base(jobs.build_gold(spark, small), path)
    questions = spark.read.parquet(f"{small}/questions.parquet")
    want = {r.query_id: (r.h3_index, r.distance) for r in jobs.semantic_search(spark, small).collect()}
    found = {}
    for part in (questions.where("query_id % 2 = 0"), questions.where("query_id % 2 = 1")):
        found |= {r.query_id: (r.h3_index, r.distance) for r in jobs.answer_questions(spark, path, part).collect()}
    assert found == want
