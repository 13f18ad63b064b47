"""The library's jobs over a folder of input tables.

Each job takes a session and the folder holding the feed tables
(``observations``, ``survey_points``, ``questions``, ``documents``,
``benchmark``, ``embeddings``, one Parquet dataset each) and returns a
DataFrame. Jobs that store tables write them under the session's shared
folder (``spark.checkpoint.dir`` on a cluster) and return what they wrote,
read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hexlore import session as SE
from hexlore.functions import encoder as E
from hexlore.functions import text as X
from hexlore.operators import addresses as A
from hexlore.operators import chunks as C
from hexlore.operators import gold as G
from hexlore.operators import history as H
from hexlore.operators import profiles as P
from hexlore.operators import search as SR
from hexlore.operators import silver as S
from hexlore.plans import tables as TB
from hexlore.sources import feeds

log = logging.getLogger("hexlore")

OBS_COLUMNS = ["obs_id", "batch_id", "device_id", "captured_at", "ingested_at", "latitude", "longitude",
               "highway", "safety_score", "lighting", "surface", "scores", "tags", "note", "image_ref"]
SURVEY_COLUMNS = ["point_id", "batch_id", "surveyed_at", "lat", "lon", "highway", "lighting", "noise_db",
                  "surveyor", "remarks"]
HIT_COLUMNS = ["query_id", "rank", "h3_index", "distance", "sector_narrative"]
SAMPLE_QUESTION = "Are there safe, well-lit cycleways in the northern sector?"
AS_OF_BATCH = 30
LATER_BATCH = 61


# ---------------------------------------------------------------- Bronze and Silver

def resolve_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feeds.with_coordinates(TB.survey_points(spark, tables_dir))
    return df.select("point_id", "lat_value", "lon_value", "valid")


def feed_coordinate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.schema_report(spark, {"observations": TB.observations(spark, tables_dir),
                                       "survey_points": TB.survey_points(spark, tables_dir)})


def assign_h3_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = S.assign_cells(TB.observations(spark, tables_dir))
    return cells.select("obs_id", "ingested_at", "latitude", "longitude", "h3_index")


def silver_table(spark: SparkSession, tables_dir: str, feed: str = "observations") -> DataFrame:
    """Builds the feed's Silver table (replacing it) and returns its rows, read back."""
    bronze = TB.read(spark, tables_dir, feed)
    columns = (OBS_COLUMNS if feed == "observations" else SURVEY_COLUMNS) + ["h3_index"]
    name = f"silver.{feed}"
    location = SE.fresh_folder(spark, "silver", feed)
    quarantine = (f"silver.{feed}_rejected", SE.fresh_folder(spark, "quarantine", feed)) \
        if feed == "observations" else None
    report = S.build_silver(spark, bronze, name, location, quarantine=quarantine)
    if report.status != "success":
        return S.silver_rows(bronze).limit(0).select(*columns)
    return S.read_table(spark, name, [c for c in columns if c in bronze.columns or c == "h3_index"])


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_table(spark, tables_dir, "observations")


def build_silver_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_table(spark, tables_dir, "survey_points")


def bronze_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.row_counts(TB.observations(spark, tables_dir))


def rejected_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = TB.observations(spark, tables_dir)
    location = SE.fresh_folder(spark, "quarantine", "observations")
    S.write_table(S.rejected_rows(bronze), "silver.observations_rejected", location, [])
    return S.read_table(spark, "silver.observations_rejected", OBS_COLUMNS + ["reason"])


def silver_rows_by_highway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rows_by_highway(TB.silver(spark, tables_dir))


def merge_feed_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.merge_feeds(TB.observations(spark, tables_dir), TB.survey_points(spark, tables_dir))


def latest_observation_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latest_versions(TB.observations(spark, tables_dir)).select(*OBS_COLUMNS)


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The feed guarantees that rows equal in obs_id and ingested_at are equal in every column.
    return P.exact_copies(TB.observations(spark, tables_dir), ["obs_id", "ingested_at"])


def ingest_lag_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingest_lag(TB.observations(spark, tables_dir))


def device_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.device_coverage(S.assign_cells(TB.observations(spark, tables_dir)))


# ---------------------------------------------------------------- cell profiles

def cell_observation_counts(spark, tables_dir):
    return P.cell_counts(TB.silver(spark, tables_dir))


def busy_cells(spark, tables_dir):
    return P.busiest_cells(TB.silver(spark, tables_dir), 20)


def cell_road_class_mix(spark, tables_dir):
    return P.road_class_mix(TB.silver(spark, tables_dir))


def cell_safety_summary(spark, tables_dir):
    return P.safety_summary(TB.silver(spark, tables_dir))


def observer_adjusted_safety(spark, tables_dir):
    """Safety per cell from the newest version of each observation, without the devices' own leanings."""
    from hexlore.operators.leanings import adjusted_levels
    read = TB.observations(spark, tables_dir).select("obs_id", "ingested_at", "device_id", "latitude", "longitude", "highway", "safety_score")
    return adjusted_levels(S.silver_rows(P.latest_versions(read)).where("safety_score is not null and device_id is not null"))


def feed_coverage_by_cell(spark, tables_dir):
    return P.feed_coverage(TB.silver(spark, tables_dir), TB.survey_silver(spark, tables_dir))


def approx_distinct_per_cell(spark, tables_dir):
    return P.approx_distinct(TB.silver(spark, tables_dir))


def approx_safety_quantiles(spark, tables_dir):
    return P.safety_quantiles(TB.silver(spark, tables_dir))


def cell_count_by_resolution(spark, tables_dir):
    return P.cells_by_resolution(TB.silver(spark, tables_dir))


def cell_noise_summary(spark, tables_dir):
    return P.noise_summary(TB.survey_silver(spark, tables_dir))


def cell_tag_counts(spark, tables_dir):
    return P.tag_counts(TB.silver(spark, tables_dir))


def cell_lighting_mix(spark, tables_dir):
    return P.lighting_mix(TB.silver(spark, tables_dir))


def daily_cell_counts(spark, tables_dir):
    return P.daily_counts(TB.silver(spark, tables_dir))


def weekly_cell_safety(spark, tables_dir):
    return P.weekly_safety(TB.silver(spark, tables_dir))


def survey_lighting_agreement(spark, tables_dir):
    return P.lighting_agreement(TB.silver(spark, tables_dir), TB.survey_silver(spark, tables_dir))


def cell_neighbour_safety(spark, tables_dir):
    return P.neighbour_safety(TB.silver(spark, tables_dir))


def busy_area_components(spark, tables_dir, min_rows: int = 50):
    from hexlore.operators.areas import busy_areas
    return busy_areas(TB.silver(spark, tables_dir), min_rows)


def approx_top_cells(spark, tables_dir):
    from hexlore.operators.heavy import heavy_hitters
    return heavy_hitters(TB.silver(spark, tables_dir), "h3_index", 50)


# ---------------------------------------------------------------- sentences and narratives

def attribute_columns(spark, tables_dir):
    rows = []
    for feed, df in (("observations", TB.silver(spark, tables_dir)),
                     ("survey_points", TB.survey_silver(spark, tables_dir))):
        rows += [(feed, i + 1, c) for i, c in enumerate(X.attribute_columns(df.schema))]
    return spark.createDataFrame(rows, "feed string, position int, column_name string")


def join_attributes(spark, tables_dir):
    sv = TB.silver(spark, tables_dir)
    return sv.select("obs_id", X.join_attributes(sv).alias("attribute_values"))


def describe_rows(spark, tables_dir):
    return G.with_sentences(TB.silver(spark, tables_dir)).select("obs_id", "h3_index", "descriptive_text")


def sector_narratives(spark, tables_dir):
    return G.narratives(G.with_sentences(TB.silver(spark, tables_dir)), vector=False) \
        .select("h3_index", "sector_narrative")


def capped_sector_narratives(spark, tables_dir):
    return G.capped_narratives(G.with_sentences(TB.silver(spark, tables_dir)), 64)


def narrative_token_overflow(spark, tables_dir):
    return G.token_overflow(G.with_sentences(TB.silver(spark, tables_dir)))


# ---------------------------------------------------------------- Gold

def _stored_gold(spark, silver: DataFrame, name: str = "knowledge_base") -> DataFrame:
    """Stores the knowledge base of some Silver rows and returns it as stored, with narratives in parts."""
    path, kb = SE.fresh_folder(spark, "gold", name), G.gold_parts(silver)
    if not G.write_knowledge_base(kb, path, silver):
        return kb.limit(0)
    return G.read_parts(spark, path)


def _write_gold(spark, silver: DataFrame, name: str = "knowledge_base") -> DataFrame:
    return G.whole_cells(_stored_gold(spark, silver, name)).select(*G.GOLD_COLUMNS)


def build_gold(spark, tables_dir):
    """The knowledge base of the stored Silver table."""
    return _write_gold(spark, build_silver(spark, tables_dir))


def export_knowledge_base(spark, tables_dir):
    """Writes the knowledge base to the folder that search jobs read; without Silver rows the one there stays."""
    path, silver = SE.job_folder(spark, "gold", "export"), TB.silver(spark, tables_dir)
    kb = G.gold_parts(silver)
    if G.write_knowledge_base(kb, path, silver):
        return G.read_knowledge_base(spark, path)
    try:
        return G.read_knowledge_base(spark, path)
    except AnalysisException:  # nothing has been exported yet
        return G.whole_cells(kb).select(*G.GOLD_COLUMNS)


def narrative_chunks(spark, tables_dir):
    """Stores the Silver table's narratives in chunks and returns them; without Silver rows the stored ones stay."""
    table = "gold.narrative_chunks"
    silver = build_silver(spark, tables_dir)
    if not silver.isEmpty():
        S.write_table(C.narrative_chunks(silver), table, SE.fresh_folder(spark, "gold", "narrative_chunks"), [])
    elif not spark.catalog.tableExists(table):
        return C.narrative_chunks(silver)
    return spark.table(table)


def knowledge_base_checks(spark, tables_dir):
    return G.check_knowledge_base(G.openings(_stored_gold(spark, build_silver(spark, tables_dir))))


def build_gold_all_feeds(spark, tables_dir):
    merged = feeds.merge_feeds(TB.silver(spark, tables_dir), TB.survey_silver(spark, tables_dir))
    return _write_gold(spark, merged, "all_feeds")


def run_silver_then_gold(spark, tables_dir):
    """Silver, then Gold from the Silver just written; stops at the first failing stage."""
    from hexlore.plans.pipeline import run_pipeline
    result = run_pipeline(spark, TB.observations(spark, tables_dir),
                          silver_table="silver.observations",
                          silver_location=SE.fresh_folder(spark, "silver", "pipeline"),
                          gold_location=SE.fresh_folder(spark, "gold", "pipeline"))
    return result.knowledge_base


# ---------------------------------------------------------------- search

def _kb(spark, tables_dir) -> DataFrame:
    """A stored knowledge base to search, in parts, made without storing Silver on the way."""
    return _stored_gold(spark, TB.silver(spark, tables_dir))


def _hits(kb: DataFrame, questions: DataFrame, k: int) -> DataFrame:
    """Each question's k nearest cells, without their narratives; ``kb`` is a stored knowledge base, whole or in parts.

    Questions sharing a normal form (case and white space aside) have equal
    hashing vectors, so each distinct form is embedded and searched once and
    its hits are joined back to every query_id that asked it.
    """
    keyed = questions.select("query_id", F.coalesce(X.normal_form(F.col("query_text")), F.lit("")).alias("_form"))
    forms = keyed.select("_form").distinct().select("_form", E.hashing_vector(F.col("_form")).alias("embedding"))
    hits = SE.stored(SR.nearest(forms, G.cell_vectors(kb), k, qid="_form", qvec="embedding", sid="h3_index", svec="vector_embedding"), "hits")
    return keyed.join(hits, "_form").drop("_form")


def _search(spark, kb: DataFrame, questions: DataFrame, k: int) -> DataFrame:
    """The hits of :func:`_hits` with their narratives; only those of cells that were hit are put together."""
    hits = _hits(kb, questions, k)
    texts = G.whole_cells(G.in_parts(kb).join(hits.select("h3_index").distinct(), "h3_index", "left_semi")).select("h3_index", "sector_narrative")
    # A hash join makes all rows of a cell at once, each with a copy of its narrative; a merge join makes them one by one.
    return hits.join(texts.hint("merge"), "h3_index").select(*HIT_COLUMNS)


def answer_questions(spark: SparkSession, knowledge_base: str, questions: DataFrame, k: int = 1) -> DataFrame:
    """Nearest cells of a stored knowledge base: build it once, then ask as often as needed.

    ``knowledge_base`` is the folder that ``write_knowledge_base`` wrote and
    ``questions`` has ``query_id`` and ``query_text``.
    """
    return _search(spark, G.read_parts(spark, knowledge_base), questions, k)


def semantic_search(spark, tables_dir, k: int = 1):
    return _search(spark, _kb(spark, tables_dir), TB.questions(spark, tables_dir), k)


def top_cells_per_question(spark, tables_dir):
    return semantic_search(spark, tables_dir, 10)


def explain_search(spark, tables_dir):
    q = TB.questions(spark, tables_dir)
    hits = _search(spark, _kb(spark, tables_dir), q, 1)
    return SR.render_context(q, hits, qid="query_id", question="query_text", hit_text="sector_narrative")


def answer_one_question(spark, tables_dir):
    q = spark.createDataFrame([(0, SAMPLE_QUESTION)], "query_id bigint, query_text string")
    hits = _search(spark, _kb(spark, tables_dir), q, 1)
    ctx = SR.render_context(q, hits, qid="query_id", question="query_text", hit_text="sector_narrative")
    return hits.join(ctx, "query_id").select("h3_index", "distance", "context")


def search_hits_by_cell(spark, tables_dir):
    kb = _kb(spark, tables_dir)
    hits = _hits(kb, TB.questions(spark, tables_dir), 1)
    counts = hits.groupBy("h3_index").agg(F.count(F.lit(1)).alias("first_hits"))
    return kb.select("h3_index").distinct().join(counts, "h3_index", "left").select(
        "h3_index", F.coalesce("first_hits", F.lit(0)).cast("bigint").alias("first_hits"))


def embed_questions(spark, tables_dir):
    return TB.question_vectors(spark, tables_dir).select("query_id", "embedding")


def zero_vector_questions(spark, tables_dir):
    q = TB.questions(spark, tables_dir)
    t = F.col("query_text")
    reason = (F.when(t.isNull(), "null").when(t == "", "empty").when(X.only_white_space(t), "blank")
              .when(F.size(E.all_tokens(t)) == 0, "no_tokens"))
    return q.select("query_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def question_cell_distances(spark, tables_dir):
    kb = _kb(spark, tables_dir)
    qv = TB.question_vectors(spark, tables_dir)
    return SR.all_distances(qv, G.cell_vectors(kb), qid="query_id", qvec="embedding", sid="h3_index", svec="vector_embedding")


def self_retrieval_check(spark, tables_dir):
    kb = G.openings(_kb(spark, tables_dir))
    qv = kb.select(F.col("h3_index").alias("cell"), E.hashing_vector(F.col("sector_narrative")).alias("q"))
    ranked = SR.nearest_with_own_rank(qv, kb, qid="cell", qvec="q", sid="h3_index", svec="vector_embedding")
    return ranked.select(F.col("cell").alias("h3_index"), "own_rank", "own_distance", "best_h3_index")


def distinct_question_texts(spark, tables_dir):
    q = TB.questions(spark, tables_dir).withColumn("normalized_text", X.normal_form(F.col("query_text")))
    q = q.where(F.col("normalized_text").isNotNull() & (F.col("normalized_text") != ""))
    return q.groupBy("normalized_text").agg(
        F.count(F.lit(1)).alias("questions"), F.min("query_id").alias("first_query_id"),
        F.min("asked_at").alias("first_asked_at"))


# ---------------------------------------------------------------- addresses

def observation_addresses(spark, tables_dir):
    """Each Silver observation with its nearest street address, if one is at most 100 m away."""
    rows = TB.silver(spark, tables_dir).select("obs_id", "ingested_at", "latitude", "longitude")
    found = A.nearest_addresses(rows, TB.read(spark, tables_dir, "addresses"))
    return found.select("obs_id", "ingested_at", "address_id", "street", "house_number", "distance_m")


def area_street_report(spark, tables_dir):
    """Safety, lighting, noise and questions for each named area of the address register."""
    return A.area_report(S.assign_cells(TB.read(spark, tables_dir, "addresses")), TB.silver(spark, tables_dir),
                         TB.survey_silver(spark, tables_dir), TB.questions(spark, tables_dir))


def cell_text_search_by_area(spark, tables_dir):
    """Answers each question that names areas of the city from the knowledge base's text about these areas only."""
    named = A.named_areas(S.assign_cells(TB.read(spark, tables_dir, "addresses")))
    asked = A.questions_naming(TB.questions(spark, tables_dir), named.select("area").distinct())
    asked = SE.stored(asked.select("query_id", "query_text", "area"), "questions_naming_areas")
    cells = SE.stored(named.where("h3_index is not null").select("area", "h3_index").distinct(), "area_cells")
    return C.nearest_chunks(asked, narrative_chunks(spark, tables_dir), cells)


def answer_with_figures(spark, tables_dir):
    """Answers each question that names an area with the safety and lighting of the streets it asks about."""
    from hexlore.operators.figures import answers_with_figures
    observations = TB.observations(spark, tables_dir)
    return answers_with_figures(TB.questions(spark, tables_dir), S.assign_cells(TB.read(spark, tables_dir, "addresses")),
                                observations, S.silver_rows(observations))


def repair_points(spark, tables_dir):
    """Repairs mistyped and swapped coordinates of both feeds and stores the repaired rows beside Silver.

    Returns every row whose delivered point lies outside the city, repaired or not.
    """
    from hexlore.operators.repairs import repaired_points
    feeds_by_name = {"observations": TB.observations(spark, tables_dir), "survey_points": TB.survey_points(spark, tables_dir)}
    rows = SE.stored(repaired_points(feeds_by_name, TB.read(spark, tables_dir, "addresses")), "repaired_points")
    S.write_table(rows.where("repair is not null"), "silver.repaired_points", SE.fresh_folder(spark, "silver", "repaired_points"), [])
    for r in rows.groupBy("feed").agg(F.count("repair").alias("repaired"), F.count_if(F.col("repair").isNull()).alias("left")).collect():
        log.info("%s: %d rows repaired, %d not", r.feed, r.repaired, r.left)
    return rows.select("feed", F.coalesce("obs_id", "point_id").alias("id"), "batch_id", "repair",
                       F.col("repaired_latitude").alias("latitude"), F.col("repaired_longitude").alias("longitude"), "h3_index")


def answer_questions_daily(spark, tables_dir):
    """Runs the question service over all days not yet answered; see :mod:`hexlore.plans.daily`."""
    from hexlore.plans.daily import answer_by_day
    return answer_by_day(spark, SE.source_folder(spark, "question_service", tables_dir),
                         TB.observations(spark, tables_dir), TB.questions(spark, tables_dir))


# ---------------------------------------------------------------- history and lineage

def _history(spark, tables_dir) -> tuple[DataFrame, str]:
    location = SE.fresh_folder(spark, "silver", "history")
    H.load_runs(TB.observations(spark, tables_dir, lineage=True), location)
    cols = OBS_COLUMNS + ["h3_index", H.RUN, "source_file", "source_row"]
    return H.read_history(spark, location, cols), location


def build_silver_by_batch(spark, tables_dir):
    return _history(spark, tables_dir)[0]


def read_silver_as_of(spark, tables_dir, batch: int = AS_OF_BATCH):
    history, _ = _history(spark, tables_dir)
    return H.as_of(history, batch).select(*OBS_COLUMNS, "h3_index", H.RUN)


def search_as_of_batch(spark, tables_dir, batch: int = AS_OF_BATCH):
    history, _ = _history(spark, tables_dir)
    kb = _stored_gold(spark, H.as_of(history, batch), "as_of")
    return _search(spark, kb, TB.questions(spark, tables_dir), 1)


def gold_changes_between_batches(spark, tables_dir, old: int = AS_OF_BATCH, new: int = LATER_BATCH):
    history, _ = _history(spark, tables_dir)
    return H.changed_cells(history, old, new)


def trace_lineage(spark, tables_dir):
    history, _ = _history(spark, tables_dir)
    kb = _stored_gold(spark, history, "lineage")
    hits = _hits(kb, TB.questions(spark, tables_dir), 1)
    return H.lineage(hits, history, ["query_id", "rank"])


def upsert_gold_cells(spark, tables_dir):
    from hexlore.plans.pipeline import upsert_by_batch
    history, _ = _history(spark, tables_dir)
    return upsert_by_batch(spark, history, SE.source_folder(spark, "gold_by_batch", tables_dir))


# ---------------------------------------------------------------- documents and vectors

def tokenize_truncate(spark, tables_dir):
    docs = TB.read(spark, tables_dir, "documents")
    toks = E.all_tokens(F.col("text"))
    return docs.select("doc_id", F.slice(toks, 1, E.MAX_TOKENS).alias("tokens"),
                       F.size(toks).alias("total_tokens")).select(
        "doc_id", "tokens", F.size("tokens").alias("n_tokens"), "total_tokens",
        (F.col("total_tokens") > E.MAX_TOKENS).alias("truncated"))


def _doc_vectors(spark, tables_dir) -> DataFrame:
    return TB.read(spark, tables_dir, "documents").select(
        "doc_id", "text", E.hashing_vector(F.col("text")).alias("embedding"))


def embed_documents(spark, tables_dir):
    return _doc_vectors(spark, tables_dir).select("doc_id", "embedding")


def search_documents(spark, tables_dir, k: int = 5):
    docs = _doc_vectors(spark, tables_dir)
    items = TB.read(spark, tables_dir, "benchmark").select(
        "item_id", E.hashing_vector(F.col("text")).alias("q"))
    return SR.nearest(items, docs, k, qid="item_id", qvec="q", sid="doc_id", svec="embedding")


def explain_documents_search(spark, tables_dir):
    hits = search_documents(spark, tables_dir, 5)
    docs = TB.read(spark, tables_dir, "documents").select("doc_id", "text")
    items = TB.read(spark, tables_dir, "benchmark")
    return SR.render_context(items, hits.join(docs, "doc_id"), qid="item_id", question="text", hit_text="text")


def approx_semantic_search(spark, tables_dir, k: int = 10):
    """Near neighbours of the benchmark questions among documents, from an index of vector clusters."""
    from hexlore.operators.approx_search import build_index, probe_index
    index = build_index(embed_documents(spark, tables_dir), sid="doc_id", svec="embedding")
    items = TB.read(spark, tables_dir, "benchmark").select("item_id", E.hashing_vector(F.col("text")).alias("q"))
    return probe_index(index, items, k, qid="item_id", qvec="q", sid="doc_id")


def cosine_distances(spark, tables_dir):
    emb = TB.read(spark, tables_dir, "embeddings")
    queries = emb.where(F.col("vec_id") < 10).select(F.col("vec_id").alias("query_vec_id"), F.col("embedding").alias("q"))
    return SR.all_distances(queries, emb, qid="query_vec_id", qvec="q", sid="vec_id", svec="embedding")


def nearest_embeddings(spark, tables_dir, k: int = 5):
    emb = TB.read(spark, tables_dir, "embeddings")
    queries = emb.where(F.col("vec_id") < 10).select(F.col("vec_id").alias("query_vec_id"), F.col("embedding").alias("q"))
    return SR.nearest(queries, emb, k, qid="query_vec_id", qvec="q", sid="vec_id", svec="embedding")


def mean_pool(spark, tables_dir):
    """Mask-weighted mean of each label's vectors, with stand-in masks derived from vec_id."""
    from hexlore.operators.pooling import masked_mean_by_group
    emb = TB.read(spark, tables_dir, "embeddings")
    mask = F.when(F.col("vec_id") % 4 == 0, 0).otherwise(1)
    return masked_mean_by_group(emb.withColumn("mask", mask), "label", "embedding", "mask")


# ---------------------------------------------------------------- streaming

def stream_silver(spark, tables_dir):
    from hexlore.streaming import jobs as SJ
    return SJ.stream_silver(spark, TB.table_path(tables_dir, "observations"),
                            SE.source_folder(spark, "stream_silver", tables_dir)).select(*OBS_COLUMNS, "h3_index")


def stream_survey_silver(spark, tables_dir):
    from hexlore.streaming import jobs as SJ
    return SJ.stream_silver(spark, TB.table_path(tables_dir, "survey_points"),
                            SE.source_folder(spark, "stream_survey_silver", tables_dir)).select(*SURVEY_COLUMNS, "h3_index")


def stream_gold_refresh(spark, tables_dir):
    from hexlore.streaming import jobs as SJ
    return SJ.stream_gold(spark, TB.table_path(tables_dir, "observations"),
                          SE.source_folder(spark, "stream_gold", tables_dir))


def stream_question_answers(spark, tables_dir):
    from hexlore.streaming import jobs as SJ
    kb = _kb(spark, tables_dir)
    return SJ.stream_answers(spark, TB.table_path(tables_dir, "questions"), kb,
                             SE.source_folder(spark, "stream_answers", tables_dir)).select(*HIT_COLUMNS)

