"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlore.llm.additive_model import score_texts
from hexlore.llm.queries import KEPT_SCORE, bound_batches, fit_quality, pack_documents
from hexlore.llm.repeated_passages import remove_repeats
from hexlore.llm.repetition import repetition_profile
from hexlore.llm.simhash import near_duplicates
from hexlore.llm.text_features import features as features_of
from hexlore.llm.text_features import text_features
from hexlore.session import stored

NO_ID = 1 << 62


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are very short or mostly repetition."""
    bound_batches(spark)
    return docs.withColumn("_profile", repetition_profile(F.col("text"))).where("_profile.kept").drop("_profile")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier, fitted on this stage's input, scores as poor."""
    bound_batches(spark)
    features = stored(docs.select("doc_id", text_features(F.col("text")).alias("features")), "text_features")
    model = fit_quality(features, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score_texts(model, F.col("text"), features_of) >= KEPT_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Documents without an id are compared like any other; one of them stays if
    its group has no document with an id. Of rows with the same id and text,
    one stays. Rows with the same id but different texts are parts of one
    document and stay or go together.
    """
    bound_batches(spark)
    # A missing id is replaced by one from the text, above the ids in use so that documents with an id come first.
    stand_in = F.xxhash64("text").bitwiseAND(F.lit(NO_ID - 1)) + F.lit(NO_ID)
    named = docs.withColumn("_id", F.coalesce("doc_id", stand_in))
    first = near_duplicates(named.select(F.col("_id").alias("doc_id"), "text")).where("doc_id = component_id")
    kept = named.join(first.select(F.col("doc_id").alias("_id")).distinct(), "_id", "left_semi")
    return kept.dropDuplicates(["_id", "text"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occur in an earlier document or earlier in the same one."""
    bound_batches(spark)
    left = remove_repeats(docs).drop("n_words", "n_removed")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every document, or piece of a long one, its place in a training sequence."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables, storing each stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
