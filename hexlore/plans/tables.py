"""Locating the input tables and the derived tables every job builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlore.functions import encoder as E
from hexlore.operators import silver as S
from hexlore.sources import feeds


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str, lineage: bool = False) -> DataFrame:
    return feeds.read_feed(spark, table_path(tables_dir, name), lineage)


def observations(spark, tables_dir, lineage: bool = False) -> DataFrame:
    return read(spark, tables_dir, "observations", lineage)


def survey_points(spark, tables_dir) -> DataFrame:
    return read(spark, tables_dir, "survey_points")


def questions(spark, tables_dir) -> DataFrame:
    return read(spark, tables_dir, "questions")


def silver(spark, tables_dir) -> DataFrame:
    """Silver rows of the observation feed, derived on the fly."""
    return S.silver_rows(observations(spark, tables_dir))


def survey_silver(spark, tables_dir) -> DataFrame:
    return S.silver_rows(survey_points(spark, tables_dir))


def question_vectors(spark, tables_dir) -> DataFrame:
    q = questions(spark, tables_dir)
    return q.select("query_id", "query_text", E.hashing_vector(F.col("query_text")).alias("embedding"))
