import datetime
from decimal import Decimal

from hexlore.functions import text as X
from hexlore.operators import gold as G

SCHEMA = ("obs_id bigint, captured_at timestamp, latitude double, longitude double, highway string, "
          "safety_score decimal(10,2), lighting string, scores struct<safe:double,lively:double>, "
          "tags array<string>, note string, h3_index string")


def test_sentence_rendering(spark):
    ts = datetime.datetime(2026, 3, 4, 1, 29, 13, 136500, tzinfo=datetime.timezone.utc)
    rows = [(7, ts, 1.0, 2.0, "cycleway", Decimal("4.50"), "", (0.4345, 0.0001), ["a", None, "b"], None, "88aa"),
            (8, None, 1.0, 2.0, None, None, None, None, [], None, "88bb")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.obs_id: r.descriptive_text for r in G.with_sentences(df).collect()}
    assert got[7] == ("Within geographic sector code 88aa the infrastructure classification is a cycleway "
                      ". Descriptive metadata indicates: 7, 2026-03-04 01:29:13.1365, 4.50, , "
                      '{"safe":0.4345,"lively":1.0E-4}, a, b')
    assert got[8] == ("Within geographic sector code 88bb the infrastructure classification is a "
                      ". Descriptive metadata indicates: 8")


def test_attribute_columns_skip_coordinates_and_lineage(spark):
    df = spark.createDataFrame([], SCHEMA + ", run_id int, source_row bigint, Latitude double")
    assert X.attribute_columns(df.schema) == ["obs_id", "captured_at", "safety_score", "lighting", "scores",
                                              "tags", "note", "Latitude"]


def test_narrative_keeps_every_sentence(spark):
    rows = [(i % 3, None, 1.0, 2.0, "x", None, None, None, None, None, "88cc") for i in range(7)]
    df = spark.createDataFrame(rows, SCHEMA)
    nar = G.build_gold(df).first()
    parts = nar.sector_narrative.split(X.NARRATIVE_SEPARATOR)
    assert len(parts) == 7
    assert sorted(parts) == sorted(r.descriptive_text for r in G.with_sentences(df).collect())
    assert len(nar.vector_embedding) == 384


def test_normal_form(spark):
    from pyspark.sql import functions as F
    texts = ["  Where\tIS  the Park? ", "where is the park?", " ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(X.normal_form(F.col("t")).alias("n")).collect()]
    assert got == ["where is the park?", "where is the park?", "", None]
