import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hexlore.functions.h3cells import h3_cell
from hexlore.operators import silver as S
from hexlore.plans import jobs
from hexlore.plans.statements import ORACLES
from hexlore.sources import feeds

INF = float("inf")


def test_valid_point_rules(spark):
    pts = [(1, 10.0, 20.0), (2, None, 1.0), (3, math.nan, 1.0), (4, INF, 1.0), (5, 91.0, 0.0),
           (6, 0.0, -181.0), (7, 0.0, 0.0), (8, 90.0, 0.0), (9, -90.0, 180.0), (10, 1.0, None)]
    df = spark.createDataFrame(pts, "obs_id int, latitude double, longitude double").withColumn("highway", F.lit(None).cast("string"))
    kept = {r.obs_id for r in S.silver_rows(df).collect()}
    assert kept == {1, 7, 8, 9}
    reasons = {r.obs_id: r.reason for r in S.rejected_rows(df).collect()}
    assert reasons == {2: "missing", 10: "missing", 3: "not_finite", 4: "not_finite", 5: "out_of_range", 6: "out_of_range"}


def test_antimeridian_same_cell(spark):
    df = spark.createDataFrame([(10.0, 180.0), (10.0, -180.0)], "la double, lo double")
    a, b = [r.c for r in df.select(h3_cell(F.col("la"), F.col("lo")).alias("c")).collect()]
    assert a == b and len(a) == 15


def test_known_cells(spark):
    # Published example points and their cells.
    cases = [(37.3615593, -122.0553238, 5, "85283473fffffff"),
             (37.775938728915946, -122.41795063018799, 9, "8928308280fffff"),
             (40.689167, -74.044444, 10, "8a2a1072b59ffff")]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in cases], "la double, lo double")
    for (la, lo, res, want) in cases:
        got = df.where((F.col("la") == la)).select(h3_cell(F.col("la"), F.col("lo"), res).alias("c")).first().c
        assert got == want


def test_coordinate_text(spark):
    texts = [" 47.05 ", "47,05", "47.05N", "n/a", "", None, "-12.5", "+3", "47.05198123456789", "1e3", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "lat string")
    got = [r.v for r in df.select(feeds.coordinate_value(F.col("lat"), df.schema["lat"].dataType).alias("v")).collect()]
    assert got == [47.05, None, None, None, None, None, -12.5, 3.0, 47.05198123456789, None, 0.5]


def test_missing_columns_fail(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "latitude double, lon double")
    with pytest.raises(feeds.FeedSchemaError):
        S.silver_rows(df)
    with pytest.raises(ValueError):
        S.silver_rows(df.withColumn("highway", F.lit("x")), res=16)


def test_silver_keeps_every_valid_row(spark, odd):
    silver = jobs.build_silver(spark, odd)
    rejected = jobs.rejected_points(spark, odd)
    bronze = spark.read.parquet(f"{odd}/observations.parquet")
    assert silver.count() + rejected.count() == bronze.count()
    assert silver.where("h3_index is null").count() == 0
    assert silver.columns == jobs.OBS_COLUMNS + ["h3_index"]
    assert silver.exceptAll(S.silver_rows(bronze).select(*silver.columns)).count() == 0


def _duck(path, sql):
    con = duckdb.connect()
    for t in ("observations", "survey_points", "questions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetch_df()


def _rows(frame, columns):
    out = []
    for rec in frame[columns].itertuples(index=False):
        out.append(tuple(None if pd.isna(v) else (round(float(v), 9) if isinstance(v, float) else str(v))
                         for v in rec))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_oracles(spark, odd, name):
    want = _duck(odd, ORACLES[name])
    got = getattr(jobs, name)(spark, odd).toPandas()
    assert len(got) == len(want)
    columns = [c for c in got.columns if got[c].dtype != object or c in ("normalized_text", "highway", "lighting")]
    columns = [c for c in columns if "_at" not in c]
    assert _rows(got, columns) == _rows(want, columns)


def test_merge_feed_schemas(spark, odd):
    merged = jobs.merge_feed_schemas(spark, odd)
    assert merged.columns[:15] == jobs.OBS_COLUMNS
    assert merged.columns[15:] == ["point_id", "surveyed_at", "lat", "lon", "noise_db", "surveyor", "remarks"]
    assert dict(merged.dtypes)["lat"] == "string"
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,)], "x bigint")
    with pytest.raises(TypeError):
        feeds.merge_feeds(a, b)
