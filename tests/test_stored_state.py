"""Tables that outlive a run: reloads, restarts and road classes as delivered."""
import datetime as dt

from pyspark.sql import functions as F
from hexlore.operators import search as SR
from hexlore.operators import silver as S
from hexlore.session import fresh_folder

FEED = "obs_id long, batch_id int, ingested_at timestamp, captured_at timestamp, latitude double, longitude double, highway string"
DAY = dt.datetime(2026, 3, 1)


def _feed(spark, rows):
    return spark.createDataFrame([(i, batch, DAY, DAY, lat, lon, road) for i, (batch, lat, lon, road) in enumerate(rows)], FEED)


def test_road_classes_are_kept_as_delivered(spark):
    roads = ["", None, " footway", "cycleway ", "PRIMARY", "primary", "\"", "\"a", "a/b=c%"]
    bronze = _feed(spark, [(1, 47.05, 8.3, road) for road in roads])
    S.build_silver(spark, bronze, "roads_as_delivered", fresh_folder(spark, "roads"))
    got = [r.highway for r in S.read_table(spark, "roads_as_delivered").orderBy("obs_id").collect()]
    assert got == roads


def test_repeated_query_ids_and_null_vectors(spark):
    stored = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(6)], "sid long, s array<double>")
    queries = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0])], "qid long, q array<double>")
    for block in (2, 100):
        hits = SR.nearest(queries, stored, 3, qid="qid", qvec="q", sid="sid", svec="s", block=block).collect()
        assert sorted((r["rank"], r.sid) for r in hits) == [(1, 0), (1, 5), (2, 1), (2, 4), (3, 2), (3, 3)]
    nothing = queries.withColumn("q", F.lit(None).cast("array<double>"))
    hits = SR.all_distances(nothing, stored, qid="qid", qvec="q", sid="sid", svec="s").collect()
    assert len(hits) == 12 and all(r.distance is None for r in hits)


def test_road_class_filters_read_their_partition_only(spark):
    S.build_silver(spark, _feed(spark, [(1, 47.05, 8.3, road) for road in ("a", "b", "", None)]), "roads_filtered", fresh_folder(spark, "roads"))
    for road in ("a", ""):
        rows = S.read_table(spark, "roads_filtered").where(F.col("highway") == road)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 1 and "PartitionFilters: []" not in plan and "highway" in plan.split("PartitionFilters")[1]
