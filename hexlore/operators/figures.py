"""Questions answered with measured figures of the road class and the area that they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlore.operators.addresses import LIGHTING, named_areas, phrase, questions_naming

SUMS = ("rows", "safety", "scored", "unlit", "rated")


def area_figures(named: DataFrame, observations: DataFrame) -> DataFrame:
    """Sums of Silver rows by ``area`` and ``road_class``; the class '' stands for all rows of an area.

    ``named`` has areas and their cells. Rows are summed by cell and road class
    first, so busy cells are not copied to every area that holds them.
    """
    seen = observations.groupBy("h3_index", phrase(F.col("highway")).alias("road_class")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("safety_score").cast("double")).alias("safety"), F.count("safety_score").alias("scored"),
        F.count_if(F.col("lighting") == "unlit").alias("unlit"), F.count_if(F.col("lighting").isin(*LIGHTING)).alias("rated"))
    cells = named.where("h3_index is not null").select("area", "h3_index").distinct()
    totals = [F.sum(name).alias(name) for name in SUMS]
    by_class = cells.join(seen, "h3_index").groupBy("area", "road_class").agg(*totals)
    overall = by_class.groupBy("area").agg(*totals).withColumn("road_class", F.lit(""))
    return by_class.where("road_class != ''").unionByName(overall)


def answers_with_figures(questions: DataFrame, addresses: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row for each question, area and road class that it names, with figures of that class in that area.

    ``addresses`` has ``h3_index``. Names match as whole words, whatever their
    case and punctuation; a road class may stand in the plural. Road classes
    are those of ``bronze``, the raw feed, and figures those of ``silver``. A
    question that names an area but no road class gets the figures of all rows,
    under the class ''; one that names no area gets no row.
    """
    named = named_areas(addresses)
    asked = questions_naming(questions.select("query_id", "query_text"), named.select("area").distinct())
    classes = bronze.select(phrase(F.col("highway")).alias("road_class")).distinct().where("road_class != ''")
    forms = classes.select("road_class", F.explode(F.array("road_class", F.concat("road_class", F.lit("s")))).alias("form"))
    about = questions_naming(questions.select("query_id", "query_text"), forms.select("form").distinct(), "form")
    about = about.join(forms, "form").select("query_id", "road_class").distinct()
    wanted = asked.join(about, "query_id", "left").select("query_id", "area", F.coalesce("road_class", F.lit("")).alias("road_class"))
    return wanted.join(area_figures(named, silver), ["area", "road_class"], "left").select(
        "query_id", "area", "road_class", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.try_divide("safety", "scored").alias("avg_safety"), F.try_divide("unlit", "rated").alias("unlit_share"))
