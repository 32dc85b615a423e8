"""Championship tables after every race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.operators.results import result_driver_ids


def championship_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points, wins and places of drivers and constructors after each race with results.

    Every series and season is a championship of its own. A competitor stands in the table
    from its first result on: its total after a result holds for that race and the races up
    to its next result. Competitors with equal points and wins share a place.
    """
    title = ["series", "season"]
    scored = (result_driver_ids(results.distinct())
              .select("race_id", "driver_id", "constructor_ref", "points", "position")
              .join(races.select("race_id", *title, "round"), "race_id"))
    held = scored.select("race_id", *title, "round").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy(*title).orderBy("round", "race_id")))
    results_of = scored.select("race_id", "points", "position", F.inline(F.array(
        F.struct(F.lit("driver").alias("kind"), F.col("driver_id").alias("competitor")),
        F.struct(F.lit("constructor").alias("kind"), F.col("constructor_ref").alias("competitor")))))
    gained = (results_of.where(F.col("competitor").isNotNull())
              .groupBy("race_id", "kind", "competitor")
              .agg(F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
              .join(held, "race_id"))
    career = Window.partitionBy(*title, "kind", "competitor").orderBy("number")
    last = held.groupBy(*title).agg(F.max("number").alias("last"))
    totals = (gained.join(last, title)
              .withColumn("until", F.coalesce(F.lead("number").over(career) - 1, "last"))
              .withColumn("points", F.sum("points").over(career))
              .withColumn("wins", F.sum("wins").over(career))
              # The totals come first: explode in the same select would repeat their rows.
              .select(*title, "kind", "competitor", "points", "wins",
                      F.explode(F.sequence("number", "until")).alias("number")))
    table = Window.partitionBy("race_id", "kind").orderBy(F.desc("points"), F.desc("wins"))
    return totals.join(held, [*title, "number"]).select(
        "race_id", *title, "round", "kind", "competitor", "points", "wins",
        F.rank().over(table).alias("place"))
