"""How large tables and training rows are dealt out."""

from pyspark.sql import functions as F

from stintwise.functions.frames import boosting_rows, spread
from stintwise.operators import telemetry


def test_boosted_models_share_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 2_000_000, 1, 40)
    assert boosting_rows(rows).rdd.getNumPartitions() == min(cores, 40)
    assert boosting_rows(rows, 2).rdd.getNumPartitions() == max(min(cores, 80) // 2, 1)
    assert boosting_rows(spark.range(0, 100, 1, 40)).rdd.getNumPartitions() == 1


def test_partitions_grow_with_the_table(spark):
    parts = [spread(spark.range(0, 100, 1, n), "id").rdd.getNumPartitions() for n in (2, 20)]
    assert parts[1] == 10 * parts[0]


def test_no_task_takes_a_growing_share_of_samples(spark):
    samples = spark.range(0, 4000, 1, 20).select(
        (F.col("id") % 3).alias("race_id"),
        F.when(F.col("id") % 2 == 0, "R").otherwise("Q").alias("session_type"),
        F.concat(F.lit("D"), F.col("id") % 20).alias("driver"),
        F.timestamp_seconds("id").alias("sample_ts"), (F.col("id") % 50).cast("int").alias("lap_number"),
        F.lit(200.0).alias("speed"), F.lit(50.0).alias("throttle"), F.lit(True).alias("brake"),
        F.lit(1).alias("drs"), F.lit(3).alias("n_gear"))
    for job in (telemetry.telemetry_lap_summary, telemetry.lap_gear_changes):
        assert job(samples).rdd.getNumPartitions() > 100
