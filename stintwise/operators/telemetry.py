"""Car telemetry: per-lap summaries and gap filling.

Telemetry is the largest input. Repeated deliveries are exact copies, and
copies agree on ``(race_id, session_type, driver, sample_ts)``. The per-lap
summary hashes samples once by the lap key ``(race_id, session_type, driver,
lap_number)``: copies of a sample share its lap, so deduplication and the
per-lap aggregate both run on that one shuffle. A lap of one car is a few
hundred samples, so even a car whose feed is delivered many times is spread
over its many laps rather than concentrated in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.frames import spread, spread_parts

SAMPLE_KEY = ["race_id", "session_type", "driver", "sample_ts"]
LAP_GROUP = ["race_id", "session_type", "driver", "lap_number"]


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Telemetry with repeated deliveries removed (one row per sample)."""
    return samples.dropDuplicates(SAMPLE_KEY + ["lap_number"])


def lap_summary_aggregates() -> list:
    brake = F.col("brake").cast("int")
    return [
        F.count(F.lit(1)).alias("samples"),
        F.avg("throttle").alias("mean_throttle"),
        F.stddev_samp("throttle").alias("std_throttle"),
        F.avg(brake).alias("mean_brake"),
        F.stddev_samp(brake).alias("std_brake"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
        F.count_if(F.col("brake")).alias("brake_count"),
        F.avg("drs").alias("mean_drs"),
    ]


def telemetry_lap_summary(samples: DataFrame, with_season: bool = False,
                          partition_by: list | None = None) -> DataFrame:
    """Per car, session and lap: throttle, brake, speed and DRS statistics.

    Repeated deliveries count once; samples without a lap number are left
    out. Sample standard deviations are null for a single sample. Readings
    are summarised as recorded, out-of-range values included.
    ``partition_by`` (columns or expressions, a subset of the lap key) sets
    the one shuffle; callers that join the summary on a coarser key pass that
    key so the join needs no further exchange.
    """
    group = LAP_GROUP + (["season"] if with_season else [])
    keys = partition_by if partition_by is not None else LAP_GROUP
    return (spread(samples.where(F.col("lap_number").isNotNull()), *keys)
            .dropDuplicates(SAMPLE_KEY + ["lap_number"])
            .groupBy(*group)
            .agg(*lap_summary_aggregates()))


def lap_gear_changes(samples: DataFrame) -> DataFrame:
    """Samples, gear changes and brake applications per car, session and lap.

    Samples are compared with the one before in the same lap, in order of ``sample_ts``. The
    first of a lap has none before it, so a brake held over the line counts once.
    """
    before = Window.partitionBy(*LAP_GROUP).orderBy("sample_ts")
    return (spread(samples.where(F.col("lap_number").isNotNull()), *LAP_GROUP)
            .dropDuplicates(SAMPLE_KEY + ["lap_number"])
            .withColumn("_shifted", F.col("n_gear") != F.lag("n_gear").over(before))
            .withColumn("_pressed", F.col("brake") & ~F.lag("brake").over(before))
            .groupBy(*LAP_GROUP).agg(F.count("*").alias("samples"),
                                     F.count_if("_shifted").alias("gear_changes"),
                                     F.count_if("_pressed").alias("brake_applications"),
                                     F.stddev_samp("throttle").alias("std_throttle")))


def interpolate_gaps(samples: DataFrame, column: str = "speed", limit: int = 10,
                     bucket_minutes: int = 10) -> DataFrame:
    """Fill short runs of missing values in a car's trace by a straight line.

    Within each car and session, samples are ordered by time. A gap is a
    maximal run of nulls with a value on both sides; runs of at most
    ``limit`` samples are filled in equal steps by sample position, longer
    runs and runs at either end stay null.

    A trace is never gathered in one task: samples are hashed by car and a
    fixed time bucket (one shuffle for deduplication and the in-bucket
    windows), and a small per-bucket summary (row count, first and last known
    value) carries positions and neighbours across bucket edges.
    """
    car = ["race_id", "session_type", "driver"]
    width = int(bucket_minutes) * 60 * 1_000_000
    parts = spread_parts(samples)
    keyed = (samples.withColumn("_b", F.floor(F.unix_micros("sample_ts") / width))
             .repartition(parts, *car, "_b")
             .dropDuplicates(SAMPLE_KEY + ["lap_number", "_b"])
             .select(*car, "_b", "sample_ts", F.col(column).alias("_v")))
    known = F.col("_v").isNotNull()
    local = Window.partitionBy(*car, "_b").orderBy("sample_ts")
    grow = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    back = Window.partitionBy(*car, "_b").orderBy(F.col("sample_ts").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (keyed.withColumn("_rn", F.row_number().over(local))
            .withColumn("_p", F.last(F.when(known, F.struct(F.col("_rn").alias("rn"),
                                                            F.col("_v").alias("v"))), True)
                        .over(grow))
            .withColumn("_q", F.last(F.when(known, F.struct(F.col("_rn").alias("rn"),
                                                            F.col("_v").alias("v"))), True)
                        .over(back)))
    # One row per bucket: its size and its first and last known samples.
    edge = F.struct(F.col("_rn").alias("rn"), F.col("_v").alias("v"))
    buckets = rows.groupBy(*car, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.when(known, edge), F.when(known, F.col("_rn"))).alias("_first"),
        F.max_by(F.when(known, edge), F.when(known, F.col("_rn"))).alias("_last"))
    order = Window.partitionBy(*car).orderBy("_b")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*car).orderBy(F.col("_b").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0))

    def glob(e, off):
        return F.when(e.isNotNull(), F.struct((e["rn"] + off).alias("rn"), e["v"].alias("v")))

    stitched = (buckets.withColumn("_off", offset)
                .withColumn("_gfirst", glob(F.col("_first"), F.col("_off")))
                .withColumn("_glast", glob(F.col("_last"), F.col("_off")))
                .withColumn("_prev_b", F.last("_glast", True).over(before))
                .withColumn("_next_b", F.last("_gfirst", True).over(after))
                .select(*car, "_b", "_off", "_prev_b", "_next_b"))
    # Dealt like the samples, so that those stay where they are.
    joined = rows.join(stitched.repartition(parts, *car, "_b"), car + ["_b"])
    grn = F.col("_off") + F.col("_rn")
    prev = F.coalesce(glob(F.col("_p"), F.col("_off")), F.col("_prev_b"))
    nxt = F.coalesce(glob(F.col("_q"), F.col("_off")), F.col("_next_b"))
    span = nxt["rn"] - prev["rn"]
    fill = F.when(~known & prev.isNotNull() & nxt.isNotNull() & (span - 1 <= limit),
                  prev["v"] + (nxt["v"] - prev["v"]) * (grn - prev["rn"]) / span)
    return joined.select(
        *car, "sample_ts",
        F.col("_v").alias(column),
        F.coalesce(F.col("_v"), fill).alias(f"{column}_filled"),
        (~known & fill.isNotNull()).alias("filled"),
    )
