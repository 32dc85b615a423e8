"""Model-training tables built on the per-lap race state.

``training_base`` joins the state to race metadata and adds raw deltas once;
every side table, split and sequence job reads that one base. The state is
already hash partitioned by ``race_id``, so the per-car windows here reuse
its partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.frames import attach_row, numbered, safe_std
from stintwise.functions.parsing import date_or_null
from stintwise.functions.stats import exact_percentiles
from stintwise.operators.bias import circuit_type

TRAINING_COLUMNS = ["race_id", "driver_id", "lap_number", "year", "circuit_ref", "race_name",
                    "lap_time_ms", "gap_to_car_ahead_ms", "lap_time_delta", "gap_delta",
                    "compound_SOFT", "compound_MEDIUM", "compound_HARD"]

# The nine per-lap sequence features, in order.
SEQUENCE_FEATURES = ["lap_time_ms", "tire_age_laps", "gap_to_car_ahead_ms", "gap_to_leader_ms",
                     "position", "lap_time_delta", "compound_SOFT", "compound_MEDIUM",
                     "compound_HARD"]

# Features standardised before the sequence model.
STANDARDIZED_FEATURES = ["lap_time_ms", "tire_age_laps", "gap_to_car_ahead_ms",
                         "gap_to_leader_ms", "position", "lap_time_delta"]


def _car_order() -> Window:
    return Window.partitionBy("race_id", "driver_id").orderBy("lap_number")


def training_base(state: DataFrame, races: DataFrame,
                  compounds: Sequence[str] = ("SOFT", "MEDIUM", "HARD")) -> DataFrame:
    """State rows with race metadata, raw lap-time and gap deltas and compound flags.

    ``lap_time_delta`` and ``gap_delta`` are the change from the car's
    previous row (null on the first row or when either value is null);
    ``compound_<V>`` compares the compound exactly, without case folding.
    All state columns are kept for the models; ``TRAINING_COLUMNS`` is the
    published projection.
    """
    meta = races.select("race_id", F.col("season").alias("year"), "circuit_ref", "race_name")
    car = _car_order()
    rows = state.join(meta, "race_id")
    rows = (rows
            .withColumn("lap_time_ms", F.col("last_lap_time_ms"))
            .withColumn("gap_to_car_ahead_ms", F.col("gap_to_ahead") * 1000)
            .withColumn("gap_to_leader_ms", F.col("gap_to_leader") * 1000)
            .withColumn("lap_time_delta",
                        F.col("lap_time_ms") - F.lag("lap_time_ms").over(car))
            .withColumn("gap_delta",
                        F.col("gap_to_car_ahead_ms") - F.lag("gap_to_car_ahead_ms").over(car)))
    for v in compounds:
        rows = rows.withColumn(f"compound_{v}",
                               F.coalesce((F.col("tire_compound") == v).cast("int"), F.lit(0)))
    return rows


def degradation_curves(base: DataFrame) -> DataFrame:
    """Lap-time change statistics by compound and tyre age over all races."""
    return (base.where(F.col("tire_compound").isNotNull() & F.col("tire_age_laps").isNotNull())
            .groupBy("tire_compound", "tire_age_laps")
            .agg(F.avg("lap_time_delta").alias("deg_mean_ms"),
                 F.stddev_samp("lap_time_delta").alias("deg_std_ms"),
                 F.count("lap_time_delta").alias("sample_count")))


def undercut_windows(base: DataFrame) -> DataFrame:
    """For each logged stop lap: position then, two rows later, and places gained."""
    car = _car_order()
    return (base.withColumn("position_after", F.lead("position", 2).over(car))
            .where(F.col("pit_stop_flag") == 1)
            .select("race_id", "driver_id", "lap_number", "position", "position_after",
                    (F.col("position") - F.col("position_after")).alias("position_gain")))


def context_features(base: DataFrame) -> DataFrame:
    """Degradation rate, gap trend, undercut success, safety-car likelihood, baselines.

    The circuit baseline is an exact median over all of a circuit's laps, a
    group that grows with every season, so it uses the bounded-memory exact
    quantile operator rather than a buffered percentile.
    """
    car = _car_order()
    race = Window.partitionBy("race_id")
    lap = Window.partitionBy("race_id", "lap_number")
    gains = undercut_windows(base).select(
        "race_id", "driver_id", "lap_number",
        F.when(F.col("position_gain") > 0, 1).otherwise(0).alias("undercut_success"))
    rows = (base
            .withColumn("_lap_med", F.median("lap_time_ms").over(lap))
            .withColumn("_race_med", F.median("lap_time_ms").over(race))
            .withColumn("_sc", F.coalesce((F.col("_lap_med") > 1.2 * F.col("_race_med"))
                                          .cast("int"), F.lit(0)))
            .withColumn("gap_trend", F.avg("gap_delta").over(car.rowsBetween(-2, 0))))
    circuit = rows.groupBy("circuit_ref").agg(
        F.try_divide(F.sum("_sc"), F.count(F.lit(1))).alias("sc_prob"))
    baseline = exact_percentiles(rows, "lap_time_ms", [0.5], by=["circuit_ref"],
                                 names=["circuit_baseline_ms"]).drop("n")
    age = F.col("tire_age_laps")
    # Both statistics frames have one row per circuit (a fixed dimension) and
    # are broadcast, so a busy circuit never lands in one join task.
    return (rows.join(F.broadcast(circuit), "circuit_ref", "left")
            .join(F.broadcast(baseline), "circuit_ref", "left")
            .join(gains, ["race_id", "driver_id", "lap_number"], "left")
            .select("race_id", "driver_id", "lap_number",
                    F.when(age != 0, F.col("lap_time_delta") / age).alias("deg_rate"),
                    "gap_trend", "undercut_success", "sc_prob", "circuit_baseline_ms",
                    (F.col("lap_time_ms") - F.col("circuit_baseline_ms"))
                    .alias("weather_delta_ms")))


def circuit_codes(base: DataFrame) -> DataFrame:
    """Zero-based code of each circuit among the sorted distinct circuits (small list)."""
    return (base.select("circuit_ref").where(F.col("circuit_ref").isNotNull()).distinct()
            .withColumn("circuit_id_enc",
                        (F.row_number().over(Window.orderBy("circuit_ref")) - 1).cast("int")))


def lap_sequences(base: DataFrame, history: int = 10) -> DataFrame:
    """Ten-lap histories of nine features, three static features and the pit label."""
    car = _car_order()
    frame = car.rowsBetween(-history, -1)
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in SEQUENCE_FEATURES])
    # The few codes are broadcast, so laps stay where they are, race by race.
    rows = (base.join(F.broadcast(circuit_codes(base)), "circuit_ref", "left")
            .withColumn("_f", feats)
            .withColumn("history", F.collect_list("_f").over(frame))
            .where(F.size("history") == history))
    static = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                       for c in ["circuit_id_enc", "year", "lap_number"]])
    return rows.select("race_id", "driver_id", "lap_number", "history",
                       static.alias("static"),
                       F.coalesce(F.col("pit_stop_flag"), F.lit(0)).cast("int").alias("label"))


def latest_season_holdout(base: DataFrame) -> DataFrame:
    """``split`` is 'eval' on the latest year present and 'train' before it."""
    latest = base.agg(F.max("year").alias("_latest"))
    return (attach_row(base, latest)
            .withColumn("split", F.when(F.col("year") == F.col("_latest"), F.lit("eval"))
                        .otherwise(F.lit("train")))
            .drop("_latest"))


def standardization_stats(base: DataFrame, features: Sequence[str] = STANDARDIZED_FEATURES,
                          fit_split: str = "train") -> DataFrame:
    """One row of means and sample stds over the fit rows (std 0 or null becomes 1)."""
    fit = latest_season_holdout(base).where(F.col("split") == fit_split)
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"_{c}_std")]
    stats = fit.agg(*aggs)
    return stats.select(*[F.col(f"{c}_mean") for c in features],
                        *[safe_std(F.col(f"_{c}_std")).alias(f"{c}_std") for c in features])


def apply_standardization(df: DataFrame, stats: DataFrame,
                          features: Sequence[str] = STANDARDIZED_FEATURES) -> DataFrame:
    """Z-scores with a stored statistics row; absent features score 0."""
    joined = attach_row(df, stats)
    cols = []
    for c in features:
        if c in df.columns:
            z = (F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_std")
        else:
            z = F.lit(0.0)
        cols.append(z.alias(f"{c}_z"))
    return joined.select(*[c for c in df.columns], *cols)


def feature_standardize(base: DataFrame) -> DataFrame:
    """Sequence features standardised with statistics of the training seasons."""
    z = apply_standardization(base, standardization_stats(base))
    return z.select("race_id", "driver_id", "lap_number",
                    *[f"{c}_z" for c in STANDARDIZED_FEATURES])


def hash_unit(seed: int, *cols: str) -> F.Column:
    """A uniform number in [0, 1) from the seed and key columns only."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def random_split(base: DataFrame, seed: int,
                 fractions: Sequence[float] = (0.7, 0.1, 0.2)) -> DataFrame:
    """Seeded split by key hash: the same seed gives the same rows whatever the layout."""
    u = hash_unit(seed, "race_id", "driver_id", "lap_number")
    a, b = fractions[0], fractions[0] + fractions[1]
    split = F.when(u < a, "train").when(u < b, "val").otherwise("test")
    return base.select("race_id", "driver_id", "lap_number", split.alias("split"))


def season_split(features: DataFrame, train_end: int, val_end: int) -> DataFrame:
    """'train' up to ``train_end``, 'val' up to ``val_end``, else 'test'."""
    s = F.col("season")
    split = F.when(s <= train_end, "train").when(s <= val_end, "val").otherwise("test")
    return features.select("race_id", "driver_id", "season", split.alias("split"))


def date_split_rows(base: DataFrame, races: DataFrame, train_end: str, val_end: str) -> DataFrame:
    """Training rows with their race date and ``split`` (null where the date is unparseable)."""
    dated = base.join(races.select("race_id", date_or_null("race_date").alias("race_date")),
                      "race_id", "left")
    d = F.col("race_date")
    split = (F.when(d.isNull(), F.lit(None))
             .when(d <= F.to_date(F.lit(train_end)), "train")
             .when(d <= F.to_date(F.lit(val_end)), "val").otherwise("test"))
    return dated.withColumn("split", split)


def date_split(base: DataFrame, races: DataFrame, train_end: str, val_end: str) -> DataFrame:
    """Per split: rows, races, date bounds, completeness and the undated count."""
    rows = date_split_rows(base, races, train_end, val_end)
    undated = rows.agg(F.count_if(F.col("split").isNull()).alias("undated"))
    per = (rows.where(F.col("split").isNotNull()).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("race_id").alias("races"),
        F.min("race_date").alias("min_date"), F.max("race_date").alias("max_date"),
        (100.0 * F.count("lap_time_ms") / F.count(F.lit(1))).alias("completeness_pct")))
    return (attach_row(per, undated)
            .withColumn("complete", F.col("completeness_pct") > 95)
            .select("split", "rows", "races", "min_date", "max_date", "completeness_pct",
                    "complete", "undated"))


def stratified_split(races: DataFrame, fractions: Sequence[float], seed: int) -> DataFrame:
    """Races split into train, val and test in proportion within each circuit type.

    Races of a stratum are numbered by a seeded hash of ``race_id``; the first go to train
    and the last to test. The bounds are rounded, so each split is within one race of its
    fraction.
    """
    if len(fractions) != 3 or abs(sum(fractions) - 1) > 1e-9:
        raise ValueError("fractions of train, val and test must add up to 1")
    rows = races.select("race_id", circuit_type("circuit_ref").alias("stratum")).distinct().withColumn(
        "_unit", hash_unit(seed, "race_id"))
    placed = numbered(rows, ["stratum"], F.floor(F.col("_unit") * 64), ["_unit", "race_id"])
    first, second = (F.round(F.col("total") * F.lit(float(share)))
                     for share in (fractions[0], 1 - fractions[2]))
    return placed.select("race_id", "stratum", F.when(F.col("number") <= first, "train")
                         .when(F.col("number") <= second, "val").otherwise("test").alias("split"))


def training_shards(base: DataFrame, shards: int) -> DataFrame:
    """Contiguous chronological race ranges of equal size, remainder to the first shards."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    races = base.select("race_id", F.col("year").alias("season"), "round").distinct()
    placed = numbered(races, [], F.col("season"), ["round", "race_id"])
    size, more = F.expr(f"total div {shards}"), F.col("total") % shards
    at = F.col("number") - 1
    in_large = at < more * (size + 1)
    shard = F.when(in_large, at / (size + 1)).otherwise(
        more + (at - more * (size + 1)) / F.greatest(size, F.lit(1)))
    return placed.select("race_id", "season", "round", F.floor(shard).cast("int").alias("shard"))


def training_readiness(races: DataFrame, lap_timings: DataFrame, pit_stops: DataFrame,
                       car_samples: DataFrame | None, min_races: int = 500) -> DataFrame:
    """Counts of the training inputs and whether there are enough races and some laps."""
    counts = [races.agg(F.countDistinct("race_id").alias("races")),
              lap_timings.agg(F.count(F.lit(1)).alias("laps")),
              pit_stops.agg(F.count(F.lit(1)).alias("stops"))]
    if car_samples is not None:
        counts.append(car_samples.agg(F.count(F.lit(1)).alias("telemetry_rows")))
    row = counts[0]
    for c in counts[1:]:
        row = attach_row(row, c)
    if car_samples is None:
        row = row.withColumn("telemetry_rows", F.lit(0).cast("bigint"))
    return row.select("races", "laps", "stops", "telemetry_rows",
                      ((F.col("races") >= min_races) & (F.col("laps") > 0)).alias("passed"))


def dataset_manifest(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, number of columns and sorted seasons of each dataset, which has a ``season``."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("rows"), F.sort_array(F.collect_set("season")).alias("seasons"))
        .select(F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).alias("columns"),
                "seasons") for name, df in datasets.items()])
