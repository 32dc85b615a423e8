"""Data-quality checks, profiles and anomaly findings.

Every suite evaluates all of a table's rules in one aggregate (one scan per
table), then reshapes the single result row into one report row per rule.
Profiles unpivot columns into ``(column_name, value)`` pairs so that one
grouped aggregate covers every column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintwise.functions.constants import VALID_LAP_COMPOUNDS
from stintwise.functions.frames import attach_row, spread
from stintwise.functions.parsing import clock_seconds, date_or_null, lap_time_ms, timedelta_seconds
from stintwise.functions.stats import exact_percentiles

REPORT_SCHEMA = ("dataset string, check string, passed boolean, critical boolean, "
                 "failed_rows bigint, total_rows bigint, min_value double, max_value double")

# Telemetry plausibility bounds (inclusive): column, low, high.
TELEMETRY_RANGES = [("speed", 0.0, 400.0), ("throttle", 0.0, 100.0), ("n_gear", 0.0, 8.0),
                    ("rpm", 0.0, 20000.0)]
TELEMETRY_CHECKS = {"speed": "speed_range", "throttle": "throttle_range",
                    "n_gear": "gear_range", "rpm": "rpm_range"}


def _report_row(dataset: str, check: str, critical: bool, failed: Column, total: Column,
                lo: Column | None = None, hi: Column | None = None,
                passed: Column | None = None) -> Column:
    none = F.lit(None).cast("double")
    return F.struct(
        F.lit(dataset).alias("dataset"), F.lit(check).alias("check"),
        (passed if passed is not None else failed == 0).alias("passed"),
        F.lit(critical).alias("critical"),
        failed.cast("bigint").alias("failed_rows"), total.cast("bigint").alias("total_rows"),
        (lo if lo is not None else none).cast("double").alias("min_value"),
        (hi if hi is not None else none).cast("double").alias("max_value"))


class _Suite:
    """Collects the aggregate expressions of one table's rules, then the report rows."""

    def __init__(self, df: DataFrame, dataset: str):
        self.df, self.dataset = df, dataset
        self.aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
        self.rows: list[Column] = []

    def _name(self) -> str:
        return f"_a{len(self.aggs)}"

    def add(self, expr: Column) -> Column:
        name = self._name()
        self.aggs.append(expr.alias(name))
        return F.col(name)

    def columns_exist(self, required: Sequence[str], critical: bool = True):
        missing = len([c for c in required if c not in self.df.columns])
        self.rows.append(_report_row(self.dataset, "columns_exist", critical, F.lit(missing),
                                     F.col("_rows")))

    def not_null(self, check: str, column: str, critical: bool):
        if column not in self.df.columns:
            self.rows.append(_report_row(self.dataset, check, critical, F.col("_rows"),
                                         F.col("_rows"), passed=F.lit(False)))
            return
        failed = self.add(F.count_if(F.col(column).isNull()))
        self.rows.append(_report_row(self.dataset, check, critical, failed, F.col("_rows")))

    def in_range(self, check: str, value: Column | None, lo: float, hi: float):
        if value is None:
            self.rows.append(_report_row(self.dataset, check, False, F.lit(0), F.lit(0),
                                         passed=F.lit(False)))
            return
        v = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
        total = self.add(F.count(v))
        failed = self.add(F.count_if((v < lo) | (v > hi)))
        mn, mx = self.add(F.min(v)), self.add(F.max(v))
        self.rows.append(_report_row(self.dataset, check, False, failed, total, mn, mx,
                                     passed=(failed == 0) & (total > 0)))

    def custom(self, check: str, failed_expr: Column, critical: bool = False):
        failed = self.add(failed_expr)
        self.rows.append(_report_row(self.dataset, check, critical, failed, F.col("_rows")))

    def report(self) -> DataFrame:
        return self.df.agg(*self.aggs).select(F.inline(F.array(*self.rows)))


def _col(df: DataFrame, name: str) -> Column | None:
    return F.col(name) if name in df.columns else None


def _lap_suite(lap_timings: DataFrame) -> DataFrame:
    laps = _Suite(lap_timings, "laps")
    laps.columns_exist(["time", "driver_ref", "lap"])
    laps.not_null("driver_not_null", "driver_ref", True)
    t = _col(lap_timings, "time")
    laps.in_range("lap_time_range", None if t is None else lap_time_ms(t) / 1000.0, 60, 300)
    if "lap" in lap_timings.columns:
        laps.custom("lap_positive", F.count_if(F.col("lap") <= 0))
    else:
        laps.rows.append(_report_row("laps", "lap_positive", False, F.col("_rows"),
                                     F.col("_rows"), passed=F.lit(False)))
    return laps.report()


def _telemetry_suite(car_samples: DataFrame) -> DataFrame:
    tele = _Suite(car_samples, "telemetry")
    for column, lo, hi in TELEMETRY_RANGES:
        tele.in_range(TELEMETRY_CHECKS[column], _col(car_samples, column), lo, hi)
    return tele.report()


def _result_suite(results: DataFrame) -> DataFrame:
    res = _Suite(results, "results")
    res.in_range("position_range", _col(results, "position"), 1, 20)
    if not {"race_id", "position"} <= set(results.columns):
        res.rows.append(_report_row("results", "position_unique", False, F.col("_rows"),
                                    F.col("_rows"), passed=F.lit(False)))
        return res.report()
    repeats = (results.where(F.col("position").isNotNull())
               .groupBy("race_id", "position").count()
               .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("_dups")))
    rows_total = results.agg(F.count(F.lit(1)).alias("_n"))
    return res.report().unionByName(attach_row(repeats, rows_total).select(F.inline(F.array(
        _report_row("results", "position_unique", False, F.col("_dups"), F.col("_n"))))))


def _stop_suite(pit_stops: DataFrame) -> DataFrame:
    stops = _Suite(pit_stops, "pit_stops")
    d = _col(pit_stops, "duration")
    stops.in_range("duration_range", None if d is None else clock_seconds(d), 1.5, 60)
    stops.not_null("driver_not_null", "driver_ref", False)
    return stops.report()


SUITES = {"laps": _lap_suite, "telemetry": _telemetry_suite, "results": _result_suite,
          "pit_stops": _stop_suite}


def validation_suites(lap_timings: DataFrame | None, car_samples: DataFrame | None,
                      results: DataFrame | None, pit_stops: DataFrame | None) -> DataFrame:
    """The four raw-data suites: laps, telemetry, results and stops.

    Range checks count only non-null numeric values and fail (non-critical)
    when there are none. A missing column fails its check instead of
    raising. Only ``columns_exist`` and the lap ``driver_not_null`` are
    critical. A table given as None couldn't be read: one critical failure.
    """
    frames = dict(zip(SUITES, (lap_timings, car_samples, results, pit_stops)))
    parts = [SUITES[name](df) for name, df in frames.items() if df is not None]
    unread = [(name, "readable", False, True, 1, 0, None, None)
              for name, df in frames.items() if df is None]
    if unread:
        parts.append(SparkSession.active().createDataFrame(
            unread, "dataset string, check string, passed boolean, critical boolean, "
                    "failed_rows bigint, total_rows bigint, min_value double, max_value double"))
    return reduce(DataFrame.unionByName, parts)


def unexpected_values(df: DataFrame, allowed: Mapping[str, Sequence[str]],
                      examples: int = 5) -> DataFrame:
    """For each column of ``allowed``, how many non-null values aren't among its allowed ones.

    ``examples`` are the most frequent of them, ties in order of the value. Equal values are
    counted before anything else, so the work after the scan grows with the distinct values.
    A column that the table lacks has no rows and doesn't pass.
    """
    present = [c for c in allowed if c in df.columns]
    columns = df.sparkSession.createDataFrame([(c, c in present) for c in allowed],
                                              "column_name string, present boolean")
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                      (~F.col(c).cast("string").isin(*allowed[c])).alias("odd")) for c in present]
    # Without any of the columns there is nothing to count.
    none = "array<struct<column_name: string, value: string, odd: boolean>>"
    values = df.select(F.inline(F.array(*pairs) if pairs else F.lit(None).cast(none)))
    counted = values.where("value is not null").groupBy("column_name", "value", "odd").agg(
        F.count("*").alias("times"))
    totals = counted.groupBy("column_name").agg(
        F.sum("times").alias("total"), F.sum(F.when(F.col("odd"), F.col("times"))).alias("failed"),
        F.count_if("odd").alias("distinct"))
    order = Window.partitionBy("column_name").orderBy(F.desc("times"), "value")
    shown = counted.where("odd").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= examples).groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("shown"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return (columns.join(F.broadcast(totals), "column_name", "left")
            .join(F.broadcast(shown), "column_name", "left")
            .select("column_name", (F.col("present") & (number("failed") == 0)).alias("passed"),
                    number("failed").alias("failed_rows"), number("total").alias("total_rows"),
                    number("distinct").alias("distinct_values"),
                    F.coalesce(F.col("shown.value"), F.array().cast("array<string>"))
                    .alias("examples")))


def validation_status(report: DataFrame) -> int:
    """1 when any critical check failed, else 0 (one small row to the driver)."""
    row = report.agg(F.count_if(F.col("critical") & ~F.col("passed")).alias("n")).first()
    return 1 if row["n"] else 0


def _between(c: Column, lo: float, hi: float) -> Column:
    return c.isNotNull() & (c >= lo) & (c <= hi)


def _nonempty(c: Column, trim: bool = False) -> Column:
    v = F.trim(c) if trim else c
    return c.isNotNull() & (F.length(v) > 0)


def race_contract_failures(races: DataFrame) -> Column:
    return F.array_compact(F.array(
        F.when(~(F.col("race_id").isNotNull() & (F.col("race_id") > 0)), "race_id"),
        F.when(~_between(F.col("season"), 1950, 2024), "year"),
        F.when(~_between(F.col("round"), 1, 25), "round"),
        F.when(~_nonempty(F.col("circuit_ref"), True), "circuit_id"),
        F.when(~_nonempty(F.col("race_name"), True), "name"),
        F.when(~(F.col("race_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
                 & date_or_null("race_date").isNotNull()), "date")))


def driver_contract_failures(drivers: DataFrame, as_of_year: int = 2025) -> Column:
    dob = date_or_null("dob")
    ok_dob = (F.col("dob").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & dob.isNotNull()
              & _between(F.year(dob), 1900, as_of_year - 16))
    num = F.col("permanent_number")
    return F.array_compact(F.array(
        F.when(~_nonempty(F.col("driver_ref")), "driver_id"),
        F.when(~_nonempty(F.col("given_name")), "forename"),
        F.when(~_nonempty(F.col("family_name")), "surname"),
        F.when(~(num.isNull() | _between(num, 1, 99)), "driver_number"),
        F.when(~(F.col("code").isNull() | (F.length("code") == 3)), "code"),
        F.when(~F.coalesce(ok_dob, F.lit(False)), "dob"),
        F.when(F.col("nationality").isNull(), "nationality")))


def telemetry_contract_failures(samples: DataFrame) -> Column:
    return F.array_compact(F.array(
        F.when(F.col("race_id").isNull(), "race_id"),
        F.when(F.col("driver").isNull(), "driver_id"),
        F.when(F.col("sample_ts").isNull(), "timestamp"),
        F.when(~(F.col("lap_number").isNotNull() & (F.col("lap_number") >= 1)), "lap"),
        F.when(~_between(F.col("speed"), 0, 400), "speed"),
        F.when(~_between(F.col("throttle"), 0, 1), "throttle"),
        F.when(F.col("brake").isNull(), "brake"),
        F.when(~_between(F.col("n_gear"), -1, 8), "gear"),
        F.when(~_between(F.col("rpm"), 0, 20000), "rpm")))


CONTRACT_COLUMNS = {
    "race": ["race_id", "season", "round", "circuit_ref", "race_name", "race_date",
             "start_time", "url"],
    "driver": ["driver_ref", "given_name", "family_name", "permanent_number", "code", "dob",
               "nationality", "url"],
    "telemetry": ["race_id", "driver", "sample_ts", "lap_number", "speed", "throttle", "brake",
                  "n_gear", "rpm"],
}


def checked_records(df: DataFrame, contract: str) -> DataFrame:
    """Contract columns of every row plus ``failures``, the list of broken rules.

    A missing required column raises, as the contract cannot be checked.
    """
    missing = [c for c in CONTRACT_COLUMNS[contract] if c not in df.columns]
    if missing:
        raise ValueError(f"{contract} contract: missing columns {missing}")
    rules = {"race": race_contract_failures, "driver": driver_contract_failures,
             "telemetry": telemetry_contract_failures}[contract](df)
    return df.select(*CONTRACT_COLUMNS[contract], rules.alias("failures"))


def contract_summary(checked: DataFrame, contract: str) -> DataFrame:
    valid = F.size("failures") == 0
    return checked.agg(F.count(F.lit(1)).alias("total_rows"),
                       F.count_if(valid).alias("valid_rows"),
                       F.count_if(~valid).alias("invalid_rows")).select(
        F.lit(contract).alias("contract"), "total_rows", "valid_rows", "invalid_rows",
        F.try_divide(F.col("valid_rows"), F.col("total_rows")).cast("double").alias("valid_rate"))


def record_contracts(races: DataFrame, drivers: DataFrame, samples: DataFrame) -> DataFrame:
    """Validity of race, driver and telemetry rows under their record contracts."""
    parts = [contract_summary(checked_records(df, name), name)
             for name, df in (("race", races), ("driver", drivers), ("telemetry", samples))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sample_errors(checked: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` invalid rows with their failed rules, for the report."""
    return checked.where(F.size("failures") > 0).limit(n)


def quality_score(df: DataFrame, ranges=TELEMETRY_RANGES) -> DataFrame:
    """Completeness, validity and uniqueness percentages and the graded score."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    aggs += [F.count_if(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi)))
             .alias(f"_r{i}") for i, (c, lo, hi) in enumerate(ranges)]
    counts = attach_row(df.agg(*aggs), spread(df, *cols).distinct().agg(
        F.count(F.lit(1)).alias("_distinct")))
    rows = F.col("rows")
    null_pct = sum(F.col(f"_n{i}") for i in range(len(cols))) * 100.0 / (rows * len(cols))
    range_pct = sum(F.col(f"_r{i}") for i in range(len(ranges))) * 100.0 / (rows * len(ranges))
    dup_pct = (rows - F.col("_distinct")) * 100.0 / rows
    scored = counts.select(
        "rows", F.bround(null_pct, 2).alias("null_pct"),
        F.bround(range_pct, 2).alias("out_of_range_pct"),
        F.bround(dup_pct, 2).alias("duplicate_pct"))
    score = ((300.0 - F.col("null_pct") - F.col("out_of_range_pct") - F.col("duplicate_pct"))
             / 3.0)
    return scored.withColumn("score", score).withColumn(
        "level", F.when(F.col("score") >= 90, "high").when(F.col("score") >= 70, "medium")
        .when(F.col("score") >= 50, "low").otherwise("invalid"))


_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, completeness, nulls and numeric summaries of every column of each table.

    Each table is unpivoted once into ``(column, is null, numeric value)``;
    row and null counts, min, max, mean and std are aggregated in the same
    pass as the exact median's bracket bounds, so a table is read twice in
    all (bounds, then the bracket ranking).
    """
    out = None
    spark = next(iter(tables.values())).sparkSession
    for dataset, df in tables.items():
        fields = df.schema.fields
        numeric = set(_numeric_columns(df))
        pairs = F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), F.col(f.name).isNull().alias("_null"),
            (F.col(f.name).cast("double") if f.name in numeric else F.lit(None).cast("double"))
            .alias("value")) for f in fields])
        longv = df.select(F.inline(pairs))
        stats = exact_percentiles(
            longv, "value", [0.5], by=["column_name"], names=["median_value"],
            carry=["_null"], extra_aggs=[
                F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_null")).alias("nulls"),
                F.min("_x").alias("min_value"), F.max("_x").alias("max_value"),
                F.avg("_x").alias("mean_value"), F.stddev_samp("_x").alias("std_value")])
        meta = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in fields],
                                     "column_name string, dtype string")
        part = meta.join(F.broadcast(stats), "column_name").select(
            F.lit(dataset).alias("dataset"), "column_name", "dtype", "rows", "nulls",
            F.try_divide(100.0 * (F.col("rows") - F.col("nulls")), F.col("rows"))
            .alias("completeness"),
            "min_value", "max_value", "mean_value", "std_value", "median_value")
        out = part if out is None else out.unionByName(part)
    return out


def profile_top_values(tables: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """Distinct counts and the ``k`` most frequent values of every text column.

    Counting is a grouped aggregate over ``(column, value)``; the top ``k``
    per column use a ranked filter, which Spark evaluates with a partial
    per-partition limit before the shuffle, so no column's full set of
    distinct values is gathered in one task.
    """
    out = None
    for dataset, df in tables.items():
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                          for c in text])
        counted = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count")))
        per_col = counted.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct_values"),
            F.sum("value_count").alias("_nonnull"))
        order = Window.partitionBy("column_name").orderBy(F.col("value_count").desc(),
                                                          F.col("value"))
        top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        part = top.join(per_col, "column_name").select(
            F.lit(dataset).alias("dataset"), "column_name", F.col("rank").cast("int"),
            "value", "value_count",
            (100.0 * F.col("value_count") / F.col("_nonnull")).alias("share"),
            "distinct_values")
        out = part if out is None else out.unionByName(part)
    return out


def approx_column_profile(df: DataFrame, accuracy: int = 10000, rsd: float = 0.02) -> DataFrame:
    """One-pass numeric profile: exact counts and moments, sketched quantiles and distincts."""
    numeric = _numeric_columns(df)
    longv = df.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric])))
    q = F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return longv.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), q.alias("_q"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct")).select(
        "column_name", "rows", "nulls", "min_value", "max_value", "mean_value",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median_value"),
        F.col("_q")[2].alias("p75"), "approx_distinct")


FINDING_SCHEMA = "check string, subject string, severity string, finding_count bigint"


def lap_time_outliers(session_laps: DataFrame, races: DataFrame, z: float = 3.0,
                      min_values: int = 5) -> DataFrame:
    """Race laps more than ``z`` sample stds from their circuit's mean lap time."""
    laps = (session_laps.where(F.col("session_type") == "R")
            .select("race_id", "driver", "lap_number",
                    timedelta_seconds("lap_time").alias("lap_s"))
            .where(F.col("lap_s").isNotNull())
            .join(races.select("race_id", "circuit_ref"), "race_id"))
    stats = laps.groupBy("circuit_ref").agg(F.count("lap_s").alias("_n"),
                                            F.avg("lap_s").alias("_m"),
                                            F.stddev_samp("lap_s").alias("_s"))
    # One statistics row per circuit, a fixed dimension: broadcast it so a
    # circuit with a large share of the laps is never one join task.
    return (laps.join(F.broadcast(stats), "circuit_ref")
            .where((F.col("_n") >= min_values) & (F.col("_s") > 0)
                   & (F.abs(F.col("lap_s") - F.col("_m")) / F.col("_s") > z)))


def outlier_samples(outliers: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` outlier laps per circuit (ranked filter with a partial limit)."""
    order = Window.partitionBy("circuit_ref").orderBy(F.abs(F.col("lap_s") - F.col("_m")).desc(),
                                                      "race_id", "driver", "lap_number")
    return outliers.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n) \
        .drop("_r")


def anomaly_report(session_laps: DataFrame, races: DataFrame, car_samples: DataFrame,
                   pit_stops: DataFrame) -> DataFrame:
    """Findings with a non-zero count: outliers, rule breaks and races without telemetry."""
    outliers = (lap_time_outliers(session_laps, races).groupBy("circuit_ref")
                .agg(F.count(F.lit(1)).alias("finding_count"))
                .select(F.lit("lap_time_outlier").alias("check"),
                        F.col("circuit_ref").alias("subject"), F.lit("WARNING").alias("severity"),
                        "finding_count"))

    def table_findings(df: DataFrame, specs: list[tuple[str, str, Column]]) -> DataFrame:
        row = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(specs)])
        return row.select(F.inline(F.array(*[F.struct(
            F.lit(name).alias("check"), F.lit(None).cast("string").alias("subject"),
            F.lit(sev).alias("severity"), F.col(f"_c{i}").cast("bigint").alias("finding_count"))
            for i, (name, sev, _) in enumerate(specs)])))

    comp = F.col("compound")
    laps = table_findings(session_laps, [
        ("null_driver", "ERROR", F.col("driver").isNull()),
        ("invalid_compound", "WARNING", comp.isNotNull() & ~comp.isin(*VALID_LAP_COMPOUNDS))])
    tele = table_findings(car_samples, [
        (TELEMETRY_CHECKS[c], "WARNING", F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi)))
        for c, lo, hi in TELEMETRY_RANGES])
    secs = clock_seconds("duration")
    stops = table_findings(pit_stops, [("stop_too_short", "WARNING", secs < 1.5),
                                       ("stop_too_long", "WARNING", secs > 60)])
    empty = (races.select("race_id").distinct()
             .join(car_samples.select("race_id").distinct(), "race_id", "left_anti")
             .select(F.lit("empty_session").alias("check"),
                     F.col("race_id").cast("string").alias("subject"),
                     F.lit("WARNING").alias("severity"), F.lit(1).cast("bigint")
                     .alias("finding_count")))
    return (outliers.unionByName(laps).unionByName(tele).unionByName(stops).unionByName(empty)
            .where(F.col("finding_count") > 0))


def anomaly_status(report: DataFrame) -> int:
    """2 with any ERROR finding, 1 with any WARNING, else 0."""
    row = report.agg(F.count_if(F.col("severity") == "ERROR").alias("e"),
                     F.count_if(F.col("severity") == "WARNING").alias("w")).first()
    return 2 if row["e"] else (1 if row["w"] else 0)


def freshness_report(samples: DataFrame, as_of: str, expected_rows: int) -> DataFrame:
    """Daily sample completeness against an expected count, and data age in hours."""
    per_day = samples.groupBy(F.to_date(F.to_utc_timestamp(
        "sample_ts", F.current_timezone())).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("_last"))
    pct = 100.0 * F.col("rows") / float(expected_rows)
    age = (F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros("_last")) / 3.6e9
    return per_day.select(
        "day", "rows", pct.alias("completeness_pct"),
        F.when(pct < 90, "critical").when(pct < 95, "warning").otherwise("ok").alias("grade"),
        age.alias("age_hours"),
        F.when(age > 120, "critical").when(age > 48, "warning").otherwise("ok")
        .alias("age_grade"))


def best_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Per run and model, the checkpoint with the lowest validation loss.

    Ties go to the lower worker index, then epoch, then checkpoint id. Runs
    without any validation loss give no row (see ``runs_without_checkpoint``).
    """
    order = F.struct("val_loss", "worker_index", "epoch", "checkpoint_id")
    pick = F.struct("checkpoint_id", "worker_index", "epoch", "val_loss", "uri",
                    F.col("metrics.mae").alias("mae"), F.col("metrics.rmse").alias("rmse"),
                    F.col("metrics.accuracy").alias("accuracy"))
    usable = F.when(F.col("val_loss").isNotNull(), order)
    grouped = checkpoints.groupBy("run_id", "model").agg(
        F.min_by(F.when(F.col("val_loss").isNotNull(), pick), usable).alias("b"),
        F.count(F.lit(1)).alias("checkpoints"))
    return grouped.where(F.col("b").isNotNull()).select(
        "run_id", "model", "b.checkpoint_id", "b.worker_index", "b.epoch", "b.val_loss", "b.uri",
        "b.mae", "b.rmse", "b.accuracy", "checkpoints")


def runs_without_checkpoint(checkpoints: DataFrame) -> DataFrame:
    """Runs whose checkpoints all lack a validation loss: reported as errors."""
    return (checkpoints.groupBy("run_id", "model")
            .agg(F.count("val_loss").alias("_usable"))
            .where(F.col("_usable") == 0)
            .select("run_id", "model", F.lit("no checkpoint with a validation loss")
                    .alias("error")))
