"""Hand-computed cases and brute-force comparisons of the operators."""

import os
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from stintwise.functions.parsing import lap_time_ms, timedelta_seconds
from stintwise.jobs import features
from stintwise.operators import bias, quality, telemetry, training
from stintwise.schemas import CAR_SAMPLES, LAP_TIMINGS, PIT_STOPS, RACE_RESULTS, RUN_CHECKPOINTS


def test_timedelta_text(spark):
    df = spark.createDataFrame([("0 days 00:01:39.019000",), ("-1 days +23:58:20",),
                                ("0 days 00:00:00",), (None,), ("",), ("fast",)], "t string")
    got = [r[0] for r in df.select(timedelta_seconds("t")).collect()]
    assert got == [99.019, -100.0, 0.0, None, None, None]


def test_lap_time_text(spark):
    df = spark.createDataFrame([(" 1:55.896 ",), ("97.284",), ("nan",), ("1:02:03.456",),
                                ("",), ("None",), ("2:00",)], "t string")
    got = [r[0] for r in df.select(lap_time_ms("t")).collect()]
    assert got == [115896, 97284, None, None, None, None, 120000]


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_validation_examples(spark):
    laps = spark.createDataFrame([(1, 2018, 1, "a", lap, 1, "1:30.000") for lap in (1, 0, -1, 5)],
                                 LAP_TIMINGS)
    base = dict(race_id=1, season=2018, round=1, session_type="R", driver="AAA", lap_number=1,
                sample_ts=datetime(2018, 1, 1), received_at=datetime(2018, 1, 1), time_s=0.0,
                rpm=10000, n_gear=5, throttle=50.0, brake=False, drs=0, distance=0.0, x=0.0,
                y=0.0, z=0.0, source="car")
    samples = spark.createDataFrame(
        [{**base, "speed": v, "sample_ts": datetime(2018, 1, 1) + timedelta(seconds=i)}
         for i, v in enumerate([100.0, 500.0, 600.0])], CAR_SAMPLES)
    results = spark.createDataFrame(
        [(1, 2018, 1, f"d{p}", None, p, "c", "C", 1, 2 if p == 1 else p, str(p), 0.0, 50,
          "Finished", None, None) for p in range(1, 11)], RACE_RESULTS)
    stops = spark.createDataFrame([(1, 2018, 1, "a", 1, 10, "14:00:00", d)
                                   for d in ("0.5", "25.000", "2:00.000")], PIT_STOPS)
    report = {(r["dataset"], r["check"]): r for r in
              quality.validation_suites(laps, samples, results, stops).collect()}
    assert report[("telemetry", "speed_range")]["failed_rows"] == 2
    assert report[("laps", "lap_positive")]["failed_rows"] == 2
    assert report[("results", "position_unique")]["failed_rows"] == 1
    assert not report[("results", "position_unique")]["passed"]
    assert report[("pit_stops", "duration_range")]["failed_rows"] == 2
    assert report[("laps", "columns_exist")]["passed"]
    missing = quality.validation_suites(laps.drop("time"), samples, results, stops)
    row = missing.where("check = 'columns_exist'").first()
    assert row["failed_rows"] == 1 and row["critical"] and not row["passed"]
    assert quality.validation_status(missing) == 1


def test_team_and_circuit_classes(spark):
    df = spark.createDataFrame([("Mercedes",), ("Force India",), ("HRT",)], "n string")
    got = [r[0] for r in df.select(bias.team_tier("n")).collect()]
    assert got == ["top", "mid", "backmarker"]
    c = spark.createDataFrame([("old_monaco_x",), ("Marina Bay",), ("spa",)], "c string")
    assert [r[0] for r in c.select(bias.circuit_type("c")).collect()] == \
        ["street", "mixed", "permanent"]


def test_training_shards_contiguous(spark):
    rows = [(i, 2000 + i // 10, i % 10 + 1, "r") for i in range(41)]
    base = spark.createDataFrame(rows, "race_id long, year int, round int, circuit_ref string")
    shards = training.training_shards(base, 4)
    sizes = sorted((r["shard"], r["count"]) for r in shards.groupBy("shard").count().collect())
    assert sizes == [(0, 11), (1, 10), (2, 10), (3, 10)]
    small = training.training_shards(base.limit(3), 10)
    assert small.count() == 3 and small.select("race_id").distinct().count() == 3


def test_best_checkpoint(spark):
    rows = [(i + 1, "run", "strategy", i, 1, loss, f"uri{i}", datetime(2025, 1, 1), None)
            for i, loss in enumerate([0.35, 0.21, 0.48])]
    rows.append((9, "empty", "strategy", 0, 1, None, "u", datetime(2025, 1, 1), None))
    df = spark.createDataFrame(rows, RUN_CHECKPOINTS)
    best = quality.best_checkpoints(df).collect()
    assert len(best) == 1 and best[0]["worker_index"] == 1 and best[0]["checkpoints"] == 3
    assert quality.runs_without_checkpoint(df).first()["run_id"] == "empty"


def test_interpolate_gaps_brute_force(spark):
    speeds = [10.0, None, None, 40.0, None, 7.0] + [None] * 12 + [1.0, None]
    t0 = datetime(2020, 1, 1)
    base = dict(race_id=1, season=2020, round=1, session_type="R", driver="AAA", lap_number=1,
                received_at=t0, time_s=0.0, rpm=1, n_gear=1, throttle=1.0, brake=False, drs=0,
                distance=0.0, x=0.0, y=0.0, z=0.0, source="car")
    rows = [{**base, "sample_ts": t0 + timedelta(seconds=i), "speed": v}
            for i, v in enumerate(speeds)]
    df = spark.createDataFrame(rows + rows[:3], CAR_SAMPLES)
    got = [r["speed_filled"] for r in
           telemetry.interpolate_gaps(df, "speed", 10).orderBy("sample_ts").collect()]
    s = pd.Series(speeds)
    want = s.copy()
    known = [i for i, v in enumerate(speeds) if v is not None]
    for a, b in zip(known, known[1:]):
        if 1 <= b - a - 1 <= 10:
            for i in range(a + 1, b):
                want[i] = speeds[a] + (speeds[b] - speeds[a]) * (i - a) / (b - a)
    want = [None if pd.isna(v) else v for v in want]
    assert len(got) == len(speeds)
    for g, w in zip(got, want):
        assert (g is None and w is None) or abs(g - w) < 1e-9


def test_random_split_ignores_layout(spark, sf01):
    base = training.training_base(*_state_and_races(spark, sf01))
    one = {(r[0], r[1], r[2]): r[3] for r in training.random_split(base, 7).collect()}
    two = {(r[0], r[1], r[2]): r[3]
           for r in training.random_split(base.repartition(5, "lap_number"), 7).collect()}
    assert one == two


def _state_and_races(spark, root):
    from stintwise.operators.state import state_vectors
    from stintwise.sources.tables import Tables
    t = Tables(spark, root)
    return state_vectors(t.lap_timings, t.pit_stops, t.session_laps, t.drivers), t.races


def test_interpolate_gaps_across_time_buckets(spark):
    import random
    random.seed(5)
    t0 = datetime(2020, 1, 1)
    base = dict(race_id=1, season=2020, round=1, session_type="R", lap_number=1,
                received_at=t0, time_s=0.0, rpm=1, n_gear=1, throttle=1.0, brake=False, drs=0,
                distance=0.0, x=0.0, y=0.0, z=0.0, source="car")
    traces, rows = {}, []
    for car in ("AAA", "BBB"):
        speeds = []
        while len(speeds) < 1500:
            if random.random() < 0.06:
                speeds += [None] * random.choice([1, 3, 10, 11, 25])
            else:
                speeds.append(float(random.randint(50, 300)))
        traces[car] = speeds
        rows += [{**base, "driver": car, "sample_ts": t0 + timedelta(seconds=2.8 * j), "speed": s}
                 for j, s in enumerate(speeds)]
    df = spark.createDataFrame(rows, CAR_SAMPLES)
    # One-minute buckets put many gaps across bucket edges.
    got = telemetry.interpolate_gaps(df, "speed", 10, bucket_minutes=1) \
        .orderBy("driver", "sample_ts").collect()
    want = []
    for car in ("AAA", "BBB"):
        s = traces[car]
        w = list(s)
        known = [i for i, v in enumerate(s) if v is not None]
        for a, b in zip(known, known[1:]):
            if 1 <= b - a - 1 <= 10:
                for i in range(a + 1, b):
                    w[i] = s[a] + (s[b] - s[a]) * (i - a) / (b - a)
        want += w
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g["speed_filled"] is None and w is None) or abs(g["speed_filled"] - w) < 1e-9


def test_profile_columns_skips_nan_in_numeric_summaries(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1.0, "a"), (nan, None), (None, "b"), (3.0, "c"), (8.0, None), (3.0, "c")],
        "speed double, label string")
    got = {r["column_name"]: r.asDict()
           for r in quality.profile_columns({"samples": df}).collect()}
    speed, label = got["speed"], got["label"]
    assert (speed["dtype"], speed["rows"], speed["nulls"]) == ("double", 6, 1)
    assert speed["completeness"] == 100.0 * 5 / 6
    # NaN counts as present but, like null, takes no part in the numeric summaries
    assert (speed["min_value"], speed["max_value"], speed["median_value"]) == (1.0, 8.0, 3.0)
    assert speed["mean_value"] == 3.75
    assert abs(speed["std_value"] - pd.Series([1.0, 3.0, 8.0, 3.0]).std()) < 1e-12
    assert (label["dtype"], label["rows"], label["nulls"]) == ("string", 6, 2)
    assert label["min_value"] is None and label["median_value"] is None


def test_unexpected_values_of_absent_and_empty_columns(spark):
    df = spark.createDataFrame([("a", None), ("b", None), ("b", None), ("c", None)],
                               "kind string, flag string")
    got = {r.column_name: r[1:] for r in quality.unexpected_values(
        df, {"kind": ["a"], "flag": ["x"], "missing": ["x"]}, examples=1).collect()}
    assert got == {"kind": (False, 3, 4, 2, ["b"]), "flag": (True, 0, 0, 0, []),
                   "missing": (False, 0, 0, 0, [])}
    assert quality.unexpected_values(df, {"missing": ["x"]}).first().passed is False
