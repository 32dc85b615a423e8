"""Circuit profiles, lap weather and gear changes against plain loops on made-up rows."""

import datetime as dt
import statistics

import pytest

from stintwise.jobs import models
from stintwise.operators import circuits, telemetry


def test_circuit_profiles(spark):
    tracks = spark.createDataFrame([("a", 5000), ("b", 4000), ("A", 1)], "circuit_ref string, length_m int")
    races = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "race_id long, circuit_ref string")
    laps = spark.createDataFrame(
        [(1, 2020, 1, "zoe", 7, "1:10.0"), (2, 2019, 5, "yan", 9, "70.000"), (2, 2019, 5, "xi", 9, "1:10"),
         (2, 2019, 5, "xi", 9, "59.9"), (3, 2020, 2, "zoe", 1, "5:00.001"), (3, 2020, 2, "zoe", 2, "nan")],
        "race_id long, season int, round int, driver_ref string, lap int, time string")
    durations = ["20.5", "1:00.0", "1.4", "21.5", "1:00.1", "", "21.5"]
    stops = spark.createDataFrame([(1 + i % 2, str(i), d) for i, d in enumerate(durations)]
                                  + [(1, "0", "20.5")], "race_id long, driver_ref string, duration string")
    samples = spark.createDataFrame([(1, 50.0), (2, -30.0), (1, 10.0)], "race_id long, z double")
    found = {r.circuit_ref: tuple(r)[1:] for r in circuits.circuit_profiles(
        tracks, races, laps, stops, samples).collect()}
    assert found == {"a": (5000, 2, 70000, 2, "xi", statistics.median([20.5, 60.0, 21.5, 21.5]), 8.0),
                     "b": (4000, 1, None, None, None, None, None), "A": (1, 0, None, None, None, None, None)}


def test_gear_changes_follow_sample_time(spark):
    start = dt.datetime(2024, 5, 1)
    gears, brakes = [3, 3, 6, 6, 5, 5], [True, True, False, True, True, False]
    rows = [(1, "R", "ANN", lap, start + dt.timedelta(seconds=10 * lap + i), g, b, 50.0)
            for lap in (1, 2) for i, (g, b) in enumerate(zip(gears, brakes))]
    rows += rows[:5] + [(1, "R", "ANN", None, start, 1, True, 1.0), (1, "Q", "ANN", 1, start, 1, True, 1.0)]
    df = spark.createDataFrame(rows[::-1], "race_id long, session_type string, driver string, lap_number int, "
                                           "sample_ts timestamp, n_gear int, brake boolean, throttle double")
    found = {(r.session_type, r.lap_number): (r.samples, r.gear_changes, r.brake_applications)
             for r in telemetry.lap_gear_changes(df.repartition(4)).collect()}
    assert found == {("R", 1): (6, 2, 1), ("R", 2): (6, 2, 1), ("Q", 1): (1, 0, 0)}


def test_profiles_are_checked_on_later_laps(spark, sf01):
    row = models.profile_validation(spark, sf01).first()
    assert row.drivers > 0 and 0 <= row.consistent_share < 1
    ages = models.trainer_features(spark, sf01).where("tyre_age < 0")
    assert ages.isEmpty()
