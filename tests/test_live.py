"""Appending streams and the version store, over several runs and with broken ones."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stintwise.operators.telemetry import telemetry_lap_summary
from stintwise.schemas import CAR_SAMPLES
from stintwise.sources.versions import VersionStore

START = dt.datetime(2024, 5, 1, 13)


def made_feed(seed=4):
    """Made-up samples of two races a day apart, a few seconds between them, some sent twice."""
    made, rows = random.Random(seed), []
    for race in (1, 2):
        for driver in ("ANN", "BOB", "CAT"):
            lap, distance, at = 1, 0.0, START + dt.timedelta(days=race)
            for _ in range(300):
                at += dt.timedelta(seconds=made.choice([2, 3, 9]))
                distance += made.choice([100.0, 150.0])
                if distance > 3000:
                    lap, distance = lap + 1, distance - 3000
                row = {f.name: None for f in CAR_SAMPLES} | {
                    "race_id": race, "season": 2024, "round": race, "session_type": "R",
                    "driver": driver, "lap_number": lap, "sample_ts": at, "distance": distance,
                    "received_at": at + dt.timedelta(seconds=made.choice([0, 0, 900])),
                    "throttle": float(made.randint(0, 100)), "brake": made.random() < 0.2, "drs": 1,
                    "speed": made.choice([None, 200.0, 250.0])}
                rows += [row] * (2 if driver == "BOB" else 1)
    rows.append(rows[0] | {"lap_number": None, "sample_ts": START + dt.timedelta(days=1, seconds=1)})
    rows.sort(key=lambda r: r["received_at"])
    return [tuple(r[f.name] for f in CAR_SAMPLES) for r in rows]


def test_versions_are_whole(spark, scratch):
    store = VersionStore(spark, f"{scratch}/store")
    with pytest.raises(ValueError, match="no version"):
        store.read()
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "part int, x string")
    assert store.release(first, "first", ["part"]) == 1
    assert store.release(first.select(F.lit(5).alias("y")), "second") == 2
    # Made to break off after some tasks have written their rows.
    half = first.repartition(3).withColumn("x", F.when(F.spark_partition_id() == 2, F.raise_error(
        F.lit("made to break off"))).otherwise("half"))
    with pytest.raises(PySparkException):
        store.release(half, "third")
    assert store.current() == 2 and store.read().columns == ["y"]
    assert store.release(first.limit(1), "third") == 3 and store.read().count() == 1
    store.go_back(1)
    assert store.current() == 1 and len([e for e in store.entries() if e.version]) == 3
    assert sorted(map(tuple, store.read().collect()), key=repr) == [(1, "a"), (1, "a"), (2, None)]
    with pytest.raises(ValueError, match="no complete version 4"):
        store.go_back(4)
