"""Lap history, tyre wear, championship tables and drift against plain loops on made-up rows."""

from collections import defaultdict

import numpy as np
import pytest
from stintwise.operators import championship, drift

RESULTS = ("race_id long, driver_ref string, driver_info string, number int, "
           "constructor_ref string, points double, position int")
SESSION = ("race_id long, session_type string, driver string, driver_number string, "
           "lap_number double, lap_time string, tyre_life double, stint double, is_accurate boolean")


def info(driver, code):
    return f"{{'driverId': '{driver}', 'code': {repr(code)}}}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def results(spark):
    # Two drivers share code TWO, two without a code share number 8, one slug is in the text only.
    return spark.createDataFrame([
        (1, "ann", info("ann", "ANN"), 5, "red", 25.0, 1), (1, "bob", info("bob", None), 7, "red", 18.0, 2),
        (1, " ", info("cat", "CAT"), 9, "blue", 15.0, 3), (1, "dan", info("dan", "TWO"), 10, "blue", 0.0, 4),
        (1, "eve", info("eve", "TWO"), 11, "blue", 0.0, 5), (1, "fay", None, 8, "grey", 0.0, 6),
        (1, "gus", None, 8, "grey", 0.0, 7), (1, "ann", info("ann", "ANN"), 5, "red", 25.0, 1),
        (2, "bob", info("bob", "BOB"), 5, "red", 25.0, 1)], RESULTS)


def lap(race, driver, number, n, seconds, age=None, stint=1.0, accurate=True, kind="R"):
    text = None if seconds is None else f"0 days 00:01:{seconds:09.6f}"
    return race, kind, driver, number, n, text, age, stint, accurate


def test_championship_tables(spark):
    races = spark.createDataFrame(
        [(10, "A", 2020, 1), (11, "A", 2020, 2), (12, "A", 2020, 2), (13, "A", 2020, 4), (14, "A", 2021, 1),
         (15, "a", 2020, 1), (16, "A", 2020, 3)], "race_id long, series string, season int, round int")
    scored = [(10, "x", "t", 10.0, 1), (10, "y", "t", 10.0, 2), (10, "z", "u", 10.0, 1), (10, "x", "t", 10.0, 1),
              (11, "y", "u", 5.0, 3), (12, "w", "t", 3.0, 1), (13, "x", "u", 1.0, 9), (13, None, "t", 2.0, 8),
              (14, "y", "t", 1.0, 1), (15, "y", "t", 2.0, 1), (99, "y", "t", 50.0, 1)]
    results = spark.createDataFrame([(r, d, None, 1, c, p, n) for r, d, c, p, n in scored], RESULTS)
    meta = {r.race_id: (r.series, r.season, r.round) for r in races.collect()}
    want = []
    for race, (series, season, number) in meta.items():
        if race not in {r for r, *_ in scored}:
            continue
        for kind, at in (("driver", 1), ("constructor", 2)):
            total = defaultdict(lambda: [0.0, 0])
            for r in set(scored):
                if r[at] and r[0] in meta and meta[r[0]][:2] == (series, season) and (
                        meta[r[0]][2], r[0]) <= (number, race):
                    total[r[at]][0] += r[3]
                    total[r[at]][1] += r[4] == 1
            want += [(race, series, season, number, kind, who, *t,
                      1 + sum(o > t for o in total.values())) for who, t in total.items()]
    assert rows(championship.championship_standings(results, races)) == sorted(want, key=repr)


def test_drift_equals_comparison_of_all_values(spark):
    made = np.random.default_rng(3)
    data = [("train", i % 4, float(made.integers(-5000, 5000)), 3.0) for i in range(300)]
    data += [("eval", 7, float(made.integers(-2000, 9000)), 3.0 if i % 2 else None) for i in range(60)]
    data += [("eval", 8, v, None) for _, _, v, _ in data[:300]] + [("train", 1, None, None), ("eval", 9, None, 3.0)]
    laps = spark.createDataFrame(data, "split string, race_id long, a double, b double").repartition(3)
    found = {(r.race_id, r.feature): r for r in drift.feature_drift(laps, ["a", "b"]).collect()}
    assert len(found) == 6
    for (race, feature), r in found.items():
        at = 2 if feature == "a" else 3
        own = np.array([d[at] for d in data if d[0] == "eval" and d[1] == race and d[at] is not None])
        train = np.array([d[at] for d in data if d[0] == "train" and d[at] is not None])
        assert (r.race_rows, r.train_rows) == (len(own), len(train))
        if not len(own):
            assert r.race_mean is None and r["shift"] is None and r.distance is None
            continue
        assert r.distance == pytest.approx(
            max(abs((own <= v).mean() - (train <= v).mean()) for v in [*own, *train]), abs=1e-12)
        assert r.race_mean == pytest.approx(own.mean()) and r.train_mean == pytest.approx(train.mean())
        spread = train.std(ddof=1)
        assert r["shift"] == (pytest.approx((own.mean() - train.mean()) / spread) if spread else None)
    assert found[8, "a"].distance == 0


def test_drift_sorts_no_feature_in_one_task(spark):
    laps = spark.createDataFrame([("train", 1, 1.0)], "split string, race_id long, a double")
    plan = drift.feature_drift(laps, ["a"])._jdf.queryExecution().optimizedPlan().toString()
    ordered = [line for line in plan.splitlines() if "Window" in line and "value#" in line]
    assert ordered and all("_range#" in line or "race_id#" in line for line in ordered)
