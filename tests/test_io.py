"""Landing jobs: API pages, stream restarts and the weekly refresh."""

import json
import os

import pytest

from stintwise.jobs import features, quality, results
from stintwise.sources import api_json
from stintwise.sources.tables import Tables


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_api_pages_wrapped_and_bare(spark, scratch):
    # Made-up pages in the shape of a results API: one wrapped, one bare, one repeated.
    seasons = {"MRData": {"total": "2", "SeasonTable": {"Seasons": [
        {"season": "2018", "url": "u1"}, {"season": "2019", "url": "u2"}]}}}
    _write(os.path.join(scratch, "seasons", "p1.json"), json.dumps(seasons))
    _write(os.path.join(scratch, "seasons", "p2.json"), json.dumps(seasons))
    _write(os.path.join(scratch, "seasons", "p3.json"), json.dumps({"season": "2020", "url": "u3"}))
    drivers = [{"driverId": "a_b", "code": "ABB", "permanentNumber": "7", "givenName": "A",
                "familyName": "B", "dateOfBirth": "1990-01-01", "nationality": "X"}]
    _write(os.path.join(scratch, "drivers", "p1.json"), json.dumps(drivers))
    circuits = {"MRData": {"CircuitTable": {"Circuits": [{"circuitId": "c1", "circuitName": "C",
                "Location": {"lat": "1.5", "long": "2.5", "locality": "L", "country": "K"}}]}}}
    _write(os.path.join(scratch, "circuits", "p1.json"), json.dumps(circuits))
    dims = api_json.json_dimensions(spark, os.path.join(scratch, "seasons"),
                                    os.path.join(scratch, "circuits"),
                                    os.path.join(scratch, "drivers"))
    assert sorted(r["season"] for r in dims["seasons"].collect()) == [2018, 2019, 2020]
    c = dims["circuits"].first()
    assert c["lat"] == 1.5 and c["lng"] == 2.5
    assert dims["drivers"].first()["permanent_number"] == 7

    race = {"MRData": {"RaceTable": {"Races": [{
        "season": "2018", "round": "1", "raceName": "R",
        "Results": [{"number": "5", "position": "1", "positionText": "1", "points": "25",
                     "Driver": {"driverId": "a_b"}, "Constructor": {"constructorId": "t"},
                     "grid": "2", "laps": "50", "status": "Finished", "Time": {"millis": "1000"}}],
        "Laps": [{"number": "1", "Timings": [{"driverId": "a_b", "position": "1",
                                              "time": "1:30.000"}]}],
        "PitStops": [{"driverId": "a_b", "lap": "20", "stop": "1", "time": "14:00:00",
                      "duration": "22.5"}]}]}}}
    empty = {"MRData": {"RaceTable": {"Races": []}}}
    _write(os.path.join(scratch, "races", "p1.json"), json.dumps(race))
    _write(os.path.join(scratch, "races", "p2.json"), json.dumps(race))
    _write(os.path.join(scratch, "races", "p3.json"), json.dumps(empty))
    facts = api_json.json_race_facts(spark, os.path.join(scratch, "races"))
    counts = {r["table"]: r["rows"] for r in api_json.fact_counts(facts).collect()}
    assert counts == {"results": 1, "laps": 1, "pit_stops": 1, "qualifying": 0}
    assert facts["results"].first()["finish_time_ms"] == 1000


def test_every_document_of_a_file_is_read(spark, scratch):
    # Made-up seasons: many documents in one file, and one document over several lines.
    many = "\n".join(json.dumps({"season": str(2000 + i), "url": ""}) for i in range(5))
    _write(os.path.join(scratch, "s", "lines.json"), many)
    wrapped = {"MRData": {"SeasonTable": {"Seasons": [{"season": "1999"}, {"season": "2001"}]}}}
    _write(os.path.join(scratch, "s", "long.json"), json.dumps(wrapped, indent=2))
    found = api_json.read_records(spark, os.path.join(scratch, "s"), "seasons")
    assert sorted(r[0] for r in found.select("r.season").collect()) == [
        "1999", "2000", "2001", "2001", "2002", "2003", "2004"]


def test_races_of_two_series_stay_apart(spark, scratch):
    # Made-up races that share season and round.
    race = lambda i: {"raceId": i, "season": "2020", "round": "1", "Results": [
        {"position": "1", "points": "9", "Driver": {"driverId": "x"}}]}
    _write(os.path.join(scratch, "r", "a.json"), "\n".join(json.dumps(race(i)) for i in "1221"))
    facts = api_json.fact_records(api_json.json_race_facts(spark, os.path.join(scratch, "r")))
    assert sorted(r.race_id for r in facts.collect()) == [1, 2]


def test_validation_sees_missing_columns_and_unreadable_tables(spark, sf001, scratch):
    t = Tables(spark, sf001)
    t.lap_timings.drop("time", "driver_ref").write.parquet(f"{scratch}/lap_timings.parquet")
    t.car_samples.write.parquet(f"{scratch}/car_samples.parquet")
    t.race_results.write.parquet(f"{scratch}/race_results.parquet")
    _write(os.path.join(scratch, "pit_stops.parquet"), "made up for the test: no Parquet file")
    report = {(r.dataset, r.check): r for r in quality.validation_suites(spark, scratch).collect()}
    assert report["laps", "columns_exist"].failed_rows == 2
    assert not report["laps", "driver_not_null"].passed
    assert report["pit_stops", "readable"].critical and not report["pit_stops", "readable"].passed
    t.races.drop("season").write.parquet(f"{scratch}/races.parquet")
    t.drivers.write.parquet(f"{scratch}/drivers.parquet")
    with pytest.raises(ValueError, match="season"):
        quality.record_contracts(spark, scratch)
