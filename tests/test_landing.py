"""Landing of CSV files and checks of whole folders, on odd files made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from stintwise.jobs import validation
from stintwise.sources import csv_files
from stintwise.sources.tables import scan_table


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_yearly_files_are_united_by_name(spark, scratch):
    write(f"{scratch}/in/laps_2018.csv", "race_id,driver_ref,lap,position,time\n"
          '1,ann,1,2.0," 1:30.5 "\n1,ann,1,2.0," 1:30.5 "\n')
    write(f"{scratch}/in/laps_2019.csv", "lap,time,race_id,driver_ref\n3,nan,2,\n4,None,2,Zoë\n")
    write(f"{scratch}/in/telemetry/laps_2018.csv", "race_id,lap_time,compound\n"
          "1,0 days 00:01:30.250000,SOFT\n1,,NaN\n1,-1 days +23:58:20,?\n")
    write(f"{scratch}/in/drivers.csv", "driver_ref,given_name,permanent_number\n"
          'a,"A ""b"", c\r\nnext line ",7\nb,  B,none\n')
    report = {(r.table_name, r.column_name): tuple(r)[2:]
              for r in csv_files.land_csv(spark, f"{scratch}/in", f"{scratch}/lake").collect()}
    assert report["laps_all", "position"] == (4, 2, False, None)
    assert report["laps_all", "time"] == (4, 2, False, None)
    assert report["telemetry_laps_all", "lap_time"] == (3, 2, True, pytest.approx(-9.75))
    assert {t for t, _ in report} == {"laps_all", "telemetry_laps_all", "drivers"}
    laps = spark.read.parquet(f"{scratch}/lake/laps_all")
    assert sorted(map(tuple, laps.select("race_id", "driver_ref", "lap", "position", "time").collect()),
                  key=repr) == sorted([(1, "ann", 1, 2, " 1:30.5 ")] * 2 + [
                      (2, None, 3, None, None), (2, "Zoë", 4, None, None)], key=repr)
    drivers = {r.driver_ref: r for r in spark.read.parquet(f"{scratch}/lake/drivers").collect()}
    assert drivers["a"].given_name == 'A "b", c\r\nnext line ' and drivers["b"].given_name == "  B"
    # One value isn't a number, so the column stays text and loses nothing.
    assert drivers["b"].permanent_number == "none"


def test_landing_needs_a_folder(spark, scratch):
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        csv_files.land_csv(spark, f"{scratch}/none", f"{scratch}/lake")
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(FileNotFoundError, match="no files"):
        csv_files.land_csv(spark, f"{scratch}/empty", f"{scratch}/lake")


def test_trouble_with_one_file_leaves_the_other_checks(spark, sf001, scratch):
    for name in ("lap_timings", "car_samples", "pit_stops", "race_results"):
        scan_table(spark, sf001, name).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    whole = {tuple(r) for r in validation.folder_checks(spark, scratch).collect()}
    assert validation.run_summary(validation.folder_checks(spark, scratch)).where(
        "outcome <> 'checked' or exit_status <> 0").isEmpty()

    # Damage the pages of a file but not its footer: only reading it to the end shows.
    folder = f"{scratch}/race_results.parquet"
    (part,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    os.remove(f"{folder}/.{part}.crc")
    with open(f"{folder}/{part}", "r+b") as f:
        f.seek(4)
        f.write(b"\xff" * 4000)
    os.rename(f"{scratch}/pit_stops.parquet", f"{scratch}/elsewhere")
    checks = validation.folder_checks(spark, scratch)
    kept = {tuple(r) for r in checks.where("dataset in ('laps', 'telemetry')").collect()}
    assert kept == {r for r in whole if r[0] in ("laps", "telemetry")}
    found = {r.dataset: tuple(r)[1:] for r in validation.run_summary(checks).collect()}
    assert found["results"] == ("unreadable", 1, 1, 1, 1)
    assert found["pit_stops"] == ("missing", 1, 1, 0, 1)

    assert validation.validate_folder(spark, scratch, f"{scratch}/report") == 1
    written = spark.read.json(f"{scratch}/report").agg(F.count_if("critical")).first()[0]
    assert written >= 1
    assert validation.validate_folder(spark, f"{scratch}/none", f"{scratch}/other") == 1
