"""Checks of whole landing folders.

    python -m stintwise.jobs.validation FOLDER REPORT

writes the report of one run and ends with status 1 if a critical check failed.
"""

from __future__ import annotations

import logging
import sys

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators.quality import SUITES
from stintwise.session import build_session
from stintwise.sources.files import found
from stintwise.sources.tables import landed_table, table_path

log = logging.getLogger(__name__)

DATASETS = {"laps": "lap_timings", "telemetry": "car_samples", "results": "race_results",
            "pit_stops": "pit_stops"}
REPORT = ("dataset string, outcome string, check string, passed boolean, critical boolean, "
          "failed_rows bigint, total_rows bigint, min_value double, max_value double")


def folder_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every check result of a folder's four datasets.

    Each dataset is checked on its own, to the end, so that a file with damaged pages fails
    here and takes no other dataset's checks along. A missing file is one failed check, an
    unreadable one a critical failure. A dataset's few results pass through the driver.
    """
    rows = []
    for dataset, table in DATASETS.items():
        if not found(spark, table_path(folder, table)):
            log.warning("no file for %s in %s", dataset, folder)
            rows.append((dataset, "missing", "present", False, False, 1, 0, None, None))
            continue
        try:
            landed = landed_table(spark, folder, table)
            results = None if landed is None else SUITES[dataset](landed).collect()
        except (PySparkException, Py4JJavaError) as error:
            log.warning("can't read %s in %s: %s", dataset, folder, str(error)[:300])
            results = None
        if results is None:
            rows.append((dataset, "unreadable", "readable", False, True, 1, 0, None, None))
        else:
            rows += [(dataset, "checked", *r[1:]) for r in results]
    return spark.createDataFrame(rows, REPORT)


def run_summary(checks: DataFrame) -> DataFrame:
    """Outcome of each dataset, and the run's exit status on every row."""
    failed = ~F.col("passed")
    per = checks.groupBy("dataset", "outcome").agg(
        F.count("*").alias("checks"), F.count_if(failed).alias("failed_checks"),
        F.count_if(failed & F.col("critical")).alias("critical_failures"))
    status = checks.agg(F.max((failed & F.col("critical")).cast("int")).alias("exit_status"))
    return per.crossJoin(F.broadcast(status))


def validate_folder(spark: SparkSession, folder: str, report: str) -> int:
    """Write the check results of a folder as JSON to a new folder and return the exit status."""
    if not found(spark, folder):
        log.error("no landing folder %s", folder)
        return 1
    checks = folder_checks(spark, folder)
    checks.coalesce(1).write.json(report)
    return run_summary(checks).first()["exit_status"]


if __name__ == "__main__":
    sys.exit(validate_folder(build_session(), *sys.argv[1:3]))
