"""The preset prediction tasks: what each learns from and what it predicts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COMPOUNDS = ["compound_SOFT", "compound_MEDIUM", "compound_HARD"]


class Task(NamedTuple):
    """``table`` is 'laps' or 'results', ``kind`` 'regression' or 'classification'."""
    table: str
    kind: str
    features: list[str]
    target: str


TASKS = {
    "tire_degradation": Task(
        "laps", "regression", ["tyre_life", *_COMPOUNDS, "fuel_load_pct", "mean_throttle",
                               "mean_speed", "lap_number", "stint"], "lap_time_delta"),
    "fuel_consumption": Task(
        "laps", "regression", ["mean_throttle", "std_throttle", "mean_speed", "max_speed",
                               "lap_time", "lap_number"], "fuel_consumed"),
    "driving_style": Task(
        "laps", "classification", ["mean_throttle", "std_throttle", "mean_brake", "std_brake",
                                   "mean_speed", "max_speed"], "driving_style"),
    "pit_window": Task(
        "laps", "regression", ["tyre_life", *_COMPOUNDS, "lap_time_delta", "deg_rate_roll3",
                               "lap_number", "laps_remaining", "stint", "fuel_load_pct"],
        "laps_to_pit"),
    "overtake": Task(
        "laps", "classification", ["gap_ahead", "tyre_delta", "speed_delta", "tyre_life",
                                   "mean_throttle", "mean_speed", "lap_number"],
        "overtake_success"),
    "safety_car": Task(
        "laps", "regression", ["lap_number", "position", "tyre_life", *_COMPOUNDS,
                               "fuel_load_pct", "laps_remaining", "pitted_under_sc"],
        "sc_position_change"),
    "race_outcome": Task(
        "results", "regression", ["grid", "driver_encoded", "constructor_encoded",
                                  "circuit_encoded", "season", "driver_avg_finish",
                                  "constructor_avg_finish"], "position"),
}


def task_datasets(laps: DataFrame, results: DataFrame) -> DataFrame:
    """(task, race_id, driver, lap_number, features, target) for rows with a target.

    ``laps`` is the lap feature table with ``TELEMETRY_EXTRAS``, ``results`` that of the
    results. Each table is read once; every row serves all tasks that learn from it.
    """
    def rows(table: DataFrame, name: str, driver: str, lap: str) -> DataFrame:
        made = [F.struct(
            F.lit(task).alias("task"),
            F.array(*[F.col(f).cast("double") for f in t.features]).alias("features"),
            F.col(t.target).cast("double").alias("target"))
            for task, t in TASKS.items() if t.table == name]
        return table.select("race_id", F.col(driver).alias("driver"),
                            F.expr(lap).cast("double").alias("lap_number"), F.inline(F.array(*made)))

    return (rows(laps, "laps", "driver", "lap_number")
            .unionByName(rows(results, "results", "driver_id", "null"))
            .where(F.col("target").isNotNull())
            .select("task", "race_id", "driver", "lap_number", "features", "target"))
