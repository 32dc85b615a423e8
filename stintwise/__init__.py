"""stintwise: race-strategy analytics on Spark.

Lap timing, car telemetry, pit stops and results are turned into per-lap race
state, model features, quality reports and pit-plan backtests for every race at
once. Operators are plain ``DataFrame -> DataFrame`` functions built from Spark
SQL expressions, windows, joins and aggregates; ``stintwise.jobs`` wires them to
Parquet tables under a root directory.
"""

from stintwise.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
