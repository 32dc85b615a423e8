"""Yearly and single CSV files turned into lake tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintwise.functions.parsing import is_timedelta_text, timedelta_seconds
from stintwise.schemas import TABLES
from stintwise.sources.files import found

log = logging.getLogger(__name__)

# Lake table: its files in the landing folder, and the raw table that has its columns' types.
LANDED_FILES = {
    "laps_all": ("laps_*.csv", "lap_timings"),
    "telemetry_all": ("telemetry/telemetry_*.csv", "car_samples"),
    "telemetry_laps_all": ("telemetry/laps_*.csv", "session_laps"),
    "circuits": ("circuits.csv", "circuits"),
    "drivers": ("drivers.csv", "drivers"),
    "pit_stops": ("pit_stops.csv", "pit_stops"),
    "race_results": ("race_results.csv", "race_results"),
}
NULL_TEXTS = ["", "nan", "NaN", "None"]


def read_csv_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows of CSV files with headers, all columns as text.

    Files are united by column name, whatever their order; a column that a file lacks is
    null there. Text keeps its white space, quotes and line breaks; only empty text, nan,
    NaN and None are null. A path can be a folder of files with the same columns: as line
    breaks may stand inside text, a single file isn't split, so store large years that way.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"', inferSchema=False)
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    [reader.csv(path) for path in paths])
    return united.select(*[F.when(~F.col(f"`{c}`").isin(NULL_TEXTS), F.col(f"`{c}`")).alias(c)
                           for c in united.columns])


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.IntegralType):  # 7 is also written as 7.0
        text = F.when(text.rlike(r"^[+-]?[0-9]+([.]0*)?$"), text.try_cast("decimal(20,0)"))
    return text.try_cast(kind)


def typed_columns(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Text columns with their types in ``schema``, and the names of duration columns.

    A text column that holds a timedelta becomes seconds. Any other column takes its type
    only if all its values fit, so that nothing is lost. One pass over the data decides.
    """
    kinds = {f.name: f.dataType for f in schema if not isinstance(f.dataType, T.StringType)}
    tests = [F.bool_or(is_timedelta_text(c)) if c not in kinds else
             F.count_if(F.col(c).isNotNull() & _typed(F.col(c), kinds[c]).isNull()) == 0
             for c in df.columns]
    fits = df.agg(*[t.alias(f"_{i}") for i, t in enumerate(tests)]).first()
    durations = [c for c, yes in zip(df.columns, fits) if yes and c not in kinds]
    columns = [timedelta_seconds(c).alias(c) if c in durations else
               _typed(F.col(c), kinds[c]).alias(c) if yes and c in kinds else F.col(c)
               for c, yes in zip(df.columns, fits)]
    return df.select(*columns), durations


def _column_report(table: DataFrame, name: str, durations: list[str]) -> DataFrame:
    """What each column of a table holds, from one aggregate over the table."""
    none = F.lit(None).cast("double")
    rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.count("*").alias("rows"), F.count(c).alias("filled"),
                     F.lit(c in durations).alias("is_duration"),
                     (F.sum(c) if c in durations else none).alias("total_s"))
            for c in table.columns]
    return table.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))


def land_csv(spark: SparkSession, folder: str, lake: str) -> DataFrame:
    """Write the lake tables of a landing folder and report what each column holds.

    ``lake`` must not hold these tables yet. Files that are missing are left out with a
    warning; a missing folder is an error. Repeated rows stay.
    """
    if not found(spark, folder):
        raise FileNotFoundError(f"no landing folder {folder}")
    reports = []
    for name, (pattern, raw) in LANDED_FILES.items():
        paths = found(spark, f"{folder}/{pattern}")
        if not paths:
            log.warning("no files %s in %s", pattern, folder)
            continue
        table, durations = typed_columns(read_csv_files(spark, paths), TABLES[raw])
        table.write.parquet(f"{lake}/{name}")
        stored = spark.read.schema(table.schema).parquet(f"{lake}/{name}")
        log.info("%s: %d rows", name, stored.count())
        reports.append(_column_report(stored, name, durations))
    if not reports:
        raise FileNotFoundError(f"no files to land in {folder}")
    return reduce(DataFrame.unionByName, reports)
