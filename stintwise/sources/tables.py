"""Scans of the landed Parquet tables under a root folder."""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stintwise.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder or ``name.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    Declaring the schema keeps types stable whatever the files hold and lets
    Parquet push filters and column pruning down to the scan.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def landed_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A raw table with those declared columns that its files really have.

    ``scan_table`` fills absent columns with nulls; checks need to see that they
    are absent. None if the table is missing or its files can't be read.
    """
    try:
        present = set(spark.read.parquet(table_path(root, name)).columns)
    except (PySparkException, Py4JJavaError):
        return None
    schema = T.StructType([f for f in TABLES[name].fields if f.name in present])
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).lap_timings`` scans on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name)
        return self._cache[name]

    def exists(self, name: str) -> bool:
        path = table_path(self.root, name)
        if "://" in path and not path.startswith("file:"):
            return True
        return os.path.exists(path)
