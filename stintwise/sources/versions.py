"""Numbered versions of a dataset that readers see whole or not at all."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from stintwise.sources.files import found

LOG = ("entry long, version int, name string, location string, columns string, rows long, "
       "current int")


class VersionStore:
    """A folder with the data of each version and a log of releases.

    A release writes its data to a folder of its own and then adds one entry to the log,
    which makes it visible and current. Data without an entry is never read, so a release
    that breaks off changes nothing, and a new attempt starts afresh. Nothing is replaced:
    a version stays as it was released, and going back is one more entry. Two writers that
    add the same entry at once collide, and one of them fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> list[Row]:
        """The log, oldest entry first; it has one short row for each release."""
        if not found(self.spark, f"{self.path}/log/entry=*/_SUCCESS"):
            return []
        return sorted(self.spark.read.schema(LOG).json(f"{self.path}/log").collect(),
                      key=lambda e: e.entry)

    def _add(self, number: int, **values: object) -> None:
        row = [tuple(values.get(k) for k in ("version", "name", "location", "columns", "rows",
                                             "current"))]
        self.spark.createDataFrame(row, LOG.partition(", ")[2]).coalesce(1).write.json(
            f"{self.path}/log/entry={number}")

    def release(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version, make it current and return its number."""
        entries = self.entries()
        version = 1 + max((e.version for e in entries if e.version), default=0)
        location = f"data/{version}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{location}")
        written = self.spark.read.schema(df.schema).parquet(f"{self.path}/{location}")
        self._add(len(entries) + 1, version=version, name=name, location=location,
                  columns=df.schema.json(), rows=written.count(), current=version)
        return version

    def _released(self, version: int) -> Row:
        for entry in self.entries():
            if entry.version == version:
                return entry
        raise ValueError(f"no complete version {version} in {self.path}")

    def current(self) -> int:
        """The version that readers get who name none."""
        if entries := self.entries():
            return entries[-1].current
        raise ValueError(f"no version in {self.path}")

    def go_back(self, version: int) -> None:
        """Make an earlier version current again; its data stays where it is."""
        self._add(len(self.entries()) + 1, current=self._released(version).version)

    def read(self, version: int | None = None) -> DataFrame:
        """A version with the columns it was released with."""
        entry = self._released(self.current() if version is None else version)
        schema = T.StructType.fromJson(json.loads(entry.columns))
        return self.spark.read.schema(schema).parquet(f"{self.path}/{entry.location}").select(
            *schema.names)
