"""Readers for paged results-API documents that have landed as JSON files.

Pages arrive either wrapped (``{"MRData": {"<X>Table": {"<Xs>": [...]}}}``)
or already unwrapped (one record per JSON object). A reader declares one
schema holding both shapes, explodes the wrapped records, keeps the bare
ones, and drops records repeated across overlapping pages. Every leaf of the
API is text, so values are cast with ``try_cast``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v, True) for k, v in fields.items()])


SEASON = _struct(season=S, url=S)
LOCATION = _struct(lat=S, long=S, locality=S, country=S)
CIRCUIT = _struct(circuitId=S, circuitName=S, url=S, Location=LOCATION)
DRIVER = _struct(driverId=S, permanentNumber=S, code=S, givenName=S, familyName=S,
                 dateOfBirth=S, nationality=S, url=S)
CONSTRUCTOR = _struct(constructorId=S, name=S, nationality=S)
RESULT = _struct(number=S, position=S, positionText=S, points=S, Driver=DRIVER,
                 Constructor=CONSTRUCTOR, grid=S, laps=S, status=S, Time=_struct(millis=S))
TIMING = _struct(driverId=S, position=S, time=S)
LAP = _struct(number=S, Timings=T.ArrayType(TIMING))
STOP = _struct(driverId=S, lap=S, stop=S, time=S, duration=S)
QUALI = _struct(number=S, position=S, Driver=DRIVER, Q1=S, Q2=S, Q3=S)
RACE = _struct(raceId=S, season=S, round=S, raceName=S, date=S, Circuit=_struct(circuitId=S),
               Results=T.ArrayType(RESULT), Laps=T.ArrayType(LAP),
               PitStops=T.ArrayType(STOP), QualifyingResults=T.ArrayType(QUALI))

# Wrapped table and list names of each record kind.
KINDS = {
    "seasons": ("SeasonTable", "Seasons", SEASON),
    "circuits": ("CircuitTable", "Circuits", CIRCUIT),
    "drivers": ("DriverTable", "Drivers", DRIVER),
    "races": ("RaceTable", "Races", RACE),
}


def read_records(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Records of one kind from wrapped or unwrapped pages, as one struct column ``r``."""
    table, items, record = KINDS[kind]
    wrapper = _struct(total=S, limit=S, offset=S,
                      **{table: _struct(**{items: T.ArrayType(record)})})
    schema = T.StructType([T.StructField("MRData", wrapper, True)] + list(record.fields))
    raw = _documents(spark, path, schema)
    wrapped = raw.where(F.col("MRData").isNotNull()).select(
        F.explode(F.col(f"MRData.{table}.{items}")).alias("r"))
    bare = raw.where(F.col("MRData").isNull()).select(
        F.struct(*[F.col(f.name) for f in record.fields]).alias("r"))
    bare = bare.where(F.to_json("r") != "{}")  # lines that are no record
    return wrapped.unionByName(bare)


def _documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every document of the files: one to a line, or a single one over several lines.

    A line that breaks off after an opening bracket or a comma shows that its file
    holds one long document; such files are read again as a whole.
    """
    named = F.col("_metadata.file_path").alias("_file")
    long = (spark.read.text(path).select("value", named)
            .where(F.col("value").rlike(r"[\[{,]\s*$")).select("_file").distinct())
    lines = spark.read.schema(schema).json(path).select("*", named)
    whole = spark.read.schema(schema).option("multiLine", True).json(path).select("*", named)
    return (lines.join(long, "_file", "left_anti")
            .unionByName(whole.join(long, "_file", "left_semi"))).drop("_file")


def json_dimensions(spark: SparkSession, path_seasons: str, path_circuits: str,
                    path_drivers: str) -> dict[str, DataFrame]:
    """Season, circuit and driver dimension records, repeats across pages dropped."""
    seasons = read_records(spark, path_seasons, "seasons").select(
        F.col("r.season").try_cast("int").alias("season"), F.col("r.url").alias("url")) \
        .dropDuplicates(["season"])
    circuits = read_records(spark, path_circuits, "circuits").select(
        F.col("r.circuitId").alias("circuit_ref"), F.col("r.circuitName").alias("circuit_name"),
        F.col("r.Location.locality").alias("locality"),
        F.col("r.Location.country").alias("country"),
        F.col("r.Location.lat").try_cast("double").alias("lat"),
        F.col("r.Location.long").try_cast("double").alias("lng"),
        F.col("r.url").alias("url")).dropDuplicates(["circuit_ref"])
    drivers = read_records(spark, path_drivers, "drivers").select(
        F.col("r.driverId").alias("driver_ref"), F.col("r.code").alias("code"),
        F.col("r.permanentNumber").try_cast("int").alias("permanent_number"),
        F.col("r.givenName").alias("given_name"), F.col("r.familyName").alias("family_name"),
        F.col("r.dateOfBirth").alias("dob"), F.col("r.nationality").alias("nationality"),
        F.col("r.url").alias("url")).dropDuplicates(["driver_ref"])
    return {"seasons": seasons, "circuits": circuits, "drivers": drivers}


def json_race_facts(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Results, lap, stop and qualifying fact tables from per-race documents.

    A document with an empty race list yields nothing. ``race_id`` tells races of
    different series apart; rows equal in every column are repeats across pages.
    """
    races = read_records(spark, path, "races").select(
        F.col("r.raceId").try_cast("bigint").alias("race_id"),
        F.col("r.season").try_cast("int").alias("season"),
        F.col("r.round").try_cast("int").alias("round"), F.col("r").alias("race"))
    results = races.select("race_id", "season", "round", F.explode("race.Results").alias("x")).select(
        "race_id", "season", "round", F.col("x.Driver.driverId").alias("driver_ref"),
        F.col("x.number").try_cast("int").alias("number"),
        F.col("x.Constructor.constructorId").alias("constructor_ref"),
        F.col("x.grid").try_cast("int").alias("grid"),
        F.col("x.position").try_cast("int").alias("position"),
        F.col("x.positionText").alias("position_text"),
        F.col("x.points").try_cast("double").alias("points"),
        F.col("x.laps").try_cast("int").alias("laps"), F.col("x.status").alias("status"),
        F.col("x.Time.millis").try_cast("bigint").alias("finish_time_ms")) \
        .distinct()
    laps = (races.select("race_id", "season", "round", F.explode("race.Laps").alias("l"))
            .select("race_id", "season", "round", F.col("l.number").try_cast("int").alias("lap"),
                    F.explode("l.Timings").alias("t"))
            .select("race_id", "season", "round", F.col("t.driverId").alias("driver_ref"), "lap",
                    F.col("t.position").try_cast("int").alias("position"),
                    F.col("t.time").alias("time"))
            .distinct())
    stops = races.select("race_id", "season", "round", F.explode("race.PitStops").alias("p")).select(
        "race_id", "season", "round", F.col("p.driverId").alias("driver_ref"),
        F.col("p.stop").try_cast("int").alias("stop"), F.col("p.lap").try_cast("int").alias("lap"),
        F.col("p.time").alias("time_of_day"), F.col("p.duration").alias("duration")) \
        .distinct()
    quali = races.select("race_id", "season", "round", F.explode("race.QualifyingResults").alias("q")).select(
        "race_id", "season", "round", F.col("q.Driver.driverId").alias("driver_ref"),
        F.col("q.position").try_cast("int").alias("position"),
        F.col("q.Q1").alias("q1"), F.col("q.Q2").alias("q2"), F.col("q.Q3").alias("q3")) \
        .distinct()
    return {"results": results, "laps": laps, "pit_stops": stops, "qualifying": quali}


def _stacked(tables: dict[str, tuple[DataFrame, dict[str, str]]], kind: str,
             schema: str) -> DataFrame:
    """Tables under each other: ``kind`` names the table, columns it lacks are null."""
    wanted = T.StructType.fromDDL(schema)
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias(kind), *[
        (F.col(columns[f.name]) if f.name in columns else F.lit(None)).cast(f.dataType)
        .alias(f.name) for f in wanted]) for name, (df, columns) in tables.items()])


def dimension_records(dimensions: dict[str, DataFrame]) -> DataFrame:
    """All dimension records in one table, ``ref`` being the season, circuit or driver."""
    own = ("circuit_name string, locality string, country string, lat double, lng double, "
           "code string, permanent_number int, given_name string, family_name string, "
           "dob string, nationality string, url string")
    columns = {
        "season": ("seasons", ["ref"]),
        "circuit": ("circuits", ["circuit_name", "locality", "country", "lat", "lng"]),
        "driver": ("drivers", ["code", "permanent_number", "given_name", "family_name", "dob",
                               "nationality", "url"])}
    refs = {"season": "season", "circuit": "circuit_ref", "driver": "driver_ref"}
    return _stacked({name: (dimensions[table], {c: c for c in held} | {"ref": refs[name]})
                     for name, (table, held) in columns.items()}, "dimension", f"ref string, {own}")


def fact_records(facts: dict[str, DataFrame]) -> DataFrame:
    """All race facts in one table; pit stops give their duration as ``time``."""
    race = {"race_id": "race_id", "season": "season", "round": "round", "driver_id": "driver_ref"}
    columns = {"results": {"position": "position", "points": "points"},
               "laps": {"lap": "lap", "position": "position", "time": "time"},
               "pit_stops": {"lap": "lap", "stop": "stop", "time": "duration"},
               "qualifying": {"position": "position"}}
    return _stacked({name: (facts[name], race | held) for name, held in columns.items()}, "fact",
                    "race_id bigint, season int, round int, driver_id string, lap int, stop int, "
                    "position int, points double, time string").distinct()


def fact_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per flattened table, as one small report."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
