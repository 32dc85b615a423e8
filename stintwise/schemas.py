"""Declared schemas of the raw racing tables, as they land."""

from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = (T.StringType(), T.IntegerType(), T.LongType(),
                           T.DoubleType(), T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CIRCUITS = _schema(("circuit_ref", _S), ("circuit_name", _S), ("locality", _S),
                   ("country", _S), ("lat", _D), ("lng", _D), ("length_m", _I),
                   ("altitude_m", _I))

DRIVERS = _schema(("driver_ref", _S), ("code", _S), ("permanent_number", _I),
                  ("given_name", _S), ("family_name", _S), ("dob", _S),
                  ("nationality", _S), ("url", _S))

RACES = _schema(("race_id", _L), ("series", _S), ("season", _I), ("round", _I),
                ("race_name", _S), ("circuit_ref", _S), ("race_date", _S),
                ("start_time", _S), ("url", _S), ("scheduled_laps", _I))

LAP_TIMINGS = _schema(("race_id", _L), ("season", _I), ("round", _I),
                      ("driver_ref", _S), ("lap", _I), ("position", _I), ("time", _S))

SESSION_LAPS = _schema(
    ("race_id", _L), ("season", _I), ("round", _I), ("session_type", _S),
    ("driver", _S), ("driver_number", _S), ("lap_number", _D), ("lap_time", _S),
    ("sector1_time", _S), ("sector2_time", _S), ("sector3_time", _S),
    ("pit_in_time", _S), ("pit_out_time", _S), ("compound", _S), ("tyre_life", _D),
    ("stint", _D), ("fresh_tyre", _B), ("track_status", _S), ("is_accurate", _B),
    ("position", _D), ("track_temp", _D), ("air_temp", _D), ("rainfall", _S))

CAR_SAMPLES = _schema(
    ("race_id", _L), ("season", _I), ("round", _I), ("session_type", _S),
    ("driver", _S), ("lap_number", _I), ("sample_ts", _TS), ("received_at", _TS),
    ("time_s", _D), ("rpm", _I), ("speed", _D), ("n_gear", _I), ("throttle", _D),
    ("brake", _B), ("drs", _I), ("distance", _D), ("x", _D), ("y", _D), ("z", _D),
    ("source", _S))

WEATHER_SAMPLES = _schema(
    ("race_id", _L), ("session_type", _S), ("time_s", _D), ("air_temp", _D),
    ("humidity", _D), ("pressure", _D), ("rainfall", _B), ("track_temp", _D),
    ("wind_direction", _I), ("wind_speed", _D))

PIT_STOPS = _schema(("race_id", _L), ("season", _I), ("round", _I), ("driver_ref", _S),
                    ("stop", _I), ("lap", _I), ("time_of_day", _S), ("duration", _S))

RACE_RESULTS = _schema(
    ("race_id", _L), ("season", _I), ("round", _I), ("driver_ref", _S),
    ("driver_info", _S), ("number", _I), ("constructor_ref", _S),
    ("constructor_name", _S), ("grid", _I), ("position", _I), ("position_text", _S),
    ("points", _D), ("laps", _I), ("status", _S), ("finish_time_ms", _L),
    ("fastest_lap", _I))

PLAN_STOP = T.StructType([T.StructField("lap", _I, True),
                          T.StructField("compound", _S, True)])

PIT_PLANS = _schema(("plan_id", _L), ("race_id", _L), ("driver_ref", _S), ("label", _S),
                    ("stops", T.ArrayType(PLAN_STOP, True)), ("created_at", _TS))

RUN_CHECKPOINTS = _schema(
    ("checkpoint_id", _L), ("run_id", _S), ("model", _S), ("worker_index", _I),
    ("epoch", _I), ("val_loss", _D), ("uri", _S), ("saved_at", _TS),
    ("metrics", _schema(("mae", _D), ("rmse", _D), ("accuracy", _D))))

TABLES: dict[str, T.StructType] = {
    "circuits": CIRCUITS,
    "drivers": DRIVERS,
    "races": RACES,
    "lap_timings": LAP_TIMINGS,
    "session_laps": SESSION_LAPS,
    "car_samples": CAR_SAMPLES,
    "weather_samples": WEATHER_SAMPLES,
    "pit_stops": PIT_STOPS,
    "race_results": RACE_RESULTS,
    "pit_plans": PIT_PLANS,
    "run_checkpoints": RUN_CHECKPOINTS,
}
