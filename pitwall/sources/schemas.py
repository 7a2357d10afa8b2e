"""Declared schemas of the stored tables and the raw inputs.

Ids are 64-bit; durations are integer milliseconds (``*_ms``); timestamps carry
no zone.  Raw feed rows carry clock text that the ingest jobs parse.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()
H, B, TS = T.ShortType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "track": _schema(("id_track", L), ("track_name", S), ("track_length", T.DecimalType(10, 3))),
    "nationality": _schema(("id_nationality", L), ("country_name", S), ("flag_url", S)),
    "manufacturer": _schema(("id_manufacturer", L), ("manufacturer_name", S)),
    "team": _schema(("id_team", L), ("team_name", S)),
    "driver": _schema(("id_driver", L), ("id_team", L), ("id_nationality", L), ("driver_name", S)),
    "engine": _schema(("id_engine", L), ("bhp", H), ("engine_signature", S), ("engine_type", S),
                      ("displacement", H), ("turbo", B)),
    "car": _schema(("id_car", L), ("car_name", S), ("id_manufacturer", L), ("id_engine", L),
                   ("drivetrain", S), ("curb_weight", H)),
    "lap": _schema(("id_lap", L), ("id_driver", L), ("id_track", L), ("id_car", L),
                   ("date_time", TS), ("laptime_ms", L), ("split1_ms", L), ("split2_ms", L),
                   ("split3_ms", L), ("abs_setting", H), ("traction_control_setting", H),
                   ("esp", B), ("lap_info", S)),
    "lap_feed": _schema(("batch_id", L), ("received_at", TS), ("id_driver", L), ("id_track", L),
                        ("id_car", L), ("date_time", TS), ("laptime", S), ("split1", S),
                        ("split2", S), ("split3", S), ("abs_setting", H),
                        ("traction_control_setting", H), ("esp", B), ("lap_info", S)),
    "driver_request": _schema(("seq", L), ("driver_name", S), ("country_name", S), ("team_name", S),
                              ("flag_url", S), ("requested_at", TS)),
    "lap_ruling": _schema(("seq", L), ("id_driver", L), ("start_time", TS), ("end_time", TS),
                          ("has_info", B), ("info", S)),
    "engine_change": _schema(("seq", L), ("id_engine", L), ("set_columns", T.ArrayType(S)),
                             ("bhp", H), ("engine_type", S), ("displacement", H), ("turbo", B),
                             ("engine_signature", S), ("modified_at", TS)),
}

STORED_TABLES = ("track", "nationality", "manufacturer", "team", "driver", "engine", "car", "lap")
INPUT_TABLES = ("lap_feed", "driver_request", "lap_ruling", "engine_change")

# Primary key of every stored table: its first column.
PRIMARY_KEYS = {name: SCHEMAS[name].fieldNames()[0] for name in STORED_TABLES}

# Natural key of a lap; at most one stored lap per driver, track, car and time.
LAP_NATURAL_KEY = ("id_driver", "id_track", "id_car", "date_time")

# Feed columns that a stored lap takes over unchanged.
FEED_KEY_COLUMNS = ("batch_id", "received_at", "id_driver", "id_track", "id_car", "date_time")
