"""Small hand-built tables for edge cases."""

from __future__ import annotations

import datetime as dt

from pitwall.sources.schemas import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s declared schema; missing fields are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def lap(id_lap, driver=1, track=1, car=1, when="2024-05-01 10:00:00", ms=90000, s1=30000, s2=30000,
        s3=30000, info=None, abs_setting=None, tc=None, esp=None) -> dict:
    return {"id_lap": id_lap, "id_driver": driver, "id_track": track, "id_car": car, "date_time": ts(when),
            "laptime_ms": ms, "split1_ms": s1, "split2_ms": s2, "split3_ms": s3, "lap_info": info,
            "abs_setting": abs_setting, "traction_control_setting": tc, "esp": esp}
