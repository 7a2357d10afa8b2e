"""Filling the stored tables from a sheet that names drivers, cars and tracks."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.sheet import PARENTS, value_columns
from pitwall.plans.store import import_lap_sheet
from pitwall.sources.schemas import SCHEMAS
from tests.rows import ts

TABLES = ["lap", *PARENTS, *[parent for parents in PARENTS.values() for parent in parents]]
SHEET = T.StructType([T.StructField("line", T.LongType())] + [SCHEMAS[t][c] for t in TABLES for c in value_columns(t)])


def sheet(spark, *lines: dict):
    """Made-up lines that differ from a plain one in the given values."""
    plain = {"date_time": ts("2024-05-01 10:00:00"), "laptime_ms": 90000, "track_name": "Ring", "driver_name": "Ann", "team_name": "Red",
             "country_name": "Chad", "car_name": "Bolt", "manufacturer_name": "Volt", "engine_type": "V8", "bhp": 400}
    return spark.createDataFrame([tuple((plain | line).get(c) for c in SHEET.fieldNames()) for line in lines], SHEET)


def test_lowest_line_creates_each_row(spark, scratch):
    made = import_lap_sheet(spark, sheet(
        spark,
        {"line": 7, "driver_name": "ANN  ", "team_name": "Blue", "bhp": 500},
        {"line": 3, "team_name": None},
        {"line": 5, "driver_name": "Bo", "car_name": "Dart", "track_name": "ring "},
        {"line": 9, "driver_name": "Cy", "team_name": "RED", "car_name": "Ember", "bhp": None},
        {"line": 10, "driver_name": "Cy", "car_name": "Flint", "bhp": None},
        {"line": 1, "driver_name": None}, {"line": 2, "laptime_ms": None}), scratch)
    assert {tuple(r) for r in made.collect()} == {
        ("track", 3, "Ring", 5), ("driver", 3, "Ann", 2), ("driver", 5, "Bo", 1), ("driver", 9, "Cy", 2),
        # Ann's first line names no team, so the later one doesn't count.
        ("team", 5, "Red", 3), ("nationality", 3, "Chad", 5), ("manufacturer", 3, "Volt", 5),
        ("car", 3, "Bolt", 2), ("car", 5, "Dart", 1), ("car", 9, "Ember", 1), ("car", 10, "Flint", 1),
        # Engines are alike if all their values are, missing ones included.
        ("engine", 3, None, 3), ("engine", 9, None, 2)}
    stored = {t: spark.read.parquet(f"{scratch}/{t}") for t in TABLES}
    assert {t: df.schema for t, df in stored.items()} == {t: SCHEMAS[t] for t in TABLES}
    assert [r.id_lap for r in stored["lap"].orderBy("id_lap").collect()] == [1, 2, 3, 4, 5]
    assert {r.line for r in spark.read.parquet(f"{scratch}/incomplete").collect()} == {1, 2}
    ann = stored["driver"].where("driver_name = 'Ann'").head()
    assert ann.id_team is None and ann.id_nationality == 1


def test_sheet_is_worked_out_once(spark, scratch):
    """Names drawn anew at each reading would leave laps without their drivers."""
    drawn = sheet(spark, {"line": 1}, {"line": 2}).withColumn("driver_name", F.expr("uuid()"))
    made = import_lap_sheet(spark, drawn, scratch)
    assert {(r.line, r.laps) for r in made.where("table_name = 'driver'").collect()} == {(1, 1), (2, 1)}


def test_empty_sheet_makes_empty_tables(spark, scratch):
    assert import_lap_sheet(spark, sheet(spark).limit(0), scratch).isEmpty()
    assert all(spark.read.parquet(f"{scratch}/{t}").isEmpty() for t in TABLES)
