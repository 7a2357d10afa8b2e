"""Filling the stored tables from one wide sheet of laps.

A line of the sheet names its driver, car and track instead of giving ids.  Names
that differ only in case or trailing spaces are one row, whose values come from the
lowest line that names it.  Only names and line numbers are grouped; the values are
then fetched from the few lines that were chosen.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import name_key
from pitwall.operators.identity import assign_ids
from pitwall.operators.merging import NAMES
from pitwall.sources.schemas import PRIMARY_KEYS, SCHEMAS
from pitwall.sources.sinks import keep

# A line without any of these can't become a lap.
REQUIRED = ("laptime_ms", "engine_type", "track_name", "driver_name", "car_name", "manufacturer_name")
# What the lines refer to directly, and what those rows refer to in turn.
PARENTS = {"track": (), "driver": ("team", "nationality"), "car": ("manufacturer", "engine")}


def value_columns(table: str) -> list[str]:
    """The columns of ``table`` that a sheet holds: all but ids."""
    return [c for c in SCHEMAS[table].fieldNames() if not c.startswith("id_")]


def is_complete() -> Column:
    """Whether a line has all that a lap needs."""
    return reduce(Column.__and__, (F.col(c).isNotNull() for c in REQUIRED))


def row_key(table: str) -> Column:
    """What makes two lines mean one row of ``table``: its name, or all values of an engine."""
    return name_key(NAMES[table]) if table in NAMES else F.struct(*value_columns(table))


def new_rows(lines: DataFrame, table: str) -> DataFrame:
    """Numbered rows of ``table``, one per distinct key in ``lines``: its id, _key, and the line that creates it.

    ``line`` must be unique.  Lines with a NULL name create nothing.
    """
    named = lines.where(F.col(NAMES[table]).isNotNull()) if table in NAMES else lines
    first = named.groupBy(row_key(table).alias("_key")).agg(F.min("line").alias("line"))
    values = [c for t in (table, *PARENTS.get(table, ())) for c in value_columns(t)]
    return assign_ids(keep(first).join(lines.select("line", *values), "line"), [F.col("line")], 0, PRIMARY_KEYS[table])


def with_reference(rows: DataFrame, parents: DataFrame, table: str) -> DataFrame:
    """``rows`` with the id of the row of ``table`` that they name, NULL if they name none."""
    known = parents.select(F.col("_key").alias("_named"), PRIMARY_KEYS[table])
    return rows.join(known, row_key(table) == F.col("_named"), "left").drop("_named")


def split_sheet(lines: DataFrame, save: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Make the eight tables from complete ``lines``; list every row made besides laps.

    ``save`` writes a table under a name and returns it read back.  The result has
    table_name, the creating line, name (NULL for engines) and laps, the number of
    laps that lead to the row.
    """
    made, laps = {}, lines.select("line", *value_columns("lap"), *[NAMES[table] for table in PARENTS])
    for table, parents in PARENTS.items():
        rows = save(f"created/{table}", new_rows(lines, table))
        own_key = rows.select(PRIMARY_KEYS[table], "_key")
        rows = rows.drop("_key")
        for parent in parents:
            made[parent] = save(f"created/{parent}", new_rows(rows.drop(PRIMARY_KEYS[table]), parent))
            save(parent, made[parent].select(*SCHEMAS[parent].fieldNames()))
            rows = with_reference(rows, made[parent], parent)
        made[table] = rows
        save(table, rows.select(*SCHEMAS[table].fieldNames()))
        laps = with_reference(laps, own_key, table).drop(NAMES[table])
    laps = save("lap", assign_ids(laps, [F.col("line")], 0, "id_lap").select(*SCHEMAS["lap"].fieldNames()))

    def listed(table: str, counts: DataFrame) -> DataFrame:
        name = F.col(NAMES[table]) if table in NAMES else F.lit(None).cast("string")
        return made[table].join(counts, PRIMARY_KEYS[table]).select(
            F.lit(table).alias("table_name"), "line", name.alias("name"), "laps")

    report = []
    for table, parents in PARENTS.items():
        counts = laps.groupBy(PRIMARY_KEYS[table]).agg(F.count("*").alias("laps"))
        report.append(listed(table, counts))
        for parent in parents:
            through = made[table].join(counts, PRIMARY_KEYS[table]).groupBy(PRIMARY_KEYS[parent])
            report.append(listed(parent, through.agg(F.sum("laps").alias("laps"))))
    return reduce(DataFrame.unionByName, report)
