"""Merging rows that were stored twice under one name.

Of rows whose names differ only in case or trailing spaces, the one with the
lowest id stays.  A small table maps every other id to it; all tables that refer
to merged rows are rewritten through that map.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import name_key
from pitwall.operators.integrity import FOREIGN_KEYS
from pitwall.sources.schemas import PRIMARY_KEYS

# The name that identifies a row of each table.
NAMES = {"team": "team_name", "nationality": "country_name", "driver": "driver_name",
         "manufacturer": "manufacturer_name", "track": "track_name", "car": "car_name"}
REFERENCES = [(child, column, parent) for child, column, parent in FOREIGN_KEYS if parent in NAMES]


def duplicate_names(get: Callable[[str], DataFrame]) -> DataFrame:
    """(table_name, id, kept_id) of every row whose name a row with a lower id has; NULL names never match."""

    def repeats(table: str) -> DataFrame:
        rows = get(table).select(F.col(PRIMARY_KEYS[table]).alias("id"), name_key(NAMES[table]).alias("name"))
        kept = rows.where("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("kept_id"), F.count("*").alias("n"))
        return rows.join(kept.where("n > 1"), "name").where("id > kept_id").select(
            F.lit(table).alias("table_name"), "id", "kept_id")

    return reduce(DataFrame.unionByName, map(repeats, NAMES))


def _merged(merges: DataFrame, table: str, column: str) -> DataFrame:
    return merges.where(F.col("table_name") == table).select(F.col("id").alias(column), "kept_id")


def count_moved(get: Callable[[str], DataFrame], merges: DataFrame) -> DataFrame:
    """``merges`` with ``moved``, the number of rows that refer to each merged row."""

    def moved(child: str, column: str, parent: str) -> DataFrame:
        return get(child).select(column).join(_merged(merges, parent, column), column, "left_semi").groupBy(column).agg(
            F.count("*").alias("moved")).select(F.lit(parent).alias("table_name"), F.col(column).alias("id"), "moved")

    counts = reduce(DataFrame.unionByName, (moved(*reference) for reference in REFERENCES))
    return merges.join(counts, ["table_name", "id"], "left").select(
        "table_name", "id", "kept_id", F.coalesce("moved", F.lit(0)).cast("long").alias("moved"))


def merge_rows(get: Callable[[str], DataFrame], merges: DataFrame, table: str) -> DataFrame:
    """``table`` without merged rows, its references naming the rows that stay."""
    rows = get(table)
    columns = rows.columns
    if table in NAMES:
        key = PRIMARY_KEYS[table]
        rows = rows.join(_merged(merges, table, key), key, "left_anti")
    for child, column, parent in REFERENCES:
        if child == table:
            rows = rows.join(_merged(merges, parent, column), column, "left").withColumn(
                column, F.coalesce("kept_id", column)).drop("kept_id")
    return rows.select(*columns)


MERGE_DUPLICATE_NAMES_SQL = "\nUNION ALL ".join(f"""
SELECT '{table}' AS table_name, id, kept_id, (SELECT count(*) FROM {child} WHERE {column} = r.id) AS moved
FROM (SELECT {PRIMARY_KEYS[table]} AS id,
             min({PRIMARY_KEYS[table]}) OVER (PARTITION BY lower(rtrim({NAMES[table]}, ' '))) AS kept_id
      FROM {table} WHERE {NAMES[table]} IS NOT NULL) r
WHERE id > kept_id""" for child, column, table in REFERENCES)
