"""Loading tables under all their constraints, in one pass per table.

A database takes rows one by one and turns away each that breaks a rule.  Here a
whole table is judged at once, with the same outcome as taking its rows in the
order of their ids: a row competes only with rows that are themselves loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import name_key
from pitwall.operators.integrity import FOREIGN_KEYS, UNIQUE_NAMES, breaks_row_rules
from pitwall.session import checkpoint_root
from pitwall.sources.schemas import LAP_NATURAL_KEY, PRIMARY_KEYS


def later_duplicates(rows: DataFrame, row_id: str, keys: list[str]) -> DataFrame:
    """Ids of the rows that share any one of ``keys`` with a loaded row of a lower id.

    With several keys, turning a row away can free a key for another one.  Each
    round loads the rows that come first in all of their keys and turns away those
    that share a key with them, until every row is settled.  NULL keys never match.
    """
    claims = F.explode(F.array(*[F.struct(F.lit(i).alias("no"), F.col(k).alias("key")) for i, k in enumerate(keys)]))
    claimed = rows.select(F.col(row_id).alias("id"), claims.alias("claim")).where("claim.key IS NOT NULL")
    if len(keys) == 1:
        first = claimed.groupBy("claim").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
        return claimed.join(first, "claim").where("id > first").select("id")
    checkpoint_root(rows.sparkSession)
    claimed = claimed.checkpoint()
    away = claimed.select("id").limit(0)
    while not claimed.isEmpty():
        first = claimed.groupBy("claim").agg(F.min("id").alias("first"))
        loaded = claimed.join(first, "claim").groupBy("id").agg(F.max(F.col("id") > F.col("first")).alias("behind")).where(
            "NOT behind").select("id")
        taken = claimed.join(loaded, "id", "left_semi").select("claim")
        beaten = claimed.join(taken, "claim", "left_semi").join(loaded, "id", "left_anti").select("id").distinct().checkpoint()
        away = away.union(beaten)
        claimed = claimed.join(loaded.union(beaten), "id", "left_anti").checkpoint()
    return away


def turned_away(rows: DataFrame, table: str, loaded: Callable[[str], DataFrame]) -> DataFrame:
    """(id, reason) of the rows of ``table`` that can't be loaded.

    The first reason that holds counts: ``value`` (the row breaks a rule on its own
    values), ``reference`` (it names a row that isn't among the ``loaded`` parents)
    or ``duplicate`` (a loaded row with a lower id has its name, flag or lap).  Ids
    must be unique; a row without one is turned away for its value.
    """
    row_id = PRIMARY_KEYS[table]
    judged = rows.withColumn("reason", F.when(breaks_row_rules(table), "value"))
    for child, column, parent in FOREIGN_KEYS:
        if child == table:
            # Few ids have no parent, so the many rows meet a small table.
            known = loaded(parent).select(F.col(PRIMARY_KEYS[parent]).alias(column))
            missing = rows.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
            judged = judged.join(missing.withColumn("_missing", F.lit("reference")), column, "left").withColumn(
                "reason", F.coalesce("reason", "_missing")).drop("_missing")
    keys = {c: name_key(c) for c in UNIQUE_NAMES.get(table, ())}
    if table == "lap":
        keys = {"natural": F.struct(*LAP_NATURAL_KEY)}
    sound = judged.where("reason IS NULL").select(row_id, *[key.alias(f"_{name}") for name, key in keys.items()])
    bad = judged.where("reason IS NOT NULL").select(F.col(row_id).alias("id"), "reason")
    if not keys:
        return bad
    return bad.unionByName(later_duplicates(sound, row_id, [f"_{name}" for name in keys]).withColumn("reason", F.lit("duplicate")))
