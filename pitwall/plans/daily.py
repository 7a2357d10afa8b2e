"""Jobs that keep a lap store divided by day current, and what is derived from it.

The store lies below ``out_dir``, or in a fresh run folder.  Its first run starts
it from the lap table; each further one goes on from there, and finds nothing
to do if no feed laps or rulings have come in.  One run at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import changes, ingest, maintenance
from pitwall.operators.identity import high_water_mark
from pitwall.session import new_run_dir
from pitwall.sources.daily import of_days, open_days, write_days
from pitwall.sources.sinks import replace_table
from pitwall.sources.tables import load_tables


def with_day(lap: DataFrame) -> DataFrame:
    return lap.withColumn("day", F.to_date("date_time"))


def pending_changes(spark: SparkSession, tables_dir: str, store: str, run: str) -> tuple[DataFrame, list[dt.date], DataFrame]:
    """What the feed and all rulings change in the stored laps: the change set, its days, and these days' laps afterwards."""
    t = load_tables(spark, tables_dir)
    stored = open_days(spark, f"{store}/lap", with_day(t.lap))
    lap = stored.drop("day")
    fed = replace_table(spark, ingest.ingest_feed(t.lap_feed, lap, t.driver, t.track, t.car, high_water_mark(lap, "id_lap")),
                        f"{run}/ingest")
    replace_table(spark, ingest.rejected_rows(fed), f"{run}/rejected")
    replace_table(spark, ingest.invalidation_log(fed), f"{run}/invalidation_log")
    accepted = ingest.accepted_laps(fed)
    decisions = replace_table(spark, maintenance.decide_rulings(lap.unionByName(accepted), t.lap_ruling), f"{run}/decisions")
    changed = replace_table(spark, changes.lap_changes(lap, accepted, decisions), f"{run}/changes")
    days = [row.day for row in changed.select("day").distinct().collect()]
    now = of_days(stored, days).drop("day").unionByName(accepted)
    return changed, days, with_day(maintenance.apply_rulings(now, decisions))


def lap_store_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply feed laps and rulings to the lap store; report what each day gained and whether it was rewritten."""
    store = out_dir or new_run_dir(spark, "lap_store_update")
    run = f"{store}/runs/{uuid.uuid4().hex}"
    changed, days, now = pending_changes(spark, tables_dir, store, run)
    before = open_days(spark, f"{store}/lap", now).groupBy("day").agg(F.count("*").alias("laps_before"))
    report = replace_table(spark, changes.changes_per_day(before, changed), f"{run}/report")
    if days:
        write_days(now, f"{store}/lap")
    return report


def driver_totals_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh stored daily driver totals from the laps that change; list all totals.

    The laps are written last.  A run that breaks off before finds the same
    changes again, and the same totals.
    """
    store = out_dir or new_run_dir(spark, "driver_totals_refresh")
    run, path, key = f"{store}/runs/{uuid.uuid4().hex}", f"{store}/driver_totals", list(changes.TOTAL_KEY)
    changed, days, now = pending_changes(spark, tables_dir, store, run)
    totals = open_days(spark, path, changes.driver_totals(open_days(spark, f"{store}/lap", now)))
    fresh = replace_table(spark, changes.refresh_totals(of_days(totals, days), now, changed), f"{run}/driver_totals")
    if days:
        kept = of_days(totals, days).join(fresh, key, "left_anti")
        write_days(kept.unionByName(fresh.drop("changed")), path)
        write_days(now, f"{store}/lap")
    current = spark.read.schema(totals.schema).parquet(path).join(fresh.select(*key, "changed"), key, "left")
    return current.na.fill(False, ["changed"]).select(*key, *changes.TOTALS, "changed")
