"""Jobs that rewrite several stored tables together.

Results go to a fresh run folder below ``spark.checkpoint.dir``, or to
``out_dir``; the tables that are read never change.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import constraints, ingest, maintenance, merging, sheet as sheets, usage
from pitwall.operators.identity import last_used_ids
from pitwall.plans.maintenance import drivers_to_delete
from pitwall.session import new_run_dir
from pitwall.sources.schemas import PRIMARY_KEYS, STORED_TABLES
from pitwall.sources.sinks import keep, replace_table
from pitwall.sources.tables import load_tables
from pitwall.sources.versions import commit_tables, current_version, open_tables


def load_with_constraints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the eight tables under all their rules; list the rows turned away and why.

    Parents are loaded first.  Loaded laps whose splits mismatch are disqualified
    and logged.
    """
    t = load_tables(spark, tables_dir)
    run = out_dir or new_run_dir(spark, "load_with_constraints")
    loaded, away = {}, []
    for table in STORED_TABLES:
        row_id = PRIMARY_KEYS[table]
        rejected = replace_table(spark, constraints.turned_away(t[table], table, loaded.get), f"{run}/rejected/{table}")
        rows = t[table].where(F.col(row_id).isNotNull()).join(rejected.select(F.col("id").alias(row_id)), row_id, "left_anti")
        if table == "lap":
            replace_table(spark, maintenance.validate_lap_splits(rows), f"{run}/invalidation_log")
            rows = maintenance.disqualify_split_failures(rows)
        loaded[table] = replace_table(spark, rows, f"{run}/{table}")
        away.append(rejected.select(F.lit(table).alias("table_name"), "id", "reason"))
    return reduce(DataFrame.unionByName, away)


def merge_duplicate_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge rows stored twice under one name and rewrite every reference to them."""
    t = load_tables(spark, tables_dir)
    run = out_dir or new_run_dir(spark, "merge_duplicate_names")
    get = t.__getitem__
    merges = replace_table(spark, merging.count_moved(get, merging.duplicate_names(get)), f"{run}/merged")
    for table in (*merging.NAMES, "lap"):
        replace_table(spark, merging.merge_rows(get, merges, table), f"{run}/{table}")
    return merges


def lap_sheet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one wide table of all laps with everything that is known of their track, driver and car."""
    sheet = usage.lap_sheet(load_tables(spark, tables_dir).__getitem__)
    return replace_table(spark, sheet, f"{out_dir or new_run_dir(spark, 'lap_sheet')}/lap_sheet")


def import_lap_sheet(spark: SparkSession, sheet: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Fill eight new tables from a sheet of laps; list the tracks, drivers, cars and other rows it created.

    ``sheet`` has a unique ``line`` and the stored tables' columns other than ids.
    Lines that can't become a lap are set aside in ``incomplete``.
    """
    run = out_dir or new_run_dir(spark, "import_lap_sheet")
    # The sheet may be a long query, and is read many times.
    sheet = keep(sheet)
    replace_table(spark, sheet.where(~sheets.is_complete()), f"{run}/incomplete")
    return sheets.split_sheet(sheet.where(sheets.is_complete()), lambda name, df: replace_table(spark, df, f"{run}/{name}"))


def apply_all_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Apply all pending changes in one run and count what each table gained and lost.

    In this order, each on what the one before left: the drivers ``ids`` are deleted
    (default: team 1's), requested drivers registered, engines versioned, the lap
    feed ingested and stewards' rulings applied.  The five changed tables become
    current together, at the very end.  Run again with the same ``out_dir``, the job
    goes on from there; its new ids also lie above those of rows deleted since.
    """
    store = out_dir or new_run_dir(spark, "apply_all_changes")
    run = f"{store}/runs/{uuid.uuid4().hex}"
    t = open_tables(spark, store, load_tables(spark, tables_dir))
    last = last_used_ids(t.__getitem__)
    last |= {name: max(last[name], row.last_id) for name, row in current_version(spark, store).items()}

    def keep(name: str, df: DataFrame) -> DataFrame:
        return replace_table(spark, df, f"{run}/{name}")

    gone = keep("deleted_ids", drivers_to_delete(t.driver, ids))
    left = {name: keep(f"after_removal/{name}", df) for name, df in zip(
        ("driver", "team", "nationality"), maintenance.remove_drivers(t.driver, t.team, t.nationality, gone))}
    registered = maintenance.register_drivers(t.driver_request, left["driver"], left["team"], left["nationality"], t.lap, last)
    new = {name: keep(f"new/{name}", registered[rows]) for name, rows in (
        ("nationality", "new_countries"), ("team", "new_teams"), ("driver", "new_drivers"))}
    keep("rejected/driver_request", registered["rejected"])
    changes, engines = maintenance.version_engines(t.engine, t.engine_change, last["engine"])
    new["engine"] = keep("new/engine", engines)
    keep("rejected/engine_change", changes.where("outcome = 'rejected'").select("seq", "id_engine", "outcome"))
    now = {name: keep(name, left.get(name, t[name]).unionByName(new[name])) for name in new}

    fed = keep("ingest", ingest.ingest_feed(t.lap_feed, t.lap, now["driver"], t.track, t.car, last["lap"]))
    keep("rejected/lap_feed", ingest.rejected_rows(fed))
    keep("invalidation_log", ingest.invalidation_log(fed))
    new["lap"] = ingest.accepted_laps(fed)
    laps = t.lap.unionByName(new["lap"])
    decisions = keep("decisions", maintenance.decide_rulings(laps, t.lap_ruling))
    now["lap"] = keep("lap", maintenance.apply_rulings(laps, decisions))

    rows, made = [], {}
    for name in ("driver", "team", "nationality", "engine", "lap"):
        before, added = t[name].count(), new[name].count()
        removed = before - left[name].count() if name in left else 0
        rows.append((name, before, removed, added, decisions.count() if name == "lap" else 0, before - removed + added))
        made[name] = (f"{run}/{name}", last[name] + added)
    commit_tables(spark, store, made)
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_removed long, rows_added long, "
                                       "rows_updated long, rows_after long")
