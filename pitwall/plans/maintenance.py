"""Table maintenance jobs.  New table versions are written to a fresh run
folder; the stored tables are read, never changed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import maintenance
from pitwall.session import new_run_dir
from pitwall.sources.sinks import replace_table
from pitwall.sources.tables import load_tables


def lap_rulings_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every stewards' ruling; rewrite the lap table; list covered laps."""
    t = load_tables(spark, tables_dir)
    run = out_dir or new_run_dir(spark, "lap_rulings_apply")
    decisions = replace_table(spark, maintenance.decide_rulings(t.lap, t.lap_ruling), f"{run}/decisions")
    replace_table(spark, maintenance.apply_rulings(t.lap, decisions), f"{run}/lap")
    return decisions


def ruling_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps covered and decided by each ruling."""
    t = load_tables(spark, tables_dir)
    return maintenance.ruling_impact(t.lap, t.lap_ruling)


def validate_lap_splits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recheck stored laps: DSQ and log every split mismatch."""
    t = load_tables(spark, tables_dir)
    run = out_dir or new_run_dir(spark, "validate_lap_splits")
    log = replace_table(spark, maintenance.validate_lap_splits(t.lap), f"{run}/invalidation_log")
    replace_table(spark, maintenance.disqualify_split_failures(t.lap), f"{run}/lap")
    return log


def drivers_to_delete(driver: DataFrame, ids: Iterable[int] | DataFrame | None) -> DataFrame:
    # Given as numbers or as a table with id_driver; team 1's drivers by default.
    if ids is None:
        return driver.where(F.col("id_team") == 1).select("id_driver")
    if isinstance(ids, DataFrame):
        return ids.select("id_driver").distinct()
    return driver.sparkSession.createDataFrame([(int(i),) for i in set(ids)], "id_driver long")


def vacated_parents(spark: SparkSession, tables_dir: str, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Teams and nationalities left without drivers if the drivers ``ids`` go (default: team 1's)."""
    t = load_tables(spark, tables_dir)
    return maintenance.vacated_parents(t.driver, t.team, t.nationality, drivers_to_delete(t.driver, ids))


def driver_removal(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Delete the drivers ``ids`` (default: team 1's), prune vacated parents, rewrite the tables."""
    t = load_tables(spark, tables_dir)
    run = out_dir or new_run_dir(spark, "driver_removal")
    ids = replace_table(spark, drivers_to_delete(t.driver, ids), f"{run}/deleted_ids")
    driver, team, nationality = maintenance.remove_drivers(t.driver, t.team, t.nationality, ids)
    driver = replace_table(spark, driver, f"{run}/driver")
    team = replace_table(spark, team, f"{run}/team")
    nationality = replace_table(spark, nationality, f"{run}/nationality")
    return (driver.select(F.lit("driver").alias("table_name"), F.col("id_driver").alias("id"))
            .unionByName(team.select(F.lit("team").alias("table_name"), F.col("id_team").alias("id")))
            .unionByName(nationality.select(F.lit("nationality").alias("table_name"),
                                            F.col("id_nationality").alias("id"))))


def driver_registration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register every requested driver and report each request's outcome."""
    t = load_tables(spark, tables_dir)
    run = out_dir or new_run_dir(spark, "driver_registration")
    out = maintenance.register_drivers(t.driver_request, t.driver, t.team, t.nationality, t.lap)
    report = replace_table(spark, out["report"], f"{run}/report")
    # Parents first, so an interrupted run leaves no driver pointing nowhere.
    replace_table(spark, out["new_countries"], f"{run}/nationality")
    replace_table(spark, out["new_teams"], f"{run}/team")
    replace_table(spark, out["new_drivers"], f"{run}/driver")
    replace_table(spark, out["rejected"], f"{run}/rejected")
    return report


def engine_versioning(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn engine updates into new versions; report every change."""
    t = load_tables(spark, tables_dir)
    run = out_dir or new_run_dir(spark, "engine_versioning")
    report, new_rows = maintenance.version_engines(t.engine, t.engine_change)
    report = replace_table(spark, report, f"{run}/report")
    replace_table(spark, report.where(F.col("outcome") == "versioned").select(
        F.col("new_id_engine").alias("id_engine"), "bhp", "engine_signature", "engine_type",
        "displacement", "turbo"), f"{run}/engine")
    replace_table(spark, report.where(F.col("outcome") != "versioned").select("seq", "id_engine", "outcome"),
                  f"{run}/unapplied_changes")
    return report
