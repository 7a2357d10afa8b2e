"""Skew-safe helpers against plain windows, plan shape, approximations,
the lap time model, SQL functions and strict appends."""

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.functions.sql_functions import register_sql_functions
from pitwall.operators import analytics, integrity, leaderboards, model, sessions, usage
from pitwall.operators.sequence import prior_aggregate, prior_last_k, previous_row, rank_by_value
from pitwall.plans import reports
from pitwall.sources.schemas import STORED_TABLES
from pitwall.sources.tables import load_tables

from tests.conftest import data_dir
from tests.oracle import normalized
from tests.rows import frame, lap


@pytest.fixture(scope="module")
def skewed(spark):
    """Rows where key 0 holds a third of everything, with repeated values."""
    n = 6000
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 17).alias("k"),
        F.col("id").alias("seq"),
        (F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
            F.lit(0), F.lit(0), (F.col("id") * 37 % 20000).cast("int"))).alias("t"),
        (F.col("id") * 7919 % 101).alias("v"))


def test_prior_aggregates_match_plain_windows(skewed):
    order = ["t", "seq"]
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select("seq", F.min("v").over(w).alias("mn"), F.coalesce(F.sum("v").over(w), F.lit(0))
                             .alias("sm"), F.lag("seq").over(Window.partitionBy("k").orderBy(*order)).alias("prev"),
                             F.collect_list("v").over(Window.partitionBy("k").orderBy(*order).rowsBetween(-3, -1))
                             .alias("last3"))
    bucket = F.to_date("t")
    got = prior_aggregate(skewed, ["k"], order, bucket, F.col("v"), "min", "mn")
    got = prior_aggregate(got, ["k"], order, bucket, F.col("v"), "sum", "sm")
    got = previous_row(got, ["k"], order, bucket, ["seq"], "p")
    got = prior_last_k(got, ["k"], order, bucket, F.col("v"), 3, "last3")
    got = got.select("seq", "mn", "sm", F.col("p.seq").alias("prev"), "last3")
    assert normalized(got.collect()) == normalized(expected.collect())


def test_rank_by_value_matches_rank(skewed):
    expected = skewed.select("seq", F.rank().over(Window.partitionBy("k").orderBy("v")).alias("r"))
    got = rank_by_value(skewed, ["k"], "v", "r").select("seq", "r")
    assert normalized(got.collect()) == normalized(expected.collect())
    top = rank_by_value(skewed, ["k"], "v", "r", max_rank=3)
    assert normalized(top.select("seq", "r").collect()) == normalized(expected.where("r <= 3").collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.consecutive_lap_gaps, reports.driver_sessions, reports.stint_summary,
                                 reports.driver_form_rolling, reports.track_record_progression,
                                 reports.fastest_laps_top10, reports.track_driver_standings,
                                 reports.sql_functions, reports.race_length_monthly])
def test_ordered_jobs_plan_without_python_or_cartesian(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_laps_are_scanned_no_more_than_needed(spark):
    lap = load_tables(spark, data_dir("sf0.001")).lap
    scans = lambda df: _plan(df).count("FileScan parquet")
    assert scans(sessions.driver_sessions(lap)) == scans(sessions.stint_summary(lap)) == 1
    assert scans(sessions.track_record_progression(lap)) == 2
    get = lambda table: lap if table == "lap" else frame(spark, table, [])
    assert scans(integrity.integrity_audit(get)) <= 6
    assert "PushedFilters: [Or(" in _plan(integrity.check_not_null(get, ["lap"]))


def test_lap_windows_are_split_by_day(spark):
    lap = load_tables(spark, data_dir("sf0.001")).lap
    plan = _plan(sessions.consecutive_lap_gaps(lap))
    assert "_bucket" in plan and "SinglePartition" not in plan


def test_race_length_pushes_driver_and_range_to_scan(spark):
    plan = _plan(reports.race_length(spark, data_dir("sf0.001")))
    assert "PushedFilters" in plan and "EqualTo(id_driver,1)" in plan and "GreaterThanOrEqual(date_time" in plan


def test_approximations_within_bounds(spark):
    lap = load_tables(spark, data_dir("sf0.01")).lap
    valid = leaderboards.valid_laps(lap)
    exact = {}
    for r in valid.groupBy("id_track").agg(F.sort_array(F.collect_list("laptime_ms")).alias("xs")).collect():
        exact[r.id_track] = r.xs
    for r in leaderboards.approx_laptime_percentiles(lap).collect():
        xs = exact[r.id_track]
        assert r.n == len(xs)
        slack = max(1, 0.01 * r.n)
        for q, value in ((50, r.p50_ms), (90, r.p90_ms), (99, r.p99_ms)):
            target = math.ceil(q / 100 * r.n)
            positions = [i + 1 for i, x in enumerate(xs) if x == value]
            assert positions and min(abs(p - target) for p in positions) <= slack
    approx = leaderboards.approx_distinct_drivers_daily(lap)
    exact_d = lap.groupBy("id_track", F.to_date("date_time").alias("day")).agg(
        F.countDistinct("id_driver").alias("d"), F.count("*").alias("n"))
    rows = approx.join(exact_d, ["id_track", "day"]).collect()
    assert rows and all(abs(r.drivers_approx - r.d) <= 0.05 * r.d and r.laps == r.n for r in rows)


def test_laptime_model_held_out_accuracy(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    scored = model.laptime_model(t.lap, t.car, t.engine, t.track)
    train_means = scored.where(~F.col("held_out")).groupBy("id_track").agg(F.avg("laptime_ms").alias("m"))
    held = scored.where("held_out").join(train_means, "id_track")
    global_mean = scored.where(~F.col("held_out")).agg(F.avg("laptime_ms")).head()[0]
    stats = held.agg(F.sqrt(F.avg(F.col("error_ms") ** 2)).alias("model"),
                     F.sqrt(F.avg((F.col("m") - F.col("laptime_ms")) ** 2)).alias("track_mean"),
                     F.sqrt(F.avg((F.lit(global_mean) - F.col("laptime_ms")) ** 2)).alias("global_mean"),
                     F.count("*").alias("n")).head()
    # The track carries almost all of the signal; the model must capture it
    # and lose nothing against per-track means on laps it never saw.
    assert stats.n > 1000 and stats.model < 0.5 * stats.global_mean
    assert stats.model <= 1.01 * stats.track_mean
    assert scored.count() == leaderboards.valid_laps(t.lap).join(t.car, "id_car").join(
        t.engine.select("id_engine"), "id_engine").count()


def test_sql_functions_agree_with_dataframe_jobs(spark):
    folder = data_dir("sf0.01")
    t = load_tables(spark, folder)
    register_sql_functions(spark, t)
    shares = spark.sql("SELECT id_track, d AS drivetrain, percentage_drivetrain_on_track(id_track, d) AS p "
                       "FROM (SELECT DISTINCT id_track FROM lap) LATERAL VIEW explode(array('RWD', 'FWD', 'AWD')) x AS d")
    frame = analytics.drivetrain_share(t.lap, t.car).select("id_track", "drivetrain", "percentage")
    assert normalized(shares.collect()) == normalized(frame.where(F.col("drivetrain").isin("RWD", "FWD", "AWD"))
                                                      .collect())
    report = reports.sql_functions(spark, folder)
    direct = analytics.race_length(t.lap, t.track, report.select(
        "id_driver", "track_name", F.lit("2025-03-01 00:00:00").cast("timestamp_ntz").alias("start"),
        F.lit("2025-03-31 23:59:59").cast("timestamp_ntz").alias("end")))
    assert normalized(report.select("id_driver", "track_name", "length_ms", "length_clock").collect()) == \
        normalized(direct.select("id_driver", "track_name", "length_ms", "length_clock").collect())
    gap = spark.sql("SELECT calculate_diff_ms(TIMESTAMP_NTZ '2024-01-01 12:00:00', "
                    "TIMESTAMP_NTZ '2024-01-01 12:00:01.5') AS ms, calculate_diff(TIMESTAMP_NTZ "
                    "'2024-01-01 12:00:00', TIMESTAMP_NTZ '2024-01-01 12:00:01.5') AS c").head()
    assert (gap.ms, gap.c) == (-1500, "23:59:58:500")
    cars = spark.sql("SELECT id_car FROM filter_cars('V8', true, 'RWD', 2500)")
    assert normalized(cars.collect()) == normalized(
        analytics.filter_cars(t.car, t.engine, "V8", True, "RWD", 2500).collect())


def test_pushed_time_bounds_ignore_the_session_time_zone(spark):
    folder = data_dir("sf0.01")
    utc = reports.race_length(spark, folder).head()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        pacific = reports.race_length(spark, folder).head()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc.length_ms is not None and pacific.length_ms == utc.length_ms


def test_wide_sheet_does_not_sort_laps(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = {name: frame(spark, name, []) for name in STORED_TABLES}
        plan = usage.lap_sheet(tables.__getitem__)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("ShuffledHashJoin") == 2
