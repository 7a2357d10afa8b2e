"""Reporting jobs over stored laps and dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitwall.functions.sql_functions import register_sql_functions
from pitwall.operators import analytics, leaderboards, model, ratings, sessions, usage
from pitwall.sources.tables import load_tables
from pitwall.sources.sinks import replace_table
from pitwall.session import checkpoint_root


def race_length(spark: SparkSession, tables_dir: str, id_driver: int = 1,
                track_name: str = "ridgeback circuit ",
                start: dt.datetime = dt.datetime(2025, 3, 1),
                end: dt.datetime = dt.datetime(2025, 3, 31, 23, 59, 59)) -> DataFrame:
    """Race length of one driver on one track over a time range."""
    t = load_tables(spark, tables_dir)
    return analytics.race_length_single(spark, t.lap, t.track, id_driver, track_name, start, end) \
        .select("id_driver", "track_name", "start", "end", "length_ms", "length_clock")


def race_length_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race length of every driver on every track per calendar month."""
    t = load_tables(spark, tables_dir)
    return analytics.race_length_monthly(t.lap, t.track)


def race_length_per_ruling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race length on every track within the time range of every stewards' ruling."""
    t = load_tables(spark, tables_dir)
    return analytics.race_length_per_ruling(t.lap, t.track, t.lap_ruling)


def overlapping_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps that began before the driver's earlier laps had ended."""
    return sessions.overlapping_laps(load_tables(spark, tables_dir).lap)


def track_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other drivers' laps that were running as each lap began."""
    return sessions.track_traffic(load_tables(spark, tables_dir).lap)


def lap_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running order of every track and day after every lap."""
    return leaderboards.lap_chart(load_tables(spark, tables_dir).lap)


def teammate_duels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins, losses and mean gap of every pair of teammates."""
    t = load_tables(spark, tables_dir)
    return leaderboards.teammate_duels(t.lap, t.driver)


def qualifying_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting grid of every track and day."""
    return leaderboards.qualifying_grid(load_tables(spark, tables_dir).lap)


def pace_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pace of every track, driver and car, each freed of the other two."""
    return ratings.pace_ratings(load_tables(spark, tables_dir).lap)


def race_length_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lap count and total lap time per driver and track."""
    t = load_tables(spark, tables_dir)
    return analytics.race_length_daily(t.lap).select(
        "id_driver", "id_track", "day", "lap_count", "length_ms", "length_clock")


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival lag of every feed row."""
    t = load_tables(spark, tables_dir)
    return analytics.arrival_lag(t.lap_feed)


def drivetrain_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivetrain shares of every track's laps."""
    t = load_tables(spark, tables_dir)
    return analytics.drivetrain_share(t.lap, t.car).select(
        "id_track", "drivetrain", "laps", "total", "percentage")


def drivetrain_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivetrain shares of every track's laps per calendar month."""
    t = load_tables(spark, tables_dir)
    return analytics.drivetrain_share_monthly(t.lap, t.car).select(
        "id_track", "month", "drivetrain", "laps", "total", "percentage")


def car_search(spark: SparkSession, tables_dir: str, engine_type: str | None = "V8",
               turbo: bool | None = True, drivetrain: str | None = "RWD",
               displacement: int | None = 3000, min_weight: int = 0, max_weight: int = 100000,
               min_bhp: int = 0, max_bhp: int = 30000, out_dir: str | None = None) -> DataFrame:
    """Search cars by specification and save the hits as ``filtered_cars``,
    replacing the previous result.

    Without ``out_dir`` the result has one fixed place under the session's
    shared folder."""
    t = load_tables(spark, tables_dir)
    hits = analytics.filter_cars(t.car, t.engine, engine_type, turbo, drivetrain, displacement,
                                 min_weight, max_weight, min_bhp, max_bhp)
    target = f"{out_dir or f'{checkpoint_root(spark)}/pitwall/car_search'}/filtered_cars"
    return replace_table(spark, hits, target)


def fastest_laps_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten fastest valid laps of every track, ties kept."""
    t = load_tables(spark, tables_dir)
    return leaderboards.fastest_laps(t.lap, 10).select(
        "id_track", "rank", "id_lap", "id_driver", "id_car", "date_time", "laptime_ms")


def personal_best_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's best valid lap on each track."""
    return leaderboards.personal_best_laps(load_tables(spark, tables_dir).lap)


def theoretical_best_lap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best sectors summed against the best actual lap, per driver and track."""
    return leaderboards.theoretical_best_lap(load_tables(spark, tables_dir).lap)


def track_driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers ranked on each track by personal best."""
    t = load_tables(spark, tables_dir)
    return leaderboards.track_driver_standings(t.lap, t.driver)


def track_day_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest valid laps per track and day."""
    return leaderboards.track_day_leaders(load_tables(spark, tables_dir).lap)


def gap_to_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap of every valid lap to its track's fastest valid lap of the day."""
    return leaderboards.gap_to_leader(load_tables(spark, tables_dir).lap)


def sector_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best split per track and sector and the drivers holding it."""
    return leaderboards.sector_leaders(load_tables(spark, tables_dir).lap)


def driver_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of valid lap times per driver and track."""
    return leaderboards.driver_consistency(load_tables(spark, tables_dir).lap)


def setup_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lap times per track and driver-aid settings."""
    return leaderboards.setup_effect(load_tables(spark, tables_dir).lap)


def approx_laptime_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lap time percentiles per track."""
    return leaderboards.approx_laptime_percentiles(load_tables(spark, tables_dir).lap)


def approx_distinct_drivers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct drivers per track and day."""
    return leaderboards.approx_distinct_drivers_daily(load_tables(spark, tables_dir).lap)


def car_spec_lap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap statistics per track and car specification."""
    t = load_tables(spark, tables_dir)
    return leaderboards.car_spec_lap_stats(t.lap, t.car, t.engine)


def dsq_rate_by_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split-check failures and disqualifications per driver."""
    return leaderboards.dsq_rate_by_driver(load_tables(spark, tables_dir).lap)


def lap_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps per track and normalised status."""
    return leaderboards.lap_status_counts(load_tables(spark, tables_dir).lap)


def car_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage of every car, unused cars included."""
    t = load_tables(spark, tables_dir)
    return usage.car_usage(t.car, t.lap)


def unused_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows that nothing references."""
    return usage.unused_dimension_rows(load_tables(spark, tables_dir).__getitem__)


def driver_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity span of every driver with laps."""
    t = load_tables(spark, tables_dir)
    return usage.driver_activity_span(t.lap, t.driver)


def engine_version_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine rows grouped into version families."""
    t = load_tables(spark, tables_dir)
    return usage.engine_version_families(t.engine, t.car)


def team_track_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap totals per team and track."""
    t = load_tables(spark, tables_dir)
    return usage.team_track_totals(t.lap, t.driver).select(
        "id_team", "id_track", "laps", "drivers", "length_ms", "length_clock")


def team_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers and laps of every team."""
    t = load_tables(spark, tables_dir)
    return usage.team_roster(t.team, t.driver, t.lap)


def manufacturer_lap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps, drivers and cars per manufacturer and track."""
    t = load_tables(spark, tables_dir)
    return usage.manufacturer_lap_counts(t.lap, t.car, t.manufacturer)


def nationality_lap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps and active drivers per nationality."""
    t = load_tables(spark, tables_dir)
    return usage.nationality_lap_counts(t.lap, t.driver, t.nationality)


def orphan_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps whose driver or car is gone."""
    t = load_tables(spark, tables_dir)
    return usage.orphan_laps(t.lap, t.driver, t.car)


def feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries in the lap feed."""
    t = load_tables(spark, tables_dir)
    return usage.feed_duplicates(t.lap_feed, t.lap)


def late_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that arrived more than an hour late."""
    return usage.late_laps(load_tables(spark, tables_dir).lap_feed)


def consecutive_lap_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap to the same driver's previous lap."""
    return sessions.consecutive_lap_gaps(load_tables(spark, tables_dir).lap)


def driver_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver sessions split at 30-minute gaps."""
    return sessions.driver_sessions(load_tables(spark, tables_dir).lap)


def stint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stints per driver, track and car."""
    return sessions.stint_summary(load_tables(spark, tables_dir).lap)


def driver_form_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling five-lap mean of valid laps."""
    return sessions.driver_form_rolling(load_tables(spark, tables_dir).lap)


def track_record_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps that set a new track record."""
    return sessions.track_record_progression(load_tables(spark, tables_dir).lap)


def sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March 2025 race lengths per driver and track, computed through the SQL
    functions, with each track's RWD share and the number of V8 turbo RWD
    3000 cars, all from one SQL query over the tables."""
    register_sql_functions(spark, load_tables(spark, tables_dir))
    return spark.sql(SQL_FUNCTIONS_REPORT)


SQL_FUNCTIONS_REPORT = """
WITH pairs AS (
  SELECT DISTINCT l.id_driver, l.id_track, t.track_name FROM lap l JOIN track t ON l.id_track = t.id_track
  WHERE l.date_time BETWEEN TIMESTAMP_NTZ '2025-03-01 00:00:00' AND TIMESTAMP_NTZ '2025-03-31 23:59:59')
SELECT p.id_driver, p.id_track, p.track_name,
       race_length_ms(p.id_driver, TIMESTAMP_NTZ '2025-03-01 00:00:00', TIMESTAMP_NTZ '2025-03-31 23:59:59',
                      p.track_name) AS length_ms,
       race_length(p.id_driver, TIMESTAMP_NTZ '2025-03-01 00:00:00', TIMESTAMP_NTZ '2025-03-31 23:59:59',
                   p.track_name) AS length_clock,
       percentage_drivetrain_on_track(p.id_track, 'RWD') AS rwd_percentage,
       (SELECT count(*) FROM filter_cars('V8', true, 'RWD', 3000)) AS matching_cars
FROM pairs p
"""


def laptime_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap time predictions for every valid lap, with held-out laps marked."""
    t = load_tables(spark, tables_dir)
    return model.laptime_model(t.lap, t.car, t.engine, t.track)
