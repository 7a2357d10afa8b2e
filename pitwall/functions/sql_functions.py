"""SQL functions over the lap tables.

``register_sql_functions`` exposes the timing database's functions to Spark
SQL as temporary SQL functions with SQL bodies: Catalyst inlines them and
turns their correlated subqueries into joins and aggregates, so a query that
calls them for many rows stays a set-based plan.  The tables must be visible
as views named ``lap``, ``track``, ``car`` and ``engine``.

* ``lap_clock(ms)``: wrapped clock text of a millisecond value
* ``race_length_ms(id_driver, start, end, track_name)`` and ``race_length``
  (clock text): a driver's total lap time on a track within a range
* ``calculate_diff_ms(t1, t2)`` and ``calculate_diff`` (clock text): t1 - t2
* ``percentage_drivetrain_on_track(id_track, drivetrain)``: share of the
  track's laps, decimal(15,2), NULL for a track without laps
* ``filter_cars(engine_type, turbo, drivetrain, displacement[, min_weight,
  max_weight, min_bhp, max_bhp])``: table of matching ``id_car``
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitwall.sources.tables import Tables

# Milliseconds since 1970-01-01 from the date and time fields, free of the session time zone.
_EPOCH_MS = ("(CAST(unix_date(CAST({t} AS DATE)) AS BIGINT) * 86400000 + hour({t}) * 3600000 "
             "+ minute({t}) * 60000 + second({t}) * 1000 + CAST(date_format({t}, 'SSS') AS BIGINT))")

FUNCTION_DEFINITIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION lap_clock(ms BIGINT) RETURNS STRING RETURN
       CASE WHEN ms IS NULL THEN NULL ELSE format_string('%02d:%02d:%02d:%03d',
         pmod((((3 * pmod(ms, 86400000) + 5) div 10) * 10 + 1) div 3, 86400000) div 3600000,
         pmod(pmod((((3 * pmod(ms, 86400000) + 5) div 10) * 10 + 1) div 3, 86400000) div 60000, 60),
         pmod(pmod((((3 * pmod(ms, 86400000) + 5) div 10) * 10 + 1) div 3, 86400000) div 1000, 60),
         pmod(pmod((((3 * pmod(ms, 86400000) + 5) div 10) * 10 + 1) div 3, 86400000), 1000)) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION race_length_ms(p_driver BIGINT, p_start TIMESTAMP_NTZ,
         p_end TIMESTAMP_NTZ, p_track STRING) RETURNS BIGINT RETURN
       (SELECT sum(l.laptime_ms) FROM lap l JOIN track t ON l.id_track = t.id_track
        WHERE l.id_driver = p_driver AND l.date_time BETWEEN p_start AND p_end
          AND lower(rtrim(t.track_name)) = lower(rtrim(p_track)))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION race_length(p_driver BIGINT, p_start TIMESTAMP_NTZ,
         p_end TIMESTAMP_NTZ, p_track STRING) RETURNS STRING RETURN
       lap_clock(race_length_ms(p_driver, p_start, p_end, p_track))""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION calculate_diff_ms(t1 TIMESTAMP_NTZ, t2 TIMESTAMP_NTZ)
       RETURNS BIGINT RETURN {_EPOCH_MS.format(t='t1')} - {_EPOCH_MS.format(t='t2')}""",
    """CREATE OR REPLACE TEMPORARY FUNCTION calculate_diff(t1 TIMESTAMP_NTZ, t2 TIMESTAMP_NTZ)
       RETURNS STRING RETURN lap_clock(calculate_diff_ms(t1, t2))""",
    # Both counts read laps per (track, drivetrain) from one derived table, so
    # Catalyst turns the correlation into an equi-join on those two keys.
    """CREATE OR REPLACE TEMPORARY FUNCTION track_laps(p_track BIGINT) RETURNS BIGINT RETURN
       (SELECT coalesce(sum(x.n), 0) FROM (SELECT l.id_track, count(*) AS n FROM lap l
          JOIN car c ON l.id_car = c.id_car GROUP BY l.id_track) x WHERE x.id_track = p_track)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION track_drivetrain_laps(p_track BIGINT, p_drivetrain STRING)
       RETURNS BIGINT RETURN
       (SELECT coalesce(sum(x.n), 0) FROM (SELECT l.id_track, upper(rtrim(c.drivetrain)) AS dt, count(*) AS n
          FROM lap l JOIN car c ON l.id_car = c.id_car GROUP BY 1, 2) x
        WHERE x.id_track = p_track AND x.dt = upper(rtrim(p_drivetrain)))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION percentage_drivetrain_on_track(p_track BIGINT, p_drivetrain STRING)
       RETURNS DECIMAL(15, 2) RETURN
       CASE WHEN track_laps(p_track) = 0 THEN NULL ELSE
         CAST(CAST((20000 * track_drivetrain_laps(p_track, p_drivetrain) + track_laps(p_track))
                   div (2 * track_laps(p_track)) AS DECIMAL(17, 0)) / 100 AS DECIMAL(15, 2)) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION filter_cars(p_engine_type STRING, p_turbo BOOLEAN,
         p_drivetrain STRING, p_displacement INT, p_min_weight INT DEFAULT 0, p_max_weight INT DEFAULT 100000,
         p_min_bhp INT DEFAULT 0, p_max_bhp INT DEFAULT 30000)
       RETURNS TABLE (id_car BIGINT) RETURN
       SELECT c.id_car FROM car c JOIN engine e ON e.id_engine = c.id_engine
       WHERE lower(rtrim(e.engine_type)) = lower(rtrim(p_engine_type)) AND e.turbo = p_turbo
         AND lower(rtrim(c.drivetrain)) = lower(rtrim(p_drivetrain)) AND e.displacement = p_displacement
         AND c.curb_weight BETWEEN p_min_weight AND p_max_weight AND e.bhp BETWEEN p_min_bhp AND p_max_bhp""",
]


def register_sql_functions(spark: SparkSession, tables: Tables | None = None) -> None:
    """Create the views (when ``tables`` is given) and the SQL functions."""
    if tables is not None:
        for name in ("lap", "track", "car", "engine"):
            tables[name].createOrReplaceTempView(name)
    for statement in FUNCTION_DEFINITIONS:
        spark.sql(statement)
