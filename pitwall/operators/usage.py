"""How the dimensions are used: per-car, per-driver, per-team and
per-manufacturer activity, unused and orphaned rows, and feed deliveries.

Laps are reduced to one row per referenced id before they meet a dimension,
so joins handle a few thousand keys instead of every lap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import clock_text, epoch_micros, ms_between
from pitwall.functions.sqltext import clock_sql
from pitwall.operators.ingest import within_span
from pitwall.sources.schemas import LAP_NATURAL_KEY


def _one_per_id(df: DataFrame, key: str, *cols: str) -> DataFrame:
    # A dimension row per id; repeated ids keep their smallest values.
    return df.groupBy(key).agg(*[F.min(c).alias(c) for c in cols])


def car_usage(car: DataFrame, lap: DataFrame) -> DataFrame:
    """Laps, drivers, tracks and first and last use of every car."""
    use = lap.groupBy("id_car").agg(
        F.count("*").alias("laps"), F.countDistinct("id_driver").alias("drivers"),
        F.countDistinct("id_track").alias("tracks"), F.min("date_time").alias("first_lap"),
        F.max("date_time").alias("last_lap"))
    out = car.select("id_car", "car_name").join(use, "id_car", "left")
    return out.select("id_car", "car_name", *[F.coalesce(c, F.lit(0)).alias(c)
                                              for c in ("laps", "drivers", "tracks")],
                      "first_lap", "last_lap")


def unused_dimension_rows(get) -> DataFrame:
    """Dimension rows no child row references."""
    links = (("team", "id_team", "driver"), ("nationality", "id_nationality", "driver"),
             ("manufacturer", "id_manufacturer", "car"), ("engine", "id_engine", "car"),
             ("car", "id_car", "lap"), ("driver", "id_driver", "lap"), ("track", "id_track", "lap"))
    parts = []
    for parent, key, child in links:
        used = get(child).select(key).where(F.col(key).isNotNull()).distinct()
        parts.append(get(parent).select(key).join(used, key, "left_anti").select(
            F.lit(parent).alias("table_name"), F.col(key).cast("string").alias("row_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def driver_activity_span(lap: DataFrame, driver: DataFrame) -> DataFrame:
    """First and last lap, active days, laps and tracks of every lapping driver."""
    span = lap.groupBy("id_driver").agg(
        F.min("date_time").alias("first_lap"), F.max("date_time").alias("last_lap"),
        F.countDistinct(F.to_date("date_time")).alias("active_days"),
        F.count("*").alias("laps"), F.countDistinct("id_track").alias("tracks"))
    return span.join(_one_per_id(driver, "id_driver", "driver_name"), "id_driver", "left").select(
        "id_driver", "driver_name", "first_lap", "last_lap", "active_days", "laps", "tracks")


def engine_version_families(engine: DataFrame, car: DataFrame) -> DataFrame:
    """Engine rows grouped by the signature before its first ' MODIFIED '."""
    pos = F.instr("engine_signature", " MODIFIED ")
    rows = engine.where(F.col("engine_signature").isNotNull()).select(
        "id_engine", F.when(pos > 0, F.expr("substring(engine_signature, 1, instr(engine_signature, ' MODIFIED ') - 1)"))
        .otherwise(F.col("engine_signature")).alias("base"), (pos > 0).alias("modified"))
    cars = car.groupBy("id_engine").agg(F.count("*").alias("cars"))
    return (rows.join(cars, "id_engine", "left").groupBy("base").agg(
        F.count("*").alias("versions"), F.sum(F.col("modified").cast("long")).alias("modified_versions"),
        F.min("id_engine").alias("first_id"), F.max("id_engine").alias("last_id"),
        F.coalesce(F.sum("cars"), F.lit(0)).cast("long").alias("cars")))


def team_track_totals(lap: DataFrame, driver: DataFrame) -> DataFrame:
    """Laps, drivers and lap time per team and track via each lap's driver."""
    per_driver = lap.groupBy("id_driver", "id_track").agg(
        F.count("*").alias("laps"), F.sum("laptime_ms").alias("length_ms"))
    teams = driver.select("id_driver", "id_team")
    out = per_driver.join(teams, "id_driver").groupBy("id_team", "id_track").agg(
        F.sum("laps").alias("laps"), F.countDistinct("id_driver").alias("drivers"),
        F.sum("length_ms").alias("length_ms"))
    return out.withColumn("length_clock", clock_text("length_ms"))


def team_roster(team: DataFrame, driver: DataFrame, lap: DataFrame) -> DataFrame:
    """Drivers, active drivers and laps per team, teams without drivers included."""
    laps = lap.groupBy("id_driver").agg(F.count("*").alias("laps"))
    members = (driver.where(F.col("id_team").isNotNull()).select("id_driver", "id_team")
               .join(laps, "id_driver", "left")
               .groupBy("id_team").agg(F.count("*").alias("drivers"),
                                       F.count("laps").alias("active_drivers"),
                                       F.coalesce(F.sum("laps"), F.lit(0)).alias("laps")))
    out = team.select("id_team", "team_name").join(members, "id_team", "left")
    return out.select("id_team", "team_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                for c in ("drivers", "active_drivers", "laps")])


def manufacturer_lap_counts(lap: DataFrame, car: DataFrame, manufacturer: DataFrame) -> DataFrame:
    """Laps, drivers and cars per manufacturer and track."""
    per_car = lap.groupBy("id_car", "id_track", "id_driver").agg(F.count("*").alias("laps"))
    joined = (per_car.join(car.select("id_car", "id_manufacturer"), "id_car")
              .join(manufacturer.select("id_manufacturer", "manufacturer_name"), "id_manufacturer"))
    return joined.groupBy("id_manufacturer", "id_track", "manufacturer_name").agg(
        F.sum("laps").alias("laps"), F.countDistinct("id_driver").alias("drivers"),
        F.countDistinct("id_car").alias("cars"))


def nationality_lap_counts(lap: DataFrame, driver: DataFrame, nationality: DataFrame) -> DataFrame:
    """Laps and active drivers per nationality; no nationality is one group."""
    per_driver = lap.groupBy("id_driver").agg(F.count("*").alias("laps"))
    joined = per_driver.join(driver.select("id_driver", "id_nationality"), "id_driver")
    out = joined.groupBy("id_nationality").agg(F.countDistinct("id_driver").alias("drivers"),
                                               F.sum("laps").alias("laps"))
    names = _one_per_id(nationality, "id_nationality", "country_name")
    return out.join(names, "id_nationality", "left").select(
        "id_nationality", "country_name", "drivers", "laps")


def orphan_laps(lap: DataFrame, driver: DataFrame, car: DataFrame) -> DataFrame:
    """Laps whose driver or car no longer exists.

    Missing ids are found among the distinct referenced ids, then only laps
    holding one of them are read back.
    """
    def missing(key: str, parent: DataFrame) -> DataFrame:
        ids = lap.select(key).distinct()
        return ids.join(parent.select(key), key, "left_anti").withColumn(f"_{key}_missing", F.lit(True))

    out = (lap.select("id_lap", "id_driver", "id_car", "date_time")
              .join(missing("id_driver", driver), "id_driver", "left")
              .join(missing("id_car", car), "id_car", "left"))
    out = out.select("id_lap", "id_driver", "id_car", "date_time",
                     F.coalesce("_id_driver_missing", F.lit(False)).alias("driver_missing"),
                     F.coalesce("_id_car_missing", F.lit(False)).alias("car_missing"))
    return out.where(F.col("driver_missing") | F.col("car_missing"))


def feed_duplicates(lap_feed: DataFrame, lap: DataFrame) -> DataFrame:
    """Repeated deliveries: exact copies, stored laps resent, changed resends."""
    key = list(LAP_NATURAL_KEY)
    rows = lap_feed.groupBy(*lap_feed.columns).agg(F.count("*").alias("copies"))
    per_key = rows.groupBy(*key).agg(F.count("*").alias("_variants"))
    stored = (lap.select(*key).where(within_span(lap_feed)).join(lap_feed.select(*key).distinct(), key, "left_semi")
                 .distinct().withColumn("stored", F.lit(True)))
    out = (rows.join(per_key, key).join(stored, key, "left")
               .withColumn("stored", F.coalesce("stored", F.lit(False)))
               .withColumn("resent", F.col("_variants") > 1))
    return out.where((F.col("copies") > 1) | F.col("stored") | F.col("resent")).select(
        *key, "batch_id", "received_at", "laptime", "copies", "stored", "resent")


def late_laps(lap_feed: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Feed rows received more than ``threshold_ms`` (an hour) after the lap was driven."""
    late = lap_feed.where(epoch_micros("received_at") - epoch_micros("date_time") > threshold_ms * 1000)
    return late.select("batch_id", "id_driver", "id_track", "id_car", "date_time", "received_at",
                       ms_between("received_at", "date_time").alias("lateness_ms"))


# What the lap sheet takes through a lap's driver and car: the table that leads there, and the columns.
SHEET_COLUMNS = {
    "team": ("driver", ["team_name"]), "nationality": ("driver", ["country_name"]),
    "manufacturer": ("car", ["manufacturer_name"]), "engine": ("car", ["engine_type", "bhp", "displacement", "turbo"]),
}


def lap_sheet(get) -> DataFrame:
    """Every lap with its track, driver, team, country, car, manufacturer and engine.

    All values are as stored.  Columns that depend on a missing row are NULL.
    """
    wide = {}
    for table in ("driver", "car"):
        wide[table] = get(table)
        for parent, (child, columns) in SHEET_COLUMNS.items():
            if child == table:
                wide[table] = wide[table].join(get(parent).select(f"id_{parent}", *columns), f"id_{parent}", "left")
    sheet = get("lap").join(get("track"), "id_track", "left")
    for table, rows in wide.items():
        own = [c for c in rows.columns if not c.startswith("id_")]
        # A task then holds its share of these rows, instead of sorting its wide laps.
        sheet = sheet.join(rows.select(f"id_{table}", *own).hint("shuffle_hash"), f"id_{table}", "left")
    return sheet.select(*get("lap").columns, "track_name", "track_length", "driver_name", "team_name", "country_name", "car_name",
                        "manufacturer_name", "drivetrain", "curb_weight", "engine_type", "bhp", "displacement", "turbo")


LAP_SHEET_SQL = """
SELECT l.*, track_name, track_length, driver_name, team_name, country_name, car_name, manufacturer_name, drivetrain,
       curb_weight, engine_type, bhp, displacement, turbo
FROM lap l LEFT JOIN track USING (id_track) LEFT JOIN driver d USING (id_driver) LEFT JOIN team USING (id_team)
LEFT JOIN nationality USING (id_nationality) LEFT JOIN car c USING (id_car) LEFT JOIN manufacturer USING (id_manufacturer)
LEFT JOIN engine USING (id_engine)"""

CAR_USAGE_SQL = """
SELECT c.id_car, c.car_name, count(l.id_car) AS laps, count(DISTINCT l.id_driver) AS drivers,
       count(DISTINCT l.id_track) AS tracks, min(l.date_time) AS first_lap, max(l.date_time) AS last_lap
FROM car c LEFT JOIN lap l ON l.id_car = c.id_car GROUP BY c.id_car, c.car_name
"""

UNUSED_DIMENSION_ROWS_SQL = """
SELECT DISTINCT * FROM (
SELECT 'team' AS table_name, CAST(id_team AS VARCHAR) AS row_key FROM team
  WHERE id_team NOT IN (SELECT id_team FROM driver WHERE id_team IS NOT NULL)
UNION ALL SELECT 'nationality', CAST(id_nationality AS VARCHAR) FROM nationality
  WHERE id_nationality NOT IN (SELECT id_nationality FROM driver WHERE id_nationality IS NOT NULL)
UNION ALL SELECT 'manufacturer', CAST(id_manufacturer AS VARCHAR) FROM manufacturer
  WHERE id_manufacturer NOT IN (SELECT id_manufacturer FROM car WHERE id_manufacturer IS NOT NULL)
UNION ALL SELECT 'engine', CAST(id_engine AS VARCHAR) FROM engine
  WHERE id_engine NOT IN (SELECT id_engine FROM car WHERE id_engine IS NOT NULL)
UNION ALL SELECT 'car', CAST(id_car AS VARCHAR) FROM car
  WHERE id_car NOT IN (SELECT id_car FROM lap WHERE id_car IS NOT NULL)
UNION ALL SELECT 'driver', CAST(id_driver AS VARCHAR) FROM driver
  WHERE id_driver NOT IN (SELECT id_driver FROM lap WHERE id_driver IS NOT NULL)
UNION ALL SELECT 'track', CAST(id_track AS VARCHAR) FROM track
  WHERE id_track NOT IN (SELECT id_track FROM lap WHERE id_track IS NOT NULL))
"""

DRIVER_ACTIVITY_SPAN_SQL = """
SELECT l.id_driver, d.driver_name, min(l.date_time) AS first_lap, max(l.date_time) AS last_lap,
       count(DISTINCT CAST(l.date_time AS DATE)) AS active_days, count(*) AS laps,
       count(DISTINCT l.id_track) AS tracks
FROM lap l LEFT JOIN (SELECT id_driver, min(driver_name) AS driver_name FROM driver GROUP BY 1) d
  ON l.id_driver = d.id_driver
GROUP BY l.id_driver, d.driver_name
"""

ENGINE_VERSION_FAMILIES_SQL = """
WITH e AS (SELECT id_engine,
                  CASE WHEN strpos(engine_signature, ' MODIFIED ') > 0
                       THEN substr(engine_signature, 1, strpos(engine_signature, ' MODIFIED ') - 1)
                       ELSE engine_signature END AS base,
                  strpos(engine_signature, ' MODIFIED ') > 0 AS modified
           FROM engine WHERE engine_signature IS NOT NULL),
c AS (SELECT id_engine, count(*) AS cars FROM car GROUP BY 1)
SELECT base, count(*) AS versions, CAST(sum(CAST(modified AS INTEGER)) AS BIGINT) AS modified_versions,
       min(e.id_engine) AS first_id, max(e.id_engine) AS last_id, CAST(coalesce(sum(c.cars), 0) AS BIGINT) AS cars
FROM e LEFT JOIN c ON e.id_engine = c.id_engine GROUP BY base
"""

TEAM_TRACK_TOTALS_SQL = f"""
SELECT d.id_team, l.id_track, count(*) AS laps, count(DISTINCT l.id_driver) AS drivers,
       CAST(sum(l.laptime_ms) AS BIGINT) AS length_ms, {clock_sql('sum(l.laptime_ms)')} AS length_clock
FROM lap l JOIN driver d ON l.id_driver = d.id_driver GROUP BY 1, 2
"""

TEAM_ROSTER_SQL = """
WITH dl AS (SELECT d.id_driver, d.id_team, (SELECT count(*) FROM lap l WHERE l.id_driver = d.id_driver) AS laps
            FROM driver d WHERE d.id_team IS NOT NULL)
SELECT t.id_team, t.team_name, count(dl.id_driver) AS drivers,
       count(dl.id_driver) FILTER (WHERE dl.laps > 0) AS active_drivers,
       CAST(coalesce(sum(dl.laps), 0) AS BIGINT) AS laps
FROM team t LEFT JOIN dl ON dl.id_team = t.id_team GROUP BY t.id_team, t.team_name
"""

MANUFACTURER_LAP_COUNTS_SQL = """
SELECT c.id_manufacturer, l.id_track, m.manufacturer_name, count(*) AS laps,
       count(DISTINCT l.id_driver) AS drivers, count(DISTINCT l.id_car) AS cars
FROM lap l JOIN car c ON l.id_car = c.id_car JOIN manufacturer m ON c.id_manufacturer = m.id_manufacturer
GROUP BY 1, 2, 3
"""

NATIONALITY_LAP_COUNTS_SQL = """
WITH x AS (SELECT d.id_nationality, count(DISTINCT l.id_driver) AS drivers, count(*) AS laps
           FROM lap l JOIN driver d ON l.id_driver = d.id_driver GROUP BY 1)
SELECT x.id_nationality, n.country_name, x.drivers, x.laps
FROM x LEFT JOIN (SELECT id_nationality, min(country_name) AS country_name FROM nationality GROUP BY 1) n
  ON x.id_nationality = n.id_nationality
"""

ORPHAN_LAPS_SQL = """
SELECT id_lap, id_driver, id_car, date_time,
       id_driver NOT IN (SELECT id_driver FROM driver WHERE id_driver IS NOT NULL) AS driver_missing,
       id_car NOT IN (SELECT id_car FROM car WHERE id_car IS NOT NULL) AS car_missing
FROM lap
WHERE id_driver NOT IN (SELECT id_driver FROM driver WHERE id_driver IS NOT NULL)
   OR id_car NOT IN (SELECT id_car FROM car WHERE id_car IS NOT NULL)
"""

FEED_DUPLICATES_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM lap_feed GROUP BY ALL),
k AS (SELECT id_driver, id_track, id_car, date_time, count(*) AS variants FROM r GROUP BY 1, 2, 3, 4),
s AS (SELECT DISTINCT id_driver, id_track, id_car, date_time FROM lap)
SELECT r.id_driver, r.id_track, r.id_car, r.date_time, r.batch_id, r.received_at, r.laptime, r.copies,
       s.id_driver IS NOT NULL AS stored, k.variants > 1 AS resent
FROM r JOIN k USING (id_driver, id_track, id_car, date_time)
LEFT JOIN s USING (id_driver, id_track, id_car, date_time)
WHERE r.copies > 1 OR s.id_driver IS NOT NULL OR k.variants > 1
"""

LATE_LAPS_SQL = """
SELECT batch_id, id_driver, id_track, id_car, date_time, received_at,
       epoch_us(received_at) // 1000 - epoch_us(date_time) // 1000 AS lateness_ms
FROM lap_feed WHERE received_at > date_time + INTERVAL 1 HOUR
"""
