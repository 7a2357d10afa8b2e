"""Race totals, time gaps, drivetrain shares and the car search.

Each is a set-based job: it takes a table of requests (or whole tables) and
answers every row at once, rather than one call per value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import clock_text, ms_between, ntz_literal
from pitwall.functions.numeric import hundredths_share
from pitwall.functions.sqltext import clock_sql, share_sql
from pitwall.functions.text import ALLOWED_DRIVETRAINS, name_key, status_key


def laps_in_ranges(lap: DataFrame, ranges: DataFrame) -> DataFrame:
    """``timed`` (laps with a time) and ``length_ms`` (their sum) of a driver on a track, per range.

    ``ranges`` has ``id_driver, id_track, start, end``, all inclusive; ranges
    without a timed lap are left out.  What a range costs doesn't depend on its length: running
    totals over days are looked up at its first and last day, and only the laps
    of these two days are compared with the exact times.
    """
    driven, key = ["id_driver", "id_track"], ["id_driver", "id_track", "start", "end"]
    ranges = ranges.select(*key).distinct().where(F.col("start") <= F.col("end"))
    timed = lap.where(F.col("laptime_ms").isNotNull()).select(
        *driven, "date_time", "laptime_ms", F.to_date("date_time").alias("_day"))
    # Both ends of every range: laps before its first day are taken from those before its last.
    ends = ranges.select(*key, F.explode(F.array(
        F.struct(F.to_date("start").alias("_day"), F.lit(-1).alias("_sign")),
        F.struct(F.to_date("end").alias("_day"), F.lit(1).alias("_sign")))).alias("_at")).select(*key, "_at.*")
    days = timed.groupBy(*driven, "_day").agg(F.count("*").alias("_n"), F.sum("laptime_ms").alias("_ms"))
    both = ends.withColumn("_order", F.lit(0)).unionByName(days.withColumn("_order", F.lit(1)), allowMissingColumns=True)
    before = Window.partitionBy(*driven).orderBy("_day", "_order").rowsBetween(Window.unboundedPreceding, 0)
    whole = both.withColumn("_n", F.sum("_n").over(before)).withColumn("_ms", F.sum("_ms").over(before)).where("_order = 0")
    edges = ends.join(timed, [*driven, "_day"]).where(
        F.when(F.col("_sign") < 0, F.col("date_time") < F.col("start")).otherwise(F.col("date_time") <= F.col("end")))
    edges = edges.select(*key, "_sign", F.lit(1).cast("long").alias("_n"), F.col("laptime_ms").alias("_ms"))
    return whole.select(*edges.columns).unionByName(edges).groupBy(*key).agg(
        F.sum(F.col("_sign") * F.col("_n")).alias("timed"), F.sum(F.col("_sign") * F.col("_ms")).alias("length_ms")).where("timed > 0")


def race_length(lap: DataFrame, track: DataFrame, requests: DataFrame) -> DataFrame:
    """Total lap time of a driver on a named track within an inclusive range.

    ``requests`` has ``id_driver, track_name, start, end``.  Every lap of the
    driver on that track with ``start <= date_time <= end`` counts, in any car
    and with any status; the driver table is not consulted.  Adds
    ``length_ms`` (64-bit sum) and ``length_clock``; both are NULL when no timed
    lap matches, the track is unknown or ``start`` is after ``end``.
    """
    keys = ["id_driver", "track_name", "start", "end"]
    # The track table is a small fixed dimension, so it is broadcast.
    tracks = F.broadcast(track.select("id_track", name_key("track_name").alias("_track_key")))
    asked = requests.select(*keys, name_key("track_name").alias("_track_key")).distinct().join(tracks, "_track_key")
    found = laps_in_ranges(lap, asked)
    lengths = asked.join(found, ["id_driver", "id_track", "start", "end"]).groupBy(*keys).agg(
        F.sum("length_ms").cast("long").alias("length_ms"))
    return requests.join(lengths, keys, "left").withColumn("length_clock", clock_text("length_ms"))


def race_length_per_ruling(lap: DataFrame, track: DataFrame, lap_ruling: DataFrame) -> DataFrame:
    """For every ruling and track, the driver's race length within the ruling's own range."""
    # The tracks are a small fixed dimension, so they are literals of the plan.
    tracks = F.array(*[F.struct(F.lit(r.id_track).alias("id_track"), F.lit(r.track_name).alias("track_name"))
                       for r in track.select("id_track", "track_name").collect()])
    asked = lap_ruling.select("seq", "id_driver", F.col("start_time").alias("start"), F.col("end_time").alias("end"),
                              F.explode(tracks).alias("track")).select("*", "track.*")
    return race_length(lap, track, asked).select("seq", "id_track", "length_ms", "length_clock")


RACE_LENGTH_PER_RULING_SQL = f"""
WITH r AS (SELECT seq, t.id_track, (
    SELECT CAST(sum(l.laptime_ms) AS BIGINT) FROM lap l JOIN track n USING (id_track)
    WHERE l.id_driver = lap_ruling.id_driver AND l.date_time BETWEEN start_time AND end_time
      AND lower(rtrim(n.track_name)) = lower(rtrim(t.track_name))) AS length_ms FROM lap_ruling, track t)
SELECT seq, id_track, length_ms, {clock_sql('length_ms')} AS length_clock FROM r"""


def race_length_monthly(lap: DataFrame, track: DataFrame) -> DataFrame:
    """Race length of every driver on every track in every month they drove it.

    One request per (driver, track name, calendar month) is derived from the
    laps and answered by ``race_length`` in a single job.
    """
    month = F.trunc(F.to_date("date_time"), "month")
    pairs = (lap.select("id_driver", "id_track", month.alias("month")).distinct()
                .join(F.broadcast(track.select("id_track", "track_name")), "id_track")
                .select("id_driver", "track_name", "month").distinct())
    requests = pairs.select(
        "id_driver", "track_name", "month", F.col("month").cast("timestamp_ntz").alias("start"),
        (F.add_months("month", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")).alias("end"))
    return race_length(lap, track, requests).select("id_driver", "track_name", "month", "length_ms",
                                                    "length_clock")


def race_length_single(spark: SparkSession, lap: DataFrame, track: DataFrame, id_driver: int,
                       track_name: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``race_length`` for one call; the driver and range reach the Parquet scan."""
    request = spark.createDataFrame(
        [(id_driver, track_name, start, end)],
        "id_driver bigint, track_name string, start timestamp_ntz, end timestamp_ntz")
    pruned = lap.where((F.col("id_driver") == F.lit(id_driver))
                       & F.col("date_time").between(ntz_literal(start), ntz_literal(end)))
    return race_length(pruned, track, request)


def race_length_daily(lap: DataFrame) -> DataFrame:
    """Lap count and total lap time per driver, track and calendar day."""
    daily = (lap.groupBy("id_driver", "id_track", F.to_date("date_time").alias("day"))
                .agg(F.count("*").alias("lap_count"), F.sum("laptime_ms").alias("length_ms")))
    return daily.withColumn("length_clock", clock_text("length_ms"))


def time_gap(df: DataFrame, later: str, earlier: str, prefix: str = "diff") -> DataFrame:
    """Add ``<prefix>_ms`` = later - earlier and its wrapped ``<prefix>_clock``."""
    return (df.withColumn(f"{prefix}_ms", ms_between(later, earlier))
              .withColumn(f"{prefix}_clock", clock_text(f"{prefix}_ms")))


def arrival_lag(lap_feed: DataFrame) -> DataFrame:
    """Gap between a feed row's arrival and its lap time, for every feed row."""
    rows = lap_feed.select("batch_id", "id_driver", "id_track", "id_car", "date_time", "received_at")
    return time_gap(rows, "received_at", "date_time")


def _lap_drivetrains(lap: DataFrame, car: DataFrame, *group: Column | str) -> DataFrame:
    # Laps are counted per car first, so only one row per car and group
    # reaches the join with the car table.
    per_car = lap.groupBy("id_car", *group).agg(F.count("*").alias("laps"))
    cars = car.select("id_car", status_key("drivetrain").alias("drivetrain"))
    return per_car.join(cars, "id_car", "inner")


def drivetrain_share(lap: DataFrame, car: DataFrame) -> DataFrame:
    """Share of each track's laps per drivetrain, as a percentage.

    Every track with laps gets a row for RWD, FWD and AWD, plus one for each
    other drivetrain value (NULL included) it has laps with.  The laps are
    scanned once: the per-track totals and the zero rows come from one small
    array per track of its drivetrain counts.
    """
    per_dt = (_lap_drivetrains(lap, car, "id_track")
              .groupBy("id_track", "drivetrain").agg(F.sum("laps").alias("laps")))
    per_track = per_dt.groupBy("id_track").agg(F.collect_list(F.struct("drivetrain", "laps")).alias("_dts"))
    standard = F.array(*[F.lit(d) for d in ALLOWED_DRIVETRAINS])
    missing = F.filter(standard, lambda d: ~F.exists("_dts", lambda x: x["drivetrain"].eqNullSafe(d)))
    zeros = F.transform(missing, lambda d: F.struct(d.alias("drivetrain"), F.lit(0).cast("long").alias("laps")))
    total = F.aggregate("_dts", F.lit(0).cast("long"), lambda acc, x: acc + x["laps"])
    rows = per_track.select("id_track", total.alias("total"), F.inline(F.concat("_dts", zeros)))
    return rows.withColumn("percentage", hundredths_share(F.col("laps"), F.col("total")))


def drivetrain_share_monthly(lap: DataFrame, car: DataFrame) -> DataFrame:
    """Share of each track's laps per drivetrain in every calendar month."""
    month = F.trunc(F.col("date_time").cast("date"), "month").alias("month")
    per_dt = (_lap_drivetrains(lap, car, "id_track", month)
              .groupBy("id_track", "month", "drivetrain").agg(F.sum("laps").alias("laps")))
    # A window over the aggregated rows: a few per track and month.
    total = F.sum("laps").over(Window.partitionBy("id_track", "month"))
    return (per_dt.withColumn("total", total)
                  .withColumn("percentage", hundredths_share(F.col("laps"), F.col("total"))))


def filter_cars(car: DataFrame, engine: DataFrame, engine_type: str | None, turbo: bool | None,
                drivetrain: str | None, displacement: int | None, min_weight: int = 0,
                max_weight: int = 100000, min_bhp: int = 0, max_bhp: int = 30000) -> DataFrame:
    """Cars whose engine and body match four values and two inclusive ranges.

    Text compares ignoring case and trailing spaces; a NULL argument matches
    nothing, and cars with an unknown engine never match.
    """
    def eq(col: Column, value: object) -> Column:
        return col == F.lit(value) if value is not None else F.lit(False)

    engines = engine.where(
        eq(name_key("engine_type"), None if engine_type is None else engine_type.rstrip(" ").lower())
        & eq(F.col("turbo"), turbo) & eq(F.col("displacement"), displacement)
        & F.col("bhp").between(min_bhp, max_bhp)).select("id_engine")
    cars = car.where(
        eq(name_key("drivetrain"), None if drivetrain is None else drivetrain.rstrip(" ").lower())
        & F.col("curb_weight").between(min_weight, max_weight)).select("id_car", "id_engine")
    return cars.join(engines, "id_engine", "left_semi").select("id_car")


RACE_LENGTH_DAILY_SQL = f"""
SELECT id_driver, id_track, CAST(date_time AS DATE) AS day, count(*) AS lap_count,
       CAST(sum(laptime_ms) AS BIGINT) AS length_ms, {clock_sql('sum(laptime_ms)')} AS length_clock
FROM lap GROUP BY 1, 2, 3
"""

ARRIVAL_LAG_SQL = f"""
SELECT batch_id, id_driver, id_track, id_car, date_time, received_at,
       epoch_us(received_at) // 1000 - epoch_us(date_time) // 1000 AS diff_ms,
       {clock_sql('epoch_us(received_at) // 1000 - epoch_us(date_time) // 1000')} AS diff_clock
FROM lap_feed
"""

DRIVETRAIN_SHARE_SQL = f"""
WITH j AS (SELECT l.id_track, upper(rtrim(c.drivetrain)) AS drivetrain
           FROM lap l JOIN car c ON l.id_car = c.id_car),
tot AS (SELECT id_track, count(*) AS total FROM j GROUP BY 1),
cnt AS (SELECT id_track, drivetrain, count(*) AS laps FROM j GROUP BY 1, 2),
keys AS (SELECT id_track, drivetrain FROM cnt
         UNION SELECT id_track, d FROM tot, (VALUES ('RWD'), ('FWD'), ('AWD')) v(d))
SELECT k.id_track, k.drivetrain, coalesce(c.laps, 0) AS laps, t.total,
       {share_sql('coalesce(c.laps, 0)', 't.total')} AS percentage
FROM keys k JOIN tot t ON k.id_track = t.id_track
LEFT JOIN cnt c ON c.id_track = k.id_track AND c.drivetrain IS NOT DISTINCT FROM k.drivetrain
"""

DRIVETRAIN_SHARE_MONTHLY_SQL = f"""
WITH j AS (SELECT l.id_track, CAST(date_trunc('month', l.date_time) AS DATE) AS month,
                  upper(rtrim(c.drivetrain)) AS drivetrain
           FROM lap l JOIN car c ON l.id_car = c.id_car),
cnt AS (SELECT id_track, month, drivetrain, count(*) AS laps FROM j GROUP BY 1, 2, 3)
SELECT id_track, month, drivetrain, laps, sum(laps) OVER (PARTITION BY id_track, month) AS total,
       {share_sql('laps', 'sum(laps) OVER (PARTITION BY id_track, month)')} AS percentage
FROM cnt
"""

RACE_LENGTH_SQL = f"""
SELECT CAST(1 AS BIGINT) AS id_driver, 'ridgeback circuit ' AS track_name,
       TIMESTAMP '2025-03-01 00:00:00' AS start, TIMESTAMP '2025-03-31 23:59:59' AS "end",
       s.length_ms, {clock_sql('s.length_ms')} AS length_clock
FROM (SELECT CAST(sum(l.laptime_ms) AS BIGINT) AS length_ms
      FROM lap l JOIN track t ON l.id_track = t.id_track
      WHERE lower(rtrim(t.track_name)) = 'ridgeback circuit' AND l.id_driver = 1
        AND l.date_time BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 23:59:59') s
"""

RACE_LENGTH_MONTHLY_SQL = f"""
WITH r AS (SELECT DISTINCT l.id_driver, t.track_name, CAST(date_trunc('month', l.date_time) AS DATE) AS month
           FROM lap l JOIN track t ON l.id_track = t.id_track),
s AS (SELECT l.id_driver, lower(rtrim(t.track_name)) AS k, CAST(date_trunc('month', l.date_time) AS DATE) AS month,
             CAST(sum(l.laptime_ms) AS BIGINT) AS length_ms
      FROM lap l JOIN track t ON l.id_track = t.id_track GROUP BY 1, 2, 3)
SELECT r.id_driver, r.track_name, r.month, s.length_ms, {clock_sql('s.length_ms')} AS length_clock
FROM r JOIN s ON r.id_driver = s.id_driver AND lower(rtrim(r.track_name)) = s.k AND r.month = s.month
"""

CAR_SEARCH_SQL = """
SELECT c.id_car FROM car c JOIN engine e ON e.id_engine = c.id_engine
WHERE lower(rtrim(e.engine_type)) = 'v8' AND e.turbo = true AND lower(rtrim(c.drivetrain)) = 'rwd'
  AND e.displacement = 3000 AND c.curb_weight BETWEEN 0 AND 100000 AND e.bhp BETWEEN 0 AND 30000
"""
