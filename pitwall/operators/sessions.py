"""Time-ordered lap analysis: gaps, sessions, stints, rolling form and
record progressions.

No window holds all laps of a driver or track.  Laps are put in order within a
day and summed up there; a second window joins the few rows that each day
leaves.  So the busiest key is spread over as many tasks as it has active days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import clock_text, ms_between
from pitwall.functions.laps import is_valid_lap
from pitwall.functions.sqltext import clock_sql, valid_lap_sql
from pitwall.functions.text import status_key
from pitwall.operators.sequence import prior_aggregate, prior_last_k, previous_row

ORDER = ["date_time", "id_lap"]


def session_gap() -> F.Column:
    """Longest pause within a session or stint: 30 minutes."""
    return F.expr("INTERVAL 30 MINUTES")


def _day() -> F.Column:
    return F.to_date("date_time")


def consecutive_lap_gaps(lap: DataFrame) -> DataFrame:
    """Time since the same driver's previous lap, for every lap."""
    laps = previous_row(lap.select("id_lap", "id_driver", "date_time"), ["id_driver"], ORDER, _day(), [])
    gap = ms_between("date_time", "_prev.date_time")
    return laps.select("id_lap", "id_driver", F.col("_prev.id_lap").alias("prev_id_lap"),
                       gap.alias("gap_ms"), clock_text(gap).alias("gap_clock"))


def overlapping_laps(lap: DataFrame) -> DataFrame:
    """Laps that began while an earlier lap of their driver was still running.

    ``busy_until`` is the latest end of the driver's earlier laps, however far
    back they began.  Laps without a positive time are left out.
    """
    laps = lap.where("laptime_ms > 0").select("id_lap", "id_driver", "date_time", "laptime_ms")
    end = F.expr("date_time + laptime_ms * INTERVAL '0.001' SECOND")
    return prior_aggregate(laps, ["id_driver"], ORDER, _day(), end, "max", "busy_until").where(
        "date_time < busy_until").select("id_lap", "id_driver", "date_time", "busy_until")


OVERLAPPING_LAPS_SQL = """
SELECT * FROM (
    SELECT id_lap, id_driver, date_time, max(date_time + to_milliseconds(laptime_ms)) OVER (
        PARTITION BY id_driver ORDER BY date_time, id_lap ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM lap WHERE laptime_ms > 0) WHERE date_time < busy_until"""


def track_traffic(lap: DataFrame) -> DataFrame:
    """For every lap, how many laps of other drivers were running on its track as it began.

    A lap runs from its start up to, not including, its end.  Starts count 1 and
    ends -1; their running total over the track less that of the driver tells who
    else is out.
    """
    end = F.expr("date_time + laptime_ms * INTERVAL '0.001' SECOND")
    event = lambda at, step, asked: F.struct(at.alias("at"), F.lit(step).alias("step"), F.lit(asked).alias("asked"))
    began = F.col("date_time")
    events = lap.select("id_lap", "id_track", "id_driver", "date_time", F.explode(F.when(
        F.col("laptime_ms") > 0, F.array(event(began, 0, 1), event(began, 1, 0), event(end, -1, 0))).otherwise(
        F.array(event(began, 0, 1)))).alias("_event")).select("*", "_event.*").drop("_event")
    # Whatever starts or ends at the very moment comes before the question.
    order, day = ["at", "asked", "id_lap"], F.to_date("at")
    out = prior_aggregate(events, ["id_track"], order, day, F.col("step"), "sum", "running")
    out = prior_aggregate(out, ["id_track", "id_driver"], order, day, F.col("step"), "sum", "own")
    return out.where("asked = 1").select("id_lap", "id_track", "date_time", (F.col("running") - F.col("own")).alias("others"))


TRACK_TRAFFIC_SQL = """
WITH runs AS (SELECT id_lap, id_track, id_driver, date_time, date_time + to_milliseconds(laptime_ms) AS ended
              FROM lap WHERE laptime_ms > 0)
SELECT l.id_lap, l.id_track, l.date_time, count(r.id_lap) AS others
FROM lap l LEFT JOIN runs r ON r.id_track = l.id_track AND r.id_driver <> l.id_driver
                           AND r.date_time <= l.date_time AND l.date_time < r.ended
GROUP BY ALL"""


def join_runs(pieces: DataFrame, keys: list[str], out: str, *totals: F.Column) -> DataFrame:
    """Join runs of laps (start_time, end_time) unless over 30 minutes lie between them.

    The joined runs are numbered in time order as ``out``.  The pieces of one
    key must not overlap.
    """
    in_time = Window.partitionBy(*keys).orderBy("start_time")
    before = F.lag("end_time").over(in_time)
    opens = before.isNull() | (F.col("start_time") > before + session_gap())
    numbered = pieces.withColumn("_opens", opens.cast("int")).withColumn(
        out, F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy(*keys, out).agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), *totals)


def daily_runs(laps: DataFrame, keys: list[str], *totals: F.Column) -> DataFrame:
    """Runs of laps within each day, broken by gaps over 30 minutes.

    A day has at most 48 of them per key, so what follows handles few rows
    however many laps a driver has.
    """
    in_day = Window.partitionBy(*keys, "_day").orderBy(*ORDER)
    before = F.lag("date_time").over(in_day)
    opens = before.isNull() | (F.col("date_time") > before + session_gap())
    numbered = laps.withColumn("_day", _day()).withColumn("_opens", opens.cast("int")).withColumn(
        "_run", F.sum("_opens").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_day", "_run").agg(
        F.min("date_time").alias("start_time"), F.max("date_time").alias("end_time"), *totals)


def driver_sessions(lap: DataFrame) -> DataFrame:
    """Sessions of each driver, split at gaps over 30 minutes, summarised."""
    undisqualified = F.when(F.coalesce(status_key("lap_info") != "DSQ", F.lit(True)), F.col("laptime_ms"))
    runs = daily_runs(lap, ["id_driver"], F.count("*").alias("laps"),
                      F.collect_set("id_track").alias("track_ids"), F.collect_set("id_car").alias("car_ids"),
                      F.sum("laptime_ms").alias("ms"), F.min(undisqualified).alias("best"))
    distinct = lambda ids: F.size(F.array_distinct(F.flatten(F.collect_list(ids)))).cast("long")
    return join_runs(runs, ["id_driver"], "session_no", F.sum("laps").alias("lap_count"),
                     distinct("track_ids").alias("tracks"), distinct("car_ids").alias("cars"),
                     F.sum("ms").alias("length_ms"), F.min("best").alias("best_ms"))


def stint_summary(lap: DataFrame) -> DataFrame:
    """Stints of one driver on one track in one car, and their pace."""
    keys = ["id_driver", "id_track", "id_car"]
    order = F.struct("date_time", "id_lap")
    runs = daily_runs(lap, keys, F.count("*").alias("n"), F.min_by("laptime_ms", order).alias("first"),
                      F.max_by("laptime_ms", order).alias("last"), F.min("laptime_ms").alias("fastest"))
    return join_runs(runs, keys, "stint_no", F.sum("n").alias("laps"),
                     F.min_by("first", "start_time").alias("first_ms"),
                     F.max_by("last", "start_time").alias("last_ms"), F.min("fastest").alias("fastest_ms"))


def driver_form_rolling(lap: DataFrame, window: int = 5) -> DataFrame:
    """Mean of each valid lap and the driver's preceding valid laps on the track."""
    keys = ["id_driver", "id_track"]
    laps = lap.where(is_valid_lap()).select("id_lap", *keys, "date_time", "laptime_ms")
    with_prior = prior_last_k(laps, keys, ORDER, _day(), F.col("laptime_ms"), window - 1, "_prior")
    total = F.aggregate("_prior", F.lit(0).cast("long"), lambda acc, x: acc + x) + F.col("laptime_ms")
    n = F.size("_prior") + 1
    return with_prior.select("id_lap", *keys, "date_time", "laptime_ms",
                             n.cast("int").alias("window_laps"),
                             (total / n).cast("double").alias("rolling_avg_ms"))


def track_record_progression(lap: DataFrame) -> DataFrame:
    """Valid laps that set a new track record, in time order.

    The best lap of every track and hour comes first.  Only laps below the best
    of all earlier hours can be records, so few rows are put in order.
    """
    laps = (lap.where(is_valid_lap()).select("id_track", "id_lap", "id_driver", "date_time", "laptime_ms")
               .withColumn("_day", _day()).withColumn("_hour", F.hour("date_time")))
    hour = ["id_track", "_day", "_hour"]
    earlier_hours = (Window.partitionBy("id_track").orderBy("_day", "_hour")
                           .rowsBetween(Window.unboundedPreceding, -1))
    bests = laps.groupBy(*hour).agg(F.min("laptime_ms").alias("_best")).select(
        *hour, F.min("_best").over(earlier_hours).alias("_before"))
    below = F.col("_before").isNull() | (F.col("laptime_ms") < F.col("_before"))
    in_time = Window.partitionBy("id_track").orderBy(*ORDER)
    record = F.min("laptime_ms").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    records = (laps.join(bests, hour, "left").where(below).withColumn("_record", record)
                   .where(F.col("_record").isNull() | (F.col("laptime_ms") < F.col("_record"))))
    return records.select("id_track", F.row_number().over(in_time).alias("record_no"), "id_lap", "id_driver",
                          "date_time", "laptime_ms", (F.col("_record") - F.col("laptime_ms")).alias("improvement_ms"))


CONSECUTIVE_LAP_GAPS_SQL = f"""
WITH x AS (SELECT id_lap, id_driver, date_time,
                  lag(id_lap) OVER w AS prev_id_lap, lag(date_time) OVER w AS prev_time
           FROM lap WINDOW w AS (PARTITION BY id_driver ORDER BY date_time, id_lap))
SELECT id_lap, id_driver, prev_id_lap,
       epoch_us(date_time) // 1000 - epoch_us(prev_time) // 1000 AS gap_ms,
       {clock_sql('epoch_us(date_time) // 1000 - epoch_us(prev_time) // 1000')} AS gap_clock
FROM x
"""

DRIVER_SESSIONS_SQL = """
WITH x AS (SELECT *, CASE WHEN lag(date_time) OVER w IS NULL
                            OR date_time > lag(date_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
           FROM lap WINDOW w AS (PARTITION BY id_driver ORDER BY date_time, id_lap)),
y AS (SELECT *, sum(s) OVER (PARTITION BY id_driver ORDER BY date_time, id_lap) AS session_no FROM x)
SELECT id_driver, CAST(session_no AS INTEGER) AS session_no, min(date_time) AS start_time,
       max(date_time) AS end_time, count(*) AS lap_count, count(DISTINCT id_track) AS tracks,
       count(DISTINCT id_car) AS cars, CAST(sum(laptime_ms) AS BIGINT) AS length_ms,
       min(laptime_ms) FILTER (WHERE coalesce(upper(rtrim(lap_info)) <> 'DSQ', true)) AS best_ms
FROM y GROUP BY 1, 2
"""

STINT_SUMMARY_SQL = """
WITH x AS (SELECT *, CASE WHEN lag(date_time) OVER w IS NULL
                            OR date_time > lag(date_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
           FROM lap WINDOW w AS (PARTITION BY id_driver, id_track, id_car ORDER BY date_time, id_lap)),
y AS (SELECT *, sum(s) OVER (PARTITION BY id_driver, id_track, id_car ORDER BY date_time, id_lap) AS stint_no FROM x)
SELECT id_driver, id_track, id_car, CAST(stint_no AS INTEGER) AS stint_no, min(date_time) AS start_time,
       max(date_time) AS end_time, count(*) AS laps,
       arg_min_null(laptime_ms, (date_time, id_lap)) AS first_ms, arg_max_null(laptime_ms, (date_time, id_lap)) AS last_ms,
       min(laptime_ms) AS fastest_ms
FROM y GROUP BY 1, 2, 3, 4
"""

DRIVER_FORM_ROLLING_SQL = f"""
SELECT id_lap, id_driver, id_track, date_time, laptime_ms,
       CAST(count(*) OVER w AS INTEGER) AS window_laps, avg(laptime_ms) OVER w AS rolling_avg_ms
FROM lap WHERE {valid_lap_sql()}
WINDOW w AS (PARTITION BY id_driver, id_track ORDER BY date_time, id_lap ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

TRACK_RECORD_PROGRESSION_SQL = f"""
WITH v AS (SELECT id_track, id_lap, id_driver, date_time, laptime_ms,
                  min(laptime_ms) OVER (PARTITION BY id_track ORDER BY date_time, id_lap
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rec
           FROM lap WHERE {valid_lap_sql()})
SELECT id_track, CAST(row_number() OVER (PARTITION BY id_track ORDER BY date_time, id_lap) AS INTEGER) AS record_no,
       id_lap, id_driver, date_time, laptime_ms, rec - laptime_ms AS improvement_ms
FROM v WHERE rec IS NULL OR laptime_ms < rec
"""
