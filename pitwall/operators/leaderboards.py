"""Leaderboards and pace statistics over valid laps.

A lap counts for a ranking when it is timed, not disqualified and its splits
add up (``is_valid_lap``).  Per-track rankings never sort a whole track in one
window: bests and ranks are built from aggregates, which combine map-side
before the shuffle, and from ``rank_by_value`` over distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import clock_text
from pitwall.functions.laps import is_valid_lap, split_check_fails
from pitwall.functions.sqltext import clock_sql, valid_lap_sql
from pitwall.functions.text import ALLOWED_STATUSES, status_key
from pitwall.operators.sequence import rank_by_value


def valid_laps(lap: DataFrame) -> DataFrame:
    return lap.where(is_valid_lap())


def fastest_laps(lap: DataFrame, top: int = 10) -> DataFrame:
    """Valid laps ranked within the ``top`` places of their track, ties kept.

    Rank is 1 + the number of the track's valid laps that are strictly faster.
    """
    laps = valid_laps(lap).select("id_track", "id_lap", "id_driver", "id_car", "date_time",
                                  "laptime_ms")
    return rank_by_value(laps, ["id_track"], "laptime_ms", "rank", max_rank=top)


def personal_best_laps(lap: DataFrame) -> DataFrame:
    """Each driver's best valid lap per track and the lap that set it."""
    best = F.min(F.struct("laptime_ms", "date_time", "id_lap", "id_car")).alias("b")
    return (valid_laps(lap).groupBy("id_driver", "id_track")
            .agg(best, F.count("*").alias("valid_laps"))
            .select("id_driver", "id_track", F.col("b.laptime_ms").alias("best_ms"),
                    "b.id_lap", "b.date_time", "b.id_car", "valid_laps"))


def theoretical_best_lap(lap: DataFrame) -> DataFrame:
    """Sum of a driver's best sectors on a track against their best lap."""
    full = valid_laps(lap).where(F.col("split1_ms").isNotNull() & F.col("split2_ms").isNotNull()
                                 & F.col("split3_ms").isNotNull())
    out = full.groupBy("id_driver", "id_track").agg(
        F.min("split1_ms").alias("best_split1_ms"), F.min("split2_ms").alias("best_split2_ms"),
        F.min("split3_ms").alias("best_split3_ms"), F.min("laptime_ms").alias("best_lap_ms"))
    out = out.withColumn("theoretical_ms", F.col("best_split1_ms") + F.col("best_split2_ms")
                         + F.col("best_split3_ms"))
    return out.withColumn("gain_ms", F.col("best_lap_ms") - F.col("theoretical_ms")).select(
        "id_driver", "id_track", "best_split1_ms", "best_split2_ms", "best_split3_ms",
        "theoretical_ms", "best_lap_ms", "gain_ms")


def track_driver_standings(lap: DataFrame, driver: DataFrame) -> DataFrame:
    """Drivers ranked on each track by their personal best valid lap."""
    bests = valid_laps(lap).groupBy("id_track", "id_driver").agg(F.min("laptime_ms").alias("best_ms"))
    ranked = rank_by_value(bests, ["id_track"], "best_ms", "position", best="_leader")
    names = driver.groupBy("id_driver").agg(F.min("driver_name").alias("driver_name"))
    return (ranked.withColumn("gap_to_leader_ms", F.col("best_ms") - F.col("_leader"))
                  .join(names, "id_driver", "left")
                  .select("id_track", "id_driver", "best_ms", "position", "gap_to_leader_ms",
                          "driver_name"))


def lap_chart(lap: DataFrame) -> DataFrame:
    """Running order of every track and day, lap by lap.

    Timed laps of any status are numbered per driver; ``race_ms`` is the time
    that the driver has needed up to and with each of them.  Drivers level on it
    share a position.  All windows are within one driver's day or one lap number.
    """
    driven = Window.partitionBy("id_track", "day", "id_driver").orderBy("date_time", "id_lap")
    raced = lap.where(F.col("laptime_ms").isNotNull()).withColumn("day", F.to_date("date_time")).select(
        "id_lap", "id_track", "day", "id_driver", F.row_number().over(driven).alias("lap_no"),
        F.sum("laptime_ms").over(driven.rowsBetween(Window.unboundedPreceding, 0)).alias("race_ms"))
    level = Window.partitionBy("id_track", "day", "lap_no")
    return raced.withColumn("position", F.rank().over(level.orderBy("race_ms"))).withColumn(
        "gap_ms", F.col("race_ms") - F.min("race_ms").over(level))


LAP_CHART_SQL = """
WITH n AS (SELECT id_lap, id_track, CAST(date_time AS DATE) AS day, id_driver, date_time, laptime_ms
           FROM lap WHERE laptime_ms IS NOT NULL),
r AS (SELECT id_lap, id_track, day, id_driver, CAST(count(*) OVER w AS INTEGER) AS lap_no, CAST(sum(laptime_ms) OVER w AS BIGINT) AS race_ms
      FROM n WINDOW w AS (PARTITION BY id_track, day, id_driver ORDER BY date_time, id_lap ROWS UNBOUNDED PRECEDING))
SELECT *, CAST(1 + (SELECT count(*) FROM r o WHERE (o.id_track, o.day, o.lap_no) = (r.id_track, r.day, r.lap_no)
                    AND o.race_ms < r.race_ms) AS INTEGER) AS position,
       race_ms - min(race_ms) OVER (PARTITION BY id_track, day, lap_no) AS gap_ms
FROM r"""


def teammate_duels(lap: DataFrame, driver: DataFrame) -> DataFrame:
    """How often each of two teammates had the better lap where both set a valid one.

    A duel is a track and day; ``avg_gap_ms`` is negative if ``id_driver`` is faster.
    """
    teams = driver.where(F.col("id_team").isNotNull()).select("id_driver", "id_team")
    bests = valid_laps(lap).groupBy("id_driver", "id_track", F.to_date("date_time").alias("day")).agg(
        F.min("laptime_ms").alias("best_ms")).join(teams, "id_driver")
    rivals = bests.select("id_team", "id_track", "day", F.col("id_driver").alias("id_rival"), F.col("best_ms").alias("rival_ms"))
    gap = F.col("best_ms") - F.col("rival_ms")
    return bests.join(rivals, ["id_team", "id_track", "day"]).where("id_driver < id_rival").groupBy(
        "id_driver", "id_rival", "id_team").agg(
        F.count("*").alias("duels"), F.count_if(gap < 0).alias("wins"), F.count_if(gap > 0).alias("losses"), F.avg(gap).alias("avg_gap_ms"))


TEAMMATE_DUELS_SQL = f"""
WITH b AS (SELECT id_driver, id_team, id_track, CAST(date_time AS DATE) AS day, min(laptime_ms) AS ms
           FROM lap JOIN driver USING (id_driver) WHERE {valid_lap_sql()} GROUP BY ALL)
SELECT a.id_driver, r.id_driver AS id_rival, a.id_team, count(*) AS duels, count(*) FILTER (a.ms < r.ms) AS wins,
       count(*) FILTER (a.ms > r.ms) AS losses, avg(a.ms - r.ms) AS avg_gap_ms
FROM b a JOIN b r ON a.id_team = r.id_team AND a.id_track = r.id_track AND a.day = r.day AND a.id_driver < r.id_driver
GROUP BY 1, 2, 3"""


def track_day_leaders(lap: DataFrame) -> DataFrame:
    """Fastest valid lap of each track and day, every tied lap included."""
    laps = valid_laps(lap).withColumn("day", F.to_date("date_time"))
    bests = laps.groupBy("id_track", "day").agg(F.min("laptime_ms").alias("best_ms"))
    return (laps.join(bests, ["id_track", "day"])
                .where(F.col("laptime_ms") == F.col("best_ms"))
                .select("id_track", "day", "id_lap", "id_driver", "id_car", "date_time", "best_ms"))


def gap_to_leader(lap: DataFrame) -> DataFrame:
    """Every valid lap's gap to the fastest valid lap of its track and day.

    The day's best is an aggregate per (track, day), one row each, joined
    back to the laps; a busy track never lands in one window.
    """
    laps = valid_laps(lap).withColumn("day", F.to_date("date_time"))
    bests = laps.groupBy("id_track", "day").agg(F.min("laptime_ms").alias("best_ms"))
    gap = F.col("laptime_ms") - F.col("best_ms")
    return laps.join(bests, ["id_track", "day"]).select(
        "id_lap", "id_track", "day", "id_driver", "laptime_ms", "best_ms", gap.alias("gap_ms"),
        clock_text(gap).alias("gap_clock"))


def qualifying_grid(lap: DataFrame) -> DataFrame:
    """Starting grid of every track and day: the last part reached counts, then the best time in it."""
    part = F.when(status_key("lap_info").isin("Q1", "Q2", "Q3"), status_key("lap_info"))
    laps = lap.where(part.isNotNull() & F.col("laptime_ms").isNotNull() & ~split_check_fails())
    best = {q: F.min(F.when(part == q, F.col("laptime_ms"))).alias(f"{q.lower()}_ms") for q in ("Q1", "Q2", "Q3")}
    times = laps.groupBy("id_track", F.to_date("date_time").alias("day"), "id_driver").agg(*best.values())
    order = [F.col("q3_ms").isNull(), F.when(F.col("q3_ms").isNull(), F.col("q2_ms").isNull()),
             F.coalesce("q3_ms", "q2_ms", "q1_ms")]
    return times.select("id_track", "day", "id_driver", F.rank().over(
        Window.partitionBy("id_track", "day").orderBy(*order)).alias("position"), "q1_ms", "q2_ms", "q3_ms")


QUALIFYING_GRID_SQL = """
WITH q AS (SELECT id_track, CAST(date_time AS DATE) AS day, id_driver, CAST(right(upper(rtrim(lap_info)), 1) AS INT) AS part,
                  min(laptime_ms) AS ms
           FROM lap WHERE upper(rtrim(lap_info)) IN ('Q1', 'Q2', 'Q3') AND laptime_ms IS NOT NULL
             AND coalesce(abs(laptime_ms - (split1_ms + split2_ms + split3_ms)) <= 6, true) GROUP BY ALL),
d AS (SELECT id_track, day, id_driver, max(part) AS part, arg_max(ms, part) AS ms, max(ms) FILTER (part = 1) AS q1_ms,
             max(ms) FILTER (part = 2) AS q2_ms, max(ms) FILTER (part = 3) AS q3_ms FROM q GROUP BY ALL)
SELECT id_track, day, id_driver, CAST(1 + (
    SELECT count(*) FROM d e WHERE e.id_track = d.id_track AND e.day = d.day
      AND (e.part > d.part OR e.part = d.part AND e.ms < d.ms)) AS INT) AS position, q1_ms, q2_ms, q3_ms FROM d"""


def sector_leaders(lap: DataFrame) -> DataFrame:
    """Per track and sector, the best split and every driver holding it."""
    sectors = valid_laps(lap).select(
        "id_track", "id_driver", "id_lap", "date_time",
        F.inline(F.array(*[F.struct(F.lit(i).alias("sector"), F.col(f"split{i}_ms").alias("split_ms"))
                           for i in (1, 2, 3)]))).where(F.col("split_ms").isNotNull())
    bests = sectors.groupBy("id_track", "sector").agg(F.min("split_ms").alias("best_ms"))
    holders = sectors.join(bests, ["id_track", "sector"]).where(F.col("split_ms") == F.col("best_ms"))
    return (holders.groupBy("id_track", "sector", "id_driver", "best_ms")
                   .agg(F.min(F.struct("date_time", "id_lap")).alias("first"))
                   .select("id_track", "sector", "id_driver", "best_ms", F.col("first.id_lap")))


def driver_consistency(lap: DataFrame) -> DataFrame:
    """Spread of each driver's valid lap times per track (two laps or more)."""
    out = valid_laps(lap).groupBy("id_driver", "id_track").agg(
        F.count("*").alias("laps"), F.avg("laptime_ms").alias("mean_ms"),
        F.stddev_samp("laptime_ms").alias("stddev_ms"),
        (F.max("laptime_ms") - F.min("laptime_ms")).alias("spread_ms"))
    return out.where(F.col("laps") >= 2)


def setup_effect(lap: DataFrame) -> DataFrame:
    """Valid lap times per track and driver-aid settings."""
    return valid_laps(lap).groupBy("id_track", "abs_setting", "traction_control_setting", "esp").agg(
        F.count("*").alias("laps"), F.avg("laptime_ms").alias("avg_ms"),
        F.min("laptime_ms").alias("min_ms"), F.max("laptime_ms").alias("max_ms"))


def approx_laptime_percentiles(lap: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid lap times per track.

    ``percentile_approx`` keeps a mergeable sketch per task, so the shuffle
    moves sketches, not laps; its rank error is at most n / accuracy.
    """
    p = F.percentile_approx("laptime_ms", [0.5, 0.9, 0.99], accuracy)
    return (valid_laps(lap).groupBy("id_track").agg(F.count("*").alias("n"), p.alias("p"))
            .select("id_track", "n", F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p90_ms"),
                    F.col("p")[2].alias("p99_ms")))


def approx_distinct_drivers_daily(lap: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact laps and approximate distinct drivers per track and day."""
    return lap.groupBy("id_track", F.to_date("date_time").alias("day")).agg(
        F.count("*").alias("laps"),
        F.approx_count_distinct("id_driver", rsd).cast("long").alias("drivers_approx"))


def car_spec_lap_stats(lap: DataFrame, car: DataFrame, engine: DataFrame) -> DataFrame:
    """Laps and valid lap times per track and engine type, turbo, drivetrain.

    Laps are first reduced per (track, car), so only those partial sums meet
    the car and engine tables.
    """
    valid = is_valid_lap()
    per_car = lap.groupBy("id_track", "id_car").agg(
        F.count("*").alias("laps"), F.sum(valid.cast("long")).alias("valid_laps"),
        F.sum(F.when(valid, F.col("laptime_ms"))).alias("valid_sum"),
        F.min(F.when(valid, F.col("laptime_ms"))).alias("best_valid_ms"))
    specs = (car.select("id_car", "id_engine", status_key("drivetrain").alias("drivetrain"))
                .join(engine.select("id_engine", status_key("engine_type").alias("engine_type"), "turbo"),
                      "id_engine"))
    out = per_car.join(specs, "id_car").groupBy("id_track", "engine_type", "turbo", "drivetrain").agg(
        F.sum("laps").alias("laps"), F.sum("valid_laps").alias("valid_laps"),
        F.sum("valid_sum").alias("valid_sum"), F.min("best_valid_ms").alias("best_valid_ms"))
    return out.select("id_track", "engine_type", "turbo", "drivetrain", "laps", "valid_laps",
                      (F.col("valid_sum") / F.when(F.col("valid_laps") > 0, F.col("valid_laps")))
                      .cast("double").alias("avg_valid_ms"), "best_valid_ms")


def dsq_rate_by_driver(lap: DataFrame) -> DataFrame:
    """Split-check failures and DSQ statuses per driver."""
    checked = (F.col("laptime_ms").isNotNull() & F.col("split1_ms").isNotNull()
               & F.col("split2_ms").isNotNull() & F.col("split3_ms").isNotNull())
    out = lap.groupBy("id_driver").agg(
        F.count("*").alias("laps"), F.sum(checked.cast("long")).alias("checked"),
        F.sum(split_check_fails().cast("long")).alias("failing"),
        F.sum(F.coalesce(status_key("lap_info") == "DSQ", F.lit(False)).cast("long")).alias("dsq"))
    return out.withColumn("fail_rate", F.when(F.col("checked") > 0,
                                              F.col("failing") / F.col("checked")).cast("double"))


def lap_status_counts(lap: DataFrame) -> DataFrame:
    """Laps per track and normalised status, flagging statuses not allowed."""
    out = lap.groupBy("id_track", status_key("lap_info").alias("status")).agg(F.count("*").alias("laps"))
    return out.withColumn("allowed", F.col("status").isNull() | F.col("status").isin(*ALLOWED_STATUSES))


_VALID = valid_lap_sql()

FASTEST_LAPS_TOP10_SQL = f"""
SELECT * FROM (
  SELECT id_track, CAST(rank() OVER (PARTITION BY id_track ORDER BY laptime_ms) AS INTEGER) AS rank,
         id_lap, id_driver, id_car, date_time, laptime_ms
  FROM lap WHERE {_VALID}) WHERE rank <= 10
"""

PERSONAL_BEST_LAPS_SQL = f"""
SELECT id_driver, id_track, min(laptime_ms) AS best_ms,
       arg_min(id_lap, (laptime_ms, date_time, id_lap)) AS id_lap,
       arg_min(date_time, (laptime_ms, date_time, id_lap)) AS date_time,
       arg_min(id_car, (laptime_ms, date_time, id_lap)) AS id_car, count(*) AS valid_laps
FROM lap WHERE {_VALID} GROUP BY 1, 2
"""

THEORETICAL_BEST_LAP_SQL = f"""
SELECT id_driver, id_track, min(split1_ms) AS best_split1_ms, min(split2_ms) AS best_split2_ms,
       min(split3_ms) AS best_split3_ms, min(split1_ms) + min(split2_ms) + min(split3_ms) AS theoretical_ms,
       min(laptime_ms) AS best_lap_ms,
       min(laptime_ms) - (min(split1_ms) + min(split2_ms) + min(split3_ms)) AS gain_ms
FROM lap WHERE {_VALID} AND split1_ms IS NOT NULL AND split2_ms IS NOT NULL AND split3_ms IS NOT NULL
GROUP BY 1, 2
"""

TRACK_DRIVER_STANDINGS_SQL = f"""
WITH b AS (SELECT id_track, id_driver, min(laptime_ms) AS best_ms FROM lap WHERE {_VALID} GROUP BY 1, 2),
d AS (SELECT id_driver, min(driver_name) AS driver_name FROM driver GROUP BY 1)
SELECT b.id_track, b.id_driver, b.best_ms,
       CAST(rank() OVER (PARTITION BY b.id_track ORDER BY b.best_ms) AS INTEGER) AS position,
       b.best_ms - min(b.best_ms) OVER (PARTITION BY b.id_track) AS gap_to_leader_ms, d.driver_name
FROM b LEFT JOIN d ON b.id_driver = d.id_driver
"""

TRACK_DAY_LEADERS_SQL = f"""
WITH v AS (SELECT *, CAST(date_time AS DATE) AS day FROM lap WHERE {_VALID}),
b AS (SELECT id_track, day, min(laptime_ms) AS best_ms FROM v GROUP BY 1, 2)
SELECT v.id_track, v.day, v.id_lap, v.id_driver, v.id_car, v.date_time, b.best_ms
FROM v JOIN b ON v.id_track = b.id_track AND v.day = b.day AND v.laptime_ms = b.best_ms
"""

GAP_TO_LEADER_SQL = f"""
WITH v AS (SELECT *, CAST(date_time AS DATE) AS day FROM lap WHERE {_VALID})
SELECT id_lap, id_track, day, id_driver, laptime_ms, min(laptime_ms) OVER w AS best_ms,
       laptime_ms - min(laptime_ms) OVER w AS gap_ms,
       {clock_sql('laptime_ms - min(laptime_ms) OVER w')} AS gap_clock
FROM v WINDOW w AS (PARTITION BY id_track, day)
"""

SECTOR_LEADERS_SQL = f"""
WITH v AS (SELECT id_track, id_driver, id_lap, date_time, 1 AS sector, split1_ms AS s FROM lap WHERE {_VALID}
           UNION ALL SELECT id_track, id_driver, id_lap, date_time, 2, split2_ms FROM lap WHERE {_VALID}
           UNION ALL SELECT id_track, id_driver, id_lap, date_time, 3, split3_ms FROM lap WHERE {_VALID}),
b AS (SELECT id_track, sector, min(s) AS best_ms FROM v WHERE s IS NOT NULL GROUP BY 1, 2)
SELECT v.id_track, CAST(v.sector AS INTEGER) AS sector, v.id_driver, b.best_ms,
       arg_min(v.id_lap, (v.date_time, v.id_lap)) AS id_lap
FROM v JOIN b ON v.id_track = b.id_track AND v.sector = b.sector AND v.s = b.best_ms
GROUP BY 1, 2, 3, 4
"""

DRIVER_CONSISTENCY_SQL = f"""
SELECT id_driver, id_track, count(*) AS laps, avg(laptime_ms) AS mean_ms,
       stddev_samp(laptime_ms) AS stddev_ms, max(laptime_ms) - min(laptime_ms) AS spread_ms
FROM lap WHERE {_VALID} GROUP BY 1, 2 HAVING count(*) >= 2
"""

SETUP_EFFECT_SQL = f"""
SELECT id_track, abs_setting, traction_control_setting, esp, count(*) AS laps,
       avg(laptime_ms) AS avg_ms, min(laptime_ms) AS min_ms, max(laptime_ms) AS max_ms
FROM lap WHERE {_VALID} GROUP BY 1, 2, 3, 4
"""

CAR_SPEC_LAP_STATS_SQL = f"""
SELECT l.id_track, upper(rtrim(e.engine_type)) AS engine_type, e.turbo,
       upper(rtrim(c.drivetrain)) AS drivetrain, count(*) AS laps,
       count(*) FILTER (WHERE {valid_lap_sql('l')}) AS valid_laps,
       avg(l.laptime_ms) FILTER (WHERE {valid_lap_sql('l')}) AS avg_valid_ms,
       min(l.laptime_ms) FILTER (WHERE {valid_lap_sql('l')}) AS best_valid_ms
FROM lap l JOIN car c ON l.id_car = c.id_car JOIN engine e ON c.id_engine = e.id_engine
GROUP BY 1, 2, 3, 4
"""

DSQ_RATE_BY_DRIVER_SQL = """
SELECT id_driver, count(*) AS laps,
       count(*) FILTER (WHERE laptime_ms IS NOT NULL AND split1_ms IS NOT NULL AND split2_ms IS NOT NULL
                        AND split3_ms IS NOT NULL) AS checked,
       count(*) FILTER (WHERE abs(laptime_ms - (split1_ms + split2_ms + split3_ms)) > 6) AS failing,
       count(*) FILTER (WHERE upper(rtrim(lap_info)) = 'DSQ') AS dsq,
       CASE WHEN checked > 0 THEN failing / checked END AS fail_rate
FROM lap GROUP BY 1
"""

LAP_STATUS_COUNTS_SQL = """
SELECT id_track, upper(rtrim(lap_info)) AS status, count(*) AS laps,
       upper(rtrim(lap_info)) IS NULL OR upper(rtrim(lap_info)) IN ('DNF', 'RET', 'DSQ', 'PIT', 'Q1', 'Q2', 'Q3') AS allowed
FROM lap GROUP BY 1, 2
"""
