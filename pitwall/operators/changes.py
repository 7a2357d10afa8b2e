"""What a run changed, and totals that are kept current from that alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.laps import is_valid_lap
from pitwall.functions.sqltext import valid_lap_sql
from pitwall.operators.ingest import LAP_TABLE_AFTER_INGEST_SQL
from pitwall.operators.maintenance import LAP_RULINGS_APPLY_SQL

TOTAL_KEY = ("id_driver", "id_track", "day")
TOTALS = ("laps", "length_ms", "valid_laps", "best_ms")


def lap_changes(lap: DataFrame, accepted: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every lap that is new or has another status than before.

    ``accepted`` are new laps, not yet in ``lap``; ``decisions`` come from
    ``decide_rulings`` over both.  A new lap has no old status.
    """
    columns = ["id_lap", "id_driver", "id_track", F.to_date("date_time").alias("day"), "added", "old_lap_info", "new_lap_info"]
    ruled = decisions.select("id_lap", "old_lap_info", "new_lap_info", "changed")
    new = accepted.join(ruled.drop("old_lap_info"), "id_lap", "left").withColumns({
        "new_lap_info": F.when(F.col("changed"), F.col("new_lap_info")).otherwise(F.col("lap_info")),
        "old_lap_info": F.lit(None).cast("string"), "added": F.lit(True)})
    old = lap.join(ruled.where("changed"), "id_lap").withColumn("added", F.lit(False))
    return old.select(*columns).unionByName(new.select(*columns))


def changes_per_day(laps_before: DataFrame, changes: DataFrame) -> DataFrame:
    """Laps stored before (``day``, ``laps_before``), added and changed, for every day with a lap."""
    counted = changes.groupBy("day").agg(F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("changed"))
    both = laps_before.join(counted, "day", "full").na.fill(0, ["laps_before", "added", "changed"])
    return both.select("day", "laps_before", "added", "changed", (F.col("laps_before") + F.col("added")).alias("laps_after"),
                       (F.col("added") + F.col("changed") > 0).alias("rewritten"))


def driver_totals(lap: DataFrame) -> DataFrame:
    """Laps, length, valid laps and best valid lap per driver, track and day."""
    valid = is_valid_lap()
    return lap.groupBy("id_driver", "id_track", F.to_date("date_time").alias("day")).agg(
        F.count("*").alias("laps"), F.sum("laptime_ms").alias("length_ms"), F.count_if(valid).alias("valid_laps"),
        F.min(F.when(valid, F.col("laptime_ms"))).alias("best_ms")).select(*TOTAL_KEY, *TOTALS)


def refresh_totals(stored: DataFrame, lap: DataFrame, changes: DataFrame) -> DataFrame:
    """New totals of those groups that ``changes`` touches, and whether they differ from the stored ones.

    Laps are counted anew, since a best lap that a ruling strikes can't be taken out of
    a minimum.  Only their totals meet the changed groups, as they are far fewer than laps.
    """
    groups = changes.select(*TOTAL_KEY).distinct()
    old = stored.select(*TOTAL_KEY, F.struct(*TOTALS).alias("_old"))
    return driver_totals(lap).join(groups, list(TOTAL_KEY), "left_semi").join(old, list(TOTAL_KEY), "left").withColumn(
        "changed", ~F.struct(*TOTALS).eqNullSafe(F.col("_old"))).drop("_old")


_CHANGED_LAPS_SQL = f"""
WITH fed AS ({LAP_TABLE_AFTER_INGEST_SQL}),
ruled AS (WITH lap AS (SELECT * FROM fed) SELECT * FROM ({LAP_RULINGS_APPLY_SQL})),
after AS (SELECT fed.* REPLACE (CASE WHEN ruled.id_lap IS NULL THEN fed.lap_info ELSE new_lap_info END AS lap_info),
                 fed.lap_info AS fed_info, CAST(fed.date_time AS DATE) AS day, fed.id_lap NOT IN (SELECT id_lap FROM lap) AS added
          FROM fed LEFT JOIN ruled USING (id_lap))"""

LAP_STORE_UPDATE_SQL = _CHANGED_LAPS_SQL + """
SELECT day, count(*) FILTER (NOT added) AS laps_before, count(*) FILTER (added) AS added,
       count(*) FILTER (NOT added AND lap_info IS DISTINCT FROM fed_info) AS changed, count(*) AS laps_after,
       bool_or(added OR lap_info IS DISTINCT FROM fed_info) AS rewritten
FROM after GROUP BY day"""


def _totals_sql(table: str) -> str:
    return f"""SELECT id_driver, id_track, CAST(date_time AS DATE) AS day, count(*) AS laps,
       CAST(sum(laptime_ms) AS BIGINT) AS length_ms, count(*) FILTER ({valid_lap_sql()}) AS valid_laps,
       min(laptime_ms) FILTER ({valid_lap_sql()}) AS best_ms FROM {table} GROUP BY 1, 2, 3"""


DRIVER_TOTALS_REFRESH_SQL = _CHANGED_LAPS_SQL + f""",
n AS ({_totals_sql('after')}), o AS ({_totals_sql('lap')})
SELECT n.*, o.id_driver IS NULL OR (n.laps, n.length_ms, n.valid_laps, n.best_ms)
       IS DISTINCT FROM (o.laps, o.length_ms, o.valid_laps, o.best_ms) AS changed
FROM n LEFT JOIN o USING (id_driver, id_track, day)"""
