"""Running aggregates over the streamed lap feed.

Exact repeats are removed by streaming deduplication, then Spark's stateful
aggregation keeps the counts per key across micro-batches in the state store
and checkpoint.  The aggregation runs in update mode without a watermark, so
rows arriving days late still count in their own hour or session; each
micro-batch's updated rows go to an epoch changelog, and the final result is
the last version of every key.  Large state belongs in the RocksDB state
store, which ``use_rocksdb_state`` selects.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.functions.clock import clock_is_valid
from pitwall.functions.laps import split_check_fails
from pitwall.functions.text import status_key
from pitwall.operators.ingest import PARSED_FEED_SQL, parsed_clocks
from pitwall.operators.sessions import join_runs
from pitwall.session import ship_library
from pitwall.sources.schemas import LAP_NATURAL_KEY
from pitwall.streaming.sinks import init_epochs, latest_rows, read_epochs, write_epoch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB rather than on the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _run_changelog(agg: DataFrame, sink: str, checkpoint: str, schema: T.StructType,
                   available_now: bool) -> StreamingQuery:
    init_epochs(agg.sparkSession, sink, schema)

    def process(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, sink, epoch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------- hourly track counts

HOURLY_SCHEMA = T.StructType([
    T.StructField("id_track", T.LongType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("id_driver", T.LongType()), T.StructField("laps", T.LongType()),
    T.StructField("failing", T.LongType())])


def track_hourly_counts(feed_stream: DataFrame) -> DataFrame:
    """Streaming laps and split failures per track, hour and driver."""
    rows = parsed_clocks(feed_stream.dropDuplicates())
    all_valid = F.coalesce(clock_is_valid("laptime") & clock_is_valid("split1") & clock_is_valid("split2")
                           & clock_is_valid("split3"), F.lit(False))
    failing = all_valid & split_check_fails()
    # From the fields, so that the session's time zone has no say.
    hour = F.expr("CAST(to_date(date_time) AS TIMESTAMP_NTZ) + make_dt_interval(0, extract(HOUR FROM date_time))")
    return rows.groupBy("id_track", hour.alias("hour"), "id_driver").agg(
        F.count("*").alias("laps"), F.sum(failing.cast("long")).alias("failing"))


def start_track_hourly_counts(feed_stream: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    return _run_changelog(track_hourly_counts(feed_stream), sink, checkpoint, HOURLY_SCHEMA, available_now)


def track_hourly_result(spark: SparkSession, sink: str) -> DataFrame:
    """Laps, distinct drivers and split failures per track and hour."""
    latest = latest_rows(read_epochs(spark, sink, HOURLY_SCHEMA), ["id_track", "hour", "id_driver"])
    return latest.groupBy("id_track", "hour").agg(
        F.sum("laps").alias("laps"), F.count("id_driver").alias("drivers"), F.sum("failing").alias("failing"))


# ----------------------------------------------------- personal best laps

BEST_SCHEMA = T.StructType([
    T.StructField("id_driver", T.LongType()), T.StructField("id_track", T.LongType()),
    T.StructField("best_ms", T.LongType()), T.StructField("best_time", T.TimestampNTZType()),
    T.StructField("laps", T.LongType())])


def personal_bests(feed_stream: DataFrame) -> DataFrame:
    """Streaming best valid feed lap per driver and track, and counted laps."""
    rows = parsed_clocks(feed_stream.dropDuplicates())
    status = status_key("lap_info")
    counts = (~F.col("malformed") & (status.isNull() | (status != "DSQ")) & ~split_check_fails())
    best = F.min(F.struct("laptime_ms", "date_time")).alias("_best")
    return (rows.where(counts).groupBy("id_driver", "id_track").agg(best, F.count("*").alias("laps"))
                .select("id_driver", "id_track", F.col("_best.laptime_ms").alias("best_ms"),
                        F.col("_best.date_time").alias("best_time"), "laps"))


def start_personal_bests(feed_stream: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    return _run_changelog(personal_bests(feed_stream), sink, checkpoint, BEST_SCHEMA, available_now)


def personal_best_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(read_epochs(spark, sink, BEST_SCHEMA), ["id_driver", "id_track"])


# -------------------------------------------------------- driver sessions

SESSION_GAP = pd.Timedelta(minutes=30)
SESSION_SCHEMA = T.StructType([
    T.StructField("id_driver", T.LongType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()), T.StructField("laps", T.LongType()),
    T.StructField("removed", T.BooleanType())])
_STATE_SCHEMA = "starts array<timestamp_ntz>, ends array<timestamp_ntz>, laps array<long>"


def _merge_sessions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold a driver's new lap times of one day into that day's sessions.

    The state holds the day's sessions as (start, end, laps).  New laps
    become one-lap sessions; sessions then merge wherever the next starts at
    most 30 minutes after the previous ends.  Emits the sessions that are new
    or changed, and marks removed the ones merged away.
    """
    driver = key[0]
    times = pd.concat([b["date_time"] for b in batches], ignore_index=True)
    if state.exists:
        starts, ends, laps = state.get
        old = pd.DataFrame({"start": pd.to_datetime(list(starts)), "end": pd.to_datetime(list(ends)),
                            "laps": list(laps)})
    else:
        old = pd.DataFrame({"start": pd.Series([], dtype="datetime64[us]"),
                            "end": pd.Series([], dtype="datetime64[us]"), "laps": pd.Series([], dtype="int64")})
    new = pd.DataFrame({"start": pd.to_datetime(times), "end": pd.to_datetime(times), "laps": 1})
    both = pd.concat([old, new], ignore_index=True).sort_values(["start", "end"], kind="mergesort")
    reach = both["end"].cummax().shift()
    session = (both["start"] > reach + SESSION_GAP).cumsum()
    merged = both.groupby(session).agg(start=("start", "min"), end=("end", "max"), laps=("laps", "sum"))
    state.update((merged["start"].tolist(), merged["end"].tolist(), merged["laps"].astype("int64").tolist()))
    before = set(zip(old["start"], old["end"], old["laps"]))
    after = set(zip(merged["start"], merged["end"], merged["laps"]))
    changed = merged[[row not in before for row in zip(merged["start"], merged["end"], merged["laps"])]]
    gone_starts = {s for s, _, _ in before} - {s for s, _, _ in after}
    removed = old[old["start"].isin(gone_starts)]
    parts = [pd.DataFrame({"id_driver": driver, "start_time": rows["start"], "end_time": rows["end"],
                           "laps": rows["laps"].astype("int64"), "removed": flag})
             for rows, flag in ((changed, False), (removed, True)) if len(rows)]
    out = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
        {"id_driver": pd.Series([], dtype="int64"), "start_time": pd.Series([], dtype="datetime64[us]"),
         "end_time": pd.Series([], dtype="datetime64[us]"), "laps": pd.Series([], dtype="int64"),
         "removed": pd.Series([], dtype="bool")})
    yield out


def driver_sessions(feed_stream: DataFrame) -> DataFrame:
    """Streaming sessions per driver and day from distinct natural keys of feed laps."""
    ship_library(feed_stream.sparkSession)
    laps = feed_stream.dropDuplicates(list(LAP_NATURAL_KEY)).select(
        "id_driver", "date_time", F.to_date("date_time").alias("day"))
    return laps.groupBy("id_driver", "day").applyInPandasWithState(
        _merge_sessions, SESSION_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start_driver_sessions(feed_stream: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    return _run_changelog(driver_sessions(feed_stream), sink, checkpoint, SESSION_SCHEMA, available_now)


def driver_session_result(spark: SparkSession, sink: str) -> DataFrame:
    """Sessions of every driver; those that go on past midnight are joined here."""
    latest = latest_rows(read_epochs(spark, sink, SESSION_SCHEMA), ["id_driver", "start_time"])
    return join_runs(latest.where(~F.col("removed")), ["id_driver"], "session_no",
                     F.sum("laps").alias("laps")).drop("session_no")


def _parsed_distinct_feed_sql() -> str:
    return f"SELECT DISTINCT * FROM ({PARSED_FEED_SQL})"


STREAM_TRACK_HOURLY_COUNTS_SQL = f"""
SELECT id_track, date_trunc('hour', date_time) AS hour, count(*) AS laps, count(DISTINCT id_driver) AS drivers,
       count(*) FILTER (WHERE laptime_ms IS NOT NULL AND split1_ms IS NOT NULL AND split2_ms IS NOT NULL
                        AND split3_ms IS NOT NULL
                        AND abs(laptime_ms - (split1_ms + split2_ms + split3_ms)) > 6) AS failing
FROM ({_parsed_distinct_feed_sql()}) GROUP BY 1, 2
"""

STREAM_PERSONAL_BEST_SQL = f"""
SELECT id_driver, id_track, min(laptime_ms) AS best_ms, arg_min(date_time, (laptime_ms, date_time)) AS best_time,
       count(*) AS laps
FROM ({_parsed_distinct_feed_sql()})
WHERE NOT malformed AND coalesce(upper(rtrim(lap_info)) <> 'DSQ', true)
  AND coalesce(abs(laptime_ms - (split1_ms + split2_ms + split3_ms)) <= 6, true)
GROUP BY 1, 2
"""

STREAM_DRIVER_SESSIONS_SQL = """
WITH k AS (SELECT DISTINCT id_driver, id_track, id_car, date_time FROM lap_feed),
x AS (SELECT id_driver, date_time, CASE WHEN lag(date_time) OVER w IS NULL
                 OR date_time > lag(date_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM k WINDOW w AS (PARTITION BY id_driver ORDER BY date_time)),
y AS (SELECT *, sum(s) OVER (PARTITION BY id_driver ORDER BY date_time ROWS UNBOUNDED PRECEDING) AS n FROM x)
SELECT id_driver, min(date_time) AS start_time, max(date_time) AS end_time, count(*) AS laps FROM y GROUP BY id_driver, n
"""
