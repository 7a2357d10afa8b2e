"""Tables stored as one folder per day, so that a change rewrites only its own days.

Spark replaces whole days (dynamic partition overwrite) and moves them into
place when all tasks have ended, so a task that is run again leaves no rows twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.sinks import COMPRESSION


def write_days(df: DataFrame, path: str) -> None:
    """Write ``df`` (with a column ``day``) to ``path``, replacing the days that it has.

    Within a day rows are sorted by their first column, often an id, so they take less room.
    """
    # Rebalancing gives a day one file, or several if it is large.
    df.hint("rebalance", F.col("day")).sortWithinPartitions("day", df.columns[0]).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path, compression=COMPRESSION)


def open_days(spark: SparkSession, path: str, first: DataFrame) -> DataFrame:
    """The table at ``path``; if there is none yet, ``first`` is written there."""
    stored = spark.read.schema(first.schema)
    try:
        return stored.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    write_days(first, path)
    return stored.parquet(path)


def of_days(df: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """The rows of some days.  A calendar has few days, so they are part of the plan and other folders aren't read."""
    return df.where(F.col("day").isin(list(days)))
