"""Versions of several tables that readers see all at once or not at all.

A run writes its new tables to folders of their own and then adds one small file
to the store's ``commits``: which folder now holds each table, and the last id that
it has used.  A run that breaks off before has changed nothing.  As the ids are
kept beside the tables, the id of a deleted row is never given out again.  One
writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.tables import Tables, typed_scan

COMMIT_SCHEMA = "commit long, table_name string, path string, last_id long"


def current_version(spark: SparkSession, store: str) -> dict[str, Row]:
    """The newest commit's row for each table; empty before the first commit."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{store}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = commits.agg(F.max("commit")).head()[0]
    return {row.table_name: row for row in commits.where(F.col("commit") == newest).collect()}


def open_tables(spark: SparkSession, store: str, tables: Tables) -> Tables:
    """``tables``, with those that ``store`` has newer versions of."""
    for name, row in current_version(spark, store).items():
        tables = tables.with_table(name, typed_scan(spark, row.path, name))
    return tables


def commit_tables(spark: SparkSession, store: str, tables: dict[str, tuple[str, int]]) -> DataFrame:
    """Make ``tables`` (path and last used id by name) the current version, in one step.

    Tables that aren't named stay as in the version before.
    """
    before = current_version(spark, store)
    number = max((row.commit for row in before.values()), default=0) + 1
    rows = {name: (row.path, row.last_id) for name, row in before.items()} | tables
    made = spark.createDataFrame([(number, name, *row) for name, row in rows.items()], COMMIT_SCHEMA).coalesce(1)
    made.write.mode("append").parquet(f"{store}/commits")
    return made
