"""Reading tables under their declared schemas.

A table is never read with an inferred schema.  ``typed_scan`` first compares
the Parquet footer with the declared schema and fails on a missing, extra or
retyped column, then scans with the declared schema so Catalyst can push
filters and column pruning into the reader.  A file that has passed is not
looked at again until its size or time changes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(tables_dir: str, table: str) -> str:
    return os.path.join(tables_dir, f"{table}.parquet")


def verify_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found_types[field.name].simpleString()},"
                            f" declared {field.dataType.simpleString()}")
    extra = sorted(set(found_types) - set(declared.fieldNames()))
    if extra:
        problems.append(f"undeclared columns {', '.join(extra)}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


# Files (table, path, size, time) whose footers have passed in this process.
_passed: set[tuple] = set()
# Footers read at the same time; each is a Spark job of one short task.
FOOTER_JOBS = 32


def verify_files(spark: SparkSession, path: str, table: str) -> None:
    """Compare the footer of every new or changed file at ``path`` with the declared schema."""
    declared = SCHEMAS[table]
    # Without their content, this only lists the files.
    files = spark.read.format("binaryFile").load(path).select("path", "length", F.unix_micros("modificationTime"))
    new = [file for file in ((table, *row) for row in files.collect()) if file not in _passed]

    def verify(file: tuple) -> None:
        verify_schema(spark.read.parquet(file[1]).schema, declared, table)
        _passed.add(file)

    if len(new) == 1:
        verify(new[0])
    elif new:
        with ThreadPoolExecutor(FOOTER_JOBS) as pool:
            list(pool.map(verify, new))


def typed_scan(spark: SparkSession, path: str, table: str, verify: bool = True) -> DataFrame:
    """Read ``table`` stored at ``path`` under its declared schema.

    Every call looks for files that were added or replaced since the last one,
    since different jobs may write them, and checks their footers.
    """
    if verify:
        verify_files(spark, path, table)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


class Tables:
    """Lazily scanned tables of one folder, ``name.parquet`` each.

    Overrides replace a table with a DataFrame, for example the lap table
    after an ingest, so that jobs can be chained without writing.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, verify: bool = True,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.verify = verify
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = typed_scan(self.spark, table_path(self.tables_dir, table),
                                            table, self.verify)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS:
            raise AttributeError(table)
        return self[table]

    def with_table(self, table: str, df: DataFrame) -> "Tables":
        copy = Tables(self.spark, self.tables_dir, self.verify, dict(self._cache))
        copy._cache[table] = df
        return copy


def load_tables(spark: SparkSession, tables_dir: str, names: Iterable[str] | None = None,
                verify: bool = True) -> Tables:
    """Return a ``Tables`` bundle; ``names`` are scanned (and verified) now."""
    tables = Tables(spark, tables_dir, verify)
    for name in names or ():
        tables[name]
    return tables
