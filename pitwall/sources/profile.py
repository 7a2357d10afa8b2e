"""Column profiles of typed tables: type, rows and NULLs per column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.schemas import INPUT_TABLES, STORED_TABLES
from pitwall.sources.tables import Tables


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: table_name, column_name, data_type, row_count, null_count.

    A single aggregation pass counts rows and NULLs of every column.
    """
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                                 F.col(f"_null_{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)])
    return counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                         F.inline(columns)).select("table_name", "column_name", "data_type", "row_count",
                                                   "null_count")


def profile_tables(spark: SparkSession, tables_dir: str,
                   names: Iterable[str] = STORED_TABLES + INPUT_TABLES) -> DataFrame:
    """Profiles of all tables, each read under its declared schema.

    Reading fails on a missing or retyped column rather than coercing it.
    """
    tables = Tables(spark, tables_dir, verify=True)
    parts = [profile_table(n, tables[n]) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _table_load_sql() -> str:
    from pitwall.sources.schemas import SCHEMAS
    parts = []
    for name in STORED_TABLES + INPUT_TABLES:
        for field in SCHEMAS[name].fields:
            parts.append(f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, "
                         f"'{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {field.name} IS NULL) AS null_count FROM {name}")
    return "\nUNION ALL ".join(parts)


TABLE_LOAD_SQL = _table_load_sql()
