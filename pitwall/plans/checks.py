"""Integrity jobs over the eight stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import integrity
from pitwall.session import new_run_dir
from pitwall.sources.profile import profile_tables
from pitwall.sources.sinks import replace_table
from pitwall.sources.tables import load_tables


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required columns."""
    return integrity.check_not_null(load_tables(spark, tables_dir).__getitem__)


def check_type_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside their declared types."""
    return integrity.check_type_domain(load_tables(spark, tables_dir).__getitem__)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated primary keys."""
    return integrity.check_primary_key(load_tables(spark, tables_dir).__getitem__)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating a natural key."""
    return integrity.check_unique(load_tables(spark, tables_dir).__getitem__)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References without a parent row."""
    return integrity.check_foreign_keys(load_tables(spark, tables_dir).__getitem__)


def check_value_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken check rules."""
    return integrity.check_value_rules(load_tables(spark, tables_dir).__getitem__)


def integrity_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All violations at once, saved as the ``violations`` table."""
    audit = integrity.integrity_audit(load_tables(spark, tables_dir).__getitem__)
    target = f"{out_dir or new_run_dir(spark, 'integrity_audit')}/violations"
    return replace_table(spark, audit, target)


def table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all twelve tables under declared schemas and profile their columns."""
    return profile_tables(spark, tables_dir)
