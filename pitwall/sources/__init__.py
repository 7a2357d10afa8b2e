"""Typed table scans, table profiles and result sinks."""

from pitwall.sources.schemas import SCHEMAS, STORED_TABLES, INPUT_TABLES
from pitwall.sources.tables import Tables, typed_scan, load_tables

__all__ = ["SCHEMAS", "STORED_TABLES", "INPUT_TABLES", "Tables", "typed_scan", "load_tables"]
