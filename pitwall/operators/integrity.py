"""Integrity checks of the eight stored tables.

Parquet enforces no keys or rules, so these jobs find what a database would
have refused: NULLs in required columns, values outside their types, repeated
keys, dangling references and broken value rules.  Each check is one pass
per table that emits its violations; keys and references go through
aggregates first so that a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import (ALLOWED_DRIVETRAINS, ALLOWED_STATUSES, CODE_LENGTH,
                                    ENGINE_TYPE_LENGTH, MAX_LENGTH, name_key, status_key)
from pitwall.sources.schemas import LAP_NATURAL_KEY, PRIMARY_KEYS, SCHEMAS, STORED_TABLES

TableGetter = Callable[[str], DataFrame]

# Columns that may be NULL; every other stored column is required.
NULLABLE = {
    "driver": ("id_team", "id_nationality"),
    "engine": ("engine_signature",),
    "lap": ("split1_ms", "split2_ms", "split3_ms", "abs_setting", "traction_control_setting",
            "esp", "lap_info"),
}

# Longest text per column, in characters, trailing spaces counted.
TEXT_LIMITS = {
    "team": {"team_name": MAX_LENGTH},
    "nationality": {"country_name": MAX_LENGTH, "flag_url": MAX_LENGTH},
    "driver": {"driver_name": MAX_LENGTH},
    "manufacturer": {"manufacturer_name": MAX_LENGTH},
    "track": {"track_name": MAX_LENGTH},
    "engine": {"engine_signature": MAX_LENGTH, "engine_type": ENGINE_TYPE_LENGTH},
    "car": {"car_name": MAX_LENGTH, "drivetrain": CODE_LENGTH},
    "lap": {"lap_info": CODE_LENGTH},
}

# Settings are stored as an unsigned byte.
BYTE_COLUMNS = {"lap": ("abs_setting", "traction_control_setting")}

# Durations must lie within one day.
DURATION_COLUMNS = {"lap": ("laptime_ms", "split1_ms", "split2_ms", "split3_ms")}
DAY_MS = 86_400_000

# Names that must be unique, compared ignoring case and trailing spaces.
UNIQUE_NAMES = {
    "team": ("team_name",), "nationality": ("country_name", "flag_url"),
    "driver": ("driver_name",), "manufacturer": ("manufacturer_name",),
    "track": ("track_name",), "car": ("car_name",),
}

# References, child table and column to parent table.
FOREIGN_KEYS = (
    ("driver", "id_team", "team"), ("driver", "id_nationality", "nationality"),
    ("car", "id_manufacturer", "manufacturer"), ("car", "id_engine", "engine"),
    ("lap", "id_driver", "driver"), ("lap", "id_track", "track"), ("lap", "id_car", "car"),
)


def _positive(c: str) -> Column:
    return F.col(c) > 0


def _in_enum(values: tuple[str, ...]) -> Callable[[str], Column]:
    return lambda c: status_key(c).isin(*values)


# Value rules by table and column; NULL passes every rule.
VALUE_RULES: dict[str, dict[str, Callable[[str], Column]]] = {
    "track": {"track_length": _positive},
    "engine": {"bhp": _positive, "displacement": _positive},
    "car": {"curb_weight": _positive, "drivetrain": _in_enum(ALLOWED_DRIVETRAINS)},
    "lap": {"abs_setting": _positive, "traction_control_setting": _positive,
            "lap_info": _in_enum(ALLOWED_STATUSES)},
}


def required_columns(table: str) -> list[str]:
    return [c for c in SCHEMAS[table].fieldNames() if c not in NULLABLE.get(table, ())]


def _row_key(table: str) -> Column:
    return F.col(PRIMARY_KEYS[table]).cast("string")


def _explode_failures(df: DataFrame, table: str, tests: dict[str, Column],
                      extra: dict[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """One pass over ``df``: a row per (row, failing test name).

    A test that gives NULL passes.  Sound rows are dropped first, in the scan
    where it can tell.
    """
    extra = extra or {}
    failures = F.filter(F.array(*[
        F.when(test, F.struct(F.lit(name).alias("name"),
                              *[fn(name).alias(k) for k, fn in extra.items()]))
        for name, test in tests.items()]), lambda x: x.isNotNull())
    return (df.where(reduce(Column.__or__, tests.values()))
              .select(_row_key(table).alias("row_key"), F.explode(failures).alias("f"))
              .select(F.lit(table).alias("table_name"), "f.*", "row_key"))


def check_not_null(get: TableGetter, tables=STORED_TABLES) -> DataFrame:
    """(table_name, column_name, row_key) for NULLs in required columns."""
    parts = [_explode_failures(get(t), t, {c: F.col(c).isNull() for c in required_columns(t)})
             for t in tables]
    return _union(parts).withColumnRenamed("name", "column_name") \
        .select("table_name", "column_name", "row_key").distinct()


def _domain_tests(table: str) -> dict[str, Column]:
    tests = {c: F.length(c) > limit for c, limit in TEXT_LIMITS.get(table, {}).items()}
    for c in BYTE_COLUMNS.get(table, ()):
        tests[c] = ~F.col(c).between(0, 255)
    for c in DURATION_COLUMNS.get(table, ()):
        tests[c] = ~F.col(c).between(0, DAY_MS - 1)
    if table == "track":
        tests["track_length"] = F.abs(F.col("track_length")) >= F.lit(10 ** 7)
    return tests


def check_type_domain(get: TableGetter, tables=STORED_TABLES) -> DataFrame:
    """(table_name, column_name, row_key) for values outside their types."""
    parts = [_explode_failures(get(t), t, _domain_tests(t)) for t in tables if _domain_tests(t)]
    return _union(parts).withColumnRenamed("name", "column_name") \
        .select("table_name", "column_name", "row_key").distinct()


def check_primary_key(get: TableGetter, tables=STORED_TABLES) -> DataFrame:
    """(table_name, row_key, row_count) for NULL or repeated primary keys."""
    parts = []
    for t in tables:
        key = PRIMARY_KEYS[t]
        counts = get(t).groupBy(key).agg(F.count("*").alias("row_count"))
        parts.append(counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
                           .select(F.lit(t).alias("table_name"),
                                   F.col(key).cast("string").alias("row_key"), "row_count"))
    return _union(parts)


def _wall_clock(column: str) -> Column:
    # From the fields, so that the session's time zone has no say.
    field = lambda part, size: F.lpad(F.expr(f"extract({part} FROM {column})").cast("string"), size, "0")
    return F.concat(F.to_date(column).cast("string"), F.lit(" "), field("HOUR", 2), F.lit(":"),
                    field("MINUTE", 2), F.lit(":"), field("SECOND", 9))


def _lap_group_key() -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in LAP_NATURAL_KEY[:3]],
                       _wall_clock("date_time"))


def check_unique(get: TableGetter, tables=STORED_TABLES) -> DataFrame:
    """Rows in a group of two or more sharing a natural key.

    Group sizes are counted by an aggregate and joined back, so a very large
    group is counted map-side and never sorted into one window.
    """
    parts = []
    for t in tables:
        df = get(t)
        if t == "lap":
            # Group on the raw key columns; text keys are built only for repeats.
            key = list(LAP_NATURAL_KEY)
            complete = F.lit(True)
            for c in key:
                complete = complete & F.col(c).isNotNull()
            rows = df.where(complete).select(_row_key(t).alias("row_key"), *key)
            sizes = (rows.groupBy(*key).agg(F.count("*").alias("group_size"))
                         .where(F.col("group_size") > 1))
            parts.append(rows.join(sizes, key).select(
                F.lit(t).alias("table_name"), F.lit(",".join(key)).alias("key_name"), "row_key",
                _lap_group_key().alias("group_key"), "group_size"))
            continue
        for c in UNIQUE_NAMES.get(t, ()):
            rows = (df.select(_row_key(t).alias("row_key"), name_key(c).alias("group_key"))
                      .where(F.col("group_key").isNotNull()))
            sizes = (rows.groupBy("group_key").agg(F.count("*").alias("group_size"))
                         .where(F.col("group_size") > 1))
            parts.append(rows.join(sizes, "group_key").select(
                F.lit(t).alias("table_name"), F.lit(c).alias("key_name"),
                "row_key", "group_key", "group_size"))
    return _union(parts)


def check_foreign_keys(get: TableGetter, references=FOREIGN_KEYS) -> DataFrame:
    """(table_name, column_name, row_key, missing_id) for dangling references.

    All references of a table are checked together.  Its distinct ids are held
    against the parents first; only the few missing ones are joined back.
    """
    parts = []
    for child in dict.fromkeys(child for child, _, _ in references):
        parents = {column: parent for table, column, parent in references if table == child}
        used = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_id"))
                                   for c in parents]))
        rows = (get(child).select(_row_key(child).alias("row_key"), used.alias("used"))
                          .select("row_key", "used.*").where(F.col("missing_id").isNotNull()))
        known = _union([get(parent).select(F.lit(c).alias("column_name"), F.col(PRIMARY_KEYS[parent]).alias("missing_id"))
                        for c, parent in parents.items()])
        pair = ["column_name", "missing_id"]
        missing = rows.select(*pair).distinct().join(known, pair, "left_anti")
        parts.append(rows.join(missing, pair, "left_semi").select(
            F.lit(child).alias("table_name"), "column_name", "row_key", "missing_id"))
    return _union(parts)


def check_value_rules(get: TableGetter, tables=("track", "engine", "car", "lap")) -> DataFrame:
    """(table_name, rule_name, row_key, value) for broken check rules."""
    parts = [_explode_failures(get(t), t,
                               {c: ~rule(c) for c, rule in VALUE_RULES[t].items()},
                               extra={"value": lambda c: F.col(c).cast("string")})
             for t in tables]
    return _union(parts).withColumnRenamed("name", "rule_name") \
        .select("table_name", "rule_name", "row_key", "value").distinct()


def breaks_row_rules(table: str) -> Column:
    """Whether a row breaks any rule on its own values: required columns, type limits or value rules."""
    tests = [F.col(c).isNull() for c in required_columns(table)]
    tests += [*_domain_tests(table).values(), *[~rule(c) for c, rule in VALUE_RULES.get(table, {}).items()]]
    return reduce(Column.__or__, [F.coalesce(test, F.lit(False)) for test in tests])


def _row_rules(table: str) -> dict[str, Column]:
    """Every row-level audit rule of ``table``, named as in the audit."""
    tests = {f"not_null:{c}": F.col(c).isNull() for c in required_columns(table)}
    for c, rule in VALUE_RULES.get(table, {}).items():
        tests[f"check:{c}"] = ~rule(c)
    for c, limit in TEXT_LIMITS.get(table, {}).items():
        tests[f"length:{c}"] = F.length(c) > limit
    for c in BYTE_COLUMNS.get(table, ()):
        tests[f"length:{c}"] = F.col(c) > 255
    return tests


def integrity_audit(get: TableGetter) -> DataFrame:
    """Every violation of keys, uniqueness, references, required columns,
    lengths and value rules, once per (table_name, rule, row_key).

    Row-level rules run in one pass per table; keys, uniqueness and
    references go through their aggregates.
    """
    parts = [_explode_failures(get(t), t, _row_rules(t)).select("table_name", F.col("name").alias("rule"),
                                                                "row_key")
             for t in STORED_TABLES]
    parts += [
        check_primary_key(get).select("table_name", F.lit("primary_key").alias("rule"), "row_key"),
        check_unique(get).select("table_name", F.concat(
            F.lit("unique:"), F.when(F.col("table_name") == "lap", F.lit("lap"))
                                .otherwise(F.col("key_name"))).alias("rule"), "row_key"),
        check_foreign_keys(get).select("table_name", F.concat(F.lit("foreign_key:"), "column_name").alias("rule"),
                                       "row_key"),
    ]
    return _union(parts).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


def _pk(t: str) -> str:
    return PRIMARY_KEYS[t]


CHECK_NOT_NULL_SQL = "SELECT DISTINCT * FROM (" + _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_pk(t)} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t in STORED_TABLES for c in required_columns(t)]) + ")"

CHECK_TYPE_DOMAIN_SQL = "SELECT DISTINCT * FROM (" + _sql_union(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_pk(t)} AS VARCHAR) AS row_key "
     f"FROM {t} WHERE length({c}) > {n}" for t, cols in TEXT_LIMITS.items() for c, n in cols.items()]
    + [f"SELECT 'lap', '{c}', CAST(id_lap AS VARCHAR) FROM lap WHERE {c} NOT BETWEEN 0 AND 255"
       for c in BYTE_COLUMNS["lap"]]
    + [f"SELECT 'lap', '{c}', CAST(id_lap AS VARCHAR) FROM lap WHERE {c} NOT BETWEEN 0 AND 86399999"
       for c in DURATION_COLUMNS["lap"]]) + ")"

CHECK_PRIMARY_KEY_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, CAST({_pk(t)} AS VARCHAR) AS row_key, count(*) AS row_count "
    f"FROM {t} GROUP BY {_pk(t)} HAVING {_pk(t)} IS NULL OR count(*) > 1"
    for t in STORED_TABLES])

CHECK_UNIQUE_SQL = _sql_union(
    [f"SELECT '{t}' AS table_name, '{c}' AS key_name, CAST({_pk(t)} AS VARCHAR) AS row_key, "
     f"lower(rtrim({c})) AS group_key, count(*) OVER (PARTITION BY lower(rtrim({c}))) AS group_size "
     f"FROM {t} WHERE {c} IS NOT NULL QUALIFY group_size > 1"
     for t, cols in UNIQUE_NAMES.items() for c in cols]
    + ["SELECT 'lap', 'id_driver,id_track,id_car,date_time', CAST(id_lap AS VARCHAR), "
       "concat_ws('|', id_driver, id_track, id_car, strftime(date_time, '%Y-%m-%d %H:%M:%S.%f')) AS g, "
       "count(*) OVER (PARTITION BY id_driver, id_track, id_car, date_time) AS n FROM lap "
       "WHERE id_driver IS NOT NULL AND id_track IS NOT NULL AND id_car IS NOT NULL "
       "AND date_time IS NOT NULL QUALIFY n > 1"])

CHECK_FOREIGN_KEYS_SQL = _sql_union([
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, CAST({_pk(child)} AS VARCHAR) AS row_key, "
    f"{col} AS missing_id FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {_pk(parent)} FROM {parent} WHERE {_pk(parent)} IS NOT NULL)"
    for child, col, parent in FOREIGN_KEYS])

CHECK_VALUE_RULES_SQL = """SELECT DISTINCT * FROM (
SELECT 'track' AS table_name, 'track_length' AS rule_name, CAST(id_track AS VARCHAR) AS row_key,
       CAST(track_length AS VARCHAR) AS value FROM track WHERE track_length <= 0
UNION ALL SELECT 'engine', 'bhp', CAST(id_engine AS VARCHAR), CAST(bhp AS VARCHAR) FROM engine WHERE bhp <= 0
UNION ALL SELECT 'engine', 'displacement', CAST(id_engine AS VARCHAR), CAST(displacement AS VARCHAR)
  FROM engine WHERE displacement <= 0
UNION ALL SELECT 'car', 'curb_weight', CAST(id_car AS VARCHAR), CAST(curb_weight AS VARCHAR) FROM car WHERE curb_weight <= 0
UNION ALL SELECT 'car', 'drivetrain', CAST(id_car AS VARCHAR), drivetrain FROM car
  WHERE upper(rtrim(drivetrain)) NOT IN ('RWD', 'FWD', 'AWD')
UNION ALL SELECT 'lap', 'abs_setting', CAST(id_lap AS VARCHAR), CAST(abs_setting AS VARCHAR) FROM lap WHERE abs_setting <= 0
UNION ALL SELECT 'lap', 'traction_control_setting', CAST(id_lap AS VARCHAR), CAST(traction_control_setting AS VARCHAR)
  FROM lap WHERE traction_control_setting <= 0
UNION ALL SELECT 'lap', 'lap_info', CAST(id_lap AS VARCHAR), lap_info FROM lap
  WHERE upper(rtrim(lap_info)) NOT IN ('DNF', 'RET', 'DSQ', 'PIT', 'Q1', 'Q2', 'Q3'))
"""

INTEGRITY_AUDIT_SQL = f"""SELECT DISTINCT * FROM (
SELECT table_name, 'not_null:' || column_name AS rule, row_key FROM ({CHECK_NOT_NULL_SQL})
UNION ALL SELECT table_name, 'primary_key', row_key FROM ({CHECK_PRIMARY_KEY_SQL})
UNION ALL SELECT table_name, CASE WHEN table_name = 'lap' THEN 'unique:lap' ELSE 'unique:' || key_name END,
                 row_key FROM ({CHECK_UNIQUE_SQL})
UNION ALL SELECT table_name, 'foreign_key:' || column_name, row_key FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION ALL SELECT table_name, 'check:' || rule_name, row_key FROM ({CHECK_VALUE_RULES_SQL})
UNION ALL SELECT table_name, 'length:' || column_name, row_key FROM ({CHECK_TYPE_DOMAIN_SQL})
  WHERE column_name NOT IN ('laptime_ms', 'split1_ms', 'split2_ms', 'split3_ms', 'abs_setting',
                            'traction_control_setting')
UNION ALL SELECT 'lap', 'length:abs_setting', CAST(id_lap AS VARCHAR) FROM lap WHERE abs_setting > 255
UNION ALL SELECT 'lap', 'length:traction_control_setting', CAST(id_lap AS VARCHAR) FROM lap
  WHERE traction_control_setting > 255)
"""
