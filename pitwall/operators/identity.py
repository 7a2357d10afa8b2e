"""Dense surrogate keys that do not depend on how the data is split.

Rows are range-partitioned on a unique sort order, sorted within each
partition and written once to the shared work folder.  Each partition's
row count then gives its offset, a window over one row per partition, and a
row's id is the last used id plus its partition's offset plus its position.
No step brings all rows to one task, and the ids are the same however the
input was split, because they depend only on the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources.schemas import PRIMARY_KEYS, SCHEMAS
from pitwall.sources.sinks import keep


def assign_ids(df: DataFrame, order: Sequence[Column], last_id: Column | int, out: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``last_id`` + 1, + 2, ... following ``order``.

    ``order`` must be unique per row.  ``last_id`` is the high-water mark of
    the table the rows are appended to, so deleted ids are never reused.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = keep(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_row", F.monotonically_increasing_id()))
    # One row per partition: its first row marker and its offset.
    parts = staged.groupBy("_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    parts = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    base = F.lit(last_id) if isinstance(last_id, int) else last_id
    return (staged.join(F.broadcast(parts), "_part")
                  .withColumn(out, (base + F.col("_offset") + (F.col("_row") - F.col("_first")) + 1)
                              .cast("long"))
                  .drop("_part", "_row", "_first", "_offset"))


def partitions_for(rows: int, rows_per_partition: int = 2_000_000) -> int:
    """Range partitions for numbering ``rows`` rows."""
    return max(1, -(-rows // rows_per_partition))


def high_water_mark(df: DataFrame, id_col: str, *referencing: DataFrame) -> int:
    """Largest id in use (0 for empty tables).

    ``referencing`` tables carry ``id_col`` too.  Their ids count even where the
    row they point at is gone, so a new row never takes over the children of a
    deleted one.
    """
    return max(int(table.agg(F.max(id_col)).head()[0] or 0) for table in (df, *referencing))


def last_used_ids(get: Callable[[str], DataFrame]) -> dict[str, int]:
    """For every stored table, the largest id that it or any other table holds or refers to (0 for none)."""
    last = dict.fromkeys(PRIMARY_KEYS, 0)
    for table, schema in SCHEMAS.items():
        named = {parent: key for parent, key in PRIMARY_KEYS.items() if key in schema.fieldNames()}
        if named:
            found = get(table).agg(*[F.max(key).alias(parent) for parent, key in named.items()]).head()
            last |= {parent: max(last[parent], found[parent] or 0) for parent in named}
    return last
