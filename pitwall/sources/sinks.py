"""Writing results.

Parquet files are immutable, so a result replaces its predecessor by being
written whole to its target folder (``DROP`` then ``SELECT INTO``).  Rows to
append are a folder of their own per run, so a repeated run replaces them
instead of adding them twice.  Results are read back, which also cuts the
lineage of long plans.  Files are compressed with zstd, which takes clearly less room
than Spark's default for rows of ids and times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import new_run_dir

COMPRESSION = "zstd"


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there; return it read back.

    ``path`` must not be one of ``df``'s own inputs.
    """
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def keep(table: DataFrame) -> DataFrame:
    """Write ``table`` to the shared work folder and read it back.

    This cuts its lineage like a checkpoint.  But Spark also knows a file's size, so
    it broadcasts small tables instead of shuffling both sides of a join, and reads
    many small files in one task.
    """
    spark = table.sparkSession
    path = new_run_dir(spark, "kept")
    table.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(table.schema).parquet(path)
