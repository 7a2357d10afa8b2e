"""Ordered operations that stay parallel under a hot key.

A window partitioned by driver or by track sends that whole group to one task.
One driver may hold a third of all laps and there are only a handful of
tracks, so such a window would not scale.  These helpers split each group into
ordered buckets (a day of laps, say) and compute an exclusive running
aggregate in two parts:

* inside a bucket, a window over ``(key, bucket)``, which is small;
* across buckets, the same aggregate over one summary row per bucket, which is
  a window over at most a few thousand rows per key.

Joining the two gives, for every row, the aggregate over all earlier rows of
its key.  The bucket must never decrease along the order, e.g. the date of a
timestamp that leads the order.

Ranks by value go through distinct values with their counts, so ties and hot
values collapse in the map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"min": F.min, "max": F.max, "sum": F.sum}


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "min":
        return F.least(a, b)
    if how == "max":
        return F.greatest(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def prior_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    bucket: Column, value: Column, how: str, out: str) -> DataFrame:
    """Add ``out``: ``how`` (min, max or sum) of ``value`` over earlier rows.

    "Earlier" is by ``order`` within the same ``keys``; ``order`` must be
    unique within a key and ``bucket`` non-decreasing along it.  With ``max``
    over a struct that leads with the order columns this yields the previous
    row.  Sums over no rows are 0; min and max over no rows are NULL.
    """
    fn = _AGGS[how]
    keys = list(keys)
    staged = (df.withColumn("_bucket", bucket)
                .withColumn("_value", value)
                .withColumn("_in_bucket", fn("_value").over(
                    Window.partitionBy(*keys, "_bucket").orderBy(*order)
                          .rowsBetween(Window.unboundedPreceding, -1))))
    # Grouping the windowed rows reuses the window's partitioning: no shuffle.
    summary = staged.groupBy(*keys, "_bucket").agg(fn("_value").alias("_bucket_value"))
    summary = summary.select(*keys, "_bucket", fn("_bucket_value").over(
        Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    joined = staged.join(summary, [*keys, "_bucket"], "left")
    return (joined.withColumn(out, _combine(how, F.col("_before"), F.col("_in_bucket")))
                  .drop("_bucket", "_value", "_in_bucket", "_before"))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                 carry: Sequence[str], out: str = "_prev") -> DataFrame:
    """Add struct ``out`` holding ``order`` and ``carry`` of the previous row."""
    fields = list(dict.fromkeys([*order, *carry]))
    return prior_aggregate(df, keys, order, bucket, F.struct(*fields), "max", out)


def prior_last_k(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                 value: Column, k: int, out: str) -> DataFrame:
    """Add array ``out``: ``value`` of up to ``k`` preceding rows, oldest first."""
    keys = list(keys)
    item = F.struct(*[F.col(c) for c in order], value.alias("v"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    staged = (df.withColumn("_bucket", bucket)
                .withColumn("_item", item)
                .withColumn("_in_bucket", F.collect_list("_item").over(in_bucket.rowsBetween(-k, -1)))
                .withColumn("_tail", F.collect_list("_item").over(in_bucket.rowsBetween(-(k - 1), 0))))
    # The last row of a bucket carries the bucket's last k items.
    summary = staged.groupBy(*keys, "_bucket").agg(
        F.max_by("_tail", F.struct(*[F.col(c) for c in order])).alias("_tail"))
    # k earlier buckets hold at least k items, since every bucket has one.
    summary = summary.select(*keys, "_bucket", F.flatten(F.collect_list("_tail").over(
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(-k, -1))).alias("_before"))
    joined = staged.drop("_tail").join(summary, [*keys, "_bucket"], "left")
    both = F.concat(F.coalesce(F.col("_before"), F.array()), F.col("_in_bucket"))
    last = F.slice(both, F.greatest(F.size(both) - k + 1, F.lit(1)), k)
    return (joined.withColumn(out, F.transform(last, lambda x: x["v"]))
                  .drop("_bucket", "_item", "_in_bucket", "_before"))


def rank_by_value(df: DataFrame, keys: Sequence[str], value: str, out: str,
                  max_rank: int | None = None, best: str | None = None) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same keys with a smaller value.

    Ties share a rank.  Rows with a NULL value get no rank and are dropped.
    With ``max_rank`` only rows ranked at most that are returned, and only the
    few qualifying values are joined back.  With ``best`` the smallest value
    of the keys is added under that name.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    extra = [F.min(value).over(Window.partitionBy(*keys)).alias(best)] if best else []
    ranked = counts.select(*keys, value, (F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(value)
              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int").alias(out), *extra)
    if max_rank is not None:
        ranked = ranked.where(F.col(out) <= max_rank)
    return df.join(ranked, [*keys, value], "inner")
