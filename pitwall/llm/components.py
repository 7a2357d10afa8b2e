"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.sinks import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Columns id and component (its smallest id) for every id in ``links`` (a, b).

    Each round first ties every larger neighbour of an id to the smallest
    neighbour, then every id and its smaller neighbours likewise.  A component
    becomes a star around its smallest id after about log(size) rounds.  Only
    minima are gathered per id, so an id may have any number of links.
    """
    # a is the larger id of every link.
    edges = keep(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = keep(small.select("e.*").filter("a <> b").distinct())
        # Only stars are left once every id is either a centre or tied to one id alone.
        places = edges.select("a").unionByName(edges.select(F.col("b").alias("a")).distinct())
        if places.groupBy("a").count().filter("count > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, component) after further ``links`` (a, b), which may name new ids.

    Only the components that the links touch are worked on.
    """
    side = lambda x: labels.select(F.col("id").alias(x), F.col("component").alias(f"c_{x}"))
    ends = links.join(side("a"), "a", "left").join(side("b"), "b", "left").select(
        F.coalesce("c_a", "a").alias("a"), F.coalesce("c_b", "b").alias("b"))
    merged = keep(connected_components(ends))
    renamed = merged.select(F.col("id").alias("component"), F.col("component").alias("into"))
    old = labels.join(renamed, "component", "left").select("id", F.coalesce("into", "component").alias("component"))
    return keep(old.unionByName(merged.join(labels, "id", "left_anti")))
