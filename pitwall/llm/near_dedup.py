"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its five-word shingles.  Documents with equal sets
are one class, and only one of each class is compared.  Classes walk down
random trees: every node picks one or two positions of the minwise sketch, and
a class goes on to the child named by its own shingle there.  Two classes of
similarity s take the same step with probability s, so similar ones meet in a
small node of at least one tree, and unlike ones part early.

Nodes are compared in rounds.  First everyone in a node is held against the
node's smallest id, which settles large groups of copies in time linear in
their size.  Then the few members outside a node's main component are held
against everyone there; where they are many, the node's members walk further
down.  Families of edited copies around the threshold never part that way, so
after a few steps the remaining nodes are compared exhaustively, in blocks and
on finer sketches.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components, keep, merge_components
from pitwall.llm.words import MIX, mix, prepare_python, read_table, shingle_set

SHINGLE = 5
# Linked from this share of common shingles, in hundredths.
SIMILARITY = 75
POSITIONS = 64
# Independent trees: a pair at the threshold is missed by all of them about
# twice in 100,000, one of similarity 0.8 far more rarely.
TREES = 12
FIRST_DEPTH = 3
# Members outside a node's main component that are held against all its members.
FEW = 24
# Pairs whose sketches agree in fewer places aren't confirmed on full sets; at
# the threshold that is more than 4.5 standard deviations below the mean.
LEAST_AGREEING = 32

# Steps after which nodes that are still large are compared exhaustively.
DEEPEST = 1
# Positions of the finer sketch used there, and in how many of them a pair must
# agree: 4 standard deviations below the mean at the threshold.
FINE_POSITIONS = 2048
LEAST_FINE = 1458
# Members of a node that one task holds against as many others.
BLOCK = 1024

_RNG = np.random.default_rng(20240229)
FACTORS = _RNG.integers(1, 1 << 31, POSITIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RNG.integers(0, 1 << 32, POSITIONS, dtype=np.uint32)
FINE_FACTORS = _RNG.integers(1, 1 << 31, FINE_POSITIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
FINE_SHIFTS = _RNG.integers(0, 1 << 32, FINE_POSITIONS, dtype=np.uint32)


def sketch(shingles: np.ndarray, factors: np.ndarray = FACTORS, shifts: np.ndarray = SHIFTS) -> np.ndarray:
    """The smallest value of the set under each of the sketch's hash functions."""
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        least = np.minimum(least, (values[at:at + 2048, None] * factors + shifts).min(axis=0))
    return least


def fine_sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte of the smallest value under each of many more hash functions."""
    return (sketch(shingles, FINE_FACTORS, FINE_SHIFTS) >> np.uint32(8)).astype(np.uint8)


def walk(sketches: np.ndarray, rows: np.ndarray, keys: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Children after ``steps`` steps of the walkers ``rows`` from the nodes ``keys``.

    A node picks a position by its own key, and one node in three a second, so
    that a pair at the threshold keeps one common path on average.
    """
    for _ in range(steps):
        again = mix(keys + np.uint64(1))
        second = again % np.uint64(3) == 0
        pick = np.append(keys % np.uint64(POSITIONS), (again[second] >> np.uint64(8)) % np.uint64(POSITIONS))
        rows, keys = np.append(rows, rows[second]), np.append(keys, again[second])
        keys = mix(keys * MIX + sketches[rows, pick.astype(np.int64)] + (pick << np.uint64(32)))
    return rows, keys


def describe(docs: DataFrame) -> DataFrame:
    """id, n_shingles, a digest of the shingle set, and the minwise sketch."""

    def one(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, SHINGLE) for t in texts]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets],
                             "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                             "sketch": [sketch(s).tobytes() for s in sets]})

    found = F.pandas_udf(one, "n_shingles long, digest binary, sketch binary")("text")
    return docs.select(F.col("doc_id").alias("id"), found.alias("d")).select("id", "d.*")


def _sketches(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, POSITIONS)


def nodes(classes: DataFrame) -> DataFrame:
    """The nodes (key) that each class (id) reaches after the first steps of every tree."""

    def start(batches):
        for batch in batches:
            sketches = _sketches(batch.sketch)
            rows = np.tile(np.arange(len(batch)), TREES)
            roots = np.repeat(mix(np.arange(1, TREES + 1, dtype=np.uint64)), len(batch))
            rows, keys = walk(sketches, rows, roots, FIRST_DEPTH)
            yield pd.DataFrame({"key": keys.view(np.int64), "id": batch.id.to_numpy()[rows]})

    return classes.select("id", "sketch").mapInPandas(start, "key long, id long")


def deeper(members: DataFrame) -> DataFrame:
    """One more step for the members (key, id, sketch) of nodes that are still large."""

    def step(batches):
        for batch in batches:
            rows, keys = walk(_sketches(batch.sketch), np.arange(len(batch)), batch.key.to_numpy().view(np.uint64), 1)
            yield pd.DataFrame({"key": keys.view(np.int64), "id": batch.id.to_numpy()[rows]})

    return members.select("key", "id", "sketch").mapInPandas(step, "key long, id long")


def agreement(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (a, b) with a bit for every sketch position where they agree."""

    def agree(first: pd.Series, second: pd.Series) -> pd.Series:
        same = np.packbits(_sketches(first) == _sketches(second), axis=1)
        return pd.Series(same.view(np.int64).ravel())

    side = lambda x: classes.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
    both = pairs.filter("a <> b").distinct().join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", F.pandas_udf(agree, "long")("s_a", "s_b").alias("same"),
                       F.expr(f"100 * least(n_a, n_b) >= {SIMILARITY} * greatest(n_a, n_b)").alias("fit"))


def likely(agreed: DataFrame) -> DataFrame:
    """Those pairs of :func:`agreement` whose sizes and sketches allow a link."""
    return agreed.filter(F.col("fit") & (F.bit_count("same") >= LEAST_AGREEING))


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are linked, by their full shingle sets."""

    def linked(first: pd.Series, second: pd.Series) -> pd.Series:
        out, held, held_set = [], None, None
        for a, b in zip(first, second):
            if a != held:
                held, held_set = a, shingle_set(a, SHINGLE)
            other = shingle_set(b, SHINGLE)
            common = len(np.intersect1d(held_set, other, assume_unique=True))
            out.append(100 * common >= SIMILARITY * (len(held_set) + len(other) - common))
        return pd.Series(out, dtype=bool)

    side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .filter(F.pandas_udf(linked, "boolean")("text_a", "text_b")).select("a", "b"))


def against_hubs(reached: DataFrame, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of nodes that several classes reach, and their likely pairs (hub, id).

    A member (key, id, same) has the sketch positions that it shares with its
    node's hub, the smallest id there.
    """
    busy = reached.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    members = keep(reached.join(busy.select("key", "hub"), "key"))
    agreed = keep(agreement(members.select(F.col("hub").alias("a"), F.col("id").alias("b")), sketches))
    shared = agreed.select(F.col("a").alias("hub"), F.col("b").alias("id"), "same")
    members = members.join(shared, ["hub", "id"], "left").select("key", "id", F.coalesce("same", F.lit(-1)).alias("same"))
    return keep(members), likely(agreed)


def across_components(members: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of node members in different components, and the members of nodes with too many of them.

    Pairs within a component say nothing new.  So where all but a few members
    are in one component, only those few are held against everyone.  Two
    members differ wherever just one of them agrees with the hub; pairs that
    differ in too many places are never made.
    """
    labelled = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    nodes = (labelled.groupBy("key", "component").count().groupBy("key")
             .agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("n")).filter("n > most.count"))
    still = keep(labelled.join(nodes, "key").select(
        "key", "id", "same", "component", (F.col("component") != F.col("most.component")).alias("minor"),
        (F.col("n") - F.col("most.count") <= FEW).alias("few")))
    others = still.filter("few and minor").groupBy("key").agg(F.collect_list(F.struct("id", "component", "same")).alias("others"))
    apart = POSITIONS - LEAST_AGREEING
    near = F.expr(f"filter(others, o -> o.component <> component and bit_count(o.same ^ same) <= {apart})")
    pairs = (still.filter("few").join(others, "key").select("id", F.explode(near).alias("other"))
             .select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")))
    return pairs, still.filter("not few").select("key", "id")


def exhaustive_pairs(members: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Likely pairs (a, b, agreeing) of node members in different components.

    Everyone outside a node's main component is held against all its members.
    Both sides are dealt into blocks, so a task's memory doesn't grow with the
    node, and a pair is given by the smallest node it meets in alone.
    """
    def fine(column: pd.Series) -> pd.Series:
        return pd.Series([fine_sketch(shingle_set(t, SHINGLE)).tobytes() for t in column], dtype=object)

    nodes_of = members.groupBy("id").agg(F.collect_set("key").alias("keys"))
    known = keep(texts.join(nodes_of, "id").select("id", "keys", F.pandas_udf(fine, "binary")("text").alias("sketch"))
             .join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")))
    placed = known.select("id", "component", F.explode("keys").alias("key"))
    mains = (placed.groupBy("key", "component").count().groupBy("key")
             .agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("n"))
             .filter("n > most.count")
             .select("key", F.col("most.component").alias("main"), F.ceil(F.col("n") / BLOCK).alias("blocks"),
                     F.ceil((F.col("n") - F.col("most.count")) / BLOCK).alias("minor_blocks")))
    rows = placed.join(mains, "key").withColumn("minor", F.expr("component <> main"))
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    cells = (rows.select("key", "id", F.lit(False).alias("minor"), block("blocks").alias("i"), every("minor_blocks").alias("j"))
             .unionByName(rows.filter("minor").select("key", "id", "minor", every("blocks").alias("i"), block("minor_blocks").alias("j"))))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        key, few, all_ = cell.key.iloc[0], cell[cell.minor], cell[~cell.minor]
        sketches = np.frombuffer(b"".join(all_.sketch), np.uint8).reshape(-1, FINE_POSITIONS)
        ids, components, keys = all_.id.to_numpy(), all_.component.to_numpy(), [set(k) for k in all_["keys"]]
        out = []
        for a, component, mine, own in zip(few.id, few.component, few.sketch, few["keys"]):
            agreeing = np.count_nonzero(sketches == np.frombuffer(mine, np.uint8), axis=1)
            own = set(own)
            out += [(a, ids[at], agreeing[at]) for at in np.flatnonzero((agreeing >= LEAST_FINE) & (components != component))
                    if min(own & keys[at]) == key]
        return pd.DataFrame(out, columns=["a", "b", "agreeing"])

    return cells.join(known, "id").groupBy("key", "i", "j").applyInPandas(compare, "a long, b long, agreeing long")


def still_apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (a, b) that known links don't connect."""
    side = lambda x: labels.select(F.col("id").alias(x), F.col("component").alias(f"c_{x}"))
    return (pairs.select("a", "b").join(side("a"), "a", "left").join(side("b"), "b", "left")
            .filter(F.coalesce("c_a", "a") != F.coalesce("c_b", "b")).select("a", "b"))


def link_classes(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Component of every class that is linked with another (id, component)."""
    reached = keep(nodes(classes))
    # Only documents that share a node are ever compared; fetch their texts once.
    suspects = keep(reached.join(reached.groupBy("key").count().filter("count > 1"), "key", "left_semi")
                .select("id").distinct())
    sketches = keep(classes.join(suspects, "id", "left_semi"))
    members, pairs = against_hubs(reached, sketches)
    texts = keep(texts.join(suspects, "id", "left_semi"))
    # Everyone's most similar hub first; this alone connects most copies.
    best = pairs.groupBy("b").agg(F.max(F.struct(F.bit_count("same"), -F.col("a"))).alias("m")).select((-F.col("m.col2")).alias("a"), "b")
    labels = keep(connected_components(confirm(best, texts)))

    def connect(found: DataFrame) -> None:
        nonlocal labels
        found = keep(confirm(found, texts))
        if not found.isEmpty():
            labels = merge_components(labels, found)

    for depth in range(DEEPEST + 1):
        across, large = across_components(members, labels)
        found = still_apart(pairs, labels).unionByName(likely(agreement(across, sketches)).select("a", "b")).distinct()
        if large.isEmpty():
            connect(found)
            return labels
        if depth < DEEPEST:
            members, pairs = against_hubs(deeper(large.join(sketches.select("id", "sketch"), "id")).distinct(), sketches)
        connect(found)
    rest = keep(exhaustive_pairs(large, texts, labels))
    # The likeliest partner first: once it is linked, the others say nothing new.
    connect(rest.groupBy("a").agg(F.max(F.struct("agreeing", "b")).alias("m")).select("a", F.col("m.b").alias("b")))
    connect(still_apart(rest, labels).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of near duplicates of every document: id, n_shingles, component, kept.

    Needs doc_id (a whole number) and text.  Two documents are linked if they
    share at least 75 hundredths of all their five-word shingles; a component
    is named by its smallest id, and that document is kept.  Documents without
    words are linked with nothing.  Rows that repeat an id are alike only if
    their texts are; a null id is a component of its own and kept.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    described = keep(describe(docs))
    full = described.filter("n_shingles > 0 and id is not null")
    # Sets with one digest are equal, so any one of their sketches will do.
    classes = keep(full.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "sketch")).alias("c")).select("digest", "c.*"))
    labels = link_classes(classes.select("id", "n_shingles", "sketch"), docs.select(F.col("doc_id").alias("id"), "text"))
    named = (classes.select("digest", "id").join(labels, "id", "left")
             .select("digest", F.coalesce("component", "id").alias("component")))
    return (described.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    kept = near_duplicates(docs).filter("kept").select(F.col("id").alias("_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]), "left_semi")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
