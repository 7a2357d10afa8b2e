"""Mix sources to target weights by dependent rounding.

Every source gets a target share of the mixture's words; dividing it by the
source's size gives the mean number of copies per document, such as 1.4.  The
fractional part is rounded so that the source's words hardly move: documents
meet in pairs, and words pass from one to the other, at random, until one of
them is left out or taken whole.  The other goes on to the next pair.

The pairs are met in blocks of some hundred documents.  Each block leaves at
most one unfinished document, and these meet in blocks again, as a tree, so
no task ever holds a source.  All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.words import WORD_PATTERN, read_table
from pitwall.session import checkpoint_root

WEIGHTS = (5, 2, 1)
# Size of the mixture against all sources, and of a source's part against itself.
TOTAL = 1.5
MOST = 2.0
# Documents that meet in one block of the reduction tree, on average.
BLOCK = 256
# Random ways tried in each block; the one that leaves least to round counts.
DRAWS = 12
UNIT = "struct<size:double,id:string,part:double>"


def source_targets(sizes: DataFrame, weights=WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Columns source, source_size, n_docs, target from one row per document.

    Sources in code point order, null last, take the ``weights`` in turn.  A
    target is weight times one common level, or ``most`` times the source's
    size where that is less; the level is the one at which targets add up to
    ``total`` times all sizes.  The windows see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumns({"weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                         (turn % len(weights) + 1).cast("int")),
                                  "ceiling": most * F.col("source_size")})
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("ceiling").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = ranked.withColumn("level", (total * F.sum("source_size").over(whole) - full) / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))).over(whole)
    return (levels.withColumn("level", level)
            .withColumn("target", F.coalesce(F.least("ceiling", F.col("level") * F.col("weight")), F.col("ceiling")))
            .select("source", "source_size", "n_docs", "target"))


def _meet(state: Column, unit: Column, seed: Column) -> Column:
    """Words pass between the waiting unit and the next until one is whole."""
    a = state["waiting"]
    up = F.least((1 - a["part"]) * a["size"], unit["part"] * unit["size"])
    down = F.least(a["part"] * a["size"], (1 - unit["part"]) * unit["size"])
    draw = (F.xxhash64(a["id"], unit["id"], seed).bitwiseAND((1 << 52) - 1)) / float(1 << 52)
    gain = F.when(draw * (up + down) < down, up).otherwise(-down)
    # A one-element array names the gain, so that it is worked out once.
    named = F.transform(F.array(gain), lambda g: F.struct(
        F.struct(a["size"].alias("size"), a["id"].alias("id"), _snap(a["part"] + g / a["size"]).alias("part")).alias("a"),
        F.struct(unit["size"].alias("size"), unit["id"].alias("id"),
                 _snap(unit["part"] - g / unit["size"]).alias("part")).alias("b")))
    return F.transform(named, lambda p: F.when(
        p["a"]["part"].isin(0.0, 1.0),
        F.struct(p["b"].alias("waiting"), F.concat(state["done"], F.array(p["a"])).alias("done")),
    ).otherwise(F.struct(p["a"].alias("waiting"), F.concat(state["done"], F.array(p["b"])).alias("done"))))[0]


def _settle(units: Column, seed: Column) -> Column:
    """All units of a block but one are whole afterwards; ``left`` is what rounding that one would move."""
    start = F.struct(units[0].alias("waiting"), F.array().cast(f"array<{UNIT}>").alias("done"))
    met = F.aggregate(F.slice(units, 2, F.size(units)), start, lambda state, unit: _meet(state, unit, seed))
    return F.transform(F.array(met), lambda m: F.struct(
        (F.least(m["waiting"]["part"], 1 - m["waiting"]["part"]) * m["waiting"]["size"]).alias("left"),
        seed.alias("seed"), m["waiting"].alias("waiting"), m["done"].alias("done")))[0]


def _snap(part: Column) -> Column:
    return F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part)


def round_parts(units: DataFrame, most_units: int, block: int = BLOCK) -> DataFrame:
    """Round ``part`` to 0 or 1 so that each source keeps its sum of part * size.

    ``units`` has source, id (unique text), size (above 0) and part (0 to 1);
    ``most_units`` is the number of units in the largest source.  A source's
    sum moves by less than the one unit that is left at the tree's root.
    """
    done, level = [], 0
    # The rows are few bytes but much work, so their tasks aren't left to be merged by size.
    tasks = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while most_units > 1:
        blocks = -(-most_units // block)
        # Big units meet first: what is left to wait at the end is small.
        met = (units.withColumn("block", F.pmod(F.xxhash64("id", F.lit(level)), F.ceil(F.col("n_units") / block)))
               .repartition(tasks, "source", "block").groupBy("source", "block")
               .agg(F.sort_array(F.collect_list(F.struct("size", "id", "part")), asc=False).alias("units"),
                    F.first("n_units").alias("n_units"))
               .select("source", F.ceil(F.col("n_units") / block).alias("n_units"), F.array_min(F.transform(
                   F.sequence(F.lit(1), F.lit(DRAWS)), lambda seed: _settle(F.col("units"), seed))).alias("met")))
        met = met.checkpoint()
        done.append(met.select("source", F.explode("met.done").alias("unit")).select("source", "unit.*"))
        units = met.select("source", "met.waiting.*", "n_units")
        most_units, level = (blocks if blocks < most_units else 1), level + 1
    last = units.select("source", "size", "id", F.round("part").alias("part"))
    for part in done:
        last = last.unionByName(part)
    return last


def mix(docs: DataFrame, source: str = "source", doc_id: str = "doc_id", text: str = "text", weights=WEIGHTS,
        total: float = TOTAL, most: float = MOST) -> DataFrame:
    """How many copies of each document the mixture takes.

    Returns doc_id, source, size (words), source_size, target and copies.
    Rows that repeat an id within a source count as one document with their
    sizes added up.  A document without words, or with a null text, has size 0
    and is taken once.  Null is a source of its own.  Reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = (docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("size"))
             .groupBy("doc_id", "source").agg(F.sum("size").alias("size")).checkpoint())
    targets = source_targets(sizes, weights, total, most).checkpoint()
    sized = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("mean", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)))
    most_units = targets.agg(F.max("n_docs")).head()[0] or 0
    units = sized.filter("size > 0").select(
        "source", F.to_json(F.struct("doc_id")).alias("id"), F.col("size").cast("double").alias("size"),
        (F.col("mean") - F.floor("mean")).alias("part"), F.col("n_docs").alias("n_units"))
    rounded = round_parts(units, most_units).select(F.col("source").alias("of"), "id", F.col("part").cast("long").alias("extra"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.to_json(F.struct("doc_id")) == F.col("id"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor("mean") + F.coalesce("extra", F.lit(0)))
    return sized.join(rounded, same, "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, **params) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken."""
    taken = mix(docs, **params).filter("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source"))
    return (docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(*[docs[c] for c in docs.columns]))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mixture takes from every document, beside its source's target."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
