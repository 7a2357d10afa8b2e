"""Document fingerprints that show which passages differ between two versions.

A fingerprint is an invertible Bloom lookup table of a text's distinct
passages, the sentences of its lines.  Each passage's digest is added into three
cells; a cell keeps a count and the XOR of its digests and of their checks.
Subtracting two tables cancels what both texts have.  A cell left with a single
digest gives it away; removing it from its other cells uncovers more, until
the table is empty.  If it doesn't empty, larger tables are tried.

Everything is a column expression of built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHES = 3
# Cells per hash function in a stored fingerprint; enough for a few changes.
BASE_WIDTH = 4
# Rounds of uncovering; each empties most of what is left.
ROUNDS = 12
# Where a text is cut: at line ends and after sentences.
PASSAGE_END = r"\n|(?<=[.!?])\s+|(?<=[。！？])"
CELL = "struct<n:int,key:bigint,check:bigint>"
# Passages that share a table when two large sets are compared, on average.  Every
# passage passes over all cells of its table, so small tables take the least time.  Very
# large sets have larger parts, since each part passes over the whole set once.
PART_PASSAGES = 8


def named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def passages(text: Column) -> Column:
    """Digests of a text's distinct passages; none for a null or blank text."""
    parts = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), F.trim), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _check(key: Column) -> Column:
    return F.xxhash64(key, F.lit(-1))


def _toggle(cells: Column, key: Column, sign: Column, width: Column) -> Column:
    """Add a digest to its cells (sign 1) or take it out (-1)."""
    places = [(F.pmod(F.xxhash64(key, F.lit(i)), width) + i * width).cast("int").alias(f"p{i}") for i in range(HASHES)]

    def put(at: Column) -> Column:
        mine = lambda i: (i == at["p0"]) | (i == at["p1"]) | (i == at["p2"])
        return F.transform(cells, lambda c, i: F.when(mine(i), F.struct(
            (c["n"] + sign).cast("int").alias("n"), c["key"].bitwiseXOR(key).alias("key"),
            c["check"].bitwiseXOR(at["check"]).alias("check"))).otherwise(c))

    return named(F.struct(*places, _check(key).alias("check")), put)


def sketch(keys: Column, width: Column) -> Column:
    """The table of ``HASHES * width`` cells that holds ``keys``."""
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    empty = F.array_repeat(nothing, (width * HASHES).cast("int")).cast(f"array<{CELL}>")
    return F.aggregate(keys, empty, lambda cells, key: _toggle(cells, key, F.lit(1), width))


def subtract(a: Column, b: Column) -> Column:
    """What two tables of one width don't share."""
    return F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"),
        x["check"].bitwiseXOR(y["check"]).alias("check")))


def peel(cells: Column, width: Column) -> Column:
    """Digests in a subtracted table, as structs (key, n): n is 1 for the first text's, -1 for the second's.

    Null if the table doesn't empty.
    """
    pure = lambda c: c["n"].isin(1, -1) & (c["check"] == _check(c["key"]))

    def one_round(state: Column, _: Column) -> Column:
        found = F.array_distinct(F.transform(F.filter(state["cells"], pure), lambda c: F.struct(
            c["key"].alias("key"), c["n"].alias("n"))))
        # Once nothing more is uncovered, later rounds have nothing to look for.
        return F.when(state["ended"], state).otherwise(named(found, lambda new: F.struct(
            F.aggregate(new, state["cells"], lambda cells, f: _toggle(cells, f["key"], -f["n"], width)).alias("cells"),
            F.concat(state["found"], new).alias("found"), (F.size(new) == 0).alias("ended"))))

    start = F.struct(cells.cast(f"array<{CELL}>").alias("cells"), F.array().cast("array<struct<key:bigint,n:int>>").alias("found"),
                     F.lit(False).alias("ended"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round,
                       lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), s["found"]))


def part_count(passages: Column) -> Column:
    """Parts that two sets with so many passages are dealt into."""
    return F.greatest(F.lit(1), F.ceil(passages / F.greatest(F.lit(PART_PASSAGES), F.sqrt(passages) / 3))).cast("long")


def differing(a: Column, b: Column) -> Column:
    """Digests that only one of two passage sets has, found through their tables.

    Large sets are dealt by digest into parts with a table each, so the work
    grows with the number of passages.  A part's first table suits a few
    differences; the next has room for all its passages, and each further one
    twice as much.
    """
    def part(a: Column, b: Column) -> Column:
        both = F.size(a) + F.size(b)
        widths = [F.lit(BASE_WIDTH), F.ceil(both / 2) + 2, both + 7, both * 2 + 13, both * 4 + 29]
        tries = [named(w.cast("int"), lambda w: peel(subtract(sketch(a, w), sketch(b, w)), w)) for w in widths]
        # Sets whose sizes alone differ by more than the first table holds skip it.
        return F.coalesce(F.when(F.abs(F.size(a) - F.size(b)) <= HASHES * BASE_WIDTH, tries[0]), *tries[1:])

    def dealt(parts: Column) -> Column:
        own = lambda keys, p: F.filter(keys, lambda k: F.pmod(k, parts) == p)
        return F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: named(
            F.struct(own(a, p).alias("a"), own(b, p).alias("b")), lambda x: part(x["a"], x["b"]))))

    return named(part_count(F.size(a) + F.size(b)), dealt)


def likeness(a: Column, b: Column) -> Column:
    """Share of passages that two passage sets have in common: 1 for equal sets, empty ones too."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(1 - F.size(differing(a, b)) / both)


def fingerprint(keys: Column) -> Column:
    """A passage set's table as text: 36 hexadecimal digits per cell."""
    digits = lambda value, size: F.lpad(F.hex(value), size, "0")
    return F.array_join(F.transform(sketch(keys, F.lit(BASE_WIDTH)), lambda c: F.concat(
        digits(c["n"], 4), digits(c["key"], 16), digits(c["check"], 16))), "")
