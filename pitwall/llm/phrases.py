"""Phrases whose words occur together far more often than apart.

Every run of words gets a Rabin-Karp fingerprint: running sums of a polynomial
over the bytes of many texts give the value of any run with one subtraction.
Fingerprints are counted by a shuffle, each with a pointer to a text that holds
it and a checksum.  Longer runs are only looked at where both runs one word
shorter are frequent.  Most of these are rare all the same, so the first 32 bits of
their fingerprints are counted before, packed closely; only those that occur often
enough go into the shuffle.

Words are read once more for the frequent fingerprints alone, at their pointers.
The checksum of all occurrences must be the one that this text gives.  Where it
isn't, different runs share a fingerprint, and they are counted by their text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.words import mix, prepare_python, read_table
from pitwall.session import checkpoint_root

# A-Z become small; what ends a piece becomes a line break, a tab a space.
BREAKS = b".,;:!?\n\v\f\r"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(BREAKS))
SPACES = re.compile(b"  +")

# Texts are hashed together in parts of about this many bytes.
PART_BYTES = 1 << 20
# Runs of words that a task sums up before it hands them on.
HELD_RUNS = 1_000_000
# Short fingerprints, of 32 bits, that a task sorts and packs together, and the shares that they are dealt into.
HELD_SHORTS = 4_000_000
SHARE_BITS = 8
SHARES = 1 << SHARE_BITS
SHORT = np.uint64(2 ** 32 - 1)
# Filters keep rare runs out of the shuffles.  They have this many bits for each value
# in them, up to a largest size of 16 MB; a fuller one lets more rare runs pass, which
# costs time but changes no result.
VALUE_BITS = 16
MOST_BITS = 1 << 27
BLOCK_BITS = 1 << 16
CHECK_BITS = 24


class Polynomial:
    """Hashes of any stretch of bytes, wherever it lies, from running sums."""

    def __init__(self, base: int, seed: int):
        self.base = base | 1
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(seed))
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            size = max(size, PART_BYTES + PART_BYTES // 8)
            self.up, self.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))
                                  for base in (self.base, pow(self.base, -1, 2 ** 64)))

    def sums(self, raw: np.ndarray) -> np.ndarray:
        self.reach(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.values[raw] * self.up[:len(raw)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.down[starts])


PRINT, CHECK = Polynomial(0x9E3779B97F4A7C15, 3), Polynomial(0xD1342543DE82EF95, 0x2545F4914F6CDD1D)


class Part:
    """Texts in one string of bytes, with their words and the running sums over them."""

    def __init__(self, texts: list[bytes], rows: list[tuple], mask: int):
        self.raw = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.raw, np.uint8)
        gap = np.ones(len(raw) + 1, bool)
        line = raw == ord("\n")
        gap[1:] = line | (raw == ord(" "))
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(line)[self.starts]
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, side="right")
        names, hashes, pointers = zip(*rows)
        self.names = np.array(names, object)[text]
        self.langs, self.pointers = (np.array(column, np.int64).view(np.uint64)[text] for column in (hashes, pointers))
        self.prints, self.checks, self.mask = PRINT.sums(raw), CHECK.sums(raw), np.uint64(mask)

    def runs(self, size: int) -> np.ndarray:
        """The first word of every run of ``size`` words within a piece."""
        last = len(self.starts) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.piece[:last] == self.piece[size - 1:])

    def fingerprints(self, runs: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of runs, different for each language."""
        found = PRINT.hashes(self.prints, self.starts[runs], self.ends[runs + size - 1])
        return mix(found ^ self.langs[runs]) & self.mask

    def checksums(self, runs: np.ndarray, size: int) -> np.ndarray:
        found = CHECK.hashes(self.checks, self.starts[runs], self.ends[runs + size - 1])
        return (found >> np.uint64(64 - CHECK_BITS)).astype(np.int64)

    def phrase(self, run: int, size: int) -> str:
        return self.raw[self.starts[run]:self.ends[run + size - 1]].decode("utf-8", "surrogatepass")


def parts(batches: Iterator[pd.DataFrame], mask: int) -> Iterator[Part]:
    """The texts of a task, about ``PART_BYTES`` at a time; a longer text is a part of its own."""
    texts, rows, held = [], [], 0
    for batch in batches:
        for text, *row in zip(batch.text, batch.lang, batch.lang_hash, batch.pointer):
            raw = SPACES.sub(b" ", text.encode("utf-8", "surrogatepass").translate(LOWER))
            if held and held + len(raw) > PART_BYTES:
                yield Part(texts, rows, mask)
                texts, rows, held = [], [], 0
            texts.append(raw)
            rows.append(row)
            held += len(raw)
    if texts:
        yield Part(texts, rows, mask)


def prepared(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Texts with their language and a number that points to them, as the passes below read them."""
    lang, text = F.coalesce(F.col(lang), F.lit("und")), F.coalesce(F.col(text), F.lit(""))
    row = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    return docs.select(text.alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"),
                       F.hash(*row).cast("long").alias("pointer"))


def make_filter(values: DataFrame) -> np.ndarray:
    """A filter of bounded size that every value of the one long column of ``values`` passes."""
    size = min(MOST_BITS, max(BLOCK_BITS, 1 << (VALUE_BITS * values.count()).bit_length()))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BLOCK_BITS, bool)
        bits[rows.slot.to_numpy() % BLOCK_BITS] = True
        return pd.DataFrame({"block": key, "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    value = F.col(values.columns[0])
    slots = values.select(F.explode(F.array(*[v.bitwiseAND(F.lit(size - 1)) for v in (value, F.shiftrightunsigned(value, 32))]))
                          .alias("slot")).distinct()
    blocks = slots.groupBy(F.floor(F.col("slot") / BLOCK_BITS).alias("block")).applyInPandas(pack, "block long, bits binary")
    bits = np.zeros(size // 8, np.uint8)
    for row in blocks.toLocalIterator():
        at = row.block * BLOCK_BITS // 8
        bits[at:at + BLOCK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be among those that the filter was made of."""
    found = np.ones(len(values), bool)
    for part in (values, values >> np.uint64(32)):
        slots = (part & np.uint64(8 * len(bits) - 1)).astype(np.int64)
        found &= (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
    return found


def summed(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One row per fingerprint of the runs that a task holds."""
    prints, checks, pointers = (np.concatenate(column) for column in zip(*held))
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    return pd.DataFrame({"print": prints[first].view(np.int64), "n": np.diff(np.append(first, len(prints))),
                         "pointer": np.minimum.reduceat(pointers[order], first),
                         "checks": np.add.reduceat(checks[order], first, dtype=np.int64)})


def made_of(part: Part, size: int, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words whose first and last ``size`` - 1 words both pass the filter ``shorter``; their fingerprints."""
    runs = part.runs(size)
    for first in (0, 1):
        runs = runs[passes(shorter, part.fingerprints(runs + first, size - 1))]
    return runs, part.fingerprints(runs, size)


def pack_shorts(held: list[np.ndarray]) -> pd.DataFrame:
    """Short fingerprints, sorted and dealt by their first bits: one row of bytes for each share.

    Neighbours are close, so only the distances between them are kept, low bytes and
    high bytes apart; the latter are nearly all alike, and a shuffle compresses them.
    """
    shorts = np.sort(np.concatenate(held))
    edges = np.searchsorted(shorts, np.arange(SHARES + 1, dtype=np.uint64) << np.uint64(32 - SHARE_BITS))
    rows = [(share, np.diff(shorts[first:end], prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes())
            for share, (first, end) in enumerate(zip(edges[:-1], edges[1:])) if first < end]
    return pd.DataFrame(rows, columns=["share", "packed"])


def unpack_shorts(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32)


def often(docs: DataFrame, size: int, shorter: np.ndarray, mask: int, least: int) -> np.ndarray:
    """A filter for runs of ``size`` words that may occur ``least`` times: all that do pass, and few others."""
    shared = docs.sparkSession.sparkContext.broadcast(shorter)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n_held = [], 0
        for part in parts(batches, mask):
            held.append(made_of(part, size, shared.value)[1].astype(np.uint32))
            n_held += len(held[-1])
            if n_held >= HELD_SHORTS:
                yield pack_shorts(held)
                held, n_held = [], 0
        if n_held:
            yield pack_shorts(held)

    def count(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << (32 - SHARE_BITS), np.uint8)
        for batch in batches:
            for packed in batch.packed:
                found, n = np.unique(unpack_shorts(packed) & np.uint32(len(counts) - 1), return_counts=True)
                counts[found] = np.minimum(counts[found] + n, 255)
        found = np.flatnonzero(counts >= min(least, 255)) + (key[0] << (32 - SHARE_BITS))
        yield pd.DataFrame({"short": mix(found.astype(np.uint64)).view(np.int64)})

    packed = docs.mapInPandas(pack, "share long, packed binary")
    return make_filter(packed.groupBy("share").applyInPandas(count, "short long").checkpoint())


def count_runs(docs: DataFrame, size: int, shorter: np.ndarray | None, mask: int, least: int) -> DataFrame:
    """How often each fingerprint of ``size`` words occurs, a pointer to a text with it, and the sum of all checksums.

    With a filter of frequent ``shorter`` runs, only runs made of two of them count, and
    of those that occur less than ``least`` times most are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        None if shorter is None else (shorter, often(docs, size, shorter, mask, least)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n_held = [], 0
        for part in parts(batches, mask):
            if shared.value is None:
                runs = part.runs(size)
                prints = part.fingerprints(runs, size)
            else:
                runs, prints = made_of(part, size, shared.value[0])
                good = passes(shared.value[1], mix(prints & SHORT))
                runs, prints = runs[good], prints[good]
            # Checksums and pointers fit into 32 bits.
            held.append((prints, part.checksums(runs, size).astype(np.int32), part.pointers[runs].astype(np.int32)))
            n_held += len(runs)
            if n_held >= HELD_RUNS:
                yield summed(held)
                held, n_held = [], 0
        if n_held:
            yield summed(held)

    return docs.mapInPandas(count, "print long, n long, pointer long, checks long").groupBy("print").agg(
        F.sum("n").alias("n"), F.min("pointer").alias("pointer"), F.sum("checks").alias("checks"))


def read_runs(docs: DataFrame, most: int, wanted: np.ndarray, at_pointer: bool, mask: int) -> DataFrame:
    """The words of every run of up to ``most`` words that passes the filter ``wanted``.

    Returns print, pointer, lang, size, phrase, check and n, its occurrences in a
    part of a task.  With ``at_pointer`` the filter holds fingerprints combined with
    their pointers by exclusive or, and the words of each language are counted in
    rows of size 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts(batches, mask):
            found = Counter()
            if at_pointer:
                found.update({(0, 0, lang, 0, "", 0): n for lang, n in pd.Series(part.names).value_counts().items()})
            for size in range(1, most + 1):
                runs = part.runs(size)
                prints = part.fingerprints(runs, size)
                good = passes(shared.value, prints ^ part.pointers[runs] if at_pointer else prints)
                runs, prints = runs[good], prints[good].view(np.int64)
                found.update(zip(prints.tolist(), part.pointers[runs].view(np.int64).tolist(), part.names[runs],
                                 [size] * len(runs), [part.phrase(run, size) for run in runs],
                                 part.checksums(runs, size).tolist()))
            yield pd.DataFrame([(*row, n) for row, n in found.items()],
                               columns=["print", "pointer", "lang", "size", "phrase", "check", "n"])

    return docs.mapInPandas(read, "print long, pointer long, lang string, size int, phrase string, check long, n long")


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", most: int = 3, least: int = 10,
                  mask: int = 2 ** 64 - 1) -> DataFrame:
    """(lang, size, phrase, n) for every run of up to ``most`` words that occurs ``least`` times or more.

    Runs lie within a piece of text and may overlap.  The number of all words of a
    language is given as a phrase of size 0.  A null text has no words; a null
    language counts as ``und``; repeated rows count as often as they occur.  ``mask``
    shortens the fingerprints, which costs time but changes no count.
    """
    checkpoint_root(docs.sparkSession)
    prepare_python(docs.sparkSession)
    docs = prepared(docs, text, lang)
    enough = F.col("n") >= least
    frequent = count_runs(docs, 1, None, mask, least).where(enough).checkpoint()
    last = frequent
    for size in range(2, most + 1):
        last = count_runs(docs, size, make_filter(last.select("print")), mask, least).where(enough).checkpoint()
        frequent = frequent.unionByName(last)
    wanted = make_filter(frequent.select(F.col("print").bitwiseXOR(F.col("pointer")).alias("key")))
    read = read_runs(docs, most, wanted, True, mask).groupBy(
        "print", "pointer", "lang", "size", "phrase", "check").agg(F.sum("n").alias("n")).checkpoint()
    totals = read.where("size = 0").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    phrases = read.where("size > 0").drop("n").join(frequent.groupBy("print").agg(
        F.sum("n").alias("n"), F.min("pointer").alias("pointer"), F.sum("checks").alias("checks")), ["print", "pointer"])
    # Different runs share a fingerprint where its text isn't what was summed up, or isn't the only one.
    clashing = phrases.groupBy("print").agg(F.count("*").alias("texts"), F.max(
        F.col("checks") != F.col("n") * F.col("check")).alias("wrong")).where("texts > 1 OR wrong").select("print").checkpoint()
    counted = phrases.join(clashing, "print", "left_anti").select("lang", "size", "phrase", "n")
    if not clashing.isEmpty():
        again = read_runs(docs, most, make_filter(clashing), False, mask).join(clashing, "print", "left_semi")
        counted = counted.unionByName(again.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(enough))
    return totals.unionByName(counted)


def score_phrases(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its score, from the counts of :func:`count_phrases`.

    A phrase that occurs a times is cut after k words into parts that occur l and r
    times: a * a / (l * r), in whole millionths.  The cut that gives least counts, the
    first of equal ones.  A phrase goes if a longer one around it occurs half as often.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    join = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("left"),
        join(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, out in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(out)), ["lang", side])
    wide = lambda c, digits: F.col(c).cast(f"decimal({digits}, 0)")
    cuts = cuts.withColumn("wide_a", wide("a", 15) * wide("a", 15) * F.lit(1_000_000).cast("decimal(7, 0)"))
    cuts = cuts.withColumn("wide_lr", wide("l", 18) * wide("r", 18)).withColumn("score", F.expr("wide_a div wide_lr"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), "
                   "i -> array_join(slice(words, i, s), ' '))))")
    around = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    return scored.join(around, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(scored: DataFrame, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases with their rank: by score, then frequency, then words."""
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # First within shares of a language, so that no task sorts a whole one.
    share = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    few = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(
        F.col("rank") <= top)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    counts = count_phrases(docs).checkpoint()
    totals = counts.where("size = 0").select("lang", "n")
    return top_phrases(score_phrases(counts)).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
