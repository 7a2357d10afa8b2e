"""Fill-in-the-middle texts: prefix, middle and suffix put in another order.

A model trained on them learns to write a gap from both of its sides.  A text is
cut twice between units (characters, words or lines) and its parts are marked.

The cuts are found in the text's UTF-8 bytes.  Every byte has a class that says
which units begin there.  A wavelet matrix over the classes of many texts at once
answers how often a class occurs before a place; summed over the classes that
begin a unit, these ranks count the units, and bisection on the counts leads to
the byte where a given unit begins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import IS_SPACE, prepare_python, read_table

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

# Classes of bytes.  A line's first byte may also be a word's first byte.
WITHIN, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
CLASS_BITS = 3
# The classes that begin a unit.
UNITS = {
    "characters": (CHARACTER, WORD, LINE, LINE_AND_WORD),
    "words": (WORD, LINE_AND_WORD),
    "lines": (LINE, LINE_AND_WORD),
}
# Texts share a matrix up to about this many bytes; a longer text has its own.
GROUP_BYTES = 1 << 22

SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"


class WaveletMatrix:
    """How often a small number occurs before any place of a sequence.

    Each level holds one bit of every number, packed, and the ones before every
    64 of them; below a level, numbers with a zero there come first.
    """

    def __init__(self, numbers: np.ndarray, n_bits: int):
        self.levels = []
        for bit in reversed(range(n_bits)):
            ones = (numbers >> bit) & 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(numbers) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            counts = np.bitwise_count(words)
            before = np.cumsum(counts, dtype=np.int64) - counts
            self.levels.append((bit, words, before, len(numbers) - int(counts.sum(dtype=np.int64))))
            numbers = np.concatenate([numbers[ones == 0], numbers[ones == 1]])

    def rank(self, number: int, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``number`` before each place in ``at``."""
        first = np.zeros_like(at)
        for bit, words, before, zeros in self.levels:
            ones = [before[p >> 6] + np.bitwise_count(words[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64))
                                                                      - np.uint64(1))) for p in (first, at)]
            if number >> bit & 1:
                first, at = zeros + ones[0], zeros + ones[1]
            else:
                first, at = first - ones[0], at - ones[1]
        return at - first


def byte_classes(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which units begin at each byte of texts that begin at ``starts``."""
    space = IS_SPACE[raw]
    after_space, after_line = np.ones(len(raw), bool), np.zeros(len(raw), bool)
    after_space[1:], after_line[1:] = space[:-1], raw[:-1] == ord("\n")
    after_space[starts] = after_line[starts] = True
    word = after_space & ~space
    classes = np.where(after_line, np.where(word, LINE_AND_WORD, LINE), np.where(word, WORD, CHARACTER))
    classes[(raw & 0xC0) == 0x80] = WITHIN
    return classes.astype(np.uint8)


class UnitIndex:
    """Counts and finds the units of texts held together."""

    def __init__(self, texts: list[bytes], unit: str):
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = self.ends - [len(t) for t in texts]
        raw = np.frombuffer(b"".join(texts), np.uint8)
        self.matrix = WaveletMatrix(byte_classes(raw, self.starts[self.starts < self.ends]), CLASS_BITS)
        self.classes = UNITS[unit]
        self.before = self.count(self.starts)

    def count(self, at: np.ndarray) -> np.ndarray:
        """Units that begin before each place."""
        return sum(self.matrix.rank(c, at) for c in self.classes)

    def sizes(self) -> np.ndarray:
        return self.count(self.ends) - self.before

    def cut(self, n: np.ndarray) -> np.ndarray:
        """The byte of each text after its first ``n`` units, counted from the text's start."""
        low, high = self.starts.copy(), self.ends.copy()
        while (left := np.flatnonzero(low < high)).size:
            middle = (low[left] + high[left]) // 2
            beyond = self.count(middle + 1) - self.before[left] > n[left]
            high[left[beyond]] = middle[beyond]
            low[left[~beyond]] = middle[~beyond] + 1
        return low - self.starts


def _groups(texts: list[bytes]) -> list[slice]:
    edges, held = [0], 0
    for i, text in enumerate(texts):
        if held and held + len(text) > GROUP_BYTES:
            edges.append(i)
            held = 0
        held += len(text)
    return [slice(a, b) for a, b in zip(edges, [*edges[1:], len(texts)])]


def fill_in_middle(text: Column, draws: list[Column], unit: str = "characters",
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> Column:
    """A struct with the reordered text and how it was cut.

    ``draws`` are four non-negative numbers: the first two, modulo one more than
    the number of units, are the cuts; the last two choose the form.  Fields: ``n``
    (units), ``form``, ``prefix_chars`` and ``middle_chars`` (characters, null for
    plain texts) and ``output``.  Forms are

    * ``psm``: prefix, suffix and middle behind their marks;
    * ``spm``: the suffix first;
    * ``plain``: the text itself, for ``plain_percent`` of texts and for all that
      are null, empty or hold a mark, which could not be told apart again.
    """

    def reorder(texts: pd.Series, one: pd.Series, two: pd.Series, three: pd.Series, four: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        rows = []
        for group in _groups(raw):
            index = UnitIndex(raw[group], unit)
            sizes = index.sizes()
            cuts = [index.cut(draw[group].to_numpy(np.int64) % (sizes + 1)) for draw in (one, two)]
            for t, r, n, a, b, plain, suffix_first in zip(
                    texts[group], raw[group], sizes, np.minimum(*cuts), np.maximum(*cuts),
                    three[group] % 100 >= 100 - plain_percent, four[group] % 100 < suffix_first_percent):
                if plain or not t or any(mark in t for mark in MARKS):
                    rows.append((n, "plain", None, None, t))
                    continue
                prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (r[:a], r[a:b], r[b:]))
                output = (SUFFIX + suffix + PREFIX + prefix if suffix_first else PREFIX + prefix + SUFFIX + suffix)
                rows.append((n, "spm" if suffix_first else "psm", len(prefix), len(middle), output + MIDDLE + middle))
        frame = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return F.pandas_udf(reorder, SCHEMA)(text, *draws)


def restored(output: Column, form: Column) -> Column:
    """The text that was reordered, from the output and its form."""

    def part(mark: str) -> Column:
        found = F.split_part(output, F.lit(mark), F.lit(2))
        for end in MARKS:
            found = F.split_part(found, F.lit(end), F.lit(1))
        return found

    return F.when(form == "plain", output).otherwise(F.concat(*[part(mark) for mark in (PREFIX, MIDDLE, SUFFIX)]))


def draws(key: Column, seed: int = 1, n: int = 4) -> list[Column]:
    """``n`` numbers below 2**32 that depend on ``key`` and ``seed`` alone; a null key draws as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)]


def add_fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", out: str = "fim",
                       seed: int = 1, **params) -> DataFrame:
    """``docs`` with the struct of :func:`fill_in_middle` as column ``out``.

    A column already named ``out`` is replaced.  Rows with equal text and key are
    cut alike, in every run.
    """
    prepare_python(docs.sparkSession)
    return docs.withColumn(out, fill_in_middle(F.col(text), draws(F.col(key), seed), **params))


def document_fill_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is reordered, with digests of the output and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    made = add_fill_in_middle(docs)
    return made.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                       F.sha2("fim.output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))
