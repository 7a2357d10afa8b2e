"""Words, their hashes and word windows, shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters,
so splitting UTF-8 bytes gives the same words as splitting the text.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pitwall.session import ship_library

SPACES = " \t\n\v\f\r"
# As a pattern for Spark's SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIX = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder, by Spark's own reader."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def prepare_python(spark: SparkSession) -> None:
    """Let Python workers import the library and take texts in small batches.

    Arrow's default batch of 10,000 rows is too much memory for long texts; a
    bound that the session already sets is left alone.
    """
    ship_library(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000") == "10000":
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


# A word's hash is the sum of a random value per byte times a power of MIX for
# its place in the word.  Running sums over the whole text give all words at
# once; the inverse powers shift each word back to place 0.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES.encode(), np.uint8))
INVERSE = np.uint64(pow(int(MIX), -1, 2 ** 64))


class Powers:
    """Powers of MIX and of its inverse, as far as the longest text so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, size: int) -> None:
        if size > len(cls.up):
            size = max(size, 1 << 17)
            cls.up, cls.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, base)))
                                for base in (MIX, INVERSE))


# Texts are hashed in parts of about this many bytes, cut at white space.
PART_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _hash_part(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    Powers.reach(len(raw))
    values = np.frombuffer(raw, np.uint8)
    space = np.ones(len(raw) + 2, bool)
    space[1:-1] = IS_SPACE[values]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[values] * Powers.up[:len(raw)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * Powers.down[starts])


def find_words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word of a UTF-8 text, in order."""
    if len(raw) <= PART_BYTES:
        return _hash_part(raw)
    parts, at = [], 0
    while at < len(raw):
        cut = SPACE.search(raw, at + PART_BYTES)
        end = cut.start() if cut else len(raw)
        starts, ends, hashes = _hash_part(raw[at:end])
        parts.append((starts + at, ends + at, hashes))
        at = end
    return tuple(np.concatenate(column) for column in zip(*parts))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word in order; ``lower`` ignores the case of A-Z."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return find_words(raw.lower() if lower else raw)[2]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for every run of ``size`` words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    out = hashes[:count].copy()
    for i in range(1, size):
        out = out * MIX + hashes[i:i + count]
    return mix(out)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's lower-cased ``size``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = word_hashes(text, lower=True)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))
