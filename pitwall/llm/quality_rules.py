"""Quality rules on compressibility: repetitive and incompressible texts go.

Zstandard shortens ordinary prose by a factor that depends mostly on the
text's length.  A text far above the factor usual for its length repeats
itself or is filled with a few recurring symbols; one far below it is noise,
keys or encoded data.  The factor is taken over the whole text and over fixed
chunks with limits of their own, so that a long clean text can't hide a spoilt
stretch.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import SPACES, prepare_python, read_table, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Lowest and highest accepted ratio of bytes to compressed bytes, by the text's
# length in bytes; between two lengths, limits follow the logarithm of length.
BANDS = (
    (64, 0.60, 1.60), (128, 0.80, 1.60), (256, 1.05, 1.75), (512, 1.25, 2.00), (1024, 1.40, 2.12),
    (2048, 1.55, 2.22), (4096, 1.65, 2.33), (8192, 1.75, 2.42), (16384, 1.85, 2.50), (32768, 1.90, 2.57),
    (65536, 1.95, 2.63), (131072, 2.00, 2.70), (1048576, 2.00, 3.00),
)
CHUNK_BYTES = 1024
# Lowest and highest accepted ratio of a chunk.  Chunks of clean prose lie between 1.6 and 2.2,
# encoded data at about 1.3.
CHUNK_LIMITS = (1.45, 2.35)
# A text goes when more than this share of its chunks is out of these limits.
CHUNK_SHARE = 0.1

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, n_chunks long, n_bad_chunks long, base_failed boolean, kept boolean")


def limits(n_bytes: int, bands=BANDS) -> tuple[float, float]:
    """The accepted ratios for a length; the first and last band go on outside."""
    at = bisect.bisect_right([b[0] for b in bands], n_bytes)
    if at == 0 or at == len(bands):
        return bands[min(at, len(bands) - 1)][1:]
    (n0, low0, high0), (n1, low1, high1) = bands[at - 1], bands[at]
    part = math.log(n_bytes / n0) / math.log(n1 / n0)
    return low0 + part * (low1 - low0), high0 + part * (high1 - high0)


def in_band(n_bytes: int, packed: int, bands=BANDS) -> bool:
    low, high = limits(n_bytes, bands)
    return low * packed <= n_bytes <= high * packed


def repeated_words(hashes: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words that lie in a ``size``-word window found twice or more."""
    windows = window_hashes(hashes, size)
    if len(windows) < 2:
        return 0
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    edges[starts] += 1
    edges[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def split_chunks(raw: bytes, size: int) -> list[bytes]:
    """Chunks of equal size that cover a longer text; the last one may overlap its neighbour."""
    if len(raw) <= size:
        return []
    return [raw[at:at + size] for at in (*range(0, len(raw) - size, size), len(raw) - size)]


def judge(text: str | None, pack: zstandard.ZstdCompressor, bands=BANDS, chunk_bytes: int = CHUNK_BYTES,
          chunk_limits: tuple[float, float] = CHUNK_LIMITS, chunk_share: float = CHUNK_SHARE) -> tuple:
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    hashes = word_hashes(text)
    n_words = len(hashes)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeats = repeated_words(hashes)
    failed = n_words < 20 or 100 * repeats > 30 * n_words
    packed = len(pack.compress(raw)) if raw else 0
    chunks = split_chunks(raw, chunk_bytes)
    low, high = chunk_limits
    bad = sum(not low <= len(chunk) / len(pack.compress(chunk)) <= high for chunk in chunks)
    good = bool(raw) and in_band(len(raw), packed, bands) and bad <= chunk_share * len(chunks)
    return (n_words, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, len(raw) / packed if packed else 0.0, len(chunks), bad,
            failed, good and not failed)


def quality(text: Column, bands=BANDS, chunk_bytes: int = CHUNK_BYTES,
            chunk_limits: tuple[float, float] = CHUNK_LIMITS, chunk_share: float = CHUNK_SHARE) -> Column:
    """A struct of a text's counts, compression ratios and verdict (``kept``)."""

    def judged(texts: pd.Series) -> pd.DataFrame:
        pack = zstandard.ZstdCompressor(level=3)
        rows = [judge(t, pack, bands, chunk_bytes, chunk_limits, chunk_share) for t in texts]
        return pd.DataFrame(rows, columns=[field.split()[0] for field in SCHEMA.split(", ")])

    return F.pandas_udf(judged, SCHEMA)(text)


def add_quality(docs: DataFrame, text: str = "text", out: str = "quality", **params) -> DataFrame:
    """``docs`` with the struct of :func:`quality` as column ``out``.

    A column already named ``out`` is replaced.  A null or empty text has no
    words, so it fails the base rules.  Equal texts get equal verdicts.
    """
    prepare_python(docs.sparkSession)
    return docs.withColumn(out, quality(F.col(text), **params))


def keep_good(docs: DataFrame, text: str = "text", **params) -> DataFrame:
    """The rows of ``docs`` whose text passes, with the columns they came with."""
    judged = add_quality(docs, text, "_quality", **params)
    return judged.filter("_quality.kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, compression ratios and verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return add_quality(docs).select("doc_id", "quality.*")
