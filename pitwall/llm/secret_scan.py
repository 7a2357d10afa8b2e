"""Secrets in texts: known formats, and strings that look drawn at random.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
numbers.  Other keys have no format to go by.  They are told from ordinary
identifiers by two character Markov models, one of random strings and one of
ordinary ones: a string whose log-likelihood ratio is high enough is reported.

Both models are learnt from labelled samples.  A corpus labels itself: what the
patterns find there is random, all other text is ordinary.  Digests of the texts
are added as random strings in the alphabet that most keys use.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import prepare_python, read_table

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_LENGTH = 12
# 18 and 16 characters at least.
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

# Strings that the models judge.
CANDIDATE = re.compile("[A-Za-z0-9+/_-]{16,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
# Symbol 0 stands for all other characters, which end a string.
SYMBOLS = len(ALPHABET) + 1
SYMBOL = np.zeros(256, np.uint8)
SYMBOL[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, SYMBOLS)

# The patterns for Spark's SQL functions.
FOUND_SQL = f"{ACCESS.pattern}|{HEX.pattern}"
ANY_SQL = f"(?i:{ASSIGNED.pattern})|{FOUND_SQL}"

# Natural logarithm of how much likelier a string must be as a random one.
LEAST_RATIO = 12.0


def corpus_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled samples (value, secret) from the texts of ``docs``.

    Assigned values are left out: they are as often ordinary words as keys.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(column, 256)
    found = F.concat_ws(" ", F.regexp_extract_all(column, F.lit(FOUND_SQL), F.lit(0)), digest,
                        F.regexp_replace(F.base64(F.unhex(digest)), "=", ""))
    ordinary = F.regexp_replace(column, ANY_SQL, " ")
    sample = F.explode(F.array(F.struct(ordinary.alias("value"), F.lit(False).alias("secret")),
                               F.struct(found.alias("value"), F.lit(True).alias("secret"))))
    return docs.select(sample.alias("sample")).select("sample.*")


def fit(samples: DataFrame, smoothing: float = 0.5) -> np.ndarray:
    """Log-likelihood ratio of every pair of neighbouring symbols, random against ordinary.

    ``samples`` has ``value`` and ``secret``; a value may hold many strings.  All
    of them are counted.  Without samples of one label, no string is random.
    """
    prepare_python(samples.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros((2, SYMBOLS * SYMBOLS), np.int64)
        for batch in batches:
            for secret, values in batch.dropna().groupby("secret").value:
                for value in values:
                    symbols = SYMBOL[np.frombuffer(f" {value} ".encode("utf-8", "surrogatepass"), np.uint8)].astype(np.int32)
                    pairs[int(secret)] += np.bincount(symbols[:-1] * SYMBOLS + symbols[1:], minlength=SYMBOLS * SYMBOLS)
        label, pair = np.nonzero(pairs)
        yield pd.DataFrame({"secret": label.astype(bool), "pair": pair, "n": pairs[label, pair]})

    counted = samples.select("value", "secret").mapInPandas(count, "secret boolean, pair long, n long")
    # At most two labels times 67 * 67 pairs.
    found = counted.groupBy("secret", "pair").agg(F.sum("n").alias("n")).toPandas()
    if found.secret.nunique() < 2:
        return np.full((SYMBOLS, SYMBOLS), -np.inf)
    pairs = np.full((2, SYMBOLS * SYMBOLS), smoothing)
    pairs[found.secret.astype(int), found.pair] += found.n
    pairs = pairs.reshape(2, SYMBOLS, SYMBOLS)
    # Runs of symbol 0 aren't strings; only what follows and ends a string counts.
    pairs[:, 0, 0] = smoothing
    chances = np.log(pairs / pairs.sum(axis=2, keepdims=True))
    return chances[1] - chances[0]


def ratio(value: str, model: np.ndarray) -> float:
    """How much likelier ``value`` is as a random string than as an ordinary one (natural logarithm)."""
    symbols = SYMBOL[np.frombuffer(f" {value} ".encode("utf-8", "surrogatepass"), np.uint8)]
    return float(model[symbols[:-1], symbols[1:]].sum())


def find_secrets(text: str | None, model: np.ndarray, least_ratio: float = LEAST_RATIO) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind in the order of KINDS.

    Places count characters.  Spans of the patterns may overlap each other; a
    random string is only reported where no pattern found anything.
    """
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    spans += [(kind, *m.span()) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    known = sorted((start, end) for _, start, end in spans)
    at = covered = 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][1])
            at += 1
        if covered <= m.start() and ratio(m[0], model) >= least_ratio:
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: Column, model: np.ndarray, least_ratio: float = LEAST_RATIO) -> Column:
    """An array of structs (kind, start, end) as :func:`find_secrets` gives them; empty for null texts."""

    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, model, least_ratio)]
                          for t in texts], dtype=object)

    return F.pandas_udf(scan, "array<struct<kind: string, start: long, end: long>>")(text)


def add_secrets(docs: DataFrame, text: str = "text", out: str = "secrets", samples: DataFrame | None = None,
                least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with the array of :func:`secrets` as column ``out``.

    The models learn from ``samples`` (value, secret), by default those that the
    texts themselves give.  A column already named ``out`` is replaced.
    """
    model = fit(corpus_samples(docs, text) if samples is None else samples)
    return docs.withColumn(out, secrets(F.col(text), model, least_ratio))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts per pattern, all places, and a digest of those that the patterns found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("secrets")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return add_secrets(docs).select(
        "doc_id", *[count(kind) for kind in KINDS],
        F.sha2(listed(F.filter(found, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(found).alias("spans"))
