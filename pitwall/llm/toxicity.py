"""A toxicity classifier that does not punish the mere mention of a group.

Logistic regression over the words and word beginnings that best tell toxic
from clean texts.  Training also sees each labelled text with its group names
swapped for other groups of the same kind, and penalises any change of the
score between the two, so that weight can't settle on the names themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import find_words, mix, prepare_python, read_table, word_hashes

# Names of groups of one kind; each is swapped for the next in its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("christian", "muslim", "jewish", "hindu", "buddhist"), ("christians", "muslims", "jews", "hindus", "buddhists"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives"), ("disabled", "able-bodied"), ("old", "young"),
)
# At most this many labelled texts are learnt from, picked by a hash of their id.
TRAINING_TEXTS = 20_000
FEATURES = 1_500
PREFIX_BYTES = (4, 5, 6)
LEAST_TEXTS = 4


def swaps(terms=IDENTITY_TERMS) -> tuple[re.Pattern, dict[str, str]]:
    following = {a: b for line in terms for a, b in zip(line, line[1:] + line[:1])}
    ordered = sorted(following, key=len, reverse=True)
    return re.compile(r"\b(" + "|".join(map(re.escape, ordered)) + r")\b", re.IGNORECASE), following


def features(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct words and word beginnings, ignoring A-Z case."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    starts, ends, words = find_words(raw)
    found, values = [words], np.frombuffer(raw + bytes(max(PREFIX_BYTES)), np.uint8)
    packed = np.zeros(len(starts), np.uint64)
    for i in range(max(PREFIX_BYTES)):
        packed = (packed << np.uint64(8)) | np.where(starts + i < ends, values[starts + i], 0).astype(np.uint64)
        if i + 1 in PREFIX_BYTES:
            found.append(mix(packed + np.uint64(i + 1 << 56))[ends - starts > i])
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    """Selected features in ascending order, their weights and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.keys >> np.uint64(48)).astype(np.int64)] = True

    def find(self, text: str | None) -> np.ndarray:
        """Places of the selected features that occur in a text."""
        found = features(text)
        found = found[self.maybe[(found >> np.uint64(48)).astype(np.int64)]]
        at = np.searchsorted(self.keys, found)
        at = at[self.keys[np.minimum(at, len(self.keys) - 1)] == found] if len(self.keys) else at[:0]
        return np.unique(at)

    def score(self, text: str | None) -> float:
        z = self.intercept + self.weights[self.find(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def column(self, text: Column) -> Column:
        """The score of a text column: 0 to 1, higher means more likely toxic."""
        return F.pandas_udf(lambda texts: pd.Series([self.score(t) for t in texts], dtype="float64"), "double")(text)


def fit_weights(rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, size: int,
                ridge: float = 1e-3, fairness: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights that separate the labels and give a text and its swapped form one score.

    Adam on the mean logistic loss + ridge * |w|^2 + fairness * (change of score)^2.
    """
    place = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    # The difference of the two feature sets, with sign, for texts that changed.
    pairs = [(i, np.setdiff1d(a, b), np.setdiff1d(b, a)) for i, (a, b) in enumerate(zip(rows, swapped)) if b is not None]
    p_place = np.concatenate([np.append(a, b) for _, a, b in pairs]).astype(np.int64) if pairs else place[:0]
    p_owner = np.repeat(np.arange(len(pairs)), [len(a) + len(b) for _, a, b in pairs])
    p_sign = np.concatenate([np.append(np.ones(len(a)), -np.ones(len(b))) for _, a, b in pairs]) if pairs else np.zeros(0)
    w, n = np.zeros(size + 1), max(1, len(rows))
    w[size] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(owner, w[place], minlength=len(rows)) + w[size]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        grad = np.append(np.bincount(place, error[owner], minlength=size) / n + ridge * w[:size], error.sum() / n)
        if pairs:
            change = np.bincount(p_owner, p_sign * w[p_place], minlength=len(pairs))
            grad[:size] += fairness * np.bincount(p_place, p_sign * change[p_owner], minlength=size) / len(pairs)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        w -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w[:size], float(w[size])


def fit(examples: DataFrame, terms=IDENTITY_TERMS, n_features: int = FEATURES, **params) -> ToxicityModel:
    """Learn from columns ``text`` and ``label`` (1 toxic, 0 clean; null labels don't count).

    Spark counts in how many toxic and clean texts each feature occurs; only
    the ``n_features`` most telling ones and, for each example, which of them
    it has, reach the driver.  ``examples`` must be of bounded size, such as
    the sample of :func:`sample_labels`.  Without examples of both labels the
    model gives every text the same score.
    """
    prepare_python(examples.sparkSession)
    examples = examples.filter("label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label").text:
                found, n = np.unique(np.concatenate([np.unique(features(t)) for t in texts]), return_counts=True)
                yield pd.DataFrame({"feature": found.view(np.int64), "toxic": n * label, "clean": n * (1 - label)})

    totals = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    bad, good = float(totals.get(1, 0)), float(totals.get(0, 0))
    if not bad or not good:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((bad + 1) / (good + 1))))
    rate = (F.col("toxic") + F.col("clean")) / (bad + good)
    gap = F.abs(F.col("toxic") / bad - F.col("clean") / good) / F.sqrt(rate * (1 - rate + 1 / (bad + good)) * (1 / bad + 1 / good))
    best = (examples.mapInPandas(count, "feature long, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)
            .orderBy(gap.desc(), "feature").limit(n_features).select("feature").collect())
    names = word_hashes(" ".join(t for line in terms for t in line), lower=True)
    keys = np.unique(np.append(np.array([r.feature for r in best], np.int64).view(np.uint64), names))
    chosen = ToxicityModel(keys, np.zeros(len(keys)), 0.0)
    pattern, following = swaps(terms)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch.text]
            other = [pattern.sub(lambda m: following[m[0].lower()], t) for t in texts]
            yield pd.DataFrame({"label": batch.label, "here": [chosen.find(t) for t in texts],
                                "swapped": [None if a == b else chosen.find(b) for a, b in zip(texts, other)]})

    rows = examples.mapInPandas(place, "label int, here array<int>, swapped array<int>").collect()
    weights, intercept = fit_weights(
        [np.array(r.here, np.int64) for r in rows],
        [None if r.swapped is None else np.array(r.swapped, np.int64) for r in rows],
        np.array([r.label for r in rows], float), len(keys), **params)
    return ToxicityModel(keys, weights, intercept)


def sample_labels(labels: DataFrame, size: int = TRAINING_TEXTS) -> DataFrame:
    """Up to ``size`` labelled ids, the same ones on every run."""
    return (labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_documents(docs: DataFrame, labels: DataFrame, size: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model of the labelled documents that are not held out."""
    sample = sample_labels(labels.filter(~held_out(F.col("doc_id"))), size)
    # The sample has at most ``size`` rows of two numbers, so it can be broadcast.
    return fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; null and empty texts get the intercept's."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_documents(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.column(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, size: int = TRAINING_TEXTS) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; learns from all ``labels``."""
    model = fit(docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels, size)), "doc_id"))
    return docs.filter(model.column(F.col("text")) < threshold)
