"""Log-likelihood of whole documents, by a unigram and a recurrent model.

Every word of the training documents is counted.  The recurrent model knows
the most frequent words one by one, the more the larger the corpus, and all
others as one class, in which a word has its smoothed share of the counts.
Tasks hold the counts of the hundred thousand most frequent words or more;
those of the others come by a join.

The recurrent model learns from every training document, where it lies.  The
documents are dealt into rounds; in each, every task goes on from the same
weights with its own documents, and the weights of all tasks are averaged.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.gru import GruModel
from pitwall.llm.words import prepare_python, read_table, word_hashes
from pitwall.session import checkpoint_root

# Least number of words with an output of their own, and of words whose counts every task holds.
HEAD_WORDS = 2048
HELD_WORDS = 100_000
# How often the tasks' weights are averaged while the training documents are read once.
ROUNDS = 4
# Windows that a task learns from in a round at least, and tokens that are worth a task.
LEAST_STEPS = 100
TASK_TOKENS = 250_000
SMOOTHING = 0.1
# Stands for the end of a text, which counts as one token.
END = np.uint64(0x656E64)
# Texts are scored together in groups of about so many tokens.
GROUP_TOKENS = 2_000_000


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words, ignoring the case of A-Z, and the end."""
    return np.append(word_hashes(text, lower=True), END)


def held_out(doc_id: Column) -> Column:
    """True for the tenth of documents that nothing is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def head_words(total: int) -> int:
    """Words with an output of their own in a corpus of ``total`` tokens.

    Their number grows with the root of the corpus, so each keeps enough examples.
    """
    return max(HEAD_WORDS, 2 * isqrt(total))


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token (word, a hash) occurs in column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found, n = np.unique(np.concatenate([tokens(t) for t in batch.text]), return_counts=True)
                yield pd.DataFrame({"word": found.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts of the held words, most frequent first, and sums over all words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        self.total, self.distinct = total, distinct
        self.head = min(head_words(total), len(words))
        order = np.argsort(words)
        self.words, self.place, self.counts = words[order], order, counts[order]
        self.head_count = int(counts[:self.head].sum())
        # Where most words are found at once, by the first bits of their hashes.
        self.shift = np.uint64(64 - (4 * len(words)).bit_length())
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self.words >> self.shift] = np.arange(len(words), dtype=np.int32)

    def find(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and count of each token; rank and count -1 if it isn't held."""
        if not len(self.words):
            return np.full(len(found), -1), np.full(len(found), -1)
        at = self.slots[found >> self.shift]
        known = self.words[at] == found
        # The last word of a slot hides the others.
        missed = np.flatnonzero(~known)
        at[missed] = np.minimum(np.searchsorted(self.words, found[missed]), len(self.words) - 1)
        known[missed] = self.words[at[missed]] == found[missed]
        return np.where(known, self.place[at], -1), np.where(known, self.counts[at], -1)

    def ids(self, rank: np.ndarray) -> np.ndarray:
        return np.where((rank >= 0) & (rank < self.head), rank, self.head)

    @property
    def base_mass(self) -> float:
        return self.total + SMOOTHING * (self.distinct + 1)

    @property
    def rare_mass(self) -> float:
        """Smoothed count of all words beyond the head, one unknown word included."""
        return self.total - self.head_count + SMOOTHING * (self.distinct - self.head + 1)


def learn(docs: DataFrame, counts: DataFrame) -> tuple[Vocabulary, GruModel]:
    """A vocabulary and a fitted model from documents (doc_id, text) and their token counts."""
    sums = counts.agg(F.sum("n"), F.count("*")).head()
    total = int(sums[0] or 0)
    top = counts.orderBy(F.desc("n"), "word").limit(max(HELD_WORDS, head_words(total))).toPandas()
    vocabulary = Vocabulary(top.word.to_numpy(np.int64).view(np.uint64), top.n.to_numpy(np.int64), total, int(sums[1]))
    frequency = np.append(top.n.to_numpy(np.float64)[:vocabulary.head], max(0, total - vocabulary.head_count))
    model = GruModel(frequency)
    for turn in range(ROUNDS):
        mine = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn).select("text")
        model = train_round(mine, vocabulary, model, total // ROUNDS, 0.01 * (1 - 0.9 * turn / ROUNDS))
    return vocabulary, model


def training_tasks(size: int, weights: int) -> int:
    """Tasks that learn from ``size`` tokens with a model of so many weights.

    Every task hands on its own weights.  With a token for each of them, all that is
    handed on takes less room than the texts, however large model and corpus are.
    """
    return max(1, size // max(TASK_TOKENS, weights))


def train_round(docs: DataFrame, vocabulary: Vocabulary, model: GruModel, size: int, rate: float) -> GruModel:
    """``model`` after every text of ``docs``, about ``size`` tokens: the mean of what the tasks learnt.

    A task's weights count by the number of tokens it read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, start = shared.value
        own = copy.copy(start).set_weights(start.weights())

        def groups() -> Iterator[list[np.ndarray]]:
            texts, held = [], 0
            for batch in batches:
                for text in batch.text:
                    texts.append(vocabulary.ids(vocabulary.find(tokens(text))[0]).astype(np.int32))
                    held += len(texts[-1])
                    if held >= GROUP_TOKENS:
                        yield texts
                        texts, held = [], 0
            if texts:
                yield texts

        read = own.fit(groups(), LEAST_STEPS, rate=rate)
        if read:
            yield pd.DataFrame({"n": [read], "weights": [own.weights().tobytes()]})

    def add(a: tuple | None, b: tuple | None) -> tuple | None:
        if a is None or b is None:
            return a or b
        n = a[0] + b[0]
        return n, a[1] * np.float32(a[0] / n) + b[1] * np.float32(b[0] / n)

    learnt = docs.coalesce(training_tasks(size, len(model.weights()))).mapInPandas(learn, "n long, weights binary").rdd.map(
        lambda r: (r.n, np.frombuffer(r.weights, np.float32)))
    found = learnt.treeAggregate(None, add, add, depth=3)
    shared.unpersist()
    return model if found is None else model.set_weights(found[1])


SCORED = ("n_tokens long, held_known long, held_base double, model double, rare_held double, rare array<long>")


def score_documents(docs: DataFrame, held: Column | None = None) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text) under both models.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  Documents for which ``held`` is true are scored but not learnt
    from.  A null or empty text is the end token alone.  Without anything to
    learn from, all tokens are unknown.  Rows that repeat an id share the sum of
    their scores' rare words, so ids should be unique.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    prepare_python(spark)
    held = held_out(F.col("doc_id")) if held is None else held
    docs = docs.select("doc_id", "text", held.alias("held_out"))
    training = docs.filter("not held_out")
    counts = count_tokens(training).checkpoint()
    vocabulary, model = learn(training, counts)
    shared = spark.sparkContext.broadcast((vocabulary, model))
    log10 = np.log(10)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, model = shared.value

        def finish(rows: list[tuple], ids: list[np.ndarray]) -> pd.DataFrame:
            frame = pd.DataFrame(rows, columns=["doc_id", "held_out", "n_tokens", "held_known", "held_base", "rare_held", "rare"])
            return frame.assign(model=model.score(ids) / log10)[
                ["doc_id", "held_out", "n_tokens", "held_known", "held_base", "model", "rare_held", "rare"]]

        rows, ids, size = [], [], 0
        for batch in batches:
            for doc, out, text in zip(batch.doc_id, batch.held_out, batch.text):
                found = tokens(text)
                rank, count = vocabulary.find(found)
                known = count >= 0
                logs = np.log10(count[known] + SMOOTHING)
                beyond = rank[known] >= vocabulary.head
                rows.append((doc, out, len(found), int(known.sum()), logs.sum() - known.sum() * np.log10(vocabulary.base_mass),
                             logs[beyond].sum() - beyond.sum() * np.log10(vocabulary.rare_mass), found[~known].view(np.int64)))
                ids.append(vocabulary.ids(rank).astype(np.int32))
                size += len(found)
                if size >= GROUP_TOKENS:
                    yield finish(rows, ids)
                    rows, ids, size = [], [], 0
        if rows:
            yield finish(rows, ids)

    scored = docs.mapInPandas(score, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, {SCORED}").checkpoint()
    # Rare words meet their counts; unknown ones have none.
    rare = (scored.select("doc_id", F.explode("rare").alias("word")).groupBy("doc_id", "word").count()
            .join(counts, "word", "left").groupBy("doc_id")
            .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("count")).otherwise(0)).alias("known"),
                 F.sum(F.col("count") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs"))
            .withColumnRenamed("doc_id", "_id"))
    size = F.size("rare")
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("held_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("held_base") + logs - size * float(np.log10(vocabulary.base_mass))).alias("base_score"),
        (F.col("model") + F.col("rare_held") + logs - size * float(np.log10(vocabulary.rare_mass))).alias("score"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document."""
    return score_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
