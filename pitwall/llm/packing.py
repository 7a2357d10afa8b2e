"""Pack documents into as few fixed-length token sequences as possible.

Texts become token ids once.  Documents longer than a sequence are cut, and
the pieces are packed by a grouping genetic algorithm: a packing inherits
whole well-filled sequences from another, drops the sequences that share
pieces with them, and puts the displaced pieces back where they fit best.

Pieces are dealt into groups of some thousand.  Each group is packed by
several islands, separate tasks with their own random choices; after an epoch
every island gets its neighbour's best packing and goes on from both.  What
lies in badly filled sequences at the end is dealt into new groups of the same
size and packed again, until one group is left or that saves no more sequences.
"""

from __future__ import annotations

import bisect
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.words import find_words, prepare_python, read_table
from pitwall.operators.identity import assign_ids
from pitwall.session import checkpoint_root

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 2048
ISLANDS = 2
POPULATION = 3
GENERATIONS = 6
# Sequences at least this full are inherited and, in the end, kept.
WELL_FILLED = 0.99
REMEMBERED_WORDS = 1_200_000

PIECES = "doc_id long, piece int, start long, length long, tokens binary"


# Words that need no Unicode normalisation, and how they fall into pieces.
PLAIN_WORD = re.compile(r"[A-Za-z0-9À-ÖØ-öø-ÿ.,;:!?'\"()#$%&*<>=/@+~-]+")
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d]+|\d|[^\w\s]+")
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def plain_encoder(tokenizer_file: str) -> tiktoken.Encoding | None:
    """The tokenizer's own merges in a faster library, for plain words only.

    It stands for tokenizers that lower-case, split words by ``SPLIT_PATTERN``
    and mark a word's end with ``</w>``, here the byte 255, which UTF-8 never
    has.  For any other tokenizer it is None.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"].get("end_of_word_suffix") != "</w>" or SPLIT_PATTERN not in json.dumps(
            spec["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\"):
        return None
    # Byte-level vocabularies write bytes that don't print as characters from 256 on.
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printing]
    byte_of = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {}
    for token, rank in spec["model"]["vocab"].items():
        if token not in special:
            body = token.removesuffix("</w>")
            ranks[bytes(byte_of[c] for c in body) + b"\xff" * (body != token)] = rank
    return tiktoken.Encoding("plain", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


class Tokens:
    """Token ids of texts, by a tokenizer that works on each word by itself.

    Words are looked up by their 64-bit hash, so each word is split into
    tokens once while it is remembered.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.plain = plain_encoder(tokenizer_file)
        self.reset()

    def split(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        if self.plain is None:
            return [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        piece, out, hard = self.plain._encode_single_piece, [None] * len(words), []
        for i, word in enumerate(words):
            if PLAIN_WORD.fullmatch(word):
                out[i] = [t for part in PLAIN_PARTS.findall(word.lower()) for t in piece(part.encode() + b"\xff")]
            else:
                hard.append(i)
        for i, e in zip(hard, self.tokenizer.encode_batch([words[i] for i in hard], add_special_tokens=False)):
            out[i] = e.ids
        return out

    def reset(self) -> None:
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        lists = self.split(words)
        count = np.array([len(x) for x in lists], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.append(self.ids, np.array([i for x in lists for i in x], np.uint32))
        keys = np.append(self.keys, hashes)
        order = np.argsort(keys, kind="stable")
        self.keys, self.first = keys[order], np.append(self.first, first)[order]
        self.count = np.append(self.count, count)[order]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text."""
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        found = [find_words(r) for r in raw]
        size = np.array([len(f[2]) for f in found], np.int64)
        offset = np.cumsum([0] + [len(r) + 1 for r in raw])
        hashes = np.concatenate([f[2] for f in found]) if found else np.zeros(0, np.uint64)
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self.reset()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            starts = np.concatenate([f[0] + o for f, o in zip(found, offset)])[at[new]]
            ends = np.concatenate([f[1] + o for f, o in zip(found, offset)])[at[new]]
            self.learn(b"\n".join(raw), starts, ends, distinct[new])
        place = np.searchsorted(self.keys, distinct)[back]
        count = self.count[place]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(self.first[place] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.append(0, ends)[np.cumsum(size)]
        return np.split(ids, cuts[:-1])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut to ``capacity``.

    Needs doc_id and text.  ``tokens`` holds little-endian unsigned 32-bit ids.
    A null or empty text is one piece with the end id alone.  Only documents
    longer than ``capacity`` are cut; every row of ``docs`` gets its pieces.
    """
    prepare_python(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens(tokenizer_file)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part, rows = batch.iloc[low:low + 1000], []
                for doc, ids in zip(part.doc_id, tokens.encode(list(part.text))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(doc, i // capacity, i, len(ids[i:i + capacity]), ids[i:i + capacity].tobytes())
                             for i in range(0, len(ids), capacity)]
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens"])
                yield out.astype({"doc_id": part.doc_id.dtype})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECES)


class Packing:
    """Sequences as lists of piece numbers, with the room left in each."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity, self.bins, self.room = lengths, capacity, [], []

    def insert(self, pieces: np.ndarray) -> Packing:
        """Best fit: each piece, longest first, goes where it leaves least room."""
        order = sorted((room, i) for i, room in enumerate(self.room) if room)
        for piece in pieces.tolist():
            length = int(self.lengths[piece])
            at = bisect.bisect_left(order, (length, -1))
            if at < len(order):
                room, i = order.pop(at)
                self.bins[i].append(piece)
            else:
                room, i = self.capacity, len(self.bins)
                self.bins.append([piece])
                self.room.append(room)
            self.room[i] = room - length
            if room > length:
                bisect.insort(order, (room - length, i))
        return self

    def inherit(self, other: Packing, rng: np.random.Generator) -> Packing:
        """A child of two packings: whole good sequences of ``other`` come first."""
        good = [b for b, room in zip(other.bins, other.room) if room <= (1 - WELL_FILLED) * self.capacity]
        given = [good[i] for i in np.flatnonzero(rng.random(len(good)) < 0.5)]
        taken = {p for b in given for p in b}
        child, displaced = Packing(self.lengths, self.capacity), []
        kept = [b for b in self.bins if taken.isdisjoint(b)]
        # The emptiest of the remaining sequences are opened too, for better fits.
        kept.sort(key=lambda b: -self.lengths[b].sum())
        kept = kept[:max(0, len(kept) - 2)]
        child.bins = [list(b) for b in given + kept]
        child.room = [self.capacity - int(self.lengths[b].sum()) for b in child.bins]
        held = np.zeros(len(self.lengths), bool)
        for b in child.bins:
            held[b] = True
        displaced = np.flatnonzero(~held)
        noise = rng.normal(1, 0.05, len(displaced))
        return child.insert(displaced[np.argsort(-self.lengths[displaced] * noise, kind="stable")])

    def fitness(self) -> tuple:
        """Fewer sequences are better, then more unequal filling."""
        return -len(self.bins), sum(r * r for r in self.room)


def evolve(lengths: np.ndarray, capacity: int, seed: int, parents: list[np.ndarray] = (),
           generations: int = GENERATIONS) -> Packing:
    """The best packing found from ``parents``, each the sequence number of every piece."""
    rng = np.random.default_rng(seed)
    population = []
    for parent in parents:
        packing = Packing(lengths, capacity)
        order = np.argsort(parent, kind="stable")
        packing.bins = [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(parent[order])) + 1)]
        packing.room = [capacity - int(lengths[b].sum()) for b in packing.bins]
        population.append(packing)
    while len(population) < POPULATION:
        noise = rng.normal(1, 0.02 * len(population), len(lengths))
        population.append(Packing(lengths, capacity).insert(np.argsort(-lengths * noise, kind="stable")))
    fewest = -(-int(lengths.sum()) // capacity)
    for _ in range(generations):
        population.sort(key=Packing.fitness, reverse=True)
        if len(population[0].bins) <= fewest:
            break
        a, b = rng.permutation(POPULATION)[:2]
        population[-1] = population[a].inherit(population[b], rng)
    return max(population, key=Packing.fitness)


KEYS = ["doc_id", "piece", "start", "length"]
ISLAND_ROWS = "grp long, island int, doc_id long, piece int, start long, length long, bin long, n_bins long, room long"


def _epoch(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack each (grp, island); rows carry the parents' sequences as ``parent`` and ``bin``."""

    def island(rows: pd.DataFrame) -> pd.DataFrame:
        grp, number = int(rows.grp.iloc[0]), int(rows.island.iloc[0])
        rows = rows.sort_values(["parent", *KEYS, "bin"], kind="stable")
        groups = [part for _, part in rows.groupby("parent", sort=True)]
        first = groups[0]
        parents = [g.bin.to_numpy(np.int64) for g in groups if g.parent.iloc[0] >= 0]
        packing = evolve(first.length.to_numpy(np.int64), capacity, 1000 * grp + 10 * number + len(parents), parents)
        where, room = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        for i, (b, r) in enumerate(zip(packing.bins, packing.room)):
            where[b], room[b] = i, r
        return first[KEYS].assign(grp=grp, island=number, bin=where, room=room, n_bins=len(packing.bins))[
            ["grp", "island", *KEYS, "bin", "n_bins", "room"]]

    # The rows are few bytes but much work, so their tasks aren't left to be merged by size.
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(tasks, "grp", "island").groupBy("grp", "island").applyInPandas(island, ISLAND_ROWS)


def pack_groups(pieces: DataFrame, capacity: int, islands: int = ISLANDS) -> DataFrame:
    """The best packing of every ``grp``, after two epochs with migration between."""
    start = (pieces.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(islands)])))
             .withColumns({"parent": F.lit(-1), "bin": F.lit(0).cast("long")}))
    columns = ["grp", "island", *KEYS, "parent", "bin"]
    elite = _epoch(start.select(columns), capacity)
    both = elite.withColumn("parent", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "island", F.pmod(F.col("island") + F.col("parent"), F.lit(islands)))
    final = _epoch(both.select(columns), capacity).checkpoint()
    best = final.groupBy("grp").agg(F.min(F.struct("n_bins", "island")).alias("best"))
    return final.join(best, "grp").filter("island = best.island").select("grp", *KEYS, "bin", "room")


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece its sequence and its offset there.

    Needs doc_id, piece, start and length; returns these with sequence_id and
    offset.  Sequences have no gaps.  Nulls and repeated rows are pieces like
    any other.  Reruns over the same rows agree.
    """
    checkpoint_root(pieces.sparkSession)
    prepare_python(pieces.sparkSession)
    pieces = pieces.select(*KEYS).checkpoint()
    sequences = lambda rows: rows.select("grp", "bin").distinct().count()
    waiting, loose, packed, level = pieces, None, [], 0
    while True:
        groups = max(1, -(-waiting.count() // group_pieces))
        # Numbered in an order that changes by level, so that groups are mixed and equal in size.
        placed = assign_ids(waiting, [F.xxhash64(F.lit(level), *KEYS), *[F.col(k) for k in KEYS]], 0, "place")
        dealt = placed.select(*KEYS, F.pmod("place", F.lit(groups)).alias("grp"))
        found = pack_groups(dealt, capacity).withColumn("level", F.lit(level)).checkpoint()
        if loose is not None and sequences(found) >= sequences(loose):
            packed.append(loose)
            break
        full = F.col("room") <= (1 - WELL_FILLED) * capacity
        packed.append(found if groups == 1 else found.filter(full))
        if groups == 1:
            break
        loose, level = found.filter(~full), level + 1
        waiting = loose.select(*KEYS)
    rows = packed[0]
    for part in packed[1:]:
        rows = rows.unionByName(part)

    # A sequence's pieces are few: at most ``capacity``, each at least one token.
    members = rows.groupBy("level", "grp", "bin").agg(F.sort_array(F.collect_list(F.struct(*KEYS))).alias("members"))
    number = F.col("level") * F.lit(1 << 56) + F.col("grp") * F.lit(1 << 28) + F.col("bin")
    offsets = F.aggregate("members", F.array(F.lit(0).cast("long")),
                          lambda seen, m: F.concat(seen, F.array(F.element_at(seen, -1) + m["length"])))
    return (members.select(number.alias("sequence_id"), F.arrays_zip("members", F.slice(offsets, 1, F.size("members")).alias("offset")).alias("m"))
            .select("sequence_id", F.explode("m").alias("m")).select("m.members.*", "sequence_id", "m.offset"))


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place and token checksum of every piece of ``docs``, rows with a null or repeated id included."""
    checkpoint_root(docs.sparkSession)
    pieces = (token_pieces(docs, tokenizer_path(tokenizer_dir))
              .select(*KEYS, F.crc32("tokens").alias("ids_crc32")).checkpoint())
    placed = pack(pieces)
    # Rows that repeat an id have a place each: number them on both sides.
    turn = lambda *order: F.row_number().over(Window.partitionBy(*KEYS).orderBy(*order))
    known = pieces.select(F.struct(*KEYS, turn("ids_crc32").alias("turn")).alias("known"), "ids_crc32")
    places = placed.withColumn("turn", turn("sequence_id", "offset"))
    same = [F.col(f"known.{key}").eqNullSafe(F.col(key)) for key in (*KEYS, "turn")]
    return places.join(known, same).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
