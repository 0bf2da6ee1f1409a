"""Packing documents into training sequences as a cutting-stock problem.

Every document becomes pieces of a whole sequence each and one shorter rest.  The
rests are counted by length class, and a linear program over packing patterns says
how often each pattern is cut from a sequence.  Its columns are generated: a
knapsack over the classes' dual prices finds the pattern that lowers the number of
sequences most, until none does.  Patterns are used a whole number of times, the
rests left over are filled in largest first, and the documents of each class,
ranked, take the patterns' places in turn.  The program's size depends on the
number of classes alone, not on the number of documents.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import scratch_dir, ship_package

SEQUENCE = 2048
_CLASS = 8  # lengths in a class
_KEPT = 1_000_000  # encoded words that a worker remembers
_PREMIUM = 0.3  # a piece that no pattern holds costs so much more than its share of a sequence
_STEPS = 12  # most columns generated, by classes
_RANKED = 500_000  # documents ranked in one group, about


class WordEncoder(dict):
    """Little-endian 32-bit token ids of a text, for BPE files whose tokens never reach across white space.

    Maps each encoded word to its ids; words not met lately are encoded by the tokenizers library.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        self.special = [x["content"].encode() for x in parts["added_tokens"]]
        self.parts = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.model = self.tokenizer.model
        self.pack = [struct.Struct(f"<{n}I").pack for n in range(16)]
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        for known in (self, self.pieces):
            if len(known) >= _KEPT:
                for old in list(islice(known, _KEPT // 2)):
                    del known[old]
        text = word.decode()
        if not (text.isascii() and text.isprintable()):
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
            ids = b"".join(self._piece(piece) for piece, _ in parts)
        elif text.isalpha():
            ids = self._piece(text)
        else:
            ids = b"".join(map(self._piece, self.parts.findall(text)))
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            found = [t.id for t in self.model.tokenize(piece)]
            ids = self.pieces[piece] = self.pack[len(found)](*found) if len(found) < len(self.pack) else np.array(found, dtype="<u4").tobytes()
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        if any(x in text for x in self.special):
            return self._whole(text.decode())
        return b"".join(map(self.__getitem__, text.lower().split()))  # of bytes: ASCII letters and white space alone


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def pieces(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)`` of every document's pieces of at most ``SEQUENCE`` tokens."""
    held = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(held.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids = encoder.encode(text.as_py() or b"") + end
                for start in range(0, len(ids), 4 * SEQUENCE):
                    part = ids[start : start + 4 * SEQUENCE]
                    rows.append((doc, start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes that fits: its value and each class's count; class i has size i + 1."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    for room in range(1, capacity + 1):
        gains = prices[:room] + value[room - 1 :: -1][: len(prices)]
        last[room] = gains.argmax()
        value[room] = gains[last[room]]
        if value[room] <= value[room - 1]:
            value[room], last[room] = value[room - 1], -1
    counts, room = np.zeros(len(prices)), capacity
    while room:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= last[room] + 1
    return float(value[capacity]), counts


def solve(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: counts by class) and how often to use each, a fraction, to hold nearly all of ``demand``.

    At first every piece may stand alone at a price above its share of a
    sequence; cheaper patterns push these stand-ins out, one a step.
    What is left on them when no pattern improves the plan is not returned.
    """
    used = np.flatnonzero(demand)
    columns, inverse, often = np.eye(len(used)), np.eye(len(used)), demand[used].astype(float)
    costs, real = (used + 1) / capacity * (1 + _PREMIUM), np.zeros(len(used), dtype=bool)
    for _ in range(_STEPS * len(used)):
        prices = np.full(capacity, -1.0)
        prices[used] = costs @ inverse
        value, found = best_pattern(prices, capacity)
        if value <= 1 + 1e-6:
            break
        change = inverse @ found[used]
        steps = np.full(len(often), np.inf)
        np.divide(often, change, out=steps, where=change > 1e-9)
        out = steps.argmin()
        often = np.maximum(often - steps[out] * change, 0)
        often[out], columns[out], costs[out], real[out] = steps[out], found[used], 1, True
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
    patterns = np.zeros((real.sum(), capacity), dtype=int)
    patterns[:, used] = columns[real]
    return patterns, often[real]


def fill(demand: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Patterns for the pieces left over, the largest that fit first, each used until a class runs out."""
    left = demand.copy()
    while left.any():
        counts, room = np.zeros(len(left), dtype=int), capacity
        for at in np.flatnonzero(left)[::-1].tolist():
            counts[at] = min(int(left[at]), room // (at + 1))
            room -= int(counts[at]) * (at + 1)
        times = int((left[counts > 0] // counts[counts > 0]).min())
        yield counts, times
        left -= counts * times


def plan(demand: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """``(class, first rank, rank after the last, pieces a sequence, first sequence)``: where each class's pieces go, by rank."""
    patterns, often = solve(demand, capacity)
    times = np.floor(often * (1 - 1e-9)).astype(int)
    runs = [(p, int(n)) for p, n in zip(patterns, times) if n]
    left = demand - sum((p * n for p, n in runs), np.zeros(len(demand), dtype=int))
    runs += fill(left, capacity)
    places, ranks, sequence = [], Counter(), 0
    for pattern, n in runs:
        for at in np.flatnonzero(pattern).tolist():
            each = int(pattern[at])
            places.append((at, ranks[at], ranks[at] + each * n, each, sequence))
            ranks[at] += each * n
        sequence += n
    return places


def _ranked(cut: DataFrame) -> DataFrame:
    """Adds ``class`` and each piece's ``rank`` in it, from 0.  Large classes are ranked in groups."""
    groups = cut.count() // _RANKED + int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = cut.withColumn("class", F.ceil(F.col("length") / _CLASS).cast("int") - 1)
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = F.sum("n").over(Window.partitionBy("class").orderBy("part")) - F.col("n")
    offsets = keyed.groupBy("class", "part").agg(F.count("*").alias("n")).select("class", "part", before.alias("before"))
    order = Window.partitionBy("class", "part").orderBy("doc_id", "start")
    local = keyed.withColumn("rank", F.row_number().over(order) - 1).join(offsets, ["class", "part"])
    return local.withColumn("rank", F.col("rank") + F.col("before")).drop("before", "part")


def pack(docs: DataFrame, definition: str, end_id: int = 1) -> DataFrame:
    """Every document's pieces with their ``sequence_id`` and ``offset`` in it.

    ``docs`` has ``doc_id`` (a whole number, null allowed) and ``text``;
    ``definition`` is the content of a tokenizer's JSON file.  Each text's ids are
    followed by ``end_id``, so that a null or empty text is one token long.
    Repeated rows are packed each.  Returns ``(doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset)``; sequences hold ``SEQUENCE`` tokens at most.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "pieces")
    pieces(docs, definition, end_id).write.parquet(folder)
    ranked = _ranked(spark.read.parquet(folder))
    capacity = SEQUENCE // _CLASS
    demand = np.zeros(capacity, dtype=int)
    size = F.ceil(F.col("length") / _CLASS).cast("int") - 1
    for at, n in spark.read.parquet(folder).groupBy(size).count().collect():
        demand[at] = n
    places = spark.createDataFrame(plan(demand, capacity), "class int, first long, after long, each long, sequence long")
    # The places are a few for each pattern, and there are about as many patterns as classes.
    inside = (ranked["class"] == places["class"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("after"))
    placed = ranked.join(F.broadcast(places), inside)
    placed = placed.withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank"))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", (before - F.col("length")).alias("offset")
    )
