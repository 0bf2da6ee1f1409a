"""Repeated paragraphs and passages across documents.

Paragraphs are lines.  Each one's five-word shingles get a MinHash signature in
bands; the number of bands follows from the recall wanted at the threshold.
Exact Jaccard similarity of the shingle sets decides which colliding paragraphs
are linked, and connected paragraphs form a group of which one place stays.
Paragraphs that other links already connect are not compared again, so a passage
that very many documents share in slightly different forms stays cheap.

The paragraphs that stay are then searched for passages of 25 words or more that
also stand elsewhere, whatever surrounds them.  A passage of 50 words that is
similar enough to be linked as a paragraph has such a run between its changes.
Of each 25 words, the smallest hash of 13 words in a row is the anchor; equal
passages have equal anchors, so only words around an anchor found twice are
compared, and no repeat is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.components import bucket_components, saved
from keelson.session import checkpoint_root, ship_package

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BAND_ROWS = 5
RECALL = 0.995
PASSAGE_WORDS = 25
_ANCHOR_WORDS = 13


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` values each that bring such pairs together with probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def word_hashes(paragraph: bytes) -> np.ndarray:
    """Hash of every word, without case."""
    return np.array([xxhash.xxh64_intdigest(w) for w in paragraph.lower().split()], dtype=np.uint64)


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` words in a row; there have to be that many."""
    if n == 1:
        return words
    size = n // 2 if n % 2 == 0 else n - 1
    runs = _run_hashes(words, size)
    rest = runs if n % 2 == 0 else words
    return _mixed(runs[: len(words) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + rest[size:])


def passage_anchors(words: np.ndarray) -> np.ndarray:
    """Anchor of the passage that starts at each word and has ``PASSAGE_WORDS``."""
    if len(words) < PASSAGE_WORDS:
        return np.empty(0, dtype=np.int64)
    least = _run_hashes(words, _ANCHOR_WORDS)
    for step in (1, 2, 4, 5):  # the least of 2, 4, 8 and 13 runs
        least = np.minimum(least[:-step], least[step:])
    return least.view(np.int64)


def _distinct_anchors(words: np.ndarray) -> np.ndarray:
    """Each anchor as often as its words occur, at least up to twice."""
    least = passage_anchors(words)
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(least)), dtype=bool), least[1:] != least[:-1])))
    # One run of words is the least of 13 passages in a row at most.
    return np.repeat(least[starts], -(-np.diff(np.append(starts, len(least))) // _ANCHOR_WORDS))


def shingles(hashed: np.ndarray) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct five-word shingles of a paragraph's word hashes."""
    if len(hashed) < SHINGLE_WORDS:
        return np.empty(0, dtype=np.uint32)
    n = len(hashed) - SHINGLE_WORDS + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        total = _mixed(total + hashed[i : i + n])
    return np.unique((total >> np.uint64(32)).astype(np.uint32))


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values), kind))


def _signatures(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    seeds = _mixed(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    for batch in batches:
        places, sets, keys, hashes, sizes, anchors = [], [], [], [], [], []
        for at, text in enumerate(batch.column(1)):
            for line, paragraph in enumerate((text.as_py() or b"").split(b"\n")):
                words = word_hashes(paragraph)
                found = shingles(words)
                if not len(found):
                    continue
                least = np.full(len(seeds), ~np.uint64(0))
                for start in range(0, len(found), 4096):
                    part = found[start : start + 4096].astype(np.uint64) + np.uint64(1)
                    least = np.minimum(least, (part[:, None] * seeds[None, :]).min(axis=0))
                band = np.zeros(bands, dtype=np.uint64)
                for i in range(BAND_ROWS):
                    band = _mixed(band + least[i::BAND_ROWS])
                places.append((at, line))
                sets.append(found.view(np.int32))
                keys.append(_mixed(band + np.arange(bands, dtype=np.uint64)).view(np.int64))
                hashes.append(xxhash.xxh64_intdigest(found.tobytes()))
                sizes.append(len(words))
                anchors.append(_distinct_anchors(words))
        if places:
            rows = pa.array([p[0] for p in places])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows),
                    pa.array([p[1] for p in places], pa.int32()),
                    pa.array(sizes, pa.int32()),
                    pa.array(np.array(hashes, dtype=np.uint64).view(np.int64)),
                    _lists(keys, pa.int64()),
                    _lists(sets, pa.int32()),
                    _lists(anchors, pa.int64()),
                ],
                ["doc_id", "paragraph", "n_words", "hash", "bands", "shingles", "anchors"],
            )


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage with one of the anchors that are wanted of its line."""
    for batch in batches:
        for doc_id, text, wanted in zip(*(batch.column(i) for i in range(3))):
            lines = (text.as_py() or b"").split(b"\n")
            of_line: dict[int, list[int]] = {}
            for w in wanted.as_py():
                of_line.setdefault(w["paragraph"], []).append(w["anchor"])
            for line, anchors in of_line.items():
                words = word_hashes(lines[line]) if line < len(lines) else np.empty(0, dtype=np.uint64)
                starts = np.flatnonzero(np.isin(passage_anchors(words), np.array(anchors, dtype=np.int64)))
                if len(starts):
                    same = [pa.array([v] * len(starts), kind) for v, kind in ((doc_id.as_py(), pa.int64()), (line, pa.int32()))]
                    hashes = _run_hashes(words, PASSAGE_WORDS)[starts].view(np.int64)
                    yield pa.RecordBatch.from_arrays([*same, pa.array(starts, pa.int32()), pa.array(hashes)], ["doc_id", "paragraph", "word", "hash"])


def _repeated_passages(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Stretches of ``lines`` all of whose passages stand elsewhere before.

    ``texts`` has ``doc_id`` and the binary ``text``; ``lines`` has ``doc_id``,
    ``paragraph`` and ``anchors``.
    """
    anchors = saved(lines.select("doc_id", "paragraph", F.explode("anchors").alias("anchor")))
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy(F.col("doc_id").alias("of")).agg(F.collect_set(F.struct("paragraph", "anchor")).alias("wanted"))
    chosen = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("of"))).select("doc_id", "text", "wanted")
    passages = saved(chosen.mapInArrow(_passages, "doc_id long, paragraph int, word int, hash long"))
    first = passages.groupBy("hash").agg(F.min(F.struct("doc_id", "paragraph", "word")).alias("kept"), F.count("*").alias("n"))
    same_line = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("paragraph") == F.col("kept.paragraph"))
    again = passages.join(first.where("n > 1").select("hash", "kept"), "hash").where(~same_line | (F.col("word") - F.col("kept.word") >= PASSAGE_WORDS))
    in_line = Window.partitionBy("doc_id", "paragraph").orderBy("word")
    apart = F.coalesce(F.col("word") - F.lag("word").over(in_line) > PASSAGE_WORDS, F.lit(False)).cast("int")
    stretches = again.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(in_line))
    spans = stretches.groupBy("doc_id", "paragraph", "stretch").agg(F.min(F.struct("word", "kept")).alias("start"), F.max("word").alias("last"))
    return spans.select(
        "doc_id",
        "paragraph",
        F.col("start.word").alias("first_word"),
        (F.col("last") - F.col("start.word") + PASSAGE_WORDS).alias("n_words"),
        F.col("start.kept.doc_id").alias("kept_doc_id"),
        F.col("start.kept.paragraph").alias("kept_paragraph"),
        F.col("start.kept.word").alias("kept_first_word"),
    )


def repeated_paragraphs(docs: DataFrame, similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Paragraphs and passages that repeat others, and which place to keep.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``(doc_id, paragraph, first_word, n_words, kept_doc_id, kept_paragraph,
    kept_first_word)``, ``paragraph`` being the line's number and ``first_word``
    the word's number in it, both from 0.  A paragraph that repeats another one,
    exactly or nearly, has one row for every place but the first of its group.
    In the other paragraphs, each stretch whose every 25 words stand elsewhere
    before has a row, with the place where its first 25 words are kept.
    Paragraphs under five words and null texts take no part.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    signed = partial(_signatures, bands=bands_for(similarity, BAND_ROWS, RECALL))
    schema = "doc_id long, paragraph int, n_words int, hash long, bands array<long>, shingles array<int>, anchors array<long>"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = saved(texts.mapInArrow(signed, schema))
    common = F.size(F.array_intersect("left.shingles", "right.shingles"))
    alike = common >= similarity * (F.size("left.shingles") + F.size("right.shingles") - common)
    nodes = found.withColumnRenamed("hash", "node")
    groups = bucket_components(nodes.select(F.explode("bands").alias("key"), "node"), nodes.select("node", "shingles"), alike)
    places = found.select("doc_id", "paragraph", "n_words", "hash").join(groups, F.col("hash") == F.col("node"), "left")
    grouped = places.select(F.coalesce("component", "hash").alias("group"), F.struct("doc_id", "paragraph").alias("place"), "n_words")
    kept = grouped.groupBy("group").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1").select("group", "kept")
    whole = saved(
        grouped.join(kept, "group")
        .where("place != kept")
        .select(
            "place.doc_id",
            "place.paragraph",
            F.lit(0).alias("first_word"),
            "n_words",
            F.col("kept.doc_id").alias("kept_doc_id"),
            F.col("kept.paragraph").alias("kept_paragraph"),
            F.lit(0).alias("kept_first_word"),
        )
    )
    gone = whole.select(F.col("doc_id").alias("of"), F.col("paragraph").alias("line")).distinct()
    left = found.where(F.size("anchors") > 0).join(gone, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("paragraph") == F.col("line")), "left_anti")
    return whole.unionByName(_repeated_passages(texts, left))
