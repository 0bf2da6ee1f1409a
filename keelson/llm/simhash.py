"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every document gets a 64-bit fingerprint; documents whose fingerprints differ
in few bits are linked, and connected documents form one group.

The search for close fingerprints is exact.  Fingerprints are cut into parts
(22, 21 and 21 bits for a distance of 4): two fingerprints within the distance
are within a *part radius* of 1 bit on at least one part.  Each part has a
vantage-point tree.  A node holds a vantage point and a radius; values within
the radius belong to its inner branch, the others to its outer branch.  By the
triangle inequality only values close to a node's boundary can have partners
across it, so those are also sent to the other side as visitors.  Spark deals
the leaves out as shards, and each shard compares its own fingerprints with
all that it got.

The trees' shape is fitted on a bounded sample of fingerprints; every
fingerprint is placed and searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.session import checkpoint_root, ship_package

HASH_SEED = 42
SAMPLE_ROWS = 20_000  # fingerprints that the trees' shape is fitted on
SHARD_ROWS = 1_000  # own fingerprints that a leaf should hold
TASK_ROWS = 20_000  # rows of a leaf beyond which it is compared in blocks
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one text over word shingles; A to Z count as lower case.

    A text with fewer words than a shingle is one shingle; a text without
    words has the fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:].tolist()
    starts = starts[:n].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _CHUNK):
        part = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])]
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
        values = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "fingerprint"])


def document_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the 64 bits as a signed long."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        partial(_fingerprints, shingle_words=shingle_words), "doc_id long, fingerprint long"
    )


def _parts(max_distance: int) -> list[tuple[int, int]]:
    """``(shift, mask)`` of each part: the fewest parts whose radius is one bit or none."""
    n = max_distance // 2 + 1
    edges = [round(64 * i / n) for i in range(n + 1)]
    return [(lo, (1 << (hi - lo)) - 1) for lo, hi in zip(edges, edges[1:])]


def _grow(values: np.ndarray, least: float, random: np.random.Generator, leaves: list[int]):
    """A tree over sampled part values: ``(vantage, radius, inner, outer)``, or a leaf's number."""
    if len(values) > least:
        vantage = values[random.integers(len(values))]
        distance = np.bitwise_count(values ^ vantage)
        radius = int(np.median(distance))
        if radius == distance.max():
            radius -= 1
        inner = distance <= radius
        if inner.any():
            return (
                vantage,
                radius,
                _grow(values[inner], least, random, leaves),
                _grow(values[~inner], least, random, leaves),
            )
    leaves.append(len(leaves))
    return leaves[-1]


def _place(node, values, rows, visitors, reach, out) -> None:
    """Follow a tree down with all values at once.

    ``rows`` belong to the node, ``visitors`` may have partners below it.  A
    value of the outer branch visits the inner one, not the other way round:
    one meeting is enough for each pair.
    """
    if not isinstance(node, tuple):
        out.append((node, rows, visitors))
        return
    vantage, radius, inner, outer = node
    own, guests = np.bitwise_count(values[rows] ^ vantage), np.bitwise_count(values[visitors] ^ vantage)
    crossing = rows[(own > radius) & (own <= radius + reach)]
    _place(inner, values, rows[own <= radius], np.concatenate((visitors[guests <= radius + reach], crossing)), reach, out)
    _place(outer, values, rows[own > radius], visitors[guests + reach > radius], reach, out)


def _shards(batches: Iterator[pa.RecordBatch], trees, parts, reach: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        whole = prints.view(np.uint64)
        for tree, (shift, mask) in zip(trees.value, parts):
            found = []
            everyone = np.arange(len(whole))
            _place(tree, (whole >> np.uint64(shift)) & np.uint64(mask), everyone, everyone[:0], reach, found)
            for leaf, rows, visitors in found:
                if len(rows) + len(visitors):
                    own = np.repeat([True, False], [len(rows), len(visitors)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), leaf, dtype=np.int32)), pa.array(own), pa.array(prints[np.concatenate((rows, visitors))])],
                        ["shard", "own", "fingerprint"],
                    )


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches, so that a leaf's few rows are not sent alone."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= 50_000:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def links(own: np.ndarray, others: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``max_distance`` of one in ``own``.

    Not every close pair is listed: a search from each unseen fingerprint
    compares what it reaches only with fingerprints not reached before, so a
    dense group of n gives n - 1 links.
    """
    everything = np.unique(np.concatenate((own, others)))
    busy = np.zeros(len(everything), dtype=bool)
    own = np.unique(own)
    for at in range(0, len(own), 256):
        near = np.bitwise_count(own[at : at + 256, None] ^ everything[None, :]) <= max_distance
        has = near.sum(axis=1) > 1
        busy |= near[has].any(axis=0)
    left, found = everything[busy], []
    while len(left):
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= max_distance
            if near.any():
                hits = left[near]
                found += [(here, x) for x in hits]
                queue += list(hits)
                left = left[~near]
    return found


def _shard_links(table: pa.Table, max_distance: int) -> pa.Table:
    prints = table.column("fingerprint").to_numpy().astype(np.int64).view(np.uint64)
    own = table.column("own").to_numpy().astype(bool)
    found = np.array(links(prints[own], prints[~own], max_distance), dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all pairs within ``max_distance`` bits.

    ``prints`` has a column ``fingerprint`` without repeats.  An outsized leaf
    is cut into pieces, and each task compares two pieces.
    """
    spark = prints.sparkSession
    parts = _parts(max_distance)
    reach = max_distance // len(parts)
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_ROWS).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    random, leaves = np.random.default_rng(HASH_SEED), []
    least = max(2.0, SHARD_ROWS * len(sample) / max(total, 1))
    trees = spark.sparkContext.broadcast(
        [_grow(np.unique((sample >> np.uint64(shift)) & np.uint64(mask)), least, random, leaves) for shift, mask in parts]
    )

    def place(batches):
        return _merged(_shards(batches, trees, parts, reach))

    shards = prints.select("fingerprint").mapInArrow(place, "shard int, own boolean, fingerprint long").checkpoint()
    pieces = (
        shards.groupBy("shard").count().where(F.col("count") > TASK_ROWS).select("shard", F.ceil(F.col("count") / TASK_ROWS).cast("int").alias("pieces"))
    )
    count = F.coalesce("pieces", F.lit(1))
    piece = F.pmod(F.xxhash64("fingerprint"), F.col("count")).cast("int")
    tasks = (
        shards.join(pieces, "shard", "left")
        .select("shard", "own", "fingerprint", count.alias("count"))
        .select("*", piece.alias("piece"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("other"))
        .select("shard", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"), "own", "fingerprint")
    )
    return tasks.groupBy("shard", "i", "j").applyInArrow(lambda t: _shard_links(t, max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row ``(doc_id, fingerprint, component_id)`` for each row of ``docs``:
    ``fingerprint`` is a signed long and ``component_id`` the smallest
    ``doc_id`` among all documents that links reach, the document included.
    Documents without words all have fingerprint 0 and are linked like any
    others.  Repeated rows come out repeated.  A null ``doc_id`` never names a
    group; a group of such rows alone has a null ``component_id``.
    """
    checkpoint_root(docs.sparkSession)
    found = document_fingerprints(docs, shingle_words).checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(prints, max_distance), "a", "b")
    members = groups.join(prints, groups.node == prints.fingerprint).select("fingerprint", "component", "first_id")
    heads = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(heads, "component").select("fingerprint", "component_id")
    single = prints.join(groups, prints.fingerprint == groups.node, "left_anti")
    named = linked.union(single.select("fingerprint", "first_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that name their group: one document of each, the smallest ``doc_id``.

    Keeps the columns of ``docs``.  Of rows that repeat a ``doc_id``, one with
    the group's text stays; rows without a ``doc_id`` stay only in a group that
    has no other, and then once.
    """
    groups = near_duplicates(docs, shingle_words, max_distance).select("doc_id", "component_id")
    extra = groups.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("repeated"))
    heads = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("head")).distinct()
    kept = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id")).join(heads, F.col("id").eqNullSafe(F.col("head")), "left_semi")
    marked = kept.join(extra, F.col("id").eqNullSafe(F.col("repeated")), "left")
    once = marked.where("repeated is not null or id is null").groupBy("id").agg(F.first("row").alias("row"))
    single = marked.where("repeated is null and id is not null")
    return single.select("row.*").union(once.select("row.*"))
