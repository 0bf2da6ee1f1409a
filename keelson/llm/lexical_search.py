"""Ranked lexical search over a length-stratified index.

A term is a run of ASCII letters, ASCII digits and characters beyond ASCII, with
A-Z in lower case.  A query's score for a document sums, over the query's distinct
terms, ``w * ((10**9 * tf) div (1000 * tf + 8 * m))``: ``tf`` is how often the term
occurs in the document, ``w = floor(1000 * ln((2N + 2) / (2 df + 1)))`` its rarity
over all documents, and ``m`` the document's length normaliser.

Documents of equal ``m`` form a stratum.  Within one, an impact depends on ``tf``
alone, so it is computed once for each ``tf``, and the highest ``tf`` of every term
bounds all scores.  Strata are visited from the highest bound down, and only for
the queries whose k-th best score they can still reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import scratch_dir, ship_package

# Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
_GROUP = 256  # queries scored together
_ENTRIES = 20_000  # postings scored together
_QUERY_TERMS = 500_000  # pairs of query and term sent to the tasks at once


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order, with repeats."""
    return text.translate(_PLAIN).split()


def _texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _query_terms(queries: DataFrame) -> DataFrame:
    """Distinct ``(item_id, term)``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, t.decode()) for i, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1))) for t in dict.fromkeys(terms(text))]
            names, words = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.schema.field(0).type), pa.array(words, pa.string())], ["item_id", "term"])

    kind = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term string").distinct()


def _postings(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``(doc_id, n, terms, tfs)``: each text's number of terms, and those in ``vocabulary`` by position with their counts."""
    known = {word.encode(): at for at, word in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, often, ends = [], [], [], [0]
            for text in _texts(batch.column(1)):
                words = terms(text)
                at, tf = np.unique(np.array([known[w] for w in words if w in known], dtype=np.int32), return_counts=True)
                sizes.append(len(words))
                found.append(at)
                often.append(tf.astype(np.int32))
                ends.append(ends[-1] + len(at))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(x) if x else np.empty(0, np.int32)) for x in (found, often)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>")


class _Queries:
    """A group of queries with a dense table of term weights, and the k best documents of each so far."""

    def __init__(self, names: np.ndarray, query: np.ndarray, term: np.ndarray, weight: np.ndarray, n_terms: int, k: int):
        self.names, self.k = names, k
        used, column = np.unique(term, return_inverse=True)
        self.place = np.full(n_terms, -1, dtype=np.int32)  # of a term in ``weights``
        self.place[used] = np.arange(len(used))
        self.weights = np.zeros((len(used), len(names)))  # products and sums of whole numbers stay exact below 2**53
        self.weights[column, query] = weight
        self.best = [(np.empty(0), np.empty(0, dtype=np.int64))] * len(names)
        self.worst = np.zeros(len(names))

    def visit(self, strata: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> None:
        bounded = []
        for m, ids, row, term, tf in strata:
            place = self.place[term]
            row, place, tf = row[place >= 0], place[place >= 0], tf[place >= 0]
            counts, which = np.unique(tf, return_inverse=True)
            impact = (10**9 * counts // (1000 * counts + 8 * m)).astype(float)[which]
            highest = np.zeros(len(self.weights))
            np.maximum.at(highest, place, impact)
            bounded.append((highest @ self.weights, ids, row, place, impact))
        for bound, ids, row, place, impact in sorted(bounded, key=lambda x: -x[0].max(initial=0)):
            asking = np.flatnonzero((bound >= self.worst) & (bound > 0))
            if len(asking):
                weights = self.weights if len(asking) == len(self.worst) else self.weights[:, asking]
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                self._keep(asking, ids[row[starts]], np.add.reduceat(weights[place] * impact[:, None], starts, axis=0))

    def _keep(self, asking: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.worst[asking]) & (scores > 0)
        for column in np.flatnonzero(good.any(axis=0)):
            query, rows = asking[column], good[:, column]
            values = np.concatenate((self.best[query][0], scores[rows, column]))
            names = np.concatenate((self.best[query][1], ids[rows]))
            top = np.lexsort((names, -values))[: self.k]
            self.best[query] = values[top], names[top]
            if len(top) == self.k:
                self.worst[query] = values[top[-1]]


def _strata(batch: pa.RecordBatch) -> Iterator[list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
    """The batch's documents by equal ``m``, in lists of about ``_ENTRIES`` postings; a large stratum comes in parts."""
    m, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    term, tf = (batch.column(i).flatten().to_numpy() for i in (2, 3))
    sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    part = (ends - 1) // _ENTRIES
    cuts = np.flatnonzero(np.diff(m) | np.diff(part)) + 1
    found: list = []
    for start, stop in zip([0, *cuts], [*cuts, len(m)]):
        if found and part[start] != found[0][0]:
            yield [x for _, x in found]
            found = []
        entries = slice(ends[start] - sizes[start], ends[stop - 1])
        row = np.repeat(np.arange(stop - start), sizes[start:stop])
        found.append((part[start], (int(m[start]), ids[start:stop], row, term[entries], tf[entries].astype(np.int64))))
    if found:
        yield [x for _, x in found]


def _search_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    pairs = asked.toPandas()
    names, query = np.unique(pairs["item_id"].to_numpy(), return_inverse=True)
    vocabulary, term = np.unique(pairs["term"].to_numpy().astype(str), return_inverse=True)
    folder = scratch_dir(spark, "lexical-index")
    _postings(docs, vocabulary.tolist()).write.parquet(folder)
    index = spark.read.parquet(folder)
    total = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    often = np.array([held.get(at, 0) for at in range(len(vocabulary))], dtype=float)
    weight = np.floor(1000 * np.log((2 * total.docs + 2) / (2 * often + 1)))[term]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = []
        for start in range(0, len(names), _GROUP):
            here = (query >= start) & (query < start + _GROUP)
            groups.append(_Queries(names[start : start + _GROUP], query[here] - start, term[here], weight[here], len(vocabulary), k))
        for batch in batches:
            for strata in _strata(batch):
                for group in groups:
                    group.visit(strata)
        rows = [(name, i, int(s)) for group in groups for name, (scores, ids) in zip(group.names.tolist(), group.best) for s, i in zip(scores, ids)]
        item, doc, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], ["item_id", "doc_id", "score"])

    normaliser = F.expr(f"10 + (90 * n * {total.docs}L) div {max(1, total.terms)}L").alias("m")
    strata = index.where(F.size("terms") > 0).select(normaliser, "doc_id", "terms", "tfs")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = strata.repartitionByRange(parts, "m", F.xxhash64("doc_id")).sortWithinPartitions("m")
    return dealt.mapInArrow(best, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` best documents as ``(item_id, rank, doc_id, score)``, equal scores by ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; ids
    are whole numbers, and rows without one are left out.  A null or empty text has
    no terms, so it neither finds nor is found.  Queries that share an id are one
    query with the terms of all.  Every row of ``docs`` counts, repeated ones too.
    Queries are dealt out in blocks of about ``_QUERY_TERMS`` terms, and each
    block's index of the documents is written to the session's shared folder.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id is not null")
    asked = _query_terms(queries.where("item_id is not null").select(F.col("item_id").cast("long"), "text")).checkpoint()
    blocks = asked.count() // _QUERY_TERMS + 1
    found = None
    for block in range(blocks):
        part = _search_block(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k)
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
