"""Exact top-k inner products by dual-tree search over cover trees.

Queries and data are dealt out in blocks.  For each pair of blocks a task builds
a cover tree over either side and walks both together.  For a group of queries
around ``q`` with covering radius ``r`` and a data node around ``x`` with radius
``s`` no inner product is above ``q.x + |q| s + |x| r + r s``; the pair of nodes is
dropped if that is below the worst k-th score in the group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import ship_package

SCALE = 1024
_BLOCK = 4_096  # vectors of one side in a task, on average
_LEAF = 64


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, v)`` with every component x as ``floor(scale * x)``; incomplete vectors are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad).select("vec_id", whole.alias("v"))


class Node:
    """Rows of a cover tree's node: a centre, the radius that covers them, and smaller nodes."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.centre, self.children = rows, points[rows[0]], []
        distance = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius = float(distance.max())
        if len(rows) <= _LEAF or not self.radius:
            return
        left = rows
        while len(left):
            near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= self.radius / 2
            if near.sum() < 2 and len(self.children) > 32:  # spread out: no small node would cover much
                self.children += [Node(points, part) for part in np.array_split(left, -(-len(left) // _LEAF))]
                break
            self.children.append(Node(points, left[near]))
            left = left[~near]


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query id, id, score)`` of every query's k best rows, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    data, ids = data[order].astype(np.float64), ids[order]
    queries = queries.astype(np.float64)  # inner products of whole numbers stay exact below 2**53
    best = [(np.empty(0), np.empty(0, dtype=np.int64))] * len(queries)
    worst = np.full(len(queries), -np.inf)
    stack = [(Node(queries, np.arange(len(queries))), Node(data, np.arange(len(data))))]
    while stack:
        group, node = stack.pop()
        reach = np.linalg.norm(group.centre) * node.radius + np.linalg.norm(node.centre) * group.radius + group.radius * node.radius
        slack = 1e-12 * (np.linalg.norm(group.centre) * np.linalg.norm(node.centre) + reach) + 1e-6  # for rounding
        if group.centre @ node.centre + reach + slack < worst[group.rows].min():
            continue
        if group.children or node.children:
            if group.children and (not node.children or group.radius > node.radius):
                stack += [(part, node) for part in group.children]
            else:
                parts = sorted(node.children, key=lambda part: group.centre @ part.centre)
                stack += [(group, part) for part in parts]
            continue
        scores = queries[group.rows] @ data[node.rows].T
        for row, found in zip(group.rows, scores):
            good = (found >= worst[row]) & (ids[node.rows] != query_ids[row])
            if good.any():
                values = np.concatenate((best[row][0], found[good]))
                names = np.concatenate((best[row][1], ids[node.rows][good]))
                top = np.lexsort((names, -values))[:k]
                best[row] = values[top], names[top]
                if len(top) == k:
                    worst[row] = values[top[-1]]
    return [(int(q), int(i), int(s)) for q, (values, names) in zip(query_ids, best) for s, i in zip(values, names)]


def _task(table: pa.Table, k: int) -> pa.Table:
    asks = table.column("asks").to_numpy().astype(bool)
    ids = table.column("vec_id").to_numpy()
    flat = table.column("v").combine_chunks().flatten().to_numpy()
    vectors = flat.reshape(len(ids), -1)
    found = search(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k) if asks.any() and not asks.all() and vectors.shape[1] else []
    query, row, score = (np.array(x, dtype=np.int64) for x in zip(*found)) if found else [np.empty(0, dtype=np.int64)] * 3
    return pa.table({"query_id": query, "vec_id": row, "score": score})


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's ``k`` rows with the highest integer inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds
    are queries, and every row but the query's own is a candidate.  Returns
    ``(query_id, rank, vec_id, score)``, ties to the smaller ``vec_id``.  A row
    that repeats counts once.  Only vectors of equal length are compared.
    """
    ship_package(vectors.sparkSession)
    whole = whole_vectors(vectors).dropDuplicates(["vec_id", "v"]).withColumn("asks", is_query).checkpoint()
    size = whole.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    blocks, groups = size.n // _BLOCK + 1, size.asking // _BLOCK + 1
    key = F.xxhash64("vec_id")
    data = whole.select("vec_id", "v", F.lit(False).alias("asks"), F.pmod(key, F.lit(blocks)).cast("int").alias("block"), _each(groups).alias("group"))
    asking = whole.where("asks").select("vec_id", "v", "asks", _each(blocks).alias("block"), F.pmod(key, F.lit(groups)).cast("int").alias("group"))
    tasks = data.unionByName(asking).withColumn("length", F.size("v"))
    found = tasks.groupBy("length", "block", "group").applyInArrow(lambda t: _task(t, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
