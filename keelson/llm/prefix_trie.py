"""Trie of the openings that conversations share, with subtree totals by parallel tree contraction.

A node is a distinct sequence of first turns.  Subtree totals come from contracting
the trie in join rounds: leaves are raked into their parents, and in chains of
nodes with one child every other node is cut out, its sum moving to the child's way
up.  A trie of n nodes is gone after about log n rounds, however deep it is.  The
rounds are then undone from the last to the first, which gives every node's total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm import scan
from keelson.llm.text import word_count
from keelson.session import scratch_dir

ROOT = bytes(16)
_CHUNK = 1_024  # conversation ids written out together


@dataclass(frozen=True)
class Trie:
    """``nodes``: node, parent, depth, conv_id (smallest member), parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens.  ``ends``: each conversation's last node, as (node, conv_id)."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, words)`` of every turn; a node's name is a 128-bit sum of its turns' hashes by place."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), word_count(text).alias("words"))
    placed = scan.running_sums(scan.in_order(hashed.withColumn("one", F.lit(1).cast("long")), "conv_id", "turn", "a", "b"), "conv_id", {"depth": "one"})
    salted = placed.select("conv_id", "depth", "words", F.xxhash64("a", "depth").alias("a"), F.xxhash64("b", "depth").alias("b"))
    summed = scan.running_sums(salted, "conv_id", {"sum_a": "a", "sum_b": "b"}, before="before_")

    def name(a: Column, b: Column) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (a, b))))

    node, parent = (name(F.col(f"{p}sum_a"), F.col(f"{p}sum_b")) for p in ("", "before_"))
    return summed.select("conv_id", "depth", node.alias("node"), parent.alias("parent"), "words")


def _evenness(depth: Column) -> Column:
    """Orders the nodes of a path by how often 2 divides their depth: of an unbroken path, every other node is lowest."""
    return F.struct(F.when(depth == 0, 64).otherwise(F.bit_count(depth.bitwiseAND(-depth) - 1)), depth)


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the shared folder: a new plan, without what the optimizer infers from round to round."""
    folder = scratch_dir(rows.sparkSession, "prefix-trie")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)`` with each value summed over the node's subtree.

    ``nodes`` has ``node``, ``parent`` (null for the root), ``depth``, ``n_children``
    and the long columns ``values``.
    """
    own, way = F.struct(*values), F.struct(*(F.lit(0).cast("long").alias(v) for v in values))
    # ``own`` is what the node has gathered, ``way`` what is added between it and its parent.
    left = nodes.select("node", "parent", "depth", (F.col("depth") - 1).alias("above"), F.col("n_children").alias("open"), own.alias("own"), way.alias("way"))

    def plus(*parts: str) -> Column:
        return F.struct(*(sum((F.coalesce(F.col(f"{p}.{v}"), F.lit(0)) for p in parts), F.lit(0)).cast("long").alias(v) for v in values))

    rounds = []
    while True:
        leaf = F.col("open") == 0
        gathered = left.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.struct(*(F.sum(F.when(leaf, F.col(f"own.{v}") + F.col(f"way.{v}"))).alias(v) for v in values)).alias("raked"),
            F.count_if(leaf).alias("n_raked"),
            F.min(F.when(~leaf, F.struct("node", "depth", "way"))).alias("child"),
        )
        state = left.join(gathered, "node", "left").withColumn("own", plus("own", "raked"))
        state = state.withColumn("still_open", F.col("open") - F.coalesce("n_raked", F.lit(0)))
        lowest = (_evenness(F.col("depth")) < _evenness(F.col("child.depth"))) & (_evenness(F.col("depth")) < _evenness(F.col("above")))
        cut = F.col("parent").isNotNull() & (F.col("still_open") == 1) & (F.col("open") > 0) & lowest
        rounds.append(_written(state.withColumn("fate", F.when(leaf, "raked").when(F.coalesce(cut, F.lit(False)), "cut").otherwise("stays"))))
        state = rounds[-1]
        stays = state.where("fate = 'stays'").drop("raked", "n_raked", "child", "fate", "open").withColumnRenamed("still_open", "open")
        if stays.isEmpty():
            break
        moved = state.where("fate = 'cut'").select(F.col("child.node").alias("node"), F.col("parent").alias("to"), F.col("above").alias("to_depth"), plus("own", "way").alias("passed"))
        left = stays.join(moved, "node", "left").select(
            "node", F.coalesce("to", "parent").alias("parent"), "depth", F.coalesce("to_depth", "above").alias("above"), "open", "own", plus("way", "passed").alias("way")
        )
    known = None
    for state in reversed(rounds):
        found = state.where("fate = 'raked'").select("node", F.col("own").alias("total"))
        if known is not None:
            below = known.select(F.col("node").alias("below"), F.col("total").alias("rest"))
            undone = state.where("fate = 'cut'").join(below, F.col("child.node") == F.col("below"))
            found = found.unionByName(undone.withColumn("way", F.col("child.way")).select("node", plus("own", "rest", "way").alias("total")))
        found = _written(found)
        known = found if known is None else known.unionByName(found)
    return known.select("node", "total.*")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations' openings.

    ``turns`` has ``conv_id`` (a whole number; rows without one are left out),
    ``turn``, ``role`` and ``text``.  A conversation's turns follow each other by
    ``turn``, null first; equal numbers follow in a fixed order of their content,
    and repeated rows are turns of their own.  A null role or text is an empty one.
    ``conversations`` may name, in ``conv_id``, conversations without turns: they
    end at the root.  Without any conversation the trie is empty.  ``saved_tokens``
    counts the words that need no second pass when openings are computed once.
    """
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    prefixes = _written(_prefixes(turns))
    every = turns.select("conv_id")
    if conversations is not None:
        every = every.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = every.distinct().join(last, "conv_id", "left").select(F.coalesce("node", F.lit(ROOT)).alias("node"), "conv_id")
    ends = _written(ends)
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    shared = prefixes.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words")
    )
    nodes = shared.unionByName(root)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words"))
    nodes = _written(nodes)
    totals = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.drop("n_leaves", "saved_tokens", "words").join(totals, "node").join(above, "parent", "left")
    return Trie(whole, ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the ids of the conversations that end at a node, in order, with commas between.

    Ids are written out in short runs, and a task hashes one run after the other.
    """
    runs = ends.groupBy("node", F.floor(F.col("conv_id") / _CHUNK).alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name != node:
                    done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _rows(done)
        yield _rows([(node, state.hexdigest())])

    def _rows(found: list) -> pa.RecordBatch:
        found = [x for x in found if x[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())], ["node", "ends_sha256"])

    return runs.repartition("node").sortWithinPartitions("node", "run").mapInArrow(digest, "node binary, ends_sha256 string")
