"""Mix sources to target weights by weighted fair queueing.

Documents of a source are shuffled by a hash of their id.  A document's virtual
finish time is the number of words its source has sent up to and including it,
divided by the source's target; a source that is to be repeated sends its
documents again in further passes.  The mix is the sequence of all copies by
finish time, cut where the total budget is reached, so at any point every
source has sent its share.

Running totals are taken in two steps, over blocks of documents and inside
each block, so that a source holding most rows is never sorted by one task.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text import word_count
from keelson.session import checkpoint_root

MOST_PASSES = 3


def source_targets(sizes: DataFrame, share: float = 1.0, most_passes: int = MOST_PASSES) -> DataFrame:
    """``(source, source_size, target)``: words that each source should give.

    Sources by code point, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and
    share ``share`` times all words.  A target stops at ``most_passes`` times
    the source's size; what is over is shared again by weight among the others
    until no target is above its limit.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = named.select("source", "source_size", ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"))
    # With sources by limit per weight, those before the water level are full;
    # the level is the largest that any split into full and open sources gives.
    limit = F.col("source_size") * most_passes
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onwards))
    target = F.least(limit.cast("double"), F.max("level").over(everyone) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _block(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def finish_times(docs: DataFrame, share: float = 1.0, most_passes: int = MOST_PASSES) -> tuple[DataFrame, float]:
    """Each document's place in its source, and the finish time at which the budget is reached.

    Rows that repeat in all of ``doc_id``, ``source`` and size share one place.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    bits = max(1, ceil(log2(max(2, sizes.count())) / 2))
    targets = source_targets(sizes, share, most_passes)
    keyed = sizes.withColumn("key", F.xxhash64("doc_id", "size")).withColumn("block", _block(F.col("key"), bits))
    blocks = keyed.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source", "block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("start"))
    starts = starts.select(F.col("source").alias("of_source"), F.col("block").alias("of_block"), "start")
    starts = starts.join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")
    inside = Window.partitionBy("source", "block").orderBy("key")  # rows with the same key share one total
    placed = (
        keyed.withColumn("within", F.sum("size").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
        .select("doc_id", "source", "size", "key", "source_size", "target", (F.col("start") + F.col("within")).alias("sent"))
        .checkpoint()
    )
    return placed, _cut(placed, share, most_passes, bits)


def _finish(copy: Column) -> Column:
    """Virtual finish time of a document's copy in pass ``copy`` (0 first)."""
    return (copy * F.col("source_size") + F.col("sent")) / F.nullif(F.col("target"), F.lit(0.0))


def _cut(placed: DataFrame, share: float, most_passes: int, bits: int) -> float:
    """Latest finish time whose copies still fit the budget."""
    budget = share * (placed.agg(F.sum("size")).first()[0] or 0)
    copies = (
        placed.where("size > 0 and target > 0")
        .select("key", "size", F.explode(F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), _finish)).alias("finish"))
        .withColumn("slot", F.floor(F.col("finish") * (1 << bits)))
    )
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = copies.groupBy("slot").agg(F.sum("size").alias("words")).withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    last = slots.where(F.col("start") <= budget).orderBy(F.desc("slot")).first()
    if last is None:
        return 0.0
    running = F.sum("size").over(Window.orderBy("finish")) + last.start
    fits = copies.where(F.col("slot") == last.slot).withColumn("total", running).where(F.col("total") <= budget)
    return fits.agg(F.max("finish")).first()[0] or last.slot / (1 << bits)


def mix_shares(docs: DataFrame, share: float = 1.0, most_passes: int = MOST_PASSES) -> DataFrame:
    """How much of every document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words its source should give), ``copies`` (times the document
    is taken, ``most_passes`` at most) and ``taken`` (words, repeats counted).
    A null source is a source of its own; a document without words is taken
    zero times.  The result does not depend on row order or partitions.
    """
    placed, cut = finish_times(docs, share, most_passes)
    copies = sum(F.when(_finish(F.lit(i)) <= cut, 1).otherwise(0) for i in range(most_passes))
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def mix(docs: DataFrame, share: float = 1.0, most_passes: int = MOST_PASSES) -> DataFrame:
    """The mixed corpus: rows of ``docs``, once per copy, range-sorted by finish time.

    Keeps the columns of ``docs``.
    """
    placed, cut = finish_times(docs, share, most_passes)
    times = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), _finish), lambda x: x <= cut)
    taken = (
        placed.where("size > 0")
        .select(F.col("doc_id").alias("id"), F.col("source").alias("of"), F.col("size").alias("words"), times.alias("times"))
        .where(F.size("times") > 0)
        .distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words"))
    copies = rows.join(taken, same).select("row", F.explode("times").alias("finish"))
    return copies.repartitionByRange("finish").sortWithinPartitions("finish").select("row.*")
