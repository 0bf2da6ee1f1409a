"""Link messages by what they quote and build reply-ordered conversations.

Lines that begin with ``>`` are quotes; the number of marks is the quote level.
What a message shows at each level is normalised and hashed by line and, over
line breaks, by sentence, so that a quote wrapped anew still matches.  A message
replies to the latest one that it quotes at its lowest level.  Replies that
follow from one message form a thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.components import saved
from keelson.llm.text import SPACES

_MARKS = r"^[\x20\t]*((?:>[\x20\t]*)*)"
_SENTENCE_END = r"(?<=[.!?…。])\x20"


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, _MARKS, 1)
    return F.length(marks) - F.length(F.translate(marks, ">", ""))


def _plain(line: Column) -> Column:
    """A line without quote marks, case and runs of white space."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), SPACES, " ")))


def _passages(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, level, passage)``: hashes of the lines and sentences that a message shows at each quote level."""
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(_level(x).alias("level"), _plain(x).alias("plain")))
    shown = messages.select("conv_id", "turn", F.filter(lines, lambda x: x.plain != "").alias("shown"))
    by_level = shown.select("conv_id", "turn", "shown", F.explode(F.array_distinct(F.col("shown.level"))).alias("level"))
    own = by_level.select("conv_id", "turn", "level", F.transform(F.filter("shown", lambda x: x.level == F.col("level")), lambda x: x.plain).alias("own"))
    told = F.array_union("own", F.split(F.array_join("own", " "), _SENTENCE_END))
    return own.select("conv_id", "turn", "level", F.explode(told).alias("passage")).withColumn("passage", F.xxhash64("passage"))


def _parents(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, reply_to)`` of every message that quotes an earlier one.

    A quote of level n is sought in what earlier messages show one level lower, and then in their own words.
    """
    level = F.col("level")
    shows = F.struct((level + 1).alias("step"), F.lit(None).cast("int").alias("asked"))
    asks = [F.when(level > least, F.struct(step.alias("step"), level.alias("asked"))) for least, step in ((0, level), (1, F.lit(1)))]
    seen = _passages(messages).select("conv_id", "turn", "passage", F.explode(F.array_compact(F.array(shows, *asks))).alias("at")).select("*", "at.*")
    before = Window.partitionBy("conv_id", "passage", "step").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = seen.withColumn("source", F.max(F.when(F.col("asked").isNull(), F.col("turn"))).over(before)).where("asked is not null and source is not null")
    return found.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("asked"), "step", "source")).alias("best")).select("conv_id", "turn", F.col("best.source").alias("reply_to"))


def _threads(parents: DataFrame) -> DataFrame:
    """``parents`` with ``thread``, the turn that all replies of a chain go back to, and ``depth``, the replies since.

    Every pass doubles the number of replies that are followed.
    """
    chains = saved(parents.select("*", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")))
    while True:
        above = chains.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("top"), F.col("depth").alias("more"))
        joined = chains.join(above, ["conv_id", "thread"], "left")
        if joined.where("top is not null").isEmpty():
            return chains
        further = F.col("depth") + F.coalesce("more", F.lit(0))
        chains = saved(joined.select("conv_id", "turn", "reply_to", F.coalesce("top", "thread").alias("thread"), further.alias("depth")))


def link_replies(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, what each replies to, and its place in a thread.

    ``messages`` has ``conv_id``, ``turn`` (a whole number), ``role`` and
    ``text``; other columns are ignored.  Returns ``conv_id``, ``turn``,
    ``role``, ``content`` (the text without quoted lines), ``reply_to`` (the
    turn it answers; null if it quotes nothing that an earlier turn shows),
    ``quote_level`` (the deepest quote; 0 without one), ``thread`` (the turn
    that its chain of replies began with, its own without one) and ``depth``
    (replies since then).  A reply's turn is always later than the turn it
    answers, so rows in the order of ``conv_id``, ``thread`` and ``turn`` read
    as conversations.  A null text stays null; rows that repeat come out repeated.
    """
    lines = F.split("text", "\n")
    own = F.array_join(F.filter(lines, lambda x: _level(x) == 0), "\n")
    deepest = F.coalesce(F.array_max(F.transform(lines, _level)), F.lit(0))
    chains = _threads(_parents(messages)).withColumnsRenamed({"conv_id": "of_conv", "turn": "of_turn"})
    shown = messages.select("conv_id", "turn", "role", own.alias("content"), deepest.alias("quote_level"))
    return shown.join(chains, (F.col("conv_id") == F.col("of_conv")) & (F.col("turn") == F.col("of_turn")), "left").select(
        "conv_id", "turn", "role", "content", "reply_to", "quote_level", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth")
    )
