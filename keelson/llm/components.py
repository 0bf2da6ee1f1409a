"""Connected components of an undirected graph, as DataFrame joins.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") turn any graph into stars around each
component's smallest node.  A step emits at most two rows per edge, and sums
over a hub's edges are combined before the shuffle, so a node with very many
neighbours costs no more than the same edges spread out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import scratch_dir, short_lived_shuffles

Marks = Callable[[Column, Column], Column]


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(least, "a")
    if large:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that an edge joins to another one.

    ``component`` is the smallest node that can be reached.  Loops, repeated
    edges and edges with a null end are ignored; without edges the result is
    empty.  Each pass is checkpointed to the session's shared folder, so lost
    executors do not restart the search.
    """
    stars = (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a > b")
        .distinct()
    )
    with short_lived_shuffles(edges.sparkSession):
        stars = stars.checkpoint()
        state = None
        while True:
            found = stars.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
            if (found.n, found.h) == state or not found.n:
                break
            state = (found.n, found.h)
            stars = _stars(_stars(stars, large=True), large=False).checkpoint()
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder of the session's shared one and read back; their shuffle files go."""
    folder = scratch_dir(rows.sparkSession, "rows")
    with short_lived_shuffles(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def bucket_components(members: DataFrame, texts: DataFrame, alike: Column, near: Marks | None = None, once: Column | None = None) -> DataFrame:
    """``(node, component)`` as though all pairs that share a bucket had been compared.

    ``members`` has ``key`` (the bucket) and ``node``; ``texts`` has ``node`` and
    what the condition ``alike`` compares, as the structs ``left`` and
    ``right``.  Rows of either may repeat.  With a column ``mark`` in
    ``members``, the cheap condition ``near(mark, other mark)`` rules pairs out
    before their texts are fetched.  ``once``, on the columns ``key``, ``mark``
    and ``other_mark``, may leave a pair to a single one of the buckets it shares.

    First each member meets the bucket's first and last node only.  That joins
    most of a large group of copies, and pairs inside one component need no
    further look.  Then the members outside a bucket's largest component meet
    the members of all its other components, so no link is lost.
    """

    def links(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct())
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        known = texts.join(wanted, "node", "left_semi").distinct().select("node", F.struct("*").alias("text"))
        both = pairs.join(known.toDF("a", "left"), "a").join(known.toDF("b", "right"), "b")
        return both.where(alike).select("a", "b")

    near = near or (lambda mark, other: F.lit(True))
    mark = F.col("mark") if "mark" in members.columns else F.lit(0)
    members = members.select("key", "node", mark.alias("mark"))
    marks = [F.min_by("mark", "node").alias("first_mark"), F.max_by("mark", "node").alias("last_mark")]
    ends = members.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"), *marks).where("first < last")
    close = [F.when(near(F.col("mark"), F.col(f"{end}_mark")), F.col(end)).alias(end) for end in ("first", "last")]
    shared = saved(members.join(ends, "key").select("key", "node", "mark", *close))
    met = shared.select("node", F.explode(F.array("first", "last")).alias("other")).where("node != other")
    stars = saved(connected_components(links(met), "a", "b"))

    grouped = shared.join(stars, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"), "mark")
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    split = saved(grouped.join(mixed, "key", "left_semi").distinct())
    sizes = split.groupBy("key", "group").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("key").agg(F.max_by("group", "size").alias("largest"))
    split = split.join(largest, "key")
    apart = split.where("group != largest").select("key", "node", "group", "mark")
    others = split.select("key", F.col("node").alias("other"), F.col("group").alias("other_group"), F.col("mark").alias("other_mark"), "largest")
    across = apart.join(others, "key").where("group != other_group and (other_group = largest or node > other)")
    across = across.where(near(F.col("mark"), F.col("other_mark")) & (F.lit(True) if once is None else once))
    return connected_components(links(across).union(stars.select("node", "component")), "a", "b")
