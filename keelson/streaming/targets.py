"""Versioned result tables written from ``foreachBatch``.

Each micro-batch writes a complete new version ``v=<batch id>`` of the
target, derived from the newest version *before* that batch.  A replayed
batch (after a failure between the write and the checkpoint commit)
therefore rewrites the same version from the same input: the sink is
idempotent and, with the query's checkpoint, exactly-once.  Readers take
the newest committed version.  Paths go through the Hadoop FileSystem API,
so shared cluster storage works as well as a local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, root: str):
    """Committed version numbers under ``root``, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, v: int) -> str:
    return f"{root}/v={v:012d}"


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, vs[-1]))


def replace_version(root: str, schema: str):
    """A ``foreachBatch`` function writing each batch's full result as a new version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(root, batch_id))

    return write


def merge_version(root: str, schema: str, keys, rank=None):
    """A ``foreachBatch`` function upserting a batch of keyed rows into the target.

    With ``rank`` (a function giving a Column to maximise) the stored and
    arriving rows of a key compete and the highest rank stays; without it an
    arriving row always replaces the stored one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_latest(spark, root, schema, before=batch_id)
        cols = [c.strip().split(" ")[0] for c in schema.split(",")]
        incoming = batch.select(*cols)
        if rank is None:
            merged = current.join(incoming.select(*keys), list(keys), "left_anti").unionByName(incoming)
        else:
            others = [c for c in cols if c not in keys]
            best = F.max(F.struct(rank().alias("__rank"), *[F.col(c) for c in others])).alias("__best")
            merged = (
                current.unionByName(incoming)
                .groupBy(*keys)
                .agg(best)
                .select(*keys, *[F.col(f"__best.{c}").alias(c) for c in others])
            )
        merged.select(*cols).write.mode("overwrite").parquet(version_path(root, batch_id))

    return write
