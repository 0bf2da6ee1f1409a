"""Session helpers: a tuned local session and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "keelson") -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session, a path or URI.

    On a cluster ``spark.checkpoint.dir`` names a folder that the driver and
    every executor can reach.  A local session without that setting gets a
    private folder; a cluster session without it is an error, because
    executors could not read what others wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffle files of each query as soon as the query ends.

    For results that are written and read again: otherwise the files of all
    earlier steps stay on disk until the driver happens to collect its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Zips the package once per session on the driver's own disk; ``addPyFile``
    sends the archive to the executors.  Harmless when the package is already
    installed there.
    """
    import zipfile

    import keelson

    if spark.conf.get("keelson.shipped", "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(keelson.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="keelson-pyfiles-"), "keelson.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("keelson.shipped", "true")
