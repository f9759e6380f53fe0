"""Where jobs write the tables, lakes and checkpoints they produce.

Every job writes below the shared folder the cluster names in
``spark.checkpoint.dir``, so output and streaming checkpoints survive the loss
of any executor. Each run takes a fresh subfolder of its own; nothing is deleted
but what the same run stored for a step. Only a local session without that setting gets a private folder,
which is then also registered as its checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

# Private folders of local sessions that name no shared folder, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session, from ``spark.checkpoint.dir``.

    A local session without the setting gets one private folder for its
    lifetime, also registered as its checkpoint directory (the setting itself
    cannot change while the session runs). A cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="taxilake-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd-checkpoints"))
    return _LOCAL_ROOTS[app]


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return f"{shared_root(spark)}/taxilake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_session_defaults(spark: SparkSession) -> None:
    """Settings the jobs rely on: adaptive execution; nothing zone-dependent is assumed."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark splits the code that it generates for rows of many columns.

    The JVM never compiles methods of over 8,000 bytes, so checking and casting some
    twenty columns in one method is interpreted and takes several times as long.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total stored size of the files under ``paths``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(conf).getContentSummary(path).getLength()
    return total


def bucket_count(spark: SparkSession, nbytes: int, bucket_bytes: int = 128 << 20) -> int:
    """Buckets for a table of about ``nbytes``: one per ``bucket_bytes``, and at
    least the session's parallelism (so a small table still uses every core)."""
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(width, spark.sparkContext.defaultParallelism), -(-nbytes // bucket_bytes))
