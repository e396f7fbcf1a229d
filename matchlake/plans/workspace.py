"""Where jobs keep the lake folders they write.

A job that writes (landing, publishing, the streams) needs a folder every
executor can reach. The cluster names one in ``spark.checkpoint.dir``; jobs
take a fresh sub-folder of it per run, so concurrent runs never share state.
Only a local session without that setting gets a private temporary folder,
which is then registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a temporary one only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors can reach")
    root = tempfile.mkdtemp(prefix="matchlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/matchlake/{job}-{uuid.uuid4().hex[:12]}"


def table_name(job: str) -> str:
    """A catalog table name unique to one run of ``job``."""
    return f"{job}_{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the writes inside go as soon as each write is done, not when the driver next frees memory."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
