"""Session helpers: shared scratch locations and checkpointing.

Jobs that need a place for intermediate tables, checkpoints or stream
progress take it from the session's ``spark.checkpoint.dir``, which on a
cluster names a shared folder every executor can reach.  Only when the
session runs in local mode and the setting is missing is a private folder
created, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources.files import remove

_open_scopes: list[list[str]] = []
_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating a local one if allowed."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    root = tempfile.mkdtemp(prefix="keyfold-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared checkpoint root."""
    path = f"{checkpoint_root(spark)}/keyfold-runs/{job}-{uuid.uuid4().hex}"
    for made in _open_scopes:
        made.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders made within the ``with`` block when it ends.

    Store what is still needed elsewhere before that: tables that jobs return may lie in these folders.
    """
    made: list[str] = []
    _open_scopes.append(made)
    try:
        yield
    finally:
        _open_scopes[:] = [other for other in _open_scopes if other is not made]
        for path in made:
            remove(spark, path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint, so later plans start from stored data."""
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Unlike a checkpoint, the planner knows the size of what it reads here, and
    joins it by broadcast when that is small.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python workers import this package, once per application.

    Only jobs that run Python on the executors need it.  The package's sources
    go out with Spark's own file distribution.
    """
    context = spark.sparkContext
    if getattr(context, "_keyfold_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="keyfold-package-"), "keyfold-package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as target:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    target.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    context._keyfold_shipped = True
