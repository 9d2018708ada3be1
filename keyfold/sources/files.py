"""Small file-system queries through the Hadoop client Spark already carries.

They touch metadata only (existence, folder listing), never table data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString())


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file so that readers see either nothing or the whole file.

    The text goes to a hidden temporary name in the same folder (Spark's file
    readers skip names starting with '.'), which is then renamed into place.
    An existing file at ``path`` is never replaced.
    """
    import uuid
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    parent = target.getParent()
    fs.mkdirs(parent)
    temp = jvm.org.apache.hadoop.fs.Path(parent, f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(temp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(temp, target):
        raise OSError(f"could not move {temp} to {path}")


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def folder_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Name and bytes of everything directly in the folder ``path``; a missing folder has nothing."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return {}
    return {s.getPath().getName(): fs.getContentSummary(s.getPath()).getLength() if s.isDirectory() else s.getLen()
            for s in fs.listStatus(jpath)}


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder.  Only for paths that the caller itself made in this run."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
