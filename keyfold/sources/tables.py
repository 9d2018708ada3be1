"""Readers for the raw tables, batch and streaming, under declared schemas.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Batch reads go through
``spark.read.schema(...)``, so Catalyst pushes filters and column pruning into
the scan; stream reads watch the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources.files import is_directory
from keyfold.sources.schemas import TABLES


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table of ``source_dir`` under its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(source_dir, table))


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read one raw table as a file stream under its declared schema.

    A table stored as a folder of part files is watched as that folder, so
    new part files arrive as new micro-batches; a table stored as one file is
    picked out of ``source_dir`` by name.
    """
    reader = spark.readStream.schema(TABLES[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(source_dir, table)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)
