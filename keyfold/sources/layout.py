"""Shaping rows before a partitioned write.

A partitioned write opens one file per (task, partition) pair.  Left alone,
rows of every partition sit in every task, so the file count is tasks times
partitions.  ``by_partition`` asks adaptive execution to rebalance the rows
on the partition columns first: each partition's rows land in one task, and
a partition larger than the advisory size is split across several tasks, so
files stay few and reasonably sized at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_partition(df: DataFrame, columns: Sequence[str], spread_by: Sequence[str] = ()) -> DataFrame:
    """``df`` rebalanced on ``columns`` ahead of a write partitioned by them.

    With ``spread_by``, each task gets a range of ``columns`` and ``spread_by``
    together.  A large partition is then split only between different values of
    them, so equal rows meet in one task and finding repeats needs no further shuffle.
    """
    if spread_by:
        return df.repartitionByRange(*columns, *spread_by)
    return df.hint("rebalance", *columns) if columns else df


def clustered(df: DataFrame, partition_by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """``df`` rebalanced on ``partition_by`` and sorted within tasks by partition, then key.

    The partitioned writer sorts by the partition columns anyway; adding the
    keys to that sort costs little and gives every file tight per-key
    min/max statistics, so key lookups and joins can skip row groups.
    """
    order = list(dict.fromkeys([*partition_by, *keys]))
    return by_partition(df, partition_by).sortWithinPartitions(*order)


def replace_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` by ``df`` in folders per ``partition_by``, whatever the session's overwrite mode.

    Folders are named by copies of the columns (``by_<column>``), because a
    folder name can't tell an empty text from null.  Readers select the columns
    of ``df``.
    """
    copies = [f"by_{c}" for c in partition_by]
    rows = df.withColumns({f"by_{c}": F.col(c) for c in partition_by})
    placed = clustered(rows, copies, sort_by) if sort_by else by_partition(rows, copies)
    (placed.write.mode("overwrite").option("partitionOverwriteMode", "static")
           .partitionBy(*copies).parquet(path))
