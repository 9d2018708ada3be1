"""A dense 0..n-1 index over a DataFrame in a fixed order, without a global window.

``row_number()`` over an unpartitioned window would pull every row into one
task.  Instead the rows are range-partitioned and sorted by the order
columns, stored with a reliable checkpoint, and counted per partition; the
partition counts (one number per partition) give each partition's offset,
and a row's index is its offset plus its position in the partition.  The
result depends only on the order, not on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import cut_lineage


def dense_index(df: DataFrame, order: Sequence[str], name: str = "index") -> tuple[DataFrame, int]:
    """``df`` with a column ``name`` numbering its rows 0..n-1 in ``order``; also returns n.

    ``order`` must identify rows uniquely for the index to be reproducible.
    """
    spark = df.sparkSession
    ordered = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = (ordered.withColumn("__part", F.spark_partition_id())
                     .withColumn("__pos", F.monotonically_increasing_id()))
    counts = sorted((r[0], r[1]) for r in placed.groupBy("__part").count().collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0), 0
    starts = spark.createDataFrame(offsets, "__part int, __start bigint")
    first_bit = F.shiftleft(F.col("__part").cast("bigint"), 33)
    indexed = (placed.join(F.broadcast(starts), "__part")
               .withColumn(name, F.col("__start") + F.col("__pos") - first_bit)
               .drop("__part", "__pos", "__start"))
    return indexed, total
