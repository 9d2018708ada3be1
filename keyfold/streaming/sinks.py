"""Idempotent micro-batch sinks for Structured Streaming queries.

Spark may replay the last micro-batch after a restart; these sinks make that
harmless.  ``KeyedStreamSink`` stores each micro-batch as one commit of a
history table (the commit instant is the zero-padded batch id) that folds its
old commits, so neither the table nor the cost of reading it grows with the
number of batches.  ``BatchPartitionSink`` appends rows under a ``batch_id``
partition and overwrites only that partition, so a replay rewrites the same
rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyfold.operators.history import COMMIT, DELETED
from keyfold.operators.keyed import KeySpec
from keyfold.operators.live import BoundedHistory
from keyfold.sources.files import exists
from keyfold.sources.layout import by_partition


def batch_instant(batch_id: int) -> str:
    return f"{int(batch_id):017d}"


class KeyedStreamSink:
    """Upserts each micro-batch (one row per key) into the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, payload: StructType, spec: KeySpec):
        self.history = BoundedHistory(spark, path, payload, spec, keep=2, trigger=16)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.history.add(batch_id, batch.withColumns({COMMIT: F.lit(batch_instant(batch_id)), DELETED: F.lit(False)}))

    def current(self) -> DataFrame:
        return self.history.current()


class BatchPartitionSink:
    """Appends each micro-batch under ``batch_id=<id>``, overwriting only that partition.

    Further folders are named by copies of the columns (``by_<column>``), because
    a folder name can't tell an empty text from null.
    """

    def __init__(self, path: str, partition_by: Sequence[str] = ()):
        self.path = path
        self.partition_by = list(partition_by)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        copies = {f"by_{c}": F.col(c) for c in self.partition_by}
        (by_partition(batch.withColumns({"batch_id": F.lit(int(batch_id)), **copies}), list(copies))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id", *copies).parquet(self.path))

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if not exists(spark, self.path):
            return spark.createDataFrame([], schema)
        full = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
        return (spark.read.schema(full).option("basePath", self.path).parquet(self.path)
                .select(*schema.names))
