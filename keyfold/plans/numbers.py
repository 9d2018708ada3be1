"""The name/number table: keyed conversion, CSV export and partitioned loads.

``num_records`` holds several versions per ``num``; the keyed table keeps
the version with the greatest ``begintime`` (compared as text, nulls lowest).
The partitioned copy is a catalog table partitioned by year ``pt1`` and day
``pt2``, both text with their leading zeros.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.keyed import KeySpec, load_snapshot
from keyfold.session import scratch_path
from keyfold.sources import catalog
from keyfold.sources.schemas import NUM_RECORDS
from keyfold.sources.tables import read_table

NUMBER_SPEC = KeySpec(keys=("num",), ordering="begintime")
PARTITIONS = ("pt1", "pt2")


def num_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "num_records")


def table_to_keyed(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Keyed table on ``num`` holding each number's latest (name, num, begintime)."""
    rows = num_records(spark, source_dir).where(F.col("num").isNotNull()).select(
        "name", "num", "begintime")
    return load_snapshot(rows, target or scratch_path(spark, "table_to_keyed"), NUMBER_SPEC)


def table_to_csv(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export ``name,num`` as one headerless CSV file and return its lines read back."""
    target = target or scratch_path(spark, "table_to_csv")
    catalog.export_csv(num_records(spark, source_dir).select("name", "num"), target, files=1)
    return spark.read.text(target).select(F.col("value").alias("line"))


def new_partitioned_table(spark: SparkSession, location: str | None = None,
                          name: str | None = None) -> str:
    """Create an empty (pt1, pt2)-partitioned name/number catalog table; return its name."""
    name = name or f"keyfold_numbers_{uuid.uuid4().hex[:12]}"
    catalog.create_table(spark, name, NUM_RECORDS, partition_by=PARTITIONS,
                         location=location or scratch_path(spark, "numbers_table"))
    return name


def load_partitioned(spark: SparkSession, source_dir: str) -> str:
    """Load ``num_records`` into a new partitioned table (dynamic partitions, appended)."""
    table = new_partitioned_table(spark)
    catalog.dynamic_partition_append(num_records(spark, source_dir).select(*NUM_RECORDS.names), table)
    return table


def partition_static_refresh(spark: SparkSession, source_dir: str, pt1: str = "2024",
                             pt2: str = "1111") -> DataFrame:
    """Rewrite partition (pt1, pt2) with its distinct rows; other partitions stay as loaded."""
    table = load_partitioned(spark, source_dir)
    return catalog.refresh_partition_distinct(spark, table, {"pt1": pt1, "pt2": pt2}) \
        .select(*NUM_RECORDS.names)


def plain_table_reload(spark: SparkSession, source_dir: str, name: str = "keyfold_plain_numbers") -> DataFrame:
    """Recreate the plain name/number table, load it twice over, and read back a copy made by a query.

    The append and the overwrite get the same rows, so each is there once in the end.
    """
    rows = num_records(spark, source_dir).select("name", "num")
    copy = f"{name}_copy"
    for table in (name, copy):
        catalog.drop_table(spark, table)
    catalog.create_table(spark, name, rows.schema, location=scratch_path(spark, "plain_numbers"))
    catalog.insert_append(rows, name)
    catalog.insert_overwrite(rows, name)
    result = catalog.create_table_as(spark, copy, spark.table(name), location=scratch_path(spark, "plain_numbers_copy"))
    fields = ", ".join(f"{r.column} {r.type}" for r in catalog.describe_schema(spark.table(name)).collect())
    print(f"{name}: {spark.table(name).count()} rows ({fields})")
    return result


PLAIN_TABLE_RELOAD_SQL = "SELECT name, num FROM num_records"


def partition_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per (pt1, pt2) partition of the name/number table, one row per partition."""
    return num_records(spark, source_dir).groupBy(*PARTITIONS).agg(F.count("*").alias("rows"))


def load_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exercise every way of loading the partitioned table and report the row count after each.

    Starting from an empty table: append all rows, overwrite everything with
    them, append one day as a static partition, overwrite that partition,
    overwrite dynamically with that day's rows, and finally create a copy
    with CREATE TABLE AS.  Each step's table row count is reported.
    """
    rows = num_records(spark, source_dir).select(*NUM_RECORDS.names)
    table = new_partitioned_table(spark)
    steps = []

    def record(step: str) -> None:
        steps.append((step, spark.table(table).count()))

    catalog.insert_append(rows, table)
    record("append")
    catalog.insert_overwrite(rows, table)
    record("overwrite")
    day = rows.where((F.col("pt1") == "2024") & (F.col("pt2") == "1111"))
    catalog.static_partition_append(day.select("name", "num", "begintime"), table,
                                    {"pt1": "2024", "pt2": "1111"})
    record("static_partition_append")
    catalog.static_partition_overwrite(day.select("name", "num", "begintime"), table,
                                       {"pt1": "2024", "pt2": "1111"})
    record("static_partition_overwrite")
    catalog.dynamic_partition_overwrite(day, table)
    record("dynamic_partition_overwrite")
    copy = f"{table}_copy"
    catalog.create_table_as(spark, copy, spark.table(table), location=scratch_path(spark, "numbers_copy"))
    steps.append(("create_table_as", spark.table(copy).count()))
    steps.append(("partitions", catalog.list_partitions(spark, table).count()))
    return spark.createDataFrame(steps, "step string, rows bigint")


TABLE_TO_CSV_SQL = """
SELECT coalesce(name, '') || ',' || coalesce(CAST(num AS VARCHAR), '') AS line FROM num_records
"""

PARTITION_STATIC_REFRESH_SQL = """
SELECT name, num, begintime, pt1, pt2 FROM num_records WHERE NOT (pt1 = '2024' AND pt2 = '1111')
UNION ALL
SELECT DISTINCT name, num, begintime, pt1, pt2 FROM num_records WHERE pt1 = '2024' AND pt2 = '1111'
"""

PARTITION_ROW_COUNTS_SQL = """
SELECT pt1, pt2, count(*) AS rows FROM num_records GROUP BY pt1, pt2
"""
