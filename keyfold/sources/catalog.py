"""Catalog tables and the ways of loading them.

These wrap the session catalog's SQL so jobs can create, load, list and
describe plain and partitioned Parquet tables.  Loads use ``insertInto``
(by column position) or ``INSERT ... PARTITION``; partition overwrites are
either static (one named partition) or dynamic (the partitions present in
the new rows).  Dynamic overwrite needs the session setting
``spark.sql.sources.partitionOverwriteMode=dynamic`` for ``insertInto``; it
is set only for the statement and restored afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from keyfold.operators.keyed import KeySpec, write_spec
from keyfold.sources.files import make_dirs
from keyfold.session import cut_lineage
from keyfold.sources.layout import by_partition

TABLE_TYPES = ("merge_on_read", "copy_on_write")
_PROP_KEYS = "keyfold.record_keys"
_PROP_ORDERING = "keyfold.ordering_field"
_PROP_TYPE = "keyfold.table_type"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl_columns(fields: Sequence[StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _literal(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table; a missing one is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def create_table(spark: SparkSession, name: str, schema: StructType,
                 partition_by: Sequence[str] = (), location: str | None = None,
                 properties: Mapping[str, str] | None = None) -> None:
    """Create an empty Parquet table, plain or partitioned (partition columns last)."""
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[c] for c in partition_by]
    sql = f"CREATE TABLE {_quote(name)} ({_ddl_columns(data + parts)}) USING parquet"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        sql += f" LOCATION {_literal(location)}"
    if properties:
        sql += " TBLPROPERTIES (" + ", ".join(
            f"{_literal(k)} = {_literal(v)}" for k, v in properties.items()) + ")"
    spark.sql(sql)


def external_table(spark: SparkSession, name: str, schema: StructType | str, path: str) -> DataFrame:
    """Expose the Parquet files at ``path`` to SQL as ``name`` under a declared schema.

    The declared columns may be a subset of the stored ones; their types must
    match what is stored.
    """
    columns = schema if isinstance(schema, str) else _ddl_columns(schema.fields)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_quote(name)} ({columns}) "
              f"USING parquet OPTIONS (path {_literal(path)})")
    return spark.table(name)


def create_table_as(spark: SparkSession, name: str, query: DataFrame,
                    location: str | None = None) -> DataFrame:
    """Create a table from a query's schema and rows, at ``location`` when given."""
    writer = query.write.format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def temp_view(df: DataFrame, name: str, replace: bool = True) -> DataFrame:
    """Name a relation for SQL; without ``replace`` an existing name is an error."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return df.sparkSession.table(name)


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def insert_append(df: DataFrame, table: str) -> None:
    """Append rows by column position, keeping duplicates."""
    df.write.insertInto(table)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace all rows of a table, keeping its definition, whatever the session's overwrite mode."""
    with _session_setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "static"):
        df.write.insertInto(table, overwrite=True)


def _partition_clause(partition: Mapping[str, str]) -> str:
    return ", ".join(f"`{k}` = {_literal(v)}" for k, v in partition.items())


def _static_insert(df: DataFrame, table: str, partition: Mapping[str, str], verb: str) -> None:
    spark = df.sparkSession
    view = f"__keyfold_rows_{abs(hash((table, verb, tuple(partition.items())))) % 10**12}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT {verb} TABLE {_quote(table)} PARTITION ({_partition_clause(partition)}) "
                  f"SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def static_partition_append(df: DataFrame, table: str, partition: Mapping[str, str]) -> None:
    """Append rows without partition columns to the partition named by ``partition``."""
    _static_insert(df, table, partition, "INTO")


def static_partition_overwrite(df: DataFrame, table: str, partition: Mapping[str, str]) -> None:
    """Replace the partition named by ``partition``; other partitions stay as they are."""
    _static_insert(df, table, partition, "OVERWRITE")


def dynamic_partition_append(df: DataFrame, table: str) -> None:
    """Append rows, routed to partitions by their trailing partition columns."""
    df.write.insertInto(table)


def dynamic_partition_overwrite(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df``; sibling partitions survive."""
    with _session_setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.write.insertInto(table, overwrite=True)


def refresh_partition_distinct(spark: SparkSession, table: str, partition: Mapping[str, str]) -> DataFrame:
    """Rewrite one named partition with its distinct rows; other partitions are untouched.

    The distinct rows are checkpointed first, so the overwrite does not read
    the partition it replaces.
    """
    cond = None
    for k, v in partition.items():
        c = F.col(k) == v
        cond = c if cond is None else cond & c
    data_cols = [c for c in spark.table(table).columns if c not in partition]
    rows = cut_lineage(spark.table(table).where(cond).select(*data_cols).distinct())
    static_partition_overwrite(rows, table, partition)
    return spark.table(table)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The partition specs of a table, one row per partition (``SHOW PARTITIONS``)."""
    return spark.sql(f"SHOW PARTITIONS {_quote(table)}")


def add_partitions(spark: SparkSession, table: str, column: str, values: Sequence[str]) -> None:
    """Let SQL see partitions whose files are stored already; those that it sees stay as they are.

    ``column`` must be the table's only partition column.
    """
    seen = {unquote(r[0].partition("=")[2]) for r in list_partitions(spark, table).collect()}
    new = [f"PARTITION (`{column}` = {_literal(v)})" for v in values if v not in seen]
    for at in range(0, len(new), 500):
        spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS {' '.join(new[at:at + 500])}")


def describe_schema(df: DataFrame) -> DataFrame:
    """Column names, types and nullability of a relation, one row each."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column string, type string, nullable boolean")


def export_csv(df: DataFrame, path: str, files: int | None = 1) -> None:
    """Replace ``path`` with headerless CSV; ``files=1`` gives exactly one part file.

    Lines are formatted in parallel; with one file only the final write is a
    single task, since one file has one writer.  Values keep their spaces, a
    value with a comma, quote or line break is quoted with doubled quotes, and
    a null is an empty field.
    """
    out = df.repartition(files) if files else df
    (out.write.mode("overwrite")
        .option("header", False).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def sequence_source(spark: SparkSession, n: int = 100, slices: int = 2, prefix: str = "name-",
                    constants: Mapping[str, str] | None = None) -> DataFrame:
    """Rows (prefix + i, i) for i in 0..n-1 in ``slices`` partitions, plus constant columns."""
    df = spark.range(0, n, 1, slices).select(
        F.concat(F.lit(prefix), F.col("id").cast("string")).alias("name"), F.col("id").alias("num"))
    for k, v in (constants or {}).items():
        df = df.withColumn(k, F.lit(v))
    return df


def _table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}


def ensure_history_table(spark: SparkSession, name: str, columns: Sequence[StructField],
                         spec: KeySpec, table_type: str, location: str) -> None:
    """Create a keyed history table partitioned by commit_time, unless it already exists alike.

    The record key, ordering field and table type are stored as table
    properties; the same record is kept beside the data so path-based readers
    find it too.  A second call with the same definition changes nothing.
    SQL sees the commits that a ``HistoryTable`` with this ``name`` completes.
    """
    if table_type not in TABLE_TYPES:
        raise ValueError(f"table type must be one of {TABLE_TYPES}, not {table_type!r}")
    wanted = StructType(list(columns))
    props = {_PROP_KEYS: ",".join(spec.keys), _PROP_ORDERING: spec.ordering, _PROP_TYPE: table_type}
    if spark.catalog.tableExists(name):
        have = spark.table(name)
        same_cols = ({(f.name, f.dataType.simpleString()) for f in have.schema.fields}
                     == {(f.name, f.dataType.simpleString()) for f in wanted.fields})
        have_props = _table_properties(spark, name)
        same_props = all(have_props.get(k) == v for k, v in props.items())
        if not (same_cols and same_props):
            raise ValueError(f"table {name} exists with another definition")
        return
    create_table(spark, name, wanted, partition_by=("commit_time",),
                 location=f"{location.rstrip('/')}/data", properties=props)
    write_spec(spark, location.rstrip("/"), spec, wanted, "history")
    make_dirs(spark, f"{location.rstrip('/')}/_commits")
