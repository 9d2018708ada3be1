"""Keyed tables: one row per record key, the row with the greatest ordering value.

A keyed table is a Parquet folder plus a small ``_keyspec`` record naming its
key columns, ordering field, partition columns and schema.  The operators here
are plain DataFrame transformations:

* ``latest_by_key`` keeps each key's top row with ``row_number() = 1`` over a
  window.  Catalyst turns that into a partial ``WindowGroupLimit`` before the
  shuffle and a final one after it, so a hot key sends at most one row per
  map task across the network.
* ``upsert`` and ``delete_by_key`` are anti-joins on the key followed by a union.
"""

from __future__ import annotations

import json
from urllib.parse import unquote, urlparse
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from keyfold.sources.files import exists, qualified, write_small_file
from keyfold.sources.layout import replace_partitioned


@dataclass(frozen=True)
class KeySpec:
    """How a keyed table identifies and orders its rows."""

    keys: tuple[str, ...]
    ordering: str
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    def to_json(self) -> dict:
        return {"keys": list(self.keys), "ordering": self.ordering,
                "partition_by": list(self.partition_by)}

    @staticmethod
    def from_json(obj: dict) -> "KeySpec":
        return KeySpec(tuple(obj["keys"]), obj["ordering"], tuple(obj.get("partition_by", ())))


def _sort_exprs(df: DataFrame, order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order]


def default_ties(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> list[str]:
    """Columns that break ties among equal ordering values: the rest of the row, in schema order.

    Map columns cannot be compared and are left out.
    """
    used = set(keys) | {c for c in order if isinstance(c, str)}
    return [f.name for f in df.schema.fields
            if f.name not in used and not isinstance(f.dataType, MapType)]


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """Each key's row with the greatest ordering value, whole.

    ``order`` lists the ranking, greatest first: a column name ranks descending
    with nulls last; a Column is used as given (for example ``F.col("c").asc()``).
    Rows tied on the ranking are split by ``ties`` (default: every other
    column), so the same row wins however the input is partitioned or retried.
    Null key parts form their own key, as in a null-safe comparison.
    """
    ties = default_ties(df, keys, order) if ties is None else list(ties)
    ranking = _sort_exprs(df, order) + [F.col(c).desc_nulls_last() for c in ties]
    window = Window.partitionBy(*keys).orderBy(*ranking)
    return (df.withColumn("__rank", F.row_number().over(window))
              .where(F.col("__rank") == 1)
              .drop("__rank"))


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Null-safe equality on every key column, so partly null composite keys still match."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``batch``, plus every ``batch`` row.

    ``batch`` should hold one row per key (see ``latest_by_key``).
    """
    batch_keys = batch.select(*keys)
    kept = current.join(batch_keys, key_condition(current, batch_keys, keys), "left_anti")
    return kept.unionByName(batch.select(*current.columns))


def delete_by_key(current: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is not among the keys of ``doomed``."""
    doomed_keys = doomed.select(*keys)
    return current.join(doomed_keys, key_condition(current, doomed_keys, keys), "left_anti")


def _check_not_reading(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a folder the plan itself reads: Spark would delete its input first."""
    spark = df.sparkSession
    if not exists(spark, path):
        return
    plain = lambda location: unquote(urlparse(location).path)  # Spark writes spaces and the like as codes
    target = {plain(qualified(spark, path)).rstrip("/") + "/", urlparse(qualified(spark, path)).path.rstrip("/") + "/"}
    for f in df.inputFiles():
        if plain(f).startswith(tuple(target)):
            raise ValueError(f"cannot overwrite {path}: the data written is read from it")


def write_spec(spark: SparkSession, path: str, spec: KeySpec, schema: StructType, kind: str) -> None:
    record = {"kind": kind, "spec": spec.to_json(), "schema": json.loads(schema.json())}
    write_small_file(spark, f"{path}/_keyspec/spec.json", json.dumps(record) + "\n")


def read_spec(spark: SparkSession, path: str) -> tuple[str, KeySpec, StructType]:
    row = spark.read.text(f"{path}/_keyspec").first()
    if row is None:
        raise ValueError(f"{path} is not a keyed table")
    record = json.loads(row[0])
    return record["kind"], KeySpec.from_json(record["spec"]), StructType.fromJson(record["schema"])


def write_keyed(df: DataFrame, path: str, spec: KeySpec) -> None:
    """Replace the keyed table at ``path`` with ``df`` (already one row per key)."""
    _check_not_reading(df, path)
    if spec.partition_by:
        replace_partitioned(df, path, spec.partition_by, spec.keys)
    else:
        df.write.mode("overwrite").parquet(path)
    write_spec(df.sparkSession, path, spec, df.schema, "keyed")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table back, with its recorded schema and column order."""
    kind, spec, schema = read_spec(spark, path)
    if kind != "keyed":
        raise ValueError(f"{path} holds a {kind} table, not a keyed snapshot")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def load_snapshot(df: DataFrame, path: str, spec: KeySpec, ties: Sequence[str] | None = None) -> DataFrame:
    """Copy-on-write load: keep each key's latest row, replace the table, and read it back."""
    write_keyed(latest_by_key(df, spec.keys, [spec.ordering], ties), path, spec)
    return read_keyed(df.sparkSession, path)
