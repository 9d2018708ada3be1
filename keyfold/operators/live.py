"""Keyed tables that stay readable, and of bounded size, while changes stream in.

Changes are rows in history layout: ``commit_time``, the key, ``is_deleted``
and the payload.  They come in numbered batches.  A commit may be spread over
several batches, and rows may come again.  Each batch becomes one version of a
table made of parts, so it is applied whole or not at all, and only once.

* ``BoundedHistory`` keeps the changes by commit and folds old commits into a
  baseline.  It is cheap to write and can be read as of past commits.
* ``CurrentTable`` keeps each key's newest change, in parts by a hash of the
  key.  It is cheap to read; a batch rewrites the parts that it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.operators.history import COMMIT, DELETED, history_schema, reduce_commit, resolve
from keyfold.operators.keyed import KeySpec
from keyfold.operators.parts import PartTable

PART_BYTES = 1 << 28  # average size at which the parts of a current table are split


def after_folding(held: Sequence[str], new: Sequence[str], keep: int, trigger: int) -> tuple[list[str], str | None]:
    """The commits left when ``new`` ones join the ``held`` ones in turn, and the last baseline made on the way.

    Whenever more than ``trigger`` are there, all but the newest ``keep`` are
    folded into the oldest of those.
    """
    left, baseline = sorted(held), None
    for commit in sorted(new):
        left = sorted([*left, commit])
        if len(left) > trigger:
            left = left[-keep:]
            baseline = left[0]
    return left, baseline


class BoundedHistory:
    """A history table of at most ``trigger`` commits."""

    def __init__(self, spark: SparkSession, path: str, payload: StructType, spec: KeySpec,
                 keep: int = 20, trigger: int = 30) -> None:
        if not 1 <= keep <= trigger:
            raise ValueError(f"cannot keep {keep} of {trigger} commits")
        self.spec, self.keep, self.trigger = spec, keep, trigger
        self.table = PartTable(spark, path, history_schema(payload, spec))

    def add(self, number: int, changes: DataFrame) -> None:
        """Apply batch ``number``.  Rows at or before the baseline's commit are repeats and change nothing."""
        version = self.table.newest()
        if number <= version.number:
            return
        baseline = version.note.get("baseline")
        changes = changes.select(*self.table.schema.names)
        if baseline is not None:
            changes = changes.where(F.col(COMMIT) > baseline)
        arrived = {r[0] for r in changes.select(COMMIT).distinct().collect()}
        if None in arrived:
            raise ValueError("every change needs a commit_time")
        # A commit that is stored in part already is reduced again, together with its new rows.
        rows = reduce_commit(changes.unionByName(self.table.read(version, arrived)), self.spec.keys, self.spec.ordering)
        _, fold = after_folding(list(version.parts), arrived - version.parts.keys(), self.keep, self.trigger)
        replaced = arrived
        if fold is not None:
            folded = {c for c in version.parts if c <= fold}
            old = rows.where(F.col(COMMIT) <= fold).unionByName(self.table.read(version, folded - arrived))
            merged = resolve(old, self.spec, keep_deleted=True).withColumn(COMMIT, F.lit(fold))
            rows = merged.unionByName(rows.where(F.col(COMMIT) > fold))
            replaced = arrived | folded
        self.table.publish(number, rows, F.col(COMMIT), replaced, self.spec.keys, {"baseline": fold or baseline})

    def rows(self) -> DataFrame:
        """All stored changes, one per key and commit."""
        return self.table.read(self.table.newest())

    def current(self, as_of: str | None = None) -> DataFrame:
        """Each key's row as of a commit instant (by default the newest), without deleted keys."""
        version = self.table.newest()
        baseline = version.note.get("baseline")
        if as_of is not None and baseline is not None and as_of < baseline:
            raise ValueError(f"changes before {baseline} have been folded; there is no state as of {as_of}")
        return resolve(self.table.read(version, [c for c in version.parts if as_of is None or c <= as_of]), self.spec)


class CurrentTable:
    """Each key's newest change, by commit, then ordering field; a delete wins a tie.

    Deleted keys keep a row, so that a repeated or late older change can't bring them back.
    """

    def __init__(self, spark: SparkSession, path: str, payload: StructType, spec: KeySpec) -> None:
        self.spec = spec
        self.table = PartTable(spark, path, history_schema(payload, spec))

    def apply(self, number: int, changes: DataFrame) -> None:
        """Apply batch ``number``, rewriting only the parts that hold its keys."""
        version = self.table.newest()
        if number <= version.number:
            return
        held = version.note.get("count", 1)
        count = held
        while sum(version.sizes.values()) > count * PART_BYTES:
            count *= 2
        part = F.pmod(F.xxhash64(*self.spec.keys), F.lit(count)).cast("string")
        changes = changes.select(*self.table.schema.names)
        touched = version.parts.keys() if count > held else {r[0] for r in changes.select(part).distinct().collect()}
        rows = resolve(changes.unionByName(self.table.read(version, touched)), self.spec, keep_deleted=True)
        self.table.publish(number, rows, part, touched, self.spec.keys, {"count": count})

    def current(self) -> DataFrame:
        return self.table.read(self.table.newest()).where(~F.coalesce(F.col(DELETED), F.lit(False)))
