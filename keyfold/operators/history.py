"""Merge-on-read history tables: change batches stored as commits, resolved when read.

Layout under the table folder:

* ``data/commit_time=<instant>/`` holds each commit's rows: the key columns,
  ``is_deleted`` and the payload, at most one row per key per commit;
* ``_commits/`` is the commit log, one JSON row per completed commit;
* ``_keyspec/`` records the key, ordering field and schema.

A commit becomes visible only once its log row is written, which happens
after all its data is stored.  Readers list the logged commits and prune the
scan to their partitions, so output left by an interrupted load is never read,
and the next load of that commit overwrites it (dynamic partition overwrite
touches only the partitions being written).  Commit instants must increase;
a batch whose commits are not newer than the newest stored one is refused.

Resolving the current state is one window per key ranked by commit instant,
so reads cost one shuffle whatever the number of commits.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from keyfold.operators.keyed import KeySpec, delete_by_key, latest_by_key, read_spec, write_spec
from keyfold.sources.catalog import add_partitions
from keyfold.sources.files import exists, make_dirs, write_small_file
from keyfold.sources.layout import clustered

COMMIT = "commit_time"
DELETED = "is_deleted"
_LOG_SCHEMA = "commit_time string, written_at string"


def history_schema(payload: StructType, spec: KeySpec) -> StructType:
    """commit_time, the key columns, is_deleted, then the remaining payload columns."""
    by_name = {f.name: f for f in payload.fields}
    fields = [StructField(COMMIT, StringType(), True)]
    fields += [by_name[k] for k in spec.keys]
    fields.append(StructField(DELETED, BooleanType(), True))
    fields += [f for f in payload.fields if f.name not in set(spec.keys) | {COMMIT, DELETED}]
    return StructType(fields)


class HistoryTable:
    """A merge-on-read keyed table at ``path``.

    ``name`` is the catalog table over its data, if there is one.  Each commit
    becomes a partition of it once the commit is complete.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")
        kind, self.spec, self.schema = read_spec(spark, self.path)
        if kind != "history":
            raise ValueError(f"{path} holds a {kind} table, not a history table")

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def log_path(self) -> str:
        return f"{self.path}/_commits"

    # -- creation -----------------------------------------------------------------

    @staticmethod
    def create(spark: SparkSession, path: str, payload: StructType, spec: KeySpec,
               name: str | None = None) -> "HistoryTable":
        """Create an empty history table, or open it when one with the same definition exists."""
        path = path.rstrip("/")
        schema = history_schema(payload, spec)
        if exists(spark, f"{path}/_keyspec"):
            kind, old_spec, old_schema = read_spec(spark, path)
            if kind != "history" or old_spec != spec or old_schema != schema:
                raise ValueError(f"{path} already holds a table with another definition")
            return HistoryTable(spark, path, name)
        write_spec(spark, path, spec, schema, "history")
        make_dirs(spark, f"{path}/_commits")
        return HistoryTable(spark, path, name)

    # -- the commit log ---------------------------------------------------------

    def commits(self) -> list[str]:
        """Completed commit instants, oldest first (one small metadata read)."""
        log = self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
        return sorted({r[0] for r in log.select(COMMIT).distinct().collect() if r[0] is not None})

    def last_commit(self) -> str | None:
        done = self.commits()
        return done[-1] if done else None

    # -- writing ----------------------------------------------------------------

    def append(self, batch: DataFrame, commits: DataFrame | None = None, skip_done: bool = False,
               at_once: int = 250) -> list[str]:
        """Store ``batch`` as one or more new commits and mark them complete.

        ``batch`` carries ``commit_time``, the key columns, ``is_deleted`` and
        the payload, at most one row per key per commit.  ``commits`` may give
        the batch's commit instants more cheaply than ``batch`` itself (for
        example from the raw input); by default they are read from ``batch``.
        With ``skip_done``, commits already stored are left out instead of
        refused, which makes a rerun of the same load a no-op.  Commits are
        stored and marked in groups of ``at_once``, oldest first; a load that
        stops keeps the groups it has finished.  Each group reads ``batch`` anew.
        Returns the commit instants written.
        """
        source = commits if commits is not None else batch
        wanted = sorted({r[0] for r in source.select(COMMIT).distinct().collect()})
        if any(c is None for c in wanted):
            raise ValueError("every row of a commit batch needs a commit_time")
        done = self.commits()
        last = done[-1] if done else None
        if skip_done:
            wanted = [c for c in wanted if c not in set(done)]
            if last is not None and any(c <= last for c in wanted):
                raise ValueError(f"commits older than the newest stored one ({last}) cannot be added")
        elif last is not None and wanted and wanted[0] <= last:
            raise ValueError(
                f"commit {wanted[0]} is not later than the newest stored commit {last}")
        for at in range(0, len(wanted), at_once):
            self._store(batch, wanted[at:at + at_once])
        if self.name:
            add_partitions(self.spark, self.name, COMMIT, self.commits())
        return wanted

    def _store(self, batch: DataFrame, wanted: list[str]) -> None:
        # Only the new commits' partitions are written, so a completed commit is never replaced.
        rows = clustered(batch.where(F.col(COMMIT).isin(wanted)).select(*self.schema.names),
                         [COMMIT], self.spec.keys)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(COMMIT).parquet(self.data_path))
        stamp = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        lines = "".join(json.dumps({COMMIT: c, "written_at": stamp}) + "\n" for c in wanted)
        write_small_file(self.spark, f"{self.log_path}/{wanted[0]}-{uuid.uuid4().hex}.json", lines)

    # -- reading ----------------------------------------------------------------

    def _scan(self) -> DataFrame:
        if not exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", self.data_path)
                .parquet(self.data_path).select(*self.schema.names))

    def rows(self, as_of: str | None = None, after: str | None = None) -> DataFrame:
        """All stored rows of completed commits, optionally within (after, as_of]."""
        visible = [c for c in self.commits()
                   if (as_of is None or c <= as_of) and (after is None or c > after)]
        if not visible:
            return self.spark.createDataFrame([], self.schema)
        return self._scan().where(F.col(COMMIT).isin(visible))

    def current(self, as_of: str | None = None, policy: str = "commit",
                keep_deleted: bool = False) -> DataFrame:
        """Each key's resolved row as of ``as_of`` (inclusive), deleted keys removed.

        ``policy='commit'``: the latest commit holding the key wins, whatever its
        ordering value.  ``policy='ordering'``: the greatest ordering value wins,
        then the latest commit, so a late-arriving older version loses.
        """
        return resolve(self.rows(as_of), self.spec, policy, keep_deleted)


def resolve(rows: DataFrame, spec: KeySpec, policy: str = "commit", keep_deleted: bool = False,
            deletes_win_ties: bool = True) -> DataFrame:
    """Resolve history rows (commit_time, keys, is_deleted, payload) to one row per key.

    The winner is chosen first and dropped afterwards if it is a delete, so a
    delete never lets an older version come back.
    """
    commit = COMMIT
    ordering = spec.ordering
    deleted_first = DELETED if deletes_win_ties else F.col(DELETED).asc_nulls_last()
    if policy == "commit":
        order: list[Column | str] = [commit, ordering, deleted_first]
    elif policy == "ordering":
        order = [ordering, commit, deleted_first]
    else:
        raise ValueError(f"unknown conflict policy {policy!r}")
    winners = latest_by_key(rows, spec.keys, order)
    return winners if keep_deleted else winners.where(~F.coalesce(F.col(DELETED), F.lit(False)))


def reduce_commit(rows: DataFrame, keys: Sequence[str], ordering: str,
                  deleted: Column | None = None) -> DataFrame:
    """Reduce each commit's rows to one per key: greatest ordering value, a delete winning ties."""
    if deleted is not None:
        rows = rows.withColumn(DELETED, deleted)
    return latest_by_key(rows, [COMMIT, *keys], [ordering, DELETED])


def _instants(spark: SparkSession, commits: list[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in commits], "commit_time string")


def compact(history: HistoryTable, target: str, keep: int = 20, trigger: int = 30) -> HistoryTable:
    """Fold old commits into one baseline commit, writing a new history table at ``target``.

    With more than ``trigger`` commits, the cutoff is the oldest of the newest
    ``keep``.  The baseline holds every key's resolved row as of the cutoff,
    deletes included, stamped with the cutoff; later commits are copied as they
    are.  Reading as of any instant from the cutoff on gives the same rows as
    the full history.  With ``trigger`` commits or fewer the history is copied.
    """
    done = history.commits()
    spark = history.spark
    spec = history.spec
    payload = StructType([f for f in history.schema.fields if f.name != COMMIT])
    out = HistoryTable.create(spark, target, payload, spec)

    if len(done) <= trigger:
        if done:
            out.append(history.rows(), commits=_instants(spark, done))
        return out
    cutoff = done[-keep]
    baseline = (resolve(history.rows(as_of=cutoff), spec, keep_deleted=True)
                .withColumn(COMMIT, F.lit(cutoff)))
    later = history.rows(after=cutoff)
    out.append(baseline.unionByName(later), commits=_instants(spark, done[-keep:]))
    return out


def purge(history: HistoryTable, target: str) -> HistoryTable:
    """Erase the keys whose newest row is a delete, writing a new history table at ``target``.

    The new table holds no row of those keys in any commit, so no past state
    shows them either.  All other rows stay as they are, and so do the commits,
    even one that has no rows left.  The old table is left for its owner to drop.
    """
    spark = history.spark
    payload = StructType([f for f in history.schema.fields if f.name != COMMIT])
    out = HistoryTable.create(spark, target, payload, history.spec)
    done = history.commits()
    if done:
        erased = resolve(history.rows(), history.spec, keep_deleted=True).where(F.col(DELETED))
        out.append(delete_by_key(history.rows(), erased, history.spec.keys), commits=_instants(spark, done))
    return out
