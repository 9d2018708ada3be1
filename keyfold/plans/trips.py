"""Trip change batches: per-commit reduction, history, current state, point-in-time reads.

A trip key is (uuid, partitionpath), compared as exact text.  Each commit of
``trip_batches`` is first reduced to one row per key: the greatest ``ts``
wins and, among rows tied on it, a delete wins.  Across commits the latest
commit holding a key wins whatever its ``ts``; a key whose winning row is a
delete is absent.  Because both rules are "greatest first", the reduction and
the resolution are one ranking per key (commit, then ts, then delete first),
which is a single window with a map-side partial top-1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from keyfold.functions import hash_label, hash_number, prefixed_label, uniform
from keyfold.operators.history import COMMIT, DELETED, HistoryTable, compact, history_schema, purge
from keyfold.operators.indexing import dense_index
from keyfold.operators.keyed import (
    KeySpec,
    delete_by_key,
    latest_by_key,
    read_keyed,
    upsert,
    write_keyed,
)
from keyfold.session import scratch_path, stored
from keyfold.sources.catalog import ensure_history_table
from keyfold.sources.layout import by_partition
from keyfold.sources.schemas import TRIP_BATCHES, TRIP_HISTORY, TRIP_PAYLOAD_COLUMNS
from keyfold.sources.tables import read_table, table_path

TRIP_KEYS = ("uuid", "partitionpath")
TRIP_SPEC = KeySpec(keys=TRIP_KEYS, ordering="ts")
STATE_SPEC = KeySpec(keys=TRIP_KEYS, ordering="ts", partition_by=("partitionpath",))
TRIP_PAYLOAD = StructType([f for f in TRIP_HISTORY.fields if f.name != COMMIT])
STATE_COLUMNS = ["uuid", "partitionpath", COMMIT, "ts", "rider", "driver",
                 "begin_lat", "begin_lon", "end_lat", "end_lon", "fare"]
VALUE_COLUMNS = ["rider", "driver", "begin_lat", "begin_lon", "end_lat", "end_lon", "fare"]
RECORD_COLUMNS = ["ts", "uuid", "rider", "driver", "begin_lat", "begin_lon",
                  "end_lat", "end_lon", "fare", "partitionpath"]


def trip_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trip_batches")


def is_delete() -> Column:
    return F.coalesce(F.col("op") == "delete", F.lit(False))


def _latest_commit_first() -> list[Column | str]:
    return [COMMIT, "ts", is_delete().desc()]


def batch_dedup(batches: DataFrame) -> DataFrame:
    """One row per (commit_time, key): the greatest ts, a delete winning ties."""
    return latest_by_key(batches, [COMMIT, *TRIP_KEYS], ["ts", is_delete().desc()])


def trip_batch_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_dedup(trip_batches(spark, source_dir)).select(*TRIP_BATCHES.names)


def resolve_state(batches: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Each key's winning row over all commits of ``batches`` (latest commit, then ts, delete first)."""
    winners = latest_by_key(batches, TRIP_KEYS, _latest_commit_first())
    return winners if keep_deleted else winners.where(~is_delete())


def state_rows(batches: DataFrame) -> DataFrame:
    return resolve_state(batches).select(*STATE_COLUMNS)


def _write_state(state: DataFrame, path: str) -> DataFrame:
    write_keyed(state, path, STATE_SPEC)
    return read_keyed(state.sparkSession, path)


def trip_current_state(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Resolve the current trip table and store it keyed on (uuid, partitionpath), by partitionpath."""
    state = state_rows(trip_batches(spark, source_dir))
    return _write_state(state, target or scratch_path(spark, "trip_current_state"))


def trip_read_as_of(spark: SparkSession, source_dir: str, instant: str = "20241115000000000") -> DataFrame:
    """The trip table as it stood at ``instant``: only commits at or before it count."""
    return state_rows(trip_batches(spark, source_dir).where(F.col(COMMIT) <= instant))


def history_rows(batches: DataFrame) -> DataFrame:
    """Commit-reduced rows in history layout; deletes keep only their ts."""
    reduced = batch_dedup(batches).withColumn(DELETED, is_delete())
    values = [F.when(~F.col(DELETED), F.col(c)).alias(c) for c in VALUE_COLUMNS]
    return reduced.select(COMMIT, *TRIP_KEYS, DELETED, "ts", *values)


def write_history(spark: SparkSession, batches: DataFrame, path: str,
                  skip_done: bool = False) -> HistoryTable:
    """Store every commit of ``batches`` as a commit of the history table at ``path``."""
    table = HistoryTable.create(spark, path, TRIP_PAYLOAD, TRIP_SPEC)
    table.append(history_rows(batches), commits=batches.select(COMMIT).distinct(), skip_done=skip_done)
    return table


def trip_history_write(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write all trip batches as commits of an empty history table and read it back whole."""
    table = write_history(spark, trip_batches(spark, source_dir),
                          target or scratch_path(spark, "trip_history"))
    return table.rows()


def trip_incremental_pull(spark: SparkSession, source_dir: str, begin: str = "20241115000000000",
                          history: str | None = None) -> DataFrame:
    """Every stored change committed after ``begin``, deletes included, one row per key and commit.

    ``history`` names a stored history to read; without it, one is built from the raw batches first.
    """
    table = (HistoryTable(spark, history) if history else
             write_history(spark, trip_batches(spark, source_dir), scratch_path(spark, "trip_feed")))
    return table.rows().where(F.col(COMMIT) > begin)


def _commit_list(batches: DataFrame) -> list[str]:
    return sorted(r[0] for r in batches.select(COMMIT).distinct().collect())


def _last_two_commits(batches: DataFrame) -> tuple[str, str]:
    commits = _commit_list(batches)
    if len(commits) < 2:
        raise ValueError("at least two commits are needed")
    return commits[-2], commits[-1]


def trip_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the newest commit's inserts and updates to the state as of the commit before it.

    The earlier state is stored first; the upserted state is written to a
    different location, since a plan must not overwrite what it reads.
    """
    root = scratch_path(spark, "trip_upsert")
    b = trip_batches(spark, source_dir)
    previous, last = _last_two_commits(b)
    current = _write_state(state_rows(b.where(F.col(COMMIT) <= previous)), f"{root}/current")
    batch = latest_by_key(b.where((F.col(COMMIT) == last) & ~is_delete()), TRIP_KEYS, ["ts"])
    batch = batch.select(*STATE_COLUMNS)
    return _write_state(upsert(current, batch, TRIP_KEYS), f"{root}/next")


def trip_delete_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove the keys named by the newest commit's deletes from the state before it."""
    root = scratch_path(spark, "trip_delete")
    b = trip_batches(spark, source_dir)
    previous, last = _last_two_commits(b)
    current = _write_state(state_rows(b.where(F.col(COMMIT) <= previous)), f"{root}/current")
    doomed = b.where((F.col(COMMIT) == last) & is_delete()).select(*TRIP_KEYS).distinct()
    return _write_state(delete_by_key(current, doomed, TRIP_KEYS), f"{root}/next")


def trip_compact_history(spark: SparkSession, source_dir: str, keep: int = 20,
                         trigger: int = 30) -> DataFrame:
    """Fold the history's old commits into a baseline at the cutoff; keep the newest ``keep``."""
    root = scratch_path(spark, "trip_compact")
    history = write_history(spark, trip_batches(spark, source_dir), f"{root}/history")
    return compact(history, f"{root}/compacted", keep=keep, trigger=trigger).rows()


def trip_history_purge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase deleted trips from every commit of the stored history, so that no past state returns them."""
    root = scratch_path(spark, "trip_purge")
    history = write_history(spark, trip_batches(spark, source_dir), f"{root}/history")
    return purge(history, f"{root}/purged").rows()


def trip_clone_from_history(spark: SparkSession, source_dir: str, instant: str = "20241124000000000",
                            history: str | None = None, target: str | None = None) -> DataFrame:
    """Copy a stored trip history, as it stood at ``instant`` (inclusive), into another keyed table.

    ``history`` names the stored history, which may be compacted and stays as it
    is.  Without it, the raw batches are stored and compacted first.
    """
    root = scratch_path(spark, "trip_clone")
    if not history:
        history = compact(write_history(spark, trip_batches(spark, source_dir), f"{root}/history"),
                          f"{root}/compacted").path
    return _write_state(HistoryTable(spark, history).current(as_of=instant).select(*STATE_COLUMNS), target or f"{root}/clone")


def trip_changes_between(spark: SparkSession, source_dir: str, begin: str = "20241110000000000",
                         end: str = "20241120000000000") -> DataFrame:
    """Keys changed by commits in (begin, end], each with its last change there."""
    b = trip_batches(spark, source_dir).where((F.col(COMMIT) > begin) & (F.col(COMMIT) <= end))
    last = resolve_state(b, keep_deleted=True)
    values = [F.when(~is_delete(), F.col(c)).alias(c) for c in VALUE_COLUMNS]
    return last.select(*TRIP_KEYS, COMMIT,
                       F.when(is_delete(), "delete").otherwise("upsert").alias("op"),
                       "ts", *values)


def _with_previous(reduced: DataFrame) -> DataFrame:
    """Commit-reduced rows with the key's previous kept row (ts, delete flag, commit)."""
    w = Window.partitionBy(*TRIP_KEYS).orderBy(COMMIT)
    return (reduced.withColumn(DELETED, is_delete())
                   .withColumn("__prev_commit", F.lag(COMMIT).over(w))
                   .withColumn("__prev_deleted", F.lag(DELETED).over(w))
                   .withColumn("__prev_ts", F.lag("ts").over(w)))


def trip_commit_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per commit: input rows, distinct keys, inserts, updates, deletes, misses and live keys after.

    Whether a key was present before a commit comes from its previous kept
    row (a window per key, at most one row per commit).  The running count of
    live keys is a window over the per-commit totals, one row per commit.
    """
    b = trip_batches(spark, source_dir)
    rows = b.groupBy(COMMIT).agg(F.count("*").alias("rows"))
    d = _with_previous(batch_dedup(b))
    present = F.col("__prev_commit").isNotNull() & ~F.col("__prev_deleted")
    dele = F.col(DELETED)
    per_commit = d.groupBy(COMMIT).agg(
        F.count("*").alias("keys"),
        F.count(F.when(~dele & ~present, 1)).alias("inserted"),
        F.count(F.when(~dele & present, 1)).alias("updated"),
        F.count(F.when(dele & present, 1)).alias("deleted"),
        F.count(F.when(dele & ~present, 1)).alias("missing_deletes"),
    )
    running = Window.orderBy(COMMIT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_commit.join(rows, COMMIT)
            .withColumn("live_after", F.sum(F.col("inserted") - F.col("deleted")).over(running))
            .select(COMMIT, "rows", "keys", "inserted", "updated", "deleted",
                    "missing_deletes", F.col("live_after").cast("bigint").alias("live_after")))


def trip_current_state_by_ts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve by ordering value: greatest ts, then latest commit, a delete winning ties."""
    b = trip_batches(spark, source_dir)
    winners = latest_by_key(b, TRIP_KEYS, ["ts", COMMIT, is_delete().desc()])
    return winners.where(~is_delete()).select(*STATE_COLUMNS)


def trip_late_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept updates whose ts is older than the stored row they replace."""
    d = _with_previous(batch_dedup(trip_batches(spark, source_dir)))
    late = (~F.col(DELETED) & F.col("__prev_commit").isNotNull() & ~F.col("__prev_deleted")
            & (F.col("__prev_ts") > F.col("ts")))
    return d.where(late).select(COMMIT, *TRIP_KEYS, "ts",
                                F.col("__prev_ts").alias("stored_ts"),
                                F.col("__prev_commit").alias("stored_commit"))


def trip_partition_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per partition path of the current state: trips and fare sum, mean, least and greatest."""
    state = state_rows(trip_batches(spark, source_dir))
    return state.groupBy("partitionpath").agg(
        F.count("*").alias("trips"), F.sum("fare").alias("total_fare"),
        F.avg("fare").alias("avg_fare"), F.min("fare").alias("min_fare"),
        F.max("fare").alias("max_fare"))


def trip_fares_by_commit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and their total fare per partition path after every commit.

    A key's row holds from its commit until the key's next one.  Instead of
    counting it at every commit in between, it is added at the first and taken
    off at the second, so the work follows the number of changes.  Running
    sums over a path's changes give its states, and each state stands for all
    commits until the path changes again.

    Fares are summed as decimals with 18 places, so what is taken off leaves no
    rounding error behind.
    """
    b = trip_batches(spark, source_dir)
    commits = stored(dense_index(b.select(COMMIT).distinct(), [COMMIT], "place")[0], "commits")
    last = commits.agg(F.max("place")).first()[0]
    versions = (batch_dedup(b).withColumn("until", F.lead(COMMIT).over(Window.partitionBy(*TRIP_KEYS).orderBy(COMMIT)))
                .where(~is_delete()))
    sign = F.when(F.col("change") == "from", 1).otherwise(-1)
    changes = (versions.select("partitionpath", F.col("fare").cast("decimal(38,18)").alias("fare"),
                               F.explode(F.create_map(F.lit("from"), F.col(COMMIT), F.lit("until"), F.col("until")))
                               .alias("change", COMMIT))
               .where(F.col(COMMIT).isNotNull())
               .groupBy("partitionpath", COMMIT)
               .agg(F.sum(sign).alias("trips"), F.sum(F.when(F.col("fare").isNotNull(), sign)).alias("fares"),
                    F.sum(F.when(sign > 0, F.col("fare")).otherwise(-F.col("fare"))).alias("total")))
    by_commit = Window.partitionBy("partitionpath").orderBy("place")
    states = changes.join(commits, COMMIT).select(
        "partitionpath", "place", (F.lead("place", 1, last + 1 if last is not None else 0).over(by_commit) - 1).alias("until"),
        *(F.sum(c).over(by_commit).alias(c) for c in ("trips", "fares", "total")))
    return (states.where("trips > 0").withColumn("place", F.explode(F.sequence("place", "until"))).join(commits, "place")
            .select(COMMIT, "partitionpath", "trips", F.when(F.col("fares") > 0, F.col("total").cast("double")).alias("total_fare")))


def trip_key_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per key: commits touching it, input rows, first and last commit, and whether it is gone now."""
    b = trip_batches(spark, source_dir)
    touched = b.groupBy(*TRIP_KEYS).agg(
        F.count_distinct(COMMIT).alias("versions"), F.count("*").alias("rows"),
        F.min(COMMIT).alias("first_commit"), F.max(COMMIT).alias("last_commit"))
    final = resolve_state(b, keep_deleted=True).select(*TRIP_KEYS, is_delete().alias("deleted"))
    return touched.join(final, list(TRIP_KEYS)).select(
        *TRIP_KEYS, "versions", "rows", "first_commit", "last_commit", "deleted")


def fare_quantiles(state: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate fare quantiles (rank error about 1/accuracy) as rows (q, fare_est)."""
    qs = [float(q) for q in quantiles]
    est = state.where(F.col("fare").isNotNull()).agg(
        F.percentile_approx("fare", qs, accuracy).alias("est"))
    return est.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("est").alias("fare_est"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.fare_est").alias("fare_est"))


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare quantiles 0.5, 0.9 and 0.99 of the current trip table."""
    return fare_quantiles(state_rows(trip_batches(spark, source_dir)))


def init_history_table(spark: SparkSession, source_dir: str, name: str = "trips_history",
                       table_type: str = "merge_on_read", location: str | None = None) -> DataFrame:
    """Create the keyed trip history table in the catalog unless it exists with this definition.

    The key and ordering field are stored as table properties.  An existing
    table with other columns, key, ordering or type, or a blank or unknown
    ``table_type``, is an error.
    """
    batches = spark.read.parquet(table_path(source_dir, "trip_batches")).schema  # as stored
    known = {f.name for f in batches.fields}
    missing = [c for c in TRIP_PAYLOAD_COLUMNS + list(TRIP_KEYS) if c not in known]
    if missing:
        raise ValueError(f"trip batches lack columns {missing}")
    payload = StructType([f for f in batches.fields if f.name not in (COMMIT, "op")]
                         + [StructField(DELETED, BooleanType(), True)])
    columns = history_schema(payload, TRIP_SPEC)
    ensure_history_table(spark, name, columns.fields, TRIP_SPEC, table_type,
                         location or scratch_path(spark, "trips_history"))
    return spark.table(name).select(*columns.names)


def _draw_payload(df: DataFrame, seed: int, commit_time: str, *identity: Column | str,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Fresh trip values for each row, drawn from hashes of the seed, ``identity`` and field name.

    ``keep`` names input columns carried in front of the record.
    """
    def draw(field: str) -> Column:
        return uniform(seed, *identity, F.lit(field))
    return df.select(
        *keep, F.lit(0).cast("bigint").alias("ts"), "uuid",
        prefixed_label("rider-", F.lit(commit_time)).alias("rider"),
        prefixed_label("driver-", F.lit(commit_time)).alias("driver"),
        draw("begin_lat").alias("begin_lat"), draw("begin_lon").alias("begin_lon"),
        draw("end_lat").alias("end_lat"), draw("end_lon").alias("end_lon"),
        (draw("fare") * 100.0).alias("fare"), "partitionpath")


def generate_inserts(spark: SparkSession, n: int, commit_time: str, partitions: list[str],
                     seed: int, offset: int = 0) -> DataFrame:
    """``n`` new trips with fresh keys, spread uniformly over ``partitions``.

    Row ids ``offset .. offset + n - 1`` drive everything: the UUID-shaped key
    is the md5 of seed and row id, the partition path is drawn from a hash,
    and the payload follows ``generate_payload``.  A later call with
    ``offset`` past the earlier rows extends the key set without collisions,
    and the rows do not depend on how the range is split.  ``row_id`` is kept
    so later jobs can refer to the generated keys by number.
    """
    if not partitions:
        raise ValueError("at least one partition path is needed")
    paths = F.array(*[F.lit(p) for p in partitions])
    digest = F.md5(hash_label(seed, F.col("id"), F.lit("uuid")))
    key = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                      F.substring(digest, 17, 4), F.substring(digest, 21, 12))
    slot = F.pmod(hash_number(seed, F.lit("partition"), F.col("id")), F.lit(len(partitions))) + 1
    rows = spark.range(offset, offset + n).select(
        F.col("id").alias("row_id"), key.alias("uuid"), F.element_at(paths, slot.cast("int")).alias("partitionpath"))
    return _draw_payload(rows, seed, commit_time, "uuid", "partitionpath", keep=("row_id",))


def generate_payload(keys: DataFrame, commit_time: str, seed: int) -> DataFrame:
    """Give each (uuid, partitionpath) a fresh payload that depends only on seed, key and field."""
    return _draw_payload(keys, seed, commit_time, "uuid", "partitionpath")


def generate_trip_payload(spark: SparkSession, source_dir: str,
                          commit_time: str = "20241122093000000", seed: int = 20241101) -> DataFrame:
    keys = trip_batches(spark, source_dir).select(*TRIP_KEYS).distinct()
    return generate_payload(keys, commit_time, seed)


def generate_updates(existing: DataFrame, n: int, commit_time: str, seed: int) -> DataFrame:
    """``n`` update records for keys drawn uniformly with replacement from ``existing``.

    Keys get a dense index in (uuid, partitionpath) order; draw i picks index
    md5('<seed>:key:<i>') mod K, so every key can be drawn (also when K is 1)
    and the rows do not depend on how the work is split.
    """
    spark = existing.sparkSession
    indexed, total = dense_index(existing.select(*TRIP_KEYS).distinct(), list(TRIP_KEYS), "key_index")
    if total == 0:
        return _draw_payload(existing.select(*TRIP_KEYS).limit(0), seed, commit_time, "uuid")
    draws = spark.range(0, n).select(
        F.col("id").alias("draw"),
        F.pmod(hash_number(seed, F.lit("key"), F.col("id")), F.lit(total)).alias("key_index"))
    picked = draws.join(indexed, "key_index")
    return _draw_payload(picked, seed, commit_time, F.col("draw"))


def generate_trip_updates(spark: SparkSession, source_dir: str, n: int = 50000,
                          commit_time: str = "20241121093000000", seed: int = 20241101) -> DataFrame:
    existing = state_rows(trip_batches(spark, source_dir)).select(*TRIP_KEYS)
    return generate_updates(existing, n, commit_time, seed)


def records_to_json(records: DataFrame) -> Column:
    """One JSON object per record, fields in record order with partitionpath last, nulls kept."""
    return F.to_json(F.struct(*RECORD_COLUMNS), {"ignoreNullFields": "false"})


def trip_records_to_json(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write insert and update rows as JSON text lines (by commit) and read them back."""
    target = target or scratch_path(spark, "trip_json_export")
    b = trip_batches(spark, source_dir).where(F.col("op").isin("insert", "update"))
    lines = by_partition(b.select(COMMIT, records_to_json(b).alias("value")), [COMMIT])
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(COMMIT).text(target)
    lines = spark.read.schema("value string, commit_time string").text(target)
    key = F.from_json("value", "uuid string, partitionpath string")
    return lines.select(COMMIT, key["uuid"].alias("uuid"), key["partitionpath"].alias("partitionpath"),
                        F.col("value").alias("json"))


def load_commits(spark: SparkSession, batches: DataFrame, path: str, name: str | None = None) -> list[str]:
    """Resumable loader: store the commits of ``batches`` not yet complete in the history at ``path``.

    A commit counts as complete only once its log row exists, which is
    written after all of its rows.  A rerun therefore skips complete commits,
    rewrites any commit whose earlier attempt left partial output (dynamic
    partition overwrite replaces that commit's partition) and applies the
    rest once; running it again adds nothing.  ``name`` is the catalog table
    over the history, if SQL users read it.  Returns the commits applied.
    """
    table = HistoryTable.create(spark, path, TRIP_PAYLOAD, TRIP_SPEC, name)
    return table.append(history_rows(batches), commits=batches.select(COMMIT).distinct(),
                        skip_done=True)


def history_figures(spark: SparkSession, name: str) -> DataFrame:
    """Changes and deletes per commit that SQL shows in the history table ``name``."""
    return spark.sql("SELECT commit_time, count(*) AS changes, count_if(is_deleted) AS deletes "
                     "FROM IDENTIFIER(:name) GROUP BY commit_time", {"name": name})


def history_state(spark: SparkSession, path: str) -> DataFrame:
    """The current trip table resolved from the history at ``path``, in state columns."""
    return HistoryTable(spark, path).current().select(*STATE_COLUMNS)


# Reference SQL (DuckDB): commit reduction and commit-by-commit figures of the trip batches.
_KEPT_SQL = """
WITH m AS (SELECT commit_time, uuid, partitionpath, max(ts) AS ts
           FROM trip_batches GROUP BY commit_time, uuid, partitionpath),
k AS (SELECT m.commit_time, m.uuid, m.partitionpath, m.ts, bool_or(b.op = 'delete') AS del
      FROM m JOIN trip_batches b
        ON b.commit_time = m.commit_time AND b.uuid = m.uuid
       AND b.partitionpath = m.partitionpath AND b.ts = m.ts
      GROUP BY m.commit_time, m.uuid, m.partitionpath, m.ts),
p AS (SELECT *, lag(del) OVER w AS pdel, lag(commit_time) OVER w AS pc, lag(ts) OVER w AS pts
      FROM k WINDOW w AS (PARTITION BY uuid, partitionpath ORDER BY commit_time))
"""

# Trips per path after each commit, from a state taken anew for every one.  Fares depend on how ties are decided.
TRIP_COUNTS_BY_COMMIT_SQL = """
WITH top AS (SELECT commit_time, uuid, partitionpath, max(ts) AS ts
             FROM trip_batches GROUP BY commit_time, uuid, partitionpath),
kept AS (SELECT t.commit_time, t.uuid, t.partitionpath, bool_or(b.op = 'delete') AS gone
         FROM top t JOIN trip_batches b USING (commit_time, uuid, partitionpath, ts)
         GROUP BY t.commit_time, t.uuid, t.partitionpath),
states AS (SELECT c.commit_time, k.partitionpath, k.uuid, arg_max(k.gone, k.commit_time) AS gone
           FROM (SELECT DISTINCT commit_time FROM trip_batches) c JOIN kept k ON k.commit_time <= c.commit_time
           GROUP BY c.commit_time, k.partitionpath, k.uuid)
SELECT commit_time, partitionpath, count(*) AS trips FROM states WHERE NOT gone GROUP BY commit_time, partitionpath
"""

TRIP_COMMIT_STATS_SQL = _KEPT_SQL + """,
s AS (SELECT commit_time, count(*) AS keys,
             count(*) FILTER (WHERE NOT del AND NOT coalesce(pc IS NOT NULL AND NOT pdel, false)) AS inserted,
             count(*) FILTER (WHERE NOT del AND coalesce(pc IS NOT NULL AND NOT pdel, false)) AS updated,
             count(*) FILTER (WHERE del AND coalesce(pc IS NOT NULL AND NOT pdel, false)) AS deleted,
             count(*) FILTER (WHERE del AND NOT coalesce(pc IS NOT NULL AND NOT pdel, false)) AS missing_deletes
      FROM p GROUP BY commit_time),
r AS (SELECT commit_time, count(*) AS rows FROM trip_batches GROUP BY commit_time)
SELECT s.commit_time, r.rows, keys, inserted, updated, deleted, missing_deletes,
       CAST(sum(inserted - deleted) OVER (ORDER BY s.commit_time) AS BIGINT) AS live_after
FROM s JOIN r ON r.commit_time = s.commit_time
"""

TRIP_LATE_UPDATES_SQL = _KEPT_SQL + """
SELECT commit_time, uuid, partitionpath, ts, pts AS stored_ts, pc AS stored_commit
FROM p WHERE NOT del AND pc IS NOT NULL AND NOT pdel AND pts > ts
"""

TRIP_KEY_VERSIONS_SQL = _KEPT_SQL + """,
t AS (SELECT uuid, partitionpath, count(DISTINCT commit_time) AS versions, count(*) AS rows,
             min(commit_time) AS first_commit, max(commit_time) AS last_commit
      FROM trip_batches GROUP BY uuid, partitionpath),
f AS (SELECT uuid, partitionpath, arg_max(del, commit_time) AS deleted FROM k GROUP BY uuid, partitionpath)
SELECT t.*, f.deleted FROM t JOIN f ON f.uuid = t.uuid AND f.partitionpath = t.partitionpath
"""


# Reference SQL (DuckDB) for the generators: the same md5 labels give the same values.
def _draw_sql(label: str, digits: int = 13) -> str:
    return f"CAST(('0x' || substr(md5({label}), 1, {digits})) AS BIGINT)"


def _uniform_sql(parts: str, field: str) -> str:
    label = "concat_ws(':', " + parts + ", '" + field + "')"
    return "(" + _draw_sql(label) + " / CAST(4503599627370496 AS DOUBLE))"


def _payload_columns_sql(parts: str, commit_time: str) -> str:
    coords = ", ".join(f"{_uniform_sql(parts, f)} AS {f}" for f in ("begin_lat", "begin_lon", "end_lat", "end_lon"))
    return (f"CAST(0 AS BIGINT) AS ts, uuid, 'rider-{commit_time}' AS rider, 'driver-{commit_time}' AS driver, "
            f"{coords}, {_uniform_sql(parts, 'fare')} * CAST(100 AS DOUBLE) AS fare, partitionpath")


GENERATE_TRIP_PAYLOAD_SQL = f"""
SELECT {_payload_columns_sql("'20241101', uuid, partitionpath", "20241122093000000")}
FROM (SELECT DISTINCT uuid, partitionpath FROM trip_batches) k
"""

GENERATE_TRIP_UPDATES_SQL = f"""
WITH r AS (SELECT uuid, partitionpath, op,
                  rank() OVER (PARTITION BY uuid, partitionpath
                               ORDER BY commit_time DESC, ts DESC, (op = 'delete') DESC) AS r
           FROM trip_batches),
k AS (SELECT uuid, partitionpath FROM r WHERE r = 1 GROUP BY uuid, partitionpath
      HAVING NOT bool_or(op = 'delete')),
i AS (SELECT uuid, partitionpath, row_number() OVER (ORDER BY uuid, partitionpath) - 1 AS idx FROM k),
d AS (SELECT range AS draw,
             {_draw_sql("concat_ws(':', '20241101', 'key', CAST(range AS VARCHAR))", 15)}
               % (SELECT count(*) FROM k) AS idx
      FROM range(50000))
SELECT {_payload_columns_sql("'20241101', CAST(draw AS VARCHAR)", "20241121093000000")}
FROM d JOIN i ON i.idx = d.idx
"""
