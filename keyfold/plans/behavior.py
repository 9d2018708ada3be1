"""Hourly store-visit behavior: keyed snapshots, hourly commits, ingestion and visit counts.

Each behavior row is one visit of a member to a store.  Its ordering value
``ts`` is the visit's start time read in UTC as epoch seconds (null for any
text that is not ``yyyy-MM-dd HH:mm:ss``), and a null ``ts`` ranks below
every value.  The keyed behavior table holds one row per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.functions import (
    day_of_time_text,
    day_text,
    distinct_estimate,
    epoch_seconds,
    two_digit_hour,
    utc_timestamp,
    valid_day,
    valid_hour,
    valid_time_text,
    whole_number,
)
from keyfold.operators.history import COMMIT, DELETED, HistoryTable, reduce_commit
from keyfold.operators.keyed import KeySpec, latest_by_key, load_snapshot, read_keyed, write_keyed
from keyfold.operators.quarantine import REASON, rejects, valid
from keyfold.session import scratch_path
from keyfold.sources.layout import by_partition
from keyfold.sources.schemas import USER_BEHAVIOR_H
from keyfold.sources.tables import read_table

# Columns of the keyed behavior table, in order; ts is appended as the ordering field.
PROFILE_COLUMNS = [
    "user_id", "gender", "age", "education", "profession", "income", "marriage",
    "store_id", "store_name", "province_id", "province", "city_id", "city",
    "district_id", "district", "lat", "lng", "brand_type_id", "brand_type",
]
SNAPSHOT_COLUMNS = PROFILE_COLUMNS + ["ts"]
BEHAVIOR_COLUMNS = USER_BEHAVIOR_H.names
BEHAVIOR_SPEC = KeySpec(keys=("user_id",), ordering="ts")

# Store attributes copied into behavior rows and checked against the store directory.
STORE_ATTRIBUTES = [
    "store_name", "province_id", "province", "city_id", "city", "district_id", "district",
    "lat", "lng", "brand_type_id", "brand_type",
]


def _behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "user_behavior_h")


def profile_rows(df: DataFrame) -> DataFrame:
    """Behavior rows projected to the snapshot columns, with ``ts`` from the start time."""
    return df.select(*PROFILE_COLUMNS, epoch_seconds("start_time").alias("ts"))


def hour_slice(df: DataFrame, day: int, hour: int) -> DataFrame:
    """Rows of one day and hour partition, both read as whole numbers ('7' and '07' match)."""
    return df.where((whole_number("pt") == day) & (whole_number("hour") == hour)
                    & F.col("user_id").isNotNull())


def behavior_snapshot(spark: SparkSession, source_dir: str, day: int = 20241111, hour: int = 7,
                      target: str | None = None) -> DataFrame:
    """Load one hour into the keyed behavior table: each member's latest row of the hour."""
    rows = profile_rows(hour_slice(_behavior(spark, source_dir), day, hour))
    return load_snapshot(rows, target or scratch_path(spark, "behavior_snapshot"), BEHAVIOR_SPEC)


def _history(spark: SparkSession, path: str, payload: StructType) -> HistoryTable:
    return HistoryTable.create(spark, path, payload, BEHAVIOR_SPEC)


def behavior_history_load(spark: SparkSession, source_dir: str, day: int = 20241112, hour: int = 7,
                          commit_time: str = "20241112080000000",
                          target: str | None = None) -> DataFrame:
    """Store one hour as a commit of a merge-on-read table and read each member's current row."""
    rows = profile_rows(hour_slice(_behavior(spark, source_dir), day, hour))
    batch = (latest_by_key(rows, BEHAVIOR_SPEC.keys, ["ts"])
             .withColumn(COMMIT, F.lit(commit_time)).withColumn(DELETED, F.lit(False)))
    table = _history(spark, target or scratch_path(spark, "behavior_history"),
                     batch.drop(COMMIT).schema)
    table.append(batch, commits=spark.createDataFrame([(commit_time,)], "commit_time string"))
    return table.current().select(*SNAPSHOT_COLUMNS, COMMIT)


def hourly_commits(df: DataFrame) -> DataFrame:
    """Behavior rows of whole-number hour partitions (hour 0 to 23) with their commit instant.

    Partition (pt, hour) becomes the instant ``pt`` + two-digit hour + ``0000000``,
    so instants order like (pt, hour) as numbers, days of more or fewer than eight digits included.
    """
    day = whole_number("pt")
    hh = two_digit_hour("hour")
    instant = F.concat(day_text(day), hh, F.lit("0000000"))
    return df.where(day.isNotNull() & hh.isNotNull()).withColumn(COMMIT, instant).withColumn("hour", hh)


def backfill_history(spark: SparkSession, source_dir: str, path: str) -> HistoryTable:
    """Store every hour partition as its own commit of one history table, in one job."""
    hours = hourly_commits(_behavior(spark, source_dir))
    rows = hours.where(F.col("user_id").isNotNull()).select(
        COMMIT, *PROFILE_COLUMNS, epoch_seconds("start_time").alias("ts"), "pt", "hour")
    batch = reduce_commit(rows, BEHAVIOR_SPEC.keys, "ts", deleted=F.lit(False))
    table = _history(spark, path, batch.drop(COMMIT).schema)
    table.append(batch, commits=hours.select(COMMIT).distinct(), skip_done=True)
    return table


def behavior_hourly_backfill(spark: SparkSession, source_dir: str,
                             target: str | None = None) -> DataFrame:
    """Apply every hour as a commit, in (pt, hour) order; report each member's current row."""
    table = backfill_history(spark, source_dir, target or scratch_path(spark, "behavior_backfill"))
    return table.current().select(*SNAPSHOT_COLUMNS, "pt", "hour")


def behavior_clone_as_of(spark: SparkSession, source_dir: str, instant: str = "20241115120000000",
                         history: str | None = None, target: str | None = None) -> DataFrame:
    """Copy the keyed behavior table as of ``instant`` (inclusive) into another keyed table.

    ``history`` names a stored history to copy from; without it, one is built from the raw rows first.
    """
    root = scratch_path(spark, "behavior_clone")
    table = HistoryTable(spark, history) if history else backfill_history(spark, source_dir, f"{root}/history")
    state = table.current(as_of=instant).select(*SNAPSHOT_COLUMNS)
    target = target or f"{root}/clone"
    write_keyed(state, target, BEHAVIOR_SPEC)
    return read_keyed(spark, target)


def behavior_late_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose visit lies in an earlier hour than their partition, with the hours between.

    A row can be judged when its start time, day and hour are well-formed.
    """
    day = F.unix_date(F.try_to_date("pt", "yyyyMMdd")).cast("bigint")
    named = F.when(valid_day("pt") & valid_hour("hour"), day * 24 + F.col("hour").try_cast("bigint"))
    late = named - F.floor(epoch_seconds("start_time") / 3600)
    return _behavior(spark, source_dir).withColumn("hours_late", late).where("hours_late > 0")


BEHAVIOR_LATE_HOURS_SQL = r"""
SELECT *, date_diff('hour', date_trunc('hour', CAST(start_time AS TIMESTAMP)),
                    strptime(pt, '%Y%m%d') + to_hours(CAST(hour AS INTEGER))) AS hours_late
FROM user_behavior_h
WHERE regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(start_time AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(pt, '\d{8}') AND try_strptime(pt, '%Y%m%d') IS NOT NULL
  AND regexp_full_match(hour, '\d{1,2}') AND TRY_CAST(hour AS INTEGER) < 24
  AND date_trunc('hour', CAST(start_time AS TIMESTAMP)) < strptime(pt, '%Y%m%d') + to_hours(CAST(hour AS INTEGER))
"""


def _with_store_check(spark: SparkSession, df: DataFrame, source_dir: str) -> DataFrame:
    stores = read_table(spark, source_dir, "store_dim").select(
        "store_id", F.lit(True).alias("__known_store"))
    return df.join(stores, "store_id", "left").select(*df.columns, "__known_store")


def behavior_rules():
    """Validation rules of behavior rows, in the order reasons are reported."""
    return [
        ("null_user_id", F.col("user_id").isNotNull()),
        ("bad_start_time", valid_time_text("start_time")),
        ("bad_pt", valid_day("pt")),
        ("bad_hour", valid_hour("hour")),
        ("unknown_store", F.col("__known_store")),
    ]


def behavior_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavior rows that fail validation, once per occurrence, with the first failed rule."""
    checked = _with_store_check(spark, _behavior(spark, source_dir), source_dir)
    return rejects(checked, behavior_rules()).select(*BEHAVIOR_COLUMNS, REASON)


def valid_visits(checked: DataFrame) -> DataFrame:
    """Each valid row once, with a two-digit hour and its visit time, laid out for a write by (pt, hour).

    Equal rows already meet in that layout, so the wide rows are shuffled once.
    The sort that finds repeats also serves the write, and needs less memory than the hash tables of ``distinct``.
    """
    rows = valid(checked, behavior_rules()).drop("__known_store").withColumn("hour", two_digit_hour("hour"))
    layout = ["pt", "hour", "user_id", "start_time"]
    placed = by_partition(rows, layout[:2], spread_by=layout[2:])
    return (latest_by_key(placed, list(dict.fromkeys(layout + BEHAVIOR_COLUMNS)), ["pt"])
            .withColumns({c: F.col(c) + F.lit(0.0) for c in ("lat", "lng")})  # -0.0 equals 0.0; store one of them
            .withColumn("visit_time", utc_timestamp("start_time")))


def behavior_ingest(spark: SparkSession, source_dir: str, target: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Store distinct valid behavior rows by (pt, hour) with a two-digit hour; quarantine the rest."""
    root = scratch_path(spark, "behavior_ingest")
    target = target or f"{root}/valid"
    quarantine = quarantine or f"{root}/quarantine"
    checked = _with_store_check(spark, _behavior(spark, source_dir), source_dir)
    good = valid_visits(checked)
    good.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("pt", "hour").parquet(target)
    rejects(checked, behavior_rules()).select(*BEHAVIOR_COLUMNS, REASON) \
        .write.mode("overwrite").parquet(quarantine)
    schema = good.schema
    return (spark.read.schema(schema).option("basePath", target).parquet(target)
            .select(*schema.names))


def behavior_store_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and attribute, the behavior rows whose copied value disagrees with the directory.

    Values agree only when equal as stored (two nulls agree).  A row whose
    store is missing from the directory counts once under ``<missing>``.
    """
    b = _behavior(spark, source_dir).select("store_id", *STORE_ATTRIBUTES)
    dim = read_table(spark, source_dir, "store_dim").select(
        "store_id", *[F.col(a).alias(f"__dim_{a}") for a in STORE_ATTRIBUTES],
        F.lit(True).alias("__known"))
    joined = b.join(dim, "store_id", "left")
    known = F.col("__known").isNotNull()
    labels = [F.when(~known, F.lit("<missing>"))]
    labels += [F.when(known & ~F.col(a).eqNullSafe(F.col(f"__dim_{a}")), F.lit(a)) for a in STORE_ATTRIBUTES]
    differing = F.filter(F.array(*labels), lambda x: x.isNotNull())
    return (joined.select("store_id", F.explode(differing).alias("attribute"))
                  .groupBy("store_id", "attribute").agg(F.count("*").alias("rows")))


def behavior_user_store_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's latest visit to each store over all hours, by ``ts`` alone."""
    rows = profile_rows(_behavior(spark, source_dir).where(
        F.col("user_id").isNotNull() & F.col("store_id").isNotNull()))
    return latest_by_key(rows, ["user_id", "store_id"], ["ts"])


def _whole_hours(df: DataFrame) -> DataFrame:
    hh = two_digit_hour("hour")
    return df.where(whole_number("pt").isNotNull() & hh.isNotNull()).withColumn("hour", hh)


def behavior_store_hourly_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and distinct visitors per store and (pt, two-digit hour) partition."""
    rows = _whole_hours(_behavior(spark, source_dir))
    return rows.groupBy("store_id", "pt", "hour").agg(
        F.count("*").alias("visits"), F.count_distinct("user_id").alias("visitors"))


def behavior_city_brand_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily visits, visitors and visited stores per city and brand type."""
    return _behavior(spark, source_dir).groupBy("pt", "city_id", "brand_type_id").agg(
        F.count("*").alias("visits"),
        F.count_distinct("user_id").alias("visitors"),
        F.count_distinct("store_id").alias("stores"))


def behavior_hourly_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored (pt, hour): rows, broken times, late rows, keyless rows and repeats."""
    b = _behavior(spark, source_dir)
    copies = b.groupBy(*BEHAVIOR_COLUMNS).agg(F.count("*").alias("copies"))
    good_time = valid_time_text("start_time")
    late = good_time & (
        (day_of_time_text("start_time") != F.col("pt"))
        | F.coalesce(F.substring("start_time", 12, 2).cast("int") != whole_number("hour"), F.lit(False)))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(0))

    return copies.groupBy("pt", "hour").agg(
        F.sum("copies").alias("rows"),
        weighted(~good_time).alias("bad_time"),
        weighted(late).alias("late_rows"),
        weighted(F.col("user_id").isNull()).alias("null_user"),
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
    )


def approx_store_daily_visitors(spark: SparkSession, source_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct visitors per store and stored day from an HLL sketch (about 1.6% error)."""
    return _behavior(spark, source_dir).groupBy("store_id", "pt").agg(
        distinct_estimate("user_id", lg_k).alias("visitors_est"))


# Reference SQL (DuckDB) for the behavior queries whose result is fixed.
_GOOD_START_SQL = (
    "(coalesce(regexp_full_match(start_time, "
    "'\\d{4}-\\d{2}-\\d{2} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d'), false) "
    "AND try_strptime(start_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

BEHAVIOR_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN user_id IS NULL THEN 'null_user_id'
    WHEN NOT {_GOOD_START_SQL} THEN 'bad_start_time'
    WHEN NOT (coalesce(regexp_full_match(pt, '\\d{{8}}'), false)
              AND try_strptime(pt, '%Y%m%d') IS NOT NULL) THEN 'bad_pt'
    WHEN NOT (coalesce(regexp_full_match(hour, '\\d{{1,2}}'), false)
              AND try_cast(hour AS INTEGER) <= 23) THEN 'bad_hour'
    WHEN NOT coalesce(store_id IN (SELECT store_id FROM store_dim), false) THEN 'unknown_store'
  END AS reason
  FROM user_behavior_h) r
WHERE reason IS NOT NULL
"""

BEHAVIOR_STORE_MISMATCH_SQL = (
    "WITH j AS (SELECT b.*, s.store_id IS NOT NULL AS known, "
    + ", ".join(f"s.{a} AS dim_{a}" for a in STORE_ATTRIBUTES)
    + " FROM user_behavior_h b LEFT JOIN store_dim s ON b.store_id = s.store_id)\n"
    "SELECT store_id, attribute, count(*) AS rows FROM (\n"
    "  SELECT store_id, '<missing>' AS attribute FROM j WHERE NOT known\n"
    + "".join(f"  UNION ALL SELECT store_id, '{a}' FROM j WHERE known AND {a} IS DISTINCT FROM dim_{a}\n"
              for a in STORE_ATTRIBUTES)
    + ") x GROUP BY store_id, attribute"
)

BEHAVIOR_STORE_HOURLY_VISITORS_SQL = """
SELECT store_id, pt, lpad(CAST(try_cast(hour AS BIGINT) AS VARCHAR), 2, '0') AS hour,
       count(*) AS visits, count(DISTINCT user_id) AS visitors
FROM user_behavior_h
WHERE try_cast(pt AS BIGINT) IS NOT NULL AND try_cast(hour AS BIGINT) BETWEEN 0 AND 23
GROUP BY ALL
"""

BEHAVIOR_CITY_BRAND_DAILY_SQL = """
SELECT pt, city_id, brand_type_id, count(*) AS visits, count(DISTINCT user_id) AS visitors,
       count(DISTINCT store_id) AS stores
FROM user_behavior_h GROUP BY pt, city_id, brand_type_id
"""

BEHAVIOR_HOURLY_QUALITY_SQL = f"""
WITH d AS (SELECT pt, hour, count(*) AS n FROM (SELECT DISTINCT * FROM user_behavior_h) x
           GROUP BY pt, hour)
SELECT b.pt, b.hour, count(*) AS rows,
       count(*) FILTER (WHERE NOT {_GOOD_START_SQL}) AS bad_time,
       count(*) FILTER (WHERE {_GOOD_START_SQL} AND (
           replace(substr(start_time, 1, 10), '-', '') <> b.pt
           OR coalesce(try_cast(substr(start_time, 12, 2) AS INTEGER) <> try_cast(b.hour AS INTEGER), false)))
         AS late_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) - any_value(d.n) AS repeated_rows
FROM user_behavior_h b JOIN d ON d.pt = b.pt AND d.hour = b.hour
GROUP BY b.pt, b.hour
"""
