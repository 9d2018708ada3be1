"""App log ingestion, quarantine and daily quality figures.

A raw log row is valid when it names an account, carries a server time of
exactly ``yyyy-MM-dd HH:mm:ss`` naming a real instant, and sits in a day
partition of eight digits naming a real date.  Missing device ids do not
make a row invalid.  Valid rows are stored once each, partitioned by day, with
the parsed event time; the rest go to a quarantine table with the first rule
they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import (
    day_of_time_text,
    distinct_estimate,
    utc_timestamp,
    valid_day,
    valid_time_text,
)
from keyfold.operators.quarantine import REASON, rejects, valid
from keyfold.session import scratch_path
from keyfold.sources.layout import by_partition
from keyfold.sources.schemas import APP_USER_LOG
from keyfold.sources.tables import read_table

LOG_COLUMNS = APP_USER_LOG.names


def log_rules():
    """The validation rules of the app log, in the order reasons are reported."""
    return [
        ("null_user_id", F.col("user_id").isNotNull()),
        ("bad_server_time", valid_time_text("server_time")),
        ("bad_pt", valid_day("pt")),
    ]


def valid_log_rows(log: DataFrame) -> DataFrame:
    """Distinct valid rows with ``event_time``, the server time as a UTC instant."""
    return valid(log, log_rules()).distinct().withColumn("event_time", utc_timestamp("server_time"))


def log_rejects(log: DataFrame) -> DataFrame:
    return rejects(log, log_rules())


def ingest_log(log: DataFrame, target: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows partitioned by ``pt`` and rejects to ``quarantine``; return both read back.

    Both writes replace their targets, so rerunning over the same input leaves
    the two tables as they were.
    """
    spark = log.sparkSession
    good = valid_log_rows(log)
    by_partition(good, ["pt"]).write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("pt").parquet(target)
    log_rejects(log).write.mode("overwrite").parquet(quarantine)
    schema = good.schema
    stored = (spark.read.schema(schema).option("basePath", target).parquet(target)
              .select(*schema.names))
    bad = spark.read.parquet(quarantine)
    return stored, bad


def app_log_ingest(spark: SparkSession, source_dir: str, target: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Validate ``app_user_log``, store its distinct valid rows by day and quarantine the rest."""
    root = scratch_path(spark, "app_log_ingest")
    stored, _ = ingest_log(read_table(spark, source_dir, "app_user_log"),
                           target or f"{root}/valid", quarantine or f"{root}/quarantine")
    return stored


def app_log_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of ``app_user_log`` that fail validation, each with its first failed rule."""
    return log_rejects(read_table(spark, source_dir, "app_user_log")).select(*LOG_COLUMNS, REASON)


def app_log_daily_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored day: rows, missing ids, Android rows, broken times, late rows, repeats.

    Repeats need the distinct row count per day; the rows are first collapsed
    to (row, copies) with a partial aggregation, then summed per day, so no day
    is gathered in one task.
    """
    log = read_table(spark, source_dir, "app_user_log")
    good_time = valid_time_text("server_time")
    copies = log.groupBy(*LOG_COLUMNS).agg(F.count("*").alias("copies"))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(0))

    return copies.groupBy("pt").agg(
        F.sum("copies").alias("rows"),
        weighted(F.col("user_id").isNull()).alias("null_user"),
        weighted(F.col("device_id").isNull()).alias("null_device"),
        weighted(F.col("android_id").isNotNull()).alias("android_rows"),
        weighted(~good_time).alias("bad_time"),
        weighted(good_time & (day_of_time_text("server_time") != F.col("pt"))).alias("late_rows"),
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
    )


def approx_daily_active_users(spark: SparkSession, source_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct accounts per stored day from an HLL sketch (error about 0.4% at ``lg_k=16``)."""
    log = read_table(spark, source_dir, "app_user_log")
    return log.groupBy("pt").agg(distinct_estimate("user_id", lg_k).alias("users_est"))


# Reference SQL (DuckDB): the validity rules and the daily figures of the app log.
_GOOD_TIME_SQL = (
    "(coalesce(regexp_full_match(server_time, "
    "'\\d{4}-\\d{2}-\\d{2} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d'), false) "
    "AND try_strptime(server_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)
_GOOD_DAY_SQL = (
    "(coalesce(regexp_full_match(pt, '\\d{8}'), false) AND try_strptime(pt, '%Y%m%d') IS NOT NULL)"
)

APP_LOG_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN user_id IS NULL THEN 'null_user_id'
                 WHEN NOT {_GOOD_TIME_SQL} THEN 'bad_server_time'
                 WHEN NOT {_GOOD_DAY_SQL} THEN 'bad_pt' END AS reason
  FROM app_user_log) r
WHERE reason IS NOT NULL
"""

APP_LOG_DAILY_QUALITY_SQL = f"""
WITH d AS (SELECT pt, count(*) AS n FROM (SELECT DISTINCT * FROM app_user_log) x GROUP BY pt)
SELECT l.pt, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE device_id IS NULL) AS null_device,
       count(*) FILTER (WHERE android_id IS NOT NULL) AS android_rows,
       count(*) FILTER (WHERE NOT {_GOOD_TIME_SQL}) AS bad_time,
       count(*) FILTER (WHERE {_GOOD_TIME_SQL} AND replace(substr(server_time, 1, 10), '-', '') <> l.pt)
         AS late_rows,
       count(*) - any_value(d.n) AS repeated_rows
FROM app_user_log l JOIN d ON d.pt = l.pt
GROUP BY l.pt
"""

DAILY_ACTIVE_SQL = """
SELECT pt, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM (SELECT DISTINCT * FROM app_user_log) d GROUP BY pt
"""
