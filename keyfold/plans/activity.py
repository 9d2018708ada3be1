"""App use and store visits over time: sessions, returning users, and what users do in both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions import epoch_seconds, valid_day
from keyfold.session import cut_lineage, scratch_path
from keyfold.plans.identity import identity_rows
from keyfold.sources.tables import read_table


def _busy_seconds(spark: SparkSession, source_dir: str, gap: int, **figures: Column) -> DataFrame:
    """Each user's seconds with events, with ``figures`` over them, and the number of the session they are in.

    Repeated log rows count once.  Events are first combined per user and
    second, so even a very busy user brings at most one row per second to the
    task that orders them.
    """
    log = read_table(spark, source_dir, "app_user_log").distinct().withColumn("at", epoch_seconds("server_time"))
    seconds = (log.where("user_id IS NOT NULL AND at IS NOT NULL").groupBy("user_id", "at")
               .agg(*(figure.alias(name) for name, figure in figures.items())))
    order = Window.partitionBy("user_id").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(order) > gap, F.lit(True)).cast("int")
    return seconds.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order))


def app_sessions(spark: SparkSession, source_dir: str, gap: int = 1800) -> DataFrame:
    """Each user's events cut into sessions where more than ``gap`` seconds pass without one."""
    return (_busy_seconds(spark, source_dir, gap, events=F.count("*")).groupBy("user_id", "session")
            .agg(F.timestamp_seconds(F.min("at")).alias("session_start"), F.timestamp_seconds(F.max("at")).alias("session_end"),
                 F.sum("events").alias("events"))
            .drop("session"))


APP_SESSIONS_SQL = r"""
WITH events AS (
  SELECT user_id, CAST(server_time AS TIMESTAMP) AS moment FROM (SELECT DISTINCT * FROM app_user_log)
  WHERE user_id IS NOT NULL AND regexp_full_match(server_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND TRY_CAST(server_time AS TIMESTAMP) IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER w <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS starts
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY moment)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY moment ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, session
"""


def app_funnel_daily(spark: SparkSession, source_dir: str, gap: int = 1800) -> DataFrame:
    """Per day, how many sessions begin, view a page, then fill the cart, then pay.

    A step counts at or after the one before it; other events in between don't matter.
    """
    steps = {"viewed": "page_view", "carted": "add_cart", "paid": "pay"}
    bits = {name: 1 << number for number, name in enumerate(steps)}  # all steps of a second in one narrow column
    taken = F.coalesce(*(F.when(F.col("event") == event, F.lit(bits[name])) for name, event in steps.items()), F.lit(0))
    rows = _busy_seconds(spark, source_dir, gap, taken=F.bit_or(taken))
    so_far = Window.partitionBy("user_id", "session").orderBy("at")
    reached = F.lit(True)
    for name in steps:
        rows = rows.withColumn(name, F.max((F.col("taken").bitwiseAND(bits[name]) != 0) & reached).over(so_far))
        reached = F.col(name)
    sessions = rows.groupBy("user_id", "session").agg(F.min("at").alias("at"), *(F.max(name).alias(name) for name in steps))
    return (sessions.groupBy(F.date_from_unix_date(F.floor(F.col("at") / 86400).cast("int")).alias("day"))
            .agg(F.count("*").alias("sessions"), *(F.count_if(name).alias(name) for name in steps)))


APP_FUNNEL_DAILY_SQL = r"""
WITH events AS (
  SELECT user_id, CAST(server_time AS TIMESTAMP) AS moment, event FROM (SELECT DISTINCT * FROM app_user_log)
  WHERE user_id IS NOT NULL AND regexp_full_match(server_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND TRY_CAST(server_time AS TIMESTAMP) IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER w <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS starts
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY moment)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY moment ROWS UNBOUNDED PRECEDING) AS session FROM marked),
views AS (SELECT user_id, session, min(moment) AS began, min(moment) FILTER (event = 'page_view') AS viewed FROM numbered GROUP BY ALL),
carts AS (SELECT v.*, (SELECT min(moment) FROM numbered n WHERE n.user_id = v.user_id AND n.session = v.session
                       AND event = 'add_cart' AND moment >= viewed) AS carted FROM views v),
pays AS (SELECT c.*, (SELECT min(moment) FROM numbered n WHERE n.user_id = c.user_id AND n.session = c.session
                      AND event = 'pay' AND moment >= carted) AS paid FROM carts c)
SELECT CAST(began AS DATE) AS day, count(*) AS sessions, count(viewed) AS viewed, count(carted) AS carted, count(paid) AS paid
FROM pays GROUP BY day
"""


def daily_summaries(log: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row per log day with mergeable sketches of its users and devices (standard error 0.4 % at ``lg_k`` 16)."""
    sketch = lambda c: F.hll_sketch_agg(F.concat(F.lit("#"), c), lg_k).alias(c)  # a sketch skips empty texts
    return (identity_rows(log.where(valid_day("pt"))).groupBy(F.to_date("pt", "yyyyMMdd").alias("day"))
            .agg(sketch("user_id"), sketch("device_id")))


def actives_in(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct users and devices in each of ``ranges`` (last_day, days), from daily summaries alone."""
    first = F.date_sub("last_day", F.col("days") - 1)
    merged = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double")
    return (ranges.distinct().withColumn("day", F.explode(F.sequence(first, "last_day"))).join(summaries, "day")
            .groupBy("last_day", "days").agg(merged("user_id").alias("users_est"), merged("device_id").alias("devices_est")))


def approx_rolling_actives(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Weekly and four-weekly active users and devices up to every log day, within about 1 %.

    The daily summaries are stored at ``target``.
    """
    target = target or scratch_path(spark, "daily_actives")
    daily_summaries(read_table(spark, source_dir, "app_user_log")).write.parquet(target)
    summaries = spark.read.parquet(target)
    spans = F.explode(F.array(F.lit(7), F.lit(28))).alias("days")
    return actives_in(summaries, summaries.select(F.col("day").alias("last_day"), spans))


ROLLING_ACTIVES_SQL = r"""
WITH seen AS (
  SELECT DISTINCT CAST(try_strptime(pt, '%Y%m%d') AS DATE) AS day, user_id, coalesce(android_id, device_id) AS device_id
  FROM app_user_log WHERE user_id IS NOT NULL AND device_id IS NOT NULL
    AND regexp_full_match(pt, '\d{8}') AND try_strptime(pt, '%Y%m%d') IS NOT NULL)
SELECT last_day, days, count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices
FROM (SELECT DISTINCT day AS last_day FROM seen), (VALUES (7), (28)) spans(days), seen
WHERE day <= last_day AND day > last_day - days GROUP BY last_day, days
"""


def member_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value of each member's personal attributes, with the period in which it held.

    Null values are ignored.  Where rows of one time differ, the greatest text counts.
    """
    attributes = ["gender", "age", "education", "profession", "income", "marriage"]
    visits = read_table(spark, source_dir, "user_behavior_h").withColumn("at", epoch_seconds("start_time"))
    named = F.inline(F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in attributes)))
    values = (visits.where("user_id IS NOT NULL AND at IS NOT NULL").select("user_id", "at", named).where("value IS NOT NULL")
              .groupBy("user_id", "attribute", "at").agg(F.max("value").alias("value")))
    order = Window.partitionBy("user_id", "attribute").orderBy("at")
    starts = values.withColumn("before", F.lag("value").over(order)).where(~F.col("value").eqNullSafe(F.col("before")))
    return starts.select("user_id", "attribute", "value", F.timestamp_seconds("at").alias("valid_from"),
                         F.timestamp_seconds(F.lead("at").over(order)).alias("valid_to"))


MEMBER_ATTRIBUTE_HISTORY_SQL = r"""
WITH visits AS (
  SELECT user_id, CAST(start_time AS TIMESTAMP) AS moment, gender, CAST(age AS VARCHAR) AS age, education, profession, income, marriage
  FROM user_behavior_h WHERE user_id IS NOT NULL AND regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND TRY_CAST(start_time AS TIMESTAMP) IS NOT NULL),
held AS (
  SELECT user_id, attribute, moment, max(value) AS value
  FROM (UNPIVOT visits ON gender, age, education, profession, income, marriage INTO NAME attribute VALUE value) GROUP BY ALL),
starts AS (
  SELECT *, lag(value) OVER (PARTITION BY user_id, attribute ORDER BY moment) AS before FROM held
  QUALIFY before IS NULL OR before != value)
SELECT user_id, attribute, value, moment AS valid_from,
       lead(moment) OVER (PARTITION BY user_id, attribute ORDER BY moment) AS valid_to FROM starts
"""


def user_retention_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users first seen on a day are active on it and on each later day."""
    log = read_table(spark, source_dir, "app_user_log").where(F.col("user_id").isNotNull() & valid_day("pt"))
    active = log.select("user_id", F.to_date("pt", "yyyyMMdd").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))  # a user has at most one row per day
    counts = (active.withColumn("first_day", first)
              .groupBy("first_day", F.date_diff("day", "first_day").alias("day_offset")).agg(F.count("*").alias("active_users")))
    cohort = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_users", cohort)


USER_RETENTION_DAILY_SQL = r"""
WITH active AS (
  SELECT DISTINCT user_id, CAST(try_strptime(pt, '%Y%m%d') AS DATE) AS day FROM app_user_log
  WHERE user_id IS NOT NULL AND regexp_full_match(pt, '\d{8}') AND try_strptime(pt, '%Y%m%d') IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS day_offset, count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM active JOIN firsts USING (user_id) JOIN cohorts USING (first_day) GROUP BY first_day, day_offset
"""


def visit_last_app_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store visit with the member's last app event at or before it; null where there is none.

    Visits and events are put in one order per member and day first.  Only the
    visits and the last event of each day then go on to the order per member,
    so a very busy member's events are spread over many tasks.
    """
    visits = (read_table(spark, source_dir, "user_behavior_h").withColumn("at", epoch_seconds("start_time"))
              .where("user_id IS NOT NULL AND at IS NOT NULL").select("user_id", "store_id", "at").distinct())
    members = cut_lineage(visits.select("user_id").distinct())
    member = F.col("user_id").try_cast("bigint")
    events = (read_table(spark, source_dir, "app_user_log").where(member.cast("string") == F.col("user_id"))
              .select(member.alias("user_id"), epoch_seconds("server_time").alias("at"), "event").where("at IS NOT NULL"))
    day = F.floor(F.col("at") / 86400)
    rows = (events.withColumn("is_visit", F.lit(False))
            .unionByName(visits.withColumn("is_visit", F.lit(True)), allowMissingColumns=True)
            .repartition("user_id", day))  # else the window's shuffle carries the day as a column
    in_day = Window.partitionBy("user_id", day).orderBy("at", "is_visit", "event")
    event = F.when(~F.col("is_visit"), F.struct("at", "event"))
    kept = (rows.select("user_id", "store_id", "at", "is_visit", F.last(event, ignorenulls=True).over(in_day).alias("seen"),
                        F.lead("at").over(in_day).isNull().alias("ends_day"))
            .where("is_visit OR ends_day").drop("ends_day").join(members, "user_id", "left_semi"))
    seen = F.last("seen", ignorenulls=True).over(Window.partitionBy("user_id").orderBy("at", "is_visit"))
    return (kept.withColumn("seen", seen).where("is_visit")
            .select("user_id", "store_id", F.timestamp_seconds("at").alias("visit_time"),
                    F.timestamp_seconds("seen.at").alias("last_event_time"), "seen.event",
                    (F.col("at") - F.col("seen.at")).alias("seconds_before")))


# ``event`` is left out: any event of that second may be given.
VISIT_LAST_EVENT_TIME_SQL = r"""
WITH visits AS (
  SELECT DISTINCT user_id, store_id, CAST(start_time AS TIMESTAMP) AS visit_time FROM user_behavior_h
  WHERE user_id IS NOT NULL AND regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND TRY_CAST(start_time AS TIMESTAMP) IS NOT NULL),
events AS (
  SELECT DISTINCT user_id, CAST(server_time AS TIMESTAMP) AS moment FROM app_user_log
  WHERE regexp_full_match(server_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(server_time AS TIMESTAMP) IS NOT NULL)
SELECT v.user_id, store_id, visit_time, moment AS last_event_time, date_diff('second', moment, visit_time) AS seconds_before
FROM visits v ASOF LEFT JOIN events e ON CAST(v.user_id AS VARCHAR) = e.user_id AND e.moment <= visit_time
"""


def member_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user of the app or the stores: devices, last app use, visits and main store.

    The main store is the one with most visits, the smallest id on a tie.  Times
    that are not ``yyyy-MM-dd HH:mm:ss`` are left out of the latest ones.  Both
    sides are counted per device and per store first, which splits busy users.
    """
    app = (identity_rows(read_table(spark, source_dir, "app_user_log"))
           .groupBy("user_id", "device_id").agg(F.max(epoch_seconds("server_time")).alias("at"))
           .groupBy("user_id").agg(F.count("*").alias("devices"), F.timestamp_seconds(F.max("at")).alias("last_app_time")))
    by_store = (read_table(spark, source_dir, "user_behavior_h").where("user_id IS NOT NULL").distinct()
                .groupBy("user_id", "store_id")
                .agg(F.count("*").alias("visits"), F.max(epoch_seconds("start_time")).alias("at")))
    busiest = F.min(F.when(F.col("store_id").isNotNull(), F.struct(-F.col("visits"), "store_id")))
    stores = by_store.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(
        F.sum("visits").alias("visits"), F.count("store_id").alias("stores"),
        busiest["store_id"].alias("main_store_id"), F.timestamp_seconds(F.max("at")).alias("last_visit_time"))
    return (app.join(stores, "user_id", "full").fillna(0, ["devices", "visits", "stores"])
            .select("user_id", "devices", "last_app_time", "visits", "stores", "main_store_id", "last_visit_time"))


MEMBER_PROFILE_SQL = r"""
WITH app AS (
  SELECT user_id, count(DISTINCT coalesce(android_id, device_id)) AS devices,
         max(TRY_CAST(server_time AS TIMESTAMP)) FILTER (regexp_full_match(server_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')) AS last_app_time
  FROM app_user_log WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY user_id),
seen AS (SELECT DISTINCT * FROM user_behavior_h WHERE user_id IS NOT NULL),
main AS (
  SELECT user_id, store_id FROM seen WHERE store_id IS NOT NULL GROUP BY user_id, store_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, store_id) = 1),
stores AS (
  SELECT user_id, count(*) AS visits, count(DISTINCT store_id) AS stores,
         max(TRY_CAST(start_time AS TIMESTAMP)) FILTER (regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')) AS last_visit_time
  FROM seen GROUP BY user_id),
visitors AS (
  SELECT CAST(stores.user_id AS VARCHAR) AS user_id, visits, stores, store_id AS main_store_id, last_visit_time
  FROM stores LEFT JOIN main ON main.user_id = stores.user_id)
SELECT user_id, coalesce(devices, 0) AS devices, last_app_time, coalesce(visits, 0) AS visits,
       coalesce(stores, 0) AS stores, main_store_id, last_visit_time
FROM app FULL JOIN visitors USING (user_id)
"""
