"""Identity mapping: from the raw app log to one row per (user, device), and reports on it.

The mapping keeps, for each account and resolved device, the last time the
device was seen.  A device resolves to the Android id when the event carries
one (an empty string counts as present), else to the stored device id.  Rows
are filtered on the *stored* device id before resolution, so an event with
only an Android id is dropped.  All ids are compared exactly as stored.

Reports read the mapping back from the keyed table the mapping job writes;
pass ``mapping_path=<path>`` to report on a table written earlier instead of
rebuilding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import (
    day_text,
    distinct_estimate,
    epoch_seconds,
    preferred_id,
    time_text_of_seconds,
    valid_time_text,
    whole_number,
)
from keyfold.operators.components import connected_components
from keyfold.operators.history import COMMIT, DELETED, HistoryTable, compact
from keyfold.operators.keyed import KeySpec, latest_by_key, write_keyed
from keyfold.operators.linked_groups import LinkedGroups
from keyfold.session import cut_lineage, scratch_path
from keyfold.sources.catalog import external_table, temp_view
from keyfold.sources.layout import by_partition
from keyfold.sources.tables import read_table

# Default reporting window of the identity jobs: log days [start, end) as yyyyMMdd numbers.
DEFAULT_START = 20241105
DEFAULT_END = 20241125

ID_SPEC = KeySpec(keys=("user_id", "device_id"), ordering="server_time")
MAPPING_COLUMNS = "user_id STRING, device_id STRING, server_time STRING"


def identity_rows(log: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Log rows that take part in the mapping, with the resolved device id and numeric day.

    ``start``/``end`` bound the day partition as a half-open numeric range; a
    day that is not a whole number never passes.  Without bounds, every row
    with a user id and a stored device id passes.
    """
    day = whole_number("pt")
    keep = F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
    if start is not None:
        keep = keep & (day >= start)
    if end is not None:
        keep = keep & (day < end)
    return log.where(keep).select(
        "user_id",
        preferred_id("android_id", "device_id").alias("device_id"),
        "server_time",
        "pt",
        day.alias("day"),
    )


def latest_time_text(rows: DataFrame, keys: list[str], column: str = "server_time") -> DataFrame:
    """One row per ``keys`` with the greatest non-null ``column`` compared as text.

    Well-formed times (``yyyy-MM-dd HH:mm:ss``, fixed width) order as text
    exactly as their epoch seconds do, so the log is first reduced by a hash
    aggregate to the greatest seconds per key and malformed text (null for
    well-formed times).  The few rows per key that remain give the text maximum.
    Both steps combine before their shuffle.
    """
    malformed = F.when(~valid_time_text(column), F.col(column))
    reduced = (rows.withColumn("__text", malformed).groupBy(*keys, "__text")
                   .agg(F.max(epoch_seconds(column)).alias("__secs")))
    latest = reduced.groupBy(*keys).agg(F.max("__secs").alias("__secs"), F.max("__text").alias("__text"))
    return latest.select(*keys, F.greatest(time_text_of_seconds("__secs"), F.col("__text")).alias(column))


def map_devices(rows: DataFrame) -> DataFrame:
    """One row per (user, device) with its greatest non-null server time as text.

    This grouped maximum is the keyed load with ``server_time`` as ordering
    field, and an account with a third of all events ships one partial row
    per map task.
    """
    return latest_time_text(rows, ["user_id", "device_id"])


def expose_mapping(spark: SparkSession, path: str, view: str = "id_mapping") -> DataFrame:
    """Register the keyed mapping at ``path`` for SQL under its declared columns."""
    return external_table(spark, view, MAPPING_COLUMNS, path)


def id_mapping(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
               end: int = DEFAULT_END, target: str | None = None,
               view: str = "id_mapping") -> DataFrame:
    """Build the identity table from ``app_user_log`` and return it as exposed to SQL.

    The table is written as a keyed table on (user_id, device_id) with
    ordering field server_time, replacing what ``target`` held.
    """
    log = read_table(spark, source_dir, "app_user_log")
    target = target or scratch_path(spark, "id_mapping")
    write_keyed(map_devices(identity_rows(log, start, end)), target, ID_SPEC)
    return expose_mapping(spark, target, view)


def _mapping(spark: SparkSession, source_dir: str, start: int, end: int,
             mapping_path: str | None = None) -> DataFrame:
    """The identity table: read from ``mapping_path`` when given, else built from the log first."""
    if mapping_path:
        return expose_mapping(spark, mapping_path)
    return id_mapping(spark, source_dir, start, end)


def devices_by_user(mapping: DataFrame) -> DataFrame:
    return mapping.groupBy("user_id").agg(F.count_distinct("device_id").alias("total"))


def multi_device_users(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
                       end: int = DEFAULT_END, minimum: int = 2,
                       mapping_path: str | None = None) -> DataFrame:
    """Users mapped to at least ``minimum`` distinct devices, with that number."""
    mapping = _mapping(spark, source_dir, start, end, mapping_path)
    return devices_by_user(mapping).where(F.col("total") >= minimum)


def multi_device_detail(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
                        end: int = DEFAULT_END, minimum: int = 2,
                       mapping_path: str | None = None) -> DataFrame:
    """Every mapping row of multi-device users, sorted by user and last-seen time as text."""
    mapping = _mapping(spark, source_dir, start, end, mapping_path)
    # Stored first, so that adaptive execution can split the rows of an account with very many devices.
    users = cut_lineage(devices_by_user(mapping).where(F.col("total") >= minimum).select("user_id"))
    return (mapping.join(users, "user_id", "left_semi")
                   .orderBy(F.col("user_id").asc(), F.col("server_time").asc()))


def shared_devices(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
                   end: int = DEFAULT_END, minimum: int = 2,
                       mapping_path: str | None = None) -> DataFrame:
    """Devices the mapping assigns to at least ``minimum`` distinct accounts."""
    mapping = _mapping(spark, source_dir, start, end, mapping_path)
    return (mapping.groupBy("device_id").agg(F.count_distinct("user_id").alias("users"))
                   .where(F.col("users") >= minimum))


def devices_per_user_histogram(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
                               end: int = DEFAULT_END,
                       mapping_path: str | None = None) -> DataFrame:
    """How many users have one, two, three ... devices."""
    mapping = _mapping(spark, source_dir, start, end, mapping_path)
    per_user = mapping.groupBy("user_id").agg(F.count_distinct("device_id").alias("devices"))
    return per_user.groupBy("devices").agg(F.count("*").alias("users"))


def user_last_seen(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
                   end: int = DEFAULT_END,
                       mapping_path: str | None = None) -> DataFrame:
    """Each user's last-seen time over all devices, a device seen then, and the device count."""
    mapping = _mapping(spark, source_dir, start, end, mapping_path)
    return mapping.groupBy("user_id").agg(
        F.max("server_time").alias("last_seen"),
        F.max_by("device_id", "server_time").alias("last_device"),
        F.count_distinct("device_id").alias("devices"),
    )


def new_devices_daily(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
                      end: int = DEFAULT_END) -> DataFrame:
    """Per day, the user-device pairs and the users seen for the first time in the range."""
    rows = identity_rows(read_table(spark, source_dir, "app_user_log"), start, end)
    first = rows.groupBy("user_id", "device_id").agg(F.min("day").alias("day"))
    pairs = first.groupBy("day").agg(F.count("*").alias("new_pairs"))
    users = (first.groupBy("user_id").agg(F.min("day").alias("day"))
                  .groupBy("day").agg(F.count("*").alias("new_users")))
    text = F.col("day").cast("string")
    return (pairs.join(users, "day", "full")
                 .select(F.when(F.length(text) > 8, text).otherwise(F.lpad(text, 8, "0")).alias("pt"),
                         F.coalesce("new_pairs", F.lit(0)).alias("new_pairs"),
                         F.coalesce("new_users", F.lit(0)).alias("new_users")))


def one_id_components(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
                      end: int = DEFAULT_END,
                       mapping_path: str | None = None) -> DataFrame:
    """Group accounts linked through shared devices, however long the chain.

    The mapping is read as a bipartite graph of users and devices.  Node ids
    carry a one-character tag ('0' for users, '1' for devices) so that every
    user sorts before every device and users keep their text order; the
    smallest node of a component is then its smallest user.
    """
    mapping = _mapping(spark, source_dir, start, end, mapping_path)
    edges = mapping.select(F.concat(F.lit("0"), "user_id").alias("src"),
                           F.concat(F.lit("1"), "device_id").alias("dst"))
    labels = connected_components(edges)
    is_user = F.substring("node", 1, 1) == "0"
    sizes = cut_lineage(labels.groupBy("component").agg(  # stored first, so that a giant group can be split
        F.count(F.when(is_user, 1)).alias("group_users"),
        F.count(F.when(~is_user, 1)).alias("group_devices"),
    ))
    users = labels.where(is_user).select(F.substring("node", 2, 1 << 30).alias("user_id"), "component")
    return (users.join(sizes, "component")
                 .select("user_id", F.substring("component", 2, 1 << 30).alias("one_id"),
                         "group_users", "group_devices"))


def one_id_changes_daily(spark: SparkSession, source_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END,
                         root: str | None = None) -> DataFrame:
    """Accounts whose one id is new or different after each log day in [start, end).

    The groups are kept under ``root``.  With the same ``root``, a later run
    takes up the days that it has not seen yet, and reads no others.
    """
    root = root or scratch_path(spark, "one_id")
    groups = LinkedGroups(spark, root)
    start = max(start, groups.things.newest().number + 1)
    rows = identity_rows(read_table(spark, source_dir, "app_user_log"), start, end)
    pairs = rows.select("day", F.col("user_id").alias("member"), F.col("device_id").alias("thing")).distinct()
    path = scratch_path(spark, "one_id_pairs")  # the log is read once, whatever the number of days
    by_partition(pairs, ["day"]).write.partitionBy("day").parquet(path)
    pairs = spark.read.schema(pairs.schema).parquet(path)
    for day, in pairs.select("day").distinct().orderBy("day").collect():
        groups.add_day(day, pairs.where(F.col("day") == day).select("member", "thing"))
    return groups.changes().select(day_text(F.col("day")).alias("pt"), F.col("member").alias("user_id"),
                                   F.col("name").alias("one_id"), F.col("previous").alias("previous_one_id"))


def approx_devices_per_user(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
                            end: int = DEFAULT_END, lg_k: int = 12) -> DataFrame:
    """Estimated distinct devices per user from an HLL sketch (error about 1.6% at ``lg_k=12``)."""
    rows = identity_rows(read_table(spark, source_dir, "app_user_log"), start, end)
    return rows.groupBy("user_id").agg(distinct_estimate("device_id", lg_k).alias("devices_est"))


def daily_history(spark: SparkSession, source_dir: str, start: int, end: int, target: str | None = None) -> HistoryTable:
    """Store the mapping's days [start, end) as a merge-on-read history keyed on (user_id, device_id).

    Each whole-number day in range becomes a commit (instant ``yyyyMMdd000000000``).
    All days are stored in one job.
    """
    rows = identity_rows(read_table(spark, source_dir, "app_user_log"), start, end)
    instant = F.concat(day_text(F.col("day")), F.lit("000000000")).alias(COMMIT)
    latest = latest_time_text(rows, ["user_id", "device_id", "day", "pt"])  # pt as stored; spellings of a day may differ
    daily = (latest_by_key(latest, ["user_id", "device_id", "day"], ["server_time"])
                 .select(instant, "user_id", "device_id", F.lit(False).alias(DELETED), "server_time", "pt"))
    payload = daily.drop(COMMIT).schema
    table = HistoryTable.create(spark, target or scratch_path(spark, "id_mapping_daily"),
                                payload, ID_SPEC)
    days = rows.select("day").distinct().select(instant)
    table.append(daily, commits=days, skip_done=True)
    return table


def id_mapping_daily_upsert(spark: SparkSession, source_dir: str, start: int = DEFAULT_START,
                            end: int = DEFAULT_END, target: str | None = None) -> DataFrame:
    """Maintain the mapping with one commit per log day, a later day replacing a pair's row."""
    table = daily_history(spark, source_dir, start, end, target)
    return table.current().select("user_id", "device_id", "server_time", "pt")


def id_mapping_compaction(spark: SparkSession, source_dir: str, start: int = 20241101, end: int = 20241201,
                          keep: int = 20, target: str | None = None) -> DataFrame:
    """Fold the daily mapping history into a baseline and its newest days, so that reads stay bounded.

    With more than ``keep`` days, the oldest of the newest ``keep`` becomes the
    baseline: every pair seen until then, with its row of the latest day.  The
    folded history goes to ``target``; the full one stays as it is.  Returns
    all rows of the folded history, with their commit's day as ``pt``.
    """
    history = daily_history(spark, source_dir, start, end)
    folded = compact(history, target or scratch_path(spark, "id_mapping_folded"), keep=keep, trigger=keep)
    day = F.expr(f"left({COMMIT}, length({COMMIT}) - 9)").alias("pt")
    return folded.rows().select(day, "user_id", "device_id", "server_time")


def id_mapping_growth(spark: SparkSession, source_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END,
                      target: str | None = None, view: str = "id_mapping_history") -> DataFrame:
    """Per day, the size of the whole mapping after that day's commit: users, pairs, users with several devices.

    The history's complete commits are exposed to SQL as ``view``.  A user's new
    devices are counted per day before they are ordered, so a user brings at
    most one row per day to a task.
    """
    temp_view(daily_history(spark, source_dir, start, end, target).rows(), view)
    return spark.sql(f"""
        WITH pairs AS (
          SELECT user_id, device_id, min({COMMIT}) AS {COMMIT} FROM {view} GROUP BY user_id, device_id),
        gains AS (
          SELECT {COMMIT}, user_id, count(*) AS devices FROM pairs GROUP BY {COMMIT}, user_id),
        totals AS (
          SELECT *, sum(devices) OVER (PARTITION BY user_id ORDER BY {COMMIT}) AS total FROM gains),
        days AS (
          SELECT {COMMIT}, count_if(total = devices) AS users, sum(devices) AS pairs,
                 count_if(total >= 2 AND total - devices < 2) AS multi_device_users
          FROM totals GROUP BY {COMMIT}
          UNION ALL SELECT DISTINCT {COMMIT}, 0L, 0L, 0L FROM {view}),
        daily AS (
          SELECT {COMMIT}, sum(users) AS users, sum(pairs) AS pairs, sum(multi_device_users) AS multi_device_users
          FROM days GROUP BY {COMMIT})
        SELECT left({COMMIT}, length({COMMIT}) - 9) AS pt, sum(users) OVER w AS users, sum(pairs) OVER w AS pairs,
               sum(multi_device_users) OVER w AS multi_device_users
        FROM daily WINDOW w AS (ORDER BY {COMMIT})""")


__all__ = [
    "approx_devices_per_user",
    "daily_history",
    "devices_per_user_histogram",
    "expose_mapping",
    "id_mapping",
    "id_mapping_compaction",
    "id_mapping_daily_upsert",
    "id_mapping_growth",
    "identity_rows",
    "map_devices",
    "multi_device_detail",
    "multi_device_users",
    "new_devices_daily",
    "one_id_components",
    "shared_devices",
    "user_last_seen",
]


# Reference SQL (DuckDB) over the raw tables, stating what the identity queries return.
_RANGE_ROWS_SQL = """
SELECT user_id, coalesce(android_id, device_id) AS device_id, server_time, pt,
       try_cast(pt AS BIGINT) AS day
FROM app_user_log
WHERE try_cast(pt AS BIGINT) >= 20241105 AND try_cast(pt AS BIGINT) < 20241125
  AND user_id IS NOT NULL AND device_id IS NOT NULL
"""

ID_MAPPING_SQL = f"""
SELECT user_id, device_id, max(server_time) AS server_time
FROM ({_RANGE_ROWS_SQL}) r GROUP BY user_id, device_id
"""

MULTI_DEVICE_USERS_SQL = f"""
SELECT user_id, count(DISTINCT device_id) AS total FROM ({ID_MAPPING_SQL}) m
GROUP BY user_id HAVING count(DISTINCT device_id) >= 2
"""

MULTI_DEVICE_DETAIL_SQL = f"""
SELECT * FROM ({ID_MAPPING_SQL}) m
WHERE user_id IN (SELECT user_id FROM ({MULTI_DEVICE_USERS_SQL}) u)
ORDER BY user_id, server_time
"""

SHARED_DEVICES_SQL = f"""
SELECT device_id, count(DISTINCT user_id) AS users FROM ({ID_MAPPING_SQL}) m
GROUP BY device_id HAVING count(DISTINCT user_id) >= 2
"""

DEVICES_PER_USER_HISTOGRAM_SQL = f"""
SELECT devices, count(*) AS users FROM (
  SELECT user_id, count(DISTINCT device_id) AS devices FROM ({ID_MAPPING_SQL}) m GROUP BY user_id
) d GROUP BY devices
"""

NEW_DEVICES_DAILY_SQL = f"""
WITH r AS ({_RANGE_ROWS_SQL}),
p AS (SELECT min(day) AS day FROM r GROUP BY user_id, device_id),
u AS (SELECT min(day) AS day FROM r GROUP BY user_id),
pc AS (SELECT day, count(*) AS new_pairs FROM p GROUP BY day),
uc AS (SELECT day, count(*) AS new_users FROM u GROUP BY day)
SELECT lpad(CAST(coalesce(pc.day, uc.day) AS VARCHAR), 8, '0') AS pt,
       coalesce(new_pairs, 0) AS new_pairs, coalesce(new_users, 0) AS new_users
FROM pc FULL JOIN uc ON pc.day = uc.day
"""

ID_MAPPING_DAILY_UPSERT_SQL = f"""
WITH d AS (
  SELECT user_id, device_id, day, max(server_time) AS server_time
  FROM ({_RANGE_ROWS_SQL}) r GROUP BY user_id, device_id, day)
SELECT user_id, device_id, server_time, lpad(CAST(day AS VARCHAR), 8, '0') AS pt
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, device_id ORDER BY day DESC) AS rn FROM d) x
WHERE rn = 1
"""

ALL_DAYS_MAPPING_SQL = """
SELECT user_id, coalesce(android_id, device_id) AS device_id, max(server_time) AS server_time
FROM app_user_log WHERE user_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY user_id, coalesce(android_id, device_id)
"""

ALL_DAYS_MULTI_DEVICE_USERS_SQL = f"""
SELECT user_id, count(DISTINCT device_id) AS total FROM ({ALL_DAYS_MAPPING_SQL}) m
GROUP BY user_id HAVING count(DISTINCT device_id) >= 2
"""

ID_MAPPING_GROWTH_SQL = f"""
WITH seen AS ({_RANGE_ROWS_SQL}),
state AS (
  SELECT DISTINCT days.day, user_id, device_id
  FROM (SELECT DISTINCT day FROM seen) days JOIN seen ON seen.day <= days.day),
users AS (SELECT day, user_id, count(*) AS devices FROM state GROUP BY day, user_id)
SELECT lpad(CAST(day AS VARCHAR), 8, '0') AS pt, count(*) AS users, CAST(sum(devices) AS BIGINT) AS pairs,
       count(*) FILTER (devices >= 2) AS multi_device_users
FROM users GROUP BY day
"""

ID_MAPPING_COMPACTION_SQL = f"""
WITH seen AS ({_RANGE_ROWS_SQL.replace(str(DEFAULT_START), "20241101").replace(str(DEFAULT_END), "20241201")}),
daily AS (SELECT day, user_id, device_id, max(server_time) AS server_time FROM seen GROUP BY day, user_id, device_id),
cutoff AS (SELECT min(day) AS first FROM (SELECT DISTINCT day FROM daily ORDER BY day DESC LIMIT 20))
SELECT lpad(CAST(greatest(day, first) AS VARCHAR), 8, '0') AS pt, user_id, device_id, server_time
FROM daily, cutoff
QUALIFY row_number() OVER (PARTITION BY greatest(day, first), user_id, device_id ORDER BY day DESC) = 1
"""
