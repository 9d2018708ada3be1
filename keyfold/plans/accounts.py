"""Which accounts and ids belong together: accounts with mostly the same devices, and the ids of one device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.components import connected_components
from keyfold.plans.identity import DEFAULT_END, DEFAULT_START, identity_rows
from keyfold.session import stored
from keyfold.sources.tables import read_table


def candidate_pairs(rows: DataFrame, least: float) -> DataFrame:
    """Pairs of owners (owner_a, size_a, owner_b, size_b) that may share ``least`` of their items.

    Each set is put in order, rarest item first.  Two sets that are similar
    enough have an item in common among their first few (prefix filtering).
    For the first such item, its places in both sets bound how many more can
    follow.  Items therefore match sizes and places first, and owners only
    where these can still lead to a similar pair.  An item that very many
    owners have costs nothing where they have little else in common.
    """
    counts = stored(rows.groupBy("item").agg(F.count("*").alias("owners")), "items")
    own = Window.partitionBy("owner")
    ranked = rows.join(counts, "item").select("owner", "item", F.count("*").over(own).alias("size"),
                                              F.row_number().over(own.orderBy("owners", "item")).alias("place"))
    # Bounds are a little loose, so that rounding can't drop a pair; pairs are judged exactly later.
    ranked = stored(ranked.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1), "items")
    kinds = ranked.select("item", "size", "place").distinct()
    a, b = (kinds.select("item", *(F.col(c).alias(f"{c}_{side}") for c in ("size", "place"))) for side in "ab")
    possible = 1 + F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    matched = stored(a.join(b, "item").where(
        possible >= (F.col("size_a") + F.col("size_b")) * (least / (1 + least)) - 1e-9), "items")
    a, b = (ranked.select("item", *(F.col(c).alias(f"{c}_{side}") for c in ("owner", "size", "place"))) for side in "ab")
    return (a.join(matched, ["item", "size_a", "place_a"]).join(b, ["item", "size_b", "place_b"])
            .where("owner_a < owner_b").select("owner_a", "size_a", "owner_b", "size_b").distinct())


def similar_sets(rows: DataFrame, least: float) -> DataFrame:
    """Pairs of owners whose sets of items have a Jaccard similarity of ``least`` or more.

    ``rows`` holds distinct (owner, item) pairs.  Returns owner_a, owner_b (the
    greater one), shared (common items) and similarity.  No pair is missed.
    """
    # The smaller set is listed, and its items are looked up in the other.
    small, large = (F.when(F.col("size_a") <= F.col("size_b"), F.col(f"owner_{x}")).otherwise(F.col(f"owner_{y}"))
                    for x, y in ("ab", "ba"))
    listed = candidate_pairs(rows, least).withColumns({"owner": small, "other": large}).join(rows, "owner")
    both = listed.join(rows.select(F.col("owner").alias("other"), "item"), ["other", "item"])
    shared = both.groupBy("owner_a", "owner_b", "size_a", "size_b").agg(F.count("*").alias("shared"))
    return (shared.withColumn("similarity", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
            .where(F.col("similarity") >= least).select("owner_a", "owner_b", "shared", "similarity"))


def similar_device_accounts(spark: SparkSession, source_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END,
                            least: float = 0.5) -> DataFrame:
    """Pairs of accounts that have at least ``least`` of their devices in common.  An empty id is no device."""
    rows = identity_rows(read_table(spark, source_dir, "app_user_log"), start, end).where("device_id != ''")
    pairs = stored(rows.select(F.col("user_id").alias("owner"), F.col("device_id").alias("item")).distinct(), "items")
    return similar_sets(pairs, least).withColumnsRenamed(
        {"owner_a": "user_a", "owner_b": "user_b", "shared": "shared_devices"})


SIMILAR_DEVICE_ACCOUNTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT user_id, coalesce(android_id, device_id) AS device_id FROM app_user_log
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND TRY_CAST(pt AS BIGINT) >= 20241105 AND TRY_CAST(pt AS BIGINT) < 20241125),
held AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM pairs WHERE device_id != '')
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_devices,
       count(*) / (any_value(a.size) + any_value(b.size) - count(*)) AS similarity
FROM held a JOIN held b ON a.device_id = b.device_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id HAVING count(*) / (any_value(a.size) + any_value(b.size) - count(*)) >= 0.5
"""


def _device_text(c: str) -> Column:
    """An id without surrounding spaces, A to Z as a to z; null when nothing is left."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.nullif(F.translate(F.trim(c), capitals, capitals.lower()), F.lit(""))


def device_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every id of the app log with the smallest id of its device, and the device's numbers of ids and users.

    Ids that occur in one row belong to one device, and so do ids linked through a chain of rows.
    """
    log = read_table(spark, source_dir, "app_user_log")
    rows = (log.select(_device_text("android_id").alias("a"), _device_text("device_id").alias("b"), "user_id")
            .select(F.coalesce("a", "b").alias("id"), F.coalesce("b", "a").alias("other"), "user_id").where("id IS NOT NULL"))
    rows = stored(rows.distinct(), "aliases")
    ids = connected_components(rows, "id", "other").select(F.col("node").alias("id"), F.col("component").alias("device"))
    users = (rows.where("user_id IS NOT NULL").select("id", "user_id").distinct().join(ids, "id")
             .select("device", "user_id").distinct().groupBy("device").agg(F.count("*").alias("users")))
    sizes = ids.groupBy("device").agg(F.count("*").alias("device_ids")).join(users, "device", "left")
    return ids.join(stored(sizes, "aliases"), "device").select("id", "device", "device_ids", F.coalesce("users", F.lit(0)).alias("users"))


DEVICE_ALIASES_SQL = """
WITH RECURSIVE texts AS (
  SELECT DISTINCT nullif(translate(trim(android_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS a,
                  nullif(translate(trim(device_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS b, user_id
  FROM app_user_log),
seen AS (SELECT a AS id, user_id FROM texts WHERE a IS NOT NULL UNION SELECT b, user_id FROM texts WHERE b IS NOT NULL),
links AS (SELECT a, b FROM texts WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM texts WHERE a IS NOT NULL AND b IS NOT NULL),
reached AS (SELECT DISTINCT id, id AS other FROM seen UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
named AS (SELECT id, min(other) AS device FROM reached GROUP BY id)
SELECT id, device, count(*) OVER (PARTITION BY device) AS device_ids,
       (SELECT count(DISTINCT user_id) FROM seen JOIN named o USING (id) WHERE o.device = n.device) AS users
FROM named n
"""
