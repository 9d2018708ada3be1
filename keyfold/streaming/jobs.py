"""Streaming jobs over the raw tables read as file streams.

Each job is a Structured Streaming query that saves its progress (offsets and
operator state) under a checkpoint location, so a stopped job resumes where
it stopped.  The query functions here run the stream until everything
available has arrived (``trigger(availableNow=True)``) and return the
resulting table; the same builders serve a long-running deployment with a
processing-time trigger.  ``files_per_trigger`` caps the files per micro-batch
(all available files by default).

Late and out-of-order rows must still count however late they arrive, so the
stateful operators keep their state without a watermark; their state is
partitioned by key across the state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.functions import utc_timestamp, valid_time_text
from keyfold.operators.keyed import KeySpec
from keyfold.operators.live import BoundedHistory, CurrentTable
from keyfold.plans.behavior import BEHAVIOR_SPEC, PROFILE_COLUMNS, SNAPSHOT_COLUMNS, profile_rows
from keyfold.plans.identity import ID_SPEC, identity_rows
from keyfold.plans.trip_json import OUTPUT_COLUMNS, classify_lines, rejected_lines, valid_records
from keyfold.plans.trips import STATE_COLUMNS, TRIP_PAYLOAD, TRIP_SPEC, history_rows
from keyfold.session import scratch_path
from keyfold.sources.tables import read_stream
from keyfold.streaming.sinks import BatchPartitionSink, KeyedStreamSink


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update") -> None:
    """Run ``stream`` into ``sink`` until all available input is processed."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def pair_last_seen(log: DataFrame) -> DataFrame:
    """Running last-seen time per (user, resolved device) over a log stream."""
    return identity_rows(log).groupBy("user_id", "device_id").agg(
        F.max("server_time").alias("server_time"))


def stream_id_mapping(spark: SparkSession, source_dir: str, root: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Keep the identity table current from the app log stream; return it once caught up."""
    root = root or scratch_path(spark, "stream_id_mapping")
    stream = pair_last_seen(read_stream(spark, source_dir, "app_user_log", files_per_trigger))
    payload = StructType([f for f in stream.schema.fields])
    sink = KeyedStreamSink(spark, f"{root}/table", payload, ID_SPEC)
    run_available(stream, sink, f"{root}/progress")
    return sink.current().select("user_id", "device_id", "server_time")


def stream_multi_device_users(spark: SparkSession, source_dir: str, root: str | None = None,
                              minimum: int = 2, files_per_trigger: int | None = None) -> DataFrame:
    """Users seen on at least ``minimum`` distinct resolved devices in the app log stream."""
    root = root or scratch_path(spark, "stream_multi_device_users")
    pairs = identity_rows(read_stream(spark, source_dir, "app_user_log", files_per_trigger)) \
        .select("user_id", "device_id").dropDuplicates()
    counts = pairs.groupBy("user_id").agg(F.count("*").alias("total"))
    sink = KeyedStreamSink(spark, f"{root}/table", counts.schema, KeySpec(("user_id",), "total"))
    run_available(counts, sink, f"{root}/progress")
    return sink.current().where(F.col("total") >= minimum).select("user_id", "total")


def stream_trip_upserts(spark: SparkSession, source_dir: str, root: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Apply trip change batches to the keyed trip table as they stream in; return it once caught up.

    The table is current after every micro-batch: each rewrites the parts that
    hold its keys.  Pieces of a commit may arrive in several micro-batches.
    """
    root = root or scratch_path(spark, "stream_trip_upserts")
    table = CurrentTable(spark, f"{root}/table", TRIP_PAYLOAD, TRIP_SPEC)
    run_available(read_stream(spark, source_dir, "trip_batches", files_per_trigger),
                  lambda batch, batch_id: table.apply(batch_id, history_rows(batch)),
                  f"{root}/progress", output_mode="append")
    return table.current().select(*STATE_COLUMNS)


def stream_trip_history_bounded(spark: SparkSession, source_dir: str, root: str | None = None, keep: int = 20,
                                trigger: int = 30, files_per_trigger: int | None = None) -> DataFrame:
    """Load trip commits from a stream into a history table that folds itself; return it once caught up.

    With more than ``trigger`` commits, all but the newest ``keep`` are folded
    into the oldest of those.  Commits must arrive in order, though each may come
    in several pieces.
    """
    root = root or scratch_path(spark, "stream_trip_history")
    history = BoundedHistory(spark, f"{root}/table", TRIP_PAYLOAD, TRIP_SPEC, keep, trigger)
    run_available(read_stream(spark, source_dir, "trip_batches", files_per_trigger),
                  lambda batch, batch_id: history.add(batch_id, history_rows(batch)),
                  f"{root}/progress", output_mode="append")
    return history.rows()


def stream_trip_json_ingest(spark: SparkSession, source_dir: str, root: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Parse the JSON trip feed as a stream; quarantine bad lines; return the typed records."""
    root = root or scratch_path(spark, "stream_trip_json_ingest")
    feed = read_stream(spark, source_dir, "trip_json", files_per_trigger).dropDuplicates(["line_no"])
    records = BatchPartitionSink(f"{root}/records", ["partitionpath"])
    quarantine = BatchPartitionSink(f"{root}/quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            records(valid_records(classified), batch_id)
            quarantine(rejected_lines(classified), batch_id)
        finally:
            classified.unpersist()

    run_available(feed, sink, f"{root}/progress", output_mode="append")
    schema = valid_records(classify_lines(spark.createDataFrame(
        [], "commit_time string, line_no bigint, line string"))).schema
    return records.read(spark, schema).select(*OUTPUT_COLUMNS)


def stream_behavior_latest(spark: SparkSession, source_dir: str, root: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Each member's latest behavior row, by ts, as rows stream in (arrival order plays no part)."""
    root = root or scratch_path(spark, "stream_behavior_latest")
    rows = profile_rows(read_stream(spark, source_dir, "user_behavior_h", files_per_trigger)
                        .where(F.col("user_id").isNotNull()))
    rest = [c for c in PROFILE_COLUMNS if c != "user_id"]
    best = rows.groupBy("user_id").agg(F.max(F.struct("ts", *rest)).alias("best")) \
        .select("user_id", *[F.col("best")[c].alias(c) for c in rest], F.col("best")["ts"].alias("ts"))
    sink = KeyedStreamSink(spark, f"{root}/table", best.schema, BEHAVIOR_SPEC)
    run_available(best, sink, f"{root}/progress")
    return sink.current().select(*SNAPSHOT_COLUMNS)


def stream_app_daily_active(spark: SparkSession, source_dir: str, root: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Per day: distinct active accounts and distinct rows of the app log stream.

    Two streaming queries share the source: one deduplicates whole rows, by a
    digest that its state keeps instead of them, and counts them per day.  The
    other deduplicates (day, account) pairs.
    """
    root = root or scratch_path(spark, "stream_app_daily_active")
    log = read_stream(spark, source_dir, "app_user_log", files_per_trigger)
    digest = F.unhex(F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256))
    events = log.select("pt", digest.alias("digest")).dropDuplicates().groupBy("pt").agg(F.count("*").alias("events"))
    users = (log.where(F.col("user_id").isNotNull()).select("pt", "user_id").dropDuplicates()
             .groupBy("pt").agg(F.count("*").alias("active_users")))
    ev_sink = KeyedStreamSink(spark, f"{root}/events", events.schema, KeySpec(("pt",), "events"))
    us_sink = KeyedStreamSink(spark, f"{root}/users", users.schema, KeySpec(("pt",), "active_users"))
    run_available(events, ev_sink, f"{root}/progress-events")
    run_available(users, us_sink, f"{root}/progress-users")
    ev = ev_sink.current().select("pt", "events")
    us = us_sink.current().select("pt", "active_users")
    return ev.join(us, "pt", "left").select(
        "pt", F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"), "events")


def stream_store_hourly_visits(spark: SparkSession, source_dir: str, root: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Visits and distinct visitors per store in hourly event-time windows of the start time.

    Rows whose start time is not ``yyyy-MM-dd HH:mm:ss`` are skipped; a late row
    counts in its own window whenever it arrives.
    """
    root = root or scratch_path(spark, "stream_store_hourly_visits")
    b = read_stream(spark, source_dir, "user_behavior_h", files_per_trigger)
    timed = (b.where(valid_time_text("start_time"))
              .withColumn("window_start", F.window(utc_timestamp("start_time"), "1 hour")["start"]))
    visits = timed.groupBy("store_id", "window_start").agg(F.count("*").alias("visits"))
    visitors = (timed.where(F.col("user_id").isNotNull())
                .select("store_id", "window_start", "user_id").dropDuplicates()
                .groupBy("store_id", "window_start").agg(F.count("*").alias("visitors")))
    key = KeySpec(("store_id", "window_start"), "visits")
    v_sink = KeyedStreamSink(spark, f"{root}/visits", visits.schema, key)
    u_sink = KeyedStreamSink(spark, f"{root}/visitors", visitors.schema,
                             KeySpec(("store_id", "window_start"), "visitors"))
    run_available(visits, v_sink, f"{root}/progress-visits")
    run_available(visitors, u_sink, f"{root}/progress-visitors")
    v = v_sink.current().select("store_id", "window_start", "visits")
    u = u_sink.current().select("store_id", "window_start", "visitors")
    return v.join(u, ["store_id", "window_start"], "left").select(
        "store_id", "window_start", "visits",
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"))
