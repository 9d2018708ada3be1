"""Streams fed in several pieces, stopped and restarted from saved progress, end where batch jobs do."""

from __future__ import annotations

import json
import os
import shutil

import pytest

from comparison import data_dir, normalise
from keyfold.plans import identity, trips
from keyfold.streaming import jobs as streams


def split_table(spark, source: str, table: str, folder: str, pieces: int) -> None:
    """Write ``table`` as a folder of ``pieces`` part files, each later delivered as one micro-batch."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    df.repartition(pieces).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def same(a, b):
    return normalise(tuple(r) for r in a.collect()) == normalise(tuple(r) for r in b.collect())


@pytest.fixture
def pieces(spark, tmp_path):
    source = data_dir("sf0.001")
    folder = str(tmp_path / "feed")
    for t in ("app_user_log", "trip_batches", "trip_json", "user_behavior_h"):
        split_table(spark, source, t, folder, 4)
    return source, folder


def test_id_mapping_stream_restarts(spark, pieces, tmp_path):
    source, folder = pieces
    root = str(tmp_path / "run")
    streams.stream_id_mapping(spark, folder, root=root, files_per_trigger=1)
    again = streams.stream_id_mapping(spark, folder, root=root, files_per_trigger=1)
    batch = identity.map_devices(identity.identity_rows(
        spark.read.parquet(f"{source}/app_user_log.parquet")))
    assert same(again, batch.select("user_id", "device_id", "server_time"))


def test_trip_stream_resumes_after_stop(spark, pieces, tmp_path):
    source, folder = pieces
    staged = str(tmp_path / "staged")
    os.makedirs(f"{staged}/trip_batches.parquet")
    parts = sorted(p for p in os.listdir(f"{folder}/trip_batches.parquet") if p.endswith(".parquet"))
    root = str(tmp_path / "run")
    for i, part in enumerate(parts):
        shutil.copy(f"{folder}/trip_batches.parquet/{part}", f"{staged}/trip_batches.parquet/{part}")
        if i in (0, 2):
            streams.stream_trip_upserts(spark, staged, root=root, files_per_trigger=1)
    final = streams.stream_trip_upserts(spark, staged, root=root, files_per_trigger=1)
    expected = trips.state_rows(trips.trip_batches(spark, source))
    assert final.count() == expected.count()
    keys = final.select("uuid", "partitionpath", "commit_time")
    assert same(keys, expected.select("uuid", "partitionpath", "commit_time"))


def test_json_stream_counts_each_line_once(spark, pieces, tmp_path):
    from keyfold.plans import trip_json
    source, folder = pieces
    dup = f"{folder}/trip_json.parquet"
    spark.read.parquet(dup).limit(50).write.mode("append").parquet(dup)
    got = streams.stream_trip_json_ingest(spark, folder, root=str(tmp_path / "run"), files_per_trigger=1)
    assert same(got, trip_json.trip_json_ingest(spark, source))


def test_multi_device_stream_equals_batch_over_stream_table(spark, pieces, tmp_path):
    source, folder = pieces
    got = streams.stream_multi_device_users(spark, folder, root=str(tmp_path / "run"), files_per_trigger=1)
    mapping = streams.stream_id_mapping(spark, folder, root=str(tmp_path / "map"), files_per_trigger=1)
    want = identity.devices_by_user(mapping).where("total >= 2")
    assert same(got, want)


def test_stateful_streams_recover_state_between_runs(spark, pieces, tmp_path):
    source, folder = pieces
    staged = str(tmp_path / "staged")
    for table in ("app_user_log", "user_behavior_h"):
        os.makedirs(f"{staged}/{table}.parquet")
    parts = {t: sorted(p for p in os.listdir(f"{folder}/{t}.parquet") if p.endswith(".parquet"))
             for t in ("app_user_log", "user_behavior_h")}
    roots = {"map": str(tmp_path / "map"), "latest": str(tmp_path / "latest"),
             "active": str(tmp_path / "active")}
    for i in range(len(parts["app_user_log"])):
        for t in parts:
            shutil.copy(f"{folder}/{t}.parquet/{parts[t][i]}", f"{staged}/{t}.parquet/{parts[t][i]}")
        mapping = streams.stream_id_mapping(spark, staged, root=roots["map"], files_per_trigger=1)
        latest = streams.stream_behavior_latest(spark, staged, root=roots["latest"], files_per_trigger=1)
        active = streams.stream_app_daily_active(spark, staged, root=roots["active"], files_per_trigger=1)
    log = spark.read.parquet(f"{source}/app_user_log.parquet")
    want = identity.map_devices(identity.identity_rows(log)).select("user_id", "device_id", "server_time")
    assert same(mapping, want)
    assert latest.count() == spark.read.parquet(f"{source}/user_behavior_h.parquet") \
        .where("user_id IS NOT NULL").select("user_id").distinct().count()
    from pyspark.sql import functions as F
    daily = log.distinct().groupBy("pt").agg(F.count_distinct("user_id").alias("active_users"),
                                            F.count("*").alias("events"))
    assert same(active.select("pt", "active_users", "events"), daily)


def test_json_stream_keeps_an_empty_partition_path(spark, tmp_path):
    from keyfold.plans import trip_json
    from keyfold.sources.tables import read_table
    record = dict(ts=1, uuid="u", rider="r", driver="d", begin_lat=.1, begin_lon=.2, end_lat=.3, end_lon=.4, fare=5.5)
    rows = [("20241101000000000", k, json.dumps(record | {"partitionpath": p})) for k, p in enumerate(["", "2024/11/01"])]
    folder = str(tmp_path / "feed")
    spark.createDataFrame(rows, read_table(spark, data_dir("sf0.001"), "trip_json").schema) \
        .write.parquet(f"{folder}/trip_json.parquet")
    got = streams.stream_trip_json_ingest(spark, folder, root=str(tmp_path / "run"))
    assert sorted(r.partitionpath for r in got.collect()) == ["", "2024/11/01"]
    assert same(got, trip_json.trip_json_ingest(spark, folder))
