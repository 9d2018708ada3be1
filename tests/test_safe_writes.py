"""Replacing tables safely, exact text checks, days of any size, and skewed joins."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from keyfold.functions import day_text, valid_time_text
from keyfold.operators.components import connected_components
from keyfold.operators.history import HistoryTable
from keyfold.operators.keyed import KeySpec, read_keyed, write_keyed
from keyfold.plans import behavior, identity, trip_json, trips
from keyfold.sources.schemas import TABLES


def test_a_table_is_not_overwritten_from_itself(spark, tmp_path):
    path = f"{tmp_path}/with a space"
    spec = KeySpec(keys=("k",), ordering="v")
    write_keyed(spark.range(3).selectExpr("id AS k", "id AS v"), path, spec)
    with pytest.raises(ValueError, match="cannot overwrite"):
        write_keyed(read_keyed(spark, path).where("k > 0"), path, spec)
    assert read_keyed(spark, path).count() == 3


def test_full_replacement_in_a_session_set_to_dynamic_overwrite(spark, tmp_path):
    spec = KeySpec(keys=("k",), ordering="v", partition_by=("p",))
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    try:
        for rows in ([(1, 1, "a"), (2, 1, "")], [(3, 1, ""), (4, 1, None)]):
            write_keyed(spark.createDataFrame(rows, "k int, v int, p string"), f"{tmp_path}/t", spec)
    finally:
        spark.conf.unset(key)
    assert sorted((r.k, r.p) for r in read_keyed(spark, f"{tmp_path}/t").collect()) == [(3, ""), (4, None)]


def test_text_after_a_json_object_is_rejected(spark, tmp_path):
    record = json.dumps({"ts": 1, "uuid": "u", "rider": "r", "driver": "d", "begin_lat": 0.5, "begin_lon": 0.5,
                         "end_lat": 0.5, "end_lon": 0.5, "fare": 1.5, "partitionpath": ""})
    bad = [record + end for end in ("]", "] junk", "],[1", ",1", " {}", '],"x"')]
    lines = [("20240101000000000", k, line) for k, line in enumerate([record, *bad])]
    feed = spark.createDataFrame(lines, TABLES["trip_json"])
    good = trip_json.ingest_feed(feed, f"{tmp_path}/good", f"{tmp_path}/bad").collect()
    assert [(r.line_no, r.partitionpath) for r in good] == [(0, "")]
    stored = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert sorted(r.line_no for r in stored) == list(range(1, len(lines))) and {r.reason for r in stored} == {"not_json"}


def test_times_with_a_line_break_are_malformed_and_stay_as_stored(spark):
    rows = spark.createDataFrame([("u", "d", "2024-11-01 10:00:00\n"), ("u", "d", "2024-11-01 09:00:00"), ("v", "d", None)],
                                 "user_id string, device_id string, server_time string")
    assert [r[0] for r in rows.select(valid_time_text("server_time")).collect()] == [False, True, False]
    mapped = identity.map_devices(rows)
    assert {r.user_id: r.server_time for r in mapped.collect()} == {"u": "2024-11-01 10:00:00\n", "v": None}
    assert "Join" not in mapped._jdf.queryExecution().executedPlan().toString()


def test_days_of_any_size_become_commits_in_numeric_order(spark, tmp_path):
    days = [-(1 << 63), -20, -5, 0, 20241101, 99999999, 100000000, 202411010, (1 << 63) - 1]
    text = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d bigint").select(day_text(F.col("d"))).collect()]
    assert text == sorted(text) and text[4] == "20241101"
    visits = [(7, "early", "-5"), (7, "late", "202411010"), (7, "usual", "20241101"), (8, "early", "-5")]
    rows = [(user, gender, "2024-11-01 10:00:00", pt, "7") for user, gender, pt in visits]
    raw = spark.createDataFrame(rows, "user_id bigint, gender string, start_time string, pt string, hour string")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in TABLES["user_behavior_h"].fields if f.name not in raw.columns}
    raw.withColumns(missing).write.parquet(f"{tmp_path}/user_behavior_h.parquet")
    state = behavior.behavior_hourly_backfill(spark, str(tmp_path)).collect()
    assert {r.user_id: r.gender for r in state} == {7: "late", 8: "early"}


def test_a_hub_is_split_when_its_edges_are_joined(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    from keyfold.operators import components
    hub = spark.range(1, 30001, numPartitions=8).selectExpr("CASE WHEN id % 4 = 0 THEN id - 1 ELSE 0L END AS a", "id AS b")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        linked = components._large_star(hub, components.stored(components._neighbourhoods(hub), "components"))
        linked.collect()
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
        assert {r.component for r in connected_components(hub, "a", "b").collect()} == {0}
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_copies_and_feeds_read_a_stored_history(spark, tmp_path):
    changes = [("20240101000000000", "insert", 1, "a"), ("20240102000000000", "delete", 2, "a"), ("20240103000000000", "insert", 3, "b")]
    rows = [(c, op, ts, k, None, None, None, None, None, None, None, "p") for c, op, ts, k in changes]
    batches = spark.createDataFrame(rows, TABLES["trip_batches"])
    path = trips.write_history(spark, batches, f"{tmp_path}/history").path
    feed = trips.trip_incremental_pull(spark, "", begin=changes[0][0], history=path)
    assert sorted((r.uuid, r.is_deleted) for r in feed.collect()) == [("a", True), ("b", False)]
    clone = trips.trip_clone_from_history(spark, "", instant=changes[0][0], history=path, target=f"{tmp_path}/clone")
    assert [r.uuid for r in clone.collect()] == ["a"]
    assert len(HistoryTable(spark, path).commits()) == 3
