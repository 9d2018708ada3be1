"""Edge cases on small hand-built rows: id resolution, partition filters, ties, keys, writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyfold.functions import (
    epoch_seconds,
    preferred_id,
    time_text_of_seconds,
    two_digit_hour,
    valid_day,
    valid_time_text,
    whole_number,
)
from keyfold.operators.keyed import KeySpec, delete_by_key, latest_by_key, load_snapshot, upsert
from keyfold.plans.identity import identity_rows, map_devices
from keyfold.sources import catalog


def test_preferred_device_and_raw_filter(spark):
    log = spark.createDataFrame([
        ("u1", "a", "d", "2024-11-06 10:00:00", "20241106"),
        ("u2", None, "d", "2024-11-06 10:00:00", "20241106"),
        ("u3", "a", None, "2024-11-06 10:00:00", "20241106"),
        ("u4", "", "d", "2024-11-06 10:00:00", "20241106"),
        (None, "a", "d", "2024-11-06 10:00:00", "20241106"),
    ], "user_id string, android_id string, device_id string, server_time string, pt string")
    got = {(r.user_id, r.device_id) for r in identity_rows(log).collect()}
    assert got == {("u1", "a"), ("u2", "d"), ("u4", "")}


def test_half_open_numeric_day_range(spark):
    log = spark.createDataFrame(
        [("u", None, "d", "t", pt) for pt in ["20221031", "20221101", "20221130", "20221201", "bad"]],
        "user_id string, android_id string, device_id string, server_time string, pt string")
    got = sorted(r.pt for r in identity_rows(log, 20221101, 20221201).collect())
    assert got == ["20221101", "20221130"]


def test_hour_read_as_number(spark):
    df = spark.createDataFrame([("07",), ("7",), ("bad",), ("24",)], "hour string")
    got = {r.hour for r in df.where(whole_number("hour") == 7).collect()}
    assert got == {"07", "7"}
    assert [r[0] for r in df.select(two_digit_hour("hour")).collect()] == ["07", "07", None, None]


def test_text_order_of_users(spark):
    mapping = spark.createDataFrame([("9", "a", "t1"), ("10", "b", "t2")],
                                    "user_id string, device_id string, server_time string")
    assert [r.user_id for r in mapping.orderBy("user_id", "server_time").collect()] == ["10", "9"]


def test_epoch_seconds_is_utc_and_strict(spark):
    df = spark.createDataFrame([("2022-04-11 07:00:00",), ("junk",), ("2024-02-30 07:00:00",),
                                ("2024-11-01 7:00:00",), (None,), ("2024-11-01 23:59:59",)], "s string")
    for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(epoch_seconds("s")).collect()]
        assert got == [1649660400, None, None, None, None, 1730505599]
        back = [r[0] for r in df.select(time_text_of_seconds(epoch_seconds("s"))).collect()]
        assert back == ["2022-04-11 07:00:00", None, None, None, None, "2024-11-01 23:59:59"]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_and_time_validity(spark):
    df = spark.createDataFrame([("20240229", "2024-02-29 00:00:00"), ("20230229", "2023-02-29 00:00:00"),
                                ("2024111", "2024-11-01 24:00:00"), ("2024-11-01", "2024/11/01 10:00:00")],
                               "d string, t string")
    got = [(r[0], r[1]) for r in df.select(valid_day("d"), valid_time_text("t")).collect()]
    assert got == [(True, True), (False, False), (False, False), (False, False)]


def test_threshold_keeps_two_and_three_devices(spark):
    from keyfold.plans.identity import devices_by_user
    mapping = spark.createDataFrame(
        [("a", "1", None), ("b", "1", None), ("b", "2", None), ("c", "1", None), ("c", "2", None),
         ("c", "3", None)], "user_id string, device_id string, server_time string")
    got = {r.user_id: r.total for r in devices_by_user(mapping).where("total >= 2").collect()}
    assert got == {"b": 2, "c": 3}


def test_last_seen_ignores_nulls(spark):
    rows = spark.createDataFrame([("u", "d", None), ("u", "d", "2024-01-01 00:00:00"), ("v", "e", None)],
                                 "user_id string, device_id string, server_time string")
    got = {(r.user_id, r.server_time) for r in map_devices(rows).collect()}
    assert got == {("u", "2024-01-01 00:00:00"), ("v", None)}


def test_tied_ordering_value_same_winner_under_any_partitioning(spark):
    rows = [(1, 5, f"payload-{i}") for i in range(40)] + [(2, None, "x"), (2, None, "y"), (2, 3, "z")]
    df = spark.createDataFrame(rows, "k int, ts int, p string")
    winners = set()
    for n in (1, 3, 7):
        got = latest_by_key(df.repartition(n), ["k"], ["ts"]).orderBy("k").collect()
        winners.add(tuple(tuple(r) for r in got))
    assert len(winners) == 1
    (result,) = winners
    assert result[1] == (2, 3, "z")
    assert result[0][1] == 5


def test_composite_keys_stay_apart(spark):
    df = spark.createDataFrame([("a", None, 1), (None, "a", 1), ("a,b", "c", 1), ("a", "b,c", 1),
                                ("a", None, 2)], "k1 string, k2 string, ts int")
    got = latest_by_key(df, ["k1", "k2"], ["ts"]).collect()
    assert len(got) == 4
    assert {(r.k1, r.k2): r.ts for r in got}[("a", None)] == 2


def test_upsert_and_delete_with_null_key_parts(spark):
    cur = spark.createDataFrame([("a", None, 1), ("b", "x", 1), ("c", "y", 1)], "k1 string, k2 string, v int")
    batch = spark.createDataFrame([("a", None, 9), ("d", "z", 9)], "k1 string, k2 string, v int")
    got = {(r.k1, r.k2): r.v for r in upsert(cur, batch, ["k1", "k2"]).collect()}
    assert got == {("a", None): 9, ("b", "x"): 1, ("c", "y"): 1, ("d", "z"): 9}
    doomed = spark.createDataFrame([("b", "x"), ("q", "q")], "k1 string, k2 string")
    left = {(r.k1, r.k2) for r in delete_by_key(cur, doomed, ["k1", "k2"]).collect()}
    assert left == {("a", None), ("c", "y")}


def test_snapshot_refuses_to_overwrite_its_input(spark, tmp_path):
    path = str(tmp_path / "t")
    spec = KeySpec(("k",), "ts")
    df = spark.createDataFrame([(1, 1), (1, 2)], "k int, ts int")
    load_snapshot(df, path, spec)
    again = spark.read.parquet(path)
    with pytest.raises(ValueError):
        load_snapshot(again, path, spec)
    assert spark.read.parquet(path).count() == 1


def test_write_sequence_and_sibling_partition(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("name", StringType()), StructField("num", LongType()),
                         StructField("pt1", StringType()), StructField("pt2", StringType())])
    name = "edge_partitioned"
    catalog.drop_table(spark, name)
    catalog.create_table(spark, name, schema, partition_by=("pt1", "pt2"), location=str(tmp_path / "t"))
    rows = catalog.sequence_source(spark, 100, 2)
    with_parts = catalog.sequence_source(spark, 100, 2, constants={"pt1": "2018", "pt2": "0601"})
    part = {"pt1": "2018", "pt2": "0601"}
    counts = []
    catalog.static_partition_append(rows, name, part)
    counts.append(spark.table(name).count())
    catalog.static_partition_overwrite(rows, name, part)
    counts.append(spark.table(name).count())
    catalog.dynamic_partition_append(with_parts, name)
    counts.append(spark.table(name).count())
    catalog.dynamic_partition_overwrite(with_parts, name)
    counts.append(spark.table(name).count())
    assert counts == [100, 100, 200, 100]
    sibling = catalog.sequence_source(spark, 100, 2, constants={"pt1": "2018", "pt2": "0602"})
    catalog.dynamic_partition_overwrite(sibling, name)
    parts = {(r.pt1, r.pt2) for r in spark.table(name).select("pt1", "pt2").distinct().collect()}
    assert parts == {("2018", "0601"), ("2018", "0602")}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC" or \
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    assert catalog.list_partitions(spark, name).count() == 2
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)


def test_csv_values_round_trip(spark, tmp_path):
    path = str(tmp_path / "csv")
    df = spark.createDataFrame([("a,b", 1), ("", 2), (None, 3), (' say "hi" ', 4)], "name string, num bigint")
    catalog.export_csv(df, path)
    files = [p for p in (tmp_path / "csv").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    lines = sorted(files[0].read_text().splitlines())
    assert lines == ['" say ""hi"" ",4', '"",2', '"a,b",1', ",3"]
    import csv
    parsed = sorted(tuple(r) for r in csv.reader(files[0].read_text().splitlines()))
    assert parsed == [("", "2"), ("", "3"), (' say "hi" ', "4"), ("a,b", "1")]


def test_preferred_id_empty_string_counts(spark):
    df = spark.createDataFrame([("", "d"), (None, "d")], "a string, d string")
    assert [r[0] for r in df.select(preferred_id("a", "d")).collect()] == ["", "d"]


def test_distinct_estimate_counts_empty_text_and_skips_nulls(spark):
    from keyfold.functions import distinct_estimate
    df = spark.createDataFrame([("g", ""), ("g", "a"), ("g", None), ("g", "a"), ("h", None)],
                               "g string, v string")
    got = {r.g: r.n for r in df.groupBy("g").agg(distinct_estimate("v", 12).alias("n")).collect()}
    assert got == {"g": 2.0, "h": 0.0}
