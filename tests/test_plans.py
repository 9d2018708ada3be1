"""Plan shape: filters reach the scan, top-1 per key combines before its shuffle, no Python UDFs."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, StructField, StructType

from comparison import data_dir
from keyfold.plans import activity, behavior, identity, trips
from keyfold.sources.schemas import APP_USER_LOG, USER_BEHAVIOR_H
from keyfold.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_filters_and_pruned_columns_reach_the_scan(spark):
    source = data_dir("sf0.001")
    rows = identity.identity_rows(read_table(spark, source, "app_user_log"), 20241105, 20241125)
    text = plan(identity.map_devices(rows))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(user_id)" in pushed and "IsNotNull(device_id)" in pushed
    assert "props" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_latest_per_key_limits_before_the_shuffle(spark):
    source = data_dir("sf0.001")
    df = trips.state_rows(trips.trip_batches(spark, source))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") == 2
    assert "Partial" in text and "Final" in text
    full = plan(df)
    assert full.count("Exchange hashpartitioning") <= 1


def test_snapshot_slice_is_a_single_shuffle(spark):
    source = data_dir("sf0.001")
    rows = behavior.profile_rows(behavior.hour_slice(read_table(spark, source, "user_behavior_h"), 20241111, 7))
    from keyfold.operators.keyed import latest_by_key
    text = latest_by_key(rows, ["user_id"], ["ts"])._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") == 2
    assert "IsNotNull(user_id)" in text.split("PushedFilters: [")[1].split("]")[0]


def test_valid_visits_are_shuffled_once_and_kept_once(spark):
    row = dict.fromkeys(behavior.BEHAVIOR_COLUMNS) | {
        "user_id": 1, "store_id": 5, "lat": 0.0, "lng": 2.5, "start_time": "2024-11-11 07:10:00", "pt": "20241111", "hour": "7"}
    changes = [{}, {}, {"hour": "07"}, {"lat": -0.0}, {"lat": None}, {"city": ""}, {"city": ""}, {"city": None, "store_id": None},
               {"user_id": 2}, {"user_id": None}, {"start_time": "2024-11-11"}, {"hour": "24"}]
    rows = [tuple((row | change).values()) + ((row | change)["store_id"] == 5 or None,) for change in changes]
    df = behavior.valid_visits(spark.createDataFrame(rows, StructType(USER_BEHAVIOR_H.fields + [StructField("__known_store", BooleanType())])))
    assert plan(df).count("Exchange ") == 1 and plan(df).count("Sort ") == 1
    kept = [(r.user_id, str(r.lat), r.city, r.hour, r.visit_time is not None) for r in df.collect()]
    assert sorted(kept, key=str) == sorted([(1, "0.0", None, "07", True), (1, "None", None, "07", True), (1, "0.0", "", "07", True),
                                            (2, "0.0", None, "07", True)], key=str)


def store(spark, path, schema, rows):
    """Write ``rows`` as a raw table at ``path``, with null in every column they leave out."""
    named = [tuple((dict.fromkeys(schema.names) | row).values()) for row in rows]
    spark.createDataFrame(named, schema).write.parquet(str(path))


def test_last_app_event_is_found_within_the_day_or_before_it(spark, tmp_path):
    times = {1: ["2024-11-01 09:00:00", "2024-11-03 10:00:00", "2024-11-03 10:00:00", "2024-11-03 23:59:59"], 2: ["2024-11-03 10:00:00"],
             3: ["2024-11-03"], None: ["2024-11-03 10:00:00"]}
    store(spark, tmp_path / "user_behavior_h.parquet", USER_BEHAVIOR_H, [{"user_id": user, "start_time": t} for user, ts in times.items() for t in ts])
    store(spark, tmp_path / "app_user_log.parquet", APP_USER_LOG, [{"user_id": user, "server_time": t, "event": e} for user, t, e in [
        ("1", "2024-11-01 09:00:01", "click"), ("1", "2024-11-02 08:00:00", "pay"), ("1", "2024-11-02 08:00:00", None),
        ("1", "2024-11-02 08:00:00", "click"), ("1", "2024-11-03 10:00:01", "share"), ("1", "2024-11-03 23:59:59", None),
        ("01", "2024-11-03 09:00:00", "click"), ("x", "2024-11-03 09:00:00", "click"), (None, "2024-11-03 09:00:00", "click"),
        ("2", "2024-11-03 9:00:00", "click"), ("4", "2024-11-03 09:00:00", "click")]])
    df = activity.visit_last_app_event(spark, str(tmp_path))
    assert {(r.user_id, str(r.visit_time), r.event, r.seconds_before) for r in df.collect()} == {
        (1, "2024-11-01 09:00:00", None, None), (1, "2024-11-03 10:00:00", "pay", 93600), (1, "2024-11-03 23:59:59", None, 0),
        (2, "2024-11-03 10:00:00", None, None)}
    assert df.count() == 4
    above = plan(df).split("Union")[0]
    assert above.count("Exchange hashpartitioning") == 2 and "SortAggregate" not in plan(df)  # by member and day, then by member


def test_funnel_shuffles_one_narrow_row_per_second(spark, tmp_path):
    days = {
        "a": [("09:00:00", "add_cart"), ("09:00:00", "page_view"), ("09:00:00", "page_view"), ("09:30:00", "pay"), ("23:50:00", "page_view")],
        "b": [("09:00:00", "pay"), ("09:00:01", "page_view"), ("09:00:02", None), ("09:00:03", "add_cart"), ("09:30:04", "pay")],
        "": [("09:00:00", None), ("09:10:00", "PAGE_VIEW")], None: [("09:00:00", "page_view")]}
    rows = [{"user_id": user, "server_time": f"2024-11-01 {t}", "event": e} for user, events in days.items() for t, e in events]
    rows += [{"user_id": "a", "server_time": "2024-11-02 00:10:00", "event": "add_cart"}, {"user_id": "a", "server_time": "2024-11-02", "event": "pay"}]
    store(spark, tmp_path / "app_user_log.parquet", APP_USER_LOG, rows)
    df = activity.app_funnel_daily(spark, str(tmp_path))
    combined = [line for line in plan(df).splitlines() if "HashAggregate" in line][-1]
    assert combined.count("partial_") == 1 and "keys=[user_id" in combined
    assert [(str(r.day), *r[1:]) for r in df.collect()] == [("2024-11-01", 5, 3, 3, 1)]


def test_history_reads_prune_to_logged_commits(spark, tmp_path):
    from keyfold.operators.history import HistoryTable
    from keyfold.operators.keyed import KeySpec
    payload = spark.createDataFrame([], "id bigint, is_deleted boolean, ts bigint").schema
    table = HistoryTable.create(spark, str(tmp_path / "h"), payload, KeySpec(("id",), "ts"))
    for day in (1, 2, 3):
        table.append(spark.createDataFrame([(f"2024010{day}000000000", 1, False, day)],
                                           "commit_time string, id bigint, is_deleted boolean, ts bigint"))
    text = plan(table.current(as_of="20240102000000000"))
    part_filters = text.split("PartitionFilters: [")[1].split("]")[0]
    assert "commit_time" in part_filters and "20240103000000000" not in part_filters
    assert table.current(as_of="20240102000000000").first().ts == 2
