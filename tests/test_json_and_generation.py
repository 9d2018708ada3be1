"""JSON feed parsing, JSON export, generated payloads and approximate estimates."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from comparison import data_dir, duck_rows
from keyfold.plans import applog, behavior, identity, trip_json, trips

INT = ("ts",)
STR = ("uuid", "rider", "driver", "partitionpath")
NUM = ("begin_lat", "begin_lon", "end_lat", "end_lon", "fare")
FIELDS = trip_json.RECORD_FIELDS


def classify(line: str):
    """The feed rules stated with Python's json module."""
    t = line.strip()
    if t == "":
        return "empty", None
    try:
        obj = json.loads(t)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if any(f not in obj for f in FIELDS):
        return "missing_field", None
    if any(obj[f] is None for f in FIELDS):
        return "null_field", None
    for f in FIELDS:
        v = obj[f]
        if f in INT and (not isinstance(v, int) or isinstance(v, bool)):
            return "bad_type", None
        if f in STR and not isinstance(v, str):
            return "bad_type", None
        if f in NUM and (not isinstance(v, (int, float)) or isinstance(v, bool)):
            return "bad_type", None
    return None, obj


GOOD = {"ts": 1, "uuid": "u-1", "rider": "rider-1", "driver": "driver-1", "begin_lat": 0.25,
        "begin_lon": 0.5, "end_lat": 0.75, "end_lon": 1, "fare": 12.5, "partitionpath": "2024/11/01"}


def variants():
    # Made-up feed lines for the test: one good record and broken copies of it.
    good = json.dumps(GOOD)
    yield good
    yield "  \t" + good + " \n"
    yield json.dumps({**GOOD, "rider": "a}b {x} Zoë ✓ \"q\"", "note": "ünï"})
    yield ""
    yield "   "
    yield good[:-5]
    yield good + " x"
    yield good + ", {}"
    yield "[" + good + "]"
    yield json.dumps({k: v for k, v in GOOD.items() if k != "fare"})
    yield json.dumps({**GOOD, "driver": None})
    yield json.dumps({**GOOD, "fare": "12.50"})
    yield json.dumps({**GOOD, "ts": 1.5})
    yield json.dumps({**GOOD, "uuid": 7})
    yield json.dumps({**GOOD, "fare": True})


def test_made_up_lines_follow_the_rules(spark):
    lines = list(variants())
    df = spark.createDataFrame([("c1", i, line) for i, line in enumerate(lines)],
                               "commit_time string, line_no bigint, line string")
    classified = trip_json.classify_lines(df)
    got = {r.line_no: r.reason for r in classified.select("line_no", "reason").collect()}
    assert got == {i: classify(line)[0] for i, line in enumerate(lines)}
    records = {r.line_no: r for r in trip_json.valid_records(classified).collect()}
    assert records[2].rider == "a}b {x} Zoë ✓ \"q\""
    assert records[0].end_lon == 1.0 and records[1].fare == 12.5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_against_python_json(spark, scale):
    source = data_dir(scale)
    _, rows = duck_rows(source, "SELECT DISTINCT commit_time, line_no, line FROM trip_json")
    expected_rejects = {}
    expected_records = {}
    for commit, line_no, line in rows:
        reason, obj = classify(line)
        if reason:
            expected_rejects[line_no] = reason
        else:
            expected_records[line_no] = (commit, line_no, *[obj[f] for f in FIELDS])
    rejects = {r.line_no: r.reason for r in trip_json.trip_json_rejects(spark, source).collect()}
    assert rejects == expected_rejects
    got = {r.line_no: tuple(r) for r in trip_json.trip_json_ingest(spark, source).collect()}
    assert got == expected_records
    upserted = trip_json.trip_json_upsert(spark, source).collect()
    best = {}
    for rec in expected_records.values():
        key = (rec[3], rec[-1])
        rank = (rec[0], rec[2])
        best.setdefault(key, []).append((rank, rec))
    assert {(r.uuid, r.partitionpath) for r in upserted} == set(best)
    for r in upserted:
        cands = best[(r.uuid, r.partitionpath)]
        top = max(rank for rank, _ in cands)
        assert (r.commit_time, r.ts) == top


def test_records_to_json_round_trip(spark):
    source = data_dir("odd")
    out = trips.trip_records_to_json(spark, source).collect()
    _, rows = duck_rows(source, "SELECT commit_time, ts, uuid, rider, driver, begin_lat, begin_lon, "
                                "end_lat, end_lon, fare, partitionpath FROM trip_batches "
                                "WHERE op IN ('insert', 'update')")
    want = Counter((r[0], *r[1:]) for r in rows)
    got = Counter()
    for r in out:
        obj = json.loads(r.json)
        assert list(obj) == list(FIELDS)
        assert (obj["uuid"], obj["partitionpath"]) == (r.uuid, r.partitionpath)
        got[(r.commit_time, *[obj[f] for f in FIELDS])] += 1
    assert got == want


def test_generated_payload_is_split_independent(spark):
    source = data_dir("sf0.01")
    a = trips.generate_trip_payload(spark, source)
    keys = trips.trip_batches(spark, source).select("uuid", "partitionpath").distinct()
    b = trips.generate_payload(keys.repartition(5), "20241122093000000", 20241101)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == keys.count()
    stats = a.agg(F.min("fare"), F.max("fare"), F.min("begin_lat"), F.max("end_lon")).first()
    assert 0 <= stats[0] and stats[1] < 100 and 0 <= stats[2] and stats[3] < 1
    row = a.first()
    assert row.ts == 0 and row.rider == "rider-20241122093000000" and row.driver == "driver-20241122093000000"
    sub = trips.generate_payload(keys.limit(10), "20241122093000000", 20241101)
    assert sub.exceptAll(a).count() == 0


def test_generated_updates(spark):
    source = data_dir("sf0.01")
    ups = trips.generate_trip_updates(spark, source, n=5000)
    assert ups.count() == 5000
    present = trips.state_rows(trips.trip_batches(spark, source)).select("uuid", "partitionpath")
    assert ups.select("uuid", "partitionpath").subtract(present).count() == 0
    assert ups.select("uuid", "partitionpath").distinct().count() < 5000
    again = trips.generate_updates(present.repartition(3), 5000, "20241121093000000", 20241101)
    assert ups.exceptAll(again).count() == 0
    one = spark.createDataFrame([("only", "2024/11/01")], "uuid string, partitionpath string")
    single = trips.generate_updates(one, 5, "c", 1).collect()
    assert len(single) == 5 and {r.uuid for r in single} == {"only"}
    assert len({r.fare for r in single}) == 5


def _within(est: dict, exact: dict, share: float, most: float, loose: float):
    assert set(est) == set(exact)
    errs = [abs(est[k] - exact[k]) / exact[k] if exact[k] else abs(est[k]) for k in exact]
    assert max(errs) <= loose
    assert sum(e <= most for e in errs) >= share * len(errs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_stated_error(spark, scale):
    source = data_dir(scale)
    exact = {r[0]: r[1] for r in duck_rows(source, """
        SELECT user_id, count(DISTINCT coalesce(android_id, device_id)) FROM app_user_log
        WHERE try_cast(pt AS BIGINT) >= 20241105 AND try_cast(pt AS BIGINT) < 20241125
          AND user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY user_id""")[1]}
    est = {r.user_id: r.devices_est for r in identity.approx_devices_per_user(spark, source).collect()}
    _within(est, exact, 0.95, 0.05, 0.20)
    exact = {r[0]: r[1] for r in duck_rows(
        source, "SELECT pt, count(DISTINCT user_id) FROM app_user_log GROUP BY pt")[1]}
    est = {r.pt: r.users_est for r in applog.approx_daily_active_users(spark, source).collect()}
    _within(est, exact, 1.0, 0.02, 0.02)
    exact = {(r[0], r[1]): r[2] for r in duck_rows(
        source, "SELECT store_id, pt, count(DISTINCT user_id) FROM user_behavior_h GROUP BY ALL")[1]}
    est = {(r.store_id, r.pt): r.visitors_est
           for r in behavior.approx_store_daily_visitors(spark, source).collect()}
    _within(est, exact, 0.95, 0.05, 0.20)


def test_fare_quantiles_rank_error(spark):
    source = data_dir("sf0.01")
    fares = sorted(r.fare for r in trips.state_rows(trips.trip_batches(spark, source)).collect()
                   if r.fare is not None)
    n = len(fares)
    for r in trips.approx_fare_quantiles(spark, source).collect():
        below = sum(f <= r.fare_est for f in fares)
        assert abs(below / n - r.q) <= 0.01 + 1 / n


def test_init_history_table_is_idempotent_and_strict(spark):
    source = data_dir("sf0.001")
    spark.sql("DROP TABLE IF EXISTS trips_history_test")
    first = trips.init_history_table(spark, source, name="trips_history_test")
    assert first.count() == 0 and first.columns == [f.name for f in trips.TRIP_HISTORY.fields]
    trips.init_history_table(spark, source, name="trips_history_test")
    props = {r[0]: r[1] for r in spark.sql("SHOW TBLPROPERTIES trips_history_test").collect()}
    assert props["keyfold.record_keys"] == "uuid,partitionpath" and props["keyfold.ordering_field"] == "ts"
    for bad in ("", " ", "mystery", " merge_on_read "):
        with pytest.raises(ValueError):
            trips.init_history_table(spark, source, name="trips_history_other", table_type=bad)
    with pytest.raises(ValueError):
        trips.init_history_table(spark, source, name="trips_history_test", table_type="copy_on_write")
    spark.sql("DROP TABLE IF EXISTS trips_history_test")


TIME_SQL = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d') "
            "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL "
            "THEN CAST(epoch(try_strptime({c}, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_outputs_and_partitions(spark, scale):
    source = data_dir(scale)
    got = applog.app_log_ingest(spark, source)
    got = got.withColumn("event_time", F.unix_seconds("event_time"))
    rejects_sql = applog.APP_LOG_REJECTS_SQL.replace("SELECT * FROM (", "SELECT * EXCLUDE (reason) FROM (")
    cols, rows = duck_rows(source, f"""
        SELECT DISTINCT *, {TIME_SQL.format(c='server_time')} AS event_time FROM (
          SELECT * FROM app_user_log EXCEPT ALL ({rejects_sql})) v""")
    assert Counter(tuple(r) for r in got.collect()) == Counter(rows)
    b = behavior.behavior_ingest(spark, source).withColumn("visit_time", F.unix_seconds("visit_time"))
    bad_sql = behavior.BEHAVIOR_REJECTS_SQL.replace("SELECT * FROM (", "SELECT * EXCLUDE (reason) FROM (")
    cols, rows = duck_rows(source, f"""
        SELECT DISTINCT * REPLACE (lpad(CAST(CAST(hour AS INTEGER) AS VARCHAR), 2, '0') AS hour),
               {TIME_SQL.format(c='start_time')} AS visit_time
        FROM (SELECT * FROM user_behavior_h EXCEPT ALL ({bad_sql})) v""")
    assert Counter(tuple(r) for r in b.collect()) == Counter(rows)


def test_store_hourly_windows(spark):
    from keyfold.streaming import jobs as streams
    source = data_dir("sf0.001")
    got = streams.stream_store_hourly_visits(spark, source).withColumn(
        "window_start", F.unix_seconds("window_start"))
    _, rows = duck_rows(source, f"""
        SELECT store_id, ({TIME_SQL.format(c='start_time')}) // 3600 * 3600 AS window_start,
               count(*) AS visits, count(DISTINCT user_id) AS visitors
        FROM user_behavior_h WHERE ({TIME_SQL.format(c='start_time')}) IS NOT NULL GROUP BY ALL""")
    assert Counter(tuple(r) for r in got.collect()) == Counter(rows)


def test_generated_inserts(spark):
    paths = ["2020/01/01", "2020/01/02", "2020/01/03"]
    a = trips.generate_inserts(spark, 3000, "20240101000000000", paths, seed=5)
    b = trips.generate_inserts(spark, 1000, "20240101000000000", paths, seed=5, offset=1000)
    assert a.count() == 3000 and a.select("uuid").distinct().count() == 3000
    assert b.exceptAll(a.where("row_id >= 1000 AND row_id < 2000")).count() == 0
    spread = {r.partitionpath: r["count"] for r in a.groupBy("partitionpath").count().collect()}
    assert set(spread) == set(paths) and min(spread.values()) > 800
    first = a.where("row_id = 0").first()
    assert len(first.uuid) == 36 and first.uuid.count("-") == 4 and first.ts == 0
    assert a.columns == ["row_id", *trips.RECORD_COLUMNS]
