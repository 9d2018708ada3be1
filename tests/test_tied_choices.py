"""Queries that keep one row per key where tied rows may win: each answer must be one of the ties.

The candidate SQL below is an independent statement of each rule in DuckDB:
rank the rows, keep every row ranked first.
"""

from __future__ import annotations

import pytest

from comparison import assert_one_of, data_dir
from keyfold.plans import behavior, identity, numbers, trips
from keyfold.streaming import jobs as streams

GOOD = ("regexp_full_match(start_time, '\\d{4}-\\d{2}-\\d{2} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d') "
        "AND try_strptime(start_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL")
TS = f"CASE WHEN {GOOD} THEN CAST(epoch(try_strptime(start_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END"
PROFILE = ", ".join(behavior.PROFILE_COLUMNS)
B = f"SELECT {PROFILE}, {TS} AS ts, pt, hour FROM user_behavior_h WHERE user_id IS NOT NULL"


def slice_candidates(day: int, hour: int, extra: str = "") -> str:
    return f"""
    SELECT {PROFILE}, ts{extra} FROM (
      SELECT *, rank() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST) AS r
      FROM ({B}) b WHERE try_cast(pt AS BIGINT) = {day} AND try_cast(hour AS BIGINT) = {hour}) x
    WHERE r = 1"""


def backfill_candidates(instant: str | None = None, extra: str = ", pt, hh AS hour") -> str:
    bound = f"AND instant <= '{instant}'" if instant else ""
    return f"""
    WITH h AS (
      SELECT *, lpad(CAST(try_cast(hour AS BIGINT) AS VARCHAR), 2, '0') AS hh,
             lpad(CAST(try_cast(pt AS BIGINT) AS VARCHAR), 8, '0')
             || lpad(CAST(try_cast(hour AS BIGINT) AS VARCHAR), 2, '0') || '0000000' AS instant
      FROM ({B}) b
      WHERE try_cast(pt AS BIGINT) BETWEEN 0 AND 99999999 AND try_cast(hour AS BIGINT) BETWEEN 0 AND 23)
    SELECT {PROFILE}, ts{extra} FROM (
      SELECT *, rank() OVER (PARTITION BY user_id ORDER BY instant DESC, ts DESC NULLS LAST) AS r
      FROM h WHERE true {bound}) x
    WHERE r = 1"""


def trip_candidates(where: str = "true", keep_deleted: bool = False,
                    order: str = "commit_time DESC, ts DESC, (op = 'delete') DESC") -> str:
    gone = "" if keep_deleted else "AND NOT deleted"
    return f"""
    WITH r AS (SELECT *, rank() OVER (PARTITION BY uuid, partitionpath ORDER BY {order}) AS r
               FROM trip_batches WHERE {where}),
    w AS (SELECT *, bool_or(op = 'delete') OVER (PARTITION BY uuid, partitionpath) AS deleted
          FROM r WHERE r = 1)
    SELECT uuid, partitionpath, commit_time, ts, rider, driver, begin_lat, begin_lon, end_lat,
           end_lon, fare FROM w WHERE true {gone}"""


def last_commits(source: str) -> tuple[str, str]:
    import duckdb
    rows = duckdb.sql(f"SELECT DISTINCT commit_time FROM '{source}/trip_batches.parquet' "
                      "ORDER BY 1").fetchall()
    return rows[-2][0], rows[-1][0]


@pytest.fixture(params=["sf0.01", "odd"])
def source(request):
    return data_dir(request.param)


def test_behavior_snapshot(spark, source):
    assert_one_of(behavior.behavior_snapshot(spark, source), source,
                  slice_candidates(20241111, 7), ["user_id"])


def test_behavior_history_load(spark, source):
    assert_one_of(behavior.behavior_history_load(spark, source), source,
                  slice_candidates(20241112, 7, ", '20241112080000000' AS commit_time"), ["user_id"])


def test_behavior_hourly_backfill(spark, source):
    assert_one_of(behavior.behavior_hourly_backfill(spark, source), source,
                  backfill_candidates(), ["user_id"])


def test_behavior_clone_as_of(spark, source):
    assert_one_of(behavior.behavior_clone_as_of(spark, source), source,
                  backfill_candidates("20241115120000000", extra=""), ["user_id"])


def test_behavior_user_store_latest(spark, source):
    sql = f"""SELECT {PROFILE}, ts FROM (
      SELECT *, rank() OVER (PARTITION BY user_id, store_id ORDER BY ts DESC NULLS LAST) AS r
      FROM ({B}) b WHERE store_id IS NOT NULL) x WHERE r = 1"""
    assert_one_of(behavior.behavior_user_store_latest(spark, source), source, sql,
                  ["user_id", "store_id"])


def test_stream_behavior_latest(spark):
    source = data_dir("sf0.001")
    sql = f"""SELECT {PROFILE}, ts FROM (
      SELECT *, rank() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST) AS r FROM ({B}) b) x
      WHERE r = 1"""
    assert_one_of(streams.stream_behavior_latest(spark, source), source, sql, ["user_id"])


def test_table_to_keyed(spark, source):
    sql = """SELECT name, num, begintime FROM (
      SELECT *, rank() OVER (PARTITION BY num ORDER BY begintime DESC NULLS LAST) AS r
      FROM num_records WHERE num IS NOT NULL) x WHERE r = 1"""
    assert_one_of(numbers.table_to_keyed(spark, source), source, sql, ["num"])


def test_user_last_seen(spark, source):
    sql = f"""WITH m AS ({identity.ID_MAPPING_SQL}),
      u AS (SELECT user_id, max(server_time) AS last_seen, count(DISTINCT device_id) AS devices
            FROM m GROUP BY user_id)
      SELECT u.user_id, u.last_seen, CASE WHEN u.last_seen IS NOT NULL THEN m.device_id END AS last_device,
             u.devices
      FROM u JOIN m ON m.user_id = u.user_id
       AND (m.server_time = u.last_seen OR u.last_seen IS NULL)"""
    assert_one_of(identity.user_last_seen(spark, source), source, sql, ["user_id"])


def test_trip_batch_dedup(spark, source):
    sql = """SELECT commit_time, op, ts, uuid, rider, driver, begin_lat, begin_lon, end_lat, end_lon,
                    fare, partitionpath FROM (
      SELECT *, rank() OVER (PARTITION BY commit_time, uuid, partitionpath
                             ORDER BY ts DESC, (op = 'delete') DESC) AS r FROM trip_batches) x
      WHERE r = 1"""
    assert_one_of(trips.trip_batch_dedup(spark, source), source, sql,
                  ["commit_time", "uuid", "partitionpath"])


def test_trip_history_write(spark, source):
    sql = """SELECT commit_time, uuid, partitionpath, op = 'delete' AS is_deleted, ts,
                    CASE WHEN op <> 'delete' THEN rider END AS rider,
                    CASE WHEN op <> 'delete' THEN driver END AS driver,
                    CASE WHEN op <> 'delete' THEN begin_lat END AS begin_lat,
                    CASE WHEN op <> 'delete' THEN begin_lon END AS begin_lon,
                    CASE WHEN op <> 'delete' THEN end_lat END AS end_lat,
                    CASE WHEN op <> 'delete' THEN end_lon END AS end_lon,
                    CASE WHEN op <> 'delete' THEN fare END AS fare FROM (
      SELECT *, rank() OVER (PARTITION BY commit_time, uuid, partitionpath
                             ORDER BY ts DESC, (op = 'delete') DESC) AS r FROM trip_batches) x
      WHERE r = 1"""
    assert_one_of(trips.trip_history_write(spark, source), source, sql,
                  ["commit_time", "uuid", "partitionpath"])


def test_trip_current_state(spark, source):
    assert_one_of(trips.trip_current_state(spark, source), source, trip_candidates(),
                  ["uuid", "partitionpath"])


def test_stream_trip_upserts(spark, source):
    assert_one_of(streams.stream_trip_upserts(spark, source), source, trip_candidates(),
                  ["uuid", "partitionpath"])


def test_trip_read_as_of(spark, source):
    assert_one_of(trips.trip_read_as_of(spark, source), source,
                  trip_candidates("commit_time <= '20241115000000000'"), ["uuid", "partitionpath"])


def test_trip_read_as_of_bounds(spark, source):
    first, *_ = sorted(r[0] for r in trips.trip_batches(spark, source)
                       .select("commit_time").distinct().collect())
    assert trips.trip_read_as_of(spark, source, instant="20000101000000000").count() == 0
    on_first = trips.trip_read_as_of(spark, source, instant=first)
    assert on_first.count() > 0
    assert {r[0] for r in on_first.select("commit_time").distinct().collect()} == {first}


def test_trip_current_state_by_ts(spark, source):
    assert_one_of(trips.trip_current_state_by_ts(spark, source), source,
                  trip_candidates(order="ts DESC, commit_time DESC, (op = 'delete') DESC"),
                  ["uuid", "partitionpath"])


def test_trip_upsert(spark, source):
    prev, last = last_commits(source)
    sql = f"""
    WITH cur AS ({trip_candidates(f"commit_time <= '{prev}'")}),
    bat AS (SELECT uuid, partitionpath, '{last}' AS commit_time, ts, rider, driver, begin_lat,
                   begin_lon, end_lat, end_lon, fare FROM (
              SELECT *, rank() OVER (PARTITION BY uuid, partitionpath ORDER BY ts DESC) AS r
              FROM trip_batches WHERE commit_time = '{last}' AND op <> 'delete') x WHERE r = 1)
    SELECT * FROM cur WHERE (uuid, partitionpath) NOT IN (SELECT (uuid, partitionpath) FROM bat)
    UNION ALL SELECT * FROM bat"""
    assert_one_of(trips.trip_upsert(spark, source), source, sql, ["uuid", "partitionpath"])


def test_trip_delete_by_key(spark, source):
    prev, last = last_commits(source)
    sql = f"""
    WITH cur AS ({trip_candidates(f"commit_time <= '{prev}'")})
    SELECT * FROM cur WHERE (uuid, partitionpath) NOT IN (
      SELECT (uuid, partitionpath) FROM trip_batches WHERE commit_time = '{last}' AND op = 'delete')"""
    assert_one_of(trips.trip_delete_by_key(spark, source), source, sql, ["uuid", "partitionpath"])


def test_trip_changes_between(spark, source):
    window = "commit_time > '20241110000000000' AND commit_time <= '20241120000000000'"
    sql = f"""
    WITH r AS (SELECT *, rank() OVER (PARTITION BY uuid, partitionpath
                                      ORDER BY commit_time DESC, ts DESC, (op = 'delete') DESC) AS r
               FROM trip_batches WHERE {window}),
    w AS (SELECT *, bool_or(op = 'delete') OVER (PARTITION BY uuid, partitionpath) AS d
          FROM r WHERE r = 1)
    SELECT uuid, partitionpath, commit_time, CASE WHEN d THEN 'delete' ELSE 'upsert' END AS op, ts,
           CASE WHEN NOT d THEN rider END AS rider, CASE WHEN NOT d THEN driver END AS driver,
           CASE WHEN NOT d THEN begin_lat END AS begin_lat, CASE WHEN NOT d THEN begin_lon END AS begin_lon,
           CASE WHEN NOT d THEN end_lat END AS end_lat, CASE WHEN NOT d THEN end_lon END AS end_lon,
           CASE WHEN NOT d THEN fare END AS fare
    FROM w WHERE NOT d OR op = 'delete'"""
    assert_one_of(trips.trip_changes_between(spark, source), source, sql, ["uuid", "partitionpath"])


def test_trip_partition_fares_counts(spark, source):
    from comparison import duck_rows
    got = {r.partitionpath: r.trips for r in trips.trip_partition_fares(spark, source).collect()}
    _, rows = duck_rows(source, f"SELECT partitionpath, count(DISTINCT uuid) FROM ({trip_candidates()}) s "
                                "GROUP BY partitionpath")
    assert got == dict(rows)


def test_trip_compact_history(spark, source):
    commits = sorted(r[0] for r in trips.trip_batches(spark, source)
                     .select("commit_time").distinct().collect())
    out = trips.trip_compact_history(spark, source)
    if len(commits) <= 30:
        assert out.count() == trips.trip_history_write(spark, source).count()
        return
    cutoff = commits[-20]
    stamped = sorted(r[0] for r in out.select("commit_time").distinct().collect())
    assert stamped == [c for c in commits if c >= cutoff]
    # The compaction law: reading as of any instant from the cutoff on gives the full history's rows.
    from keyfold.operators.history import resolve
    full = trips.trip_history_write(spark, source)
    cols = [c for c in full.columns if c != "commit_time"]
    for instant in (cutoff, commits[-10], commits[-1]):
        a = resolve(full.where(full.commit_time <= instant), trips.TRIP_SPEC).select(*cols)
        b = resolve(out.where(out.commit_time <= instant), trips.TRIP_SPEC).select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
