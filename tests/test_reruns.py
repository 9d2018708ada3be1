"""Reruns and reloads: targets are replaced, reruns change nothing, reloads carry the new commit."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparison import data_dir, normalise
from keyfold.operators.history import COMMIT, DELETED, HistoryTable
from keyfold.operators.keyed import latest_by_key, read_keyed
from keyfold.plans import applog, behavior, identity
from keyfold.sources.tables import read_table


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())


def test_mapping_replaces_previous_contents(spark, tmp_path):
    source = data_dir("sf0.001")
    target = str(tmp_path / "map")
    wide = identity.id_mapping(spark, source, 20241101, 20241201, target=target).count()
    narrow = identity.id_mapping(spark, source, 20241110, 20241111, target=target)
    assert narrow.count() < wide
    assert rows_of(read_keyed(spark, target)) == rows_of(narrow)


def test_ingest_rerun_leaves_tables_unchanged(spark, tmp_path):
    source = data_dir("sf0.001")
    log = read_table(spark, source, "app_user_log")
    good, bad = applog.ingest_log(log, str(tmp_path / "v"), str(tmp_path / "q"))
    first = (rows_of(good), rows_of(bad))
    good, bad = applog.ingest_log(log, str(tmp_path / "v"), str(tmp_path / "q"))
    assert (rows_of(good), rows_of(bad)) == first
    assert good.count() + bad.count() >= log.distinct().count()


def test_reloading_an_hour_under_a_later_commit(spark, tmp_path):
    source = data_dir("sf0.01")
    rows = behavior.profile_rows(behavior.hour_slice(read_table(spark, source, "user_behavior_h"),
                                                     20241112, 7))
    batch = latest_by_key(rows, ["user_id"], ["ts"]).withColumn(DELETED, F.lit(False))
    table = HistoryTable.create(spark, str(tmp_path / "h"), batch.schema, behavior.BEHAVIOR_SPEC)
    table.append(batch.withColumn(COMMIT, F.lit("20241112080000000")))
    first = table.current().drop(COMMIT)
    table.append(batch.withColumn(COMMIT, F.lit("20241112090000000")))
    second = table.current()
    assert {r[0] for r in second.select(COMMIT).distinct().collect()} == {"20241112090000000"}
    assert rows_of(second.drop(COMMIT).select(*first.columns)) == rows_of(first)
    assert table.commits() == ["20241112080000000", "20241112090000000"]


def test_reports_read_an_existing_mapping(spark, tmp_path):
    source = data_dir("sf0.001")
    target = str(tmp_path / "map")
    identity.id_mapping(spark, source, target=target)
    a = identity.multi_device_detail(spark, source, mapping_path=target)
    b = identity.multi_device_detail(spark, source)
    assert rows_of(a) == rows_of(b)
    order = [(r.user_id, r.server_time or "") for r in a.collect()]
    assert order == sorted(order)


def test_load_cycle_counts(spark):
    source = data_dir("sf0.01")
    rows = read_table(spark, source, "num_records")
    n = rows.count()
    day = rows.where((F.col("pt1") == "2024") & (F.col("pt2") == "1111")).count()
    parts = rows.select("pt1", "pt2").distinct().count()
    from keyfold.plans import numbers
    got = {r.step: r.rows for r in numbers.load_cycle(spark, source).collect()}
    assert got == {"append": n, "overwrite": n, "static_partition_append": n + day,
                   "static_partition_overwrite": n, "dynamic_partition_overwrite": n,
                   "create_table_as": n, "partitions": parts}


def test_partition_fares_follow_the_resolved_state(spark):
    from keyfold.plans import trips
    source = data_dir("odd")
    state = trips.state_rows(trips.trip_batches(spark, source)).collect()
    want = {}
    for r in state:
        fares = want.setdefault(r.partitionpath, [0, []])
        fares[0] += 1
        if r.fare is not None:
            fares[1].append(r.fare)
    for r in trips.trip_partition_fares(spark, source).collect():
        trips_n, fares = want[r.partitionpath]
        assert r.trips == trips_n
        assert abs(r.total_fare - sum(fares)) < 1e-6 and abs(r.avg_fare - sum(fares) / len(fares)) < 1e-9
        assert r.min_fare == min(fares) and r.max_fare == max(fares)
