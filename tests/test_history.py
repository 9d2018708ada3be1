"""Merge-on-read history tables on small hand-built commits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparison import data_dir
from keyfold.operators.history import HistoryTable, compact, purge, resolve
from keyfold.operators.keyed import KeySpec
from keyfold.plans import trips

SPEC = KeySpec(("id",), "ts")
PAYLOAD = "id bigint, is_deleted boolean, ts bigint, tag string"
COLS = "commit_time string, id bigint, is_deleted boolean, ts bigint, tag string"


def commit(spark, instant, rows):
    return spark.createDataFrame([(instant, *r) for r in rows], COLS)


@pytest.fixture
def history(spark, tmp_path):
    table = HistoryTable.create(spark, str(tmp_path / "h"), spark.createDataFrame([], PAYLOAD).schema, SPEC)
    table.append(commit(spark, "20240101000000000", [(1, False, 5, "a"), (2, False, 5, "b")]))
    table.append(commit(spark, "20240102000000000", [(1, False, 3, "late"), (3, False, 1, "c")]))
    table.append(commit(spark, "20240103000000000", [(2, True, 9, None)]))
    table.append(commit(spark, "20240104000000000", [(2, False, 1, "back")]))
    return table


def state(df):
    return {r.id: r.tag for r in df.collect()}


def test_as_of_bounds(history):
    assert state(history.current(as_of="20231231000000000")) == {}
    assert state(history.current(as_of="20240101000000000")) == {1: "a", 2: "b"}
    assert state(history.current(as_of="20240102120000000")) == {1: "late", 2: "b", 3: "c"}
    assert state(history.current(as_of="20240103000000000")) == {1: "late", 3: "c"}
    assert state(history.current()) == {1: "late", 2: "back", 3: "c"}


def test_ordering_policy_keeps_newer_row(history):
    assert state(history.current(policy="ordering")) == {1: "a", 3: "c"}


def test_refuses_commit_not_later_than_newest(spark, history):
    with pytest.raises(ValueError):
        history.append(commit(spark, "20240104000000000", [(9, False, 1, "x")]))
    with pytest.raises(ValueError):
        history.append(commit(spark, "20240101500000000", [(9, False, 1, "x")]))
    assert history.commits()[-1] == "20240104000000000"


def test_partial_commit_is_invisible_then_replaced(spark, history):
    partial = commit(spark, "20240105000000000", [(7, False, 1, "half")])
    partial.select(*history.schema.names).write.mode("append").partitionBy("commit_time") \
        .parquet(history.data_path)
    assert 7 not in state(history.current())
    full = commit(spark, "20240105000000000", [(8, False, 1, "whole")])
    assert history.append(full, skip_done=True) == ["20240105000000000"]
    now = state(history.current())
    assert 8 in now and 7 not in now
    assert history.append(full, skip_done=True) == []


def test_same_definition_opens_other_definition_fails(spark, history, tmp_path):
    again = HistoryTable.create(spark, history.path, spark.createDataFrame([], PAYLOAD).schema, SPEC)
    assert again.commits() == history.commits()
    with pytest.raises(ValueError):
        HistoryTable.create(spark, history.path, spark.createDataFrame([], PAYLOAD).schema,
                            KeySpec(("id",), "tag"))


def test_compaction_law(spark, history, tmp_path):
    out = compact(history, str(tmp_path / "c"), keep=2, trigger=3)
    assert out.commits() == ["20240103000000000", "20240104000000000"]
    for instant in ("20240103000000000", "20240103120000000", "20240104000000000"):
        assert state(out.current(as_of=instant)) == state(history.current(as_of=instant))
    baseline = out.rows(as_of="20240103000000000")
    assert {(r.id, r.is_deleted) for r in baseline.collect()} == {(1, False), (2, True), (3, False)}
    untouched = compact(history, str(tmp_path / "d"), keep=2, trigger=10)
    assert untouched.rows().count() == history.rows().count()


def test_purge_erases_deleted_keys_from_every_commit(spark, history, tmp_path):
    history.append(commit(spark, "20240105000000000", [(3, True, 2, None)]))
    history.append(commit(spark, "20240106000000000", [(4, True, 1, None)]))
    out = purge(history, str(tmp_path / "p"))
    assert out.commits() == history.commits()
    left = sorted(map(str, out.rows().collect()))
    assert left == sorted(str(r) for r in history.rows().collect() if r.id in (1, 2))
    assert state(out.current()) == state(history.current())
    assert state(out.current(as_of="20240102000000000")) == {1: "late", 2: "b"}
    assert sorted(map(str, purge(out, str(tmp_path / "q")).rows().collect())) == left


def test_resolve_drops_deleted_winner_after_choosing(spark):
    rows = spark.createDataFrame([("1", 1, True, 9, None), ("1", 1, False, 9, "x")], COLS)
    assert resolve(rows, SPEC).count() == 0
    assert resolve(rows, SPEC, keep_deleted=True).where(F.col("is_deleted")).count() == 1


def test_stopped_load_keeps_its_finished_commits(spark, tmp_path, monkeypatch):
    source = trips.trip_batches(spark, data_dir("sf0.001"))
    rows = trips.history_rows(source)
    table = HistoryTable.create(spark, str(tmp_path), trips.TRIP_PAYLOAD, trips.TRIP_SPEC)
    store, groups = HistoryTable._store, []

    def stop_at_third(self, batch, wanted):
        if len(groups) == 2:
            raise InterruptedError
        groups.append(wanted)
        store(self, batch, wanted)

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(HistoryTable, "_store", stop_at_third)
        table.append(rows, at_once=10)
    commits = sorted(r[0] for r in source.select("commit_time").distinct().collect())
    assert table.commits() == commits[:20]
    assert table.append(rows, skip_done=True, at_once=10) == commits[20:]
    assert table.rows().count() == rows.count()


def test_sql_shows_complete_commits_only(spark, tmp_path):
    source = data_dir("sf0.001")
    batches = trips.trip_batches(spark, source)
    commits = sorted(r[0] for r in batches.select("commit_time").distinct().collect())
    path, name = f"{tmp_path}/a b", "shown_trip_history"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    trips.init_history_table(spark, source, name, location=path)
    for last in (3, 5):
        trips.load_commits(spark, batches.where(batches.commit_time <= commits[last]), path, name)
        stray = trips.history_rows(batches.where(batches.commit_time == commits[last + 1]))
        stray.write.mode("append").partitionBy("commit_time").parquet(f"{path}/data")  # left by a stopped load
        assert [r.commit_time for r in trips.history_figures(spark, name).orderBy("commit_time").collect()] == commits[:last + 1]
        assert spark.table(name).count() == trips.history_rows(batches.where(batches.commit_time <= commits[last])).count()
    spark.sql(f"DROP TABLE {name}")
