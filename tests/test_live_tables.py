"""Tables that stay current and bounded while changes arrive in batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from comparison import data_dir, normalise
from keyfold.operators import live, parts
from keyfold.operators.history import reduce_commit, resolve
from keyfold.operators.keyed import KeySpec
from keyfold.plans import trips
from keyfold.streaming import jobs as streams

SPEC = KeySpec(("k",), "ts")
SCHEMA = "commit_time string, k string, is_deleted boolean, ts bigint, v int"


def changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def payload(spark):
    return changes(spark, []).drop("commit_time").schema


def same(a, b):
    columns = sorted(a.columns)
    return normalise(tuple(r) for r in a.select(*columns).collect()) == normalise(tuple(r) for r in b.select(*columns).collect())


def test_folding_by_turns():
    commits = [f"{k:02d}" for k in range(1, 37)]
    left, baseline = live.after_folding([], commits, keep=20, trigger=30)
    assert (left, baseline) == (commits[11:], "12")
    # The same, however the commits are dealt into batches.
    held, last = [], None
    for at in range(0, 36, 5):
        held, fold = live.after_folding(held, commits[at:at + 5], keep=20, trigger=30)
        last = fold or last
    assert (held, last) == (left, baseline)


def drawn(seed, commits):
    draw = random.Random(seed)
    return [(f"{c:02d}", draw.choice(["a", "b", "c", "", None]), draw.random() < 0.3, draw.randint(0, 3), draw.randint(0, 9))
            for c in range(commits) for _ in range(4)]


def in_pieces(rows):
    """Batches that cut commits apart and repeat some rows of the batch before."""
    return [rows[max(at - 2, 0):at + 7] for at in range(0, len(rows), 7)]


def test_bounded_history_keeps_every_later_state(spark, tmp_path):
    rows = drawn(4, 9)
    table = live.BoundedHistory(spark, str(tmp_path), payload(spark), SPEC, keep=3, trigger=5)
    for number, piece in enumerate(in_pieces(rows)):
        table.add(number, changes(spark, piece))
        seen = {r[0] for r in rows[:7 * number + 7]}
        assert table.rows().select("commit_time").distinct().count() == len(live.after_folding([], seen, 3, 5)[0])
        table.add(number, changes(spark, piece))  # a replayed batch
    full = reduce_commit(changes(spark, rows), SPEC.keys, SPEC.ordering)
    left, baseline = live.after_folding([], {r[0] for r in rows}, 3, 5)
    assert same(table.rows().where(F.col("commit_time") > baseline), full.where(F.col("commit_time") > baseline))
    for instant in left:
        want = resolve(full.where(F.col("commit_time") <= instant), SPEC)
        assert same(table.current(instant).drop("commit_time"), want.drop("commit_time"))
    with pytest.raises(ValueError, match="folded"):
        table.current("00")


def test_current_table_after_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "PART_BYTES", 1500)  # so that parts are split on the way
    rows = drawn(8, 6)
    table = live.CurrentTable(spark, str(tmp_path), payload(spark), SPEC)
    for number, piece in enumerate(in_pieces(rows)):
        table.apply(number, changes(spark, piece))
        assert same(table.current(), resolve(changes(spark, rows[:7 * number + 7]), SPEC))
    assert table.table.newest().note["count"] > 1
    table.apply(99, changes(spark, rows[:10]))  # old changes come again
    assert same(table.current(), resolve(changes(spark, rows), SPEC))


def test_batch_rewrites_only_its_parts(spark, tmp_path):
    table = live.CurrentTable(spark, str(tmp_path), payload(spark), SPEC)
    table.table.publish(0, changes(spark, [("1", f"k{n}", False, 1, n) for n in range(50)]),
                        F.pmod(F.xxhash64("k"), F.lit(8)), [], ["k"], {"count": 8})
    before = table.table.newest().parts
    table.apply(1, changes(spark, [("2", "k7", False, 1, 70)]))
    after = table.table.newest().parts
    assert before.keys() == after.keys() and sum(before[p] != after[p] for p in before) == 1
    assert table.current().where("k = 'k7'").first().v == 70 and table.current().count() == 50


def test_stopped_write_is_not_seen(spark, tmp_path, monkeypatch):
    table = live.BoundedHistory(spark, str(tmp_path), payload(spark), SPEC)
    table.add(0, changes(spark, [("1", "a", False, 1, 1)]))
    reader = table.rows()
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(parts, "write_small_file", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        table.add(1, changes(spark, [("2", "a", True, 1, 1)]))
    assert [r.commit_time for r in table.rows().collect()] == ["1"]
    again = live.BoundedHistory(spark, str(tmp_path), payload(spark), SPEC)
    again.add(1, changes(spark, [("2", "a", True, 1, 1)]))
    assert [r.commit_time for r in reader.collect()] == ["1"] and again.current().count() == 0


def test_old_parts_are_removed_by_their_writer(spark, tmp_path):
    table = live.CurrentTable(spark, str(tmp_path), payload(spark), SPEC)
    for number in range(parts.READABLE + 4):
        table.apply(number, changes(spark, [("1", "a", False, number, number)]))
    assert len(list((tmp_path / "data").iterdir())) == len(list((tmp_path / "_versions").glob("*.json"))) == parts.READABLE
    assert table.current().first().v == parts.READABLE + 3


def test_trip_streams_in_commit_order(spark, tmp_path):
    source, feed = data_dir("sf0.001"), str(tmp_path / "feed")
    batches = trips.trip_batches(spark, source)
    cuts = sorted(r[0] for r in batches.select("commit_time").distinct().collect())
    for low, high in ((0, 12), (11, 32), (31, 36)):  # two commits arrive in two pieces, some of their rows twice
        piece = batches.where(F.col("commit_time").between(cuts[low], cuts[high - 1]))
        half = F.xxhash64("uuid") % 3 == low % 3
        piece = piece.where((F.col("commit_time") != cuts[high - 1]) | half) if high < 36 else piece
        piece.coalesce(1).write.mode("append").parquet(f"{feed}/trip_batches.parquet")
        got = streams.stream_trip_history_bounded(spark, feed, root=str(tmp_path / "run"))
        got.count()  # readable between runs
        current = streams.stream_trip_upserts(spark, feed, root=str(tmp_path / "table"))
    assert sorted(r[0] for r in got.select("commit_time").distinct().collect()) == cuts[11:]
    whole = trips.history_rows(batches)
    keys = ["commit_time", "uuid", "partitionpath", "is_deleted", "ts"]
    assert same(got.where(F.col("commit_time") > cuts[11]).select(keys), whole.where(F.col("commit_time") > cuts[11]).select(keys))
    baseline = resolve(whole.where(F.col("commit_time") <= cuts[11]), trips.TRIP_SPEC, keep_deleted=True)
    assert same(got.where(F.col("commit_time") == cuts[11]).select(keys[1:]), baseline.select(keys[1:]))
    assert same(current.select("uuid", "partitionpath", "commit_time", "ts"),
                trips.state_rows(batches).select("uuid", "partitionpath", "commit_time", "ts"))
