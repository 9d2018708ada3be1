"""Property tests: latest-row selection, commit-by-commit upserts and compaction."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.operators.history import HistoryTable, compact
from keyfold.operators.keyed import KeySpec, delete_by_key, latest_by_key, upsert

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
SPEC = KeySpec(("k",), "ts")
ROW = st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 3)),
                st.sampled_from(["x", "y", "z"]))
COLS = "k string, ts int, p string"


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30), parts=st.integers(1, 5))
def test_latest_is_idempotent_and_split_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, COLS)
    once = latest_by_key(df, ["k"], ["ts"])
    twice = latest_by_key(once, ["k"], ["ts"])
    split = latest_by_key(df.repartition(parts), ["k"], ["ts"])
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    assert a == sorted(map(tuple, split.collect()), key=repr)
    for k, group in itertools.groupby(sorted(rows, key=repr), key=lambda r: r[0]):
        group = list(group)
        best = max((r[1] for r in group if r[1] is not None), default=None)
        (winner,) = [r for r in a if r[0] == k]
        assert winner[1] == best and winner in group


CHANGE = st.tuples(st.integers(0, 5), st.booleans(), st.integers(0, 9))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(commits=st.lists(st.lists(CHANGE, min_size=1, max_size=6, unique_by=lambda c: c[0]),
                        min_size=1, max_size=5))
def test_upserts_and_deletes_commit_by_commit_equal_history_reads(spark, tmp_path_factory, commits):
    path = str(tmp_path_factory.mktemp("h") / "t")
    payload = spark.createDataFrame([], "k bigint, is_deleted boolean, ts bigint").schema
    table = HistoryTable.create(spark, path, payload, KeySpec(("k",), "ts"))
    current = spark.createDataFrame([], "k bigint, ts bigint")
    for i, changes in enumerate(commits):
        instant = f"2024010{i + 1}000000000"
        rows = spark.createDataFrame([(instant, k, d, ts) for k, d, ts in changes],
                                     "commit_time string, k bigint, is_deleted boolean, ts bigint")
        table.append(rows)
        puts = rows.where(~F.col("is_deleted")).select("k", "ts")
        gone = rows.where(F.col("is_deleted")).select("k")
        current = delete_by_key(upsert(current, puts, ["k"]), gone, ["k"])
        read = table.current(as_of=instant).select("k", "ts")
        assert sorted(map(tuple, read.collect())) == sorted(map(tuple, current.collect()))
    if len(commits) > 2:
        folded = compact(table, str(tmp_path_factory.mktemp("c") / "t"), keep=2, trigger=2)
        for instant in table.commits()[-2:]:
            a = sorted(map(tuple, folded.current(as_of=instant).select("k", "ts").collect()))
            b = sorted(map(tuple, table.current(as_of=instant).select("k", "ts").collect()))
            assert a == b
