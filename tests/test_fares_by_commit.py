"""Trip figures at every commit equal those of one point-in-time read for each."""

from __future__ import annotations

import pytest

from comparison import data_dir
from keyfold.plans import trips
from keyfold.sources.schemas import TRIP_BATCHES


def figures(state):
    out = {}
    for row in state.select("partitionpath", "fare").collect():
        count, fares = out.get(row.partitionpath, (0, []))
        out[row.partitionpath] = (count + 1, fares + [row.fare] * (row.fare is not None))
    return {path: (count, pytest.approx(sum(fares), rel=1e-12) if fares else None) for path, (count, fares) in out.items()}


def test_figures_equal_point_in_time_reads(spark, tmp_path):
    def row(commit, key, path, op="insert", ts=1, fare=None):
        values = dict(commit_time=commit, uuid=key, partitionpath=path, op=op, ts=ts, fare=fare)
        return tuple(values.get(c) for c in TRIP_BATCHES.names)

    rows = [row("1", "a", "p", fare=0.1), row("1", "b", "p", fare=0.2), row("1", "c", ""), row("2", "d", "q", fare=1e-9),
            row("2", "a", "p", fare=5.0), row("2", "a", "p", "delete", ts=2), row("3", "b", "p", "delete"),
            row("3", "b", "p", ts=1, fare=7.0), row("4", "e", "r", "delete"), row("4", "c", "", fare=3.3), row("5", "a", "p", fare=0.3),
            row("5", "a", "p", fare=0.3), row("6", "c", "", "update")]
    spark.createDataFrame(rows, TRIP_BATCHES).write.parquet(f"{tmp_path}/trip_batches.parquet")
    got = {(r.commit_time, r.partitionpath): (r.trips, r.total_fare) for r in trips.trip_fares_by_commit(spark, str(tmp_path)).collect()}
    want = {(instant, path): found for instant in "123456"
            for path, found in figures(trips.trip_read_as_of(spark, str(tmp_path), instant)).items()}
    assert got == want and ("3", "p") not in got and got["6", ""] == (1, None)


def test_last_commit_equals_the_current_figures(spark):
    source = data_dir("sf0.01")
    rows = trips.trip_fares_by_commit(spark, source).collect()
    last = max(r.commit_time for r in rows)
    assert {r.partitionpath: r.trips for r in rows if r.commit_time == last} == {
        r.partitionpath: r.trips for r in trips.trip_partition_fares(spark, source).collect()}
    live = {r.commit_time: r.live_after for r in trips.trip_commit_stats(spark, source).collect()}
    assert live == {c: sum(r.trips for r in rows if r.commit_time == c) for c in live}
