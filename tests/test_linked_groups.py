"""Groups updated day by day equal those computed from all days at once."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from comparison import data_dir
from keyfold.operators.linked_groups import LinkedGroups
from keyfold.operators.parts import PartTable
from keyfold.plans import identity


def grouped(pairs):
    """Member -> smallest member of its group, by merging sets."""
    groups = {}
    for member, thing in pairs:
        merged = groups.get(("m", member), set()) | groups.get(("t", thing), set()) | {("m", member), ("t", thing)}
        for node in merged:
            groups[node] = merged
    return {name: min(n for kind, n in nodes if kind == "m") for (kind, name), nodes in groups.items() if kind == "m"}


def test_changes_of_every_day(spark, tmp_path):
    draw = random.Random(5)
    table, seen, before = LinkedGroups(spark, str(tmp_path)), [], {}
    for day in (3, 4, 7):
        pairs = [(str(draw.randint(1, 40)), draw.choice(["", "x"]) + str(draw.randint(1, 45))) for _ in range(14)] + [("9", "")]
        seen += pairs
        df = spark.createDataFrame(pairs, "member string, thing string")
        table.add_day(day, df)
        table.add_day(day, df)  # once more, as after a restart
        now = grouped(seen)
        got = {r.member: (r.name, r.previous) for r in table.changes().where(f"day = {day}").collect()}
        assert got == {m: (name, before.get(m)) for m, name in now.items() if name != before.get(m)}
        before = now
    assert {r.member: r.name for r in table.groups.read(table.groups.newest()).collect()} == before


@pytest.mark.parametrize("step", [1, 2])
def test_stopped_day_is_taken_up_again(spark, tmp_path, monkeypatch, step):
    first = spark.createDataFrame([("2", "a"), ("3", "b")], "member string, thing string")
    second = spark.createDataFrame([("3", "a"), ("1", "b"), ("4", "c")], "member string, thing string")
    LinkedGroups(spark, str(tmp_path)).add_day(1, first)
    publish, calls = PartTable.publish, []

    def stopping(self, *args):
        if len(calls) == step:
            raise InterruptedError
        calls.append(self)
        return publish(self, *args)

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(PartTable, "publish", stopping)
        LinkedGroups(spark, str(tmp_path)).add_day(2, second)
    table = LinkedGroups(spark, str(tmp_path))
    table.add_day(2, second)
    assert {(r.member, r.name, r.previous) for r in table.changes().where("day = 2").collect()} == {
        ("1", "1", None), ("2", "1", "2"), ("3", "1", "3"), ("4", "4", None)}
    assert table.things.read(table.things.newest()).count() == 3


def test_days_are_joined_without_broadcasts(spark, tmp_path, monkeypatch):
    write, joins = DataFrameWriter.parquet, []

    def noting(self, *args, **options):
        joins.extend(re.findall(r"\w+Join\b", self._df._jdf.queryExecution().executedPlan().toString()))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    table = LinkedGroups(spark, str(tmp_path))
    table.add_day(1, spark.createDataFrame([("2", "a"), ("3", "b")], "member string, thing string"))
    table.add_day(2, spark.createDataFrame([("3", "a"), ("1", "b"), ("4", "c")], "member string, thing string"))
    assert set(joins) == {"SortMergeJoin"}


def test_one_ids_end_as_those_of_the_whole_range(spark, tmp_path):
    source, root = data_dir("odd"), str(tmp_path)
    early = identity.one_id_changes_daily(spark, source, 20241105, 20241108, root=root).count()
    rows = identity.one_id_changes_daily(spark, source, 20241105, 20241112, root=root).collect()
    assert early == sum(r.pt < "20241108" for r in rows)
    last = {r.user_id: r.one_id for r in sorted(rows, key=lambda r: r.pt)}
    whole = identity.one_id_components(spark, source, 20241105, 20241112).collect()
    assert last == {r.user_id: r.one_id for r in whole}
    assert all(r.previous_one_id is None or r.one_id < r.previous_one_id for r in rows)
