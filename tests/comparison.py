"""Helpers that compare query results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

TABLES = ("app_user_log", "user_behavior_h", "store_dim", "num_records", "trip_batches", "trip_json")


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, source_dir: str, sql: str) -> None:
    cols, expected = duck_rows(source_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")


def assert_one_of(df, source_dir: str, candidates_sql: str, keys: list[str]) -> None:
    """One output row per key, the same keys as the candidates, each row one of its key's candidates.

    ``candidates_sql`` lists every row the query may return for each key
    (all rows tied on the ranking), with the query's columns.
    """
    cols, cands = duck_rows(source_dir, candidates_sql)
    assert df.columns == cols, (df.columns, cols)
    idx = [cols.index(k) for k in keys]
    allowed: dict[tuple, set] = {}
    for r in cands:
        t = tuple(_norm(v) for v in r)
        allowed.setdefault(tuple(t[i] for i in idx), set()).add(t)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    got_keys = [tuple(t[i] for i in idx) for t in got]
    assert len(got_keys) == len(set(got_keys)), "a key appears twice"
    assert set(got_keys) == set(allowed), (
        f"{len(set(allowed) - set(got_keys))} keys missing, {len(set(got_keys) - set(allowed))} extra")
    wrong = [t for t, k in zip(got, got_keys) if t not in allowed[k]]
    assert not wrong, f"{len(wrong)} rows are not among their key's candidates, e.g. {wrong[:2]}"
