"""Helpers shared by the tests: data folders and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "catalogue_lines",
    "game_catalogue",
    "sensor_readings",
    "sms_lines",
    "topic_records",
    "group_offsets",
    "outbox_messages",
    "stop_words",
]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, root: str, ordered: bool = False) -> None:
    """The DataFrame equals the SQL result: names, then rows as a multiset."""
    names, expected = duck_rows(sql, root)
    assert df.columns == names
    got = df.collect()
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = norm_rows(got), norm_rows(expected)
        assert g == e, f"only in Spark: {list((g - e).items())[:5]}; only in SQL: {list((e - g).items())[:5]}"
