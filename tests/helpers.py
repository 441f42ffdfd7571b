"""Comparison helpers: Spark results against DuckDB SQL or plain Python."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("users", "sessions", "flights", "hotels", "personas")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(sf_dir).execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, float)
                 else (1, round(v, 4)) for v in row)


def _same(a, b, rel=1e-9, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_rows_equal(got: list[tuple], want: list[tuple], key_width: int | None = None,
                      rel: float = 1e-9) -> None:
    """Order-free row comparison with a float tolerance.

    Rows are matched on their first ``key_width`` values when given (a key),
    otherwise on the whole row rounded for sorting.
    """
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key_width:
        g = {tuple(r[:key_width]): r for r in got}
        w = {tuple(r[:key_width]): r for r in want}
        assert len(g) == len(got), "key repeats in result"
        assert g.keys() == w.keys(), f"keys differ: {list(set(g) ^ set(w))[:5]}"
        pairs = [(g[k], w[k]) for k in w]
    else:
        pairs = list(zip(sorted(got, key=_key), sorted(want, key=_key)))
    for a, b in pairs:
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _same(x, y, rel), f"{a} != {b}"


def assert_matches_sql(df, sf_dir: str, sql: str, key_width: int | None = None,
                       rel: float = 1e-9) -> None:
    cols, want = duck_rows(sf_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    assert_rows_equal(got, want, key_width, rel)
