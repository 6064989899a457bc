"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duckdb_rows(sql: str, tables_dir: str, tables: list[str], zone: str = "UTC") -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{zone}'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return ("seq", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("seq", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def _key(row):
    return tuple(("0",) if v is None else ("1", str(_norm(v))) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            nx, ny = _norm(x), _norm(y)
            if nx[0] == "seq" or ny[0] == "seq":
                assert _close_nested(nx, ny, rel), (a, e)
            elif nx[0] == "f" and ny[0] in ("f", "int") and nx[1] != "nan":
                assert math.isclose(nx[1], float(ny[1]), rel_tol=rel, abs_tol=1e-9), (a, e)
            elif ny[0] == "f" and nx[0] == "int":
                assert math.isclose(float(nx[1]), ny[1], rel_tol=rel, abs_tol=1e-9), (a, e)
            else:
                assert nx == ny, (a, e)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close_nested(x, y, rel):
    if x[0] == "seq" and y[0] == "seq":
        return len(x[1]) == len(y[1]) and all(_close_nested(a, b, rel) for a, b in zip(x[1], y[1]))
    if x[0] == "f" and y[0] in ("f", "int"):
        return math.isclose(x[1], float(y[1]), rel_tol=rel, abs_tol=1e-9)
    return x == y
