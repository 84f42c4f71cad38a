"""Comparing a Spark result with reference SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("courses", "chapters", "chapter_views", "course_sittings", "view_lines", "subtitle_lines",
          "boring_words", "number_samples", "users", "course_topics")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, pd.Timestamp):
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ts.to_datetime64().astype("datetime64[us]").item()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None and hasattr(value, "astimezone"):
        import datetime as dt
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(_norm(v) for v in value.tolist())
    if hasattr(value, "is_integer") and not isinstance(value, float) and type(value).__name__ == "Decimal":
        return float(value)
    return value


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    return (1, str(v))


def _rows(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, _rows(tuple(r) for r in df.collect())


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    rel = con.sql(sql)
    return rel.columns, _rows(rel.fetchall())


def assert_same(df, root: str, sql: str, rel: float = 1e-9) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
