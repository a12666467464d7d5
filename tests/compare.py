"""Order-insensitive comparison of a Spark result with DuckDB SQL stating the expected result."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["record_feed", "log_envelopes", "training_history", "scored_docs", "frames", "usage_reports",
          "set_samples", "team_sheets", "dex_files", "turn_outcomes", "mixed_strategies"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def duck_rows(data_dir, sql, places=6):
    con = duck(data_dir)
    rows = con.execute(sql).fetchall()
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=repr)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir, sql, places=3):
    """Rows sort on values rounded to ``places``; floats then compare with a tolerance."""
    got = [tuple(norm(x, 12) for x in r) for r in df.collect()]
    want = [tuple(norm(x, 12) for x in r) for r in duck(data_dir).execute(sql).fetchall()]
    got.sort(key=lambda r: repr(norm(r, places)))
    want.sort(key=lambda r: repr(norm(r, places)))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
