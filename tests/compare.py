"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb

TABLES = [
    "feed_rows",
    "stray_lines",
    "landed_files",
    "base_state",
    "schema_registry",
    "word_lists",
    "load_runs",
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(folder: str, sql: str):
    con = _connect(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of(spark_df.collect())
    want = rows_of(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )


def assert_same_in_duckdb(spark_df, folder: str, sql: str):
    """The same check for results too large to collect: the Spark rows are
    written as Parquet and both multiset differences are counted inside DuckDB."""
    out = os.path.join(tempfile.mkdtemp(prefix="ebbflow-compare-"), "got")
    spark_df.write.parquet(out)
    con = _connect(folder)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW want AS {sql.strip().rstrip(';')}")
    got_cols = [d[0] for d in con.execute("SELECT * FROM got LIMIT 0").description]
    want_cols = [d[0] for d in con.execute("SELECT * FROM want LIMIT 0").description]
    assert got_cols == want_cols, (got_cols, want_cols)
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchone()[0]
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchone()[0]
    sample = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT 2").fetchall()
    assert missing == 0 and extra == 0, f"{missing} missing, {extra} extra; e.g. extra {sample}"
