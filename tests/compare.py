"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = ["catalog_pages", "review_lookups", "ngram_lines", "shard_index", "search_log"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    """Rows of ``sql`` as Python objects (dates stay dates) in a DataFrame of objects."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=columns, coerce_float=False).astype(object)


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    collected = [tuple(_norm(v) for v in r) for r in df.collect()]
    return columns, sorted(collected, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                                           for x in r))


def assert_same(spark_df, duck: pd.DataFrame, name: str) -> None:
    columns, left = spark_rows(spark_df)
    assert list(duck.columns) == columns, f"{name}: columns {columns} vs {list(duck.columns)}"
    right = rows(duck, columns)
    assert len(left) == len(right), f"{name}: {len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        for x, y, c in zip(a, b, columns):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), f"{name}.{c}: {a} vs {b}"
            else:
                assert x == y, f"{name}.{c}: {a} vs {b}"
