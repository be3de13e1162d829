"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from stockwise.sources.tables import SCHEMAS

DUCK_TO_SPARK = {
    "VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double",
    "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def duck_query(root: str, sql: str):
    """Run ``sql`` in DuckDB with each input table of ``root`` as a view; (columns, types, rows)."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    cols, types = rel.columns, [str(t) for t in rel.types]
    return cols, types, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df, root: str, sql: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame equals the reference SQL result up to row order."""
    cols, types, expected = duck_query(root, sql)
    assert df.columns == cols, (df.columns, cols)
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    mapped = [DUCK_TO_SPARK.get(t, t) for t in types]
    assert spark_types == mapped, list(zip(cols, spark_types, mapped))
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
