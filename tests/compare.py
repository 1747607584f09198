"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa

TABLES = [
    "component_types", "vehicles", "component_type_vehicle", "component_damages",
    "damage_outlooks", "requests", "task_events", "damage_exports",
]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, root: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    """A comparable value; NaN is a value of its own, apart from null."""
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(table: pa.Table, cols: list[str]) -> list[tuple]:
    columns = [[_norm(x) for x in table.column(c).to_pylist()] for c in cols]
    return sorted(zip(*columns), key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _sort_text(x) -> str:
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, tuple):
        return "(" + ",".join(_sort_text(y) for y in x) + ")"
    return str(x)


def close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, root: str, tol: float = 1e-6) -> int:
    """Multiset equality of a Spark DataFrame and a SQL result, floats within ``tol``."""
    got = spark_df.toArrow()
    want = duckdb_result(sql, root)
    cols = got.column_names
    assert want.column_names == cols, (want.column_names, cols)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    bad = [(x, y) for x, y in zip(g, w) if not all(close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
    return len(g)
