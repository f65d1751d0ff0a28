"""Helpers shared by the tests: sessions, data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

from finlake.plans.reference_sql import reference_sql
from finlake.schemas import LANDING_TABLES


def data_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the landing tables under ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff_results(spark_df, con, name: str, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark result and the reference SQL's (empty when equal)."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_sql(con, reference_sql(name))
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark={scols} sql={dcols}")
        return problems
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark={len(srows)} sql={len(drows)}")
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark={a}\n  sql  ={b}")
            if len(problems) > 5:
                break
    return problems
