"""Comparing a Spark result with rows from the cross-check SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from vatledger.sources.schemas import TABLES


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(path, name + '.parquet')}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, sql: str, path: str) -> None:
    con = duck(path)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    got = rows_of(spark_df.collect())
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:3]
        extra = [r for r in got if r not in set(expected)][:3]
        raise AssertionError(f"rows differ; expected but missing {missing}; unexpected {extra}")
