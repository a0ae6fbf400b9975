"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import inspect
from collections import Counter

import duckdb

from velocam.jobs import cleaning, extraction, loading, reports, scans, speeds, traffic, trajectories
from velocam.sources.schemas import SOURCE_SCHEMAS

JOB_MODULES = [scans, extraction, cleaning, trajectories, speeds, loading, reports, traffic]


def catalogue() -> dict[str, tuple]:
    """Every job that has reference SQL: name -> (job, sql)."""
    found = {}
    for module in JOB_MODULES:
        for attr, value in vars(module).items():
            if not attr.endswith("_SQL") or not isinstance(value, str):
                continue
            name = attr[: -len("_SQL")].lower()
            job = getattr(module, name, None)
            if job is not None and inspect.isfunction(job) and job.__module__ == module.__name__:
                found[name] = (job, value)
    return found


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*SOURCE_SCHEMAS, "arrivals"]:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(spark, con, root: str, job, sql: str) -> None:
    df = job(spark, root)
    rel = con.sql(sql)
    assert df.columns == rel.columns
    got, want = rows_of(df.collect()), rows_of(rel.fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
