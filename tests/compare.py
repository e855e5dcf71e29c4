"""Bag comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_rows(tables_dir: str, sql: str, tables: tuple[str, ...]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _normal(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "isoformat"):
        text = pd.Timestamp(value).isoformat()[:19]
        return text[:10] if text.endswith("T00:00:00") else text
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _normal(value.item())
    return value


def bag(rows) -> list[tuple]:
    normal = [tuple(_normal(v) for v in row) for row in rows]
    return sorted(normal, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_bag(df: DataFrame) -> list[tuple]:
    return bag(tuple(r) for r in df.collect())


def frame_bag(pdf: pd.DataFrame) -> list[tuple]:
    return bag(pdf.itertuples(index=False, name=None))


def assert_same_bag(df: DataFrame, pdf: pd.DataFrame) -> None:
    left, right = spark_bag(df), frame_bag(pdf)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
