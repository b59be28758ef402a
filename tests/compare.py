"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        out = round(v, places)
        return 0.0 if out == 0 else out
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df: DataFrame, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df: DataFrame, con, sql: str, places: int = 9) -> None:
    cols = df.columns
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert cols == duck_cols, f"columns differ: {cols} vs {duck_cols}"
    got, want = rows_of_spark(df, places), rows_of_duck(con, sql, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
