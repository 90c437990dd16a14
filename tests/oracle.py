"""Compare a Spark query with a plain-SQL statement of its result, run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

from genetally.sources.tables import TABLE_NAMES


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every input table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(value, digits: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if abs(value) < 1e-12:
            return 0.0
        return float(f"{value:.{digits}g}")
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def rows(df: pd.DataFrame, columns: list[str], digits: int = 9) -> Counter:
    """Multiset of rows, nulls unified and doubles rounded to ``digits`` significant digits."""
    out = Counter()
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def diff(spark_df, folder: str, sql: str, digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only the Spark query returns, and rows only the SQL returns."""
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows(got, list(got.columns), digits), rows(want, list(got.columns), digits)
    return a - b, b - a
