"""Helpers shared by the tests: comparing Spark results with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("raw_matches", "info_files", "raw_deliveries", "fixtures", "team_aliases")


def data_dir(scale: str) -> str:
    """Folder of the given scale (for example 'sf0.01') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (np.integer, np.floating, np.bool_)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    """All rows of a Spark result, fetched through Arrow."""
    pdf = df.toPandas()
    return list(pdf.astype(object).itertuples(index=False, name=None))


def compare_with_sql(df, folder: str, sql: str) -> list[str]:
    """Differences between a Spark result and the SQL's, as readable lines
    (empty when both give the same multiset of rows and the same columns)."""
    problems = []
    columns, expected = duckdb_rows(folder, sql)
    if list(df.columns) != columns:
        problems.append(f"columns differ: spark {df.columns} vs sql {columns}")
    got = normalised(spark_rows(df))
    want = normalised(expected)
    if got != want:
        problems.append(f"rows differ: spark {len(got)} vs sql {len(want)}")
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:3]
        missing = [r for r in want if r not in gs][:3]
        problems.append(f"only in spark: {extra}")
        problems.append(f"only in sql: {missing}")
    return problems
