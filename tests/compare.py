"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

LAKE_TABLES = ("runs", "run_tickers", "stooq_aliases", "landings", "stooq_lines", "yahoo_lines")


def duck_lake(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the lake tables as views under their names."""
    con = duckdb.connect()
    for name in LAKE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    if os.path.exists(f"{path}/requests.parquet"):
        con.execute(f"CREATE VIEW requests AS SELECT * FROM read_parquet('{path}/requests.parquet')")
    return con


def _canon(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_canon(v) for v in value)
    if value is pd.NaT:
        return None
    return value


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


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def _as_date(value):
    if value is pd.NaT or (isinstance(value, pd.Timestamp) and pd.isna(value)):
        return None
    if isinstance(value, pd.Timestamp):
        return value.date()
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str], date_columns: set[str] = frozenset()) -> list[tuple]:
    pdf = pdf[columns]
    flags = [c in date_columns for c in columns]
    rows = [
        tuple(_canon(_as_date(v) if is_date else v) for v, is_date in zip(rec, flags))
        for rec in pdf.itertuples(index=False, name=None)
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, max_report: int = 5) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows
    (column names and order taken from the Spark frame). Returns row count."""
    columns = spark_df.columns
    date_columns = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = rows_of(spark_df.toPandas(), columns, date_columns)
    want_pdf = con.execute(sql).df()
    missing = [c for c in columns if c not in want_pdf.columns]
    assert not missing, f"SQL lacks columns {missing}"
    want = rows_of(want_pdf, columns, date_columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark={g} sql={w}" for g, w in bad[:max_report])
    return len(got)
