"""Build small lakes inside tests.

All prices, tickers and file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from barlake.sources.lake import TABLE_SCHEMAS

STOOQ_HEADER = "Date,Open,High,Low,Close,Volume"
YAHOO_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def write_lake(spark: SparkSession, runs, run_tickers, aliases, landings, stooq_lines, yahoo_lines) -> str:
    """Write the six tables under a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="run-lake-")
    tables = {
        "runs": runs,
        "run_tickers": run_tickers,
        "stooq_aliases": aliases,
        "landings": landings,
        "stooq_lines": stooq_lines,
        "yahoo_lines": yahoo_lines,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def file_rows(run_id: int, provider: str, started: dt.datetime, files: dict[str, list[str]]):
    """Listing rows and line rows for ``{file_name: [lines]}`` of one run."""
    lines, listing = [], []
    for k, (name, content) in enumerate(files.items()):
        size = sum(len(x.encode()) + 1 for x in content)
        listing.append((run_id, provider, name, size, started + dt.timedelta(seconds=5 * (k + 1))))
        lines += [(run_id, name, i + 1, text) for i, text in enumerate(content)]
    return listing, lines


def stooq_history(days: list[str], base: float) -> list[str]:
    """A Stooq file body, newest first, with simple made-up prices."""
    rows = []
    for i, d in enumerate(days):
        p = base + i
        rows.append(f"{d},{p},{p + 2},{p - 1},{p + 1},{1000 + i}")
    return [STOOQ_HEADER] + list(reversed(rows))
