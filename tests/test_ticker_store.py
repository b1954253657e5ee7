"""The saved ticker store: order in the files, refreshes and withdrawn runs.

Tickers and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from urllib.parse import unquote
from barlake.sinks import ticker_csv
from small_lake import STOOQ_HEADER, file_rows, stooq_history, write_lake

SCHEMA = "ticker string, run_id bigint, date date, open double, high double, low double, close double, volume double"
ODD_NAMES = ["", "~x", "^AAA", "A B ", "0700", "B.C", "D+E", "f%g", "h'\"#*/:=?\\{[]}^", "null", "é"]


def shuffled_bars(spark, tickers, run_id, days=300):
    rows = [
        (t, run_id, dt.date(2021, 1, 1) + dt.timedelta(days=i), 1.0, 2.0, 0.5, 1.5, float(i)) for t in tickers for i in range(days)
    ]
    random.Random(run_id).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_files_hold_shuffled_bars_oldest_first(spark):
    root = tempfile.mkdtemp(prefix="run-order-")
    ticker_csv.write_ticker_csv(shuffled_bars(spark, ODD_NAMES, 1), root, "historical")
    placed = ticker_csv.file_positions(spark, root, "historical").collect()
    assert len(placed) == 300 * len(ODD_NAMES) and {r.ticker for r in placed} == set(ODD_NAMES)
    assert all(r.date == dt.date(2021, 1, 1) + dt.timedelta(days=r.seq - 1) for r in placed)


def test_a_read_opens_one_file_per_ticker_after_many_refreshes(spark):
    root = tempfile.mkdtemp(prefix="run-refreshes-")
    ticker_csv.write_ticker_csv(shuffled_bars(spark, ODD_NAMES, 0, days=3), root, "historical")
    for run_id in range(1, 11):
        ticker_csv.write_ticker_csv(shuffled_bars(spark, ODD_NAMES[run_id % 3 :: 3], run_id, days=2), root, "historical")
    store = ticker_csv.read_store(spark, root, "historical")
    opened = [unquote(f) for f in store.inputFiles() if f.endswith(".csv")]
    assert len(opened) == len(ODD_NAMES)
    last = {0: 9, 1: 10, 2: 8}
    assert {(r.ticker, r.run_id) for r in store.collect()} == {(t, last[i % 3]) for i, t in enumerate(ODD_NAMES)}
    old = {unquote(r.path.replace("file:", "")) for r in ticker_csv.superseded_folders(spark, root, "historical").collect()}
    assert old and not any(folder in f for folder in old for f in opened)


def _three_runs(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(30)]
    files = {
        1: {"AAA.csv": stooq_history(days, 10.0), "BBB.csv": stooq_history(days, 20.0)},
        2: {"AAA.csv": stooq_history(days[:5], 11.0), "BBB.csv": [STOOQ_HEADER, "2024-01-02,oops,1,1,1,1"]},
        3: {"AAA.csv": stooq_history(days[:7], 12.0), "CCC.csv": stooq_history(days[:2], 30.0)},
    }
    runs, tickers, listing, lines = [], [], [], []
    for run_id, landed in files.items():
        started = dt.datetime(2024, 2, run_id, 10)
        runs.append((run_id, "stooq", started, dt.date(2021, 1, 1), started.date()))
        tickers += [(run_id, i + 1, name.removesuffix(".csv")) for i, name in enumerate(landed)]
        new_listing, new_lines = file_rows(run_id, "stooq", started, landed)
        listing, lines = listing + new_listing, lines + new_lines
    return write_lake(spark, runs, tickers, [], listing, lines, [])


def _saved_rows(spark, root):
    found = ticker_csv.read_store(spark, root, "historical").groupBy("ticker", "run_id").count().collect()
    return {(r.ticker, r.run_id): r["count"] for r in found}
