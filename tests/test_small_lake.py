"""Jobs on small lakes built by the tests, with odd files and rows.

Every ticker, price and file body here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from barlake.queries import files, selection
from small_lake import STOOQ_HEADER, YAHOO_HEADER, file_rows, stooq_history, write_lake

RUN = 1
STARTED = dt.datetime(2021, 1, 6, 18, 0, 0)
GOOD = [STOOQ_HEADER, "2021-01-05,1,2,1,2,10"]
LANDED = {
    "^SPX.csv": GOOD,
    "A+B.csv": GOOD,
    "0700.csv": GOOD,
    "FVOL.csv": [STOOQ_HEADER, "2021-01-04,1,2,1,2,10.0"],
    "NULLS.csv": [STOOQ_HEADER, "2021-01-04,,2,1,2,"],
    "HDR.csv": [STOOQ_HEADER],
    "ZERO.csv": [],
    "BAD.csv": [STOOQ_HEADER, "2021-01-04,1,2,1,2,10", "2021-01-05,oops,2,1,2,10"],
    "BADDATE.csv": [STOOQ_HEADER, "nope,1,2,1,2,10"],
    "MSG.csv": ["Rate limit exceeded"],
    "SWAP.csv": ["Date,Close,High,Low,Open,Volume", "2021-01-05,1,2,1,2,10"],
    "NOVOL.csv": ["Date,Open,High,Low,Close", "2021-01-05,1,2,1,2"],
    "LEAP.csv": [STOOQ_HEADER, "2021-02-29,1,2,1,2,10"],
    "TAIL.csv": [STOOQ_HEADER, "2021-01-05,1,2,1,2,10", ""],
}
EXPECTED_STATUS = {
    "^SPX.csv": "ok", "A+B.csv": "ok", "0700.csv": "ok", "FVOL.csv": "ok", "NULLS.csv": "ok",
    "HDR.csv": "empty", "ZERO.csv": "empty", "BAD.csv": "error", "BADDATE.csv": "error",
    "MSG.csv": "error", "SWAP.csv": "error", "NOVOL.csv": "error", "LEAP.csv": "error", "TAIL.csv": "ok",
}
WATCHLIST = ["VOO", "^SPX", "A+B", "0700", "FVOL", "NULLS", "HDR", "ZERO", "NOPE", "BAD", "BADDATE",
             "MSG", "SWAP", "NOVOL", "VOO", "voo", " QQQ", None]


@pytest.fixture(scope="module")
def odd_lake(spark):
    listing, lines = file_rows(RUN, "stooq", STARTED, LANDED)
    # the same listing row twice, and every line of one file stored twice
    listing.append(listing[0])
    lines += [row for row in lines if row[1] == "A+B.csv"]
    runs = [(RUN, "stooq", STARTED, dt.date(2021, 1, 1), dt.date(2021, 1, 6))]
    tickers = [(RUN, i + 1, t) for i, t in enumerate(WATCHLIST)]
    aliases = [("VOO", "^SPX"), ("^GSPC", "^SPX")]
    return write_lake(spark, runs, tickers, aliases, listing, lines, [])


def test_every_landed_file_gets_its_verdict(spark, odd_lake):
    rows = {r["file_name"]: r for r in files.landed_file_outcomes(spark, odd_lake).collect()}
    assert {k: v["status"] for k, v in rows.items()} == EXPECTED_STATUS
    assert rows["BAD.csv"]["error"] == "2021-01-05,oops,2,1,2,10"
    assert rows["MSG.csv"]["error"] == "Rate limit exceeded"
    assert rows["A+B.csv"]["n_bars"] == 1
    assert rows["TAIL.csv"]["n_bars"] == 1
    assert rows["HDR.csv"]["error"] is None and rows["HDR.csv"]["n_bars"] == 0


def test_scan_keeps_nulls_and_reads_float_volume(spark, odd_lake):
    bars = {(r["symbol"], r["line_no"]): r for r in files.scan_stooq_bars(spark, odd_lake).collect()}
    nulls = bars[("NULLS", 2)]
    assert nulls["open"] is None and nulls["volume"] is None and nulls["high"] == 2.0
    assert bars[("FVOL", 2)]["volume"] == 10.0
    assert bars[("BAD", 3)]["corrupt_line"] == "2021-01-05,oops,2,1,2,10"
    assert bars[("BAD", 3)]["date"] is None
    assert len([k for k in bars if k[0] == "A+B"]) == 1


def test_missing_tickers_reasons(spark):
    started = dt.datetime(2022, 3, 10, 9, 0, 0)
    landed = {
        "AAA.csv": [YAHOO_HEADER, "2022-03-01,1,2,1,2,2,5"],
        "BBB.csv": [YAHOO_HEADER],
        "CCC.csv": [YAHOO_HEADER, "2020-01-02,1,2,1,2,2,5"],
        "DDD.csv": [YAHOO_HEADER, "2022-03-01,x,2,1,2,2,5"],
    }
    listing, lines = file_rows(7, "yahoo", started, landed)
    runs = [(7, "yahoo", started, dt.date(2022, 1, 1), dt.date(2022, 3, 10))]
    tickers = [(7, i + 1, t) for i, t in enumerate(["AAA", "BBB", "CCC", "DDD", "EEE"])]
    lake = write_lake(spark, runs, tickers, [], listing, [], lines)
    got = {r["ticker"]: r["reason"] for r in selection.missing_tickers(spark, lake).collect()}
    assert got == {"BBB": "no_bars", "CCC": "out_of_range", "EEE": "no_file"}


def _refresh_lake(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(30)]
    t1 = dt.datetime(2024, 2, 1, 10, 0, 0)
    t2 = dt.datetime(2024, 2, 2, 10, 0, 0)
    l1, x1 = file_rows(1, "stooq", t1, {
        "^SPX.csv": stooq_history(days, 100.0), "QQQ.csv": stooq_history(days, 50.0),
        "SCHD.csv": stooq_history(days, 20.0),
    })
    l2, x2 = file_rows(2, "stooq", t2, {
        "QQQ.csv": stooq_history(days[:2], 60.0), "SCHD.csv": [STOOQ_HEADER],
        "^SPX.csv": [STOOQ_HEADER, "2024-01-02,oops,1,1,1,1"],
    })
    runs = [(1, "stooq", t1, dt.date(2021, 1, 1), dt.date(2024, 2, 1)),
            (2, "stooq", t2, dt.date(2021, 1, 1), dt.date(2024, 2, 2))]
    tickers = [(r, i + 1, t) for r in (1, 2) for i, t in enumerate(["VOO", "QQQ", "SCHD"])]
    return write_lake(spark, runs, tickers, [("VOO", "^SPX")], l1 + l2, x1 + x2, [])


def test_upsert_is_idempotent_and_order_free(spark):
    from barlake.operators.views import LakeViews, consolidated_output
    from barlake.plans.ingest import narrow_to_run
    from barlake.queries.store import CANDIDATE_COLUMNS, upsert_store
    from barlake.sources.lake import read_lake

    lake = read_lake(spark, _refresh_lake(spark))
    runs = [LakeViews(narrow_to_run(lake, r)).in_range_bars.select(*CANDIDATE_COLUMNS) for r in (1, 2)]

    def apply(order):
        path = tempfile.mkdtemp(prefix="run-upsert-")
        for k in order:
            stored = upsert_store(spark, path, runs[k])
        return sorted(map(tuple, consolidated_output(stored).collect()))

    forward, backward, twice = apply([0, 1]), apply([1, 0]), apply([0, 1, 1, 0])
    assert forward == backward == twice
    assert {r[3] for r in forward if r[1] == "QQQ"} == {1, 2}
