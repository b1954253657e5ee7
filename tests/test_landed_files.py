"""Landed files on disk read back into the lake's listing and lines exactly.

File names and contents are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from barlake.sources import landed_files
from barlake.sources.lake import lake_from_landed_files
from barlake.operators.views import LakeViews
from small_lake import STOOQ_HEADER, YAHOO_HEADER, write_lake

FILES = {
    ("stooq", 5): {
        "^SPX.csv": [STOOQ_HEADER, "2021-01-05,1,2,1,2,10", "2021-01-04,1,2,1,2,10"],
        "A+B.csv": [STOOQ_HEADER, "2021-01-05,1,2,1,2,10"],
        "QQQ .csv": [STOOQ_HEADER, "2021-01-05,1,2,1,2,10", ""],
        "0700.csv": ["<!DOCTYPE html><html><body>error, try later</body></html>"],
        "ZERO.csv": [],
    },
    ("yahoo", 6): {
        "^GSPC.csv": [YAHOO_HEADER, "2021-01-04,1,2,1,2,2,10", "2021-01-05,1,2,1,2,2,1.0"],
    },
}


def _land(root: str) -> None:
    for (provider, run_id), named in FILES.items():
        folder = os.path.join(root, f"provider={provider}", f"run_id={run_id}")
        os.makedirs(folder, exist_ok=True)
        for name, lines in named.items():
            with open(os.path.join(folder, name), "w", newline="") as fh:
                fh.write("".join(line + "\n" for line in lines))


def test_listing_and_lines_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-landed-")
    _land(root)
    listing = {(r["provider"], r["run_id"], r["file_name"]): r["size_bytes"]
               for r in landed_files.read_landings(spark, root).collect()}
    expected = {
        (p, r, name): sum(len(x.encode()) + 1 for x in lines)
        for (p, r), named in FILES.items() for name, lines in named.items() if lines
    }
    assert listing == expected
    got = sorted((r["provider"], r["run_id"], r["file_name"], r["line_no"], r["line"])
                 for r in landed_files.read_lines(spark, root).collect())
    want = sorted((p, r, name, i + 1, line)
                  for (p, r), named in FILES.items() for name, lines in named.items()
                  for i, line in enumerate(lines))
    assert got == want


def test_jobs_run_on_landed_files(spark):
    root = tempfile.mkdtemp(prefix="run-landed-")
    _land(root)
    started = dt.datetime(2021, 1, 6, 18, 0, 0)
    runs = [(5, "stooq", started, dt.date(2021, 1, 1), dt.date(2021, 1, 6)),
            (6, "yahoo", started, dt.date(2021, 1, 1), dt.date(2021, 1, 6))]
    tickers = [(5, 1, "VOO"), (5, 2, "A+B"), (6, 1, "^GSPC")]
    tables = write_lake(spark, runs, tickers, [("VOO", "^SPX")], [], [], [])
    lake = lake_from_landed_files(spark, root, tables)
    verdicts = {r["file_name"]: r["status"] for r in LakeViews(lake).outcomes.collect()}
    assert verdicts == {"^SPX.csv": "ok", "A+B.csv": "ok", "QQQ .csv": "ok", "0700.csv": "error",
                        "^GSPC.csv": "ok"}
