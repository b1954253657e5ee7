"""Matched series against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from barlake.queries import matching
from compare import duck_lake

COLUMNS = ["provider_a", "symbol_a", "provider_b", "symbol_b", "n_common", "share", "last_date_a", "last_date_b"]


def plain(value):
    return value.date() if hasattr(value, "date") else value


@pytest.mark.parametrize("lake", ["lake_small", "lake_odd"])
def test_pairs_are_those_of_comparing_all(spark, lake, request):
    path = request.getfixturevalue(lake)
    table = duck_lake(path).execute(matching.ALL_MATCHED_PAIRS_SQL).df()[COLUMNS]
    every = {tuple(row[:4]): [plain(x) for x in row[4:]] for row in table.itertuples(index=False)}
    found = {tuple(row)[:4]: list(row)[4:] for row in matching.symbols_matched_by_price(spark, path).select(*COLUMNS).collect()}
    assert found and found.keys() <= every.keys()
    for pair, values in found.items():
        assert values[1] == pytest.approx(every[pair][1])
        assert values[:1] + values[2:] == every[pair][:1] + every[pair][2:]
    sure = {pair for pair, values in every.items() if values[1] >= 0.9}
    assert len(sure - found.keys()) <= len(sure) / 100


def test_scaled_noisy_and_short_series(spark):
    """All prices are made up for the test."""
    rng = np.random.default_rng(8)
    start = dt.date(2022, 1, 3)

    def rows(provider, symbol, returns, first=0, scale=1.0):
        closes = scale * np.cumprod(1 + np.concatenate(([0.0], returns)))
        return [(provider, symbol, start + dt.timedelta(days=first + i), float(c)) for i, c in enumerate(closes)]

    moves = rng.normal(0, 0.02, 200)
    noisy = moves * rng.uniform(0.96, 1.04, 200)
    noisy[::12] *= -1
    bars = rows("stooq", "OLD", moves) + rows("stooq", "NEW", moves[120:], first=120, scale=7.0)
    bars += rows("yahoo", "OLD", rng.normal(0, 0.02, 200)) + rows("yahoo", "NOISY", noisy)
    bars += rows("yahoo", "SHORT", moves[:59]) + rows("yahoo", "FLAT", np.zeros(200)) + rows("yahoo", "STILL", np.zeros(200))
    bars += [("yahoo", "NOISY", dt.date(2021, 1, 1), None), ("yahoo", "SHORT", dt.date(2021, 1, 1), 0.0)]
    found = matching.matched_series(spark.createDataFrame(bars, "provider string, symbol string, date date, close double"))
    got = {(r.symbol_a, r.symbol_b): (r.n_common, r.share) for r in found.collect()}
    assert got.keys() == {("NEW", "OLD"), ("OLD", "NOISY"), ("NEW", "NOISY")}
    assert got["NEW", "OLD"] == (80, 1.0) and got["OLD", "NOISY"] == (200, 183 / 200)


def test_no_bars_give_no_pairs(spark):
    assert matching.matched_series(spark.createDataFrame([], "provider string, symbol string, date date, close double")).isEmpty()
