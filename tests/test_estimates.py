"""Jobs whose result is an estimate, a sample, a recursion or a model,
checked against brute force or against their stated bounds on sf0.01."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barlake.queries import analytics, approx, models, store
from compare import duck_lake


@pytest.fixture(scope="module")
def con(lake_small):
    return duck_lake(lake_small)


def test_ewma_matches_the_recursion(spark, lake_small):
    returns = analytics.daily_returns(spark, lake_small).toPandas().sort_values(["ticker", "date"])
    got = analytics.ewma_volatility(spark, lake_small).toPandas().set_index(["ticker", "date"])["ewma_vol"]
    checked = 0
    for ticker, grp in returns.groupby("ticker"):
        v = None
        for row in grp.itertuples():
            r = row.log_ret
            if r is None or (isinstance(r, float) and math.isnan(r)):
                expected = None if v is None else math.sqrt(v * 252)
            else:
                v = r * r if v is None else 0.94 * v + 0.06 * r * r
                expected = math.sqrt(v * 252)
            value = got.loc[(ticker, row.date)]
            if expected is None:
                assert value is None or math.isnan(value)
            else:
                assert math.isclose(value, expected, rel_tol=1e-9)
            checked += 1
    assert checked == len(got)


def test_distinct_symbols_are_close_and_small_counts_exact(spark, lake_small, con):
    got = {(r["provider"], r["month"]): r["n_symbols"] for r in approx.approx_distinct_symbols_by_month(spark, lake_small).collect()}
    exact = dict(((p, m.date() if hasattr(m, "date") else m), n) for p, m, n in con.execute(approx.APPROX_DISTINCT_SYMBOLS_BY_MONTH_SQL).fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_return_percentiles_are_returns_of_the_right_rank(spark, lake_small):
    rets = analytics.daily_returns(spark, lake_small).toPandas().dropna(subset=["ret"])
    got = approx.approx_return_percentiles(spark, lake_small).toPandas().set_index("ticker")
    by_ticker = {t: sorted(g["ret"]) for t, g in rets.groupby("ticker")}
    assert set(got.index) == {t for t, v in by_ticker.items() if len(v) >= 20}
    for ticker, values in by_ticker.items():
        if len(values) < 20:
            continue
        n = len(values)
        assert got.loc[ticker, "n"] == n
        for col, q in zip(["p01", "p05", "p50", "p95", "p99"], [0.01, 0.05, 0.5, 0.95, 0.99]):
            value = got.loc[ticker, col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{ticker} {col} is not one of its returns"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_audit_sample_is_reproducible_and_sized(spark, lake_small):
    a = approx.sample_bars_for_audit(spark, lake_small, seed=11).collect()
    b = approx.sample_bars_for_audit(spark, lake_small, seed=11).collect()
    c = approx.sample_bars_for_audit(spark, lake_small, seed=12).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))
    full = store.consolidated_bars_upsert(spark, lake_small).collect()
    full_set = set(map(tuple, full))
    assert all(tuple(r) in full_set for r in a)
    for provider in ("stooq", "yahoo"):
        n = sum(1 for r in full if r["provider"] == provider)
        k = sum(1 for r in a if r["provider"] == provider)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_clusters_cover_every_ticker_once(spark, lake_small):
    out = models.symbol_return_clusters(spark, lake_small).collect()
    tickers = [r["ticker"] for r in out]
    assert len(tickers) == len(set(tickers)) > 0
    assert all(0 <= r["cluster"] < models.N_CLUSTERS for r in out)


def test_tickers_are_in_the_cluster_nearest_to_them(spark, lake_small):
    out = models.symbol_return_clusters(spark, lake_small).toPandas()
    features = out[["mean_ret", "vol", "corr_index", "beta", "worst_ret", "up_share"]]
    scaled = (features - features.mean()) / features.std()
    centres = scaled.groupby(out.cluster).mean()
    assert len(centres) > 1
    distance = np.linalg.norm(scaled.to_numpy()[:, None] - centres.to_numpy(), axis=2)
    own = distance[np.arange(len(out)), centres.index.get_indexer(out.cluster)]
    assert (own <= distance.min(axis=1) + 0.01).all()


def test_direction_model_scores_only_later_dates(spark, lake_small):
    scored = models.next_day_direction_model(spark, lake_small).toPandas()
    assert len(scored) > 0
    assert scored["p_up"].between(0, 1).all()
    assert set(scored["label"].unique()) <= {0.0, 1.0}
    assert set(scored["prediction"].unique()) <= {0.0, 1.0}
    known = models.direction_features(models.series(spark, lake_small)).select("ticker", "date", "label").toPandas()
    later = known[known.date >= scored.date.min()]
    assert sorted(zip(scored.ticker, scored.date, scored.label)) == sorted(zip(later.ticker, later.date, later.label))
    assert 0.18 <= len(later) / len(known) <= 0.22


def test_anomaly_scores_cover_every_good_bar(spark, lake_small, con):
    scores = models.bar_anomaly_scores(spark, lake_small)
    n_good = con.execute(
        "WITH " + store.LAKE_CTES.strip()[len("WITH"):] + " SELECT count(*) FROM good_bars"
    ).fetchone()[0]
    assert scores.count() == n_good
    assert scores.where("score < 0").count() == 0
