"""Price analytics over the saved adjusted Yahoo histories.

The base series S is the final Yahoo store, cleaned: per ticker and date one
bar when all its rows agree (the date is dropped when they differ), and only
bars with a close above zero. Everything else is windows partitioned by
ticker (a ticker's series is bounded by its calendar span, not by the size of
the lake) or aggregations with map-side combining. Two steps use pandas
inside Spark tasks: the exponentially weighted variance, which is a
recursion, and the pairwise correlation matrix per run, computed block by
block so no pair of rows per date is ever materialised.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import is_weekday
from barlake.functions.layout import TRADING_DAYS, YAHOO
from barlake.operators.views import LakeViews
from barlake.queries.base_sql import LAKE_CTES
from barlake.sources.lake import read_lake

JOBS = (
    "daily_returns",
    "moving_averages",
    "rolling_volatility",
    "ewma_volatility",
    "max_drawdown",
    "monthly_bars",
    "yearly_returns",
    "rolling_52w_range",
    "top_movers_daily",
    "relative_strength_vs_index",
    "volume_spikes",
    "gap_events",
    "run_pair_correlations",
    "forward_filled_calendar",
)

EWMA_DECAY = 0.94
INDEX_TICKER = "^GSPC"
# Tickers per block of the per-run correlation matrix.
CORRELATION_BLOCK = 64
MIN_COMMON_RETURNS = 20


SERIES_VALUES = ["open", "high", "low", "close", "volume"]


def clean_series(bars: DataFrame, keys: list[str]) -> DataFrame:
    """One bar per key and date when all rows agree; close above zero.

    Rows agree when, for every column, either all are null or none is and
    the smallest equals the largest: fixed-width counts, minima and maxima,
    so the grouping is a hash aggregation with map-side combining."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in SERIES_VALUES:
        aggs += [F.count(c).alias(f"_n_{c}"), F.min(c).alias(c), F.max(c).alias(f"_max_{c}")]
    grouped = bars.groupBy(*keys, "date").agg(*aggs)
    agree = F.lit(True)
    for c in SERIES_VALUES:
        same = (F.col(f"_n_{c}") == 0) | ((F.col(f"_n_{c}") == F.col("_rows")) & (F.col(c) == F.col(f"_max_{c}")))
        agree = agree & same
    kept = grouped.where(agree & F.col("close").isNotNull() & (F.col("close") > 0))
    return kept.select(*keys, "date", *SERIES_VALUES)


def series(spark: SparkSession, lake_path: str) -> DataFrame:
    """S: ticker, date, open, high, low, close, volume.

    The store is partitioned by ticker once; the per-date cleanup and every
    per-ticker window after it reuse that partitioning."""
    store = LakeViews(read_lake(spark, lake_path), YAHOO).final_store(YAHOO)
    return clean_series(store.repartition("ticker"), ["ticker"])


def with_returns(s: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("date")
    prev = F.lag("close").over(w)
    return s.withColumn("ret", F.col("close") / prev - 1).withColumn("log_ret", F.log(F.col("close") / prev))


def daily_returns(spark: SparkSession, lake_path: str) -> DataFrame:
    """Daily simple and log returns of every saved adjusted Yahoo history."""
    return with_returns(series(spark, lake_path), ["ticker"]).select("ticker", "date", "close", "ret", "log_ret")


DAILY_RETURNS_SQL = LAKE_CTES + "SELECT ticker, date, close, ret, log_ret FROM returns"


def _rows(n: int):
    return Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), 0)


def moving_averages(spark: SparkSession, lake_path: str) -> DataFrame:
    """20- and 50-bar simple moving averages of adjusted close."""
    s = series(spark, lake_path)
    pos = F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    return s.select(
        "ticker",
        "date",
        F.when(pos >= 20, F.avg("close").over(_rows(20))).alias("ma20"),
        F.when(pos >= 50, F.avg("close").over(_rows(50))).alias("ma50"),
    )


MOVING_AVERAGES_SQL = LAKE_CTES + """
SELECT ticker, date,
  CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20,
  CASE WHEN row_number() OVER w >= 50 THEN avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma50
FROM series WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""


def rolling_volatility(spark: SparkSession, lake_path: str) -> DataFrame:
    """Annualised 20-bar sample standard deviation of daily log returns."""
    r = with_returns(series(spark, lake_path), ["ticker"])
    frame = _rows(20)
    vol = F.stddev_samp("log_ret").over(frame) * F.lit(math.sqrt(TRADING_DAYS))
    return r.select("ticker", "date", F.when(F.count("log_ret").over(frame) == 20, vol).alias("vol20"))


ROLLING_VOLATILITY_SQL = LAKE_CTES + """
SELECT ticker, date,
  CASE WHEN count(log_ret) OVER f = 20 THEN stddev_samp(log_ret) OVER f * sqrt(252) END AS vol20
FROM returns WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def _ewma_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    r2 = pdf["log_ret"] ** 2
    var = r2.ewm(alpha=1 - EWMA_DECAY, adjust=False, ignore_na=True).mean()
    vol = np.sqrt(var * TRADING_DAYS)
    vol[pdf["log_ret"].isna().cumprod().astype(bool).to_numpy()] = np.nan
    return pd.DataFrame({"ticker": pdf["ticker"], "date": pdf["date"], "ewma_vol": vol})


def ewma_volatility(spark: SparkSession, lake_path: str) -> DataFrame:
    """Exponentially weighted volatility with decay 0.94: v = r^2 at the first
    return, then v = 0.94 v + 0.06 r^2, annualised. The recursion runs per
    ticker in pandas (Arrow batches), since Spark has no recursive window."""
    r = with_returns(series(spark, lake_path), ["ticker"]).select("ticker", "date", "log_ret")
    return r.groupBy("ticker").applyInPandas(_ewma_group, "ticker string, date date, ewma_vol double")


def max_drawdown(spark: SparkSession, lake_path: str) -> DataFrame:
    """Worst peak-to-trough fall of each ticker, with peak and trough dates."""
    s = series(spark, lake_path)
    running = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    dd = s.select("ticker", "date", "close", F.max("close").over(running).alias("peak")).withColumn(
        "dd", F.col("close") / F.col("peak") - 1
    )
    worst = dd.groupBy("ticker").agg(F.min_by(F.struct("date", "peak"), F.struct("dd", "date")).alias("t"), F.min("dd").alias("max_drawdown"))
    peaks = dd.join(worst, "ticker").where(
        (F.col("date") <= F.col("t.date")) & (F.col("close") == F.col("t.peak"))
    ).groupBy("ticker").agg(F.min("date").alias("peak_date"))
    return worst.join(peaks, "ticker").select(
        "ticker", "max_drawdown", "peak_date", F.col("t.date").alias("trough_date")
    )


MAX_DRAWDOWN_SQL = LAKE_CTES + """
, d AS (
  SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
  FROM series
), dd AS (SELECT *, close / peak - 1 AS dd FROM d),
w AS (SELECT ticker, min(dd) AS max_drawdown, arg_min((date, peak), (dd, date)) AS t FROM dd GROUP BY ticker)
SELECT w.ticker, w.max_drawdown,
  (SELECT min(date) FROM dd WHERE dd.ticker = w.ticker AND dd.date <= w.t[1] AND dd.close = w.t[2]) AS peak_date,
  w.t[1] AS trough_date
FROM w
"""


def monthly_bars(spark: SparkSession, lake_path: str) -> DataFrame:
    """Each saved daily history resampled into calendar-month bars."""
    s = series(spark, lake_path).withColumn("month", F.trunc("date", "month"))
    return s.groupBy("ticker", "month").agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )


MONTHLY_BARS_SQL = LAKE_CTES + """
SELECT ticker, date_trunc('month', date)::DATE AS month, arg_min({'v': open}, date).v AS open, max(high) AS high,
  min(low) AS low, arg_max(close, date) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM series GROUP BY ticker, month
"""


def yearly_returns(spark: SparkSession, lake_path: str) -> DataFrame:
    """Calendar-year total return of every saved ticker."""
    s = series(spark, lake_path).withColumn("year", F.year("date"))
    years = s.groupBy("ticker", "year").agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    prev = F.lag("last_close").over(Window.partitionBy("ticker").orderBy("year"))
    base = F.coalesce(prev, F.col("first_close"))
    return years.select(
        "ticker", F.col("year").cast("int"), base.alias("base_close"), "last_close",
        (F.col("last_close") / base - 1).alias("ret"), "n_bars",
    )


YEARLY_RETURNS_SQL = LAKE_CTES + """
, y AS (
  SELECT ticker, year(date)::INTEGER AS year, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
    count(*) AS n_bars FROM series GROUP BY ALL
)
SELECT ticker, year, coalesce(lag(last_close) OVER (PARTITION BY ticker ORDER BY year), first_close) AS base_close,
  last_close, last_close / coalesce(lag(last_close) OVER (PARTITION BY ticker ORDER BY year), first_close) - 1 AS ret,
  n_bars
FROM y
"""


def rolling_52w_range(spark: SparkSession, lake_path: str) -> DataFrame:
    """Trailing 252-bar high and low and where the close sits between them."""
    s = series(spark, lake_path)
    frame = _rows(252)
    out = s.select(
        "ticker", "date", "close", F.max("high").over(frame).alias("hi252"), F.min("low").over(frame).alias("lo252")
    )
    width = F.col("hi252") - F.col("lo252")
    position = F.when(width != 0, F.try_divide(F.col("close") - F.col("lo252"), width))
    return out.select("ticker", "date", "hi252", "lo252", position.alias("position"))


ROLLING_52W_RANGE_SQL = LAKE_CTES + """
, r AS (
  SELECT ticker, date, close, max(high) OVER f AS hi252, min(low) OVER f AS lo252
  FROM series WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, hi252, lo252, CASE WHEN hi252 <> lo252 THEN (close - lo252) / (hi252 - lo252) END AS position
FROM r
"""


def top_movers_daily(spark: SparkSession, lake_path: str, k: int = 10) -> DataFrame:
    """The ``k`` largest absolute daily returns on each date. The rank filter
    lets Spark keep only the top rows per date before the shuffle."""
    r = with_returns(series(spark, lake_path), ["ticker"]).where(F.col("ret").isNotNull())
    w = Window.partitionBy("date").orderBy(F.abs("ret").desc(), F.col("ticker"))
    ranked = r.select("date", F.row_number().over(w).cast("int").alias("rank"), "ticker", "ret")
    return ranked.where(F.col("rank") <= k)


TOP_MOVERS_DAILY_SQL = LAKE_CTES + """
SELECT * FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY abs(ret) DESC, ticker) AS INTEGER) AS rank, ticker, ret
  FROM returns WHERE ret IS NOT NULL
) WHERE rank <= 10
"""


def relative_strength_vs_index(spark: SparkSession, lake_path: str, index: str = INDEX_TICKER) -> DataFrame:
    """Each ticker's performance relative to the index since their first
    common date."""
    s = series(spark, lake_path)
    idx = s.where(F.col("ticker") == index).select("date", F.col("close").alias("index_close"))
    both = s.where(F.col("ticker") != index).select("ticker", "date", "close").join(idx, "date")
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    base = both.withColumn("c0", F.first("close").over(w)).withColumn("i0", F.first("index_close").over(w))
    rs = (F.col("close") / F.col("c0")) / (F.col("index_close") / F.col("i0"))
    return base.select("ticker", "date", rs.alias("rs"))


RELATIVE_STRENGTH_VS_INDEX_SQL = LAKE_CTES + """
, i AS (SELECT date, close AS ic FROM series WHERE ticker = '^GSPC'),
b AS (
  SELECT s.ticker, s.date, s.close, i.ic,
    first_value(s.close) OVER w AS c0, first_value(i.ic) OVER w AS i0
  FROM series s JOIN i USING (date) WHERE s.ticker <> '^GSPC'
  WINDOW w AS (PARTITION BY s.ticker ORDER BY s.date)
)
SELECT ticker, date, (close / c0) / (ic / i0) AS rs FROM b
"""


def volume_spikes(spark: SparkSession, lake_path: str) -> DataFrame:
    """Bars whose volume exceeds three times the mean of the previous 20."""
    s = series(spark, lake_path)
    w = Window.partitionBy("ticker").orderBy("date")
    prev20 = w.rowsBetween(-20, -1)
    out = s.select(
        "ticker", "date", "volume",
        F.row_number().over(w).alias("pos"),
        F.avg("volume").over(prev20).alias("avg20"),
    )
    keep = (F.col("pos") > 20) & F.col("volume").isNotNull() & (F.col("avg20") > 0) & (F.col("volume") > 3 * F.col("avg20"))
    return out.where(keep).select("ticker", "date", "volume", "avg20", (F.col("volume") / F.col("avg20")).alias("ratio"))


VOLUME_SPIKES_SQL = LAKE_CTES + """
, v AS (
  SELECT ticker, date, volume, row_number() OVER w AS pos,
    avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS avg20
  FROM series WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, volume, avg20, volume / avg20 AS ratio FROM v
WHERE pos > 20 AND volume IS NOT NULL AND avg20 > 0 AND volume > 3 * avg20
"""


def gap_events(spark: SparkSession, lake_path: str) -> DataFrame:
    """Bars opening more than five percent away from the previous close."""
    s = series(spark, lake_path)
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    out = s.select("ticker", "date", prev.alias("prev_close"), "open").withColumn(
        "gap", F.col("open") / F.col("prev_close") - 1
    )
    return out.where(F.col("prev_close").isNotNull() & F.col("open").isNotNull() & (F.abs("gap") > 0.05))


GAP_EVENTS_SQL = LAKE_CTES + """
SELECT * FROM (
  SELECT ticker, date, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close, open,
    open / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS gap
  FROM series
) WHERE prev_close IS NOT NULL AND open IS NOT NULL AND abs(gap) > 0.05
"""


def _pairs_frame(rows: list[tuple]) -> pd.DataFrame:
    cols = list(zip(*rows)) if rows else [[], [], [], [], []]
    return pd.DataFrame({
        "run_id": pd.Series(cols[0], dtype="int64"),
        "ticker_a": pd.Series(cols[1], dtype="object"),
        "ticker_b": pd.Series(cols[2], dtype="object"),
        "n": pd.Series(cols[3], dtype="int64"),
        "corr": pd.Series(cols[4], dtype="float64"),
    })


def _pair_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairwise-complete Pearson correlations for the tickers of one block
    pair of one run, from Gram matrices over the dates."""
    empty = _pairs_frame([])
    run_id = int(pdf["run_id"].iloc[0])
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    wide = pdf.pivot_table(index="date", columns="ticker", values="log_ret", aggfunc="first")
    tickers = list(wide.columns)
    if len(tickers) < 2:
        return empty
    blocks = pdf.drop_duplicates("ticker").set_index("ticker")["block"].reindex(tickers).to_numpy()
    values = wide.to_numpy(dtype=float)
    mask = ~np.isnan(values)
    centered = np.where(mask, values - np.nanmean(values, axis=0), 0.0)
    m = mask.astype(float)
    n = m.T @ m
    sx = centered.T @ m
    sxx = (centered ** 2).T @ m
    sxy = centered.T @ centered
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sxy - sx * sx.T / n
        var_a = sxx - sx ** 2 / n
        var_b = var_a.T
        corr = cov / np.sqrt(var_a * var_b)
    tol = 1e-12
    zero = (var_a <= tol * np.maximum(sxx, 1e-300)) | (var_b <= tol * np.maximum(sxx.T, 1e-300))
    rows = []
    for a in range(len(tickers)):
        for b in range(len(tickers)):
            ta, tb = tickers[a], tickers[b]
            if not ta < tb or n[a, b] < MIN_COMMON_RETURNS:
                continue
            pair = {int(blocks[a]), int(blocks[b])}
            if pair != {bi, bj}:
                continue
            value = np.nan if zero[a, b] or not np.isfinite(corr[a, b]) else float(corr[a, b])
            rows.append((run_id, ta, tb, int(n[a, b]), value))
    return _pairs_frame(rows)


def run_pair_correlations(spark: SparkSession, lake_path: str, block: int = CORRELATION_BLOCK) -> DataFrame:
    """Correlation of daily log returns between every pair of ok tickers of
    each Yahoo run with at least 20 common return dates.

    Tickers of a run are cut into blocks; each return row is sent to the
    block pairs it belongs to, and each block pair computes its correlation
    matrix from Gram products. No row per pair and date is ever built.
    """
    views = LakeViews(read_lake(spark, lake_path), YAHOO)
    bars = views.saved_bars(YAHOO).select("run_id", "ticker", "date", "open", "high", "low", "close", "volume")
    clean = clean_series(bars, ["run_id", "ticker"])
    rets = with_returns(clean, ["run_id", "ticker"]).where(F.col("log_ret").isNotNull())
    tickers = rets.select("run_id", "ticker").distinct()
    order = Window.partitionBy("run_id").orderBy("ticker")
    ranked = tickers.select(
        "run_id", "ticker", ((F.row_number().over(order) - 1) / F.lit(block)).cast("int").alias("block")
    )
    n_blocks = ranked.groupBy("run_id").agg((F.max("block") + 1).alias("nb"))
    tagged = rets.select("run_id", "ticker", "date", "log_ret").join(ranked, ["run_id", "ticker"]).join(n_blocks, "run_id")
    other = F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("other")
    spread = tagged.select("*", other).select(
        "run_id", "ticker", "date", "log_ret", "block",
        F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"),
    )
    schema = "run_id bigint, ticker_a string, ticker_b string, n bigint, corr double"
    return spread.groupBy("run_id", "bi", "bj").applyInPandas(_pair_block, schema)


RUN_PAIR_CORRELATIONS_SQL = LAKE_CTES + """
, rows_ AS (
  SELECT run_id, ticker, date, count(DISTINCT (open, high, low, close, volume)) AS nv, any_value(close) AS close
  FROM saved WHERE provider = 'yahoo' GROUP BY run_id, ticker, date
), c AS (SELECT * FROM rows_ WHERE nv = 1 AND close IS NOT NULL AND close > 0),
r AS (
  SELECT run_id, ticker, date, ln(close / lag(close) OVER (PARTITION BY run_id, ticker ORDER BY date)) AS lr FROM c
)
SELECT a.run_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n,
  CASE WHEN var_samp(a.lr) > 1e-300 AND var_samp(b.lr) > 1e-300 THEN corr(a.lr, b.lr) END AS corr
FROM r a JOIN r b ON a.run_id = b.run_id AND a.date = b.date AND a.ticker < b.ticker
WHERE a.lr IS NOT NULL AND b.lr IS NOT NULL
GROUP BY a.run_id, a.ticker, b.ticker HAVING count(*) >= 20
"""


def forward_filled_calendar(spark: SparkSession, lake_path: str) -> DataFrame:
    """A gap-free weekday calendar per ticker carrying the last close forward."""
    s = series(spark, lake_path).select("ticker", "date", "close")
    spans = s.groupBy("ticker").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    days = spans.select("ticker", F.explode(F.sequence("d0", "d1")).alias("date"))
    joined = days.join(s, ["ticker", "date"], "left")
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.select(
        "ticker", "date", F.last("close", ignorenulls=True).over(w).alias("close"),
        F.col("close").isNull().alias("filled"),
    )
    return filled.where(is_weekday(F.col("date")))


FORWARD_FILLED_CALENDAR_SQL = LAKE_CTES + """
, spans AS (SELECT ticker, min(date) AS d0, max(date) AS d1 FROM series GROUP BY ticker),
days AS (SELECT ticker, CAST(d AS DATE) AS date FROM spans, generate_series(d0, d1, INTERVAL 1 DAY) g(d)),
j AS (SELECT d.ticker, d.date, s.close FROM days d LEFT JOIN series s USING (ticker, date))
SELECT ticker, date, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
  close IS NULL AS filled
FROM j QUALIFY isodow(date) <= 5
"""
