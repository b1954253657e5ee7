"""Jobs that put several saved histories together: both providers' bars of one
instrument, and the tickers of one watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.layout import STOOQ, YAHOO
from barlake.operators.views import LakeViews
from barlake.queries.analytics import clean_series
from barlake.queries.base_sql import LAKE_CTES
from barlake.queries.store import with_stooq_symbol
from barlake.sources.lake import read_lake

JOBS = ("provider_gap_fill", "split_consistency_check", "watchlist_portfolio_value")

PRICES = ["open", "high", "low", "close"]
#: A price factor outside these bounds between two dates looks like a split.
SPLIT_BELOW, SPLIT_ABOVE = 0.8, 1.25


def provider_gap_fill(spark: SparkSession, lake_path: str) -> DataFrame:
    """One history per ticker from both providers: adjusted Yahoo bars, and
    Stooq bars on the dates that Yahoo lacks.

    Stooq prices are scaled by the ratio of the two closes on the nearest date
    that both hold, the earlier one on a tie. Without such a date a ticker keeps
    its Yahoo bars only. Windows span one ticker's dates, which the calendar
    bounds.
    """
    lake = read_lake(spark, lake_path)
    held = {p: clean_series(LakeViews(lake, p).final_store(p), ["ticker"]) for p in (YAHOO, STOOQ)}
    bar = F.struct(*PRICES, "volume")
    both = held[YAHOO].select("ticker", "date", bar.alias("y")).join(
        held[STOOQ].select("ticker", "date", bar.alias("s")), ["ticker", "date"], "full"
    )
    common = F.when(F.col("y").isNotNull() & F.col("s").isNotNull(), F.struct("date", (F.col("y.close") / F.col("s.close")).alias("k")))
    by_date = Window.partitionBy("ticker").orderBy("date")
    near = both.select(
        "*",
        F.last(common, True).over(by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first(common, True).over(by_date.rowsBetween(0, Window.unboundedFollowing)).alias("after"),
    )
    later_is_nearer = F.datediff("after.date", "date") < F.datediff("date", "before.date")
    scale = F.when(F.col("before").isNull() | later_is_nearer, F.col("after.k")).otherwise(F.col("before.k"))
    of_yahoo = F.col("y").isNotNull()
    return near.withColumn("k", scale).where(of_yahoo | F.col("k").isNotNull()).select(
        "ticker",
        "date",
        F.when(of_yahoo, YAHOO).otherwise(STOOQ).alias("source"),
        *[F.when(of_yahoo, F.col(f"y.{c}")).otherwise(F.col(f"s.{c}") * F.col("k")).alias(c) for c in PRICES],
        F.when(of_yahoo, F.col("y.volume")).otherwise(F.col("s.volume")).alias("volume"),
    )


PROVIDER_GAP_FILL_SQL = LAKE_CTES + """
, t AS (
  SELECT ticker, date, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
    any_value(close) AS close, any_value(volume) AS volume
  FROM final_store WHERE provider = 'stooq' GROUP BY ticker, date
  HAVING count(DISTINCT (open, high, low, close, volume)) = 1 AND any_value(close) > 0
), common AS (
  SELECT ticker, date, s.close / t.close AS k FROM series s JOIN t USING (ticker, date)
), lacking AS (SELECT * FROM t ANTI JOIN series USING (ticker, date)
), scaled AS (
  SELECT l.ticker, l.date, arg_min(c.k, (abs(l.date - c.date), c.date)) AS k
  FROM lacking l JOIN common c USING (ticker) GROUP BY l.ticker, l.date
)
SELECT ticker, date, 'yahoo' AS source, open, high, low, close, volume FROM series
UNION ALL
SELECT ticker, date, 'stooq', open * k, high * k, low * k, close * k, volume FROM lacking JOIN scaled USING (ticker, date)
"""


def split_consistency_check(spark: SparkSession, lake_path: str) -> DataFrame:
    """Split-like jumps that only one provider shows in the merged bars.

    Yahoo shows a split where its adjusted close moves against its close as
    traded, Stooq where its split-adjusted close does. Real price falls move all
    of them alike.
    """
    lake = read_lake(spark, lake_path)
    merged = LakeViews(lake).consolidated
    yahoo = merged.where(F.col("provider") == YAHOO).select(
        F.col("symbol").alias("yahoo_symbol"), "date", "close", "adj_close"
    )
    stooq = merged.where(F.col("provider") == STOOQ).select(
        F.col("symbol").alias("stooq_symbol"), "date", F.col("close").alias("stooq_close")
    )
    pairs = with_stooq_symbol(lake, yahoo).join(stooq, ["stooq_symbol", "date"])
    ratios = pairs.where("close <> 0 AND adj_close <> 0 AND stooq_close <> 0").select(
        "yahoo_symbol", "stooq_symbol", "date",
        (F.col("adj_close") / F.col("close")).alias("yahoo"), (F.col("stooq_close") / F.col("close")).alias("stooq"),
    )
    by_date = Window.partitionBy("yahoo_symbol").orderBy("date")
    factors = ratios.select(
        "yahoo_symbol", "stooq_symbol", "date",
        *[(F.lag(p).over(by_date) / F.col(p)).alias(f"{p}_factor") for p in (YAHOO, STOOQ)],
    )
    shows = {p: ~F.col(f"{p}_factor").between(SPLIT_BELOW, SPLIT_ABOVE) for p in (YAHOO, STOOQ)}
    return factors.where(shows[YAHOO] != shows[STOOQ]).select(
        "yahoo_symbol", "stooq_symbol", "date",
        F.when(shows[YAHOO], YAHOO).otherwise(STOOQ).alias("shown_by"), "yahoo_factor", "stooq_factor",
    )


SPLIT_CONSISTENCY_CHECK_SQL = LAKE_CTES + """
, q AS (
  SELECT y.symbol AS yahoo_symbol, s.symbol AS stooq_symbol, y.date,
    y.adj_close / y.close AS yahoo_ratio, s.close / y.close AS stooq_ratio
  FROM consolidated_raw y LEFT JOIN stooq_aliases a ON a.ticker = y.symbol
  JOIN consolidated_raw s ON s.provider = 'stooq' AND s.symbol = coalesce(a.symbol, y.symbol) AND s.date = y.date
  WHERE y.provider = 'yahoo' AND y.close <> 0 AND y.adj_close <> 0 AND s.close <> 0
), f AS (
  SELECT *, lag(yahoo_ratio) OVER w / yahoo_ratio AS yahoo_factor, lag(stooq_ratio) OVER w / stooq_ratio AS stooq_factor
  FROM q WINDOW w AS (PARTITION BY yahoo_symbol ORDER BY date)
), g AS (
  SELECT *, yahoo_factor < 0.8 OR yahoo_factor > 1.25 AS y, stooq_factor < 0.8 OR stooq_factor > 1.25 AS s FROM f
)
SELECT yahoo_symbol, stooq_symbol, date, CASE WHEN y THEN 'yahoo' ELSE 'stooq' END AS shown_by, yahoo_factor, stooq_factor
FROM g WHERE y <> s
"""


def watchlist_portfolio_value(spark: SparkSession, lake_path: str) -> DataFrame:
    """Daily worth of an equal-weight portfolio of each Yahoo run's tickers,
    split equally again on the first date of each month.

    Only dates on which every ticker has a bar count. Between two splits the
    portfolio grows by the mean growth of its tickers since the last one, so its
    worth is the product of the growth up to each split and since the last.
    """
    saved = LakeViews(read_lake(spark, lake_path), YAHOO).saved_bars(YAHOO)
    bars = clean_series(saved, ["run_id", "ticker"]).select("run_id", "ticker", "date", "close")
    sizes = bars.groupBy("run_id").agg(F.count_distinct("ticker").alias("n_tickers"))
    days = bars.groupBy("run_id", "date").agg(F.count("*").alias("n_tickers")).join(sizes, ["run_id", "n_tickers"])
    month = F.trunc("date", "month")
    by_date = Window.partitionBy("run_id").orderBy("date")
    splits = days.withColumn("rebalanced", ~month.eqNullSafe(F.lag(month).over(by_date)))
    since = Window.partitionBy("run_id", "ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    at_split = F.last(F.when(F.col("rebalanced"), F.col("close")), True).over(since)
    grown = bars.join(splits, ["run_id", "date"]).withColumn("growth", F.coalesce(F.col("close") / at_split, F.lit(1.0)))
    daily = grown.groupBy("run_id", "date", "n_tickers", "rebalanced").agg(F.avg("growth").alias("growth"))
    to_split = F.exp(F.sum(F.when(F.col("rebalanced"), F.log("growth")).otherwise(0.0)).over(by_date))
    return daily.select(
        "run_id", "date",
        (to_split * F.when(F.col("rebalanced"), 1.0).otherwise(F.col("growth"))).alias("value"),
        "n_tickers", "rebalanced",
    )


WATCHLIST_PORTFOLIO_VALUE_SQL = LAKE_CTES.replace("WITH raw_lines", "WITH RECURSIVE raw_lines", 1) + """
, b AS (
  SELECT run_id, ticker, date, any_value(close) AS close FROM saved WHERE provider = 'yahoo' GROUP BY run_id, ticker, date
  HAVING count(DISTINCT (open, high, low, close, volume)) = 1 AND any_value(close) > 0
), n AS (SELECT run_id, count(DISTINCT ticker) AS n_tickers FROM b GROUP BY run_id
), d AS (
  SELECT run_id, date, n_tickers, min(date) OVER (PARTITION BY run_id, date_trunc('month', date)) = date AS rebalanced
  FROM (SELECT run_id, date, count(*) AS n_tickers FROM b GROUP BY run_id, date) JOIN n USING (run_id, n_tickers)
), e AS (
  SELECT *, max(CASE WHEN rebalanced THEN date END) OVER (PARTITION BY run_id ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS base FROM d
), g AS (
  SELECT e.run_id, e.date, e.base, e.n_tickers, e.rebalanced, avg(x.close / y.close) AS growth
  FROM e JOIN b x USING (run_id, date) LEFT JOIN b y ON y.run_id = e.run_id AND y.ticker = x.ticker AND y.date = e.base
  GROUP BY ALL
), worth AS (
  SELECT run_id, date, 1.0::DOUBLE AS value, n_tickers, rebalanced FROM g WHERE base IS NULL
  UNION ALL
  SELECT g.run_id, g.date, w.value * g.growth, g.n_tickers, g.rebalanced
  FROM worth w JOIN g ON g.run_id = w.run_id AND g.base = w.date
)
SELECT run_id, date, value, n_tickers, rebalanced FROM worth
"""
