"""Approximate and sampled views, cheap enough for dashboards over the lake.

Distinct counts use mergeable HLL sketches (one small sketch per group and
task, merged after the shuffle), quantiles use Spark's streaming quantile
summaries, and the audit sample is a keyed hash draw, so the same seed picks
the same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.layout import OK
from barlake.functions.parse import symbol_of
from barlake.operators.lines import LINE_KEY
from barlake.operators.views import LakeViews, consolidated_output
from barlake.queries.analytics import series, with_returns
from barlake.queries.base_sql import LAKE_CTES
from barlake.sources.lake import read_lake

JOBS = (
    "approx_distinct_symbols_by_month",
    "approx_return_percentiles",
    "approx_top_symbols_by_lines",
    "sample_bars_for_audit",
)

# log2 of the HLL sketch's register count: 2^14 registers give about 0.8%
# relative error, and small sets are counted exactly before the sketch
# switches to registers.
HLL_LG_K = 14
QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_RATE = 0.01
DEFAULT_SEED = 42


def approx_distinct_symbols_by_month(spark: SparkSession, lake_path: str) -> DataFrame:
    """Estimated distinct symbols with an ok file per provider and month of
    the run's start."""
    views = LakeViews(read_lake(spark, lake_path))
    ok = views.files.where(F.col("status") == OK).withColumn("month", F.trunc("started_at", "month"))
    sketches = ok.groupBy("provider", "month").agg(F.hll_sketch_agg("symbol", HLL_LG_K).alias("sketch"))
    return sketches.select(
        "provider", "month", F.hll_sketch_estimate("sketch").cast("double").alias("n_symbols")
    )


APPROX_DISTINCT_SYMBOLS_BY_MONTH_SQL = LAKE_CTES + """
SELECT o.provider, date_trunc('month', r.started_at)::DATE AS month, count(DISTINCT o.symbol)::DOUBLE AS n_symbols
FROM outcomes o JOIN runs r ON r.run_id = o.run_id WHERE o.status = 'ok' GROUP BY ALL
"""


def approx_return_percentiles(spark: SparkSession, lake_path: str) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of each ticker's daily returns
    (tickers with at least 20 returns); every value is an actual return."""
    rets = with_returns(series(spark, lake_path), ["ticker"]).where(F.col("ret").isNotNull())
    stats = rets.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ret", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    names = ["p01", "p05", "p50", "p95", "p99"]
    return stats.where(F.col("n") >= 20).select("ticker", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_symbols_by_lines(spark: SparkSession, lake_path: str) -> DataFrame:
    """Symbols holding at least one percent of a provider's stored lines.

    Counts are exact here (map-side combined, so a symbol holding a large
    share of the lake is pre-aggregated in every task)."""
    lines = read_lake(spark, lake_path).lines().select(*LINE_KEY).distinct()
    lines = lines.withColumn("symbol", symbol_of(F.col("file_name")))
    counts = lines.groupBy("provider", "symbol").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("provider").agg(F.sum("n").alias("total"))
    # totals has one row per provider, so its size is fixed.
    joined = counts.join(F.broadcast(totals), "provider")
    return joined.where(F.col("n") >= F.col("total") * HEAVY_SHARE).select(
        "provider", "symbol", F.col("n").cast("double").alias("n_lines")
    )


APPROX_TOP_SYMBOLS_BY_LINES_SQL = r"""
WITH l AS (
  SELECT DISTINCT 'stooq' AS provider, run_id, file_name, line_no FROM stooq_lines
  UNION ALL SELECT DISTINCT 'yahoo', run_id, file_name, line_no FROM yahoo_lines
), c AS (
  SELECT provider, regexp_replace(file_name, '\.csv$', '') AS symbol, count(*) AS n FROM l GROUP BY ALL
)
SELECT provider, symbol, n::DOUBLE AS n_lines FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c c2 WHERE c2.provider = c.provider)
"""


def keyed_uniform(seed: int, *keys) -> F.Column:
    """A uniform draw in [0, 1) from a 64-bit hash of the seed and the row's
    key: the same row and seed always draw the same number."""
    h = F.xxhash64(F.lit(seed), *keys)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sample_bars_for_audit(spark: SparkSession, lake_path: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of the merged bars."""
    store = consolidated_output(LakeViews(read_lake(spark, lake_path)).consolidated)
    draw = keyed_uniform(seed, F.col("provider"), F.col("symbol"), F.col("date"))
    return store.where(draw < SAMPLE_RATE)
