"""Find symbols that carry the same prices under different names.

Comparing every pair of series on every date would grow with the square of the number
of symbols. Instead, each series is cut into runs of five returns in a row, and only
series that show the same run, in coarse steps, at the same date are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators.views import LakeViews, consolidated_output
from barlake.queries.base_sql import LAKE_CTES
from barlake.sinks.saved import saved
from barlake.sources.lake import read_lake

JOBS = ("symbols_matched_by_price",)

#: Returns agree if they differ by at most this part of the larger one.
TOLERANCE = 0.1
#: Fewest dates on which two series are compared, and share of them that agree.
FEWEST_DATES, LEAST_SHARE = 60, 0.5
#: Returns in a run, width of a step of log(|return|), and runs that a pair must share.
#: Returns that agree fall into one step in at least 87 of 100 cases, unrelated ones in
#: about 10. Series of 60 dates that agree on nine tenths of them share 25 runs or more
#: if all returns fall into the same steps.
RUN, STEP, SHARED_RUNS = 5, 0.8, 2


def matched_series(bars: DataFrame) -> DataFrame:
    """Pairs of series whose daily returns agree, from (provider, symbol, date, close)
    with one row per date.

    Closes that are null or not above 0 are left out. Dates on which both returns are 0
    say nothing and do not count. Pairs that agree on nine tenths of their dates or more
    are found almost surely; below that, some are missed. Values of found pairs are exact.
    """
    by_date = Window.partitionBy("series").orderBy("date")
    closes = bars.where("close > 0").select(F.struct("provider", "symbol").alias("series"), "date", "close")
    ret = (F.col("close") / F.lag("close").over(by_date) - 1).alias("ret")
    returns = saved(closes.select("series", "date", ret).where("ret is not null"), "returns")

    step = F.signum("ret") * (F.floor(F.log(F.abs("ret")) / STEP) + 100)
    run = F.collect_list(step.cast("int")).over(by_date.rowsBetween(1 - RUN, 0))
    runs = returns.where("ret != 0").select("series", "date", run.alias("run")).where(F.size("run") == RUN)
    a, b = (runs.withColumnRenamed("series", side) for side in "ab")
    pairs = a.join(b, ["date", "run"]).where("a < b").groupBy("a", "b").count().where(F.col("count") >= SHARED_RUNS)

    of_a = returns.select(F.col("series").alias("a"), "date", F.col("ret").alias("ret_a"))
    of_b = returns.select(F.col("series").alias("b"), "date", F.col("ret").alias("ret_b"))
    common = pairs.select("a", "b").join(of_a, "a").join(of_b, ["b", "date"]).where("ret_a != 0 or ret_b != 0")
    agree = F.abs(F.col("ret_a") - F.col("ret_b")) <= TOLERANCE * F.greatest(F.abs("ret_a"), F.abs("ret_b"))
    compared = common.groupBy("a", "b").agg(F.count("*").alias("n_common"), (F.count_if(agree) / F.count("*")).alias("share"))
    matched = compared.where((F.col("n_common") >= FEWEST_DATES) & (F.col("share") >= LEAST_SHARE))

    last = returns.groupBy("series").agg(F.max("date").alias("last_date"))
    for side in "ab":
        matched = matched.join(last.withColumnsRenamed({"series": side, "last_date": f"last_date_{side}"}), side)
    names = [F.col(f"{side}.{part}").alias(f"{part}_{side}") for side in "ab" for part in ("provider", "symbol")]
    return matched.select(*names, "n_common", "share", "last_date_a", "last_date_b")


def symbols_matched_by_price(spark: SparkSession, lake_path: str) -> DataFrame:
    """Symbols of either provider whose merged histories show the same daily returns:
    renamed symbols, whose histories can be joined, and missing or wrong aliases."""
    return matched_series(consolidated_output(LakeViews(read_lake(spark, lake_path)).consolidated))


#: Compares every pair on every date.
ALL_MATCHED_PAIRS_SQL = LAKE_CTES + """
, rets AS (
  SELECT provider, symbol, date, close / lag(close) OVER (PARTITION BY provider, symbol ORDER BY date) - 1 AS ret
  FROM consolidated WHERE close > 0
), last AS (SELECT provider, symbol, max(date) AS last_date FROM rets GROUP BY ALL
), compared AS (
  SELECT a.provider AS provider_a, a.symbol AS symbol_a, b.provider AS provider_b, b.symbol AS symbol_b,
    count(*) AS n_common,
    count(*) FILTER (WHERE abs(a.ret - b.ret) <= 0.1 * greatest(abs(a.ret), abs(b.ret))) / count(*) AS share
  FROM rets a JOIN rets b ON a.date = b.date AND (a.provider, a.symbol) < (b.provider, b.symbol)
  WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL AND (a.ret <> 0 OR b.ret <> 0)
  GROUP BY ALL
)
SELECT c.*, x.last_date AS last_date_a, y.last_date AS last_date_b
FROM compared c JOIN last x ON (x.provider, x.symbol) = (provider_a, symbol_a)
  JOIN last y ON (y.provider, y.symbol) = (provider_b, symbol_b)
WHERE n_common >= 60 AND share >= 0.5
"""
