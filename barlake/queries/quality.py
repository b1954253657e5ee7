"""Data-quality checks on landed bars, before anything is saved.

All checks are per bar, per file or per (provider, column) and run as one
pass over the parsed lines with built-in expressions; per-file gap analysis
uses windows partitioned by file, whose size is bounded by one history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import day_name, is_weekday, weekdays_between
from barlake.functions.layout import OK, STOOQ, YAHOO
from barlake.operators.outcomes import FILE_KEY
from barlake.operators.views import LakeViews
from barlake.queries.base_sql import LAKE_CTES
from barlake.sources.lake import read_lake

JOBS = (
    "bar_sanity_violations",
    "repeated_bar_dates",
    "weekend_bars",
    "out_of_range_bars",
    "trading_day_gaps",
    "null_field_counts",
    "stale_series",
)

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def bar_sanity_violations(spark: SparkSession, lake_path: str) -> DataFrame:
    """Bars whose prices contradict each other or are not positive, with the
    broken rules in a fixed order."""
    bars = LakeViews(read_lake(spark, lake_path)).good_bars
    o, h, low, c, v = (F.col(n) for n in ("open", "high", "low", "close", "volume"))
    rules = F.array(
        F.when(h < low, "high_below_low"),
        F.when((h < o) | (h < c), "high_below_body"),
        F.when((low > o) | (low > c), "low_above_body"),
        F.when(F.exists(F.array(*[F.col(p) for p in PRICE_COLUMNS]), lambda x: x <= 0), "non_positive_price"),
        F.when(v < 0, "negative_volume"),
    )
    flagged = bars.select(
        "provider", "run_id", "symbol", "line_no", "date",
        F.filter(rules, lambda x: x.isNotNull()).alias("rules"),
    )
    return flagged.where(F.size("rules") > 0)


BAR_SANITY_VIOLATIONS_SQL = LAKE_CTES + """
, f AS (
  SELECT provider, run_id, symbol, line_no, date, list_filter([
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN high < open OR high < close THEN 'high_below_body' END,
    CASE WHEN low > open OR low > close THEN 'low_above_body' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0 THEN 'non_positive_price' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS rules
  FROM good_bars
)
SELECT * FROM f WHERE len(rules) > 0
"""


def repeated_bar_dates(spark: SparkSession, lake_path: str) -> DataFrame:
    """Dates a landed file gives more than once, and whether the repeats agree."""
    bars = LakeViews(read_lake(spark, lake_path)).good_bars
    values = F.struct("date", "open", "high", "low", "close", "adj_close", "volume")
    grouped = bars.groupBy(*FILE_KEY, "symbol", "date").agg(
        F.count(F.lit(1)).alias("n_bars"), F.count_distinct(values).alias("n_versions")
    )
    return grouped.where(F.col("n_bars") >= 2).select(
        "provider", "run_id", "symbol", "date", "n_bars", (F.col("n_versions") == 1).alias("identical")
    )


REPEATED_BAR_DATES_SQL = LAKE_CTES + """
SELECT provider, run_id, symbol, date, count(*) AS n_bars,
  count(DISTINCT (open, high, low, close, adj_close, volume)) = 1 AS identical
FROM good_bars GROUP BY provider, run_id, symbol, date HAVING count(*) >= 2
"""


def weekend_bars(spark: SparkSession, lake_path: str) -> DataFrame:
    """Bars dated on a Saturday or Sunday."""
    bars = LakeViews(read_lake(spark, lake_path)).good_bars
    return bars.where(~is_weekday(F.col("date"))).select(
        "provider", "run_id", "symbol", "line_no", "date", day_name(F.col("date")).alias("day")
    )


WEEKEND_BARS_SQL = LAKE_CTES + """
SELECT provider, run_id, symbol, line_no, date, dayname(date) AS day FROM good_bars WHERE isodow(date) >= 6
"""


def out_of_range_bars(spark: SparkSession, lake_path: str) -> DataFrame:
    """Bars of ok files outside their run's requested dates, and on which side."""
    bars = LakeViews(read_lake(spark, lake_path)).ok_bars
    side = F.when(F.col("date") < F.col("range_start"), "before").otherwise("after")
    return bars.where(~F.col("in_range")).select(
        "provider", "run_id", "symbol", "line_no", "date", side.alias("side")
    )


OUT_OF_RANGE_BARS_SQL = LAKE_CTES + """
SELECT provider, run_id, symbol, line_no, date, CASE WHEN date < range_start THEN 'before' ELSE 'after' END AS side
FROM ok_bars WHERE NOT in_range
"""


def trading_day_gaps(spark: SparkSession, lake_path: str) -> DataFrame:
    """Weekdays without a bar between each ok file's first and last bar, with
    the longest run of consecutive missing weekdays (weekends do not break a
    run)."""
    bars = LakeViews(read_lake(spark, lake_path)).ok_bars
    span = bars.groupBy(*FILE_KEY, "symbol").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    held = bars.select(*FILE_KEY, "date").distinct()
    marks = held.join(span, FILE_KEY).where(
        is_weekday(F.col("date")) | (F.col("date") == F.col("first_date")) | (F.col("date") == F.col("last_date"))
    )
    w = Window.partitionBy(*FILE_KEY).orderBy("date")
    prev = F.lag("date").over(w)
    gap = weekdays_between(prev, F.col("date")) - F.when(is_weekday(F.col("date")), 1).otherwise(0)
    gaps = marks.withColumn("gap", F.when(prev.isNotNull(), gap))
    per_file = gaps.groupBy("provider", "run_id", "symbol", "first_date", "last_date").agg(
        F.sum("gap").alias("n_missing"), F.max("gap").alias("longest_gap")
    )
    return per_file.where(F.col("n_missing") > 0).select(
        "provider", "run_id", "symbol", "first_date", "last_date",
        F.col("n_missing").cast("bigint"), F.col("longest_gap").cast("bigint"),
    )


TRADING_DAY_GAPS_SQL = LAKE_CTES + """
, span AS (
  SELECT provider, run_id, file_name, symbol, min(date) AS first_date, max(date) AS last_date
  FROM ok_bars GROUP BY ALL
), days AS (
  SELECT s.provider, s.run_id, s.symbol, s.first_date, s.last_date, CAST(d AS DATE) AS day
  FROM span s, generate_series(s.first_date + 1, s.last_date - 1, INTERVAL 1 DAY) g(d)
  WHERE isodow(CAST(d AS DATE)) <= 5
), missing AS (
  SELECT d.*, row_number() OVER (PARTITION BY provider, run_id, symbol ORDER BY day) AS rn
  FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM ok_bars b WHERE b.provider = d.provider AND b.run_id = d.run_id
                    AND b.symbol = d.symbol AND b.date = d.day)
), numbered AS (
  SELECT m.*, (datediff('day', DATE '1970-01-05', day) // 7) * 5 + isodow(day) AS wk_index FROM missing m
), runs_ AS (
  SELECT provider, run_id, symbol, first_date, last_date, wk_index - rn AS grp, count(*) AS len FROM numbered GROUP BY ALL
)
SELECT provider, run_id, symbol, first_date, last_date, sum(len)::BIGINT AS n_missing, max(len)::BIGINT AS longest_gap
FROM runs_ GROUP BY provider, run_id, symbol, first_date, last_date
"""


def null_field_counts(spark: SparkSession, lake_path: str) -> DataFrame:
    """Empty price and volume fields per provider and column among the bars
    of ok files."""
    bars = LakeViews(read_lake(spark, lake_path)).ok_bars
    columns = ["open", "high", "low", "close", "adj_close", "volume"]
    counts = bars.groupBy("provider").agg(
        F.count(F.lit(1)).alias("n_bars"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns],
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.select("provider", "n_bars", F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, n_null)"))
    keep = (F.col("column_name") != "adj_close") | (F.col("provider") == YAHOO)
    return long.where(keep).select("provider", "column_name", F.col("n_null").cast("bigint"), "n_bars")


NULL_FIELD_COUNTS_SQL = LAKE_CTES + """
, c AS (
  SELECT provider, count(*) AS n_bars,
    count(*) FILTER (WHERE open IS NULL) AS open, count(*) FILTER (WHERE high IS NULL) AS high,
    count(*) FILTER (WHERE low IS NULL) AS low, count(*) FILTER (WHERE close IS NULL) AS close,
    count(*) FILTER (WHERE adj_close IS NULL) AS adj_close, count(*) FILTER (WHERE volume IS NULL) AS volume
  FROM ok_bars GROUP BY provider
)
SELECT provider, column_name, n_null, n_bars FROM c
UNPIVOT (n_null FOR column_name IN (open, high, low, close, adj_close, volume))
WHERE column_name <> 'adj_close' OR provider = 'yahoo'
"""


def stale_series(spark: SparkSession, lake_path: str) -> DataFrame:
    """Ok tickers whose in-range history stops more than five weekdays before
    the requested end."""
    views = LakeViews(read_lake(spark, lake_path))
    ok = views.report_full.where(F.col("status") == OK).select(
        "provider", "run_id", "ticker", F.col("landed_file").alias("file_name"), "range_end"
    )
    last = views.in_range_bars.groupBy(*FILE_KEY).agg(F.max("date").alias("last_date"))
    joined = ok.join(last, FILE_KEY)
    effective_end = F.when(F.col("provider") == STOOQ, F.col("range_end")).otherwise(F.date_sub("range_end", 1))
    lag = weekdays_between(F.col("last_date"), effective_end)
    return joined.withColumn("lag_weekdays", lag.cast("bigint")).where(F.col("lag_weekdays") > 5).select(
        "provider", "run_id", "ticker", "last_date", "lag_weekdays"
    )


STALE_SERIES_SQL = LAKE_CTES + """
, l AS (
  SELECT r.provider, r.run_id, r.ticker, max(b.date) AS last_date,
    CASE WHEN r.provider = 'stooq' THEN r.range_end ELSE r.range_end - 1 END AS eff_end
  FROM report_full r JOIN in_range_bars b ON b.provider = r.provider AND b.run_id = r.run_id AND b.file_name = r.landed_file
  WHERE r.status = 'ok' GROUP BY ALL
), n AS (
  SELECT l.*, (SELECT count(*) FROM generate_series(l.last_date + 1, l.eff_end, INTERVAL 1 DAY) g(d)
               WHERE isodow(CAST(d AS DATE)) <= 5) AS lag_weekdays
  FROM l
)
SELECT provider, run_id, ticker, last_date, lag_weekdays FROM n WHERE lag_weekdays > 5
"""
