"""Jobs from watchlists to selected bars: aliases, selection, date bounds and
watchlist checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.layout import EMPTY, OK, YAHOO
from barlake.operators import selection as sel
from barlake.operators.views import LakeViews
from barlake.queries.base_sql import LAKE_CTES
from barlake.sources.lake import read_lake

BAR_COLUMNS = ["provider", "run_id", "ticker", "line_no", "date", "open", "high", "low", "close", "adj_close", "volume"]

JOBS = (
    "resolve_symbols",
    "alias_fanout",
    "select_tickers",
    "filter_date_range",
    "skip_empty",
    "missing_tickers",
    "unrequested_files",
    "watchlist_hygiene",
)


def resolve_symbols(spark: SparkSession, lake_path: str) -> DataFrame:
    """Each Stooq run's distinct requested tickers and the symbol looked up."""
    return sel.resolve_symbols(read_lake(spark, lake_path))


RESOLVE_SYMBOLS_SQL = LAKE_CTES + """
SELECT run_id, ticker, symbol, aliased FROM resolved WHERE provider = 'stooq'
"""


def alias_fanout(spark: SparkSession, lake_path: str) -> DataFrame:
    """Stooq symbols that serve two or more tickers of one run."""
    return sel.alias_fanout(read_lake(spark, lake_path))


ALIAS_FANOUT_SQL = LAKE_CTES + """
SELECT run_id, symbol, list_sort(list(DISTINCT ticker)) AS tickers, count(DISTINCT ticker) AS n_tickers
FROM resolved WHERE provider = 'stooq' GROUP BY run_id, symbol HAVING count(DISTINCT ticker) >= 2
"""


def select_tickers(spark: SparkSession, lake_path: str) -> DataFrame:
    """Per run, the bars of each requested ticker's ok file, all dates,
    repeats kept, fanned out where tickers share a symbol."""
    views = LakeViews(read_lake(spark, lake_path))
    return sel.select_bars(views.requested, views.ok_bars).select(*BAR_COLUMNS)


SELECT_TICKERS_SQL = LAKE_CTES + """
SELECT q.provider, q.run_id, q.ticker, b.line_no, b.date, b.open, b.high, b.low, b.close, b.adj_close, b.volume
FROM resolved q JOIN ok_bars b
  ON b.provider = q.provider AND b.run_id = q.run_id AND b.file_name = q.symbol || '.csv'
"""


def filter_date_range(spark: SparkSession, lake_path: str) -> DataFrame:
    """Selected bars inside their run's range (Stooq end included, Yahoo end
    excluded)."""
    views = LakeViews(read_lake(spark, lake_path))
    return sel.select_bars(views.requested, views.in_range_bars).select(*BAR_COLUMNS)


FILTER_DATE_RANGE_SQL = LAKE_CTES + """
SELECT q.provider, q.run_id, q.ticker, b.line_no, b.date, b.open, b.high, b.low, b.close, b.adj_close, b.volume
FROM resolved q JOIN in_range_bars b
  ON b.provider = q.provider AND b.run_id = q.run_id AND b.file_name = q.symbol || '.csv'
"""


def skip_empty(spark: SparkSession, lake_path: str) -> DataFrame:
    """Per run, the requested tickers with at least one bar to save."""
    report = LakeViews(read_lake(spark, lake_path)).report
    return report.where(F.col("status") == OK).select("provider", "run_id", "ticker", "n_rows")


SKIP_EMPTY_SQL = LAKE_CTES + """
SELECT provider, run_id, ticker, n_rows FROM report_full WHERE status = 'ok'
"""


def missing_tickers(spark: SparkSession, lake_path: str) -> DataFrame:
    """Yahoo tickers that came back with no data, apart from failed files:
    no file, a file without bars, or bars all outside the range."""
    report = LakeViews(read_lake(spark, lake_path), YAHOO).report_full
    reason = (
        F.when(F.col("file_status").isNull(), "no_file")
        .when(F.col("file_status") == EMPTY, "no_bars")
        .otherwise("out_of_range")
    )
    return report.where((F.col("provider") == YAHOO) & (F.col("status") == EMPTY)).select(
        "run_id", "ticker", reason.alias("reason")
    )


MISSING_TICKERS_SQL = LAKE_CTES + """
SELECT run_id, ticker,
  CASE WHEN file_status IS NULL THEN 'no_file' WHEN file_status = 'empty' THEN 'no_bars'
       ELSE 'out_of_range' END AS reason
FROM report_full WHERE provider = 'yahoo' AND status = 'empty'
"""


def unrequested_files(spark: SparkSession, lake_path: str) -> DataFrame:
    """Landed files that no ticker of their run leads to."""
    views = LakeViews(read_lake(spark, lake_path))
    return sel.unrequested_files(views.outcomes, views.requested)


UNREQUESTED_FILES_SQL = LAKE_CTES + """
SELECT o.provider, o.run_id, o.file_name, o.status FROM outcomes o
WHERE NOT EXISTS (SELECT 1 FROM resolved q WHERE q.provider = o.provider AND q.run_id = o.run_id
                  AND q.symbol || '.csv' = o.file_name)
"""


def watchlist_hygiene(spark: SparkSession, lake_path: str) -> DataFrame:
    """Watchlist entries that are null, blank, padded, lower case, repeated
    in their run or never found by any run of the provider."""
    lake = read_lake(spark, lake_path)
    views = LakeViews(lake)
    entries = lake.run_tickers.dropDuplicates(["run_id", "position"]).join(
        lake.runs.select("run_id", "provider"), "run_id"
    )
    resolved = sel.attach_symbols(entries, lake.stooq_aliases)
    found = (
        views.outcomes.where(F.col("status") == OK)
        .select("provider", "symbol", F.lit(True).alias("found"))
        .distinct()
    )
    flagged = resolved.join(found, ["provider", "symbol"], "left")
    first_pos = F.min("position").over(Window.partitionBy("run_id", "ticker"))
    t = F.col("ticker")
    issues = F.array(
        F.when(t.isNull(), "null"),
        F.when(t == "", "empty"),
        F.when(t != F.expr("trim(BOTH ' ' FROM ticker)"), "padded"),
        F.when(F.upper(t) != t, "lower_case"),
        F.when(t.isNotNull() & (first_pos < F.col("position")), "repeated"),
        F.when(t.isNotNull() & F.col("found").isNull(), "unknown"),
    )
    out = flagged.select("run_id", "position", "ticker", F.filter(issues, lambda x: x.isNotNull()).alias("issues"))
    return out.where(F.size("issues") > 0)


WATCHLIST_HYGIENE_SQL = LAKE_CTES + r"""
, entries AS (
  SELECT DISTINCT t.run_id, t.position, t.ticker, r.provider FROM run_tickers t JOIN runs r ON r.run_id = t.run_id
), e AS (
  SELECT e.*, CASE WHEN e.provider = 'stooq' THEN coalesce(a.symbol, e.ticker) ELSE e.ticker END AS symbol,
    min(e.position) OVER (PARTITION BY e.run_id, e.ticker) AS first_pos
  FROM entries e LEFT JOIN stooq_aliases a ON e.provider = 'stooq' AND a.ticker = e.ticker
), found AS (SELECT DISTINCT provider, symbol FROM outcomes WHERE status = 'ok'),
flags AS (
  SELECT e.run_id, e.position, e.ticker,
    list_filter([
      CASE WHEN e.ticker IS NULL THEN 'null' END,
      CASE WHEN e.ticker = '' THEN 'empty' END,
      CASE WHEN e.ticker <> trim(e.ticker) THEN 'padded' END,
      CASE WHEN upper(e.ticker) <> e.ticker THEN 'lower_case' END,
      CASE WHEN e.ticker IS NOT NULL AND e.first_pos < e.position THEN 'repeated' END,
      CASE WHEN e.ticker IS NOT NULL AND f.symbol IS NULL THEN 'unknown' END
    ], lambda x: x IS NOT NULL) AS issues
  FROM e LEFT JOIN found f ON f.provider = e.provider AND f.symbol = e.symbol
)
SELECT * FROM flags WHERE len(issues) > 0
"""
