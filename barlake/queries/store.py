"""Jobs over the merged bar store: one bar per provider, symbol and date.

Candidates are the good, in-range bars of ok files. The newest run holding a
date wins (start time, then run id) and within its file the smallest line.
Merging is a max-by aggregation over a total order, so it is idempotent,
commutative and associative: re-applying runs, or applying them in any order
or in any grouping, gives the same store.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import wall_clock
from barlake.functions.layout import STOOQ, YAHOO
from barlake.operators.lines import FILE_KEY
from barlake.operators.selection import ALIAS_BROADCAST_MAX_ROWS, broadcast_if_small
from barlake.operators.views import LakeViews, consolidated_output, merge_latest
from barlake.queries.base_sql import LAKE_CTES
from barlake.session import fresh_dir
from barlake.sinks import bar_store
from barlake.sources.lake import Lake, read_lake

JOBS = (
    "consolidated_bars_upsert",
    "bars_as_of",
    "bar_change_audit",
    "restated_adjusted_closes",
    "implied_corporate_actions",
    "latest_close_per_ticker",
    "provider_coverage",
    "cross_provider_close_check",
)

STORE_KEY = ["provider", "symbol", "date"]
STORE_COLUMNS = ["provider", "symbol", "date", "run_id", "open", "high", "low", "close", "volume"]


def upsert_store(spark: SparkSession, store_path: str, candidates: DataFrame) -> DataFrame:
    """Merge candidate bars into the Parquet store at ``store_path``.

    The store keeps each key's winning candidate with its precedence (start
    time, run id, line). Only the months that the candidates touch are
    rewritten, beside their old versions, so a failed merge never damages the
    store. Returns the new store.
    """
    changes = merge_latest(candidates)
    bar_store.upsert(spark, store_path, changes)
    stored = bar_store.read_bars(spark, store_path)
    return changes if stored is None else stored


def consolidated_bars_upsert(spark: SparkSession, lake_path: str, store_path: str | None = None) -> DataFrame:
    """Merge all runs into one bar per provider, symbol and date; newer runs
    overwrite older values but never delete dates. Yahoo values adjusted."""
    views = LakeViews(read_lake(spark, lake_path))
    target = store_path or fresh_dir(spark, "bar_store")
    store = upsert_store(spark, target, views.in_range_bars.select(*CANDIDATE_COLUMNS))
    return consolidated_output(store)


CANDIDATE_COLUMNS = [
    "provider", "symbol", "date", "run_id", "started_at", "line_no",
    "open", "high", "low", "close", "adj_close", "volume",
]

CONSOLIDATED_BARS_UPSERT_SQL = LAKE_CTES + """
SELECT provider, symbol, date, run_id, open, high, low, close, volume FROM consolidated
"""


def default_as_of(lake: Lake) -> datetime:
    """Midpoint between the first and last landing: a default moment."""
    row = lake.landings.select(F.min("landed_at").alias("a"), F.max("landed_at").alias("b")).first()
    half = ((row["b"] - row["a"]) // timedelta(microseconds=1)) // 2
    return row["a"] + timedelta(microseconds=half)


def lake_as_of(lake: Lake, moment: datetime) -> Lake:
    at = wall_clock(moment)
    return lake.with_tables(
        runs=lake.runs.where(F.col("started_at") <= at),
        landings=lake.landings.where(F.col("landed_at") <= at),
    )


def bars_as_of(spark: SparkSession, lake_path: str, moment: datetime | None = None) -> DataFrame:
    """The merged store exactly as known at ``moment``: only runs started and
    files landed by then count."""
    lake = read_lake(spark, lake_path)
    at = moment or default_as_of(lake)
    views = LakeViews(lake_as_of(lake, at))
    return consolidated_output(views.consolidated)


BARS_AS_OF_SQL = LAKE_CTES.replace("JOIN runs r ON r.run_id = b.run_id", """JOIN runs r ON r.run_id = b.run_id
    AND r.started_at <= (SELECT make_timestamp((epoch_us(min(landed_at)) + epoch_us(max(landed_at))) // 2) FROM landings)""").replace(
    "FROM (SELECT DISTINCT provider, run_id, file_name FROM landings) f",
    """FROM (SELECT DISTINCT provider, run_id, file_name FROM landings
        WHERE landed_at <= (SELECT make_timestamp((epoch_us(min(landed_at)) + epoch_us(max(landed_at))) // 2) FROM landings)) f""",
) + """
SELECT provider, symbol, date, run_id, open, high, low, close, volume FROM consolidated
"""


def bar_change_audit(spark: SparkSession, lake_path: str) -> DataFrame:
    """Every version of each merged bar as runs restate it, with validity
    intervals (a slowly changing history)."""
    views = LakeViews(read_lake(spark, lake_path))
    cands = views.run_candidates
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    key = Window.partitionBy(*STORE_KEY).orderBy("started_at", "run_id")
    same = None
    for name in values:
        eq = F.col(name).eqNullSafe(F.lag(name).over(key))
        same = eq if same is None else same & eq
    first = F.lag("run_id").over(key).isNull()
    flagged = cands.withColumn("starts", first | ~same)
    starts = flagged.where("starts")
    versions = Window.partitionBy(*STORE_KEY).orderBy("started_at", "run_id")
    return starts.select(
        *STORE_KEY,
        F.row_number().over(versions).cast("int").alias("version"),
        "run_id",
        F.col("started_at").alias("valid_from"),
        F.lead("started_at").over(versions).alias("valid_to"),
        *values,
    )


BAR_CHANGE_AUDIT_SQL = LAKE_CTES + """
, c AS (
  SELECT provider, symbol, date, run_id, started_at,
    v[2] AS open, v[3] AS high, v[4] AS low, v[5] AS close, v[6] AS adj_close, v[7] AS volume
  FROM run_candidates
), f AS (
  SELECT *, lag(run_id) OVER w IS NULL
     OR (open IS DISTINCT FROM lag(open) OVER w) OR (high IS DISTINCT FROM lag(high) OVER w)
     OR (low IS DISTINCT FROM lag(low) OVER w) OR (close IS DISTINCT FROM lag(close) OVER w)
     OR (adj_close IS DISTINCT FROM lag(adj_close) OVER w) OR (volume IS DISTINCT FROM lag(volume) OVER w) AS starts
  FROM c WINDOW w AS (PARTITION BY provider, symbol, date ORDER BY started_at, run_id)
)
SELECT provider, symbol, date, CAST(row_number() OVER v AS INTEGER) AS version, run_id,
  started_at AS valid_from, lead(started_at) OVER v AS valid_to, open, high, low, close, adj_close, volume
FROM f WHERE starts
WINDOW v AS (PARTITION BY provider, symbol, date ORDER BY started_at, run_id)
"""


def restated_adjusted_closes(spark: SparkSession, lake_path: str) -> DataFrame:
    """Yahoo bars whose adjusted close differs between runs.

    A run has one file per symbol, so each file first gives its distinct values
    of a date, without a shuffle, and its first one counts the run.
    """
    views = LakeViews(read_lake(spark, lake_path), YAHOO)
    per_run = views.in_range_bars.groupBy(*FILE_KEY, "symbol", "date").agg(F.collect_set("adj_close").alias("values"))
    values = per_run.select("symbol", "date", F.posexplode_outer("values").alias("place", "adj_close"))
    stats = values.groupBy("symbol", "date").agg(
        F.count(F.when(F.coalesce("place", F.lit(0)) == 0, 1)).alias("n_runs"),
        F.count_distinct("adj_close").alias("n_values"),
        F.min("adj_close").alias("min_adj"),
        F.max("adj_close").alias("max_adj"),
    )
    return stats.where(F.col("n_values") >= 2)


RESTATED_ADJUSTED_CLOSES_SQL = LAKE_CTES + """
SELECT symbol, date, count(DISTINCT run_id) AS n_runs, count(DISTINCT adj_close) AS n_values,
  min(adj_close) AS min_adj, max(adj_close) AS max_adj
FROM in_range_bars WHERE provider = 'yahoo' GROUP BY symbol, date HAVING count(DISTINCT adj_close) >= 2
"""


def implied_corporate_actions(spark: SparkSession, lake_path: str) -> DataFrame:
    """Split and dividend dates inferred from jumps in the adjusted-to-raw
    close ratio between consecutive dates of each ok Yahoo file."""
    views = LakeViews(read_lake(spark, lake_path), YAHOO)
    bars = views.ok_bars
    per_date = bars.groupBy(*FILE_KEY, "symbol", "date").agg(
        F.min_by(F.struct("close", "adj_close"), "line_no").alias("b")
    )
    ok = (F.col("b.close").isNotNull()) & (F.col("b.adj_close").isNotNull()) & (F.col("b.close") != 0)
    ratios = per_date.where(ok).select(
        *FILE_KEY, "symbol", "date", (F.col("b.adj_close") / F.col("b.close")).alias("q")
    )
    w = Window.partitionBy(*FILE_KEY).orderBy("date")
    steps = ratios.withColumn("factor", F.try_divide(F.lag("q").over(w), F.col("q"))).where(F.col("factor").isNotNull())
    kind = (
        F.when((F.col("factor") < 0.8) | (F.col("factor") > 1.25), "split")
        .when(F.col("factor") < 1, "dividend")
        .otherwise("other")
    )
    return steps.where(F.abs(F.col("factor") - 1) > 0.002).select(
        "run_id", "symbol", F.col("date").alias("ex_date"), "factor", kind.alias("kind")
    )


IMPLIED_CORPORATE_ACTIONS_SQL = LAKE_CTES + """
, d AS (
  SELECT run_id, symbol, date, arg_min((close, adj_close), line_no) AS b FROM ok_bars
  WHERE provider = 'yahoo' GROUP BY run_id, symbol, date
), q AS (
  SELECT run_id, symbol, date, b[2] / b[1] AS q FROM d WHERE b[1] IS NOT NULL AND b[2] IS NOT NULL AND b[1] <> 0
), s AS (
  SELECT run_id, symbol, date, lag(q) OVER (PARTITION BY run_id, symbol ORDER BY date) / q AS factor FROM q
)
SELECT run_id, symbol, date AS ex_date, factor,
  CASE WHEN factor < 0.8 OR factor > 1.25 THEN 'split' WHEN factor < 1 THEN 'dividend' ELSE 'other' END AS kind
FROM s WHERE factor IS NOT NULL AND abs(factor - 1) > 0.002
"""


def latest_close_per_ticker(spark: SparkSession, lake_path: str) -> DataFrame:
    """Most recent known close of every symbol per provider, from the
    freshest run holding that date; values as landed."""
    merged = LakeViews(read_lake(spark, lake_path)).consolidated
    return latest_close(merged)


def latest_close(merged: DataFrame) -> DataFrame:
    order = F.struct("date", "started_at", "run_id")
    best = merged.groupBy("provider", "symbol").agg(
        F.max_by(F.struct("date", "run_id", "close", "adj_close"), order).alias("b")
    )
    return best.select("provider", "symbol", "b.date", "b.run_id", "b.close", "b.adj_close")


LATEST_CLOSE_PER_TICKER_SQL = LAKE_CTES + """
SELECT provider, symbol, m[1] AS date, m[2] AS run_id, m[3] AS close, m[4] AS adj_close FROM (
  SELECT provider, symbol, arg_max((date, run_id, close, adj_close), (date, started_at, run_id)) AS m
  FROM consolidated_raw GROUP BY provider, symbol
)
"""


def provider_coverage(spark: SparkSession, lake_path: str) -> DataFrame:
    """Per provider and symbol: ok and failed fetches, and the dates held."""
    views = LakeViews(read_lake(spark, lake_path))
    files = views.outcomes.groupBy("provider", "symbol").agg(
        F.count_distinct(F.when(F.col("status") == "ok", F.col("run_id"))).alias("n_ok_runs"),
        F.count_distinct(F.when(F.col("status") == "error", F.col("run_id"))).alias("n_error_runs"),
    )
    dates = views.in_range_bars.groupBy("provider", "symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count_distinct("date").alias("n_dates")
    )
    joined = files.where(F.col("n_ok_runs") > 0).join(dates, ["provider", "symbol"], "left")
    return joined.select(
        "provider", "symbol", "n_ok_runs", "n_error_runs", "first_date", "last_date",
        F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates"),
    )


PROVIDER_COVERAGE_SQL = LAKE_CTES + """
, f AS (
  SELECT provider, symbol, count(DISTINCT run_id) FILTER (WHERE status = 'ok') AS n_ok_runs,
    count(DISTINCT run_id) FILTER (WHERE status = 'error') AS n_error_runs
  FROM outcomes GROUP BY provider, symbol
), d AS (
  SELECT provider, symbol, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates
  FROM in_range_bars GROUP BY provider, symbol
)
SELECT f.provider, f.symbol, n_ok_runs, n_error_runs, first_date, last_date, coalesce(n_dates, 0) AS n_dates
FROM f LEFT JOIN d USING (provider, symbol) WHERE n_ok_runs > 0
"""


def with_stooq_symbol(lake: Lake, yahoo: DataFrame) -> DataFrame:
    """``yahoo`` (column yahoo_symbol) with the Stooq symbol of each instrument."""
    aliases = broadcast_if_small(
        lake.stooq_aliases.select(F.col("ticker").alias("yahoo_symbol"), F.col("symbol").alias("alias")),
        ALIAS_BROADCAST_MAX_ROWS,
    )
    joined = yahoo.join(aliases, "yahoo_symbol", "left")
    return joined.withColumn("stooq_symbol", F.coalesce("alias", "yahoo_symbol")).drop("alias")


def cross_provider_close_check(spark: SparkSession, lake_path: str) -> DataFrame:
    """Dates where the merged Stooq close and the merged adjusted Yahoo close
    of the same instrument differ by more than one percent."""
    lake = read_lake(spark, lake_path)
    store = consolidated_output(LakeViews(lake).consolidated)
    yahoo = with_stooq_symbol(
        lake,
        store.where(F.col("provider") == YAHOO).select(
            F.col("symbol").alias("yahoo_symbol"), "date", F.col("close").alias("yahoo_close")
        ),
    )
    stooq = store.where(F.col("provider") == STOOQ).select(
        F.col("symbol").alias("stooq_symbol"), "date", F.col("close").alias("stooq_close")
    )
    pairs = yahoo.join(stooq, ["stooq_symbol", "date"]).where(
        F.col("stooq_close").isNotNull() & F.col("yahoo_close").isNotNull()
        & (F.col("stooq_close") != 0) & (F.col("yahoo_close") != 0)
    )
    ratio = F.col("stooq_close") / F.col("yahoo_close")
    return pairs.withColumn("ratio", ratio).where(F.abs(F.col("ratio") - 1) > 0.01).select(
        "stooq_symbol", "yahoo_symbol", "date", "stooq_close", "yahoo_close", "ratio"
    )


CROSS_PROVIDER_CLOSE_CHECK_SQL = LAKE_CTES + """
, y AS (
  SELECT c.symbol AS yahoo_symbol, coalesce(a.symbol, c.symbol) AS stooq_symbol, c.date, c.close AS yahoo_close
  FROM consolidated c LEFT JOIN stooq_aliases a ON a.ticker = c.symbol WHERE c.provider = 'yahoo'
), s AS (SELECT symbol AS stooq_symbol, date, close AS stooq_close FROM consolidated WHERE provider = 'stooq')
SELECT s.stooq_symbol, y.yahoo_symbol, y.date, s.stooq_close, y.yahoo_close, s.stooq_close / y.yahoo_close AS ratio
FROM y JOIN s ON s.stooq_symbol = y.stooq_symbol AND s.date = y.date
WHERE s.stooq_close <> 0 AND y.yahoo_close <> 0 AND abs(s.stooq_close / y.yahoo_close - 1) > 0.01
"""
