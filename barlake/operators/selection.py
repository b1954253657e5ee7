"""From a run's watchlist to the bars it asked for.

Requested tickers are exact strings (case, spaces and punctuation kept); a
ticker listed twice is requested once. Stooq tickers resolve through the alias
table in one step (no chains); several tickers may reach one symbol, so the
join from tickers to bars fans out and one series is saved under each name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.layout import STOOQ
from barlake.operators.outcomes import FILE_KEY
from barlake.sources.lake import Lake

# The alias table is small and fixed; it is broadcast only while it stays
# below this many rows, and joined by shuffle beyond it.
ALIAS_BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when a bounded count proves it small, else leave the
    join strategy to the planner."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def requested_tickers(lake: Lake, provider: str | None = None) -> DataFrame:
    """Distinct non-null tickers of each run with the run's provider, start
    time and range."""
    tickers = lake.run_tickers.where(F.col("ticker").isNotNull()).select("run_id", "ticker").distinct()
    runs = lake.runs_of(provider).select("run_id", "provider", "started_at", "range_start", "range_end")
    return tickers.join(runs, "run_id")


def attach_symbols(requested: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``aliased``: Stooq tickers through one alias step,
    Yahoo tickers unchanged."""
    table = broadcast_if_small(
        aliases.select(F.col("ticker").alias("alias_ticker"), F.col("symbol").alias("alias_symbol")),
        ALIAS_BROADCAST_MAX_ROWS,
    )
    cond = (F.col("provider") == STOOQ) & (F.col("ticker") == F.col("alias_ticker"))
    joined = requested.join(table, cond, "left")
    return joined.withColumn("symbol", F.coalesce("alias_symbol", "ticker")).withColumn(
        "aliased", F.col("alias_symbol").isNotNull()
    ).drop("alias_ticker", "alias_symbol")


def resolve_symbols(lake: Lake) -> DataFrame:
    """Each Stooq run's requested tickers with the symbol to look up."""
    resolved = attach_symbols(requested_tickers(lake, STOOQ), lake.stooq_aliases)
    return resolved.select("run_id", "ticker", "symbol", "aliased")


def alias_fanout(lake: Lake) -> DataFrame:
    """Stooq runs where one symbol serves two or more requested tickers."""
    resolved = resolve_symbols(lake)
    grouped = resolved.groupBy("run_id", "symbol").agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
    return grouped.withColumn("n_tickers", F.size("tickers").cast("bigint")).where(F.col("n_tickers") >= 2)


def requested_files(resolved: DataFrame) -> DataFrame:
    """Resolved tickers with the landed file name they lead to."""
    return resolved.withColumn("file_name", F.concat(F.col("symbol"), F.lit(".csv")))


def select_bars(requested: DataFrame, ok_bars: DataFrame) -> DataFrame:
    """Bars of the ok file each requested ticker leads to, under the ticker's
    name; every date and repeat kept."""
    keys = requested.select(*FILE_KEY, "ticker")
    return ok_bars.join(keys, FILE_KEY)


def unrequested_files(outcomes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Landed files that no ticker of their run leads to."""
    wanted = requested_files(resolved).select(*FILE_KEY).distinct()
    return outcomes.join(wanted, FILE_KEY, "left_anti").select("provider", "run_id", "file_name", "status")
