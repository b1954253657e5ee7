"""Ingest jobs: one run end to end, the launchers' defaults, and replays.

One run (``ingest_run``): judge the run's landed files, quarantine error files
whole, resolve aliases (Stooq), select the watchlist, bound dates, adjust
prices (Yahoo), write each ok ticker's history oldest first, and return the
run's report. All tables are first narrowed to the run, so the filter on
``run_id`` reaches the Parquet scans.

Replays (``ingest_all_runs``): applying runs one after another in start order
and replacing each ok ticker's whole history leaves, per ticker, the bars of
the last run in which it was ok. That final state is computed in one
set-based job (a max-by per ticker over start time and run id) instead of a
driver loop over runs, then written once.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendar import in_range_for, wall_clock
from barlake.functions.layout import (
    DEFAULT_START,
    LAYOUTS,
    STOOQ,
    STOOQ_DEFAULT_WATCHLIST,
    YAHOO,
    YAHOO_DEFAULT_WATCHLIST,
)
from barlake.operators.adjust import adjusted_columns
from barlake.operators.outcomes import FILE_KEY
from barlake.operators.selection import attach_symbols, requested_files
from barlake.operators.views import SAVED_VALUES, LakeViews
from barlake.sinks import ticker_csv
from barlake.sources.lake import Lake


def narrow_to_runs(lake: Lake, runs: DataFrame) -> Lake:
    """The lake restricted to the given runs (a frame with ``run_id``)."""
    ids = runs.select("run_id").distinct()
    return lake.with_tables(
        runs=lake.runs.join(ids, "run_id", "left_semi"),
        run_tickers=lake.run_tickers.join(ids, "run_id", "left_semi"),
        landings=lake.landings.join(ids, "run_id", "left_semi"),
        stooq_lines=lake.stooq_lines.join(ids, "run_id", "left_semi"),
        yahoo_lines=lake.yahoo_lines.join(ids, "run_id", "left_semi"),
    )


def narrow_to_run(lake: Lake, run_id: int) -> Lake:
    """The lake restricted to one run; the literal filter is pushed to the scans."""
    keep = F.col("run_id") == F.lit(run_id)
    return lake.with_tables(
        runs=lake.runs.where(keep),
        run_tickers=lake.run_tickers.where(keep),
        landings=lake.landings.where(keep),
        stooq_lines=lake.stooq_lines.where(keep),
        yahoo_lines=lake.yahoo_lines.where(keep),
    )


def latest_run_id(lake: Lake, provider: str) -> int:
    """The provider's latest run by start time, then run id: a default
    parameter for single-run jobs."""
    row = (
        lake.runs_of(provider)
        .select(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
        .first()
    )
    if row is None or row["run_id"] is None:
        raise ValueError(f"the lake holds no {provider} run")
    return int(row["run_id"])


def run_bars_to_save(views: LakeViews, provider: str) -> DataFrame:
    """The rows a run writes: ok tickers' in-range bars, adjusted for Yahoo."""
    return views.saved_bars(provider).select("ticker", "run_id", "date", *SAVED_VALUES)


def ingest_run(lake: Lake, provider: str, run_id: int, root: str) -> DataFrame:
    """Run one ingest end to end and return its report.

    Writes the ok tickers' histories under ``<root>/historical`` (Stooq) or
    ``<root>/historico`` (Yahoo), replacing only those tickers' folders.
    """
    layout = LAYOUTS[provider]
    views = LakeViews(narrow_to_run(lake, run_id), provider)
    bars = run_bars_to_save(views, provider)
    ticker_csv.write_ticker_csv(bars, root, layout.store_folder)
    return views.report.where(F.col("provider") == provider).select(
        "run_id", "ticker", "symbol", "status", "n_rows", "file_name", "error"
    )


def default_history(
    lake: Lake,
    provider: str,
    run_id: int,
    watchlist: tuple | None = None,
    start: date = DEFAULT_START,
) -> DataFrame:
    """The launcher's default job over one landed run.

    The run's own watchlist and range are replaced by the launcher's: the
    default tickers, from ``start`` to the run's own day (included for Stooq,
    excluded for Yahoo). Stooq tickers resolve through the alias table; bars
    of error or empty files are absent; Yahoo prices are adjusted. Rows of
    each ticker come out oldest first.
    """
    layout = LAYOUTS[provider]
    if watchlist is None:
        watchlist = STOOQ_DEFAULT_WATCHLIST if provider == STOOQ else YAHOO_DEFAULT_WATCHLIST
    sub = narrow_to_run(lake, run_id)
    views = LakeViews(sub, provider)
    spark = lake.spark
    tickers = spark.createDataFrame([(t,) for t in dict.fromkeys(watchlist)], "ticker string")
    runs = sub.runs.select("run_id", "provider", "started_at")
    requested = requested_files(attach_symbols(runs.join(tickers.withColumn("run_id", F.lit(run_id)), "run_id"), sub.stooq_aliases))
    bars = views.ok_bars.join(requested.select(*FILE_KEY, "ticker"), FILE_KEY)
    day = F.to_date("started_at")
    bars = bars.where(in_range_for(layout.end_included, F.col("date"), F.lit(start), day))
    if provider == YAHOO:
        bars = bars.withColumns(adjusted_columns(bars))
    out = bars.select("ticker", "date", *SAVED_VALUES)
    return ticker_csv.sort_chronological(out)


def _only_files(lake: Lake, keys: DataFrame) -> Lake:
    """The lake with the lines and listings of the given files only."""
    files = keys.select("run_id", "file_name").distinct()
    tables = {name: getattr(lake, name) for name in ("landings", "stooq_lines", "yahoo_lines")}
    return lake.with_tables(**{name: t.join(files, ["run_id", "file_name"], "left_semi") for name, t in tables.items()})


def ingest_all_runs(lake: Lake, provider: str, root: str | None = None) -> DataFrame:
    """Final content of the provider's saved store after every run, applied in
    start order: per ticker, the in-range bars of its last ok run.

    With ``root`` the store is written (one folder per ticker, oldest first)
    together with every run's report under ``<root>/reports``, and the result
    is read back from the files.
    """
    layout = LAYOUTS[provider]
    views = LakeViews(lake, provider)
    if root is None:
        return views.final_store(provider).select("ticker", "run_id", "date", *SAVED_VALUES)
    # The per-file verdicts are small and feed both the store and the
    # reports; keeping them avoids judging the lines twice. Only the files that
    # final histories come from are parsed again, to be written.
    views.outcomes.persist(StorageLevel.MEMORY_AND_DISK)
    keys = views.final_keys(provider).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store = LakeViews(_only_files(lake, keys), provider).bars_for(keys, provider)
        store = store.select("ticker", "run_id", "date", *SAVED_VALUES)
        ticker_csv.write_ticker_csv(store, root, layout.store_folder)
        reports = views.report.where(F.col("provider") == provider)
        reports.write.mode("overwrite").partitionBy("provider").parquet(f"{root.rstrip('/')}/reports_{provider}")
    finally:
        keys.unpersist()
        views.outcomes.unpersist()
    return ticker_csv.read_store(lake.spark, root, layout.store_folder)


def refresh_tickers(lake: Lake, provider: str, run_id: int, root: str) -> DataFrame:
    """Apply run ``run_id`` onto the store left by the provider's earlier runs.

    The earlier store (runs before it by start time, then run id) is written
    first; the run then replaces only its ok tickers' folders. Returns the
    whole store read back, with the run each ticker's bars came from.
    """
    layout = LAYOUTS[provider]
    runs = lake.runs_of(provider)
    row = runs.where(F.col("run_id") == F.lit(run_id)).select("started_at").first()
    if row is None:
        raise ValueError(f"run {run_id} is not a {provider} run")
    started = wall_clock(row["started_at"])
    earlier = runs.where(
        (F.col("started_at") < started) | ((F.col("started_at") == started) & (F.col("run_id") < F.lit(run_id)))
    ).select("run_id")
    before = ingest_all_runs(narrow_to_runs(lake, earlier), provider)
    ticker_csv.write_ticker_csv(before, root, layout.store_folder)
    ingest_run(lake, provider, run_id, root)
    return ticker_csv.read_store(lake.spark, root, layout.store_folder)


def withdraw_run(lake: Lake, provider: str, run_id: int, root: str) -> DataFrame:
    """Undo run ``run_id`` in the saved store at ``root``, as if it had never run.

    Only the histories that came from this run change. Each gets back what the
    ticker's latest other ok run left, or leaves the store without one; readers see
    either all of that or nothing. Returns run_id, ticker, restored_run_id,
    n_removed and n_restored per such ticker. Only files that these tickers lead
    to are judged, in the runs that asked for them.
    """
    folder = LAYOUTS[provider].store_folder
    before = ticker_csv.read_manifest(lake.spark, root, folder).where(F.col("run_id") == F.lit(run_id))
    others = narrow_to_runs(lake, lake.runs_of(provider).where(F.col("run_id") != F.lit(run_id)))
    asked = others.with_tables(run_tickers=others.run_tickers.join(before.select("ticker"), "ticker", "left_semi"))
    views = LakeViews(_only_files(asked, LakeViews(asked, provider).requested), provider)
    restored = views.bars_for(views.final_keys(provider), provider).select("ticker", "run_id", "date", *SAVED_VALUES)
    ticker_csv.write_ticker_csv(restored, root, folder, cleared=before)
    after = ticker_csv.read_manifest(lake.spark, root, folder)
    return before.select("run_id", "ticker", F.col("n_rows").alias("n_removed")).join(
        after.select("ticker", F.col("run_id").alias("restored_run_id"), F.col("n_rows").alias("n_restored")), "ticker", "left"
    ).select("run_id", "ticker", "restored_run_id", "n_removed", F.coalesce("n_restored", F.lit(0)).cast("bigint").alias("n_restored"))


def write_run(lake: Lake, provider: str, run_id: int, root: str) -> DataFrame:
    """Write one run's ok ticker histories and list what was written, read
    back from the files: ticker, n_rows, first_date, last_date."""
    layout = LAYOUTS[provider]
    ingest_run(lake, provider, run_id, root)
    return ticker_csv.written_summary(lake.spark, root, layout.store_folder)

