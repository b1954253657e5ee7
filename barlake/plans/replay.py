"""Restartable replay of all runs into the saved stores.

Runs are applied in start order in time batches (calendar quarters of
``started_at`` by default). Applying a batch equals applying its runs one by
one: each ticker that was ok in the batch is replaced whole by its last ok
run's bars.

``<root>/_replay/progress`` records every run that was applied. A replay takes
the runs that are not recorded yet, whenever they landed, judges them once and
stages their reports and bars by batch. A run that lands after later runs were
applied does not undo them: a ticker's history is replaced only by a later run
than the one it came from. After a stop, the interrupted batch is redone whole.
Its reports carry the id of the attempt that wrote them and count only if
progress names that attempt, so each run is reported once.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from barlake.functions.layout import LAYOUTS, OK, PROVIDERS
from barlake.operators.views import SAVED_VALUES, LakeViews
from barlake.plans.ingest import narrow_to_runs
from barlake.sinks import ticker_csv
from barlake.sources.lake import Lake

REPORT_COLUMNS = ["provider", "run_id", "ticker", "symbol", "status", "n_rows", "file_name", "error"]
STAGED_REPORTS = (
    "provider string, run_id bigint, ticker string, symbol string, status string, n_rows bigint, file_name string, "
    "error string, started_at timestamp_ntz, batch string"
)
STAGED_BARS = (
    "provider string, ticker string, run_id bigint, started_at timestamp_ntz, date date, open double, high double, "
    "low double, close double, volume double, batch string"
)
BATCH_FORMATS = {"month": "yyyy-MM", "quarter": None}


class ReplayStopped(RuntimeError):
    """Raised to stop a replay part way, as an outage would."""


def batch_of(started_at, unit: str):
    if unit == "quarter":
        return F.concat(F.year(started_at).cast("string"), F.lit("-Q"), F.quarter(started_at).cast("string"))
    return F.date_format(started_at, BATCH_FORMATS[unit])


def _paths(root: str) -> dict[str, str]:
    base = root.rstrip("/")
    return {"progress": f"{base}/_replay/progress", "reports": f"{base}/reports"}


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(1).count()
        return True
    except AnalysisException:
        return False


def pending_runs(lake: Lake, root: str) -> DataFrame:
    """The runs that no earlier replay has recorded."""
    path = _paths(root)["progress"]
    if not _exists(lake.spark, path):
        return lake.runs
    return lake.runs.join(lake.spark.read.parquet(path).select("run_id"), "run_id", "left_anti")


def stage(lake: Lake, root: str, unit: str) -> str:
    """Judge the pending runs and write their reports and bars by batch, in a
    new folder. Judged lines and verdicts are kept until both are written, so that
    each line is parsed once, and a batch's bars are gathered in few files."""
    runs = pending_runs(lake, root)
    views = LakeViews(narrow_to_runs(lake, runs))
    staged = f"{root.rstrip('/')}/_replay/staged-{uuid.uuid4().hex[:12]}"
    batch = batch_of(F.col("started_at"), unit)
    runs.select("run_id", "provider", "started_at", batch.alias("batch")).write.parquet(f"{staged}/runs")
    kept = [view.persist(StorageLevel.MEMORY_AND_DISK) for view in (views.dated_lines, views.outcomes)]
    try:
        reports = views.report_full.withColumn("batch", batch).select(*REPORT_COLUMNS, "started_at", "batch")
        reports.write.partitionBy("batch").parquet(f"{staged}/reports")
        columns = ["provider", "ticker", "run_id", "started_at", "date", *SAVED_VALUES]
        parts = [views.saved_bars(provider).select(*columns) for provider in PROVIDERS]
        bars = reduce(DataFrame.unionByName, parts).withColumn("batch", batch)
        bars.hint("rebalance", "batch").write.partitionBy("batch").parquet(f"{staged}/bars")
    finally:
        for view in kept:
            view.unpersist()
    return staged


def _later_than_saved(last: DataFrame, all_runs: DataFrame, root: str, folder: str) -> DataFrame:
    """The tickers whose saved history does not come from an even later run."""
    saved = ticker_csv.read_manifest(last.sparkSession, root, folder).select("ticker", "run_id").join(all_runs, "run_id")
    newer = saved.select(F.col("ticker").alias("saved"), F.struct("started_at", "run_id").alias("saved_run"))
    is_newer = (F.col("ticker") == F.col("saved")) & (F.col("saved_run") > F.struct("started_at", "run_id"))
    return last.join(newer, is_newer, "left_anti")


def apply_batch(lake: Lake, root: str, staged: str, batch: str, stop_before_commit: bool = False) -> None:
    spark, paths = lake.spark, _paths(root)
    of_batch = F.col("batch") == batch
    reports = spark.read.schema(STAGED_REPORTS).parquet(f"{staged}/reports").where(of_batch)
    bars = spark.read.schema(STAGED_BARS).parquet(f"{staged}/bars").where(of_batch)
    for provider in PROVIDERS:
        folder = LAYOUTS[provider].store_folder
        ok = reports.where((F.col("provider") == provider) & (F.col("status") == OK))
        last = ok.groupBy("ticker").agg(F.max(F.struct("started_at", "run_id")).alias("last")).select("ticker", "last.*")
        last = _later_than_saved(last, lake.runs.select("run_id", "started_at"), root, folder)
        chosen = bars.where(F.col("provider") == provider).join(last.select("ticker", "run_id"), ["ticker", "run_id"])
        ticker_csv.write_ticker_csv(chosen.select("ticker", "run_id", "date", *SAVED_VALUES), root, folder)
    if stop_before_commit:
        raise ReplayStopped(f"stopped while applying batch {batch}")
    attempt = F.lit(uuid.uuid4().hex).alias("attempt")
    reports.select(*REPORT_COLUMNS, attempt).write.mode("append").parquet(paths["reports"])
    runs = spark.read.parquet(f"{staged}/runs").where(of_batch)
    runs.select("run_id", "batch", attempt).write.mode("append").parquet(paths["progress"])


def replay(lake: Lake, root: str, unit: str = "quarter", stop_after_batches: int | None = None) -> DataFrame:
    """Apply all runs that are not recorded yet, in start order, and return the
    reports of all runs.

    ``stop_after_batches=k`` stops inside batch k+1, after its store writes
    and before its report and progress are recorded.
    """
    staged = stage(lake, root, unit)
    batches = lake.spark.read.parquet(f"{staged}/runs").select("batch").distinct().collect()
    for index, (batch,) in enumerate(sorted(batches)):
        apply_batch(lake, root, staged, batch, stop_before_commit=index == stop_after_batches)
    return read_reports(lake.spark, root)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(root)
    applied = spark.read.parquet(paths["progress"]).select("run_id", "attempt")
    return spark.read.parquet(paths["reports"]).join(applied, ["run_id", "attempt"], "left_semi").select(*REPORT_COLUMNS)


def replay_with_stop(lake: Lake, root: str, stop_after_batches: int | None = None, unit: str = "quarter") -> DataFrame:
    """Run a replay that stops part way, then restart it to the end."""
    if stop_after_batches is None:
        batches = lake.runs.select(batch_of(F.col("started_at"), unit)).distinct().count()
        stop_after_batches = batches // 2
    try:
        replay(lake, root, unit, stop_after_batches)
    except ReplayStopped:
        pass
    return replay(lake, root, unit)
