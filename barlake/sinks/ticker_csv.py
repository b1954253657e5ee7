"""The saved per-ticker history: one CSV folder per ticker, rows oldest first.

Layout: ``<root>/<folder>/refresh=<id>/ticker=<name>/part-*.csv`` with header
``Date,Open,High,Low,Close,Volume``, where folder is ``historical`` (Stooq) or
``historico`` (Yahoo). Beside it, ``<root>/<folder>_manifest/`` (a small
versioned table) names the refresh and the run that each ticker's history comes
from.

A refresh writes the folders of its tickers only, and they count once the next
version of the manifest names them. So readers see the histories from before the
refresh or those after it, wherever a write stops; everything else is kept, and
an empty write changes nothing. Readers open the folders that the manifest names
and no others, so a read costs the same after any number of refreshes. Folders
that no longer count stay on disk; ``superseded_folders`` lists them for whoever
may remove them.

Bars are hash-partitioned by folder name and sorted by (folder name, date) inside
each task, so each ticker's folder holds one file in date order without a global
sort. A ticker's history is one run's requested range, so a task's share stays
bounded however many runs the lake holds.
"""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.layout import SAVED_COLUMNS, SAVED_HEADER
from barlake.sinks import versioned

STORE_SCHEMA = T.StructType(
    [T.StructField(h, T.DateType() if c == "date" else T.DoubleType()) for c, h in zip(SAVED_COLUMNS, SAVED_HEADER)]
    + [T.StructField("refresh", T.StringType()), T.StructField("ticker", T.StringType())]
)
MANIFEST_COLUMNS = ["ticker", "run_id", "n_rows", "first_date", "last_date", "refresh"]
# Spark names the folder of an empty string like that of null. So the empty
# ticker, and any that starts with this mark, gets the mark in front.
MARK = "~"
# Characters that Spark writes as %XX in the name of a partition folder.
ESCAPED = re.compile(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]")


def _store_path(root: str, folder: str) -> str:
    return f"{root.rstrip('/')}/{folder}"


def _manifest_path(root: str, folder: str) -> str:
    return f"{root.rstrip('/')}/{folder}_manifest"


def sort_chronological(bars: DataFrame) -> DataFrame:
    """Each ticker's rows together and oldest first, without a global sort."""
    return bars.repartition("ticker").sortWithinPartitions("ticker", "date")


def write_ticker_csv(bars: DataFrame, root: str, folder: str, cleared: DataFrame | None = None) -> None:
    """Write ``bars`` (ticker, run_id, date, open, high, low, close, volume)
    as one CSV folder per ticker, replacing only those tickers' folders. The
    tickers of ``cleared`` leave the store unless ``bars`` hold them.

    The rows are kept (memory, spilling to disk) while both the CSV folders
    and the run manifest are written, so the input is computed once."""
    bars = bars.select("ticker", "run_id", *SAVED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_files(bars, root, folder, cleared)
    finally:
        bars.unpersist()


def _write_files(bars: DataFrame, root: str, folder: str, cleared: DataFrame | None) -> None:
    refresh = f"r{uuid.uuid4().hex}"
    marked = F.when((F.col("ticker") == "") | F.col("ticker").startswith(MARK), F.concat(F.lit(MARK), "ticker"))
    # The writer sorts by the folder column unless the rows are sorted by that
    # very column, so the folders get their names before the rows are sorted.
    named = bars.withColumn("ticker", F.coalesce(marked, F.col("ticker")))
    csv_rows = sort_chronological(named).select(
        *[F.col(c).alias(h) for c, h in zip(SAVED_COLUMNS, SAVED_HEADER)], "ticker"
    )
    (
        csv_rows.write.option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .partitionBy("ticker")
        .csv(f"{_store_path(root, folder)}/refresh={refresh}")
    )
    manifest = bars.groupBy("ticker").agg(
        F.max("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.lit(refresh).alias("refresh"),
    )
    update_manifest(bars.sparkSession, _manifest_path(root, folder), manifest, cleared)


def update_manifest(spark: SparkSession, path: str, refreshed: DataFrame, cleared: DataFrame | None = None) -> None:
    """Record which run each refreshed ticker's history now comes from, and that
    ``cleared`` tickers have none.

    The manifest is one small table kept in numbered versions: the next
    version holds the previous rows of every other ticker plus the refreshed
    rows, and becomes current only once fully written."""
    previous = versioned.read_current(spark, path)
    rows = refreshed.select(*MANIFEST_COLUMNS)
    if previous is not None:
        gone = rows.select("ticker") if cleared is None else rows.select("ticker").union(cleared.select("ticker"))
        rows = previous.select(*MANIFEST_COLUMNS).join(gone, "ticker", "left_anti").unionByName(rows)
    versioned.write_next(spark, path, rows)


def _folder_of(ticker: str, refresh: str) -> str:
    """Where a refresh keeps a ticker's file, relative to the store."""
    marked = MARK + ticker if ticker == "" or ticker.startswith(MARK) else ticker
    return f"refresh={refresh}/ticker=" + ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", marked)


def _read_files(spark: SparkSession, root: str, folder: str, *extra: Column) -> DataFrame:
    """The files' rows that count, with the run they came from. Tickers are read
    as strings, so names such as 0700 keep their leading zero. The driver names the
    current folders, one per ticker, as it lists them for any scan."""
    store, current = _store_path(root, folder), read_manifest(spark, root, folder).select("ticker", "refresh", "run_id")
    folders = [f"{store}/{_folder_of(row.ticker, row.refresh)}" for row in current.toLocalIterator()]
    raw = (
        spark.read.schema(STORE_SCHEMA)
        .option("basePath", store)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(folders or [store])
    )
    plain = F.when(F.col("ticker").startswith(MARK), F.substring("ticker", 2, 1 << 30)).otherwise(F.col("ticker"))
    rows = raw.select(
        plain.alias("ticker"), "refresh", *[F.col(h).alias(c) for c, h in zip(SAVED_COLUMNS, SAVED_HEADER)], *extra
    )
    return rows.join(current, ["ticker", "refresh"]).drop("refresh")


def superseded_folders(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """(path) of the ticker folders that no longer count, to be removed once no
    reader started before the last refresh is left. Only names are read."""
    files = (
        spark.read.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary, refresh string, ticker string")
        .load(_store_path(root, folder))
    )
    plain = F.when(F.col("ticker").startswith(MARK), F.substring("ticker", 2, 1 << 30)).otherwise(F.col("ticker"))
    found = files.select(F.regexp_extract("path", "^(.*)/", 1).alias("path"), "refresh", plain.alias("ticker"))
    return found.join(read_manifest(spark, root, folder), ["ticker", "refresh"], "left_anti").select("path").distinct()


def read_ticker_csv(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Saved bars read back with a fixed schema."""
    return _read_files(spark, root, folder).select("ticker", *SAVED_COLUMNS)


def read_manifest(spark: SparkSession, root: str, folder: str) -> DataFrame:
    current = versioned.read_current(spark, _manifest_path(root, folder))
    if current is None:
        schema = "ticker string, run_id bigint, n_rows bigint, first_date date, last_date date, refresh string"
        return spark.createDataFrame([], schema)
    return current.select(*MANIFEST_COLUMNS)


def read_store(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The store's bars with the run each ticker's history came from."""
    return _read_files(spark, root, folder).select("ticker", "run_id", *SAVED_COLUMNS)


def file_positions(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Each saved bar's 1-based place in its ticker's file, read back in file
    order: ticker, seq, date.

    Rows keep their order inside a file split, and splits are ordered by
    their start offset, so (file, split start, row id within the task) is the
    file order even when one file is read in several splits.
    """
    rows = _read_files(
        spark,
        root,
        folder,
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    order = Window.partitionBy("ticker").orderBy("path", "block", "row_id")
    return rows.select("ticker", F.row_number().over(order).cast("bigint").alias("seq"), "date")


def written_summary(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Per saved ticker: rows, first and last date, read back from the files."""
    return read_ticker_csv(spark, root, folder).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
