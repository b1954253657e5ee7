"""Ingest a real folder of landed files, without any prepared table of lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from barlake.operators.lines import FILE_KEY, scan_all_bars
from barlake.operators.outcomes import landed_file_outcomes, landed_files, quarantine_failed
from barlake.sinks.saved import saved
from barlake.sources.landed_folder import lake_of_folder


def ingest_landed_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Ingest a folder of landed files: the bars of ok files go to ``<root>/bars``, error
    files as a whole to ``<root>/quarantine``, with their error line. Returns one row
    per file: provider, run_id, file_name, size_bytes, status, n_bars, error.

    Parsed lines are kept until both are written, so that each line is parsed once."""
    lake = lake_of_folder(spark, folder)
    bars = scan_all_bars(lake).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outcomes = saved(landed_file_outcomes(lake, bars, landed_files(lake, "size_bytes")), "folder_outcomes")
        ok = outcomes.where("status = 'ok'").select(*FILE_KEY)
        bars.drop("corrupt_line").join(ok, FILE_KEY, "left_semi").write.mode("append").parquet(f"{root.rstrip('/')}/bars")
    finally:
        bars.unpersist()
    quarantine_failed(outcomes).write.mode("append").parquet(f"{root.rstrip('/')}/quarantine")
    return outcomes.select(*FILE_KEY, "size_bytes", "status", "n_bars", "error")
