"""Judging landed files: ok, empty or error, the rule every ingest job shares.

A file is ``error`` when any of its data lines does not parse; its error text
is the smallest bad line in code-point order (Spark compares strings by UTF-8
bytes, which is code-point order), so it is the same on every run. A file
with no data lines is ``empty``; otherwise it is ``ok``. Files listed but
holding no lines at all (zero bytes) are empty.

The per-file statistics are a grouped aggregation with map-side combining, so
the lines themselves are shuffled once for de-duplication and the per-file
rows that follow are tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.layout import EMPTY, ERROR, LAYOUTS, OK, STOOQ
from barlake.functions.parse import error_kind, symbol_of
from barlake.operators.lines import FILE_KEY
from barlake.sources.lake import Lake


def landed_files(lake: Lake, *extra: str) -> DataFrame:
    """Distinct listed files; identical repeated listing rows count once."""
    return lake.landings.select(*FILE_KEY, *extra).dropDuplicates(FILE_KEY)


def file_line_stats(scanned: DataFrame, *extra_counts) -> DataFrame:
    """Per file: data lines, bad lines and the smallest bad line.

    Counts are one hash aggregation over all lines; the smallest bad line is
    taken over the bad lines only (a string minimum needs a sort-based
    aggregation, so it runs on the few bad lines rather than on all of them).
    Both are grouped by file, which the file partitioning already satisfies.
    """
    counts = scanned.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("corrupt_line").alias("n_bad_lines"),
        *extra_counts,
    )
    bad = scanned.where(F.col("corrupt_line").isNotNull()).groupBy(*FILE_KEY).agg(
        F.min("corrupt_line").alias("first_bad_line")
    )
    return counts.join(bad, FILE_KEY, "left")


def landed_file_outcomes(
    lake: Lake, scanned: DataFrame, files: DataFrame | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """One row per listed file: provider, run_id, file_name, symbol, status,
    n_bars (data lines, repeats included, 0 unless ok), error (the smallest
    bad line, only for error files) and n_bad_lines, plus any extra columns
    of ``files`` (the listed files, one row per file key) and of ``stats``
    (per-file statistics from ``file_line_stats``)."""
    stats = file_line_stats(scanned) if stats is None else stats
    listed = landed_files(lake) if files is None else files
    extra = [c for c in listed.columns if c not in FILE_KEY]
    extra += [c for c in stats.columns if c not in FILE_KEY + ["n_lines", "n_bad_lines", "first_bad_line"]]
    joined = listed.join(stats, FILE_KEY, "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    n_bad = F.coalesce(F.col("n_bad_lines"), F.lit(0))
    status = F.when(n_bad > 0, ERROR).when(n_lines > 0, OK).otherwise(EMPTY)
    return joined.select(
        "provider",
        "run_id",
        "file_name",
        symbol_of(F.col("file_name")).alias("symbol"),
        status.alias("status"),
        F.when(status == OK, n_lines).otherwise(F.lit(0)).cast("bigint").alias("n_bars"),
        F.when(status == ERROR, F.col("first_bad_line")).alias("error"),
        n_bad.cast("bigint").alias("n_bad_lines"),
        *extra,
    )


def quarantine_failed(outcomes: DataFrame) -> DataFrame:
    """Files set aside whole because a line did not parse, kept as their own
    output: provider, run_id, symbol, error, n_bad_lines."""
    return outcomes.where(F.col("status") == ERROR).select(
        "provider", "run_id", "symbol", "error", "n_bad_lines"
    )


def kind_of_error(provider: Column, line: Column) -> Column:
    """Kind of an error line under the provider's own layout."""
    kinds = {name: error_kind(line, layout) for name, layout in LAYOUTS.items()}
    return F.when(provider == STOOQ, kinds[STOOQ]).otherwise(kinds["yahoo"])


def error_catalogue(outcomes: DataFrame) -> DataFrame:
    """Quarantined files grouped by provider and kind of failure, with the
    number of files, of distinct symbols and the smallest example line."""
    quarantined = quarantine_failed(outcomes).withColumn("kind", kind_of_error(F.col("provider"), F.col("error")))
    return quarantined.groupBy("provider", "kind").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.min("error").alias("example"),
    )
