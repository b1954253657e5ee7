"""Landed lines: de-duplicate stored copies and parse them into typed bars.

The line tables are by far the largest input. They are shuffled exactly once,
hash-partitioned by file (provider, run, file name). That one partitioning
serves everything that follows: removing stored copies (a grouping by file
and line number), per-file verdicts (a grouping by file), and joins to
per-file tables keyed by file, so no later step moves the lines again. A file
is one symbol's history for one run, so a partition holds whole files of
bounded size however large the lake grows; a symbol that is hot across the
lake is spread over as many partitions as it has files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.layout import LAYOUTS, STOOQ, YAHOO
from barlake.functions.parse import fields_of, good_line_by_provider, header_for, parsed_columns_by_provider, symbol_of
from barlake.sources.lake import Lake

FILE_KEY = ["provider", "run_id", "file_name"]
LINE_KEY = FILE_KEY + ["line_no"]
# Bytes of landed text in one partition, and up to which Spark's own choice will do.
PARTITION_BYTES = 16 << 20
SMALL_LAKE_BYTES = 512 << 20


def dedupe_landed_lines(lake: Lake) -> DataFrame:
    """One row per distinct (run, file, line number) with its text and the
    number of stored copies; empty lines are kept. Copies of a line are equal
    in every column, so grouping by all of them is a hash aggregation."""
    return lake.lines().groupBy(*LINE_KEY, "line").agg(F.count(F.lit(1)).alias("copies"))


def data_lines(lake: Lake, provider: str | None = None) -> DataFrame:
    """Non-empty, non-header stored lines (copies included)."""
    return lake.lines(provider).where(is_data_line())


def is_data_line() -> Column:
    return (F.col("line") != "") & (F.col("line") != header_for(F.col("provider"), LAYOUTS))


def scan_lines(lines: DataFrame) -> DataFrame:
    """Typed bars of data lines, each read with its provider's layout.

    The bar comes out of a generator, which filters on its values stay above. Pushed
    below it, they would parse each line again for every column that they name."""
    provider, line = F.col("provider"), F.col("line")
    checked = lines.select("*", fields_of(line).alias("fields"), good_line_by_provider(provider, line, LAYOUTS).alias("good"))
    bar = F.struct(*parsed_columns_by_provider(provider, line, F.col("fields"), F.col("good"), LAYOUTS))
    return checked.select(*FILE_KEY, symbol_of(F.col("file_name")).alias("symbol"), "line_no", F.inline(F.array(bar)))


def by_file(lake: Lake, lines: DataFrame, provider: str | None = None) -> DataFrame:
    """``lines`` shuffled by file. Spark joins small partitions by their compressed
    size, and lines compress well. So in a large lake the listed file sizes set how many
    partitions there are, and a task's share stays the same however large the lake is."""
    listed = lake.landings if provider is None else lake.landings.where(F.col("provider") == provider)
    size = listed.agg(F.sum("size_bytes")).first()[0] or 0
    if size <= SMALL_LAKE_BYTES:
        return lines.repartition(*FILE_KEY)
    least = int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(least, math.ceil(size / PARTITION_BYTES)), *FILE_KEY)


def scan_all_bars(lake: Lake, provider: str | None = None) -> DataFrame:
    """Both providers' data lines parsed with their own layout, one row per
    distinct (file, line number), hash-partitioned by file. Columns
    provider, run_id, file_name, symbol, line_no, date, open, high, low,
    close, volume, adj_close (null for Stooq) and corrupt_line.

    Lines are parsed where they are read (inside the scan's generated code),
    then shuffled once by file; stored copies parse to equal rows and are
    removed by a ``distinct`` in the same partitioning.
    """
    return by_file(lake, scan_lines(data_lines(lake, provider)), provider).distinct()


def scan_bars(lake: Lake, provider: str) -> DataFrame:
    """Every data line of one provider's files as a typed bar row.

    Columns: run_id, symbol, line_no, date, the provider's value columns and
    corrupt_line (the line's text when it does not parse, else null). The
    column layout is fixed by the provider; nothing is inferred and every
    line is parsed whatever columns are used later.
    """
    layout = LAYOUTS[provider]
    scanned = scan_all_bars(lake, provider)
    return scanned.select("run_id", "symbol", "line_no", "date", *layout.value_columns, "corrupt_line")


def scan_stooq_bars(lake: Lake) -> DataFrame:
    return scan_bars(lake, STOOQ)


def scan_yahoo_bars(lake: Lake) -> DataFrame:
    return scan_bars(lake, YAHOO)
