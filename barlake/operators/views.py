"""Shared building blocks over one lake, built once per job.

Each property is a lazy DataFrame. Reusing the same Python objects keeps the
sub-plans identical, so Spark reuses their shuffles within one query instead
of scanning and parsing the lines again.

Partitioning: the lines are shuffled once, by file (see ``lines``). Per-file
tables (verdicts with run start and range, in-range counts, requested files)
are small and joined to the lines by the same file key, so those joins move
only the small side. Keys that change the grain (merging by provider, symbol
and date; series by ticker) shuffle once more, after map-side combining.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import epoch_micros, in_run_range
from barlake.functions.layout import EMPTY, ERROR, OK, STOOQ, STOOQ_LAYOUT, YAHOO, YAHOO_LAYOUT
from barlake.functions.parse import symbol_of
from barlake.operators.adjust import adjusted_columns
from barlake.operators.lines import FILE_KEY, scan_all_bars
from barlake.operators.outcomes import landed_file_outcomes, landed_files
from barlake.operators.selection import attach_symbols, requested_files, requested_tickers
from barlake.sources.lake import Lake

VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
SAVED_VALUES = ["open", "high", "low", "close", "volume"]
RUN_COLUMNS = ["started_at", "range_start", "range_end"]


class LakeViews:
    """Shared views over ``lake``; with ``provider`` every view covers that
    provider only, so jobs about one provider read only its lines."""

    def __init__(self, lake: Lake, provider: str | None = None):
        self.lake = lake
        self.provider = provider

    @cached_property
    def scanned(self) -> DataFrame:
        """Every data line, parsed, partitioned by file."""
        return scan_all_bars(self.lake, self.provider)

    @cached_property
    def listed(self) -> DataFrame:
        """Listed files with landing time and their run's start and range."""
        runs = self.lake.runs_of(self.provider).select("run_id", *RUN_COLUMNS)
        files = landed_files(self.lake, "landed_at")
        if self.provider is not None:
            files = files.where(F.col("provider") == self.provider)
        return files.join(runs, "run_id")

    @cached_property
    def judged(self) -> DataFrame:
        """Parsed lines, each carrying its file's line count, bad-line count
        and smallest bad line. A window over the file partitioning the lines
        already have: no shuffle, and filters applied later stay above it, so
        every consumer shares one scan and one shuffle of the lines."""
        w = Window.partitionBy(*FILE_KEY)
        return self.scanned.select(
            "*",
            F.count(F.lit(1)).over(w).alias("n_lines"),
            F.count("corrupt_line").over(w).alias("n_bad_lines"),
            F.min("corrupt_line").over(w).alias("first_bad_line"),
        )

    @cached_property
    def dated_lines(self) -> DataFrame:
        """Judged lines of listed files with their run's start and range and
        an ``in_range`` flag (false for bad lines)."""
        info = self.listed.select(*FILE_KEY, *RUN_COLUMNS)
        lines = self.judged.join(info, FILE_KEY)
        flag = in_run_range(F.col("provider"), F.col("date"), F.col("range_start"), F.col("range_end"))
        return lines.withColumn("in_range", F.coalesce(flag, F.lit(False)))

    @cached_property
    def outcomes(self) -> DataFrame:
        """landed_file_outcomes: one verdict per listed file, with landed_at,
        the run's start and range, and ``n_in_range`` (good bars inside the
        run's range). The per-file values are constant within a file, so they
        are grouping keys of a hash aggregation."""
        stats = self.dated_lines.groupBy(*FILE_KEY, "n_lines", "n_bad_lines", "first_bad_line").agg(
            F.count(F.when(F.col("in_range"), 1)).alias("n_in_range")
        )
        return landed_file_outcomes(self.lake, self.scanned, self.listed, stats)

    @property
    def files(self) -> DataFrame:
        return self.outcomes

    @cached_property
    def good_bars(self) -> DataFrame:
        """Parsed bars of every file, ok or error, as landed."""
        return self.scanned.where(F.col("corrupt_line").isNull()).drop("corrupt_line")

    @cached_property
    def ok_bars(self) -> DataFrame:
        """Bars of ok files with run start, range and an ``in_range`` flag."""
        ok = (F.col("n_bad_lines") == 0) & F.col("corrupt_line").isNull()
        return self.dated_lines.where(ok).drop("corrupt_line", "n_lines", "n_bad_lines", "first_bad_line")

    @cached_property
    def in_range_bars(self) -> DataFrame:
        return self.ok_bars.where("in_range")

    @cached_property
    def requested(self) -> DataFrame:
        """Distinct requested tickers per run, resolved to a symbol and file."""
        return requested_files(attach_symbols(requested_tickers(self.lake, self.provider), self.lake.stooq_aliases))

    @cached_property
    def report_full(self) -> DataFrame:
        """ingest_report plus the run's start time, range, the landed file
        name and the file's own verdict."""
        files = self.outcomes.select(
            *FILE_KEY,
            F.col("status").alias("file_status"),
            F.col("error").alias("file_error"),
            F.when(F.col("status") == OK, F.col("n_in_range")).alias("n_in_range"),
        )
        joined = self.requested.join(files, FILE_KEY, "left")
        n_in_range = F.coalesce(F.col("n_in_range"), F.lit(0))
        status = F.when(F.col("file_status") == ERROR, ERROR).when(n_in_range > 0, OK).otherwise(EMPTY)
        suffix = F.when(F.col("provider") == STOOQ, STOOQ_LAYOUT.saved_suffix).otherwise(YAHOO_LAYOUT.saved_suffix)
        return joined.select(
            "provider",
            "run_id",
            "ticker",
            "symbol",
            status.alias("status"),
            F.when(status == OK, n_in_range).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
            F.when(status == OK, F.concat(F.col("ticker"), suffix)).alias("file_name"),
            F.when(status == ERROR, F.col("file_error")).alias("error"),
            "started_at",
            F.col("file_name").alias("landed_file"),
            "file_status",
            "range_start",
            "range_end",
        )

    @cached_property
    def report(self) -> DataFrame:
        """ingest_report: one outcome per run and distinct requested ticker."""
        return self.report_full.select(
            "provider", "run_id", "ticker", "symbol", "status", "n_rows", "file_name", "error"
        )

    def bars_for(self, keys: DataFrame, provider: str) -> DataFrame:
        """In-range bars of the files named by ``keys`` (provider, run_id,
        file_name, ticker), under the ticker's name; adjusted for Yahoo."""
        bars = self.in_range_bars.where(F.col("provider") == provider)
        out = bars.join(keys.where(F.col("provider") == provider), FILE_KEY)
        if provider == YAHOO:
            out = out.withColumns(adjusted_columns(out))
        return out

    def ok_keys(self, provider: str) -> DataFrame:
        return self.report_full.where((F.col("status") == OK) & (F.col("provider") == provider)).select(
            "provider", "run_id", F.col("landed_file").alias("file_name"), "ticker"
        )

    def saved_bars(self, provider: str) -> DataFrame:
        """The rows each run writes: ok tickers' in-range bars, adjusted for
        Yahoo, per run and ticker."""
        return self.bars_for(self.ok_keys(provider), provider)

    def final_keys(self, provider: str) -> DataFrame:
        """Replaying every run of the provider in start order leaves, per
        ticker, the bars of the last run in which the ticker was ok: the file
        and run that each ticker's final history comes from."""
        ok = self.report_full.where((F.col("status") == OK) & (F.col("provider") == provider))
        last = ok.groupBy("ticker").agg(
            F.max_by(F.struct("run_id", "landed_file"), F.struct("started_at", "run_id")).alias("last")
        )
        return last.select(
            F.lit(provider).alias("provider"),
            F.col("last.run_id").alias("run_id"),
            F.col("last.landed_file").alias("file_name"),
            "ticker",
        )

    def final_store(self, provider: str) -> DataFrame:
        """The bars of the final histories, fetched by file key."""
        bars = self.bars_for(self.final_keys(provider), provider)
        return bars.select("ticker", "run_id", "date", *SAVED_VALUES, "line_no")

    @cached_property
    def run_candidates(self) -> DataFrame:
        """One bar per provider, run, symbol and date: the smallest line.
        Grouped by file and date, which the file partitioning already
        satisfies, so this needs no shuffle."""
        grouped = self.in_range_bars.groupBy(*FILE_KEY, "date", "started_at").agg(
            F.min("line_no").alias("line_no"), *[F.min_by(c, "line_no").alias(c) for c in VALUE_COLUMNS]
        )
        symbol = symbol_of(F.col("file_name")).alias("symbol")
        return grouped.select("provider", symbol, "date", "run_id", "started_at", "line_no", *VALUE_COLUMNS)

    @cached_property
    def consolidated(self) -> DataFrame:
        """One bar per provider, symbol and date from the latest run holding
        it (start time, then run id), smallest line within that file; values
        as landed, adj_close kept."""
        return merge_latest(self.in_range_bars)


# Run precedence (start time, then run id) as one exact decimal key:
# (microseconds since 1970 + 10^17) * 10^20 + (run id + 2^63). Both parts are
# non-negative and the run id part is below 10^20, so comparing keys compares
# (start time, run id); the key fits in 38 digits, and a fixed-width key lets
# the merge run as a hash aggregation.
RUN_ORDER_KEY = (
    f"(CAST({epoch_micros('started_at')} AS DECIMAL(38,0))"
    " + 100000000000000000) * 100000000000000000000"
    " + (CAST(run_id AS DECIMAL(38,0)) + 9223372036854775808)"
)
MERGED_COLUMNS = ["run_id", "started_at", "line_no", *VALUE_COLUMNS]


def merge_latest(candidates: DataFrame) -> DataFrame:
    """Latest-run-wins merge of candidate bars keyed by provider, symbol and
    date: per run the bar on the smallest line, then across runs the latest
    by start time and run id.

    Both steps are hash aggregations with fixed-width orderings (the line
    number, then ``RUN_ORDER_KEY``), combined per task before the shuffle, so
    a hot symbol never lands whole on one task. With ``file_name`` present
    the first step groups by file, which the file partitioning of the lines
    already satisfies."""
    per_file = ["provider", "run_id", "file_name"] if "file_name" in candidates.columns else ["provider", "run_id"]
    per_run = candidates.groupBy(*per_file, "symbol", "date", "started_at").agg(
        F.min("line_no").alias("line_no"), *[F.min_by(c, "line_no").alias(c) for c in VALUE_COLUMNS]
    )
    keyed = per_run.withColumn("_order", F.expr(RUN_ORDER_KEY))
    merged = keyed.groupBy("provider", "symbol", "date").agg(
        *[F.max_by(c, "_order").alias(c) for c in MERGED_COLUMNS]
    )
    return merged.select("provider", "symbol", "date", *MERGED_COLUMNS)


def consolidated_output(merged: DataFrame) -> DataFrame:
    """The store's public columns; Yahoo values adjusted, Stooq as landed."""
    adj = adjusted_columns(merged)
    is_yahoo = F.col("provider") == YAHOO
    cols = {name: F.when(is_yahoo, adj[name]).otherwise(F.col(name)) for name in ("open", "high", "low", "close")}
    return merged.withColumns(cols).select("provider", "symbol", "date", "run_id", *SAVED_VALUES)
