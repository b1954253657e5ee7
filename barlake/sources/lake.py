"""The landing lake's tables, read with fixed column lists and types.

``runs``          one row per ingest run (provider, start time, requested range)
``run_tickers``   each run's watchlist in order
``stooq_aliases`` requested ticker -> Stooq symbol (small and fixed)
``landings``      listing of landed files per run
``stooq_lines`` / ``yahoo_lines``  the landed files' text, one row per line

Only the named columns are selected, so Parquet scans read just those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.layout import STOOQ, YAHOO

# Column layout of each table. Timestamps carry no zone (wall-clock UTC).
TABLE_SCHEMAS = {
    "runs": "run_id bigint, provider string, started_at timestamp_ntz, range_start date, range_end date",
    "run_tickers": "run_id bigint, position int, ticker string",
    "stooq_aliases": "ticker string, symbol string",
    "landings": "run_id bigint, provider string, file_name string, size_bytes bigint, landed_at timestamp_ntz",
    "stooq_lines": "run_id bigint, file_name string, line_no int, line string",
    "yahoo_lines": "run_id bigint, file_name string, line_no int, line string",
}
TABLE_COLUMNS = {
    name: tuple(part.strip().split(" ")[0] for part in schema.split(","))
    for name, schema in TABLE_SCHEMAS.items()
}


@dataclass(frozen=True)
class Lake:
    runs: DataFrame
    run_tickers: DataFrame
    stooq_aliases: DataFrame
    landings: DataFrame
    stooq_lines: DataFrame
    yahoo_lines: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.runs.sparkSession

    def lines(self, provider: str | None = None) -> DataFrame:
        """Raw stored lines tagged with their provider, copies included."""
        parts = []
        if provider in (None, STOOQ):
            parts.append(self.stooq_lines.withColumn("provider", F.lit(STOOQ)))
        if provider in (None, YAHOO):
            parts.append(self.yahoo_lines.withColumn("provider", F.lit(YAHOO)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("provider", "run_id", "file_name", "line_no", "line")

    def runs_of(self, provider: str | None) -> DataFrame:
        return self.runs if provider is None else self.runs.where(F.col("provider") == provider)

    def with_tables(self, **tables: DataFrame) -> "Lake":
        values = {name: getattr(self, name) for name in TABLE_COLUMNS}
        values.update(tables)
        return Lake(**values)


def read_lake(spark: SparkSession, path: str) -> Lake:
    """Read the six lake tables from ``<path>/<table>.parquet`` with their
    fixed column layout (no schema inference)."""
    frames = {
        name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")
        for name in TABLE_SCHEMAS
    }
    return Lake(**frames)


def lake_from_landed_files(spark: SparkSession, files_root: str, tables_path: str) -> Lake:
    """A lake whose listing and lines come from landed files on disk
    (see ``barlake.sources.landed_files``) and whose runs, watchlists and
    aliases come from ``<tables_path>/<table>.parquet``."""
    from barlake.sources.landed_files import read_landings, read_lines

    tables = read_lake(spark, tables_path)
    lines = read_lines(spark, files_root)
    by_provider = {
        p: lines.where(F.col("provider") == p).select("run_id", "file_name", "line_no", "line") for p in (STOOQ, YAHOO)
    }
    return tables.with_tables(
        landings=read_landings(spark, files_root),
        stooq_lines=by_provider[STOOQ],
        yahoo_lines=by_provider[YAHOO],
    )
