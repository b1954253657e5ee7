"""Jobs about landed files: verdicts, scans, quarantine and listing checks.

Every function takes a session and the lake folder and returns a lazy
DataFrame with the job's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.calendar import epoch_micros
from barlake.functions.layout import STOOQ_LAYOUT, YAHOO_LAYOUT
from barlake.operators import lines as line_ops
from barlake.operators import outcomes as outcome_ops
from barlake.operators.outcomes import FILE_KEY
from barlake.operators.views import LakeViews
from barlake.queries.base_sql import LAKE_CTES
from barlake.session import fresh_dir
from barlake.sources.lake import read_lake

OUTCOME_COLUMNS = ["provider", "run_id", "file_name", "symbol", "status", "n_bars", "error"]

JOBS = (
    "landed_file_outcomes",
    "scan_stooq_bars",
    "scan_yahoo_bars",
    "quarantine_failed",
    "error_catalogue",
    "dedupe_landed_lines",
    "header_layout_mismatches",
    "landing_size_check",
    "late_landings",
)


def landed_file_outcomes(spark: SparkSession, lake_path: str) -> DataFrame:
    """Every listed file judged ok, empty or error, with its bar count and a
    deterministic error line; the rule all ingest jobs share."""
    return LakeViews(read_lake(spark, lake_path)).outcomes.select(*OUTCOME_COLUMNS)


LANDED_FILE_OUTCOMES_SQL = LAKE_CTES + """
SELECT provider, run_id, file_name, symbol, status, n_bars, error FROM outcomes
"""


def scan_stooq_bars(spark: SparkSession, lake_path: str) -> DataFrame:
    """Every Stooq data line as a typed bar; unparsable lines kept as text."""
    return line_ops.scan_stooq_bars(read_lake(spark, lake_path))


SCAN_STOOQ_BARS_SQL = LAKE_CTES + """
SELECT run_id, symbol, line_no, date, open, high, low, close, volume, corrupt_line
FROM bars WHERE provider = 'stooq'
"""


def scan_yahoo_bars(spark: SparkSession, lake_path: str) -> DataFrame:
    """Every Yahoo data line as a typed bar with adjusted close."""
    return line_ops.scan_yahoo_bars(read_lake(spark, lake_path))


SCAN_YAHOO_BARS_SQL = LAKE_CTES + """
SELECT run_id, symbol, line_no, date, open, high, low, close, adj_close, volume, corrupt_line
FROM bars WHERE provider = 'yahoo'
"""


def quarantine_failed(spark: SparkSession, lake_path: str) -> DataFrame:
    """Files set aside whole because a line does not parse."""
    return outcome_ops.quarantine_failed(LakeViews(read_lake(spark, lake_path)).outcomes)


QUARANTINE_FAILED_SQL = LAKE_CTES + """
SELECT provider, run_id, symbol, error, n_bad_lines FROM outcomes WHERE status = 'error'
"""


def error_catalogue(spark: SparkSession, lake_path: str) -> DataFrame:
    """Quarantined files by provider and kind of failure, with an example."""
    return outcome_ops.error_catalogue(LakeViews(read_lake(spark, lake_path)).outcomes)


ERROR_CATALOGUE_SQL = LAKE_CTES + r"""
, q AS (
  SELECT provider, symbol, error,
    CASE WHEN starts_with(error, '<') THEN 'html'
         WHEN starts_with(error, 'Date') THEN 'header'
         WHEN NOT contains(error, ',') THEN 'message'
         WHEN len(string_split(error, ',')) <> CASE provider WHEN 'stooq' THEN 6 ELSE 7 END THEN 'field_count'
         WHEN NOT coalesce(regexp_full_match(string_split(error, ',')[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_cast(string_split(error, ',')[1] AS DATE) IS NOT NULL, false) THEN 'date'
         ELSE 'number' END AS kind
  FROM outcomes WHERE status = 'error'
)
SELECT provider, kind, count(*) AS n_files, count(DISTINCT symbol) AS n_symbols, min(error) AS example
FROM q GROUP BY provider, kind
"""


def dedupe_landed_lines(spark: SparkSession, lake_path: str, out_path: str | None = None) -> DataFrame:
    """Each stored line once with its number of copies, written as a table
    (partitioned by provider) and read back."""
    target = out_path or fresh_dir(spark, "deduplicated_lines")
    deduped = line_ops.dedupe_landed_lines(read_lake(spark, lake_path))
    deduped.write.mode("overwrite").partitionBy("provider").parquet(target)
    schema = "run_id bigint, file_name string, line_no int, line string, copies bigint, provider string"
    return spark.read.schema(schema).parquet(target).select(
        "provider", "run_id", "file_name", "line_no", "line", "copies"
    )


DEDUPE_LANDED_LINES_SQL = """
SELECT r.provider, l.run_id, l.file_name, l.line_no, any_value(l.line) AS line, count(*) AS copies
FROM (SELECT * FROM stooq_lines UNION ALL SELECT * FROM yahoo_lines) l
JOIN runs r ON r.run_id = l.run_id
GROUP BY r.provider, l.run_id, l.file_name, l.line_no
"""


def header_layout_mismatches(spark: SparkSession, lake_path: str) -> DataFrame:
    """Files whose first non-empty line is not the provider's header, told
    apart as html pages, wrong headers and provider messages."""
    lake = read_lake(spark, lake_path)
    first = lake.lines().where(F.col("line") != "").groupBy(*FILE_KEY).agg(F.min_by("line", "line_no").alias("first_line"))
    listed = outcome_ops.landed_files(lake)
    expected = F.when(F.col("provider") == "stooq", STOOQ_LAYOUT.header).otherwise(YAHOO_LAYOUT.header)
    kind = (
        F.when(F.col("first_line").startswith("<"), "html")
        .when(F.col("first_line").startswith("Date,"), "header")
        .otherwise("message")
    )
    return (
        listed.join(first, FILE_KEY)
        .where(F.col("first_line") != expected)
        .select(*FILE_KEY, "first_line", kind.alias("kind"))
    )


HEADER_LAYOUT_MISMATCHES_SQL = """
WITH l AS (
  SELECT DISTINCT 'stooq' AS provider, run_id, file_name, line_no, line FROM stooq_lines WHERE line <> ''
  UNION ALL
  SELECT DISTINCT 'yahoo', run_id, file_name, line_no, line FROM yahoo_lines WHERE line <> ''
), firsts AS (
  SELECT provider, run_id, file_name, arg_min(line, line_no) AS first_line FROM l GROUP BY ALL
)
SELECT f.provider, f.run_id, f.file_name, f.first_line,
  CASE WHEN starts_with(first_line, '<') THEN 'html'
       WHEN starts_with(first_line, 'Date,') THEN 'header' ELSE 'message' END AS kind
FROM firsts f JOIN (SELECT DISTINCT provider, run_id, file_name FROM landings) d USING (provider, run_id, file_name)
WHERE first_line <> CASE f.provider WHEN 'stooq' THEN 'Date,Open,High,Low,Close,Volume'
                                    ELSE 'Date,Open,High,Low,Close,Adj Close,Volume' END
"""


def landing_size_check(spark: SparkSession, lake_path: str) -> DataFrame:
    """Listed files whose size disagrees with the bytes of their stored lines
    (UTF-8 length plus one newline per line)."""
    lake = read_lake(spark, lake_path)
    sizes = lake.lines().select(*line_ops.LINE_KEY, (F.octet_length("line") + 1).alias("bytes"))
    stored = sizes.distinct().groupBy(*FILE_KEY).agg(F.sum("bytes").alias("stored_bytes"))
    listed = lake.landings.select(*FILE_KEY, "size_bytes").distinct()
    joined = listed.join(stored, FILE_KEY, "left").withColumn(
        "stored_bytes", F.coalesce(F.col("stored_bytes"), F.lit(0)).cast("bigint")
    )
    return joined.where(F.col("size_bytes") != F.col("stored_bytes")).select(
        *FILE_KEY, "size_bytes", "stored_bytes"
    )


LANDING_SIZE_CHECK_SQL = """
WITH l AS (
  SELECT DISTINCT 'stooq' AS provider, run_id, file_name, line_no, line FROM stooq_lines
  UNION ALL
  SELECT DISTINCT 'yahoo', run_id, file_name, line_no, line FROM yahoo_lines
), s AS (
  SELECT provider, run_id, file_name, sum(strlen(line) + 1) AS stored_bytes FROM l GROUP BY ALL
), d AS (SELECT DISTINCT provider, run_id, file_name, size_bytes FROM landings)
SELECT d.provider, d.run_id, d.file_name, d.size_bytes, coalesce(s.stored_bytes, 0)::BIGINT AS stored_bytes
FROM d LEFT JOIN s USING (provider, run_id, file_name)
WHERE d.size_bytes <> coalesce(s.stored_bytes, 0)
"""


def late_landings(spark: SparkSession, lake_path: str) -> DataFrame:
    """Files that landed more than 24 hours after their run started."""
    lake = read_lake(spark, lake_path)
    listed = lake.landings.select(*FILE_KEY, "landed_at").distinct()
    runs = lake.runs.select("run_id", "started_at")
    micros = F.expr(f"CAST({epoch_micros('landed_at')} - {epoch_micros('started_at')} AS DOUBLE)")
    return (
        listed.join(runs, "run_id")
        .withColumn("delay_hours", micros / F.lit(3_600_000_000.0))
        .where(F.col("delay_hours") > 24)
        .select("provider", "run_id", "file_name", "started_at", "landed_at", "delay_hours")
    )


LATE_LANDINGS_SQL = """
SELECT DISTINCT l.provider, l.run_id, l.file_name, r.started_at, l.landed_at,
  date_diff('microsecond', r.started_at, l.landed_at) / 3600000000.0 AS delay_hours
FROM landings l JOIN runs r ON r.run_id = l.run_id
WHERE l.landed_at > r.started_at + INTERVAL 24 HOUR
"""
