"""Read a folder of landed provider files into the lake's listing and lines.

Layout: ``<root>/provider=<stooq|yahoo>/run_id=<id>/<symbol>.csv``, one file
per symbol and run, exactly as the provider sent it. Two tables come out:

``landings``  run_id, provider, file_name, size_bytes, landed_at (the file's
              modification time), one row per non-empty file
``lines``     run_id, provider, file_name, line_no, line, one row per line

Files are listed with the binary-file source without reading their content,
and read as text in parallel splits. A line's number is its place in its
file: rows keep their order within a split, and splits of one file are
ordered by their start offset, so numbering is a window over one file,
bounded by the file's size.

Spark gives file names URL-encoded (``^SPX.csv`` arrives as ``%5ESPX.csv``);
names are decoded with ``+`` protected first, since ``+`` is a literal
character of symbols such as ``A+B``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The modification time as a UTC clock shows it, whatever the session's time zone.
UTC_CLOCK = (
    "TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST(unix_micros(modificationTime) / 1000000BD AS DECIMAL(18,6)))"
)
PARTITION_SCHEMA = "provider string, run_id bigint"


def _decoded_name(path: F.Column) -> F.Column:
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    return F.url_decode(F.regexp_replace(name, r"\+", "%2B"))


def read_landings(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-empty landed file, content not read.

    Spark creates no split for a zero-byte file, so file scans cannot list
    one; a lake that must report empty answers takes its listing from the
    landing service's own ``landings`` table instead."""
    listing = (
        spark.read.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary, " + PARTITION_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .load(root)
    )
    return listing.select(
        "run_id",
        "provider",
        _decoded_name(F.col("path")).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.expr(UTC_CLOCK).alias("landed_at"),
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every landed file with its 1-based line number."""
    text = (
        spark.read.schema("value string, " + PARTITION_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .text(root)
    )
    rows = text.select(
        "run_id",
        "provider",
        _decoded_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    order = Window.partitionBy("path").orderBy("block", "row_id")
    return rows.select(
        "run_id", "provider", "file_name", F.row_number().over(order).cast("int").alias("line_no"), "line"
    )
