"""A Parquet table kept as numbered versions: ``<path>/v=<n>/``.

Each merge writes the complete next version into a new folder and only then
appends ``n`` to ``<path>/_versions``. Readers take the highest recorded
version, so a merge that dies half way leaves the current version untouched,
and the next attempt simply writes the same version number again. Old
versions stay readable for time travel until they are cleaned up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions_path(path: str) -> str:
    return f"{path.rstrip('/')}/_versions"


def _version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v={version}"


def current_version(spark: SparkSession, path: str) -> int | None:
    try:
        row = spark.read.parquet(_versions_path(path)).agg(F.max("version").alias("v")).first()
    except AnalysisException:
        return None
    return None if row is None or row["v"] is None else int(row["v"])


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    version = current_version(spark, path)
    return None if version is None else spark.read.parquet(_version_path(path, version))


def write_next(spark: SparkSession, path: str, frame: DataFrame) -> DataFrame:
    """Write ``frame`` as the next version, record it and return it read back."""
    version = (current_version(spark, path) or 0) + 1
    target = _version_path(path, version)
    frame.write.mode("overwrite").parquet(target)
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(_versions_path(path))
    return spark.read.parquet(target)
