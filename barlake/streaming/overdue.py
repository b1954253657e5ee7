"""Watch calls and landings as they happen and report files that are overdue.

Two streams, the log of calls and the listing of landed files, run as one query. A file
is due ``DUE_HOURS`` after it was first asked for. The clock is the latest time seen in
either stream. Each micro-batch adds its events to ``events``, then looks at the files
that it brings news of and those that fell due since the batch before, and writes their
state to ``reports``: overdue or not, and when they landed after all. The newest state
of a file counts, so late or repeated events correct earlier reports, and nothing is
dropped for lateness. Both tables are partitioned by ``batch_id``, and a batch that is
replayed after a restart replaces its earlier attempt.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import wall_clock
from barlake.queries.runs import REQUESTS
from barlake.sources.lake import TABLE_SCHEMAS

DUE_HOURS = 6
FILE = ["run_id", "file_name"]
EVENTS = "run_id bigint, file_name string, at timestamp_ntz, attempt int, http_status int, error string, batch_id bigint"
#: The batch that closes the watch comes after all others.
LAST = (1 << 63) - 1


def _hours(n: int):
    return F.expr(f"INTERVAL {n} HOURS")


def _write(frame: DataFrame, root: str, name: str, batch_id: int) -> None:
    rows = frame.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/{name}")


def _events(spark: SparkSession, root: str, upto: int) -> DataFrame:
    try:
        return spark.read.schema(EVENTS).parquet(f"{root}/events").where(F.col("batch_id") <= upto)
    except AnalysisException:
        return spark.createDataFrame([], EVENTS)


def file_states(events: DataFrame, clock: datetime | None) -> DataFrame:
    """What is known of each file that was asked for, at the time ``clock`` or, without
    one, after everything has happened. A file's calls are few: its retries."""
    call = F.when(F.col("attempt").isNotNull(), F.struct("attempt", "at", "http_status", "error"))
    files = events.groupBy(*FILE).agg(
        F.collect_set(call).alias("calls"), F.min(F.when(F.col("attempt").isNull(), F.col("at"))).alias("landed_at")
    )
    asked = F.array_min(F.transform("calls", lambda c: c["at"]))
    files = files.where(F.size("calls") > 0).withColumn("asked_at", asked).withColumn("due_at", asked + _hours(DUE_HOURS))
    in_time = F.filter("calls", lambda c: c["at"] <= F.col("due_at"))
    late = F.col("landed_at").isNull() | (F.col("landed_at") > F.col("due_at"))
    over = F.lit(True) if clock is None else F.col("due_at") <= wall_clock(clock)
    last = F.array_max(in_time)
    return files.select(
        *FILE, "asked_at", "due_at", "landed_at", F.size(in_time).cast("bigint").alias("n_calls"),
        last["http_status"].alias("http_status"), last["error"].alias("error"), (late & over).alias("overdue"),
    )


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add the batch's events and report on the files that they or the clock concern."""
    spark = batch.sparkSession
    _write(batch.distinct(), root, "events", batch_id)
    events = _events(spark, root, batch_id)
    new = F.col("batch_id") == batch_id
    before, clock = events.agg(F.max(F.when(~new, F.col("at"))), F.max("at")).first()
    if clock is None:
        return
    fell_due = F.col("at") <= wall_clock(clock) - _hours(DUE_HOURS)
    if before is not None:
        fell_due &= F.col("at") > wall_clock(before) - _hours(DUE_HOURS)
    concerned = events.where(new | (F.col("attempt").isNotNull() & fell_due)).select(*FILE).distinct()
    _write(file_states(events.join(concerned, FILE, "left_semi"), clock), root, "reports", batch_id)


def close_watch(spark: SparkSession, root: str) -> None:
    """Report on the files that were still open when both streams ended."""
    events = _events(spark, root, LAST - 1)
    clock = events.agg(F.max("at")).first()[0]
    if clock is not None:
        open_files = events.where(F.col("attempt").isNotNull() & (F.col("at") > wall_clock(clock) - _hours(DUE_HOURS)))
        _write(file_states(events.join(open_files.select(*FILE).distinct(), FILE, "left_semi"), None), root, "reports", LAST)


def start_overdue_watch(spark: SparkSession, lake_path: str, root: str, checkpoint: str, max_files_per_trigger: int = 16):
    """Start watching the lake's calls and landings; returns the StreamingQuery. It takes
    in all there is and stops; a scheduler restarts it for new events."""
    def stream(name: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{lake_path.rstrip('/')}/{name}.parque[t]")

    calls = stream("requests", REQUESTS).select(*FILE, F.col("requested_at").alias("at"), "attempt", "http_status", "error")
    landed = stream("landings", TABLE_SCHEMAS["landings"]).selectExpr(
        *FILE, "landed_at as at", "cast(null as int) as attempt", "cast(null as int) as http_status", "cast(null as string) as error"
    )
    return (
        calls.unionByName(landed)
        .writeStream.foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_overdue(spark: SparkSession, root: str) -> DataFrame:
    """The files that are overdue by their newest report."""
    newest = F.row_number().over(Window.partitionBy(*FILE).orderBy(F.desc("batch_id")))
    reports = spark.read.parquet(f"{root}/reports").withColumn("place", newest)
    return reports.where("place = 1 and overdue").drop("place", "overdue", "batch_id")
