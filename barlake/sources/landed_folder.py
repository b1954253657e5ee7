"""A data source over the folder that the downloaders leave.

Layout: ``<root>/provider=<stooq|yahoo>/run_id=<id>/<symbol>.csv``. Spark's own file
sources leave out zero-byte files and names that start with '_' or '.', decode names
and end lines at carriage returns. Here every file counts, by its exact name, and only
a newline ends a line. A task lists and reads the folders of a few runs, so that starting
tasks and opening what they save takes little time; a file is one symbol's history and
read whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from barlake.sinks.saved import saved
from barlake.sources.lake import TABLE_SCHEMAS, Lake

RUN_FOLDER = re.compile(r"provider=([^/]+)/run_id=([0-9]+)$")
# Runs that one task reads at most; fewer where the folder would give less than so many tasks.
RUNS_PER_TASK = 40
LEAST_TASKS = 64
COLUMNS = pa.schema([
    ("provider", pa.string()), ("run_id", pa.int64()), ("file_name", pa.string()), ("size_bytes", pa.int64()),
    ("landed_at", pa.timestamp("us")), ("line_no", pa.int32()), ("line", pa.string()),
])


@dataclass
class RunFolders(InputPartition):
    """Folders of some runs, each with its path, provider and run id."""

    runs: list[tuple[str, str, int]]


class LandedReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = re.sub("^file:/+", "/", root)

    def partitions(self) -> list[RunFolders]:
        system, base = fs.FileSystem.from_uri(self.root)
        providers = [f.path for f in system.get_file_info(fs.FileSelector(base)) if f.type == fs.FileType.Directory]
        runs = (f.path for p in providers for f in system.get_file_info(fs.FileSelector(p)) if f.type == fs.FileType.Directory)
        found = [(run, name[1], int(name[2])) for run in sorted(runs) if (name := RUN_FOLDER.search(run))]
        share = max(1, min(RUNS_PER_TASK, math.ceil(len(found) / LEAST_TASKS)))
        return [RunFolders(found[i : i + share]) for i in range(0, len(found), share)]

    def read(self, folders: RunFolders) -> Iterator[pa.RecordBatch]:
        if folders is None:  # Spark asks for one partition if there are no runs
            return
        system, _ = fs.FileSystem.from_uri(self.root)
        for path, provider, run_id in folders.runs:
            yield from self.read_run(system, path, provider, run_id)

    def read_run(self, system: fs.FileSystem, path: str, provider: str, run_id: int) -> Iterator[pa.RecordBatch]:
        """One batch per file: a row for each line, or one without a line if it has none."""
        for file in system.get_file_info(fs.FileSelector(path)):
            if file.type != fs.FileType.File or not file.base_name.endswith(".csv"):
                continue
            with system.open_input_stream(file.path) as stream:
                lines = stream.read().decode("utf-8", "replace").split("\n")
            if lines[-1] == "":
                lines.pop()
            n = max(1, len(lines))
            same = [provider, run_id, file.base_name, file.size, file.mtime.replace(tzinfo=None)]
            columns = [pa.repeat(pa.scalar(value, kind), n) for value, kind in zip(same, COLUMNS.types)]
            columns += [pa.array(range(1, n + 1) if lines else [None], pa.int32()), pa.array(lines or [None], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema=COLUMNS)


class LandedFolder(DataSource):
    """``spark.read.format("landed_folder").load(root)``"""

    @classmethod
    def name(cls) -> str:
        return "landed_folder"

    def schema(self) -> str:
        return (
            "provider string, run_id bigint, file_name string, size_bytes bigint, landed_at timestamp_ntz, line_no int, line string"
        )

    def reader(self, schema) -> LandedReader:
        return LandedReader(self.options["path"])


def lake_of_folder(spark: SparkSession, root: str) -> Lake:
    """The folder's files as a lake's listing and lines, read once and saved. Its other
    tables are empty: nothing in a folder says what was asked for."""
    spark.dataSource.register(LandedFolder)
    rows = saved(spark.read.format("landed_folder").load(root), "landed_rows")
    tables = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    tables["landings"] = rows.where("line_no is null or line_no = 1").select("run_id", "provider", "file_name", "size_bytes", "landed_at")
    for provider in ("stooq", "yahoo"):
        own = rows.where((F.col("provider") == provider) & F.col("line_no").isNotNull())
        tables[f"{provider}_lines"] = own.select("run_id", "file_name", "line_no", "line")
    return Lake(**tables)
