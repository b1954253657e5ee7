"""The landed-folder source keeps every file and name as it is.

File names and bodies are made up for the test."""

from __future__ import annotations

from barlake.plans.folder import ingest_landed_folder
from barlake.sources.landed_folder import RUNS_PER_TASK, LandedReader
from small_lake import STOOQ_HEADER, YAHOO_HEADER

FILES = {
    "stooq": {
        "^SPX.csv": f"{STOOQ_HEADER}\n2021-01-05,1,2,1,2,10\n",
        "_A+%2B b.csv": f"{STOOQ_HEADER}\n2021-01-05,1,2,1,2,10",
        ".hidden.csv": "",
        "0700.csv": f"{STOOQ_HEADER}\n\n2021-01-05,oops,2,1,2,10\n",
        "CR.csv": f"{STOOQ_HEADER}\r\n2021-01-05,1,2,1,2,10\n",
    },
    "yahoo": {"é.csv": f"{YAHOO_HEADER}\n"},
}


def test_every_file_of_a_folder_is_judged(spark, tmp_path):
    for provider, files in FILES.items():
        folder = tmp_path / f"landed/provider={provider}/run_id=7"
        folder.mkdir(parents=True)
        for name, text in files.items():
            (folder / name).write_bytes(text.encode())
    found = ingest_landed_folder(spark, f"{tmp_path}/landed", f"{tmp_path}/store").collect()
    assert {(r.provider, r.run_id, r.file_name): r.size_bytes for r in found} == {
        (provider, 7, name): len(text.encode()) for provider, files in FILES.items() for name, text in files.items()
    }
    assert {r.file_name: (r.status, r.n_bars, r.error) for r in found} == {
        "^SPX.csv": ("ok", 1, None),
        "_A+%2B b.csv": ("ok", 1, None),
        ".hidden.csv": ("empty", 0, None),
        "0700.csv": ("error", 0, "2021-01-05,oops,2,1,2,10"),
        "CR.csv": ("error", 0, f"{STOOQ_HEADER}\r"),
        "é.csv": ("empty", 0, None),
    }
    assert spark.read.parquet(f"{tmp_path}/store/bars").count() == 2
    assert [r.symbol for r in spark.read.parquet(f"{tmp_path}/store/quarantine").orderBy("symbol").collect()] == ["0700", "CR"]


def test_a_task_reads_the_folders_of_several_runs(tmp_path):
    for run in range(300):
        folder = tmp_path / f"provider=stooq/run_id={run}"
        folder.mkdir(parents=True)
        (folder / "QQQ.csv").write_text(f"{STOOQ_HEADER}\n")
    reader = LandedReader(str(tmp_path))
    tasks = reader.partitions()
    assert len(tasks) == 60 and max(len(task.runs) for task in tasks) <= RUNS_PER_TASK
    found = [batch.to_pylist()[0] for task in tasks for batch in reader.read(task)]
    assert sorted(row["run_id"] for row in found) == list(range(300))
