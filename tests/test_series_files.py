"""Tests for reading and writing one CSV file per series."""

from linepack.session import estimate_parallelism
from linepack.sources import files
from linepack.sources.series_files import read_series_files, write_series_files
from tests.support import day, rows

SCHEMA = "series string, date date, value double"


def test_file_listing_does_not_launch_one_task_per_series(spark, table, tmp_path):
    values = [
        (f"s{n:04}", day(0), float(n)) for n in range(50 + estimate_parallelism(spark))
    ]
    write_series_files(table(SCHEMA, *values), folder := f"{tmp_path}/series")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "listing")
    stored_df = read_series_files(spark, folder)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows(stored_df) == values
    tracker = sc.statusTracker()
    (job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    assert tracker.getStageInfo(job.stageIds[0]).numTasks <= estimate_parallelism(spark)


def test_task_writes_match_spark_writer_and_overwrite_old_files(
    table, tmp_path, monkeypatch
):
    def write_and_read(folder: str, *values: tuple) -> dict[str, bytes]:
        write_series_files(table(SCHEMA, *values), f"{tmp_path}/{folder}")
        return {
            file.parent.name: file.read_bytes()
            for file in tmp_path.glob(f"{folder}/*/*.csv")
        }

    names = ("a", ' b,"c"\né ', " d ", "#e")
    values = [
        (name, day(n), value) for name in names for n, value in ((2, 1e-9), (1, None))
    ]
    write_and_read("by tasks", ("gone", day(0), 1.0), ("a", day(9), 2.0))
    task_output = write_and_read("by tasks", *values)
    monkeypatch.setattr(files, "qualified", lambda spark, path: f"remote:{path}")
    assert len(task_output) == len(names) and task_output == write_and_read(
        "by spark", *values
    )
