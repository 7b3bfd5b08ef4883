"""Tests for readers, writers and versioned tables. The malformed files are synthetic."""

from types import SimpleNamespace

import pytest

from linepack.session import new_scratch_path
from linepack.sources import files, versioned
from linepack.sources.csv_files import read_csv, scan_csv_lenient
from linepack.sources.deliveries import filter_files_by_pattern
from linepack.sources.sinks import quarantine, write_csv
from linepack.sources.tables import read_input, read_optional
from linepack.sources.versioned import read_current, upsert
from tests.support import day, read_report, rows


def test_dated_csv_types_are_inferred_despite_null_tokens(spark, tmp_path):
    (path := tmp_path / "weather.csv").write_text(
        'date,temp.max,storms,note\n2024-01-01T23:30-05:00,1.5,NA,"a, ""b"""\n1/2/2024,n/a,2,7\n'
    )
    weather_df = read_input(spark, str(path))
    assert [dtype for _, dtype in weather_df.dtypes] == [
        "date",
        "double",
        "bigint",
        "string",
    ]
    assert rows(weather_df) == [(day(1), 1.5, None, 'a, "b"'), (day(2), None, 2, "7")]


def test_invalid_date_fails_strict_scan_and_stays_string_in_lenient_scan(
    spark, tmp_path
):
    (path := tmp_path / "odd.csv").write_text(
        "date,sent\n2024-01-01,2024-01-02\nsoon,\n"
    )
    with pytest.raises(Exception, match="not a date"):
        read_input(spark, str(path)).collect()
    lenient_df = scan_csv_lenient(spark, str(path), ("date", "sent", "absent"))
    assert rows(lenient_df) == [("2024-01-01", day(2)), ("soon", None)]


def test_only_required_inputs_must_exist(spark, tmp_path):
    missing = str(tmp_path / "missing.csv")
    assert (
        read_optional(spark, missing) is None
        and scan_csv_lenient(spark, missing) is None
    )
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        read_input(spark, missing)


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path / "*.csv"), "a int, b int").collect()


@pytest.mark.parametrize("single_file", [False, True])
def test_write_csv_sorts_round_trips_and_overwrites(
    spark, table, tmp_path, single_file
):
    values = [(day(-n), n / 7, ' "a", ') for n in range(50)]
    series_df = table("date date, v double, note string", *values)
    path = tmp_path / "series.csv"
    write_csv(series_df.repartition(4), str(path), ["date"], single_file)
    assert read_report(path).date.is_monotonic_increasing
    assert rows(read_csv(spark, str(path), series_df.schema)) == rows(series_df)

    write_csv(series_df.limit(0), str(path), ["date"], single_file)
    assert read_report(path).shape == (0, 3)


def test_write_csv_overwrites_only_previous_output(table, tmp_path):
    (user_file := tmp_path / "prices.csv").write_text("date\n")
    table("id int", (1,)).write.parquet(str(raw_path := tmp_path / "raw.parquet"))
    for path in (user_file, raw_path, tmp_path):
        with pytest.raises(FileExistsError):
            write_csv(table("id int"), str(path))
    assert user_file.read_text() == "date\n"


def test_quarantine_counts_and_warns(table, tmp_path, caplog):
    assert quarantine(table("id int"), str(tmp_path), "things") == 0 and not caplog.text
    assert quarantine(table("id int", (1,), (2,)), str(tmp_path), "things") == 2
    assert "2 things set aside" in caplog.text


def test_archived_files_are_matched_by_folder_and_name(table):
    names = [
        ("vessel", "a1.csv"),
        ("vessel", "a1_csv"),
        ("vessel", "b/\n"),
        ("vessels", "a1.csv"),
    ]
    files_df = table("folder string, file_name string", *names)
    assert rows(filter_files_by_pattern(files_df, "vessel/*")) == names[:3]
    assert rows(filter_files_by_pattern(files_df, "ves*/a?.csv")) == [
        names[0],
        names[3],
    ]


@pytest.mark.parametrize("output", ["/data", "/data/in", "/data/in/out"])
def test_input_and_output_paths_must_not_overlap(spark, output):
    files.require_disjoint_paths(spark, "/data/in/ais_*.csv", "/data/in_daily")
    with pytest.raises(ValueError, match="outside the input"):
        files.require_disjoint_paths(spark, "/data/in/ais_*.csv", output)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(root)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=sc), "job")
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=sc
    )
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/linepack/job-")


def test_upserts_insert_update_and_compact(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "SNAPSHOT_EVERY", 3)
    path, expected = str(tmp_path), {}
    assert read_current(spark, path) is None
    for batch in [{1: 1, None: 1}, {1: None, 2: 2}, {}, {None: 4}, {2: 5}]:
        upsert(table("id int, v int", *batch.items()), path, ["id"])
        expected |= batch
        assert dict(rows(read_current(spark, path))) == expected
    assert (
        len(
            {name.rpartition("/")[0] for name in read_current(spark, path).inputFiles()}
        )
        == 2
    )
    assert rows(read_current(spark, path, before=1)) == [(None, 1), (1, 1)]


def test_upsert_reads_and_compacts_only_affected_bucket(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "SNAPSHOT_EVERY", 2)
    path = str(tmp_path)
    initial_df = table("id int, v int", *[(n, 0) for n in range(40)])
    assert sorted(upsert(initial_df, path, ["id"], buckets=4)) == [0, 1, 2, 3]
    for value in (1, 2):
        (bucket,) = upsert(table("id int, v int", (7, value)), path, ["id"])
    (merged,) = tmp_path.glob("merged/v*/bucket=*")
    bucket_df = read_current(spark, path, only=[bucket])
    assert (
        all(str(merged) in uri for uri in bucket_df.inputFiles())
        and 1 < bucket_df.count() < 20
    )
    assert rows(read_current(spark, path)) == [(n, 2 * (n == 7)) for n in range(40)]
    assert read_current(spark, path, only=[]).count() == 0


def test_latest_version_is_found_without_full_listing(spark, monkeypatch):
    probed_paths = []

    def fake_finished_folders(_, folder: str) -> list[str]:
        probed_paths.append(folder)
        return [folder] * (int(folder[-10:]) < version_count)

    monkeypatch.setattr(files, "finished_folders", fake_finished_folders)
    for version_count in (*range(10), 100_000):
        probed_paths.clear()
        assert (
            versioned.next_version(spark, "table") == version_count
            and len(probed_paths) < 40
        )


def test_precedence_column_overrides_upsert_order(spark, table, tmp_path):
    for row in [(1, 9, "newer"), (1, 2, "older")]:
        upsert(
            table("id int, revision int, v string", row),
            str(tmp_path),
            ["id"],
            "revision",
        )
    assert rows(read_current(spark, str(tmp_path))) == [(1, 9, "newer")]


def test_only_latest_version_can_be_overwritten(spark, table, tmp_path):
    for version, value in [(0, 1), (1, 2), (1, 3)]:
        versioned.append(table("v int", (value,)), str(tmp_path), version)
    with pytest.raises(ValueError, match="gone past version 0"):
        versioned.append(table("v int", (4,)), str(tmp_path), 0)
    assert rows(read_current(spark, str(tmp_path))) == [(1,), (3,)]


def test_uncommitted_upsert_is_invisible_and_can_be_retried(
    spark, table, tmp_path, monkeypatch
):
    path = str(tmp_path)
    upsert(table("id int, v int", (1, 1)), path, ["id"])
    with monkeypatch.context() as patch:
        patch.setattr(files, "mark_finished", lambda *_: None)
        upsert(table("id int, v int", (1, 2), (7, 7)), path, ["id"])
    assert rows(read_current(spark, path)) == [(1, 1)]
    upsert(table("id int, v int", (1, 3)), path, ["id"])
    assert rows(read_current(spark, path)) == [(1, 3)]
