"""End-to-end tests of the CLI jobs on standalone files. All input files are synthetic."""

import json
import math
import os
import shlex

import pytest

from linepack.cli import JOBS, build_parser, main
from linepack.sources.versioned import read_current
from tests.support import day, read_report, rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to the test's temporary directory."""
    return lambda command: main(shlex.split(command.replace("@", str(tmp_path))), spark)


@pytest.fixture
def write(tmp_path):
    def write_lines(name: str, *lines: str):
        (path := tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
        return path

    return write_lines


def read_rejection_reasons(spark, output) -> list[str]:
    return sorted(
        row.reason for row in spark.read.parquet(f"{output}/rejected.parquet").collect()
    )


def make_api_response(*records: tuple) -> str:
    data = [
        {"series": name, "period": str(day(n)), "value": value}
        for name, n, value in records
    ]
    return json.dumps({"response": {"data": data}})


def test_every_job_has_a_command(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert capsys.readouterr().out.count("usage: linepack") == len(JOBS)


def test_single_series_flow_pipeline_from_csv_to_scenario(
    spark, run, write, tmp_path, caplog
):
    write(
        "in/feedgas.csv",
        "date,flow",
        *[f"{day(n)},{5 + math.sin(n / 5)}" for n in range(1, 91)],
    )
    write(
        "in/weather.csv",
        "temp.max,date",
        f"NA,{day(1)}",
        f"40,{day(2)}",
        f"35,{day(50)}",
    )
    write(
        "in/ais_1.csv",
        "seen,kind,mmsi",
        "2024-01-01 08:00:00,departure,111",
        "2024-01-01 09:00:00,Arrival,111",
        "2024-01-01 10:00:00,carrier departed,222",
        "bad,DEPARTURE,333",
        "2024-01-03 11:00:00,,444",
    )
    write("in/ais_2.csv", "MMSI,time", "555,2024-01-03T23:30:00-05:00")
    write("in/ais_3.csv", "logged", "2024-01-02")

    merge_cmd = "merge-vessel-files --time-column seen --event-column kind --keys --output @/ais"
    for _ in range(2):
        run(f"{merge_cmd} --pattern @/in/ais_*.csv")
        assert read_report(tmp_path / "ais/vessel_daily.csv").values.tolist() == [
            ["2024-01-01", "2", "2", "2"],
            ["2024-01-03", "0", "0", "1"],
        ]
    rejected_df = spark.read.parquet(f"{tmp_path}/ais/rejected.parquet")
    assert rows(rejected_df, "file_name") == [("ais_3.csv",)]
    with pytest.raises(FileNotFoundError):
        run(f"{merge_cmd} --pattern @/in/none_*.csv")

    run(
        "build-flow-features --target @/in/feedgas.csv --output @/flow --keys --horizons 3 "
        "--covariates @/ais/vessel_daily.csv @/in/outages.csv @/in/weather.csv --keep-unlabelled"
    )
    features_arg = "--features @/flow/features.parquet"
    run(
        f"train-flow-models {features_arg} --output @/flow --keys --horizons 3 --initial-days 70"
    )
    for model in ("hgb", "rf", "ridge"):
        assert len(read_report(tmp_path / f"flow/backtest_h3_{model}.csv")) == 17
        assert len(read_report(tmp_path / f"flow/forecast_h3_{model}.csv")) == 30

    input_args = f"{features_arg} --models @/flow/models"
    with pytest.MonkeyPatch.context() as patch:
        for name in ("backtest", "fit_models"):
            patch.delattr(f"linepack.plans.flow_models.{name}")
        run(f"predict-flows {input_args} --output @/ahead --horizons 3")
    forecast = read_report(tmp_path / "ahead/forecast_h3_ridge.csv")
    assert forecast.target_date.tolist() == [str(day(n)) for n in (91, 92, 93)]
    assert (forecast.y_low.astype(float) < forecast.y_high.astype(float)).all()

    scenario_cmd = (
        f"score-scenario {input_args} --output @/what_if --model ridge --rows 5"
    )
    run(
        scenario_cmd
        + """ --horizon 3 --shocks '{"temp.max": 2, "outage_flag": 1}' --mode scale"""
    )
    (report_path,) = (tmp_path / "what_if").glob("scenario_h3_*Z.csv")
    assert read_report(report_path)["temp.max"].tolist() == ["70.0"] * 5
    assert "skipping the shock 'outage_flag'" in caplog.text
    with pytest.raises(LookupError, match="horizon 7"):
        run(scenario_cmd + " --horizon 7 --shocks {}")


def test_single_series_price_pipeline_from_json_to_forecasts(
    spark, run, write, tmp_path
):
    records = [
        {"period": str(day(n)), "value": 3 + n % 7} for n in range(1, 81) if n % 7
    ]
    write("prices/1.json", json.dumps({"response": {"data": records}}))
    write("prices/2.json", '{"error": "rate limit reached"}')
    hourly_rows = [
        f"1,{day(n)} 0{hour}:00:00,Gas,{n}" for n in range(1, 30) for hour in (1, 2)
    ]
    for name in ("january", "again"):
        write(f"fuel/{name}.csv", "zone_id,hour_start,fuel,mw", *hourly_rows)
    page = {"data": [{"gasDay": str(day(9)), "full": 0.5}]}
    write("pages/area_code=ALL/page_no=1/try.json", json.dumps(page))

    run("ingest-prices --responses @/prices/*.json --output @/p --series spot")
    run(
        f"merge-fuel-exports --pattern @/fuel/*.csv --output @/f --start {day(2)} --end {day(3)}"
    )
    run("ingest-storage --pages @/pages/*/*/*.json --output @/s")
    assert len(read_report(tmp_path / "p/prices.csv")) == len(records)
    assert rows(spark.read.parquet(f"{tmp_path}/p/rejected.parquet"), "reason") == [
        ("no_records",)
    ]
    assert read_report(tmp_path / "f/fuel_mix.csv").gas_mwh.tolist() == ["4.0", "6.0"]

    build_cmd = "build-price-features --prices @/p/prices.parquet --output @/m --keys --keep-unlabelled"
    with pytest.raises(FileNotFoundError):
        run(f"{build_cmd} --fuel @/absent.csv")
    run(
        f"{build_cmd} --fuel @/f/fuel_mix.csv --storage @/absent.csv --outlooks @/absent_610.csv"
    )
    assert spark.read.parquet(f"{tmp_path}/m/features.parquet").columns[4:6] == [
        "gas_mwh",
        "dow",
    ]

    write(
        "grid_610.csv",
        "date,lat,lon,t_anom",
        f"{day(5)},30,-90,1",
        f"{day(5)},31,-90,5",
    )
    write("people.csv", "lat,lon,pop", "30,-90,3", "31,-90,1")
    write("index_814.csv", "date,index", f"{day(5)},-1.5")
    run(
        "build-outlook-index --grids @/grid_610.csv --population @/people.csv --output @/o"
    )
    run(
        f"{build_cmd} --fuel @/f/fuel_mix.csv --storage @/s/storage.csv --price-fill forward "
        "--outlooks @/o/outlook_610.csv @/index_814.csv"
    )
    features_pdf = spark.read.parquet(f"{tmp_path}/m/features.parquet").toPandas()
    covariates = features_pdf[
        ["level_pct", "outlook_610_idx", "outlook_814_idx"]
    ].drop_duplicates()
    assert (
        covariates.values.tolist() == [[50, 2, -1.5]] and features_pdf.price.min() > 0
    )

    features_arg = "--features @/m/features.parquet"
    run(f"train-price-models {features_arg} --output @/m --keys --horizons 7")
    run(
        f"predict-prices {features_arg} --models @/m/models --output @/ahead --horizons 7 --model rf"
    )
    run(f"backtest-prices {features_arg} --output @/m --keys --models gbm")
    assert len(read_report(tmp_path / "m/forecast_h7_gbm.csv")) == 80 - 7
    assert len(read_report(tmp_path / "ahead/forecast_h7_rf.csv")) == 30
    assert read_report(tmp_path / "m/backtest_h7_gbm.csv").shape == (0, 5)


def test_split_read_of_large_vessel_file_matches_whole_file_read(
    spark, run, write, tmp_path
):
    events = [
        f'"V,{n % 9}",{day(n % 4)} 08:00,{"dep" if n % 5 else "arr"}\r'
        for n in range(400)
    ]
    write("in/terminal_id=1/large 1+1.csv", "\ufeffmmsi,ts,event_type\r", *events)
    write("in/terminal_id=1/small.csv", "time", str(day(9)))
    write("in/terminal_id=2/undated.csv", "imo,logged,event_type", *events)
    run("merge-vessel-files --pattern @/in/*/*.csv --output @/whole")

    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        run("merge-vessel-files --pattern @/in/*/*.csv --output @/blocks --by-line")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, expected_count in (("vessel_daily.parquet", 5), ("rejected.parquet", 1)):
        whole_file_df = spark.read.parquet(f"{tmp_path}/whole/{name}")
        split_df = spark.read.parquet(f"{tmp_path}/blocks/{name}")
        assert (
            rows(whole_file_df) == rows(split_df)
            and whole_file_df.count() == expected_count
        )


@pytest.mark.parametrize("padding", [0, 33 << 20])
def test_parses_quoted_newlines_regardless_of_file_size(
    spark, run, write, tmp_path, padding
):
    events = [
        f'{day(1)},"left\nthe berth",dep,111',
        f"{day(1)},{'x' * padding},arr,222",
    ]
    write("in/log.csv", "ts,note,event_type,mmsi", *events)
    run("merge-vessel-files --pattern @/in/*.csv --output @/out --keys")
    assert rows(spark.read.parquet(f"{tmp_path}/out/vessel_daily.parquet")) == [
        (day(1), 1, 1, 2)
    ]


def test_by_line_mode_rejects_multiline_fields(spark, run, write, tmp_path):
    write("in/log.csv", "ts,note", f'{day(1)},"left\nthe berth"', f"{day(2)},whole")
    run("merge-vessel-files --pattern @/in/*.csv --output @/out --keys --by-line")
    assert read_report(tmp_path / "out/vessel_daily.csv").date.tolist() == [str(day(2))]
    assert read_rejection_reasons(spark, tmp_path / "out") == ["unbalanced_quotes"]


def test_reports_files_without_partition_keys_in_path(spark, run, write, tmp_path):
    write("in/log.csv", "ts", "2024-01-01")
    run("merge-vessel-files --pattern @/in/*.csv --output @/out")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected.parquet")
    assert rows(rejected_df, "reason") == [("no_terminal_id",)]
    write("in/area_code=ALL/1.json", '{"data": []}')
    with pytest.raises(Exception, match="no folder page_no="):
        run("ingest-storage --pages @/in/*/*.json --output @/out")


def test_feedgas_scan_uses_latest_file(spark, run, write, tmp_path):
    os.utime(
        write("in/terminal_id=7/z.csv", "date,flow", "2024-01-01,1"), (0, 1_000_000)
    )
    write("in/terminal_id=7/a.csv", "date,flow", "2024-01-01,2")
    write("in/terminal_id=8/a.csv", "date,flow", "2024-01-01,3", "2024-01-01,3")
    run("scan-feedgas-files --pattern @/in/*/*.csv --output @/out")
    assert rows(spark.read.parquet(f"{tmp_path}/out/feedgas.parquet")) == [
        (7, day(1), "flow", 2)
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected.parquet")
    assert rows(rejected_df, "terminal_id", "reason") == [(8, "repeated_dates")]


def test_orders_files_by_subsecond_mtime_then_path(spark, run, write, tmp_path):
    for terminal in range(12):
        for name, value, mtime_offset in ("c", 1, 0.1), ("a", 2, 0.9), ("b", 3, 0.9):
            path = write(
                f"in/terminal_id={terminal}/{name}.csv",
                "date,flow",
                f"{day(1)},{value}",
            )
            os.utime(path, (0, 1_000_000 + mtime_offset))
    write("in/unsorted/plain.csv", "date,flow", f"{day(1)},9")
    run("scan-feedgas-files --pattern @/in/*/*.csv --output @/out")
    feedgas_df = spark.read.parquet(f"{tmp_path}/out/feedgas.parquet")
    assert rows(feedgas_df, "feedgas_bcf_d") == [(3,)] * 12
    assert read_rejection_reasons(spark, tmp_path / "out") == ["no_terminal_id"]


def test_unpartitioned_fallback_file_defaults_to_area_all(spark, run, write, tmp_path):
    write("in/storage.csv", "date,level_pct", f"{day(1)},61.5")
    run(
        "ingest-storage-with-fallback --fallback-pattern @/in/storage.csv --output @/out"
    )
    storage_df = spark.read.parquet(f"{tmp_path}/out/storage.parquet")
    assert rows(storage_df) == [("ALL", "fallback", day(1), 61.5)]


def test_series_stay_separate_and_option_filters_and_fills_codes(
    spark, run, write, tmp_path
):
    write("in/1.json", make_api_response(("A", 1, 1), ("B", 1, 2)))
    run("upsert-series --responses @/in/*.json --table @/table")
    stored_df = read_current(spark, f"{tmp_path}/table")
    assert rows(stored_df, "series_code", "value") == [("A", 1), ("B", 2)]

    write("in/2.json", make_api_response((None, 2, 3)))
    with pytest.raises(Exception, match="names no series"):
        run("upsert-series --responses @/in/*.json --table @/table")
    cases = {
        "": ([("A", 1), ("B", 2)], ["no_series"]),
        "--series A": ([("A", 1), ("A", 3)], []),
    }
    for option, expected in cases.items():
        run(f"ingest-series --responses @/in/*.json --output @/out {option}")
        values = rows(
            spark.read.parquet(f"{tmp_path}/out/series.parquet"), "series_code", "value"
        )
        assert (values, read_rejection_reasons(spark, tmp_path / "out")) == expected


def test_treats_non_numeric_target_as_missing_and_writes_single_csv(
    run, write, tmp_path
):
    write("flow.csv", "date,flow", f"{day(1)},1.5", f"{day(2)},W", f"{day(3)},2")
    run(
        "build-flow-features --target @/flow.csv --output @/out --keys --horizons 1 --single-file"
    )
    assert len(list((tmp_path / "out/features.csv").glob("*.csv"))) == 1
    features_pdf = read_report(tmp_path / "out/features.csv")
    assert features_pdf[["y", "target_t1"]].values.tolist() == [
        ["1.5", "1.5"],
        ["1.5", "2.0"],
    ]


def test_series_files_preserve_arbitrary_series_names(spark, run, write, tmp_path):
    names = ["date", ' a/b,"c"\né ', "x" * 300]
    write(
        "in/1.json",
        make_api_response(*[(name, n, len(name)) for name in names for n in (1, 32)]),
    )
    run("forecast-named-series --responses @/in/*.json --output @/out --single-file")
    forecast_df = spark.read.parquet(f"{tmp_path}/out/forecast.parquet")
    assert rows(forecast_df, "series", "y_hat") == sorted(
        [(name, len(name)) for name in names] * 4
    )
    (csv_path,) = (tmp_path / "out/series").glob("name=xxx*/*.csv")
    assert (
        csv_path.read_text() == f"date,{names[2]}\n2024-01-01,300.0\n2024-02-01,300.0\n"
    )


def test_filters_series_by_route_and_date_range(spark, run, odd_dir, tmp_path):
    args = (
        f"--responses {odd_dir}/series_responses.parquet --output @ --route gas/feedgas"
    )
    run(
        f"ingest-series {args} --series F --frequency daily --start 2018-03-15 --end 2018-07-01"
    )
    assert read_report(tmp_path / "series.csv").date.tolist() == [
        "2018-03-15",
        "2018-07-01",
    ]
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/rejected.parquet").groupBy("reason").count()
    )
    assert rows(reason_counts_df) == [
        ("bad_period", 3),
        ("no_records", 3),
        ("unreadable", 8),
    ]
    with pytest.raises(LookupError, match="no daily values"):
        run(f"extract-series {args} --start 2030-01-01")


def test_runs_streaming_job_from_cli(spark, run, odd_dir, tmp_path):
    run(f"follow-prices --landing {odd_dir}/hub_prices*.parquet --output @/prices")
    target_args = "--target @/prices/table --target-column price"
    run(f"build-flow-features {target_args} --keys hub_id --output @/f")
    assert spark.read.parquet(f"{tmp_path}/f/features.parquet").count() == 170 + 1 + 11


def test_runs_standard_query_by_name(spark, run, odd_dir, tmp_path):
    run(f"run-query --query walk_forward_folds --data-dir {odd_dir} --output @")
    folds_df = spark.read.parquet(f"{tmp_path}/walk_forward_folds.parquet")
    assert rows(folds_df.groupBy("terminal_id").count()) == [(1, 5), (5, 1), (6, 1)]
    with pytest.raises(LookupError, match="flow_features"):
        run(f"run-query --query load --data-dir {odd_dir} --output @")


def test_all_audits_are_written_even_for_empty_tables(run, empty_dir, tmp_path):
    run(f"audit-inputs --data-dir {empty_dir} --output @")
    assert len(list(tmp_path.glob("*.parquet"))) == 10
