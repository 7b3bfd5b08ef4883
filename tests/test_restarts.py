"""Stateful jobs give the same result regardless of batching, reruns or interruptions."""

from contextlib import contextmanager
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from linepack.plans import (
    backtests,
    chains,
    flow_features,
    series,
    series_sql,
    vessels,
    vessels_sql,
)
from linepack.plans.flow_features_sql import FILE_FEATURES, FLOW_FEATURES
from linepack.plans.outlook_sql import WEIGHTED_INDEX
from linepack.plans.scenarios_sql import REQUEST_STATUS
from linepack.sources import files
from linepack.sources.tables import load, table_path
from linepack.sources.versioned import next_version, read_current
from linepack.streaming import markets, results_sql, terminals
from linepack.streaming import vessels as vessel_streams
from linepack.streaming.feeds import Feed
from tests import brute_force, odd_tables
from tests.support import assert_same_rows, rows, run_sql


@contextmanager
def stopped_before_finishing(folder_end: str):
    """Simulate a crash after the matching folder is written but before it is marked finished."""
    mark_finished = files.mark_finished

    def mark_finished_or_fail(spark, folder, details=None):
        if folder.endswith(folder_end):
            raise InterruptedError("stopped by the test")
        mark_finished(spark, folder, details)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(files, "mark_finished", mark_finished_or_fail)
        yield


def list_data_files(folder) -> set:
    return {path.name for path in folder.rglob("part-*")}


def test_series_upserts_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    responses = load(spark, odd_dir, "series_responses")
    for predicate in (
        "response_id > 2",
        "response_id = 1",
        "response_id = 2",
        "response_id = 1",
    ):
        series.upsert_responses(responses.where(predicate), str(tmp_path))
    expected = run_sql(series_sql.CURRENT_VALUES, odd_dir)
    assert_same_rows(read_current(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("table", ["sightings", "daily", "downloads"])
def test_download_is_counted_once_after_crash_and_redelivery(
    spark, odd_dir, tmp_path, table
):
    events = load(spark, odd_dir, "vessel_events")
    store = str(tmp_path)
    vessels.merge_downloads(events.where("download_id IN (8, 2)"), store)
    with stopped_before_finishing(f"{table}/v0000000001"):
        vessels.merge_downloads(events.where("download_id < 5"), store)
    for _ in range(2):
        daily = vessels.update_vessel_counts(
            spark, table_path(odd_dir, "vessel_events"), store
        )
        assert_same_rows(daily, run_sql(vessels_sql.STORED_COUNTS, odd_dir))


@pytest.mark.parametrize(
    "job, source, sql",
    [
        (series.upsert_series, "series_responses", series_sql.CURRENT_VALUES),
        (vessels.update_vessel_counts, "vessel_events", vessels_sql.STORED_COUNTS),
        (flow_features.refresh_flow_features, None, FLOW_FEATURES),
    ],
    ids=["series", "vessel_counts", "features"],
)
def test_reloading_a_bucketed_table_is_idempotent(
    spark, odd_dir, tmp_path, job, source, sql
):
    path = table_path(odd_dir, source) if source else odd_dir
    job(spark, path, str(tmp_path), buckets=4)
    assert_same_rows(job(spark, path, str(tmp_path)), run_sql(sql, odd_dir))
    assert any(tmp_path.rglob("bucket=*"))


def test_refresh_writes_only_rows_changed_by_late_weather_revision(spark, tmp_path):
    tables = odd_tables.build_edge_case_tables()
    path = str(tmp_path / "features")
    flow_features.refresh_flow_features(spark, odd_tables.write(tmp_path, tables), path)
    revised_at = odd_tables.INGESTED_AT.replace(year=2020)
    tables["weather_daily"].append(
        (9999, date(2018, 3, 10), 77.0, 0.0, -12.0, revised_at)
    )
    data_dir = odd_tables.write(tmp_path, tables)

    for version, changed in ((1, {(1,)}), (2, set())):
        refreshed = flow_features.refresh_flow_features(
            spark, data_dir, path, revised_at.date()
        )
        assert_same_rows(refreshed, run_sql(FLOW_FEATURES, data_dir))
        assert (
            set(rows(spark.read.parquet(f"{path}/v{version:010d}"), "terminal_id"))
            == changed
        )


def test_resumed_backtest_fits_each_fold_once(spark, odd_dir, tmp_path):
    features = flow_features.store_flow_features(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    store = str(tmp_path / "folds")
    resume = partial(
        backtests.continue_backtest, spark, f"{tmp_path}/features.parquet", store
    )
    with stopped_before_finishing("v0000000001"):
        resume(passes=3)
    expected = brute_force.run_walk_forward_backtest(features, gapped=False).assign(
        model="ridge"
    )
    assert 0 < read_current(spark, store).count() < len(expected)

    result = resume(passes=1)
    assert_same_rows(result, expected[result.columns], tolerance=1e-8)
    assert (
        resume().count() == spark.read.parquet(f"{store}/v*").count() == len(expected)
    )
    assert next_version(spark, store) == 2
    with pytest.raises(ValueError, match="use a new folder"):
        resume(step=5)


def test_price_chain_reuses_finished_stages(spark, tiny_dir, tmp_path):
    run = partial(chains.run_price_chain, spark, tiny_dir, str(tmp_path))
    with stopped_before_finishing("/storage"):
        run()
    committed = list_data_files(tmp_path / "prices")
    uncommitted = list_data_files(tmp_path / "storage")
    with stopped_before_finishing("/forecasts"):
        run()
    resumed = run()
    baseline = chains.price_end_to_end(spark, tiny_dir)

    assert list_data_files(tmp_path / "prices") == committed
    assert list_data_files(tmp_path / "storage").isdisjoint(uncommitted)
    assert_same_rows(resumed.select(baseline.columns), baseline, tolerance=0)

    result = baseline.toPandas()
    quotes = run_sql(series_sql.LATEST_PRICES, tiny_dir).to_pandas()
    quotes = quotes.set_index(["series_code", "date"])
    for value_col, date_col in (("price", "date_input"), ("y_true", "target_date")):
        expected = quotes.price.reindex(
            zip(result.series_code, result[date_col]), fill_value=0
        )
        assert result[value_col].tolist() == expected.tolist()
    assert np.mean((result.y_hat - result.y_true) ** 2) < 0.5 * result.y_true.var()


def test_flow_chain_resumes_and_matches_brute_force(spark, odd_dir, tmp_path, caplog):
    for stage in ("/vessels", "/features", "/training", "/reports"):
        with stopped_before_finishing(stage):
            chains.run_flow_chain(spark, odd_dir, str(tmp_path))
    resumed = chains.run_flow_chain(spark, odd_dir, str(tmp_path))
    assert "skipping the shock 'outage_flag'" in caplog.text

    expected = []
    for group in brute_force.iter_terminal_groups(
        run_sql(FILE_FEATURES, odd_dir).to_pandas()
    ):
        model = brute_force.ReferenceRidge(group, "target_t7")
        latest = group.tail(60)
        shocked = model.predict(latest.assign(dep_7d=latest.dep_7d + 5))
        predictions = {"y_hat": model.predict(latest), "y_hat_scn": shocked}
        expected.append(brute_force.build_forecast_frame(latest, 7, **predictions))
    baseline = chains.flow_end_to_end(spark, odd_dir)
    for result in (resumed.select(baseline.columns), baseline):
        assert_same_rows(result, pd.concat(expected)[baseline.columns], tolerance=1e-8)


def assert_stream_recovers(
    spark, data_dir, tmp_path, table, follow, sql, can_stop=True
):
    """Stream two files, then two more, and compare the output with the reference SQL.

    If `can_stop` is set, inject one crash before the final run.
    """
    source = pq.read_table(table_path(data_dir, table))
    landing = tmp_path / "landing"
    landing.mkdir()
    run = partial(
        follow, spark, Feed(str(landing), files_per_batch=1), output=f"{tmp_path}/out"
    )
    for part in range(4):
        pq.write_table(source[part::4], landing / f"{part}.parquet")
        if part == 1:
            run()
    if can_stop:
        with stopped_before_finishing("table/v0000000002"):
            run()
    expected = run_sql(sql, data_dir)
    assert_same_rows(run().select(expected.column_names), expected)


@pytest.mark.parametrize(
    "table, follow, sql",
    [
        (
            "vessel_events",
            vessel_streams.follow_vessel_counts,
            vessels_sql.DAILY_COUNTS,
        ),
        (
            "vessel_events",
            vessel_streams.follow_departure_windows,
            results_sql.DEPARTURE_WINDOWS,
        ),
        ("fuel_generation", markets.follow_fuel_mix, results_sql.ZONE_ENERGY),
        (
            "terminal_flows",
            terminals.follow_latest_features,
            results_sql.LATEST_FEATURES,
        ),
    ],
    ids=["vessel_counts", "departure_windows", "fuel_mix", "latest_features"],
)
def test_stream_restarts_from_checkpoint(spark, odd_dir, tmp_path, table, follow, sql):
    assert_stream_recovers(spark, odd_dir, tmp_path, table, follow, sql)


@pytest.mark.parametrize(
    "table, follow, sql",
    [
        (
            "vessel_events",
            vessel_streams.follow_vessel_counts,
            vessels_sql.DAILY_COUNTS,
        ),
        ("hub_prices", markets.follow_prices, results_sql.CURRENT_PRICES),
    ],
    ids=["vessel_counts", "prices"],
)
def test_bucketed_stream_restarts(spark, odd_dir, tmp_path, table, follow, sql):
    assert_stream_recovers(
        spark, odd_dir, tmp_path, table, partial(follow, buckets=4), sql
    )
    assert any(tmp_path.glob("out/table/v*/bucket=*"))


def test_event_stream_deduplicates_across_runs(spark, odd_dir, tmp_path):
    follow = vessel_streams.follow_vessel_events
    sql = results_sql.DISTINCT_EVENTS
    assert_stream_recovers(
        spark, odd_dir, tmp_path, "vessel_events", follow, sql, can_stop=False
    )


def test_price_stream_restarts_and_quarantines_undated_quotes_once(
    spark, odd_dir, tmp_path
):
    follow = markets.follow_prices
    sql = results_sql.CURRENT_PRICES
    assert_stream_recovers(spark, odd_dir, tmp_path, "hub_prices", follow, sql)
    undated = spark.read.parquet(f"{tmp_path}/out/undated/*/rejected.parquet")
    assert rows(undated, "hub_id", "obs_date") == [(5, None)]


def test_outlook_stream_restarts(spark, odd_dir, tmp_path):
    population = table_path(odd_dir, "population_grid")
    follow = partial(markets.follow_outlook_index, population=population)
    assert_stream_recovers(
        spark, odd_dir, tmp_path, "outlook_grid", follow, WEIGHTED_INDEX
    )
