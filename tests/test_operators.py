"""Tests for the DataFrame operators on inputs small enough to verify by hand."""

from dataclasses import replace
from math import inf

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linepack.operators import skew, vessels
from linepack.operators.columns import infer_value_column, resolve_alias
from linepack.operators.daily import Fill, to_daily_series, densify_and_fill, fill_gaps
from linepack.operators.features import (
    FLOW_CONFIG,
    PRICE_CONFIG,
    build_features,
    build_design_matrix,
)
from linepack.operators.rows import latest_rows, build_date_filter, split_into_batches
from linepack.operators.shocks import apply_shocks, parse_shocks
from tests.support import day, rows


def test_flow_features(table):
    readings = [(day(1), 10), (day(2), 12), (day(5), 16), (day(6), None), (day(7), 20)]
    departures_df = table("date date, departures bigint", (day(2), 2), (day(5), 1))
    config = replace(FLOW_CONFIG, horizons=(1, 2))
    features_df = build_features(
        table("date date, y double", *readings), (), [departures_df], config
    )
    columns = (
        "date",
        "y",
        "departures",
        "y_lag1",
        "y_ma7",
        "dep_7d",
        "target_t1",
        "target_t2",
    )
    assert rows(features_df, *columns) == [
        (day(1), 10, 2, None, 10, 2, 12, 12),
        (day(2), 12, 2, 10, 11, 4, 12, 12),
        (day(3), 12, 2, 12, 34 / 3, 6, 12, 16),
        (day(4), 12, 2, 12, 11.5, 8, 16, 16),
        (day(5), 16, 1, 12, 12.4, 9, 16, 20),
    ]


def test_price_features_zero_fill_non_trading_days_and_ignore_readings_before_start(
    table,
):
    prices_df = table(
        "date date, price double", *[(day(n), n) for n in range(1, 41) if 0 < n % 7 < 6]
    )
    gas_df = table(
        "date date, gas_mwh double", (day(0), 999), (day(3), 100), (day(7), 200)
    )
    columns = (
        "price",
        "gas_mwh",
        "dow",
        "is_wknd",
        "price_lag1",
        "price_lag7",
        "price_ma7",
    )
    labels = ("target_t7", "target_t30")
    actual = rows(
        build_features(prices_df, (), [gas_df], PRICE_CONFIG), "date", *columns, *labels
    )
    assert len(actual) == 10
    assert [actual[index] for index in (0, 3, 5, 7)] == [
        (day(1), 1, 100, 0, 0, None, None, 1, 8, 31),
        (day(4), 4, 100, 3, 0, 3, None, 2.5, 11, 0),
        (day(6), 0, 100, 5, 1, 5, None, 2.5, 0, 36),
        (day(8), 8, 200, 0, 0, 0, 1, 22 / 7, 15, 38),
    ]


@pytest.mark.parametrize(
    "fill, expected",
    [
        (Fill.NONE, [None, 1, None, 3, None]),
        (Fill.FORWARD, [None, 1, 1, 3, 3]),
        (Fill.BACKWARD, [1, 1, 3, 3, None]),
        (Fill.ZERO, [0, 1, 0, 3, 0]),
        (Fill.FORWARD | Fill.ZERO, [0, 1, 1, 3, 3]),
        (Fill.ANY, [1, 1, 1, 3, 3]),
    ],
)
def test_fill_strategies(table, fill, expected):
    series_df = table(
        "date date, v int", *zip(map(day, range(5)), [None, 1, None, 3, None])
    )
    assert [
        value for _, value in rows(fill_gaps(series_df, (), {"v": fill}))
    ] == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(1, 4), st.integers(1, 30)), st.none() | st.integers(0, 9)
    )
)
def test_densify_and_fill_matches_pandas_and_is_idempotent(table, readings):
    records = [(key, day(n), value) for (key, n), value in readings.items()]
    sparse_df = table("id int, date date, v double", *records)
    expected = []
    for key in sorted({key for key, _ in readings}):
        series = pd.Series(
            {n: v for (k, n), v in readings.items() if k == key}, dtype=float
        )
        filled = (
            series.reindex(range(series.index.min(), series.index.max() + 1))
            .ffill()
            .bfill()
        )
        expected += [
            (key, day(n), None if np.isnan(v) else v) for n, v in filled.items()
        ]
    dense_df = densify_and_fill(sparse_df.repartition(3), ("id",))
    assert rows(dense_df) == rows(densify_and_fill(dense_df, ("id",))) == expected


def test_to_daily_series_rejects_duplicate_dates(table):
    duplicates_df = table("date date, y double", (day(1), 1), (day(1), 1))
    with pytest.raises(Exception, match="repeated day: 2024-01-01"):
        to_daily_series(duplicates_df, ()).select("date").collect()


@pytest.mark.parametrize("name", ["Y", "month"])
def test_rejects_covariate_name_collisions(table, name):
    with pytest.raises(ValueError, match="clash"):
        build_features(
            table("date date, y double"),
            (),
            [table(f"date date, {name} int")],
            FLOW_CONFIG,
        )


def test_columns_are_resolved_by_alias_or_inferred(table):
    assert resolve_alias(["imo", "MMSI"], ["mmsi", "MMSI", "imo"]) == "MMSI"
    assert (
        infer_value_column(table("id int, date date, flow double"), ["id"], "feedgas")
        == "flow"
    )
    with pytest.raises(ValueError, match="no single stand-in"):
        infer_value_column(table("date date, a double, b double"), [], "feedgas")
    with pytest.raises(ValueError, match="takes no keys"):
        infer_value_column(table("date date, flow double"), ["id"], "feedgas")


def test_design_matrix_imputes_invalid_values_with_exact_median(table):
    raw_values = ["1", "2", "3", "4", None, "inf", "x"]
    features_df = table(
        "date date, x string, never double, `target_t+7` int",
        *[(day(n), value, inf, n) for n, value in enumerate(raw_values)],
        (day(9), "100", 1, None),
    )
    matrix = rows(build_design_matrix(features_df, (), 7), "label", "x", "never")
    assert matrix == [(n, x, None) for n, x in enumerate([1, 2, 3, 4, 2.5, 2.5, 2.5])]
    with pytest.raises(ValueError, match="target_t30"):
        build_design_matrix(features_df, (), 30)


def test_date_filter_keeps_all_rows_when_date_limit_is_exceeded(table, monkeypatch):
    dates_df = table("date date", *[(day(n),) for n in range(4)])
    subset_df = dates_df.where(col("date") < day(2))
    assert rows(dates_df.where(build_date_filter(subset_df))) == rows(subset_df)
    assert dates_df.where(build_date_filter(dates_df.limit(0))).isEmpty()
    monkeypatch.setattr("linepack.operators.rows.MAX_LISTED_DAYS", 1)
    assert rows(dates_df.where(build_date_filter(subset_df))) == rows(dates_df)


def test_latest_rows_keeps_all_rows_of_short_series(table):
    dates_df = table(
        "id int, date date", (1, day(3)), (1, day(1)), (1, day(2)), (2, day(1))
    )
    assert rows(latest_rows(dates_df, ["id"], 2)) == [
        (1, day(2)),
        (1, day(3)),
        (2, day(1)),
    ]


def test_batches_contain_each_row_exactly_once(table):
    records = [(-(2**63),), (0,), (0,), (2**63 - 1,)]
    batches = split_into_batches(table("id bigint", *records), "id", 3)
    assert [rows(batch_df) for batch_df in batches] == [
        records[:1],
        records[1:3],
        records[3:],
    ]


@pytest.mark.parametrize("broadcast_limit", [skew.MAX_BROADCAST_ROWS, 3])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_lookups_match_plain_join(
    table, monkeypatch, broadcast_limit, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    skewed_df = table(
        "key int, id int", *[(1 if n % 3 else n, n) for n in range(60)], (None, 0)
    )
    lookup_df = table(
        "key int, name string", (1, "hot"), (1, "again"), (3, "quiet"), (-1, "unused")
    )
    joined_df = skew.lookup_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))


def test_series_are_pruned_only_within_broadcast_limit(table, monkeypatch):
    events_df = table("key int", (1,), (1,), (2,), (None,))
    keys_df = table("key int", (1,), (3,))
    assert rows(skew.prune_series(events_df, keys_df, ["key"])) == [(1,), (1,)]
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    assert skew.prune_series(events_df, keys_df, ["key"]) is events_df


def test_group_stats_aggregate_across_all_salt_buckets(table):
    skewed_df = table("key int, id int", *[(1 if n % 3 else n, n) for n in range(60)])
    expected_df = skewed_df.join(skewed_df.groupBy("key").agg(F.sum("id")), "key")
    assert rows(
        skew.with_group_stats(skewed_df, ["key"], ["id"], total=(F.sum, "id"))
    ) == rows(expected_df)


def test_shocks_apply_only_to_specified_features(table, caplog):
    features_df = table("a int, b int, c int", (2, 2, None))
    shocks = parse_shocks('{"a": "3", "B": 1, "c": 1}')
    assert rows(apply_shocks(features_df, "abc", shocks)) == [(5, 2, None)]
    assert caplog.text.count("skipping the shock 'B'") == 1
    assert rows(apply_shocks(features_df, "abc", shocks, "scale")) == [(6, 2, None)]


@pytest.mark.parametrize(
    "text", ["[1]", '{"a": null}', '{"a": true}', '{"a": NaN}', "{a: 1}"]
)
def test_rejects_invalid_shocks(text):
    with pytest.raises(ValueError):
        parse_shocks(text)


def test_feed_without_event_types_or_vessel_ids_counts_only_departures(table):
    events_df = table(
        "event_time string", ("2024-01-03T23:30:00-05:00",), ("2024-01-03",), ("bad",)
    )
    counts_df = vessels.build_vessel_covariates(events_df, ())
    assert (counts_df.columns, rows(counts_df)) == (
        ["date", "departures"],
        [(day(3), 2)],
    )
