"""Tests for column expressions on hand-written strings. Malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, transform

from linepack.functions.csv_text import csv_cells, csv_lines
from linepack.functions.events import classify_event
from linepack.functions.json_text import is_json_object
from linepack.functions.numbers import finite, parse_number
from linepack.functions.times import (
    parse_date,
    parse_day,
    parse_period,
    parse_timestamp,
)


@pytest.fixture(scope="module")
def apply(table):
    def evaluate(column_fn, inputs, data_type="string"):
        df = table(f"value {data_type}", *[(value,) for value in inputs])
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_non_finite_numbers_become_null(apply):
    assert apply(finite, [1.5, nan, inf, -inf, None], "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_number_accepts_only_plain_decimals(apply):
    assert apply(parse_number, ["1", " -2.5e1 ", "+.5", "3."]) == [1, -25, 0.5, 3]
    invalid_inputs = ["NA", "inf", "NaN", "1,204.5", "2d", "0x1p3", "1e999", "1\n"]
    assert apply(parse_number, invalid_inputs) == [None] * len(invalid_inputs)


def test_timezone_offsets_are_dropped_without_conversion(apply):
    cases = {
        "2024-01-03T23:30:00-05:00": datetime(2024, 1, 3, 23, 30),
        " 2024-01-03 00:10Z ": datetime(2024, 1, 3, 0, 10),
        "2024-01-03T01:02:03.9999999": datetime(2024, 1, 3, 1, 2, 3, 999999),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert apply(parse_timestamp, cases) == list(cases.values())
    assert apply(parse_day, cases) == [timestamp.date() for timestamp in cases.values()]


@pytest.mark.parametrize("parse", [parse_timestamp, parse_day, parse_date])
def test_invalid_and_partial_timestamps_parse_to_null(apply, parse):
    invalid_inputs = ["2023-02-29", "0000-01-01", "2024-01-03 24:00"]
    invalid_inputs += ["2024-1-3", "2024-01", "soon", "", None]
    assert not any(apply(parse, invalid_inputs))


def test_explicit_formats_ignore_session_timezone_dst(apply):
    parsed = apply(
        lambda text: parse_timestamp(text, ["M/d/yyyy h:mm a"]), ["3/10/2024 2:30 AM"]
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30)]


def test_strict_parsing_raises_on_invalid_input_but_allows_null(apply):
    assert apply(lambda text: parse_timestamp(text, strict=True), [None]) == [None]
    with pytest.raises(Exception, match="not a date or time: soon"):
        apply(lambda text: parse_timestamp(text, strict=True), ["soon"])


def test_parse_period_returns_start_date(apply):
    periods = [
        "2018-03-05T23:00-05:00",
        "2018-03",
        "2018-Q4",
        "2018",
        "2018-Q0",
        "2018-00",
    ]
    start_dates = [
        date(2018, 3, 5),
        date(2018, 3, 1),
        date(2018, 10, 1),
        date(2018, 1, 1),
    ]
    assert apply(parse_period, periods) == [*start_dates, None, None]


def test_event_classes_are_independent(apply):
    event_types = ["departure", "PORT_ARRIVAL", "carrier departed", "Départ", None]
    flags = apply(lambda text: array(*classify_event(text).values()), event_types)
    assert flags == [
        [True, False],
        [False, True],
        [True, True],
        [False, False],
        [False, False],
    ]


def test_json_must_be_exactly_one_object(apply):
    assert all(apply(is_json_object, ["{}", ' {"a": [1, {"b": null}]}\n']))
    invalid_inputs = [
        "{} {}",
        "{},{}",
        "{}]",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
    ]
    invalid_inputs += ["null", "", None]
    assert apply(is_json_object, invalid_inputs) == [False] * len(invalid_inputs)


_CSV_ROWS = st.lists(
    st.lists(st.text('a ,"\r\né\\', max_size=5), min_size=2, max_size=4), max_size=4
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(_CSV_ROWS, min_size=20, max_size=20))
def test_csv_round_trip(apply, rows_per_file):
    csv_texts = []
    for rows in rows_per_file:
        csv.writer(buffer := io.StringIO()).writerows([["header"], *rows])
        csv_texts.append(buffer.getvalue())
    assert (
        apply(lambda text: transform(csv_lines(text), csv_cells), csv_texts)
        == rows_per_file
    )


def test_large_quoted_field_is_not_truncated(apply):
    text = 'header\na,"' + 'x"",\n' * 200_000 + '"'
    (rows,) = apply(lambda text: transform(csv_lines(text), csv_cells), [text])
    assert rows == [["a", 'x",\n' * 200_000]]
