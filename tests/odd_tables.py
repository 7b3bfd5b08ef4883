"""Small raw tables of edge-case rows. All data, including the malformed text, is synthetic."""

import json
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from linepack.sources.tables import SCHEMAS, table_path

LAST_DAY = date(2019, 4, 30)
INGESTED_AT = datetime(2019, 3, 1, 12)
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow(schema: str, rows) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name.strip("`"): pa.array(
                [row[index] for row in rows], ARROW_TYPES[data_type]
            )
            for index, (name, data_type) in enumerate(fields)
        }
    )


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the raw tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(schema, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    # Boundary series lengths: zero or one feature row, zero or one fold, and a skipped last fold.
    flows = _make_reading_log(
        rng, {1: 430, 2: 30, 3: 31, 4: 396, 5: 397, 6: 403, 7: 1, 8: 40}, 2
    )
    flows += [
        (9, LAST_DAY - timedelta(days_ago), None, nan, INGESTED_AT)
        for days_ago in (0, 50)
    ]
    flows += [(10, None, 1.0, 1.0, INGESTED_AT)]
    outages = _make_reading_log(rng, {1: 460, 4: 100, 77: 5}, 1, share=0.1)
    prices = _make_reading_log(rng, {1: 200, 2: 31, 3: 2}, 1)
    prices += [
        (4, LAST_DAY - timedelta(days_ago), inf, INGESTED_AT) for days_ago in (0, 40)
    ]
    return {
        "terminal_flows": _add_row_numbers(flows),
        "terminal_outages": _add_row_numbers(
            [
                (key, day, [0, 1, None][index % 3], percent, "点検", ingested_at)
                for index, (key, day, percent, ingested_at) in enumerate(outages)
            ]
        ),
        "hub_prices": _add_row_numbers([*prices, (5, None, 2.0, INGESTED_AT)]),
        "weather_daily": _add_row_numbers(
            [row[1:] for row in _make_reading_log(rng, {0: 420}, 3)]
        ),
        "vessel_events": _make_vessel_events(rng),
        "fuel_generation": _make_generation_rows(),
        "outlook_grid": _make_outlook_rows(),
        "population_grid": [
            (30.0, -90.0, 10.0),
            (30.0, -90.0, 10.0),
            (30.0, -90.0, -5.0),
            (-0.0, 0.0, 3.0),
            (31.0, -90.0, nan),
            (32.0, -90.0, 0.0),
            (80.0, 80.0, 99.0),
        ],
        "series_responses": _add_row_numbers(
            [(*row, INGESTED_AT) for row in _make_api_responses()]
        ),
        "storage_pages": _add_row_numbers(
            [(*row, INGESTED_AT) for row in _make_api_pages()]
        ),
        "csv_drops": _add_row_numbers(
            [(*row[:3], "drop.csv", row[3], INGESTED_AT) for row in _make_file_drops()]
        ),
        "scenario_requests": _add_row_numbers(
            [(*row, INGESTED_AT) for row in _make_scenario_requests()]
        ),
    }


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    """Prepend 1-based row numbers in input order, then reverse the rows."""
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)][::-1]


def _make_reading_log(
    rng, days_by_key: dict[int, int], num_measures: int, share: float = 0.85
) -> list[tuple]:
    """Generate readings with gaps, revisions, late arrivals and non-finite values."""
    rows = []
    for key, num_days in days_by_key.items():
        for days_ago in range(num_days):
            if days_ago in (0, num_days - 1) or rng.random() < share:
                day = LAST_DAY - timedelta(days_ago)
                for _ in range(rng.choice([1, 2, 3], p=[0.9, 0.07, 0.03])):
                    base_values = (
                        5 + 2 * np.sin(days_ago / 15) + rng.normal(0, 0.2, num_measures)
                    ).round(3)
                    edge_value = [None, nan, inf, -inf, -1.5, 0.0][rng.integers(6)]
                    values = [
                        edge_value if rng.random() < 0.06 else value
                        for value in base_values
                    ]
                    delay = timedelta(days=int(rng.choice([-1, 0, 1, 1, 1, 45])))
                    rows.append(
                        (key, day, *values, datetime.combine(day + delay, time(23, 30)))
                    )
    return rows


def _make_vessel_events(rng) -> list[tuple]:
    timestamps = [
        f"{LAST_DAY - timedelta(int(n))} 08:00:00" for n in rng.integers(450, size=900)
    ]
    timestamps += 6 * [
        "2019-01-03T23:30:00-05:00",
        " 2019-01-03 23:30 ",
        "2019-01-03T00:10:00.1234567891Z",
        "2019-03-10 02:30:00",
        "2019-01-03",
        "1970-01-01 00:00:00",
        "1969-12-30 10:00:00",
        "2018-02-30 10:15:00",
        "2019-01-03 24:00:00",
        "2019-01-03 10:00:60",
        "2019-01-03T10",
        "2019-01-03Z",
        "2019-01-03\n",
        "2019-1-3",
        "2019",
        "",
        None,
    ]
    choices = (
        [1, 1, 1, 4, 8, 55, None],
        ["V1", "v1", "V2", "V3", "", None],
        ["DEPARTURE", " dep ", "arr", "carrier departed", "Départ", "MOORED", "", None],
    )
    rows = []
    for timestamp in timestamps:
        terminal, vessel, event_type = (
            options[rng.integers(len(options))] for options in choices
        )
        locations = [
            f" baía {terminal or 1}",
            f"BAÍA {terminal or 4}",
            "FOR ORDERS",
            " ",
            None,
        ]
        download_id = int(rng.integers(1, 9))
        ingested_at = INGESTED_AT + timedelta(weeks=download_id)
        rows.append(
            (
                download_id,
                timestamp,
                terminal,
                vessel,
                event_type,
                locations[rng.integers(5)],
                ingested_at,
            )
        )
    tied_rows = [
        (1, None, terminal, None, None, "tie", INGESTED_AT) for terminal in (1, 4, None)
    ]
    return [
        *rows,
        *rows[:40],
        *tied_rows,
        (1, None, None, None, None, "nowhere", INGESTED_AT),
    ]


def _make_generation_rows() -> list[tuple]:
    noon = datetime(2019, 3, 10, 12)
    full_day_rows = [(1, noon.replace(hour=hour), "Wind", 5.0) for hour in range(24)]
    return [
        *full_day_rows,
        *full_day_rows[:3],
        (2, noon, " GAS ", 7.0),
        (2, noon, "gas", 7.0),
        (2, noon.replace(minute=30), "gas", 1.0),
        (2, noon, "Other Gas", 100.0),
        (2, noon, "Solar", -0.0),
        (2, noon, "Solar", 0.0),
        (2, noon, None, 1.0),
        (2, None, "Wind", 1.0),
        (3, noon - timedelta(30), "solar", -2.0),
        (3, noon - timedelta(31), "wind", nan),
        (3, datetime(2016, 12, 31, 23), "wind", 9.0),
        (3, datetime(2025, 12, 1, 23), "wind", 9.0),
        (3, datetime(2025, 12, 2), "wind", 9.0),
    ]


def _make_outlook_rows() -> list[tuple]:
    issue_date = date(2019, 2, 1)
    return [
        *3 * [("610", issue_date, 30.0, -90.0, 2.0)],
        ("610", issue_date, 30.0, -90.0, 4.0),
        ("610", issue_date, 0.0, 0.0, 0.0),
        ("610", issue_date, -0.0, 0.0, -0.0),
        ("610", issue_date, 31.0, -90.0, 9.0),
        ("814", issue_date, 32.0, -90.0, 1.0),
        ("814", issue_date + timedelta(9), 30.0, -90.0, -3.0),
        ("814", issue_date + timedelta(10), 30.0, -90.0, inf),
        ("814", None, 30.0, -90.0, 1.0),
        ("999", issue_date, 30.0, -90.0, 1.0),
    ]


def _make_api_responses() -> list[tuple]:
    def make_body(*records) -> str:
        data = [
            dict(zip(("period", "value"), r)) if isinstance(r, tuple) else r
            for r in records
        ]
        return json.dumps({"response": {"data": data}}, indent=1)

    valid_body = make_body(
        ("2018-01-01", 1),
        ("2018-01-02", "2.5"),
        ("2018-01-02", " 3e0 "),
        ("2016-12-31", 4),
    )
    bodies = [
        valid_body,
        make_body(
            ("2018-01-01", "1.0"),
            ("2018-01-02", None),
            ("2018-03-15", -1),
            ("2019-01-01", 0),
        ),
        make_body(
            ("2018-01-02", "NA"), ("2018-01-03T23:00:00-05:00", "2d"), ("2018-01-04",)
        ),
        make_body(
            ("2018-01-01", "1,204.5"), ("2018-01-02", 8), ("2018-01-05", "1e999")
        ),
        make_body(("2018-02", 1), ("2018-Q3", 2), ("2018", 3), (2017, True)),
        make_body(("2018-01-06", 5), ("2018-02-30", 6)),
        make_body(("2018-Q5", 1), ("2018-13", 1), (None, 1)),
        make_body(7, ("2018-01-07", 5), None, [1]),
        make_body(),
        valid_body[:-2],
        valid_body + " trailing",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        '{"response": {"data": {"period": "2018"}}}',
        '{"response": "busy"}',
        "<html></html>",
        "null",
        "",
        None,
    ]
    series_keys = [
        ("gas/prices", 'P,"1"', "daily"),
        ("gas/feedgas", "F", "daily"),
        ("gas/prices", "", "Daily"),
    ]
    return [(*key, body) for key in series_keys for body in bodies]


def _make_api_pages() -> list[tuple]:
    def make_page(last_page, *records) -> str:
        return json.dumps({"last_page": last_page, "data": records})

    gas_day = "2019-03-01"
    return [
        ("ALL", 1, "cut off {"),
        (
            "ALL",
            1,
            make_page(
                "3",
                {"gasDay": gas_day, "full": 0.5},
                {"gasDay": gas_day, "full": "0.7"},
            ),
        ),
        (
            "ALL",
            2,
            make_page(9, {"gasDay": "2019-03-05T06:00:00+01:00", "full": 1.5}, None, 4),
        ),
        (
            "ALL",
            3,
            make_page(
                9, {"date": "2019-03-09", "full": 0.1}, {"gasDay": gas_day, "level": 9}
            ),
        ),
        ("ALL", 4, make_page(9, {"gasDay": gas_day, "full": 80})),
        ("ALL", 0, make_page(9, {"gasDayStart": gas_day})),
        (
            "percent",
            1,
            make_page(
                None, {"day": gas_day, "full": 0.5}, {"day": "total", "full": 80}
            ),
        ),
        ("null full", 1, make_page(0, {"time": gas_day, "full": None, "level": 3})),
        ("level", 1, make_page(2.5, {"period": gas_day, "level": 0.5, "Full": 1})),
        (
            "ratio",
            1,
            make_page(
                4, {"date": gas_day, "gasInStorage": 25, "workingGasVolume": "200"}
            ),
        ),
        (
            "ratio",
            2,
            make_page(4, {"date": gas_day, "gasInStorage": 5, "workingGasVolume": 0}),
        ),
        ("ratio", 3, make_page(4)),
        ("no date", 1, make_page(1, {"GasDay": gas_day, "full": 1})),
        ("no measure", 1, make_page(1, {"date": gas_day, "gasInStorage": 1})),
        ("no first", 2, make_page(2, {"date": gas_day, "full": 50})),
        ("error", 1, '{"last_page": 2, "data": "none"}'),
        ("error", 2, None),
    ]


def _make_file_drops() -> list[tuple]:
    vessel_files = [
        (
            1,
            "﻿timestamp,event_type,mmsi\r\n"
            '2019-01-01 08:00,"dep, ""late""",1\r\n\r\nbad,dep,2',
        ),
        (1, "MMSI,time,ts\n555,2019-01-03T23:30:00-05:00,2000-01-01\n556\n  \n"),
        (1, "logged,vessel_id\n2019-01-01,9\n"),
        (
            1,
            "event_type,DateTime,mmsi\n"
            '"two\nlines arr",2019-01-01,1,surplus\n5" dep,2019-01-02,\n',
        ),
        (2, "Timestamp\n2019-01-01\n2019-01-01\n"),
        (3, "ts,IMO\n2019-01-01, a\n2019-01-01,a\n"),
        (3, "ts,event_type\n"),
        (None, "ts\n2019-01-01\n"),
        (4, ""),
    ]
    first_day = date(2019, 1, 1)
    history = "".join(
        f"{first_day + timedelta(n)},{3 + n % 5 / 4}\n" for n in range(0, 110, 2)
    )
    feedgas_files = [
        (1, f"date,feedgas_bcf_d\n{history}"),
        (2, f"date,flow\n{history}2019-04-29,NA\n"),
        (
            3,
            'note,feedgas_bcf_d,date\nx,"1,204.5",2019-01-01T23:00Z\n, 2e-1 ,2019-01-02\n',
        ),
        (4, "date,feedgas_bcf_d\n2019-01-01,1\n"),
        (4, "date,feedgas_bcf_d\n2019-01-01,1\n2019-01-01 10:00,2\n"),
        (5, "date,a,b\n2019-01-01,1,2\n"),
        (6, "Date,feedgas_bcf_d\n2019-01-01,1\n"),
        (7, "value,date\n1\n2,2019-01-02\n"),
        (8, "date,feedgas_bcf_d\n"),
        (9, "date,,date\n2019-01-01,4,2000-01-01\n"),
        (None, "date,feedgas_bcf_d\n2019-01-01,1\n"),
    ]
    storage_files = [
        ("ALL", "date,level_pct\n2019-01-01,1\n"),
        ("manual", "date,level_pct\n2019-01-01,1\n"),
        (
            "manual",
            "level_pct,date,by\n0.5,2019-01-01,x\n0.5,2019-01-01,x\nW,soon\n,\n",
        ),
        ("lacking", "date,pct\n2019-01-01,1\n"),
        (None, "date,level_pct\n2019-01-01,1\n"),
    ]
    return [
        *[("vessel", terminal, None, text) for terminal, text in vessel_files],
        *[("feedgas", terminal, None, text) for terminal, text in feedgas_files],
        *[("storage", None, area, text) for area, text in storage_files],
        ("Vessel", 1, None, "ts\n2019-01-01\n"),
    ]


def _make_scenario_requests() -> list[tuple]:
    shock_payloads = [
        "{}",
        '{"hdd": 5, "HDD": 1, "target_t7": 9}',
        '{"dep_7d": 1, "dep_7d": "-2.5e0", "y_lag14": 3}',
        '{"hdd": "cold"}',
        '{"hdd": null}',
        '{"hdd": true}',
        '{"hdd": [1]}',
        '{"hdd": 1} x',
        "{'hdd': 1}",
        "[1, 2]",
        "",
        None,
    ]
    request_params = [
        (1, None, None, None),
        (1, 30, 1000, "scale"),
        (8, 7, 3, "scale"),
        (3, 30, None, "add"),
        (2, 7, 5, "add"),
        (99, 7, 5, "add"),
        (1, 14, 5, "add"),
        (1, 7, 0, "add"),
        (1, 7, 5, "Add"),
    ]
    return [
        (*params, payload) for params in request_params for payload in shock_payloads
    ]
