"""Tests for value change detection, compared with a sequential scan of each key's log entries."""

from itertools import pairwise
from random import Random

import pytest

from linepack.operators.changes import detect_value_changes

LOG_SCHEMA = "name string, number bigint, reading double"


@pytest.mark.parametrize("block_bits", [0, 2, 16])
def test_changes_are_independent_of_block_size(table, block_bits):
    rng = Random(7)
    row_counts = {"busy": 150, "quiet": 6, "single": 1, None: 20}
    entries_by_key = {
        key: [
            (sequence_no, rng.choice([1.0, 1.0, 1.0, 2.0, None]))
            for sequence_no in sorted(rng.sample(range(-40, 200), row_count))
        ]
        for key, row_count in row_counts.items()
    }
    expected = [
        (key, change_no, *change)
        for key, entries in entries_by_key.items()
        for change_no, change in enumerate(
            [(prev, curr) for prev, curr in pairwise(entries) if prev[1] != curr[1]], 1
        )
    ]
    log_df = table(
        LOG_SCHEMA,
        *[(key, *entry) for key, entries in entries_by_key.items() for entry in entries]
    )
    actual = detect_value_changes(
        log_df.repartition(3), ["name"], "number", "reading", block_bits
    ).collect()
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_empty_log_has_no_changes(table):
    assert detect_value_changes(
        table(LOG_SCHEMA), ["name"], "number", "reading"
    ).isEmpty()
