"""What-if shocks: additive or multiplicative adjustments to features, matched by exact name."""

import json
import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    map_entries,
    reverse,
    struct,
    transform,
    when,
)

from linepack.functions.json_text import STRICT_JSON, is_json_object
from linepack.functions.names import quoted, string_array
from linepack.functions.numbers import parse_number
from linepack.operators.columns import compute_once

log = logging.getLogger(__name__)

MODES = {"add": "+", "scale": "*"}
DEFAULT_HORIZON = 7
DEFAULT_ROWS = 60


def parse_shocks(text: str) -> dict[str, float]:
    """Parse shocks from a JSON object, such as ``{"hdd": 5, "outage_flag": 1}``."""
    parsed = json.loads(text)
    if not isinstance(parsed, dict):
        raise ValueError(f"shocks must be a JSON object, not {text}")
    shocks = {name: float(str(amount)) for name, amount in parsed.items()}
    if not all(map(math.isfinite, shocks.values())):
        raise ValueError(f"shock amounts must be finite: {text}")
    return shocks


def apply_shocks(
    df: DataFrame,
    features: Sequence[str],
    shocks: Mapping[str, float],
    mode: str = "add",
) -> DataFrame:
    """Apply shocks to the matching feature columns, logging a warning for unknown names.

    Values are not clamped and derived features are not recomputed. For example, shocking
    ``departures`` does not change ``dep_7d``.
    """
    if mode not in MODES:
        raise ValueError(f"the shock mode must be among {list(MODES)}, not {mode!r}")
    shocked_cols = {}
    for name, amount in shocks.items():
        if name in features:
            shocked_cols[name] = expr(
                f"{quoted(name)} {MODES[mode]} double('{amount}')"
            )
        else:
            log.warning("skipping the shock %r, which names no feature", name)
    return df.withColumns(shocked_cols)


def parse_requests(
    requests_df: DataFrame, features: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Fill in defaults for analysts' scenario requests, parse their JSON and validate them.

    ``shocks`` is an array of structs holding the ``feature`` index and the shock amount ``by``.
    Duplicate names use the last amount. ``refusal`` is 'bad_shocks', 'bad_options' or null.
    """

    def parse_entry(entry: Column) -> Column:
        return struct(
            entry["key"].alias("name"), parse_number(entry["value"]).alias("amount")
        )

    json_col = col("shocks")
    names = string_array(features)
    entries = map_entries(from_json(json_col, "map<string,string>", STRICT_JSON))
    reversed_shocks = when(
        is_json_object(json_col), transform(reverse(entries), parse_entry)
    )
    defaults = {
        "horizon": DEFAULT_HORIZON,
        "last_rows": DEFAULT_ROWS,
        "shock_mode": "add",
    }

    amounts_valid = "forall(written, shock -> shock.amount IS NOT NULL)"
    options_valid = f"""horizon IN ({", ".join(map(str, horizons))}) AND last_rows > 0
                      AND array_contains({string_array(MODES)}, shock_mode)"""
    reject_reason = (
        f"IF({amounts_valid}, IF({options_valid}, NULL, 'bad_options'), 'bad_shocks')"
    )
    shocks = f"""transform(array_intersect(written.name, {names}), known -> struct(
                     int(array_position({names}, known)) - 1 AS feature,
                     written.amount[int(array_position(written.name, known)) - 1] AS by))"""
    return compute_once(
        requests_df.fillna(defaults), "written", reversed_shocks
    ).selectExpr(
        "request_id",
        "terminal_id",
        *defaults,
        f"{reject_reason} AS refusal",
        f"{shocks} AS shocks",
        f"IF({amounts_valid}, size(array_intersect(written.name, {names})), NULL) AS known_shocks",
        f"IF({amounts_valid}, size(array_except(written.name, {names})), NULL) AS unknown_shocks",
    )
