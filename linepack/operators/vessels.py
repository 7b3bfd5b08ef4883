"""Cleaning, terminal assignment and aggregation of vessel events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sha2,
    trim,
    trunc,
    upper,
    xxhash64,
)

from linepack.functions.events import classify_event
from linepack.functions.times import parse_day, parse_timestamp
from linepack.operators.columns import compute_once
from linepack.operators.skew import lookup_join

COUNTS = ("departures", "arrivals", "unique_vessels")

# Sketches have 2 ** 13 registers, which gives a standard error of about 1.1%.
SKETCH_BITS = 13


def filter_invalid_time_events(events_df: DataFrame) -> DataFrame:
    """Drop events with invalid timestamps, parse ``event_time``, and add ``date`` and type flags."""
    raw_time = col("event_time")
    valid_df = compute_once(events_df, "date", parse_day(raw_time)).filter(
        "date IS NOT NULL"
    )
    return with_event_classes(
        valid_df.withColumn("event_time", parse_timestamp(raw_time))
    )


def untimed_events(events_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``filter_invalid_time_events`` drops."""
    return events_df.filter(parse_day(col("event_time")).isNull())


def with_event_classes(events_df: DataFrame) -> DataFrame:
    """Add ``is_departure`` and ``is_arrival``. Without ``event_type``, all rows are departures."""
    if "event_type" not in events_df.columns:
        return events_df.withColumn("is_departure", lit(True))
    return events_df.withColumns(classify_event(col("event_type")))


def aggregate_daily_events(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count events, departures, arrivals and distinct vessels per series and day in one pass.

    Days without events have no row. Arrival and vessel counts are omitted if their source columns
    are missing. Spark runs the distinct count in two stages and includes the vessel in the first
    shuffle key, so the events of a busy terminal and day are distributed across all tasks.
    """
    agg_exprs = ["count(*) AS events", "count_if(is_departure) AS departures"]
    if "is_arrival" in events_df.columns:
        agg_exprs.append("count_if(is_arrival) AS arrivals")
    if "vessel_id" in events_df.columns:
        agg_exprs.append("count(DISTINCT vessel_id) AS unique_vessels")
    return events_df.groupBy(*keys, "date").agg(*map(expr, agg_exprs))


def build_vessel_covariates(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build daily vessel covariates from a raw event log."""
    return aggregate_daily_events(filter_invalid_time_events(events_df), keys).drop(
        "events"
    )


def find_majority_terminals(events_df: DataFrame) -> DataFrame:
    """Infer a terminal by majority vote for each destination that has unassigned events.

    ``terminal_id`` is null unless one terminal has over half of the destination's assigned events.
    """
    raw_counts_df = events_df.groupBy("destination", "terminal_id").agg(
        expr("count(*) AS events")
    )
    votes_df = (
        raw_counts_df.withColumn("place", _normalized_destination())
        .groupBy("place", "terminal_id")
        .agg(expr("sum(events) AS events"))
        .withColumn("known", expr("IF(terminal_id IS NULL, 0, events)"))
    )
    destinations_df = votes_df.groupBy("place").agg(
        expr(
            "IF(2 * max(known) > sum(known), max_by(terminal_id, known), NULL) AS terminal_id"
        ),
        expr("sum(events - known) AS unassigned_events"),
        expr("sum(known) AS known_events"),
    )
    return destinations_df.filter("unassigned_events > 0 AND place != ''")


def assign_terminals(events_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Fill missing terminal IDs using the destination mapping from ``find_majority_terminals``."""
    # Destinations can be very long. Joining on their hash keeps the lookup table narrow.
    lookup_df = mapping_df.select(sha2("place", 256).alias("digest"), "terminal_id")
    unassigned_df = events_df.filter("terminal_id IS NULL").drop("terminal_id")
    hashed_df = unassigned_df.withColumn("digest", sha2(_normalized_destination(), 256))
    assigned_df = lookup_join(
        hashed_df, lookup_df, ("digest",), ("event_time", "vessel_id"), "left"
    )
    return events_df.filter("terminal_id IS NOT NULL").unionByName(
        assigned_df.drop("digest")
    )


def _normalized_destination() -> Column:
    return upper(trim("destination"))


def build_vessel_sketches(events_df: DataFrame) -> DataFrame:
    """Build an event count and a mergeable HyperLogLog sketch of vessels per terminal and month."""
    return (
        events_df.filter("terminal_id IS NOT NULL AND vessel_id IS NOT NULL")
        .groupBy("terminal_id", trunc("date", "month").alias("month_start"))
        .agg(
            expr("count(*) AS events"),
            # Hash first because the sketch skips empty strings, which are valid vessel IDs here.
            hll_sketch_agg(xxhash64("vessel_id"), SKETCH_BITS).alias("vessels"),
        )
    )


def estimate_distinct_vessels(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct vessels per terminal and month, per terminal, per month and overall."""
    return sketches_df.cube("terminal_id", "month_start").agg(
        expr("sum(events) AS events"),
        hll_sketch_estimate(hll_union_agg("vessels")).alias("approx_vessels"),
    )
