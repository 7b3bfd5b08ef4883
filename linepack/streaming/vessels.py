"""Streaming jobs for vessel events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, date_add, expr

from linepack.operators.skew import distinct_rows
from linepack.operators.vessels import filter_invalid_time_events
from linepack.plans.vessels import SIGHTING_KEYS, TERMINAL_DATE_KEYS
from linepack.session import new_scratch_path
from linepack.streaming.feeds import Feed, replay

EVENT_KEY_COLUMNS = ("terminal_id", "vessel_id", "event_time", "event_type")
WINDOW_DAYS = (7, 14)


def follow_vessel_counts(
    spark: SparkSession, feed: Feed, output: str, buckets: int = 1
) -> DataFrame:
    """Incrementally update daily departure, arrival and distinct vessel counts per terminal.

    Structured Streaming does not support distinct aggregations, so sightings are deduplicated per
    vessel and day before counting. This avoids holding an unbounded set in a state row. Only the
    deduplication is stateful: per-batch counts are accumulated in the output table.
    """
    events = filter_invalid_time_events(feed.read(spark, "vessel_events"))
    distinct_sightings = distinct_rows(events.select(*SIGHTING_KEYS))
    event_flags = events.select(*TERMINAL_DATE_KEYS, "is_departure", "is_arrival")
    combined = event_flags.unionByName(distinct_sightings, allowMissingColumns=True)
    aggregations = {
        "departures": count_if("is_departure"),
        "arrivals": count_if("is_arrival"),
        "unique_vessels": count("vessel_id"),
    }
    return feed.keep_current(
        combined, output, TERMINAL_DATE_KEYS, buckets, aggregations
    )


def follow_vessel_events(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Deduplicate vessel events from overlapping downloads and write them to Parquet."""
    events = distinct_rows(
        filter_invalid_time_events(feed.read(spark, "vessel_events")).select(
            *EVENT_KEY_COLUMNS
        )
    )
    table_path = f"{output}/vessel_events.parquet"
    feed.run(
        spark, events.writeStream.format("parquet").option("path", table_path), output
    )
    return spark.read.schema(events.schema).parquet(table_path)


def follow_departure_windows(
    spark: SparkSession, feed: Feed, output: str, buckets: int = 1
) -> DataFrame:
    """Incrementally update sliding 7- and 14-day departure counts for each day with a departure.

    A native sliding window would update 14 state rows per event. Instead, each state row holds
    the daily counts for one 14-day period and the preceding period. An event updates only two
    rows, and each row is sufficient to compute every window that ends in its period.
    """
    period_days = max(WINDOW_DAYS)
    departures = (
        filter_invalid_time_events(feed.read(spark, "vessel_events"))
        .filter("terminal_id IS NOT NULL AND is_departure")
        .selectExpr(
            "terminal_id", "date", f"pmod(unix_date(date), {period_days}) AS place"
        )
        .selectExpr(
            "terminal_id",
            "date",
            f"explode(array(place, place + {period_days})) AS place",
        )
    )
    daily_counts_sql = ", ".join(
        f"count_if(place = {offset})" for offset in range(2 * period_days)
    )
    period_counts = departures.groupBy(
        "terminal_id", expr("date - place AS first_day")
    ).agg(expr(f"array({daily_counts_sql}) AS counts"))
    window_sum_exprs = [
        " + ".join(f"counts[place - {lag}]" for lag in range(days)) + f" AS dep_{days}d"
        for days in WINDOW_DAYS
    ]
    windows = (
        period_counts.selectExpr(
            "*", f"explode(sequence({period_days}, {2 * period_days - 1})) AS place"
        )
        .withColumn("date", date_add("first_day", "place"))
        .selectExpr(
            *TERMINAL_DATE_KEYS, "counts[place] AS departures", *window_sum_exprs
        )
        .filter("departures > 0")
    )
    return feed.keep_current(windows, output, TERMINAL_DATE_KEYS, buckets)


def stream_vessel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full event log and return the daily vessel counts."""
    feed = replay(spark, data_dir, "vessel_events")
    return follow_vessel_counts(spark, feed, new_scratch_path(spark, "vessel_counts"))


def stream_vessel_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full event log and return the deduplicated events."""
    feed = replay(spark, data_dir, "vessel_events")
    return follow_vessel_events(spark, feed, new_scratch_path(spark, "vessel_events"))


def stream_departure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full event log and return the sliding-window departure counts."""
    feed = replay(spark, data_dir, "vessel_events")
    return follow_departure_windows(
        spark, feed, new_scratch_path(spark, "departure_windows")
    )
