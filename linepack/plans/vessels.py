"""Vessel event pipelines: typed events, daily counts and incremental updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linepack.functions.events import EVENT_MARKERS
from linepack.operators import vessels
from linepack.operators.rows import (
    build_date_filter,
    null_safe_semi_join,
    split_into_batches,
    union_by_name,
)
from linepack.session import new_scratch_path
from linepack.sources.sinks import materialize, quarantine, write_table
from linepack.sources.tables import TERMINAL_KEYS, load, read_raw, table_path
from linepack.sources.versioned import append, next_version, read_current, upsert

TERMINAL_DATE_KEYS = ("terminal_id", "date")
SIGHTING_KEYS = ("terminal_id", "date", "vessel_id")


def clean_vessel_events(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Parse and classify raw vessel events, quarantining rows with invalid timestamps."""
    raw_df = read_raw(spark, events, "vessel_events")
    quarantine(vessels.untimed_events(raw_df), output, "events with an invalid time")
    typed_df = vessels.filter_invalid_time_events(raw_df).select(
        "download_id", "terminal_id", "vessel_id", "event_time", "date", *EVENT_MARKERS
    )
    return write_table(typed_df, f"{output}/vessel_events.parquet")


def count_vessels(
    spark: SparkSession, events: str, output: str, keys: Sequence[str] = TERMINAL_KEYS
) -> DataFrame:
    """Aggregate raw events into daily counts of departures, arrivals and distinct vessels."""
    counts_df = vessels.build_vessel_covariates(
        read_raw(spark, events, "vessel_events"), keys
    )
    return write_table(counts_df, f"{output}/vessel_daily.parquet")


def update_vessel_counts(
    spark: SparkSession, events: str, store: str, buckets: int = 1
) -> DataFrame:
    """Incrementally update the stored daily vessel counts with unprocessed downloads."""
    merge_downloads(read_raw(spark, events, "vessel_events"), store, buckets)
    return read_current(spark, f"{store}/daily")


def summarize_vessels(
    spark: SparkSession, events: str, output: str, earlier: Sequence[str] = ()
) -> DataFrame:
    """Write mergeable sketches per terminal and month, and estimate distinct vessel counts.

    The estimates include the sketches in the output directories of ``earlier`` runs, so the events
    from those runs do not need to be read again.
    """
    valid_df = vessels.filter_invalid_time_events(
        read_raw(spark, events, "vessel_events")
    )
    sketches_df = write_table(
        vessels.build_vessel_sketches(valid_df), f"{output}/vessel_sketches.parquet"
    )
    for run_dir in earlier:
        sketches_df = sketches_df.union(
            spark.read.parquet(f"{run_dir}/vessel_sketches.parquet")
        )
    return vessels.estimate_distinct_vessels(sketches_df)


def merge_downloads(events: DataFrame, store: str, buckets: int = 1) -> None:
    """Merge complete downloads into ``store/daily``, reading only the affected dates.

    ``store/sightings`` tracks the vessels already counted for each day. ``store/downloads`` tracks
    processed downloads and is written last to commit the load. Until then, a retry starts from
    the previous table versions and overwrites any partial output from the interrupted run.
    """
    spark = events.sparkSession
    version = next_version(spark, f"{store}/downloads")
    processed_df, sightings_df, daily_df = (
        read_current(spark, f"{store}/{table}", before=version)
        for table in ("downloads", "sightings", "daily")
    )
    if processed_df is not None:
        events = events.join(processed_df, "download_id", "left_anti")
        date_filter = build_date_filter(vessels.filter_invalid_time_events(events))
        sightings_df = sightings_df.filter(date_filter)
        daily_df = daily_df.filter(date_filter)
    deltas_df = _compute_count_deltas(events, sightings_df).sortWithinPartitions("date")
    counts_df = append(deltas_df, f"{store}/sightings", version).drop("vessel_id")
    if daily_df is not None:
        counts_df = counts_df.unionByName(
            null_safe_semi_join(daily_df, counts_df, TERMINAL_DATE_KEYS)
        )
    sum_exprs = [expr(f"sum({column}) AS {column}") for column in vessels.COUNTS]
    totals_df = counts_df.groupBy(*TERMINAL_DATE_KEYS).agg(
        *sum_exprs, expr("max(last_download_id) AS last_download_id")
    )
    sorted_df = totals_df.sortWithinPartitions("date")
    upsert(
        sorted_df,
        f"{store}/daily",
        TERMINAL_DATE_KEYS,
        version=version,
        buckets=buckets,
    )
    append(events.select("download_id").distinct(), f"{store}/downloads", version)


def _compute_count_deltas(
    events: DataFrame, prior_sightings_df: DataFrame | None
) -> DataFrame:
    """Compute the count increments from new events per terminal, date and vessel.

    Sightings already in ``prior_sightings_df`` do not increase ``unique_vessels``.
    """
    sightings_df = vessels.filter_invalid_time_events(events)
    if prior_sightings_df is not None:
        sightings_df = union_by_name(
            [sightings_df, prior_sightings_df.select(*SIGHTING_KEYS)]
        )
    is_first_seen = "vessel_id IS NOT NULL AND count(download_id) = count(*)"
    deltas_df = sightings_df.groupBy(*SIGHTING_KEYS).agg(
        expr("count_if(is_departure) AS departures"),
        expr("count_if(is_arrival) AS arrivals"),
        expr(f"bigint({is_first_seen}) AS unique_vessels"),
        expr("max(download_id) AS last_download_id"),
    )
    return deltas_df.filter("last_download_id IS NOT NULL")


def vessel_events_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with a valid timestamp, typed and classified."""
    events_path = table_path(data_dir, "vessel_events")
    return clean_vessel_events(
        spark, events_path, new_scratch_path(spark, "vessel_events")
    )


def vessel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily vessel counts per terminal, treating a null terminal as its own group."""
    events_path = table_path(data_dir, "vessel_events")
    return count_vessels(spark, events_path, new_scratch_path(spark, "vessel_daily"))


def vessel_daily_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national daily vessel counts, deduplicating vessels across terminals."""
    return vessels.aggregate_daily_events(
        vessels.filter_invalid_time_events(load(spark, data_dir, "vessel_events")), ()
    )


def vessel_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored daily vessel counts from all downloads in three batches."""
    store = new_scratch_path(spark, "vessel_store")
    for batch_df in split_into_batches(
        load(spark, data_dir, "vessel_events"), "download_id", 3
    ):
        merge_downloads(batch_df, store)
    return read_current(spark, f"{store}/daily")


def terminal_from_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely terminal for each destination that has events without a terminal."""
    return vessels.find_majority_terminals(load(spark, data_dir, "vessel_events"))


def vessel_daily_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily vessel counts per terminal, inferring missing terminals from destinations."""
    terminal_lookup_df = materialize(
        terminal_from_destination(spark, data_dir), "places"
    )
    events_df = vessels.assign_terminals(
        load(spark, data_dir, "vessel_events"), terminal_lookup_df
    )
    return vessels.build_vessel_covariates(events_df, TERMINAL_KEYS)


def approx_unique_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessel counts per terminal and month, with all subtotals."""
    events_path = table_path(data_dir, "vessel_events")
    return summarize_vessels(
        spark, events_path, new_scratch_path(spark, "vessel_sketches")
    )
