"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linepack.operators.daily import Fill
from linepack.plans import (
    backtests,
    chains,
    deliveries,
    flow_features,
    flow_models,
    fuel,
    handover,
    outlook,
    pooled,
    price_features,
    price_models,
    quality,
    scenarios,
    series,
    storage,
    vessels,
)
from linepack.session import get_session
from linepack.sources.sinks import write_table
from linepack.streaming import markets, terminals
from linepack.streaming import vessels as vessel_streams
from linepack.streaming.feeds import Feed


def run_query(spark: SparkSession, query: str, data_dir: str, output: str) -> DataFrame:
    """Run a standard query on a data directory and write the result to ``<query>.parquet``."""
    queries = discover_queries()
    if query not in queries:
        raise LookupError(
            f"there is no query {query!r}, only {', '.join(sorted(queries))}"
        )
    return write_table(queries[query](spark, data_dir), f"{output}/{query}.parquet")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in job modules that have the standard query signature, keyed by name."""
    return {
        name: function
        for module in {inspect.getmodule(job) for job in JOBS}
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.signature(function) == inspect.signature(flow_features.flow_features)
    }


JOBS = (
    series.ingest_prices,
    series.ingest_series,
    series.upsert_series,
    series.extract_series,
    storage.ingest_storage,
    storage.ingest_storage_with_fallback,
    storage.ingest_plain_fallback,
    deliveries.merge_vessel_files,
    deliveries.scan_feedgas_files,
    vessels.clean_vessel_events,
    vessels.count_vessels,
    vessels.update_vessel_counts,
    vessels.summarize_vessels,
    fuel.merge_fuel_exports,
    outlook.decode_outlook_rasters,
    outlook.build_outlook_index,
    price_features.build_price_features,
    flow_features.build_flow_features,
    flow_features.refresh_flow_features,
    price_models.train_price_models,
    price_models.predict_prices,
    price_models.backtest_prices,
    price_models.summarize_price_backtest,
    flow_models.train_flow_models,
    flow_models.predict_flows,
    flow_models.forecast_by_horizon,
    backtests.continue_backtest,
    backtests.rank_flow_models,
    pooled.evaluate_pooled,
    pooled.trace_boosting,
    scenarios.score_scenario,
    scenarios.answer_requests,
    chains.run_price_chain,
    chains.run_flow_chain,
    handover.rebuild_prices_offline,
    handover.forecast_named_series,
    quality.audit_inputs,
    vessel_streams.follow_vessel_counts,
    vessel_streams.follow_vessel_events,
    vessel_streams.follow_departure_windows,
    markets.follow_prices,
    markets.follow_fuel_mix,
    markets.follow_outlook_index,
    terminals.follow_latest_features,
    terminals.follow_requests,
    run_query,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    if "feed" in inspect.signature(job).parameters:
        options["feed"] = Feed(
            *(options.pop(field.name) for field in dataclasses.fields(Feed))
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linepack").setLevel(logging.INFO)
    job(spark or get_session(f"linepack {job.__name__}"), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="linepack", description="Daily gas forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def fill_rule(names: str) -> Fill:
    """Parse a fill strategy such as ``forward`` or ``forward+zero``."""
    try:
        return Fill(sum(Fill[name].value for name in set(names.upper().split("+"))))
    except KeyError as error:
        raise ValueError(names) from error


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        annotation = parameter.annotation
        if annotation is Feed:
            _add_options(parser, Feed)
        elif annotation is not SparkSession:
            if parameter.default is parameter.empty:
                kwargs = {"required": True}
            else:
                kwargs = {"default": parameter.default, "help": "default: %(default)s"}
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **kwargs,
                **_argument_type_kwargs(annotation),
            )


def _argument_type_kwargs(annotation: type) -> dict:
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "*", "type": typing.get_args(annotation)[0]}
    return {
        "type": {date: date.fromisoformat, Fill: fill_rule}.get(annotation, annotation)
    }
