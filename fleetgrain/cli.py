"""Command-line interface with one subcommand per job, plus one for running named queries."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from fleetgrain import plans
from fleetgrain.jobs import ingest, scoring, studies
from fleetgrain.jobs.feature_store import FeatureStore
from fleetgrain.jobs.ping_store import DailyPingStore, MergedPingStore
from fleetgrain.models.boosting import (
    BATCH_BOOSTING,
    EXPLORE_BOOSTING,
    V2_BOOSTING,
    V3_BOOSTING,
    Boosting,
)
from fleetgrain.models.tuning import TUNING_VALUES, grid
from fleetgrain.reporting import LOGGER
from fleetgrain.schema import TEST, TRAIN
from fleetgrain.session import build_session
from fleetgrain.sources import tables
from fleetgrain.sources.csv_files import read_lines
from fleetgrain.streaming import feed
from fleetgrain.streaming.base import StreamJob
from fleetgrain.streaming.csv_ingest import FileIngest
from fleetgrain.streaming.scores import DriverScores
from fleetgrain.streaming.sources import read_csv_file_stream, read_feed_stream

Arguments = argparse.Namespace

PATHS = {
    "train": "CSV file or folder of labelled pings",
    "test": "CSV file or folder of the pings to score",
    "data": "folder of Parquet ping tables",
    "feed": "Parquet file or folder of feed messages",
    "model": "folder of the stored model",
    "output": "folder for the job's results",
}
FEED_JOBS = {
    "pings": feed.KeptPings,
    "statistics": feed.DriverStatistics,
    "distance": feed.DailyDistance,
    "trips": feed.GapTrips,
    "hours": feed.HourlyActivity,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`fleetgrain.plans`, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if not info.name.endswith("_sql")
    ]
    return {
        name: query
        for module in (
            import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_boosting_config(base_config: Boosting, args: Arguments) -> Boosting:
    param_names = ("num_leaves", "max_depth", "learning_rate", "max_rounds", "patience")
    overrides = {
        name: getattr(args, name)
        for name in param_names
        if getattr(args, name) is not None
    }
    return replace(base_config.hurried() if args.hurried else base_config, **overrides)


def _get_delivery_paths(args: Arguments) -> dict[str, str]:
    paths = {
        dataset: getattr(args, dataset)
        for dataset in (TRAIN, TEST)
        if getattr(args, dataset)
    }
    if not paths:
        raise SystemExit("give --train, --test or both")
    return paths


def _score(spark: SparkSession, args: Arguments) -> None:
    print(
        scoring.score_drivers(
            spark,
            args.train,
            args.test,
            args.output,
            _build_boosting_config(BATCH_BOOSTING, args),
        )
    )


def _study(
    job: Callable[..., DataFrame],
    base_config: Boosting,
    spark: SparkSession,
    args: Arguments,
) -> None:
    job(
        spark,
        args.train,
        args.test,
        args.output,
        _build_boosting_config(base_config, args),
    ).show()


def _tune(spark: SparkSession, args: Arguments) -> None:
    candidates = grid(**{name: getattr(args, name) for name in TUNING_VALUES})
    studies.tune_and_score(
        spark, args.train, args.test, args.output, candidates, args.shortening
    ).show()


def _train(spark: SparkSession, args: Arguments) -> None:
    pings = ingest.load_pings(spark, args.train, args.test, args.model)
    scoring.train_model(pings, args.model, _build_boosting_config(BATCH_BOOSTING, args))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    ingest.delivery_to_features(
        read_lines(spark, _get_delivery_paths(args)), args.output
    )


def _score_delivery(spark: SparkSession, args: Arguments) -> None:
    scores = scoring.score_delivery(
        read_lines(spark, _get_delivery_paths(args)), args.model, args.output
    )
    scores.select("dataset", "driver_id", "missing_inputs", "pred").show()


def _segment(spark: SparkSession, args: Arguments) -> None:
    studies.segment(tables.read_pings(spark, args.data), args.output).show()


def _store_days(spark: SparkSession, args: Arguments) -> None:
    DailyPingStore(spark, args.output).load(tables.read_all_rows(spark, args.data))


def _merge(spark: SparkSession, args: Arguments) -> None:
    ping_store = MergedPingStore(spark, args.output)
    if not ping_store.exists():
        ping_store.merge(tables.read_all_rows(spark, args.data), "history")
    ping_store.merge(tables.read_messages(spark, args.feed), "feed")


def _refresh(spark: SparkSession, args: Arguments) -> None:
    feature_store = FeatureStore(args.output, tables.read_pings(spark, args.data))
    feature_store.build()
    feature_store.refresh(tables.read_messages(spark, args.feed))


def _start_and_await_stream(job: StreamJob, stream: DataFrame, args: Arguments) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(stream, **trigger).awaitTermination()


def _stream_feed(spark: SparkSession, args: Arguments) -> None:
    _start_and_await_stream(
        FEED_JOBS[args.table](spark, args.output),
        read_feed_stream(spark, args.feed, args.files_per_batch),
        args,
    )


def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    job = DriverScores(tables.read_pings(spark, args.data), args.model, args.output)
    _start_and_await_stream(
        job, read_feed_stream(spark, args.feed, args.files_per_batch), args
    )


def _stream_csv(spark: SparkSession, args: Arguments) -> None:
    stream = read_csv_file_stream(
        spark, _get_delivery_paths(args), args.files_per_batch
    )
    _start_and_await_stream(FileIngest(spark, args.output), stream, args)


def _query(spark: SparkSession, args: Arguments) -> None:
    result = get_named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    boosting, delivery, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    boosting.add_argument(
        "--hurried", action="store_true", help="boost in large steps, for a first look"
    )
    boosting.add_argument("--max-depth", type=int)
    boosting.add_argument("--num-leaves", type=int)
    boosting.add_argument("--learning-rate", type=float)
    boosting.add_argument("--max-rounds", type=int)
    boosting.add_argument(
        "--patience",
        type=int,
        help="rounds without improvement after which boosting stops",
    )
    for dataset in (TRAIN, TEST):
        delivery.add_argument(
            f"--{dataset}", help=f"{PATHS[dataset]}; headers may differ"
        )
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '10 minutes'; else stop when caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    return boosting, delivery, stream


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="fleetgrain", description="Driver features and risk scores from GPS pings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    boosting, delivery, stream = _build_parent_parsers()

    def add_command(
        name: str,
        summary: str,
        handler: Callable,
        path_options: str,
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        for path_option in path_options.split():
            subparser.add_argument(
                f"--{path_option}", required=True, help=PATHS[path_option]
            )
        subparser.set_defaults(run=handler)
        return subparser

    csv_options = "train test output"
    add_command(
        "score",
        "train, and write one CSV file that scores every test driver",
        _score,
        csv_options,
        boosting,
    )
    for name, summary, job, base_config in (
        (
            "explore",
            "fit a first small model and list labels beside predictions",
            studies.explore,
            EXPLORE_BOOSTING,
        ),
        (
            "rank-v2",
            "rank the range, distance and time features",
            studies.rank_v2_features,
            V2_BOOSTING,
        ),
        (
            "rank-v3",
            "rank the median and longest-trip features",
            studies.rank_v3_features,
            V3_BOOSTING,
        ),
    ):
        add_command(
            name, summary, partial(_study, job, base_config), csv_options, boosting
        )
    tune_parser = add_command(
        "tune",
        "search a grid of settings, refit the best and score",
        _tune,
        csv_options,
    )
    tune_parser.add_argument(
        "--shortening",
        type=float,
        default=1.0,
        help="divides rounds and multiplies rates",
    )
    for name, values in TUNING_VALUES.items():
        option = f"--{name.replace('_', '-')}"
        tune_parser.add_argument(
            option,
            type=type(values[0]),
            nargs="+",
            default=values,
            help="default: %(default)s",
        )
    add_command(
        "train", "train and store a model", _train, "train test model", boosting
    )
    add_command(
        "ingest",
        "turn a dirty CSV delivery into pings and features",
        _ingest,
        "output",
        delivery,
    )
    add_command(
        "score-delivery",
        "score a CSV delivery with a stored model",
        _score_delivery,
        "model output",
        delivery,
    )
    add_command("segment", "group drivers who drive alike", _segment, "data output")
    add_command(
        "store-days",
        "store cleaned pings by dataset and date",
        _store_days,
        "data output",
    )
    add_command(
        "merge", "merge feed messages into a ping store", _merge, "data feed output"
    )
    add_command(
        "refresh",
        "bring a feature table up to date with feed messages",
        _refresh,
        "data feed output",
    )
    feed_parser = add_command(
        "stream",
        "keep a table current from the feed",
        _stream_feed,
        "feed output",
        stream,
    )
    feed_parser.add_argument("table", choices=FEED_JOBS)
    add_command(
        "stream-scores",
        "rescore test drivers as pings arrive",
        _stream_scores,
        "data feed model output",
        stream,
    )
    add_command(
        "stream-csv",
        "ingest CSV files as they arrive",
        _stream_csv,
        "output",
        delivery,
        stream,
    )
    query_parser = add_command("query", "run a ready-made query", _query, "data")
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command, logging job reports to stderr."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    LOGGER.setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
