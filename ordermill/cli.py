"""The command line: one command per job. Every job writes below the workspace folder."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ordermill.ml.store import ModelStore, Run
from ordermill.operators.time_split import DEFAULT_FRACTIONS, SplitFractions
from ordermill.plans import lifecycle
from ordermill.plans.delivery import experiments
from ordermill.plans.delivery.config import DeliveryConfig
from ordermill.plans.delivery.target import publish_drift_report
from ordermill.plans.exploration.report import publish_report
from ordermill.plans.models import DELIVERY, MODELS
from ordermill.plans.orders.incremental import IncrementalOrderTable
from ordermill.plans.orders.tables import publish_base_table
from ordermill.plans.request_drift import publish_request_drift
from ordermill.plans.request_log import OUTCOME, publish_outcomes
from ordermill.session import build_session
from ordermill.sources import versions
from ordermill.sources.csv_folder import ingest_csv_folder
from ordermill.sources.folder import Folder
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.schemas import REQUEST_LOG_SCHEMA, to_ddl
from ordermill.sources.scratch import CHECKPOINT_SETTING
from ordermill.streaming.drift import start_monthly_drift
from ordermill.streaming.inbox import Inbox
from ordermill.streaming.latest_reviews import start_latest_reviews
from ordermill.streaming.monitoring import start_review_monitoring, store_predictions
from ordermill.streaming.scoring import start_scoring

CommandHandler = Callable[[Namespace, Folder], DataFrame | Folder]

_STREAM_STARTERS = {
    "latest-reviews": start_latest_reviews,
    "drift": start_monthly_drift,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print where its output lies or the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        workspace = Folder(build_session(options.master), options.workspace)
        if not workspace.spark.conf.get(CHECKPOINT_SETTING, None):
            workspace.spark.sparkContext.setCheckpointDir(
                (workspace / "checkpoints").path
            )
        result = options.job(options, workspace)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"ordermill: {error}\n")
    if isinstance(result, Folder):
        print(result.path)
    else:
        result.show(truncate=40)


def _ingest(options: Namespace, workspace: Folder) -> Folder:
    """Load a folder of CSV exports; later commands read these tables unless given --data."""
    return ingest_csv_folder(
        Folder(workspace.spark, options.csv_folder),
        workspace / "tables",
        dict(options.alias),
    )


def _order_table(options: Namespace, workspace: Folder) -> Folder:
    """Build the table with one row per order."""
    publish_base_table(_get_marketplace(options, workspace), workspace / "order_table")
    return versions.latest_version(workspace / "order_table")


def _merge_load(options: Namespace, workspace: Folder) -> DataFrame:
    """Merge the tables, as one load of new and changed rows, into the incremental order table."""
    table = IncrementalOrderTable(workspace / "incremental_orders")
    table.merge(_get_marketplace(options, workspace), options.load_id)
    return table.read().groupBy("change_kind").count()


def _explore(options: Namespace, workspace: Folder) -> Folder:
    """Write the exploratory report."""
    publish_report(
        _get_marketplace(options, workspace), workspace / "exploration", options.strict
    )
    return versions.latest_version(workspace / "exploration")


def _drift(options: Namespace, workspace: Folder) -> Folder:
    """Write the report on how delivery durations drift."""
    publish_drift_report(_get_marketplace(options, workspace), workspace / "drift")
    return versions.latest_version(workspace / "drift")


def _request_drift(options: Namespace, workspace: Folder) -> Folder:
    """Write the report on how far the logged requests lie from the train rows."""
    publish_request_drift(
        _get_marketplace(options, workspace), workspace / "request_drift"
    )
    return versions.latest_version(workspace / "request_drift")


def _prepare(options: Namespace, workspace: Folder) -> Folder:
    """Build, examine and store a model's features."""
    fractions = SplitFractions(options.train_fraction, options.val_fraction)
    return MODELS[options.model].prepare(
        _get_marketplace(options, workspace), workspace, fractions, options.exclude
    )


def _train(options: Namespace, workspace: Folder) -> Folder:
    """Train a model's candidates and save the best as a new run."""
    train = (
        MODELS[options.model].train_boosted
        if options.boosted
        else MODELS[options.model].train
    )
    return train(_get_marketplace(options, workspace), workspace, options.config).folder


def _evaluate(options: Namespace, workspace: Folder) -> DataFrame:
    """Measure a saved run on held-out rows, and store the error analysis with it."""
    return (
        MODELS[options.model]
        .evaluate(_get_marketplace(options, workspace), workspace, options.run)
        .read_table("metrics")
    )


def _promote(options: Namespace, workspace: Folder) -> Folder:
    """Put a copy of a run into service."""
    return MODELS[options.model].promote(workspace, options.run).folder


def _run_all(options: Namespace, workspace: Folder) -> DataFrame:
    """Prepare, train, evaluate and promote both models, skipping the stages that are complete."""
    return lifecycle.run_stages(
        _get_marketplace(options, workspace), workspace, options.through
    )


def _compare_treatments(options: Namespace, workspace: Folder) -> DataFrame:
    """Compare ridge runs on the raw, logged and capped delivery duration, apart from the real runs."""
    experiments.run_target_transform_experiments(
        _get_marketplace(options, workspace),
        workspace / "experiments",
        DeliveryConfig(),
    )
    return experiments.compare_runs(workspace / "experiments").orderBy(
        "run_id", ascending=False
    )


def _score_requests(options: Namespace, workspace: Folder) -> DataFrame:
    """Answer a log of requests and quarantine the invalid ones."""
    log = workspace.spark.read.schema(to_ddl(REQUEST_LOG_SCHEMA)).parquet(options.log)
    if options.look_up_history and MODELS[options.model] is not DELIVERY:
        raise ValueError("--look-up-history is for delivery requests")
    history = (
        {"history_from": _get_marketplace(options, workspace)}
        if options.look_up_history
        else {}
    )
    outcomes = MODELS[options.model].answer_requests(
        log, _get_serving_run(options, workspace), **history
    )
    return (
        publish_outcomes(outcomes, workspace / "answers" / options.model)
        .groupBy(OUTCOME)
        .count()
    )


def _score_orders(options: Namespace, workspace: Folder) -> Folder:
    """Predict the score of unreviewed orders, or the duration of open ones."""
    output = workspace / "predictions" / options.model
    MODELS[options.model].score_orders(
        _get_marketplace(options, workspace),
        _get_serving_run(options, workspace),
        output,
    )
    return versions.latest_version(output)


def _stream_requests(options: Namespace, workspace: Folder) -> Folder:
    """Answer requests as their files arrive."""
    output = workspace / "streams" / (options.name or f"{options.model}-requests")
    start_scoring(
        _get_stream_source(options, workspace),
        _get_serving_run(options, workspace),
        output,
    ).awaitTermination()
    return output


def _stream_table(options: Namespace, workspace: Folder) -> Folder:
    """Keep the latest reviews or the monthly drift figures current as files of reviews or orders arrive."""
    output = workspace / "streams" / (options.name or options.table)
    _STREAM_STARTERS[options.table](
        _get_stream_source(options, workspace), output
    ).awaitTermination()
    return output


def _monitor_reviews(options: Namespace, workspace: Folder) -> Folder:
    """Match the review model's predictions with reviews as their files arrive, and keep its monthly figures current."""
    output = workspace / "streams" / (options.name or "review-monitoring")
    store_predictions(
        _get_marketplace(options, workspace),
        _get_serving_run(options, workspace),
        output,
    )
    start_review_monitoring(
        _get_stream_source(options, workspace), output
    ).awaitTermination()
    return output


def _get_marketplace(options: Namespace, workspace: Folder) -> Marketplace:
    ingested = versions.latest_version(workspace / "tables")
    if not options.data and ingested is None:
        raise FileNotFoundError(
            f"nothing has been ingested into {workspace.path}; run ingest or pass --data"
        )
    return Marketplace(workspace.spark, options.data or ingested.path)


def _get_serving_run(options: Namespace, workspace: Folder) -> Run:
    store = ModelStore(workspace, MODELS[options.model].target)
    if options.run_folder:
        return Run.load(Folder(workspace.spark, options.run_folder), store.target)
    return store.promoted_run() or store.run()


def _get_stream_source(options: Namespace, workspace: Folder) -> Inbox:
    return Inbox(Folder(workspace.spark, options.inbox), poll_interval=options.every)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ordermill", description="Marketplace order analytics on Spark."
    )
    parser.add_argument(
        "--workspace", required=True, help="the folder that all output goes to"
    )
    parser.add_argument(
        "--data",
        help="a folder of <table>.parquet; by default the tables ingested last",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: CommandHandler, for_model: bool = False) -> ArgumentParser:
        own = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        own.set_defaults(job=job)
        if for_model:
            own.add_argument("model", choices=MODELS)
        return own

    ingest = command(_ingest)
    ingest.add_argument("csv_folder")
    ingest.add_argument(
        "--alias",
        nargs=2,
        action="append",
        default=[],
        metavar=("FILE", "TABLE"),
        help="load FILE.csv as TABLE",
    )
    command(_order_table)
    command(_merge_load).add_argument(
        "load_id", help="a name that tells this load from all others"
    )
    command(_explore).add_argument(
        "--strict", action="store_true", help="stop at review scores outside 1 to 5"
    )
    command(_drift)
    command(_request_drift)

    prepare = command(_prepare, for_model=True)
    prepare.add_argument(
        "--train-fraction", type=float, default=DEFAULT_FRACTIONS.train
    )
    prepare.add_argument("--val-fraction", type=float, default=DEFAULT_FRACTIONS.val)
    prepare.add_argument(
        "--exclude",
        nargs="+",
        default=[],
        metavar="FEATURE",
        help="features never to train on",
    )
    train = command(_train, for_model=True)
    train.add_argument(
        "--config", help="a JSON configuration instead of the prepared one"
    )
    train.add_argument(
        "--boosted",
        action="store_true",
        help="search the grid of boosted trees instead",
    )
    for job in (_evaluate, _promote):
        command(job, for_model=True).add_argument(
            "--run", help="a run id; by default the latest"
        )
    command(_run_all).add_argument(
        "--through", choices=lifecycle.STAGES, default=lifecycle.STAGES[-1]
    )
    command(_compare_treatments)

    scorers = {
        job: command(job, for_model=True)
        for job in (_score_requests, _score_orders, _stream_requests)
    }
    scorers[_monitor_reviews] = command(_monitor_reviews)
    scorers[_monitor_reviews].set_defaults(model="review")
    for scorer in scorers.values():
        scorer.add_argument(
            "--run-folder",
            help="a saved run; by default the promoted one, or else the latest",
        )
    scorers[_score_requests].add_argument(
        "log", help="Parquet with request_id, received_at and body"
    )
    scorers[_score_requests].add_argument(
        "--look-up-history",
        action="store_true",
        help="give delivery requests their seller's history from the tables",
    )
    table_stream = command(_stream_table)
    table_stream.add_argument("table", choices=_STREAM_STARTERS)
    for stream in (scorers[_stream_requests], scorers[_monitor_reviews], table_stream):
        stream.add_argument("inbox", help="the folder that Parquet files arrive in")
        stream.add_argument(
            "--every", help="keep watching at this interval, such as '1 minute'"
        )
        stream.add_argument("--name", help="the stream's folder under streams/")
    return parser
