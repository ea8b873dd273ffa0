"""Command-line interface."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.branch_files.snapshots import backfill_branch_files
from loanloom.catalog import REPORTS, STREAMS
from loanloom.feeds import FEEDS
from loanloom.models.default_risk import CANDIDATES, score_with_saved_model
from loanloom.months import DEFAULT_MONTHS, month_starts
from loanloom.plans.backfill import backfill
from loanloom.plans.bronze import backfill_bronze
from loanloom.plans.gold import backfill_gold
from loanloom.plans.refresh import refresh
from loanloom.plans.silver import backfill_silver
from loanloom.quality.report import snapshot_quality
from loanloom.runtime import TUNING_SETTINGS
from loanloom.sources.inputs import CsvFeeds, Deliveries, Inputs
from loanloom.sources.mart import Mart
from loanloom.streaming.runner import DeliveryStreams, await_queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session."""
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    with SparkSession.builder.appName(f"loanloom {options.command}").config(
        map=TUNING_SETTINGS
    ).getOrCreate() as spark:
        run(spark, options)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command, and save or print its result."""
    result_df = options.job(spark, options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=40)


def parse_options(argv: Sequence[str] | None = None) -> Namespace:
    """Parse and validate command-line arguments before starting a Spark session."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    options.months = month_starts(options.start, options.end)
    if not options.months:
        parser.error("--end lies before --start")
    if options.command == "backfill" and not options.deliveries:
        feeds = [feed.name for feed in FEEDS]
        required_args = {
            "all": [*feeds, "labels"],
            "bronze": feeds,
            "silver": [],
            "gold": ["labels"],
        }[options.layer]
        if missing := [
            f"--{name}" for name in required_args if not getattr(options, name)
        ]:
            parser.error(f"give either --deliveries or {', '.join(missing)}")
    return options


def _run_backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    mart = Mart(spark, options.mart)
    inputs = _build_inputs(spark, options)
    if options.layer == "bronze":
        return backfill_bronze(inputs, mart, options.months)
    if options.layer == "silver":
        return backfill_silver(mart, options.months)
    if options.layer == "gold":
        return backfill_gold(inputs.labels(), mart, options.months)
    return backfill(inputs, mart, options.months, options.run_id)


def _run_branch_files(spark: SparkSession, options: Namespace) -> DataFrame:
    return backfill_branch_files(spark, options.inbox, options.months, options.mart)


def _run_refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    return refresh(
        Deliveries(spark, options.deliveries),
        Mart(spark, options.mart),
        options.since,
        options.months,
    )


def _run_quality(spark: SparkSession, options: Namespace) -> DataFrame:
    return snapshot_quality(
        Mart(spark, options.mart), options.snapshot or options.months[0]
    )


def _run_report(spark: SparkSession, options: Namespace) -> DataFrame:
    report = REPORTS[options.name]
    all_kwargs = {
        name: getattr(options, name)
        for name in ("months", "mart_dir", "model_dir", "trained_through")
    }
    all_kwargs |= {
        "batches": [options.months],
        "settings": CANDIDATES.get(options.model),
    }
    report_kwargs = {
        name: all_kwargs[name]
        for name in inspect.signature(report).parameters
        if all_kwargs.get(name)
    }
    return report(spark, options.folder, **report_kwargs)


def _run_score(spark: SparkSession, options: Namespace) -> DataFrame:
    return score_with_saved_model(
        spark, options.mart, options.model_dir, options.months
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    streams = DeliveryStreams(
        spark,
        options.deliveries,
        files_per_batch=options.files_per_batch,
        every=options.every,
    )
    await_queries(
        STREAMS[options.name](streams, Mart(spark, options.mart), options.months)
    )


def _build_inputs(spark: SparkSession, options: Namespace) -> Inputs:
    if options.deliveries:
        return Deliveries(spark, options.deliveries)
    feed_paths = {feed.name: getattr(options, feed.name) for feed in FEEDS}
    csv_options = (
        options.infer_types,
        options.multi_line,
        options.escape,
        options.keep_malformed,
    )
    return CsvFeeds(spark, feed_paths, options.labels, *csv_options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="loanloom", description="Build, maintain and report on a lending mart."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable, summary: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--start",
            type=date.fromisoformat,
            default=DEFAULT_MONTHS[0],
            help="first month",
        )
        subparser.add_argument(
            "--end",
            type=date.fromisoformat,
            default=DEFAULT_MONTHS[-1],
            help="last month",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet, instead of printing it",
        )
        subparser.add_argument("--show", type=int, default=120, help="rows to print")
        return subparser

    backfill_cmd = add_command(
        "backfill", _run_backfill, "Build or rebuild a range of months."
    )
    backfill_cmd.add_argument("mart")
    backfill_cmd.add_argument(
        "--layer", choices=["all", "bronze", "silver", "gold"], default="all"
    )
    backfill_cmd.add_argument(
        "--run-id",
        help="a run started again with the same id skips the tables it had finished",
    )
    backfill_cmd.add_argument(
        "--deliveries",
        help="folder of Parquet deliveries, instead of CSV feeds and --labels",
    )
    for feed in FEEDS:
        backfill_cmd.add_argument(f"--{feed.name}", help="CSV file, folder or glob")
    backfill_cmd.add_argument(
        "--labels", help="Parquet file, folder or glob of the label store"
    )
    backfill_cmd.add_argument(
        "--infer-types",
        action="store_true",
        help="infer CSV types instead of using declared ones",
    )
    backfill_cmd.add_argument(
        "--multi-line",
        nargs="*",
        metavar="FEED",
        help="CSV feeds with line breaks in fields",
    )
    backfill_cmd.add_argument(
        "--keep-malformed",
        action="store_true",
        help="pad or cut CSV records instead of failing",
    )
    backfill_cmd.add_argument(
        "--escape",
        default='"',
        help="character before a quote inside a quoted CSV field",
    )

    branch_cmd = add_command(
        "branch-files",
        _run_branch_files,
        "Build bronze and silver from the branches' own CSV files.",
    )
    branch_cmd.add_argument("mart")
    branch_cmd.add_argument(
        "--inbox", required=True, help="folder of <feed>/<delivery number>.csv"
    )

    refresh_cmd = add_command(
        "refresh",
        _run_refresh,
        "Rebuild the months that new deliveries touch, and list the changes.",
    )
    refresh_cmd.add_argument("mart")
    refresh_cmd.add_argument("--deliveries", required=True)
    refresh_cmd.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="when the mart was last built",
    )

    quality_cmd = add_command(
        "quality", _run_quality, "Report on the quality of one stored snapshot."
    )
    quality_cmd.add_argument("mart")
    quality_cmd.add_argument(
        "--snapshot", type=date.fromisoformat, help="by default the first month"
    )

    report_cmd = add_command(
        "report",
        _run_report,
        "Run a report. Options that it has no use for are ignored.",
    )
    report_cmd.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_cmd.add_argument("folder", help="a built mart or a folder of deliveries")
    report_cmd.add_argument(
        "--mart-dir", help="mart in which to keep the tables that the report stores"
    )
    report_cmd.add_argument(
        "--model-dir",
        help="folder in which to save a trained model, or of the model to explain",
    )
    report_cmd.add_argument(
        "--model",
        choices=CANDIDATES,
        help="the model to train, such as the backtest's choice",
    )
    report_cmd.add_argument(
        "--trained-through",
        type=date.fromisoformat,
        help="last month that a model learns from",
    )

    score_cmd = add_command(
        "score", _run_score, "Score feature store months with a saved default model."
    )
    score_cmd.add_argument("mart")
    score_cmd.add_argument("--model-dir", required=True)

    stream_cmd = add_command(
        "stream", _run_stream, "Keep tables current as deliveries arrive."
    )
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument("mart")
    stream_cmd.add_argument("--deliveries", required=True)
    stream_cmd.add_argument(
        "--every", help="interval such as '6 hours'; by default catch up and stop"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    return parser
