"""Command-line interface for running batch jobs, streaming jobs and named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tripgrid.functions.grid import Grid
from tripgrid.jobs import (
    archiving,
    ingest,
    modelling,
    movement,
    profiling,
    retraining,
    trip_table,
)
from tripgrid.plans.catalogue import QUERIES
from tripgrid.session import build_session
from tripgrid.sources.csv_files import read_deliveries
from tripgrid.sources.feeds import read_feed
from tripgrid.sources.storage import write_table
from tripgrid.sources.tables import read_fixes_at
from tripgrid.streaming.ingest import DeliveryIngest, FixIngest
from tripgrid.streaming.job import StreamJob
from tripgrid.streaming.scoring import DestinationScores
from tripgrid.streaming.sessions import TripSessions
from tripgrid.streaming.trips import (
    GridCrossings,
    LengthDistribution,
    TripPaths,
    TripTable,
)
from tripgrid.streaming.zone_load import ZoneLoad

BATCH_JOBS = (
    ingest.validate_feed,
    ingest.load_deliveries,
    ingest.salvage_csv,
    ingest.merge_fixes,
    ingest.merge_deliveries,
    archiving.sort_fixes,
    archiving.archive_fixes,
    archiving.clip_trips,
    archiving.clip_corridors,
    movement.describe_trips,
    movement.resample_trips,
    trip_table.build_trips,
    trip_table.import_export,
    trip_table.discover_templates,
    trip_table.match_templates,
    profiling.profile_deliveries,
    profiling.profile_lengths,
    profiling.report_length_bands,
    profiling.sketch_sectors,
    modelling.prepare_examples,
    modelling.compare_models,
    modelling.sweep_prefixes,
    modelling.measure_error_floors,
    modelling.select_models,
    modelling.cross_validate,
    modelling.classify_sectors,
    modelling.shortlist_sectors,
    modelling.train_shortlists,
    modelling.shortlist_trips,
    modelling.regress_sectors,
    modelling.cluster_destinations,
    modelling.train_models,
    modelling.score_trips,
    modelling.export_models,
    retraining.start_serving,
    retraining.review_merges,
    retraining.retrain,
)
STREAM_JOBS = {
    "fixes": FixIngest,
    "trips": TripTable,
    "paths": TripPaths,
    "sessions": TripSessions,
    "crossings": GridCrossings,
    "zone-load": ZoneLoad,
    "scores": DestinationScores,
    "csv-fixes": DeliveryIngest,
    "csv-lengths": LengthDistribution,
}
_CSV_STREAM_JOBS = (DeliveryIngest, LengthDistribution)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    arguments.pop("run")(spark or build_session(), **arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripgrid", description="GPS trip analytics and destination prediction."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in BATCH_JOBS:
        _add_job_options(
            _add_command(
                commands, job.__name__.replace("_", "-"), job, job, "source", "output"
            ),
            job,
        )

    streams = commands.add_parser(
        "stream", help="Keep a table current from files arriving in a folder."
    )
    streams = streams.add_subparsers(required=True, metavar="JOB")
    for name, job in STREAM_JOBS.items():
        command = _add_command(
            streams, name, job, partial(_follow, job), "landing", "output"
        )
        command.add_argument(
            "--every",
            help="keep running with this trigger interval, such as '1 minute'",
        )
        if job is DestinationScores:
            command.add_argument(
                "--history",
                required=True,
                help="fixes of finished trips to train on at first start",
            )

    queries = commands.add_parser(
        "query", help="Run a named query over a folder of input tables."
    )
    queries = queries.add_subparsers(required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        command = _add_command(
            queries, name, query, partial(_run_query, name), "data_dir"
        )
        command.add_argument(
            "--output",
            help="write the result to this folder instead of showing its first rows",
        )
    return parser


def _add_command(
    commands: argparse._SubParsersAction,
    name: str,
    doc_source: object,
    handler: Callable,
    *path_args: str,
) -> argparse.ArgumentParser:
    description = inspect.getdoc(doc_source)
    command = commands.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    for path_arg in path_args:
        command.add_argument(path_arg)
    command.set_defaults(run=handler)
    return command


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter after the first three (session, source and output)."""
    for parameter in list(inspect.signature(job).parameters.values())[3:]:
        option = {
            "type": parameter.annotation,
            "default": parameter.default,
            "help": "default: %(default)s",
        }
        if parameter.annotation is Grid:
            option |= {
                "type": _parse_grid,
                "metavar": "LAT_MIN,LAT_MAX,LON_MIN,LON_MAX,CELLS_PER_DEGREE",
            }
        if parameter.annotation is bool:
            option = {"action": "store_true"}
        if parameter.default is parameter.empty:
            option = {"type": option["type"], "required": True}
        command.add_argument(f"--{parameter.name.replace('_', '-')}", **option)


def _parse_grid(text: str) -> Grid:
    return Grid(*map(int, text.split(",")))


def _follow(
    job_type: type[StreamJob],
    spark: SparkSession,
    landing: str,
    output: str,
    every: str | None,
    history: str = "",
) -> None:
    job = job_type(spark, output)
    if isinstance(job, DestinationScores):
        job.train_once(read_fixes_at(spark, history))
    feed = (
        read_deliveries(spark.readStream, landing)
        if job_type in _CSV_STREAM_JOBS
        else read_feed(spark, landing)
    )
    if every:
        job.start(feed, processingTime=every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(feed)


def _run_query(
    name: str, spark: SparkSession, data_dir: str, output: str | None
) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if output:
        write_table(result_df, output, name)
    else:
        result_df.show()
