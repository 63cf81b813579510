"""The command line: one subcommand per job, for a scheduler or an operator to start."""

import inspect
import logging
import os
import uuid
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from settlewatch.feeds import FEEDS
from settlewatch.monitoring.catalogue import BASELINE_RUNS
from settlewatch.monitoring.narrative import ChatModel
from settlewatch.plans import by_layer
from settlewatch.plans.incremental import IncrementalGold
from settlewatch.plans.monitor import Monitor
from settlewatch.plans.refresh import rebuild, refresh
from settlewatch.plans.repair import recover_late, replay_quarantined
from settlewatch.plans.scheduled import run_scheduled
from settlewatch.plans.tracking import track
from settlewatch.queries.catalogue import named_queries
from settlewatch.reports.intake import file_controls
from settlewatch.run import Run
from settlewatch.session import active_session
from settlewatch.sources import catalog
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.landing import LandingFolder
from settlewatch.sources.messages import kafka_topic, publish_messages
from settlewatch.sources.settlement_files import export_settlements, read_lines
from settlewatch.sources.warehouse import BATCH_BYTES, Warehouse
from settlewatch.streaming.latest_status import LatestStatus

# Secrets come from the environment, so that they show neither in process lists nor in job definitions.
KAFKA_USER_VARIABLE = "SETTLEWATCH_KAFKA_USER"
KAFKA_PASSWORD_VARIABLE = "SETTLEWATCH_KAFKA_PASSWORD"
MODEL_KEY_VARIABLE = "SETTLEWATCH_MODEL_KEY"

_TOPIC_HELP = "kafka://HOST:PORT[,HOST:PORT]/TOPIC, or a folder of Parquet files"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("settlewatch").setLevel(logging.INFO)
    try:
        options.command(options)
    finally:
        # Even a job that fails may have replaced a table.
        if options.database:
            catalog.publish(_warehouse(options), options.database)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. Each is named and described after the function that performs it."""
    parser = ArgumentParser(
        prog="settlewatch", description="Payment reconciliation and run monitoring."
    )
    parser.set_defaults(database=None, batch_mb=BATCH_BYTES >> 20)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None],
        *option_groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        purpose = inspect.getdoc(command)
        subcommand = subcommands.add_parser(
            command.__name__.lstrip("_"), help=purpose, description=purpose
        )
        subcommand.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subcommand)
        return subcommand

    scheduled = add(_scheduled, _job_options, _source_options)
    scheduled.add_argument(
        "--model",
        nargs=2,
        metavar=("URL", "NAME"),
        help="the chat model that words the summary",
    )
    scheduled.add_argument(
        "--ignore-zero",
        action="store_true",
        help="never report a rare event's count of 0",
    )
    add(_refresh, _job_options, _source_options)
    add(_bronze, _job_options, _source_options)
    for job in (_silver, _gold, _merge, _track, _repair, _recover, _rebuild):
        add(job, _job_options)
    add(_backfill, _writer_options)
    freeze = add(_freeze, _writer_options)
    freeze.add_argument(
        "--runs",
        type=int,
        default=BASELINE_RUNS,
        help="how many (default: %(default)s)",
    )
    add(_publish, _warehouse_option).add_argument(
        "--to", required=True, type=topic_endpoint, help=_TOPIC_HELP
    )
    add(_export, _warehouse_option).add_argument(
        "--to", required=True, help="a folder that does not exist yet"
    )
    add(_audit, _settlements_option, _output_options)
    add(_superseded, _warehouse_option)
    add(_sql, _warehouse_option, _output_options).add_argument("statement")
    query = add(_query, _output_options)
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="a recording or, for reports, a warehouse"
    )
    add(_queries)
    return parser


def topic_endpoint(address: str) -> Endpoint:
    """The Kafka topic that a ``kafka://`` address names; any other address is a folder of Parquet files."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return Endpoint.parquet(address)
    topic = parts.path.strip("/")
    if not parts.netloc or not topic:
        raise ArgumentTypeError(f"expected {_TOPIC_HELP}")
    user = os.environ.get(KAFKA_USER_VARIABLE)
    password = os.environ.get(KAFKA_PASSWORD_VARIABLE)
    if bool(user) != bool(password):
        raise ArgumentTypeError(
            f"set both {KAFKA_USER_VARIABLE} and {KAFKA_PASSWORD_VARIABLE}, or neither"
        )
    return kafka_topic(parts.netloc, topic, (user, password) if user else None)


def instant(text: str) -> datetime:
    """An ISO 8601 time, taken as UTC if it has no offset."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _scheduled(options: Namespace) -> None:
    """Update all layers, record the run's metrics and report its anomalies."""
    model = (
        ChatModel(*options.model, api_key=os.environ.get(MODEL_KEY_VARIABLE))
        if options.model
        else None
    )
    sources = options.messages, _landing(options)
    findings = run_scheduled(
        _warehouse(options),
        _create_run(options),
        *sources,
        model=model,
        ignore_zero=options.ignore_zero,
    )
    findings.show(truncate=False)


def _refresh(options: Namespace) -> None:
    """Update bronze, silver and gold without monitoring."""
    refresh(
        _warehouse(options), _create_run(options), options.messages, _landing(options)
    )


def _bronze(options: Namespace) -> None:
    """Load both sources, with files of any suffix, and record how much came in."""
    by_layer.load_bronze(
        _warehouse(options), _create_run(options), options.messages, _landing(options)
    )


def _silver(options: Namespace) -> None:
    """Validate and deduplicate new bronze rows and record the rejection rates."""
    by_layer.load_silver(_warehouse(options), _create_run(options))


def _gold(options: Namespace) -> None:
    """Reconcile by calendar days, keep the result under the run's id and record the discrepancy rate."""
    by_layer.load_gold(_warehouse(options), _create_run(options))


def _merge(options: Namespace) -> None:
    """Merge new silver rows into the incremental gold table and age its open rows."""
    IncrementalGold(_warehouse(options)).catch_up(_create_run(options))


def _track(options: Namespace) -> None:
    """Bring the live totals, statuses and confirmations up to date and raise deadline alerts."""
    track(_warehouse(options), _create_run(options))


def _repair(options: Namespace) -> None:
    """Move payments that were rejected only for letter case or padding into silver."""
    print(
        f"{replay_quarantined(_warehouse(options), _create_run(options)).count()} payment(s) recovered"
    )


def _recover(options: Namespace) -> None:
    """Move payments and settlements that were dropped as late into silver."""
    warehouse = _warehouse(options)
    run = _create_run(options)
    for feed in FEEDS:
        print(f"{recover_late(warehouse, feed, run).count()} {feed.name} recovered")


def _rebuild(options: Namespace) -> None:
    """Make all tables after bronze anew from the stored bronze rows, without reading the sources."""
    rebuild(_warehouse(options), _create_run(options))


def _backfill(options: Namespace) -> None:
    """Rebuild the metrics of every run in the run log."""
    Monitor(_warehouse(options)).backfill()


def _freeze(options: Namespace) -> None:
    """Freeze the earliest runs as the baseline now, unless there is one."""
    monitor = Monitor(_warehouse(options))
    statistics = monitor.freeze(
        monitor.metrics.read(), size=options.runs, min_runs=options.runs
    )
    if statistics.isEmpty():
        raise SystemExit(f"fewer than {options.runs} runs are recorded")
    statistics.show(vertical=True)


def _publish(options: Namespace) -> None:
    """Publish the silver payments as keyed JSON messages."""
    publish_messages(_warehouse(options).transactions_silver.read(), options.to)


def _export(options: Namespace) -> None:
    """Write the silver settlements as headered CSV files."""
    export_settlements(_warehouse(options).settlements_silver.read(), options.to)


def _audit(options: Namespace) -> None:
    """Give control totals for the files in a landing folder, and spot changed headers and resent files."""
    _write_or_show(
        file_controls(read_lines(active_session(), _landing(options))), options
    )


def _superseded(options: Namespace) -> None:
    """List the folders of replaced tables and versions, for a retention policy to expire."""
    warehouse = _warehouse(options)
    for table in (warehouse, IncrementalGold(warehouse), LatestStatus(warehouse)):
        for folder in table.superseded():
            print(folder)


def _sql(options: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables."""
    warehouse = _warehouse(options)
    catalog.register_views(warehouse)
    IncrementalGold(warehouse).read().createOrReplaceTempView("reconciled_incremental")
    LatestStatus(warehouse).read().createOrReplaceTempView("latest_status")
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _query(options: Namespace) -> None:
    """Run a named query."""
    _write_or_show(
        named_queries()[options.name](active_session(), options.data), options
    )


def _queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )


def _writer_options(parser: ArgumentParser) -> None:
    _warehouse_option(parser)
    parser.add_argument(
        "--database",
        help="afterwards, enter the tables by name in this database of the catalog",
    )


def _job_options(parser: ArgumentParser) -> None:
    _writer_options(parser)
    parser.add_argument(
        "--batch-mb",
        type=int,
        default=BATCH_BYTES >> 20,
        help="input per commit (default: 256 GB)",
    )
    parser.add_argument(
        "--run-id", help="give a failed run's id to retry it (default: a new id)"
    )
    parser.add_argument(
        "--run-date", type=instant, help="when the run counts as started (default: now)"
    )
    parser.add_argument(
        "--clock",
        type=instant,
        help="the time that limits are judged against (default: run date)",
    )


def _source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--messages", required=True, type=topic_endpoint, help=_TOPIC_HELP
    )
    _settlements_option(parser)


def _settlements_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--settlements", required=True, help="the folder where CSV files land"
    )
    parser.add_argument(
        "--skip-uploads",
        action="store_true",
        help="leave out names that begin with . or _",
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing some",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to show (default: %(default)s)",
    )


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(active_session(), options.warehouse, options.batch_mb << 20)


def _landing(options: Namespace) -> LandingFolder:
    return LandingFolder(options.settlements, options.skip_uploads)


def _create_run(options: Namespace) -> Run:
    run_date = options.run_date or datetime.now(UTC)
    run = Run(options.run_id or str(uuid.uuid4()), run_date, options.clock or run_date)
    logging.getLogger(__name__).info("starting run %s", run.run_id)
    return run


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
