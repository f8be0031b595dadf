"""Load, model, test and monitor booking data on Spark.

Every command can be run again after a failure. The exit status is 0 on success, 1 if an input or
table is missing, 2 if the job failed, and 3 if it ran but found failing tests or stale data.
"""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookmart.jobs import build, elt, fetch, load, predict, watermarks
from bookmart.jobs.alert import post_payload, write_alert
from bookmart.jobs.catch_up import run_catch_up
from bookmart.jobs.data_tests import Outcome, all_passed, run_data_tests
from bookmart.jobs.export import export_csv
from bookmart.jobs.generate import Sizes, generate_delivery
from bookmart.jobs.repair import repair_keys
from bookmart.jobs.snapshot import snapshot_workers
from bookmart.plans import alerts, quality
from bookmart.plans.registry import BUILDABLE_MODELS, MODELS, REPORTS
from bookmart.plans.weather import archive_requests
from bookmart.queries.catalog import all_queries
from bookmart.schemas import BOOKING_CHANGES, RAW_TABLES, SERVICE_CITIES
from bookmart.scratch import materialize
from bookmart.session import build_session
from bookmart.sources import synthetic
from bookmart.sources.files import literal_path
from bookmart.sources.warehouse import MissingTableError, Warehouse
from bookmart.streaming import ingest, live, monitors
from bookmart.streaming.feeds import BYTES_PER_MICRO_BATCH, Feed, await_stream

# The address of a webhook is a secret, so it does not go on the command line.
WEBHOOK_ENV_VAR = "BOOKMART_WEBHOOK_URL"

STREAMS = {
    "csv-landing": ingest.land_bookings,
    "bookings": ingest.upsert_bookings,
    "weather": ingest.keep_latest_weather,
    "worker-history": ingest.keep_worker_history,
    "daily-metrics": live.keep_daily_metrics,
    "anomaly-alerts": live.keep_anomaly_alerts,
    "assignment-breaches": live.keep_assignment_breaches,
    "hourly-activity": monitors.count_hourly_activity,
    "feed-tests": monitors.count_feed_failures,
}

log = logging.getLogger(__name__)


class Exit(IntEnum):
    OK = 0
    MISSING_INPUT = 1
    FAILED = 2
    BAD_DATA = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bookmart").setLevel(logging.INFO)
    try:
        warehouse = Warehouse(spark or build_session(args.master), args.warehouse)
        return args.command(warehouse, args) or Exit.OK
    except Exception as error:
        cause = error.__cause__ if isinstance(error, elt.StepError) else error
        if isinstance(
            cause, (FileNotFoundError, load.NoWeatherError, MissingTableError)
        ):
            log.error("%s", error)
            return Exit.MISSING_INPUT
        log.exception("The job failed")
        return Exit.FAILED


def _generate(warehouse: Warehouse, args: Namespace) -> None:
    """Write a delivery of invented customers, workers, bookings and weather."""
    sizes = Sizes(args.customers, args.workers, args.bookings)
    generate_delivery(warehouse.spark, args.delivery, args.now, sizes, args.seed)


def _fetch_weather(warehouse: Warehouse, args: Namespace) -> None:
    """Call the weather archive for each served city, and add the answers to a delivery."""
    cities = warehouse.spark.read.csv(
        args.cities, SERVICE_CITIES, header=True, mode="FAILFAST"
    )
    stored = warehouse.read("raw_weather") if args.only_gaps else None
    requests = archive_requests(cities, args.now.date(), stored)
    folder = load.weather_path(args.delivery)
    fetch.fetch_weather(requests, args.url, folder, args.now, args.connections)


def _run(warehouse: Warehouse, args: Namespace) -> Exit:
    """Load a delivery, record worker history, build the models and test them."""
    result = elt.run_elt(warehouse, args.delivery, args.retry_seconds, args.multi_line)
    _print_load_reports(result.loads)
    return _print_test_results(result.tests)


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Load a backlog of booking changes, update the marts, and write each missed run's alert."""
    changes = warehouse.spark.read.schema(BOOKING_CHANGES).parquet(
        literal_path(args.changes)
    )
    outbox = args.outbox or warehouse.path("outbox", "alerts")
    print(
        f"{run_catch_up(warehouse, changes, outbox, args.lookback_days).count()} alerts in {outbox}"
    )


def _load_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a delivery's customers, workers and bookings into the raw tables."""
    _print_load_reports(
        load.load_csvs(warehouse, load.csv_paths(args.delivery), args.multi_line)
    )


def _load_weather(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a delivery's weather responses into the raw weather."""
    _print_load_reports(
        [load.load_weather(warehouse, load.weather_path(args.delivery))]
    )


def _snapshot(warehouse: Warehouse, args: Namespace) -> None:
    """Record the raw workers in their history."""
    snapshot_workers(warehouse)


def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Build the named models and reports, or else all staging views and marts."""
    build.build_models(warehouse, args.models or MODELS, full_refresh=args.full_refresh)


def _reports(warehouse: Warehouse, args: Namespace) -> None:
    """Build all report tables from the stored marts."""
    build.build_models(warehouse, REPORTS)


def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Learn the risk of cancellation and the length of a job, and save both models."""
    predict.train_models(warehouse)


def _score(warehouse: Warehouse, args: Namespace) -> None:
    """Score the pending bookings with the saved models."""
    predict.score_open_bookings(warehouse)


def _test(warehouse: Warehouse, args: Namespace) -> Exit:
    """Run the data tests on the raw tables and the marts."""
    return _print_test_results(run_data_tests(warehouse))


def _freshness(warehouse: Warehouse, args: Namespace) -> Exit:
    """Say how old each raw table's newest row is."""
    raw = {name: warehouse.read(name) for name in RAW_TABLES}
    ages = quality.check_freshness(
        raw, args.now, args.warn_hours, args.error_hours
    ).collect()
    for age in ages:
        print(f"{age.status:5} {age.table_name}, last updated {age.last_updated_at}")
    return Exit.BAD_DATA if any(age.status == "error" for age in ages) else Exit.OK


def _alert(warehouse: Warehouse, args: Namespace) -> None:
    """Print the recent anomalies, keep them in the outbox, and post them if a webhook is set."""
    outbox = args.outbox or warehouse.path("outbox", "alerts")
    pages = write_alert(
        warehouse, outbox, args.date, args.lookback_days, args.lines_per_page
    )
    for page in pages.toLocalIterator():
        print(page.message)
        if webhook := os.environ.get(WEBHOOK_ENV_VAR):
            post_payload(webhook, page.payload)


def _advance_marks(warehouse: Warehouse, args: Namespace) -> None:
    """Record in the watermark table how far each source is loaded."""
    watermarks.advance_marks(warehouse).show(truncate=False)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    start = STREAMS[args.job]
    if start is monitors.count_hourly_activity:
        start = partial(start, max_disorder=args.max_disorder_hours)
    feed = Feed(
        args.folder, args.bytes_per_increment, args.every, args.state_partitions
    )
    await_stream(start(warehouse, feed), keep_waiting=bool(args.every))


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export a table or staging view as CSV files in the delivery format."""
    print(export_csv(build.read_model(warehouse, args.table), args.folder))


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL query over the stored tables and staging views."""
    build.register_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _query(warehouse: Warehouse, args: Namespace) -> Exit:
    """Run a named query over a folder of input tables."""
    result = all_queries()[args.name](warehouse.spark, args.data_dir)
    if "passed" not in result.columns:
        _write_or_show(result, args)
        return Exit.OK
    outcomes = materialize(result)
    _write_or_show(outcomes, args)
    return Exit.OK if outcomes.where("NOT passed").isEmpty() else Exit.BAD_DATA


def _repair_keys(warehouse: Warehouse, args: Namespace) -> None:
    """Leave one row per key in each raw table, and move the others to the archive."""
    for table in RAW_TABLES:
        print(f"{table}: {repair_keys(warehouse, table).count()} rows archived")


def _print_load_reports(reports: Sequence[load.LoadReport]) -> None:
    for source, records, rejected, inserted, updated in reports:
        print(
            f"{source}: {records} read, {rejected} rejected, {inserted} new, {updated} updated"
        )


def _print_test_results(outcomes: Sequence[Outcome]) -> Exit:
    for table, column, test, failures, passed in outcomes:
        verdict = "pass" if passed else f"FAIL ({failures or 'table missing'})"
        print(f"{table}.{column} {test}: {verdict}")
    return Exit.OK if all_passed(outcomes) else Exit.BAD_DATA


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None)
    parser = ArgumentParser(prog="bookmart", description=__doc__)
    parser.add_argument(
        "--warehouse", default="warehouse", help="folder of the stored tables"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> Callable:
        """Add the command that is named after `run`, and return its `add_argument`."""
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(command=run)
        for positional in positionals:
            added.add_argument(positional)
        return added.add_argument

    option = command(_generate, "delivery")
    for name, size in Sizes()._asdict().items():
        option(
            f"--{name}", type=int, default=size, help="how many; %(default)s by default"
        )
    option("--seed", type=int, default=synthetic.SEED)
    option("--now", type=datetime.fromisoformat, default=now, help="when the data ends")

    option = command(_fetch_weather, "delivery")
    option(
        "--url", required=True, help="the address of the archive, without parameters"
    )
    option(
        "--cities",
        required=True,
        help=f"a CSV file of {', '.join(SERVICE_CITIES.names)}",
    )
    option(
        "--only-gaps",
        action="store_true",
        help="leave out dates that are stored already",
    )
    option("--connections", type=int, default=fetch.MAX_CONNECTIONS)
    option(
        "--now", type=datetime.fromisoformat, default=now, help="the time of the fetch"
    )

    run_option = command(_run, "delivery")
    load_option = command(_load_csv, "delivery")
    run_option("--retry-seconds", type=float, default=elt.LOAD_RETRY_SECONDS)
    for option in (run_option, load_option):
        option(
            "--multi-line",
            action="store_true",
            help="quoted fields may hold line breaks",
        )

    command(_load_weather, "delivery")
    command(_snapshot)

    option = command(_build)
    option("models", nargs="*", metavar="model", help=", ".join(BUILDABLE_MODELS))
    option(
        "--full-refresh",
        action="store_true",
        help="write the fact anew instead of merging",
    )

    command(_reports)
    command(_train)
    command(_score)
    command(_test)

    option = command(_freshness)
    option(
        "--now", type=datetime.fromisoformat, default=now, help="the time of the check"
    )
    option("--warn-hours", type=_hours, default=quality.WARN_AFTER)
    option("--error-hours", type=_hours, default=quality.ERROR_AFTER)

    option = command(_alert)
    option(
        "--date",
        type=date.fromisoformat,
        default=now.date(),
        help="the day to look back from",
    )
    option(
        "--lines-per-page", type=int, help="split a long alert into several messages"
    )
    for option in (option, command(_catch_up, "changes")):
        option("--lookback-days", type=int, default=alerts.LOOKBACK_DAYS)
        option("--outbox", help="<warehouse>/outbox/alerts by default")

    command(_repair_keys)
    command(_advance_marks)

    option = command(_stream)
    option("job", choices=STREAMS)
    option("folder")
    option(
        "--every",
        help='keep running and look for files this often, such as "5 minutes"',
    )
    option("--bytes-per-increment", type=int, default=BYTES_PER_MICRO_BATCH)
    option("--state-partitions", type=int, help="the least; fixed at the first start")
    option(
        "--max-disorder-hours",
        type=_hours,
        help="lets hourly-activity drop its old state",
    )

    command(_export, "table", "folder")

    sql_option = command(_sql, "statement")
    query_option = command(_query)
    query_option(
        "name", choices=all_queries(), metavar="name", help=", ".join(all_queries())
    )
    query_option("data_dir")
    for option in (sql_option, query_option):
        option("--output", help="write the whole result as Parquet to this new folder")
        option(
            "--show",
            type=int,
            default=20,
            help="how many rows to print without --output",
        )
    return parser
