"""Load, build, monitor and repair a data warehouse of retail transactions.

Commands exit with 0 on success, and with 1 if a file is missing or invalid or a data test fails. The alert command exits
with its severity instead: 0 for OK, 1 for WARNING and 2 for CRITICAL.
"""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.entities import CUSTOMERS
from tillhouse.functions.times import to_utc_date
from tillhouse.jobs import repair, watch
from tillhouse.jobs.build import Build, MergePolicy
from tillhouse.jobs.customers import update_customer_history
from tillhouse.jobs.daily import day_report_frame, run_day
from tillhouse.jobs.investigate import investigate
from tillhouse.jobs.load import LoadPolicy, exit_code, load_landing, outcome_frame
from tillhouse.jobs.publish import publish_deliveries, publish_ready_files
from tillhouse.jobs.reports import REPORTS, Reports, register_views
from tillhouse.operators.merge import LOOKBACK
from tillhouse.plans import source_metrics
from tillhouse.plans.freshness import ALERT_HOURS, Thresholds
from tillhouse.plans.star import Calendar
from tillhouse.queries.catalog import QUERIES
from tillhouse.session import create_session
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.landing import LandingArea
from tillhouse.sources.seeds import RATE_SCHEMA, read_seed
from tillhouse.sources.warehouse import BY_TRANSACTION_DAY, Warehouse
from tillhouse.streaming.landing import start_landing_to_fact


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish decoded workbook deliveries to the landing area."""
    inputs = Inputs(spark, args.data_dir)
    landing = LandingArea(spark, args.landing)
    _write_or_show(
        publish_deliveries(
            inputs.read("workbooks"), inputs.read("workbook_rows"), landing
        ),
        args,
    )


def _publish_csv(spark: SparkSession, args: Namespace) -> int:
    """Publish a directory's three entity CSV files, unchanged, as one day's landing batch."""
    return int(
        bool(
            publish_ready_files(
                args.source, args.day, LandingArea(spark, args.landing), args.overwrite
            )
        )
    )


def _load(spark: SparkSession, args: Namespace) -> int:
    """Append landing files to the raw tables, skipping files that are already loaded."""
    if not FileSystem(spark, args.landing).exists(args.landing):
        raise FileNotFoundError(f"no landing area at {args.landing}")
    policy = LoadPolicy(
        args.fixed_schema, loaded_at=args.now if args.stamp_now else None
    )
    outcomes = load_landing(
        Warehouse(spark, args.warehouse),
        args.landing,
        args.first,
        args.last,
        policy=policy,
    )
    _write_or_show(outcome_frame(spark, outcomes), args)
    return exit_code(outcomes)


def _run(spark: SparkSession, args: Namespace) -> int:
    """Load one day's batch, then build and test unless a file is missing or fails. Exits with the load's exit code."""
    rates_df = read_seed(spark, args.rates, RATE_SCHEMA)
    policy = MergePolicy(timedelta(days=args.lookback_days), args.cap_watermark)
    report = run_day(
        Warehouse(spark, args.warehouse),
        args.landing,
        rates_df,
        args.day,
        args.now,
        policy,
    )
    _write_or_show(day_report_frame(spark, [report]), args)
    return report.load_exit_code


def _build(spark: SparkSession, args: Namespace) -> int:
    """Build and test the star schema and the quarantine table from the raw tables."""
    warehouse = Warehouse(spark, args.warehouse)
    rates_df = read_seed(spark, args.rates, RATE_SCHEMA)
    policy = MergePolicy(
        timedelta(days=args.lookback_days), args.cap_watermark, args.full_refresh
    )
    return _report_test_results(
        Build.of(warehouse, args.now, policy, rates_df, args.calendar)
        .run()
        .test_results,
        args,
    )


def _test(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests without building. The test_failures report lists the failing rows."""
    return _report_test_results(
        Build.of(Warehouse(spark, args.warehouse), args.now).tests(), args
    )


def _alert(spark: SparkSession, args: Namespace) -> int:
    """Check fact table freshness and the last build, and print the alert as JSON."""
    thresholds = Thresholds(args.warning_hours, args.critical_hours)
    (alert,) = (
        watch.alert_on_warehouse(Warehouse(spark, args.warehouse), args.now, thresholds)
        .toArrow()
        .to_pylist()
    )
    print(json.dumps(alert, default=datetime.isoformat))
    return alert["exit_code"]


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard panels and show the service-level summary."""
    _write_or_show(
        watch.refresh_warehouse_dashboard(Warehouse(spark, args.warehouse), args.now),
        args,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one monitoring, investigation or revenue report."""
    _write_or_show(
        REPORTS[args.report](Reports(Warehouse(spark, args.warehouse), args.now)), args
    )


def _investigate(spark: SparkSession, args: Namespace) -> None:
    """Investigate missing rows, join issues, schema drift and staleness, and save the findings as reports."""
    _write_or_show(
        investigate(
            Warehouse(spark, args.warehouse), spark.read.parquet(args.job_log), args.now
        ),
        args,
    )


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Compare raw table metrics with a recorded baseline, or with their values before today's load."""
    raw_tables = Warehouse(spark, args.warehouse).read_raw()
    if args.expected:
        baseline_df = read_seed(spark, args.expected, "metric string, expected double")
        _write_or_show(
            source_metrics.compare_metrics_to_baseline(raw_tables, baseline_df), args
        )
    else:
        midnight = datetime.combine(to_utc_date(args.now), time.min, timezone.utc)
        _write_or_show(
            source_metrics.compare_metrics_to_earlier_loads(raw_tables, midnight), args
        )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables and staging views."""
    register_views(Warehouse(spark, args.warehouse), args.now)
    _write_or_show(spark.sql(args.statement), args)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the batches in a date range and merge them into the marts, regardless of their age."""
    merge_log_df = repair.backfill_marts(
        Warehouse(spark, args.warehouse), args.now, args.landing, args.first, args.last
    )
    _write_or_show(merge_log_df.groupBy("action").count(), args)


def _late_customers(spark: SparkSession, args: Namespace) -> int:
    """Load late-arriving customer files. Unless --from-now is set, restate customer history and re-key the facts."""
    warehouse = Warehouse(spark, args.warehouse)
    outcomes = load_landing(
        warehouse, args.landing, args.first, args.last, entities=[CUSTOMERS]
    )
    if args.from_now:
        arrival_times = {
            outcome.path: args.now
            for outcome in outcomes
            if outcome.status in ("loaded", "skipped")
        }
        update_customer_history(
            warehouse.table("snap_customers"),
            warehouse.read(CUSTOMERS.raw_table),
            arrival_times,
        )
        Build.of(warehouse, args.now).customer_dimension()
    else:
        repair.restate_customers(Build.of(warehouse, args.now))
    _write_or_show(outcome_frame(spark, outcomes), args)
    return exit_code(outcomes)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving data that the daily builds missed: transactions, and customer and branch keys."""
    merge_log_df = repair.repair_marts(
        Build.of(Warehouse(spark, args.warehouse), args.now)
    )
    _write_or_show(merge_log_df.groupBy("action").count(), args)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the stored IDR amounts using corrected exchange rates."""
    rates_df = read_seed(spark, args.rates, RATE_SCHEMA)
    _write_or_show(
        repair.correct_rates(Warehouse(spark, args.warehouse), rates_df, args.first),
        args,
    )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Drop quarantine partitions older than the retention period."""
    quarantine = Warehouse(spark, args.warehouse).table("transactions_rejected")
    print(
        *sorted(repair.drop_expired_partitions(quarantine, to_utc_date(args.now))),
        sep="\n",
    )


def _retired(spark: SparkSession, args: Namespace) -> None:
    """List data directories that are no longer referenced by any table. Nothing is deleted."""
    print(*Warehouse(spark, args.warehouse).retired_folders(), sep="\n")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream transaction files into the landed_transactions mart as they arrive."""
    warehouse = Warehouse(spark, args.warehouse)
    fact_table = warehouse.mart("landed_transactions", BY_TRANSACTION_DAY)
    start_landing_to_fact(
        warehouse, args.landing, fact_table, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(QUERIES[args.query](spark, args.data_dir), args)


def _report_test_results(results_df: DataFrame, args: Namespace) -> int:
    _write_or_show(results_df.orderBy("passed", "model", "column_name", "test"), args)
    return int(not results_df.filter(col("status") == "fail").isEmpty())


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _moment(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "landing": {"help": "the landing area, which holds yyyy/MM/dd/ENTITY.csv"},
    "data_dir": {"help": "a folder of input tables, each as NAME.parquet"},
    "rates": {"help": "a CSV file of currency, rate_date and rate_to_idr"},
    "source": {
        "help": "a folder that holds customers.csv, transactions.csv and branches.csv"
    },
    "day": {"type": date.fromisoformat, "help": "the date of the drop"},
    "job_log": {
        "help": "the scheduler's runs as Parquet, with job_name, status and finished_at"
    },
    "statement": {"help": "the SQL text"},
    "report": {
        "choices": REPORTS,
        "metavar": "report",
        "help": "one of the names below",
    },
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of the names below"},
    "--now": {
        "type": _moment,
        "default": "now",
        "help": "the time of the run in ISO form, UTC unless it has a zone",
    },
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "the first day to handle",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "the last day to handle",
    },
    "--fixed-schema": {
        "action": "store_true",
        "help": "drop unknown columns, and refuse files that lack a known one",
    },
    "--stamp-now": {
        "action": "store_true",
        "help": "stamp rows with the time of the run instead of their drop date",
    },
    "--lookback-days": {
        "type": float,
        "default": LOOKBACK.days,
        "help": "how far behind the watermark to take rows",
    },
    "--cap-watermark": {
        "action": "store_true",
        "help": "keep future-dated rows from moving the watermark past now",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the fact and the quarantine from all of raw",
    },
    "--calendar": {
        "type": Calendar.parse,
        "metavar": "FIRST/LAST",
        "help": "a new range for the date dimension",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "replace the day's drop if it has one",
    },
    "--from-now": {
        "action": "store_true",
        "help": "let the files count from the time of the run, and move no version",
    },
    "--warning-hours": {
        "type": float,
        "default": ALERT_HOURS.warning,
        "help": "the lag above which to warn",
    },
    "--critical-hours": {
        "type": float,
        "default": ALERT_HOURS.critical,
        "help": "the lag above which it is critical",
    },
    "--expected": {"help": "a CSV file of metric and expected"},
    "--every": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder instead of showing it"
    },
    "--rows": {"type": int, "default": 100, "help": "how many rows to show"},
}

# Maps each handler to its arguments. Subcommand names are derived from the handler function names.
_COMMANDS = {
    _publish: "data_dir landing --output --rows",
    _publish_csv: "source landing day --overwrite",
    _run: "warehouse landing rates day --now --lookback-days --cap-watermark --output --rows",
    _load: "warehouse landing --first --last --fixed-schema --stamp-now --now --output --rows",
    _build: "warehouse rates --now --lookback-days --cap-watermark --full-refresh --calendar --output --rows",
    _test: "warehouse --now --output --rows",
    _alert: "warehouse --now --warning-hours --critical-hours",
    _dashboard: "warehouse --now --output --rows",
    _report: "warehouse report --now --output --rows",
    _investigate: "warehouse job_log --now --output --rows",
    _profile: "warehouse --expected --now --output --rows",
    _sql: "warehouse statement --now --output --rows",
    _backfill: "warehouse landing --first --last --now --output --rows",
    _late_customers: "warehouse landing --first --last --from-now --now --output --rows",
    _repair: "warehouse --now --output --rows",
    _restate: "warehouse rates --first --output --rows",
    _expire: "warehouse --now",
    _retired: "warehouse",
    _stream: "warehouse landing --every",
    _query: "query data_dir --output --rows",
}


def _format_choices_help(choices: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(function)}" for name, function in choices.items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_").replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name in arguments.split():
            if choices := subparser.add_argument(name, **_ARGUMENTS[name]).choices:
                subparser.epilog = _format_choices_help(choices)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        return args.run(create_session(), args) or 0
    except (FileNotFoundError, FileExistsError) as error:
        parser.error(str(error))
