"""The command line: one command per job, and `query` for the named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import wraps
from pathlib import PurePath

from pyspark.sql import DataFrame

from leadloom import settings
from leadloom.catalog import get_named_queries
from leadloom.incremental.deals import MilestoneTable, StayHistory
from leadloom.incremental.shipments import ShipmentHistory
from leadloom.incremental.weekly_counts import WeeklyCounts
from leadloom.jobs import (
    call_lists,
    extracts,
    ingest,
    inputs,
    report,
    routing,
    shipments,
)
from leadloom.jobs.call_plans import (
    assign_calls_by_plan,
    read_call_list,
    export_outcomes,
    export_plan,
)
from leadloom.jobs.daily import DailyRun
from leadloom.jobs.erasure import erase_customers
from leadloom.jobs.pair_reports import write_pair_reports
from leadloom.models import runs
from leadloom.session import build_session
from leadloom.sinks.exports import FORMATS, export_table, open_exports, write_table
from leadloom.sources.config import load_sources
from leadloom.sources.locations import ParquetTable
from leadloom.sources.schemas import SCHEMAS
from leadloom.sources.tables import MissingColumnsError, Sources, UnknownSourceError
from leadloom.streaming import aggregates, feeds, timelines
from leadloom.streaming.base import read_file_stream

log = logging.getLogger(__name__)

# Each stored table and stream: the input table it takes, and how to open it at a path.
STORED_TABLES = {
    "shipment-history": ("shipments", lambda path, s: ShipmentHistory(s.spark, path)),
    "milestones": (
        "stage_history",
        lambda path, s: MilestoneTable(path, s.deals, s.stages),
    ),
    "stays": ("stage_history", lambda path, s: StayHistory(s.spark, path)),
    "weekly-counts": ("report_rows", lambda path, s: WeeklyCounts(s.spark, path)),
}
STREAMS = {
    "conversion": (
        "report_rows",
        lambda p, s: aggregates.WeeklyConversionStream(s.spark, p),
    ),
    "purchase-status": (
        "purchases",
        lambda p, s: aggregates.PurchaseStatusStream(p, s.packages),
    ),
    "deal-stage": (
        "stage_history",
        lambda p, s: aggregates.DealStageStream(p, s.deals, s.stages),
    ),
    "stage-bursts": (
        "stage_history",
        lambda p, s: timelines.StageBurstStream(s.spark, p),
    ),
    "order-matches": (
        "report_rows",
        lambda p, s: timelines.OrderMatchStream(s.spark, p),
    ),
    "routing": ("audience", feeds.RoutingStream),
    "paid-shipments": (
        "shipments",
        lambda p, s: feeds.PaidShipmentStream(p, s.campaigns),
    ),
    "uploads": ("workbooks", lambda p, s: feeds.UploadStream(s.spark, p)),
}

# The models that learn from the time before a cutoff, and those that take all the data.
DATED_MODELS = (
    runs.score_leads,
    runs.score_handouts,
    runs.suggest_products,
    runs.choose_campaigns,
)
OTHER_MODELS = (runs.cluster_buyers, runs.merge_customers)

_CLI_OPTIONS = {
    "--output": {"required": True, "help": "the folder to write to"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time in the stamp (default: now)",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "learn up to this time",
    },
    "--format": {"choices": FORMATS, "default": "parquet"},
    "--list": {"help": "a Parquet phone list (default: the table audience)"},
    "--workbooks": {
        "help": "a folder of workbooks, or one (default: the table workbooks)"
    },
    "--pair": {
        "nargs": 2,
        "metavar": ("ASSIGNMENTS", "CONVERSIONS"),
        "help": "two workbooks",
    },
    "--recent-days": {
        "type": float,
        "default": 30,
        "help": "how long a phone is left alone",
    },
    "--planned": {
        "action": "store_true",
        "help": "deal by the best plan instead of in turn",
    },
    "--dealt-at": {
        "type": datetime.fromisoformat,
        "help": "take only the list of this run time",
    },
    "--follow-up-hours": {"type": int, "default": settings.ORDER_WINDOW_HOURS},
    "--contents": {"action": "store_true", "help": "also read every row"},
    "--phones": {"help": "a Parquet list of further phones to erase"},
    "--family": {"default": settings.CAMPAIGN_FAMILY},
    "--campaign": {"default": settings.CAMPAIGN_NAME},
    "--general-prefix": {"default": settings.ROUTING_RULES.general_prefix},
    "--product-prefix": {"default": settings.ROUTING_RULES.product_prefix},
    "--funnel": {"type": int, "default": settings.SALES_FUNNEL.category_id},
    "--exclude-packages": {
        "default": settings.EXCLUDED_PACKAGE_TEXT,
        "metavar": "TEXT",
    },
    "--count-groups": {
        "action": "store_true",
        "help": "route by the number of groups bought",
    },
}
_OUTPUT_OPTIONS = ("--output", "--run-time")
_PREFIX_OPTIONS = ("--general-prefix", "--product-prefix")
_ROUTING_OPTIONS = (
    *_PREFIX_OPTIONS,
    "--funnel",
    "--exclude-packages",
    "--count-groups",
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:33} {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("leadloom").setLevel(logging.INFO)
    spark = build_session(f"leadloom {arguments.command}")
    try:
        if arguments.sources:
            arguments.run(load_sources(spark, arguments.sources), arguments)
        else:
            arguments.run(Sources(spark, arguments.data), arguments)
    except (
        MissingColumnsError,
        UnknownSourceError,
        FileExistsError,
        FileNotFoundError,
    ) as problem:
        log.error("%s", problem)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadloom", description="Sales-funnel analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.")

    query = commands.add_parser("query", help=_query.__doc__)
    query.add_argument("name", choices=list(get_named_queries()), metavar="name")
    query.add_argument(
        "--data", required=True, help="a folder with a <table>.parquet per table"
    )
    query.add_argument(
        "--output", help="a new folder to write to (default: show the first rows)"
    )
    query.add_argument("--format", **_CLI_OPTIONS["--format"])
    query.set_defaults(run=_query, sources=None)

    def job(name: str, run: Callable, *options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        tables = command.add_mutually_exclusive_group()
        tables.add_argument("--data", help="a folder with a <table>.parquet per table")
        tables.add_argument(
            "--sources", help="a TOML file that says where each table is"
        )
        for option in options:
            command.add_argument(option, **_CLI_OPTIONS[option])
        command.set_defaults(run=run, run_time=datetime.now())
        return command

    job("route", _route, "--list", *_OUTPUT_OPTIONS, "--format", *_ROUTING_OPTIONS)
    job(
        "route-workbooks",
        _route_workbooks,
        "--workbooks",
        *_OUTPUT_OPTIONS,
        "--format",
        *_ROUTING_OPTIONS,
    )
    job(
        "call-lists",
        _call_lists,
        "--list",
        "--recent-days",
        "--planned",
        *_OUTPUT_OPTIONS,
        *_ROUTING_OPTIONS,
    )
    job(
        "call-outcomes",
        _call_outcomes,
        "--dealt-at",
        "--follow-up-hours",
        *_OUTPUT_OPTIONS,
        "--format",
    )
    job(
        "call-plan",
        _call_plan,
        "--list",
        "--recent-days",
        *_OUTPUT_OPTIONS,
        *_ROUTING_OPTIONS,
    )
    job("erase", _erase, "--phones", *_OUTPUT_OPTIONS)
    job("shipments", _shipments, "--family", "--campaign", *_OUTPUT_OPTIONS, "--format")
    job("shipments-per-campaign", _shipments_per_campaign, *_OUTPUT_OPTIONS)
    job("attribution", _attribution, *_OUTPUT_OPTIONS, "--format")
    job("roster", _roster, "--family", *_OUTPUT_OPTIONS, "--format")
    job("report", _report, *_OUTPUT_OPTIONS, "--format")
    job(
        "report-workbooks",
        _report_workbooks,
        "--workbooks",
        "--pair",
        *_OUTPUT_OPTIONS,
        "--format",
    )
    job("report-pairs", _report_pairs, "--workbooks", "--pair", *_OUTPUT_OPTIONS)
    job("validate-workbooks", _validate_workbooks, "--workbooks", "--output")
    job("load-workbooks", _load_workbooks, "--workbooks", "--output")
    job("ingest-cells", _ingest_cells, "--workbooks", "--output")
    job("export-leads", _export_leads, *_OUTPUT_OPTIONS)
    job("snapshot-orders", _snapshot_orders, *_OUTPUT_OPTIONS)
    job("daily", _daily, *_OUTPUT_OPTIONS, "--family", "--campaign", *_ROUTING_OPTIONS)
    job("verify", _verify, "--contents").add_argument(
        "path", help="the folder of an export"
    )

    for model in (*DATED_MODELS, *OTHER_MODELS):
        cutoff = ["--cutoff"] if model in DATED_MODELS else []
        job(
            model.__name__.replace("_", "-"),
            _make_model_command(model),
            *cutoff,
            "--output",
        )

    load = job("load", _load, "--output")
    load.add_argument("table", choices=list(STORED_TABLES))
    load.add_argument(
        "--rows", required=True, help="the Parquet file or folder with the new rows"
    )
    load.add_argument(
        "--name", help="the name that the load is known by (default: its path)"
    )

    stream = job("stream", _stream, "--output")
    stream.add_argument("job", choices=list(STREAMS))
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="an interval like '1 minute' (default: catch up and stop)"
    )
    stream.add_argument("--files-per-batch", type=int)

    read = job("read", _read, *_OUTPUT_OPTIONS, "--format")
    read.add_argument("table", choices=[*STORED_TABLES, *STREAMS])
    read.add_argument(
        "--path", required=True, help="the folder that `load` or `stream` writes to"
    )
    return parser


def _rules(given: Arguments) -> settings.RoutingRules:
    return settings.RoutingRules(
        general_prefix=given.general_prefix,
        product_prefix=given.product_prefix,
        funnel=settings.Funnel(category_id=given.funnel),
        excluded_package_text=given.exclude_packages,
        count_groups=given.count_groups,
    )


def _query(sources: Sources, given: Arguments) -> None:
    """Run a named query."""
    result = get_named_queries()[given.name](sources.spark, given.data)
    if given.output:
        row_count = write_table(result, given.output, given.format)
        log.info("Wrote %d rows to %s", row_count, given.output)
    else:
        result.show(truncate=40)


def _route(sources: Sources, given: Arguments) -> None:
    """Send each phone on a list to its campaign."""
    audience = ParquetTable(given.list) if given.list else sources.locate("audience")
    name = PurePath(given.list or "audience").stem
    routed = routing.route_list(
        audience,
        sources,
        given.output,
        given.run_time,
        _rules(given),
        name,
        given.format,
    )
    routed.show()


def _route_workbooks(sources: Sources, given: Arguments) -> None:
    """Route uploaded XLSX and ODS phone lists, to one Parquet table or to a CSV file each."""
    job = (
        given.workbooks or sources.workbooks,
        sources,
        given.output,
        given.run_time,
        _rules(given),
    )
    if given.format == "csv":
        summary = call_lists.route_to_spreadsheets(*job)
        summary.orderBy("file_path").show(truncate=False, vertical=True)
    else:
        routing.route_workbooks(*job)


def _call_lists(sources: Sources, given: Arguments) -> None:
    """Route a list and deal it out to the agents."""
    audience = ParquetTable(given.list) if given.list else sources.locate("audience")
    run = given.output, given.run_time, timedelta(days=given.recent_days), _rules(given)
    if given.planned:
        written = assign_calls_by_plan(
            audience, sources, sources.locate("call_lists"), *run
        )
    else:
        written = call_lists.deal_out_to_agents(audience, sources, *run)
    for table in written.values():
        log.info("Wrote %d rows to %s", table.row_count, table.path)


def _call_outcomes(sources: Sources, given: Arguments) -> None:
    """Report on the lists that were dealt out, or on one that lies in the output folder."""
    if given.dealt_at:
        one_list = read_call_list(sources.spark, given.output, given.dealt_at)
        sources = sources.replace(call_lists=one_list)
    export_outcomes(
        sources, given.output, given.run_time, given.follow_up_hours, given.format
    )


def _call_plan(sources: Sources, given: Arguments) -> None:
    """Route a list and plan which campaigns each agent should get."""
    audience = ParquetTable(given.list) if given.list else sources.locate("audience")
    earlier = sources.locate("call_lists")
    recent = timedelta(days=given.recent_days)
    export_plan(
        audience, sources, earlier, given.output, given.run_time, recent, _rules(given)
    )


def _erase(sources: Sources, given: Arguments) -> None:
    """Store the tables without those who asked not to be called; the same run time resumes."""
    phones = sources.spark.read.parquet(given.phones) if given.phones else None
    erased = erase_customers(sources, given.output, given.run_time, phones)
    erased.record.read(sources.spark).show(truncate=False)


def _verify(sources: Sources, given: Arguments) -> None:
    """Fail unless an export is complete, and list its tables."""
    for table in open_exports(sources.spark, given.path, given.contents).values():
        print(f"{table.path}: {table.row_count} rows, {table.file_format}")


def _shipments(sources: Sources, given: Arguments) -> None:
    """Export one campaign's paid shipments."""
    shipments.export_campaign(
        sources,
        given.family,
        given.campaign,
        given.output,
        given.run_time,
        given.format,
    )


def _shipments_per_campaign(sources: Sources, given: Arguments) -> None:
    """Export the paid shipments of every campaign to a folder of its own."""
    shipments.export_all_campaigns(sources, given.output, given.run_time)


def _attribution(sources: Sources, given: Arguments) -> None:
    """Export all paid shipments with their deal, lead and agent."""
    shipments.export_attribution(sources, given.output, given.run_time, given.format)


def _roster(sources: Sources, given: Arguments) -> None:
    """Export the leads of one campaign family."""
    extracts.export_roster(
        sources, given.family, given.output, given.run_time, given.format
    )


def _report(sources: Sources, given: Arguments) -> None:
    """Write the conversion report."""
    rows = sources.needing(inputs.REPORT).report_rows
    report.write_report(rows, given.output, given.run_time, given.format)


def _resolve_workbooks(sources: Sources, given: Arguments) -> DataFrame | str:
    if given.pair:
        return report.read_workbook_pair(sources.spark, *given.pair)
    return given.workbooks or sources.workbooks


def _report_workbooks(sources: Sources, given: Arguments) -> None:
    """Write the conversion report on uploaded sheets."""
    report.write_report_from_workbooks(
        sources.spark,
        _resolve_workbooks(sources, given),
        given.output,
        given.run_time,
        given.format,
    )


def _report_pairs(sources: Sources, given: Arguments) -> None:
    """Write a separate conversion report on each pair of uploaded sheets."""
    sheets = _resolve_workbooks(sources, given)
    reports = write_pair_reports(sources.spark, sheets, given.output, given.run_time)
    reports.table("summary").orderBy("assignments_path").show(truncate=40)


def _validate_workbooks(sources: Sources, given: Arguments) -> None:
    """Check uploads, and list the unusable ones in a quarantine."""
    statuses = ingest.validate(
        sources.spark, given.workbooks or sources.workbooks, given.output
    )
    statuses.groupBy("kind", "status").count().orderBy("kind", "status").show(
        truncate=False
    )


def _load_workbooks(sources: Sources, given: Arguments) -> None:
    """Turn uploaded report sheets into one table."""
    ingest.load_report_sheets(
        sources.spark, given.workbooks or sources.workbooks, given.output
    )


def _ingest_cells(sources: Sources, given: Arguments) -> None:
    """Turn any workbooks into one table of cells."""
    ingest.ingest_cells(
        sources.spark, given.workbooks or sources.workbooks, given.output
    )


def _export_leads(sources: Sources, given: Arguments) -> None:
    """Export all leads as CSV for spreadsheets."""
    extracts.export_leads(sources, given.output, given.run_time)


def _snapshot_orders(sources: Sources, given: Arguments) -> None:
    """Copy the paid orders out of their database."""
    extracts.snapshot_paid_orders(sources, given.output, given.run_time)


def _daily(sources: Sources, given: Arguments) -> None:
    """Make the six daily products; give the same run time again to resume."""
    run = DailyRun(
        sources,
        given.output,
        given.run_time,
        _rules(given),
        given.family,
        given.campaign,
    )
    for product, row_count in run.run().items():
        log.info("%s/%s is complete with %d rows", run.stamp, product, row_count)


def _make_model_command(model: Callable) -> Callable[[Sources, Arguments], None]:
    @wraps(model)
    def run(sources: Sources, given: Arguments) -> None:
        cutoff = [given.cutoff] if model in DATED_MODELS else []
        model(sources, *cutoff, given.output)

    return run


def _load(sources: Sources, given: Arguments) -> None:
    """Apply one load of new rows to a stored table."""
    table, open_at = STORED_TABLES[given.table]
    new = Sources(sources.spark, **{table: ParquetTable(given.rows)})
    new.check({table: SCHEMAS[table].names})
    open_at(given.output, sources).apply(getattr(new, table), given.name or given.rows)


def _stream(sources: Sources, given: Arguments) -> None:
    """Run a streaming job; give the same output folder again to resume."""
    table, open_at = STREAMS[given.job]
    arriving = read_file_stream(
        sources.spark, table, given.inbox, given.files_per_batch
    )
    open_at(given.output, sources).start(arriving, given.every).awaitTermination()


def _read(sources: Sources, given: Arguments) -> None:
    """Export the current rows of a stored table or of a stream."""
    _, open_at = (STORED_TABLES | STREAMS)[given.table]
    rows = open_at(given.path, sources).read()
    export = export_table(rows, given.output, given.table, given.run_time, given.format)
    log.info("Wrote %d rows to %s", export.row_count, export.path)
