"""Command-line interface: one subcommand per job, plus ``query`` for the predefined queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from fareloom import __doc__ as description
from fareloom.jobs import clean, collect, compact, correct, maintain, publish, transfer
from fareloom.jobs.daily_fares import DailyFares
from fareloom.models.pricing import FarePriceModel
from fareloom.plans import get_all_plans
from fareloom.session import session_builder
from fareloom.settings import FALLBACK_RATES, FETCH_MODES, MAX_OFFERS, IngestRules
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables
from fareloom.sources.textfiles import read_fare_dump, read_json_lines
from fareloom.streaming import averages, health, prices
from fareloom.streaming.follow import COMMITS_PER_BATCH, follow
from fareloom.streaming.ingest import IncrementalIngest

Command = Callable[[Tables, Namespace], DataFrame | None]

# Streaming job name -> (job class, streaming source tables, static lookup tables).
_STREAMING_JOBS = {
    "daily-averages": (averages.DailyAverages, ["fares"], ["routes"]),
    "closed-days": (averages.ClosedDays, ["fares"], ["routes"]),
    "route-demand": (averages.RouteDemand, ["fares"], []),
    "latest-fares": (prices.LatestFares, ["fares"], []),
    "price-drops": (prices.PriceDropAlerts, ["fares"], []),
    "fetch-health": (health.FetchHealth, ["log"], []),
    "route-outages": (health.RouteOutages, ["log"], []),
    "confirmed-requests": (health.ConfirmedRequests, ["fares", "log"], []),
}
# Dashboard filter argument name -> command-line flag.
_DASHBOARD_FILTER_FLAGS = {
    "horizon": "--horizon",
    "region": "--region",
    "chosen": "--routes",
}


def _build_ingest_rules(args: Namespace) -> IngestRules:
    fallback_rates = FALLBACK_RATES | dict(args.fallback_rate)
    return IngestRules(args.max_offers, tuple(args.modes), fallback_rates)


def _get_dashboard_filters(args: Namespace) -> dict[str, object]:
    return {
        name: value
        for name in _DASHBOARD_FILTER_FLAGS
        if (value := getattr(args, name)) is not None
    }


def _query(data: Tables, args: Namespace) -> DataFrame | None:
    """Run a predefined query and show or save its result."""
    plan = get_all_plans()[args.name]
    filters = _get_dashboard_filters(args)
    if unsupported := [
        _DASHBOARD_FILTER_FLAGS[name]
        for name in filters
        if name not in signature(plan).parameters
    ]:
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported)}")
    result = plan(data.spark, data.folder, **filters)
    return result.write.parquet(args.save) if args.save else result


def _load(data: Tables, args: Namespace) -> None:
    """Initialize a store from a data folder's fares and fetch log."""
    FareStore(data.spark, args.output).load(data.fares, data.fetch_log)


def _collect(data: Tables, args: Namespace) -> None:
    """Convert responses into fares and log rows and append them to a store."""
    collect.collect_fares(
        data.spark, data.folder, args.output, _build_ingest_rules(args)
    )


def _daily(data: Tables, args: Namespace) -> DataFrame:
    """Collect fares into a store, then show each route's demand signal."""
    return collect.collect_and_report(
        data.spark, data.folder, args.output, _build_ingest_rules(args)
    )


def _ingest(data: Tables, args: Namespace) -> None:
    """Ingest the response files that have landed since the last run, then exit."""
    job = IncrementalIngest(
        data.spark, args.output, data.folder, _build_ingest_rules(args)
    )
    job.take_landed(args.landing, args.files_per_batch, args.rescan, args.marker)


def _validate(data: Tables, args: Namespace) -> DataFrame:
    """Parse landed JSON lines into typed responses and quarantine the invalid ones."""
    lines = read_json_lines(data.spark, args.lines) if args.lines else data.landed_lines
    verdicts = transfer.validate_landed_lines(lines, args.output)["verdicts"]
    return verdicts.groupBy("verdict").count()


def _land(data: Tables, args: Namespace) -> DataFrame:
    """Ingest landed JSON lines directly into a store and quarantine the invalid ones."""
    lines = read_json_lines(data.spark, args.lines) if args.lines else None
    return collect.ingest_landed_lines(
        data, args.output, _build_ingest_rules(args), lines
    )


def _worklist(data: Tables, args: Namespace) -> DataFrame:
    """Write the pending searches of the latest run."""
    return maintain.resume_worklist(data.spark, data.folder, args.output)


def _report(data: Tables, args: Namespace) -> DataFrame:
    """Publish the analysis report."""
    sections = publish.publish_analysis_report(
        data.spark, data.folder, args.output, args.summary
    )
    return sections["dataset_overview"]


def _dashboard(data: Tables, args: Namespace) -> DataFrame:
    """Publish the dashboard tables."""
    tables = publish.publish_dashboard(
        data.spark, data.folder, args.output, args.summary
    )
    return tables["network_kpis"]


def _refresh(data: Tables, args: Namespace) -> DataFrame:
    """Republish the dashboard, reading only the fares stored since its last refresh."""
    return publish.refresh_dashboard_incrementally(data.spark, data.folder, args.output)


def _charts(data: Tables, args: Namespace) -> None:
    """Show the charts filtered by horizon, region and routes, without scanning the fares table."""
    charts = publish.query_dashboard_charts(
        data.routes, args.dashboard, **_get_dashboard_filters(args)
    )
    for name, chart in charts.items():
        print(name)
        chart.orderBy(chart.columns).show(args.rows)


def _import(data: Tables, args: Namespace) -> DataFrame:
    """Merge a text dump of historical fares into a store."""
    dump = (
        read_fare_dump(data.spark, args.dump, args.format)
        if args.dump
        else data.fare_export
    )
    return transfer.import_fare_export(dump, args.output)


def _export(data: Tables, args: Namespace) -> None:
    """Export the fare history as CSV files and print the output folder."""
    print(transfer.export_fare_history(data.fares, data.routes, args.output))


def _routes(data: Tables, args: Namespace) -> None:
    """Upsert the route list into a route table."""
    maintain.upsert_routes(data.routes, args.output)


def _summary(data: Tables, args: Namespace) -> None:
    """Refresh the daily summary with new and corrected fares."""
    maintain.refresh_summary_from_tables(data, args.output)


def _daily_fares(data: Tables, args: Namespace) -> DataFrame:
    """Refresh the published daily fares, their regions and the latest log rows."""
    daily_fares = DailyFares(data.spark, args.output)
    daily_fares.refresh(data)
    return daily_fares.read()


def _correct(data: Tables, args: Namespace) -> DataFrame:
    """Reprice and deduplicate a store's fares in place, rewriting only the affected partitions."""
    quotes = None if args.only == "copies" else data.fx_quotes
    table = FareStore(data.spark, data.folder.split(",")[0]).fares
    report = correct.correct_history(table, quotes, args.only != "prices", args.since)
    return report.orderBy("fetch_date", ascending=False)


def _dedupe(data: Tables, args: Namespace) -> None:
    """Write a deduplicated copy of the fare history."""
    clean.dedupe_fares(data.fares, args.output)


def _reprice(data: Tables, args: Namespace) -> DataFrame:
    """Write a copy of the fare history repriced from historical FX quotes."""
    return clean.reprice_history(data.fares, data.fx_quotes, args.output)


def _clean(data: Tables, args: Namespace) -> DataFrame:
    """Write a repriced, deduplicated copy of the history and show each route's demand change."""
    return clean.clean_and_report(data.fares, data.fx_quotes, args.output)


def _compact(data: Tables, args: Namespace) -> None:
    """Compact the small files in a store's fares and log tables."""
    store = FareStore(data.spark, data.folder)
    for table in (store.fares, store.log):
        days = compact.compact(table, round(args.target_mib * 2**20))
        print(f"{table.path}: {len(days)} days rewritten")


def _coverage(data: Tables, args: Namespace) -> DataFrame:
    """Write daily sketches of departure coverage and show the counts."""
    return maintain.publish_coverage_sketches(data.fares, data.routes, args.output)


def _train(data: Tables, args: Namespace) -> None:
    """Train the price model on the full history and save it."""
    FarePriceModel.train(data.fares, data.routes, args.output)


def _follow(data: Tables, args: Namespace) -> DataFrame:
    """Run a streaming job on the rows newly appended to a store's tables."""
    job_class, source_tables, lookup_tables = _STREAMING_JOBS[args.job]
    job = job_class(
        data.spark, args.output, *[getattr(data, name) for name in lookup_tables]
    )
    store = FareStore(data.spark, data.folder)
    follow(
        job, [getattr(store, name) for name in source_tables], args.commits_per_batch
    )
    return job.read()


_JOBS: tuple[Command, ...] = (
    _load,
    _collect,
    _daily,
    _ingest,
    _validate,
    _land,
    _worklist,
    _report,
    _dashboard,
    _refresh,
    _import,
    _export,
    _routes,
    _summary,
    _daily_fares,
    _dedupe,
    _reprice,
    _clean,
    _coverage,
    _train,
    _follow,
)


def _currency_rate(text: str) -> tuple[str, float]:
    code, rate = text.split("=")
    return code, float(rate)


def _route(text: str) -> tuple[str, str]:
    origin, destination = text.split("-")
    return origin, destination


def _add_dashboard_filter_options(parser: ArgumentParser) -> None:
    parser.add_argument("--horizon", type=int, help="days before departure")
    parser.add_argument("--region")
    parser.add_argument(
        "--routes", dest="chosen", nargs="*", type=_route, metavar="AAA-BBB"
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-offers", type=int, default=MAX_OFFERS, help="kept per attempt"
    )
    parser.add_argument(
        "--modes", nargs="+", default=FETCH_MODES, help="fetch modes, best first"
    )
    parser.add_argument(
        "--fallback-rate",
        type=_currency_rate,
        action="append",
        default=[],
        metavar="CODE=RATE",
        help="add a currency, or change its dollar value when it has no usable quote",
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser("fareloom", description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    parsers = {}
    for handler in (_query, _charts, _compact, _correct, *_JOBS):
        name = handler.__name__.removeprefix("_").replace("_", "-")
        parsers[handler] = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parsers[handler].set_defaults(run=handler)
        parsers[handler].add_argument("data", help="folder with the input tables")
        parsers[handler].add_argument(
            "--rows", type=int, default=20, help="rows of a result to show"
        )
    for handler in _JOBS:
        parsers[handler].add_argument("output", help="folder to write to")
    for handler in (_collect, _daily, _ingest, _land):
        _add_rule_options(parsers[handler])
    for handler in (_query, _charts):
        _add_dashboard_filter_options(parsers[handler])
    for handler in (_validate, _land):
        parsers[handler].add_argument(
            "--lines", metavar="PATH", help="read JSON text files instead"
        )
    for handler in (_report, _dashboard):
        parsers[handler].add_argument(
            "--summary", metavar="FOLDER", help="refresh and use this one"
        )
    parsers[_charts].add_argument("dashboard", help="the output folder of `refresh`")
    parsers[_compact].add_argument(
        "--target-mib", type=float, default=compact.TARGET_FILE_BYTES / 2**20
    )
    parsers[_correct].add_argument(
        "--since", type=date.fromisoformat, help="first day to check"
    )
    parsers[_correct].add_argument("--only", choices=("prices", "copies"))
    parsers[_query].add_argument(
        "name", choices=get_all_plans(), metavar="name", help="see `list`"
    )
    parsers[_query].add_argument(
        "--save", metavar="FOLDER", help="a new folder for Parquet files"
    )
    parsers[_ingest].add_argument(
        "landing", help="folder in which Parquet files of responses land"
    )
    parsers[_ingest].add_argument(
        "--files-per-batch", type=int, help="all at once by default"
    )
    parsers[_ingest].add_argument(
        "--rescan", action="store_true", help="also old deliveries"
    )
    parsers[_ingest].add_argument(
        "--marker", metavar="NAME", help="file that ends every write"
    )
    parsers[_import].add_argument(
        "--dump", metavar="PATH", help="read text files instead"
    )
    parsers[_import].add_argument("--format", choices=("csv", "json"), default="csv")
    parsers[_follow].add_argument("job", choices=_STREAMING_JOBS)
    parsers[_follow].add_argument(
        "--commits-per-batch", type=int, default=COMMITS_PER_BATCH
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in sorted(get_all_plans().items()):
            print(f"{name:<27} {plan.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    data = Tables(spark or session_builder().getOrCreate(), args.data, strict=True)
    result = args.run(data, args)
    if result is not None:
        result.show(args.rows, truncate=40)
