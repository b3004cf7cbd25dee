"""Command-line interface with one subcommand per scheduled or manually triggered job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfgap import queries
from shelfgap.mart import published
from shelfgap.mart.catalog import MartCatalog, read_tenant_list, get_tenant_names
from shelfgap.mart.tables import Layout, Mart
from shelfgap.models import demand
from shelfgap.operators import calendars
from shelfgap.operators.forecast import HORIZON_DAYS
from shelfgap.plans import groups, repair, runs, upgrade
from shelfgap.plans.duties import Stage
from shelfgap.session import build_session
from shelfgap.sources.exchange import read_typed_csv
from shelfgap.sources.inputs import Inputs
from shelfgap.streaming.alerts import AlertsOnArrival, DailyOnArrival
from shelfgap.streaming.forecasts import CurrentForecasts
from shelfgap.streaming.sales import LoadMonitor, LostSales, OpenOutages, WeeklySales
from shelfgap.views import register_views
from shelfgap.vocabulary import EXTERNAL, source_named

logger = logging.getLogger(__name__)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in :mod:`shelfgap.queries` that take ``(spark, data_dir, ...)``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def _get_query_defaults(query: Callable) -> dict[str, object]:
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(query).parameters.values())[2:]
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_TABLE_STREAMS = {
    "current-forecasts": CurrentForecasts,
    "lost-sales": LostSales,
    "weekly-sales": WeeklySales,
    "open-outages": OpenOutages,
    "load-monitor": LoadMonitor,
}
# Query parameter parsers, keyed by the type of the parameter's default value.
_PARAMETER_PARSERS = {
    date: date.fromisoformat,
    datetime: _instant,
    tuple: lambda text: tuple(text.split(",")),
}

_OPTIONS = {
    "--input": {"required": True, "help": "folder of the input tables"},
    "--mart": {"required": True, "help": "folder of the mart"},
    "--run-ts": {
        "type": _instant,
        "help": "run time, ISO 8601, UTC unless it has an offset (default: now)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "last sales date to go by (default: the newest logged so far)",
    },
    "--since": {"type": _instant, "help": "raise no alerts for loads up to this time"},
    "--tenant": {
        "action": "append",
        "dest": "tenants",
        "help": "run only this tenant; may be repeated",
    },
    "--tenant-list": {
        "help": "file with one tenant per line (default: the list entries of tenant_configs)"
    },
    "--layout": {
        "type": Layout,
        "choices": list(Layout),
        "help": "how a new mart is cut into folders",
    },
    "--source": {
        "type": source_named,
        "default": EXTERNAL,
        "help": "forecast source (default: %(default)s)",
    },
    "--recreate": {
        "default": "N",
        "help": "Y drops the catalog entries first; files are always kept",
    },
    "--every": {
        "help": "keep running at this interval, such as '10 minutes' (default: stop when caught up)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many new files into one micro-batch",
    },
    "--calendar": {
        "help": "CSV file of the delivered calendar (default: keep the stored one, or Saturday weeks)"
    },
    "--only-source": {
        "type": source_named,
        "help": "just raise this source's shelf alerts, whatever is configured",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "forecast up to this day, whatever is pending; needs --tenant",
    },
    "--days": {
        "type": int,
        "default": HORIZON_DAYS,
        "help": "days to forecast with --last-day (default: %(default)s)",
    },
    "--output": {
        "help": "new folder to write the result to as Parquet (default: show its first rows)"
    },
    "--past": {
        "action": "store_true",
        "help": "fill in the past days without a baseline instead",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "PARAMETER=VALUE",
        "help": "such as as_of=2025-01-31",
    },
    "table": {"choices": list(_TABLE_STREAMS)},
    "statement": {"help": "a Spark SQL query"},
    "stages": {"nargs": "+", "type": Stage, "choices": list(Stage)},
    "name": {"help": "one of those that the command 'list' shows"},
}


def _open_mart(
    inputs: Inputs, args: argparse.Namespace, layout: Layout | None = None
) -> Mart:
    return Mart.open(inputs.spark, args.mart, layout)


def _resolve_as_of_date(inputs: Inputs, args: argparse.Namespace) -> date:
    loads_to_date = inputs.load_log.filter("sales_dt <= current_date()")
    return (
        args.as_of or loads_to_date.agg({"sales_dt": "max"}).first()[0] or date.today()
    )


def _load_tenant_list(inputs: Inputs, args: argparse.Namespace) -> DataFrame:
    return (
        read_tenant_list(inputs.spark, args.tenant_list)
        if args.tenant_list
        else inputs.tenant_configs
    )


def _open_catalog(inputs: Inputs, args: argparse.Namespace) -> MartCatalog:
    if inputs.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logger.warning(
            "this session has no metastore, so its catalog entries end with the process"
        )
    return MartCatalog(
        Mart.open(inputs.spark, args.mart, args.layout, default=Layout.TENANT_DAYS)
    )


def _create_mart(inputs: Inputs, args: argparse.Namespace) -> None:
    """Create catalog tables for the listed tenants and publish their rule, stock and report views."""
    catalog = _open_catalog(inputs, args)
    tenants = get_tenant_names(_load_tenant_list(inputs, args))
    catalog.create(tenants, args.recreate)
    if args.calendar:
        calendar_df = read_typed_csv(
            inputs.spark, args.calendar, calendars.CALENDAR_COLUMNS, trim=True
        )
        published.load_calendar(catalog, calendar_df)
    else:
        published.load_calendar(
            catalog, calendars.calendar_dim(inputs.pos), replace=False
        )
    published.publish_alert_views(catalog, inputs, tenants)
    published.publish_report_views(catalog, inputs, tenants, args.as_of)


def _upgrade(inputs: Inputs, args: argparse.Namespace) -> DataFrame:
    """Migrate the selected or all listed tenants from the single-source mart to the current one and report results."""
    tenants = args.tenants or get_tenant_names(_load_tenant_list(inputs, args))
    return upgrade.upgrade_tenants(
        _open_catalog(inputs, args), tenants, inputs.load_log
    )


def _repair(inputs: Inputs, args: argparse.Namespace) -> DataFrame:
    """Repair stored lost sales and availability alerts that are stale after restatements."""
    return repair.repair_stale_alerts(
        inputs, _open_mart(inputs, args), args.source, args.run_ts
    )


def _backfill(inputs: Inputs, args: argparse.Namespace) -> None:
    """Run the initial load: forecast first, then lost sales and all alerts."""
    runs.run_backfill(
        inputs,
        _open_mart(inputs, args, args.layout),
        args.run_ts,
        args.as_of,
        args.tenants,
        args.since,
    )


def _onboard(inputs: Inputs, args: argparse.Namespace) -> DataFrame:
    """Run the initial load for the listed tenants, partitioned by tenant, and report results."""
    mart = _open_mart(inputs, args, args.layout or Layout.TENANT_DAYS)
    return runs.onboard_tenants(
        inputs, mart, _load_tenant_list(inputs, args), args.run_ts, args.as_of
    )


def _daily(inputs: Inputs, args: argparse.Namespace) -> None:
    """Process newly loaded and restated dates, then forecast the coming week."""
    runs.run_daily(inputs, _open_mart(inputs, args), args.run_ts, args.tenants)


def _stages(inputs: Inputs, args: argparse.Namespace) -> None:
    """Run individual stages for all tenants, regardless of their configuration."""
    runs.run_stages(
        inputs, _open_mart(inputs, args), args.source, *args.stages, run_ts=args.run_ts
    )


def _refresh_groups(inputs: Inputs, args: argparse.Namespace) -> None:
    """Rebuild both peer-group tables."""
    groups.refresh_peer_groups(
        inputs, _open_mart(inputs, args), args.as_of, args.run_ts
    )


def _model_demand(inputs: Inputs, args: argparse.Namespace) -> None:
    """Write the tenants' forecast requests and run the demand model on them."""
    mart = _open_mart(inputs, args)
    if args.past:
        demand.nowcast_demand(inputs, mart, args.tenants, args.run_ts)
    elif not args.last_day:
        runs.run_forecast_cycle(inputs, mart, args.run_ts, args.tenants)
    elif not args.tenants:
        raise SystemExit("--last-day needs --tenant")
    else:
        for tenant in args.tenants:
            runs.forecast_ad_hoc(
                inputs, mart, tenant, args.last_day, args.days, args.run_ts
            )


def _watch(inputs: Inputs, args: argparse.Namespace) -> None:
    """Stream the load log and run each tenant's configured daily job as its loads arrive."""
    mart = _open_mart(inputs, args)
    job = (
        AlertsOnArrival(inputs, mart, args.only_source)
        if args.only_source
        else DailyOnArrival(inputs, mart)
    )
    job.start(args.every, args.files_per_batch).awaitTermination()


def _follow(inputs: Inputs, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table in the mart's streams directory as fact files arrive."""
    job = _TABLE_STREAMS[args.table](inputs, f"{args.mart}/streams/{args.table}")
    job.start(args.every, args.files_per_batch).awaitTermination()
    return job.result()


def _sql(inputs: Inputs, args: argparse.Namespace) -> DataFrame:
    """Query the mart's tables and published views."""
    register_views(inputs, _open_mart(inputs, args), _resolve_as_of_date(inputs, args))
    return inputs.spark.sql(args.statement)


def _query(inputs: Inputs, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    query = discover_queries()[args.name]
    defaults = _get_query_defaults(query)
    overrides = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise SystemExit(f"{args.name} has no parameter {name!r}")
        overrides[name] = _PARAMETER_PARSERS[type(defaults[name])](text)
    return query(inputs.spark, inputs.folder, **overrides)


_COMMANDS = {
    "create-mart": (
        _create_mart,
        "--mart",
        "--tenant-list",
        "--recreate",
        "--layout",
        "--calendar",
        "--as-of",
    ),
    "upgrade": (
        _upgrade,
        "--mart",
        "--tenant",
        "--tenant-list",
        "--layout",
        "--output",
    ),
    "backfill": (
        _backfill,
        "--mart",
        "--run-ts",
        "--as-of",
        "--since",
        "--tenant",
        "--layout",
    ),
    "onboard": (
        _onboard,
        "--mart",
        "--run-ts",
        "--as-of",
        "--tenant-list",
        "--layout",
        "--output",
    ),
    "daily": (_daily, "--mart", "--run-ts", "--tenant"),
    "stages": (_stages, "--mart", "--run-ts", "--source", "stages"),
    "repair": (_repair, "--mart", "--run-ts", "--source", "--output"),
    "refresh-groups": (_refresh_groups, "--mart", "--run-ts", "--as-of"),
    "model-demand": (
        _model_demand,
        "--mart",
        "--run-ts",
        "--tenant",
        "--last-day",
        "--days",
        "--past",
    ),
    "watch": (_watch, "--mart", "--only-source", "--every", "--files-per-batch"),
    "follow": (_follow, "--mart", "--every", "--files-per-batch", "--output", "table"),
    "sql": (_sql, "--mart", "--as-of", "--output", "statement"),
    "query": (_query, "name", "--set", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfgap", description="Retail shelf alerts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (job, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--input", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            parameters = "".join(
                f" [{parameter}={value}]"
                for parameter, value in _get_query_defaults(query).items()
            )
            print(f"{name}{parameters}\n    {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "query" and args.name not in discover_queries():
        parser.error(f"there is no query named {args.name!r}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfgap").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"shelfgap {args.command}")
    result = args.job(Inputs(spark, args.input), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(60, truncate=False)
