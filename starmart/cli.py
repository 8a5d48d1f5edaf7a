"""Command-line interface to load a warehouse, run reports on it, or run a single query on a source folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import staging
from starmart.plans.compaction import compact_tables
from starmart.plans.facts import FACT_SALES
from starmart.plans.mart import rebuild_facts
from starmart.plans.recovery import control_totals, line_account
from starmart.plans.refresh import drop_derived_layers, refresh, replay_landing
from starmart.plans.sales_ledger import SALES_LEDGER
from starmart.plans.setup import ALL_TABLES
from starmart.plans.star import Star, stored_star
from starmart.plans.star_import import read_exported_tables, import_star_tables
from starmart.quality.reconciliation import late_lines, build_monthly_reconciliation
from starmart.quality.star_checks import integrity_report
from starmart.registry import find_queries
from starmart.reports import sales
from starmart.reports.dashboards import (
    SUMMARY_TABLES,
    monthly_datasets,
    refresh_dashboards,
)
from starmart.session import build_session
from starmart.sources.snapshots import Sources
from starmart.storage.catalog import Catalog
from starmart.storage.warehouse import Warehouse
from starmart.streaming.retail_calls import (
    COUNTED_CALLS,
    DAILY_SALES,
    DECISIVE_CALLS,
    LIVE_CUSTOMERS,
)
from starmart.streaming.warehouse_loads import STREAMED_ORDERS

STREAMED_TABLES = (
    STREAMED_ORDERS,
    LIVE_CUSTOMERS,
    DECISIVE_CALLS,
    COUNTED_CALLS,
    DAILY_SALES,
)
STORED_TABLES = (*ALL_TABLES, *SUMMARY_TABLES.values(), SALES_LEDGER, *STREAMED_TABLES)

Report = Callable[[Warehouse], DataFrame]


def _make_star_report(
    report: Callable[[Star], DataFrame], *sort_cols: str, ascending: bool = True
) -> Report:
    return lambda warehouse: report(stored_star(warehouse)).orderBy(
        *sort_cols, ascending=ascending
    )


REPORTS: dict[str, Report] = {
    "categories": _make_star_report(
        sales.by_year_and_category, "year", "category_name"
    ),
    "months": _make_star_report(sales.by_month, "year", "month"),
    "customers": _make_star_report(sales.by_customer, "net_amount", ascending=False),
    "products": _make_star_report(sales.by_product, "net_amount", ascending=False),
    "employees": _make_star_report(
        sales.by_employee_and_shipper, "net_amount", ascending=False
    ),
    "geography": _make_star_report(sales.by_geography, "amount_now", ascending=False),
    "supplier-countries": _make_star_report(
        sales.by_supplier_country, "net_amount", ascending=False
    ),
    "subtotals": _make_star_report(
        sales.with_subtotals, "year", "quarter", "category_name"
    ),
    "best-sellers": _make_star_report(
        sales.best_sellers, "year", "category_name", "place"
    ),
    "integrity": _make_star_report(integrity_report, "violations", ascending=False),
    "dashboards": monthly_datasets,
    "audit": lambda warehouse: warehouse.audit.table().orderBy(
        "run_id", ascending=False
    ),
    "manual-changes": lambda warehouse: warehouse.audit.manual_changes().orderBy(
        "run_id"
    ),
    "totals": control_totals,
    "lines": line_account,
    "reconciliation": lambda warehouse: build_monthly_reconciliation(warehouse).orderBy(
        "order_month"
    ),
    "late-lines": late_lines,
    "stage-rejects": lambda warehouse: warehouse.read_rejects(staging.SALES.table),
    "fact-rejects": lambda warehouse: warehouse.read_rejects(FACT_SALES),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to ``sys.argv[1:]``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    sources, warehouse, prefix, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    sources.add_argument("--sources", required=True, help="folder of source tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    prefix.add_argument(
        "--prefix",
        default="starmart",
        help="prefix of the catalog databases (default: starmart)",
    )
    output.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, rows are shown",
    )
    output.add_argument(
        "--rows", type=int, default=20, help="number of rows to show (default: 20)"
    )

    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("refresh", _refresh, sources, warehouse, prefix).add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="snapshot date to load (default: all)",
    )
    add_command("rebuild-facts", _rebuild_facts, warehouse, prefix)
    add_command("rebuild", _rebuild, warehouse, prefix)
    add_command("import-star", _import_star, sources, warehouse, prefix)
    add_command("compact", _compact, warehouse, prefix)
    add_command("report", _report, warehouse, output).add_argument(
        "name", choices=REPORTS
    )
    add_command("obsolete", _obsolete, warehouse)
    add_command("queries", _queries)
    add_command("query", _query, sources, output).add_argument(
        "name", choices=find_queries(), metavar="name"
    )
    return parser


def _refresh(options: argparse.Namespace) -> None:
    """Load source snapshots through all layers and update the dashboards."""
    warehouse = refresh(
        Sources(_create_session(options), options.sources),
        options.warehouse,
        options.date,
        options.prefix,
    )
    _update_dashboards(Catalog(warehouse, options.prefix))


def _rebuild_facts(options: argparse.Namespace) -> None:
    """Reload the fact table from staged sales, including late-arriving and corrected order lines."""
    catalog = Catalog(_open_existing_warehouse(options), options.prefix)
    rebuild_facts(catalog.warehouse, date.today())
    catalog.publish([FACT_SALES])
    _update_dashboards(catalog)


def _rebuild(options: argparse.Namespace) -> None:
    """Drop the staging and mart layers and rebuild their history by replaying the landed batches."""
    catalog = Catalog(_open_existing_warehouse(options), options.prefix)
    drop_derived_layers(catalog)
    replay_landing(catalog)
    _update_dashboards(catalog)


def _import_star(options: argparse.Namespace) -> None:
    """Import an exported star schema into an empty mart, preserving its keys."""
    sources = Sources(_create_session(options), options.sources)
    catalog = Catalog(Warehouse(sources.spark, options.warehouse), options.prefix)
    import_star_tables(catalog.warehouse, read_exported_tables(sources))
    catalog.publish(ALL_TABLES)
    _update_dashboards(catalog)


def _compact(options: argparse.Namespace) -> None:
    """Compact small batches and the audit trail into fewer files."""
    catalog = Catalog(_open_existing_warehouse(options), options.prefix)
    compact_tables(catalog.warehouse, STORED_TABLES)
    catalog.publish(
        [
            table
            for table in STORED_TABLES
            if table in ALL_TABLES or catalog.warehouse.batches(table)
        ]
    )


def _report(options: argparse.Namespace) -> None:
    """Run a report on a loaded warehouse."""
    _write_or_show(REPORTS[options.name](_open_existing_warehouse(options)), options)


def _obsolete(options: argparse.Namespace) -> None:
    """List the folders of superseded and incomplete batches, which can be deleted."""
    warehouse = _open_existing_warehouse(options)
    for table in STORED_TABLES:
        for folder in warehouse.obsolete_folders(table):
            print(folder)


def _queries(_options: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in find_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run one query on a source folder."""
    _write_or_show(
        find_queries()[options.name](_create_session(options), options.sources), options
    )


def _create_session(options: argparse.Namespace) -> SparkSession:
    conf_pairs = (setting.partition("=") for setting in options.conf)
    return build_session(settings={key: value for key, _, value in conf_pairs})


def _open_existing_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(_create_session(options), options.warehouse)
    if not warehouse.audit.filled_tables():
        raise SystemExit(f"No load has finished in {warehouse.root}.")
    return warehouse


def _update_dashboards(catalog: Catalog) -> None:
    refresh_dashboards(catalog.warehouse, date.today())
    catalog.publish(SUMMARY_TABLES.values())
    control_totals(catalog.warehouse).show()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
