"""Update a warehouse incrementally, without a full refresh.

apply      propagate CSV files of changed hotels and bookings through silver to the reconciled dashboard
merge      merge a CSV file of bookings into silver and the live revenue tables, leaving reported months closed
reconcile  show the monthly differences between reported revenue and silver
restate    recompute reported revenue and the dashboard for selected months, leaving the others closed
recheck    finish an interrupted merge by revalidating every silver table against its parent
compact    compact merged changes into the silver tables and bucket them to minimize the cost of future merges
archive    move the runs that ended before a date from the reject table and the run log to their archives
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from nightaudit.audit.archive import archive_runs
from nightaudit.cli.common import (
    show_preview,
    create_sized_session,
    create_warehouse_parser,
)
from nightaudit.incremental.batches import apply_batch, update_silver
from nightaudit.incremental.ledger import IncrementalBookingTable
from nightaudit.incremental.revenue import (
    RevenueRollup,
    reconcile_months,
    restate_months,
)
from nightaudit.plans.entities import BOOKINGS, ENTITIES, HOTELS, Entity
from nightaudit.refresh.steps import publish_reports
from nightaudit.sources.csv_files import read_csv
from nightaudit.sources.scratch import materialize
from nightaudit.warehouse import Warehouse, catalog


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def main(argv: Sequence[str] | None = None) -> None:
    parser = create_warehouse_parser(__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    apply_parser = subparsers.add_parser("apply")
    apply_parser.add_argument(
        "--hotels", help="a CSV file or folder with the hotel columns"
    )
    apply_parser.add_argument(
        "--bookings", help="a CSV file or folder with the booking columns"
    )
    subparsers.add_parser("merge").add_argument(
        "bookings", help="a CSV file or folder with the booking columns"
    )
    subparsers.add_parser("reconcile")
    subparsers.add_parser("restate").add_argument(
        "months", nargs="+", type=month, metavar="YYYY-MM"
    )
    subparsers.add_parser("recheck").set_defaults(bookings=None)
    subparsers.add_parser("compact")
    subparsers.add_parser("archive").add_argument(
        "before", type=datetime.fromisoformat, help="a date or time, in UTC"
    )
    args = parser.parse_args(argv)

    warehouse = Warehouse(create_sized_session(args.warehouse), args.warehouse)
    if args.command != "archive" and not all(
        warehouse.silver(entity).exists() for entity in ENTITIES
    ):
        parser.error("the warehouse has no silver tables yet; run build_silver first")

    if args.command == "apply":
        hotels = _read(warehouse, args.hotels, HOTELS)
        bookings = _read(warehouse, args.bookings, BOOKINGS)
        show_preview(apply_batch(warehouse, hotels, bookings))
    elif args.command in ("merge", "recheck"):
        update_silver(warehouse, bookings=_read(warehouse, args.bookings, BOOKINGS))
        for target in (catalog.LIVE_HOTEL_REVENUE, catalog.LIVE_REVENUE):
            RevenueRollup(IncrementalBookingTable(warehouse), target).catch_up()
        show_preview(warehouse.table(catalog.LIVE_REVENUE).read().orderBy("month"))
    elif args.command == "reconcile":
        show_preview(
            reconcile_months(warehouse, warehouse.bookings).orderBy(
                "month", "check_name"
            )
        )
    elif args.command == "restate":
        restate_months(warehouse, warehouse.bookings, args.months)
        publish_reports(warehouse)
        show_preview(warehouse.dashboard.read().orderBy("month"))
    elif args.command == "compact":
        for entity in ENTITIES:
            warehouse.silver(entity).compact()
    else:
        print(f"Archived {archive_runs(warehouse, args.before)} runs")


def _read(warehouse: Warehouse, path: str | None, entity: Entity) -> DataFrame | None:
    return materialize(read_csv(warehouse.spark, path, entity.schema)) if path else None


if __name__ == "__main__":
    main()
