"""Refresh orchestration, the silver and gold build steps, and the dashboard export.

Each step reads only the previous step's stored output, so a failed refresh is resumed by running the remaining steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from nightaudit.operators.frames import count_table_rows, union_by_name
from nightaudit.plans import gold
from nightaudit.plans.entities import (
    BOOKINGS,
    ENTITIES,
    HOTELS,
    PAYMENTS,
    ROOM_INVENTORY,
    ROOM_TYPES,
    Entity,
)
from nightaudit.plans.reconciliation import reconcile
from nightaudit.refresh.bronze import load_bronze
from nightaudit.session import run_concurrently
from nightaudit.sources.csv_files import CsvOptions, export_csv
from nightaudit.warehouse import Warehouse
from nightaudit.warehouse.run_log import BUILD_GOLD, BUILD_SILVER, LOAD_BRONZE, Run

ALL = "all"
COMMANDS = (LOAD_BRONZE, BUILD_SILVER, BUILD_GOLD, ALL)


def run_command(
    command: str,
    warehouse: Warehouse,
    input_dir: str | None = None,
    options: CsvOptions = CsvOptions(),
) -> Run:
    """Run one step, or ``all`` three in order, under a new run id, stopping at the first failure.

    ``input_dir`` is the directory of source files, required by the commands that load bronze.
    """
    if command not in COMMANDS:
        raise ValueError(
            f"Unknown command {command!r}; choose from {', '.join(COMMANDS)}"
        )
    if command in (LOAD_BRONZE, ALL) and input_dir is None:
        raise ValueError(f"{command} needs a folder of inputs")
    run = warehouse.run_log.start_run()
    if command in (LOAD_BRONZE, ALL):
        load_bronze(warehouse, input_dir, run, options)
    if command in (BUILD_SILVER, ALL):
        build_silver(warehouse, run)
    if command in (BUILD_GOLD, ALL):
        build_gold(warehouse, run)
    return run


def build_silver(warehouse: Warehouse, run: Run | None = None) -> dict[str, int]:
    """Replace the five silver tables, quarantine invalid rows, and log and return the stored row counts.

    Child tables are validated against the stored parent table, so no table is cleaned twice.
    """
    run = run or warehouse.run_log.start_run()
    with warehouse.run_log.step(run, BUILD_SILVER) as record:
        rebuild_tables(warehouse, HOTELS)
        rebuild_tables(warehouse, ROOM_TYPES, BOOKINGS, ROOM_INVENTORY)
        downstream_jobs = [
            partial(rebuild_tables, warehouse, PAYMENTS),
            partial(quarantine, warehouse, ENTITIES, run),
        ]
        run_concurrently(warehouse.spark, downstream_jobs)
        warehouse.save_rules()
        tables = {entity.name: warehouse.clean(entity) for entity in ENTITIES}
        counts = count_table_rows(
            {**tables, "rejected_rows_this_run": warehouse.rejects.of_run(run)}
        )
        record.message = format_row_counts(counts)
    return counts


def build_gold(warehouse: Warehouse, run: Run | None = None) -> DataFrame:
    """Replace the three gold tables, then save and return the reconciliation of stored revenue against silver."""
    with warehouse.run_log.step(
        run or warehouse.run_log.start_run(), BUILD_GOLD
    ) as record:
        bookings = warehouse.silver(BOOKINGS)
        inventory = warehouse.silver(ROOM_INVENTORY)
        revenue = gold.monthly_revenue(bookings.read())
        occupancy = gold.monthly_occupancy(inventory.read())
        aggregate_jobs = [
            partial(
                warehouse.monthly_revenue.replace,
                revenue,
                follows=bookings.version_number(),
            ),
            partial(
                warehouse.monthly_occupancy.replace,
                occupancy,
                follows=inventory.version_number(),
            ),
        ]
        run_concurrently(warehouse.spark, aggregate_jobs)
        publish_reports(warehouse)
        record.message = "Replaced monthly revenue, monthly occupancy, the dashboard and the reconciliation report"
    return warehouse.reconciliation.read()


def export_dashboard(warehouse: Warehouse, output_path: str) -> None:
    """Write the stored dashboard, which has one row per month of the reporting window, as a single CSV file."""
    export_csv(warehouse.dashboard.read(), output_path, order_by="month")


def rebuild_tables(warehouse: Warehouse, *entities: Entity) -> None:
    """Rebuild the given silver tables from bronze concurrently. Their parent tables must already be stored."""

    def rebuild(entity: Entity) -> None:
        warehouse.store_clean(entity, warehouse.raw(entity))

    run_concurrently(warehouse.spark, [partial(rebuild, entity) for entity in entities])


def publish_reports(warehouse: Warehouse) -> None:
    """Replace the dashboard and the reconciliation report, both from the stored revenue table."""
    revenue = warehouse.monthly_revenue.read()
    report_jobs = [
        partial(
            warehouse.dashboard.replace,
            gold.dashboard(revenue, warehouse.monthly_occupancy.read()),
        ),
        partial(
            warehouse.reconciliation.replace, reconcile(warehouse.bookings, revenue)
        ),
    ]
    run_concurrently(warehouse.spark, report_jobs)


def quarantine(warehouse: Warehouse, entities: Iterable[Entity], run: Run) -> None:
    """Append the entities' rejected bronze rows to the reject table in a single write."""
    warehouse.rejects.append(
        union_by_name(map(warehouse.reject_records, entities)), run
    )


def format_row_counts(counts: Mapping[str, int]) -> str:
    return "; ".join(f"{name}={count}" for name, count in counts.items())
