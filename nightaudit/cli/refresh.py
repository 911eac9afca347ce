"""Refresh a warehouse from the five source CSV files.

load_bronze   overwrite the bronze tables from the files in --inputs
build_silver  clean bronze into silver and quarantine invalid rows
build_gold    rebuild the monthly tables and reconcile them against silver
all           run the three steps in order, stopping at the first failure
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import functions as F

from nightaudit.cli.common import (
    show_preview,
    create_sized_session,
    create_warehouse_parser,
)
from nightaudit.refresh.steps import ALL, COMMANDS, run_command
from nightaudit.rules import Rules
from nightaudit.sources.csv_files import CsvOptions
from nightaudit.warehouse import Warehouse
from nightaudit.warehouse.run_log import BUILD_GOLD, LOAD_BRONZE


def main(argv: Sequence[str] | None = None) -> None:
    parser = create_warehouse_parser(__doc__)
    parser.add_argument(
        "command", choices=COMMANDS, type=lambda text: text.strip().lower()
    )
    parser.add_argument(
        "--inputs", help="folder that holds hotels_raw.csv and the other four inputs"
    )
    parser.add_argument(
        "--rules",
        type=Path,
        help="JSON file of settings; default: those the warehouse was built with",
    )
    parser.add_argument(
        "--date-format", help="Spark pattern of the inputs' dates; default: yyyy-MM-dd"
    )
    args = parser.parse_args(argv)
    if args.command in (LOAD_BRONZE, ALL) and not args.inputs:
        parser.error(f"{args.command} needs --inputs")

    rules = (
        Rules.from_json(args.rules.read_text(encoding="utf-8")) if args.rules else None
    )
    warehouse = Warehouse(
        create_sized_session(args.warehouse, args.inputs), args.warehouse, rules
    )
    run = run_command(
        args.command, warehouse, args.inputs, CsvOptions(args.date_format)
    )

    events = (
        warehouse.run_events().filter(F.col("run_id") == run.id).orderBy("ended_at")
    )
    events.select("run_id", "step", "dataset", "status", "message").show(truncate=False)
    if args.command in (BUILD_GOLD, ALL):
        show_preview(warehouse.reconciliation.read())


if __name__ == "__main__":
    main()
