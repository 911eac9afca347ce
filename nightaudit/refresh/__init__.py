"""Refresh pipeline: CSV to bronze, bronze to silver and quarantine, and silver to gold with reconciliation."""

from nightaudit.refresh.bronze import load_bronze, reload_table
from nightaudit.refresh.steps import (
    build_gold,
    build_silver,
    export_dashboard,
    run_command,
)

__all__ = [
    "build_gold",
    "build_silver",
    "export_dashboard",
    "load_bronze",
    "reload_table",
    "run_command",
]
