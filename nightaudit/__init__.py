"""A hotel booking warehouse on PySpark: load, clean, quarantine, report and reconcile."""

from nightaudit.rules import Rules
from nightaudit.session import build_session
from nightaudit.warehouse import Extract, Warehouse, open_data

__all__ = ["Extract", "Rules", "Warehouse", "build_session", "open_data"]
