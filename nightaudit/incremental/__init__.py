"""Incremental table updates between full refreshes, and change metrics."""
