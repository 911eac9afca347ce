"""Auditing of past runs using the run log and the reject table."""
