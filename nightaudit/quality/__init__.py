"""Data quality reports on the rows that cleaning drops, modifies or accepts, and the resulting impact."""
