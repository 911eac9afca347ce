"""Bulk parsing, validation and fingerprinting of landed files before they are loaded into bronze."""
