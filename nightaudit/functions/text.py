"""Normalization of ids, names and labels. Trimming removes spaces (U+0020) only, never tabs or no-break spaces."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def normalize_key(text: Column | str) -> Column:
    """Trim the text and replace null with an empty string, so that all missing keys group together."""
    return F.coalesce(F.trim(text), F.lit(""))


def title_case(text: Column | str) -> Column:
    """Trim the text, uppercase its first character and lowercase the rest."""
    trimmed = F.trim(text)
    return F.concat(
        F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substr(trimmed, F.lit(2)))
    )


def title_or_null(text: Column | str) -> Column:
    """Apply ``title_case``, returning null for blank text."""
    return F.when(F.trim(text) != "", title_case(text))


def truncate_text(text: Column | str, max_length: int) -> Column:
    """Truncate the text to ``max_length`` code points, treating null as an empty string."""
    return F.substring(F.coalesce(text, F.lit("")), 1, max_length)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up the key in a small ``mapping``; null if absent. Unlike chained ``when``, this evaluates the key once."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


@dataclass(frozen=True)
class LabelMapping:
    """A mapping from known lowercase spellings to canonical labels, with a default for all other values."""

    spellings: Mapping[str, str]
    default: str

    def recognised(self, text: Column | str) -> Column:
        """Return the canonical label for a known spelling, ignoring case and surrounding spaces; otherwise null."""
        return map_lookup(F.lower(F.trim(text)), self.spellings)

    def normalised(self, col_name: str) -> Column:
        """Return the canonical label, or the default for unknown, blank and null values."""
        text = F.col(col_name)
        # Fast path: most values are already canonical, and passing them through is much cheaper than normalizing them.
        is_canonical = text.isin(*dict.fromkeys(self.spellings.values()))
        return F.when(is_canonical, text).otherwise(
            F.coalesce(self.recognised(text), F.lit(self.default))
        )
