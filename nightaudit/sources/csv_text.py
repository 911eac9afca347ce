"""CSV grammar as column expressions, shared by files, streams and tables of landed files.

Spark's built-in reader handles line endings and blank records inconsistently across modes, and reads a file with
quoted line breaks in a single task.

Records end at LF, CR or CRLF outside quotes, and empty lines are skipped. A double quote opens quoting only at the
start of a field; inside it, a quote is escaped by doubling. Backslashes are literal and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every quantifier is possessive, so matching takes linear time and constant stack space on text of any length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BALANCED_QUOTES_PATTERN = (
    rf'\A(?:[^"]++|(?<=[^,\r\n])"|"{_QUOTED_CONTENT_PATTERN}")*+\z'
)
_QUOTED_PREFIX_PATTERN = rf'\A"({_QUOTED_CONTENT_PATTERN})"'


class CsvInputError(ValueError):
    """Raised when CSV input cannot be loaded because its header or quoting is invalid."""


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(_BALANCED_QUOTES_PATTERN)


def parse_records(text: Column) -> Column:
    """Parse text with balanced quotes into records, header first, each an array of unquoted fields."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0), split_fields
    )


def parse_header(text: Column) -> Column:
    """Return the unquoted header fields, or a single empty field if there is no header."""
    return split_fields(F.regexp_extract(text, _RECORD_PATTERN, 0))


def extract_raw_records(text: Column) -> Column:
    """Split text with balanced quotes into raw record strings. Empty lines may produce empty records."""
    lines = F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n")
    records = F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    ).otherwise(lines)
    return F.when(text.contains("\r") | text.contains("\n"), records).otherwise(
        F.array(text)
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote_field)).otherwise(
        F.split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PREFIX_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_replace(field, _QUOTED_PREFIX_PATTERN, "")),
    ).otherwise(field)
