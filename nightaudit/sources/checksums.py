"""Distributed input file checksums that are independent of partitioning.

Two 60-bit integers are taken from each line's SHA-256. They are summed both unweighted and weighted by line number
to detect changed, added, removed or reordered lines. A file's digest is the SHA-256 of its size and these sums. It is
intended for change detection and is not tamper-proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_PARTS, _PART_DIGITS = 2, 15
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def with_line_hashes(lines: DataFrame, line_col: Column) -> DataFrame:
    """Add the hash columns for ``sum_line_hashes``. Hashing inside the aggregate would rehash each line for every sum."""
    hex_parts = (
        F.substring("_digest", 1 + i * _PART_DIGITS, _PART_DIGITS)
        for i in range(_PARTS)
    )
    hash_cols = {
        f"_part{i}": F.conv(part, 16, 10).cast("long").cast("decimal(19)")
        for i, part in enumerate(hex_parts)
    }
    return (
        lines.withColumn("_digest", F.sha2(line_col, 256))
        .withColumns(hash_cols)
        .drop("_digest")
    )


def sum_line_hashes(position: Column) -> Column:
    """Return the unweighted and position-weighted hash sums for one block of lines with consecutive positions."""
    weight = position.bitwiseAND(_POSITION_MASK).cast("decimal(10)")
    hash_cols = (F.col(f"_part{i}") for i in range(_PARTS))
    return F.array(
        *(
            F.struct(F.sum(part).alias("plain"), F.sum(part * weight).alias("weighted"))
            for part in hash_cols
        )
    )


def compute_input_checksum(blocks_per_file: Iterable[Sequence[Row]]) -> str:
    """Compute a single SHA-256 for a dataset, independent of file names and file order.

    Each file is an ordered sequence of block rows with ``file_size``, ``first`` and ``last`` positions, and ``sums``.
    """
    return _sha256(sorted(map(_compute_file_digest, blocks_per_file)))


def _compute_file_digest(blocks: Sequence[Row]) -> str:
    line_count = 0
    unweighted_sums = [0] * _PARTS
    weighted_sums = [0] * _PARTS
    for block in blocks:
        offset = line_count - (block.first & _POSITION_MASK)
        for i, part in enumerate(block.sums):
            unweighted_sums[i] += int(part.plain)
            weighted_sums[i] += int(part.weighted) + offset * int(part.plain)
        line_count += block.last - block.first + 1
    return _sha256([blocks[0].file_size, *unweighted_sums, *weighted_sums])


def _sha256(values: Iterable[int | str]) -> str:
    return hashlib.sha256(" ".join(map(str, values)).encode()).hexdigest()
