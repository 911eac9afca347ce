"""Parse CSV files of any size into records, using multiple tasks per file.

A task that starts mid-file cannot know whether it is inside a quoted field, but it can compute its block's final
quote state for both cases. The first scan collects those two states, the headers and the checksum. Propagating the
states from the start of each file gives every block's initial quote state, so the second scan can parse records
within each partition. Only records that span a block boundary are shuffled.

Line splits and block boundaries never affect the result: records end at LF, CR or CRLF outside quotes, following the
grammar in ``csv_text``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nightaudit.operators.frames import literal_frame
from nightaudit.schemas import BIGINT, INT, build_schema
from nightaudit.sources.checksums import (
    compute_input_checksum,
    sum_line_hashes,
    with_line_hashes,
)
from nightaudit.sources.csv_text import (
    CsvInputError,
    has_unclosed_quote,
    extract_raw_records,
)

_FIRST_LINE_PATTERN = r"\A[\r\n]*+([^\r\n]*+)"
# A seam ID is the grouping key for the fragments of a record that spans a block boundary.
_BLOCK_PLAN_SCHEMA = build_schema(
    block_id=BIGINT,
    first=BIGINT,
    last=BIGINT,
    header=BIGINT,
    seam_in=BIGINT,
    seam_out=BIGINT,
    layout=ArrayType(INT),
)
# Each plan row is about 100 bytes. With 128 MB blocks, this limit covers over 250 TB in one load.
_MAX_BROADCAST_BLOCKS = 2_000_000


def with_block_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source ``file``, ``file_size`` and ``block`` offset to each row of a batch or streaming text source."""
    spark = text_df.sparkSession
    # Both scans must use the same input splits, which by default depend on the current number of executors.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "value",
    )


@dataclass(frozen=True)
class ScannedLines:
    """Lines from ``with_block_metadata``, split on ``separator``, and the ordered block summaries of each file."""

    lines: DataFrame
    separator: str
    files: Mapping[str, Sequence[Row]]

    @classmethod
    def of(cls, lines_df: DataFrame, separator: str) -> ScannedLines:
        """Run the first scan, collecting one small summary row per input split. Fails on invalid UTF-8."""
        value = F.col("value")
        indexed_df = lines_df.withColumn(
            "position", F.monotonically_increasing_id()
        ).withColumns(
            {
                "block_id": F.xxhash64("file", "block"),
                "from_outside": has_unclosed_quote(value),
                "from_inside": ~value.contains('"')
                | has_unclosed_quote(F.concat(F.lit('"'), value)),
            }
        )
        # A line preserves the quote state, toggles it, or resets it to a value independent of the previous state.
        last_reset = F.max(
            F.expr(
                "if(from_outside = from_inside, struct(position, from_inside AS inside), NULL)"
            )
        )
        toggle_positions = F.collect_list(
            F.expr("if(from_outside AND NOT from_inside, position, NULL)")
        )
        hashed_df = with_line_hashes(indexed_df, value).withColumn(
            "has_text", F.validate_utf8(value).rlike(r"[^\r\n]")
        )
        aggregated_df = hashed_df.groupBy("block_id", "file", "file_size", "block").agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.min(F.when(F.col("has_text"), F.struct("position", "value"))).alias(
                "opening"
            ),
            F.bool_or("from_outside").alias("opens_quotes"),
            last_reset.alias("settled"),
            toggle_positions.alias("flips"),
            sum_line_hashes(F.col("position")).alias("sums"),
        )
        summary_df = aggregated_df.withColumns(
            {
                "flips": F.expr(
                    "size(filter(flips, flip -> flip > coalesce(settled.position, -1)))"
                ),
                "settled": F.col("settled.inside"),
                "opening": F.regexp_extract("opening.value", _FIRST_LINE_PATTERN, 1),
                "opening_position": F.col("opening.position"),
            }
        )
        blocks = sorted(summary_df.collect(), key=attrgetter("file", "block"))
        return cls(
            indexed_df,
            separator,
            {file: list(group) for file, group in groupby(blocks, attrgetter("file"))},
        )

    @property
    def checksum(self) -> str:
        return compute_input_checksum(self.files.values())

    def headers(self) -> dict[str, str]:
        """Return the first non-empty line of each file that has one."""
        header_blocks = {
            file: _find_header_block(blocks) for file, blocks in self.files.items()
        }
        return {file: block.opening for file, block in header_blocks.items() if block}

    def records(self, layouts: Mapping[str, Sequence[int]]) -> DataFrame:
        """Return each non-header ``record`` with its file's ``layout``. Raises eagerly on an unclosed quote."""
        block_plans = list(self._planned_blocks(layouts))
        plan_df = literal_frame(
            self.lines.sparkSession, block_plans, _BLOCK_PLAN_SCHEMA
        )
        if len(block_plans) <= _MAX_BROADCAST_BLOCKS:
            plan_df = F.broadcast(plan_df)
        lines_df = self.lines.join(plan_df, "block_id", "left")
        text_without_header = (
            F.when(
                F.isnull("first"),
                F.raise_error("The input changed while it was being read"),
            )
            .when(
                F.col("position") == F.col("header"),
                F.regexp_replace("value", _FIRST_LINE_PATTERN, ""),
            )
            .otherwise(F.col("value"))
        )
        text_df = lines_df.withColumn("value", text_without_header)
        if any(
            block.opens_quotes
            for file_blocks in self.files.values()
            for block in file_blocks
        ):
            text_df = self._rejoined(
                text_df,
                has_seams=any(block.seam_in is not None for block in block_plans),
            )
        records_df = text_df.select(
            F.explode(extract_raw_records(F.col("value"))).alias("record"), "layout"
        )
        return records_df.filter("record <> ''")

    def _planned_blocks(self, layouts: Mapping[str, Sequence[int]]) -> Iterator[Row]:
        for file, blocks in self.files.items():
            header_block = _find_header_block(blocks)
            seam_in = None
            for block in blocks:
                in_quotes = (
                    seam_in is not None if block.settled is None else block.settled
                )
                # Consecutive boundaries inside quotes share a seam ID, so one ID may cover several complete records.
                seam_out = (
                    (block.block_id if seam_in is None else seam_in)
                    if in_quotes ^ block.flips % 2
                    else None
                )
                yield Row(
                    block_id=block.block_id,
                    first=block.first,
                    last=block.last,
                    header=block.opening_position if block is header_block else None,
                    seam_in=seam_in,
                    seam_out=seam_out,
                    layout=layouts.get(file),
                )
                seam_in = seam_out
            if seam_in is not None:
                raise CsvInputError(f"Unclosed quote in {file}")

    def _rejoined(self, lines_df: DataFrame, has_seams: bool) -> DataFrame:
        """Concatenate lines into chunks that start and end outside quotes."""
        complete_df = (
            _merge_multiline_records_within_blocks(lines_df, self.separator)
            .filter("seam IS NULL")
            .select("value", "layout")
        )
        if not has_seams:
            return complete_df
        boundary_df = lines_df.filter("seam_in IS NOT NULL OR seam_out IS NOT NULL")
        fragments = (
            _merge_multiline_records_within_blocks(boundary_df, self.separator)
            .filter("seam IS NOT NULL")
            .groupBy("seam", "layout")
        )
        sorted_values = F.sort_array(
            F.collect_list(F.struct("block", "position", "value"))
        )["value"]
        return complete_df.unionByName(
            fragments.agg(
                F.array_join(sorted_values, self.separator).alias("value")
            ).drop("seam")
        )


def _find_header_block(blocks: Sequence[Row]) -> Row | None:
    return next((block for block in blocks if block.opening), None)


def _merge_multiline_records_within_blocks(
    lines_df: DataFrame, separator: str
) -> DataFrame:
    """Merge each line that ends inside quotes with the next, tagging cross-block fragments with their ``seam`` ID.

    A window function could do the same, but would shuffle every line.
    """
    first_line_state = F.expr("if(seam_in IS NULL, from_outside, from_inside)")
    is_first = F.expr("position = first")
    is_last = F.expr("position = last")
    prepared_df = lines_df.select(
        *(
            F.when(is_first, first_line_state).otherwise(F.col(name)).alias(name)
            for name in ("from_outside", "from_inside")
        ),
        is_last.alias("is_last"),
        F.when(is_first, F.col("seam_in")).alias("seam_in"),
        F.when(is_last, F.col("seam_out")).alias("seam_out"),
        *("value", "layout", "block", "position"),
    )

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            from_outside, from_inside, is_last = (
                table[name].to_numpy()
                for name in ("from_outside", "from_inside", "is_last")
            )
            toggle_counts = np.cumsum(from_outside & ~from_inside)
            last_reset = np.maximum.accumulate(
                np.where(from_outside == from_inside, np.arange(len(table)), 0)
            )
            in_quotes = (
                from_outside[last_reset] + toggle_counts - toggle_counts[last_reset]
            ) % 2 == 1
            offsets = np.append(0, np.flatnonzero(~in_quotes | is_last) + 1)
            first_rows = table.select(["layout", "block", "position", "seam_in"]).take(
                offsets[:-1]
            )
            seam_ids = pc.coalesce(
                first_rows["seam_in"], table["seam_out"].take(offsets[1:] - 1)
            )
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, table["value"].combine_chunks()),
                separator,
            )
            yield from first_rows.set_column(3, "seam", seam_ids).append_column(
                "value", chunks
            ).to_batches()
            pending_batches = table.slice(offsets[-1]).to_batches()

    return prepared_df.mapInArrow(
        merge_lines,
        "layout array<int>, block long, position long, seam long, value string",
    )
