"""Parquet tables with append, overwrite and merge support. Each table supports one writer at a time.

Spark's overwrite mode empties a folder before writing, so a failed job would lose the table. Instead, each overwrite
or merge writes to a new versioned folder, which becomes visible only once it is published.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import takewhile

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightaudit.operators import sieve
from nightaudit.operators.dedupe import first_per_key
from nightaudit.operators.frames import literal_frame, union_by_name
from nightaudit.operators.joins import semi_join
from nightaudit.schemas import BIGINT, BOOLEAN, INT, build_schema, get_column_types
from nightaudit.sources.storage import Location
from nightaudit.sources.versions import Draft, Version, VersionLog

DELETED_COLUMN = "_deleted"
SLOT_COLUMN = "_slot"
_VERSION_COLUMN = "_version"
_BUCKET_COLUMN = "_bucket"
_SLOT_BITS = 20
_PAGE_ROWS = 1024
# Every range is checked against every page's min/max statistics, so adjacent ranges are merged down to this limit.
_MAX_SLOT_RANGES = 64


class TableNotBuiltError(LookupError):
    """Raised when a table is read before the step that builds it has run."""


class Table(ABC):
    """A table with a declared schema, stored under one folder that is created on first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    @abstractmethod
    def folders(self) -> list[str]:
        """Return the current data folders, or an empty list if the table has never been written."""

    def exists(self) -> bool:
        return bool(self.folders())

    def read(self) -> DataFrame:
        """Read the current rows. Raises ``TableNotBuiltError`` if the table has never been written."""
        folders = self.folders()
        if not folders:
            raise TableNotBuiltError(self.path)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_or_empty(self) -> DataFrame:
        try:
            return self.read()
        except TableNotBuiltError:
            return literal_frame(self.spark, [], self.schema)


class AppendTable(Table):
    """An append-only Parquet table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def folders(self) -> list[str]:
        return [self.path] if Location(self.spark, self.path).exists() else []

    def append(self, df: DataFrame) -> None:
        writer = df.to(self.schema).write.partitionBy(*self.partition_by).mode("append")
        writer.parquet(self.path, compression=_get_compression_codec(self.spark))


class BatchTable(Table):
    """An append-only streaming sink. Each micro-batch is published separately; appends are idempotent by batch ID."""

    def folders(self) -> list[str]:
        batch_paths = Location(self.spark, self.path).glob("batch-*")
        return [
            version.folder
            for path in batch_paths
            for version in VersionLog(self.spark, path).current()
        ]

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_table = SnapshotTable(
            self.spark, f"{self.path}/batch-{batch_id:08d}", self.schema
        )
        if not batch_table.exists():
            batch_table.replace(df)


class SnapshotTable(Table):
    """A table that is overwritten atomically. Readers see the previous snapshot until the new one is published."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schema)
        self._log = VersionLog(spark, path)

    def folders(self) -> list[str]:
        return [version.folder for version in self._log.current()]

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return list(self._log.history())[::-1]

    def version_number(self) -> int:
        """Return the latest version number, or 0 if the table has never been written."""
        return next((version.number for version in self._log.history()), 0)

    def follows(self) -> int | None:
        """Return the upstream version or batch ID recorded by the last write, if any."""
        return next((version.follows for version in self._log.history()), None)

    def stage(self, df: DataFrame, follows: int | None = None) -> Draft:
        """Write the next snapshot without publishing it."""
        return _write_draft(
            self._log.start(is_full=True, follows=follows), df.to(self.schema).write
        )

    def replace(self, df: DataFrame, follows: int | None = None) -> None:
        self.stage(df, follows).publish()

    def superseded(self) -> list[str]:
        """Return the folders that predate the latest full snapshot and still exist."""
        old_versions = self.versions()[: -len(self.folders())]
        return [
            version.folder
            for version in old_versions
            if Location(self.spark, version.folder).exists()
        ]


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per non-null key, supporting batched upserts and deletes.

    A merge writes only the changed rows, and reads apply these deltas to the latest full snapshot. Every
    ``compact_after`` merges, the table is compacted if the deltas total at least 10% of the snapshot's size. A deleted
    row is kept as a tombstone with its last values. Tombstones and the writer's internal ``hidden`` columns are
    exposed only by ``entries`` and ``changes_since``.

    Key lookups use data skipping. Every file is sorted by a hash of the first key column (its slot) and has small
    pages, which Parquet skips using min/max statistics. Compaction also buckets the rows by that hash, so most files
    are pruned entirely. A plain overwrite skips bucketing to avoid a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        hidden: StructType = StructType(),
        compact_after: int = 50,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_after = compact_after
        metadata_types = {
            DELETED_COLUMN: BOOLEAN,
            _VERSION_COLUMN: BIGINT,
            SLOT_COLUMN: INT,
        }
        self._stored_schema = build_schema(
            **get_column_types(schema), **get_column_types(hidden), **metadata_types
        )

    def read(self) -> DataFrame:
        return (
            self._overlaid()
            .filter(f"NOT {DELETED_COLUMN}")
            .selectExpr(*self.schema.names)
        )

    def entries(
        self, keys_df: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Return rows and tombstones with ``DELETED_COLUMN``, optionally filtered to the keys in ``keys_df``.

        ``keys_df`` must include the first key column. Its hash slots, at most 2 ** 20, are collected to the driver.
        Setting ``exact=False`` avoids a shuffle for large batches but may return a few false positives.
        """
        if keys_df is None:
            return self._overlaid().drop(_VERSION_COLUMN, SLOT_COLUMN)
        versions = self._log.current()
        join_keys = [key for key in self.keys if key in keys_df.columns]
        if not versions:
            return self._scan(versions).drop(_VERSION_COLUMN, SLOT_COLUMN)
        slots, counts = (
            column.to_numpy()
            for column in keys_df.groupBy(self._slot()).count().toArrow().columns
        )
        filter_by_keys = sieve.picked if exact else sieve.candidates
        matched_df = filter_by_keys(
            self._scan(versions, np.sort(slots)),
            keys_df.select(*join_keys),
            int(counts.sum()),
        )
        return (self._newest(matched_df) if len(versions) > 1 else matched_df).drop(
            _VERSION_COLUMN, SLOT_COLUMN
        )

    def look_up(self, keys_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return the matching rows from ``entries``, excluding tombstones and internal columns."""
        return (
            self.entries(keys_df, exact)
            .filter(f"NOT {DELETED_COLUMN}")
            .selectExpr(*self.schema.names)
        )

    def plus(self, increments_df: DataFrame) -> DataFrame:
        """Return the sum of the increments and the stored values of the same columns, one row per input key."""
        sums = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.keys
        ]
        return (
            increments_df.union(
                self.look_up(increments_df).select(*increments_df.columns)
            )
            .groupBy(*self.keys)
            .agg(*sums)
        )

    def changes_since(self, version_number: int | None) -> DataFrame | None:
        """Return all rows merged after the given version, or None if none is given or the table was since replaced."""
        if version_number is None:
            return None
        newer_versions = list(
            takewhile(
                lambda version: version.number > version_number, self._log.history()
            )
        )
        delta_versions = [
            v
            for v in newer_versions
            if not v.is_full and Location(self.spark, v.folder).exists()
        ]
        if (
            newer_versions
            and len(delta_versions) != newer_versions[0].number - version_number
        ):
            return None
        return self._scan(delta_versions).drop(_VERSION_COLUMN, SLOT_COLUMN)

    def slotted(self, df: DataFrame) -> DataFrame:
        """Add ``SLOT_COLUMN``, the hash that files are sorted by, if missing. Input sorted by it is not re-sorted."""
        return (
            df
            if SLOT_COLUMN in df.columns
            else df.withColumn(SLOT_COLUMN, self._slot())
        )

    def stage(self, df: DataFrame, follows: int | None = None) -> Draft:
        return self._written(
            df, F.lit(False), self._log.start(is_full=True, follows=follows)
        )

    def reset(self, df: DataFrame, deleted: Column, follows: int | None = None) -> None:
        """Overwrite the table, storing rows that match the ``deleted`` condition as tombstones."""
        self._written(
            df, deleted, self._log.start(is_full=True, follows=follows)
        ).publish()

    def merge(
        self, df: DataFrame, deleted: Column | None = None, follows: int | None = None
    ) -> None:
        """Upsert the rows, one per key, and delete the keys of rows that match the ``deleted`` condition."""
        draft = self._log.start(is_full=False, follows=follows)
        self._written(df, F.lit(False) if deleted is None else deleted, draft).publish()
        base_path, *delta_paths = self.folders()
        if delta_paths and len(delta_paths) % self.compact_after == 0:
            base_bytes, *delta_bytes = (
                Location(self.spark, path).total_bytes()
                for path in (base_path, *delta_paths)
            )
            if sum(delta_bytes) * 10 >= base_bytes:
                self.compact()

    def compact(self, buckets: int | None = None) -> None:
        """Compact the table into one full snapshot with the same contents and version number.

        ``buckets`` defaults to the number of shuffle partitions.
        """
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        draft = self._log.start(
            is_full=True,
            number=self.version_number(),
            follows=self.follows(),
            buckets=buckets,
        )
        self._written(self._overlaid(), F.col(DELETED_COLUMN), draft).publish()

    def _written(self, df: DataFrame, deleted: Column, draft: Draft) -> Draft:
        metadata_columns = {
            DELETED_COLUMN: deleted,
            _VERSION_COLUMN: F.lit(draft.version.number),
        }
        output_df = (
            self.slotted(df).withColumns(metadata_columns).to(self._stored_schema)
        )
        if draft.version.buckets:
            bucket = F.shiftright(
                F.col(SLOT_COLUMN).cast(BIGINT) * draft.version.buckets, _SLOT_BITS
            )
            bucketed_df = output_df.withColumn(_BUCKET_COLUMN, bucket).hint(
                "rebalance", _BUCKET_COLUMN
            )
            writer = bucketed_df.sortWithinPartitions(
                _BUCKET_COLUMN, SLOT_COLUMN
            ).write.partitionBy(_BUCKET_COLUMN)
        else:
            writer = output_df.sortWithinPartitions(SLOT_COLUMN).write
        return _write_draft(
            draft, writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        )

    def _overlaid(self) -> DataFrame:
        versions = self._log.current()
        if not versions:
            raise TableNotBuiltError(self.path)
        if len(versions) == 1:
            return self._scan(versions)
        changes_df = self._scan(versions[1:])
        unchanged_df = sieve.bloom_anti_join(
            self._scan(versions[:1]), self._keys_of(changes_df)
        )
        return unchanged_df.unionByName(
            self._newest(changes_df) if len(versions) > 2 else changes_df
        )

    def _keys_of(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(*self.keys)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [F.desc(_VERSION_COLUMN)])

    def _slot(self) -> Column:
        return F.expr(
            f"int(shiftrightunsigned(xxhash64({self.keys[0]}), {64 - _SLOT_BITS}))"
        )

    def _scan(
        self, versions: Sequence[Version], slots: np.ndarray | None = None
    ) -> DataFrame:
        """Read the versions' stored rows. Sorted ``slots`` prune the scan, but rows in other slots may remain."""
        if not versions or (slots is not None and not len(slots)):
            return literal_frame(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema)
        unbucketed_paths = [
            version.folder for version in versions if not version.buckets
        ]
        scans = [reader.parquet(*unbucketed_paths)] if unbucketed_paths else []
        for version in filter(lambda v: v.buckets, versions):
            df = reader.schema(
                StructType([*self._stored_schema]).add(_BUCKET_COLUMN, INT)
            ).parquet(version.folder)
            if slots is not None:
                bucket_ids = np.unique(
                    slots.astype(np.int64) * version.buckets >> _SLOT_BITS
                )
                df = df.filter(
                    f"{_BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids))})"
                )
            scans.append(df.drop(_BUCKET_COLUMN))
        return (
            union_by_name(scans)
            if slots is None
            else union_by_name(scans).filter(_build_slot_range_predicate(slots))
        )


class GroupedTable(KeyedTable):
    """A keyed table that allows multiple rows per key. A merge replaces all rows for each key in its input."""

    def _keys_of(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(*self.keys).distinct()

    def _newest(self, df: DataFrame) -> DataFrame:
        return semi_join(
            df,
            df.groupBy(*self.keys).agg(F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)),
            *self.keys,
            _VERSION_COLUMN,
        )


def _get_compression_codec(spark: SparkSession) -> str:
    """Return the session's codec, or zstd if unset. Spark's default compresses hash-ordered IDs poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def _write_draft(draft: Draft, writer: DataFrameWriter) -> Draft:
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    try:
        writer.parquet(
            draft.folder.path, compression=_get_compression_codec(draft.log.spark)
        )
    except Exception:
        draft.discard()
        raise
    return draft


def _build_slot_range_predicate(slots: np.ndarray) -> str:
    """Build a SQL predicate that covers the sorted slots and excludes the widest gaps between them.

    Returns ``"true"`` if the ranges span more than half of all slots, since filtering would not be worthwhile.
    """
    gap_indices = np.sort(np.argsort(-np.diff(slots))[: _MAX_SLOT_RANGES - 1])
    lows = slots[np.append(0, gap_indices + 1)]
    highs = slots[np.append(gap_indices, -1)]
    if 2 * np.sum(highs - lows) > 1 << _SLOT_BITS:
        return "true"
    return " OR ".join(
        f"({SLOT_COLUMN} >= {low} AND {SLOT_COLUMN} <= {high})"
        for low, high in zip(lows, highs, strict=True)
    )
