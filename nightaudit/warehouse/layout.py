"""A common interface to warehouse and extract tables, so that every report can run on either."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightaudit import schemas
from nightaudit.operators import sieve
from nightaudit.operators.salting import fits_broadcast
from nightaudit.plans import gold, rejects, silver
from nightaudit.plans.entities import (
    BOOKINGS,
    ENTITIES,
    HOTELS,
    PAYMENTS,
    ROOM_INVENTORY,
    ROOM_TYPES,
    Entity,
)
from nightaudit.rules import Rules
from nightaudit.sources.scratch import (
    materialize_to_folder,
    materialize,
    create_scratch_folder,
)
from nightaudit.sources.storage import Location, ManagedFolder
from nightaudit.sources.tables import (
    SLOT_COLUMN,
    AppendTable,
    KeyedTable,
    SnapshotTable,
)
from nightaudit.warehouse import catalog
from nightaudit.warehouse.audit_folders import (
    RUN_LOG_TABLE,
    REJECTS_TABLE,
    AuditFolders,
)
from nightaudit.warehouse.reject_table import RejectTable
from nightaudit.warehouse.run_log import RunLog

_HAS_PARENT_COLUMN = "_has_parent"
_RULES_FILE = "silver/rules.json"
_MAX_RULES_BYTES = 16 * 1024 * 1024
_SPLIT_BYTES = 32 * 1024 * 1024
# Temp view names are shared by all warehouses in a session.
_VIEW_REGISTRATION_LOCK = Lock()


class HotelData(ABC):
    """Read access to raw tables, clean tables and run history."""

    spark: SparkSession
    rules: Rules

    @abstractmethod
    def raw(self, entity: Entity) -> DataFrame:
        """Return the entity's rows as received from the source."""

    @abstractmethod
    def clean(self, entity: Entity) -> DataFrame:
        """Return the entity's deduplicated, validated rows."""

    @abstractmethod
    def reported_revenue(self) -> DataFrame:
        """Return the monthly revenue table used by the dashboard."""

    @abstractmethod
    def run_events(self) -> DataFrame:
        """Return the run log events of previous runs."""

    @abstractmethod
    def reject_history(self) -> DataFrame:
        """Return the reject records of previous runs."""

    def stored(self, entity: Entity) -> DataFrame:
        """Return the materialized result of ``clean``, so that jobs reading it several times avoid recomputation."""
        return self.clean(entity)

    def clean_or_orphaned(self, entity: Entity) -> DataFrame:
        """Like ``clean``, but may include orphans. Intended for jobs that join to the clean parent table anyway."""
        return self.clean(entity)

    def clean_parent(self, entity: Entity) -> DataFrame | None:
        return self.clean(entity.parent) if entity.parent else None

    def cleaned_afresh(self, entity: Entity) -> DataFrame:
        """Recompute the entity's clean rows from its current raw rows and its parent's clean table."""
        return silver.clean_table(
            entity, self.raw(entity), self.clean_parent(entity), self.rules
        )

    def reject_records(self, entity: Entity) -> DataFrame:
        """Compute the reject records for the entity's current raw rows."""
        return rejects.reject_records(
            entity, self.raw(entity), self.clean_parent(entity), self.rules
        )

    @property
    def hotels(self) -> DataFrame:
        return self.clean(HOTELS)

    @property
    def room_types(self) -> DataFrame:
        return self.clean(ROOM_TYPES)

    @property
    def bookings(self) -> DataFrame:
        return self.clean(BOOKINGS)

    @property
    def payments(self) -> DataFrame:
        return self.clean(PAYMENTS)

    @property
    def inventory(self) -> DataFrame:
        return self.clean(ROOM_INVENTORY)


class Extract(HotelData):
    """A read-only folder of Parquet tables named like ``bookings_raw.parquet``. Clean tables are computed on demand."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = Rules()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self._clean_plans: dict[Entity, DataFrame] = {}

    def raw(self, entity: Entity) -> DataFrame:
        return self._read(entity.dataset, entity.schema)

    def clean(self, entity: Entity) -> DataFrame:
        if entity not in self._clean_plans:
            self._clean_plans[entity] = self.cleaned_afresh(entity)
        return self._clean_plans[entity]

    def stored(self, entity: Entity) -> DataFrame:
        self._clean_plans[entity] = materialize(self.clean(entity))
        return self._clean_plans[entity]

    def clean_or_orphaned(self, entity: Entity) -> DataFrame:
        return silver.clean_table(entity, self.raw(entity), None, self.rules)

    def reported_revenue(self) -> DataFrame:
        return gold.monthly_revenue(self.bookings)

    def run_events(self) -> DataFrame:
        return self._read("past_run_log", schemas.RUN_LOG)

    def reject_history(self) -> DataFrame:
        return self._read("past_rejects", schemas.REJECTED_ROWS)

    def booking_feed(self) -> DataFrame:
        """Read booking messages from the second source: new bookings, amendments and redeliveries."""
        return self._read("booking_feed", schemas.BOOKING_FEED)

    def hotel_feed(self) -> DataFrame:
        """Read hotel rows received after the raw table: late-arriving hotels, corrections and redeliveries."""
        return self._read("hotel_feed", schemas.HOTEL_FEED)

    def landed_files(self) -> DataFrame:
        """Read the landed CSV files, one row per file with its full content."""
        files_df = self._read("csv_files", schemas.LANDED_FILES)
        # Parsing a row costs far more than reading it, so repartition if there are too few input splits for all cores.
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            Location(self.spark, f"{self.folder}/csv_files.parquet").total_bytes()
            < parallelism * _SPLIT_BYTES
        )
        return files_df.repartition(parallelism, "file_id") if is_small else files_df

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


class Warehouse(HotelData):
    """The ``bronze``, ``silver``, ``gold`` and ``audit`` tables under one root folder.

    ``rules`` defaults to the rules that silver was last built with. If ``external_bronze`` is given, that extract's
    Parquet tables are read in place as the bronze layer, instead of tables loaded from CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Rules | None = None,
        external_bronze: HotelData | None = None,
    ) -> None:
        self.spark, self.root = spark, root
        self._given_rules = rules
        self._external_bronze = external_bronze
        self.monthly_revenue = self.table(catalog.MONTHLY_REVENUE)
        self.monthly_occupancy = self.table(catalog.MONTHLY_OCCUPANCY)
        self.dashboard = self.table(catalog.DASHBOARD)
        self.reconciliation = self.table(catalog.RECONCILIATION)
        self.monthly_reconciliation = self.table(catalog.MONTHLY_RECONCILIATION)
        self.audit_folders = AuditFolders(spark, f"{root}/audit")
        self.rejects = RejectTable(self.audit_folders)
        self.run_log = RunLog(self.audit_folders)

    @classmethod
    def temporary(
        cls, spark: SparkSession, source: HotelData | None = None
    ) -> Warehouse:
        """Create an empty warehouse in scratch space, using the raw tables and rules of ``source`` if given."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse").path,
            source.rules if source else Rules(),
            source,
        )

    @cached_property
    def rules(self) -> Rules:
        if self._given_rules:
            return self._given_rules
        rules_file = Location(self.spark, f"{self.root}/{_RULES_FILE}")
        return (
            Rules.from_json(rules_file.read_start(_MAX_RULES_BYTES).decode())
            if rules_file.exists()
            else Rules()
        )

    def save_rules(self) -> None:
        rules_json = self.rules.to_json()
        Location(self.spark, f"{self.root}/{_RULES_FILE}").write_text(rules_json)

    def table(self, entry: catalog.CatalogEntry[catalog.T]) -> catalog.T:
        return entry.open_at(self.spark, f"{self.root}/{entry.folder}")

    def bronze(self, entity: Entity) -> SnapshotTable:
        return self.table(catalog.BRONZE[entity])

    def late_rows(self, entity: Entity) -> AppendTable:
        """Return the table of raw rows merged since the last bronze load. They count as bronze until the next load."""
        folder = f"{self.root}/bronze/late_{entity.dataset}/after-load-{self.bronze(entity).version_number()}"
        return AppendTable(self.spark, folder, entity.schema)

    def silver(self, entity: Entity) -> KeyedTable:
        return self.table(catalog.SILVER[entity])

    def parent_version(self, entity: Entity) -> int | None:
        return self.silver(entity.parent).version_number() if entity.parent else None

    def store_clean(self, entity: Entity, raw_df: DataFrame) -> None:
        """Clean the raw rows and overwrite the entity's silver table. The parent table must be written first.

        Rows that later batches will need are retained as tombstones: otherwise valid rows with no clean parent and,
        in tables that accept amendments, every deduplicated row that fails validation.
        """
        table = self.silver(entity)
        normalised_df = silver.normalised(entity, raw_df)
        parent_version = self.parent_version(entity)
        if table.keys == [entity.key]:
            with self.judged_winners(entity, normalised_df) as validated_df:
                table.reset(
                    validated_df, deleted=~F.col("valid"), follows=parent_version
                )
            return
        valid_df = silver.filter_valid_rows(
            entity, silver.deduplicate_by_key(entity, normalised_df), None, self.rules
        )
        with_parent_key = valid_df.filter(F.isnotnull(entity.parent.key))
        validated_df = silver.with_validity(
            entity, with_parent_key, self.clean_parent(entity), self.rules
        )
        table.reset(validated_df, deleted=~F.col("valid"), follows=parent_version)

    @contextmanager
    def judged_winners(self, entity: Entity, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the normalised rows deduplicated by key, with a ``valid`` column. Read them inside the ``with`` block.

        The parent lookup runs first, so no further shuffle or sort is needed after those for deduplication: they
        spread the rows of a skewed parent key across all tasks and leave them in the silver table's storage order.
        """
        with self._with_parent_flag(entity, df) as flagged_df:
            deduplicated_df = silver.deduplicate_by_key(
                entity, self.silver(entity).slotted(flagged_df), hashed=SLOT_COLUMN
            )
            validated_df = silver.with_validity(
                entity, deduplicated_df, None, self.rules
            )
            yield validated_df.withColumn(
                "valid", F.col("valid") & F.col(_HAS_PARENT_COLUMN)
            ).drop(_HAS_PARENT_COLUMN)

    def raw(self, entity: Entity) -> DataFrame:
        bronze_df = (
            self._external_bronze.raw(entity)
            if self._external_bronze
            else self.bronze(entity).read()
        )
        late_table = self.late_rows(entity)
        return bronze_df.union(late_table.read()) if late_table.exists() else bronze_df

    def clean(self, entity: Entity) -> DataFrame:
        return self.silver(entity).read()

    def reported_revenue(self) -> DataFrame:
        return self.monthly_revenue.read()

    def run_events(self) -> DataFrame:
        return self.run_log.read()

    def reject_history(self) -> DataFrame:
        return self.rejects.read()

    def tables(
        self, entries: Iterable[catalog.CatalogEntry] = catalog.ALL
    ) -> dict[str, DataFrame]:
        """Return the catalog tables that have been built, keyed by name.

        Each DataFrame is a stable snapshot: it lists its files on creation, and runs never modify existing files.
        """
        tables_by_name = {entry.name: self.table(entry) for entry in entries}
        return {
            name: table.read()
            for name, table in tables_by_name.items()
            if table.exists()
        }

    def audit_tables(self) -> dict[str, DataFrame]:
        return {
            f"audit.{REJECTS_TABLE}": self.reject_history(),
            f"audit.{RUN_LOG_TABLE}": self.run_events(),
        }

    def all_tables(self) -> dict[str, DataFrame]:
        archives = {
            REJECTS_TABLE: self.rejects.archived(),
            RUN_LOG_TABLE: self.run_log.archived(),
        }
        return (
            self.tables()
            | self.audit_tables()
            | {f"audit.archived_{name}": df for name, df in archives.items()}
        )

    def create_views(self) -> None:
        """Register the built tables as temp views for ``spark.sql``, e.g. ``silver.hotels`` as ``silver_hotels``."""
        for name, df in self.all_tables().items():
            df.createOrReplaceTempView(name.replace(".", "_"))

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the current tables, using the view names from ``create_views``."""
        with _VIEW_REGISTRATION_LOCK:
            self.create_views()
            return self.spark.sql(query)

    def stored_bytes(self) -> int:
        """Return the total size of the current tables, excluding superseded versions and archives."""
        folders = [
            folder for entry in catalog.ALL for folder in self.table(entry).folders()
        ]
        locations = [
            Location(self.spark, path)
            for path in (
                *folders,
                *map(self.audit_folders.live, (REJECTS_TABLE, RUN_LOG_TABLE)),
            )
        ]
        return sum(
            location.total_bytes() for location in locations if location.exists()
        )

    def superseded(self) -> list[str]:
        """List the folders of table versions that no new reader uses. Expiring them is left to the storage owner."""
        versioned_tables = [
            table
            for table in map(self.table, catalog.ALL)
            if isinstance(table, SnapshotTable)
        ]
        active_suffixes = tuple(
            self.late_rows(entity).path.removeprefix(self.root) for entity in ENTITIES
        )
        late_folders = Location(self.spark, self.root).glob(
            "bronze/late_*/after-load-*"
        )
        folders = [
            folder
            for table in (*versioned_tables, self.audit_folders)
            for folder in table.superseded()
        ]
        return folders + [
            folder for folder in late_folders if not folder.endswith(active_suffixes)
        ]

    @contextmanager
    def _with_parent_flag(self, entity: Entity, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` with a column that flags whether each row has a clean parent.

        If the parent is too large to broadcast, only the distinct foreign keys are joined to it, to avoid shuffling
        every row. The missing keys are materialized for the duration of the ``with`` block, which gives them a known
        size, and are then used to flag the orphans.
        """
        parent_df = self.clean_parent(entity)
        if parent_df is None or fits_broadcast(parent_df):
            yield silver.with_parent_flag(entity, df, parent_df, _HAS_PARENT_COLUMN)
            return
        folder = ManagedFolder(self.spark, self.silver(entity).path, "missing-parents")
        try:
            flagged_df = sieve.flag_matching_keys(
                df,
                materialize_to_folder(
                    silver.find_missing_parent_keys(entity, df, parent_df), folder
                ),
                "_orphan",
            )
            yield flagged_df.withColumn(
                _HAS_PARENT_COLUMN, F.isnotnull(entity.parent.key) & ~F.col("_orphan")
            ).drop("_orphan")
        finally:
            folder.discard()


def open_data(spark: SparkSession, folder: str) -> HotelData:
    """Open the folder as a warehouse if it has a run log, and otherwise as an extract."""
    is_warehouse = Location(
        spark, AuditFolders(spark, f"{folder}/audit").live(RUN_LOG_TABLE)
    ).exists()
    return Warehouse(spark, folder) if is_warehouse else Extract(spark, folder)
