"""Incremental silver tables: batch upserts and propagation of parent table changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.operators import sieve
from nightaudit.operators.joins import lookup_join
from nightaudit.plans import silver
from nightaudit.plans.entities import BOOKINGS, PAYMENTS, Entity
from nightaudit.schemas import REVENUE_CONTRIBUTION
from nightaudit.sources.tables import DELETED_COLUMN
from nightaudit.warehouse import Warehouse


class ChildTable:
    """A silver table that maintains referential integrity with its parent table.

    Rows without a valid parent are stored as tombstones, so they can be restored without rereading raw data. Each write
    records the parent version it reflects, so no changes are lost if a job fails between the parent and child writes.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity) -> None:
        self.warehouse = warehouse
        self.entity = entity
        self.table = warehouse.silver(entity)

    def recheck(self) -> None:
        """Restore or soft-delete rows whose parent became valid or was deleted. No-op if the table does not exist."""
        synced_version = self.table.follows()
        latest_version = self.warehouse.parent_version(self.entity)
        if synced_version == latest_version or not self.table.exists():
            return
        parent_table = self.warehouse.silver(self.entity.parent)
        parent_key = self.entity.parent.key
        changes = parent_table.changes_since(synced_version)
        if changes is None:
            rows = self.table.entries()
            parents = parent_table.read()
        else:
            changed_keys = changes.select(parent_key)
            if self.table.keys[0] == parent_key:
                rows = self.table.entries(changed_keys)
            else:
                rows = sieve.picked(
                    self.table.entries(), changed_keys, changed_keys.count()
                )
            parents = parent_table.look_up(changed_keys, exact=False)
        validated = silver.with_validity(
            self.entity, rows.withColumns(self._notes()), parents, self.warehouse.rules
        )
        self.table.merge(
            validated.filter(F.col("valid") == F.col(DELETED_COLUMN)),
            ~F.col("valid"),
            follows=latest_version,
        )

    def _notes(self) -> dict[str, Column]:
        """Return the pre-image columns that a new row version records about the stored row it replaces."""
        return {}


class IncrementalTable(ChildTable):
    """An incrementally updated silver hotels or bookings table, equivalent to a full refresh from all its raw rows.

    If a key's top-ranked version is invalid, it is kept as a tombstone so that a late-arriving older valid version
    cannot replace it. Since only the top-ranked version matters, merges are idempotent and order-independent.
    """

    def load(self, raw: DataFrame) -> None:
        """Fully refresh the table from a complete set of raw rows."""
        self.warehouse.store_clean(self.entity, raw)

    def merge(self, raw: DataFrame) -> None:
        """Upsert or delete the keys whose incoming version outranks the stored one.

        Every batch, including a replay, is also appended to bronze so that rebuilding silver does not undo the merge.
        """
        entity, warehouse = self.entity, self.warehouse
        warehouse.late_rows(entity).append(raw)
        self.recheck()
        incoming = silver.normalised(entity, raw)
        sort_key = silver.ranked_row(entity)
        preimage = self._notes()
        existing = (
            self.table.entries(incoming, exact=False)
            .withColumns(preimage)
            .select(entity.key, sort_key.alias("held"), *preimage)
        )
        with warehouse.judged_winners(entity, incoming) as validated:
            updates = lookup_join(validated, existing, entity.key).filter(
                F.isnull("held") | (sort_key < F.col("held"))
            )
            self.table.merge(
                updates, ~F.col("valid"), follows=warehouse.parent_version(entity)
            )


class IncrementalBookingTable(IncrementalTable):
    """``silver.bookings``, whose changes also say what they took away from revenue."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, BOOKINGS)

    def bookings(self) -> DataFrame:
        return self.table.read_or_empty()

    def merge(self, raw: DataFrame) -> None:
        """Merge the batch and propagate the changes to the payments table."""
        super().merge(raw)
        ChildTable(self.warehouse, PAYMENTS).recheck()

    def movements(self, since: int | None) -> DataFrame | None:
        """Return additions (``sign`` 1) and retractions (``sign`` -1) since a version, or None after a full refresh."""
        changes = self.table.changes_since(since)
        if changes is None:
            return None
        additions = changes.filter(~F.col(DELETED_COLUMN)).selectExpr(
            *REVENUE_CONTRIBUTION.names, "1 AS sign"
        )
        return additions.union(
            changes.filter("replaced IS NOT NULL").selectExpr(
                "replaced.*", "-1 AS sign"
            )
        )

    def _notes(self) -> dict[str, Column]:
        return {
            "replaced": F.when(
                ~F.col(DELETED_COLUMN), F.struct(*REVENUE_CONTRIBUTION.names)
            )
        }
