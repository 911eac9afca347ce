"""Incremental updates to stored revenue tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import sum_if
from nightaudit.functions.predicates import any_of
from nightaudit.incremental.ledger import IncrementalBookingTable
from nightaudit.operators.frames import literal_frame
from nightaudit.plans import gold
from nightaudit.plans.reconciliation import reconcile_by_month
from nightaudit.schemas import DATE, MONEY_SUM, build_schema
from nightaudit.sources.tables import KeyedTable
from nightaudit.warehouse import Warehouse, catalog


class RevenueRollup:
    """An incrementally maintained aggregate of booking revenue by month and the target table's other key columns.

    Each write records the bookings table version it reflects, so changes are applied exactly once even if a job fails
    between the bookings write and the rollup write.
    """

    def __init__(
        self,
        source: IncrementalBookingTable,
        target: catalog.CatalogEntry[KeyedTable] = catalog.LIVE_REVENUE,
    ) -> None:
        self.ledger = source
        self.table = source.warehouse.table(target)
        self.by = [key for key in self.table.keys if key != "month"]

    def read(self) -> DataFrame:
        return self.table.read_or_empty()

    def catch_up(self) -> None:
        """Apply the booking changes since the last call, rewriting only the affected groups."""
        synced_version = self.table.follows()
        latest_version = self.ledger.table.version_number()
        if synced_version == latest_version:
            return
        changes = self.ledger.movements(since=synced_version)
        if changes is None:
            self.table.replace(
                gold.monthly_revenue(self.ledger.bookings(), *self.by),
                follows=latest_version,
            )
            return
        totals = self.table.plus(self._net_change(changes))
        revenue = F.when(F.col("confirmed_bookings") > 0, F.col("total_revenue")).cast(
            MONEY_SUM
        )
        updates = totals.withColumn("total_revenue", revenue).withColumn(
            "adr", gold.adr()
        )
        self.table.merge(
            updates, deleted=F.col("total_bookings") == 0, follows=latest_version
        )

    def _net_change(self, changes: DataFrame) -> DataFrame:
        signed_changes = changes.withColumn(
            "total_amount", F.expr("if(sign > 0, total_amount, -total_amount)")
        )
        return signed_changes.groupBy(*self.by, gold.checkin_month()).agg(
            F.zeroifnull(sum_if(gold.is_confirmed(), "sign")).alias(
                "confirmed_bookings"
            ),
            F.zeroifnull(sum_if(gold.is_cancelled(), "sign")).alias(
                "cancelled_bookings"
            ),
            F.sum("sign").alias("total_bookings"),
            sum_if(gold.is_confirmed(), "total_amount").alias("total_revenue"),
        )


def restate_months(
    warehouse: Warehouse, bookings: DataFrame, months: Iterable[date]
) -> None:
    """Recompute the given months of the stored revenue table from clean bookings, leaving other months unchanged.

    A recomputed month with no remaining bookings is deleted.
    """
    month_starts = sorted({month.replace(day=1) for month in months})
    # Filter on date ranges: Parquet predicate pushdown works on the date column, but not on a derived month.
    date_filters = [
        F.col("checkin_date").between(start, F.last_day(F.lit(start)))
        for start in month_starts
    ]
    revenue = gold.monthly_revenue(
        bookings.filter(any_of([F.lit(False), *date_filters]))
    )
    target_months = literal_frame(
        warehouse.spark, [(start,) for start in month_starts], build_schema(month=DATE)
    )
    warehouse.monthly_revenue.merge(
        target_months.join(revenue, "month", "left"), deleted=F.isnull("total_bookings")
    )


def reconcile_months(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    """Save and return the monthly reconciliation of the stored revenue table against newer clean bookings."""
    warehouse.monthly_reconciliation.replace(
        reconcile_by_month(bookings, warehouse.monthly_revenue.read())
    )
    return warehouse.monthly_reconciliation.read()
