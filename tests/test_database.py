"""Tests for the JDBC source and sink, using Derby embedded in the Spark process."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from nightaudit.plans.entities import ENTITIES
from nightaudit.schemas import PAYMENTS
from nightaudit.sources.database import Database
from tests.oracle import run_sql
from tests.rows import to_row_multiset, make_df, payment


@pytest.fixture
def database(spark):
    return Database.from_session(spark)


def test_replace_overwrites_rows_and_preserves_values(spark, database):
    edge_cases = [
        {},
        {},
        payment(
            payment_id="",
            booking_id=" B1 ",
            payment_status="\U0001f33f'\n",
            paid_amount="-0.01",
        ),
    ]
    df = make_df(
        spark,
        PAYMENTS,
        [*edge_cases, payment(payment_date="1999-12-31", paid_amount="9" * 16 + ".99")],
    )
    database.replace("reloaded", make_df(spark, PAYMENTS, [payment()]))
    assert database.replace("reloaded", df) == 4
    assert to_row_multiset(
        database.query("SELECT * FROM reloaded", split_on="payment_date")
    ) == to_row_multiset(df)


def test_replace_preserves_table_schema(spark, database):
    df = make_df(spark, PAYMENTS, [payment()])
    database.replace("defined", df)
    database.replace("defined", df.drop("payment_date"))
    assert database.query("SELECT * FROM defined").columns == PAYMENTS.names


def test_replace_reloads_when_task_retry_inserts_duplicates(
    spark, database, monkeypatch
):
    df = make_df(spark, PAYMENTS, [payment()])
    original_save = DataFrameWriter.save

    def save_with_duplicates(writer):
        monkeypatch.undo()
        original_save(writer)
        df.write.jdbc(database.url, "repeated", mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicates)
    database.replace("repeated", df)
    assert to_row_multiset(database.query("SELECT * FROM repeated")) == to_row_multiset(
        df
    )


def test_database_url_is_required_on_cluster():
    with pytest.raises(RuntimeError, match="database.url"):
        Database.from_session(
            SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="yarn"))
        )


def test_create_schema_is_idempotent(spark):
    with Database.for_trial(spark) as temp_db:
        for name in ("silver", "SILVER"):
            temp_db.create_schema(name)
        assert (
            temp_db.query(
                "SELECT * FROM sys.sysschemas WHERE schemaname = 'SILVER'"
            ).count()
            == 1
        )
