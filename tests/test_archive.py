from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from nightaudit.audit import archive
from nightaudit.cli import update
from nightaudit.schemas import REJECTED_ROWS, RUN_LOG
from nightaudit.sources.versions import Draft
from tests.rows import to_row_multiset, event, make_df, reject

CUT_OFF = datetime(2026, 6, 1)
REJECTS = [
    reject(rejected_id=900, run_id="old"),
    reject(run_id="straddling", rejected_at=CUT_OFF),
]
EVENTS = [
    *[event(run_id="old", ended_at=None)] * 2,
    event(run_id="straddling"),
    event(run_id="undated", started_at=None, ended_at=None),
]


@pytest.fixture
def audited(spark, warehouse):
    warehouse.rejects.adopt(make_df(spark, REJECTED_ROWS, REJECTS))
    warehouse.run_log.adopt(make_df(spark, RUN_LOG, EVENTS))
    return warehouse


def test_archives_whole_runs_exactly_once_after_failure(spark, audited, monkeypatch):
    monkeypatch.setattr(Draft, "publish", lambda draft: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        archive.archive_runs(audited, CUT_OFF)
    assert audited.run_events().count() == 4 and audited.run_log.archived().isEmpty()
    monkeypatch.undo()
    assert [archive.archive_runs(audited, CUT_OFF) for _ in range(2)] == [1, 0]
    expected = [
        ("old", 0, 1, 0, 2),
        ("straddling", 1, 0, 1, 0),
        ("undated", 0, 0, 1, 0),
    ]
    assert to_row_multiset(archive.count_rows_by_run(audited)) == Counter(expected)

    update.main(["--warehouse", audited.root, "archive", "2027-01-01"])
    assert to_row_multiset(
        audited.sql("SELECT * FROM audit_archived_rejected_rows")
    ) == to_row_multiset(make_df(spark, REJECTED_ROWS, REJECTS))
    assert to_row_multiset(
        audited.run_log.archived().union(audited.run_events())
    ) == to_row_multiset(make_df(spark, RUN_LOG, EVENTS))
    assert len(audited.superseded()) == 4


def test_new_reject_ids_exceed_archived_ids_without_table_scan(
    spark, audited, monkeypatch
):
    archive.archive_runs(audited, CUT_OFF)
    rejects_df = make_df(spark, REJECTED_ROWS, [reject()] * 3)
    audited.rejects.append(rejects_df, audited.run_log.start_run())
    monkeypatch.setattr(audited.rejects, "read", None)
    for batch_df in (rejects_df.limit(0), rejects_df):
        audited.rejects.append(batch_df, audited.run_log.start_run())
    monkeypatch.undo()
    assert (
        len(
            to_row_multiset(
                audited.reject_history().filter("rejected_id > 900"), "rejected_id"
            )
        )
        == 6
    )
