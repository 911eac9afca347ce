from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nightaudit.schemas import BIGINT, TEXT, build_schema
from nightaudit.sources.scratch import create_scratch_folder
from nightaudit.sources.storage import Location
from nightaudit.sources.tables import (
    DELETED_COLUMN,
    AppendTable,
    GroupedTable,
    KeyedTable,
    SnapshotTable,
    TableNotBuiltError,
)
from tests.rows import to_row_multiset, make_df

SCHEMA = build_schema(key=TEXT, value=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(
        spark, SCHEMA, [{"key": key, "value": value} for key, value in values.items()]
    )


@pytest.mark.parametrize("kind", [SnapshotTable, AppendTable])
def test_missing_table_raises_on_read_but_not_on_read_or_empty(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "table"), SCHEMA)
    with pytest.raises(TableNotBuiltError):
        table.read()
    assert not table.exists() and table.read_or_empty().collect() == []


def test_failed_and_unpublished_writes_leave_table_unchanged(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(a=1))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            rows(b=2)
            .repartition(2)
            .withColumn("value", F.raise_error("broken").cast(BIGINT))
        )
    assert len(list(tmp_path.glob("v*"))) == 1
    staged_write = table.stage(rows(c=3))
    before_publish_df = table.read()
    staged_write.publish()
    assert (to_row_multiset(before_publish_df), to_row_multiset(table.read())) == (
        {("a", 1): 1},
        {("c", 3): 1},
    )
    assert table.superseded() == [table.versions()[0].folder]


def test_upserts_and_deletes_match_dict_model_across_compactions(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    rng, expected = random.Random(5), {"a": 1, "z": 1}
    table.replace(rows(**expected))
    for _ in range(8):
        batch = {key: rng.randint(-3, 6) for key in rng.sample("abcdef", 3)}
        table.merge(rows(**batch), deleted=F.col("value") < 0)
        expected |= batch
        assert to_row_multiset(table.read()) == Counter(
            item for item in expected.items() if item[1] >= 0
        )
    with_tombstones = Counter(
        (key, value, value < 0) for key, value in expected.items()
    )
    assert (
        to_row_multiset(
            table.entries(rows(**expected, unknown=0)), "key", "value", DELETED_COLUMN
        )
        == with_tombstones
    )
    assert table.changes_since(1).count() == 24
    assert table.changes_since(0) is None


def test_merge_writes_only_upserted_rows(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(rows(a=1, b=2))
    table.merge(table.plus(rows(b=5, c=7)))
    assert to_row_multiset(
        spark.read.parquet(table.versions()[-1].folder), "key", "value"
    ) == Counter([("b", 7), ("c", 7)])


def test_merge_replaces_all_rows_in_group(spark, tmp_path):
    table = GroupedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for pairs in (["a1", "a1", "b2", "c3"], ["a4", "b5", "b5"], ["a6", "a7"]):
        table.merge(
            make_df(
                spark,
                SCHEMA,
                [{"key": key, "value": int(value)} for key, value in pairs],
            )
        )
    expected = Counter([("a", 6), ("a", 7), ("b", 5), ("b", 5), ("c", 3)])
    assert (
        to_row_multiset(table.read())
        == to_row_multiset(table.look_up(table.read()))
        == expected
    )
    table.compact(buckets=5)
    assert (
        to_row_multiset(table.read())
        == to_row_multiset(table.look_up(table.read()))
        == expected
    )


def test_current_version_lookup_uses_constant_number_of_reads(
    spark, tmp_path, rows, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    files_read = []
    original_read_json = Location.read_json
    staged_write = table.stage(rows(a=1))
    monkeypatch.setattr(
        Location,
        "read_json",
        lambda file: files_read.append(file) or original_read_json(file),
    )
    monkeypatch.delattr(Location, "glob")
    read_counts = set()
    for _ in range(30):
        staged_write.publish()
        files_read.clear()
        assert table.exists()
        read_counts.add(len(files_read))
    assert len(read_counts) == 1


def test_table_recovers_from_writer_crash_during_publish(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(a=1))
    # Simulate a crash that leaves partially written log files.
    (tmp_path / "_log" / "2.json").write_text('[{"numb')
    Location(spark, f"{tmp_path}/_log/hint.json").write_text("")
    assert to_row_multiset(table.read()) == {("a", 1): 1}
    table.replace(rows(b=2))
    assert to_row_multiset(table.read()) == {("b", 2): 1}


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(create_scratch_folder(spark, "test").path).parent == Path(
        checkpoint_dir
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
