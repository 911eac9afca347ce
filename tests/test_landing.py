"""Tests for landed files stored in a table. All file contents, including malformed ones, are synthetic."""

from __future__ import annotations

import itertools
from collections import Counter

from nightaudit.landing import files
from nightaudit.landing.deliveries import get_delivery_outcomes
from nightaudit.plans.entities import HOTELS
from nightaudit.schemas import LANDED_FILES
from tests.csv_by_hand import reference_parse_records
from tests.rows import to_row_multiset, make_df, landed_file


def make_landed_files_df(spark, contents):
    rows = [
        landed_file(file_id=file_id, content=content)
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, LANDED_FILES, rows).repartition(4)


def test_parsing_matches_reference_parser_for_all_short_inputs(spark):
    bodies = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\n\r', repeat=length)
    ]
    contents = [f"city,hotel_id\n{body}" for body in bodies]
    expected = Counter()
    for file_id, content in enumerate(contents):
        records = reference_parse_records(content)
        if records and all(len(record) <= 2 for record in records):
            expected.update(
                (file_id, *(field or None for field in [*record, ""][:2]))
                for record in records[1:]
            )
    assert (
        to_row_multiset(
            files.parse_text_records(make_landed_files_df(spark, contents), HOTELS),
            "file_id",
            "city",
            "hotel_id",
        )
        == expected
    )


def test_long_fields_and_files_are_not_truncated(spark):
    name = 'a"\n' * 200_000
    content = (
        'hotel_name,hotel_name\n"'
        + name.replace('"', '""')
        + '",second\n'
        + '"b"\n' * 50_000
    )
    actual = to_row_multiset(
        files.parse_text_records(make_landed_files_df(spark, [content]), HOTELS),
        "hotel_name",
    )
    assert actual == {(name,): 1, ("b",): 50_000}


def test_validation_reports_first_failed_check(spark):
    expected = {
        "\N{BOM}\r\n\n": ("empty", None),
        '"': ("bad_record", None),
        "stars,total_rooms\n1,x,y": ("bad_record", None),
        "stars,total_rooms\n1,x": ("unknown_column", None),
        "city,city": ("unknown_column", None),
        " city": ("unknown_column", None),
        "city,": ("unknown_column", None),
        "total_rooms\n ": ("bad_value", None),
        'city,total_rooms\n1.5,"NA"\nshort\n\n,3.0': ("ok", 3),
        "city": ("ok", 0),
    }
    results = files.validate_files(make_landed_files_df(spark, expected)).collect()
    assert {row.content: (row.verdict, row.record_count) for row in results} == expected


def test_single_invalid_value_rejects_entire_file(spark):
    df = files.parse_typed_records(
        make_landed_files_df(spark, ["total_rooms\n1\nx", "total_rooms\n2\n2"]), HOTELS
    )
    assert to_row_multiset(df, "file_id", "total_rooms") == {(1, 2): 2}


def test_delivery_uses_latest_file_and_stops_at_first_missing_dataset(spark):
    rows = [
        landed_file(file_id=9, content="stars"),
        landed_file(file_id=2, arrived_at="2026-03-02 00:00:00"),
        landed_file(file_id=3, dataset="bookings_raw"),
    ]
    outcomes_df = get_delivery_outcomes(make_df(spark, LANDED_FILES, rows)).orderBy(
        "load_order"
    )
    assert [
        (row.file_id, row.status, row.row_count) for row in outcomes_df.collect()
    ] == [
        (2, "success", 1),
        (None, "missing", None),
        (3, "skipped", None),
        (None, "skipped", None),
        (None, "skipped", None),
    ]
