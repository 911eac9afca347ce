"""Tests for CSV reading, writing and checksums. The malformed files are synthetic."""

from __future__ import annotations

import gzip
import itertools
import json
import random
from collections import Counter
from datetime import date

import pytest

from nightaudit import refresh
from nightaudit.plans import entities
from nightaudit.schemas import DASHBOARD, HOTELS, ROOM_INVENTORY
from nightaudit.session import session_settings
from nightaudit.sources.csv_files import (
    CsvOptions,
    export_csv,
    export_parts,
    read_csv,
    scan_input,
    write_csv,
)
from nightaudit.sources.csv_text import CsvInputError
from nightaudit.streaming.intake import ingest_files
from tests.csv_by_hand import reference_checksum, reference_parse_records
from tests.rows import to_row_multiset, make_df, hotel

HEADER = "hotel_id,hotel_name,city,total_rooms\n"


@pytest.fixture
def load(spark, tmp_path):
    def load(text, schema=HOTELS, **options):
        path = tmp_path / "input.csv"
        path.write_bytes(text.encode())
        return read_csv(spark, str(path), schema, CsvOptions(**options))

    return load


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("total_rooms,hotel_id\n3.0,007\n", [("007", None, None, 3)]),
        (
            '\N{BOM}"hotel_id",city\r\n\r\nH1,"a\r\nb"\r\nH2,c',
            [("H1", None, "a\r\nb", None), ("H2", None, "c", None)],
        ),
        (
            "hotel_id,total_rooms\rH1,1\rH2,2\r",
            [("H1", None, None, 1), ("H2", None, None, 2)],
        ),
        (
            "hotel_id,total_rooms\nH1,1\r\nH2,2\n",
            [("H1", None, None, 1), ("H2", None, None, 2)],
        ),
        (
            "hotel_id,total_rooms\r\nH1,1\nH2,2\n",
            [("H1", None, None, 1), ("H2", None, None, 2)],
        ),
        (
            HEADER + ' H1 ,"say ""hi"", \\",NA, 12 \n',
            [(" H1 ", 'say "hi", \\', None, 12)],
        ),
        (
            HEADER + 'H1,5" Inn\n,,,\n"null",""\n',
            [("H1", '5" Inn', None, None), (None,) * 4, (None,) * 4],
        ),
        (HEADER, []),
    ],
)
def test_reads_common_csv_variants(load, text, expected):
    assert to_row_multiset(load(text)) == Counter(expected)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "\r\n\n",
        "hotel_id,stars\nH1,5\n",
        "Hotel_ID\nH1\n",
        "city,city\na,b\n",
        'city\n"open\nDelhi\n',
    ],
)
def test_invalid_headers_and_unclosed_quotes_fail_fast(load, text):
    with pytest.raises(CsvInputError):
        load(text)


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("H1,a,b,3.5", "does not fit total_rooms int: 3.5"),
        ("H1,a,b,3,", "longer than the header"),
        ('H1,"a,b,3\nH2,a,b,3', "nclosed quote"),
        ('H1,a,b,"3', "nclosed quote"),
    ],
)
def test_read_fails_on_malformed_records(load, record, complaint):
    with pytest.raises(Exception, match=complaint):
        load(f"{HEADER}H0,a,b,1\n{record}").collect()


@pytest.mark.parametrize("first_name", [b"Inn", b'"Inn\nAnnexe"'])
def test_rejects_invalid_utf8(spark, tmp_path, first_name):
    (tmp_path / "input.csv").write_bytes(b"hotel_name\n" + first_name + b"\nCaf\xe9\n")
    with pytest.raises(Exception, match="INVALID_UTF8"):
        read_csv(spark, str(tmp_path), HOTELS)


def test_reads_custom_date_format(load):
    df = load("date\n31/12/2025\n", ROOM_INVENTORY, date_format="dd/MM/yyyy")
    assert to_row_multiset(df, "date") == {(date(2025, 12, 31),): 1}


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("line_breaks", [False, True])
def test_reads_large_file_in_multiple_partitions(spark, load, line_end, line_breaks):
    names = ["plain", '5" Inn', '"a, ""b"""']
    if line_breaks:
        names += [
            '"a\nb"',
            '"\r\n\r\n"',
            '"a\r,""\n"",b"',
            '"' + "longer than a block\r\n" * 300 + '"',
        ]
    records = [
        f"H{i},{name},Delhi,{i}"
        for i, name in enumerate(random.Random(9).choices(names, k=300))
    ]
    records += [f"H{i},plain,Delhi,{i}" for i in range(1000)]
    text = line_end.join(["\N{BOM}" + HEADER.strip(), *records])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = load(text)
        assert to_row_multiset(df) == Counter(
            (*record[:3], int(record[3]))
            for record in reference_parse_records(text)[1:]
        )
        assert len(to_row_multiset(df, "spark_partition_id()")) > 1


def test_rejects_unclosed_quote_spanning_multiple_splits(spark, load):
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    ), pytest.raises(CsvInputError):
        load('city\n"open\n' + "Delhi\n" * 1000)


def test_special_characters_round_trip(spark, tmp_path):
    special_chars = [
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\N{BOM}",
        "\U0001f33f",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    hotels = [
        {},
        {},
        hotel(hotel_name="x" * 100_000),
        *(hotel(hotel_id=text, city=text) for text in texts),
    ]
    write_csv(
        make_df(spark, HOTELS, hotels), str(tmp_path / "parts"), rows_per_file=100
    )
    assert to_row_multiset(
        read_csv(spark, str(tmp_path / "parts"), HOTELS)
    ) == to_row_multiset(make_df(spark, HOTELS, hotels))


def test_maps_columns_by_header_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("hotel_id,city,total_rooms\nH1,Delhi,1\n")
    (tmp_path / "b.csv").write_text("city,hotel_id,total_rooms\nDelhi,H2,2\n")
    assert to_row_multiset(read_csv(spark, str(tmp_path), HOTELS)) == Counter(
        [("H1", None, "Delhi", 1), ("H2", None, "Delhi", 2)]
    )


def test_reads_compressed_input(spark, tmp_path):
    (tmp_path / "part.csv.gz").write_bytes(
        gzip.compress(b"hotel_id,total_rooms\nH1,5\n")
    )
    assert to_row_multiset(read_csv(spark, str(tmp_path), HOTELS)) == {
        ("H1", None, None, 5): 1
    }


def test_export_writes_single_sorted_file_and_overwrites_previous(spark, tmp_path):
    path = tmp_path / "dashboard.csv"
    months = [
        {"month": "2025-08-01", "total_revenue": 10**20},
        {"month": "2025-07-01", "cancellation_rate": 0},
    ]
    export_csv(make_df(spark, DASHBOARD, months), str(path), "month")
    header = ",".join(DASHBOARD.names)
    assert path.read_text().splitlines() == [
        header,
        "2025-07-01,,,,0.0000,,,,",
        f"2025-08-01,,,,,{10**20}.00,,,",
    ]
    export_csv(make_df(spark, DASHBOARD, []), str(path), "month")
    assert path.read_text().splitlines() == [header]


def test_checksum_depends_on_line_order_not_split_size(spark, tmp_path):
    lines = [b"city", *(b"c%d" % i for i in range(2000))]
    checksums = set()
    for content in (b"\n".join(lines), b"\n".join([*lines[:-2], lines[-1], lines[-2]])):
        (tmp_path / "input one.csv").write_bytes(content)
        for split_bytes in ("700", "1m"):
            with session_settings(
                spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
            ):
                assert scan_input(spark, str(tmp_path)).checksum == reference_checksum(
                    content
                )
        checksums.add(reference_checksum(content))
    assert len(checksums) == 2


def test_loads_large_file_from_hadoop_only_filesystem(spark, warehouse, tmp_path):
    content = HEADER.encode() + b"".join(
        b"H%d,%s,Delhi,10\n" % (i, b"n" * 1100) for i in range(62_000)
    )
    (tmp_path / "hotels.csv").write_bytes(content)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./inbox", tmp_path.as_uri()
    )
    result = refresh.reload_table(
        warehouse, entities.HOTELS, "viewfs://mounted/inbox/hotels.csv"
    )
    assert len(content) > 64 * 2**20 and (result.row_count, result.checksum) == (
        62_000,
        reference_checksum(content),
    )


def test_directory_checksum_depends_on_content_not_file_names(spark, tmp_path):
    checksums = []
    for i, contents in enumerate(["ab", "ba", "ac"]):
        (tmp_path / str(i)).mkdir()
        for part, content in enumerate(contents):
            (tmp_path / str(i) / f"{part}.csv").write_text(content)
        checksums.append(scan_input(spark, str(tmp_path / str(i))).checksum)
    assert checksums[0] == checksums[1] != checksums[2]


def generate_random_csv(seed, line_breaks):
    rng = random.Random(seed)
    fields = ["a", " ", "", '5" Inn', '"b, ""c"""', '"x"y']
    if line_breaks:
        fields += [
            '"a\nb"',
            '"a\r\nb"',
            '"\r"',
            '"\n\n"",\n"',
            '"' + "long\n" * 90 + '"',
        ]
    records = [",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(40)]
    return "".join(
        record + rng.choice(["\n", "\r\n", "\r", "\n\n"])
        for record in [HEADER.strip(), *records]
    )


@pytest.mark.parametrize("split_bytes", ["300", "1m"])
@pytest.mark.parametrize("line_breaks", [False, True])
def test_batch_and_streaming_parse_identically_for_any_split_size(
    warehouse, tmp_path, split_bytes, line_breaks
):
    input_dir = tmp_path / "inbox"
    expected = Counter()
    input_dir.mkdir()
    for seed in range(3):
        (input_dir / f"{seed}.csv").write_bytes(
            generate_random_csv(seed, line_breaks).encode()
        )
        for record in reference_parse_records(generate_random_csv(seed, line_breaks))[
            1:
        ]:
            expected[tuple(field or None for field in [*record, "", "", ""][:4])] += 1
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(warehouse.spark, settings):
        assert (
            to_row_multiset(read_csv(warehouse.spark, str(input_dir), HOTELS))
            == expected
        )
        job = ingest_files(warehouse, entities.HOTELS, str(input_dir))
        job.drain()
    assert to_row_multiset(job.read()) == expected


@pytest.mark.parametrize(
    ("content", "complaint"),
    [(b"city\nCaf\xe9\n", "INVALID_UTF8"), (b'city\n"a\n', "Unclosed")],
)
def test_streaming_rejects_same_malformed_input_as_batch(
    warehouse, tmp_path, content, complaint
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.csv").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        ingest_files(warehouse, entities.HOTELS, str(tmp_path / "inbox")).drain()


def test_finds_header_after_leading_empty_lines(spark, load):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        assert to_row_multiset(load("\n" * 70_000 + "city\nDelhi\n"), "city") == {
            ("Delhi",): 1
        }


def test_export_parts_writes_all_rows_and_removes_stale_parts(spark, tmp_path):
    def read_export():
        parsed_files = [
            reference_parse_records(path.read_bytes().decode())
            for path in sorted(tmp_path.glob("*.csv"))
        ]
        return {tuple(records[0]) for records in parsed_files}, [
            record for records in parsed_files for record in records[1:]
        ]

    (tmp_path / "notes.txt").write_text("mine")
    export_parts(
        spark.range(0, 300, numPartitions=3).selectExpr(
            "id", "array(repeat('x', 99)) AS id"
        ),
        str(tmp_path),
    )
    assert read_export() == (
        {("id", "id")},
        [[str(i), json.dumps(["x" * 99])] for i in range(300)],
    )
    export_parts(
        spark.sql("VALUES (NULL), ('NULL') AS given (word)").coalesce(1), str(tmp_path)
    )
    assert read_export() == ({("word",)}, [[""], ["NULL"]])
    with pytest.raises(Exception, match="broken"):
        export_parts(
            spark.range(2).selectExpr("string(raise_error('broken')) AS word"),
            str(tmp_path),
        )
    assert read_export() == ({("word",)}, [[""], ["NULL"]])
    export_parts(spark.range(0), str(tmp_path))
    assert (
        read_export() == ({("id",)}, [])
        and (tmp_path / "notes.txt").read_text() == "mine"
    )
