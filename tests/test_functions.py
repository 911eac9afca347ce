from __future__ import annotations

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from nightaudit.functions import dates, text
from nightaudit.functions.json_rows import row_to_json
from nightaudit.functions.numbers import rounded_ratio
from nightaudit.functions.parsing import NULL_TOKENS, cast_or_null, without_null_tokens
from nightaudit.rules import Rules
from nightaudit.schemas import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    MONEY_SUM,
    PAYMENTS,
    TEXT,
    UTC_TIME,
    build_schema,
)
from nightaudit.session import session_settings
from tests.rows import make_df, payment


def apply_column_function(spark, function, values):
    df = make_df(
        spark, build_schema(value=TEXT), [{"value": value} for value in values]
    )
    return dict(df.select("value", function(F.col("value"))).collect())


def test_title_or_null_trims_only_spaces_and_capitalises_only_first_letter(spark):
    expected = {
        " dELHI ": "Delhi",
        "new DELHI": "New delhi",
        "delhi\t": "Delhi\t",
        "\xa0": "\xa0",
        "  ": None,
    }
    assert apply_column_function(spark, text.title_or_null, expected) == expected


def test_truncates_text_by_code_point(spark):
    expected = {None: "", "ab": "ab", "\U0001f33f" * 5: "\U0001f33f" * 3}
    assert (
        apply_column_function(
            spark, lambda value: text.truncate_text(value, 3), expected
        )
        == expected
    )


def test_null_tokens_match_exactly(spark):
    expected = dict.fromkeys(NULL_TOKENS) | {
        value: value for value in (" ", " NA", "Null", "NONE", "na")
    }
    assert apply_column_function(spark, without_null_tokens, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            INT,
            {
                "3": 3,
                " +3.00 ": 3,
                "-007": -7,
                "2147483647": 2**31 - 1,
                "0" * 50 + "1": 1,
            },
            [
                "3.5",
                "3.",
                ".0",
                "1e2",
                "2147483648",
                "1,000",
                "3\t",
                "3\n",
                "३",
                " ",
                "-",
            ],
        ),
        (
            MONEY,
            {
                "499.99": Decimal("499.99"),
                "+5": 5,
                "1.5" + "0" * 60: Decimal("1.5"),
                "9" * 16: 10**16 - 1,
            },
            ["499.996", "1" + "0" * 16, "1e3", "NaN ", "Infinity", ".5", "5d"],
        ),
        (
            DATE,
            {
                " 2024-02-29 ": date(2024, 2, 29),
                "9999-12-31": date.max,
                "1582-10-10": date(1582, 10, 10),
            },
            [
                "2025-02-29",
                "2025-07",
                "2025-7-1",
                "07/01/2025",
                "2025-07-01T00:00",
                "0000-01-01",
                "2025-07-01\n",
            ],
        ),
    ],
)
def test_cast_or_null_allows_only_lossless_casts(
    spark, ansi, data_type, fitting, unfit
):
    expected = fitting | dict.fromkeys(unfit)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_column_function(
                spark, lambda field: cast_or_null(field, data_type), expected
            )
            == expected
        )


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    # Amounts are in cents. The third ratio is closer to a rounding tie than Spark's decimal division can resolve.
    pairs = [
        (20100, 200),
        (-20100, 200),
        (10**14 + 5 * 10**11 - 1, 10**12),
        (10**18 - 1, 1),
        (1, 3),
    ]
    pairs += [
        (
            rng.randrange(10 ** rng.randint(1, 17)),
            rng.randint(1, 10 ** rng.randint(1, 13)),
        )
        for _ in range(300)
    ]
    df = make_df(
        spark,
        build_schema(a=MONEY_SUM, b=BIGINT),
        [{"a": Decimal(a).scaleb(-2), "b": b} for a, b in pairs],
    )
    for amount, count, actual in df.select(
        "a", "b", rounded_ratio("a", "b", MONEY)
    ).collect():
        expected_cents = math.floor(
            abs(Fraction(amount)) * 100 / count + Fraction(1, 2)
        )
        assert actual == Decimal(expected_cents).scaleb(-2).copy_sign(amount)


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    df = make_df(
        spark,
        build_schema(a=MONEY_SUM, b=BIGINT),
        [{"a": 1, "b": 0}, {"a": 1}, {"b": 1}],
    )
    assert [row[0] for row in df.select(rounded_ratio("a", "b", MONEY)).collect()] == [
        None
    ] * 3


def test_timestamp_arithmetic_ignores_session_timezone_dst(spark):
    timestamps = [{"a": "2026-03-08 02:30:00.25", "b": "2026-03-08 03:30:00"}]
    df = make_df(spark, build_schema(a=UTC_TIME, b=UTC_TIME), timestamps)
    matches_literal = F.col("a") == dates.timestamp_ntz_literal(
        datetime(2026, 3, 8, 2, 30, 0, 250_000)
    )
    actual = df.select(
        dates.micros_between("a", "b"), dates.format_run_id("a"), matches_literal
    ).first()
    assert tuple(actual) == (3_599_750_000, "20260308T023000Z", True)


def test_json_preserves_null_fields_and_unquoted_numbers(spark):
    row = payment(
        payment_id=' "P\\1" ',
        payment_status=None,
        paid_amount=Decimal("9999999999999999.99"),
    )
    row_json = make_df(spark, PAYMENTS, [row]).select(row_to_json(PAYMENTS)).first()[0]
    assert json.loads(row_json, parse_float=Decimal) == row


def test_rules_normalise_labels_and_round_trip_through_json():
    rules = Rules(
        cities=[" pUNE ", "New Delhi"], window=(date(2026, 1, 1), date(2026, 3, 31))
    )
    assert rules.cities == ("Pune", "New delhi")
    assert Rules.from_json(rules.to_json()) == rules
    assert Rules.from_json('{"nights": [1, 60]}') == Rules(nights=(1, 60))


@pytest.mark.parametrize(
    "settings",
    [{"cities": "Pune"}, {"cities": []}, {"room_types": [" "]}, {"nights": (3, 1)}],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        Rules(**settings)
