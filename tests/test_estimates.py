"""Tests comparing sketch-based estimates with exact values."""

from __future__ import annotations

import math

import pytest

from nightaudit.quality.queries import approx_key_cardinality
from nightaudit.reports.queries import approx_price_quantiles
from nightaudit.sqltext import build_statement
from tests.oracle import run_sql


@pytest.fixture(params=["awkward", "empty", "sf0.1"])
def folder(request, extracts, data_dir):
    return extracts.get(request.param, str(data_dir / request.param))


def test_approx_key_cardinality_is_within_five_percent(spark, folder):
    exact = {
        row["dataset"]: row
        for row in run_sql(build_statement("exact_key_cardinality"), folder).to_pylist()
    }
    estimates = approx_key_cardinality(spark, folder).collect()
    assert sorted(row.dataset for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.keyed_rows == exact[row.dataset]["keyed_rows"]
        assert row.distinct_keys == pytest.approx(
            exact[row.dataset]["distinct_keys"], rel=0.05
        )
