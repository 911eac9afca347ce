from __future__ import annotations

import pytest

from nightaudit.session import (
    run_concurrently,
    session_settings,
    configure_shuffle_partitions,
)

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_scale_with_data_size_unless_explicitly_set(spark):
    with session_settings(spark, {SHUFFLE_PARTITIONS_SETTING: "3"}):
        configure_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "3"
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
        configure_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "32768"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
