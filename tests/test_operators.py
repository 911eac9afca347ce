"""Test the generic operators against brute-force results on inputs with skewed keys."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from nightaudit.operators.components import find_component_roots
from nightaudit.operators.dedupe import first_per_key, deduplicate_within_batches
from nightaudit.operators.heavy_hitters import find_heavy_hitters
from nightaudit.operators.joins import flag_matched, semi_join, anti_join, lookup_join
from nightaudit.operators.ordered import OrderedGroups, skew_aware_sort
from nightaudit.operators.quantiles import exact_quantiles
from nightaudit.schemas import BIGINT, TEXT, build_schema
from nightaudit.session import session_settings
from tests.rows import NO_AQE_OR_BROADCAST, to_row_multiset, make_df


def make_key_value_df(spark, pairs):
    rows = [{"key": key, "value": value} for key, value in pairs]
    return make_df(spark, build_schema(key=TEXT, value=BIGINT), rows).repartition(5)


def test_first_per_key_keeps_one_row_per_key_including_null(spark):
    df = make_key_value_df(
        spark,
        [("a", 1), ("a", 2), ("a", 2), ("a", None), ("b", None), (None, 1), (None, 3)],
    )
    deduplicated_df = first_per_key(df, ["key"], [F.desc_nulls_last("value")])
    assert to_row_multiset(deduplicated_df) == Counter(
        [("a", 2), ("b", None), (None, 3)]
    )


def test_deduplicate_within_batches_removes_duplicates_locally(spark):
    edge_cases = [("a", None), ("", 1), (None, 1), (None, None)]
    actual = to_row_multiset(
        deduplicate_within_batches(
            make_key_value_df(spark, [("a", 1)] * 5000 + edge_cases)
        )
    )
    assert actual == Counter([("a", 1)] * 5 + edge_cases)


def test_skew_aware_sort_distributes_ties_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, 5) AS value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_rows = (
            skew_aware_sort(df, F.desc("value"))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert [row.value for row in sorted_rows] == sorted(
        (row.value for row in df.collect()), reverse=True
    )
    assert max(Counter(row.task for row in sorted_rows).values()) < 2000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_hot_and_null_keys_without_changing_results(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    df = spark.range(0, 9000, numPartitions=16).selectExpr(key_expr)
    lookup_df = spark.range(500).selectExpr("id AS key", "id")
    expected = to_row_multiset(df.join(lookup_df, "key", how))
    with session_settings(
        spark, NO_AQE_OR_BROADCAST | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = lookup_join(df, lookup_df, "key", how=how)
        assert to_row_multiset(joined_df) == expected
        assert max(to_row_multiset(joined_df, "spark_partition_id()").values()) < 1200


def test_joins_preserve_duplicates_and_never_match_null_keys(spark, join_settings):
    df = make_key_value_df(spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    lookup_df = make_key_value_df(spark, [("a", 10), ("c", 30), (None, 40)]).toDF(
        "key", "extra"
    )
    assert to_row_multiset(lookup_join(df, lookup_df, "key")) == {
        ("a", 1, 10): 2,
        ("b", 2, None): 1,
        (None, 3, None): 1,
    }
    assert to_row_multiset(semi_join(df, lookup_df, "key")) == {("a", 1): 2}
    assert to_row_multiset(anti_join(df, lookup_df, "key")) == {
        ("b", 2): 1,
        (None, 3): 1,
    }
    flagged_df = flag_matched(df, lookup_df, "key", "known")
    assert to_row_multiset(flagged_df, "value", "known") == {
        (1, True): 2,
        (2, False): 1,
        (3, False): 1,
    }


def test_with_previous_carries_values_across_blocks(spark):
    rng = random.Random(2)
    pairs = [(rng.choice("aaaab"), position) for position in range(600)]
    marked_positions = {3, 4, 590}
    expected = Counter()
    last_position = {}
    last_marked = {}
    for key, position in pairs:
        expected[key, position, last_position.get(key), last_marked.get(key)] = 1
        last_position[key] = position
        if position in marked_positions:
            last_marked[key] = position

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        groups = OrderedGroups.of(make_key_value_df(spark, pairs), ["key"], ["value"])
    assert max(to_row_multiset(groups.blocks, "_block").values()) < 150
    value = F.col("value")
    lagged_groups = groups.with_previous("before", value).with_previous(
        "mark", F.when(value.isin(marked_positions), value)
    )
    assert to_row_multiset(lagged_groups.rows()) == expected


@pytest.mark.parametrize("bucket_width", [None, 7])
def test_exact_quantiles_match_nearest_rank_values(spark, bucket_width):
    rng = random.Random(3)
    groups = {
        str(size): sorted(rng.randint(-40, 40) for _ in range(size))
        for size in (1, 2, 3, 4, 20, 21, 500)
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    fractions = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(95, 100),
    }
    expected = Counter(
        (
            key,
            len(values),
            *(
                values[math.ceil(fraction * len(values)) - 1]
                for fraction in fractions.values()
            ),
        )
        for key, values in groups.items()
    )
    assert (
        to_row_multiset(
            exact_quantiles(
                make_key_value_df(spark, pairs),
                ["key"],
                "value",
                fractions,
                bucket_width,
            )
        )
        == expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1200, leaf) for leaf in range(1000, 1400)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(110)
    ]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    edges_df = make_df(
        spark,
        build_schema(a=BIGINT, b=BIGINT),
        [{"a": a, "b": b} for a, b in edges + edges[:9]],
    )
    assert to_row_multiset(find_component_roots(edges_df)) == expected


def test_heavy_hitters_are_exact_at_the_threshold(spark):
    pairs = (
        [("a", -1)] * 330
        + [("a", -2)] * 10
        + [("a", -3)] * 9
        + [("a", value) for value in range(651)]
        + [("b", 1)]
    )
    result_df = find_heavy_hitters(
        make_key_value_df(spark, pairs), ["key"], "value", Fraction(1, 100)
    )
    assert to_row_multiset(result_df) == Counter(
        [("a", -1, 330), ("a", -2, 10), ("b", 1, 1)]
    )
