"""Test generic DataFrame operators against brute-force results, with settings that force large-data code paths."""

import random
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from quarterbook.operators.components import connected_components
from quarterbook.operators.edit_distance import edit_distance_join
from quarterbook.operators.latest import (
    Period,
    greatest_per_key,
    in_periods,
    get_latest_periods,
)
from quarterbook.operators.lookup import lookup
from quarterbook.operators.ranking import add_global_rank, top_n
from quarterbook.operators.reachability import compute_shortest_depths
from quarterbook.operators.rules import all_failed_rules, first_failed_rule
from quarterbook.operators.upsert import upsert
from tests.support import assert_same_rows, settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr("quarterbook.operators.lookup.HOT_KEY_ROWS", 3)
    keys = ["hot"] * 300 + [None] * 100 + ["warm"] * 4 + ["cold", "lonely"]
    df = spark.createDataFrame(
        [(key, i % 50) for i, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = spark.createDataFrame(
        [
            (key, i)
            for i, key in enumerate(["hot", "hot", "warm", "cold", "unused", None])
        ],
        "key string, m int",
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
        )


def test_lookup_distributes_skewed_key_across_partitions(spark):
    df = spark.range(300_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    lookup_df = df.groupBy("key").count()
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup(df, lookup_df, ["key"])
        partition_sizes = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("count").alias("rows"))
            .collect()
        )
    assert sum(size.rows for size in partition_sizes) == 300_000
    assert max(size.rows for size in partition_sizes) < 60_000


def test_add_global_rank_computes_ranks_and_running_totals_across_partitions(spark):
    rows = [(f"k{i:04d}", Decimal(7 if i % 3 else i * 37 % 101)) for i in range(1_000)]
    df = spark.createDataFrame(rows, "key string, value decimal(38,5)")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    with settings(spark, NO_BROADCAST_CONF):
        ranked = add_global_rank(df, [desc("value"), "key"])
        ranked_with_totals = add_global_rank(
            df, [desc("value"), "key"], running="value"
        )
    assert ranked.rows.rdd.getNumPartitions() > 1
    assert ranked.rows.collect() == [
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    ]
    running_totals = list(accumulate(value for _, value in sorted_rows))
    assert_same_rows(
        ranked_with_totals.rows.select("rank_no", "running_total"),
        enumerate(running_totals, 1),
    )
    assert (ranked_with_totals.row_count, ranked_with_totals.total) == (
        1_000,
        running_totals[-1],
    )


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame(
        [("b", 2), ("a", 2), ("c", 3), ("d", -1)], "key string, value int"
    )
    assert top_n(df, 3, "value", ["key"]).collect() == [
        ("c", 3, 1),
        ("a", 2, 2),
        ("b", 2, 3),
    ]


def test_greatest_per_key_keeps_whole_rows_and_null_keys(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", None, "y"), (None, None, "z")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    assert_same_rows(
        greatest_per_key(df, ["k"], ["n"]), [("a", 2, None), (None, None, "z")]
    )


def test_get_latest_periods_allows_gaps(spark):
    df = spark.createDataFrame(
        [(2021, 4), (2025, 1), (2025, 1), (2023, 2), (2024, 4)],
        "ano int, trimestre int",
    )
    assert get_latest_periods(df) == [Period(2025, 1), Period(2024, 4), Period(2023, 2)]
    assert df.filter(in_periods([])).isEmpty()
    with pytest.raises(ValueError):
        get_latest_periods(df, 0)


def test_rule_evaluating_to_null_counts_as_failed(spark):
    rules = {"small": col("n") > 0, "odd": col("n") % 2 == 0}
    df = spark.createDataFrame([(2,), (1,), (None,)], "n int").select(
        first_failed_rule(rules), all_failed_rules(rules)
    )
    assert df.collect() == [(None, None), ("odd", "odd"), ("small", "small;odd")]


def test_upsert_overwrites_with_nulls_and_keeps_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (4, None)], "k int, v string"
    )
    source_df = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    expected = [
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, "c", "inserted"),
        (4, None, "kept"),
    ]
    assert_same_rows(upsert(target_df, source_df, ["k"]), expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = [f"n{i:03d}" for i in random.Random(3).sample(range(1_000), 400)]
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
        ("alone", "alone"),
    ]
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        roots_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(roots_df, expected)


def test_shortest_depths_use_shortest_path_and_handle_cycles(spark):
    adjacency = {f"p{i:02d}": [f"p{i + 1:02d}"] for i in range(12)}
    adjacency |= {
        "p00": ["p01", "z"],
        "z": ["p08", "gone"],
        "p12": ["p00"],
        "island": ["p03"],
        "bare": None,
    }
    nodes = [
        (node, targets, 0 if node == "p00" else None)
        for node, targets in adjacency.items()
    ]
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        depths_df = compute_shortest_depths(
            spark.createDataFrame(
                nodes, "node string, targets array<string>, depth int"
            )
        )
    expected = {f"p{i:02d}": i if i < 8 else i - 6 for i in range(13)}
    assert dict(depths_df.select("node", "depth").collect()) == expected | {
        "z": 1,
        "island": None,
        "bare": None,
    }


def test_shortest_depths_fully_traverse_long_chain(spark):
    chain_df = spark.range(3_000).selectExpr(
        "format_string('%05d', id) AS node",
        "array(format_string('%05d', id + 1)) AS targets",
        "IF(id = 0, 0, NULL) AS depth",
    )
    assert (
        compute_shortest_depths(chain_df).filter("depth = int(node)").count() == 3_000
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[i] + (source_char != target_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(("limit", "bucket_pairs"), [(2, 10**6), (2, 6), (1, 6)])
def test_edit_distance_join_matches_brute_force(spark, limit, bucket_pairs):
    rng = random.Random(limit)

    def make_random_texts() -> set[str]:
        words = ("".join(rng.choices("abç🙂", k=rng.randint(0, 7))) for _ in range(160))
        return {word + rng.choice(["", " ltda"]) for word in words}

    probes = make_random_texts()
    targets = make_random_texts()
    dfs = (
        spark.createDataFrame([(text,) for text in (*side, None)], "text string")
        for side in (probes, targets)
    )
    pairs = (
        (probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
    )
    assert_same_rows(
        edit_distance_join(*dfs, limit, bucket_pairs),
        [pair for pair in pairs if pair[2] <= limit],
    )
