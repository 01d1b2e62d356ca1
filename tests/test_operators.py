"""Test the generic operators against brute-force results on skewed data (hot key >= 1/3 of rows)."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.operators.clustering import prune_by_cluster_key, with_cluster_key
from forecourt.operators.components import connected_components
from forecourt.operators.constraints import PRIMARY_KEY, UNIQUE, count_violations
from forecourt.operators.joins import (
    lookup_join,
    apply_bloom_filter,
    distinct_anti_join,
)
from forecourt.operators.keys import get_max_id, assign_sequential_ids
from forecourt.operators.medians import lower_median
from forecourt.operators.picking import earliest, latest, most_frequent
from forecourt.operators.sequences import Sequences, find_consecutive_runs
from forecourt.operators.similarity import (
    edit_distance_join,
    is_one_typo_apart,
    typo_keys,
)
from forecourt.operators.sizing import SMALL_TABLE_SETTING, is_small
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    edit_distance,
    explain_plan,
    settings,
    collect_tuples,
)


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def events():
    """Return time-ordered (key, time, value) rows. Half have key 0; some keys and values are null."""
    rng = random.Random(2)
    keys = [0] * 12 + [None, *range(1, 12)]
    values = ["a", "a", "b", None]
    return [(rng.choice(keys), time, rng.choice(values)) for time in range(900)]


def make_shuffled_df(spark, rows, schema):
    return create_local_dataframe(
        spark, random.Random(3).sample(rows, len(rows)), schema
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_filtered_large_table_is_small_only_after_materialization(spark):
    df = spark.range(100_000).filter("id < 3")
    with settings(spark, {SMALL_TABLE_SETTING: "10000"}):
        assert not is_small(df)
        assert is_small(materialize(df))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, either_size, how):
    df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 4, nullif(id % 700, 8)) AS key"
    )
    dimension = spark.range(0, 600, 2).selectExpr(
        "int(nullif(id, 2)) AS key", "-id AS value"
    )
    result = lookup_join(df, dimension, ["key"], how)
    assert_same_rows(result, df.join(dimension, "key", how).select(result.columns))


def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, as_if_large
):
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    dimension = spark.range(60_000).selectExpr("id AS key", "-id AS value")
    assert largest_partition_fraction(df.join(dimension, "key")) > 0.5
    assert largest_partition_fraction(lookup_join(df, dimension, ["key"])) < 0.3


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        (80_000, "BroadcastHashJoin"),
        (40_000, "ShuffledHashJoin"),
        (30_000, "SortMergeJoin"),
    ],
)
def test_dimension_size_determines_join_strategy(spark, as_if_large, limit, join):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id) AS key")
    dimension = spark.range(10_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {SMALL_TABLE_SETTING: str(limit)}):
        result = lookup_join(df, dimension, ["key"])
    assert join in explain_plan(result)
    assert_same_rows(result, df.join(dimension, "key", "left"))


def test_lookup_join_matches_nulls_only_on_null_safe_keys(spark, either_size):
    df = create_local_dataframe(
        spark, [(1, None), (None, None), (1, 2)], "a int, b int"
    )
    dimension = create_local_dataframe(
        spark, [(1, None, "x"), (None, None, "y")], "a int, b int, v string"
    )
    result = lookup_join(df, dimension, ["a", "b"], null_safe=["b"])
    assert_same_rows(result, [(1, None, "x"), (None, None, None), (1, 2, None)])


def test_distinct_anti_join_drops_existing_keys_and_duplicates(spark, either_size):
    existing = spark.range(50_000).selectExpr("nullif(id % 100, 0) AS key")
    batch = create_local_dataframe(
        spark, [(None, 1), (5, 2), (100, None), (100, None)], "key int, v int"
    )
    assert collect_tuples(distinct_anti_join(batch, existing, ["key"])) == [(100, None)]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    existing = spark.range(1_000_000).selectExpr("nullif(id, 0) AS key", "0.0D AS zero")
    batch = existing.filter("key % 10 = 0 OR key IS NULL").selectExpr(
        "int(key)", "-zero AS zero"
    )
    filtered = apply_bloom_filter(existing, batch, ["key", "zero"])
    assert filtered.filter("key % 10 = 0 OR key IS NULL").count() == 100_000
    assert filtered.count() < 101_000


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_ids_are_independent_of_partitioning(
    spark, either_size, events, partitions
):
    df = make_shuffled_df(spark, events, "key int, time int, value string").repartition(
        partitions
    )
    sorted_events = sorted(events, key=lambda row: (row[0] is None, row[0], row[1]))
    expected = [(*row, row_id) for row_id, row in enumerate(sorted_events, 41)]
    assert_same_rows(
        assign_sequential_ids(df, ["key", "time"], "n", after=40), expected
    )


def test_max_id_is_at_least_zero(spark):
    assert [get_max_id(spark.range(-5, end), "id") for end in (-5, -1, 8)] == [0, 0, 7]


def test_latest_and_earliest_preserve_nulls(spark, events):
    df = make_shuffled_df(spark, events, "key int, time int, value string")
    groups = group_by_key(events).values()
    assert_same_rows(latest(df, ["key"], ["time"]), [group[-1] for group in groups])
    assert_same_rows(earliest(df, ["key"], ["time"]), [group[0] for group in groups])


def test_most_frequent_breaks_ties_by_smallest_value_nulls_last(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (2, "z"),
        (3, None),
        (3, None),
        (3, "a"),
        (4, "x"),
    ]
    modes = most_frequent(
        create_local_dataframe(spark, rows, "key int, v string"), ["key"], ["v"]
    )
    assert_same_rows(modes, [(1, "a", 2), (2, "z", 2), (3, None, 2), (4, "x", 1)])


def test_previous_value_and_running_count_span_range_partitions(
    spark, as_if_large, events
):
    df = make_shuffled_df(spark, events, "key int, time int, value string")
    sequences = Sequences.of(df, ["key"], ["time"])
    assert sequences.ranged.filter("key = 0").select("_range").distinct().count() >= 4
    result = sequences.with_previous("before", F.col("value")).with_running_count(
        "so_far", F.col("value") == "a"
    )
    expected = [
        (*row, group[i - 1][2] if i else None, sum(r[2] == "a" for r in group[: i + 1]))
        for group in group_by_key(events).values()
        for i, row in enumerate(group)
    ]
    assert_same_rows(result.rows, expected)


def test_consecutive_runs_span_range_partitions(spark, either_size, events):
    events += [(99, time, "same") for time in range(500)]
    expected = []
    for key, group in group_by_key(events).items():
        runs = [list(run) for _, run in itertools.groupby(group, lambda row: row[2])]
        starts = [(run[0][1],) for run in runs] + [None]
        for number, run in enumerate(runs, 1):
            expected.append(
                (key, number, run[0][2], starts[number - 1], starts[number], len(run))
            )
    df = make_shuffled_df(spark, events, "key int, time int, value string")
    assert_same_rows(find_consecutive_runs(df, ["key"], ["time"], ["value"]), expected)


def test_lower_median_is_exact(spark, either_size, events):
    rng = random.Random(4)
    amounts = [
        Decimal(rng.randint(-(10**digits), 10**digits)) / 100
        for digits in [2, 5, 6, 9] * 30
    ]
    rows = [(key, value and rng.choice(amounts)) for key, _, value in events] + [
        (50, None)
    ]
    expected = []
    for key, group in group_by_key(rows).items():
        if values := sorted(value for _, value in group if value is not None):
            expected.append((key, len(values), values[(len(values) - 1) // 2]))
    df = create_local_dataframe(spark, rows, "key int, v decimal(10,2)")
    assert_same_rows(lower_median(df, ["key"], "v", "median"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(1400, n) for n in range(1000, 1400)]
    edges += [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(220)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(nodes), len(nodes))
        for node, nodes in components.items()
        if len(nodes) > 1
    ]
    edges += [(9000, 9000), (9001, None), (1, 0), (0, 1)]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges, "x int, y int")),
        expected,
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = random.Random(6)
    texts, references = (
        {"".join(rng.choices("ab𠀋", k=rng.randint(0, 9))) for _ in range(200)}
        for _ in "12"
    )
    pairs = [(a, b, edit_distance(a, b)) for a in texts for b in references]
    dfs = (
        create_local_dataframe(spark, [(t,) for t in side], "t string")
        for side in (texts, references)
    )
    assert_same_rows(
        edit_distance_join(*dfs, limit), [pair for pair in pairs if pair[2] <= limit]
    )


def test_words_one_typo_apart_share_a_blocking_key(spark):
    words = [
        (word,) for word in ("marlow", "marow", "marllow", "malrow", "merlow", "mellow")
    ]
    keys = dict(
        collect_tuples(
            create_local_dataframe(spark, words, "w string").select(
                "w", typo_keys(F.col("w"))
            )
        )
    )
    assert [word for word in keys if not set(keys[word]) & set(keys["marlow"])] == [
        "mellow"
    ]


def test_single_typo_is_detected_at_any_position_and_string_length(spark):
    pairs = []
    for length in (5, 19, 20, 21, 47, 201):
        text = "".join(chr(0x100 + n) for n in range(length))
        for i in range(length - 2):
            prefix, (a, b, c), suffix = text[:i], text[i : i + 3], text[i + 3 :]
            typos = [
                b + c,
                a + b,
                f"x{a}{b}{c}",
                f"{a}{b}{c}x",
                f"{a}x{c}",
                b + a + c,
                b + c + a,
            ]
            pairs += [(text, prefix + typo + suffix, True) for typo in typos]
            pairs += [
                (text, prefix + double_typo + suffix, False)
                for double_typo in (f"x{b}y", c)
            ]
    a, b = F.col("a"), F.col("b")
    is_match = F.arrays_overlap(typo_keys(a), typo_keys(b)) & is_one_typo_apart(a, b)
    df = create_local_dataframe(spark, pairs, "a string, b string, expected boolean")
    assert collect_tuples(df.filter(is_match != F.col("expected"))) == []


@pytest.mark.parametrize(
    ("rule", "clashing", "any_rule"), [(UNIQUE, 2, 3), (PRIMARY_KEY, 4, 5)]
)
def test_null_key_violates_primary_key_but_not_unique(spark, rule, clashing, any_rule):
    rows = [(1, -1), (1, 1), (2, -1), (3, None), (None, 1), (None, 1)]
    df = create_local_dataframe(spark, rows, "key int, v int")
    counts = count_violations(df, {"negative": "v < 0"}, ["key"], rule)
    assert_same_rows(
        counts, [(6, "negative", 2), (6, rule, clashing), (6, "any_rule", any_rule)]
    )


@pytest.mark.parametrize(
    ("keys", "ranges"),
    [
        (range(100, 300), [(100, 299)]),
        (range(0, 900, 3), [(0, 897)]),
        ([*range(0, 200, 2), 900, 901], [(0, 198), (900, 901)]),
        ([5, 5, None, 7, 900], [(5, 5), (7, 7), (900, 900)]),
        ([None], []),
        ([], []),
    ],
)
def test_pruning_splits_key_ranges_only_at_significant_gaps(
    spark, as_if_large, keys, ranges
):
    clustered = with_cluster_key(spark.range(1000), "id")
    pruned = prune_by_cluster_key(
        clustered,
        create_local_dataframe(spark, [(key,) for key in keys], "id bigint"),
        "id",
    )
    assert explain_plan(pruned).count(">=") == len(ranges)
    assert_same_rows(
        pruned, [(n,) for low, high in ranges for n in range(low, high + 1)]
    )
