"""Test the generic operators against brute-force results, using skewed keys and many partitions."""

import random
from datetime import date, timedelta
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from quarterbell.operators import graphs
from quarterbell.operators.asof import join_as_of, join_as_of_date
from quarterbell.operators.changes import detect_value_changes
from quarterbell.operators.dedup import keep_first
from quarterbell.operators.skew import salted_join, with_group_min
from tests import brute_force
from tests.support import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rng():
    return random.Random(7)


def random_skewed_key(rng):
    return "hot" if rng.random() < 0.5 else f"k{rng.randrange(40)}"


def day(number):
    return date(2024, 1, 1) + timedelta(number)


def test_keep_first_deduplicates_regardless_of_partitioning(spark, rng):
    rows = [
        (random_skewed_key(rng), position, rng.choice(["a", None]))
        for position in range(500)
    ]
    expected = {row[0]: row for row in reversed(rows)}.values()
    shuffled_df = spark.createDataFrame(
        rng.sample(rows * 2, 1_000), "key string, at int, value string"
    )
    assert_same_rows(keep_first(shuffled_df, ["key"], ["at"]).collect(), expected)


@pytest.mark.parametrize("n_rows", [0, 3, 30, 2_000])
def test_detects_value_changes_across_range_partition_boundaries(spark, rng, n_rows):
    rows = [
        (random_skewed_key(rng), position, rng.choice([1, 2, None]))
        for position in range(n_rows)
    ]
    expected = [
        (*new, old[2])
        for old, new in pairwise(sorted(rows))
        if old[0] == new[0] and old[2] != new[2]
    ]
    history_df = spark.createDataFrame(rows, "key string, at int, value int")
    changes_df = detect_value_changes(history_df, ["key"], ["at"], ["value"])
    assert_same_rows(
        collect_tuples(changes_df, "key", "at", "value", "previous.value"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, rng, how):
    left_df = spark.createDataFrame(
        [(random_skewed_key(rng), n) for n in range(1_000)] + [(None, -1)],
        ["key", "id"],
    )
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], ["key", "value"]
    )
    joined_df = salted_join(left_df, right_df, ["key"], "id", how, rows_per_salt=25)
    assert collect_tuples(joined_df) == collect_tuples(
        left_df.join(right_df, "key", how)
    )
    key_partitions = collect_tuples(joined_df, "key", F.spark_partition_id())
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 3
    )


def test_group_min_is_added_to_every_row(spark, rng):
    rows = [(random_skewed_key(rng), rng.randrange(10_000)) for _ in range(1_000)]
    min_by_key = dict(sorted(rows, reverse=True))
    result_df = with_group_min(
        spark.createDataFrame(rows, ["key", "value"]), "key", "value", "least"
    )
    assert_same_rows(
        result_df.collect(), [(key, value, min_by_key[key]) for key, value in rows]
    )


def test_as_of_join_is_exclusive_backward_and_inclusive_forward(spark, rng):
    rows, facts = (
        {(random_skewed_key(rng), day(rng.randrange(60))) for _ in range(150)}
        for _ in range(2)
    )
    expected = [
        (
            key,
            row_date,
            max(
                (
                    fact_date
                    for fact_key, fact_date in facts
                    if fact_key == key and fact_date < row_date
                ),
                default=None,
            ),
            min(
                (
                    fact_date
                    for fact_key, fact_date in facts
                    if fact_key == key and fact_date >= row_date
                ),
                default=None,
            ),
        )
        for key, row_date in rows
    ]
    joined_df = join_as_of(
        spark.createDataFrame(list(rows), ["key", "day"]),
        spark.createDataFrame(list(facts), ["key", "day"]).withColumn(
            "fact", F.col("day")
        ),
        ["key"],
        "day",
        before={"last": F.max("fact")},
        onward={"next": F.min("fact")},
    )
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize("steps", [[], [3], [3, 4, 9]])
def test_as_of_date_join_matches_latest_effective_date(spark, steps):
    days = [None, date.min, date.max, *map(day, range(12))]
    expected = [
        (
            row_date,
            max(
                (
                    day(offset)
                    for offset in steps
                    if row_date and day(offset) <= row_date
                ),
                default=None,
            ),
        )
        for row_date in days
    ]
    dates_df = spark.createDataFrame(list(zip(days)), "day date")
    lookup_df = spark.createDataFrame(
        [(day(offset),) for offset in steps], "since date"
    )
    assert_same_rows(
        join_as_of_date(dates_df, "day", lookup_df, "since").collect(), expected
    )


def test_connected_components_handle_long_paths_hubs_and_cycles(spark, rng):
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *pairwise(range(200, 300)),
        (300, 300),
    ]
    edges += [(999, spoke) for spoke in range(400, 600)]
    edges += [(rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(70)]
    expected = [
        pair for pair in brute_force.components(edges).items() if pair[0] != pair[1]
    ]
    components_df = graphs.find_connected_components(
        spark.createDataFrame(edges, ["src", "dst"])
    )
    assert_same_rows(components_df.collect(), expected)


@pytest.mark.parametrize("length", [25, 3_000])
def test_shortest_depths_handle_long_paths_and_cycles(spark, length):
    edges = [
        *pairwise(range(length)),
        (24, 0),
        (3, 3),
        (2, 6),
        (2, 6),
        (20, 23),
        (-1, 1),
        (-2, -3),
    ]
    edges_df = spark.createDataFrame(edges, ["src", "dst"])
    depths_df = graphs.compute_shortest_depths(
        edges_df, spark.createDataFrame([(0,)], ["node"])
    )
    assert_same_rows(
        depths_df.collect(), brute_force.compute_node_depths(edges, 0).items()
    )


def test_long_chain_with_back_edges_converges_in_few_iterations(spark, monkeypatch):
    chain = list(pairwise(range(1_000)))
    edges = [
        *chain,
        *((b, a) for a, b in chain),
        *((n, 0) for n in range(1_000)),
        (100, 700),
    ]
    checkpoint_spy = Mock(wraps=graphs.checkpoint)
    monkeypatch.setattr(graphs, "checkpoint", checkpoint_spy)
    edges_df = spark.createDataFrame(edges, ["src", "dst"])
    depths_df = graphs.compute_shortest_depths(
        edges_df, spark.createDataFrame([(0,)], ["node"])
    )
    assert_same_rows(
        depths_df.collect(), brute_force.compute_node_depths(edges, 0).items()
    )
    assert checkpoint_spy.call_count < 45
