"""Tests for ranking, median, sequence and graph operators against plain Python references."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from georec.operators.graphs import connected_components, pagerank
from georec.operators.quantiles import exact_median
from georec.operators.ranking import ranking_key, top_k, top_k_per_group
from georec.operators.sequences import running_balance_range, with_lag
from tests.support import assert_same_rows, rows_of, table


def test_floating_point_error_does_not_break_ties(spark):
    df = table(spark, "id int, value double", [(1, 0.1 + 0.2), (2, 0.3), (3, 0.29)])
    assert [row.id for row in top_k(df, [ranking_key("value"), "id"], 2).collect()] == [
        3,
        1,
    ]


def test_top_k_per_group_is_exact_for_large_k(spark):
    df = spark.range(5000).withColumn("group", F.col("id") % 2)
    result = top_k_per_group(df, ["group"], ["id"], 1200)
    assert_same_rows(result, [(n, n % 2, n // 2 + 1) for n in range(2400)])
    with pytest.raises(ValueError, match="at least 1"):
        top_k_per_group(df, ["group"], ["id"], 0)


@pytest.mark.parametrize("accuracy", [10, 20_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = {
        "even": [1.0, 2.0, 3.0, 4.0],
        "single": [7.0],
        "tied": [5.0] * 900 + [rng.uniform(0, 10) for _ in range(600)],
        None: [rng.lognormvariate(0, 3) for _ in range(4001)],
    }
    groups |= {f"size {n}": [rng.random() for _ in range(n)] for n in range(2, 40)}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = table(spark, "name string, value double", rows).repartition(5)
    result = exact_median(
        df, ["name"], "value", F.count("*").alias("n"), accuracy=accuracy
    )
    assert_same_rows(
        result, [(name, len(v), median_low(v)) for name, v in groups.items()]
    )


def test_lag_carries_across_bucket_boundaries(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for key, length in enumerate([1, 2, 9, 300]):
        events = [
            (t, rng.choice([None, 1, 2, 3]))
            for t in sorted(rng.sample(range(500), length))
        ]
        rows += [(key, *event) for event in events]
        expected += [
            (key, *current, previous[1])
            for previous, current in pairwise([(0, None), *events])
        ]
    df = table(spark, "key int, time int, value int", rows)
    result = with_lag(df, ["key"], ["time"], "value", F.floor(F.col("time") / 7))
    assert_same_rows(result, expected)


def test_running_balance_range_nets_changes_with_same_timestamp(spark):
    rng = random.Random(4)
    changes = rng.choices([(0, 1), (1, 0)], k=500)
    rows = [(rng.randrange(3), rng.randrange(60), *change) for change in changes]
    rows += [(3, 5, 1, 0), (3, 5, 0, 1)]
    expected = []
    for key in range(4):
        key_rows = np.array([row for row in rows if row[0] == key])
        balances = [
            0,
            *accumulate(np.bincount(key_rows[:, 1], key_rows[:, 2] - key_rows[:, 3])),
        ]
        totals = key_rows[:, 2:].sum(axis=0).tolist()
        expected.append((key, *totals, int(min(balances)), int(max(balances))))
    df = table(spark, "key int, time int, gains int, losses int", rows)
    assert_same_rows(
        running_balance_range(df, ["key"], "time", F.floor(F.col("time") / 8)), expected
    )


@pytest.mark.parametrize("chunk_edges", [100, 1_000_000])
def test_connected_components_handles_long_chain_star_and_degenerate_edges(
    spark, chunk_edges
):
    chain = [f"c{n:04}" for n in range(700)]
    leaves = [f"é{n}" for n in range(300)]
    edges = [*pairwise(chain), *[(leaf, "hub") for leaf in leaves]]
    edges += [("x", "y"), ("y", "x"), ("z", "z"), ("x", None)]
    random.Random(5).shuffle(edges)
    components = defaultdict(set)
    edges_df = table(spark, "source string, target string", edges)
    for node, component in rows_of(connected_components(edges_df, chunk_edges)):
        components[component].add(node)
    assert sorted(components.values(), key=len) == [
        {"x", "y"},
        {"hub", *leaves},
        set(chain),
    ]
    assert all(component in nodes for component, nodes in components.items())


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark):
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 2, 1),
        (1, 2, 1),
        (2, 0, 1),
        (2, 3, 5),
        (4, 0, 1),
        (4, 5, 2),
    ]
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    result = pagerank(
        table(spark, "source long, target long, weight int", edges), iterations=7
    )
    assert_same_rows(result, enumerate(scores.tolist()))
