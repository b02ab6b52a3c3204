"""Tests that the skew-handling operators match their naive equivalents."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    first,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
)

from tests.support.compare import assert_same_rows
from tests.support.geometry import km_between, offset
from tests.support.rows import collect_sorted
from wakeline.operators.core import graphs, joins, ordered
from wakeline.operators.core.percentiles import exact_percentiles
from wakeline.operators.core.spatial import find_nearby_candidates, find_nearby_pairs
from wakeline.sources.tables import create_small_df

BLOCK_ORDERING = ordered.Ordering(("key",), "step", "block")


@pytest.fixture
def steps(spark):
    """Return shuffled rows with full, sparse and missing blocks, and with both short and multi-block runs."""
    rng, rows = random.Random(2), [(9, 5, 0, None)]
    for key, (density, change_prob) in enumerate(
        itertools.product((1.0, 0.4, 0.05), (0.0, 0.04, 0.6))
    ):
        value = 0
        for step in range(-100, 200):
            value = rng.choice((0, 1, 2, None)) if rng.random() < change_prob else value
            rows += [(key, step, step // 10, value)] * (rng.random() < density)
    return create_small_df(
        spark, rng.sample(rows, len(rows)), "key int, step int, block int, value int"
    )


def key_window():
    return Window.partitionBy("key").orderBy("step")


def same_value(before, after):
    return before["value"] == after["value"]


def with_run_no(df):
    continues_run = coalesce(
        lag("value").over(key_window()) == col("value"), lit(False)
    )
    return df.withColumn("run_no", count_if(~continues_run).over(key_window()))


def test_with_neighbours_matches_lag_and_lead_across_blocks(steps):
    row_struct = struct("step", "value")
    expected = steps.withColumns(
        {
            "previous": lag(row_struct).over(key_window()),
            "next": lead(row_struct).over(key_window()),
        }
    )
    assert_same_rows(
        ordered.with_neighbours(steps, BLOCK_ORDERING, ["value"]), expected
    )


def test_bounded_lag_crosses_block_boundaries(steps):
    def mask_distant_previous(df):
        return df.withColumn(
            "previous", when(col("step") - col("previous.step") <= 3, col("previous"))
        )

    actual = ordered.with_bounded_lag(
        steps, BLOCK_ORDERING, floor((col("step") + 3) / 10).cast("int"), ["value"]
    )
    expected = steps.withColumn(
        "previous", lag(struct("step", "value")).over(key_window())
    )
    assert_same_rows(mask_distant_previous(actual), mask_distant_previous(expected))


def test_label_runs_crosses_block_boundaries(steps):
    row_struct = struct("step", "value")
    run_window = Window.partitionBy("key", "run_no").orderBy("step")
    expected = with_run_no(steps).withColumns(
        {
            "first": first(row_struct).over(run_window),
            "previous": lag(row_struct).over(run_window),
        }
    )
    assert_same_rows(
        ordered.label_runs(steps, BLOCK_ORDERING, same_value, ["value"]).select(
            expected.columns
        ),
        expected,
    )


def test_collapse_runs_crosses_block_boundaries(steps):
    row_struct = struct("step", "value")
    run_aggs = (
        F.min(row_struct).alias("first"),
        F.max(row_struct).alias("last"),
        F.count("*").alias("rows"),
    )
    expected = (
        with_run_no(steps)
        .groupBy("key", "run_no")
        .agg(*run_aggs, F.sum("value").alias("value"))
        .drop("run_no")
    )
    assert_same_rows(
        ordered.collapse_runs(
            steps, BLOCK_ORDERING, same_value, ["value"], {"value": F.sum}
        ),
        expected,
    )


def test_preceding_max_crosses_block_boundaries(steps):
    df = steps.withColumn("value", F.hash("step"))
    expected = df.withColumn(
        "peak",
        F.max("value").over(key_window().rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same_rows(
        ordered.with_preceding_max(df, BLOCK_ORDERING, "value", "peak").select(
            expected.columns
        ),
        expected,
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sharded_lookup_join_matches_plain_join(spark, steps, how):
    lookup_df = create_small_df(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (7, "e")],
        "value int, label string",
    )
    joined_df = joins.lookup_join(steps, lookup_df, ["value"], how)
    assert_same_rows(joined_df, steps.join(lookup_df, "value", how))


@pytest.mark.usefixtures("nothing_is_small", "many_tasks")
def test_lookup_join_spreads_skewed_null_keys_across_partitions(spark):
    skewed_df = spark.range(4_000).selectExpr("id", "if(id % 10 = 0, id, NULL) AS key")
    joined_df = joins.lookup_join(
        skewed_df, spark.range(50).toDF("key"), ["key"], "left"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_000


def test_fits_broadcast_accounts_for_array_contents(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    small_df, large_df = (
        spark.range(3).select(array_repeat(struct(lit("x" * 50)), size))
        for size in (5, 500)
    )
    assert joins.fits_broadcast(small_df) and joins.fits_broadcast(small_df.limit(0))
    assert not joins.fits_broadcast(large_df)


def test_range_join_matches_join_with_between_filter(spark, steps):
    df = steps.select("key", timestamp_seconds("step").alias("time"))
    bounds_df = create_small_df(
        spark,
        [(0, -35, 70), (0, 60, 60), (3, 0, 199), (8, 10, 19)],
        "key int, a int, b int",
    )
    intervals_df = bounds_df.withColumns(
        {bound: timestamp_seconds(bound) for bound in "ab"}
    )
    expected = df.join(intervals_df, "key").filter("time BETWEEN a AND b")
    assert_same_rows(
        joins.range_join(df, intervals_df, ["key"], "time", ("a", "b"), 10), expected
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = [
        [4.0],
        [1.0, 2.0],
        [0.0] * 50 + [1e9],
        [rng.gauss(0, 3) for _ in range(500)],
    ]
    rows = [
        (key, value, rng.randint(1, 3))
        for key, values in enumerate(groups)
        for value in values
    ]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.95, "greatest": 1.0}
    actual = exact_percentiles(
        create_small_df(spark, rows, "key int, value double, count int"),
        ["key"],
        "value",
        quantiles,
    )
    for (key, *percentiles), _ in zip(collect_sorted(actual), groups, strict=True):
        values = [
            value for group, value, count in rows if group == key for _ in range(count)
        ]
        assert percentiles == pytest.approx(
            np.quantile(values, list(quantiles.values()))
        )


@pytest.mark.usefixtures("many_tasks")
def test_shuffled_lookup_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = joins.shuffled_lookup(
        skewed_df, spark.range(4_000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in actual if row.value == -row.key) == list(
        range(4_000)
    )
    assert len({row.task for row in actual if row.key == 0}) > 1


@pytest.mark.parametrize("crowded", [False, True])
def test_spatial_join_returns_each_nearby_pair_once_worldwide(spark, request, crowded):
    if crowded:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(4)
    centres = [(180, 0), (-180, 70), (0, 90), (77, -89.99), (0, 0)]
    coords = centres + [
        offset(c, rng.gauss(0, 3), rng.gauss(0, 3)) for c in centres for _ in range(60)
    ]
    points_df = create_small_df(
        spark,
        ((n, *p) for n, p in enumerate(coords)),
        "id int, longitude double, latitude double",
    )
    candidates = collect_sorted(
        find_nearby_candidates(points_df, points_df, [], 1.0).select(
            "a.id", col("b.id").alias("other")
        )
    )
    expected_pairs = {
        (a, b)
        for (a, p), (b, q) in itertools.product(enumerate(coords), repeat=2)
        if km_between(p, q) <= 1
    }
    assert expected_pairs <= set(candidates)
    assert len(set(candidates)) == len(candidates) < 5 * len(expected_pairs)
    unique_pairs = collect_sorted(
        find_nearby_pairs(points_df, "id", [], 1.0).select(
            "a.id", col("b.id").alias("other")
        )
    )
    assert {(a, b) for a, b in expected_pairs if a < b} <= set(unique_pairs)
    assert len({(a, b) for a, b in unique_pairs if a < b}) == len(unique_pairs)


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_labels_chains_and_stars_across_partitions(spark):
    chain = random.Random(5).sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(chain),
        *((900, leaf) for leaf in range(500, 600)),
        (1000, 1001),
        (1001, 1000),
    ]
    expected = (
        dict.fromkeys(chain, -100)
        | dict.fromkeys([*range(500, 600), 900], 500)
        | {1000: 1000, 1001: 1000}
    )
    actual = graphs.connected_components(
        create_small_df(spark, [*edges, (2000, 2000)], "source bigint, target bigint")
    )
    assert collect_sorted(actual) == sorted(expected.items())


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("doubled_moves", "tolerance"), [(1_000, 1e-12), (30, 1e-3)])
def test_page_rank_solves_the_balance_equations(
    spark, monkeypatch, doubled_moves, tolerance
):
    monkeypatch.setattr(graphs, "MAX_DOUBLED_MOVES", doubled_moves)
    damping = 0.85
    weights = np.array([[0, 3, 1, 0], [2, 0, 0, 5], [0, 0, 0, 0], [1, 0, 0, 0]])
    edges = [
        (a, b, int(weight)) for (a, b), weight in np.ndenumerate(weights) if weight
    ]
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(4, 1 / 4) for row in weights]
    )
    expected = np.linalg.solve(
        np.eye(4) - damping * transition_matrix.T, np.full(4, (1 - damping) / 4)
    )
    ranks_df = graphs.page_rank(
        create_small_df(spark, edges, "source bigint, target bigint, weight int"),
        damping,
        tolerance,
    )
    assert [score for _, score in collect_sorted(ranks_df)] == pytest.approx(
        expected, abs=tolerance
    )
