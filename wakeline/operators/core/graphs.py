"""Graph algorithms on edge lists with integer node ids in the columns ``source`` and ``target``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from wakeline.concurrency import run_concurrently
from wakeline.kernels import networks
from wakeline.operators.core.joins import (
    PAIR_SHARD_ROWS,
    lookup_join,
    sharded_join,
    shuffled_lookup,
)
from wakeline.sources.scratch import materialize

# The transition matrix is squared only while the self-join produces at most this many two-hop paths.
MAX_DOUBLED_MOVES = 50_000_000
CHECKPOINT_INTERVAL = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, the smallest reachable node id.

    Edges are first merged within each partition. The remaining merges use the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which shrink chains geometrically
    and never collect a node's adjacency list.
    """
    rebalanced = edges.select("source", "target").hint("rebalance", "source")
    links = materialize(
        rebalanced.mapInPandas(networks.merge_locally, "node bigint, parent bigint")
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    roots = links.select(col("parent").alias("node"), "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = shuffled_lookup(
        links,
        _get_min_parents(links).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = shuffled_lookup(links, _get_min_parents(links), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("is_child", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.where("is_child = 1 AND degree > 1").isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighted by ``weight``. Dangling nodes teleport uniformly.

    One random walk starts at each node and ends when it teleports; scores are the normalised expected visit counts.
    Convergence takes a hundred or more iterations, so the transition matrix is first squared repeatedly while it stays
    sparse enough, halving that number each time. Each remaining iteration joins the visits with the resulting matrix.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    probability = (damping * col("weight") / col("total")).alias("share")
    transitions = materialize(
        lookup_join(edges, out_weights, ["source"]).select(
            "source", "target", probability
        )
    )
    starts = transitions.select(
        explode(array("source", "target")).alias("node"), lit(1.0).alias("visits")
    ).distinct()
    # The residual is an upper bound on the fraction of walks still active after one transition.
    residual = damping
    threshold = tolerance * (1 - damping)
    while (
        residual > threshold and _count_two_hop_paths(transitions) <= MAX_DOUBLED_MOVES
    ):
        starts, transitions = _square_transitions(starts, transitions)
        residual *= residual
    visits, steps = starts, 1
    while residual**steps > threshold:
        visits = _propagate_visits(starts, visits, transitions)
        steps = steps + 1
        if steps % CHECKPOINT_INTERVAL == 0:
            visits = materialize(visits)
    return visits.select(
        "node", (col("visits") / visits.agg(F.sum("visits")).scalar()).alias("score")
    )


def _count_two_hop_paths(transitions: DataFrame) -> int:
    endpoints = transitions.select(
        posexplode(array("source", "target")).alias("arrives", "node")
    )
    path_counts = endpoints.groupBy("node").agg(
        (F.sum("arrives") * F.sum(1 - col("arrives"))).alias("pairs")
    )
    return path_counts.agg(F.sum("pairs")).first()[0] or 0


def _propagate_visits(
    starts: DataFrame, visits: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Propagate ``visits`` through one transition and add the initial visits in ``starts``."""
    contributions = transitions.join(
        visits.withColumnRenamed("node", "source"), "source"
    ).selectExpr("target", "visits * share")
    return (
        starts.union(contributions).groupBy("node").agg(F.sum("visits").alias("visits"))
    )


def _square_transitions(starts: DataFrame, transitions: DataFrame) -> list[DataFrame]:
    """Return updated ``starts`` and the squared transition matrix, which converge to the same visit counts."""

    def square_matrix() -> DataFrame:
        first_hop = transitions.toDF("source", "via", "first")
        second_hop = transitions.toDF("via", "target", "second")
        paths = sharded_join(
            first_hop, second_hop, ["via"], "inner", PAIR_SHARD_ROWS
        ).groupBy("source", "target")
        return materialize(
            paths.agg(F.sum(col("first") * col("second")).alias("share"))
        )

    return run_concurrently(
        transitions.sparkSession,
        lambda: materialize(_propagate_visits(starts, starts, transitions)),
        square_matrix,
    )
