"""Graph analytics on the network of passages between ports."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    desc,
    least,
    lit,
    posexplode,
)

from wakeline.functions.times import utc_day
from wakeline.operators.core.graphs import page_rank
from wakeline.operators.port_calls import ROUTE_KEY
from wakeline.sources.scratch import materialize


def rank_ports(passages: DataFrame) -> DataFrame:
    """Compute each port's voyage-weighted PageRank and its inbound and outbound voyage counts."""
    edges = materialize(
        passages.groupBy(*ROUTE_KEY).count().toDF("source", "target", "weight")
    )
    endpoints = edges.select(
        "weight", posexplode(array("source", "target")).alias("arrives", "node")
    )
    traffic = endpoints.groupBy("node").agg(
        F.sum(col("weight") * col("arrives")).alias("voyages_in"),
        F.sum(col("weight") * (1 - col("arrives"))).alias("voyages_out"),
    )
    return page_rank(edges).join(traffic, "node").withColumnRenamed("node", "port_id")


def compute_earliest_arrivals(passages: DataFrame) -> DataFrame:
    """Compute the earliest arrival for each origin-destination pair over time-respecting paths of passages.

    ``direct`` is true if a single passage achieves that arrival. Each iteration extends only the paths improved by
    the previous one, so the iteration count equals the number of passages in the longest optimal path.
    """
    sailings = materialize(_prune_dominated_passages(passages))
    direct_arrivals = materialize(
        sailings.groupBy(*ROUTE_KEY).agg(F.min("arrival").alias("earliest_arrival"))
    )
    best_arrivals = frontier = direct_arrivals.withColumn("direct", lit(True))
    while True:
        observation = Observation()
        merged = _merge_earliest_arrivals(
            best_arrivals,
            _extend_paths(frontier, direct_arrivals.select(*ROUTE_KEY), sailings),
        )
        merged = materialize(
            merged.observe(observation, count_if("improved").alias("improved"))
        )
        best_arrivals = merged.drop("improved")
        frontier = merged.filter("improved")
        if not observation.get["improved"]:
            return best_arrivals


def _extend_paths(
    paths: DataFrame, routes: DataFrame, sailings: DataFrame
) -> DataFrame:
    """Find the earliest ``arrival`` on each outgoing route among sailings that depart at or after a path's end.

    The as-of join uses a union and a window to avoid pairing each path with every sailing on the route.
    """
    path_ends = paths.selectExpr(
        "origin_id", "destination_id AS via", "earliest_arrival AS departure"
    )
    connections = path_ends.join(
        routes.withColumnRenamed("origin_id", "via"), "via"
    ).filter("origin_id != destination_id")
    timeline = sailings.withColumnRenamed("origin_id", "via").unionByName(
        connections, allowMissingColumns=True
    )
    departure_window = Window.partitionBy("via", "destination_id").orderBy(
        desc("departure")
    )
    return timeline.select(
        *ROUTE_KEY, F.min("arrival").over(departure_window).alias("arrival")
    ).dropna()


def _merge_earliest_arrivals(
    best_arrivals: DataFrame, extended_paths: DataFrame
) -> DataFrame:
    """Keep the earliest of the known and new arrivals for each route, and flag whether it ``improved``."""
    previous_best = F.min("earliest_arrival")
    new_best = least(previous_best, F.min("arrival"))
    is_improved = ~new_best.eqNullSafe(previous_best)
    by_route = best_arrivals.unionByName(
        extended_paths, allowMissingColumns=True
    ).groupBy(*ROUTE_KEY)
    return by_route.agg(
        new_best.alias("earliest_arrival"),
        (bool_or("direct") & ~is_improved).alias("direct"),
        is_improved.alias("improved"),
    )


def _prune_dominated_passages(passages: DataFrame) -> DataFrame:
    """Drop a passage if another on the same route and day departs later and arrives no later."""
    fastest = passages.groupBy(*ROUTE_KEY, "departure").agg(
        F.min("arrival").alias("arrival")
    )
    departure_window = Window.partitionBy(*ROUTE_KEY, utc_day("departure")).orderBy(
        desc("departure")
    )
    best_alternative_arrival = F.min("arrival").over(
        departure_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fastest.withColumn("rival", best_alternative_arrival)
        .filter("rival IS NULL OR arrival < rival")
        .drop("rival")
    )
