"""Spatial queries that relate tracks to ports, anchorages, sea zones, passage lines and shipping lanes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.operators import (
    anchorages,
    anomalies,
    lanes,
    passage_lines,
    port_network,
    status,
    tracks,
    zones,
)
from wakeline.operators import port_calls as calls
from wakeline.operators.gap_routes import impute_routes
from wakeline.operators.port_lookup import with_nearest_port
from wakeline.plans.inputs import Folder, Inputs
from wakeline.schemas import FIX_KEY
from wakeline.sources.scratch import materialize


def nearest_port(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return every fix with its nearest port and the distance to it."""
    inputs = Inputs(spark, folder)
    return with_nearest_port(inputs.stored_fixes(), inputs.table("ports")).select(
        *FIX_KEY, "port_id", "distance_km"
    )


def port_calls(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each vessel's port calls with arrival and departure times."""
    inputs = Inputs(spark, folder)
    return calls.port_calls(inputs.fixes(), inputs.table("ports"))


def port_voyages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return port-to-port voyages with their duration and distance sailed."""
    inputs = Inputs(spark, folder)
    return calls.port_voyages(inputs.fixes(), inputs.table("ports"))


def port_flow_matrix(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build the port origin-destination matrix with typical transit times."""
    return calls.build_flow_matrix(materialize(port_voyages(spark, folder)))


def voyage_deviations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compare each voyage to its route's median duration and distance, to distinguish detours from delays."""
    return calls.compare_to_route_median(materialize(port_voyages(spark, folder)))


def port_daily_congestion(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute each port's daily arrivals, departures, occupied hours and peak vessel count."""
    return calls.compute_daily_congestion(materialize(port_calls(spark, folder)))


def port_waiting_times(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute how many daily arrivals queued outside each port and for how long, which occupancy does not capture."""
    inputs = Inputs(spark, folder)
    fixes = inputs.stored_fixes()
    ports = inputs.table("ports")
    return calls.compute_waiting_times(
        calls.port_calls(fixes, ports), tracks.vessel_stops(fixes), ports
    )


def port_draft_changes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Infer loading and discharging from the change in draft during each port call."""
    return calls.detect_draft_changes(
        Inputs(spark, folder).clean(), port_calls(spark, folder)
    )


def port_rank(spark: SparkSession, folder: Folder) -> DataFrame:
    """Rank ports by their centrality in the voyage network."""
    return port_network.rank_ports(calls.passages(port_calls(spark, folder)))


def port_earliest_reach(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the earliest arrival of cargo, pests or disease from each port to others via observed voyages."""
    return port_network.compute_earliest_arrivals(
        calls.passages(port_calls(spark, folder))
    )


def anchorage_discovery(spark: SparkSession, folder: Folder) -> DataFrame:
    """Discover anchorages: connected areas outside ports where several vessels stopped."""
    inputs = Inputs(spark, folder)
    return anchorages.discover_anchorages(
        tracks.vessel_stops(inputs.fixes()), inputs.table("ports")
    )


def zone_visits(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect each vessel's visits to sea zones, with the first and last timestamps inside the zone."""
    inputs = Inputs(spark, folder)
    return zones.detect_zone_visits(inputs.fixes(), inputs.table("sea_zones"))


def zone_speed_compliance(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute each vessel's speed limit compliance in the zones it passed through."""
    inputs = Inputs(spark, folder)
    return zones.compute_speed_compliance(inputs.fixes(), inputs.table("sea_zones"))


def protected_zone_fishing(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute declared fishing hours in protected zones per vessel and day, to identify inspection candidates."""
    inputs = Inputs(spark, folder)
    fishing_declarations = status.get_fishing_declarations(
        inputs.clean().filter(col("status") == status.FISHING)
    )
    protected_zones = inputs.table("sea_zones").filter(col("zone_kind") == "protected")
    return status.compute_zone_fishing_effort(
        inputs.fixes(), fishing_declarations, protected_zones
    )


def passage_line_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count daily crossings of each passage line by direction."""
    inputs = Inputs(spark, folder)
    return passage_lines.count_line_crossings(
        inputs.fixes(), inputs.table("passage_lines")
    )


def shipping_lane_network(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build a routable network of waypoints and lanes from all tracks, as a directed edge list."""
    inputs = Inputs(spark, folder)
    return lanes.build_lane_network(inputs.fixes(), inputs.table("ports"))


def gap_route_imputation(spark: SparkSession, folder: Folder) -> DataFrame:
    """Impute the routes of vessels under way during reporting gaps, using another vessel's track in the same area."""
    fixes = Inputs(spark, folder).stored_fixes()
    return impute_routes(anomalies.find_gaps_under_way(fixes), fixes)
