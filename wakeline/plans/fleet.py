"""Queries for vessel attributes, vessel-to-vessel interactions and aggregate traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from wakeline.operators import emissions, encounters, similarity, traffic, vessels
from wakeline.operators.cleaning import ALL
from wakeline.operators.core.spatial import MAP_CELL_COLUMNS
from wakeline.plans.inputs import Folder, Inputs
from wakeline.sources.scratch import materialize, scratch_path
from wakeline.sources.tables import write_table


def vessel_registry(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write and return the vessel table with each vessel's latest known name, identifiers, type and length."""
    return write_table(
        vessels.vessel_registry(Inputs(spark, folder).clean()),
        scratch_path(spark, "vessels"),
    )


def vessel_name_history(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each vessel's names with their validity periods."""
    return vessels.build_name_history(Inputs(spark, folder).clean())


def identifier_checks(spark: SparkSession, folder: Folder) -> DataFrame:
    """Validate MMSIs and IMO numbers, and flag IMO numbers associated with multiple MMSIs."""
    return vessels.validate_identifiers(Inputs(spark, folder).clean())


def vessel_encounters(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect pairs of vessels that stayed close together at sea for hours, as in transfers or tows."""
    inputs = Inputs(spark, folder)
    return encounters.detect_encounters(inputs.fixes(), inputs.table("ports"))


def encounter_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group vessels into connected components of the encounter graph."""
    return encounters.group_encounters(vessel_encounters(spark, folder))


def collision_risk(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect near misses using the closest point of approach (CPA) between moving vessels."""
    return encounters.collision_risk(Inputs(spark, folder).fixes())


def similar_routes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find pairs of vessels whose routes cover nearly the same area."""
    return similarity.similar_routes(Inputs(spark, folder).fixes())


def traffic_density_grid(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build density grids at three zoom levels, with fixes, vessels and vessel hours per cell."""
    return traffic.build_density_grid(Inputs(spark, folder).fixes())


def course_flow_field(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the prevailing traffic directions and speeds in each cell."""
    return traffic.build_flow_field(Inputs(spark, folder).fixes())


def fleet_mix_rollup(spark: SparkSession, folder: Folder) -> DataFrame:
    """Aggregate traffic by day, vessel class and size, with all subtotals."""
    inputs = Inputs(spark, folder)
    return traffic.aggregate_fleet_mix(
        inputs.fixes(), vessels.vessel_registry(inputs.clean())
    )


def approx_speed_quantiles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate sailing speed quantiles per vessel class and sea area."""
    inputs = Inputs(spark, folder)
    vessel_classes = vessels.vessel_registry(inputs.clean()).select(
        "mmsi", "vessel_class"
    )
    return traffic.estimate_speed_quantiles(inputs.fixes(), materialize(vessel_classes))


def approx_distinct_vessels(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate distinct vessels per cell, for each day and across all days, using only stored sketches."""
    sketches = write_table(
        traffic.build_vessel_sketches(Inputs(spark, folder).fixes()),
        scratch_path(spark, "sketches"),
    )
    period_sketches = sketches.withColumn(
        "fix_day", explode(array(col("fix_day").cast("string"), lit(ALL)))
    )
    return traffic.estimate_vessels(period_sketches, [*MAP_CELL_COLUMNS, "fix_day"])


def emission_inventory(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate fuel consumption and emissions per vessel, day and 1/8-degree cell."""
    inputs = Inputs(spark, folder)
    vessel_sizes = vessels.vessel_registry(inputs.clean()).select(
        "mmsi", "vessel_class", "length"
    )
    return emissions.emission_inventory(inputs.fixes(), materialize(vessel_sizes))


def rated_emission_inventory(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build the emission inventory from the input folder's engine registry and per-class emission factors."""
    inputs = Inputs(spark, folder)
    registry = materialize(
        vessels.vessel_registry(inputs.clean()).select(
            "mmsi", "imo", "vessel_class", "length"
        )
    )
    engine_ratings = emissions.resolve_engine_ratings(
        registry, inputs.table("hull_engines"), inputs.table("emission_factors")
    )
    return emissions.build_rated_inventory(inputs.fixes(), materialize(engine_ratings))
