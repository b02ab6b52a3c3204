"""Detect vessel proximity. Candidate pairs are limited to the same time bucket and neighbouring grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    explode,
    greatest,
    least,
    radians,
    sin,
    sqrt,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from wakeline.functions.geo import (
    KMH_PER_KNOT,
    distance_km,
    point_from_columns,
    wrap_degrees,
)
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    time_bucket,
    utc_day,
)
from wakeline.operators.core.graphs import connected_components
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.ordered import Ordering, label_runs
from wakeline.operators.core.spatial import find_nearby_candidates, find_nearby_pairs
from wakeline.operators.port_lookup import filter_at_sea
from wakeline.operators.tracks import (
    GRID_SECONDS,
    is_under_way,
    get_latest_per_interval,
    resample,
)
from wakeline.schemas import FIX_KEY, POSITION_COLUMNS
from wakeline.sources.scratch import materialize

PAIR_KEYS = ("mmsi_a", "mmsi_b")

ENCOUNTER_RADIUS_KM = 0.5
MIN_ENCOUNTER_SECONDS = 2 * HOUR
RENDEZVOUS_KM = 2.0

MOVING_KNOTS = 3.0
COLLISION_SEARCH_RADIUS_KM = 5.0
NEAR_MISS_KM = 0.5
PLANE_KM_PER_DEGREE = 111.195

CONTACT_KM = 1.0
CONTACT_SECONDS = 2 * MINUTE
CONTACT_WINDOW = 10 * MINUTE


def detect_encounters(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Detect vessel pairs that stay close at sea for hours, as a stationary ``rendezvous`` or a moving ``convoy``."""
    samples = materialize(filter_at_sea(resample(fixes).drop("interpolated"), ports))
    close_pairs = (
        find_nearby_pairs(samples, "mmsi", ["grid_time"], ENCOUNTER_RADIUS_KM)
        .select(
            *_ordered_mmsi_pair(),
            "grid_time",
            *point_from_columns("a.").named(),
            distance_km(point_from_columns("a."), point_from_columns("b.")).alias("km"),
        )
        .filter(col("km") <= ENCOUNTER_RADIUS_KM)
        .withColumn("day", utc_day("grid_time"))
    )
    runs = label_runs(
        materialize(close_pairs),
        Ordering(PAIR_KEYS, "grid_time", "day"),
        lambda previous, current: seconds_between(
            previous["grid_time"], current["grid_time"]
        )
        == GRID_SECONDS,
        (*POSITION_COLUMNS, "km"),
    )
    is_stationary = (
        F.max(distance_km(point_from_columns("first."), point_from_columns()))
        <= RENDEZVOUS_KM
    )
    return (
        runs.groupBy(*PAIR_KEYS, col("first.grid_time").alias("start_time"))
        .agg(
            F.max("grid_time").alias("end_time"),
            F.min("km").alias("min_distance_km"),
            when(is_stationary, "rendezvous").otherwise("convoy").alias("kind"),
        )
        .filter(seconds_between("start_time", "end_time") >= MIN_ENCOUNTER_SECONDS)
    )


def group_encounters(encounters: DataFrame) -> DataFrame:
    """Assign each vessel in the encounter graph to its connected component, with group size and partner count."""
    edges = materialize(
        encounters.select(*PAIR_KEYS).distinct().toDF("source", "target")
    )
    components = connected_components(edges).toDF("mmsi", "group_id")
    component_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    endpoints = edges.select(explode(array("source", "target")).alias("mmsi"))
    partner_counts = endpoints.groupBy("mmsi").agg(count("*").alias("partners"))
    return lookup_join(components, component_sizes, ["group_id"]).join(
        partner_counts, "mmsi"
    )


def collision_risk(fixes: DataFrame) -> DataFrame:
    """Detect pairs of moving vessels heading for a near miss before the next ten-minute check.

    The closest point of approach (CPA) assumes that both vessels maintain course and speed.
    """
    km_per_second = col("sog") * KMH_PER_KNOT / HOUR
    moving_fixes = get_latest_per_interval(fixes, GRID_SECONDS).filter(
        is_under_way(MOVING_KNOTS)
    )
    states = materialize(
        moving_fixes.select(
            "mark",
            "mmsi",
            *POSITION_COLUMNS,
            (col("mark") - unix_seconds("fix_time")).alias("age"),
            (km_per_second * sin(radians("cog"))).alias("east"),
            (km_per_second * cos(radians("cog"))).alias("north"),
        )
    )
    a, b = col("a"), col("b")
    longitude_scale = cos(radians((a["latitude"] + b["latitude"]) / 2))
    separation_km = {
        "east": wrap_degrees(b["longitude"] - a["longitude"])
        * PLANE_KM_PER_DEGREE
        * longitude_scale,
        "north": (b["latitude"] - a["latitude"]) * PLANE_KM_PER_DEGREE,
    }
    dx, dy = (
        km + b[axis] * b["age"] - a[axis] * a["age"]
        for axis, km in separation_km.items()
    )
    dvx, dvy = (b[axis] - a[axis] for axis in separation_km)
    tcpa = try_divide(-(dx * dvx + dy * dvy), dvx * dvx + dvy * dvy)
    # Planar distance is never shorter than the chord, so a slightly larger spherical search radius misses no pairs.
    return (
        find_nearby_pairs(states, "mmsi", ["mark"], COLLISION_SEARCH_RADIUS_KM * 1.001)
        .filter(_vector_norm(*separation_km.values()) <= COLLISION_SEARCH_RADIUS_KM)
        .filter(tcpa.between(0, GRID_SECONDS))
        .select(
            timestamp_seconds("mark").alias("check_time"),
            *_ordered_mmsi_pair(),
            _vector_norm(dx + dvx * tcpa, dy + dvy * tcpa).alias("cpa_km"),
            (tcpa + 0.0).alias("tcpa_seconds"),
        )
        .filter(col("cpa_km") < NEAR_MISS_KM)
    )


def count_close_contacts(fixes: DataFrame) -> DataFrame:
    """Count how often two moving vessels report close together in space and time, per pair and ten-minute window.

    Each contact is assigned to the window of its earlier fix.
    """
    moving_fixes = fixes.filter(col("sog") >= MOVING_KNOTS).select(
        *FIX_KEY, *POSITION_COLUMNS
    )
    bucket = time_bucket("fix_time", CONTACT_SECONDS)
    earlier_fixes = moving_fixes.withColumn("slot", explode(array(bucket, bucket + 1)))
    delta_seconds = seconds_between("a.fix_time", "b.fix_time")
    a_precedes_b = when(delta_seconds == 0, col("a.mmsi") < col("b.mmsi")).otherwise(
        delta_seconds.between(1, CONTACT_SECONDS)
    )
    return (
        find_nearby_candidates(
            earlier_fixes, moving_fixes.withColumn("slot", bucket), ["slot"], CONTACT_KM
        )
        .filter(a_precedes_b & (col("a.mmsi") != col("b.mmsi")))
        .withColumn(
            "km", distance_km(point_from_columns("a."), point_from_columns("b."))
        )
        .filter(col("km") <= CONTACT_KM)
        .groupBy(
            floor_time("a.fix_time", CONTACT_WINDOW).alias("window_start"),
            *_ordered_mmsi_pair(),
        )
        .agg(count("*").alias("contacts"), F.min("km").alias("min_distance_km"))
    )


def _ordered_mmsi_pair() -> tuple[Column, Column]:
    return least("a.mmsi", "b.mmsi").alias("mmsi_a"), greatest(
        "a.mmsi", "b.mmsi"
    ).alias("mmsi_b")


def _vector_norm(east: Column, north: Column) -> Column:
    return sqrt(F.pow(east, 2) + F.pow(north, 2))
