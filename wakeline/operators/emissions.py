"""Estimate fuel consumption and emissions bottom-up from vessel movement, as in the IMO greenhouse gas studies.

Main engine load scales with the cube of speed, and auxiliary load depends on the operating mode. AIS carries no
engine data, so installed power is estimated from class and length, or taken from a hull register. The results are
suitable for maps and comparisons, but not for emissions accounting of individual ships.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    first,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    when,
)

from wakeline.functions.ais import imo_status, known_text
from wakeline.functions.geo import (
    KMH_PER_KNOT,
    interpolate,
    map_cell,
    point_from_columns,
)
from wakeline.functions.numbers import clamp
from wakeline.functions.times import HOUR
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.spatial import MAP_CELL_COLUMNS
from wakeline.operators.tracks import with_legs
from wakeline.sources.scratch import materialize


class ShipProfile(NamedTuple):
    """Approximate default parameters for a vessel class."""

    usual_length: float
    main_kw_per_length_squared: float
    design_knots: float
    auxiliary_share: float


PROFILES = {
    "cargo": ShipProfile(170.0, 0.36, 17.0, 0.20),
    "tanker": ShipProfile(180.0, 0.27, 14.5, 0.21),
    "passenger": ShipProfile(90.0, 0.70, 21.0, 0.28),
    "tug": ShipProfile(28.0, 3.20, 12.0, 0.10),
    "fishing": ShipProfile(24.0, 0.85, 10.5, 0.25),
    "pleasure": ShipProfile(14.0, 1.10, 14.0, 0.05),
    "other": ShipProfile(60.0, 0.65, 14.0, 0.22),
    "unknown": ShipProfile(40.0, 0.65, 14.0, 0.22),
}
AUXILIARY_LOAD = {"stationary": 0.25, "manoeuvring": 0.45, "cruising": 0.20}
STATIONARY_KNOTS = 1.0
CRUISING_KNOTS = 5.0
LOAD_AT_DESIGN_SPEED = 0.85
IDLE_LOAD = 0.02
MAIN_FUEL_KG_PER_KWH = 0.185
AUXILIARY_FUEL_KG_PER_KWH = 0.217
# Kilograms emitted per kilogram of marine gas oil with 0.1 % sulphur.
EMISSION_FACTORS = {"co2_kg": 3.206, "nox_kg": 0.057, "sox_kg": 0.002, "pm_kg": 0.0009}
CELLS_PER_DEGREE = 8
# Factor table columns: loads are fractions of main engine power, and rates are in kg per kWh.
LOAD_COLUMNS = ("still_load", "base_load")
RATE_COLUMNS = {
    "fuel_kg": "fuel_rate",
    "co2_kg": "co2_rate",
    "nox_kg": "nox_rate",
    "sox_kg": "sox_rate",
}


def emission_inventory(fixes: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate hours by mode, distance, energy, fuel and emissions of plausible legs per vessel, day and cell.

    Each leg is assigned to its end day and its midpoint's cell. Reporting gaps and position jumps get no estimates;
    their duration is recorded as ``unobserved_hours`` in the cell where the vessel next reports.
    """
    knots = col("knots")
    hours = col("hours")
    mode = col("mode")
    load_factor = clamp(
        LOAD_AT_DESIGN_SPEED * (knots / col("design_knots")) ** 3, IDLE_LOAD, 1.0
    )
    main_kwh = F.sum(
        when(mode == "stationary", 0.0).otherwise(load_factor * col("main_kw") * hours)
    )
    auxiliary_kwh = F.sum(
        _lookup_value(mode, AUXILIARY_LOAD) * col("auxiliary_kw") * hours
    )
    fuel_kg = (
        main_kwh * MAIN_FUEL_KG_PER_KWH + auxiliary_kwh * AUXILIARY_FUEL_KG_PER_KWH
    )
    emissions = {name: fuel_kg * factor for name, factor in EMISSION_FACTORS.items()}
    return _aggregate_inventory(
        fixes,
        _estimate_engine_ratings(registry),
        {"energy_kwh": main_kwh + auxiliary_kwh, "fuel_kg": fuel_kg, **emissions},
    )


def resolve_engine_ratings(
    registry: DataFrame, hulls: DataFrame, factors: DataFrame
) -> DataFrame:
    """Resolve each vessel's ``main_kw``, ``design_speed`` and ``power_source``, and add its class's loads and rates.

    Power and design speed each use the hull's latest finite, positive value in ``hulls``, falling back to the
    class's ``factors`` and the vessel's length. Vessels whose class has no factors are kept with nulls.
    """

    def latest_valid_value(name: str) -> Column:
        return max_by(
            name, when(_positive_or_null(name).isNotNull(), col("entry_id"))
        ).alias(f"listed_{name}")

    # Most vessels have no IMO number. Unlike null, an empty string is a join key that can be split when skewed.
    imo = coalesce(known_text(col("imo")), lit("")).alias("imo")
    hulls_with_imo = hulls.withColumn("imo", imo).filter(
        imo_status(col("imo")) != "absent"
    )
    hull_ratings = materialize(
        hulls_with_imo.groupBy("imo").agg(
            latest_valid_value("main_kw"), latest_valid_value("design_speed")
        )
    )
    vessels = lookup_join(
        registry.select("mmsi", imo, "vessel_class", "length"),
        hull_ratings,
        ["imo"],
        "left",
    )
    estimated_kw = (
        _positive_or_null("power_factor")
        * _length_or_default(_positive_or_null("usual_length")) ** 2
    )
    return lookup_join(vessels, factors, ["vessel_class"], "left").select(
        "mmsi",
        "vessel_class",
        coalesce("listed_main_kw", estimated_kw).alias("main_kw"),
        coalesce("listed_design_speed", _positive_or_null("design_speed")).alias(
            "design_speed"
        ),
        when(isnull("listed_main_kw"), "class")
        .otherwise("register")
        .alias("power_source"),
        *(
            when(col(name) == 0, 0.0).otherwise(_positive_or_null(name)).alias(name)
            for name in (*LOAD_COLUMNS, *RATE_COLUMNS.values())
        ),
    )


def build_rated_inventory(fixes: DataFrame, engines: DataFrame) -> DataFrame:
    """Build the emission inventory from ``resolve_engine_ratings`` output, including ``power_source``.

    Unlike ``emission_inventory``, this does not use the default class profiles. Under way, propulsion load is
    added to the base load and reaches full power at design speed. An estimate is null if any of its legs is missing
    an input; hours and distance are still reported.
    """
    propulsion_load = when(
        isnotnull("design_speed"),
        least((col("knots") / col("design_speed")) ** 3, lit(1.0)),
    )
    load_factor = when(col("mode") == "stationary", col("still_load")).otherwise(
        col("base_load") + propulsion_load
    )
    leg_kwh = when(
        col("hours") > 0, load_factor * col("main_kw") * col("hours")
    ).otherwise(0.0)
    total_kwh = when(every(leg_kwh.isNotNull()), F.sum(leg_kwh))
    masses_kg = {name: total_kwh * first(rate) for name, rate in RATE_COLUMNS.items()}
    return _aggregate_inventory(
        fixes, engines, {"energy_kwh": total_kwh, **masses_kg}, ["power_source"]
    )


def _aggregate_inventory(
    fixes: DataFrame,
    engines: DataFrame,
    estimates: dict[str, Column],
    extra_group_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the legs. ``estimates`` may reference ``knots``, ``hours``, ``mode`` and the engine columns."""
    leg_knots = coalesce(
        (col("sog") + col("previous.sog")) / 2, col("speed_kmh") / KMH_PER_KNOT
    )
    observed = col("plausible").cast("int")
    legs = (
        with_legs(fixes, ["sog"])
        .filter("previous IS NOT NULL")
        .select(
            "mmsi",
            "fix_day",
            *map_cell(
                interpolate(
                    point_from_columns("previous."),
                    point_from_columns(),
                    1 - observed / 2,
                ),
                CELLS_PER_DEGREE,
            ),
            (observed * col("distance_km")).alias("distance_km"),
            (observed * col("seconds") / HOUR).alias("hours"),
            ((1 - observed) * col("seconds") / HOUR).alias("unobserved_hours"),
            leg_knots.alias("knots"),
        )
    )
    knots = col("knots")
    hours = col("hours")
    mode = col("mode")
    moving_mode = when(knots < CRUISING_KNOTS, "manoeuvring").otherwise("cruising")
    return (
        lookup_join(legs, engines, ["mmsi"])
        .withColumn(
            "mode", when(knots < STATIONARY_KNOTS, "stationary").otherwise(moving_mode)
        )
        .groupBy(
            "mmsi", "fix_day", *MAP_CELL_COLUMNS, "vessel_class", *extra_group_keys
        )
        .agg(
            *(
                F.sum(when(mode == name, hours).otherwise(0.0)).alias(f"{name}_hours")
                for name in AUXILIARY_LOAD
            ),
            F.sum("distance_km").alias("distance_km"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
            F.sum("unobserved_hours").alias("unobserved_hours"),
        )
    )


def _estimate_engine_ratings(registry: DataFrame) -> DataFrame:
    def get_profile_value(name: str) -> Column:
        return _lookup_value(
            col("vessel_class"),
            {
                vessel_class: getattr(profile, name)
                for vessel_class, profile in PROFILES.items()
            },
        )

    main_kw = (
        get_profile_value("main_kw_per_length_squared")
        * _length_or_default(get_profile_value("usual_length")) ** 2
    )
    return registry.select(
        "mmsi",
        "vessel_class",
        get_profile_value("design_knots").alias("design_knots"),
        main_kw.alias("main_kw"),
        (main_kw * get_profile_value("auxiliary_share")).alias("auxiliary_kw"),
    )


def _length_or_default(default: Column) -> Column:
    return when(col("length").between(3, 460), col("length")).otherwise(default)


def _positive_or_null(name: str) -> Column:
    return when((col(name) > 0) & (col(name) < math.inf), col(name))


def _lookup_value(key: Column, mapping: dict[str, float]) -> Column:
    return coalesce(*(when(key == name, value) for name, value in mapping.items()))
