"""Tests that check the emission inventory against hand-calculated values and its source track legs."""

import pytest

from tests.support.geometry import offset
from tests.support.rows import Fix, reference_rows, make_fixes_df, collect_sorted
from wakeline.operators.emissions import (
    emission_inventory,
    resolve_engine_ratings,
    build_rated_inventory,
)
from wakeline.plans.inputs import SCHEMAS
from wakeline.sources.tables import create_small_df


def test_fuel_and_co2_for_half_hour_at_zero_half_and_design_speed(spark):
    speeds = {1: 0.0, 2: 8.5, 3: 17.0}
    fixes = [
        Fix(mmsi, 1800 * k, *offset((1, 1), k * sog * 0.926, 0), sog)
        for mmsi, sog in speeds.items()
        for k in (0, 1)
    ]
    registry_df = create_small_df(
        spark,
        ((mmsi, "cargo", 100) for mmsi in speeds),
        "mmsi bigint, vessel_class string, length int",
    )
    actual = collect_sorted(
        emission_inventory(make_fixes_df(spark, fixes), registry_df)
    )
    main_kwh = [0, 3600 * 0.85 / 8 / 2, 3600 * 0.85 / 2]
    auxiliary_kwh = [720 * 0.25 / 2, 720 * 0.2 / 2, 720 * 0.2 / 2]
    expected_fuel_kg = [
        main * 0.185 + auxiliary * 0.217
        for main, auxiliary in zip(main_kwh, auxiliary_kwh, strict=True)
    ]
    assert [row.fuel_kg for row in actual] == pytest.approx(expected_fuel_kg)
    assert [row.co2_kg for row in actual] == pytest.approx(
        [kg * 3.206 for kg in expected_fuel_kg]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_latest_valid_hull_rating_overrides_class_defaults(spark):
    vessels = [
        (1, "IMO1234567", "cargo", 100),
        (2, None, "cargo", 100),
        (3, "IMO0000000", "cargo", None),
    ]
    vessels += [(4, "IMO1234567", "cargo", 100), (5, None, "tug", 30)]
    hulls = [
        (1, "IMO1234567", 1.0, 10.0),
        (2, " imo1234567", 8000.0, float("nan")),
        (3, "IMO1234567", -5.0, 0.0),
    ]
    hulls += [(4, None, 1.0, 1.0), (5, "", 1.0, 1.0), (6, "IMO0000000", 1.0, 1.0)]
    ratings_df = resolve_engine_ratings(
        create_small_df(
            spark, vessels, "mmsi bigint, imo string, vessel_class string, length int"
        ),
        create_small_df(spark, hulls, SCHEMAS["hull_engines"]),
        create_small_df(
            spark,
            [("cargo", 200.0, 0.5, 20.0, 0.1, 0.05, 0.2, 0.6, 0.01, 0.0)],
            SCHEMAS["emission_factors"],
        ),
    )
    speeds = {1: 5.0, 2: 10.0, 3: 0.0, 4: 15.0, 5: 5.0}
    fixes = [
        Fix(mmsi, 1800 * k, *offset((1, 1), k * sog * 0.926, 0), sog)
        for mmsi, sog in speeds.items()
        for k in (0, 1)
    ]
    *rated, unrated = collect_sorted(
        build_rated_inventory(make_fixes_df(spark, fixes), ratings_df)
    )
    expected_kwh = [
        8000 * (0.05 + 1 / 8) / 2,
        5000 * (0.05 + 1 / 8) / 2,
        20_000 * 0.1 / 2,
        8000 * 1.05 / 2,
    ]
    assert [row.energy_kwh for row in rated] == pytest.approx(expected_kwh)
    assert [row.co2_kg + row.sox_kg for row in rated] == pytest.approx(
        [0.6 * kwh for kwh in expected_kwh]
    )
    assert [row.power_source for row in rated] == [
        "register",
        "class",
        "class",
        "register",
    ]
    assert (unrated.cruising_hours, unrated.energy_kwh, unrated.fuel_kg) == (
        0.5,
        None,
        None,
    )


@pytest.mark.parametrize("query", ["emission_inventory", "rated_emission_inventory"])
def test_inventory_totals_reconcile_with_track_legs(result, folder):
    cells = collect_sorted(result)
    legs = reference_rows(folder, "track_legs", "plausible")
    observed_hours = [
        cell.stationary_hours + cell.manoeuvring_hours + cell.cruising_hours
        for cell in cells
    ]
    assert sum(observed_hours) == pytest.approx(sum(leg.seconds for leg in legs) / 3600)
    assert sum(cell.distance_km for cell in cells) == pytest.approx(
        sum(leg.distance_km for leg in legs)
    )
    assert len({cell[:4] for cell in cells}) == len(cells)
    assert [cell.fuel_kg > 0 for cell in cells] == [
        hours > 0 for hours in observed_hours
    ]
    implausible_hours = (
        sum(
            leg.seconds for leg in reference_rows(folder, "track_legs", "NOT plausible")
        )
        / 3600
    )
    assert sum(cell.unobserved_hours for cell in cells) == pytest.approx(
        implausible_hours
    )
