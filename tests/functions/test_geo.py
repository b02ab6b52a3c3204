"""Tests for the spherical geometry functions."""

import math
import random

import pytest
from pyspark.sql.functions import array, lit

from tests.support.geometry import RADIUS_KM, km_between
from tests.support.rows import evaluate
from wakeline.functions.geo import (
    bearing,
    distance_km,
    interpolate,
    point_from_columns,
    destination_point,
)

POINT_PAIR_SCHEMA = (
    "a_longitude double, a_latitude double, b_longitude double, b_latitude double"
)


def ends():
    return point_from_columns("a_"), point_from_columns("b_")


@pytest.fixture
def pairs():
    rng = random.Random(1)
    return [
        tuple(rng.uniform(-limit, limit) for limit in (180, 90, 180, 90))
        for _ in range(200)
    ]


def test_distance_matches_chord_based_reference(spark, pairs):
    expected = [km_between(pair[:2], pair[2:]) for pair in pairs]
    assert evaluate(
        spark, distance_km(*ends()), POINT_PAIR_SCHEMA, pairs
    ) == pytest.approx(expected)


def test_distance_handles_identical_antipodal_and_null_points(spark):
    cases = [
        (12.3, 45.6, 12.3, 45.6),
        (180, 5, -180, 5),
        (10, 20, -170, -20),
        (None, 0, 1, 1),
    ]
    assert evaluate(spark, distance_km(*ends()), POINT_PAIR_SCHEMA, cases) == [
        0,
        0,
        pytest.approx(math.pi * RADIUS_KM),
        None,
    ]


def test_destination_point_inverts_bearing_and_distance(spark, pairs):
    a, b = ends()
    destinations = evaluate(
        spark,
        array(*destination_point(a, bearing(a, b), distance_km(a, b))),
        POINT_PAIR_SCHEMA,
        pairs,
    )
    assert (
        max(
            km_between(point, pair[2:])
            for point, pair in zip(destinations, pairs, strict=True)
        )
        < 1e-6
    )


def test_interpolation_crosses_the_antimeridian(spark):
    midpoint = array(*interpolate(*ends(), lit(0.5)))
    assert evaluate(
        spark, midpoint, POINT_PAIR_SCHEMA, [(179, 0, -177, 2), (-179, 0, 179, 0)]
    ) == [[-179, 1], [-180, 0]]
