"""Look up the containing or nearest port for a position.

Both lookups use a spatial index of the few candidate ports in each grid cell. Positions are never compared
with every port, and are not shuffled as long as the index is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    isnan,
    lit,
    median,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from wakeline.functions.geo import (
    KM_PER_DEGREE,
    Point,
    distance_km,
    is_valid_position,
    point_from_columns,
    point_from_struct,
)
from wakeline.functions.numbers import clamp
from wakeline.operators.core.columns import with_columns_once
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.spatial import (
    MAP_CELL_COLUMNS,
    SphereGrid,
    explode_box_cells,
    flat_cell,
)
from wakeline.schemas import POSITION_COLUMNS
from wakeline.sources.scratch import materialize

_MIN_CELL_KM = 5.0
_MAX_CELL_KM = 2000.0
_FINE_CELLS_PER_DEGREE = 8
# Each coarser level of the nearest-port index merges 2^4 by 2^4 cells, giving cell sizes of 1/8, 2 and 32 degrees.
_LEVEL_BITS = 4


def filter_valid_ports(ports: DataFrame) -> DataFrame:
    """Return the ports whose centre has valid coordinates."""
    return ports.filter(is_valid_position(point_from_columns()))


def with_port(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the ``port_id`` of the nearest port whose radius covers the position, or null at sea."""
    geofences = filter_valid_ports(ports).filter(
        (col("radius_km") >= 0) & ~isnan("radius_km")
    )
    # Size cells for the median port, but keep the largest port from spanning more than 128 cells across.
    cell_km = (
        geofences.agg(
            greatest(median("radius_km") / 8, F.max("radius_km") / 64)
        ).first()[0]
        or 0.0
    )
    grid = SphereGrid(max(min(_MAX_CELL_KM, cell_km), _MIN_CELL_KM))
    index = materialize(
        grid.cover(geofences, point_from_columns(), col("radius_km"))
        .groupBy("cell")
        .agg(
            collect_list(struct("port_id", *POSITION_COLUMNS, "radius_km")).alias(
                "candidates"
            )
        )
    )
    containing_ports = F.filter(
        transform("candidates", _candidate_with_distance), _is_within_radius
    )
    first_candidate = _candidate_with_distance(col("candidates")[0])
    # Most cells have at most one candidate and skip the higher-order functions, which Spark has to interpret.
    port_id = when(
        size("candidates") > 1, array_min(containing_ports)["port"]["port_id"]
    ).when(
        col("candidates").isNotNull() & _is_within_radius(first_candidate),
        first_candidate["port"]["port_id"],
    )
    with_candidates = lookup_join(
        positions.withColumn("cell", grid.cell(point_from_columns())),
        index,
        ["cell"],
        "left",
    )
    return with_candidates.select(*positions.columns, port_id.alias("port_id"))


def filter_at_sea(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the rows whose position is outside every port."""
    return with_port(positions, ports).filter(col("port_id").isNull()).drop("port_id")


def with_nearest_port(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the nearest port's ``port_id`` and ``distance_km``, with no distance limit. Reads ``positions`` twice."""
    with_cells = positions.withColumns(
        flat_cell(point_from_columns(), _FINE_CELLS_PER_DEGREE)
    )
    index = materialize(
        _find_nearest_candidates(
            with_cells.select(*MAP_CELL_COLUMNS), filter_valid_ports(ports)
        )
    )
    with_candidates = lookup_join(with_cells, index, MAP_CELL_COLUMNS, "left")
    with_nearest = with_candidates.withColumn(
        "nearest", array_min(transform("candidates", _candidate_with_distance))
    )
    return with_nearest.select(
        *positions.columns,
        "nearest.port.port_id",
        col("nearest.km").alias("distance_km")
    )


def _find_nearest_candidates(cells: DataFrame, ports: DataFrame) -> DataFrame:
    """For each occupied fine cell, find the ports that could be nearest to some position in it.

    By the triangle inequality, a candidate's distance from the cell centre is at most the centre's nearest-port
    distance plus the cell diameter. Each level uses this bound to prune the candidates from its parent level.
    """
    world_bbox = Point(lit(-180.0), lit(-90.0)), Point(lit(180.0), lit(90.0))
    cell_struct = struct(*MAP_CELL_COLUMNS)
    coarse = (
        explode_box_cells(ports, *world_bbox, 1 / _cell_degrees(2))
        .withColumn(
            "km", distance_km(_cell_centre(cell_struct, 2), point_from_columns())
        )
        .withColumn("least_km", F.min("km").over(Window.partitionBy(*MAP_CELL_COLUMNS)))
        .filter(col("km") <= col("least_km") + _cell_diameter_km(2))
        .groupBy(*MAP_CELL_COLUMNS)
        .agg(collect_list(struct("port_id", *POSITION_COLUMNS)).alias("candidates"))
        .select(cell_struct.alias("coarse"), "candidates")
    )
    middle = cells.groupBy(_parent_cell(cell_struct).alias("middle")).agg(
        collect_set(cell_struct).alias("children")
    )
    middle = _prune_candidates(
        middle.withColumn("coarse", _parent_cell(col("middle"))).join(coarse, "coarse"),
        "middle",
        1,
    )
    fine = _prune_candidates(
        middle.select(explode("children").alias("fine"), "candidates"), "fine", 0
    )
    return fine.select("fine.*", "candidates")


def _prune_candidates(cells: DataFrame, cell_column: str, level: int) -> DataFrame:
    distances = transform(
        "candidates",
        lambda port: distance_km(point_from_columns(), point_from_struct(port)),
    )
    with_distances = cells.withColumns(
        _cell_centre(col(cell_column), level)._asdict()
    ).withColumn("distances", distances)
    with_bound = with_columns_once(
        with_distances, {"bound": array_min("distances") + _cell_diameter_km(level)}
    )
    remaining_candidates = F.filter(
        "candidates", lambda _, i: get("distances", i) <= col("bound")
    )
    return with_bound.withColumn("candidates", remaining_candidates)


def _candidate_with_distance(port: Column) -> Column:
    """Pair a candidate port with its distance from the row's position. The structs sort by distance, then port ID."""
    return struct(
        distance_km(point_from_columns(), point_from_struct(port)).alias("km"),
        port.alias("port"),
    )


def _is_within_radius(ranged: Column) -> Column:
    return ranged["km"] <= ranged["port"]["radius_km"]


def _cell_degrees(level: int) -> float:
    return 2 ** (_LEVEL_BITS * level) / _FINE_CELLS_PER_DEGREE


def _cell_diameter_km(level: int) -> float:
    return 1.415 * _cell_degrees(level) * KM_PER_DEGREE


def _cell_centre(cell: Column, level: int) -> Point:
    longitude, latitude = (
        (cell[axis] + 0.5) * _cell_degrees(level) for axis in MAP_CELL_COLUMNS
    )
    return Point(longitude, clamp(latitude, -90.0, 90.0))


def _parent_cell(cell: Column) -> Column:
    return struct(
        *(shiftright(cell[axis], _LEVEL_BITS).alias(axis) for axis in MAP_CELL_COLUMNS)
    )
