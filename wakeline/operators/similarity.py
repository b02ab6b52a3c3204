"""Route similarity search using the Jaccard similarity of vessel footprints (sets of visited grid cells)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from wakeline.functions.geo import map_cell, point_from_columns
from wakeline.operators.core.joins import PAIR_SHARD_ROWS, lookup_join, sharded_join
from wakeline.operators.tracks import UNDER_WAY_KNOTS
from wakeline.sources.scratch import materialize

CELLS_PER_DEGREE = 16
MIN_CELLS = 10
MIN_SIMILARITY = 0.6

# A pair with similarity s collides in at least one band with probability 1 - (1 - s^4)^40: 99.6% at 0.6, 6% at 0.2.
_BANDS = 40
_HASHES_PER_BAND = 4
# The lowest bits of the 160 MinHash values have a Hamming distance of 32 +- 5 at similarity 0.6, and 56 +- 6 at 0.3.
_MAX_DIFFERING_BITS = 45


def similar_routes(fixes: DataFrame) -> DataFrame:
    """Return vessel pairs with similar footprints, with their exact ``shared_cells`` and ``similarity``.

    Vessels with identical footprints are always paired, and only one representative (``leader``) per group is
    searched. MinHash LSH generates candidate pairs of representatives, which are filtered by signature distance
    and then verified exactly against their cell bitmaps.
    """
    x, y = map_cell(point_from_columns(), CELLS_PER_DEGREE)
    tile_id = shiftleft(shiftright(x, 3), 16) + shiftright(y, 3)
    cell_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), x.bitwiseAND(7) * 8 + y.bitwiseAND(7)
    )
    under_way_fixes = fixes.filter(col("sog") >= UNDER_WAY_KNOTS)
    tiles = materialize(
        under_way_fixes.groupBy("mmsi", tile_id.alias("tile")).agg(
            bit_or(cell_mask).alias("bits")
        )
    )

    members = materialize(_group_identical_footprints(tiles))
    leaders = members.filter("mmsi = leader").select("mmsi", "cells")
    leader_tiles = tiles.join(leaders, "mmsi")
    self_pairs = leaders.select("mmsi", "mmsi", "cells", lit(1.0)).toDF(
        "a", "b", "shared_cells", "similarity"
    )
    similar_pairs = materialize(
        _verify_candidate_pairs(
            materialize(_find_candidate_pairs(leader_tiles)), tiles
        ).unionByName(self_pairs)
    )

    members_a, members_b = (
        members.selectExpr(f"leader AS {side}", f"mmsi AS member_{side}")
        for side in "ab"
    )
    partially_expanded = sharded_join(
        members_a, similar_pairs, ["a"], "inner", PAIR_SHARD_ROWS
    )
    return (
        sharded_join(members_b, partially_expanded, ["b"], "inner", PAIR_SHARD_ROWS)
        .filter("a != b OR member_a < member_b")
        .select(
            least("member_a", "member_b").alias("mmsi_a"),
            greatest("member_a", "member_b").alias("mmsi_b"),
            "shared_cells",
            "similarity",
        )
    )


def _group_identical_footprints(tiles: DataFrame) -> DataFrame:
    """Return each eligible vessel with its ``cells`` count and ``leader``, the lowest MMSI with the same footprint."""
    digest = struct(
        *(bit_xor(xxhash64(lit(seed), "tile", "bits")) for seed in range(2))
    )
    footprints = materialize(
        tiles.groupBy("mmsi")
        .agg(F.sum(bit_count("bits")).alias("cells"), digest.alias("digest"))
        .filter(col("cells") >= MIN_CELLS)
    )
    leaders = footprints.groupBy("digest").agg(F.min("mmsi").alias("leader"))
    return lookup_join(footprints, leaders, ["digest"]).drop("digest")


def _find_candidate_pairs(tiles: DataFrame) -> DataFrame:
    """Return pairs ``a`` < ``b`` that share an LSH bucket and pass the size ratio and Hamming distance filters."""
    cells = tiles.withColumn("place", explode(lit(list(range(64))))).filter(
        getbit("bits", "place") == 1
    )
    hash_indices = range(_HASHES_PER_BAND)
    min_hashes = (
        F.min(xxhash64(lit(i), "band", "tile", "place")).alias(f"minimum_{i}")
        for i in hash_indices
    )
    vessel_window = Window.partitionBy("mmsi")
    low_bits = (
        bit_or(expr(f"shiftleft(minimum_{i} & 1, band)")).over(vessel_window)
        for i in hash_indices
    )
    buckets = materialize(
        cells.withColumn("band", explode(lit(list(range(_BANDS)))))
        .groupBy("mmsi", "cells", "band")
        .agg(*min_hashes)
        .select(
            "mmsi",
            "cells",
            array(*low_bits),
            xxhash64(*(f"minimum_{i}" for i in hash_indices)),
        )
        .toDF("mmsi", "cells", "signature", "bucket")
    )
    buckets_a, buckets_b = (
        buckets.toDF(side, f"cells_{side}", f"signature_{side}", "bucket")
        for side in "ab"
    )
    has_similar_size = (
        least("cells_a", "cells_b") / greatest("cells_a", "cells_b") >= MIN_SIMILARITY
    )
    hamming_distance = sum(
        expr(f"bit_count(signature_a[{i}] ^ signature_b[{i}])") for i in hash_indices
    )
    collisions = sharded_join(
        buckets_a, buckets_b, ["bucket"], "inner", PAIR_SHARD_ROWS
    )
    candidates = collisions.filter(
        (col("a") < col("b"))
        & has_similar_size
        & (hamming_distance <= _MAX_DIFFERING_BITS)
    )
    return candidates.select("a", "b", "cells_a", "cells_b").distinct()


def _verify_candidate_pairs(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    intersection_size = F.sum(bit_count(col("bits_a").bitwiseAND(col("bits_b"))))
    union_size = col("cells_a") + col("cells_b") - intersection_size
    return (
        sharded_join(
            pairs, tiles.toDF("a", "tile", "bits_a"), ["a"], "inner", PAIR_SHARD_ROWS
        )
        .join(tiles.toDF("b", "tile", "bits_b"), ["b", "tile"])
        .groupBy("a", "b", "cells_a", "cells_b")
        .agg(
            intersection_size.alias("shared_cells"),
            (intersection_size / union_size).alias("similarity"),
        )
        .filter(col("similarity") >= MIN_SIMILARITY)
        .drop("cells_a", "cells_b")
    )
