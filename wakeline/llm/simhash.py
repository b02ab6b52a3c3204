"""Near-duplicate document detection with SimHash and pigeonhole blocking.

If fingerprints are split into ``b`` blocks, any two within Hamming distance ``k`` match in at least ``b - k`` blocks.
With one hash table per combination of ``b - k`` blocks, every such pair shares a bucket in at least one table
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). There are no false negatives, regardless of ``b``.
"""

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wakeline.llm.documents import select_keyed_texts, map_blocks, with_findings
from wakeline.llm.kernels.fingerprints import link_tiles, simhash
from wakeline.operators.core.graphs import connected_components
from wakeline.operators.core.joins import lookup_join, shuffled_lookup
from wakeline.sources.scratch import materialize

# Comparing fingerprints is much cheaper than shuffling them, so allow this many random collisions per bucket.
CHANCE_BUCKET_SIZE = 256
TILE_SIZE = 1024


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle.
    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and blank texts (fingerprint 0)
    and rows with a null id are matched like any other. A group with only null ids has a null ``component_id``.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return members.select(
        col("doc.id").alias("doc_id"),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id, nulls last.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_counts = members.groupBy("doc").agg(
        count_if(col("doc") == col("keeper")).alias("rows")
    )
    annotated = with_findings(docs, canonical_counts.filter("rows != 1"))
    return (
        annotated.filter("rows IS NULL")
        .unionByName(annotated.filter("rows > 1").dropDuplicates(["doc"]))
        .select("row.*")
    )


def build_table_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return each hash table's key bitmask, using the fewest blocks that keep the expected bucket size small."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    num_blocks = max_distance + 1
    while num_fingerprints > CHANCE_BUCKET_SIZE * 2 ** (
        64 * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = (
        sum(key_blocks)
        for key_blocks in combinations(block_masks, num_blocks - max_distance)
    )
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``source``, ``target`` edges that connect distinct fingerprints just as all matching pairs would."""
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in build_table_masks(fingerprints.count(), max_distance)
        )
    )
    bucketed = fingerprints.select("fingerprint", explode(masks).alias("mask")).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
    )
    compare_tiles = partial(link_tiles, max_distance=max_distance)
    return (
        _self_join_buckets(bucketed)
        .mapInArrow(compare_tiles, "source bigint, target bigint")
        .distinct()
    )


def _self_join_buckets(bucketed: DataFrame) -> DataFrame:
    """Self-join each bucket, splitting oversized buckets into tiles and returning one row per pair of tiles."""
    tile_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / TILE_SIZE).alias("tiles")
    )
    with_tile_counts = lookup_join(
        bucketed, materialize(tile_counts.filter("tiles > 1")), ["bucket"], "left"
    ).fillna({"tiles": 1})
    tiles = (
        with_tile_counts.groupBy(
            "bucket", "tiles", pmod(xxhash64("fingerprint"), col("tiles")).alias("tile")
        )
        .agg(collect_list("fingerprint").alias("members"))
        .filter("tiles > 1 OR size(members) > 1")
    )
    left = tiles.selectExpr(
        "bucket",
        "tile AS low",
        "explode(sequence(tile, tiles - 1)) AS high",
        "members AS lows",
    )
    right = tiles.selectExpr(
        "bucket",
        "explode(sequence(0, tile)) AS low",
        "tile AS high",
        "members AS highs",
    )
    return left.join(right.hint("merge"), ["bucket", "low", "high"]).select(
        "lows", "highs"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, with its group's canonical document as ``keeper``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    kernel = partial(simhash, shingle_words=shingle_words)
    doc_fingerprints = materialize(
        map_blocks(select_keyed_texts(docs), "text", kernel, "fingerprint bigint")
    )
    sort_key = struct(isnull("doc.id").alias("nameless"), "doc")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    # These tables all grow with the corpus, so never broadcast them.
    component_members = materialize(
        distinct_fingerprints.join(components.hint("merge"), "fingerprint")
    )
    canonical_by_component = component_members.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    resolved_members = shuffled_lookup(
        component_members.drop("first"), canonical_by_component, ["component"]
    )
    canonical_by_fingerprint = distinct_fingerprints.join(
        resolved_members.hint("merge"), "fingerprint", "left"
    ).select("fingerprint", coalesce("group_first", "first")["doc"].alias("keeper"))
    return shuffled_lookup(doc_fingerprints, canonical_by_fingerprint, ["fingerprint"])
