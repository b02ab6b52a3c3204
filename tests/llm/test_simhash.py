"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    write_input_tables,
)
from wakeline.llm import queries, simhash
from wakeline.operators.core.graphs import connected_components


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def make_near_duplicates(seed: int, count: int) -> list[str]:
    words = generate_text(seed, 400).split()
    texts = []
    for i in range(count):
        words[i * 13] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


ROWS = [
    *enumerate(
        [
            *make_near_duplicates(1, 30),
            *make_near_duplicates(2, 30),
            generate_text(3, 50),
            generate_text(3, 50).upper(),
        ]
    ),
    *EDGE_CASE_ROWS,
]


def test_query_matches_brute_force(spark, tmp_path):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    groups = reference_clusters({value for _, value in hashed_rows}, 4)
    min_doc_ids = {
        groups[value]: doc_id
        for doc_id, value in sorted(
            (row for row in hashed_rows if row[0] is not None), reverse=True
        )
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids.get(groups[value]))
        for doc_id, value in hashed_rows
    ]
    assert max(map(len, groups.values())) > 2
    assert to_multiset(
        queries.simhash_groups(spark, write_input_tables(tmp_path, ROWS))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("tile_size", "chance_size", "max_distance"),
    [(16, 256, 4), (1024, 0.001, 4), (40, 256, 2)],
)
def test_skewed_buckets_and_extra_blocks_preserve_clusters(
    spark, monkeypatch, tile_size, chance_size, max_distance
):
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    monkeypatch.setattr(simhash, "CHANCE_BUCKET_SIZE", chance_size)
    rng = random.Random(4)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        for _ in range(400)
    )
    fingerprints = {
        (rng.choice(centres) ^ flip_mask) - 2**63 for flip_mask in flip_masks
    }
    edges_df = simhash.find_near_duplicate_edges(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        max_distance,
    )
    expected = [
        (value, min(group))
        for value, group in reference_clusters(fingerprints, max_distance).items()
        if len(group) > 1
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(0, 5), (10**6, 5), (10**8, 15), (10**10, 35)]
)
def test_four_bit_flips_leave_at_least_one_table_key_unchanged(fingerprints, tables):
    masks = simhash.build_table_masks(fingerprints, 4)
    rng = random.Random(5)
    assert len(masks) == tables
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark, nothing_is_small):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    rows += [(2, text_c), (8, None), (9, "")]
    docs = make_documents_df(spark, rows + [(100 + i, text_a) for i in range(120)])
    deduped_df = simhash.remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(2, text_a), (None, text_b), (2, text_c), (8, None)]
    )


def test_small_fingerprint_table_is_not_broadcast(spark):
    groups_df = simhash.find_near_duplicate_groups(
        make_documents_df(
            spark, [(seed, generate_text(seed, 20)) for seed in range(40)]
        )
    )
    assert len(groups_df.collect()) == 40
    assert "Broadcast" not in groups_df._jdf.queryExecution().executedPlan().toString()


def test_empty_table_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
