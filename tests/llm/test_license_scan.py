"""Test license detection against a brute-force comparison of every template with every passage."""

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    read_document_rows,
)
from wakeline.llm import queries
from wakeline.llm.license_scan import LshConfig, load_builtin_templates, find_licenses
from wakeline.llm.license_texts import TEMPLATES


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def best_match(shingles, license_id, template):
    template_set = set(template)
    length = len(template)
    passages = [
        (offset, shingles[offset : offset + 3 * length])
        for offset in range(0, len(shingles), length)
    ]
    offset, passage = max(
        passages,
        key=lambda candidate: len(template_set.intersection(candidate[1])),
        default=(0, []),
    )
    positions = sorted(
        offset + passage.index(shingle)
        for shingle in template_set.intersection(passage)
    )
    if len(positions) / len(template_set) >= 0.8:
        yield positions[0], positions[-1] + 3, license_id, len(positions) / len(
            template_set
        ), 2 * len(positions) - len(template_set)


def brute_force_matches(text):
    shingles = extract_shingles(text)
    matches = [
        match
        for name, template in TEMPLATES
        for match in best_match(shingles, name, extract_shingles(template))
    ]
    return sorted(
        m[:4]
        for m in matches
        if not any(o[0] < m[1] and m[0] < o[1] and o[4] > m[4] for o in matches)
    )


def test_corrupted_notices_match_brute_force(spark):
    rng, rows = random.Random(6), list(EDGE_CASE_ROWS)
    for i, (_, template) in enumerate(TEMPLATES * 3):
        # Deliberately corrupt the texts so that containment scores fall on both sides of the threshold.
        corrupted = " ".join(
            word if rng.random() > i % 3 * 0.05 else "blot" for word in template.split()
        )
        rows.append(
            (i, f"{generate_text(i, i % 17)} {corrupted} {generate_text(i, i % 5)}")
        )
    result_df = find_licenses(
        make_documents_df(spark, rows), load_builtin_templates(spark)
    )
    expected = [(doc_id, brute_force_matches(text)) for doc_id, text in rows]
    assert any(match[3] < 1 for _, matches in expected for match in matches)
    assert to_multiset(result_df.select("doc_id", "matches")) == to_multiset(expected)


def test_distinguishes_similar_licenses(spark):
    rows = [
        (n, f"{generate_text(1, 9)} {text.upper()}".replace(" ", "\n # "))
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    result_df = find_licenses(
        make_documents_df(spark, rows), load_builtin_templates(spark)
    ).select("doc_id", "licenses")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, [license_id]) for doc_id, (license_id, _) in enumerate(TEMPLATES)
    )


def test_finds_every_notice_at_correct_offsets(spark):
    license_texts = dict(TEMPLATES)
    bsd2, bsd3 = "BSD-2-Clause", "BSD-3-Clause"
    rows, expected = [], []
    for license_ids in (
        [bsd3, bsd2],
        [bsd2, bsd3],
        [bsd3, bsd2, bsd3],
        ["MIT"] * 3,
        ["GPL-2.0", "LGPL-3.0", "GPL-3.0"],
    ):
        for words_between in (0, 7, 60, 500):
            text, matches = "", []
            for license_id in license_ids:
                text += (
                    f" {generate_text(1, words_between)} {license_texts[license_id]}"
                )
                end = len(extract_shingles(text))
                matches.append(
                    (
                        end - len(extract_shingles(license_texts[license_id])),
                        end + 2,
                        license_id,
                        1.0,
                    )
                )
            expected.append((len(rows), sorted(set(license_ids)), matches))
            rows.append((len(rows), text))
    assert to_multiset(
        find_licenses(make_documents_df(spark, rows), load_builtin_templates(spark))
    ) == to_multiset(expected)


def test_reordered_notice_matches_once_and_repeated_name_matches_twice(spark):
    words = dict(TEMPLATES)["MIT"].split()
    reordered = " ".join(words[30:] + words[:30])
    result_df = find_licenses(
        make_documents_df(spark, [(1, reordered), (2, "the MIT License " * 2)]),
        load_builtin_templates(spark),
    )
    repeated_matches = [(0, 3, "MIT", 1.0), (3, 6, "MIT", 1.0)]
    assert to_multiset(result_df) == to_multiset(
        [(1, ["MIT"], brute_force_matches(reordered)), (2, ["MIT"], repeated_matches)]
    )


def test_query_finds_only_expected_notices_in_sample(spark, sample):
    notices = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "the MIT License": "MIT",
    }
    expected = [
        (doc_id, ",".join(notices[notice] for notice in notices if notice in text))
        for doc_id, text in read_document_rows(sample)
    ]
    assert to_multiset(
        queries.license_notices(spark, sample).select("doc_id", "licenses")
    ) == to_multiset(expected)


def test_custom_template_edge_cases_without_broadcast(spark, nothing_is_small):
    custom_rows = [
        ("A", "use it as you like"),
        ("A", "use it as you like"),
        ("B", "Use it, as you like!"),
        ("C", "too short"),
    ]
    templates = spark.createDataFrame(
        [*custom_rows, (None, "too short to be"), ("D", None)],
        "license string, text string",
    )
    docs = make_documents_df(spark, [(1, "Too short to be: use it as you like.")])
    result_df = find_licenses(
        docs, templates, banding=LshConfig(window=4, step=3, rows_per_band=2)
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, ["A", "B"], [(4, 9, "A", 1.0), (4, 9, "B", 1.0)])]
    )


def test_lsh_config_meets_recall_target_and_requires_overlap():
    config = LshConfig()
    assert (
        config.collision_probability(1 / (config.window + config.piece - 1)) >= 0.9999
    )
    with pytest.raises(ValueError, match="overlap"):
        LshConfig(window=4, step=4)


def test_empty_tables(spark):
    templates = load_builtin_templates(spark)
    assert find_licenses(make_documents_df(spark, []), templates).count() == 0
    assert to_multiset(
        find_licenses(
            make_documents_df(spark, [(1, "the MIT License")]), templates.limit(0)
        )
    ) == to_multiset([(1, [], [])])
