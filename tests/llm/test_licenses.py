"""Tests for license scanning against a brute-force sliding-window search of synthetic documents."""

import math
from random import Random

import pytest

from ordermill.llm.license_templates import BUILT_IN_TEMPLATES, LicenseTemplate
from ordermill.llm.licenses import MatchConfig, scan_licenses
from ordermill.llm.queries import license_matches, read_table
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    random_sentence,
    word_shingles,
    tokenize_words,
)


def compute_max_containment(template, text):
    template_shingles = word_shingles(template.text, 3)
    text_shingles = word_shingles(text, 3)
    template_set = set(template_shingles)
    window_size = math.ceil(1.25 * len(template_shingles))
    return max(
        len(template_set.intersection(text_shingles[i : i + window_size]))
        for i in range(len(text_shingles))
    ) / len(template_set)


def test_edited_templates_match_brute_force_containment(spark):
    rng = Random(24)
    templates = [
        LicenseTemplate(f"L{num_words}", random_sentence(rng, num_words))
        for num_words in (3, 7, 14, 28, 54, 130)
    ]
    texts = [
        f"{random_sentence(rng, rng.randrange(90))} {apply_random_edits(rng, template.text, num_edits)} {random_sentence(rng, num_edits * 9)}"
        for template in templates * 8
        for num_edits in range(4)
    ]
    results = scan_licenses(
        create_documents_df(spark, enumerate(texts)), templates
    ).collect()
    for row, text in zip(results, texts, strict=True):
        containments = {
            template.license: compute_max_containment(template, text)
            for template in templates
        }
        expected = {
            name: containment
            for name, containment in containments.items()
            if containment >= 0.8
        }
        assert {match.license: match.containment for match in row.matches} == expected
    assert sum(match.containment < 1 for row in results for match in row.matches) > 30


def test_each_built_in_template_matches_only_its_own_license(spark):
    texts = [
        f"Some words before. {template.text} Some after."
        for template in BUILT_IN_TEMPLATES
    ]
    results = scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
    assert [row.licenses for row in results] == [
        [template.license] for template in BUILT_IN_TEMPLATES
    ]


def test_handles_edge_case_rows_and_reports_match_offsets(spark):
    text = f"ALL RIGHTS\nRESERVED! {random_sentence(Random(25), 100_000)} Released under the MIT license"
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "all rights"),
            (3, "reserved"),
            (None, text),
            (None, text),
        ],
    )
    results = scan_licenses(docs_df).collect()
    assert [row.matches for row in results[:4]] == [[]] * 4 and results[4] == results[5]
    matched_texts = [
        " ".join(tokenize_words(text)[match.start : match.end])
        for match in results[4].matches
    ]
    assert matched_texts == ["all rights reserved", "under the mit license"]
    assert (
        scan_licenses(docs_df.limit(0)).count()
        == scan_licenses(docs_df, []).filter("size(matches) > 0").count()
        == 0
    )


def test_band_count_bounds_miss_probability_and_short_templates_are_rejected(spark):
    assert (1 - (8 / 34) ** 2) ** MatchConfig().bands(shingles=10, window=32) <= 1e-4
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("MIT", "MIT License")]
        )


def test_detects_license_notices_in_sample_documents(spark, data_dir):
    markers = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    rows = (
        license_matches(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id", "full")
        .collect()
    )
    for name, marker in markers.items():
        assert [name in row.licenses for row in rows] == [
            marker in row.text for row in rows
        ]
