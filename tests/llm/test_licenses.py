"""Test alignment validity and length, and license detection on variants and near misses."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import corpus, edge_case_rows, generate_text
from wardline.llm.license_templates import BSD_TERMS, MIT_TERMS, TEMPLATES
from wardline.llm.licenses import LicenseScanner, scan_licenses
from wardline.llm.patience import align, longest_increasing_subsequence
from wardline.llm.queries import document_licenses


def detect_license_ids(text: str) -> list[str]:
    return [match["license_id"] for match in LicenseScanner().scan(text)]


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_valid_and_optimal(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and tuple(
        subsequence
    ) in itertools.combinations(values, len(subsequence))
    assert not any(
        list(longer) == sorted(longer)
        for longer in itertools.combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(st.text("abcdef"), st.text("abcdef"))
def test_align_pairs_matching_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))
    assert len(align(template, template)) == len(template)


def test_align_anchors_on_words_unique_within_gap():
    assert align("x the cat y the dog".split(), "the cat the dog".split()) == [
        (1, 0),
        (2, 1),
        (4, 2),
        (5, 3),
    ]


def test_detects_each_template_when_embedded_or_repeated():
    for template in TEMPLATES:
        assert detect_license_ids(
            f"{generate_text(1, 50)} {template.text} {generate_text(2, 50)}"
        ) == [template.license_id]
        assert (
            detect_license_ids(f"{template.text}. {template.text}")
            == [template.license_id] * 2
        )


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("// LICENCED UNDER THE\n// APACHE LICENCE, V2", ["Apache-2.0"]),
        ("the and the. Released under the MIT License. The end of the", ["MIT"]),
        ("under the GPLv3, or under the MIT license", ["GPL-3.0", "MIT"]),
        ("GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
        ("Apache License, Version 1.1", []),
        ("She studied at MIT and has a license to fly under the bridge.", []),
        ("All seats are reserved, and the rights are yours.", []),
        (" ".join(reversed(MIT_TERMS.split())), []),
        (BSD_TERMS[: len(BSD_TERMS) * 2 // 3], []),
    ],
)
def test_detects_variants_without_false_positives(text, licenses):
    assert detect_license_ids(text) == licenses


def test_reports_coverage_and_span_for_edited_license():
    edited = (
        MIT_TERMS.replace("free of charge", "for a small fee")
        .replace("merge, ", "")
        .strip()
        .rstrip(".")
    )
    text = f"İ {generate_text(1, 30)} {edited}. {generate_text(2, 30)}"
    (match,) = LicenseScanner().scan(text)
    assert 0.9 < match["coverage"] < 1 and text[match["start"] : match["end"]] == edited


def test_scan_licenses_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, f"CC BY 4.0 {generate_text(1, 50_000)} All rights reserved"),
        *edge_case_rows(),
    ]
    expected = [(1, ["CC-BY-4.0", "LicenseRef-All-Rights-Reserved"], "proprietary")]
    expected += [(doc_id, [], None) for doc_id, _ in edge_case_rows()]
    assert_same_rows(
        scan_licenses(corpus(spark, rows))
        .select("doc_id", "license_ids", "category")
        .collect(),
        expected,
    )
    assert scan_licenses(corpus(spark, [])).isEmpty()


def test_document_licenses_match_substring_search(spark, medium_tables):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    rows = connect(medium_tables).sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (doc_id, ",".join(name for name, notice in notices.items() if notice in text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        document_licenses(spark, medium_tables).select("doc_id", "licenses").collect(),
        expected,
    )
