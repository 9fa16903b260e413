"""Test license detection on synthetic text, and alignment and winnowing against reference implementations."""

import textwrap

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hostlens.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from hostlens.llm.licenses import LicenseScanner, compute_banded_alignment, winnow
from hostlens.llm.queries import document_licenses
from hostlens.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns, documents, generate_text
from tests.support import rows, sample_dir

WORDS = st.lists(st.integers(0, 3), max_size=12)
MIT = STANDARD_TEMPLATES[0].text


def scan_texts(spark, texts, scanner=None):
    scanned_df = (scanner or LicenseScanner()).scan(documents(spark, enumerate(texts)))
    return [row.licenses for row in scanned_df.orderBy("doc_id").collect()]


@given(WORDS, WORDS)
def test_full_width_banded_alignment_matches_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, template_word in enumerate(template):
        for j, text_word in enumerate(text):
            diagonal_score = scores[i, j] + (2 if template_word == text_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    assert (
        compute_banded_alignment(template, text, range(-12, 13)).score == scores.max()
    )


@given(st.lists(st.integers(0, 9), min_size=4, max_size=30))
def test_winnowing_selects_rightmost_minimum_hash_per_window(hashes):
    windows = [range(start, start + 4) for start in range(len(hashes) - 3)]
    assert set(winnow(np.array(hashes), 4)) == {
        min(window, key=lambda i: (hashes[i], -i)) for window in windows
    }


def test_detects_every_template_with_code_point_offsets(spark):
    prefix = f"📈 {generate_text(1, 30, 'ül')}\n"
    texts = [
        f"{prefix}{template.text}\n{generate_text(2, 30)}"
        for template in STANDARD_TEMPLATES
    ]
    for template, matches in zip(STANDARD_TEMPLATES, scan_texts(spark, texts)):
        end = len(prefix) + len(template.text.rstrip("./"))
        assert list(map(tuple, matches)) == [(template.license, 1.0, len(prefix), end)]


def test_reports_coverage_for_modified_license_text(spark):
    commented = textwrap.indent(textwrap.fill(MIT.upper(), 50), " * ")
    reworded = MIT.replace("any person", "anybody at all who is").replace(
        "merge, publish, ", ""
    )
    matches_per_doc = scan_texts(spark, [commented, reworded, MIT[: len(MIT) // 3]])
    assert [
        [(match.license, round(match.coverage, 2)) for match in matches]
        for matches in matches_per_doc
    ] == [
        [("LicenseRef-MIT-Opening", 1.0)],
        [("LicenseRef-MIT-Opening", 0.95)],
        [],
    ]


@pytest.mark.parametrize(
    ("name", "ending"),
    [
        ("MIT", "OTHER DEALINGS IN THE SOFTWARE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "unlicense.org"),
    ],
)
def test_distinguishes_full_license_from_opening_and_disclaimer(spark, name, ending):
    text = next(
        template.text for template in STANDARD_TEMPLATES if template.license == name
    )
    opening = next(
        template.text for template in STANDARD_TEMPLATES if name in template.license
    )
    [full_match], [opening_match], disclaimer_matches = scan_texts(
        spark, [text, opening, text[text.find("SOFTWARE IS PROVIDED") :]]
    )
    assert (full_match.license, full_match.coverage, full_match.start) == (
        name,
        1.0,
        0,
    ) and text[: full_match.end].endswith(ending)
    assert (opening_match.license, disclaimer_matches) == (
        f"LicenseRef-{name}-Opening",
        [],
    )


def test_reports_every_occurrence_and_ignores_near_misses(spark):
    repeated = "Released under the MIT License.\n" * 50 + "All rights reserved."
    near_misses = "Released under the Zlib License. Licensed under CC BY 3.0. All rights are reserved."
    matches, false_positives = scan_texts(spark, [repeated, near_misses])
    assert [match.license for match in matches] == ["MIT"] * 50 + [
        "LicenseRef-All-Rights-Reserved"
    ]
    assert false_positives == []


def test_accepts_and_validates_custom_templates(spark):
    scanner = LicenseScanner(
        [LicenseTemplate("House", "For use within this house only", "house")]
    )
    assert (
        scan_texts(spark, ["for use inside, for use within THIS house!"], scanner)[0][
            0
        ].license
        == "House"
    )
    for invalid_template in (
        LicenseTemplate("x", "two words"),
        LicenseTemplate("x", "three more words", "other"),
    ):
        with pytest.raises(ValueError):
            LicenseScanner([invalid_template])


def test_detects_license_notices_in_sample_data(spark):
    texts = rows(
        read_corpus_table(spark, sample_dir("sf0.01"), "documents"), "doc_id", "text"
    )
    matches = rows(document_licenses(spark, sample_dir("sf0.01")), "doc_id", "license")
    assert {doc_id for doc_id, _ in matches} == {doc_id for doc_id, _ in texts}
    notices = {
        "MIT": "under the MIT License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "License, version 3",
    }
    for name, notice in notices.items():
        assert (
            set()
            < {doc_id for doc_id, text in texts if notice in text}
            <= {doc_id for doc_id, license_id in matches if license_id == name}
        )


@pytest.mark.parametrize(
    "listed",
    [[*EDGE_CASE_ROWS, (1, f"{generate_text(1, 200_000)} {MIT}")], []],
    ids=["odd", "empty"],
)
def test_handles_edge_case_rows_and_column_name_collisions(spark, listed):
    result = (
        LicenseScanner()
        .scan(add_extra_columns(documents(spark, listed), "licenses"))
        .collect()
    )
    assert len(result) == len(listed)
    assert all(len(row.licenses) == (row.doc_id == 1) for row in result)
