"""Test the banded LSH search against a brute-force comparison of every window and template."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    random_words,
    create_dirty_df,
)
from tests.support.frames import assert_rows_equal, create_df
from tillbook.llm import licenses, queries
from tillbook.llm.license_templates import TEMPLATES, create_templates_df
from tillbook.llm.licenses import plan_windows, scan_licenses
from tillbook.sources.scratch import materialize

TEMPLATES_SCHEMA = "license string, text string"


def extract_trigrams(text: str) -> list[tuple[str, ...]]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def scan_licenses_brute_force(rows, templates):
    best_scores = {}
    for doc_id, text in rows:
        shingles = extract_trigrams(text)
        for name, template in templates:
            template_shingles = set(extract_trigrams(template))
            scale = 1 << (len(extract_trigrams(template)) - 1).bit_length()
            stride = max(1, scale // 2)
            for start in (
                range(0, len(shingles), stride)
                if template_shingles & set(shingles)
                else ()
            ):
                overlap = len(
                    template_shingles.intersection(
                        shingles[start : start + scale + stride - 1]
                    )
                )
                if 5 * overlap >= 4 * len(template_shingles):
                    best_scores[doc_id, name] = max(
                        overlap / len(template_shingles),
                        best_scores.get((doc_id, name), 0),
                    )
    return [(*key, containment) for key, containment in best_scores.items()]


def test_detects_edited_notices_at_any_offset(spark, no_python):
    rng = random.Random(8)

    def generate_text():
        notices = [
            apply_random_edits(rng, t.split(), rng.randrange(3))
            for _, t in rng.sample(TEMPLATES, 2)
        ]
        parts = [random_words(rng, rng.randrange(70)) + notice for notice in notices]
        return " ".join(sum(parts, []))

    rows = [(doc_id, generate_text()) for doc_id in range(200)]
    expected = scan_licenses_brute_force(rows, TEMPLATES)
    assert len(expected) > 200 and any(containment < 1 for *_, containment in expected)
    matches = materialize(
        scan_licenses(create_df(spark, DOCS_SCHEMA, rows), create_templates_df(spark))
    )
    assert_rows_equal(matches.select("doc_id", "license", "containment"), expected)


def test_handles_edge_case_rows(spark):
    [gpl] = [
        text for name, text in TEMPLATES if name == "GPL-3.0" and "redistribute" in text
    ]
    rows = [
        (1, "ALL\nRIGHTS -- reserved! And again: all rights reserved."),
        (2, "filler " * 50_000 + "Released under the MIT License."),
        (3, f"This is {gpl}"),
        (4, "All my rights are reserved under the Apache tree, version 2.0."),
        (5, "all rights"),
        (6, ""),
        (7, None),
    ]
    assert_rows_equal(
        scan_licenses(
            create_dirty_df(spark, DOCS_SCHEMA, rows), create_templates_df(spark)
        ),
        [
            (1, "LicenseRef-All-Rights-Reserved", 1.0, 1, 3, True),
            (2, "MIT", 1.0, 50_002, 50_005, True),
            (3, "GPL-3.0", 1.0, 3, 41, True),
            *(
                (3, name, containment, 3, 41, False)
                for name, containment in [("GPL-2.0", 34 / 37)]
            ),
            *((3, name, 35 / 38, 3, 41, False) for name in ("AGPL-3.0", "LGPL-3.0")),
            (3, "LGPL-2.1", 32 / 39, 3, 41, False),
        ],
    )


def test_distinguishes_licenses_from_full_and_partial_texts(spark):
    def get_full_text(license_id: str) -> str:
        return max((text for name, text in TEMPLATES if name == license_id), key=len)

    bsd2 = "BSD-2-Clause"
    bsd3 = "BSD-3-Clause"
    mit = "MIT"
    apache = "Apache-2.0"
    # The copyright holder's name and the modified texts are synthetic test data.
    bulleted = re.sub(r"\d\.", "*", get_full_text(bsd3)).replace(
        "the copyright holder", "Example Ltd"
    )
    reworded = re.sub(
        r"COPYRIGHT HOLDER.*\sCONTRIBUTORS|its contributors",
        "others",
        get_full_text(bsd3),
    )
    cases = [
        *(
            (get_full_text(name), {name})
            for name in (bsd2, bsd3, mit, apache, "ISC", "Unlicense")
        ),
        (get_full_text(mit).partition("conditions:")[2], {mit}),
        (get_full_text(apache).partition("with the License.")[2], {apache}),
        (f"All rights reserved. {bulleted}", {bsd3, "LicenseRef-All-Rights-Reserved"}),
        (bulleted.partition("THIS SOFTWARE")[0], {bsd3}),
        (reworded, {bsd3}),
        (f"{get_full_text(mit)} {get_full_text(bsd3)}", {mit, bsd3}),
    ]
    docs = create_df(
        spark, DOCS_SCHEMA, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    best_matches = (
        scan_licenses(docs, create_templates_df(spark)).filter("best").collect()
    )
    spans_by_doc = [
        {row.license: row[3:5] for row in best_matches if row.doc_id == n}
        for n in range(len(cases))
    ]
    assert [set(spans) for spans in spans_by_doc] == [names for _, names in cases]
    mit_end, doc_end = (
        len(extract_trigrams(text)) + 2 for text in (get_full_text(mit), cases[-1][0])
    )
    assert spans_by_doc[-1] == {mit: (1, mit_end), bsd3: (mit_end + 1, doc_end)}


@pytest.mark.parametrize("size", [1, 2, 3, 9, 33, 4000])
def test_band_count_bounds_false_negative_rate_at_min_similarity(size):
    plan = plan_windows(1 << (size - 1).bit_length(), [size], Fraction(4, 5), 2, 1e-4)
    similarity = plan.needed / (plan.width + size - plan.needed)
    assert (1 - similarity**2) ** plan.bands <= 1e-4
    assert plan.width - plan.stride + 1 >= size and plan.bands < 150


def test_empty_input_or_invalid_templates_return_no_rows(spark):
    assert scan_licenses(
        create_df(spark, DOCS_SCHEMA, []), create_templates_df(spark)
    ).isEmpty()
    invalid_templates = create_df(
        spark, TEMPLATES_SCHEMA, [(None, "a b c"), ("short", "a b"), ("blank", None)]
    )
    assert scan_licenses(
        create_df(spark, DOCS_SCHEMA, [(1, "a b c"), (2, "a b")]), invalid_templates
    ).isEmpty()


def test_rejects_templates_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_SHINGLES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        scan_licenses(create_df(spark, DOCS_SCHEMA, []), create_templates_df(spark))


def test_query_matches_brute_force(spark, sample_data):
    rows = queries.read_corpus(spark, sample_data).select("doc_id", "text").collect()
    matches = queries.license_matches(spark, sample_data).select(
        "doc_id", "license", "containment"
    )
    assert_rows_equal(matches, scan_licenses_brute_force(rows, TEMPLATES))
