import pytest
import regex

from tests.llm.corpus import create_docs_df, generate_text
from votegaps.llm import queries
from votegaps.llm.license_notices import TEMPLATES, LicenseTemplate
from votegaps.llm.license_scan import LshBanding, scan_licenses


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def count_occurrences(doc_shingles, phrase):
    phrase_shingles = shingles(phrase)
    return sum(
        doc_shingles[i : i + len(phrase_shingles)] == phrase_shingles
        for i in range(len(doc_shingles))
    )


def matches_required_phrase(doc_shingles, required_phrase, excluded_phrase):
    n_matches = count_occurrences(doc_shingles, required_phrase)
    return (
        max(n_matches, 1) > count_occurrences(doc_shingles, excluded_phrase)
        if excluded_phrase
        else n_matches > 0
    )


def brute_force_license_matches(corpus):
    shingled_templates = [
        (template, set(shingles(template.text))) for template in TEMPLATES
    ]
    for doc_id, text in corpus.items():
        doc_shingles = shingles(text)
        for (
            license_id,
            name,
            _,
            required_phrase,
            excluded_phrase,
        ), template_shingles in shingled_templates:
            overlap = template_shingles.intersection(doc_shingles)
            if len(overlap) / len(template_shingles) >= 0.8 and matches_required_phrase(
                doc_shingles, required_phrase, excluded_phrase
            ):
                first_position = min(map(doc_shingles.index, overlap))
                yield doc_id, license_id, name, len(overlap), len(overlap) / len(
                    template_shingles
                ), first_position


def test_license_scan_matches_brute_force(spark, corpus_dir, corpus):
    matches = sorted(map(tuple, queries.license_scan(spark, corpus_dir).collect()))
    assert matches == sorted(brute_force_license_matches(corpus)) != []


def test_detects_every_template_at_every_alignment(spark):
    texts = [
        f"{generate_text(n, n)} {t.text} {generate_text(n, n % 2)}"
        for t in TEMPLATES
        for n in range(4)
    ]
    matches = sorted(
        map(tuple, scan_licenses(create_docs_df(spark, enumerate(texts))).collect())
    )
    assert matches == sorted(brute_force_license_matches(dict(enumerate(texts))))
    assert {(doc_id, *TEMPLATES[doc_id // 4][:2]) for doc_id in range(len(texts))} <= {
        row[:3] for row in matches
    }


def test_matches_edited_notice_but_not_similar_license(spark):
    texts = [
        "# Redistribution and use in SOURCE and object forms, with or without\n"
        "# modification, are permitted provided that the following conditions are met:",
        "Licensed under CC BY-NC 4.0.",
        "Published under the GNU General Public License, version 2.",
        "The rights to the table are reserved for all who hold a license.",
    ]
    matches = scan_licenses(create_docs_df(spark, enumerate(texts))).collect()
    assert sorted(
        (row.doc_id, row.license, row.containment < 1) for row in matches
    ) == [
        (0, "BSD-2-Clause", True),
        (1, "CC-BY-NC-4.0", False),
        (2, "GPL-2.0", False),
    ]


def test_identifies_license_and_version_from_standard_notices(spark):
    gnu_notice = """This program is free software; you can redistribute it and/or modify it under the
        # terms of the GNU {0} Public License as published by the Free Software Foundation; either
        # version {1} of the License, or (at your option) any later version. This program is
        # distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        # implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}
        # Public License for more details. You should have received a copy of the GNU {0} Public
        # License along with this program. If not, see <https://www.gnu.org/licenses/>."""
    full_texts = {
        template.license: template.text
        for template in TEMPLATES
        if template.name == "whole"
    }
    assert full_texts.keys() == {
        template.license for template in TEMPLATES if template.name == "tag"
    }
    cases = [
        (gnu_notice.format("General", 2), {"GPL-2.0"}),
        (gnu_notice.format("General", 3), {"GPL-3.0"}),
        (
            gnu_notice.format("General", 3) + gnu_notice.format("Lesser General", 2.1),
            {"GPL-3.0", "LGPL-2.1"},
        ),
        (
            "made available under the terms of the Eclipse Public License v. 2.0",
            {"EPL-2.0"},
        ),
        (
            full_texts["BSD-2-Clause"] + full_texts["BSD-3-Clause"],
            {"BSD-2-Clause", "BSD-3-Clause"},
        ),
        *((text, {license_id}) for license_id, text in full_texts.items()),
    ]
    matches = scan_licenses(
        create_docs_df(spark, enumerate(text for text, _ in cases))
    ).collect()
    spdx_matches = [row for row in matches if not row.license.startswith("LicenseRef")]
    for doc_id, (_, expected) in enumerate(cases):
        assert {row.license for row in spdx_matches if row.doc_id == doc_id} == expected


def test_supports_custom_templates_and_two_rows_per_band(spark):
    templates = [
        LicenseTemplate("Own", "long", "for internal use only"),
        LicenseTemplate("Own", "short", "mine"),
    ]
    docs = create_docs_df(spark, [(None, "Mine: for internal use only!")] * 2)
    matches = scan_licenses(docs, templates, banding=LshBanding(rows=2)).collect()
    assert [tuple(row) for row in matches] == [(None, "Own", "long", 2, 1.0, 1)] * 2


@pytest.mark.parametrize(
    "banding", [LshBanding(), LshBanding(8, 1, 0.01), LshBanding(3, 2, 1e-6)]
)
def test_uses_minimum_band_count_for_target_miss_rate(banding):
    band_miss_rate = 1 - banding.least_similarity**banding.rows
    assert (
        band_miss_rate**banding.bands
        <= banding.miss_rate
        < band_miss_rate ** (banding.bands - 1)
    )
