import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    replace_random_words,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tickertone.llm import queries
from tickertone.llm.license_templates import TEMPLATES, LicenseTemplate
from tickertone.llm.licenses import scan_licenses
from tickertone.llm.patience import align

WORDS_STRATEGY = st.lists(st.sampled_from("abcdefg"), max_size=14)


@settings(deadline=None, max_examples=500)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(
        first[0] < second[0] and first[1] < second[1]
        for first, second in pairwise(pairs)
    )
    assert len(align(text, text)) == len(text)
    assert len(pairs) == brute_force.patience_alignment_length(text, template)


@settings(deadline=None)
@given(st.permutations("abcdefgh"))
def test_unique_words_align_as_longest_common_subsequence(text):
    lcs_length = max(
        n
        for n in range(1, 9)
        for subsequence in combinations(text, n)
        if list(subsequence) == sorted(subsequence)
    )
    assert len(align(text, sorted(text))) == lcs_length


def test_repeated_word_becomes_anchor_within_gap():
    pairs = align("x the y cat z the w dog".split(), "the cat the dog".split())
    assert pairs == [(1, 0), (3, 1), (5, 2), (7, 3)]


def test_each_template_matches_only_its_own_license(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {template.text} {generate_text(-n, 20)}")
        for n, template in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(create_documents_df(spark, rows)).select(
        "doc_id", "notices.license", "notices.coverage"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, [template.license], [1.0]) for n, template in enumerate(TEMPLATES)
    )


def test_handles_edge_cases_and_reworded_repeated_or_scattered_notices(spark):
    long_text = generate_text("licensed", 40_000)
    cases = [
        ("😀 LICENSED under the\nmit license!", [(11, 32, "MIT", 0.8)]),
        ("Released under the BSD License.", []),
        (
            "All rights reserved. " * 2,
            [(0, 19, "All-Rights-Reserved", 1.0), (21, 40, "All-Rights-Reserved", 1.0)],
        ),
        (
            "This fine work is licensed under the GNU General Public License (version 3)",
            [(0, 74, "GPL-3.0", 1.0)],
        ),
        (f" {generate_text(1, 6)} ".join("Released under the MIT License".split()), []),
        (
            f"{long_text} Released under the MIT License",
            [(len(long_text) + 1, len(long_text) + 31, "MIT", 1.0)],
        ),
    ]
    rows = [*make_edge_case_documents(), *((1, text) for text, _ in cases)]
    expected = [
        *((doc_id, []) for doc_id, _ in make_edge_case_documents()),
        *((1, notices) for _, notices in cases),
    ]
    assert to_multiset(scan_licenses(create_documents_df(spark, rows))) == to_multiset(
        expected
    )


def test_detects_file_headers_and_ignores_unknown_license_variants(spark):
    header = """/* This library is free software; you can redistribute it and/or
        * modify it under the terms of the {} Public
        * License as published by the Free Software Foundation; either
        * version {} of the License, or (at your option) any later version. */"""
    cc_notice = "This work is licensed under the Creative Commons Attribution-{} License. To view a copy, visit"
    cases = {
        header.format("GNU Lesser General", "2.1"): ["LGPL-2.1"],
        header.format("GNU Library General", "2"): ["LGPL-2.0"],
        header.format("GNU General", "2.0"): ["GPL-2.0"],
        "GNU Free Documentation License\n   Version 1.3, 3 November 2008\n\n Copyright (C) 2000": [
            "GFDL-1.3"
        ],
        "// SPDX-License-Identifier: Apache-2.0\npackage main": ["Apache-2.0"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "<!-- SPDX-License-Identifier: MIT-0 -->": ["MIT-0"],
        cc_notice.format("NonCommercial 3.0 Unported"): ["CC-BY-NC-3.0"],
        cc_notice.format("NonCommercial-NoDerivs 3.0 United States"): [
            "CC-BY-NC-ND-3.0"
        ],
    }
    # These variants have no template, and most of them are fictitious.
    unknown_variants = [
        header.format(*args)
        for args in [("GNU Lesser General", "2"), ("Lesser GNU General", "3")]
    ]
    unknown_variants += [
        header.format(*args)
        for args in [("GNU Hobby General", "3"), ("GNU General", "2.5")]
    ]
    unknown_variants += [
        cc_notice.format("NoRobots 4.0 International"),
        "Licensed under CC BY-XY 4.0.",
    ]
    unknown_variants += [
        "SPDX-License-Identifier: BSD-3-Clause-Clear",
        "Licensed under the Apache License, Version 1.1.",
    ]
    cases |= dict.fromkeys(unknown_variants, [])
    result_df = scan_licenses(
        create_documents_df(spark, list(enumerate(cases)))
    ).select("doc_id", "notices.license")
    assert {list(cases)[n]: licenses for n, licenses in result_df.collect()} == cases


def test_edited_notice_coverage_matches_brute_force_alignment(spark):
    words = re.findall(
        "[a-z]+", max((template.text for template in TEMPLATES), key=len).lower()
    )
    texts = [
        replace_random_words(" ".join(words), seed, seed % 24) for seed in range(72)
    ]
    result_df = scan_licenses(
        create_documents_df(spark, list(enumerate(texts))),
        [LicenseTemplate("long", "", " ".join(words))],
    )
    coverages = [
        brute_force.patience_alignment_length(text.split(), words) / len(words)
        for text in texts
    ]
    expected = [
        (n, [coverage] if coverage >= 0.75 else [])
        for n, coverage in enumerate(coverages)
    ]
    assert to_multiset(result_df.select("doc_id", "notices.coverage")) == to_multiset(
        expected
    )


def test_handles_custom_templates_ties_and_empty_input(spark):
    custom_templates = [
        LicenseTemplate("B", "", "for members only"),
        LicenseTemplate("A", "members", "For members only."),
    ]
    assert to_multiset(
        scan_licenses(
            create_documents_df(spark, [(1, "for members only")]), custom_templates
        )
    ) == to_multiset([(1, [(0, 16, "A", 1.0)])])
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(
            create_documents_df(spark, []),
            [LicenseTemplate("C", "absent", "for members only")],
        )


def test_report_lists_notices_present_in_corpus(spark, corpus, corpus_dir):
    report = queries.license_notices(spark, corpus_dir).collect()
    licenses_by_doc = {
        row.doc_id: {notice.split(":")[0] for notice in row.notices.split(",")} - {""}
        for row in report
    }
    assert licenses_by_doc == {
        doc_id: {template.license for template in TEMPLATES if template.text in text}
        for doc_id, text in corpus
    }
    assert all(
        row.license in (licenses_by_doc[row.doc_id] or {None}) for row in report
    ) and any(licenses_by_doc.values())
