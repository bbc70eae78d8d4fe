"""Tests for licence detection. The notices and copyright holders are synthetic."""

import re
from dataclasses import replace

import pytest

from termwatch.llm import jobs
from termwatch.llm.licences import fit_licence_model, with_licences
from tests.llm.support import (
    assert_only_column_added,
    index_by_id,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import rows_of

NOTICES = {
    "Our toolkit is released under the MIT licence, see the file COPYING.": "MIT",
    "# LICENSED UNDER THE APACHE\n# LICENSE, VERSION 2.0": "Apache",
    "The photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "The photos are licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "The photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Frobnicator is distributed under the terms of the GNU Lesser General Public License v2.1.": "LGPL",
    "Frobnicator is distributed under the terms of the GNU General Public License.": "GPL",
    "The server is released under the GNU Affero General Public License v3.": "AGPL",
    "© 2031 Example Ltd. All Rights Reserved": "proprietary",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided": "BSD",
}
NON_NOTICE_TEXTS = [
    "He lost his license after driving under the influence.",
    "Researchers at MIT released a study under the new dean.",
    "This work is licensed under the Example Corp Evaluation Agreement.",
    "Seats are reserved for all; rights groups objected.",
]


@pytest.fixture(scope="module")
def model(spark):
    background_rows = [
        (n, f"{generate_text(n, 30)}.\nAll rights reserved.") for n in range(100, 200)
    ]
    return fit_licence_model(
        with_clashing_columns(documents(spark, make_edge_case_rows() + background_rows))
    )


def detect_notices(spark, model, texts):
    return [
        row["notices"]
        for row in rows_of(with_licences(documents(spark, enumerate(texts)), model))
    ]


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, model):
    results = detect_notices(spark, model, [*NOTICES, *NON_NOTICE_TEXTS])
    confirmed_families = [
        [notice["family"] for notice in notices if notice["confirmed"]]
        for notices in results
    ]
    assert confirmed_families == [[family] for family in NOTICES.values()] + [[]] * len(
        NON_NOTICE_TEXTS
    )


def get_confirmed_families(spark, model, texts):
    results = detect_notices(spark, model, texts)
    return {
        text: sorted(notice["family"] for notice in notices if notice["confirmed"])
        for text, notices in zip(texts, results)
    }


def test_every_family_is_recognised(spark, model):
    extra_notices = {
        "The fonts are distributed under the terms of the Mozilla Public License 2.0 only.": "MPL",
        "Our icons are released under CC0 1.0 Universal, so help yourself.": "public-domain",
        "The essay is licensed under CC BY-ND 4.0 by its author.": "CC-BY-ND",
    }
    assert {*NOTICES.values(), *extra_notices.values()} == set(model.families)
    assert get_confirmed_families(spark, model, extra_notices) == {
        text: [family] for text, family in extra_notices.items()
    }


def test_creative_commons_variants_map_to_most_restrictive_family(spark, model):
    condition_names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    expected = {}
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(map(condition_names.get, code.split("-")))
        long_form = f"This guide is licensed under a Creative Commons {name} 4.0 International License."
        texts = (
            long_form,
            f"The data is released under CC {code} 4.0.",
            f"SPDX-License-Identifier: CC-{code}-4.0",
        )
        expected |= dict.fromkeys(texts, [f"CC-{code[:5]}"])
    assert get_confirmed_families(spark, model, expected) == expected

    spellings = (
        "Non-Commercial-Share Alike 4.0 International",
        "NonCommercial-NoDerivs 3.0 Unported",
    )
    variant_texts = [
        f"This work is licensed under a Creative Commons Attribution-{name} License."
        for name in spellings
    ]
    assert all(
        set(families) <= {"CC-BY-NC"}
        for families in get_confirmed_families(spark, model, variant_texts).values()
    )


def test_negated_notice_is_not_confirmed(spark, model):
    expected = {
        "This work is not licensed under the MIT License.": [],
        "The tool is no longer released under the Apache License, Version 2.0": [],
        "It isn't distributed under the terms of the GNU GPL, but licensed under the MIT License.": [
            "MIT"
        ],
        "This work is not licensed under CC BY 4.0. All rights reserved.": [
            "proprietary"
        ],
    }
    assert get_confirmed_families(spark, model, expected) == expected


def test_probability_ties_are_broken_by_family_name(spark, model):
    uniform_weights = {
        ngram: [0.0] + [9.0] * len(model.families) for ngram in model.weights
    }
    uniform_model = replace(
        model, weights=uniform_weights, intercepts=[0.0] * len(model.intercepts)
    )
    (notices,) = detect_notices(
        spark, uniform_model, ["Licensed under the MIT License."]
    )
    assert [(notice["family"], notice["confirmed"]) for notice in notices] == [
        ("AGPL", False),
        ("MIT", True),
    ]


def test_scans_every_paragraph_of_long_text(spark, model):
    filler = [f"{generate_text(n, 20)}." for n in range(2_000)]
    text = "\r\n".join(["All rights reserved\n", *filler, "Licensed under the AGPL."])
    ((first, last),) = detect_notices(spark, model, [text])
    assert [(notice["paragraph"], notice["family"]) for notice in (first, last)] == [
        (0, "proprietary"),
        (2_001, "AGPL"),
    ]
    assert (last["text"], last["template"], last["similarity"]) == (
        "Licensed under the AGPL.",
        last["text"],
        1,
    )
    assert 0.9 < last["probability"] <= 1 - last["unknown_probability"]


def test_notices_in_same_paragraph_are_matched_independently(spark, model):
    lgpl_notice, gpl_notice = (
        f"Licensed under the GNU {prefix}General Public License."
        for prefix in ("Lesser ", "")
    )
    expected = {
        "All rights reserved. Licensed under the MIT License.": ["MIT", "proprietary"],
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0": [
            "Apache",
            "MIT",
        ],
        f"{lgpl_notice} {gpl_notice} All rights reserved.": [
            "GPL",
            "LGPL",
            "proprietary",
        ],
        f"{lgpl_notice} {lgpl_notice} {lgpl_notice}": ["LGPL"],
    }
    results = detect_notices(spark, model, expected)
    assert [
        sorted(notice["family"] for notice in notices if notice["confirmed"])
        for notices in results
    ] == list(expected.values())


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    ((notice,),) = detect_notices(
        spark, model, ["Licensed under the Affero GNU Public License"]
    )
    assert (notice["family"], notice["confirmed"]) == ("AGPL", False)


def test_edge_case_rows_have_no_notices_and_scan_is_single_jvm_pass(spark, model):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    scanned_df = with_licences(docs, model)
    assert [
        row["notices"] for row in assert_only_column_added(docs, scanned_df, "notices")
    ] == [[]] * len(make_edge_case_rows())
    assert not re.search(
        "Python|Arrow|Exchange|from_json", get_physical_plan(scanned_df)
    )


def test_custom_templates_with_empty_corpus(spark):
    model = fit_licence_model(
        documents(spark, []),
        [("beer", "Buy me a beer if we meet")],
        ["We meet on Monday"],
    )
    assert rows_of(with_licences(documents(spark, []), model)) == []
    assert list(
        map(
            len,
            detect_notices(
                spark, model, ["Just buy me a beer if we meet!", "Monday", None]
            ),
        )
    ) == [1, 0, 0]


def test_job_matches_substring_search(spark, medium_dir):
    phrases = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by nc",
        "GPL": "gnu general public",
        "MIT": "the mit license",
        "proprietary": "all rights reserved",
    }
    results = index_by_id(jobs.licence_scan(spark, medium_dir))
    for row in read_table_rows(medium_dir, "documents"):
        text = " ".join(re.findall(r"\w+", row["text"].lower()))
        families = [family for family, phrase in phrases.items() if phrase in text]
        assert results[row["doc_id"]]["families"] == families
        assert results[row["doc_id"]]["licence"] in (families or ["unknown"])
