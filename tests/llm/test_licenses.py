from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoptide.llm.license_rules import RULES, Rule
from shoptide.llm.licenses import LicenseScanner, scan_licenses
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents_df, make_prose

SCANNER = LicenseScanner(RULES)


def get_unsuppressed_labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [
        label
        for _, label, *_, suppressed in scanner.scan(text.encode())[1]
        if not suppressed
    ]


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule_index, rule in enumerate(RULES):
        example = data.draw(
            st.from_regex(
                re.compile(rule.pattern.replace(r"\S", "x"), re.ASCII), fullmatch=True
            )
        )

        assert rule_index in [
            detection[0] for detection in SCANNER.scan(example.encode())[1]
        ], (rule, example)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3.0"],
        ),
        ("see the GNU Lesser General\n * Public License v2.1", ["lgpl-2.1"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("SPDX-License-Identifier: Apache-2.0", ["apache-2.0"]),
        ("https://creativecommons.org/licenses/by-nd/3.0/", ["cc-by-nd"]),
        ("MIT License or the 3-clause BSD license", ["mit", "bsd-3-clause"]),
        ("Tous droits réservés", ["all-rights-reserved"]),
        ("a permit license, an acc by law, mit licenses, mit licenseé", []),
    ],
)
def test_most_specific_rule_determines_license_label(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_overlapping_matches_resolve_by_containment_then_priority_then_order():
    patterns = [("inner", 90, "b"), ("outer", 10, "a b c")]
    patterns += [("next", 20, "c d"), ("twin", 20, "c d"), ("last", 15, "d e")]
    scanner = LicenseScanner(
        [
            Rule(label, priority, pattern, pattern)
            for label, priority, pattern in patterns
        ]
    )

    assert get_unsuppressed_labels("a b c", scanner) == ["outer"]
    assert get_unsuppressed_labels("b c d e", scanner) == ["inner", "next"]
    assert get_unsuppressed_labels("a b c, b. d e", scanner) == [
        "outer",
        "inner",
        "last",
    ]


def test_scan_licenses_handles_edge_cases_and_reports_word_offsets(spark):
    rows = [
        (None, "cc_by"),
        (1, None),
        (2, " .. "),
        (2, " .. "),
        (3, f"{make_prose(0, 300_000)} --  MIT\tLICENSE"),
    ]

    result = scan_licenses(make_documents_df(spark, rows)).select(
        "doc_id", "n_words", "detections.first_word"
    )

    assert collect_sorted_rows(result) == [
        (None, 2, [0]),
        (1, 0, []),
        (2, 0, []),
        (2, 0, []),
        (3, 300_002, [300_000]),
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
