import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plaudit.llm.license_rules import RULES, Evidence, LicenseRule
from plaudit.llm.licenses import scan_licenses
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    assert_runs_no_python,
    make_df_with_extra_columns,
)

# Synthetic notices mapped to their expected license labels.
NOTICES = {
    None: [],
    "": [],
    "A permit license, submit licenses; mit license, émit license.": [],
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "under the GNU Lesser General Public License": ["lgpl"],
    "GNU General Public License as published by the Free Software Foundation; either\n * version 2 of the License, or "
    "(at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: GPL-3.0-only": ["gpl-3.0"],
    "# SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "CC BY-NC-SA 4.0, not CC BY-NC 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "cc-by-nc",
        "all-rights-reserved",
    ],
    "See https://creativecommons.org/licenses/by-sa/4.0/. Tous droits réservés.": [
        "cc-by-sa",
        "all-rights-reserved",
    ],
}


def test_detects_most_specific_license(spark):
    scanned_df = scan_licenses(
        make_df_with_extra_columns(spark, [(None, text) for text in NOTICES] * 2)
    )
    rows = scanned_df.collect()
    assert len(rows) == 2 * len(NOTICES)
    assert {
        row.text: [match.label for match in row.licenses] for row in rows
    } == NOTICES
    assert all(
        0 <= row.license_score <= 1 and bool(row.license_score) == bool(row.licenses)
        for row in rows
    )
    assert all(
        row.n_words == len(re.findall("[0-9A-Za-z\x80-￿]+", row.text or ""))
        for row in rows
    )
    assert_extra_columns_preserved(rows)
    assert_runs_no_python(scanned_df)


def test_resolves_overlaps_by_containment_then_priority_then_order(spark):
    rules = [
        LicenseRule("first", "a", "a b", Evidence.NAME),
        LicenseRule("equal but later", "a", "a b", Evidence.NAME),
        LicenseRule("contained", "b", "b", Evidence.TAG),
        LicenseRule("stronger", "c", "b c", Evidence.LINK),
        LicenseRule("strongest", "d", "c d", Evidence.TAG),
        LicenseRule("as strong", "e", "b e", Evidence.NAME),
        LicenseRule("never tried", "absent", "a b c d", Evidence.TAG),
    ]
    expected = {
        "x a b": [("first", 1, 3)],
        "a b c": [("stronger", 1, 3)],
        "a b c d": [("first", 0, 2), ("strongest", 2, 4)],
        "a b e": [("first", 0, 2), ("as strong", 1, 3)],
    }
    rows = scan_licenses(
        make_df_with_extra_columns(spark, list(enumerate(expected))), rules=rules
    ).collect()
    assert {
        row.text: [(match.label, match.start, match.end) for match in row.licenses]
        for row in rows
    } == expected


def test_reports_all_match_offsets_in_long_text(spark):
    (row,) = scan_licenses(
        make_df_with_extra_columns(spark, [(1, "ünder MIT license. " * 20_000)])
    ).collect()
    assert [match.start for match in row.licenses] == list(range(1, 60_000, 3))


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in RULES:
        if rule.priority != Evidence.TAG:
            assert rule.keyword in data.draw(
                st.from_regex(rule.pattern, fullmatch=True)
            ).split(" "), rule
