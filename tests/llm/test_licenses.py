"""Tests for license detection. The notices are synthetic but use real license names."""

import pytest

from hirehouse.llm import licenses
from hirehouse.llm.license_rules import RULES, Priority, Rule
from hirehouse.llm.plans import BASE_PHRASES
from tests.llm.corpus import make_docs_df, generate_text, with_conflicting_columns
from tests.support import collect_row_counts

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2"],
    "the GNU Affero General Public License v3": ["agpl-3"],
    "see the GNU General Public License for details": ["gpl"],
    "GNU General Public License as published by the Free Software Foundation; "
    "either version 2 of the License": ["gpl-2"],
    "https://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "Licencia Creative Commons Atribución-NoComercial": ["cc-by-nc"],
    "Neither the name of Example Ltd. nor the names of its\n * contributors may be used to "
    "endorse": ["bsd-3"],
    "© 2020 Exemple. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Dual: 2-clause BSD license or MPL 2.0": ["bsd-2", "mpl-2"],
    "Ein Fahrer mit Lizenz; permit licenses; an apache helicopter; artistic licence": [],
}


@pytest.fixture(scope="module")
def scanner():
    return licenses.LicenseScanner({}, RULES)


@pytest.mark.parametrize(("text", "labels"), LICENSE_NOTICES.items())
def test_highest_priority_longest_match_determines_license(scanner, text, labels):
    assert scanner.scan(text.encode())["labels"] == labels


def test_keyword_prefilter_does_not_change_results(scanner):
    raw_bytes = " . ".join(
        [*LICENSE_NOTICES, *(rule.pattern for rule in RULES)]
    ).encode()
    text = licenses.normalise(raw_bytes)
    unfiltered_detections = licenses.suppress_contained(
        licenses.Detection(rule.label, *match.span(), rule.priority)
        for rule in RULES
        for match in licenses.compile_rule(rule).finditer(text)
    )
    assert [d.label for d in scanner.scan(raw_bytes)["detections"]] == [
        d.label for d in unfiltered_detections
    ]
    assert [rule for rule in RULES if rule.keyword not in rule.pattern] == []


def test_suppresses_only_matches_contained_in_equal_or_higher_priority_match():
    rules = [
        Rule("weak-outer", "a", "a b c d", Priority.MENTION),
        Rule("strong-inner", "b", "b c", Priority.NAME),
        Rule("tied", "b", "b c", Priority.NAME),
        Rule("inside", "c", "c", Priority.NAME),
        Rule("overlapping", "c", "c d e", Priority.FAMILY),
    ]
    detections = licenses.LicenseScanner({}, rules).scan(b"A b, c d e")["detections"]
    assert [detection[:3] for detection in detections] == [
        ("weak-outer", 0, 4),
        ("strong-inner", 1, 3),
        ("overlapping", 2, 5),
    ]


def test_counts_all_phrase_occurrences_in_full_text(spark):
    rows = [
        (1, None),
        (2, " ... "),
        (3, "CC-BY-NC cc_by_nc-SA, écc by nc"),
        (None, generate_text(200_000, 0) + " under\nthe MIT license"),
        (2, " ... "),
    ]
    result_df = licenses.scan_licenses(
        with_conflicting_columns(make_docs_df(spark, rows), "labels"), BASE_PHRASES
    )
    select_exprs = (
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "array_join(labels, ',')",
    )
    assert collect_row_counts(result_df.selectExpr(*select_exprs, "score")) == {
        (1, 0, 0, None, None, "", 0.0): 1,
        (2, 0, 0, None, None, "", 0.0): 2,
        (3, 10, 2, 0, 3, "cc-by-nc,cc-by-nc-sa", 0.8): 1,
        (None, 200_004, 1, 200_000, 200_000, "mit", 0.8): 1,
    }
    assert licenses.scan_licenses(make_docs_df(spark, [])).collect() == []
