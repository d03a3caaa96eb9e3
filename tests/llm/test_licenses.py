import re

import pytest

from tabular_insights.llm.licenses import BLOCK_WORDS, PHRASES, license_rules, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Licence lines made up for the test.
TEXTS = [
    None, "", " \t\n", "...", "no statement here",
    "Released under the MIT License. Also available under the\nMIT license!",
    "Apache License, Version 2.0", "CC-BY-NC-SA 4.0 and CC BY NC",
    "This work is licensed under the GNU General Public License, version 3.",
    "SPDX-License-Identifier: BSD-3-Clause", "Die Suppe kommt mit Reis", "é under the mit license é",
    "word " * (BLOCK_WORDS - 2) + "under the MIT License", "cc by nc " * 2_000, "x" * 200_000,
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(None if i == 3 else i // 2, text, "kept") for i, text in enumerate(TEXTS * 2)]
    return scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string").withColumnRenamed("licenses", "n_words").repartition(3)).collect()


def test_phrases_stand_where_their_words_do(scanned):
    assert len(scanned) == 2 * len(TEXTS)
    for row in scanned:
        words = WORD.findall((row.text or "").lower())
        places = sorted((i, label) for phrase, label, _ in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert row.n_words == len(words)
        assert sorted((x.start, x.label) for x in row.licenses if x.fixed) == places


def test_statements_name_their_license_and_longer_ones_win(scanned):
    labels = {row.text: {x.label for x in row.licenses} for row in scanned}
    assert labels[TEXTS[5]] == {"mit"}
    assert labels[TEXTS[8]] == {"gpl-3"}
    assert labels[TEXTS[9]] == {"bsd-3"}
    assert labels[TEXTS[10]] == set() == labels[TEXTS[4]]
    found = next(row.licenses for row in scanned if row.text == TEXTS[8])
    assert [(x.start, x.words) for x in found] == [(3, 9)]


def test_empty_table_and_no_rules(spark):
    assert scan_licenses(spark.createDataFrame([], "text string")).collect() == []
    assert scan_licenses(spark.createDataFrame([("under the mit license",)], "text string"), rules=[]).first().licenses == []


def test_every_rule_is_a_valid_pattern():
    assert len(license_rules()) > 300
    assert all(re.compile(rule.pattern) and rule.rank >= 1 for rule in license_rules())
