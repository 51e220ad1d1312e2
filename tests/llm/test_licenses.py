"""Test license detection on realistic notices and against an unpruned brute-force reference."""

from __future__ import annotations

import re
import textwrap
from itertools import pairwise
from random import Random

import pytest

from reelmart.llm import license_texts
from reelmart.llm.license_texts import Template, common_templates
from reelmart.llm.licenses import MAX_GAP, scan_licenses
from tests.llm.corpus import PYTHON_PLAN_NODES, make_documents, random_words
from tests.support import assert_rows, plan_of


def bigrams(text: str) -> list[tuple[str, str]]:
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


TEMPLATES = [
    (x.license, {*bigrams(x.text)}, {*bigrams(x.required)}) for x in common_templates()
]


def brute_force(text: str) -> dict[str, float]:
    vocabulary = set().union(*(template for _, template, _ in TEMPLATES))
    text_bigrams = bigrams(text)
    match_mask = "".join(
        "x" if bigram in vocabulary else " " for bigram in text_bigrams
    )
    passages = [
        text_bigrams[slice(*match.span())]
        for match in re.finditer(f"x( {{0,{MAX_GAP}}}x)*", match_mask)
    ]
    passages += map(bigrams, [*text.split("\n"), *re.split(r"[.!?]\s", text)])
    best_scores: dict[str, float] = {}
    for passage in map(set, passages):
        candidates = [
            (name, template)
            for name, template, required in TEMPLATES
            if required <= passage
        ]
        scores = [
            (2 * len(passage & template) / (len(passage) + len(template)), x)
            for x, template in candidates
        ]
        dice, name = max(scores, key=lambda score: score[0])
        if dice >= 0.8:
            best_scores[name] = max(dice, best_scores.get(name, 0))
    return best_scores


def names(spark, rows, **kwargs):
    return scan_licenses(make_documents(spark, rows), **kwargs).select(
        "doc_id", "licenses.license"
    )


def test_detects_licenses_in_notices_and_wrapped_headers(spark):
    def format_as_comment(license_text: str) -> str:
        return (
            textwrap.indent(textwrap.fill(license_text, 50), " * ")
            + "\n */\nint main() { }"
        )

    third_clause = license_texts.BSD_THIRD_CLAUSE.replace(
        "the copyright holder", "Invented Widgets Ltd"
    )
    cases = {
        format_as_comment(license_texts.MIT): ["MIT"],
        format_as_comment(license_texts.BSD.format(third_clause=third_clause)): [
            "BSD-3-Clause"
        ],
        format_as_comment(license_texts.BSD.format(third_clause="")): ["BSD-2-Clause"],
        "Hello. RELEASED under the MIT Licence! Goodbye.": ["MIT"],
        "x\nThis work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "Licensed under CC BY-NC 4.0.\nReleased under the ISC License.": [
            "ISC",
            "CC-BY-NC-4.0",
        ],
        "She studied at MIT, lost her license under the bridge, and had all the rights.": [],
    }
    assert_rows(names(spark, enumerate(cases)), enumerate(cases.values()))


def test_notice_or_spdx_tag_matches_only_the_named_license(spark):
    cases = {
        "He was released under the supervision of a judge.": [],
        "This work is licensed under the Acme Commercial Terms.": [],
        "This work is licensed under the Acme License, Version 2.0.": [],
        "Released under the Unlicense.": ["Unlicense"],
        "// SPDX-License-Identifier: GPL-2.0-only\n#include <stdio.h>": ["GPL-2.0"],
        "<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->": ["CC-BY-NC-SA-4.0"],
        "# SPDX-License-Identifier: Zlib": [],
    }
    assert_rows(names(spark, enumerate(cases)), enumerate(cases.values()))


def test_pruned_scan_matches_brute_force(spark):
    rng = Random(4)

    def add_noise(license_text: str) -> str:
        edit_rate = rng.choice([0, 0.03, 0.08, 0.12, 0.2])
        edits = [[], *([word] for word in random_words(rng, 2))]
        parts = [
            rng.choice(edits) if rng.random() < edit_rate else [x]
            for x in license_text.split()
        ]
        return " ".join(word for part in parts for word in part)

    def generate_text() -> str:
        first, last = (
            add_noise(template.text) for template in rng.sample(common_templates(), 2)
        )
        return rng.choice(["\n", " "]).join(
            [first, " ".join(random_words(rng, 12)), last]
        )

    texts = [generate_text() for _ in range(150)]
    result_rows = scan_licenses(make_documents(spark, enumerate(texts))).collect()
    for doc_id, matches in result_rows:
        assert {match.license: match.dice for match in matches} == brute_force(
            texts[doc_id]
        )
    assert {len(matches) for _, matches in result_rows} >= {0, 1, 2}


def test_threshold_is_inclusive_and_ties_select_first_template(spark):
    templates = [
        Template(name, "permissive", "a b c d") for name in ("second", "first")
    ]
    rows = [(1, "a b c"), (2, "a b"), (3, "a b c d")]
    expected = [(1, ["second"]), (2, []), (3, ["second"])]
    assert_rows(names(spark, rows, templates=templates), expected)
    with pytest.raises(ValueError):
        names(spark, rows, templates=[Template("short", "permissive", "word")])


def test_handles_edge_case_rows_and_very_long_texts(spark):
    notice = "Released under the MIT License."
    long_text = "one of the 1 2 3 4 5 6 7 8 9 words\n" * 5_000 + notice
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, notice),
        *[(4, notice)] * 2,
        (5, long_text),
    ]
    result_df = names(spark, rows)
    assert_rows(
        result_df,
        [(doc_id, ["MIT"] if notice in (text or "") else []) for doc_id, text in rows],
    )
    assert not PYTHON_PLAN_NODES.search(plan_of(result_df))
    assert names(spark, []).collect() == []
