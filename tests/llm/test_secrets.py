"""Test secret scanning against Python regular expressions and a naive entropy calculation."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.llm.secrets import ALLOW_LIST, peak_entropy, scan_secrets
from reelmart.operators.frames import create_literal_df
from tests.llm.corpus import PYTHON_PLAN_NODES, make_documents
from tests.support import assert_rows, plan_of

# All keys, tokens and passwords in this file are fake test values.
RANDOM_TOKEN = "q8Zr3Kx+V1mTb7Lw0YdN5sHc"
ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    matches = [
        *(
            (m, "assign")
            for m in re.finditer(ASSIGNMENT, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *((m, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *((m, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return [
        (*match.span(), kind)
        for match, kind in sorted(matches, key=lambda x: x[0].start())
    ]


def flagged_by_entropy(spark, texts, **options) -> list[list[tuple[str, str]]]:
    spans_by_id = dict(
        scan_secrets(make_documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [
            (span.kind, text[span.start : span.end])
            for span in spans_by_id[doc_id]
            if span.bits
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_rule_spans_are_leftmost_matches_with_code_point_offsets(spark):
    rng = Random(1)
    parts = [
        *(
            "TOKEN",
            "api_key",
            "ApiKey",
            "passwd",
            "ſecret",
            "secret",
            "=",
            " : ",
            "'",
            '"',
            "= '",
        ),
        *("AKIA", "Q7" * 6, "Z", "0a" * 7, "f", "😀", "é", "\n", " ", "x/y.z-_+" * 2),
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    texts += [
        "token: secret = 0123456789abcdef",
        "AKIA" + "A" * 13,
        "AKIA" + "1" * 16,
        "a" * 15,
    ]
    rows = scan_secrets(make_documents(spark, enumerate(texts))).collect()
    actual = [
        (doc_id, [span[:3] for span in spans if span.bits is None])
        for doc_id, spans in rows
    ]
    assert_rows(actual, enumerate(map(rule_spans, texts)))
    assert {span[2] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_peak_entropy_matches_naive_sliding_window_maximum(spark):
    def entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = Random(2)
    values = ["".join(rng.choices("abcdef"[: 1 + n % 6], k=n)) for n in range(60)]
    df = create_literal_df(spark, zip(values), "value string")
    actual = df.select("value", F.round(peak_entropy(col("value"), "abcdef", 8), 9))
    value_windows = [
        [value[i : i + 8] for i in range(len(value) - 7)] for value in values
    ]
    peaks = [
        round(max(map(entropy, windows)), 9) if windows else None
        for windows in value_windows
    ]
    assert_rows(actual, zip(values, peaks))


def test_detects_high_entropy_strings_by_character_class_despite_padding(spark):
    secrets = {
        "entropy_hex": "9f3b71c0e8a45d26b9e0",
        "entropy_upper": "X7Q2M9ZK4TB8RW1NP5YD",
        "entropy_lower": "x7q2m9zk4tb8rw1np5yd",
        "entropy_base64": "A" * 300 + RANDOM_TOKEN + "A" * 300,
    }
    texts = [
        *(f"😀 use {secret}." for secret in secrets.values()),
        "a1" * 40,
        RANDOM_TOKEN[:19],
    ]
    assert flagged_by_entropy(spark, texts) == [
        *([item] for item in secrets.items()),
        [],
        [],
    ]


def test_detects_hex_key_with_non_hex_prefix(spark):
    keys = [f"{prefix}9F3B71C0E8A43B97F1C08E3A" for prefix in ("0x", "SK", "key-")]
    assert flagged_by_entropy(spark, keys) == [[("entropy_hex", key)] for key in keys]


def test_allow_list_suppresses_entropy_spans_but_not_rule_spans(spark):
    false_positives = [
        "thequickbrownfoxjumpsoverlazydogs",
        "getQuickBrownFoxJumpsOverDog2",
        "docs/v2/quick-brown-fox_jumps/2024",
        "3f2b8c1e-9d47-4a60-b5e3-7c0f1a8d2e96",
        f"sha256-{RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}EXAMPLE",
        string.ascii_uppercase,
    ]
    assert not any(flagged_by_entropy(spark, false_positives))
    assert all(flagged_by_entropy(spark, false_positives, allow_list=()))
    docs = make_documents(spark, [(1, f"token={RANDOM_TOKEN}")])
    (row,) = scan_secrets(
        docs, allow_list=[*ALLOW_LIST, re.escape(RANDOM_TOKEN)]
    ).collect()
    assert [span.kind for span in row.spans] == ["assign"]


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = "é " * 100_000 + "0123456789abcdef " * 5_000 + "Ab/" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a" * 16),
        (3, "a" * 16),
        (3, "a" * 16),
        (4, long_text),
    ]
    result = scan_secrets(make_documents(spark, rows))
    actual = [
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in result.collect()
    ]
    assert_rows(actual, [(doc_id, rule_spans(text or "")) for doc_id, text in rows])
    assert not PYTHON_PLAN_NODES.search(plan_of(result))
    assert scan_secrets(make_documents(spark, [])).collect() == []
