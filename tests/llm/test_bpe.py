"""Test byte-pair encoding against the reference split regex and tiktoken."""

from __future__ import annotations

import sys
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import bpe
from reelmart.llm.pieces import PreTokenizer
from reelmart.operators.frames import create_literal_df
from tests.llm.corpus import SPLIT_PATTERN, make_documents
from tests.support import assert_rows

EDGE_CASE_CHARS = "'''   \n\t\x1c\x85 　strevmldS1²Ⅷé字́.!😀\x00"

PRE_TOKENIZER = PreTokenizer()


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return bpe.Tokenizer(ranks)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=6))
def test_pre_tokenizer_matches_split_regex(texts):
    data, _, offsets = PRE_TOKENIZER.cut(pa.array(["skipped '", *texts])[1:])
    pieces = [data[start:stop].tobytes().decode() for start, stop in pairwise(offsets)]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


def test_token_ids_match_tiktoken_for_varied_text(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 100)
    rng = Random(5)
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 53)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(rng.choices(EDGE_CASE_CHARS, k=40)) for _ in range(500)]
    texts += ["".join(rng.choices("aeinrst", k=length)) for length in range(55, 300, 7)]
    texts += [
        "".join(f"{chr(code_point)}'s" for code_point in code_points),
        " " * 999,
        "<|endoftext|>",
        "",
    ]
    token_ids, _ = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_round_trips_edge_case_rows_and_very_long_texts(spark, tokenizer, library):
    long_text = "It's a wörld of 字, 12345 😀.\n\n" * 40_000 + "ab" * 10_000
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice  "),
        (3, "twice  "),
        (4, long_text),
    ]
    result_rows = (
        bpe.round_trip(make_documents(spark, rows), tokenizer).toArrow().to_pylist()
    )
    assert_rows(
        [
            (row["doc_id"], row["token_ids"], row["decoded"].decode())
            for row in result_rows
        ],
        [
            (doc_id, library.encode_ordinary(text or ""), text or "")
            for doc_id, text in rows
        ],
    )
    for row in result_rows:
        spans = pairwise([*row["token_offsets"], len(row["decoded"])])
        tokens = [row["decoded"][start:stop] for start, stop in spans]
        assert tokens == library.decode_tokens_bytes(row["token_ids"])


def test_encoding_and_decoding_as_separate_steps(spark, tokenizer, library):
    encoded_df = bpe.encode(
        make_documents(spark, [(1, "Grüße 😀"), (2, None)]), tokenizer
    )
    assert_rows(bpe.decode(encoded_df, tokenizer), [(1, "Grüße 😀".encode()), (2, b"")])
    invalid_rows = [(1, None), (2, [None, -1, 10**9, *library.encode_ordinary("a")])]
    invalid_df = create_literal_df(
        spark, invalid_rows, "doc_id long, token_ids array<int>"
    )
    assert_rows(bpe.decode(invalid_df, tokenizer), [(1, b""), (2, b"a")])
    assert bpe.encode(make_documents(spark, []), tokenizer).collect() == []


def test_encodes_invalid_utf8_as_replacement_character(spark, tokenizer):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert bpe.round_trip(invalid_df, tokenizer).first().decoded.decode() == "a�b"


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        bpe.Tokenizer({b"a": 0})
