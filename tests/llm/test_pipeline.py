"""Test each pipeline stage on a corpus with synthetic insults and duplicates."""

from __future__ import annotations

import hashlib
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from reelmart.operators.frames import create_literal_df
from reelmart.sources.scratch import materialize
from tests.llm.corpus import random_words, with_clashing_columns, split_words
from tests.support import assert_rows

NOTICE = "Subscribe to our newsletter today"
TOXIC = range(0, 300, 5)
COPY, NEAR_COPY = 301, 302


def write_corpus(spark, data_dir, rows, labels) -> str:
    doc_rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = with_clashing_columns(create_literal_df(spark, doc_rows, schema))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory, ranks) -> list[list]:
    """Return the pipeline's input rows, followed by the output rows of each stage."""
    rng = Random(12)
    texts = [" ".join(random_words(rng, rng.randint(60, 120))) for _ in range(300)]
    texts = [text + " idiot" * (doc_id in TOXIC) for doc_id, text in enumerate(texts)]
    texts = [
        text + f"\n{NOTICE}" * (doc_id % 7 == 1) for doc_id, text in enumerate(texts)
    ]
    rows = [(doc_id, text, "aabc"[doc_id % 4]) for doc_id, text in enumerate(texts)]
    rows += [(COPY, texts[2], "b"), (NEAR_COPY, f"{texts[3]} more", "b"), rows[4]]
    rows += [
        (303, None, "a"),
        (304, "", None),
        (None, "no id", "a"),
        (305, "long " * 3_000, "c"),
    ]
    labels = [
        *((doc_id, int(doc_id in TOXIC)) for doc_id in range(200)),
        (None, 1),
        (201, None),
    ]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return [df.collect() for df in stage_dfs]


def test_drops_labelled_and_unlabelled_toxic_documents(stages):
    assert_rows(stages[1], [row for row in stages[0] if row.doc_id not in TOXIC])


def test_keeps_duplicate_line_only_in_last_remaining_document(stages):
    assert [row.doc_id for row in stages[2] if NOTICE in (row.text or "")] == [288]
    assert Counter(row.doc_id for row in stages[2]) == Counter(
        row.doc_id for row in stages[1]
    )
    assert all(row.n_chars == len(row.text) for row in stages[2] if row.text)


def test_keeps_one_document_per_duplicate_group(stages):
    assert_rows(
        stages[3], {row for row in stages[2] if row.doc_id not in (COPY, NEAR_COPY)}
    )


def test_mixing_applies_source_weights(stages):
    word_counts = Counter()
    for row in stages[4]:
        word_counts[row.source] += len(split_words(row.text))
    per_weight = sum(len(split_words(row.text)) for row in stages[3]) / 6
    assert [word_counts[name] / per_weight for name in "abc"] == pytest.approx(
        [1, 2, 3], rel=0.02
    )
    assert set(stages[4]) <= set(stages[3]) and max(Counter(stages[4]).values()) <= 3


def test_tokenizes_every_sampled_row(stages):
    digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in stages[4]
    ]
    assert_rows([(row.doc_id, row.decoded_sha256) for row in stages[5]], digests)
    assert all(row.n_tokens == len(row.token_ids) for row in stages[5])


def test_empty_corpus_returns_no_rows(spark, tmp_path, ranks):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
