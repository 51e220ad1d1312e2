"""Queries that run each operator on its full table in a corpus folder, with production settings.

Where an operator's output is as large as the corpus, the query reports counts and digests of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    length,
    sha2,
    size,
    transform,
)

from reelmart.llm import (
    articles,
    bpe,
    licenses,
    lines,
    mixing,
    neighbours,
    secrets,
    toxicity,
)
from reelmart.llm.columns import sanitize_text, word_count
from reelmart.llm.embedding_duplicates import group_embeddings
from reelmart.llm.min_max_hash import MinMaxHash
from reelmart.llm.near_duplicates import group_near_duplicates
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import TableFolder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def open_corpus(spark: SparkSession, corpus_dir: str) -> TableFolder:
    """Open a folder containing the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""
    return TableFolder(spark, corpus_dir, finished_only=False)


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Tokenizer(bpe.read_ranks(os.path.join(vocabulary_dir, VOCABULARY_FILE)))


def cyclic_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [1 + index % 3 for index in range(len(sources))]


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity(docs: DataFrame, corpus_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the corpus labels, excluding the holdout set."""
    labels = open_corpus(docs.sparkSession, corpus_dir)["labels"]
    return toxicity.train(docs, labels.filter(~is_held_out()))


def token_digests() -> list[Column]:
    """Return columns for a round trip's token count and digests of its ids and decoded bytes."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity of at least 0.9, and its resulting group."""
    return group_embeddings(open_corpus(spark, corpus_dir)["embeddings"])


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2 and 3."""
    docs = open_corpus(spark, corpus_dir)["documents"]
    word_counts = materialize(
        docs.select("doc_id", "source", word_count(sanitize_text()).alias("words"))
    )
    return mixing.mix_sources(word_counts, cyclic_weights, col("words")).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies taken",
        "rate",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in the corpus for each vector whose id is divisible by 100."""
    embeddings = open_corpus(spark, corpus_dir)["embeddings"]
    index = neighbours.build_index(embeddings)
    return neighbours.nearest_neighbours(index, embeddings.filter("vec_id % 100 = 0"))


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document with BPE, and return its token count and digests."""
    round_tripped = bpe.round_trip(
        open_corpus(spark, corpus_dir)["documents"], load_tokenizer()
    )
    return round_tripped.select("doc_id", *token_digests())


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in secrets.RULES]
    return secrets.scan_secrets(open_corpus(spark, corpus_dir)["documents"]).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of its remaining text.

    A line shared by at least three documents is kept only in the last one.
    """
    return lines.dedup_lines(open_corpus(spark, corpus_dir)["documents"]).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("document.text", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share at least 80% of their word bigrams."""
    return group_near_duplicates(
        open_corpus(spark, corpus_dir)["documents"], MinMaxHash(words=2)
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's best-matching licence (null if none) and the ids of all its matches."""
    best_match = get("licenses", 0)
    return licenses.scan_licenses(open_corpus(spark, corpus_dir)["documents"]).select(
        "doc_id",
        *(best_match[field].alias(field) for field in ("license", "terms", "dice")),
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses.license", ",").alias("licenses"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the holdout labels."""
    docs = open_corpus(spark, corpus_dir)["documents"]
    return toxicity.score_documents(docs, train_toxicity(docs, corpus_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = articles.extract_articles(open_corpus(spark, corpus_dir)["pages"])
    return extracted.withColumn("n_chars", length("text").cast("long"))
