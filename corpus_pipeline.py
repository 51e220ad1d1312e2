"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, corpus_dir)``, where ``docs`` is the previous stage's output and
``corpus_dir`` is the corpus directory containing the labels. All stages except the last preserve
the input columns. See the underlying operators for how nulls, empty texts, ties and duplicate rows
are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelmart.llm import bpe, lines, mixing, near_duplicates, queries, toxicity
from reelmart.session import get_session
from reelmart.sources.scratch import short_lived_intermediates


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags."""
    return toxicity.drop_toxic(docs, queries.train_toxicity(docs, corpus_dir))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the last one.

    No documents are dropped. ``n_chars``, if present, is recomputed for modified documents.
    """
    deduped = lines.dedup_lines(docs)
    if "n_chars" in docs.columns:
        n_chars = expr("if(n_dropped > 0, length(document.text), document.n_chars)")
        deduped = deduped.withColumn(
            "document", col("document").withField("n_chars", n_chars)
        )
    return deduped.select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% five-word shingle similarity."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Sample each document up to three times so source word counts follow cyclic 1:2:3 weights."""
    return mixing.repeat_documents(mixing.mix_sources(docs, queries.cyclic_weights))


def encode_tokens(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return each row's BPE ``token_ids``, token count, and digests of the IDs and decoded text."""
    encoded = bpe.round_trip(docs, queries.load_tokenizer())
    return encoded.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run the stages in order on the corpus documents, materializing each stage's output."""
    docs = queries.open_corpus(spark, corpus_dir)["documents"]
    for _, stage in STAGES:
        with short_lived_intermediates(spark) as persist_result:
            docs = persist_result(stage(spark, docs, corpus_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder of the documents and labels")
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    args = parser.parse_args()
    run(get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
