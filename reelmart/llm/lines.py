"""Deduplicate lines across documents to remove boilerplate such as menus, notices and signatures.

Texts are split on line feeds. A line's *key* is the line with ASCII whitespace trimmed and A-Z
lowercased, and is identified by a 128-bit hash. Only hashes are compared and stored; the texts are
shuffled once, to join them with the line numbers to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    expr,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.columns import WHITE_SPACE, ascii_lower, bind, sanitize_text
from reelmart.llm.line_runs import LINE_HASH_COLUMNS, LineRuns
from reelmart.llm.lookups import look_up
from reelmart.operators.frames import union_all
from reelmart.sources import storage
from reelmart.sources.scratch import (
    materialize,
    get_scratch_root,
    short_lived_intermediates,
)

MIN_KEY_LENGTH = 20


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the line number and hash of each key with at least ``min_length`` code points.

    ``text_hash`` distinguishes rows that share a ``doc_id``.
    """
    stripped = transform(
        split(sanitize_text(), "\n"), lambda x: btrim(x, lit(WHITE_SPACE))
    )
    texts = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), stripped.alias("lines")
    )
    lines = texts.selectExpr(
        "doc_id", "text_hash", "posexplode_outer(lines) AS (line_no, key)"
    )
    keys = lines.filter(length("key") >= min_length).withColumn(
        "key", ascii_lower(col("key"))
    )
    hash_columns = {
        name: xxhash64(lit(seed), "key") for seed, name in enumerate(LINE_HASH_COLUMNS)
    }
    return keys.withColumns(hash_columns).drop("key")


def _find_duplicate_lines(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Return lines owned by another document. Including the id in the join key avoids skew."""
    hash_conditions = [lines[name] == owners[name] for name in LINE_HASH_COLUMNS]
    return lines.join(
        owners, [*hash_conditions, lines.doc_id.eqNullSafe(owners.owner)], "left_anti"
    )


def _remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    removals = lines.groupBy("doc_id", "text_hash").agg(
        collect_set("line_no").alias("lost")
    )
    rows = docs.select(struct("*").alias("document"))
    same_id = rows.document.doc_id.eqNullSafe(removals.doc_id)
    joined = rows.join(
        removals, same_id & (xxhash64(rows.document.text) == removals.text_hash), "left"
    )

    def rebuild_text(line_array: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(line_array) - 1), "lost")
        return array_join(transform(retained_indices, lambda i: line_array[i]), "\n")

    all_lines = split(sanitize_text("document.text"), "\n")
    is_unchanged = col("lost").isNull()
    text = when(is_unchanged, col("document.text")).otherwise(
        bind(all_lines, rebuild_text)
    )
    return joined.select(
        col("document").withField("text", text).alias("document"),
        size(all_lines).cast("long").alias("n_lines"),
        when(is_unchanged, 0).otherwise(size("lost")).cast("long").alias("n_dropped"),
    )


def _batch_number(docs: DataFrame, batches: int) -> Column:
    """Range-partition the ids into roughly equal batches, in descending order with nulls last."""
    ids = docs.select(col("doc_id").cast("double"))
    bounds = ids.approxQuantile(
        "doc_id", [n / batches for n in range(1, batches + 1)], 0.01
    )[:-1]
    bound_indicators = [when(col("doc_id") > bound, 0).otherwise(1) for bound in bounds]
    return sum(bound_indicators, lit(0))


def dedup_batch(
    docs: DataFrame, runs: LineRuns, batch_id: int, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate incrementally: add a batch to ``runs`` and drop its previously seen lines.

    A new line is kept in the largest ``doc_id`` of the batch that contains it. Reprocessing a batch
    is idempotent, so this can be called from ``foreachBatch``. See :func:`dedup_lines` for the
    output schema and edge cases.
    """
    lines = materialize(_hash_lines(docs, min_length))
    return _remove_lines(
        docs, _find_duplicate_lines(lines, runs.read(runs.add(batch_id, lines)))
    )


def dedup_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    min_docs: int = 3,
    batches: int = 4,
) -> DataFrame:
    """Drop lines whose key is in at least ``min_docs`` documents, except in the largest ``doc_id``.

    The corpus is added to sorted runs in batches of descending ids, so the first batch containing
    a key also contains its owner. Occurrences in other documents are dropped if the key's document
    frequency is high enough. Lines with keys shorter than ``min_length`` code points are always
    kept. The result does not depend on the number of ``batches``.

    Returns each row as a ``document`` struct with the deduplicated ``text``, plus ``n_lines`` (the
    original count) and ``n_dropped``. A null or empty text counts as one empty line and is left
    unchanged; long texts are not truncated. Rows that share an id count as one document, but lines
    are removed from each row separately. The same applies to rows with a null id, which ranks
    below all other ids. Empty input produces empty output.
    """
    spark = docs.sparkSession
    hashed = _hash_lines(docs, min_length).withColumn(
        "batch", _batch_number(docs, batches)
    )
    with (
        short_lived_intermediates(spark) as materialize_result,
        storage.temporary_folder(spark, get_scratch_root(spark)) as folder,
    ):
        lines = materialize(hashed, partition_by="batch")
        runs = LineRuns(spark, folder)
        for batch_id in range(batches):
            runs.add(batch_id, lines.filter(col("batch") == batch_id))
        duplicates = materialize_result(
            _find_duplicate_lines(lines, union_all(map(runs.read, runs.live())))
        )
    doc_counts = duplicates.groupBy(*LINE_HASH_COLUMNS).agg(
        expr("count(DISTINCT struct(doc_id)) AS docs")
    )
    frequent_hashes = materialize(
        doc_counts.filter(col("docs") + 1 >= min_docs).select(*LINE_HASH_COLUMNS)
    )
    return _remove_lines(
        docs, look_up(duplicates, frequent_hashes, LINE_HASH_COLUMNS, "left_semi")
    )
