"""Test each corpus query on the generated tables against a SQL or brute-force reference."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmart import statements
from reelmart.concurrency import run_concurrently
from reelmart.llm import queries
from tests.llm import test_embedding_duplicates, test_licenses, test_near_duplicates
from tests.llm.corpus import split_words
from tests.llm.test_secrets import rule_spans
from tests.support import assert_rows

LEADING_COLUMNS = {
    "embedding_groups": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "nearest_embeddings": "query_id bigint, rank int, vec_id bigint, score double",
    "token_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "secret_spans": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
    "deduplicated_lines": "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    "near_duplicate_groups": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "document_licenses": "doc_id bigint, license string, terms string, dice double",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "page_articles": "page_id bigint, url string, text string, n_chars bigint",
}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def table(generated):
    def read_rows(name: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(f"{generated}/{name}.parquet")
        return list(zip(*(arrow_table[column].to_pylist() for column in columns)))

    return read_rows


@pytest.fixture(scope="module")
def results(spark, generated, ranks):
    return run_concurrently(
        spark, lambda name: getattr(queries, name)(spark, generated), LEADING_COLUMNS
    )


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_schema_starts_with_expected_columns(results, name):
    assert ", ".join(map(" ".join, results[name].dtypes)).startswith(
        LEADING_COLUMNS[name]
    )


def test_embedding_groups(results, table):
    ids, points = zip(*table("embeddings", "vec_id", "embedding"))
    expected = test_embedding_duplicates.brute_force(ids, np.array(points))
    assert_rows(results["embedding_groups"], expected)


def test_source_mix(results, table):
    rows = {row.doc_id: row for row in results["source_mix"].collect()}
    sampled_sizes = Counter()
    targets = {}
    max_sizes = Counter()
    for doc_id, text, source in table("documents", "doc_id", "text", "source"):
        row = rows[doc_id]
        assert row.size == len(split_words(text)) and row.taken in range(
            0, 3 * row.size + 1, row.size
        )
        sampled_sizes[source] += row.taken
        targets[source], max_sizes[source] = row.target, max(
            max_sizes[source], row.size
        )
    assert sum(targets.values()) == pytest.approx(
        sum(row.size for row in rows.values())
    )
    assert all(
        abs(sampled_sizes[name] - target) <= max_sizes[name] / 2
        for name, target in targets.items()
    )


def test_nearest_embeddings(results, table):
    ids, points = map(np.array, zip(*table("embeddings", "vec_id", "embedding")))
    expected = set()
    for query_index in np.flatnonzero(ids % 100 == 0):
        nearest = np.argsort(np.linalg.norm(points - points[query_index], axis=1))[1:11]
        expected |= {(ids[query_index], neighbour_id) for neighbour_id in ids[nearest]}
    actual = {
        (row.query_id, row.vec_id) for row in results["nearest_embeddings"].collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )


def test_token_round_trip(results, table, library):
    encoded = [
        (doc_id, x, library.encode_ordinary(x))
        for doc_id, x in table("documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(x))
        for doc_id, x, ids in encoded
    ]
    assert_rows(results["token_round_trip"], expected)


def test_secret_spans(results, table):
    rows = {row.doc_id: row for row in results["secret_spans"].collect()}
    for doc_id, text in table("documents", "doc_id", "text"):
        expected = [f"{kind}:{start}:{end}" for start, end, kind in rule_spans(text)]
        counts = [
            sum(x.startswith(kind) for x in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert rows[doc_id][1:5] == (*counts, digest(",".join(expected)))
        assert set(expected) <= set(rows[doc_id].spans.split(","))


def test_deduplicated_lines(results, generated):
    connection = duckdb.connect()
    connection.read_parquet(f"{generated}/documents.parquet").create_view("documents")
    expected = connection.sql(statements.compose_query("deduplicated_lines")).fetchall()
    assert_rows(results["deduplicated_lines"], expected)


def test_near_duplicate_groups(results, table):
    expected = test_near_duplicates.brute_force(
        table("documents", "doc_id", "text"), width=2
    )
    assert_rows(results["near_duplicate_groups"], expected)


def test_document_licenses(results, table):
    rows = {row.doc_id: row for row in results["document_licenses"].collect()}
    for doc_id, text in table("documents", "doc_id", "text"):
        expected = test_licenses.brute_force(text)
        assert rows[doc_id].n_licenses == len(expected)
        assert rows[doc_id].dice == expected.get(rows[doc_id].license)


def test_toxicity_scores(results, table):
    rows = {row.doc_id: row for row in results["toxicity_scores"].collect()}
    assert len(rows) == len(table("documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    holdout = [
        (rows[key], label)
        for key, label in table("labels", "doc_id", "toxic")
        if rows[key].held_out
    ]
    assert np.mean([row.predicted == toxic for row, toxic in holdout]) >= 0.75


def test_page_articles(results, table):
    def extract_article(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = [
        (page_id, url, extract_article(page))
        for page_id, url, page in table("pages", "page_id", "url", "html")
    ]
    assert_rows(results["page_articles"], [(*page, len(page[2])) for page in pages])
