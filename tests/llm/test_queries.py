"""Test that every corpus query handles edge-case rows, column name collisions and empty tables."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowtide.llm import queries
from rowtide.llm.secret_scan import redact_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose, write_tables
from tests.support import to_multiset

PER_DOCUMENT_QUERIES = [
    queries.document_licenses,
    queries.likeness_to_good_documents,
    queries.document_secrets,
    queries.document_token_counts,
    queries.document_languages,
    queries.document_quality,
    queries.benchmark_leaks,
    queries.near_duplicates,
]
# The password is a fake test credential.
DUPLICATED_TEXT = f"{prose(1)} password=made-up All rights reserved"
DOCUMENTS = make_documents(
    [*EDGE_CASE_TEXTS, DUPLICATED_TEXT, DUPLICATED_TEXT, prose(2, 30_000)], lang="en"
)
DOCUMENTS += [
    DOCUMENTS[-2],
    DOCUMENTS[0],
    {"doc_id": None},
    {"doc_id": None, "text": prose(1)},
    {"doc_id": -(2**63)},
]


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    html_bodies = [*EDGE_CASE_TEXTS, *["é" * 500] * 3, *["x" * 999] * 2]
    pages = [
        {"page_id": page_id, "html": html} for page_id, html in enumerate(html_bodies)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=DOCUMENTS,
        pages=pages + pages[-5:],
        benchmark=[{}, {"text": prose(1, 20)}, {"item_id": 1, "text": prose(1, 20)}],
        labels=[
            {},
            {"quality": 1, "toxic": 0},
            *({"doc_id": n, "quality": 1, "toxic": 0} for n in (0, 5, 5, 99)),
        ],
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_edge_case_row(spark, odd_tables, query):
    assert to_multiset(query(spark, odd_tables), "doc_id") == Counter(
        (doc["doc_id"],) for doc in DOCUMENTS
    )


@pytest.fixture(scope="module")
def miscoded_tables(tmp_path_factory):
    """Write tables with synthetic invalid UTF-8 strings, which Parquet does not validate."""
    tables_dir = write_tables(tmp_path_factory.mktemp("miscoded"))
    texts = pa.array(
        [b"\xff" + DUPLICATED_TEXT.encode() + b" caf\xe9", b"\xed\xa0\x80 \xe2\x82"]
    ).view(pa.string())
    names = pa.array([b"\xe9"] * 2).view(pa.string())
    tables = {
        "documents": {"doc_id": [0, 1], "text": texts, "lang": names, "source": names},
        "benchmark": {"item_id": [0, 1], "text": texts},
        "pages": {"page_id": [0, 1], "url": names, "html": texts},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{tables_dir}/{name}.parquet")
    return tables_dir


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.source_mixture, queries.archived_pages]
)
def test_queries_handle_invalid_utf8(spark, miscoded_tables, query):
    assert sorted(row[0] for row in query(spark, miscoded_tables).collect()) == [0, 1]


def test_redacts_secret_at_correct_offset_in_invalid_utf8(spark, miscoded_tables):
    redacted = (
        redact_secrets(spark.read.parquet(f"{miscoded_tables}/documents.parquet"))
        .filter("doc_id = 0")
        .first()
    )
    assert redacted.text == f"\ufffd{DUPLICATED_TEXT} caf\ufffd".replace(
        "made-up", "[REDACTED]"
    )


def test_source_mixture_handles_edge_case_rows(spark, odd_tables):
    assert set(to_multiset(queries.source_mixture(spark, odd_tables), "source")) == {
        ("site",),
        (None,),
    }


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_archived_pages_match_reference_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT page_id, url, html FROM '{tables_dir}/pages.parquet'"
        )
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    actual = queries.archived_pages(spark, tables_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.source_mixture, queries.archived_pages]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
