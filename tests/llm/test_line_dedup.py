"""Test line deduplication against hand-computed results and reference SQL."""

import duckdb
import pytest

from tastescope.llm import line_dedup, queries, queries_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, canonicalize_rows
from tests.support import get_dataset_dir


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_drops_lines_at_or_above_document_frequency_threshold(spark):
    docs = [
        (1, "Footer\none\n\nfooter\ntwice\ntwice\nÄ"),
        (2, " FOOTER\t\r\n\ntwice\nä"),
        (2, " FOOTER\t\r\n\ntwice\nä"),
        (None, "footer"),
        (4, "\nä\n"),
        (5, None),
    ]
    report = line_dedup.line_report(make_corpus(spark, docs), min_documents=3)
    assert canonicalize_rows(report.collect()) == canonicalize_rows(
        [
            (1, 7, 2, "one\n\ntwice\ntwice\nÄ"),
            (2, 4, 1, "\ntwice\nä"),
            (2, 4, 1, "\ntwice\nä"),
            (None, 1, 1, ""),
            (4, 3, 0, "\nä\n"),
            (5, 1, 0, ""),
        ]
    )


def test_drop_shared_lines_preserves_all_rows_and_columns(spark):
    wrapped_docs = [
        (doc_id, text and f"Top\n{text}\nEnd") for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    result = line_dedup.drop_shared_lines(
        make_corpus(spark, wrapped_docs), min_documents=5
    )
    expected = make_corpus(spark, EDGE_CASE_DOCUMENTS)
    assert result.columns == expected.columns
    assert canonicalize_rows(result.collect()) == canonicalize_rows(expected.collect())


def test_query_matches_reference_sql(spark):
    data_dir = get_dataset_dir("sf0.01")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.SHARED_LINES).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert canonicalize_rows(
        queries.shared_lines(spark, data_dir).collect()
    ) == canonicalize_rows(expected)


def test_empty_table(spark):
    assert line_dedup.line_report(make_corpus(spark, [])).collect() == []
