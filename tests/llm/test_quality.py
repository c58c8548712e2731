"""Test line filters against handwritten cases and document metrics against a Python reference."""

from collections import Counter

from pyspark.sql import functions as F

from tastescope.llm import quality, queries
from tastescope.llm.documents import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    generate_sentence,
    canonicalize_rows,
)
from tests.support import get_dataset_dir


def reference_metrics(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_metrics_match_python_reference(spark):
    docs = EDGE_CASE_DOCUMENTS + [
        (100 + n, generate_sentence(n, 4 * n, 2 + n // 3)) for n in range(30)
    ]
    docs += [
        (20, "a a"),
        (21, "a a a"),
        (22, "a a a a"),
        (23, "x <b>\n \n \nx <b>\nx <b> \n$"),
    ]
    report = quality.assess_quality(make_corpus(spark, docs)).collect()
    assert canonicalize_rows(row[:7] for row in report) == canonicalize_rows(
        (i, *reference_metrics(t)) for i, t in docs
    )
    assert not any(row.kept for row in report if row.base_failed)


def test_each_rule_removes_matching_lines(spark):
    body = generate_sentence(1, 200)
    rule_by_line = {
        "Home | News | Contact us": "navigation",
        body: None,
        "": None,
        "Next page »": "navigation",
        "© 2024 Example. All rights reserved.": "boilerplate",
        "BUY!!! NOW$$$ ### cheap.": "punctuation",
        "a dangling heading": "punctuation",
        'She said: "Go home."': None,
        "a long line needs no mark at its end to count as prose": None,
    }
    (row,) = quality.assess_quality(
        make_corpus(spark, [(1, "\n".join(rule_by_line))])
    ).collect()
    assert dict(row.failed_lines) == {
        i: rule for i, rule in enumerate(rule_by_line.values()) if rule
    }
    assert row.text == "\n".join(
        line for line, rule in rule_by_line.items() if not rule
    )
    assert row.kept


def test_filter_drops_heavily_trimmed_documents_and_preserves_columns(spark):
    menu = " | ".join(generate_sentence(2, 80).split())
    docs = [
        (11, f"{generate_sentence(1, 60)}\n{menu}"),
        (12, f"{generate_sentence(3, 60)}\nLog in"),
        *EDGE_CASE_DOCUMENTS,
    ]
    filtered_df = quality.filter_documents(make_corpus(spark, docs))
    valid_docs = [
        doc for doc in EDGE_CASE_DOCUMENTS if not reference_metrics(doc[1])[-1]
    ]
    expected_df = make_corpus(spark, [(12, generate_sentence(3, 60)), *valid_docs])
    assert filtered_df.columns == expected_df.columns
    assert canonicalize_rows(filtered_df.collect()) == canonicalize_rows(
        expected_df.collect()
    )


def test_filter_results_agree_with_quality_labels(spark):
    data_dir = get_dataset_dir("sf0.01")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    report_df = (
        queries.quality_report(spark, data_dir)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        report_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_empty_table(spark):
    assert quality.assess_quality(make_corpus(spark, [])).collect() == []
