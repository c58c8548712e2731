"""Test CRF marginals against brute-force enumeration and toxicity scores on held-out documents."""

from itertools import product

import numpy as np
import pytest

from tastescope.llm import queries, toxicity
from tastescope.llm.crf import forward_backward
from tastescope.llm.documents import read_corpus_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    generate_sentence,
)
from tests.support import get_dataset_dir

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # The toxic words are synthetic.
    toxic_docs = [
        (
            n,
            f"{generate_sentence(n, 20)} Grumpf{n} blargh {generate_sentence(-n - 500, 20)}",
        )
        for n in range(100, 130)
    ]
    clean_docs = [(n, generate_sentence(n, 40)) for n in range(200, 300)]
    labels = [(n, 1) for n, _ in toxic_docs] + [
        (n, 0) for n, _ in clean_docs + EDGE_CASE_DOCUMENTS
    ]
    labels += [(100, 0), (101, 1), (200, None), (9_999, 1)]
    docs_df = make_corpus(spark, toxic_docs + clean_docs + EDGE_CASE_DOCUMENTS)
    return toxicity.train(
        toxicity.tag_words(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    )


@pytest.mark.parametrize("size", range(1, 9))
@pytest.mark.parametrize("block_words", [1, 3, 100])
def test_crf_marginals_match_brute_force(size, block_words):
    emissions, transitions = np.random.default_rng(size).normal(0, 3, (2, size))
    transitions[::5] = 0
    tags = np.array(list(product([0, 1], repeat=size)))
    tag_pairs = tags * np.roll(tags, 1, axis=1)
    weights = np.exp(tags @ emissions + tag_pairs @ transitions)
    unary_marginals, pairwise_marginals = forward_backward(
        emissions, transitions, block_words
    )
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals[1:] == pytest.approx(
        (weights @ tag_pairs / weights.sum())[1:]
    )


def test_spans_locate_unseen_toxic_words_in_short_and_long_texts(spark, model):
    docs = [
        (1, "😀 İ, GRUMPFIG blargh! Then: blargh."),
        (2, f"{LONG_TEXT} grumpfle blargh"),
    ]
    rows = sorted(toxicity.score(make_corpus(spark, docs), model).collect())
    span_texts = [
        [text[s.start : s.end] for s in row.spans] for row, (_, text) in zip(rows, docs)
    ]
    assert span_texts == [["GRUMPFIG blargh", "blargh"], ["grumpfle blargh"]]
    assert all(0.5 < row.score <= 1 for row in rows)


def test_edge_case_documents_are_not_flagged(spark, model):
    rows = toxicity.score(make_corpus(spark, EDGE_CASE_DOCUMENTS), model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]
    assert all(0 <= row.score < 0.1 and not row.spans for row in rows)
    assert [row.score for row in rows[:3]] == [0, 0, 0]


def test_classifies_held_out_documents_accurately(spark):
    data_dir = get_dataset_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.98
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01
    # Low-quality documents inherit their source text's label, even if no toxic word remains.
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) >= 0.95


def test_model_trained_on_empty_tables_flags_nothing(spark):
    empty_df = make_corpus(spark, [])
    model = toxicity.train(
        toxicity.tag_words(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    )
    assert toxicity.score(empty_df, model).collect() == []
    assert (
        toxicity.score(make_corpus(spark, [(1, "any words")]), model).first().score
        < 0.01
    )
