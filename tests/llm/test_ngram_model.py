"""Test Stupid Backoff scores against a pure-Python reference implementation."""

import math
from collections import Counter

import pytest

from tastescope.llm import ngram_model
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, generate_sentence


def words(text):
    return [word.decode() for word in (text or "").lower().encode().split()]


def ngrams(text, order):
    tokens = words(text)
    counts = Counter({(): len(tokens)})
    for n in range(1, order + 1):
        counts.update(zip(*(tokens[shift:] for shift in range(n))))
    return counts


def brute_force_score(text, counts, order):
    tokens = words(text)
    log_score = 0.0
    n_unknown = 0
    n_backed_off = 0
    for end in range(1, len(tokens) + 1):
        ngram = tuple(tokens[max(end - order, 0) : end])
        backoff_factor = 1.0
        while ngram and not counts[ngram]:
            ngram = ngram[1:]
            backoff_factor = backoff_factor * 0.4
        relative_freq = (
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(counts[()], 1)
        )
        log_score += math.log(backoff_factor * relative_freq)
        n_unknown += not ngram
        n_backed_off += backoff_factor < 1
    return len(tokens), n_unknown, n_backed_off, log_score


def assert_scores(result, expected):
    actual = sorted(
        (tuple(row)[:5] for row in result.collect()), key=lambda row: str(row[:4])
    )
    assert actual == [
        pytest.approx(row) for row in sorted(expected, key=lambda row: str(row[:4]))
    ]


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 500), (4, 1 << 20)])
def test_leave_one_out_scores_match_brute_force(spark, order, block_bytes):
    docs = EDGE_CASE_DOCUMENTS + [
        (100 + seed, generate_sentence(seed, 5 * seed, 12)) for seed in range(30)
    ]
    corpus_counts = sum((ngrams(text, order) for _, text in docs), Counter())
    expected = [
        (doc_id, *brute_force_score(text, corpus_counts - ngrams(text, order), order))
        for doc_id, text in docs
    ]
    scores = ngram_model.score_corpus(
        make_corpus(spark, docs), order, block_bytes=block_bytes
    )
    assert_scores(scores, expected)


def test_held_out_documents_match_hand_computed_backoff_scores(spark):
    counts = ngram_model.count_ngrams(
        make_corpus(spark, [(1, "a b c a b d"), (2, "b c")])
    )
    docs = make_corpus(spark, [(1, "A b c"), (2, "d b c z"), (3, None)])
    scores = ngram_model.score_with(docs, counts)
    seen_score = math.log(2 / 8 * 2 / 2 * 1 / 2)
    backoff_score = math.log(1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3) * (0.4**3 / 8))
    assert_scores(
        scores,
        [(1, 3, 0, 0, seen_score), (2, 4, 1, 3, backoff_score), (3, 0, 0, 0, 0.0)],
    )
    perplexities = dict(scores.select("doc_id", "perplexity").collect())
    assert (perplexities[1], perplexities[3]) == (pytest.approx(2.0), None)


def test_empty_table(spark):
    assert ngram_model.score_corpus(make_corpus(spark, [])).collect() == []
