"""Test suffix arrays against a naive sort and substring deduplication against brute force."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastescope.llm import substring_dedup
from tastescope.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    generate_sentence,
    canonicalize_rows,
)


def brute_force(docs, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        d[i : i + length] for _, d in encoded_docs for i in range(len(d) - length + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), duplicate_mask.item)
            if is_dup
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_equals_brute_force(spark, docs, length, shard_bytes):
    rows = substring_dedup.remove_repeats(
        make_corpus(spark, docs), length, shard_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(brute_force(docs, length))


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 70]), min_size=1)
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    order = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert suffix_array(data).tolist() == order
    assert lcp_array(data, np.array(order), 50).tolist() == [
        min(n, 50) for n in [0, *lcp]
    ]


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_edge_cases_and_duplicates_at_length_threshold(spark):
    passage = generate_sentence(50, 200)
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (20, f"é{passage[:400]}<"),
        (21, f"ĩ{passage[:400]}>"),
        (22, f"[{passage[500:899]}]"),
        (23, f"({passage[500:899]})"),
        (24, "b" * 400),
        (25, "c" * 401),
        (26, LONG_TEXT[60_000:70_000]),
        (27, LONG_TEXT[:250]),
        (28, LONG_TEXT[250:500]),
    ]
    assert_equals_brute_force(spark, docs, 400, substring_dedup.SHARD_BYTES)


@pytest.mark.parametrize(("length", "shard_bytes"), [(12, 1), (16, 700)])
def test_finds_duplicates_across_small_shards(spark, length, shard_bytes):
    rng = random.Random(length)
    docs = [(n, "".join(rng.choices("ab", k=rng.randrange(150)))) for n in range(40)]
    assert_equals_brute_force(spark, docs, length, shard_bytes)


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(make_corpus(spark, [])).collect() == []
