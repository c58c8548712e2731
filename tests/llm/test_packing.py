"""Test chunking against the tokenizers library and packing against best-fit decreasing."""

import bisect
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from tastescope.llm import packing
from tastescope.llm.pieces import split_into_pieces
from tastescope.llm.queries import BYTE_TOKENIZER
from tastescope.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, canonicalize_rows


def best_fit_decreasing(lengths, capacity):
    remaining = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(remaining, length)
        bisect.insort(
            remaining,
            (remaining.pop(idx) if idx < len(remaining) else capacity) - length,
        )
    return len(remaining)


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_piece_token_ids_match_tokenizers_library(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    docs = EDGE_CASE_DOCUMENTS + [(n, " a" * n) for n in (510, 511, 512, 1_023)]
    docs.append((20, " " * 1_100_000 + "x"))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = list(range(len(ids), 0, -512))[::-1]
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, piece_idx, start, end - start, ids[start:end]))
    pieces = split_into_pieces(make_corpus(spark, docs), path, 512, 0).collect()
    actual = [(*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in pieces]
    assert canonicalize_rows(actual) == canonicalize_rows(expected)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(int(rng.lognormvariate(4, 0.9)) + 1, 256),
        lambda rng: rng.choice([90, rng.randint(1, 256)]),
        lambda rng: 1,
    ],
    ids=["log-normal", "one hot length", "single tokens"],
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, draw):
    rng = random.Random(0)
    lengths = [draw(rng) for _ in range(2_000)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pieces_df = session.createDataFrame(enumerate(lengths), "item long, length int")
    rows = packing.pack(pieces_df, 256).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert validate_and_count_sequences(rows, 256) <= 1.01 * best_fit_decreasing(
        lengths, 256
    )


def test_packs_by_best_fit_and_assembles_sequences(spark):
    rows = [(n, n, bytes([n]) * n, "x", "x") for n in (6, 7, 8, 2, 3, 4, 10)]
    schema = "doc_id long, length long, ids binary, size string, offset string"
    sequences_df = packing.assemble_sequences(
        packing.pack(spark.createDataFrame(rows, schema), 10)
    )
    assert sorted(
        (row.doc_ids, row.offsets, list(row.ids)) for row in sequences_df.collect()
    ) == [
        ([6, 4], [0, 6], [6] * 6 + [4] * 4),
        ([7, 3], [0, 7], [7] * 7 + [3] * 3),
        ([8, 2], [0, 8], [8] * 8 + [2] * 2),
        ([10], [0], [10] * 10),
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(SparkRuntimeException, match="length from 1 to 10"):
        packing.pack(spark.createDataFrame([(length,)], "length long"), 10)


def test_empty_table(spark):
    pieces_df = split_into_pieces(
        make_corpus(spark, []), tokenizer_path(BYTE_TOKENIZER), 512, 0
    )
    assert packing.pack(pieces_df).collect() == []
