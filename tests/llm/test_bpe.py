"""Test BPE encoding and decoding against the tokenizers library."""

import json
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastescope.llm import bpe
from tastescope.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tastescope.llm.tokenizer_files import read_tokenizer_config, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    generate_sentence,
    canonicalize_rows,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'.!1²aAsΣİéß́한ᅡ😀中",
    *(
        "  ",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]


def make_edge_case_documents():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1_500)
    ]
    long_words = [
        generate_sentence(n, 2_000).replace(" ", "")[:n] for n in (127, 128, 129, 5_000)
    ]
    return EDGE_CASE_DOCUMENTS + list(enumerate(random_texts + long_words, 100))


def round_trip(spark, docs, tokenizer_file):
    encoded = bpe.encode(make_corpus(spark, docs), tokenizer_file)
    return encoded.withColumn(
        "text", bpe.decode(F.col("ids"), tokenizer_file)
    ).collect()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    docs = make_edge_case_documents()
    reference = Tokenizer.from_file(tokenizer_path(name))
    encoded = [
        (i, reference.encode(text or "", add_special_tokens=False).ids)
        for i, text in docs
    ]
    expected = [
        (i, ids, reference.decode(ids, skip_special_tokens=False)) for i, ids in encoded
    ]
    assert canonicalize_rows(
        round_trip(spark, docs, tokenizer_path(name))
    ) == canonicalize_rows(expected)


def test_byte_level_round_trip_is_lossless(spark):
    rows = round_trip(spark, EDGE_CASE_DOCUMENTS, tokenizer_path(BYTE_TOKENIZER))
    assert sorted(row.text for row in rows) == sorted(
        text or "" for _, text in EDGE_CASE_DOCUMENTS
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    ids_df = spark.createDataFrame(
        [([64, None, -1, 10**6, 127],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(
        bpe.decode(F.col("ids"), tokenizer_path(BYTE_TOKENIZER)).alias("text")
    )
    assert [row.text for row in decoded.collect()] == ["a�", ""]


def test_rejects_tokenizer_that_does_not_split_on_whitespace(spark, tmp_path):
    config = read_tokenizer_config(tokenizer_path(BYTE_TOKENIZER))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="whitespace"):
        bpe.encode(make_corpus(spark, []), str(tmp_path / "tokenizer.json"))


def test_empty_table(spark):
    assert round_trip(spark, [], tokenizer_path(WORD_TOKENIZER)) == []
