"""Test the five-stage corpus pipeline end to end."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tastescope.llm.queries import BYTE_TOKENIZER
from tastescope.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, generate_sentence


def test_packed_output_reflects_all_stages(spark, tmp_path):
    texts = {n: generate_sentence(n, 60 + n) for n in range(12)}
    docs = [
        (n, f"A line that all of them have.\n{text}\nLog in")
        for n, text in texts.items()
    ]
    # The email address is synthetic.
    docs += [
        (20, f"{generate_sentence(20, 60)} Ask a@example.com."),
        (21, "Too short."),
        (22, None),
    ]
    docs += [(23, texts[3].upper()), docs[0]]
    texts[20] = f"{generate_sentence(20, 60)} Ask [EMAIL]."
    make_corpus(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    ids_by_doc = {
        n: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for n, text in texts.items()
    }
    expected = [(n, zlib.crc32(token_ids)) for n, token_ids in ids_by_doc.items()]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.ids_crc32) for row in pieces) == expected


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [6, 13, 9, 13])),
)
def test_stages_preserve_schema_on_edge_cases(spark, stage, n_rows):
    docs_df = make_corpus(spark, EDGE_CASE_DOCUMENTS)
    result_df = stage(spark, docs_df, "")
    assert (result_df.dtypes, len(result_df.collect())) == (docs_df.dtypes, n_rows)


def test_packing_stage_packs_all_edge_case_documents(spark):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, make_corpus(spark, EDGE_CASE_DOCUMENTS), ""
    )
    assert pieces_df.filter("piece = 0").count() == len(EDGE_CASE_DOCUMENTS)


def test_empty_table(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
