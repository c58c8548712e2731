"""Test the corpus jobs through the CLI."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tastescope import cli
from tastescope.llm import jobs, queries
from tastescope.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import make_corpus, generate_sentence

TEXTS = {1: generate_sentence(1, 60), 2: generate_sentence(2, 70), 3: "Too short."}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on a small corpus and collects its output rows."""
    make_corpus(spark, list(TEXTS.items())).write.parquet(f"{tmp_path}/in")

    def run_command(command):
        command_line = (
            f"{command} --documents {tmp_path}/in --output {tmp_path}/out --show 0"
        )
        cli.run(
            spark, cli.build_parser([jobs], [queries]).parse_args(command_line.split())
        )
        return spark.read.parquet(f"{tmp_path}/out").collect()

    return run_command


def test_filtered_documents_are_written(run):
    assert sorted(row.doc_id for row in run("filter-quality")) == [1, 2]


def test_packed_sequences_decode_to_original_documents(run):
    tokenizer_file = tokenizer_path(queries.BYTE_TOKENIZER)
    (row,) = run(f"pack-sequences --tokenizer {tokenizer_file} --end-id 50256")
    doc_tokens = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    decoded = Tokenizer.from_file(tokenizer_file).decode_batch(
        [ids.tolist() for ids in doc_tokens]
    )
    assert dict(zip(row.doc_ids, decoded)) == TEXTS
