"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tastescope.llm.batches import rebatch_by_bytes
from tastescope.llm.documents import select_texts
from tastescope.llm.tokenizer_files import (
    read_tokenizer_config,
    special_tokens,
    token_bytes,
)

BATCH_BYTES = 4 * 1024 * 1024

# Word-splitting regex used by the standard byte-level pre-tokenizer.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
STANDARD_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) per piece.

    Each document is tokenized and terminated with ``eos_id``, so null or empty text yields only
    that ID. Only documents longer than ``capacity`` are split, with the remainder in the first
    piece. Every input row produces pieces, including duplicates and rows with a null ID.
    """
    tokenizer = _ByteTokenizer(read_tokenizer_config(tokenizer_file))

    def split_document(doc_id: int | None, text: str) -> Iterator[dict]:
        token_ids = np.append(tokenizer.ids(text), eos_id).astype("<u4")
        first_end = len(token_ids) % capacity or capacity
        for piece_index, end in enumerate(
            range(first_end, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            values = (
                doc_id,
                piece_index,
                start,
                end - start,
                token_ids[start:end].tobytes(),
            )
            yield dict(zip(PIECES_SCHEMA.names, values))

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            rows = [
                piece for doc in batch.to_pylist() for piece in split_document(**doc)
            ]
            yield pa.RecordBatch.from_pylist(rows, PIECES_SCHEMA)

    return select_texts(docs).mapInArrow(
        split_batches, from_arrow_schema(PIECES_SCHEMA)
    )


class _ByteTokenizer:
    """Produces the same token IDs as ``tokenizers`` using ``tiktoken``, which is four times as fast."""

    def __init__(self, description: dict):
        pre_tokenizer = description["pre_tokenizer"] or {}
        if (
            description["normalizer"]
            or not STANDARD_SPLIT.items() <= pre_tokenizer.items()
        ):
            raise ValueError(
                "packing needs a tokenizer with the standard byte-level word split"
            )
        self._description = description

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.uint32
            )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special_token_ids = special_tokens(self._description)
        vocabulary = self._description["model"]["vocab"].items()
        ranks = {
            token_bytes(token): token_id
            for token, token_id in vocabulary
            if token not in special_token_ids
        }
        return tiktoken.Encoding(
            "pieces",
            pat_str=WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_token_ids,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self._description))
