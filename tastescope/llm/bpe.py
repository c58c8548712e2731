"""Byte-pair encoding (BPE) and decoding of whole texts, without a shuffle.

Merges are applied once per distinct word in a batch, using the rank arrays in ``bpe_merges``. Only
normalisation and pre-tokenization are delegated to the components configured in the tokenizer
file, so that they use the same Unicode tables as the ``tokenizers`` library.
"""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastescope.llm.batches import (
    lengths_to_offsets,
    byte_view,
    to_list_array,
    map_texts,
)
from tastescope.llm.bpe_merges import MergeTable
from tastescope.llm.documents import select_texts
from tastescope.llm.tokenizer_files import (
    UNICODE_TO_BYTE,
    read_tokenizer_config,
    special_tokens,
    token_bytes,
)

BATCH_BYTES = 12 * 1024 * 1024

# A tokenizer is supported if chunking this text does not change its pre-tokenization.
SPACING_SAMPLE = "One two.\n\nThree  4,\n five \nsix"


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, including duplicates and null ``doc_id``s.

    No special tokens are added, and there is no padding or truncation. Special tokens already in
    the text map to their ids. Null or empty text produces an empty list.
    """
    encoder = _Encoder(read_tokenizer_config(tokenizer_file))
    return map_texts(
        select_texts(docs), encoder.encode, "doc_id long, ids array<int>", BATCH_BYTES
    )


def decode(ids: Column, tokenizer_file: str) -> Column:
    """Decode token ids to text, keeping special tokens and skipping null or unknown ids.

    With a byte-level decoder, invalid UTF-8 is replaced with U+FFFD. If the tokenizer has no
    decoder, the raw token strings are joined with spaces.
    """
    config = read_tokenizer_config(tokenizer_file)
    vocabulary = config["model"]["vocab"]
    specials = special_tokens(config)
    if config["decoder"] is None:
        return _decode_ids(
            ids, {id_: token for token, id_ in (vocabulary | specials).items()}, " "
        )
    if config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"{tokenizer_file} has a decoder that is not byte-level")
    id_to_hex = {id_: token_bytes(token).hex() for token, id_ in vocabulary.items()}
    id_to_hex |= {id_: token.encode().hex() for token, id_ in specials.items()}
    return F.make_valid_utf8(F.unhex(_decode_ids(ids, id_to_hex, "")).cast("string"))


def _decode_ids(ids: Column, id_to_token: dict[int, str], separator: str) -> Column:
    tokens_json = json.dumps(
        [id_to_token.get(id_) for id_ in range(max(id_to_token) + 1)]
    )
    # Spark constant-folds this literal into an array, which avoids one JVM call per token.
    lookup = F.parse_json(F.lit(tokens_json)).cast("array<string>")
    return F.concat_ws(separator, F.transform(ids, lambda id_: F.get(lookup, id_)))


class _Encoder:
    """Batch encoder that deduplicates chunks and words, then reassembles each text's token ids."""

    def __init__(self, description: dict):
        model = description["model"]
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in rules]
        )
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(UNICODE_TO_BYTE)) + 1), np.int32
        )
        for char in UNICODE_TO_BYTE:
            self._inner_ids[ord(char)] = vocabulary[char]
            self._final_ids[ord(char)] = vocabulary[char + word_suffix]
        self._specials = special_tokens(description)
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(json.dumps(description))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        chunk_words = map(
            self._words, _split_into_chunks(pa.array([SPACING_SAMPLE]))[0].to_pylist()
        )
        if list(chain.from_iterable(chunk_words)) != self._words(SPACING_SAMPLE):
            raise ValueError(
                "the tokenizer's words must end where whitespace follows them"
            )

    def encode(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        chunks, text_offsets = _split_into_chunks(docs["text"])
        encoded_chunks = chunks.dictionary_encode()
        # Special tokens are indexed first, keyed by integer id so they cannot collide with words.
        word_index = {id_: index for index, id_ in enumerate(self._specials.values())}
        indices, offsets = [], [0]
        for chunk in encoded_chunks.dictionary.to_pylist():
            indices += [
                word_index.setdefault(word, len(word_index))
                for word in self._words(chunk)
            ]
            offsets.append(len(indices))
        word_ids = self._word_ids(list(word_index)[len(self._specials) :])
        chunk_ids = _concat_lists(
            word_ids.take(np.array(indices, np.int64)), np.array(offsets)
        )
        ids = _concat_lists(chunk_ids.take(encoded_chunks.indices), text_offsets)
        return pa.record_batch({"doc_id": docs["doc_id"], "ids": ids})

    def _words(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk into words in the vocabulary's alphabet and special token ids."""
        words = []
        for piece in self._special.split(chunk):
            if piece in self._specials:
                words.append(self._specials[piece])
            else:
                normalized = (
                    self._normalizer.normalize_str(piece) if self._normalizer else piece
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _word_ids(self, words: list[str]) -> pa.ListArray:
        """Return one list of token ids per special token, followed by one per word."""
        lengths = [len(word) for word in words]
        char_codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._inner_ids[char_codes]
        word_ends = lengths_to_offsets(lengths)[1:] - 1
        symbols[word_ends] = self._final_ids[char_codes[word_ends]]
        symbols = np.concatenate(
            [np.array(list(self._specials.values()), np.int32), symbols]
        )
        offsets = lengths_to_offsets([1] * len(self._specials) + lengths)
        return to_list_array(*self._merges.merge(symbols, offsets))


def _split_into_chunks(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space or line feed follows a visible character, never inside a word."""
    data, offsets = byte_view(strings)
    ends_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 onwards are never whitespace.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ends_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    chunks = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(splits, offsets)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets``."""
    return to_list_array(
        lists.flatten(),
        lengths_to_offsets(pc.list_value_length(lists).to_numpy())[offsets],
    )
