"""Helpers for tokenizer config files in the JSON format of the ``tokenizers`` library."""

import json
import os
from pathlib import Path

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
UNICODE_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte for index, byte in enumerate(_UNPRINTABLE)
}


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer_config(path: str) -> dict:
    """Read and validate a BPE tokenizer config. Only the driver needs access to the file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or not UNICODE_TO_BYTE.keys() <= model["vocab"].keys()
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")
    return config


def special_tokens(config: dict) -> dict[str, int]:
    """Map each special token to its id. These strings always encode to a single token."""
    return {token["content"]: token["id"] for token in config["added_tokens"]}


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return bytes(UNICODE_TO_BYTE[char] for char in token)
