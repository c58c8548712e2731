"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "document",
    "identity",
    "report",
    "kept",
    "salt",
    "key",
    "position",
    "dropped",
    "fingerprint",
    "first",
    "stays",
    "spans",
    "length",
    "offset",
    "score",
    "words",
    "count",
    "toxic",
    "a.b",
)


def generate_sentence(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate a sentence of synthetic words, with little n-gram overlap between seeds."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aeinorstlu")) + "."


LONG_TEXT = "\n".join(generate_sentence(seed, 40) for seed in range(1_000, 1_700))

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\r\n"),
    (4, "word"),
    (5, "ÄÖ İstanbul ΟΔΟΣ é 😀 x\x1cy\x00 <|endoftext|> it's 12"),
    (6, LONG_TEXT),
    (7, generate_sentence(7, 120)),
    (7, generate_sentence(7, 120)),
    (8, generate_sentence(8, 90)),
    (8, generate_sentence(9, 90)),
    (None, generate_sentence(10, 70)),
    (None, None),
    (-9, "a" * 3_000),
]


def make_corpus(
    spark: SparkSession, docs: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a corpus with null ``lang`` and ``source``, plus the ``CONFLICTING_COLUMNS``."""
    rows = [
        (
            doc_id,
            text,
            None,
            None,
            None if text is None else len(text),
            *CONFLICTING_COLUMNS,
        )
        for doc_id, text in docs
    ]
    return table(
        spark,
        rows,
        SCHEMA + "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS),
    )


def canonicalize_rows(rows) -> list[str]:
    """Convert rows to sorted strings for order-insensitive comparison."""
    return sorted(repr(tuple(row)) for row in rows)
