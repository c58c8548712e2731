"""Cleaning and tokenization of Latin and Russian text. Tokenizers map null to an empty array."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns for lowercased text, and the characters removed during cleaning.
LATIN_WORD = "[a-z0-9_]+"
RUSSIAN_WORD = "[а-яё]+"
PUNCTUATION = r"[^A-Za-z0-9_\sа-яА-ЯёЁ]+"

WORD_BY_LANGUAGE = {"ru": RUSSIAN_WORD}


def lower(text: Column) -> Column:
    """Lowercase regardless of locale. Spark uses the JVM's, and Turkish special-cases I and İ."""
    replaced = F.replace(text, F.lit("I"), F.lit("i"))
    return F.lower(F.replace(replaced, F.lit("İ"), F.lit("i\u0307")))


def normalize(text: Column) -> Column:
    """Lowercase and trim the text, collapsing whitespace to single spaces."""
    return lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def strip_punctuation(text: Column) -> Column:
    """Remove everything except ASCII word characters, whitespace and Russian letters."""
    return F.regexp_replace(text, PUNCTUATION, "")


def word_tokens(text: Column) -> Column:
    """Extract lowercased Latin and Russian words; an accent or a change of script ends a token."""
    return _extract_tokens(text, f"{LATIN_WORD}|{RUSSIAN_WORD}")


def whitespace_tokens(text: Column) -> Column:
    """Split lowercased text on ASCII whitespace, keeping punctuation."""
    return _extract_tokens(text, r"\S+")


def language_tokens(
    text: Column, lang: Column, patterns: Mapping[str, str] = WORD_BY_LANGUAGE
) -> Column:
    """Tokenize lowercased text with the pattern for the row's language, falling back to Latin."""
    tokens = _extract_tokens(text, LATIN_WORD)
    for language, pattern in patterns.items():
        tokens = F.when(lang == language, _extract_tokens(text, pattern)).otherwise(
            tokens
        )
    return tokens


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)
