"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace; null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds; null or empty text yields one empty line."""
    return F.split(null_to_empty(text), "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, CAPITALS, CAPITALS.lower())
    )


def shingles(words: Column, length: int) -> Column:
    """Return all space-joined shingles of ``length`` words.

    A non-empty array with fewer than ``length`` words yields a single shingle.
    """

    def build_shingles(tokens: Column) -> Column:
        def join_words(first_word: Column, start: Column) -> Column:
            return F.concat_ws(
                " ", first_word, *(F.get(tokens, start + n) for n in range(1, length))
            )

        n_shingles = F.greatest(F.size(tokens) - length + 1, F.lit(1))
        return F.transform(F.slice(tokens, 1, n_shingles), join_words)

    return let(words, build_shingles)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every array element.
    """
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Doubling the stride at each step takes O(n log n); appending in a fold would take O(n^2).
    """

    def step(acc: Column, level: Column) -> Column:
        padded = F.concat(F.array_repeat(F.lit(0), F.pow(2, level).cast("int")), acc)
        return F.zip_with(F.slice(padded, 1, F.size(acc)), acc, combine)

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array.cast("array<int>"), step)

    return let(values, scan)
