"""Line-level quality filtering using only DataFrame functions, without a shuffle.

Each line is checked against navigation, boilerplate and punctuation rules, and failing lines are
removed. A document is rejected if this removes too much of its text, or if the original text is
too short or too repetitive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.functions.planning import evaluate_once
from tastescope.llm.documents import document_struct, with_text
from tastescope.llm.expressions import (
    WORD,
    let,
    split_lines,
    null_to_empty,
    shingles,
    split_words,
)

REPEAT_WINDOW = 3

# Patterns for characters that are rare in prose and for sentence-ending punctuation.
SYMBOL = r"[#*$%&|<>]"
NOISE = r"[#*$%&|<>!?=~^{}\\]"
SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]*+\s*+\z"""

# Separators used in menus and breadcrumbs, and standalone navigation labels.
MENU_SEPARATORS = ("|", "›", "•", "·", "→", " > ", " / ", " » ")
MENU_ENTRIES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "log out",
    "main menu",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "site map",
    "skip to content",
)

# Phrases common in legal notices, consent banners and page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words: Minimum document word count, before any lines are removed.
        max_repeated_percent: Maximum percentage of a document's words in repeated trigrams.
        max_lost_share: Maximum fraction of a document's characters in failing lines.
        max_menu_entry_words: Maximum average words per entry for a line with three or more
            separated entries to count as a menu.
        max_notice_words: Maximum line length, in words, to which the boilerplate rule applies.
        max_noise_share: Maximum fraction of a line's characters that may match ``NOISE``.
        min_open_line_words: Minimum word count for a line without sentence-ending punctuation.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_share: float = 0.4
    max_menu_entry_words: int = 3
    max_notice_words: int = 25
    max_noise_share: float = 0.15
    min_open_line_words: int = 8


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics and the filter result for every input row, including duplicates.

    The metrics ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    are computed on the original text. ``base_failed`` flags a short or repetitive document.
    ``failed_lines`` lists the ``position`` and ``rule`` of each removed line, ``lost_share`` is the
    fraction of characters removed, ``text`` is the cleaned text, and ``kept`` is whether the
    document passes. Null text is treated as empty and rejected; null IDs are passed through.
    """
    report = evaluate_once(_build_report(F.col("text"), rules)).alias("report")
    return docs.select("doc_id", report).select("doc_id", "report.*")


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, keeping all columns and removing failing lines."""
    assessed_docs = docs.select(
        document_struct(),
        evaluate_once(_build_report(F.col("text"), rules)).alias("report"),
    )
    return with_text(assessed_docs.filter("report.kept"), F.col("report.text"))


def _build_report(text: Column, rules: QualityRules) -> Column:
    def assess_document(inputs: Column) -> Column:
        metrics = inputs["measures"]
        lines = inputs["lines"]
        failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
        passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
        lost_share = _count_characters(failed_lines["line"]) / F.greatest(
            _count_characters(lines["line"]), F.lit(1)
        )
        base_failed = (metrics["n_words"] < rules.min_words) | (
            100 * metrics["n_repeat_words"]
            > rules.max_repeated_percent * metrics["n_words"]
        )
        return (
            metrics.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (lost_share <= rules.max_lost_share))
            .withField("lost_share", lost_share)
            .withField(
                "failed_lines",
                F.transform(failed_lines, lambda line: line.dropFields("line")),
            )
            .withField("text", F.array_join(passed_lines["line"], "\n"))
        )

    def assess_line(line: Column, position: Column) -> Column:
        rule = let(
            F.regexp_count(line, F.lit(WORD)),
            lambda n_words: _first_failed_rule(line, n_words, rules),
        )
        return F.struct(
            position.alias("position"), rule.alias("rule"), line.alias("line")
        )

    metrics = let(
        split_words(text), lambda words: _compute_metrics(null_to_empty(text), words)
    )
    lines = F.transform(split_lines(text), assess_line)
    return let(
        F.struct(metrics.alias("measures"), lines.alias("lines")), assess_document
    )


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the first rule the line fails, or null if it passes. Blank lines always pass."""
    is_menu = let(
        sum(_count_occurrences(line, separator) for separator in MENU_SEPARATORS),
        lambda n_seps: (n_seps >= 2)
        & (n_words - n_seps <= (n_seps + 1) * rules.max_menu_entry_words),
    )
    is_menu_entry = line.rlike(rf"(?i)\A\W*+(?:{'|'.join(MENU_ENTRIES)})\W*+\z")
    has_boilerplate = line.rlike(rf"(?iu)\b(?:{'|'.join(BOILERPLATE_PHRASES)})")
    is_noisy = F.regexp_count(line, F.lit(NOISE)) > rules.max_noise_share * F.length(
        line
    )
    is_fragment = (n_words < rules.min_open_line_words) & ~line.rlike(SENTENCE_END)
    return (
        F.when(n_words == 0, F.lit(None))
        .when(is_menu | is_menu_entry, "navigation")
        .when((n_words <= rules.max_notice_words) & has_boilerplate, "boilerplate")
        .when(is_noisy | is_fragment, "punctuation")
    )


def _compute_metrics(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD))
    n_dup_lines = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": _count_characters(words),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated shingles. Sorting makes duplicate shingles adjacent."""

    def count_covered_words(sorted_shingles: Column) -> Column:
        def is_duplicate(shingle: Column, index: Column) -> Column:
            previous = F.get(sorted_shingles, index - 1)
            following = F.get(sorted_shingles, index + 1)
            return (shingle["words"] == previous["words"]) | (
                shingle["words"] == following["words"]
            )

        starts = F.filter(sorted_shingles, is_duplicate)["start"]
        spans = F.transform(
            starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    indexed_shingles = F.transform(
        shingles(words, REPEAT_WINDOW),
        lambda shingle, start: F.struct(shingle.alias("words"), start.alias("start")),
    )
    return let(F.sort_array(indexed_shingles), count_covered_words)


def _count_occurrences(text: Column, substring: str) -> Column:
    remainder = F.replace(text, F.lit(substring))
    return (F.octet_length(text) - F.octet_length(remainder)) / len(substring.encode())


def _count_characters(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings))
