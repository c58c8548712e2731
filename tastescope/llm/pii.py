"""Weakly supervised PII detection and redaction using only DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The first
pass counts vote combinations across the corpus, from which ``label_model`` learns the labelers'
reliabilities and a span classifier. The second pass applies the classifier row by row, so text is
never shuffled.

Email addresses, IP addresses, card numbers and international phone numbers have a deterministic
validator. Candidates that pass are always reported, those that fail never are, and both serve as
labeled training examples.
"""

from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.functions.planning import evaluate_once
from tastescope.llm.documents import document_struct, with_text
from tastescope.llm.expressions import let, null_to_empty, prefix_scan
from tastescope.llm.label_model import SpanClassifier, fit_classifier
from tastescope.llm.pii_labelers import (
    KINDS,
    LABELERS,
    PII_PATTERNS,
    SURFACE_FEATURE_PATTERNS,
    PiiPattern,
    surface_features,
)

CONTEXT_CHARACTERS = 40
BLOCK_CHARACTERS = 256


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the span classifier on all candidates in the corpus, keeping its priors if there are none."""
    candidates = docs.select(F.inline(_find_candidates(null_to_empty("text"))))
    return fit_classifier(
        candidates, len(KINDS), len(LABELERS), len(SURFACE_FEATURE_PATTERNS)
    )


def find_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of each input row, ordered by kind and then by start.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``checked`` flag set
    if it passed a validator, and a ``probability``. Unvalidated spans need at least one positive
    vote and a probability of at least 0.5. Spans of different kinds may overlap. Null or empty text
    has no spans; null IDs and duplicate rows are passed through.
    """
    spans = _classify_spans(null_to_empty("text"), classifier)
    return docs.select("doc_id", evaluate_once(spans).alias("spans"))


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Text without spans, including
    null text, is unchanged.
    """
    spans = _classify_spans(null_to_empty("text"), classifier)
    redacted = let(spans, lambda pii_spans: _mask_spans(F.col("text"), pii_spans))
    redacted_docs = docs.select(
        document_struct(), evaluate_once(redacted).alias("text")
    )
    return with_text(redacted_docs, F.col("text"))


def _find_candidates(text: Column) -> Column:
    """Return the candidates from all PII patterns that have a validation result or a nonzero vote."""
    candidate_arrays = []
    for hint, pii_patterns in groupby(PII_PATTERNS, attrgetter("hint")):
        matches = F.concat(
            *(_find_matches(text, pii_pattern) for pii_pattern in pii_patterns)
        )
        candidate_arrays.append(F.when(text.rlike(hint), matches).otherwise(F.array()))
    return F.filter(
        F.concat(*candidate_arrays),
        lambda candidate: candidate["known"].isNotNull()
        | F.exists(candidate["votes"], lambda vote: vote != 0),
    )


def _find_matches(text: Column, pii_pattern: PiiPattern) -> Column:
    """Return one pattern's matches with votes. Offsets are prefix sums of gap and match lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def to_candidate(end: Column, index: Column) -> Column:
            before = F.substring(gaps[index], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)
            after = F.substring(gaps[index + 1], 1, 1)
            return let(
                before,
                lambda context: _build_candidate(
                    pii_pattern, matches[index], end, context, after
                ),
            )

        segment_lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda a, b: a + b), to_candidate
        )

    def build_candidates(matches: Column) -> Column:
        candidates = let(
            F.split(text, pii_pattern.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(pii_pattern.pattern), 0), build_candidates
    )


def _build_candidate(
    pii_pattern: PiiPattern, value: Column, end: Column, before: Column, after: Column
) -> Column:
    votes = F.array(
        pii_pattern.regex.on(value),
        pii_pattern.gazetteer.on(value),
        pii_pattern.context.on(before),
    )
    return F.struct(
        F.lit(KINDS.index(pii_pattern.kind)).alias("kind"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        (
            pii_pattern.check(value)
            if pii_pattern.check
            else F.lit(None).cast("boolean")
        ).alias("known"),
        votes.alias("votes"),
        surface_features(value, before, after).alias("features"),
    )


def _classify_spans(text: Column, classifier: SpanClassifier) -> Column:
    def score_candidate(candidate: Column) -> Column:
        model_probability = F.when(
            F.array_max(candidate["votes"]) > 0, classifier.probability(candidate)
        )
        return F.struct(
            F.lit(list(KINDS))[candidate["kind"]].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            candidate["known"].isNotNull().alias("checked"),
            F.coalesce(candidate["known"].cast("double"), model_probability).alias(
                "probability"
            ),
        )

    spans = F.transform(F.sort_array(_find_candidates(text)), score_candidate)
    return F.filter(spans, lambda span: span["probability"] >= 0.5)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in ``text`` with placeholders.

    Spark scans from the start of a string to find a code point, so substrings are taken from short
    blocks rather than from the full text.
    """

    def replace_spans(inputs: Column) -> Column:
        blocks = inputs["blocks"]
        running_max_ends = inputs["reaches"]

        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                (offset / BLOCK_CHARACTERS).cast("int") for offset in (start, end)
            )
            block_text = F.concat_ws(
                "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
            )
            return F.substring(block_text, start % BLOCK_CHARACTERS + 1, end - start)

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.array_max(running_max_ends), F.length(text))
        return F.concat_ws("", F.transform(inputs["spans"], build_segment), suffix)

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(
            sorted_spans["end"], lambda a, b: F.greatest(a, b)
        )
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), 0)
        inputs = F.struct(
            blocks.alias("blocks"),
            sorted_spans.alias("spans"),
            running_max_ends.alias("reaches"),
        )
        return let(inputs, replace_spans)

    spans_by_start = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    return F.when(F.size(spans) > 0, let(spans_by_start, mask_sorted_spans)).otherwise(
        text
    )
