"""Test rule-based PII spans against Python regexes and model spans against handwritten cases.

All names, numbers, addresses and credentials here are synthetic.
"""

import random
import re

import numpy as np
import pytest

from tastescope.llm import pii
from tastescope.llm.label_model import fit_classifier
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, canonicalize_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULE_BASED_VALIDATORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

MODEL_REDACTION_CASES = {
    "Dear Mary Quillfeather, welcome.": "Dear [NAME], welcome.",
    "Call (202) 555-0143 today.": "Call [PHONE] today.",
    "Her SSN is 219-09-9999.": "Her SSN is [NATIONAL_ID].",
    'token = "00ff00ff1234abcd00ff00ff1234abcd"': 'token = "[SECRET]"',
    "IBAN DE00 1234 5678 9012 3456 78 please": "IBAN [IBAN] please",
    "she lives at 12 Example Street now": "she lives at [ADDRESS] now",
    "write to someone [at] example [dot] org": "write to [EMAIL]",
}
NON_PII_TEXTS = [
    "commit 00ff00ff1234abcd00ff00ff1234abcd",
    "The The The General Public License of New York",
    "version 1.2.3.400, card 4111 1111 1111 1112, order 100 200 3000",
]


def test_rule_based_spans_match_python_regexes(spark):
    rng = random.Random(0)
    fragments = [*"a_@.-+ ()\né😀", "0", "25", "256", "a@b.c", "1.2.", "+1 202"]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1_000)]
    docs = EDGE_CASE_DOCUMENTS + list(
        enumerate([*texts, "a@b.c_d@e.f 001.0255.0.00"], 100)
    )
    expected = [
        (doc_id, kind, match.start(), match.end())
        for doc_id, text in docs
        for kind, (pattern, is_valid) in RULE_BASED_VALIDATORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    docs_df = make_corpus(spark, docs)
    rows = pii.find_spans(docs_df, pii.fit_span_classifier(docs_df)).collect()
    assert len(rows) == len(docs) and {row[1] for row in expected} == set(
        RULE_BASED_VALIDATORS
    )
    assert [
        (row.doc_id, *s[:3]) for row in rows for s in row.spans if s.checked
    ] == expected


def test_redaction_masks_only_pii(spark):
    redactions = MODEL_REDACTION_CASES | {
        "😀 a@example.com,10.0.0.1\n+1 (202) 555-0143": "😀 [EMAIL],[IP]\n[PHONE]",
        "see x4111111111111111@10.0.0.1.example.com!": "see [EMAIL]!",
    }
    docs = EDGE_CASE_DOCUMENTS + list(enumerate([*redactions, *NON_PII_TEXTS], 100))
    docs_df = make_corpus(spark, docs)
    expected_df = make_corpus(
        spark, [(doc_id, redactions.get(text, text)) for doc_id, text in docs]
    )
    redacted_df = pii.redact(docs_df, pii.fit_span_classifier(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert canonicalize_rows(redacted_df.collect()) == canonicalize_rows(
        expected_df.collect()
    )


def test_redaction_preserves_surrounding_text_at_any_offset(spark):
    filler = "😀é\r\n\u2028\x00 " * pii.BLOCK_CHARACTERS
    paddings = [filler[:length] for length in range(2 * pii.BLOCK_CHARACTERS + 2)]
    docs_df = make_corpus(
        spark, [(len(pad), f"{pad}a@b.c,{pad}10.0.0.1{pad}") for pad in paddings]
    )
    rows = pii.redact(docs_df, pii.fit_span_classifier(docs_df)).collect()
    assert [row.text for row in rows] == [
        f"{pad}[EMAIL],{pad}[IP]{pad}" for pad in paddings
    ]


def test_redaction_handles_long_runs_and_many_spans(spark):
    texts = ["1" * 200_000, "1 " * 100_000, "a" * 200_000 + "@", "x@" + "b." * 50_000]
    texts.append("é a@b.c" * 20_000)
    docs_df = make_corpus(spark, list(enumerate(texts)))
    rows = pii.redact(docs_df, pii.fit_span_classifier(docs_df)).collect()
    assert [row.text for row in rows] == [*texts[:3], "[EMAIL].", "é [EMAIL]" * 20_000]


def test_learns_reliabilities_and_feature_weights_without_labels(spark):
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (4_000, 1))
    reliabilities = [0.95, 0.85, 0.75]
    votes = true_labels * np.where(rng.random((4_000, 3)) < reliabilities, 1, -1)
    votes *= rng.random((4_000, 3)) < 0.8
    features = np.hstack([true_labels > 0, true_labels < 0]) & (
        rng.random((4_000, 2)) < 0.5
    )
    rows = [
        (0, *row, None) for row in zip(votes.tolist(), features.astype(int).tolist())
    ]
    schema = "kind int, votes array<int>, features array<int>, known boolean"
    classifier = fit_classifier(spark.createDataFrame(rows, schema), 1, 3, 2)
    assert classifier.reliabilities[0] == pytest.approx(reliabilities, abs=0.03)
    assert classifier.feature_weights[0] > 0.2 and classifier.feature_weights[1] < -0.2


def test_empty_table(spark):
    docs_df = make_corpus(spark, [])
    assert pii.find_spans(docs_df, pii.fit_span_classifier(docs_df)).collect() == []
