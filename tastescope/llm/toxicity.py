"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on word-level tags. When only document-level labels are available, ``tag_words``
derives the tags from cues: words and prefixes that are strongly associated with toxic documents.
There is no built-in word list. A logistic regression, fitted on the same documents, aggregates the
word marginals into a document score. Training uses a bounded sample; scoring processes every word
of every document and needs no shuffle.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastescope.llm.batches import flatten_to_numpy, map_texts
from tastescope.llm.crf import STEM_LENGTHS, LinearChainCRF, fit_crf
from tastescope.llm.documents import select_texts
from tastescope.llm.expressions import shingles
from tastescope.llm.logistic import newton_step, sigmoid
from tastescope.operators.joins import LookupTable
from tastescope.sources.scratch import materialize

WORD = re.compile(r"\w+")
PASSAGE_WORDS = 24
BATCH_BYTES = 2 * 1024 * 1024
WORDS_PER_BATCH = 400_000

# Maximum training sample sizes per class.
MAX_DOCUMENTS = 4_000
MAX_PASSAGES = 6_000

# A cue must occur in this many toxic documents, at this many times its rate in clean documents.
MIN_CUE_DOCUMENTS = 2
MIN_CUE_LIFT = 15

# Prior weights for ``_document_features``: the score depends only on the highest word marginal.
PRIOR_AGGREGATION = np.array([-5.0, 10.0, 0.0, 0.0])
AGGREGATION_PENALTY = 0.05

SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "spans": pa.list_(
            pa.struct(
                {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
            )
        ),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level CRF and the weights that aggregate its marginals into document log-odds."""

    chain: LinearChainCRF
    aggregation: np.ndarray


def tag_words(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Return ``toxic``, ``words`` and ``tags`` for up to ``max_documents`` documents per class.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are
    ignored, and a document with conflicting labels counts as toxic. A toxic document with no cues
    gets null tags, so that its words are not used as negative examples.
    """
    examples = materialize(_sample_examples(docs, labels, max_documents))
    words = examples.select(
        "example", "toxic", F.explode(F.array_distinct("words")).alias("word")
    )
    cue_occurrences = words.withColumn("cue", F.explode(_extract_cues(F.col("word"))))
    cue_matches = LookupTable(
        _find_toxic_cues(cue_occurrences), "cue", reread=True
    ).attach(cue_occurrences.where("toxic"))
    toxic_words = cue_matches.groupBy("example").agg(
        F.collect_set("word").alias("offending")
    )
    is_toxic = F.col("toxic")
    tags = F.transform(
        "words", lambda word: is_toxic & F.array_contains("offending", word)
    )
    known_tags = F.when(~is_toxic | F.col("offending").isNotNull(), tags).alias("tags")
    return examples.join(toxic_words, "example", "left").select(
        "toxic", "words", known_tags
    )


def train(tagged_docs: DataFrame, max_passages: int = MAX_PASSAGES) -> ToxicityModel:
    """Fit the model on documents with a ``toxic`` label, lowercased ``words`` and their ``tags``.

    The CRF is trained on up to ``max_passages`` short passages with a toxic word and up to as many
    without. The aggregation weights are fitted on up to ``max_passages`` documents per class. All
    sampling is hash-based. If no word is tagged toxic, the model predicts no toxicity.
    """
    tagged_docs = materialize(tagged_docs)
    has_toxic_word = F.array_contains("tags", True)
    sample = _sample_per_class(
        _split_into_passages(tagged_docs), has_toxic_word, ["words"], max_passages
    ).toArrow()
    crf = fit_crf(
        sample["words"].combine_chunks(), flatten_to_numpy(sample["tags"]).astype(bool)
    )

    def extract_features(docs: pa.RecordBatch) -> pa.RecordBatch:
        features = list(map(_document_features, _compute_marginals(crf, docs["words"])))
        return pa.record_batch({"toxic": docs["toxic"], "x": features})

    doc_features = tagged_docs.select("toxic", "words").mapInArrow(
        lambda batches: map(extract_features, batches), "toxic boolean, x array<double>"
    )
    sample = _sample_per_class(
        doc_features, F.col("toxic"), ["x"], max_passages
    ).toArrow()
    inputs = flatten_to_numpy(sample["x"]).reshape(-1, len(PRIOR_AGGREGATION))
    labels = sample["toxic"].to_numpy().astype(float)
    weights = np.zeros_like(PRIOR_AGGREGATION)
    for _ in range(25):
        weights = newton_step(
            weights, inputs, labels, AGGREGATION_PENALTY, PRIOR_AGGREGATION
        )
    return ToxicityModel(crf, weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and toxic ``spans``, using only each row's text.

    A span is a run of words whose marginals are all at least 0.5, with ``start`` and ``end``
    offsets in code points and its highest marginal as ``probability``. A text that is null or has
    no words scores 0. Null ids and duplicate rows are preserved.
    """
    score_fn = partial(_score_batch, model=model)
    return map_texts(
        select_texts(docs), score_fn, from_arrow_schema(SCORES_SCHEMA), BATCH_BYTES
    )


def _words(texts: pa.Array) -> pa.Array:
    words = pa.array(map(WORD.findall, texts.to_pylist()), pa.list_(pa.string()))
    return pa.ListArray.from_arrays(words.offsets, pc.utf8_lower(words.values))


def _compute_marginals(
    crf: LinearChainCRF, words: pa.ListArray
) -> Iterator[np.ndarray]:
    """Yield the marginals of each word list, batching inference by word count."""
    lengths = pc.list_value_length(words).to_numpy()
    _, batch_starts = np.unique(
        np.cumsum(lengths) // WORDS_PER_BATCH, return_index=True
    )
    for start, stop in pairwise([*batch_starts, len(words)]):
        yield from np.split(
            crf.marginals(words[start:stop]), np.cumsum(lengths[start:stop])[:-1]
        )


def _document_features(marginals: np.ndarray) -> np.ndarray:
    """Return the bias term, max marginal, and log1p of the expected toxic and total word counts."""
    return np.array(
        [1, marginals.max(initial=0), *np.log1p([marginals.sum(), len(marginals)])]
    )


def _score_batch(docs: pa.RecordBatch, model: ToxicityModel) -> pa.RecordBatch:
    def score_document(doc_id: int | None, text: str, marginals: np.ndarray) -> dict:
        boundaries = np.flatnonzero(
            np.diff(marginals >= 0.5, prepend=False, append=False)
        )
        word_offsets = (
            [match.span() for match in WORD.finditer(text)] if len(boundaries) else []
        )
        spans = [
            (
                word_offsets[start][0],
                word_offsets[stop - 1][1],
                marginals[start:stop].max(),
            )
            for start, stop in boundaries.reshape(-1, 2)
        ]
        probability = (
            sigmoid(_document_features(marginals) @ model.aggregation)
            if len(marginals)
            else 0.0
        )
        return {"doc_id": doc_id, "score": probability, "spans": spans}

    marginals = _compute_marginals(model.chain, _words(docs["text"]))
    rows = [
        score_document(**doc, marginals=doc_marginals)
        for doc, doc_marginals in zip(docs.to_pylist(), marginals)
    ]
    return pa.RecordBatch.from_pylist(rows, SCORES_SCHEMA)


def _split_into_passages(tagged_docs: DataFrame) -> DataFrame:
    def slice_passage(start: Column) -> Column:
        return F.struct(
            *(F.slice(c, start, PASSAGE_WORDS).alias(c) for c in ("words", "tags"))
        )

    starts = F.sequence(F.lit(1), F.size("words"), F.lit(PASSAGE_WORDS))
    return tagged_docs.where(F.size("tags") > 0).select(
        F.inline(F.transform(starts, slice_passage))
    )


def _sample_per_class(
    df: DataFrame, is_toxic: Column, keys: list[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows per class by key hash, independent of partitioning."""
    toxic, clean = (
        df.where(condition).orderBy(F.xxhash64(*keys)).limit(max_rows)
        for condition in (is_toxic, ~is_toxic)
    )
    return toxic.union(clean)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled documents and return their ``example``, ``toxic`` and ``words`` columns.

    Texts are deduplicated by minimum shingle hash (MinHash); otherwise every rare word in a heavily
    duplicated toxic text would look like a cue.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = _sample_per_class(
        matched_labels, F.col("toxic"), ["doc_id"], max_documents
    )
    tokenized = map_texts(
        select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"),
        lambda batch: pa.record_batch(
            {"toxic": batch["toxic"], "words": _words(batch["text"])}
        ),
        "toxic boolean, words array<string>",
        BATCH_BYTES,
    )
    hashes = F.transform(
        shingles(F.col("words"), 5), lambda shingle: F.xxhash64(shingle)
    )
    dedup_key = F.xxhash64("toxic", F.array_min(hashes)).alias("example")
    return tokenized.groupBy(dedup_key, "toxic").agg(F.min("words").alias("words"))


def _extract_cues(word: Column) -> Column:
    """Return the word and its prefixes; a trailing space marks a whole word."""
    whole_word = F.concat(word, F.lit(" "))
    return F.array_distinct(
        F.array(whole_word, *(F.left(whole_word, F.lit(n)) for n in STEM_LENGTHS))
    )


def _find_toxic_cues(cue_occurrences: DataFrame) -> DataFrame:
    """Return cues with a high toxic lift that is significant after multiple-testing correction."""
    is_toxic = F.col("toxic")
    counts = materialize(
        cue_occurrences.groupBy("cue").agg(
            F.count_if(is_toxic).alias("toxic"),
            F.count_if(~is_toxic).alias("clean"),
            F.count_distinct(F.when(is_toxic, F.col("example"))).alias("documents"),
        )
    )
    n_cues, n_toxic, n_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return counts.select("cue").limit(0)
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    expected_rate = (toxic_count + clean_count) / (n_toxic + n_clean)
    log_likelihood_ratio = sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (expected_rate * total))
        for observed, total in ((toxic_count, n_toxic), (clean_count, n_clean))
    )
    return counts.where(
        (F.col("documents") >= MIN_CUE_DOCUMENTS)
        & (toxic_count / n_toxic >= MIN_CUE_LIFT * clean_count / n_clean)
        & (log_likelihood_ratio >= math.log(n_cues))
    ).select("cue")
