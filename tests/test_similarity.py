"""Tests comparing TF-IDF similarity search with brute-force pairwise scoring."""

import json
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import IDF, HashingTF

from tastescope.jobs import courses as jobs
from tastescope.operators import corpus, tfidf
from tastescope.operators.tfidf import NUM_BUCKETS, TfIdfIndex
from tastescope.plans.courses import similar_docs_all, similar_docs_approx
from tastescope.plans.courses_sql import ALL_NEIGHBOURS
from tastescope.sources.schemas import COURSES
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    get_dataset_dir,
    settings,
    table,
    write_files,
)

SAMPLE_COURSES = [
    (1, "en", "red apple"),
    (2, "en", "Red  apple"),
    (3, "en", "red pear"),
    (4, "en", "blue sky"),
    (5, "en", ""),
    (6, "ru", "red apple"),
]


def generate_courses_by_topic() -> list[tuple]:
    """Generate synthetic courses on 40 topics, plus many duplicates, near-duplicates and outliers."""
    rng = random.Random(1)
    texts = [
        " ".join(
            [f"t{i % 40}w{rng.randrange(12)}" for _ in range(rng.randrange(1, 15))]
            + [f"common{rng.randrange(25)}" for _ in range(rng.randrange(12))]
        )
        for i in range(500)
    ]
    texts += ["details will follow"] * 300 + [
        f"details will follow n{n}" for n in range(80)
    ]
    texts += texts[:5] * 2 + [f"{texts[0]} {texts[0]}", "loner", "", None]
    ids = rng.sample(range(-100, 5_000), len(texts) + 3)
    rare_language_rows = [(ids.pop(), lang, "t1w1") for lang in ("de", "de", None)]
    return [(id_, "en", text) for id_, text in zip(ids, texts)] + rare_language_rows


@pytest.fixture(scope="module")
def index(spark):
    return TfIdfIndex.build(
        corpus.tokenize_by_word(table(spark, generate_courses_by_topic(), COURSES))
    )


@pytest.fixture(scope="module")
def every_pair(index):
    """Return ``(seed_id, id, lang, cosine_sim, rank)`` for all same-language document pairs."""
    languages = dict(index.documents.collect())
    row_indices = {id_: i for i, id_ in enumerate(languages)}
    vectors = np.zeros((len(row_indices), NUM_BUCKETS))
    for row in index.weights.collect():
        vectors[row_indices[row.id], row.term] = row.weight
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    pairs = []
    for seed, scores in zip(row_indices, (vectors @ vectors.T).tolist()):
        lang = languages[seed]
        candidates = [
            id_ for id_ in row_indices if id_ != seed and languages[id_] == lang
        ]
        candidates.sort(key=lambda id_: (-round(scores[row_indices[id_]], 9), id_))
        pairs += [
            (seed, id_, lang, scores[row_indices[id_]], n)
            for n, id_ in enumerate(candidates, 1)
        ]
    return pairs


@pytest.fixture
def fruit_file(tmp_path):
    records = [
        json.dumps({"id": id_, "lang": lang, "desc": text})
        for id_, lang, text in SAMPLE_COURSES
    ]
    return write_files(tmp_path / "courses", {"courses.json": "\n".join(records)})


def test_tfidf_weights_match_mllib(spark):
    documents = corpus.tokenize_by_whitespace(table(spark, SAMPLE_COURSES, COURSES))
    counts = HashingTF(
        inputCol="tokens", outputCol="tf", numFeatures=NUM_BUCKETS
    ).transform(documents)
    weighted = IDF(inputCol="tf", outputCol="features").fit(counts).transform(counts)
    expected = [
        (row.id, row.lang, row.features.toArray().tolist())
        for row in weighted.collect()
    ]
    dense = tfidf.to_dense_vectors(
        TfIdfIndex.build(documents, per_language=False).weights
    )
    assert_same_rows(dense, expected)


def test_per_language_and_global_idf(spark, fruit_file):
    def collect_scores(ranked):
        return [
            (row.id, round(row.cosine_sim, 7))
            for row in ranked.orderBy("rank").collect()
        ]

    per_language_df = jobs.recommend_by_language(spark, fruit_file, [1, 1])
    assert collect_scores(per_language_df) == [(3, 0.1748242), (4, 0), (5, 0)]
    global_df = jobs.recommend_across_catalogue(spark, fruit_file, [1, 6], first_rank=1)
    assert collect_scores(global_df) == [(2, 1), (3, 0.0671415), (4, 0)]
    assert global_df.filter("rank = 1").first().description == "red apple"


def test_searches_reuse_saved_index(spark, fruit_file, tmp_path):
    index_path = str(tmp_path / "index")
    jobs.build_course_index(spark, fruit_file, index_path)
    neighbour_map = jobs.publish_neighbour_map(
        spark, index_path, str(tmp_path / "map"), [3, 6]
    )
    assert_same_rows(neighbour_map, [(3, [1, 2, 4, 5])])
    nearest = jobs.recommend_for_all(spark, index_path, str(tmp_path / "all"), top=1)
    assert_same_rows(
        nearest.select("seed_id", "id"), [(1, 2), (2, 1), (3, 1), (4, 1), (5, 1)]
    )


@pytest.mark.parametrize("inline_limit", [10, 1], ids=["in the plan", "joined"])
def test_stop_words(spark, inline_limit):
    courses = [
        (1, "en", "The red, red theory of the sky"),
        (2, "en", "sky"),
        (3, "en", None),
    ]
    documents = corpus.tokenize_by_word(table(spark, courses, COURSES))
    stop_words = table(spark, [("THE",), ("the",), ("of",), ("sky ",)], "word string")
    filtered_df = corpus.drop_stop_words(documents, stop_words, inline_limit).drop(
        "lang"
    )
    assert_same_rows(
        filtered_df, [(1, ["red", "red", "theory", "sky"]), (2, ["sky"]), (3, [])]
    )


def test_default_stop_words(spark):
    documents = corpus.tokenize_by_word(
        table(spark, [(1, "en", "This is about Spark")], COURSES)
    )
    filtered_df = corpus.drop_stop_words(
        documents, corpus.load_default_stop_words(spark)
    )
    assert filtered_df.first().tokens == ["spark"]


def test_approximate_query_is_exact_for_languages_with_few_documents(spark, odd_dir):
    expected_sql = f"SELECT * FROM ({ALL_NEIGHBOURS}) WHERE cosine_sim > 0"
    assert_matches_sql(similar_docs_approx(spark, odd_dir), expected_sql, odd_dir)


def test_approximate_query_reaches_90_percent_of_exact_similarity_sum(spark):
    approx_sum, exact_sum = (
        query(spark, get_dataset_dir("sf0.1")).groupBy().sum("cosine_sim").first()[0]
        for query in (similar_docs_approx, similar_docs_all)
    )
    assert 0.9 * exact_sum <= approx_sum < exact_sum


def test_recommendations_include_fields_from_revised_records(
    spark, fruit_file, tmp_path
):
    record = {
        "id": 4,
        "lang": "en",
        "desc": "Red  PEAR",
        "title": "Pears",
        "tags": ["fruit"],
    }
    revisions = write_files(tmp_path / "revisions", {"a.json": json.dumps(record)})
    fields = ("title", "tags:array<string>")
    result_df = jobs.recommend_full_records(
        spark, fruit_file, revisions, [3], None, fields, 1, 2
    )
    assert_same_rows(
        result_df.select("rank", "id", "description", "title", "tags"),
        [(1, 4, "red pear", "Pears", ["fruit"]), (2, 1, "red apple", None, None)],
    )


def generate_long_documents(spark, ids: range):
    """Return synthetic documents of 300 distinct words and their bucket and weight size in bytes."""
    rng = random.Random(ids.start)
    words = [f"w{i}" for i in range(5_000)]
    courses = [(id_, "en", " ".join(rng.sample(words, 300))) for id_ in ids]
    return corpus.tokenize_by_word(table(spark, courses, COURSES)), len(ids) * 300 * 12
