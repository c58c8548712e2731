"""Test nearest-neighbour search with binary quantization against exact search."""

import numpy as np
import pytest

from tastescope.llm import nearest_neighbours, queries
from tastescope.llm.documents import read_corpus_table
from tests.support import get_dataset_dir

SCHEMA = "vec_id long, embedding array<double>, score string, code string"


def make_vectors(spark, pairs):
    return spark.createDataFrame([(*pair, "extra", None) for pair in pairs], SCHEMA)


def recall(rows, ids, matrix, query_ids):
    """Validate scores and ranks, then return recall@10 against exact search."""
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(ids, np.linalg.norm(matrix - matrix[ids.index(query_id)], axis=1))
        )
        del distances[query_id]
        actual = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in actual] == list(range(1, 11))
        assert actual == sorted(actual, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in actual] == pytest.approx(
            [distances[r.vec_id] for r in actual]
        )
        expected_ids = sorted(
            distances, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        hits += len(set(expected_ids) & {row.vec_id for row in actual})
    return hits / (10 * len(query_ids))


def test_query_meets_recall_target(spark):
    vectors = read_corpus_table(spark, get_dataset_dir("sf0.1"), "embeddings").collect()
    ids = [row.vec_id for row in vectors]
    matrix = np.array([row.embedding for row in vectors])
    rows = queries.embedding_neighbours(spark, get_dataset_dir("sf0.1")).collect()
    assert recall(rows, ids, matrix, [id_ for id_ in ids if id_ % 100 == 0]) >= 0.97


def test_recall_with_small_blocks_and_many_duplicates_far_from_origin(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((900, 100)) * rng.uniform(0.5, 3, (900, 1)) + 50
    matrix[::3] = matrix[0]
    df = make_vectors(spark, enumerate(matrix.tolist()))
    index = nearest_neighbours.build_index(df)
    rows = nearest_neighbours.search(
        index, df.filter("vec_id % 4 = 0"), block_components=10_000
    )
    assert recall(rows.collect(), list(range(900)), matrix, range(0, 900, 4)) >= 0.97


@pytest.mark.parametrize("size", [1e30, 1e200])
def test_extreme_outlier_does_not_degrade_quantization_or_recall(spark, size):
    matrix = np.random.default_rng(0).standard_normal((2_000, 64))
    df = make_vectors(spark, [*enumerate(matrix.tolist()), (-1, [size] * 64)])
    index = nearest_neighbours.build_index(df)
    rows = nearest_neighbours.search(index, df.filter("vec_id % 100 = 0")).collect()
    assert recall(rows, list(range(2_000)), matrix, range(0, 2_000, 100)) >= 0.97
    assert index.table.select("code").distinct().count() == 2_001


def test_error_bounds_hold_and_prune_most_candidates():
    space = nearest_neighbours.VectorSpace(5_000, np.zeros(128), seed=1)
    directions, _ = space.directions(
        np.random.default_rng(0).standard_normal((5_000, 128))
    )
    codes = np.packbits(directions > 0, axis=1).view(np.uint64)
    alignments = np.abs(directions).sum(axis=1) / np.sqrt(128)
    estimates, errors = nearest_neighbours.estimate_cosines(
        codes, alignments, directions[0]
    )
    cosines = directions @ directions[0]
    upper = estimates + nearest_neighbours.CONFIDENCE * errors
    assert abs((estimates - cosines).mean()) < 0.005
    assert (cosines <= upper).mean() > 0.985
    assert (upper >= np.sort(cosines)[-11]).mean() < 0.3


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = make_vectors(
        spark,
        [
            *enumerate(invalid, 10),
            (None, [1.0, 1.0]),
            (1, [1.0, 1.0]),
            (3, [4.0, 5.0]),
            (3, [4.0, 5.0]),
            (2, [4.0, 5.0]),
            (7, [1.0, 2.0, 3.0]),
        ],
    )
    rows = nearest_neighbours.search(nearest_neighbours.build_index(df), df).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, 5.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, 5.0),
    ]


def test_empty_table(spark):
    df = make_vectors(spark, [])
    assert (
        nearest_neighbours.search(nearest_neighbours.build_index(df), df).collect()
        == []
    )
