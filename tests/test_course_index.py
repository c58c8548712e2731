"""Incremental merges of course batches into the persisted index."""

import pytest

from tastescope.operators.corpus import tokenize_by_word
from tastescope.operators.course_index import CourseIndex
from tastescope.operators.tfidf import TfIdfIndex
from tastescope.sources.keyed_table import KeyedTable
from tastescope.sources.schemas import COURSES
from tests.support import assert_same_rows, table

INITIAL_COURSES = [
    (1, "en", "red apple"),
    (2, "en", "red pear pear"),
    (3, None, "plum"),
    (4, "de", "rot"),
]
FIRST_BATCH = [(2, "ru", "груша"), (3, "en", "red plum")]
SECOND_BATCH = [(4, None, "rot"), (5, "en", None)]


def test_interrupted_and_replayed_merges_match_full_rebuild(spark, tmp_path):
    def make_documents(rows):
        return tokenize_by_word(table(spark, rows, COURSES))

    def upsert_then_fail(*args):
        if original_upsert(*args):
            raise RuntimeError("stopped for the test")

    original_upsert = KeyedTable.upsert
    CourseIndex(spark, str(tmp_path)).upsert(make_documents(INITIAL_COURSES))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        CourseIndex(spark, str(tmp_path)).merge(make_documents(FIRST_BATCH))
    index = CourseIndex(spark, str(tmp_path))
    index.upsert(make_documents(SECOND_BATCH))
    idf_changes = index.merge(make_documents(FIRST_BATCH + SECOND_BATCH))
    assert idf_changes.filter("n_before != n_after OR df_before != df_after").isEmpty()
    rebuilt = TfIdfIndex.build(
        make_documents([INITIAL_COURSES[0], *FIRST_BATCH, *SECOND_BATCH])
    )
    assert_same_rows(index.current().weights, rebuilt.weights)
