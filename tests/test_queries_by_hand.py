"""Reports on small synthetic datasets, checked against manually computed results."""

from math import log, sqrt

import pytest

from tastescope.plans import courses, visits, weblog
from tests import odd_tables
from tests.odd_tables import (
    make_line_rows,
    make_message_rows,
    make_payload,
    write_tables,
)

MARCH_1 = 1_709_251_200
SECONDS_PER_DAY = 86_400
HITS = [
    (1, MARCH_1, "a.test"),
    (1, MARCH_1, "a.test"),
    (3, MARCH_1, "a.test"),
    (2, MARCH_1 + SECONDS_PER_DAY, "A.test"),
    (3, MARCH_1 + SECONDS_PER_DAY, "b.test"),
    ("-", "-", "b.test"),
]
A, B, C = (f"http://{name}.test/" for name in "abc")

ROWS_BY_TABLE = {
    "ratings": [
        (1, 302, 5, MARCH_1 - 1),
        (1, 302, 3, MARCH_1),
        (2, 302, 3, MARCH_1),
        (1, 9, 3, None),
        (2, 9, None, 0),
    ],
    "films": [
        (302, "Twice", "07-Mar-1996"),
        (302, "Twice", "1994"),
        (5, "Unrated", None),
    ],
    "courses": [
        (1, "en", "red red apple"),
        (2, "en", "red apple, pie"),
        (3, "en", None),
    ],
    "course_requests": [(1,), (1,)],
    "weblog": make_line_rows(
        [f"{id_} {time} http://{domain}/" for id_, time, domain in HITS]
    ),
    "audience": [(["1", "2", "2", "8"],)],
    "labelled_visits": [
        ("u", "F", odd_tables.make_visits(A, A, B)),
        ("v", "M", odd_tables.make_visits(B, "no address")),
        ("w", None, odd_tables.make_visits(C)),
    ],
    "visit_messages": make_message_rows(
        [make_payload("u", A, C, C), make_payload("v", C), make_payload("w"), b"{"]
    ),
}

# Smoothed IDF over three courses: a common term occurs in two of them and a rare term in one.
COMMON, RARE = log(4 / 3), log(4 / 2)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("by-hand"), ROWS_BY_TABLE)


def test_hash_collisions_when_terms_exceed_bucket_count(spark, tmp_path):
    text = " ".join(f"w{index}" for index in range(10_001)) + " w7 w7"
    folder = write_tables(spark, tmp_path, {"courses": [(1, "en", text)]})
    rows = courses.hash_bucket_collisions(spark, folder).collect()
    assert (sum(row.n_terms for row in rows), sum(row.n_tokens for row in rows)) == (
        10_001,
        10_003,
    )
    assert all((row.top_count == row.n_tokens) == (row.n_terms == 1) for row in rows)
    assert [(row.top_term, row.top_count) for row in rows if row.top_count > 1] == [
        ("w7", 3)
    ]
