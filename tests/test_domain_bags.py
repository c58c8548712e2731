"""Domain counts and domain bags built from synthetic visit histories."""

import pytest

from tastescope.operators.visits import EXAMPLE_KEYS, count_domains, build_domain_bags
from tastescope.sources.schemas import HISTORIES
from tastescope.sources.tables import read_table
from tests.odd_tables import make_visits
from tests.support import assert_same_rows, get_physical_plan, table

A = "http://auto.example/"
B = "http://bike.example/"


def test_bags_shuffle_domain_lists_once(spark, odd_dir):
    plan = get_physical_plan(
        build_domain_bags(read_table(spark, odd_dir, "labelled_visits"))
    )
    assert plan.count("Exchange") == 1
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "regexp_extract_all(" not in post_shuffle and "explode(" not in pre_shuffle


@pytest.mark.parametrize(("rule", "rejected"), [("strict", []), ("heuristic", [""])])
def test_bags_handle_null_empty_and_duplicate_rows(spark, rule, rejected):
    rows = [
        ("twice", "F", make_visits(B, A, B)),
        ("twice", "F", make_visits(B, A, B)),
        ("twice", "F", None),
        ("twice", "M", make_visits(A, None)),
        ("twice", None, make_visits(A)),
        ("empty", "F", []),
        ("null", "F", None),
        ("", "", [None, *make_visits("")]),
        (None, "F", make_visits(A)),
    ]
    expected = [
        ("twice", "F", ["auto.example"] * 2 + ["bike.example"] * 4),
        ("twice", "M", [*rejected, "auto.example"]),
        ("empty", "F", []),
        ("null", "F", []),
        ("", "", rejected * 2),
    ]
    assert_same_rows(build_domain_bags(table(spark, rows, HISTORIES), rule), expected)


@pytest.mark.parametrize("rule", ["strict", "heuristic"])
def test_counts_are_independent_of_partitioning(spark, odd_dir, rule):
    histories = read_table(spark, odd_dir, "labelled_visits")
    repartitioned_counts = count_domains(
        histories, *EXAMPLE_KEYS, rule=rule, partitions=3
    )
    assert_same_rows(
        repartitioned_counts, count_domains(histories, *EXAMPLE_KEYS, rule=rule)
    )
