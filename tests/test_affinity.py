"""Test affinity ranking, related domains, audience expansion and sketches on synthetic logs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tastescope.jobs import weblog as jobs
from tastescope.operators import affinity, traffic
from tastescope.operators.audience import Audience
from tastescope.operators.covisits import find_related_domains
from tastescope.operators.expansion import expand_audience
from tastescope.operators.weblog import count_user_domain_hits
from tastescope.plans import weblog as plans
from tastescope.plans import weblog_sql
from tastescope.sources.files import read_histories
from tastescope.sources.schemas import AUDIENCE
from tastescope.sources.tables import read_table
from tests import support
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    normalize_and_sort_rows,
    table,
    write_files,
)

HITS_SCHEMA = "id bigint, domain string"
VISITORS_BY_DOMAIN = {
    "a.example": [1, 1, 3],
    "%D1%8F.example": [2],
    "c.example": [3, 4],
}


def make_log_text(visitors_by_domain: dict[str, list]) -> str:
    return "".join(
        f"{user}\t1709251200\thttp://{domain}/\n"
        for domain, users in visitors_by_domain.items()
        for user in users
    )


def make_audience(spark, user_ids) -> Audience:
    return Audience(table(spark, [([str(user_id) for user_id in user_ids],)], AUDIENCE))


def generate_skewed_hits() -> list[tuple[int, str]]:
    """Generate user hits, about a third on one hot domain, plus partially overlapping bot crawls."""
    rng = random.Random(2)
    domains = [f"d{i}.example" for i in range(150)]
    hits = [
        (
            user,
            (
                domains[0]
                if rng.random() < 1 / 3
                else rng.choice(domains[: rng.randrange(1, 90)])
            ),
        )
        for user in range(100, 220)
        for _ in range(rng.randrange(1, 8))
    ]
    hits += [(0, domain) for domain in domains]
    for bot_id in range(1, 16):
        hits += [
            (bot_id, domain) for domain in rng.sample(domains, rng.randrange(12, 60))
        ]
    return [*hits, (999, "alone.example")]


def generate_long_tailed_hits(
    n_users: int, n_domains: int, hits_per_user: int
) -> list[tuple[int, str]]:
    """Generate Zipf-distributed hits over a few hot domains and many rare ones."""
    rng = random.Random(4)
    weights = [1 / (rank + 1) for rank in range(n_domains)]
    sampled_ranks = rng.choices(range(n_domains), weights, k=n_users * hits_per_user)
    return [
        (1_000 + i // hits_per_user, f"d{rank}.example")
        for i, rank in enumerate(sampled_ranks)
    ]


@pytest.fixture
def log(tmp_path):
    return write_files(
        tmp_path / "log", {"a.log": make_log_text(VISITORS_BY_DOMAIN) + "# remark\n\n"}
    )


@pytest.fixture
def members(tmp_path):
    return write_files(
        tmp_path / "audience", {"a.json": '{"autousers": ["1", "02", "1"]}'}
    )


def test_ranking_from_files(spark, log, members, tmp_path):
    output_path = tmp_path / "domains.tsv"
    ranking_df = jobs.rank_domains(spark, log, members, str(output_path), top=2)
    assert_same_rows(ranking_df, [(1, "a.example", 4 / 9), (2, "я.example", 1 / 3)])
    assert output_path.read_text("utf-8") == f"a.example\t{4 / 9}\nя.example\t{1 / 3}\n"


@pytest.mark.parametrize(
    ("weight", "expected"),
    [
        ("id", [("a.example", 25 / 42), ("я.example", 2 / 7), ("c.example", None)]),
        ("-id", [("я.example", -2 / 7), ("a.example", -25 / 42), ("c.example", None)]),
        (
            "id / 10",
            [("c.example", 7 / 40), ("a.example", 25 / 420), ("я.example", 2 / 70)],
        ),
        ("0", [("я.example", None), ("a.example", None), ("c.example", None)]),
        (
            str(2**63 - 1),
            [("я.example", None), ("a.example", None), ("c.example", None)],
        ),
    ],
)
def test_weighted_ranking(spark, log, tmp_path, weight, expected):
    ranking_df = jobs.rank_domains_weighted(
        spark, log, str(tmp_path / "domains.tsv"), weight
    )
    assert_same_rows(ranking_df, [(rank, *row) for rank, row in enumerate(expected, 1)])


def test_ranking_ties_are_unaffected_by_floating_point_error(spark):
    a = 1_234_567_891_234_567
    n = 9_000_000_000_000_001
    rows = [(f"d{scale}", a * scale, n * scale**2) for scale in range(1, 10)]
    ranking_df = affinity.rank_domains(
        table(spark, rows, "domain string, a bigint, n bigint")
    )
    assert_same_rows(
        ranking_df.select("rank", "domain"), [(n, f"d{n}") for n in range(1, 10)]
    )


def test_incremental_log_merge_matches_single_run_counts(spark, log, members, tmp_path):
    second_batch = {
        "a.log": make_log_text(VISITORS_BY_DOMAIN),
        "b.log": make_log_text({"c.example": [1, "-"]}),
    }
    for batch_dir in (log, write_files(tmp_path / "later", second_batch)):
        merged_df = jobs.merge_log_files(
            spark, batch_dir, members, str(tmp_path / "store")
        )
    expected = [
        ("a.example", 3, 2, 1 / 3),
        ("%D1%8F.example", 1, 1, 1 / 4),
        ("c.example", 4, 1, 1 / 16),
    ]
    assert_same_rows(merged_df, expected)


def assert_related_domains_match_brute_force(spark, hits, domains_per_slice):
    visitors_by_domain = defaultdict(set)
    for user, domain in hits:
        visitors_by_domain[domain].add(user)
    expected = []
    for domain, users in visitors_by_domain.items():
        ranked = sorted(
            (
                -Fraction(len(users & other_users) ** 2, len(users) * len(other_users)),
                other,
                len(users & other_users),
            )
            for other, other_users in visitors_by_domain.items()
            if other != domain and users & other_users
        )
        expected += [
            (domain, rank, other, n_shared, float(-negated_score))
            for rank, (negated_score, other, n_shared) in enumerate(ranked[:3], 1)
        ]
    counts_df = count_user_domain_hits(table(spark, hits, HITS_SCHEMA))
    assert_same_rows(find_related_domains(counts_df, 3, domains_per_slice), expected)


@pytest.mark.parametrize(
    "domains_per_slice", [1_000, 100, 5], ids=["no robot", "one", "many"]
)
def test_related_domains(spark, domains_per_slice):
    assert_related_domains_match_brute_force(
        spark, generate_skewed_hits(), domains_per_slice
    )


def test_related_domains_when_bots_exceed_one_bitmask_word(spark):
    rng = random.Random(3)
    crawls = [
        (-bot_id, n) for bot_id in range(1, 71) for n in rng.sample(range(200), 150)
    ]
    hits = [(bot_id, f"{prefix}{n}.example") for bot_id, n in crawls for prefix in "de"]
    assert_related_domains_match_brute_force(spark, hits + generate_skewed_hits(), 16)


@pytest.mark.parametrize(
    ("domains_per_slice", "values"),
    [(1_000, {}), (8, {}), (8, support.NO_BROADCAST_CONF)],
    ids=["whole users", "slices and robots", "no broadcast"],
)
def test_related_domains_with_long_tailed_traffic(spark, domains_per_slice, values):
    hits = generate_long_tailed_hits(500, 600, 20) + generate_skewed_hits()
    with support.settings(spark, values):
        assert_related_domains_match_brute_force(spark, hits, domains_per_slice)


@pytest.mark.parametrize("n_others", [0, 10_000], ids=["hot", "rare"])
def test_related_domains_with_nulls_and_duplicates(spark, n_others):
    edge_case_hits = [
        (1, "a"),
        (1, "a"),
        (1, ""),
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "c"),
        (None, None),
    ]
    other_hits = [(10 + user, "alone") for user in range(n_others)]
    related_df = find_related_domains(
        table(spark, edge_case_hits + other_hits, HITS_SCHEMA)
    )
    assert_same_rows(related_df, [("", 1, "a", 2, 4 / 6), ("a", 1, "", 2, 4 / 6)])


def test_related_domains_with_empty_input(spark):
    assert_same_rows(find_related_domains(table(spark, [], HITS_SCHEMA)), [])


def test_expansion_with_sliced_users_and_domains(spark):
    hits = generate_skewed_hits()
    seed_users = range(100, 130)
    scores = {user: float(user in seed_users) for user, _ in hits}
    for _ in range(6):
        scores_by_domain, scores_by_user = defaultdict(list), defaultdict(list)
        for user, domain in hits:
            scores_by_domain[domain].append(scores[user])
        for user, domain in hits:
            scores_by_user[user].append(fmean(scores_by_domain[domain]))
        scores = {
            user: 1.0 if user in seed_users else fmean(scores_by_user[user])
            for user in scores
        }
    counts_df = count_user_domain_hits(
        table(spark, [*hits, (None, "d0.example")], HITS_SCHEMA)
    )
    expanded_df = expand_audience(
        counts_df, make_audience(spark, seed_users), sweeps=6, edges_per_slice=10
    )
    assert_same_rows(
        expanded_df, [(user, int(user in seed_users), scores[user]) for user in scores]
    )


def test_reach_is_exact_at_low_cardinality(spark, odd_dir):
    assert_matches_sql(
        plans.domain_reach_approx(spark, odd_dir), weblog_sql.EXACT_REACH, odd_dir
    )


def test_reach_is_within_tolerance_at_high_cardinality(spark):
    domain = F.concat(F.length(F.col("id").cast("string")), F.lit("-digits.example"))
    hits_df = (
        spark.range(300_000).union(spark.range(50_000)).withColumn("domain", domain)
    )
    audience = Audience(
        spark.range(0, 300_000, 4).selectExpr("array(string(id)) AS autousers")
    )
    exact_df = hits_df.groupBy("domain").agg(
        F.count("*"),
        F.count_distinct("id"),
        F.count_distinct(F.expr("if(id % 4 = 0, id, NULL)")),
    )
    estimates = normalize_and_sort_rows(
        traffic.estimate_domain_reach(hits_df, audience)
    )
    for actual, expected in zip(
        estimates, normalize_and_sort_rows(exact_df), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.03
        )


def test_finds_heavy_hitters_when_tail_exceeds_sketch_capacity(spark):
    total = 600_000
    hit_counts = {"hot": 200_000, "edge": 600, "near": 290}
    permuted_id = F.col("id") * 7_919 % total
    domain, start = permuted_id.cast("string"), 0
    for name, count in hit_counts.items():
        domain = F.when(permuted_id.between(start, start + count - 1), name).otherwise(
            domain
        )
        start += count
    rows = traffic.find_heavy_hitter_domains(
        spark.range(total).select(domain.alias("domain"))
    ).collect()
    assert {(row.domain, row.total) for row in rows} == {
        ("hot", total),
        ("edge", total),
    }
    assert all(
        abs(row.n_hits - hit_counts[row.domain]) <= total / 4_000 for row in rows
    )


def test_empty_input_has_no_heavy_hitters(spark, empty_dir):
    assert plans.top_domains_approx(spark, empty_dir).isEmpty()


def test_rejected_lines_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    report_df = plans.weblog_reject_report(spark, odd_dir, str(tmp_path)).filter(
        "outcome != 'kept'"
    )
    quarantine_df = spark.read.parquet(str(tmp_path))
    valid_df = plans.log_domains(spark, odd_dir)
    rejected_df = read_table(spark, odd_dir, "weblog").join(
        valid_df, "line_id", "left_anti"
    )
    assert_same_rows(quarantine_df.drop("outcome"), rejected_df)
    counts = Counter((row.file_name, row.outcome) for row in quarantine_df.collect())
    assert counts == {
        (row.file_name, row.outcome): row.n_lines for row in report_df.collect()
    }


def test_daily_visits_are_written_as_histories(spark, odd_dir, tmp_path):
    visits_df = plans.weblog_to_visits(spark, odd_dir, str(tmp_path))
    partition_df = read_histories(spark, str(tmp_path / "visit_day=2024-03-01")).select(
        "uid", "visits"
    )
    assert not partition_df.isEmpty()
    assert_same_rows(
        partition_df, visits_df.filter("visit_day = '2024-03-01'").drop("visit_day")
    )
