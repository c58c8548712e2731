"""Properties of the physical plans that the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from tastescope.jobs.courses import recommend_across_catalogue
from tastescope.operators import affinity, corpus, ratings, tfidf
from tastescope.operators.audience import Audience
from tastescope.operators.messages import valid_messages
from tastescope.operators.ranking import top_per_group
from tastescope.operators.weblog import (
    collect_daily_visits,
    extract_hits,
    count_user_domain_hits,
)
from tastescope.plans.weblog import audience_expansion, audience_flag
from tastescope.sources.tables import read_table
from tests.support import NO_BROADCAST_CONF, get_physical_plan, settings, write_files


@pytest.fixture
def read(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_histogram_report_reads_two_columns_in_one_scan(read):
    plan = get_physical_plan(
        ratings.build_histogram_report(read("ratings"), read("films"), 302)
    )
    assert plan.count("ReadSchema: struct<item_id:bigint,rating:int>") == 1
    assert "EqualTo(item_id,302)" in plan


def test_affinity_shuffles_only_counts_and_avoids_global_sort(read):
    counts = affinity.count_audience_hits(
        extract_hits(read("weblog")), Audience(read("audience"))
    )
    assert count_shuffles(get_physical_plan(counts)) == 1
    assert "ReadSchema: struct<line:string>" in get_physical_plan(counts)
    assert "TakeOrderedAndProject(limit=200" in get_physical_plan(
        affinity.rank_domains(counts)
    )


def test_log_lines_are_split_and_matched_once(read):
    for df in (
        count_user_domain_hits(extract_hits(read("weblog"))),
        collect_daily_visits(read("weblog")),
    ):
        assert (
            get_physical_plan(df).count("split(")
            == get_physical_plan(df).count("regexp_extract_all(")
            == 1
        )


def test_message_visits_are_parsed_once(read):
    plan = get_physical_plan(valid_messages(read("visit_messages")))
    assert plan.count("StructField(visits") == 1


@pytest.mark.parametrize("buckets", [tfidf.NUM_BUCKETS, None])
def test_terms_are_counted_without_a_shuffle(read, buckets):
    plan = get_physical_plan(
        tfidf.count_terms(corpus.tokenize_by_word(read("courses")), buckets)
    )
    assert count_shuffles(plan) == 0 and plan.count("regexp_extract_all(") == 1


def test_top_per_group_uses_salting_for_large_k(spark):
    df = spark.range(10_000, numPartitions=4).withColumn("group", F.col("id") % 2)
    top_k = top_per_group(df, ["group"], [F.desc("id")], 1_500)
    assert "salt" in get_physical_plan(top_k)
    assert sorted(row.id for row in top_k.collect()) == list(range(7_000, 10_000))


def test_daily_visits_are_sorted_per_hour_to_limit_bot_skew(read):
    assert count_shuffles(get_physical_plan(collect_daily_visits(read("weblog")))) == 2


def test_large_audiences_do_not_materialize_hits_or_force_hash_join(spark, odd_dir):
    with settings(spark, NO_BROADCAST_CONF):
        assert any(
            "weblog.parquet" in path
            for path in audience_flag(spark, odd_dir).inputFiles()
        )
        assert "ShuffledHashJoin" not in get_physical_plan(
            audience_expansion(spark, odd_dir)
        )


def test_recommendations_respect_broadcast_threshold(spark, tmp_path):
    courses_dir = write_files(
        tmp_path, {"a.json": '{"id": 1, "lang": "en", "desc": "text"}'}
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(
            recommend_across_catalogue(spark, courses_dir, [1])
        )
