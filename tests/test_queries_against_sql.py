"""All SQL-expressible queries compared with DuckDB on realistic, edge-case and empty tables."""

import pytest

from tastescope.plans import (
    courses,
    courses_sql,
    streams,
    streams_sql,
    visits,
    visits_sql,
    weblog,
    weblog_sql,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    get_dataset_dir,
    settings,
)

SQL_BY_QUERY = {
    courses.normalize_text: courses_sql.NORMALIZED_TEXT,
    courses.strip_punctuation: courses_sql.STRIPPED_TEXT,
    courses.tokenize_words: courses_sql.WORD_TOKENS,
    courses.tokenize_whitespace: courses_sql.WHITESPACE_TOKENS,
    courses.tokenize_by_language: courses_sql.LANGUAGE_TOKENS,
    courses.remove_stop_words: courses_sql.TOKENS_WITHOUT_STOP_WORDS,
    courses.hashed_tf: courses_sql.HASHED_COUNTS,
    courses.tfidf_weights: courses_sql.TFIDF_WEIGHTS,
    courses.dense_features: courses_sql.DENSE_VECTORS,
    courses.hash_bucket_collisions: courses_sql.BUCKET_COLLISIONS,
    courses.course_keywords: courses_sql.KEYWORDS,
    courses.requested_courses: courses_sql.REQUESTED_COURSES,
    courses.seed_language_corpus: courses_sql.ANCHOR_LANGUAGE_COURSES,
    courses.candidate_pairs: courses_sql.CANDIDATE_PAIRS,
    courses.cosine_scores: courses_sql.CANDIDATE_SCORES,
    courses.rank_band: courses_sql.REQUESTED_RANK_BAND,
    courses.neighbour_lists: courses_sql.NEIGHBOUR_LISTS,
    courses.standing_neighbour_map: courses_sql.DEFAULT_SEED_NEIGHBOUR_LISTS,
    courses.similar_docs_all: courses_sql.ALL_NEIGHBOURS,
    courses.similar_docs_for_new_courses: courses_sql.NEW_COURSE_NEIGHBOURS,
    courses.course_index_merge: courses_sql.IDF_CHANGES,
    courses.similar_docs_cleaned: courses_sql.CLEANED_RECOMMENDATIONS,
    courses.similar_docs_explained: courses_sql.EXPLAINED_RECOMMENDATIONS,
    courses.similarity_variant_overlap: courses_sql.VARIANT_OVERLAP,
    weblog.parse_weblog: weblog_sql.PARSED_LINES,
    weblog.log_domains: weblog_sql.HITS,
    weblog.weblog_reject_report: weblog_sql.LINE_OUTCOMES,
    weblog.decode_domains: weblog_sql.DECODED_DOMAINS,
    weblog.weblog_to_visits: weblog_sql.DAILY_VISITS,
    weblog.audience_flag: weblog_sql.FLAGGED_HITS,
    weblog.audience_coverage: weblog_sql.MEMBER_COVERAGE,
    weblog.domain_counts: weblog_sql.DOMAIN_COUNTS,
    weblog.domain_ranking: weblog_sql.READABLE_DOMAIN_RANKING,
    weblog.domain_affinity_weighted: weblog_sql.RANKING_WEIGHTED_BY_ID,
    weblog.domain_affinity_by_users: weblog_sql.RANKING_BY_USERS,
    weblog.domain_affinity_canonical: weblog_sql.RANKING_OF_MERGED_VARIANTS,
    weblog.domain_affinity_daily: weblog_sql.RANKING_PER_DAY,
    weblog.audience_lookalikes: weblog_sql.LOOKALIKE_SCORES,
    weblog.audience_expansion: weblog_sql.EXPANDED_AUDIENCE,
    weblog.audience_reach_curve: weblog_sql.REACH_CURVE,
    weblog.related_domains: weblog_sql.RELATED_DOMAINS,
    visits.explode_visits: visits_sql.FLAT_VISITS,
    visits.url_hosts: visits_sql.URL_HOSTS,
    visits.domain_rule_agreement: visits_sql.DOMAIN_RULE_PAIRS,
    visits.user_domain_bags: visits_sql.DOMAIN_BAGS,
    visits.segment_domain_affinity: visits_sql.RANKING_PER_SEGMENT,
    visits.domain_vocabulary: visits_sql.VOCABULARY,
    visits.domain_count_vectors: visits_sql.COUNT_VECTORS,
    visits.index_labels: visits_sql.LABEL_INDEX,
    visits.decode_visits_json: visits_sql.DECODED_MESSAGES,
    visits.vocabulary_coverage: visits_sql.DAILY_COVERAGE,
    streams.stream_decode: streams_sql.VALID_MESSAGES,
    streams.stream_user_history: streams_sql.URL_HISTORIES,
    streams.stream_visit_store: streams_sql.DISTINCT_VISITS,
    streams.stream_domain_hourly: streams_sql.HOURLY_DOMAIN_COUNTS,
}


@pytest.mark.parametrize("tables", ["realistic", "odd"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, odd_dir, query, tables):
    data_dir = odd_dir if tables == "odd" else get_dataset_dir("sf0.01")
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        courses.neighbour_lists,
        courses.similar_docs_all,
        courses.similar_docs_for_new_courses,
        courses.course_index_merge,
        weblog.audience_reach_curve,
        weblog.domain_ranking,
        weblog.domain_affinity_daily,
        weblog.audience_expansion,
        weblog.related_domains,
        visits.vocabulary_coverage,
        streams.stream_visit_store,
    ],
)
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)


@pytest.mark.parametrize(
    "query",
    [
        courses.similar_docs_all,
        courses.similar_docs_explained,
        weblog.audience_flag,
        weblog.audience_coverage,
        weblog.domain_affinity_daily,
        weblog.audience_lookalikes,
        weblog.related_domains,
    ],
)
def test_tables_too_large_to_broadcast(spark, odd_dir, query):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        courses.course_keywords,
        weblog.domain_affinity_weighted,
        visits.decode_visits_json,
    ],
)
def test_ansi_mode_disabled(spark, odd_dir, query):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
