"""DuckDB reference SQL for the course queries, using brute-force pairwise comparison."""

from tastescope.plans.fields_sql import NOT_WHITESPACE

_STRIPPED_DESCRIPTION = (
    r"regexp_replace(description, '[^A-Za-z0-9_\x09-\x0D\x20а-яА-ЯёЁ]', '', 'g')"
)
_STOP_WORDS = "(SELECT coalesce(list(lower(word)), []) AS stop FROM stop_words)"
_REQUESTED_SEED_FILTER = "id IN (SELECT course_id FROM course_requests)"
_DEFAULT_SEED_FILTER = "id IN (23126, 21617, 16627, 11556, 16704, 13702)"

_UINT32_MODULUS = 2**32


def _tokens(pattern: str, text_expr: str = "description") -> str:
    return f"regexp_extract_all(lower(coalesce({text_expr}, '')), '{pattern}')"


def _rotate_left(value: str, bits: int) -> str:
    return f"((({value}) << {bits}) % {_UINT32_MODULUS} + (({value}) >> {32 - bits}))"


def _xor_shift(value: str, bits: int) -> str:
    return f"xor({value}, {value} >> {bits})"


# Hash each token to a bucket: MurmurHash3 x86 32-bit of its UTF-8 bytes, seed 42, modulo 10,000.
_BUCKET_CTES = f"""
bytes AS (
    SELECT token, strlen(token)::UBIGINT AS size, hex(encode(token)) || '00000000' AS digits
    FROM (SELECT DISTINCT token FROM occurrences)),
blocks AS (
    SELECT token, size, list_transform(
        list_transform(regexp_extract_all(digits, '.{{8}}'),
                       lambda d: ('0x' || d[7:8] || d[5:6] || d[3:4] || d[1:2])::UBIGINT),
        lambda k: {_rotate_left(f"k * 3432918353 % {_UINT32_MODULUS}", 15)} * 461845907 % {_UINT32_MODULUS}) AS mixed
    FROM bytes),
buckets AS (
    SELECT token,
           list_reduce(list_prepend(42::UBIGINT, mixed[:-2]),
                       lambda h, k: ({_rotate_left("xor(h, k)", 13)} * 5 + 3864292196) % {_UINT32_MODULUS}) AS h0,
           xor(xor(h0, mixed[-1]), size) AS h1,
           {_xor_shift("h1", 16)} * 2246822507 % {_UINT32_MODULUS} AS h2,
           {_xor_shift("h2", 13)} * 3266489909 % {_UINT32_MODULUS} AS h3,
           {_xor_shift("h3", 16)}::BIGINT AS h4,
           ((if(h4 >= {_UINT32_MODULUS // 2}, h4 - {_UINT32_MODULUS}, h4) % 10000 + 10000) % 10000)::INTEGER AS bucket
    FROM blocks)
"""


def build_tfidf_ctes(
    documents_sql: str, term_col: str = "bucket", scope: str = "lang"
) -> str:
    """Build the CTEs that compute TF-IDF for the documents, ending in ``weights``."""
    return f"""
WITH documents AS (SELECT *, {scope} AS scope FROM ({documents_sql})),
occurrences AS (SELECT id, lang, scope, unnest(tokens) AS token FROM documents),
{_BUCKET_CTES},
counts AS (
    SELECT id, lang, scope, {term_col} AS term, count(*) AS tf
    FROM occurrences JOIN buckets USING (token) GROUP BY ALL),
weights AS (
    SELECT id, lang, term, tf, count(*) OVER (PARTITION BY scope, term) AS df,
           tf * ln((n + 1) / (df + 1)) AS weight
    FROM counts JOIN (SELECT scope, count(*) AS n FROM documents GROUP BY scope) USING (scope))
"""


def build_ranking_ctes(tfidf_ctes: str, seed_filter: str) -> str:
    """Extend ``tfidf_ctes`` with CTEs that rank each seed's candidates, ending in ``ranked``."""
    return f"""{tfidf_ctes},
seeds AS (SELECT id AS seed_id, lang FROM documents WHERE {seed_filter}),
units AS (
    SELECT id, lang, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS unit
    FROM weights WHERE weight > 0),
seed_units AS MATERIALIZED (SELECT * FROM units WHERE {seed_filter}),
dots AS (
    SELECT x.id AS seed_id, y.id, sum(x.unit * y.unit) AS dot
    FROM seed_units x JOIN units y USING (lang, term) GROUP BY ALL),
ranked AS (
    SELECT seed_id, id, lang, coalesce(dot, 0) AS cosine_sim,
           (row_number() OVER (PARTITION BY seed_id
                               ORDER BY round(cosine_sim, 9) DESC, id))::INTEGER AS rank
    FROM seeds JOIN documents USING (lang) LEFT JOIN dots USING (seed_id, id) WHERE id <> seed_id)
"""


WORD_TOKENS = f"SELECT id, lang, {_tokens('[a-z0-9_]+|[а-яё]+')} AS tokens FROM courses"

WHITESPACE_TOKENS = f"""
SELECT id, lang, {_tokens(NOT_WHITESPACE + "+")} AS tokens FROM courses WHERE len(tokens) > 0
"""

LANGUAGE_TOKENS = f"""
SELECT id, lang, if(lang = 'ru', {_tokens("[а-яё]+")}, {_tokens("[a-z0-9_]+")}) AS tokens
FROM courses
"""

CLEANED_TOKENS = f"""
SELECT id, lang, list_filter({_tokens(NOT_WHITESPACE + "+", _STRIPPED_DESCRIPTION)},
                             lambda token: NOT list_contains(stop, token)) AS tokens
FROM courses, {_STOP_WORDS}
"""

PER_LANGUAGE_TFIDF_CTES = build_tfidf_ctes(WORD_TOKENS)
GLOBAL_TFIDF_CTES = build_tfidf_ctes(WHITESPACE_TOKENS, scope="'all'")

NORMALIZED_TEXT = f"""
SELECT id, lang, array_to_string(tokens, ' ') AS description, tokens FROM ({WHITESPACE_TOKENS})
"""

STRIPPED_TEXT = f"SELECT id, {_STRIPPED_DESCRIPTION} AS stripped FROM courses"

TOKENS_WITHOUT_STOP_WORDS = f"""
SELECT id, kept AS tokens, len(words) - len(kept) AS n_removed
FROM (SELECT id, tokens AS words,
             list_filter(tokens, lambda token: NOT list_contains(stop, token)) AS kept
      FROM ({LANGUAGE_TOKENS}), {_STOP_WORDS})
"""

HASHED_COUNTS = f"{PER_LANGUAGE_TFIDF_CTES} SELECT id, term AS bucket, tf FROM counts"

TFIDF_WEIGHTS = f"{PER_LANGUAGE_TFIDF_CTES} SELECT id, lang, term AS bucket, tf, df, weight FROM weights"

DENSE_VECTORS = f"""{GLOBAL_TFIDF_CTES}
SELECT id, d.lang, list(coalesce(weight, 0) ORDER BY term) AS features
FROM (SELECT id, lang, unnest(range(10000)) AS term FROM documents WHERE {_REQUESTED_SEED_FILTER}) d
LEFT JOIN weights USING (id, term) GROUP BY ALL
"""

BUCKET_COLLISIONS = f"""{PER_LANGUAGE_TFIDF_CTES}
SELECT lang, bucket, count(*) AS n_terms, sum(n)::BIGINT AS n_tokens,
       first(token ORDER BY n DESC, token) AS top_term, max(n) AS top_count
FROM (SELECT lang, token, count(*) AS n FROM occurrences WHERE lang IS NOT NULL GROUP BY ALL)
JOIN buckets USING (token) GROUP BY ALL
"""

KEYWORDS = f"""{build_tfidf_ctes(WORD_TOKENS, "token")}
SELECT id, lang,
       (row_number() OVER (PARTITION BY id ORDER BY round(weight, 9) DESC, term))::INTEGER AS rank,
       term, weight
FROM weights WHERE weight > 0 QUALIFY rank <= 10
"""

REQUESTED_COURSES = f"SELECT * FROM courses WHERE {_REQUESTED_SEED_FILTER}"

ANCHOR_LANGUAGE_COURSES = f"""
SELECT *, {_DEFAULT_SEED_FILTER} AS is_seed FROM courses
WHERE lang = (SELECT lang FROM courses WHERE id = 13702)
"""

CANDIDATE_PAIRS = f"""
SELECT s.id AS seed_id, c.id, lang FROM ({REQUESTED_COURSES}) s JOIN courses c USING (lang)
WHERE c.id <> s.id
"""

CANDIDATE_SCORES = f"{build_ranking_ctes(PER_LANGUAGE_TFIDF_CTES, _REQUESTED_SEED_FILTER)} SELECT * EXCLUDE (rank) FROM ranked"

REQUESTED_RANK_BAND = f"""{build_ranking_ctes(PER_LANGUAGE_TFIDF_CTES, _REQUESTED_SEED_FILTER)}
SELECT * FROM ranked WHERE rank BETWEEN 2 AND 11
"""

NEIGHBOUR_LISTS = f"""{build_ranking_ctes(PER_LANGUAGE_TFIDF_CTES, _REQUESTED_SEED_FILTER)}
SELECT seed_id, list(id ORDER BY rank) AS neighbour_ids FROM ranked WHERE rank <= 10 GROUP BY ALL
"""

DEFAULT_SEED_RECOMMENDATIONS = f"""{build_ranking_ctes(PER_LANGUAGE_TFIDF_CTES, _DEFAULT_SEED_FILTER)}
SELECT * FROM ranked WHERE rank BETWEEN 2 AND 11
"""

DEFAULT_SEED_NEIGHBOUR_LISTS = f"""
SELECT seed_id, list(id ORDER BY rank) AS neighbour_ids FROM ({DEFAULT_SEED_RECOMMENDATIONS})
GROUP BY ALL
"""

ALL_NEIGHBOURS = f"{build_ranking_ctes(PER_LANGUAGE_TFIDF_CTES, 'true')} SELECT * FROM ranked WHERE rank <= 10"

CLEANED_RECOMMENDATIONS = f"""{build_ranking_ctes(build_tfidf_ctes(CLEANED_TOKENS, "token"), _REQUESTED_SEED_FILTER)}
SELECT * FROM ranked WHERE rank <= 10
"""

EXPLAINED_RECOMMENDATIONS = f"""{build_ranking_ctes(build_tfidf_ctes(WORD_TOKENS, "token"), _REQUESTED_SEED_FILTER)}
SELECT seed_id, id, cosine_sim, rank,
       (SELECT coalesce(list(term ORDER BY round(x.weight * y.weight, 9) DESC, term)[:3], [])
        FROM weights x JOIN weights y USING (term)
        WHERE x.id = r.seed_id AND y.id = r.id AND x.weight > 0) AS terms
FROM ranked r WHERE rank <= 10
"""

VARIANT_OVERLAP = f"""
SELECT seed_id, lang, coalesce(len(neighbour_ids), 0)::INTEGER AS n_by_lang,
       coalesce(len(wide_ids), 0)::INTEGER AS n_global,
       coalesce(len(list_intersect(neighbour_ids, wide_ids)), 0)::INTEGER AS n_shared
FROM (SELECT id AS seed_id, lang FROM ({REQUESTED_COURSES}) WHERE lang IS NOT NULL)
LEFT JOIN ({NEIGHBOUR_LISTS}) USING (seed_id)
LEFT JOIN ({build_ranking_ctes(GLOBAL_TFIDF_CTES, _REQUESTED_SEED_FILTER)}
           SELECT seed_id, list(id) AS wide_ids FROM ranked WHERE rank <= 10 GROUP BY ALL)
USING (seed_id)
"""

UPSERTED_COURSES = """(
SELECT * FROM new_courses UNION ALL BY NAME SELECT * FROM courses ANTI JOIN new_courses USING (id))
"""


def _bucket_counts(courses_table: str) -> str:
    """Build a subquery of hashed word counts ``(id, lang, term, tf, df)`` for ``courses_table``."""
    documents_sql = WORD_TOKENS.replace("FROM courses", f"FROM {courses_table}")
    return f"({build_tfidf_ctes(documents_sql)} SELECT id, lang, term, tf, df FROM weights)"


IDF_CHANGES = f"""
WITH earlier AS (SELECT DISTINCT lang, term, df FROM {_bucket_counts("courses")}),
later AS (SELECT DISTINCT lang, term, df FROM {_bucket_counts(UPSERTED_COURSES)})
SELECT lang, term AS bucket, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after,
       coalesce(earlier.df, 0) AS df_before, coalesce(later.df, 0) AS df_after,
       ln((n_before + 1) / (df_before + 1)) AS idf_before,
       ln((n_after + 1) / (df_after + 1)) AS idf_after
FROM earlier FULL JOIN later USING (lang, term)
LEFT JOIN (SELECT lang, count(*) AS n FROM courses GROUP BY lang) b USING (lang)
LEFT JOIN (SELECT lang, count(*) AS n FROM {UPSERTED_COURSES} GROUP BY lang) a USING (lang)
"""

NEW_COURSE_NEIGHBOURS = f"""{PER_LANGUAGE_TFIDF_CTES},
seed_weights AS (
    SELECT s.id, lang, term, s.tf * ln((n + 1) / (coalesce(known.df, 0) + 1)) AS weight
    FROM {_bucket_counts("new_courses")} s
    JOIN (SELECT lang, count(*) AS n FROM courses GROUP BY lang) sizes USING (lang)
    LEFT JOIN (SELECT DISTINCT lang, term, df FROM weights) known USING (lang, term)),
units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY is_seed, id)) AS unit
    FROM (SELECT true AS is_seed, * FROM seed_weights
          UNION ALL SELECT false, id, lang, term, weight FROM weights) WHERE weight > 0),
dots AS (
    SELECT x.id AS seed_id, y.id, sum(x.unit * y.unit) AS dot
    FROM units x JOIN units y USING (lang, term) WHERE x.is_seed AND NOT y.is_seed GROUP BY ALL)
SELECT seed_id, id, lang, coalesce(dot, 0) AS cosine_sim,
       (row_number() OVER (PARTITION BY seed_id
                           ORDER BY round(cosine_sim, 9) DESC, id))::INTEGER AS rank
FROM (SELECT id AS seed_id, lang FROM new_courses) JOIN documents USING (lang)
LEFT JOIN dots USING (seed_id, id) WHERE id <> seed_id QUALIFY rank <= 10
"""
