"""DuckDB SQL reference implementations of the web log queries."""

from tastescope.plans.fields_sql import (
    WHITESPACE,
    affinity_order,
    parse_integer,
    percent_decode,
    strict_domain,
)

AFFINITY_METRIC = "coalesce(a::DOUBLE * a / nullif(n::DOUBLE * total, 0), 0)"

WEBLOG_CTES = rf"""
WITH parsed AS (
    SELECT line_id, file_name, {parse_integer("f[1]")} AS id, f[2] AS ts, f[3] AS url,
           {strict_domain("f[3]")} AS domain,
           CASE WHEN regexp_full_match(f[2], '[0-9]{{1,10}}(\.[0-9]+)?')
                THEN (split_part(f[2], '.', 1) || rpad(split_part(f[2], '.', 2), 3, '0'))::BIGINT
           END AS millis
    FROM (SELECT *, regexp_split_to_array(line, '{WHITESPACE}+') AS f FROM weblog)),
members AS (
    SELECT DISTINCT {parse_integer("trim(entry, ' ')")} AS id, 1 AS autouser
    FROM (SELECT unnest(autousers) AS entry FROM audience) WHERE id IS NOT NULL),
hits AS (
    SELECT line_id, id, millis, domain, coalesce(autouser, 0) AS autouser
    FROM parsed LEFT JOIN members USING (id) WHERE domain IS NOT NULL),
counts AS (
    SELECT domain, count(*) AS n, sum(autouser)::BIGINT AS a,
           (sum(sum(autouser)) OVER ())::BIGINT AS total
    FROM hits GROUP BY domain),
visitors AS (SELECT DISTINCT id, autouser, domain FROM hits WHERE id IS NOT NULL)
"""

PARSED_LINES = f"{WEBLOG_CTES} SELECT line_id, id, ts, url FROM parsed"

HITS = f"{WEBLOG_CTES} SELECT line_id, id, domain FROM hits"

FLAGGED_HITS = f"{WEBLOG_CTES} SELECT line_id, id, domain, autouser FROM hits"

LINE_OUTCOMES = f"""{WEBLOG_CTES}
SELECT file_name,
       CASE WHEN coalesce(url, '') = '' THEN 'no_url' WHEN url NOT LIKE 'http%' THEN 'not_http'
            WHEN domain IS NULL THEN 'no_domain' ELSE 'kept' END AS outcome,
       count(*) AS n_lines, count(*) - count(id) AS n_anonymous
FROM parsed GROUP BY ALL
"""

DECODED_DOMAINS = f"""{WEBLOG_CTES}
SELECT domain, {percent_decode("domain")} AS decoded, n AS n_hits FROM counts
"""

DAILY_VISITS = f"""{WEBLOG_CTES}
SELECT id::VARCHAR AS uid, epoch_ms(millis)::DATE AS visit_day,
       list({{'timestamp': millis, 'url': url}} ORDER BY millis, url) AS visits
FROM parsed WHERE id IS NOT NULL AND millis IS NOT NULL AND url <> '' GROUP BY ALL
"""

MEMBER_COVERAGE = f"""{WEBLOG_CTES}
SELECT id, count(domain) AS n_hits, count(DISTINCT domain) AS n_domains
FROM members LEFT JOIN hits USING (id) GROUP BY id
"""

DOMAIN_COUNTS = f"{WEBLOG_CTES} SELECT * FROM counts"

DOMAIN_RANKING = f"""{WEBLOG_CTES}
SELECT (row_number() OVER (ORDER BY {affinity_order()}, domain))::INTEGER AS rank, domain,
       {AFFINITY_METRIC} AS metric
FROM counts QUALIFY rank <= 200
"""

READABLE_DOMAIN_RANKING = f"""
SELECT rank, {percent_decode("domain")} AS domain, metric FROM ({DOMAIN_RANKING})
"""

RANKING_WEIGHTED_BY_ID = f"""{WEBLOG_CTES},
weighted AS (
    SELECT domain, count(*) AS n, sum(id) AS a, sum(sum(id)) OVER () AS total
    FROM hits GROUP BY domain),
scored AS (SELECT domain, a::DOUBLE * a / nullif(n::DOUBLE * total, 0) AS value FROM weighted),
ranked AS (
    SELECT domain, if(abs(value) < 1, value, NULL) AS metric,
           (row_number() OVER (ORDER BY metric DESC NULLS LAST, domain))::INTEGER AS rank
    FROM scored)
SELECT rank, {percent_decode("domain")} AS domain, metric FROM ranked WHERE rank <= 200
"""

RANKING_BY_USERS = f"""{WEBLOG_CTES},
people AS (
    SELECT domain, count(*) AS n, sum(autouser)::BIGINT AS a,
           (SELECT count(DISTINCT id) FROM visitors WHERE autouser = 1) AS total
    FROM visitors GROUP BY domain)
SELECT (row_number() OVER (ORDER BY {affinity_order()}, domain))::INTEGER AS rank, domain,
       n AS n_users, a AS n_members, {AFFINITY_METRIC} AS metric
FROM people QUALIFY rank <= 200
"""

RANKING_OF_MERGED_VARIANTS = f"""{WEBLOG_CTES},
merged AS (
    SELECT lower({percent_decode("domain")}) AS domain, sum(n)::BIGINT AS n, sum(a)::BIGINT AS a,
           total
    FROM counts GROUP BY 1, total)
SELECT (row_number() OVER (ORDER BY {affinity_order()}, domain))::INTEGER AS rank, domain, n, a,
       {AFFINITY_METRIC} AS metric
FROM merged QUALIFY rank <= 200
"""

RANKING_PER_DAY = f"""{WEBLOG_CTES},
dated AS (SELECT *, epoch_ms(millis)::DATE AS hit_day FROM hits WHERE millis IS NOT NULL),
daily AS (
    SELECT hit_day, domain, count(*) AS n, sum(autouser) AS a,
           sum(sum(autouser)) OVER (PARTITION BY hit_day) AS total
    FROM dated GROUP BY hit_day, domain)
SELECT hit_day,
       (row_number() OVER (PARTITION BY hit_day ORDER BY {affinity_order()}, domain))::INTEGER
           AS rank,
       domain, {AFFINITY_METRIC} AS metric
FROM daily QUALIFY rank <= 200
"""

LOOKALIKE_SCORES = f"""{WEBLOG_CTES}
SELECT id, count(*) AS n_hits, avg({AFFINITY_METRIC}) AS score
FROM hits JOIN counts USING (domain) WHERE id IS NOT NULL AND autouser = 0 GROUP BY id
"""

_ITERATION_TEMPLATE = """,
domains_{after} AS (
    SELECT domain, avg(score) AS score FROM hits JOIN users_{before} USING (id) GROUP BY domain),
users_{after} AS (
    SELECT id, autouser, if(autouser = 1, 1, avg(score)) AS score
    FROM hits JOIN domains_{after} USING (domain) WHERE id IS NOT NULL GROUP BY id, autouser)
"""

EXPANDED_AUDIENCE = f"""{WEBLOG_CTES},
users_0 AS (SELECT DISTINCT id, autouser, autouser::DOUBLE AS score FROM visitors)
{"".join(_ITERATION_TEMPLATE.format(before=i, after=i + 1) for i in range(10))}
SELECT * FROM users_10
"""

RELATED_DOMAINS = f"""{WEBLOG_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY domain) AS n FROM visitors),
pairs AS (
    SELECT x.domain, y.domain AS related, x.n AS own, y.n, count(*) AS n_shared
    FROM sized x JOIN sized y ON x.id = y.id AND x.domain <> y.domain GROUP BY ALL)
SELECT domain,
       (row_number() OVER (PARTITION BY domain
                           ORDER BY {affinity_order("n_shared")}, related))::INTEGER AS rank,
       related, n_shared, n_shared * n_shared / (own * n) AS metric
FROM pairs QUALIFY rank <= 10
"""

EXACT_REACH = f"""{WEBLOG_CTES}
SELECT domain, count(*) AS n_hits, count(DISTINCT id) AS n_users,
       count(DISTINCT id) FILTER (autouser = 1) AS n_members
FROM hits GROUP BY domain
"""

REACH_CURVE = f"""{WEBLOG_CTES},
ranking AS (SELECT rank, domain FROM ({DOMAIN_RANKING})),
reached AS (
    SELECT r.rank, r.domain, count(DISTINCT id) AS n_users,
           count(DISTINCT id) FILTER (autouser = 1) AS n_members
    FROM ranking r JOIN ranking better ON better.rank <= r.rank
    LEFT JOIN visitors v ON v.domain = better.domain GROUP BY ALL)
SELECT *, if(n_members = 0, 0, n_members / n_users) AS member_share,
       if(n_members = 0, 0,
          n_members / (SELECT count(DISTINCT id) FROM hits WHERE autouser = 1)) AS audience_share
FROM reached
"""
