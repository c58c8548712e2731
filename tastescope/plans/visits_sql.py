"""DuckDB SQL reference implementations of the visit and message queries."""

from tastescope.plans.fields_sql import affinity_order, heuristic_domain, strict_domain

_HOST_PATTERN = (
    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?"
    r"([A-Za-z0-9.-]+|\[[0-9A-Fa-f:.]+\])(?::[0-9]*)?[/?#]"
)

_VISIT_CTES = f"""
WITH flat AS (
    SELECT uid, gender_age, pos::INTEGER AS pos, visit.timestamp AS visit_ms, visit.url AS url,
           {strict_domain("visit.url")} AS domain
    FROM (SELECT *, unnest(visits) AS visit, unnest(range(len(visits))) AS pos
          FROM labelled_visits)),
examples AS (
    SELECT DISTINCT uid, gender_age FROM labelled_visits
    WHERE uid IS NOT NULL AND gender_age IS NOT NULL),
seen AS (
    SELECT uid, gender_age, domain FROM flat JOIN examples USING (uid, gender_age)
    WHERE domain IS NOT NULL),
vocabulary AS (
    SELECT domain, count(*) AS n_visits, count(DISTINCT (uid, gender_age)) AS n_examples,
           (row_number() OVER (ORDER BY count(*) DESC, domain) - 1)::INTEGER AS feature_index
    FROM seen GROUP BY domain QUALIFY feature_index < 262144)
"""

FLAT_VISITS = f"{_VISIT_CTES} SELECT * EXCLUDE (domain) FROM flat"

URL_HOSTS = f"""{_VISIT_CTES}
SELECT url, nullif(regexp_extract(url || '/', '{_HOST_PATTERN}', 1), '') AS host, count(*) AS n_visits
FROM flat WHERE url IS NOT NULL GROUP BY url
"""

DOMAIN_RULE_PAIRS = f"""{_VISIT_CTES}
SELECT *, strict_domain = heuristic_domain AS agree
FROM (SELECT coalesce(domain, '') AS strict_domain, {heuristic_domain("url")} AS heuristic_domain,
             count(*) AS n_visits
      FROM flat WHERE url IS NOT NULL GROUP BY ALL)
"""

DOMAIN_BAGS = f"""{_VISIT_CTES}
SELECT uid, gender_age,
       coalesce(list(domain ORDER BY domain) FILTER (domain IS NOT NULL), []) AS domains
FROM examples LEFT JOIN seen USING (uid, gender_age) GROUP BY ALL
"""

RANKING_PER_SEGMENT = f"""{_VISIT_CTES},
counts AS (
    SELECT gender_age, domain, count(*) AS a,
           (sum(count(*)) OVER (PARTITION BY domain))::BIGINT AS n,
           sum(count(*)) OVER (PARTITION BY gender_age) AS total
    FROM seen GROUP BY gender_age, domain)
SELECT gender_age,
       (row_number() OVER (PARTITION BY gender_age ORDER BY {affinity_order()}, domain))::INTEGER
           AS rank,
       domain, n, a, a * a / (n * total) AS metric
FROM counts QUALIFY rank <= 200
"""

VOCABULARY = f"{_VISIT_CTES} SELECT * FROM vocabulary"

COUNT_VECTORS = f"""{_VISIT_CTES}
SELECT uid, gender_age, domain, feature_index, count(*) AS n
FROM seen JOIN vocabulary USING (domain) GROUP BY ALL
"""

LABEL_INDEX = f"""{_VISIT_CTES}
SELECT gender_age,
       (row_number() OVER (ORDER BY count(*) DESC, gender_age) - 1)::INTEGER AS label_index,
       count(*) AS n_examples
FROM examples GROUP BY gender_age
"""

DECODED_MESSAGES = """
SELECT shard_id, msg_offset,
       CASE WHEN message IS NULL THEN 'malformed' WHEN uid IS NULL THEN 'no_uid' ELSE 'ok' END
           AS status,
       uid, from_json(message -> 'visits', '[{"timestamp": "BIGINT", "url": "VARCHAR"}]') AS visits
FROM (SELECT *, if(TRY(json_type(text)) = 'OBJECT', text, NULL) AS message,
             message ->> 'uid' AS uid
      FROM (SELECT *, TRY(decode(payload)) AS text FROM visit_messages))
"""

DAILY_COVERAGE = f"""{_VISIT_CTES},
messages AS (SELECT * FROM ({DECODED_MESSAGES}) WHERE status = 'ok'),
sent AS (
    SELECT shard_id, msg_offset, {strict_domain("visit.url")} AS domain
    FROM (SELECT *, unnest(visits) AS visit FROM messages)),
per_message AS (
    SELECT shard_id, msg_offset, count(domain) AS n, count(feature_index) AS known
    FROM messages LEFT JOIN sent USING (shard_id, msg_offset) LEFT JOIN vocabulary USING (domain)
    GROUP BY ALL)
SELECT epoch_ms(epoch_ms(arrived_at))::DATE AS arrival_day, count(*) AS n_messages,
       sum(n)::BIGINT AS n_visits, sum(n - known)::BIGINT AS n_unknown,
       count(*) FILTER (known = 0) AS n_blind
FROM per_message JOIN visit_messages USING (shard_id, msg_offset) GROUP BY ALL
"""
