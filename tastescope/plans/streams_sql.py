"""DuckDB SQL for the expected streaming results once all messages have been processed."""

from tastescope.plans.fields_sql import strict_domain
from tastescope.plans.visits_sql import DECODED_MESSAGES

_MESSAGE_CTES = f"""
WITH messages AS (
    SELECT shard_id, msg_offset, uid, coalesce(visits, []) AS visits
    FROM ({DECODED_MESSAGES}) WHERE status = 'ok'),
sent AS (
    SELECT uid, visit.timestamp AS visit_ms, visit.url AS url
    FROM (SELECT uid, unnest(visits) AS visit FROM messages))
"""

VALID_MESSAGES = f"""{_MESSAGE_CTES}
SELECT *, list_transform(visits, lambda visit: visit.url) AS urls FROM messages
"""

URL_HISTORIES = f"""{_MESSAGE_CTES}
SELECT uid, n_messages, coalesce(urls, []) AS urls
FROM (SELECT uid, count(*) AS n_messages FROM messages GROUP BY uid)
LEFT JOIN (SELECT uid, list(url ORDER BY url) AS urls FROM sent WHERE url IS NOT NULL GROUP BY uid)
USING (uid)
"""

DISTINCT_VISITS = f"""{_MESSAGE_CTES}
SELECT *, count(*) AS n_received FROM sent
WHERE visit_ms IS NOT NULL AND url IS NOT NULL GROUP BY ALL
"""

HOURLY_DOMAIN_COUNTS = f"""{_MESSAGE_CTES}
SELECT visit_ms // 3600000 * 3600000 AS hour_ms, {strict_domain("url")} AS domain,
       count(*) AS n_visits
FROM sent WHERE visit_ms >= 0 AND domain IS NOT NULL GROUP BY ALL
"""
