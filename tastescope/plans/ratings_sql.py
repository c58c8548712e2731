"""DuckDB SQL reference implementations of the rating queries."""

from tastescope.plans.fields_sql import NOT_WHITESPACE, parse_integer

PARSED_FILM_LINES = rf"""
SELECT line_id, {parse_integer("f[1]")} AS item_id, f[2] AS item_title, f[3] AS release_date
FROM (SELECT line_id,
             list_transform(regexp_extract_all(line || '|', '("[^"]*"|[^|]*)\|', 1),
                            lambda x: nullif(if(x LIKE '"%"', x[2:-2], x), '')) AS f
      FROM film_lines WHERE regexp_matches(line, '{NOT_WHITESPACE}'))
"""

HISTOGRAM_REPORT = """
SELECT (SELECT coalesce(list(n ORDER BY rating NULLS FIRST), [])
        FROM (SELECT item_id, rating, count(rating) AS n FROM ratings GROUP BY ALL)
        JOIN films USING (item_id) WHERE item_id = 302) AS hist_film,
       (SELECT coalesce(list(n ORDER BY rating NULLS FIRST), [])
        FROM (SELECT rating, count(rating) AS n FROM ratings GROUP BY ALL)) AS hist_all
"""

FIVE_STAR_REPORT = """
WITH counts AS (
    SELECT star, count(rating) AS n_all, count(rating) FILTER (item_id = 302) AS n_film
    FROM range(1, 6) stars(star) LEFT JOIN ratings ON rating = star GROUP BY star)
SELECT (SELECT coalesce(list(n_film ORDER BY star), [])
        FROM counts JOIN films ON item_id = 302) AS hist_film,
       (SELECT list(n_all ORDER BY star) FROM counts) AS hist_all
"""

RATING_TIMES = """
SELECT *, CASE WHEN unix_epoch_time BETWEEN -62135596800 AND 253402300799
               THEN strftime(make_timestamp(unix_epoch_time * 1000000), '%Y-%m-%d %H:%M:%S')
          END AS rated_at
FROM ratings
"""

COUNTS_PER_RATING = "SELECT rating, count(rating) AS n FROM ratings GROUP BY rating"

COUNTS_PER_FILM = """
SELECT item_id, rating, n, item_title, release_date
FROM (SELECT item_id, rating, count(rating) AS n FROM ratings GROUP BY ALL)
JOIN films USING (item_id)
"""

FILM_PROFILES = """
WITH starred AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5),
overall AS (
    SELECT star, count(rating) / (SELECT count(*) FROM starred) AS share
    FROM range(1, 6) stars(star) LEFT JOIN starred ON rating = star GROUP BY star),
cells AS (
    SELECT f.item_id, star, share, count(rating) AS c,
           sum(count(rating)) OVER (PARTITION BY f.item_id) AS n
    FROM (SELECT DISTINCT item_id FROM films WHERE item_id IS NOT NULL) f
    JOIN overall ON true
    LEFT JOIN starred r ON r.item_id = f.item_id AND rating = star
    GROUP BY f.item_id, star, share)
SELECT item_id, list(c ORDER BY star) AS hist, n::BIGINT AS n,
       sum(abs(c / nullif(n, 0) - share)) / 2 AS distance
FROM cells GROUP BY item_id, n
"""

COUNTS_PER_MONTH = f"""
SELECT rated_at[:7] AS rating_month, rating, count(*) AS n_all,
       count(*) FILTER (item_id = 302) AS n_film
FROM ({RATING_TIMES}) WHERE rating IS NOT NULL GROUP BY ALL
"""

COUNTS_PER_RELEASE_YEAR = """
SELECT release_year, rating, count(*) AS n, count(DISTINCT item_id) AS n_films
FROM ratings
LEFT JOIN (SELECT item_id,
                  min(TRY_CAST(regexp_extract(release_date, '[0-9]{4}') AS INTEGER)) AS release_year
           FROM films GROUP BY item_id) USING (item_id)
WHERE rating IS NOT NULL GROUP BY ALL
"""

CATALOGUE_PROBLEMS = """
SELECT *, if(n_listed = 0, 'missing', 'repeated') AS problem
FROM (SELECT *, (SELECT count(*) FROM films f WHERE f.item_id = r.item_id) AS n_listed
      FROM (SELECT item_id, count(*) AS n_ratings FROM ratings GROUP BY item_id) r)
WHERE n_listed <> 1
"""

MERGED_CATALOGUE = f"""
SELECT item_id, item_title, release_date,
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN item_id IN (SELECT item_id FROM films) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (({PARSED_FILM_LINES}) UNION ALL BY NAME SELECT * FROM films)
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id
                           ORDER BY line_id DESC NULLS LAST, item_title, release_date) = 1
"""

NEAREST_FILMS = """
WITH means AS (
    SELECT user_id, item_id, avg(rating) AS mean FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL),
vectors AS (SELECT *, sqrt(sum(mean * mean) OVER (PARTITION BY item_id)) AS norm FROM means),
pairs AS (
    SELECT x.item_id, y.item_id AS similar_id, count(*) AS n_shared,
           sum(x.mean * y.mean) / any_value(x.norm * y.norm) AS cosine_sim
    FROM vectors x JOIN vectors y USING (user_id) WHERE x.item_id <> y.item_id GROUP BY ALL)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id
                           ORDER BY round(cosine_sim, 9) DESC, similar_id))::INTEGER AS rank,
       similar_id, n_shared, cosine_sim
FROM pairs QUALIFY rank <= 10
"""
