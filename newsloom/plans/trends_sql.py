"""DuckDB SQL equivalents of the queries in :mod:`newsloom.plans.trends`."""

from newsloom.plans.archive_sql import (
    ASSIGNED_CTES,
    TOPIC_MEMBERSHIP_CTE,
    COMPAT_ASSIGNED_CTES,
    catalog,
    to_utc_sql,
)

TOPIC_TRENDS = f"""
WITH {catalog()}, {TOPIC_MEMBERSHIP_CTE}
SELECT topic_id, topics.label, count(topic) AS total, years.y AS news_year,
       count(*) FILTER (belonging.news_year = years.y::VARCHAR) AS n,
       (n + topic_index + 6)::DOUBLE AS y
FROM topics LEFT JOIN belonging USING (topic_id), (VALUES (2016), (2017)) years(y)
GROUP BY topic_id, topics.label, topic_index, years.y
"""

LEGACY_TREND_CHART = f"""
WITH {ASSIGNED_CTES}, {COMPAT_ASSIGNED_CTES},
labelled_news AS (
    SELECT title AS news, year({to_utc_sql("published_at")})::VARCHAR AS news_year,
           if(title IS NULL, label, arg_max(label, doc_id) OVER (PARTITION BY title)) AS topic
    FROM compat_assigned
)
FROM ({TOPIC_TRENDS})
"""

TOPIC_TOTALS = f"""
WITH {catalog()}, {TOPIC_MEMBERSHIP_CTE},
totals AS (
    SELECT topic_id, topics.label,
           count(*) FILTER (news_year = '2016') AS n_2016,
           count(*) FILTER (news_year = '2017') AS n_2017,
           count(topic) - n_2016 - n_2017 AS n_other,
           count(topic) AS total
    FROM topics LEFT JOIN belonging USING (topic_id)
    GROUP BY topic_id, topics.label
)
SELECT *, total / nullif((SELECT count(*) FROM labelled_news), 0) AS share,
       (n_2017 - n_2016) / nullif(n_2016, 0) AS growth,
       row_number() OVER (ORDER BY total DESC, topic_id)::INT AS place
FROM totals
"""

HEADLINES_OF_TOPIC_YEAR = f"""
WITH {catalog()}, {TOPIC_MEMBERSHIP_CTE}
SELECT topic_id, label, news
FROM belonging
WHERE news_year = '2017' AND topic_id = (
    SELECT topic_id FROM belonging GROUP BY topic_id ORDER BY count(*) DESC, topic_id LIMIT 1
)
"""

CORPUS_TOPIC_TRENDS = f"""
WITH {ASSIGNED_CTES},
dated AS (SELECT topic_id AS winner, year({to_utc_sql("published_at")})::INT AS news_year FROM assigned),
cells AS (
    SELECT topic_id, label, news_year,
           count(*) FILTER (winner IS NOT DISTINCT FROM topic_id) AS n, count(*) AS n_year
    FROM (SELECT topic_id, label FROM topics UNION ALL SELECT NULL, 'none'), dated
    GROUP BY topic_id, label, news_year
)
SELECT topic_id, label, news_year, n,
       sum(n) OVER (PARTITION BY topic_id)::BIGINT AS total, n / n_year AS share
FROM cells
"""

TOP_ARTICLES_PER_TOPIC = f"""
WITH {ASSIGNED_CTES}
SELECT topic_id, year({to_utc_sql("published_at")})::INT AS news_year,
       row_number() OVER (
           PARTITION BY topic_id, news_year ORDER BY round(score, 9) DESC, doc_id
       )::INT AS place,
       doc_id, title, score
FROM assigned
WHERE topic_id IS NOT NULL AND published_at IS NOT NULL
QUALIFY place <= 20
"""

TOPIC_MONTHLY_SHARE = f"""
WITH {ASSIGNED_CTES},
dated AS (
    SELECT doc_id, topic_id AS winner,
           date_trunc('month', {to_utc_sql("published_at")})::DATE AS month_start
    FROM assigned
    WHERE published_at IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated
),
cells AS (
    SELECT topic_id, month_start, count(*) FILTER (winner = topic_id) AS n, count(doc_id) AS n_month
    FROM months LEFT JOIN dated USING (month_start), topics
    GROUP BY topic_id, month_start
)
SELECT *, n / nullif(n_month, 0) AS share,
       sum(n) OVER recent / nullif(sum(n_month) OVER recent, 0) AS share_3m
FROM cells
WINDOW recent AS (PARTITION BY topic_id ORDER BY month_start ROWS 2 PRECEDING)
"""

TOPIC_BURSTS = f"""
WITH {ASSIGNED_CTES},
dated AS (
    SELECT doc_id, topic_id, score, {to_utc_sql("published_at")}::DATE AS news_day
    FROM assigned
    WHERE topic_id IS NOT NULL AND published_at IS NOT NULL
),
daily AS (
    SELECT topic_id, news_day, count(*) AS n,
           (
               SELECT count(*) FROM dated earlier
               WHERE earlier.topic_id = d.topic_id
                 AND d.news_day - earlier.news_day BETWEEN 1 AND 28
           ) AS n_before,
           first(doc_id ORDER BY round(score, 9) DESC, doc_id) AS lead_doc_id
    FROM dated d
    GROUP BY topic_id, news_day
)
SELECT * FROM daily
WHERE n >= 3 AND 28 * n >= 3 * n_before AND news_day - (SELECT min(news_day) FROM dated) >= 28
"""

PUBLICATION_TOPIC_MIX = f"""
WITH {ASSIGNED_CTES},
cells AS (
    SELECT publication, topic_id, count(*) AS n, avg(score) AS mean_score
    FROM assigned
    WHERE topic_id IS NOT NULL
    GROUP BY ALL
)
SELECT publication, topic_id, n, n / sum(n) OVER (PARTITION BY publication) AS share,
       share / (sum(n) OVER (PARTITION BY topic_id) / sum(n) OVER ()) AS lift, mean_score
FROM cells
"""

TOPIC_COOCCURRENCE = f"""
WITH {ASSIGNED_CTES},
covered AS (
    SELECT doc_id, topic_id, count(*) OVER (PARTITION BY topic_id) AS n
    FROM scores
    WHERE round(score, 9) >= 0.5
)
SELECT a.topic_id AS topic_a, b.topic_id AS topic_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * n_docs / (a.n * b.n) AS lift
FROM covered a JOIN covered b ON a.doc_id = b.doc_id AND a.topic_id < b.topic_id, corpus_size
GROUP BY a.topic_id, b.topic_id, a.n, b.n, n_docs
"""

# The exact values that approx_topic_vocabulary estimates.
EXACT_TOPIC_VOCABULARY = f"""
WITH {ASSIGNED_CTES}
SELECT topic_id, time_span, count(DISTINCT doc_id) AS n_articles,
       sum(occurrences)::BIGINT AS n_tokens, count(DISTINCT term) AS n_terms
FROM (
    SELECT doc_id, topic_id,
           unnest([coalesce(strftime({to_utc_sql("published_at")}, '%Y'), 'unknown'), 'all']) AS time_span
    FROM assigned
    WHERE topic_id IS NOT NULL
) JOIN counts USING (doc_id)
GROUP BY ALL
"""
