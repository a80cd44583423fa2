"""DuckDB SQL equivalents of the queries in :mod:`newsloom.plans.updates`."""

from newsloom.plans.archive_sql import (
    ASSIGNED_CTES,
    CORPUS_CTES,
    LATEST_FEED_CTES,
    clean_text_sql,
    label_with_model_ctes,
    refitted,
    term_counts,
    to_utc_sql,
)
from newsloom.plans.stories_sql import STORY_THREADS, build_threads_sql

MERGE_ARTICLE_FEED = f"""
WITH {LATEST_FEED_CTES}
SELECT doc_id, title, content, publication, published_at, 'kept' AS origin, NULL::BIGINT AS feed_id
FROM articles ANTI JOIN deciding USING (doc_id)
UNION ALL
SELECT doc_id, title, content, publication, published_at,
       if(doc_id IN (SELECT doc_id FROM articles), 'updated', 'inserted'), feed_id
FROM deciding
WHERE NOT withdrawn
"""

UPSERT_ASSIGNMENTS = f"""
WITH {ASSIGNED_CTES}, {LATEST_FEED_CTES},
changed_corpus AS (
    SELECT doc_id, {clean_text_sql("content")} AS content
    FROM deciding
    WHERE NOT withdrawn AND content IS NOT NULL
),
{label_with_model_ctes("changed_")}
SELECT doc_id, topic_id, label, score, 'kept' AS origin, topic_id AS previous_topic_id
FROM assigned ANTI JOIN deciding USING (doc_id)
UNION ALL
SELECT doc_id, c.topic_id, c.label, c.score, if(a.label IS NULL, 'inserted', 'updated'), a.topic_id
FROM changed_assigned c LEFT JOIN assigned a USING (doc_id)
"""

_MERGED = f"""
merged_corpus AS (
    SELECT doc_id, {clean_text_sql("content")} AS content, published_at, origin
    FROM ({MERGE_ARTICLE_FEED})
    WHERE content IS NOT NULL
),
{term_counts("merged_counts", "merged_corpus")}"""

REFRESH_IDF_MODEL = f"""
WITH {ASSIGNED_CTES}, {_MERGED},
frequencies AS (
    SELECT DISTINCT term, n_docs AS n_before, df AS df_before, idf AS idf_before,
           (SELECT count(*) FROM merged_corpus) AS n_after,
           (SELECT count(*) FROM merged_counts c WHERE c.term = model.term) AS df_after
    FROM model
)
SELECT *, ln((n_after + 1) / (df_after + 1)) AS idf_after FROM frequencies
"""

RESTATE_TOPIC_TRENDS = f"""
WITH {ASSIGNED_CTES}, {_MERGED}, {refitted("merged_")},
ends AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) = 2 AS stays,
           doc_id IN (SELECT doc_id FROM article_feed) AS has_message
    FROM (
        SELECT doc_id, topic_id, published_at, -1 AS step FROM assigned
        UNION ALL
        SELECT doc_id, topic_id, published_at, 1 FROM merged_assigned
    )
)
SELECT topic_id, year({to_utc_sql("published_at")})::INT AS news_year,
       count(*) FILTER (step < 0) AS n_before,
       count(*) FILTER (step > 0 AND NOT stays) AS n_added,
       count(*) FILTER (step < 0 AND NOT stays) AS n_removed,
       sum(if(stays AND has_message, step, 0))::BIGINT AS net_revised,
       sum(if(stays AND NOT has_message, step, 0))::BIGINT AS net_refitted,
       count(*) FILTER (step > 0) AS n_after
FROM ends
GROUP BY ALL
"""

UPDATE_STORY_THREADS = f"""
SELECT updated.*, starting.thread_id AS previous_thread_id,
       count(DISTINCT starting.thread_id) OVER thread AS n_previous_threads
FROM (
    WITH RECURSIVE {CORPUS_CTES}, {_MERGED},
    merged_keywords AS (
        SELECT doc_id, term,
               (1 + ln(occurrences)) * ln((n_docs + 1) / (coalesce(df, 0) + 1)) AS weight
        FROM merged_counts LEFT JOIN vocabulary USING (term), corpus_size
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term) <= 5
    ),
    {build_threads_sql("merged_corpus", "merged_keywords")}
) updated LEFT JOIN ({STORY_THREADS}) starting USING (doc_id)
WINDOW thread AS (PARTITION BY updated.thread_id)
"""

BACKFILL_ASSIGNMENTS = f"""
WITH {ASSIGNED_CTES}
SELECT coalesce(strftime({to_utc_sql("articles.published_at")}, '%Y-%m'), 'unknown') AS news_month,
       count(*) AS n_articles,
       count(*) - count(articles.content) AS n_no_content,
       count(topic_id) AS n_labelled,
       count(articles.content) - count(topic_id) AS n_unlabelled,
       avg(score) FILTER (topic_id IS NOT NULL) AS mean_score
FROM articles LEFT JOIN assigned USING (doc_id)
GROUP BY news_month
"""
