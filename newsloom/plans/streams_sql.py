"""DuckDB SQL equivalents of the queries in :mod:`newsloom.plans.streams`."""

from newsloom.plans.archive_sql import (
    ASSIGNED_CTES,
    CORPUS_CTES,
    clean_text_sql,
    label_with_model_ctes,
    to_utc_sql,
)
from newsloom.plans.baskets_sql import BUILD_BASKETS
from newsloom.plans.trends_sql import TOPIC_TRENDS
from newsloom.plans.updates_sql import UPSERT_ASSIGNMENTS

_MESSAGES = f"""{ASSIGNED_CTES},
message_corpus AS (
    SELECT DISTINCT feed_id AS doc_id, doc_id AS article_id, {clean_text_sql("title")} AS title,
           {clean_text_sql("content")} AS content, changed_at,
           epoch_us(received_at) - epoch_us(changed_at) > 86400000000 AS late
    FROM article_feed
    WHERE NOT withdrawn AND content IS NOT NULL
),
{label_with_model_ctes("message_")}"""

STREAM_ASSIGN_TOPICS = f"""
WITH {_MESSAGES}
SELECT doc_id AS feed_id, article_id AS doc_id, title, topic_id, label, score
FROM message_assigned
"""

STREAM_DAILY_TOPIC_COUNTS = f"""
WITH {_MESSAGES}
SELECT {to_utc_sql("changed_at")}::DATE AS news_day, topic_id,
       count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late
FROM message_assigned
GROUP BY ALL
"""

STREAM_TOPIC_BURSTS = f"""
WITH daily AS (
    SELECT topic_id, news_day, n_on_time + n_late AS n FROM ({STREAM_DAILY_TOPIC_COUNTS})
)
SELECT d.*, coalesce(sum(b.n), 0)::BIGINT AS n_before
FROM daily d LEFT JOIN daily b
  ON b.topic_id = d.topic_id AND d.news_day - b.news_day BETWEEN 1 AND 7
WHERE d.topic_id IS NOT NULL AND d.n >= 3
  AND d.news_day - (SELECT min({to_utc_sql("changed_at")}::DATE) FROM article_feed) >= 7
GROUP BY ALL
HAVING 7 * d.n >= 2 * n_before
"""

STREAM_LIVE_TOPIC_TOTALS = f"""
WITH {ASSIGNED_CTES}, live AS ({UPSERT_ASSIGNMENTS})
SELECT topic_id,
       (SELECT count(*) FROM assigned WHERE topic_id IS NOT DISTINCT FROM t.topic_id) AS n_start,
       (SELECT count(*) FROM live WHERE topic_id IS NOT DISTINCT FROM t.topic_id) AS n_now
FROM (SELECT topic_id FROM topics UNION ALL SELECT NULL) t
"""

STREAM_TOPIC_TRENDS = (
    f"SELECT topic_id, label, news_year, n, total FROM ({TOPIC_TRENDS})"
)

STREAM_DOCUMENT_FREQUENCY = f"""
WITH {CORPUS_CTES}
SELECT term, n_docs, df, idf, min(published_at) AS first_seen
FROM vocabulary JOIN counts USING (term) JOIN corpus USING (doc_id), corpus_size
GROUP BY ALL
"""

STREAM_BASKETS = BUILD_BASKETS
