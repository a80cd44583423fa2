"""DuckDB SQL equivalents of the queries in :mod:`newsloom.plans.stories`."""

from newsloom.plans.archive_sql import (
    ASSIGNED_CTES,
    CORPUS_CTES,
    clean_text_sql,
    term_counts,
)


def build_threads_sql(corpus: str, keywords: str) -> str:
    """Build the final CTEs and SELECT of a recursive query that groups ``corpus`` into threads."""
    return f"""
dated AS (
    SELECT doc_id, term, epoch_us(published_at) AS t FROM {keywords} JOIN {corpus} USING (doc_id)
),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM dated x JOIN dated y ON x.term = y.term AND abs(x.t - y.t) <= 72 * 3600000000
    GROUP BY ALL
    HAVING count(*) >= 3
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM {corpus}
    UNION
    SELECT b, other FROM reached JOIN links ON a = doc_id AND other < b
),
threads AS (SELECT doc_id, min(other) AS thread_id FROM reached GROUP BY doc_id)
SELECT doc_id, thread_id, count(*) OVER thread AS thread_size,
       min(published_at) OVER thread AS started_at
FROM threads JOIN {corpus} USING (doc_id)
WINDOW thread AS (PARTITION BY thread_id)
"""


STORY_THREADS = (
    f"WITH RECURSIVE {CORPUS_CTES}, {build_threads_sql('corpus', 'keywords')}"
)

STORY_SUMMARIES = f"""
WITH {ASSIGNED_CTES},
members AS (
    SELECT *, count(topic_id) OVER (PARTITION BY thread_id, topic_id) AS votes
    FROM ({STORY_THREADS}) JOIN assigned USING (doc_id)
    WHERE thread_size > 1
)
SELECT thread_id, count(*) AS n_articles,
       min(published_at) AS started_at, max(published_at) AS ended_at,
       first(doc_id ORDER BY published_at, doc_id) AS first_doc_id,
       first(title ORDER BY published_at, doc_id) AS first_title,
       first(publication ORDER BY published_at, doc_id) AS first_publication,
       first(topic_id ORDER BY votes DESC, topic_id) AS topic_id
FROM members
GROUP BY thread_id
"""

# Every pair that related_articles may return. The exact nearest neighbours have place <= 5.
SIMILAR_ARTICLE_PAIRS = f"""
WITH {CORPUS_CTES},
units AS (
    SELECT doc_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS unit
    FROM tfidf
    WHERE weight > 0
),
pairs AS (
    SELECT x.doc_id, y.doc_id AS other_id, sum(x.unit * y.unit) AS cosine
    FROM units x JOIN units y ON x.term = y.term AND x.doc_id <> y.doc_id
    GROUP BY ALL
)
SELECT doc_id,
       row_number() OVER (
           PARTITION BY doc_id ORDER BY round(cosine, 9) DESC, other_id
       )::INT AS place,
       other_id, cosine
FROM pairs
WHERE round(cosine, 9) >= 0.3
"""

SEARCH_ARCHIVE = f"""
WITH {CORPUS_CTES},
searches AS (SELECT DISTINCT news AS doc_id, {clean_text_sql("news")} AS content FROM labelled_news),
{term_counts("search_counts", "searches")},
asked AS (
    SELECT doc_id AS news, term,
           (1 + ln(c.occurrences)) * ln((n_docs + 1) / (coalesce(df, 0) + 1)) AS weight
    FROM search_counts c LEFT JOIN vocabulary USING (term), corpus_size
),
search_lengths AS (SELECT news, sqrt(sum(weight * weight)) AS length FROM asked GROUP BY news),
lengths AS (SELECT doc_id, sqrt(sum(weight * weight)) AS length FROM tfidf GROUP BY doc_id),
products AS (
    SELECT news, doc_id, sum(asked.weight * tfidf.weight) AS product
    FROM asked JOIN tfidf USING (term)
    GROUP BY ALL
),
pairs AS (
    SELECT news, doc_id, product / (x.length * y.length) AS cosine
    FROM products JOIN search_lengths x USING (news) JOIN lengths y USING (doc_id)
    WHERE product > 0
)
SELECT news,
       row_number() OVER (PARTITION BY news ORDER BY round(cosine, 9) DESC, doc_id)::INT AS place,
       doc_id, cosine
FROM pairs
WHERE round(cosine, 9) >= 0.2
QUALIFY place <= 5
"""
