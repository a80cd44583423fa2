"""DuckDB SQL for the queries in :mod:`newsloom.plans.assignment`."""

from newsloom.plans.archive_sql import (
    ASSIGNED_CTES,
    COMPAT_ASSIGNED_CTES,
    FINE_ASSIGNED_CTES,
    best_topic_cte,
)

ASSIGN_TOPICS = f"""
WITH {ASSIGNED_CTES}
SELECT doc_id, title, topic_id, label, score FROM assigned
"""

ASSIGN_TOPICS_COMPAT = f"""
WITH {ASSIGNED_CTES}, {COMPAT_ASSIGNED_CTES}
SELECT doc_id, title, topic_id, if(topic_id IS NULL, label, label || ',') AS label, score
FROM compat_assigned
"""

ASSIGN_TOPICS_BY_TITLE = f"""
WITH {ASSIGNED_CTES},
sources AS (
    SELECT doc_id, title,
           if(title IS NULL, doc_id, max(doc_id) OVER (PARTITION BY title)) AS source_doc_id
    FROM corpus
)
SELECT sources.*, topic_id, label, score
FROM sources JOIN assigned ON assigned.doc_id = source_doc_id
"""

ASSIGN_TOPICS_FINE = f"""
WITH {ASSIGNED_CTES}, {FINE_ASSIGNED_CTES}
SELECT doc_id, topic_id, label, score FROM fine_assigned
"""

ASSIGN_TOPICS_WEIGHTED = f"""
WITH {ASSIGNED_CTES},
doc_lengths AS (SELECT doc_id, sqrt(sum(weight * weight)) AS doc_length FROM tfidf GROUP BY ALL),
topic_lengths AS (
    SELECT topic_id, sqrt(sum(weight * weight)) AS topic_length FROM terms GROUP BY ALL
),
weighted_scores AS (
    SELECT doc_id, topic_id,
           sum(tfidf.weight * terms.weight) / nullif(doc_length * topic_length, 0) AS score
    FROM tfidf JOIN terms USING (term)
    JOIN doc_lengths USING (doc_id) JOIN topic_lengths USING (topic_id)
    GROUP BY doc_id, topic_id, doc_length, topic_length
),
{best_topic_cte("weighted", "weighted_scores")}
SELECT doc_id, topic_id, label, score FROM weighted
"""

TOP_TOPICS_PER_ARTICLE = f"""
WITH {ASSIGNED_CTES}
SELECT doc_id,
       row_number() OVER (
           PARTITION BY doc_id ORDER BY round(score, 9) DESC, topic_id
       )::INT AS place,
       topic_id, label, score
FROM scores JOIN topics USING (topic_id)
WHERE score > 0
QUALIFY place <= 3
"""

AMBIGUOUS_ARTICLES = f"""
WITH {ASSIGNED_CTES},
originals AS (
    SELECT min(topic_id) AS topic_id
    FROM (SELECT topic_id, list(term ORDER BY term) AS term_set FROM terms GROUP BY topic_id)
    GROUP BY term_set
)
SELECT doc_id, topic_id, score,
       lead(topic_id) OVER best_first AS rival_topic_id, lead(score) OVER best_first AS rival_score
FROM scores JOIN originals USING (topic_id)
WHERE score > 0
WINDOW best_first AS (PARTITION BY doc_id ORDER BY round(score, 9) DESC, topic_id)
QUALIFY row_number() OVER best_first = 1
    AND round(round(score, 9) - round(rival_score, 9), 9) <= 0.02
"""

ARTICLE_TOPIC_MATRIX = f"""
WITH {ASSIGNED_CTES}, {COMPAT_ASSIGNED_CTES}
SELECT scores.*, compat_scores.score AS compat_score
FROM scores JOIN compat_scores USING (doc_id, topic_id)
"""

EXPLAIN_ASSIGNMENTS = f"""
WITH {ASSIGNED_CTES},
parts AS (
    SELECT doc_id, topic_id, pos, term, coalesce(occurrences, 0) AS occurrences, idf,
           coalesce((1 + ln(occurrences)) * idf, 0) AS tfidf
    FROM assigned JOIN model USING (topic_id) LEFT JOIN counts USING (doc_id, term)
)
SELECT * EXCLUDE (idf),
       tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc_id)) AS article_unit,
       idf / sqrt(sum(idf * idf) OVER (PARTITION BY doc_id)) AS topic_unit
FROM parts
"""

TOPIC_TERM_COUNTS = f"""
WITH {ASSIGNED_CTES}
SELECT doc_id, term, occurrences, 1 + ln(occurrences) AS tf, (1 + ln(occurrences)) * idf AS tfidf
FROM counts JOIN vocabulary USING (term)
WHERE term IN (SELECT term FROM terms)
"""

FIT_IDF_MODEL = f"""
WITH {ASSIGNED_CTES}
SELECT topic_id, pos, term, n_docs, df, idf,
       coalesce(
           idf / nullif(sqrt(sum(idf * idf) OVER (PARTITION BY topic_id)), 0), 0
       ) AS unit_weight
FROM model
"""

ASSIGN_DENSE_VECTORS = """
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
units AS (
    SELECT vec_id, label, pos,
           coalesce(x / nullif(sqrt(sum(x * x) OVER (PARTITION BY vec_id)), 0), 0) AS x
    FROM (SELECT *, unnest(vector) AS x, generate_subscripts(vector, 1) AS pos FROM usable)
),
classes AS (
    SELECT label AS best_label, pos, avg(x) AS y FROM units WHERE label IS NOT NULL GROUP BY ALL
),
cosines AS (
    SELECT vec_id, best_label, sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0) AS score
    FROM units JOIN classes USING (pos)
    GROUP BY ALL
)
SELECT vec_id, best_label, coalesce(score, 0) AS score
FROM usable LEFT JOIN (
    SELECT * FROM cosines
    WHERE round(score, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, best_label) = 1
) USING (vec_id)
"""
