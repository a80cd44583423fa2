"""DuckDB SQL equivalents of the queries in :mod:`newsloom.plans.text`."""

from newsloom.plans.archive_sql import CORPUS_CTES, clean_text_sql, to_utc_sql

CLEAN_CORPUS = f"""
SELECT doc_id, {clean_text_sql("title")} AS title, {clean_text_sql("content")} AS content,
       len(regexp_extract_all(concat(title, ' ', content), 'Äö|Äî|Äú|Ä√©|Äù')) AS n_removed
FROM articles
WHERE content IS NOT NULL
"""

TOKENIZE_CORPUS = f"""
WITH {CORPUS_CTES},
split AS (
    SELECT doc_id, regexp_extract_all(lower(content), '[a-z0-9_]+') AS words,
           list_filter(words, lambda word: NOT list_contains(stop_list, word)) AS kept
    FROM corpus, (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)
)
SELECT doc_id, coalesce(array_to_string(kept, ' '), '') AS tokens,
       len(words) AS n_words, len(kept) AS n_tokens
FROM split
"""

CORPUS_VOCABULARY = f"""
WITH {CORPUS_CTES}
SELECT term, row_number() OVER (ORDER BY total_occurrences DESC, term) - 1 AS term_index,
       total_occurrences AS occurrences, df, idf
FROM vocabulary
"""

ARTICLE_KEYWORDS = f"""
WITH {CORPUS_CTES}
SELECT * FROM keywords
"""

RISING_TERMS = f"""
WITH {CORPUS_CTES},
dated AS (SELECT doc_id, year({to_utc_sql("published_at")}) AS y FROM corpus),
sizes AS (SELECT count(*) FILTER (y = 2016) AS a, count(*) FILTER (y = 2017) AS b FROM dated),
ratios AS (
    SELECT term, df_2016, df_2017, ((df_2017 + 1) * (a + 1)) / ((df_2016 + 1) * (b + 1)) AS ratio
    FROM (
        SELECT term, count(*) FILTER (y = 2016) AS df_2016, count(*) FILTER (y = 2017) AS df_2017
        FROM counts JOIN dated USING (doc_id)
        GROUP BY term
    ), sizes
    WHERE df_2016 + df_2017 >= 5
)
SELECT 'rising' AS direction, row_number() OVER (ORDER BY ratio DESC, term)::INT AS place, *
FROM ratios WHERE ratio > 1 QUALIFY place <= 100
UNION ALL
SELECT 'falling', row_number() OVER (ORDER BY ratio, term)::INT AS place, *
FROM ratios WHERE ratio < 1 QUALIFY place <= 100
"""

# The exact counts that approx_frequent_terms estimates.
EXACT_TERM_OCCURRENCES = f"""
WITH {CORPUS_CTES}
SELECT term, total_occurrences FROM vocabulary
"""
