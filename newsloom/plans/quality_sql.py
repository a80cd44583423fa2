"""DuckDB SQL for the queries in :mod:`newsloom.plans.quality`."""

from newsloom.plans.archive_sql import (
    ASSIGNED_CTES,
    TOPIC_MEMBERSHIP_CTE,
    COMPAT_ASSIGNED_CTES,
    FINE_ASSIGNED_CTES,
    model,
    refitted,
    scores,
    term_counts,
    to_utc_sql,
    best_topic_cte,
)

SUBSTRING_FREQUENCY_GAP = f"""
WITH {ASSIGNED_CTES}, {COMPAT_ASSIGNED_CTES}
SELECT DISTINCT term, m.df AS df_token, c.df AS df_substring,
       m.idf AS idf_standard, c.idf AS idf_compat,
       (
           SELECT token FROM containers
           WHERE containers.term = m.term AND token <> m.term
           GROUP BY token ORDER BY count(*) DESC, token LIMIT 1
       ) AS top_container
FROM model m JOIN compat_model c USING (topic_id, term)
"""

PROFILE_DISAGREEMENT = f"""
WITH {ASSIGNED_CTES}, {COMPAT_ASSIGNED_CTES}
SELECT c.topic_id AS compat_topic_id, s.topic_id AS standard_topic_id, count(*) AS n,
       count(*) FILTER (n_matched = 0) AS n_unsupported,
       count(*) / sum(count(*)) OVER (PARTITION BY c.topic_id) AS share
FROM compat_assigned c
JOIN assigned s ON s.doc_id = c.doc_id
LEFT JOIN scores ON scores.doc_id = c.doc_id AND scores.topic_id = c.topic_id
GROUP BY c.topic_id, s.topic_id
"""

CATALOG_MIGRATION = f"""
WITH {ASSIGNED_CTES}, {FINE_ASSIGNED_CTES},
moves AS (
    SELECT assigned.topic_id AS old_topic_id, fine_assigned.topic_id AS new_topic_id, count(*) AS n
    FROM assigned JOIN fine_assigned USING (doc_id)
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY old_topic_id) AS share,
       row_number() OVER (PARTITION BY old_topic_id ORDER BY n DESC, new_topic_id NULLS LAST) = 1
           AS is_main
FROM moves
"""

AUDIT_TOPIC_CATALOG = f"""
WITH {ASSIGNED_CTES},
sets AS (
    SELECT topic_id, count(*)::INT AS n_terms, count(*) FILTER (holders > 1)::INT AS n_shared,
           count(*) FILTER (df = 0)::INT AS n_dead, list(term ORDER BY term) AS term_set
    FROM (SELECT *, count(*) OVER (PARTITION BY term) AS holders FROM model)
    GROUP BY topic_id
)
SELECT topic_id, n_terms, n_shared, n_dead,
       (SELECT min(topic_id) FROM sets WHERE term_set = t.term_set AND topic_id < t.topic_id)
           AS duplicate_of,
       (SELECT count(*) FROM scores WHERE topic_id = t.topic_id AND n_matched > 0) AS n_matching,
       (SELECT count(*) FROM assigned WHERE topic_id = t.topic_id) AS n_won,
       (SELECT avg(score) FROM assigned WHERE topic_id = t.topic_id) AS mean_score
FROM sets t
"""

TOPIC_TERM_DRIFT = f"""
WITH {ASSIGNED_CTES}
SELECT topic_id, year({to_utc_sql("published_at")})::INT AS news_year, term, count(*) AS n_won,
       count(occurrences) AS n_holding, n_holding / n_won AS share
FROM assigned JOIN terms USING (topic_id) LEFT JOIN counts USING (doc_id, term)
WHERE published_at IS NOT NULL
GROUP BY topic_id, news_year, term
"""

TOPIC_COHERENCE = f"""
WITH {ASSIGNED_CTES}, {FINE_ASSIGNED_CTES},
members AS (
    SELECT 'main' AS catalog_name, * FROM model UNION ALL SELECT 'fine', * FROM fine_model
),
holders AS (SELECT term, list(doc_id) AS docs FROM counts GROUP BY term),
held AS (SELECT * FROM members LEFT JOIN holders USING (term)),
pairs AS (
    SELECT catalog_name, topic_id, x.n_docs AS n, x.df AS a, y.df AS b,
           coalesce(len(list_intersect(x.docs, y.docs)), 0) AS c
    FROM held x JOIN held y USING (catalog_name, topic_id)
    WHERE x.pos < y.pos
)
SELECT catalog_name, topic_id, count(c)::INT AS n_pairs, count(*) FILTER (c = 0)::INT AS n_unseen,
       avg(CASE c WHEN 0 THEN -1 WHEN n THEN 1 ELSE ln(c * n / (a * b)) / ln(n / c) END)
           AS coherence
FROM (SELECT DISTINCT catalog_name, topic_id FROM members)
LEFT JOIN pairs USING (catalog_name, topic_id)
GROUP BY ALL
"""


def _candidate_terms_sql(assigned_cte: str) -> str:
    return f"""
    SELECT topic_id, term, count(*) AS n_articles, count(*) / size * idf AS weight
    FROM (SELECT doc_id, topic_id, count(*) OVER (PARTITION BY topic_id) AS size FROM {assigned_cte})
    JOIN counts USING (doc_id) JOIN vocabulary USING (term)
    GROUP BY topic_id, term, size, idf"""


_TERM_RANK_SQL = "row_number() OVER (PARTITION BY topic_id ORDER BY round(weight, 9) DESC, term)::INT"

SUGGEST_TOPIC_TERMS = f"""
WITH {ASSIGNED_CTES}
SELECT topic_id, {_TERM_RANK_SQL} AS place, term, n_articles, weight
FROM ({_candidate_terms_sql("assigned")})
WHERE n_articles >= 2 AND term NOT IN (SELECT term FROM terms)
QUALIFY place <= 10
"""


def _refinement_pass_ctes(before: str, after: str) -> str:
    return f"""
{after}terms AS MATERIALIZED (
    SELECT topic_id, {_TERM_RANK_SQL} - 1 AS pos, term
    FROM ({_candidate_terms_sql(f"{before}assigned")})
    WHERE topic_id IS NOT NULL
    QUALIFY pos < 5
    UNION ALL
    SELECT topic_id, pos, term FROM {before}terms ANTI JOIN {before}assigned USING (topic_id)
),
{model(after)}, {scores(f"{after}scores", model=f"{after}model")},
{best_topic_cte(f"{after}assigned", f"{after}scores")}"""


_PASS_PREFIXES = ["", "pass1_", "pass2_", "pass3_", "pass4_", "pass5_"]

REFINE_CATALOG = f"""
WITH {ASSIGNED_CTES}, {", ".join(map(_refinement_pass_ctes, _PASS_PREFIXES, _PASS_PREFIXES[1:]))}
SELECT *, (SELECT count(*) FROM pass5_assigned WHERE topic_id = t.topic_id) AS n_articles
FROM pass5_terms t
"""

LABEL_CONFLICTS = """
WITH votes AS (
    SELECT news, if(topic LIKE '%,', topic[:-2], topic) AS label, count(*) AS n
    FROM labelled_news
    GROUP BY ALL
)
SELECT news, sum(n)::BIGINT AS n_rows, count(*) AS n_labels,
       first(label ORDER BY n DESC, label) AS majority_label, max(n) AS n_majority
FROM votes
WHERE news <> '' AND label <> ''
GROUP BY news
HAVING n_labels >= 2
"""

_EVALUATION_CTES = f"""{ASSIGNED_CTES}, {TOPIC_MEMBERSHIP_CTE},
votes AS (
    SELECT news AS title, topic_id AS class, count(*) AS n
    FROM (SELECT * FROM belonging QUALIFY topic_id = min(topic_id) OVER (PARTITION BY topic))
    WHERE news <> ''
    GROUP BY ALL
),
evaluated AS (
    SELECT doc_id, true_topic_id, topic_id
    FROM assigned JOIN (
        SELECT title, first(class ORDER BY n DESC, class) AS true_topic_id FROM votes GROUP BY title
    ) USING (title)
)"""

ARTICLE_TRUE_TOPICS = f"""
WITH {_EVALUATION_CTES}
SELECT doc_id, true_topic_id FROM evaluated
"""

ASSIGNMENT_CONFUSION = f"""
WITH {_EVALUATION_CTES}
SELECT true_topic_id, topic_id, count(*) AS n FROM evaluated GROUP BY ALL
"""

SCORE_CUTOFF_CURVE = f"""
WITH {_EVALUATION_CTES},
trials AS (
    SELECT assigned.topic_id, true_topic_id, pct::INT AS cutoff_pct,
           round(assigned.score, 9) >= pct / 100 AS kept
    FROM assigned LEFT JOIN evaluated USING (doc_id), range(0, 101, 5) cutoffs(pct)
    WHERE assigned.topic_id IS NOT NULL
)
SELECT topic_id, cutoff_pct, count(*) FILTER (kept) AS n_kept,
       count(true_topic_id) FILTER (kept) AS n_checked,
       count(*) FILTER (kept AND true_topic_id = topic_id) AS n_correct,
       n_kept / count(*) AS kept_share, n_correct / nullif(n_checked, 0) AS precision_rate
FROM trials
GROUP BY topic_id, cutoff_pct
"""

ASSIGNMENT_ACCURACY = f"""
WITH {_EVALUATION_CTES},
tallies AS (
    SELECT t.topic_id,
           count(*) FILTER (e.true_topic_id = t.topic_id) AS n_true,
           count(*) FILTER (e.topic_id = t.topic_id) AS n_predicted,
           count(*) FILTER (e.true_topic_id = t.topic_id AND e.topic_id = t.topic_id) AS n_correct
    FROM topics t LEFT JOIN evaluated e ON true
    GROUP BY t.topic_id
)
SELECT *, n_correct / nullif(n_predicted, 0) AS precision_rate,
       n_correct / nullif(n_true, 0) AS recall_rate,
       2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
FROM tallies
"""

COMPARE_TEXT_RULES = f"""
WITH {ASSIGNED_CTES},
new_corpus AS (
    SELECT doc_id, regexp_replace(content, 'Äö|Äî|Äú|Ä√©|Äù|Äô', '', 'g') AS content
    FROM articles
    WHERE content IS NOT NULL
),
{term_counts("new_counts", "new_corpus", r"[\pL\pM\p{Nd}_]+(?:-[\pL\pM\p{Nd}_]+)*")},
{refitted("new_")},
differences AS (
    SELECT doc_id, count(*) - count(n.occurrences) AS n_lost,
           count(*) - count(o.occurrences) AS n_gained
    FROM counts o FULL JOIN new_counts n USING (doc_id, term)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lost, 0) AS n_lost, coalesce(n_gained, 0) AS n_gained,
       o.topic_id AS old_topic_id, o.score AS old_score,
       n.topic_id AS new_topic_id, n.score AS new_score
FROM assigned o JOIN new_assigned n USING (doc_id) LEFT JOIN differences USING (doc_id)
"""
