"""Building blocks for the queries' DuckDB SQL statements.

They implement the definitions directly, with dense vectors and cross joins, and share no logic with
the Spark code. They are meant for small datasets only.
"""


def clean_text_sql(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, 'Äö|Äî|Äú|Ä√©|Äù', '', 'g')"


def to_utc_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def term_counts(cte_name: str, corpus: str, word_pattern: str = "[a-z0-9_]+") -> str:
    """Build the CTE ``cte_name(doc_id, term, occurrences)`` from the cleaned ``corpus``."""
    return f"""
{cte_name} AS (
    SELECT doc_id, term, count(*) AS occurrences
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(content), '{word_pattern}')) AS term
        FROM {corpus}
    )
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
)"""


def catalog(table: str = "topic_catalog", prefix: str = "") -> str:
    """Build the CTEs that parse a catalog table into ``topics`` and their distinct ``terms``."""
    return f"""
{prefix}topics AS (
    SELECT topic_id, written, array_to_string(written, ',') AS label,
           CASE WHEN len(weights) = len(written) THEN weights END AS weights,
           (row_number() OVER (ORDER BY topic_id) - 1)::INT AS topic_index
    FROM (
        SELECT topic_id,
               CASE WHEN list_distinct(json_type(t, '$[*]')) = ['VARCHAR']
                    THEN json_extract_string(t, '$[*]') END AS written,
               CASE WHEN list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(w, '$[*]'))
                    THEN json_extract_string(w, '$[*]')::DOUBLE[] END AS weights
        FROM (
            SELECT topic_id, TRY_CAST(terms AS JSON) AS t, TRY_CAST(term_weights AS JSON) AS w
            FROM {table}
        )
    )
    WHERE written IS NOT NULL
),
{prefix}terms AS (
    SELECT topic_id, term, weights[first_place] AS weight,
           (row_number() OVER (PARTITION BY topic_id ORDER BY first_place) - 1)::INT AS pos
    FROM (
        SELECT topic_id, weights, lower(entry) AS term, min(place) AS first_place
        FROM (
            SELECT *, unnest(written) AS entry, generate_subscripts(written, 1) AS place
            FROM {prefix}topics
        )
        GROUP BY ALL
    )
)"""


def best_topic_cte(
    cte_name: str, scores: str, corpus: str = "corpus", topics: str = "topics"
) -> str:
    """Build a CTE that adds each article's best ``topic_id, label, score`` to ``corpus``."""
    return f"""
{cte_name} AS (
    SELECT {corpus}.*, topic_id, coalesce(label, 'none') AS label, coalesce(score, 0) AS score
    FROM {corpus} LEFT JOIN (
        SELECT doc_id, topic_id, label, score
        FROM {scores} JOIN {topics} USING (topic_id)
        WHERE score > 0
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, topic_id) = 1
    ) USING (doc_id)
)"""


def scores(
    cte_name: str,
    corpus: str = "corpus",
    counts: str = "counts",
    model: str = "model",
    absent_tf: int = 0,
) -> str:
    """Build the CTE ``cte_name(doc_id, topic_id, n_matched, score)`` of all article-topic pairs."""
    return f"""
{cte_name} AS (
    SELECT doc_id, topic_id, count(occurrences)::INT AS n_matched,
           coalesce(
               sum(tf * idf * idf) / nullif(sqrt(sum(tf * tf * idf * idf) * sum(idf * idf)), 0), 0
           ) AS score
    FROM (
        SELECT *, coalesce(1 + ln(occurrences), {absent_tf}) AS tf
        FROM (SELECT doc_id, topic_id, term, idf FROM {corpus}, {model})
        LEFT JOIN {counts} USING (doc_id, term)
    )
    GROUP BY ALL
)"""


def model(prefix: str = "") -> str:
    """Build the ``model`` CTE: catalog terms with their ``df`` and ``idf`` in the archive."""
    return f"""
{prefix}model AS (
    SELECT t.*, n_docs, coalesce(df, 0) AS df, ln((n_docs + 1) / (coalesce(df, 0) + 1)) AS idf
    FROM {prefix}terms t LEFT JOIN vocabulary USING (term), corpus_size
)"""


def label_with_model_ctes(prefix: str) -> str:
    """Build ``<prefix>assigned`` by labelling ``<prefix>corpus`` with the archive's model."""
    return f"""
{term_counts(f"{prefix}counts", f"{prefix}corpus")},
{scores(f"{prefix}scores", f"{prefix}corpus", f"{prefix}counts")},
{best_topic_cte(f"{prefix}assigned", f"{prefix}scores", f"{prefix}corpus")}"""


def refitted(prefix: str) -> str:
    """Build ``<prefix>assigned``: refit on ``<prefix>counts``, then label ``<prefix>corpus``."""
    return f"""
{prefix}model AS (
    SELECT topic_id, term,
           ln((SELECT count(*) + 1 FROM {prefix}corpus) / (count(doc_id) + 1)) AS idf
    FROM terms LEFT JOIN {prefix}counts USING (term)
    GROUP BY topic_id, term
),
{scores(f"{prefix}scores", f"{prefix}corpus", f"{prefix}counts", f"{prefix}model")},
{best_topic_cte(f"{prefix}assigned", f"{prefix}scores", f"{prefix}corpus")}"""


# Defines corpus, corpus_size, counts, vocabulary, tfidf and keywords
CORPUS_CTES = f"""
corpus AS (
    SELECT doc_id, {clean_text_sql("title")} AS title, {clean_text_sql("content")} AS content,
           publication, published_at
    FROM articles
    WHERE content IS NOT NULL
),
corpus_size AS (SELECT count(*) AS n_docs FROM corpus),
{term_counts("counts", "corpus")},
vocabulary AS (
    SELECT term, sum(occurrences)::BIGINT AS total_occurrences, count(*) AS df,
           ln((n_docs + 1) / (count(*) + 1)) AS idf
    FROM counts, corpus_size
    GROUP BY term, n_docs
),
tfidf AS (
    SELECT doc_id, term, (1 + ln(occurrences)) * idf AS weight
    FROM counts JOIN vocabulary USING (term)
),
keywords AS (
    SELECT doc_id,
           row_number() OVER (
               PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term
           )::INT AS place,
           term, weight
    FROM tfidf
    QUALIFY place <= 5
)"""

# Extends CORPUS_CTES with topics, terms, model, scores and assigned
ASSIGNED_CTES = f"""{CORPUS_CTES}, {catalog()}, {model()}, {scores("scores")},
{best_topic_cte("assigned", "scores")}"""

# Requires ASSIGNED_CTES; defines fine_topics, fine_terms, fine_model, fine_scores and fine_assigned
FINE_ASSIGNED_CTES = f"""{catalog("fine_catalog", "fine_")}, {model("fine_")},
{scores("fine_scores", model="fine_model")},
{best_topic_cte("fine_assigned", "fine_scores", topics="fine_topics")}"""

# Requires ASSIGNED_CTES; defines containers, compat_model, compat_scores and compat_assigned
COMPAT_ASSIGNED_CTES = f"""
containers AS (
    SELECT t.term, counts.term AS token, doc_id
    FROM (SELECT DISTINCT term FROM terms) t JOIN counts ON contains(counts.term, t.term)
),
compat_model AS (
    SELECT topic_id, term, count(DISTINCT doc_id) AS df,
           ln(31 / (count(DISTINCT doc_id) + 1)) AS idf
    FROM terms LEFT JOIN containers USING (term)
    GROUP BY ALL
),
{scores("compat_scores", model="compat_model", absent_tf=1)},
{best_topic_cte("compat_assigned", "compat_scores")}"""

# Requires catalog(); joins each labelled row to every topic that matches its label
TOPIC_MEMBERSHIP_CTE = """
belonging AS (
    SELECT topic_id, label, news, topic, news_year
    FROM labelled_news JOIN topics ON topic IN (label, label || ',')
)"""

# Deduplicates the feed, keeping the latest message per article
LATEST_FEED_CTES = """
deciding AS (
    SELECT * FROM article_feed
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, feed_id DESC) = 1
)"""
