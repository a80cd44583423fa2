"""DuckDB SQL for the queries in :mod:`newsloom.plans.ingest`."""

from newsloom.plans.archive_sql import (
    ASSIGNED_CTES,
    catalog,
    clean_text_sql,
    label_with_model_ctes,
)

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 4)

_RECORD_CTES = f"""
fields AS (
    SELECT line_id, regexp_full_match(raw_line, '{_RECORD_PATTERN}') AS sound,
           regexp_extract(raw_line, '^{_RECORD_PATTERN}$', ['a', 'b', 'c', 'd']) AS raw,
           list_transform(
               [raw['a'], raw['b'], raw['c'], raw['d']],
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
           ) AS field
    FROM corpus_csv
    WHERE raw_line NOT IN ('', 'title,publication,date,content')
),
records AS (
    SELECT line_id,
           CASE WHEN NOT sound THEN 'malformed' WHEN field[4] IS NULL THEN 'no_content'
                ELSE 'ok' END AS status,
           {clean_text_sql("field[1]")} AS title,
           field[2] AS publication,
           CASE WHEN regexp_full_match(field[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND field[3] >= '0001'
                THEN TRY_CAST(field[3] AS DATE) END AS published_on,
           {clean_text_sql("field[4]")} AS content
    FROM fields
)"""

INGEST_CORPUS_CSV = f"""
WITH {_RECORD_CTES}
SELECT * FROM records
"""

LABEL_CSV_DELIVERIES = f"""
WITH {ASSIGNED_CTES}, {_RECORD_CTES},
delivered_corpus AS (SELECT line_id AS doc_id, title, content FROM records WHERE status = 'ok'),
{label_with_model_ctes("delivered_")}
SELECT doc_id AS line_id, title, topic_id, label, score FROM delivered_assigned
"""

LOAD_TOPIC_CATALOG = f"""
WITH {catalog()}, {catalog("fine_catalog", "fine_")}
SELECT 'main' AS catalog_name, topic_id, topic_index, label, pos, term, weight
FROM topics JOIN terms USING (topic_id)
UNION ALL
SELECT 'fine', topic_id, topic_index, label, pos, term, weight
FROM fine_topics JOIN fine_terms USING (topic_id)
"""

INGEST_LABELLED_NEWS = f"""
WITH {catalog()},
term_sets AS (SELECT topic_id, list(term ORDER BY term) AS term_set FROM terms GROUP BY ALL),
pieces AS (
    SELECT *, list_sort(list_distinct(
        list_transform(string_split(topic, ','), lambda p: nullif(lower(trim(p, ' ')), ''))
    )) AS piece_set
    FROM labelled_news
),
resolved AS (
    SELECT *,
           (SELECT min(topic_id) FROM topics WHERE topic IN (label, label || ',')) AS exact,
           (SELECT min(topic_id) FROM term_sets WHERE term_set = piece_set) AS loose
    FROM pieces
)
SELECT news, topic,
       CASE WHEN regexp_full_match(news_year, '[0-9]{{4}}') THEN news_year::INT END AS news_year,
       CASE WHEN coalesce(topic, '') = '' THEN 'missing' WHEN topic = 'none' THEN 'none'
            WHEN exact IS NOT NULL THEN 'matched' WHEN loose IS NOT NULL THEN 'repaired'
            ELSE 'unknown' END AS status,
       CASE status WHEN 'matched' THEN exact WHEN 'repaired' THEN loose END AS topic_id
FROM resolved
"""

INGEST_ORDER_LINES = """
SELECT order_id, product_id,
       min(add_to_cart_order) FILTER (add_to_cart_order > 0) AS add_to_cart_order,
       CASE WHEN bool_or(reordered = 1) THEN 1 WHEN bool_or(reordered = 0) THEN 0 END AS reordered,
       count(*) AS n_lines
FROM order_lines
WHERE order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
GROUP BY order_id, product_id
"""
