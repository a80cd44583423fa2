"""DuckDB SQL for the queries in :mod:`newsloom.plans.baskets`."""

from newsloom.plans.ingest_sql import INGEST_ORDER_LINES

BUILD_BASKETS = """
SELECT order_id, count(*) AS n_items,
       to_json(list(product_name ORDER BY product_name))::VARCHAR AS basket
FROM order_lines JOIN products USING (product_id)
WHERE order_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY order_id
"""

IMPORT_LEGACY_BASKETS = """
WITH RECURSIVE names AS (
    SELECT product_name, min(product_id) AS product_id FROM products GROUP BY product_name
),
starts AS (
    SELECT line_id, pieces, generate_subscripts(pieces, 1) AS start
    FROM (
        SELECT line_id, string_split(raw_line[15:-3], ', ') AS pieces
        FROM legacy_baskets
        WHERE starts_with(raw_line, '[WrappedArray(') AND ends_with(raw_line, ')]')
          AND length(raw_line) > 16
    )
),
spans AS (
    SELECT unnest(range(1, 1 + coalesce(max(len(string_split(product_name, ', '))), 1))) AS span
    FROM products
),
longest AS MATERIALIZED (
    SELECT * FROM (
        SELECT line_id, start, span,
               array_to_string(pieces[start:start + span - 1], ', ') AS product_name
        FROM starts, spans
        WHERE start + span - 1 <= len(pieces)
    ) LEFT JOIN names USING (product_name)
    WHERE span = 1 OR product_id IS NOT NULL
    QUALIFY span = max(span) OVER (PARTITION BY line_id, start)
),
items AS (
    SELECT *, 0 AS pos FROM longest WHERE start = 1
    UNION ALL
    SELECT longest.*, pos + 1
    FROM items JOIN longest
      ON longest.line_id = items.line_id AND longest.start = items.start + items.span
)
SELECT line_id, pos, product_name, product_id FROM items
"""

PRODUCT_REORDER_RATES = f"""
SELECT product_id, product_name, count(order_id) AS n_orders, avg(reordered) AS reorder_rate,
       avg(add_to_cart_order) AS mean_cart_place,
       row_number() OVER (ORDER BY count(order_id) DESC, product_id) AS place
FROM products LEFT JOIN ({INGEST_ORDER_LINES}) USING (product_id)
GROUP BY product_id, product_name
"""

_BASKET_CTES = """
members AS MATERIALIZED (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
size AS (SELECT count(DISTINCT order_id) AS total FROM members),
pairs AS (
    SELECT x.product_id, y.product_id AS other_id, x.n AS a, y.n AS b, total, count(*) AS c
    FROM members x JOIN members y ON x.order_id = y.order_id AND x.product_id <> y.product_id, size
    GROUP BY ALL
)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKET_CTES}
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY c DESC, other_id)::INT AS place,
       other_id, c AS n_both, c / a AS confidence, c / a / (b / total) AS lift
FROM pairs
WHERE c >= 2
QUALIFY place <= 10
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_BASKET_CTES},
links AS MATERIALIZED (
    SELECT product_id, other_id FROM pairs
    WHERE c >= 3 AND 5000 * c >= total AND c * total >= 10 * a * b
),
reached(product_id, lowest) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT other_id, lowest FROM reached JOIN links USING (product_id) WHERE lowest < other_id
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_links
FROM (SELECT product_id, min(lowest) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS n_links FROM links GROUP BY ALL) USING (product_id)
"""

_RULE_CTES = f"""{_BASKET_CTES},
held(itemset, orders) AS (
    SELECT []::BIGINT[], list(DISTINCT order_id) FROM members
    UNION ALL
    SELECT list_append(itemset, product_id), list(order_id)
    FROM (SELECT itemset, unnest(orders) AS order_id FROM held) JOIN members USING (order_id), size
    WHERE len(itemset) = 0 OR product_id > itemset[-1]
    GROUP BY itemset, product_id, total
    HAVING count(*) >= 5 AND 1000 * count(*) >= total
),
frequent AS MATERIALIZED (
    SELECT itemset, len(orders) AS n_baskets, len(orders) / total AS support, orders
    FROM held, size
    WHERE len(itemset) > 0
),
rules AS (
    SELECT part.itemset AS antecedent, consequent_id, whole.n_baskets, whole.support,
           whole.n_baskets / part.n_baskets AS confidence, confidence / one.support AS lift,
           part.orders
    FROM (SELECT *, unnest(itemset) AS consequent_id FROM frequent) whole
    JOIN frequent part ON part.itemset = list_filter(whole.itemset, lambda p: p <> consequent_id)
    JOIN frequent one ON one.itemset = [consequent_id]
    WHERE 2 * whole.n_baskets >= part.n_baskets
)"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_RULE_CTES}
SELECT array_to_string(itemset, ',') AS itemset, len(frequent.itemset)::INT AS n_products,
       n_baskets, support
FROM frequent
"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {_RULE_CTES}
SELECT array_to_string(antecedent, ',') AS antecedent, * EXCLUDE (antecedent, orders) FROM rules
"""

BASKET_RECOMMENDATIONS = f"""
WITH RECURSIVE {_RULE_CTES},
candidates AS (
    SELECT order_id, product_id, max(confidence) AS confidence
    FROM (SELECT unnest(orders) AS order_id, consequent_id AS product_id, confidence FROM rules)
    ANTI JOIN members USING (order_id, product_id)
    GROUP BY order_id, product_id
)
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY confidence DESC, product_id)::INT AS place,
       product_id, confidence
FROM candidates
QUALIFY place <= 3
"""

RECOMMENDATION_HIT_RATE = f"""
WITH held_out AS (
    SELECT DISTINCT order_id, product_id FROM order_lines
    WHERE md5(order_id::VARCHAR) < '4' AND product_id IS NOT NULL
),
training AS (SELECT * FROM order_lines WHERE md5(order_id::VARCHAR) >= '4'),
trials AS (
    SELECT order_id, hidden, list_filter(products, lambda p: p <> hidden) AS items
    FROM (
        SELECT order_id, list(product_id) AS products,
               arg_min(product_id, md5(order_id || ':' || product_id)) AS hidden
        FROM held_out
        GROUP BY order_id
        HAVING count(*) > 1
    )
),
learned AS (WITH RECURSIVE {_RULE_CTES.replace("order_lines", "training")} SELECT * FROM rules),
offers AS (
    SELECT 'rules' AS method, order_id, consequent_id AS product_id
    FROM trials JOIN learned
      ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent_id)
    GROUP BY order_id, consequent_id
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY max(confidence) DESC, consequent_id
    ) <= 3
    UNION ALL
    SELECT 'best_sellers', order_id, product_id
    FROM trials, (
        SELECT product_id, count(DISTINCT order_id) AS sales
        FROM training WHERE product_id IS NOT NULL GROUP BY product_id
    )
    WHERE NOT list_contains(items, product_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sales DESC, product_id) <= 3
)
SELECT method, count(DISTINCT order_id) AS n_baskets,
       count(DISTINCT order_id) FILTER (product_id IS NOT NULL) AS n_offered,
       count(*) FILTER (product_id = hidden) AS n_hits, n_hits / n_baskets AS hit_rate
FROM (SELECT *, unnest(['rules', 'best_sellers']) AS method FROM trials)
LEFT JOIN offers USING (method, order_id)
GROUP BY method
"""
