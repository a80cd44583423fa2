"""Explicit schemas for all inputs. Readers never infer types from the data."""

ARTICLES = "doc_id bigint, title string, content string, publication string, published_at timestamp"

ARTICLE_FEED = (
    "feed_id bigint, doc_id bigint, withdrawn boolean, title string, content string, "
    "publication string, published_at timestamp, changed_at timestamp, received_at timestamp"
)

CATALOG = "topic_id bigint, terms string, term_weights string"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"
FILE_LINES = "line_id bigint, file_name string, raw_line string"
LABELLED_NEWS = "news string, topic string, news_year string"
ORDER_LINES = "order_id bigint, product_id bigint, add_to_cart_order int, reordered int"
PACKED_VECTORS = "vec_id bigint, packed string"
PRODUCTS = "product_id bigint, product_name string"
STOP_WORDS = "word string"

# Headers for the CSV formats whose column names differ from the schema's.
CATALOG_HEADER = ("[topic]", "[terms]", "[termWeights]")
LABELLED_NEWS_HEADER = ("News", "Topic", "Year")

# Schemas of the tables in a data directory, each stored as NAME.parquet.
TABLES = {
    "article_feed": ARTICLE_FEED,
    "articles": ARTICLES,
    "corpus_csv": FILE_LINES,
    "embeddings": EMBEDDINGS,
    "fine_catalog": CATALOG,
    "labelled_news": LABELLED_NEWS,
    "legacy_baskets": FILE_LINES,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "stop_words": STOP_WORDS,
    "topic_catalog": CATALOG,
}
