"""Main-text extraction from web pages using a per-site style tree.

All pages of a host are merged into one tree. A node is important if the layout of its children or
its text varies across pages; both are measured as entropies. Low-importance branches are then
pruned from each page (Yi, Liu and Li, "Eliminating noisy information in web pages for data
mining", KDD 2003).

Each site's tree is a table of nodes built with aggregations, so no task holds an entire site in
memory. Pages are parsed once and are not shuffled as long as the layouts can be broadcast.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from newsloom.llm.page_pruning import extract_main_text
from newsloom.llm.page_tree import parse_page
from newsloom.llm.workers import map_texts
from newsloom.operators.joins import lookup_join
from newsloom.sources.scratch import materialize

_PAGE_TREE_SCHEMA = """nodes array<struct<key bigint, style bigint, parent int, role int, kind int>>,
    blocks array<struct<node int, text string, links int>>"""
_PAGE_BATCH_SIZE = 128


def extract_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return ``page_id, url, text`` for each ``page_id, url, html`` row, ignoring other columns.

    Within the main content, a container is pruned if nothing in it reaches ``threshold`` times the
    content's importance. Elements whose markup identifies them as boilerplate are also removed,
    because reader comments and rotating adverts vary as much as articles do, and a single-page
    site has no repetition to detect.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines; ``<br>`` ends a block. Null, empty and textless pages yield an
    empty string, and malformed markup is parsed on a best-effort basis. Pages without a host are
    treated as one site. Duplicate rows are preserved.
    """
    tree_type = to_arrow_type(StructType.fromDDL(_PAGE_TREE_SCHEMA))

    def parse_pages(html_batch: pa.Array) -> pa.Array:
        raw_pages = html_batch.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(
            [parse_page(html.decode(errors="replace")) for html in raw_pages], tree_type
        )

    def prune_pages(page_batch: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(**page, threshold=threshold)
            for start in range(0, len(page_batch), _PAGE_BATCH_SIZE)
            for page in page_batch.slice(start, _PAGE_BATCH_SIZE).to_pylist()
        ]
        return pa.array(texts, pa.string())

    parsed_df = materialize(
        pages.select(
            "page_id",
            "url",
            map_texts("html", parse_pages, _PAGE_TREE_SCHEMA).alias("tree"),
        )
        .select("page_id", "url", xxhash64(extract_host("url")).alias("host"), "tree.*")
        .withColumn("layout", xxhash64("host", "nodes.key"))
    )
    enriched_df = lookup_join(
        parsed_df, materialize(_build_layouts(parsed_df)), "layout"
    )
    text = arrow_udf(prune_pages, "string")(struct("nodes", "blocks", "site"))
    return enriched_df.select("page_id", "url", text.alias("text"))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host name, or an empty string if the URL has none."""
    host = regexp_extract(url, r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return coalesce(lower(host), lit(""))


def _build_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Return ``node, styles, presentation, content, chars, lines`` for each node of each site.

    Entropies use the node's page count as the log base. A node found on only one page has
    importance 1.
    """
    count = col("count")
    style_stats_df = (
        parsed_df.select("host", inline("nodes"))
        .groupBy(xxhash64("host", "key").alias("node"), "style")
        .count()
        .groupBy("node")
        .agg(F.sum(count), F.count("*"), F.sum(count * log(count)) / F.sum(count))
        .toDF("node", "pages", "styles", "style_spread")
    )

    def build_feature(block: Column) -> Column:
        # Normalize digits so lines that differ only in dates or counters hash to the same value.
        normalized_hash = xxhash64(regexp_replace(block["text"], "[0-9]+", "0"))
        return struct(
            xxhash64("host", col("nodes")[block["node"]]["key"]).alias("node"),
            when(block["text"].rlike(r"\p{L}{3}"), normalized_hash).otherwise(
                xxhash64(block["text"])
            ),
            length(block["text"]),
            block["links"],
        )

    features_df = parsed_df.select(
        inline(array_distinct(transform("blocks", build_feature)))
    )
    content_stats_df = (
        features_df.toDF("node", "feature", "chars", "links")
        .groupBy("node", "feature")
        .agg(
            F.count("*").alias("count"),
            *(F.sum(c).alias(c) for c in ("chars", "links"))
        )
        .groupBy("node")
        .agg(
            F.sum("chars").alias("chars"),
            F.sum(count).alias("lines"),
            (F.sum("links") / F.sum("chars")).alias("linked"),
            (F.sum(col("chars") * log(count)) / F.sum("chars")).alias("spread"),
        )
    )

    def normalized_entropy(spread_col: str) -> Column:
        """Convert the mean log page count of a style or line to 1 (unique) to 0 (on all pages)."""
        return 1 - coalesce(try_divide(spread_col, log("pages")), lit(0.0))

    content_importance = normalized_entropy("spread") * (1 - col("linked"))
    return style_stats_df.join(content_stats_df, "node", "left").select(
        "node",
        "styles",
        F.round(normalized_entropy("style_spread"), 9).alias("presentation"),
        coalesce(F.round(content_importance, 9), lit(0.0)).alias("content"),
        coalesce(col("chars") / col("pages"), lit(0.0)).alias("chars"),
        coalesce(col("lines") / col("pages"), lit(0.0)).alias("lines"),
    )


def _build_layouts(parsed_df: DataFrame) -> DataFrame:
    """Return ``layout, site``: each distinct page layout and the style tree nodes it uses."""
    layouts_df = parsed_df.select(
        "layout", "host", col("nodes.key").alias("keys")
    ).distinct()
    nodes_df = layouts_df.select(
        "layout", "host", posexplode("keys").alias("place", "key")
    ).select("layout", "place", xxhash64("host", "key").alias("node"))
    node_stats = struct("place", "styles", "presentation", "content", "chars", "lines")
    return (
        lookup_join(nodes_df, materialize(_build_style_tree(parsed_df)), "node")
        .groupBy("layout")
        .agg(array_sort(collect_list(node_stats)).alias("site"))
    )
