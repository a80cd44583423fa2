"""Audit a catalog's topics and terms against the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    log,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from newsloom.functions.arrays import let_bind
from newsloom.functions.dates import utc_year
from newsloom.functions.weights import argmax, coalesce_zero, smooth_idf
from newsloom.operators.catalog import find_canonical_topics
from newsloom.operators.corpus import find_substrings
from newsloom.operators.joins import lookup_join
from newsloom.operators.model import COMPAT_PROFILE, ScoringModel
from newsloom.operators.scoring import rankings, with_winner
from newsloom.sources.scratch import checkpoint, materialize


def audit_topics(docs: DataFrame, model: ScoringModel) -> DataFrame:
    """Report each topic's shared and unused terms, duplicate status, and article counts.

    ``n_matching`` counts the articles that match the topic, and ``n_won`` those assigned to it.
    """
    topics_per_term = model.terms.groupBy("term").agg(count("*").alias("holders"))
    term_stats = (
        model.terms.join(topics_per_term, "term")
        .groupBy("topic_id")
        .agg(
            count("*").cast("int").alias("n_terms"),
            count_if(col("holders") > 1).cast("int").alias("n_shared"),
            count_if(col("df") == 0).cast("int").alias("n_dead"),
        )
    )
    is_best_topic = (col("ahead") == 0) & (col("topic.score") > 0)
    match_stats = (
        rankings(docs, model)
        .select(posexplode("ranking").alias("ahead", "topic"))
        .groupBy("topic.topic_id")
        .agg(
            count("*").alias("n_matching"),
            count_if(is_best_topic).alias("n_won"),
            avg(when(is_best_topic, col("topic.score"))).alias("mean_score"),
        )
    )
    return (
        term_stats.join(find_canonical_topics(model.terms), "topic_id")
        .join(match_stats, "topic_id", "left")
        .select(
            "topic_id",
            "n_terms",
            "n_shared",
            "n_dead",
            nullif("original", "topic_id").alias("duplicate_of"),
            coalesce_zero("n_matching"),
            coalesce_zero("n_won"),
            "mean_score",
        )
    )


def compute_term_usage_by_year(docs: DataFrame, model: ScoringModel) -> DataFrame:
    """Compute the ``share`` of a topic's articles that contain each of its terms, by UTC year.

    Years in which no dated article is assigned to the topic have no rows.
    """
    dated_docs = docs.filter(col("published_at").isNotNull())
    topic_terms = sort_array(collect_list("term")).alias("own_terms")
    topics = model.terms.groupBy("topic_id").agg(topic_terms)
    contains_term = array_contains("term_counts.term", col("term"))
    return (
        lookup_join(
            with_winner(dated_docs, model), topics, "topic_id", fits=model.is_small
        )
        .withColumn("term", explode("own_terms"))
        .groupBy("topic_id", utc_year("published_at").alias("news_year"), "term")
        .agg(count("*").alias("n_won"), count_if(contains_term).alias("n_holding"))
        .withColumn("share", col("n_holding") / col("n_won"))
    )


def coherence(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each topic's mean normalised pointwise mutual information (NPMI) over its term pairs.

    ``terms`` has ``term`` and the topic's key columns. ``docs`` must be materialised. Only pairs
    that occur in some topic are counted, rather than every word pair in an article.
    """
    topic_keys = [name for name in terms.columns if name != "term"]
    later_terms = F.slice("terms", col("pos") + 2, size("terms"))
    pairs = checkpoint(
        terms.groupBy(*topic_keys)
        .agg(sort_array(collect_set("term")).alias("terms"))
        .select("*", posexplode("terms").alias("pos", "term"))
        .select(*topic_keys, "term", explode_outer(later_terms).alias("other"))
    )
    # Pair each term with itself as well, to get its document frequency in the same pass.
    paired_terms = array_append(collect_set("other"), col("term")).alias("partners")
    pairs_by_term = checkpoint(pairs.groupBy("term").agg(paired_terms))
    doc_terms = docs.selectExpr("term_counts.term AS held").withColumn(
        "term", explode("held")
    )
    pair_counts = checkpoint(
        lookup_join(doc_terms, pairs_by_term, "term")
        .select("term", explode(array_intersect("held", "partners")).alias("other"))
        .groupBy("term", "other")
        .agg(count("*").cast("double").alias("both"))
    )
    doc_freqs = pair_counts.filter(col("term") == col("other")).select("term", "both")

    n_docs, n_both = docs.count(), col("both")
    is_pair = col("other").isNotNull()
    npmi = (
        when(n_both.isNull(), -1.0)
        .when(n_both == n_docs, 1.0)
        .otherwise(log(n_both * n_docs / (col("a") * col("b"))) / log(n_docs / n_both))
    )
    return (
        pairs.join(pair_counts, ["term", "other"], "left")
        .join(doc_freqs.toDF("term", "a"), "term", "left")
        .join(doc_freqs.toDF("other", "b"), "other", "left")
        .groupBy(*topic_keys)
        .agg(
            count_if(is_pair).cast("int").alias("n_pairs"),
            count_if(is_pair & n_both.isNull()).cast("int").alias("n_unseen"),
            avg(when(is_pair, npmi)).alias("coherence"),
        )
    )


def compare_token_and_substring_counts(
    tokenized: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compare each term's document frequency as a whole token and as a substring.

    ``top_container`` is the longer token that inflates the substring count the most.
    """
    terms = checkpoint(terms.select("term").distinct())

    def find_containing_tokens(tokens: Column) -> Column:
        return transform(
            "contained",
            lambda term: struct(
                term.alias("term"),
                F.filter(tokens, lambda t: t.contains(term)).alias("tokens"),
            ),
        )

    tokens_by_term = let_bind(array_distinct("tokens"), find_containing_tokens).alias(
        "found"
    )
    matches = materialize(find_substrings(tokenized, terms).select(tokens_by_term))
    # first_in counts an article only under its first matching token, so it sums to the substring df.
    token_counts = (
        matches.select(inline("found"))
        .select("term", posexplode("tokens").alias("pos", "token"))
        .groupBy("term", "token")
        .agg(count("*").alias("df"), count_if(col("pos") == 0).alias("first_in"))
    )
    is_exact_match = col("token") == col("term")
    doc_freqs = token_counts.groupBy("term").agg(
        F.sum(when(is_exact_match, col("df"))).alias("df_token"),
        F.sum("first_in").alias("df_substring"),
        argmax(nullif("token", "term"), col("df")).alias("top_container"),
    )
    return terms.join(doc_freqs, "term", "left").select(
        "term",
        coalesce_zero("df_token"),
        coalesce_zero("df_substring"),
        smooth_idf(coalesce_zero("df_token"), matches.count()).alias("idf_standard"),
        smooth_idf(coalesce_zero("df_substring"), COMPAT_PROFILE.corpus_size).alias(
            "idf_compat"
        ),
        "top_container",
    )
