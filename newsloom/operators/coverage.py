"""Reports on topic coverage over time and across publications.

Each report first aggregates assignments to counts per topic and period or publication. Window
functions then run over those counts, never over individual articles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_date,
    xxhash64,
)

from newsloom.functions.dates import utc_day, utc_month, utc_period, utc_year
from newsloom.functions.weights import quantize_score, argmax, coalesce_zero
from newsloom.operators.catalog import with_no_topic_row
from newsloom.operators.cooccurrence import count_cooccurrences
from newsloom.operators.joins import lookup_join
from newsloom.operators.model import ScoringModel
from newsloom.operators.ranking import top_k_per_group
from newsloom.operators.scoring import assign_best_topic, rankings
from newsloom.sources.scratch import checkpoint, materialize

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# The rank error of a quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000

_SAMPLE_BUCKETS = 1_000_000


def count_articles_by_topic(assignments: DataFrame, topics: DataFrame) -> DataFrame:
    """Return ``topic_id, n`` for every topic and for unlabelled articles, including zero counts."""
    zeros = with_no_topic_row(topics).select("topic_id", lit(0).alias("n"))
    ones = assignments.select("topic_id", lit(1).alias("n"))
    return ones.unionByName(zeros).groupBy("topic_id").agg(F.sum("n").alias("n"))


def compute_sampled_shares(
    docs: DataFrame, model: ScoringModel, fraction: float
) -> DataFrame:
    """Compute each topic's count and share in a sample of docs selected by hashing ``doc_id``."""
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLE_BUCKETS))
    sample = docs.filter(bucket < fraction * _SAMPLE_BUCKETS)
    counts = checkpoint(
        count_articles_by_topic(assign_best_topic(sample, model), model.topics)
    )
    with_total = counts.withColumn("n_sampled", counts.agg(F.sum("n")).scalar())
    return with_total.withColumn("approx_share", try_divide("n", "n_sampled"))


def compute_yearly_shares(assignments: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute article counts and shares for every topic and observed UTC year, including null."""
    year = utc_year("published_at").alias("news_year")
    counts = checkpoint(
        assignments.groupBy("topic_id", year).agg(count("*").alias("n"))
    )
    yearly_totals = counts.groupBy("news_year").agg(F.sum("n").alias("n_year"))
    grid = with_no_topic_row(topics).select(
        "*", inline(_periods_as_array(yearly_totals))
    )
    return _join_counts_to_grid(grid, counts, ["topic_id", "news_year"]).select(
        "topic_id",
        "label",
        "news_year",
        "n",
        F.sum("n").over(Window.partitionBy("topic_id")).alias("total"),
        (col("n") / col("n_year")).alias("share"),
    )


def compute_monthly_shares(
    assignments: DataFrame, topics: DataFrame, window_months: int = 3
) -> DataFrame:
    """Compute a gap-filled monthly series of each topic's count, share and rolling share."""
    dated = assignments.filter(col("published_at").isNotNull())
    month = utc_month("published_at").alias("month_start")
    counts = checkpoint(dated.groupBy("topic_id", month).agg(count("*").alias("n")))
    month_range = sequence(
        F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH")
    )
    monthly_totals = (
        counts.agg(explode(month_range).alias("month_start"))
        .join(counts, "month_start", "left")
        .groupBy("month_start")
        .agg(F.sum(coalesce_zero("n")).alias("n_month"))
    )
    grid = topics.select("topic_id", inline(_periods_as_array(monthly_totals)))
    window = (
        Window.partitionBy("topic_id")
        .orderBy("month_start")
        .rowsBetween(1 - window_months, 0)
    )
    rolling_share = try_divide(F.sum("n").over(window), F.sum("n_month").over(window))
    return _join_counts_to_grid(grid, counts, ["topic_id", "month_start"]).select(
        "topic_id",
        "month_start",
        "n",
        "n_month",
        try_divide("n", "n_month").alias("share"),
        rolling_share.alias(f"share_{window_months}m"),
    )


def detect_bursts(
    assignments: DataFrame,
    lookback_days: int = 28,
    factor: int = 3,
    min_articles: int = 3,
) -> DataFrame:
    """Find days when a topic's article count is at least ``factor`` times its trailing mean."""
    top_doc_id = argmax("doc_id", quantize_score("score"))
    daily = checkpoint(
        _filter_labelled(assignments)
        .filter(col("published_at").isNotNull())
        .groupBy("topic_id", utc_day("published_at").alias("news_day"))
        .agg(count("*").alias("n"), top_doc_id.alias("lead_doc_id"))
    )
    spikes = detect_count_spikes(
        daily,
        daily.agg(F.min("news_day")).scalar(),
        lookback_days,
        factor,
        min_articles,
    )
    return spikes.select("topic_id", "news_day", "n", "n_before", "lead_doc_id")


def detect_count_spikes(
    daily: DataFrame, first_day: Column, lookback_days: int, factor: int, min_count: int
) -> DataFrame:
    """Keep the ``topic_id, news_day, n`` counts that reach ``factor`` times their trailing mean.

    ``n_before`` is the sum over the preceding ``lookback_days``. That window must start on or
    after ``first_day``, and ``n`` must be at least ``min_count``.
    """
    window = (
        Window.partitionBy("topic_id")
        .orderBy(unix_date("news_day"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily.withColumn("n_before", coalesce(F.sum("n").over(window), lit(0)))
        .filter(
            (col("n") >= min_count)
            & (lookback_days * col("n") >= factor * col("n_before"))
        )
        .filter(datediff("news_day", first_day) >= lookback_days)
    )


def get_top_articles(assignments: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-scoring articles per topic and UTC year."""
    dated = _filter_labelled(assignments).filter(col("published_at").isNotNull())
    articles = dated.select(
        "topic_id",
        utc_year("published_at").alias("news_year"),
        "doc_id",
        "title",
        "score",
    )
    top_articles = top_k_per_group(
        articles,
        ["topic_id", "news_year"],
        [quantize_score("score").desc(), "doc_id"],
        k,
    )
    return top_articles.select(
        "topic_id", "news_year", "place", "doc_id", "title", "score"
    )


def compute_publication_shares(assignments: DataFrame) -> DataFrame:
    """Compute each topic's share of a publication's labelled articles.

    ``lift`` is that share divided by the topic's share across all publications.
    """
    counts = checkpoint(
        _filter_labelled(assignments)
        .groupBy("publication", "topic_id")
        .agg(count("*").alias("n"), avg("score").alias("mean_score"))
    )
    overall_share = (F.sum("n") / counts.agg(F.sum("n")).scalar()).alias("overall")
    share = col("n") / F.sum("n").over(Window.partitionBy("publication"))
    return lookup_join(
        counts, counts.groupBy("topic_id").agg(overall_share), "topic_id"
    ).select(
        "publication",
        "topic_id",
        "n",
        share.alias("share"),
        (share / col("overall")).alias("lift"),
        "mean_score",
    )


def compute_topic_cooccurrence(
    docs: DataFrame, model: ScoringModel, min_score: float = 0.5
) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of topics.

    Two topics co-occur when an article scores at least ``min_score`` on both.
    """
    matched_topics = F.filter(
        "ranking", lambda topic: topic["rank"] >= quantize_score(lit(min_score))
    )
    topic_sets = materialize(
        rankings(docs, model)
        .groupBy(sort_array(matched_topics["topic_id"]).alias("items"))
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("n"))
    )
    lift = col("n_both") / col("n_item") * docs.count() / col("n_other")
    return (
        count_cooccurrences(topic_sets)
        .filter(col("item") < col("other"))
        .select("item", "other", "n_both", "n_item", "n_other", lift)
        .toDF("topic_a", "topic_b", "n_both", "n_a", "n_b", "lift")
    )


def compute_score_quantiles(
    assignments: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate quantiles of each topic's assignment scores using mergeable sketches."""
    quantiles = percentile_approx(
        "score", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        _filter_labelled(assignments)
        .groupBy("topic_id")
        .agg(count("*").alias("n"), quantiles.alias("approx_score"))
        .withColumn("pct", lit(list(percentiles)))
        .select("topic_id", "n", inline(arrays_zip("pct", "approx_score")))
        .select("topic_id", "pct", "n", "approx_score")
    )


def estimate_vocabulary_sizes(assigned_docs: DataFrame) -> DataFrame:
    """Count articles, tokens and approximate distinct terms per topic, by year and overall.

    The input must have ``term_counts`` for all tokens. The yearly HyperLogLog sketches are merged
    for the ``all`` total.
    """
    totals = [
        F.sum("n_articles").alias("n_articles"),
        F.sum("n_tokens").alias("n_tokens"),
    ]
    yearly = (
        _filter_labelled(assigned_docs)
        .withColumn("year", utc_period("published_at", "yyyy"))
        .select("topic_id", "year", posexplode("term_counts").alias("pos", "entry"))
        .groupBy("topic_id", "year")
        .agg(
            count_if(col("pos") == 0).alias("n_articles"),
            F.sum("entry.occurrences").alias("n_tokens"),
            hll_sketch_agg("entry.term", _HLL_PRECISION).alias("sketch"),
        )
    )
    return (
        yearly.withColumn("time_span", explode(array("year", lit("all"))))
        .groupBy("topic_id", "time_span")
        .agg(
            *totals, hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_terms")
        )
    )


def _filter_labelled(assignments: DataFrame) -> DataFrame:
    return assignments.filter(col("topic_id").isNotNull())


def _periods_as_array(periods: DataFrame) -> Column:
    """Collect ``periods`` into an array of structs, as a scalar subquery.

    The array size is bounded by the number of calendar periods.
    """
    return periods.agg(collect_list(struct(*periods.columns))).scalar()


def _join_counts_to_grid(
    grid: DataFrame, counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join the count ``n`` to ``grid`` on null-safe keys, filling missing counts with 0."""
    join_key = struct(*keys).alias("cell")
    joined = grid.select("*", join_key).join(
        counts.select(join_key, "n"), "cell", "left"
    )
    return joined.select(*grid.columns, coalesce_zero("n"))
