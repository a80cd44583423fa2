"""Text classifiers that learn topics from labelled examples, using only their tokens.

An example has ``tokens``, a ``true_topic_id`` and a weight ``n``, the number of rows it represents,
so duplicate rows are processed as a single example.

Every token is used, regardless of vocabulary size. A table stores each term's counts by class, and
a text's *evidence* for a class is the sum of its tokens' log-likelihood ratios for that class.
Naive Bayes predicts directly from the evidence. The other classifiers use it as their feature
vector, so their size depends only on the number of classes.
"""

import json
import math
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from newsloom.functions.arrays import let_bind, count_terms, evaluate_once
from newsloom.functions.vectors import from_ml_vector, to_ml_vector
from newsloom.operators.corpus import clean_articles, tokenize
from newsloom.operators.joins import head_tail_join
from newsloom.operators.labelled_news import count_class_votes
from newsloom.sources import filesystem
from newsloom.sources.scratch import materialize

_CV_RESULTS_SCHEMA = (
    "candidate int, kind string, settings string, accuracy double, accuracy_sd double, "
    "is_best boolean"
)

_ESTIMATORS = {
    "logistic_regression": LogisticRegression,
    "random_forest": RandomForestClassifier,
}

# Pseudo-count added to each term, split across classes in proportion to their token counts.
_SMOOTHING = 5.0


@dataclass(frozen=True)
class Recipe:
    """A classifier type and its MLlib hyperparameters."""

    kind: str
    parameters: Mapping[str, object] = field(default_factory=dict)

    def with_parameters(self, **parameters: object) -> "Recipe":
        return replace(self, parameters={**self.parameters, **parameters})


LINEAR = Recipe(
    "logistic_regression", {"family": "multinomial", "maxIter": 20, "regParam": 1e-3}
)
FOREST = Recipe(
    "random_forest",
    {"numTrees": 20, "maxDepth": 12, "minWeightFractionPerNode": 2e-3, "seed": 7},
)
BAYES = Recipe("naive_bayes")

CANDIDATES = (
    LINEAR,
    LINEAR.with_parameters(regParam=0.03),
    BAYES,
    FOREST,
    FOREST.with_parameters(maxDepth=6),
)


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. The ``counts`` in ``terms`` and the list fields are indexed by class."""

    terms: DataFrame
    classes: list[int]
    row_counts: list[int]
    token_counts: list[int]
    decider: PipelineModel | None = None

    def save(self, path: str) -> None:
        self.terms.write.parquet(f"{path}/terms")
        if self.decider:
            self.decider.save(f"{path}/decider")
        class_stats = json.dumps([self.classes, self.row_counts, self.token_counts])
        filesystem.publish_text(
            self.terms.sparkSession, f"{path}/classes.json", class_stats
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        class_stats = json.loads(filesystem.read_text(spark, f"{path}/classes.json"))
        has_pipeline = filesystem.exists(spark, f"{path}/decider")
        pipeline_model = PipelineModel.load(f"{path}/decider") if has_pipeline else None
        return cls(spark.read.parquet(f"{path}/terms"), *class_stats, pipeline_model)


def tokenize_headlines(headlines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``tokens`` by cleaning and tokenising ``news`` in the same way as an article body."""
    return tokenize(
        clean_articles(headlines.withColumn("content", col("news"))), stop_words
    )


def count_headlines_by_class(labelled: DataFrame, topics: DataFrame) -> DataFrame:
    """Return ``news, true_topic_id, n`` for the labelled rows that have a headline and a class."""
    return count_class_votes(labelled, topics).withColumnRenamed(
        "topic_id", "true_topic_id"
    )


def train(examples: DataFrame, recipe: Recipe) -> Classifier | None:
    """Fit a classifier, or return None if there are no examples."""
    return _train_classifiers(examples, [recipe])[0]


def predict(df: DataFrame, model: Classifier | None) -> DataFrame:
    """Replace ``tokens`` with the predicted ``topic_id`` and ``probability``, null without a model."""
    passthrough_cols = [name for name in df.columns if name != "tokens"]
    if model is None:
        topic_id = lit(None).cast("bigint")
        probability = lit(None).cast("double")
        return df.select(
            *passthrough_cols,
            topic_id.alias("topic_id"),
            probability.alias("probability"),
        )
    texts = materialize(df.withColumn("text_id", monotonically_increasing_id()))
    return _predict_from_evidence(_with_class_evidence(texts, model), model).select(
        *passthrough_cols, "topic_id", "probability"
    )


def cross_validate(
    examples: DataFrame, recipes: Sequence[Recipe] = CANDIDATES, folds: int = 3
) -> tuple[DataFrame, Classifier]:
    """Return each recipe's cross-validated accuracy, and the best one refitted on all examples.

    Folds are assigned by token hash, so duplicate headlines never leak across the train/test split.
    """
    examples = materialize(
        examples.withColumn("text_id", monotonically_increasing_id())
    )
    fold = pmod(xxhash64("tokens"), lit(folds))
    if examples.select(fold).distinct().count() < folds:
        raise ValueError(f"There are too few different examples for {folds} folds")

    n_correct = when(col("topic_id") == col("true_topic_id"), col("n")).otherwise(0)
    fold_accuracies = []
    for fold_index in range(folds):
        models = _train_classifiers(examples.filter(fold != fold_index), recipes)
        test_df = materialize(
            _with_class_evidence(examples.filter(fold == fold_index), models[0])
        )
        predictions = (_predict_from_evidence(test_df, model) for model in models)
        fold_accuracies.append(
            [df.agg(F.sum(n_correct) / F.sum("n")).first()[0] for df in predictions]
        )

    means = [statistics.fmean(accuracies) for accuracies in zip(*fold_accuracies)]
    std_devs = [statistics.pstdev(accuracies) for accuracies in zip(*fold_accuracies)]
    best_index = means.index(max(means))
    results = [
        (
            index + 1,
            recipe.kind,
            _format_parameters(recipe),
            means[index],
            std_devs[index],
            index == best_index,
        )
        for index, recipe in enumerate(recipes)
    ]
    return examples.sparkSession.createDataFrame(results, _CV_RESULTS_SCHEMA), train(
        examples, recipes[best_index]
    )


def _train_classifiers(
    examples: DataFrame, recipes: Sequence[Recipe]
) -> list[Classifier | None]:
    examples = materialize(examples.select("tokens", "true_topic_id", "n"))
    class_sizes = examples.groupBy("true_topic_id").agg(
        F.sum("n"), F.sum(col("n") * size("tokens"))
    )
    class_stats = [list(column) for column in zip(*sorted(class_sizes.collect()))]
    if not class_stats:
        return [None] * len(recipes)
    classes = class_stats[0]

    label_counts = (
        F.sum(when(col("true_topic_id") == c, col("n")).otherwise(0)) for c in classes
    )
    texts = materialize(
        examples.groupBy("tokens")
        .agg(array(*label_counts).alias("votes"))
        .withColumn("text_id", monotonically_increasing_id())
    )
    counts = array(*(F.sum(col("votes")[index]) for index in range(len(classes))))
    terms = (
        texts.select("votes", explode("tokens").alias("term"))
        .groupBy("term")
        .agg(counts.alias("counts"), F.count("*").alias("holders"))
    )
    model = Classifier(materialize(terms), *class_stats)
    if all(recipe.kind not in _ESTIMATORS for recipe in recipes):
        return [model] * len(recipes)

    # A deterministic row order makes the random forest's sampling reproducible.
    train_df = materialize(
        _with_class_evidence(texts, model, col("votes"))
        .select(xxhash64("tokens").alias("order"), "evidence", posexplode("votes"))
        .toDF("order", "evidence", "label", "n")
        .filter(col("n") > 0)
        .repartition("order")
        .sortWithinPartitions("order", "label")
    ).withColumn("features", to_ml_vector(col("evidence")))

    def fit_pipeline(recipe: Recipe) -> PipelineModel | None:
        if recipe.kind not in _ESTIMATORS:
            return None
        estimator = _ESTIMATORS[recipe.kind](weightCol="n", **recipe.parameters)
        return Pipeline(stages=[estimator]).fit(train_df)

    return [replace(model, decider=fit_pipeline(recipe)) for recipe in recipes]


def _with_class_evidence(
    texts: DataFrame, model: Classifier, label_counts: Column | None = None
) -> DataFrame:
    """Add the ``evidence`` for each class to texts, which must have a unique ``text_id``.

    For training texts, pass their per-class ``label_counts``. Each text's own contribution is then
    subtracted from the term counts (leave-one-out), so its evidence resembles that of unseen text.
    """
    counts = [coalesce(col("counts")[i], lit(0)) for i in range(len(model.classes))]
    if label_counts is not None:
        counts = [
            count - col("occurrences") * label_counts[i]
            for i, count in enumerate(counts)
        ]
    total = sum(model.token_counts) + len(model.classes)
    token_shares = [(n_tokens + 1) / total for n_tokens in model.token_counts]
    ratios = (
        (count / share + _SMOOTHING) / col("all")
        for count, share in zip(counts, token_shares)
    )
    log_ratio_sums = (F.sum(col("occurrences") * log(ratio)) for ratio in ratios)
    extra_cols = [] if label_counts is None else [label_counts]
    text_terms = texts.select("text_id", *extra_cols, inline(count_terms("tokens")))
    evidence_by_text = (
        head_tail_join(text_terms, model.terms, ["term"], "holders")
        .withColumn(
            "all", aggregate(array(*counts), lit(_SMOOTHING), lambda acc, x: acc + x)
        )
        .groupBy("text_id")
        # Round off floating-point noise from summation order, so equal texts get equal evidence.
        .agg(
            transform(array(*log_ratio_sums), lambda value: F.round(value, 9)).alias(
                "evidence"
            )
        )
    )
    evidence = coalesce("evidence", array_repeat(lit(0.0), len(model.classes)))
    return texts.join(evidence_by_text, "text_id", "left").withColumn(
        "evidence", evidence
    )


def _predict_from_evidence(df: DataFrame, model: Classifier) -> DataFrame:
    if model.decider:
        features_df = df.withColumn("features", to_ml_vector(col("evidence")))
        scored = model.decider.transform(features_df)
        odds = from_ml_vector(col("probability"))
    else:
        log_priors = lit([math.log(count) for count in model.row_counts])
        scored = df
        odds = let_bind(
            zip_with("evidence", log_priors, lambda a, b: a + b), _logs_to_odds
        )
    max_odds = array_max("odds")
    topic_id = element_at(
        lit(model.classes), array_position("odds", max_odds).cast("int")
    )
    return scored.select(*df.columns, evaluate_once(odds=odds)).select(
        *df.columns,
        topic_id.cast("bigint").alias("topic_id"),
        (max_odds / aggregate("odds", lit(0.0), lambda acc, x: acc + x)).alias(
            "probability"
        ),
    )


def _logs_to_odds(logs: Column) -> Column:
    return let_bind(
        array_max(logs), lambda max_log: transform(logs, lambda x: exp(x - max_log))
    )


def _format_parameters(recipe: Recipe) -> str:
    return ", ".join(f"{name}={value}" for name, value in recipe.parameters.items())
