"""Jobs that train classifiers on the labelled news.

Each writes ``model`` and its CSV reports under an output directory that must not already exist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from newsloom.functions.dates import utc_year
from newsloom.jobs.inputs import load_tokenized_corpus, load_topics
from newsloom.operators import classifiers, evaluation
from newsloom.operators.corpus import count_listed_tokens
from newsloom.operators.labelled_news import with_true_topic
from newsloom.operators.model import build_catalog_terms, fit_docs, get_matchable_terms
from newsloom.operators.scoring import assign_best_topic
from newsloom.reporting import log_rows
from newsloom.sources import filesystem, readers, writers
from newsloom.sources.scratch import checkpoint, materialize

_HEADLINE_RECIPES = {"linear": classifiers.LINEAR, "forest": classifiers.FOREST}


def classify_headlines(
    spark: SparkSession,
    labelled: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    kind: str = "linear",
    train_year: int = 2016,
    test_year: int = 2017,
) -> DataFrame:
    """Train a ``linear`` or ``forest`` headline classifier on one year and test it on another.

    Reports accuracy, the confusion matrix, and each topic's precision, recall and F1.
    """
    if kind not in _HEADLINE_RECIPES:
        raise ValueError(
            f"Unknown classifier '{kind}'; choose from {', '.join(_HEADLINE_RECIPES)}"
        )
    filesystem.require_path_absent(spark, output)
    news = readers.read_labelled_news(spark, labelled)
    topics = load_topics(spark, catalog)
    stop_words_df = readers.read_stop_words(spark, stop_words)
    train_df, test_df = (
        news.filter(col("news_year") == str(y)) for y in (train_year, test_year)
    )

    examples = classifiers.tokenize_headlines(
        classifiers.count_headlines_by_class(train_df, topics), stop_words_df
    )
    model = classifiers.train(examples, _HEADLINE_RECIPES[kind])
    if model is not None:
        model.save(f"{output}/model")
        model = classifiers.Classifier.load(spark, f"{output}/model")
    headlines = classifiers.tokenize_headlines(
        test_df.select("news").distinct(), stop_words_df
    )
    predictions = materialize(classifiers.predict(headlines, model))

    eval_df = classifiers.count_headlines_by_class(test_df, topics).join(
        predictions, "news"
    )
    confusion = checkpoint(evaluation.confusion_matrix(eval_df, weight="n"))
    _write_and_report(output, "confusion", confusion)
    _write_and_report(output, "accuracy", evaluation.accuracy(confusion))
    _write_and_report(
        output, "class_metrics", evaluation.class_metrics(confusion, topics)
    )
    return predictions


def tune_headline_classifier(
    spark: SparkSession,
    labelled: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate headline classifier types and hyperparameters, and save the best model."""
    filesystem.require_path_absent(spark, output)
    headline_counts = classifiers.count_headlines_by_class(
        readers.read_labelled_news(spark, labelled), load_topics(spark, catalog)
    )
    examples = classifiers.tokenize_headlines(
        headline_counts, readers.read_stop_words(spark, stop_words)
    )
    metrics, best_model = classifiers.cross_validate(examples, folds=folds)
    best_model.save(f"{output}/model")
    _write_and_report(output, "metrics", metrics)
    return metrics


def classify_articles(
    spark: SparkSession,
    corpus: str,
    labelled: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    train_year: int = 2016,
) -> DataFrame:
    """Train on one year's articles with labelled headlines, then classify the whole archive.

    Reports accuracy on the held-out labelled articles, alongside the catalog's cosine similarity
    baseline.
    """
    filesystem.require_path_absent(spark, output)
    topics = load_topics(spark, catalog)
    tokenized = load_tokenized_corpus(
        spark, corpus, stop_words, "title", "published_at"
    )
    split_col = (
        when(col("true_topic_id").isNull(), "unlabelled")
        .when(utc_year("published_at") == train_year, "train")
        .otherwise("held_out")
    )
    news = readers.read_labelled_news(spark, labelled)
    splits = materialize(
        with_true_topic(tokenized.drop("tokens"), news, topics).select(
            "doc_id", split_col.alias("data_role"), "true_topic_id"
        )
    )
    tokens = tokenized.select("doc_id", "tokens")
    examples = tokens.join(splits.filter("data_role = 'train'"), "doc_id").withColumn(
        "n", lit(1)
    )
    model = classifiers.train(examples, classifiers.BAYES)
    if model is not None:
        model.save(f"{output}/model")
    predicted_topics = classifiers.predict(tokens, model).drop("probability")
    predictions = materialize(splits.join(predicted_topics, "doc_id"))

    terms = build_catalog_terms(topics, readers.read_stop_words(spark, stop_words))
    docs = materialize(count_listed_tokens(tokens, get_matchable_terms(terms)))
    cosine_predictions = splits.join(
        assign_best_topic(docs, fit_docs(docs, terms)), "doc_id"
    )
    model_accuracy, cosine_accuracy = (
        evaluation.accuracy(
            evaluation.confusion_matrix(df.filter("data_role = 'held_out'"))
        ).withColumn("method", lit(method))
        for method, df in (("classifier", predictions), ("cosine", cosine_predictions))
    )
    _write_and_report(
        output, "accuracy", checkpoint(model_accuracy.unionByName(cosine_accuracy))
    )
    return predictions


def _write_and_report(output: str, name: str, df: DataFrame) -> None:
    writers.write_csv(df, f"{output}/{name}")
    log_rows(f"{name}:", df)
