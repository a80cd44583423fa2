"""Command-line interface with one subcommand per job, plus ``query`` for registered queries.

A job's positional parameters become required arguments, and keyword-only parameters become options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import (
    backfill,
    baskets,
    classifiers,
    discovery,
    ingest,
    labelling,
    search,
    trends,
    updates,
)
from newsloom.plans.registry import QUERIES
from newsloom.reporting import log
from newsloom.session import build_session
from newsloom.sources.scratch import scratch_scope
from newsloom.streaming import baskets as basket_streams
from newsloom.streaming import counts, feed


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a registered query on a directory of Parquet tables."""
    return QUERIES[name](spark, data_dir)


JOBS = (
    labelling.assign_topics,
    labelling.fit_idf_model,
    labelling.label_csv_deliveries,
    backfill.backfill_assignments,
    labelling.catalog_migration,
    labelling.compare_text_rules,
    labelling.refine_catalog,
    trends.topic_trends,
    trends.topic_headlines,
    trends.corpus_topic_trends,
    trends.legacy_trend_chart,
    ingest.ingest_corpus_csv,
    ingest.load_topic_catalog,
    ingest.ingest_labelled_news,
    ingest.ingest_order_lines,
    ingest.normalize_vectors,
    updates.merge_article_feed,
    updates.upsert_assignments,
    updates.refresh_idf_model,
    updates.restate_topic_trends,
    updates.update_story_threads,
    updates.compact_table,
    discovery.discover_topics,
    discovery.discover_and_assign,
    discovery.extend_catalog,
    discovery.article_topic_mixtures,
    discovery.choose_topic_count,
    classifiers.classify_headlines,
    classifiers.tune_headline_classifier,
    classifiers.classify_articles,
    search.index_archive,
    search.search_archive,
    baskets.build_baskets,
    baskets.import_legacy_baskets,
    feed.stream_assign_topics,
    feed.stream_daily_topic_counts,
    feed.stream_topic_bursts,
    feed.stream_live_topic_totals,
    counts.stream_topic_trends,
    counts.stream_document_frequency,
    basket_streams.stream_baskets,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="newsloom", description="Run a newsloom job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "'")
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, job, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="also write the result as Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job, show_rows, save_path = (args.pop(name) for name in ("job", "show", "save"))
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)

    spark = build_session(f"newsloom {job.__name__}")
    with scratch_scope(spark):
        result_df = job(spark, **args)
        if save_path:
            result_df.write.parquet(save_path)
            result_df = spark.read.schema(result_df.schema).parquet(save_path)
        if show_rows:
            result_df.show(show_rows, truncate=80)


def _add_argument(
    subparser: argparse.ArgumentParser, job: Callable, parameter: inspect.Parameter
) -> None:
    if parameter.kind is not parameter.KEYWORD_ONLY:
        choices = sorted(QUERIES) if (job, parameter.name) == (query, "name") else None
        help_text = "one of: %(choices)s" if choices else None
        subparser.add_argument(
            parameter.name,
            metavar=parameter.name.upper(),
            choices=choices,
            help=help_text,
        )
        return
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is bool:
        subparser.add_argument(flag, action="store_true")
        return
    subparser.add_argument(
        flag,
        type=next(iter(typing.get_args(annotation)), annotation),
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s" if parameter.default else None,
    )
