"""Common setup steps for queries over the article archive in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from newsloom.jobs import labelling
from newsloom.operators.catalog import parse_catalog
from newsloom.operators.corpus import clean_articles, count_all_terms, tokenize
from newsloom.operators.model import ScoringModel, build_catalog_terms, fit_corpus
from newsloom.operators.scoring import assign_best_topic
from newsloom.sources.scratch import materialize
from newsloom.sources.tables import Tables

CATALOGS = {"main": "topic_catalog", "fine": "fine_catalog"}


class Archive(Tables):
    """Query helpers for a data directory.

    ``passthrough_cols`` names the article columns to keep in addition to ``doc_id``.
    """

    def topics(self, catalog: str = "topic_catalog") -> DataFrame:
        return parse_catalog(self.read(catalog))

    def terms(self, catalog: str = "topic_catalog") -> DataFrame:
        return build_catalog_terms(self.topics(catalog), self.read("stop_words"))

    def corpus(self, *passthrough_cols: str) -> DataFrame:
        return clean_articles(self.articles(*passthrough_cols))

    def tokens(self, *passthrough_cols: str) -> DataFrame:
        return tokenize(self.corpus(*passthrough_cols), self.read("stop_words"))

    def all_term_counts(self, *passthrough_cols: str) -> DataFrame:
        """Return materialized docs with counts for every token."""
        return materialize(
            count_all_terms(self.corpus(*passthrough_cols), self.read("stop_words"))
        )

    def fit(self, *passthrough_cols: str) -> tuple[DataFrame, ScoringModel]:
        """Return docs with main catalog term counts, and the standard model fitted on them."""
        return fit_corpus(
            self.corpus(*passthrough_cols), self.topics(), self.read("stop_words")
        )

    def assignments(self, *passthrough_cols: str) -> DataFrame:
        return assign_best_topic(*self.fit(*passthrough_cols))

    def run(
        self, job: Callable[..., DataFrame], *input_tables: str, **options
    ) -> DataFrame:
        """Run a job on the named tables, with the archive's stop words and a new output directory."""
        stop_words_path = self.path("stop_words")
        return job(
            self.spark,
            *self.paths(*input_tables),
            self.output(),
            stop_words=stop_words_path,
            **options
        )

    def saved_model(self) -> str:
        """Fit the main catalog's model on the archive, save it, and return its path."""
        model_dir = self.output()
        input_paths = self.paths("articles", "topic_catalog")
        labelling.fit_idf_model(
            self.spark, *input_paths, model_dir, stop_words=self.path("stop_words")
        )
        return model_dir
