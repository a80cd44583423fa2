"""Access to the input tables in a data directory, each stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom.sources import readers, schemas
from newsloom.sources.scratch import create_scratch_dir


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def paths(self, *names: str) -> list[str]:
        return [self.path(name) for name in names]

    def output(self) -> str:
        """Return a new scratch directory path for a job's output."""
        return create_scratch_dir(self.spark, "output")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def articles(self, *extra_columns: str) -> DataFrame:
        """Read ``doc_id``, ``content`` and any ``extra_columns`` from the articles table."""
        corpus = readers.read_corpus(self.spark, self.path("articles"))
        return corpus.select("doc_id", *extra_columns, "content")
