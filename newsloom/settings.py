"""Size thresholds at which operators switch execution strategy. They never affect results.

Each can be set like any Spark config, for example ``--conf spark.newsloom.broadcastBytes=0``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config for which Spark has no per-operation option."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


# Maximum size of a broadcast lookup table. Larger tables use a salted shuffle join.
MAX_BROADCAST_BYTES = ConfigLimit("spark.newsloom.broadcastBytes", 64 * 1024 * 1024)

# Maximum length of a word list inlined in a plan as a hash set. Longer lists use a join.
MAX_INLINE_WORDS = ConfigLimit("spark.newsloom.inlineWords", 20_000)

# Maximum catalog terms scored with per-row expressions. Larger catalogs use a join.
MAX_ROW_SCORED_TERMS = ConfigLimit("spark.newsloom.rowScoredTerms", 250)

# Maximum terms searched for individually in each text. Larger sets use a join on substrings.
MAX_SEARCHED_TERMS = ConfigLimit("spark.newsloom.searchedTerms", 256)

# Maximum rows numbered in a single task. Larger inputs are numbered per range partition.
MAX_SINGLE_TASK_ROWS = ConfigLimit("spark.newsloom.singleTaskRows", 5_000)

# Maximum items per side when a task generates pairs from a set. Larger sets are split into blocks.
MAX_PAIRED_ITEMS = ConfigLimit("spark.newsloom.pairedItems", 256)

# Maximum terms, summed across articles, per segment of the related-article search.
MAX_SEGMENT_TERMS = ConfigLimit("spark.newsloom.segmentTerms", 1 << 19)

# Maximum terms, summed across articles, that one task weights and then sorts or groups by article.
MAX_WEIGHTED_TERMS = ConfigLimit("spark.newsloom.weighedTerms", 1 << 20)

# Maximum order lines per task during the initial load of a stored basket table.
MAX_BASKET_LINES = ConfigLimit("spark.newsloom.basketLines", 1 << 19)

# Number of consecutive keys per partition of a new stored table.
MAX_KEYS_PER_RANGE = ConfigLimit("spark.newsloom.keysPerRange", 1 << 22)
