"""Near-duplicate document detection using SimHash.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact duplicates
cost one entry. Two fingerprints within Hamming distance ``r`` match on at least one of any
``r + 1`` disjoint bit masks, so they share the bucket for that mask and value. Oversized buckets
are split the same way on their remaining bits, which bounds shard size without losing any edges.
Each shard searches its buckets with a Gray-order index and emits at most one edge per entry.
"""

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from newsloom.llm.gray_index import GrayIndex
from newsloom.llm.workers import map_texts
from newsloom.operators.components import connected_components
from newsloom.operators.joins import fits_broadcast, lookup_join
from newsloom.operators.shards import apply_to_shards, compute_shard_count
from newsloom.settings import ConfigLimit
from newsloom.sources.scratch import checkpoint, materialize

# Maximum number of fingerprints per bucket, and the target number per shard.
BUCKET_ROWS = ConfigLimit("spark.newsloom.llm.bucketRows", 1 << 16)

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of each text as a ``bigint``.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes, counting repeated shingles. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null or blank text hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        raw = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(
            [_simhash(text.lower().split(), shingle_words) for text in raw], pa.int64()
        )

    return map_texts(text, fingerprint_batch, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every ``doc_id, text`` row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the row's connected component, and is null only if all of its ids are null.
    Duplicate rows are preserved, and other columns are ignored.
    """
    hashed_df = _compute_fingerprints(docs, shingle_words)
    groups = _group_fingerprints(hashed_df, max_distance).select(
        "fingerprint", "component_id"
    )
    return lookup_join(hashed_df, groups, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Rows are returned unchanged. Null ids sort last, and if several rows share the smallest id,
    only one is kept. ``docs`` is scanned up to three times.
    """
    hashed_df = _compute_fingerprints(docs, shingle_words)
    members = lookup_join(
        hashed_df, _group_fingerprints(hashed_df, max_distance), "fingerprint"
    )
    # Rows are keyed by id and text hash. List only keys to drop and kept keys that have duplicates.
    duplicate_keys = materialize(
        members.groupBy("identity")
        .agg(
            every(col("identity") == col("keeper")).alias("stays"),
            count("*").alias("n"),
        )
        .filter(~col("stays") | (col("n") > 1))
        .drop("n")
    )
    can_broadcast = fits_broadcast(duplicate_keys)
    keyed_df = docs.select(_row_key(), struct("*").alias("doc"))
    deduped_df = lookup_join(
        keyed_df, duplicate_keys, "identity", "left_anti", can_broadcast
    )
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        retained_df = lookup_join(
            keyed_df, retained_keys, "identity", "left_semi", can_broadcast
        )
        deduped_df = deduped_df.unionByName(retained_df.dropDuplicates(["identity"]))
    return deduped_df.select("doc.*")


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting all distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 0 <= max_distance <= 16:
        raise ValueError("The distance must be between 0 and 16 bits.")
    spark = fingerprints.sparkSession
    max_rows = max(BUCKET_ROWS.of(spark), 2**max_distance)
    n_shards = compute_shard_count(
        spark, (max_distance + 1) * fingerprints.count(), max_rows
    )
    entries = _bucket_fingerprints(fingerprints, max_distance, max_rows).select(
        "fingerprint",
        "mask",
        pmod(xxhash64("mask", "value"), lit(n_shards)).alias("shard"),
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        hashes, masks = (
            shard[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
        )
        edges = []
        for mask in np.unique(masks):
            index = GrayIndex(np.unique(hashes[masks == mask]), mask)
            edges.append(np.stack([index.fingerprints, index.roots(max_distance)]))
        src, dst = np.hstack(edges).view(np.int64)
        return pa.table({"one": src[src != dst], "other": dst[src != dst]})

    return apply_to_shards(
        entries, find_shard_edges, "one bigint, other bigint", n_shards
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority_bits.tobytes(), signed=True)


def _row_key() -> Column:
    """Build a key that distinguishes different texts sharing an id and sorts by id, nulls last."""
    is_null_id = isnull("doc_id").alias("no_id")
    text_hash = xxhash64("text").alias("digest")
    return struct(is_null_id, "doc_id", text_hash).alias("identity")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return materialize(docs.select("doc_id", _row_key(), fingerprint_col))


def _group_fingerprints(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint, keeper, component_id`` for fingerprints in multi-row groups."""
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("n")
        )
    )
    edges = link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    components = materialize(
        connected_components(edges).select(
            col("node").alias("fingerprint"), "component"
        )
    )
    members = (
        distinct_df.join(components, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("n") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    members = materialize(members)
    canonical_keys = members.groupBy("component").agg(F.min("first").alias("keeper"))
    return materialize(
        lookup_join(members, canonical_keys, "component").select(
            "fingerprint", "keeper", col("keeper.doc_id").alias("component_id")
        )
    )


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Return ``fingerprint, mask, value``, with at most ``max_rows`` rows per mask and value."""
    bucket_cols = ["mask", "value"]
    entries, masks, done_dfs = (
        fingerprints.withColumn("mask", lit(0).cast("bigint")),
        {0},
        [],
    )
    while True:
        refined = {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        map_args = ", ".join(
            f"{m}L, array({', '.join(f'{r}L' for r in refined[m])})" for m in refined
        )
        entries = entries.select(
            "fingerprint", explode(expr(f"map({map_args})[mask]")).alias("mask")
        ).withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
        capacity = F.pow(2, 64 - bit_count("mask"))
        oversized = checkpoint(
            entries.groupBy(bucket_cols)
            .count()
            .filter(least("count", capacity) > max_rows)
        )
        masks = set(oversized.agg(collect_set("mask")).first()[0])
        if not masks:
            return reduce(DataFrame.unionByName, done_dfs, entries)
        can_broadcast = fits_broadcast(oversized)
        done_dfs.append(
            lookup_join(entries, oversized, bucket_cols, "left_anti", can_broadcast)
        )
        entries = materialize(
            lookup_join(entries, oversized, bucket_cols, "left_semi", can_broadcast)
        )


def _refine_mask(mask: int, n_parts: int) -> list[int]:
    """Split a signed mask's unset bits into ``n_parts`` disjoint sets and extend it with each."""
    unset_bits = [
        bit for bit in (*(1 << pos for pos in range(63)), -1 << 63) if not mask & bit
    ]
    return [mask | sum(unset_bits[part::n_parts]) for part in range(n_parts)]
