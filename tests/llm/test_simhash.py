import random

import numpy as np
import pytest
import xxhash

from newsloom.llm import simhash
from newsloom.llm.gray_index import GrayIndex, gray_rank
from tests.llm import samples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import create_df, rows


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def classes(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_brute_force(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_near_duplicate_fingerprints(count):
    """Generate chains and clusters of fingerprints by flipping 1-4 bits of an earlier one."""
    rng = random.Random(9)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 2**40 + 5, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("radius, exact", [(0, 0), (2, 0), (3, 0), (3, 0xF0F0F0)])
def test_gray_index_finds_exactly_the_pairs_within_hamming_radius(radius, exact):
    fingerprints = generate_near_duplicate_fingerprints(700)
    index = GrayIndex(np.array(fingerprints, np.uint64), exact)
    expected_pairs = [
        (a, b)
        for a, b in find_pairs_brute_force(fingerprints, radius)
        if a < b and not (a ^ b) & exact
    ]
    actual_pairs = index.fingerprints[
        np.stack(index.later_neighbours(np.arange(len(fingerprints)), radius))
    ]
    assert sorted(map(tuple, np.sort(actual_pairs.T).tolist())) == expected_pairs
    root_edges = zip(index.fingerprints.tolist(), index.roots(radius).tolist())
    assert classes(fingerprints, root_edges) == classes(fingerprints, expected_pairs)


def test_splitting_oversized_buckets_preserves_connected_components(spark, configure):
    configure(simhash.BUCKET_ROWS.key, 6)
    fingerprints = (
        np.array(generate_near_duplicate_fingerprints(500), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    edges = simhash.link_fingerprints(fingerprints_df, 2).collect()
    assert classes(fingerprints, edges) == classes(
        fingerprints, find_pairs_brute_force(fingerprints, 2)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(10)
    base_text = generate_text(rng, 300)
    variants = [f"{base_text} {generate_text(rng, n % 9)}" for n in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "É",
        "é",
        *variants,
        *[base_text] * 30,
        generate_text(rng, 70_000),
    ]
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    components = classes(fingerprints, find_pairs_brute_force(set(fingerprints), 2))
    assert 1 < max(map(len, components.values())) < len(set(fingerprints[11:51]))

    groups_df = simhash.find_near_duplicate_groups(
        samples.with_colliding_columns(documents(spark, texts))
    )
    actual = [
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in rows(groups_df)
    ]
    assert actual == [
        (doc_id, fp, min(map(fingerprints.index, components[fp])))
        for doc_id, fp in enumerate(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    records = [
        (5, "a b c"),
        (2, "A b  c"),
        (2, "A b  c"),
        (None, "a b c"),
        (2, "x y z"),
        (7, None),
    ]
    records += [(None, "only nulls"), (None, "only nulls"), (6, ""), (5, "on its own")]
    docs = create_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None) for row in records])
    deduplicated_df = simhash.drop_near_duplicates(samples.with_colliding_columns(docs))
    expected = [
        (None, "only nulls"),
        (2, "A b  c"),
        (2, "x y z"),
        (5, "on its own"),
        (6, ""),
    ]
    assert rows(deduplicated_df, "doc_id", "text") == expected
    samples.assert_input_columns_preserved(deduplicated_df)
