"""Test that k-means iterations do not rewrite the materialized vectors."""

import random

from newsloom.operators import clustering
from newsloom.operators.corpus import count_all_terms
from newsloom.sources.scratch import materialize
from tests.support import create_df, rows


def test_vectors_are_materialized_once_and_clustered_by_subject(spark, monkeypatch):
    materialized_columns = []

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(clustering, "materialize", materialize_spy)
    # Synthetic articles on three subjects with disjoint vocabularies.
    rng = random.Random(8)
    subjects = rng.choices("abc", k=2500)
    bodies = [
        " ".join(f"{subject}{n}" for n in rng.sample(range(12), 8))
        for subject in subjects
    ]
    corpus_df = create_df(spark, "doc_id bigint, content string", enumerate(bodies))
    docs_df = materialize(
        count_all_terms(corpus_df, create_df(spark, "word string", [("the",)]))
    )

    assignments = rows(
        clustering.cluster_docs(docs_df, k=3, iterations=2), "doc_id", "cluster_id"
    )
    assert len(assignments) == 2500 and {
        cluster_id for _, cluster_id in assignments
    } == {1, 2, 3}
    assert (
        len({(subjects[doc_id], cluster_id) for doc_id, cluster_id in assignments}) == 3
    )
    assert materialized_columns.count("unit") == 1
