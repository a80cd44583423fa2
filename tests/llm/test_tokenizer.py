import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from newsloom.llm.piece_lattice import Lattice
from newsloom.llm.queries import encoded
from newsloom.llm.tokenizer import DEFAULT_MODEL, Tokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df, rows

PIECE_SCORES_STRATEGY = st.dictionaries(
    st.text("abc", min_size=2, max_size=4), st.integers(-6, -1), max_size=25
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("  \n\teeth.=-1é漢🦖", k=rng.randrange(80)))
        for _ in range(300)
    ]
    padded_texts = [" " * n + "a" + " " * n for n in range(40)]
    long_texts = [generate_text(rng, 20_000, lang) for lang in SYLLABLES]
    return [
        *EDGE_CASE_TEXTS[1:],
        "<s> <unk> <0x41></s>",
        *random_texts,
        *padded_texts,
        *long_texts,
    ]


def merged(text, priorities):
    symbols = list(text)
    while True:
        pairs = [a + b for a, b in zip(symbols, symbols[1:])]
        candidates = [
            (-priorities[pair], pos)
            for pos, pair in enumerate(pairs)
            if pair in priorities
        ]
        if not candidates:
            return symbols
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [pairs[pos]]


def best_segmentation_score(text, scores):
    prefixes = (piece for piece in scores if text.startswith(piece))
    return max(
        (scores[p] + best_segmentation_score(text[len(p) :], scores) for p in prefixes),
        default=0,
    )


@settings(max_examples=400, deadline=None, database=None)
@given(PIECE_SCORES_STRATEGY, st.text("abc", max_size=10))
def test_lattice_best_path_matches_brute_force(piece_scores, text):
    scores = {"a": -3, "b": -3, "c": -3, **piece_scores}
    assert Lattice(scores, byte_pair=True).best_path(text) == merged(text, scores)
    path = Lattice(scores, byte_pair=False).best_path(text)
    assert "".join(path) == text and sum(
        map(scores.get, path)
    ) == best_segmentation_score(text, scores)


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, model_file, texts):
    tokenizer = Tokenizer(spark)
    reference = SentencePieceProcessor(model_file=str(model_file))
    ids_df = documents(spark, texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    actual = rows(ids_df.withColumn("text", tokenizer.decode("ids")))
    assert actual == [
        (doc_id, reference.encode(text), text) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_ids_match_sentencepiece(
    spark, model_file, texts, tmp_path, byte_fallback
):
    # Build a synthetic unigram model: same pieces, random scores, extra whitespace removed.
    model = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(2)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece in model.pieces:
        piece.score = -rng.randrange(1000, 9000) / 512
    if not byte_fallback:
        del model.pieces[3:259]
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())

    tokenizer = Tokenizer(spark, str(path))
    reference = SentencePieceProcessor(model_file=str(path))
    truncated_texts = [text[:400] for text in texts]
    actual = rows(
        documents(spark, truncated_texts).select("doc_id", tokenizer.encode("text"))
    )
    assert actual == list(enumerate(reference.encode(truncated_texts)))


def test_decode_handles_null_special_and_out_of_range_ids(spark):
    id_lists = [None, [], [1, 2], [0], [32_000], [-1], [None], [3 + 0xFF]]
    ids_df = create_df(spark, "n int, ids array<int>", enumerate(id_lists))
    decoded = [
        text for _, text in rows(ids_df.select("n", Tokenizer(spark).decode("ids")))
    ]
    assert decoded == [None, "", "", "⁇ ", None, None, None, "�"]


def test_encode_handles_edge_case_rows(spark):
    docs = with_colliding_columns(documents(spark, [None, "", "a▁b"]))
    expected = [(0, None, 0, True), (1, [], 0, True), (2, [264, 287], 2, False)]
    assert rows(encoded(docs.union(docs))) == [
        row for row in expected for _ in range(2)
    ]
    assert encoded(docs.limit(0)).isEmpty()
