"""SentencePiece encoding and decoding of text columns, without a shuffle.

Token ids match those of the SentencePiece library for both unigram and BPE models.
"""

import itertools
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from newsloom.llm.piece_lattice import Lattice
from newsloom.llm.workers import map_texts, share

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol that represents a space in SentencePiece model files.
_SPACE_MARK = "▁"
_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_WORD_LENGTH = 32


class Tokenizer:
    """Column functions for a SentencePiece model, by default ``$TOKENIZER_DIR/<DEFAULT_MODEL>``.

    Null input returns null, and an empty string returns no ids. No BOS or EOS token is added.
    Out-of-vocabulary characters fall back to their UTF-8 bytes, or to the unknown id if the model
    has no byte pieces. Models with user-defined or unused pieces are rejected.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        path = (
            Path(model_path)
            if model_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self._codec = share(spark, _read_model(path.read_bytes()))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an ``array<int>`` of token ids."""
        codec = self._codec
        return map_texts(text, lambda texts: codec.value.encode(texts), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, returning null if any id is null or out of vocabulary."""
        codec = self._codec
        return arrow_udf(lambda id_lists: codec.value.decode(id_lists), "string")(ids)

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``round_trip``, true if they decode to the input.

        ``round_trip`` is false when encoding is lossy, for example for a literal U+2581.
        """
        codec = self._codec

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            is_lossless = pc.equal(codec.value.decode(ids), texts).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, is_lossless], ["token_ids", "round_trip"]
            )

        return map_texts(
            text, encode_and_verify_batch, "token_ids array<int>, round_trip boolean"
        )


class _Codec(dict):
    """Encoder and decoder for one model, with a bounded cache from words to packed token ids."""

    def __init__(
        self,
        *,
        ids: dict[str, int],
        scores: dict[str, float],
        surfaces: list[bytes],
        byte_ids: dict[int, int],
        unknown_id: int,
        byte_pair: bool,
        adds_space: bool,
        normalizing_model: bytes | None,
    ) -> None:
        self._ids = ids
        self._scores = scores
        self._byte_pair = byte_pair
        self._surfaces = pa.array(surfaces, pa.binary())
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._prefix = " " if adds_space else ""
        self._normalizing_model = normalizing_model
        self._alphabet = frozenset(piece for piece in ids if len(piece) == 1)
        # Pre-tokenize only at boundaries no piece can span, so words can be encoded independently.
        if any(" " in piece.lstrip(" ") for piece in ids):
            self._words = re.compile(r".+", re.DOTALL)
        elif any("\n" in piece for piece in ids) or not byte_ids:
            self._words = re.compile(r" *+[^ ]+| +")
        else:
            self._words = re.compile(r" *+[^ \n]+| +|\n")

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = [
            b"".join(map(self.__getitem__, self._words.findall(self._normalize(raw))))
            for raw in texts.cast(pa.binary()).to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces)))
        surfaces = self._surfaces.take(pc.if_else(in_vocab, ids, None))
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        pieces = pa.ListArray.from_arrays(offsets, surfaces, mask=id_lists.is_null())
        texts = [
            (
                None
                if raw is None
                else raw.decode(errors="replace").removeprefix(self._prefix)
            )
            for raw in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def __missing__(self, word: str) -> bytes:
        ids = (
            self._known(word)
            if self._alphabet.issuperset(word)
            else self._partly_known(word)
        )
        packed = array("i", ids).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self._forget_newer_half()
            self[word] = packed
        return packed

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached early."""
        for _ in range(len(self) // 2):
            self.popitem()

    def _known(self, span: str) -> list[int]:
        return [self._ids[piece] for piece in self._lattice.best_path(span)]

    def _partly_known(self, word: str) -> list[int]:
        ids = []
        for in_vocab, characters in itertools.groupby(
            word, self._alphabet.__contains__
        ):
            span = "".join(characters)
            if in_vocab:
                ids += self._known(span)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in span.encode()]
            else:
                ids.append(self._unknown_id)
        return ids

    def _normalize(self, raw: bytes | None) -> str:
        if not raw:
            return ""
        text = raw.decode(errors="replace")
        text = (
            self._normalizer.normalize(text)
            if self._normalizing_model
            else self._prefix + text
        )
        return text.replace(_SPACE_MARK, " ")

    @cached_property
    def _lattice(self) -> Lattice:
        return Lattice(self._scores, self._byte_pair)

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._normalizing_model)


def _read_model(model_bytes: bytes) -> _Codec:
    model = ModelProto.FromString(model_bytes)
    piece_type = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and byte-pair models are supported.")
    if trainer.treat_whitespace_as_suffix:
        raise ValueError(
            "Models that attach spaces to the ends of words are not supported."
        )

    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for token_id, entry in enumerate(model.pieces):
        if entry.type == piece_type.NORMAL:
            piece = entry.piece.replace(_SPACE_MARK, " ")
            ids[piece], scores[piece] = token_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == piece_type.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte] = token_id
            surfaces.append(bytes([byte]))
        elif entry.type in (piece_type.UNKNOWN, piece_type.CONTROL):
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_type.UNKNOWN
                else b""
            )
        else:
            raise ValueError(
                f"User-defined and unused pieces are not supported: {entry.piece!r}"
            )

    needs_normalization = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    return _Codec(
        ids=ids,
        scores=scores,
        surfaces=surfaces,
        byte_ids=byte_ids,
        unknown_id=trainer.unk_id,
        byte_pair=trainer.model_type == TrainerSpec.BPE,
        adds_space=normalizer.add_dummy_prefix,
        normalizing_model=model_bytes if needs_normalization else None,
    )
