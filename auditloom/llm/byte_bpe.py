"""Byte-level BPE backed by a SentencePiece model built directly from a ranked vocabulary.

Each byte is mapped to a unique character, so every token becomes an ordinary piece, scored by its negative rank.
SentencePiece merges the highest-scoring pair first, leftmost on ties, which matches the merge order of rank files.
Normalisation is the identity, and each match of the split pattern is encoded separately.
"""

import base64
import os
import struct
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.llm.arrays import lengths_to_offsets
from auditloom.llm.batches import MEGABYTE, list_array, apply_text_udf

# Pre-tokenization pattern used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

MAX_CACHED_PRE_TOKENS = 300_000

# Map bytes to code points starting at U+0100, which have no special meaning in SentencePiece.
_BYTE_TO_CODE_POINT = {byte: 0x100 + byte for byte in range(256)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

# Field numbers and enum values from SentencePiece's protobuf model format.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN_PIECE = 2
_TRAINER_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


class ByteBpe:
    """A byte-level BPE tokenizer whose ids are the ranks of ``tokens``. It has no special tokens.

    Attributes:
        model: the serialised SentencePiece model. It is shipped with each task, so executors need no vocabulary file.
    """

    def __init__(self, tokens: Sequence[bytes], split_pattern: str = SPLIT_PATTERN):
        if len(set(tokens)) != len(tokens) or not set(tokens) >= {
            bytes([byte]) for byte in range(256)
        }:
            raise ValueError(
                "the tokens must be distinct and include every single byte"
            )
        self.model = _serialize_model(tokens)
        self.split_pattern = split_pattern

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, split_pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a file with one Base64 token and its rank per line. Defaults to the 50k file in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        if set(by_rank) != set(range(len(by_rank))):
            raise ValueError("the ranks must run from 0 without a gap")
        return cls([by_rank[rank] for rank in range(len(by_rank))], split_pattern)

    def __getstate__(self) -> dict:
        return {"model": self.model, "split_pattern": self.split_pattern}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokenize = regex.compile(self.split_pattern).findall
        pre_tokens = [pre_tokenize(text) for text in texts.to_pylist()]
        cache = self._ids_by_pre_token
        if len(cache) > MAX_CACHED_PRE_TOKENS:
            cache.clear()
        cache_misses = [
            pre_token
            for pre_token in set().union(*pre_tokens)
            if pre_token not in cache
        ]
        cache.update(zip(cache_misses, self._merge(cache_misses)))
        packed = [
            b"".join(map(cache.__getitem__, text_pre_tokens))
            for text_pre_tokens in pre_tokens
        ]
        return list_array(
            np.frombuffer(b"".join(packed), "<i4"),
            lengths_to_offsets([len(ids) // 4 for ids in packed]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._token_bytes))
        )
        tokens = self._token_bytes.take(pc.if_else(in_vocabulary, flat_ids, None))
        decoded = pc.binary_join(
            list_array(
                tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _merge(self, pre_tokens: Sequence[str]) -> list[bytes]:
        """Apply BPE merges to each pre-token and return its ids packed as little-endian int32.

        A pre-token that is in the vocabulary maps to a single id, even if no sequence of merges produces it.
        """
        processor = self._processor
        unk_id = self._processor.unk_id()
        pieces = [_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        candidates = (
            zip(processor.piece_to_id(pieces), processor.encode(pieces, num_threads=1))
            if pieces
            else ()
        )
        token_ids = (
            ids if piece_id == unk_id else [piece_id] for piece_id, ids in candidates
        )
        return [struct.pack(f"<{len(ids)}i", *ids) for ids in token_ids]

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array([_from_piece(piece) for piece in pieces], pa.binary())

    @cached_property
    def _ids_by_pre_token(self) -> dict[str, bytes]:
        return {}


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each document's full text into a ``token_ids`` column, replacing any existing column of that name.

    Null or empty text produces no tokens. Rows are processed independently, so null ids and duplicate rows pass
    through, and empty input returns an empty result.
    """
    return docs.withColumn(
        "token_ids", apply_text_udf(tokenizer.encode, "array<int>", MEGABYTE)
    )


def decode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    The column is binary because a slice of a text's ids may end mid-character. Null or unknown ids produce null.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                tokenizer.decode(ids[start : start + 256])
                for start in range(0, len(ids) + 1, 256)
            ]
        )

    return docs.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def _to_piece(token: bytes) -> str:
    """Convert a token's bytes to a piece string.

    SentencePiece does not allow empty pieces, so an empty token gets a placeholder that no text maps to.
    """
    return token.decode("latin-1").translate(_BYTE_TO_CODE_POINT) or "<empty>"


def _from_piece(piece: str) -> bytes:
    return (
        b""
        if piece == _to_piece(b"")
        else piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    )


def _serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a BPE model whose ids are the token ranks. The required unknown piece comes last and is never used."""
    pieces = [
        {_PIECE_TEXT: _to_piece(token).encode(), _PIECE_SCORE: -float(rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _UNKNOWN_PIECE})
    disabled_options = dict.fromkeys(
        (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES), 0
    )
    normalizer_spec = {_NORMALIZER_NAME: b"identity", **disabled_options}
    settings = {
        _MODEL_TRAINER: _encode_protobuf_message({_TRAINER_MODEL_TYPE: _BPE}),
        _MODEL_NORMALIZER: _encode_protobuf_message(normalizer_spec),
    }
    return b"".join(
        _encode_protobuf_message({_MODEL_PIECE: _encode_protobuf_message(piece)})
        for piece in pieces
    ) + _encode_protobuf_message(settings)


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Encode fields, keyed by field number, in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
