"""Shuffle-free SentencePiece encoding (using streaming Viterbi) and decoding.

The `sentencepiece` package is only used to load the vocabulary and normalise the text. Token ids
come from `viterbi.Segmenter` and match the package's output for unigram and BPE models.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payscope.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    python_values,
    from_byte_buffer,
)
from payscope.llm.documents import sanitized_text
from payscope.llm.tasks import with_computed_columns
from payscope.llm.tokenizer import (
    SPACE_MARK,
    CachedEncoder,
    build_split_table,
    broadcast_model,
)
from payscope.llm.viterbi import Segmenter
from payscope.llm.worker_memory import kept_while_used

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BYTE_PAIR = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an `ids` column of token ids, without BOS or EOS. Null or empty text has no tokens."""
    model = broadcast_model(docs.sparkSession, model_file)

    def encode_batch(texts: pa.Array) -> list:
        return [_get_worker_codec(model.value).encode(texts)]

    return with_computed_columns(
        docs, encode_batch, [sanitized_text()], "ids array<int>"
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`.

    Null lists and control ids produce no text. Null and out-of-vocabulary ids decode as the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = broadcast_model(df.sparkSession, model_file)

    def decode_batch(ids: pa.Array) -> list:
        return [_get_worker_codec(model.value).decode(ids)]

    return with_computed_columns(
        df, decode_batch, [col("ids").cast("array<bigint>")], "decoded string"
    )


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Run `encode` and `decode` in a single pass to show where tokenization is lossy."""
    model = broadcast_model(docs.sparkSession, model_file)

    def round_trip_batch(texts: pa.Array) -> list:
        codec = _get_worker_codec(model.value)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return with_computed_columns(
        docs, round_trip_batch, [sanitized_text()], "ids array<int>, decoded string"
    )


class PieceCodec:
    """Batch encoder and decoder for a single SentencePiece model."""

    def __init__(self, model: bytes):
        self._reader = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        piece_types = list(map(_get_type_field, _get_submessages(model, _PIECE_FIELD)))
        model_type = _get_type_field(b"".join(_get_submessages(model, _TRAINER_FIELD)))
        custom_types = {*piece_types} - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        if custom_types or model_type not in (_UNIGRAM, _BYTE_PAIR):
            raise ValueError(
                "Only unigram and byte-pair models without custom pieces can be used"
            )
        self._ids = {
            processor.id_to_piece(i): i
            for i, kind in enumerate(piece_types)
            if kind == _NORMAL
        }
        self._byte_ids = {
            int(processor.id_to_piece(i)[1:-1], 16): i
            for i, kind in enumerate(piece_types)
            if kind == _BYTE
        }
        scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._segmenter = Segmenter(scores, byte_pair=model_type == _BYTE_PAIR)
        # All paths converge at a boundary no piece spans, so each pre-token is segmented only once.
        split_table = build_split_table(scores)
        if not self._byte_ids:
            # Without byte fallback, consecutive unknowns share one id, so split only at known spaces.
            split_table &= (np.arange(256) == ord(" ")) & (SPACE_MARK in scores)
        self._encoder = CachedEncoder(
            partial(map, self._ids_of), split_table, self._normalized
        )

        surfaces = {
            i: piece.replace(SPACE_MARK, " ").encode() for piece, i in self._ids.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(piece_types))], pa.binary()
        )
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._trims = processor.normalize(" ") == ""
        self._spaced = {
            i: piece for piece, i in self._ids.items() if piece[0] == SPACE_MARK
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids, offsets = self._encoder.ids(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._reader.unk_id()
        )
        data, piece_offsets = to_byte_buffer(self._surfaces.take(ids))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        raw_texts = python_values(from_byte_buffer(data, piece_offsets[offsets]))
        prefix_lengths = map(self._n_hidden_spaces, np.split(ids, offsets[1:-1]))
        return [_decode_utf8(raw[n:]) for raw, n in zip(raw_texts, prefix_lengths)]

    def _n_hidden_spaces(self, ids: np.ndarray) -> int:
        """Count leading spaces to strip: the dummy prefix, plus extra ones if the model trims."""
        n_spaces = 0
        for i in map(int, ids if self._adds_space or self._trims else ()):
            n_spaces += i in self._spaced
            keep_trimming = self._trims and self._spaced.get(i) == SPACE_MARK
            if not (keep_trimming or self._reader.is_control(i)):
                break
        return n_spaces

    def _normalized(self, texts: pa.Array) -> pa.Array:
        normalized = map(self._reader.normalize, python_values(texts))
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.large_string()
        )

    def _ids_of(self, text: str) -> Iterator[int]:
        prev_is_unknown = False
        for piece in self._segmenter.pieces(text.replace(" ", SPACE_MARK)):
            if piece in self._ids:
                yield self._ids[piece]
            elif self._byte_ids:
                yield from (self._byte_ids[byte] for byte in piece.encode())
            elif not prev_is_unknown:
                yield self._reader.unk_id()
            prev_is_unknown = piece not in self._ids


@kept_while_used
def _get_worker_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "\ufffd", raw.decode(errors="surrogateescape"))


def _get_submessages(model: bytes, field_number: int) -> list[bytes]:
    return [
        value for number, value in _iter_proto_fields(model) if number == field_number
    ]


def _get_type_field(message: bytes) -> int:
    """Return the piece type or model type from a protobuf message. Both default to 1."""
    return dict(_iter_proto_fields(message)).get(_TYPE_FIELD, 1)


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        fixed_size = {1: 8, 5: 4}.get(tag & 7)
        value, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
        if tag & 7:
            value, pos = message[pos : pos + value], pos + value
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    if message[pos] < 0x80:
        return message[pos], pos + 1
    high_bits, end = _read_varint(message, pos + 1)
    return high_bits << 7 | message[pos] & 0x7F, end
