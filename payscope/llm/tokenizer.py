"""Tokenization with cached pre-tokens: frequently repeated substrings that no token crosses.

Split points come from a lookup table indexed by adjacent byte pairs. For SentencePiece, the table
is derived from the vocabulary. For a `tokenizers` file, it is the finest candidate that preserves
the token ids of a set of edge-case texts. If no table qualifies, texts are encoded unsplit.
"""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from payscope.llm.arrays import to_byte_buffer, python_values, from_byte_buffer
from payscope.llm.words import Words
from payscope.llm.worker_memory import kept_while_used

ID_TYPE = np.dtype("<u4")
SPACE_MARK = "▁"
MAX_MODEL_BYTES = 256 * 2**20
NO_SPLITS = np.zeros((256, 256), bool)

_CACHE_ENTRIES = 600_000
_LASTING_ENTRIES = 400_000
_MAX_CACHED_LENGTH = 32
_MISS_BATCH_SIZE = 4096
_END_OF_LATIN_LETTERS = 0x250
_PUNCTUATION = '.,:;!?)"*#$%&'

_EDGE_CASE_TEXTS = [
    "It's 12,  isn't it, Mr. Été?\n Yes\u00a0  \t é \u0301x...\n\n\nNo.\r\n",
    "  b   c\u00a0   d \u2581 e.g., \ufb01 e\u0301 \U000e0041\U000e0042 ",
    "".join(f" words{mark}{mark} a{mark}b" for mark in _PUNCTUATION),
    "Word",
    " ",
]

BatchEncodeFn = Callable[[list[str]], Iterable[Iterable[int]]]


def broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    """Broadcast a tokenizer file. Relative paths are resolved against `TOKENIZER_DIR`."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), model_path)
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(path.read_bytes())


def pre_tokens(texts: pa.Array, split_table: np.ndarray) -> Words:
    """Split the texts between adjacent bytes `a` and `b` wherever `split_table[a, b]` is true."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = from_byte_buffer(data, boundaries).view(pa.large_string())
    return Words.of(parts, np.searchsorted(boundaries, offsets))


def build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a table that splits at character boundaries whose byte pair occurs in no piece."""
    split_table = np.ones((256, 256), bool)
    split_table[:, 0x80:0xC0] = False
    vocab_bytes = b"\xff".join(
        piece.replace(SPACE_MARK, " ").encode() for piece in pieces
    )
    data = np.frombuffer(vocab_bytes, np.uint8)
    split_table[data[:-1], data[1:]] = False
    return split_table


class CachedEncoder:
    """Encodes texts one pre-token at a time, with a bounded cache of the results.

    `prepare` preprocesses whole texts before they are split and passed to `encode_batch`.
    """

    def __init__(
        self,
        encode_batch: BatchEncodeFn,
        split_table: np.ndarray = NO_SPLITS,
        prepare: Callable[[pa.Array], pa.Array] = lambda texts: texts,
    ):
        self._encode_all = encode_batch
        self._cuts = split_table
        self._prepare = prepare
        self._known: dict[str, bytes] = {}

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split each text into pre-tokens whose concatenated ids equal those of the full text."""
        return pre_tokens(self._prepare(texts), self._cuts)

    def packed_ids(self, distinct_pre_tokens: pa.Array) -> list[bytes]:
        """Return the token ids of each pre-token, packed as bytes."""
        if len(self._known) > _CACHE_ENTRIES:
            # Frequent pre-tokens tend to appear early, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _LASTING_ENTRIES))
        strings = python_values(distinct_pre_tokens)
        packed = list(map(self._known.get, strings))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        for start in range(0, len(misses), _MISS_BATCH_SIZE):
            batch = misses[start : start + _MISS_BATCH_SIZE]
            for i, ids in zip(batch, self._encode_all([strings[i] for i in batch])):
                packed[i] = array("I", ids).tobytes()
                if len(strings[i]) <= _MAX_CACHED_LENGTH:
                    self._known[strings[i]] = packed[i]
        return packed

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        parts = self.pre_tokens(texts)
        packed = pa.array(self.packed_ids(parts.distinct), pa.large_binary())
        data, offsets = to_byte_buffer(packed.take(parts.codes))
        return data.view(ID_TYPE), offsets[parts.offsets] // ID_TYPE.itemsize


def library_encoder(model: bytes) -> CachedEncoder:
    """Load a `tokenizers` or `sentencepiece` model, without added tokens, truncation or padding."""
    baseline, candidates, added_tokens = (
        _json_encoder_candidates
        if model.startswith(b"{")
        else _sentencepiece_encoder_candidates
    )(model)
    texts = pa.array([*_EDGE_CASE_TEXTS, *added_tokens])
    expected = baseline.ids(texts)[0]
    return next(
        (
            encoder
            for encoder in candidates
            if np.array_equal(encoder.ids(texts)[0], expected)
        ),
        baseline,
    )


@kept_while_used
def worker_encoder(model: bytes) -> CachedEncoder:
    """Return this worker's encoder for a model, reusing it and its cache across tasks."""
    return library_encoder(model)


def _sentencepiece_encoder_candidates(
    model: bytes,
) -> tuple[CachedEncoder, list[CachedEncoder], list[str]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    # The appended field sets `normalizer_spec.add_dummy_prefix` to false.
    no_prefix_processor = sentencepiece.SentencePieceProcessor(
        model_proto=model + b"\x1a\x02\x18\x00"
    )
    prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""

    def prepare(texts: pa.Array) -> pa.Array:
        spaced = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(spaced, 0, 0, prefix)
        )

    split_table = build_split_table(map(processor.id_to_piece, range(len(processor))))
    candidate = CachedEncoder(
        partial(no_prefix_processor.encode, num_threads=1), split_table, prepare
    )
    return CachedEncoder(partial(processor.encode, num_threads=1)), [candidate], []


def _json_encoder_candidates(
    model: bytes,
) -> tuple[CachedEncoder, list[CachedEncoder], list[str]]:
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    char_mapping = _build_char_mapping(tokenizer)
    tokenize = tokenizer.model.tokenize
    is_plain_word = re.compile(
        f" ?[a{''.join(map(chr, char_mapping)).strip()}]+"
    ).fullmatch

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_pre_tokens(parts: list[str]) -> Iterator[list[int]]:
        # Normalization and pre-tokenization cost three times as much as the model, so skip them
        # for plain words, which only need a character mapping.
        for part in parts:
            if is_plain_word(part):
                yield [token.id for token in tokenize(part.translate(char_mapping))]
            else:
                yield encode(part)

    coarse = NO_SPLITS.copy()
    coarse[0x21:0x7F, 0x20] = True
    fine = NO_SPLITS.copy()
    fine[0x21:, 0x20] = fine[:, 0x0A] = fine[0x0A, :] = True
    fine[np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))] = (
        True
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    candidates = [
        CachedEncoder(encode_pre_tokens, split_table) for split_table in (fine, coarse)
    ]
    return CachedEncoder(partial(map, encode)), candidates, added_tokens


def _build_char_mapping(tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Map a leading space and each mid-word Latin letter to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    letters = filter(str.isalpha, map(chr, range(_END_OF_LATIN_LETTERS)))
    parts_by_code = {ord(letter): pre_tokenize(f"a{letter}a") for letter in letters}
    letter_mapping = {
        code: parts[0][1:-1] for code, parts in parts_by_code.items() if len(parts) == 1
    }
    return {ord(" "): pre_tokenize(" a")[-1][:-1], **letter_mapping}
