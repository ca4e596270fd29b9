"""Tests for token counts, SentencePiece and packing against the reference tokenizer libraries."""

import random
import zlib
from collections import Counter
from itertools import accumulate, cycle, islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from payscope.llm import jobs, sentence_pieces
from payscope.llm.packing import assemble_sequences, pack_documents, shortest_pack_first
from payscope.llm.token_counts import TokenCountCache, count_tokens
from payscope.llm.tokenizer import library_encoder
from payscope.llm.viterbi import Segmenter
from tests.helpers import assert_same_rows, group_by_key
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]

# Protobuf fields appended to a model file override its settings: model type and whitespace handling.
AS_UNIGRAM = b"\x12\x02\x18\x01"
DROPS_EXTRA_SPACES = b"\x1a\x02\x20\x01"


def encode_with_library(path, texts) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode(texts)
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def generate_random_texts(n_texts: int) -> list[str]:
    rng = random.Random(0)
    source = (
        "".join(text[:90] for text in EDGE_CASE_TEXTS if text) + "The Été, straße.\n"
    )

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(16)]

    return [
        "".join(sample_substring() for _ in range(rng.randrange(8)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_pre_tokenization_preserves_token_ids(tokenizer_dir, file):
    texts = generate_random_texts(5000)
    encoder = library_encoder((tokenizer_dir / file).read_bytes())
    ids, offsets = encoder.ids(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == encode_with_library(tokenizer_dir / file, texts)
    assert len(encoder.pre_tokens(pa.array(["three short words"])).codes) == 3


def test_encodes_whole_texts_when_pre_tokenization_is_unsupported(tokenizer_dir):
    model = (tokenizer_dir / TOKENIZER_FILES[0]).read_bytes() + DROPS_EXTRA_SPACES
    texts = generate_random_texts(300)
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert library_encoder(model).ids(pa.array(texts))[0].tolist() == sum(expected, [])


def test_token_counts_match_reference(spark, corpus_dir, texts, tokenizer_dir):
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), len(ids), len(ids) > 4096)
        for doc_id, ids in zip(
            texts,
            encode_with_library(tokenizer_dir / TOKENIZER_FILES[0], texts.values()),
        )
    ]
    assert_same_rows(jobs.token_counts(spark, corpus_dir), expected)


def test_token_counts_with_small_cache_match_reference_without_shuffle(
    spark, corpus_dir, texts, tokenizer_dir, capsys
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    counts_df = count_tokens(docs_df, TOKENIZER_FILES[1], table_slots=7).select(
        "doc_id", "n_tokens"
    )
    expected_counts = map(
        len, encode_with_library(tokenizer_dir / TOKENIZER_FILES[1], texts.values())
    )
    assert_same_rows(counts_df, zip(texts, expected_counts))
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_cache_stores_most_frequent_pre_tokens(tokenizer_dir):
    encoder = library_encoder((tokenizer_dir / TOKENIZER_FILES[0]).read_bytes())
    cache = TokenCountCache(encoder, pa.array(["the the rare"]), n_slots=1)
    token_counts, misses = cache.look_up(pa.array([" the", " rare", " unseen"]))
    assert token_counts[0] == 1 and misses.tolist() == [1, 2]


def test_viterbi_ids_match_reference_and_round_trip(
    spark, corpus_dir, texts, tokenizer_dir
):
    expected = [
        (doc_id, len(ids), ids, "▁" not in (texts[doc_id] or ""))
        for doc_id, ids in zip(
            texts,
            encode_with_library(tokenizer_dir / TOKENIZER_FILES[0], texts.values()),
        )
    ]
    result_df = jobs.sentence_piece_round_trip(spark, corpus_dir).drop("decoded_sha256")
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("change", [b"", DROPS_EXTRA_SPACES])
def test_codec_matches_reference_on_random_texts(tokenizer_dir, change):
    model = (tokenizer_dir / TOKENIZER_FILES[0]).read_bytes() + change
    texts = generate_random_texts(5000)
    codec = sentence_pieces.PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids) == reference.decode(ids.to_pylist())


def test_unigram_segmentation_scores_at_least_as_high_as_reference(
    tokenizer_dir, sample_texts
):
    model = (tokenizer_dir / TOKENIZER_FILES[0]).read_bytes() + AS_UNIGRAM
    reference = SentencePieceProcessor(model_proto=model)
    words = [
        word
        for word in " ".join(sample_texts.values())[:9000].split()
        if word.isalpha()
    ]
    actual = sentence_pieces.PieceCodec(model).encode(pa.array(words)).to_pylist()
    assert reference.decode(actual) == words
    for actual_ids, reference_ids in zip(actual, reference.encode(words)):
        assert sum(map(reference.get_score, actual_ids)) >= sum(
            map(reference.get_score, reference_ids)
        )


def test_decode_handles_arbitrary_and_invalid_ids(spark, tokenizer_dir):
    rng = random.Random(0)
    reference = SentencePieceProcessor(str(tokenizer_dir / TOKENIZER_FILES[0]))
    id_lists = [
        [1, *rng.choices([0, 28705, *range(130, 300)], k=6), 2] for _ in range(300)
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": [*id_lists, None, [], [None, -1, 2**40]]})
    )
    expected = [*reference.decode(id_lists), "", "", reference.decode([0, 0, 0])]
    assert [
        row.decoded
        for row in sentence_pieces.decode(ids_df, TOKENIZER_FILES[0]).collect()
    ] == expected


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=3), st.integers(-9, -1)),
    st.text("ab", max_size=13),
)
def test_unigram_segmentation_is_optimal(multi_char_scores, text):
    scores = {"a": -4, "b": -5, **multi_char_scores}

    def compute_best_score(suffix: str) -> int:
        path_scores = (
            scores[p] + compute_best_score(suffix[len(p) :])
            for p in scores
            if suffix.startswith(p)
        )
        return max(path_scores, default=0)

    pieces = list(Segmenter(scores, byte_pair=False).pieces(text))
    assert "".join(pieces) == text and sum(
        map(scores.get, pieces)
    ) == compute_best_score(text)


@pytest.mark.parametrize("byte_pair", [False, True])
def test_segmenter_streams_pieces_from_unbounded_input(byte_pair):
    segmenter = Segmenter({"a": -5, "b": -5, "c": -5, "ab": -1, "bc": -2}, byte_pair)
    assert list(islice(segmenter.pieces(cycle("abc")), 1000)) == ["ab", "c"] * 500


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_packing_patterns_cover_histogram_exactly(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * count for length, count in pattern.contents)
            <= 32
        )
        packed_counts.update(
            {length: count * pattern.n_packs for length, count in pattern.contents}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_shortest_pack_is_filled_first():
    contents = {
        pattern.contents for pattern in shortest_pack_first({7: 1, 6: 1, 2: 1}, 10)
    }
    assert contents == {((7, 1),), ((6, 1), (2, 1))}


def test_packing_places_every_token_once_with_little_padding(
    spark, corpus_dir, texts, tokenizer_dir
):
    assert_valid_packing(
        jobs.sequence_packing(spark, corpus_dir).collect(), texts, tokenizer_dir
    )


def test_documents_that_pack_poorly_are_split_further(spark, tmp_path, tokenizer_dir):
    rng = random.Random(0)
    texts = {
        i: " ".join(rng.choices("abc", k=3300 if i < 9 else 1700)) for i in range(500)
    }
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_valid_packing(
        jobs.sequence_packing(spark, str(tmp_path)).collect(), texts, tokenizer_dir
    )


def assert_valid_packing(pieces: list, texts: dict, tokenizer_dir) -> None:
    pieces_by_doc = group_by_key((piece.doc_id, piece) for piece in sorted(pieces))
    for doc_id, ids in zip(
        texts, encode_with_library(tokenizer_dir / TOKENIZER_FILES[1], texts.values())
    ):
        ids, doc_pieces = np.array([*ids, 1], "<u4"), pieces_by_doc.pop(doc_id)
        assert [0, *accumulate(p.length for p in doc_pieces)] == [
            *(p.start for p in doc_pieces),
            len(ids),
        ]
        for p in doc_pieces:
            assert (p.ids_crc32, p.doc_tokens) == (
                zlib.crc32(ids[p.start :][: p.length]),
                len(ids),
            )
    sequences = group_by_key(
        (piece.sequence_id, (piece.offset, piece.length)) for piece in pieces
    )
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert not pieces_by_doc and sum(p.length for p in pieces) > 0.99 * 2048 * len(
        sequences
    )


def test_sequences_are_padded_and_do_not_depend_on_row_order(spark):
    def build_sequences(rows: list, n_partitions: int) -> list:
        pieces_df = pack_documents(
            create_documents_df(spark, rows, n_partitions),
            TOKENIZER_FILES[1],
            end_id=1,
            capacity=8,
        )
        sequences = sorted(
            assemble_sequences(pieces_df, pad_id=0, capacity=8).collect()
        )
        return [
            (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
        ]

    rows = [(1, "a a a a a a"), (2, "b b b b b b"), (3, "a"), (4, None), (5, "")]
    actual = build_sequences(rows, 1)
    assert actual == build_sequences(rows[::-1], 4)
    padded_sequences = [([0], [token_id] * 6 + [1, 0]) for token_id in (320, 321)]
    assert sorted(actual) == [*padded_sequences, ([0, 2, 3], [320, 1, 1, 1])]
