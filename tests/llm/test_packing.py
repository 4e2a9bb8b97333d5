"""Tests for tokenization, packing plans and the round trip between documents and packed sequences."""

import math
import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyloom.llm import arrays, queries, tokens
from keyloom.llm.packing import split_documents, pack_pieces, assemble_sequences
from keyloom.llm.packing_plan import pack_best_fit, plan_sequences
from keyloom.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_dataframe,
    assign_ids,
    generate_text,
    read_document_texts,
)

FRAGMENTS = [
    *" \n\t\r.,'sa1é😀中\x00\x1c\x85\xa0 　×",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "é",
]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    definitions = (
        (tokenizer_dir / name).read_text()
        for name in (DEFAULT_TOKENIZER, "word_bpe_49k.json")
    )
    return [
        (Encoder(definition), Tokenizer.from_str(definition))
        for definition in definitions
    ]


def count_sequences(patterns):
    return sum(pattern.count for pattern in patterns)


def assert_gapless(pieces, capacity):
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
        | st.text(max_size=9),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=400)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    for encoder, tokenizer in encoders:
        token_ids = arrays.lists(
            *encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
        )
        assert token_ids.to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_cache_eviction_bounds_memory_and_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    encoder, tokenizer = encoders[0]
    for start in range(0, 2000, 20):
        text = " ".join(f"word{i} and" for i in range(start, start + 30))
        assert (
            encoder.encode(pa.array([text.encode()]))[0].tolist()
            == tokenizer.encode(text).ids
        )
    assert encoder._remembered.nbytes < 4000


@given(
    st.data(),
    st.integers(1, 80),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.25, 1]),
)
@settings(deadline=None, max_examples=300)
def test_plan_assigns_each_piece_once_within_capacity(
    data, capacity, n_groups, small_fraction
):
    histogram = data.draw(
        st.dictionaries(
            st.integers(1, capacity), st.integers(1, 9) | st.integers(1, 10**13)
        )
    )
    packed_counts = Counter()
    for runs, count in plan_sequences(histogram, capacity, n_groups, small_fraction):
        assert count > 0
        assert 0 < sum(length * n_pieces for length, n_pieces in runs) <= capacity
        for length, n_pieces in runs:
            packed_counts[length] += n_pieces * count
    assert packed_counts == histogram


def test_plan_uses_fewer_sequences_than_best_fit():
    histogram = {510: 6 * 10**9, 270: 6 * 10**9, 260: 6 * 10**9, 230: 12 * 10**9}
    assert count_sequences(pack_best_fit([], histogram, 1000)) == 11 * 10**9
    assert count_sequences(plan_sequences(histogram, 1000, 5, 0.2)) == pytest.approx(
        9 * 10**9, abs=2
    )


def test_documents_round_trip_through_packed_sequences(spark, encoders):
    rng = random.Random(1)
    texts = assign_ids(
        [
            *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
            " a" * 63,
            " a" * 64,
            *EDGE_CASE_TEXTS,
        ]
    )
    with_conflicting_columns = split_documents(
        to_dataframe(spark, texts), capacity=64
    ).selectExpr("*", "0 number", "0 offset")
    packed = pack_pieces(with_conflicting_columns, capacity=64, n_groups=16)
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    pieces = packed.orderBy("piece").collect()
    restored = {doc_id: [] for doc_id in texts}
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert_gapless(pieces, 64)
    for doc_id, text in texts.items():
        assert restored[doc_id] == [
            *encoders[0][1].encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    with pytest.raises(ValueError, match="do not fit"):
        pack_pieces(packed.drop("token_ids"), capacity=63)


def test_query_sequence_count_is_near_lower_bound(spark, data_root, encoders):
    data_dir = data_root / "sf0.01"
    texts = read_document_texts(data_dir)
    pieces = queries.packed_pieces(spark, str(data_dir)).collect()
    encodings = encoders[0][1].encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    tokens_by_doc = {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encodings)
    }
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_tokens)
        )
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert assert_gapless(pieces, 1024) <= 1.01 * math.ceil(n_tokens / 1024)
