"""Tests for greedy string tiling against a reference implementation and on injected benchmark items."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import queries
from keyloom.llm.decontamination import find_benchmark_overlaps, find_greedy_tiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    to_dataframe,
    assign_ids,
    generate_text,
    read_document_texts,
    words_at_punctuation,
)
from tests.support import assert_same_rows, rows_of


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        match_lengths = {}
        for item_pos in reversed(range(len(item))):
            for text_pos in (
                pos
                for pos, word in enumerate(text)
                if word is not None and word == item[item_pos]
            ):
                match_lengths[item_pos, text_pos] = (
                    match_lengths.get((item_pos + 1, text_pos + 1), 0) + 1
                )
        neg_length, item_pos, text_pos = min(
            ((-length, *start) for start, length in match_lengths.items()),
            default=(0, 0, 0),
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((item_pos, text_pos, -neg_length))
        item[item_pos : item_pos - neg_length] = text[
            text_pos : text_pos - neg_length
        ] = [None] * -neg_length


@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.randoms(use_true_random=False),
    st.integers(1, 6),
)
@settings(deadline=None, max_examples=200)
def test_greedy_tiles_match_reference(item, rng, min_match):
    text = [
        word for _ in range(4) for word in item[rng.randrange(30) : rng.randrange(61)]
    ]
    assert find_greedy_tiles(item, text, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


def test_overlaps_match_brute_force_tiling(spark):
    rng = random.Random(1)
    boilerplate = "Which of the following statements is true?"
    items = [generate_text(rng, rng.randrange(6, 30), 8) for _ in range(8)]
    items += [
        f"{boilerplate} {generate_text(rng, n_words)}"
        for n_words in (0, 3, 7, 7, 8, 20)
    ]
    texts = [generate_text(rng, rng.randrange(80), 8) for _ in range(25)] + [
        f"{generate_text(rng, 9)} {boilerplate}",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(rng, 5)} {edited(rng, item, 3).upper()}, {generate_text(rng, 5)}"
        for item in items * 2
    ]
    expected = []
    for doc_id, text in assign_ids(texts).items():
        for item_id, item in enumerate(map(words_at_punctuation, items)):
            tiles = reference_greedy_tiling(item, words_at_punctuation(text), 3)
            expected.append(
                (doc_id, item_id, sum(tile[2] for tile in tiles) / len(item), tiles)
            )
    overlaps = find_benchmark_overlaps(
        to_dataframe(spark, assign_ids(texts)),
        to_dataframe(spark, enumerate(items), "item_id"),
        3,
        0.6,
    )
    assert_same_rows(overlaps.collect(), [row for row in expected if row[2] >= 0.6])


def test_detects_reordered_and_null_id_items_but_not_repeated_partial_match(spark):
    rng = random.Random(2)
    first, second, third = (
        " ".join(f"{prefix}{i}" for i in range(8)) for prefix in "abc"
    )
    texts = {
        1: f"{third}. {generate_text(rng, 50_000)} {first}\n{second}",
        2: f"{first} " * 9,
        3: "short item",
        4: "v w x y z",
    }
    items = [
        (7, f"{first} {second} {third}"),
        (5, f"{first} {second} {third}"),
        (5, "short item"),
        (6, None),
        (8, ""),
    ]
    benchmark = to_dataframe(
        spark, [*items, (None, "v w x y z")], "item_id"
    ).selectExpr("*", "0 AS doc_id", "0 AS item")
    overlaps = find_benchmark_overlaps(to_dataframe(spark, texts), benchmark)
    assert sorted(rows_of(overlaps)) == [
        (1, 5, 1.0, [(0, 50_008, 16), (16, 0, 8)]),
        (4, None, 1.0, [(0, 0, 5)]),
    ]
    assert find_benchmark_overlaps(
        to_dataframe(spark, texts), benchmark.limit(0)
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    data_dir = data_root / "sf0.01"
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    items = [" ".join(words_at_punctuation(item.text)) for item in benchmark]
    texts = {
        doc_id: " ".join(words_at_punctuation(text))
        for doc_id, text in read_document_texts(data_dir).items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    flags = queries.benchmark_contamination(spark, str(data_dir)).select(
        "doc_id", "contaminated"
    )
    assert dict(flags.collect()) == expected
