"""Tests for substring deduplication against brute-force counts of all substrings of the threshold length."""

import hashlib
import random
from collections import Counter

import pytest

from keyloom.llm import queries, suffix_dedup
from keyloom.llm.suffix_dedup import remove_repeats
from keyloom.session import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_dataframe,
    assign_ids,
    generate_text,
    read_document_texts,
)
from tests.support import assert_same_rows


def reference_duplicate_spans(texts, length):
    texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[start : start + length]
        for data in texts.values()
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in texts.items():
        spans = []
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        yield doc_id, len(data), spans, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


def corpus(length):
    """Generate excerpts of one passage, many within a byte of the threshold length, and within-document duplicates."""
    rng = random.Random(length)
    passage = generate_text(rng, 3 * length).replace("7", "é")

    def sample_excerpt():
        start = rng.randrange(len(passage) - length)
        return passage[
            start : start
            + rng.choice([length - 9, length - 1, length, length + 1, 2 * length])
        ]

    texts = [
        generate_text(rng, rng.randrange(30))
        + sample_excerpt()
        + generate_text(rng, rng.randrange(3))
        for _ in range(25)
    ]
    for size in (length - 1, length, length + 1):
        duplicate, frequent_suffix = (
            rng.randbytes(size).hex()[:size] for _ in range(2)
        )
        texts += [
            duplicate,
            duplicate,
            "z" * size,
            f"{duplicate[::-1]}|{duplicate[::-1]}",
        ]
        texts += [
            f"{generate_text(rng, 9)}{chr(200 + i)}|{frequent_suffix}"[
                : None if i % 2 else -1
            ]
            for i in range(12)
        ]
    source_text = rng.randbytes(length).hex()
    return assign_ids(
        [
            *texts,
            "abc" * length,
            source_text[: length - 1],
            source_text[length - 1 : length + 9],
            source_text,
            *EDGE_CASE_TEXTS,
        ]
    )


@pytest.mark.parametrize(("length", "spacing"), [(400, 64), (50, 5), (13, 1), (2, 64)])
def test_removed_spans_match_reference_across_partitions_and_batches(
    spark, monkeypatch, length, spacing
):
    monkeypatch.setattr(suffix_dedup, "_LANE_SUFFIXES", 8)
    texts = corpus(length)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 150}):
        rows = remove_repeats(to_dataframe(spark, texts), length, spacing).collect()
    assert_same_rows(rows, reference_duplicate_spans(texts, length))


def test_query_returns_hash_of_deduplicated_text(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_duplicate_spans(
            read_document_texts(data_dir), 400
        )
    ]
    assert_same_rows(queries.removed_repeats(spark, str(data_dir)).collect(), expected)
