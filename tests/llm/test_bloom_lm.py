"""Tests for the Bloom filter language model against exact n-gram counts and on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from keyloom.llm import bloom, bloom_lm, queries
from keyloom.llm.bloom_lm import BloomLanguageModel, ModelSettings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_dataframe,
    assign_ids,
    generate_text,
    read_document_texts,
    words_at_spaces,
)

RNG = random.Random(2)
TRAINING = assign_ids(
    [*(generate_text(RNG, RNG.randrange(60), 50) for _ in range(80)), *EDGE_CASE_TEXTS]
)
SCORED = assign_ids(
    [*(generate_text(RNG, RNG.randrange(60), 90) for _ in range(30)), *EDGE_CASE_TEXTS]
)


def tokens(text):
    return [*words_at_spaces(text), None]


def reference_unigram_scores(training_texts, texts_to_score):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in texts_to_score.items():
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(math.log10((count + 1) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), pytest.approx(score)


def make_exact_count_scorer(training_texts, settings):
    counts = Counter()
    for text in training_texts:
        padded = [None, *tokens(text)]
        for end in range(2, len(padded) + 1):
            counts.update(
                tuple(padded[end - size : end])
                for size in range(1, min(settings.order, end) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    floors = settings.level_floors()
    level_counts = settings.level_counts()
    quantised = Counter(
        {
            ngram: level_counts[np.searchsorted(floors, n, "right")]
            for ngram, n in counts.items()
        }
    )

    def score(text):
        padded, log_prob = (None, *tokens(text)), 0
        for end in range(2, len(padded) + 1):
            prob = (quantised[padded[end - 1 : end]] + 1) / (
                sum(unigram_counts) + len(unigram_counts) + 1
            )
            for size in range(2, min(settings.order, end) + 1):
                if context_count := quantised[padded[end - size : end - 1]]:
                    weight = settings.smoothing * context_count**0.75
                    prob = (quantised[padded[end - size : end]] + weight * prob) / (
                        context_count + weight
                    )
            log_prob += math.log10(min(prob, 1))
        return log_prob

    return score


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.arange(80_000, dtype=np.uint64)
    bits = np.zeros(5000, np.uint64)
    bloom.add(bits, keys[:40_000])
    is_member = bloom.holds(bits, keys, 0, len(bits))
    assert is_member[:40_000].all()
    assert is_member[40_000:].mean() < 0.05


def test_oversized_filter_matches_exact_counts_with_and_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom_lm, "_SHARD_GRAMS", 9000)
    settings = ModelSettings(bits_per_entry=8192)
    model = BloomLanguageModel.train(to_dataframe(spark, TRAINING), settings)
    assert model.n_shards > 3
    score = make_exact_count_scorer(TRAINING.values(), settings)
    expected = pytest.approx({doc_id: score(text) for doc_id, text in SCORED.items()})
    assert dict(model.score(to_dataframe(spark, SCORED)).collect()) == expected
    monkeypatch.setattr(bloom_lm, "_SHARD_GRAMS", 50)
    assert (
        dict(model.score(to_dataframe(spark, SCORED), broadcast_bytes=0).collect())
        == expected
    )

    unigram_scores = model.vocabulary.score(
        to_dataframe(spark, SCORED), broadcast_tokens=5
    )
    assert sorted(map(tuple, unigram_scores.collect())) == sorted(
        reference_unigram_scores(TRAINING.values(), SCORED)
    )


@pytest.mark.parametrize("level_ratio", [1.5, 1.01])
def test_partitioned_scoring_matches_broadcast_including_false_positives(
    spark, monkeypatch, level_ratio
):
    monkeypatch.setattr(bloom_lm, "_SHARD_GRAMS", 9000)
    monkeypatch.setattr(bloom_lm, "_PORTION_BYTES", 20_000)
    model = BloomLanguageModel.train(
        to_dataframe(spark, TRAINING), ModelSettings(level_ratio=level_ratio)
    )
    duplicates = {1000 + i: "the " * 500 for i in range(300)}
    for texts in (SCORED | duplicates, {1: None}, {}):
        documents = to_dataframe(spark, texts)
        expected = pytest.approx(dict(model.score(documents).collect()))
        assert dict(model.score(documents, broadcast_bytes=0).collect()) == expected


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = BloomLanguageModel.train(to_dataframe(spark, []))
    assert model.vocabulary.n_tokens == 0
    assert {
        row.score for row in model.score(to_dataframe(spark, SCORED)).collect()
    } == {0}


def test_query_has_exact_baseline_and_beats_it_on_held_out_documents(spark, data_root):
    texts = read_document_texts(data_root / "sf0.01")
    rows = queries.language_model_scores(spark, str(data_root / "sf0.01")).collect()
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    base_scores = sorted(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    )
    assert base_scores == sorted(
        reference_unigram_scores(training_texts.values(), texts)
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in training_texts.values())
    }
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == texts.keys() - training_texts.keys()
    assert np.mean([row.base_score < row.score < 0 for row in held_out]) > 0.9
