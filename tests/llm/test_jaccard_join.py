"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

import itertools
import random
from fractions import Fraction

import pytest

from keyloom.llm import jaccard_join, queries
from keyloom.llm.jaccard_join import (
    SimilaritySettings,
    choose_size_boundary,
    find_similar_pairs,
    similarity_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    to_dataframe,
    assign_ids,
    generate_text,
    read_document_texts,
    words_at_spaces,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = words_at_spaces(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    exact_threshold = Fraction(str(threshold))
    for (id_a, a), (id_b, b) in itertools.combinations(sorted(shingle_sets.items()), 2):
        if (
            a
            and min(len(a), len(b)) >= threshold * max(len(a), len(b)) - 1
            and len(a & b) >= exact_threshold * len(a | b)
        ):
            yield id_a, id_b, len(a & b) / len(a | b)


def reference_clusters(texts, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for id_a, id_b, _ in brute_force_similar_pairs(shingle_sets, threshold):
        clusters.update(
            dict.fromkeys(merged := clusters[id_a] | clusters[id_b], merged)
        )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def corpus(seed):
    """Generate chain- and star-shaped near-duplicate clusters around the threshold, plus short small-vocabulary texts."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(25):
        variants = [
            generate_text(rng, rng.choice([12, 25, 60, 200]), rng.choice([6, 2000]))
        ]
        for _ in range(rng.randrange(12)):
            variants.append(edited(rng, rng.choice(variants), rng.randrange(3)) or "x")
        texts += variants
    return assign_ids(
        texts + [generate_text(rng, rng.randrange(1, 14), 4) for _ in range(120)], seed
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(2, 0.7, boundary=20)],
    ids=repr,
)
def test_similarity_classes_match_connected_components(spark, similarity):
    texts = corpus(seed=1)
    expected = reference_clusters(texts, similarity.shingle_words, similarity.threshold)
    assert_same_rows(
        similarity_classes(to_dataframe(spark, texts), similarity).collect(), expected
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(1, 0.5, boundary=9),
        SimilaritySettings(2, 0.8, subset_size=3, boundary=58),
    ],
    ids=repr,
)
def test_finds_all_similar_pairs_below_above_and_across_size_boundary(
    spark, similarity
):
    texts = corpus(seed=2)
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
        if shingle_set
    }
    pairs, members = find_similar_pairs(to_dataframe(spark, texts), similarity)
    assert_same_rows(
        pairs.collect(),
        brute_force_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()},
            similarity.threshold,
        ),
    )
    assert_same_rows(
        members.collect(),
        [
            (doc_id, len(shingle_set), canonical_ids.get(shingle_set, doc_id))
            for doc_id, shingle_set in shingle_sets.items()
        ],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rng = random.Random(3)
    original = generate_text(rng, 200)
    texts = [f"{edited(rng, original, 1)} copy{i}" for i in range(1500)] + [
        original
    ] * 500
    result = similarity_classes(to_dataframe(spark, enumerate(texts)))
    assert result.groupBy("component_id").count().collect() == [(0, 2000)]
    assert sum(candidate_counts) < 30 * 1500


def test_size_boundary_minimizes_total_cost():
    assert choose_size_boundary([(10, 1, 5), (40, 4, 9), (20, 6, 5), (80, 90, 7)]) == 41
    assert choose_size_boundary([(10, 9, 5)]) == choose_size_boundary([]) == 0


def test_query_matches_brute_force_clusters(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = reference_clusters(read_document_texts(data_dir), 3, 0.9)
    assert_same_rows(
        queries.near_duplicate_classes(spark, str(data_dir)).collect(), expected
    )
