"""Tests for toxicity scoring on held-out documents. The insults are made-up words."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from keyloom.llm import queries, toxicity
from keyloom.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel, TrainingSettings
from tests.llm.corpora import EDGE_CASE_TEXTS, to_dataframe, generate_text

INSULTS = ["grumpnoodle", "snarfwit", "blorg", "dunderplank"]
LABELS_SCHEMA = "doc_id LONG, toxic INT"


def generate_document(rng, is_toxic):
    words = generate_text(rng, rng.randrange(20, 300)).split()
    for _ in range(is_toxic * (2 + len(words) // 50)):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", ",", "!"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    texts = {doc_id: generate_document(rng, doc_id % 5 == 0) for doc_id in range(400)}
    texts |= {
        doc_id: f"{texts[0]} harmless gardening advice {doc_id}"
        for doc_id in range(400, 900, 5)
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts] + [
        (1, None),
        (5, 0),
        (None, 1),
        (9999, 1),
    ]
    return to_dataframe(spark, texts), spark.createDataFrame(
        labels, LABELS_SCHEMA
    ).selectExpr("*", "'x' AS text")


def test_classifies_unseen_documents_without_bias_from_training_duplicates(
    spark, training
):
    rng = random.Random(2)
    toxic = [generate_document(rng, True) for _ in range(40)] + [
        f"{generate_text(rng, 20_000)} {generate_document(rng, True) * 30}".upper()
    ]
    clean = [generate_document(rng, False) for _ in range(80)] + [
        "harmless gardening advice " * 3,
        *EDGE_CASE_TEXTS,
    ]
    scores = (
        ToxicityModel.train(*training)
        .score(to_dataframe(spark, enumerate(toxic + clean)))
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert sorted(
        row.doc_id for row in scores if row.score >= REJECTION_THRESHOLD
    ) == list(range(len(toxic)))


def test_training_sample_respects_document_and_byte_limits(training):
    assert (
        len(
            toxicity._sample_labelled_documents(
                *training, TrainingSettings(max_documents=7)
            )
        )
        == 14
    )
    sample = toxicity._sample_labelled_documents(
        *training, TrainingSettings(max_bytes=5000)
    )
    assert 5000 < sum(map(len, sample["text"].to_pylist())) <= 10_000


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(0, 1)]])
def test_scores_are_zero_when_training_lacks_a_class(spark, training, labels):
    model = ToxicityModel.train(
        training[0], spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert {row.score for row in model.score(training[0]).collect()} == {0}


def test_trains_on_minimal_dataset(spark):
    documents = to_dataframe(spark, {1: None, 2: "one"})
    model = ToxicityModel.train(
        documents, spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert all(0 <= row.score <= 1 for row in model.score(documents).collect())


def test_query_has_high_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = dict(
        zip(
            *pq.read_table(data_dir / "labels.parquet", columns=["doc_id", "toxic"])
            .to_pydict()
            .values()
        )
    )
    rows = queries.toxicity_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.95
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
