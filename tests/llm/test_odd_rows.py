"""Tests that every document operator handles nulls, duplicates, conflicting columns and empty input consistently."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, rand

from keyloom.llm.bloom_lm import BloomLanguageModel
from keyloom.llm.decontamination import find_benchmark_overlaps
from keyloom.llm.jaccard_join import similarity_classes
from keyloom.llm.license_scan import scan_licenses
from keyloom.llm.line_dedup import keep_bitmaps
from keyloom.llm.packing import split_documents, pack_pieces
from keyloom.llm.suffix_dedup import remove_repeats
from keyloom.llm.toxicity import ToxicityModel
from keyloom.llm.vocabulary import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, to_dataframe, generate_text
from tests.support import assert_same_rows, submit_checks_concurrently

RNG = random.Random(1)
TEXTS = dict(
    enumerate([*(generate_text(RNG, 150) for _ in range(6)), *EDGE_CASE_TEXTS])
)
CONFLICTING_COLUMNS = [
    "score",
    "count",
    "key",
    "size",
    "length",
    "rank",
    "line",
    "start",
    "winner",
    "offset",
    "seeds",
    "a.b",
]

OPERATORS = {
    "vocabulary": lambda docs: Vocabulary.of(docs)
    .score(docs)
    .withColumn("base_score", F.round("base_score", 6)),
    "language_model": lambda docs: BloomLanguageModel.train(docs).score(docs),
    "jaccard_join": similarity_classes,
    "decontamination": lambda docs: find_benchmark_overlaps(
        docs, to_dataframe(docs.sparkSession, {0: TEXTS[0]}, "item_id")
    ),
    "toxicity": lambda docs: ToxicityModel.train(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    ).score(docs),
    "line_dedup": keep_bitmaps,
    "license_scan": scan_licenses,
    "packing": lambda docs: pack_pieces(split_documents(docs)),
    "suffix_dedup": remove_repeats,
}


def compare(spark, name):
    clean_result = OPERATORS[name](
        to_dataframe(spark, {doc_id: text or "" for doc_id, text in TEXTS.items()})
    )
    rows = [
        *TEXTS.items(),
        *TEXTS.items(),
        (None, TEXTS[1]),
        (None, None),
        (2, "a lesser text"),
        (3, None),
    ]
    dirty_docs = to_dataframe(spark, rows).withColumns(
        {column: create_map(lit(1), rand()) for column in CONFLICTING_COLUMNS}
    )
    assert_same_rows(OPERATORS[name](dirty_docs).collect(), clean_result.collect())
    empty_result = OPERATORS[name](to_dataframe(spark, []))
    assert (empty_result.collect(), empty_result.dtypes) == ([], clean_result.dtypes)


@pytest.fixture(scope="module")
def comparisons(request):
    yield from submit_checks_concurrently(request, compare)


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(
    comparisons, name
):
    comparisons[name].result()
