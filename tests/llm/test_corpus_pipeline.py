"""Tests that the pipeline removes exactly the injected bad data. The corpus and its insult are synthetic."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keyloom.llm.staging import materialize
from keyloom.llm.tokens import broadcast_tokenizer
from tests.llm.corpora import generate_text, to_arrow_table

RNG = random.Random(1)
FOOTER = "Subscribe to our newsletter"
BENCHMARK_ITEM = generate_text(RNG, 40)
CLEAN = {
    doc_id: f"{generate_text(RNG, 90)}\n{generate_text(RNG, 90)}"
    for doc_id in range(60)
}
CLEAN |= {60: None, 61: "", 62: generate_text(RNG, 9000)}
TOXIC = {
    doc_id: " snarfwit ".join(generate_text(RNG, 30) for _ in range(5))
    for doc_id in range(100, 130)
}
WITH_FOOTER = {doc_id: f"{generate_text(RNG, 50)}\n{FOOTER}" for doc_id in (200, 201)}
COPY = {300: CLEAN[1]}
NEAR_COPY = {301: CLEAN[2].replace("\n", " edited ")}
CONTAMINATED = {
    400: f"{generate_text(RNG, 70)} {BENCHMARK_ITEM} {generate_text(RNG, 70)}"
}
TEXTS = CLEAN | TOXIC | WITH_FOOTER | COPY | NEAR_COPY | CONTAMINATED


def write_tables(data_dir, rows):
    documents = to_arrow_table(rows)
    documents = documents.append_column(
        "n_chars", pc.utf8_length(documents["text"]).cast("int64")
    )
    for conflicting_column in ("score", "kept", "row", "n_dropped", "component_id"):
        documents = documents.append_column(
            conflicting_column, pa.nulls(len(rows), pa.string())
        )
    labels = pa.table(
        {"doc_id": list(TEXTS), "toxic": [int(doc_id in TOXIC) for doc_id in TEXTS]}
    )
    for name, table in {
        "documents": documents,
        "labels": labels,
        "benchmark": to_arrow_table({0: BENCHMARK_ITEM}, "item_id"),
    }.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path, [*TEXTS.items(), (3, CLEAN[3]), (None, "no id")])


def test_each_stage_removes_only_its_target_documents(spark, folder):
    raw_docs = docs = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = set(TEXTS)
    for (_, stage), expected_removals in zip(
        corpus_pipeline.STAGES, (TOXIC, COPY, NEAR_COPY, CONTAMINATED)
    ):
        docs = materialize(
            stage(
                spark, docs.union(docs).union(raw_docs.filter("doc_id IS NULL")), folder
            )
        )
        remaining_ids -= expected_removals.keys()
        assert docs.dtypes == raw_docs.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
    expected = CLEAN | WITH_FOOTER | {201: WITH_FOOTER[201].removesuffix(f"\n{FOOTER}")}
    assert {row.doc_id: row.text for row in docs.collect()} == expected
    assert docs.filter("n_chars != char_length(text)").isEmpty()

    tokenizer = Tokenizer.from_str(broadcast_tokenizer(spark).value)
    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.pack(spark, docs.union(docs), folder).orderBy("piece").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(piece.token_ids)
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {doc_id: expected[doc_id] or "" for doc_id in expected}


def test_full_pipeline_packs_remaining_documents(spark, folder):
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == {
        *CLEAN,
        *WITH_FOOTER,
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()
