"""Predefined ``(spark, data_dir)`` queries that apply each operator to a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, sha2, when

from keyloom.llm.bloom_lm import BloomLanguageModel
from keyloom.llm.chat import render_per_speaker
from keyloom.llm.corpus import in_fold, read_table, select_text_bytes
from keyloom.llm.decontamination import find_benchmark_overlaps
from keyloom.llm.jaccard_join import SimilaritySettings, similarity_classes
from keyloom.llm.license_scan import scan_licenses
from keyloom.llm.line_dedup import keep_bitmaps, apply_line_bitmap
from keyloom.llm.packing import split_documents, pack_pieces
from keyloom.llm.pivot_search import quantise_embeddings, search_top_k
from keyloom.llm.staging import broadcast_if_small
from keyloom.llm.suffix_dedup import remove_repeats
from keyloom.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"), scale=1024)
    return search_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with trigram and add-one smoothed unigram models, trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = BloomLanguageModel.train(documents.filter(~is_held_out))
    scores = model.vocabulary.score(documents).join(model.score(documents), "doc_id")
    train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a Jaccard threshold of 0.9 over 3-word shingles."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, threshold=0.9),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, and report the item with the highest coverage."""
    documents = read_table(spark, data_dir, "documents")
    overlaps = find_benchmark_overlaps(
        documents, read_table(spark, data_dir, "benchmark")
    )
    best_match = expr(
        "min_by(struct(item_id, coverage, size(tiles) AS n_tiles), struct(-coverage, item_id)) AS best"
    )
    contaminated_df = overlaps.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match
    )
    report = (
        select_text_bytes(documents)
        .select("doc_id")
        .join(contaminated_df, "doc_id", "left")
    )
    report = report.selectExpr(
        "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "best.*"
    )
    return report.fillna(0, ["n_items", "coverage", "n_tiles"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels from three of four folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    model = ToxicityModel.train(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= REJECTION_THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates from earlier documents, and hash the remaining text."""
    documents = read_table(spark, data_dir, "documents")
    text = col("text").cast("string")
    deduped_text = when(
        col("n_dropped") > 0, apply_line_bitmap(text, col("keep_bitmap"))
    ).otherwise(text)
    joined_df = select_text_bytes(documents).join(
        broadcast_if_small(keep_bitmaps(documents), "keep_bitmap"), "doc_id"
    )
    return joined_df.select(
        "doc_id", "n_lines", "n_dropped", sha2(deduped_text, 256).alias("kept_sha256")
    )


def rotated_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with token ids and that participant's loss mask."""
    return render_per_speaker(read_table(spark, data_dir, "conversations"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses detected in its text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""
    pieces = split_documents(
        read_table(spark, data_dir, "documents"), capacity=1024, end_id=2
    )
    return pack_pieces(pieces.drop("token_ids"), capacity=1024)


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 400 bytes, and hash the remaining bytes."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
