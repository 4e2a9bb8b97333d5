"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, including any
extra ones. As in :mod:`keyloom.llm`, rows with a null ``doc_id`` are dropped, rows are deduplicated by
``doc_id``, null text is treated as empty but remains null, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct, when

from keyloom.llm.corpus import in_fold, deduplicate_by_id, read_table
from keyloom.llm.decontamination import find_benchmark_overlaps
from keyloom.llm.jaccard_join import SimilaritySettings, similarity_classes
from keyloom.llm.line_dedup import keep_bitmaps, apply_line_bitmap
from keyloom.llm.packing import split_documents, pack_pieces
from keyloom.llm.staging import broadcast_if_small, materialize, workspace
from keyloom.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. A quarter of the labels is held out for evaluation."""
    model = ToxicityModel.train(
        docs, read_table(spark, sf_dir, "labels").filter(~in_fold(2, 4))
    )
    return _exclude_documents(
        docs, model.score(docs).filter(col("score") >= REJECTION_THRESHOLD)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and update ``n_chars``.

    A document is dropped if removing those lines leaves only whitespace.
    """
    rows = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", struct("*").alias("row")
    )
    rows = rows.join(
        broadcast_if_small(keep_bitmaps(docs).filter("n_dropped > 0"), "keep_bitmap"),
        "doc_id",
        "left",
    )
    is_changed = col("keep_bitmap").isNotNull()
    rows = rows.withColumn(
        "kept", when(is_changed, apply_line_bitmap(col("row.text"), col("keep_bitmap")))
    )
    columns = {name: col("row")[name] for name in docs.columns}
    for name, value in (("text", col("kept")), ("n_chars", char_length("kept"))):
        if name in columns:
            columns[name] = when(
                is_changed, value.cast(docs.schema[name].dataType)
            ).otherwise(columns[name])
    retained_rows = rows.filter(~is_changed | col("kept").rlike(r"\S"))
    return retained_rows.select(*(value.alias(name) for name, value in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    clusters = similarity_classes(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )
    return _exclude_documents(docs, clusters.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return _exclude_documents(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ids and assign each a position in a 1,024-token sequence."""
    pieces = materialize(split_documents(docs))
    placements = materialize(
        pack_pieces(pieces.select("doc_id", "piece", "length")).drop("length")
    )
    return pieces.join(broadcast_if_small(placements), ["doc_id", "piece"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace() as write_intermediate:
        for _, filter_stage in filter_stages:
            docs = write_intermediate(filter_stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    return unique_docs.join(
        rejected_ids, unique_docs["doc_id"] == rejected_ids["doc_id"], "anti"
    )
