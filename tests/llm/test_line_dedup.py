"""Tests for line deduplication bitmaps and agreement with the reference SQL."""

import random

import pyarrow.parquet as pq

from keyloom.llm import queries, queries_sql
from keyloom.llm.line_dedup import keep_bitmaps
from keyloom.session import settings
from tests.llm.corpora import EDGE_CASE_TEXTS, to_dataframe, assign_ids, to_arrow_table
from tests.support import assert_matches_sql, rows_of

# Use many range partitions and tiny Arrow batches so that keys and documents cross the boundaries of both.
FRAGMENTED_EXECUTION_CONF = {
    "spark.sql.shuffle.partitions": 23,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def test_keeps_all_occurrences_in_first_document_and_never_drops_short_lines(spark):
    texts = {
        2: "ten points\nnine pts.\n\tTEN POINTS \r\nother words here\nÉÉÉÉÉÉÉÉÉÉ\n",
        1: "ten points\nten points\nnine pts.\néééééééééé",
        3: "other words here",
        4: None,
    }
    assert sorted(rows_of(keep_bitmaps(to_dataframe(spark, texts)))) == [
        (1, 4, 0, [(0, 4)]),
        (2, 6, 2, [(1, 1), (3, 3)]),
        (3, 1, 1, []),
        (4, 1, 0, [(0, 1)]),
    ]


def test_deduplicates_keys_spanning_range_partitions(spark, tmp_path):
    rng = random.Random(1)
    lines = (
        ["the line of all"] * 30
        + [f"line number {i}" for i in range(60)]
        + ["", "😀" * 9, "😀" * 10]
    )
    formatters = [str, str.upper, " {}\r".format, "{} ".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=9))
        for _ in range(150)
    ]
    texts += ["one document's own line\n" * 200, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    pq.write_table(to_arrow_table(assign_ids(texts)), tmp_path / "documents.parquet")
    with settings(spark, FRAGMENTED_EXECUTION_CONF):
        assert_matches_sql(
            queries.deduplicated_lines(spark, str(tmp_path)),
            queries_sql.DEDUPLICATED_LINES,
            tmp_path,
        )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert assert_matches_sql(
        queries.deduplicated_lines(spark, str(data_dir)),
        queries_sql.DEDUPLICATED_LINES,
        data_dir,
    )
