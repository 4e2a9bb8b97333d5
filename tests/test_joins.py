"""Tests for latest-by-arrival and latest-by-event-time joins on batch and streaming DataFrames."""

import pytest
from pyspark.sql.functions import col, concat_ws, expr

from keyloom.operators import joins, products
from keyloom.operators.latest import latest_per_key
from keyloom.operators.records import decode_text
from keyloom.sources.tables import KeyedTable
from keyloom.streaming.settings import JobSettings, start_writing
from tests.support import append_to_topic, create_records_df, record, rows_of

JOIN_KEYS = ["key_text"]

TEXT_RECORDS = [
    record(100, "a", "1: first a", topic="left"),
    record(200, "b", "2: first b", topic="right"),
    record(300, "a", "1: second a", topic="left"),
    record(400, "a", "2: first a", topic="right"),
    record(500, "b", "1: first b", topic="left"),
]

OPERAND_RECORDS = [
    record(1, "k", {"a": 2}, 200, topic="left"),
    record(2, "k", {"b": 10}, 200, topic="right"),
    record(3, "k", {"a": 3}, 100, topic="left"),
    record(4, "k", {"b": 100}, 300, topic="right"),
    record(4, "k", {"b": 100}, 300, topic="right"),
    record(5, "k", {"b": 2**53 + 1}, 300, topic="right"),
    record(6, "k", {"a": None}, 400, topic="left"),
]


def split_by_join_side(records):
    return [records.filter(col("topic") == side) for side in joins.SIDES]


def test_latest_value_join_matches_last_arrival_from_other_side(evaluate):
    def combine(left, right):
        return {"text": concat_ws(" | ", left.value_text, right.value_text)}

    def join(records):
        text_dfs = [
            decode_text(side).accepted.select(*JOIN_KEYS, "seq", "value_text")
            for side in split_by_join_side(records)
        ]
        return joins.latest_value_join(*text_dfs, JOIN_KEYS, combine=combine).select(
            "seq", "text"
        )

    assert evaluate(join, TEXT_RECORDS) == [
        (400, "1: second a | 2: first a"),
        (500, "1: first b | 2: first b"),
    ]


def test_latest_value_join_keeps_late_records_despite_watermark(evaluate):
    def join(records):
        factors = products.decode_valid_factors(
            *split_by_join_side(records.withWatermark("record_ts", "0 seconds"))
        )
        return joins.latest_value_join(
            *factors, JOIN_KEYS, combine=products.multiply
        ).select("seq", "product")

    assert evaluate(join, OPERAND_RECORDS) == [
        (2, 20),
        (3, 30),
        (4, 300),
        (5, 3 * (2**53 + 1)),
        (6, None),
    ]


def test_latest_table_join_ignores_late_records(evaluate):
    def join(records):
        factors = products.decode_valid_factors(*split_by_join_side(records))
        return joins.latest_table_join_changes(
            *factors, JOIN_KEYS, combine=products.multiply
        ).select("seq", "product")

    assert evaluate(join, OPERAND_RECORDS) == [
        (2, 20),
        (4, 200),
        (5, 2 * (2**53 + 1)),
        (6, None),
    ]


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (
            lambda left, right: latest_per_key(left, JOIN_KEYS).select(*JOIN_KEYS, "a"),
            [("k", 2)],
        ),
        (
            lambda left, right: products.current_products(left, right).select(
                *JOIN_KEYS, "product"
            ),
            [("k", 200)],
        ),
    ],
    ids=["latest_per_key", "latest_table_join"],
)
def test_stream_upserts_latest_rows_into_keyed_table(
    spark, tmp_path, operator, expected
):
    table = KeyedTable(tmp_path / "table", JOIN_KEYS)
    settings = JobSettings(tmp_path / "checkpoint")
    for batch in (OPERAND_RECORDS[:2], OPERAND_RECORDS[2:5]):
        stream = append_to_topic(tmp_path / "input", batch).stream(spark)
        updates = operator(*products.decode_valid_factors(*split_by_join_side(stream)))
        start_writing(updates, table.upsert, "job", settings).awaitTermination()
    assert rows_of(table.read(spark)) == expected


def test_joins_support_complex_payloads_and_never_match_null_keys(spark, any_slices):
    df = spark.range(60).selectExpr(
        "nullif(id % 3 = 0, true) AS key", "id AS seq", "timestamp_seconds(0) record_ts"
    )
    left_df = df.withColumn("tags", expr("map('n', seq)"))
    right_df = df.withColumn("path", expr("array(-seq)"))
    expected = [(seq, seq, -seq) for seq in range(60) if seq % 3]
    for join in (joins.latest_value_join, joins.latest_table_join_changes):
        joined = join(
            left_df,
            right_df,
            ["key"],
            combine=lambda left, right: {"n": left.tags["n"], "step": right.path[0]},
        )
        assert (
            rows_of(
                joined.filter("side = 'right'")
                .orderBy("seq")
                .select("seq", "n", "step")
            )
            == expected
        )


def test_asof_join_matches_on_event_time_only(spark):
    records = [
        *OPERAND_RECORDS,
        record(7, "k", {"a": 5}, None, topic="left"),
        record(8, "k", {"b": 4}, 50, topic="right"),
    ]
    matched = joins.asof_join(
        *products.decode_valid_factors(
            *split_by_join_side(create_records_df(spark, records))
        ),
        JOIN_KEYS
    )
    assert sorted(rows_of(matched.select("left.seq", "right.seq"))) == [
        (1, 2),
        (3, 8),
        (6, 5),
        (7, None),
    ]
