"""Boundary-value tests that compare query output on synthetic records with hand-computed results."""

from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyloom.queries import all_queries
from tests.support import (
    assert_same_rows,
    append_to_topic,
    record,
    submit_checks_concurrently,
    snapshot,
)

BASE_TIME = datetime(2025, 2, 1)
JAN_31, FEB_1, FEB_2, FEB_3 = (
    date(2025, 1, 31) + timedelta(days=days) for days in range(4)
)
LEFT_TOPIC = "left_text_log"


def timestamp_at_hour(hours):
    return BASE_TIME + timedelta(hours=hours)


def stamp(hours):
    return timestamp_at_hour(hours).replace(tzinfo=timezone.utc).timestamp() * 1000


LOGS = {
    LEFT_TOPIC: [
        record(1, "k", "a", stamp(24)),
        *[record(2, "k", "b", stamp(24))] * 2,
        record(4, "k", "a", stamp(24), partition=1),
        record(7, "solo", "s", stamp(23)),
        record(8, None, "x"),
    ],
    "right_text_log": [record(2, "k", "r", stamp(0)), record(5, "k", "q", stamp(49))],
    "operand_log": [
        record(1, "k", {"a": 1, "z": [1]}, stamp(0)),
        record(2, "k", {"a": "x"}, stamp(1)),
    ],
    "factor_a_log": [
        *(
            record(seq, "k", {"a": a}, stamp(hours))
            for seq, a, hours in [(1, 2, 0), (3, 3, 48), (4, 5, 24)]
        ),
        record(5, "lone", {}),
        record(6, "lone", {"a": 7}, stamp(1)),
        record(7, "big", {"a": 2**62}, stamp(0)),
    ],
    "factor_b_log": [
        record(1, "k", {"b": 10}, stamp(0)),
        record(2, "big", {"b": 2}),
        record(3, "k", {"b": 10}, stamp(30)),
    ],
    "upsert_log": [
        record(seq, "k", value)
        for seq, value in enumerate(
            [None, {}, {"product": 1}, {"product": 1}, "{", None, {"product": 2}],
            start=1,
        )
    ],
    "family_log": [
        snapshot(1, "f", "AB", stamp(0)),
        snapshot(2, "f", "A", stamp(24)),
        snapshot(3, "f", "AB", stamp(24)),
        snapshot(4, "g", "BAA", stamp(25)),
        snapshot(5, "h", "BC", stamp(-1)),
        snapshot(6, "e", "D", stamp(-1)),
        snapshot(7, "e", "", stamp(24)),
        snapshot(8, "e", "E"),
        snapshot(9, "g", "AB", stamp(26)),
    ],
}

# Multi-topic reports are only checked for the topic named in their expected rows.
EXPECTED = {
    "event_time_watermark": [
        (1, LEFT_TOPIC, 0, timestamp_at_hour(24), None, False),
        (2, LEFT_TOPIC, 0, timestamp_at_hour(24), timestamp_at_hour(24), False),
        (4, LEFT_TOPIC, 1, timestamp_at_hour(24), None, False),
        (7, LEFT_TOPIC, 0, timestamp_at_hour(23), timestamp_at_hour(24), True),
        (8, LEFT_TOPIC, 0, None, timestamp_at_hour(24), False),
    ],
    "fan_in_union": [
        *(
            ("left", seq, "k", text)
            for seq, text in [(1, "a"), (2, "b"), (2, "b"), (4, "a")]
        ),
        ("left", 7, "solo", "s"),
        ("right", 2, "k", "r"),
        ("right", 5, "k", "q"),
    ],
    "replay_order": [
        ("right", 2, "k", timestamp_at_hour(0), 1),
        *(
            ("left", seq, "k", timestamp_at_hour(24), rank)
            for seq, rank in [(1, 2), (2, 3), (4, 4)]
        ),
        ("right", 5, "k", timestamp_at_hour(49), 5),
        ("left", 7, "solo", timestamp_at_hour(23), 1),
    ],
    "unpaired_records": [
        ("left", 1, "k", "a", 2, "replaced"),
        ("left", 7, "solo", "s", None, "waiting"),
    ],
    "stream_fresh_value_join": [
        ("left", 1, "k", "a", "none", None, None),
        ("left", 2, "k", "b", "none", None, None),
        ("right", 2, "k", "r", "fresh", 2, "b"),
        ("left", 4, "k", "a", "fresh", 2, "r"),
        ("right", 5, "k", "q", "stale", None, None),
        ("left", 7, "solo", "s", "none", None, None),
    ],
    "stream_resend_filter": [
        (1, timestamp_at_hour(24), "k", "a"),
        (2, timestamp_at_hour(24), "k", "b"),
        (7, timestamp_at_hour(23), "solo", "s"),
        (8, None, None, "x"),
    ],
    "idle_limit_report": [
        (1, 3, 0, 1),
        (6, 3, 0, 1),
        (24, 3, 0, 2),
        (168, 3, 0, 2),
        (672, 3, 0, 2),
    ],
    "unmatched_join_keys": [
        ("lone", "a", 2, 7, timestamp_at_hour(1), timestamp_at_hour(1))
    ],
    "arrival_order_conflicts": [("k", 50, 30)],
    "product_intervals": [
        ("k", timestamp_at_hour(0), timestamp_at_hour(24), 20),
        ("k", timestamp_at_hour(24), timestamp_at_hour(48), 50),
        ("k", timestamp_at_hour(48), None, 30),
    ],
    "product_chain_job": [("k", 30, 3), ("big", None, 1)],
    "stream_product_totals": [(FEB_1, 1, 1, 0), (FEB_3, 1, 0, 30)],
    "upsert_changelog": [
        (2, "k", "insert", None, None),
        (3, "k", "update", None, 1),
        (4, "k", "update", 1, 1),
        (6, "k", "delete", 1, None),
        (7, "k", "insert", None, 2),
    ],
    "membership_intervals": [
        ("A", "f", 1, timestamp_at_hour(0), None, None),
        ("B", "f", 1, timestamp_at_hour(0), 2, timestamp_at_hour(24)),
        ("B", "f", 3, timestamp_at_hour(24), None, None),
        *((member, "g", 4, timestamp_at_hour(25), None, None) for member in "AB"),
        *((member, "h", 5, timestamp_at_hour(-1), None, None) for member in "BC"),
        ("D", "e", 6, timestamp_at_hour(-1), 7, timestamp_at_hour(24)),
    ],
    "membership_as_of": [
        *((member, "f", 1, timestamp_at_hour(0), 2, True) for member in "AB"),
        *((member, "h", 5, timestamp_at_hour(-1), 2, True) for member in "BC"),
        ("D", "e", 6, timestamp_at_hour(-1), 1, False),
    ],
    "family_churn_daily": [
        (JAN_31, 2, 2, 3, 0, 0, 3),
        (FEB_1, 1, 1, 2, 0, 0, 5),
        (FEB_2, 5, 3, 3, 2, 1, 6),
    ],
    "membership_fanout_top": [
        ("f", 1, 3, 0, 5, 1, 9),
        ("g", 2, 2, 1, 4, 0, 8),
        ("h", 3, 1, 0, 2, 0, 4),
        ("e", 4, 3, 0, 2, 1, 2),
    ],
    "membership_state_growth": [
        (JAN_31, 2, 3, 3, 3),
        (FEB_1, 3, 4, 5, 2),
        (FEB_2, 4, 4, 7, 2),
    ],
    "member_groups_event_time": [
        ("A", 2, '["f","g"]', '[["A","B"],["A","B"]]'),
        ("B", 3, '["f","g","h"]', '[["A","B"],["A","B"],["B","C"]]'),
        ("C", 1, '["h"]', '[["B","C"]]'),
        *((member, 0, "[]", "[]") for member in "DE"),
    ],
    "member_relatives": [
        ("A", 2, 1, '["B"]'),
        ("B", 3, 2, '["A","C"]'),
        ("C", 1, 1, '["B"]'),
    ],
    "family_overlaps": [
        ("f", "g", 2, 2, 2, 1.0),
        ("f", "h", 2, 2, 1, 1 / 3),
        ("g", "h", 2, 2, 1, 1 / 3),
    ],
    "duplicate_families": [("f", "f", 2, 2), ("g", "f", 2, 2)],
    "stream_family_size_counts": [(0, 1), (2, 3)],
    "stream_kinship_components": [
        *((member, "A", 3) for member in "ABC"),
        *((member, "D", 2) for member in "DE"),
    ],
    "partition_offset_audit": [
        (LEFT_TOPIC, LEFT_TOPIC, 0, 5, 4, 1, 8, 1, 4, 4),
        (LEFT_TOPIC, LEFT_TOPIC, 1, 1, 1, 4, 4, 0, 0, 0),
    ],
    "consumer_lag": [
        ("mirror", LEFT_TOPIC, 0, 2, 3, 3, timestamp_at_hour(23), 8),
        ("mirror", LEFT_TOPIC, 9, 2, 0, 0, None, None),
    ],
    "split_key_audit": [(LEFT_TOPIC, "k", 2, 3, 0, 1)],
    "partition_load_report": [
        (LEFT_TOPIC, LEFT_TOPIC, 0, 4, 2, "k", 0.5, 1.6),
        (LEFT_TOPIC, LEFT_TOPIC, 1, 1, 1, "k", 1.0, 0.4),
    ],
    "resend_report": [
        (LEFT_TOPIC, FEB_2, 2, 1, 1, 1),
        (LEFT_TOPIC, FEB_1, 1, 0, 0, 0),
        (LEFT_TOPIC, None, 1, 0, 0, 0),
    ],
    "topic_field_drift": [
        (
            "operand_log",
            "a",
            "integer",
            1,
            1,
            timestamp_at_hour(0),
            timestamp_at_hour(0),
        ),
        ("operand_log", "z", "array", 1, 1, timestamp_at_hour(0), timestamp_at_hour(0)),
        (
            "operand_log",
            "a",
            "string",
            1,
            2,
            timestamp_at_hour(1),
            timestamp_at_hour(1),
        ),
    ],
    "watermark_loss_report": [
        *((LEFT_TOPIC, delay, 4, 1, 0.25) for delay in (0, 60)),
        *((LEFT_TOPIC, delay, 4, 0, 0.0) for delay in (3600, 86_400, 604_800)),
    ],
}


@pytest.fixture(scope="module")
def results(request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("boundaries")
    for table, records in LOGS.items():
        append_to_topic(
            data_dir / f"{table}.parquet", [row | {"topic": table} for row in records]
        )
    offset_row = {"consumer_group": "mirror", "topic": LEFT_TOPIC, "next_offset": 2}
    offsets = pa.Table.from_pylist(
        [offset_row | {"partition_id": partition} for partition in (0, 9)]
    )
    pq.write_table(offsets, data_dir / "consumer_offsets.parquet")
    yield from submit_checks_concurrently(
        request, lambda spark, name: all_queries()[name](spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(results, name):
    rows = [
        row
        for row in results[name].result()
        if "source_table" not in row or row[0] == EXPECTED[name][0][0]
    ]
    assert_same_rows(rows, EXPECTED[name])
