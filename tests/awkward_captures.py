"""Small synthetic captures that cover edge cases.

Each topic has a hot key with a third of the records, and one row duplicated dozens of times. Timestamps
include ties, out-of-order values, nulls, exact query boundaries and a daylight saving transition.
Topics have overlapping seq values, one member belongs to most families, and some families form a long chain.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

RECORD_ARROW_SCHEMA = pa.schema(
    [
        ("seq", pa.int64()),
        ("topic", pa.string()),
        ("partition_id", pa.int64()),
        ("record_offset", pa.int64()),
        ("record_ts", pa.timestamp("us", "UTC")),
        ("record_key", pa.binary()),
        ("record_value", pa.binary()),
    ]
)
TOPICS = {
    "family_log": "families",
    "left_text_log": "notes-left",
    "right_text_log": "notes-right",
    "operand_log": "operands",
    "factor_a_log": "factors-a",
    "factor_b_log": "factors-b",
    "upsert_log": "old-upserts",
}

_SIZE = 240
_START = datetime(2025, 1, 20, tzinfo=timezone.utc)
_EDGE_CASE_KEYS = [
    None,
    b"",
    b"K1",
    b"k1 ",
    'é,"\\'.encode(),
    "😀".encode(),
    "～".encode(),
    b"\xff",
    b"\xfe",
]
_EDGE_CASE_MEMBERS = ["", 'q"t', "b\\s", "\x01", "😀", "～", "null", "p1 ", "P1"]
_NUMBERS = [None, 0, 1, 1, -1, 2, 3, 7, 2**53 + 1, 2**63 - 1, -(2**63)]
_MALFORMED_JSON = [
    None,
    b"",
    b"null",
    b"[{}]",
    b'{"a":',
    b"{'a':1}",
    b"\xff\x00",
    b'"text"',
]
_TEXTS = [
    None,
    b"",
    b" x ",
    b'"q"\\',
    b"a\nb\x1f",
    "😀".encode(),
    b"\xe2\x82",
    b"\xf0\x9f\x98!\xff",
    b"{}",
    b"plain",
]
_TIMESTAMP_SHIFTS = [timedelta(0)] * 6 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-999),
    timedelta(minutes=30),
    timedelta(minutes=-30),
    timedelta(minutes=60),
    timedelta(hours=-24),
    timedelta(hours=-168),
    timedelta(days=-20),
]


def write_edge_case_captures(folder, seed=1):
    """Write all query input tables to ``folder`` and return its path."""
    rng = random.Random(seed)
    value_generators = {
        "family_log": _generate_snapshot,
        "left_text_log": _generate_text,
        "right_text_log": _generate_text,
        "operand_log": _make_numbers_generator("a", "b"),
        "factor_a_log": _make_numbers_generator("a"),
        "factor_b_log": _make_numbers_generator("b"),
        "upsert_log": lambda rng, key: (
            None if rng.random() < 0.3 else _make_numbers_generator("product")(rng, key)
        ),
    }
    consumer_offsets = []
    for table, generate_value in value_generators.items():
        messages = [
            (key, generate_value(rng, key))
            for key in (_key(rng, table) for _ in range(_SIZE))
        ]
        if table == "family_log":
            messages += _generate_edge_case_families(rng)
            rng.shuffle(messages)
        rows = _generate_topic_log(rng, TOPICS[table], messages)
        pq.write_table(
            pa.Table.from_pylist(rows, RECORD_ARROW_SCHEMA), folder / f"{table}.parquet"
        )
        consumer_offsets += _generate_consumer_offsets(rng, rows)
    for table, rows in {
        "consumer_offsets": consumer_offsets,
        "events": _generate_events(rng),
        "orders": _generate_orders(rng),
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{table}.parquet")
    return folder


def _key(rng, table):
    draw = rng.random()
    if draw < 0.35:
        return b"hot"
    if draw < 0.5:
        return rng.choice(_EDGE_CASE_KEYS)
    return (
        f"k{rng.randrange(16)}".encode()
        if draw < 0.95
        else f"only-{table}-{rng.randrange(3)}".encode()
    )


def _generate_text(rng, key):
    return (
        rng.choice(_TEXTS)
        if rng.random() < 0.5
        else f"note {rng.randrange(99)}".encode()
    )


def _make_numbers_generator(*fields):
    def generate_value(rng, key):
        if rng.random() < 0.08:
            return rng.choice(_MALFORMED_JSON)
        choices = _NUMBERS if rng.random() < 0.92 else ["1", [1], 1.0, True, 2**63]
        payload = {name: rng.choice(choices) for name in fields if rng.random() < 0.95}
        return json.dumps(
            payload | rng.choice([{}, {}, {"A": 5, "more": {"a": "x", "b": 1}}])
        ).encode()

    return generate_value


def _generate_snapshot(rng, key):
    if rng.random() < 0.06:
        return rng.choice(_MALFORMED_JSON)
    if rng.random() < 0.06:
        invalid_payloads = [
            {},
            {"familyMemberRefs": [], "x": None},
            *({"familyMemberRefs": v} for v in (None, "a", [None], [[]])),
        ]
        return json.dumps(rng.choice(invalid_payloads)).encode()
    base = sum(key or b"") % 20
    candidates = [f"p{2 * base + i}" for i in range(4)] + [
        _EDGE_CASE_MEMBERS[base % 9],
        f"p{rng.randrange(40)}",
    ]
    members = rng.choices(candidates, k=rng.randrange(5)) + ["hub"] * (
        rng.random() < 0.6
    )
    return json.dumps(
        {"familyMemberRefs": members}, ensure_ascii=rng.random() < 0.5
    ).encode()


def _generate_edge_case_families(rng):
    chain_ids = rng.sample(range(100), 9)
    families = [
        [f"c{member_id}", f"c{next_id}"]
        for member_id, next_id in zip(chain_ids, chain_ids[1:])
    ]
    families += [
        ["t1", "t2"],
        ["t2", "t1", "t1"],
        ["t1", "t2", "t3", "t4"],
        ["alone"],
        [],
        [],
    ]
    return [
        (f"s{n}".encode(), json.dumps({"familyMemberRefs": members}).encode())
        for n, members in enumerate(families)
    ]


def _generate_topic_log(rng, topic, messages):
    rows, offsets = [], [2**33, 7, 100]
    for index, (key, value) in enumerate(messages):
        timestamp = (
            None
            if rng.random() < 0.06
            else _START + timedelta(days=index // 4) + rng.choice(_TIMESTAMP_SHIFTS)
        )
        if rows and rng.random() < 0.05 and not (key or b"").startswith(b"s"):
            resent_row = rng.choice(rows)
            key = resent_row["record_key"]
            value = resent_row["record_value"]
            timestamp = resent_row["record_ts"]
        partition = rng.randrange(3) if rng.random() < 0.15 else len(key or b"") % 3
        offsets[partition] += rng.choice([1, 1, 1, 2, 50])
        seq = 2 * index + rng.randrange(2) - 20
        rows.append(
            dict(
                zip(
                    RECORD_ARROW_SCHEMA.names,
                    (seq, topic, partition, offsets[partition], timestamp, key, value),
                )
            )
        )
    rows += rng.choices(rows, k=20) + [rng.choice(rows)] * 60
    rng.shuffle(rows)
    return rows


def _generate_consumer_offsets(rng, rows):
    def sample_offset(partition):
        return rng.choice(
            [row["record_offset"] for row in rows if row["partition_id"] == partition]
            or [5]
        )

    return [
        {
            "consumer_group": group,
            "topic": rows[0]["topic"],
            "partition_id": partition,
            "next_offset": sample_offset(partition),
            "committed_at": _START,
        }
        for group in ("membership", "mirror", "Mirror", "sums", "products")
        for partition in (0, 2, 9)
    ]


def _generate_events(rng):
    props = [
        None,
        "",
        "[1]",
        "{}",
        '{"k": "1"}',
        '{"k": 1.5}',
        '{"k": 3}',
        '{"k": -7}',
        '{"k": 9223372036854775807}',
    ]
    timestamps = [None, *(datetime(2025, 3, 9, hour, 30, 0, hour) for hour in range(5))]
    events = [
        {
            "event_id": rng.randrange(40),
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([None, 1, 1, rng.randrange(12), rng.randrange(12)]),
            "event_type": rng.choice(
                ["click", "click", "purchase", "purchase", "Click", None]
            ),
            "value": rng.choice([None, 0.0, 1.5, 2.25, float("nan")]),
            "props": rng.choice(props),
        }
        for _ in range(_SIZE)
    ]
    return events + events[:30]


def _generate_orders(rng):
    return [
        {
            "o_orderkey": order_key,
            "o_custkey": rng.choice([None, -1, 7, 2**62]),
            "o_orderstatus": rng.choice([None, "F", ""]),
            "o_orderpriority": rng.choice(_EDGE_CASE_MEMBERS),
        }
        for order_key in range(40)
    ]
