"""Tests for record decoding and encoding. The corrupt bytes and malformed JSON are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from keyloom.functions.json import RecordType
from keyloom.functions.numbers import checked_product, checked_sum
from keyloom.operators.membership import decode_snapshots
from keyloom.operators.records import (
    as_table,
    decode_json,
    decode_text,
    encode_json,
    from_records,
    to_records,
)
from tests.support import timestamp_from_millis, create_records_df, record, rows_of

INT64_MAX = 2**63 - 1

SNAPSHOT_CASES = [
    ('{"m":["b","a","a"]}', ["a", "b"]),
    ('{"m":[]}', []),
    (' \n{ "m" : [ "\\u00e9" , "\\ud83d\\ude00", "～" ] } ', ["é", "～", "😀"]),
    ('{"m":["a"]} and more', ["a"]),
    ('{"m":["a"]}{"m":["b"]}', ["a"]),
    ('{"m":5,"m":["a"]}', ["a"]),
    ('{"m":["a"],"m":["b"]}', ["b"]),
    (
        '{"m":[1.50,1e3,-0,true,"7 \\" 8",7]}',
        ["-0", "1.50", "1e3", "7", '7 " 8', "true"],
    ),
    ('{"m":["[1]","{}","null"]}', ["[1]", "null", "{}"]),
    ('{"\\u0066amilyMemberRefs":["a"]}', ["a"]),
    (None, "null_value"),
    ("", "not_object"),
    ("  ", "not_object"),
    ("null", "not_object"),
    ("{bad", "not_object"),
    ("{'m':['a']}", "not_object"),
    ('[{"m":["a"]}]', "not_object"),
    ('{"m":["a",]}', "not_object"),
    ('{"m":["a" "b"]}', "not_object"),
    ('{"m":["a\tb"]}', "not_object"),
    ('{"m":["\\x"]}', "not_object"),
    ('{"m":[NaN]}', "not_object"),
    ('{"m":["a"],"x":1', "not_object"),
    ('{"m":["a"],"x":null}', "unknown_field"),
    ('{"familymemberrefs":["a"]}', "unknown_field"),
    ("{}", "missing_members"),
    ('{"m":null}', "missing_members"),
    ('{"m":["a"],"m":null}', "missing_members"),
    ('{"m":["a"],"m":5}', "bad_members"),
    ('{"m":"[\\"a\\"]"}', "bad_members"),
    ('{"m":{}}', "bad_members"),
    ('{"m":["a",null]}', "bad_members"),
    ('{"m":[["a"]]}', "bad_members"),
    ('{"m":[{"z":1}]}', "bad_members"),
    ('{"m":[{"z":1,"z":2}]}', "bad_members"),
    ('{}{"m":["a"]}', "missing_members"),
]

OPERAND_CASES = [
    ('{"b":2,"a":1}', (1, 2)),
    ("{}", (None, None)),
    ('{"a":null,"b":-0}', (None, 0)),
    (f'{{"a":{INT64_MAX},"b":{-INT64_MAX - 1}}}', (INT64_MAX, -INT64_MAX - 1)),
    ('{"a":9007199254740993}', (2**53 + 1, None)),
    ('{"A":1,"z":{"a":2,"a":3},"_problem":"x","_malformed":"x"}', (None, None)),
    ('{"a":"x","a":2} trailing', (2, None)),
    ('{"a":2,"a":"x"}', "bad_a"),
    (f'{{"a":{INT64_MAX + 1}}}', "bad_a"),
    ('{"a":1.0}', "bad_a"),
    ('{"a":1e2}', "bad_a"),
    ('{"a":1,"b":"1"}', "bad_b"),
    ('{"b":""}', "bad_b"),
    ('{"b":true}', "bad_b"),
    ('{"b":[1]}', "bad_b"),
    ('{"a":01}', "not_object"),
    ('{"a":+1}', "not_object"),
    ('{"a":1,}', "not_object"),
    ('{"a":1,"z":NaN}', "not_object"),
    ("[]", "not_object"),
    ("7", "not_object"),
]


def create_sequenced_records_df(spark, values):
    return create_records_df(
        spark, (record(seq, "key", value) for seq, value in enumerate(values))
    )


def test_decode_snapshots_enforces_schema(spark):
    values = [
        value and value.replace('"m"', '"familyMemberRefs"')
        for value, _ in SNAPSHOT_CASES
    ]
    rows = (
        decode_snapshots(create_sequenced_records_df(spark, values))
        .rows.orderBy("seq")
        .collect()
    )
    assert [
        (case[0], row.reject_reason or row.members)
        for case, row in zip(SNAPSHOT_CASES, rows)
    ] == SNAPSHOT_CASES


def decode_snapshot_in_python(value):
    try:
        parsed, _ = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode(
            value.lstrip(" \n")
        )
    except ValueError:
        return "not_object"
    if not isinstance(parsed, dict):
        return "not_object"
    members = parsed.pop("familyMemberRefs", None)
    if parsed or members is None:
        return "unknown_field" if parsed else "missing_members"
    if not isinstance(members, list) or not all(
        isinstance(member, (str, bool)) for member in members
    ):
        return "bad_members"
    return sorted(
        {
            json.dumps(member) if isinstance(member, bool) else member
            for member in members
        }
    )


def json_objects(values, n_fields=1):
    fields = st.tuples(
        st.sampled_from(['"familyMemberRefs"'] * 7 + ['"z"']), values
    ).map(" :".join)
    return st.lists(fields, max_size=n_fields).map(
        lambda parts: f"{{{','.join(parts)}}}"
    )


def json_containers(values):
    return st.lists(values, max_size=3).map(
        lambda parts: f"[{', '.join(parts)}]"
    ) | json_objects(values)


JSON_SCALARS = st.sampled_from(['"a"', '"b"', '"}\\""', "1.50", "7", "true", "null"])
JSON_OBJECTS = json_objects(
    st.recursive(JSON_SCALARS, json_containers, max_leaves=4)
    | json_containers(JSON_SCALARS),
    n_fields=2,
)
JSON_SUFFIXES = JSON_OBJECTS | st.text('{}[]",: \nx', max_size=4)


@given(
    st.lists(
        st.tuples(
            JSON_OBJECTS, st.sampled_from([None, None, None, -1, -2]), JSON_SUFFIXES
        ),
        min_size=40,
        max_size=40,
    )
)
@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
    phases=[Phase.generate],
)
def test_decode_snapshots_with_trailing_text_matches_python_decoder(spark, cases):
    values = [value[:end] + suffix for value, end, suffix in cases]
    rows = (
        decode_snapshots(create_sequenced_records_df(spark, values))
        .rows.orderBy("seq")
        .collect()
    )
    for value, row in zip(values, rows):
        assert (row.reject_reason or row.members) == decode_snapshot_in_python(
            value
        ), value


def test_numbers_must_be_64_bit_integers(spark):
    table = as_table(
        create_sequenced_records_df(spark, (value for value, _ in OPERAND_CASES)),
        "a BIGINT, b BIGINT",
    )
    rows = table.rows.orderBy("seq").collect()
    assert [
        (case[0], row.reject_reason or (row.a, row.b))
        for case, row in zip(OPERAND_CASES, rows)
    ] == OPERAND_CASES


def test_record_type_supports_mixed_field_types(spark):
    record_type = RecordType(
        "id INT NOT NULL, `the name` STRING, ratio DOUBLE, ok BOOLEAN, grid ARRAY<ARRAY<BIGINT>>"
    )
    values = [
        '{"id":1,"the name":2.50,"ratio":3,"ok":true,"grid":[[1],[]]}',
        '{"ok":false}',
        '{"id":2147483648}',
        '{"id":1,"ok":"true"}',
        '{"id":1,"grid":[1]}',
    ]
    df = decode_json(
        create_sequenced_records_df(spark, values), record_type
    ).rows.orderBy("seq")
    assert rows_of(df.select("id", "the name", "ratio", "ok", "grid"))[0] == (
        1,
        "2.50",
        3.0,
        True,
        [[1], []],
    )
    assert [row.reject_reason for row in df.collect()] == [
        None,
        "missing_id",
        "bad_id",
        "bad_ok",
        "bad_grid",
    ]


def test_unsupported_field_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="timestamp"):
        decode_json(
            create_sequenced_records_df(spark, []), RecordType("moment TIMESTAMP")
        )


def test_large_snapshot_is_decoded_without_truncation(spark):
    members = [f"p\\{i}" for i in range(30_000)] + ['"x' * 100_000]
    values = [{"familyMemberRefs": members}, {"familyMemberRefs": [*members, 5]}]
    rows = (
        decode_snapshots(create_sequenced_records_df(spark, values))
        .accepted.orderBy("seq")
        .collect()
    )
    assert [row.members for row in rows] == [sorted(members), sorted([*members, "5"])]


def test_rejects_preserve_raw_record_and_null_key_reason_takes_precedence(spark):
    records = [
        record(1, None, None),
        record(2, b"\xff", b"\xfe{", 5),
        record(3, "", {"familyMemberRefs": []}),
    ]
    decoded = decode_snapshots(create_records_df(spark, records))
    assert rows_of(decoded.accepted.select("seq", "family_id")) == [(3, "")]
    assert rows_of(decoded.rejected.orderBy("seq")) == [
        (*records[0].values(), "null_key"),
        (*records[1].values(), "not_object"),
    ]


def test_as_table_exposes_metadata_columns_under_aliases(spark):
    records = create_records_df(spark, [record(1, None, {"a": 4}, ts=9, partition=3)])
    table = as_table(
        records,
        "a BIGINT",
        key="account",
        metadata={"made": "record_ts", "shard": "partition_id"},
    )
    assert rows_of(table.accepted.select("account", "a", "made", "shard")) == [
        (None, 4, timestamp_from_millis(9), 3)
    ]


def test_strict_table_raises_on_invalid_record(spark):
    table = as_table(
        create_sequenced_records_df(spark, [{"a": 1}, {"a": "one"}]),
        "a BIGINT",
        strict=True,
    )
    with pytest.raises(PySparkException, match="partition 0, offset 1: bad_a"):
        table.accepted.select("a").collect()


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.binary(max_size=8)
        | st.text(max_size=4).map(lambda text: text.encode()[:-1]),
        min_size=40,
    )
)
def test_decode_text_matches_python_on_arbitrary_bytes(spark, values):
    df = decode_text(create_sequenced_records_df(spark, values)).accepted.orderBy("seq")
    texts = [value.decode(errors="replace") for value in values]
    expected = [(text, text.encode() != value) for text, value in zip(texts, values)]
    assert rows_of(df.select("value_text", "repaired")) == expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(), st.none() | st.text(), st.integers(-INT64_MAX - 1, INT64_MAX)
        ),
        min_size=20,
    )
)
def test_rows_round_trip_through_record_encoding(spark, rows):
    records = to_records(
        spark.createDataFrame(rows, "k STRING, text STRING, n BIGINT"),
        "k",
        ["text", "n"],
    )
    assert rows_of(from_records(records, "text STRING, n BIGINT")) == rows
    assert [json.loads(row.record_value) for row in records.collect()] == [
        {"text": t, "n": n} for _, t, n in rows
    ]


def test_text_is_encoded_as_json_string_with_minimal_escaping(spark):
    rows = [("k", '{"é😀/"}\\\b\t\n\f\r\x1f\x7f'), (None, "x"), ("k", None)]
    encoded = encode_json(
        spark.createDataFrame(rows, "k STRING, text STRING"), "k", "text"
    )
    expected = '"{\\"é😀/\\"}\\\\\\b\\t\\n\\f\\r\\u001F\x7f"'.encode()
    assert rows_of(encoded.accepted.select("record_key", "record_value")) == [
        (b"k", expected)
    ]
    assert rows_of(encoded.rejected) == [
        (None, "x", "null_key"),
        ("k", None, "null_value"),
    ]


@pytest.mark.parametrize("operation", [checked_sum, checked_product])
def test_overflow_returns_null_or_raises_in_strict_mode(spark, operation):
    df = spark.createDataFrame(
        [(2, 2), (None, 2), (INT64_MAX, 2)], "a BIGINT, b BIGINT"
    )
    assert rows_of(df.select(operation("a", "b"))) == [(4,), (None,), (None,)]
    assert rows_of(df.filter("a IS NULL").select(operation("a", "b", strict=True))) == [
        (None,)
    ]
    with pytest.raises(PySparkException, match="overflows 64 bits"):
        df.select(operation("a", "b", strict=True)).collect()
