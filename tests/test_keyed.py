"""Tests for user-defined functions with per-key state."""

import random
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql.functions import col

from keyloom.functions.arrow import python_values
from keyloom.jobs.keyed import COLLECT_BACKLOG, ROSTER_CHANGES, RUNNING_TOTALS
from keyloom.operators import joins
from keyloom.operators.keyed import (
    KeyedFunction,
    KeyedState,
    apply_keyed,
    fold_keyed,
    read_checkpoint_states,
)
from keyloom.operators.membership import decode_snapshots
from keyloom.operators.products import decode_operands
from keyloom.operators.records import decode_text
from keyloom.plans.lanes import PagedStateMap
from keyloom.session import settings
from keyloom.streaming.settings import JobSettings, start_query
from tests.support import assert_same_rows, append_to_topic, record, snapshot

INT64_MAX = 2**63 - 1


def test_flat_map_emits_zero_or_more_rows_per_input(evaluate):
    def compute_roster_changes(records):
        snapshots = decode_snapshots(records).accepted.select(
            "family_id", "seq", "members"
        )
        return apply_keyed(snapshots, ROSTER_CHANGES, ["family_id"]).drop("family_id")

    records = [
        snapshot(1, "f", "AB"),
        snapshot(2, "f", "BA"),
        snapshot(3, "f", "B"),
        snapshot(4, "f", "AB"),
    ]
    assert evaluate(compute_roster_changes, [*records, snapshot(5, "g", "A")]) == [
        (1, "A", "joined"),
        (1, "B", "joined"),
        (3, "A", "left"),
        (4, "A", "rejoined"),
        (5, "A", "joined"),
    ]


def test_map_preserves_large_integer_precision_with_nulls(evaluate):
    def compute_running_totals(records):
        operands = decode_operands(records).accepted.select("key_text", "seq", "a", "b")
        return apply_keyed(operands, RUNNING_TOTALS, ["key_text"]).drop("key_text")

    values = [{"a": INT64_MAX}, {"a": INT64_MAX, "b": 2**53 + 1}, {"b": None}, {"a": 1}]
    assert evaluate(
        compute_running_totals,
        [record(seq, "k", value) for seq, value in enumerate(values)],
    ) == [
        (0, 1, INT64_MAX, None),
        (1, 2, 2 * INT64_MAX, 2**53 + 1),
        (2, 3, 2 * INT64_MAX, 2**53 + 1),
        (3, 4, 2 * INT64_MAX + 1, 2**53 + 1),
    ]


def test_left_and_right_handlers_share_state(evaluate):
    def collect_backlog(records):
        text_df = decode_text(records).accepted
        sides = [
            text_df.filter(col("topic") == side).select("key_text", "seq", "value_text")
            for side in joins.SIDES
        ]
        result = apply_keyed(
            joins.interleave(*sides, ["key_text"]),
            COLLECT_BACKLOG,
            ["key_text"],
            ["seq", "side"],
        )
        return result.drop("key_text", "side")

    events = [
        (1, "left", "one"),
        (2, "left", "two"),
        (2, "right", "x"),
        (3, "right", "y"),
    ]
    records = [record(seq, "k", text, topic=side) for seq, side, text in events]
    assert evaluate(collect_backlog, records) == [(2, "x", 2, "two"), (3, "y", 0, None)]


def test_nested_values_round_trip_through_arrow():
    values = [
        {"n": INT64_MAX, "sets": [["a", None], None, []]},
        None,
        {"n": None, "sets": None},
    ]
    values.append({"n": 1, "sets": [["b"]]})
    column = pa.array(values)
    assert python_values(column) == values
    assert python_values(column.slice(2)) == values[2:]
    assert python_values(column.filter([False] * 4)) == []


def test_function_without_merge_processes_hot_key_in_order_and_resumes_from_state(
    spark, tiny_slices
):
    @dataclass
    class Checksum:
        value: int = 0

    def update(state, row):
        state.value = (state.value * 31 + row.seq) % 1009
        return (state.value,)

    function = KeyedFunction.map(
        update, KeyedState(Checksum, "value BIGINT"), "checksum BIGINT"
    )
    df = spark.range(200).selectExpr("nullif(id % 7 = 0, true) AS key", "id AS seq")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        first = fold_keyed(df.filter("seq < 90"), function, ["key"])
        second = fold_keyed(
            df.filter("seq >= 90"), function, ["key"], saved=first.state
        )
        actual = first.output.union(second.output).collect()

    states = {None: Checksum(), False: Checksum()}
    assert_same_rows(
        actual, [(*row, *update(states[row.key], row)) for row in df.collect()]
    )


def test_high_cardinality_stream_updates_far_fewer_state_rows_than_keys(
    spark, tmp_path
):
    n_keys = 20_000
    job_settings = JobSettings(tmp_path / "checkpoint")
    topic = append_to_topic(
        tmp_path / "input",
        (record(seq, f"k{seq}", {"a": seq}) for seq in range(n_keys)),
    )
    operands = decode_operands(topic.stream(spark)).accepted.select(
        "key_text", "seq", "a", "b"
    )
    writer = apply_keyed(operands, RUNNING_TOTALS, ["key_text"]).writeStream.format(
        "noop"
    )
    query = start_query(spark, writer, job_settings, large_state=True)
    query.awaitTermination()
    assert 0 < query.recentProgress[0].stateOperators[0].numRowsUpdated < n_keys / 10
    states = read_checkpoint_states(
        spark, job_settings.stream_folder, ["key_text"], RUNNING_TOTALS.state.schema
    )
    assert_same_rows(
        states.collect(), [(f"k{seq}", 1, seq, None) for seq in range(n_keys)]
    )


def test_single_key_update_reads_and_writes_only_its_state_page():
    class ByteCountingState(dict):
        n_bytes = 0

        def getValue(self, key):
            self.n_bytes += len(self.get(key, [b""])[0])
            return self.get(key)

        def updateValue(self, key, value):
            self.n_bytes += len(value[0])
            self[key] = value

    rng, store = random.Random(1), ByteCountingState()
    states = [
        (rng.randrange(-INT64_MAX, INT64_MAX), rng.randbytes(100))
        for _ in range(30_000)
    ]
    for batch in (states[:100], states[100:2000], states[2000:], states[:1]):
        pages, store.n_bytes = PagedStateMap(store), 0
        for key_hash, state in batch:
            pages.page_of(key_hash)[key_hash] = state
        pages.save()
    assert store.n_bytes < 2**16
    assert_same_rows(
        [
            state
            for (page,) in store.values()
            for state in PagedStateMap.states_on(page)
        ],
        dict(states).values(),
    )


def test_keys_with_colliding_hashes_keep_separate_state(evaluate):
    @dataclass
    class SeqHistory:
        seqs: list = field(default_factory=list)

    def append_seq(state, row):
        state.seqs.append(row.seq)
        return (list(state.seqs),)

    def compute_histories(records):
        # Spark's hash functions skip nulls, so these two keys collide.
        keyed = records.selectExpr(
            "IF(seq % 2 = 0, array('k', NULL), array(NULL, 'k')) AS key", "seq"
        )
        function = KeyedFunction.map(
            append_seq,
            KeyedState(SeqHistory, "seqs ARRAY<BIGINT>"),
            "seqs ARRAY<BIGINT>",
        )
        return apply_keyed(keyed, function, ["key"]).drop("key")

    records = [record(seq, "k", "") for seq in range(5)]
    assert evaluate(compute_histories, records) == [
        (0, [0]),
        (1, [1]),
        (2, [0, 2]),
        (3, [1, 3]),
        (4, [0, 2, 4]),
    ]
