"""A job that applies a user-defined stateful keyed function to a stream, plus three built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyloom.operators.keyed import KeyedFunction, KeyedState, fold_keyed
from keyloom.operators.latest import BY_ARRIVAL
from keyloom.operators.records import assign_record_positions, to_records
from keyloom.sources.tables import KeyedTable
from keyloom.sources.topics import Topic
from keyloom.streaming.runner import Input, MicroBatch, start_job
from keyloom.streaming.settings import JobSettings


def start_keyed_job(
    spark: SparkSession,
    inputs: Mapping[str, Input],
    output: Topic,
    settings: JobSettings,
    *,
    function: KeyedFunction,
    select: Callable[[MicroBatch], DataFrame],
    key: str,
    order: Sequence[str] = BY_ARRIVAL,
) -> StreamingQuery:
    """Publish the output of ``function`` as keyed JSON records, persisting its state across batches.

    Args:
        select: Returns the rows and columns of a micro-batch to pass to the function.
    """
    state_table = KeyedTable(settings.state_path("function_state"), [key])
    output_columns = StructType.fromDDL(function.output_schema).names

    def process(batch: MicroBatch) -> None:
        rows = select(batch)
        saved_state = batch.recall(state_table, rows.select(key))
        result = fold_keyed(
            rows, function, [key], order, saved=saved_state, hot_keys=batch.hot_keys
        )
        batch.keep(result.rows)
        batch.upsert(state_table, result.state)
        records = to_records(result.output, key, output_columns, keep=order)
        with_emit_order = records.withColumn("_turn", monotonically_increasing_id())
        batch.publish(
            output,
            assign_record_positions(
                batch.number(with_emit_order, [*order, "record_key", "_turn"])
            ).drop("_turn"),
        )

    return start_job(spark, inputs, process, settings, in_order=True)


@dataclass
class Roster:
    """Membership state for a family: its current members and all members seen so far."""

    present: set[str] = field(default_factory=set)
    ever: set[str] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.present, self.ever = set(self.present), set(self.ever)

    def compare(self, snapshot: Any) -> Iterator[tuple[str, str]]:
        """Apply a snapshot and yield a change for each member that left, joined or rejoined."""
        snapshot_members = set(snapshot.members)
        for member in snapshot_members ^ self.present:
            if member in self.present:
                yield member, "left"
            else:
                yield member, "rejoined" if member in self.ever else "joined"
        self.present = snapshot_members
        self.ever |= snapshot_members

    def followed_by(self, next_state: Roster) -> Roster:
        """Return this state merged with the state of the next range of snapshots."""
        return Roster(next_state.present, self.ever | next_state.ever)


@dataclass
class Totals:
    """Running totals for a key: record count, exact sum of ``a`` and last non-null ``b``."""

    n_seen: int = 0
    sum_a: int = 0
    last_b: int | None = None

    def __post_init__(self) -> None:
        self.sum_a = int(self.sum_a)

    def add(self, operands: Any) -> tuple[int, int, int | None]:
        """Add a record and return the updated totals."""
        self.n_seen += 1
        self.sum_a += operands.a or 0
        if operands.b is not None:
            self.last_b = operands.b
        return self.n_seen, self.sum_a, self.last_b

    def followed_by(self, next_state: Totals) -> Totals:
        """Return this state merged with the state of the next range of records."""
        last_b = self.last_b if next_state.last_b is None else next_state.last_b
        return Totals(
            self.n_seen + next_state.n_seen, self.sum_a + next_state.sum_a, last_b
        )


@dataclass
class Backlog:
    """The count and last value of a key's left records that a right record has not yet consumed."""

    n_waiting: int = 0
    last_text: str | None = None
    was_collected: bool = False

    def add(self, left: Any) -> None:
        """Add a left record to the backlog."""
        self.n_waiting += 1
        self.last_text = left["value_text"]

    def collect(self, right: Any) -> Iterator[tuple[str, int, str | None]]:
        """Yield a right record's value with the pending count and last left value, then clear the backlog."""
        yield right["value_text"], self.n_waiting, self.last_text
        self.n_waiting, self.last_text, self.was_collected = 0, None, True

    def followed_by(self, next_state: Backlog) -> Backlog:
        """Return this state merged with the state of the next range of records."""
        if next_state.was_collected:
            return next_state
        return Backlog(
            self.n_waiting + next_state.n_waiting,
            next_state.last_text,
            self.was_collected,
        )


ROSTER_CHANGES = KeyedFunction(
    Roster.compare,
    KeyedState(Roster, "present ARRAY<STRING>, ever ARRAY<STRING>", Roster.followed_by),
    "member_id STRING, change_kind STRING",
)

RUNNING_TOTALS = KeyedFunction.map(
    Totals.add,
    KeyedState(
        Totals, "n_seen BIGINT, sum_a DECIMAL(38, 0), last_b BIGINT", Totals.followed_by
    ),
    "n_seen BIGINT, sum_a DECIMAL(38, 0), last_b BIGINT",
)

COLLECT_BACKLOG = KeyedFunction.co_process(
    Backlog.add,
    Backlog.collect,
    KeyedState(
        Backlog,
        "n_waiting BIGINT, last_text STRING, was_collected BOOLEAN",
        Backlog.followed_by,
    ),
    "right_value STRING, n_waiting BIGINT, left_value STRING",
)
