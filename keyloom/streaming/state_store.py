"""Streaming implementations of the order-dependent operators.

Each operator is a small keyed function backed by Spark's state store. It returns a streaming
DataFrame that can be transformed and written like any other. A micro-batch accesses only the state
for its own keys, which suits trigger intervals of a few seconds. All rows for a key in a batch are
processed by a single task, so keep batch sizes bounded; jobs with table-backed state have no such limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.keyed import (
    KeyedFunction,
    KeyedState,
    apply_keyed,
    read_checkpoint_states,
)

_LAST_SNAPSHOT_SCHEMA = "seq BIGINT, members ARRAY<STRING>"
_MEMBER_ENTRIES_SCHEMA = (
    "by_family MAP<STRING, STRUCT<micros: BIGINT, seq: BIGINT, members: ARRAY<STRING>>>"
)


@dataclass
class _JoinState:
    left: Any = None
    right: Any = None


@dataclass
class _LastSnapshotState:
    seq: int | None = None
    members: Sequence[str] = field(default_factory=list)


@dataclass
class _MemberEntriesState:
    by_family: dict[str, tuple] = field(default_factory=dict)


def with_join_state(
    events: DataFrame,
    join_keys: Sequence[str],
    order: Sequence[str],
    version_cols: Sequence[str] = (),
    *,
    drop_repeats: bool = False,
) -> DataFrame:
    """Return the record stored for each side of the join after each event.

    Each side keeps its last record in ``order``, or the greatest by ``version_cols`` if given.
    """

    def is_older(incoming: Any, stored: Any) -> bool:
        for name in version_cols:
            if incoming[name] != stored[name]:
                return _is_less(incoming[name], stored[name])
        return False

    def update_join_state(state: _JoinState, event: Any) -> list[tuple]:
        incoming = getattr(event, event.side)
        stored = getattr(state, event.side)
        if stored is None or not is_older(incoming, stored):
            setattr(state, event.side, incoming)
        return [(state.left, state.right)]

    schema = _to_nullable_ddl(events, ["left", "right"])
    function = KeyedFunction(
        update_join_state, KeyedState(_JoinState, schema), schema, frozen_output=True
    )
    return apply_keyed(events, function, join_keys, order, drop_repeats=drop_repeats)


def with_previous_snapshot(
    snapshots: DataFrame, order: Sequence[str], *, drop_repeats: bool = False
) -> DataFrame:
    """Add ``previous_seq`` and ``previous_members`` from the preceding snapshot of the same family."""
    value_cols = [
        name for name in snapshots.columns if name not in ("family_id", *order)
    ]

    def process_snapshot(
        previous: _LastSnapshotState, snapshot: Any
    ) -> Iterator[tuple]:
        yield *(
            getattr(snapshot, name) for name in value_cols
        ), previous.seq, previous.members
        previous.seq, previous.members = snapshot.seq, snapshot.members

    state = KeyedState(_LastSnapshotState, _LAST_SNAPSHOT_SCHEMA)
    schema = f"{_to_nullable_ddl(snapshots, value_cols)}, previous_seq BIGINT, previous_members ARRAY<STRING>"
    function = KeyedFunction(process_snapshot, state, schema, frozen_output=True)
    with_previous = apply_keyed(
        snapshots, function, ["family_id"], order, drop_repeats=drop_repeats
    )
    return with_previous.select(*snapshots.columns, "previous_seq", "previous_members")


def with_member_views(deltas: DataFrame) -> DataFrame:
    """Return the affected member's view after each delta."""
    state = KeyedState(_MemberEntriesState, _MEMBER_ENTRIES_SCHEMA)
    schema = "family_id STRING, applied BOOLEAN, changed BOOLEAN, family_states ARRAY<ARRAY<STRING>>"
    with_micros = deltas.selectExpr(
        "member_id", "family_id", "seq", "unix_micros(record_ts) AS micros", "members"
    )
    return apply_keyed(
        with_micros,
        KeyedFunction(_apply_delta, state, schema, frozen_output=True),
        ["member_id"],
    )


def read_join_state(
    spark: SparkSession,
    checkpoint: str,
    join_keys: Sequence[str],
    left_ddl: str,
    right_ddl: str,
) -> DataFrame:
    """Read the state of :func:`with_join_state` as one row per key and ``side``, given each side's DDL schema."""
    states = read_checkpoint_states(
        spark,
        checkpoint,
        join_keys,
        f"`left` STRUCT<{left_ddl}>, `right` STRUCT<{right_ddl}>",
    )
    exploded = states.selectExpr("*", "explode(array('left', 'right')) AS side")
    return exploded.filter("IF(side = 'left', `left` IS NOT NULL, `right` IS NOT NULL)")


def read_snapshot_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the state of :func:`with_previous_snapshot`: each family's last ``seq`` and ``members``."""
    return read_checkpoint_states(
        spark, checkpoint, ["family_id"], _LAST_SNAPSHOT_SCHEMA
    )


def read_member_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the state of :func:`with_member_views`: the latest entry's ``seq`` and ``members`` per member and family."""
    states = read_checkpoint_states(
        spark, checkpoint, ["member_id"], _MEMBER_ENTRIES_SCHEMA
    )
    entries = states.selectExpr("member_id", "explode(by_family) AS (family_id, entry)")
    return entries.select("member_id", "family_id", "entry.seq", "entry.members")


def _apply_delta(entries: _MemberEntriesState, delta: Any) -> list[tuple]:
    micros, seq, members = entries.by_family.get(delta.family_id, (None, None, None))
    applied = (
        _is_less(seq, delta.seq)
        if micros == delta.micros
        else _is_less(micros, delta.micros)
    )
    if applied:
        entries.by_family[delta.family_id] = (delta.micros, delta.seq, delta.members)
    view = sorted(
        [
            member_set
            for _, _, member_set in entries.by_family.values()
            if member_set is not None
        ]
    )
    return [(delta.family_id, applied, applied and delta.members != members, view)]


def _is_less(left: Any, right: Any) -> bool:
    """Return whether ``left`` sorts before ``right`` in Spark's ascending order (nulls first)."""
    return right is not None and (left is None or left < right)


def _to_nullable_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    return df.select(*columns).schema.toNullable().toDDL()
