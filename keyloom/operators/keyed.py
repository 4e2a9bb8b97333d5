"""Apply a user-defined Python function to each key's records in order, with per-key state."""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from keyloom.functions.arrow import placeholder, python_values
from keyloom.operators.latest import BY_ARRIVAL, latest_per_key
from keyloom.plans import lanes
from keyloom.plans.frames import union_all
from keyloom.plans.slices import SLICE, WHOLE, HotKeys, slice_hot_keys

STATE_COLUMN = "saved_state"
_SEEN_POSITIONS = "seen_places"
_IS_RECORD = "_is_record"
# Maximum number of streaming rows materialized as Python objects at a time.
_ARROW_BATCH_ROWS = 2048

Handler = Callable[[Any, Any], Iterable[tuple] | None]
"""Takes a key's state and one record, may mutate the state, and returns or yields output rows."""


@dataclass(frozen=True)
class KeyedState:
    """Definition of a function's per-key state.

    Attributes:
        factory: Creates the state object: empty when called without arguments, or restored when given
            the fields of ``schema`` as keyword arguments. A dataclass with defaults is sufficient.
        schema: DDL schema of the attributes to persist. Sets are stored as arrays.
        merge: Combines the state after some records with the partial state that the following records
            produce from an empty state. If provided, a hot key's records are processed in parallel;
            otherwise a single task processes them in small batches.
    """

    factory: Callable[..., Any]
    schema: str
    merge: Callable[[Any, Any], Any] | None = None


@dataclass(frozen=True)
class KeyedFunction:
    """A stateful function that emits any number of rows of ``output_schema`` (in DDL) per record.

    Set ``frozen_output`` to skip defensive copies if the function never mutates a list or dict it has emitted.
    """

    process: Handler
    state: KeyedState
    output_schema: str
    frozen_output: bool = False

    @classmethod
    def map(
        cls,
        function: Callable[[Any, Any], tuple],
        state: KeyedState,
        output_schema: str,
    ) -> KeyedFunction:
        """Wrap a function that returns exactly one row per record."""
        return cls(
            lambda key_state, record: (function(key_state, record),),
            state,
            output_schema,
        )

    @classmethod
    def co_process(
        cls, on_left: Handler, on_right: Handler, state: KeyedState, output_schema: str
    ) -> KeyedFunction:
        """Combine two handlers that share state, for rows from :func:`~keyloom.operators.joins.interleave`."""

        def dispatch(key_state: Any, record: Any) -> Iterable[tuple] | None:
            return (
                on_left(key_state, record.left)
                if record.side == "left"
                else on_right(key_state, record.right)
            )

        return cls(dispatch, state, output_schema)


@dataclass(frozen=True)
class FoldResult:
    """The output rows and final states of one pass over the records, stored in a single DataFrame."""

    rows: DataFrame
    keys: Sequence[str]

    @property
    def output(self) -> DataFrame:
        """The emitted rows, each with the key and order columns of its source record."""
        return self.rows.where(f"{STATE_COLUMN} IS NULL").drop(SLICE, STATE_COLUMN)

    @property
    def state(self) -> DataFrame:
        """Each key's state after its last record, to be passed as ``saved`` to the next pass."""
        final_states = self.rows.where(f"{STATE_COLUMN} IS NOT NULL").select(
            *self.keys, SLICE, STATE_COLUMN
        )
        return latest_per_key(final_states, self.keys, [SLICE]).drop(SLICE)


def apply_keyed(
    df: DataFrame,
    function: KeyedFunction,
    keys: Sequence[str],
    order: Sequence[str] = BY_ARRIVAL,
    *,
    drop_repeats: bool = False,
) -> DataFrame:
    """Apply ``function`` to each key's rows in ``order``, prefixing its output with the key and order columns.

    Rows are deduplicated on the key and order columns. The function accesses a record's columns as
    attributes and struct fields by subscript. Integer columns keep full precision even when they contain nulls.

    Streaming input produces a streaming DataFrame whose state is kept in Spark's state store, which
    must use RocksDB. Keys are grouped into :mod:`~keyloom.plans.lanes`, and each lane's rows in a micro-batch
    are sorted in memory. For keys too large for that, see :func:`keyloom.jobs.keyed.start_keyed_job`.

    Args:
        drop_repeats: Whether a stream tracks every position in ``order``, to drop arbitrarily late duplicates.
            The first column of ``order`` must then be an integer, and the others must have low cardinality.
    """
    if not df.isStreaming:
        return fold_keyed(df, function, keys, order).output
    schema = StructType(_output_fields(df, function, keys, order))
    processor = _StoredFold(
        function, schema, df.columns, len(keys), len(order), drop_repeats
    )
    packed_batches = lanes.group_by_lane(df, keys).transformWithState(
        processor, StructType([lanes.PACKED_BATCH_FIELD]), "Append", "None"
    )
    return lanes.unpack_batches(packed_batches, schema)


def fold_keyed(
    df: DataFrame,
    function: KeyedFunction,
    keys: Sequence[str],
    order: Sequence[str] = BY_ARRIVAL,
    *,
    saved: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> FoldResult:
    """Run ``function`` over a batch, starting from the ``saved`` states of a previous batch.

    If states are mergeable, hot keys are split into slices. A first pass computes each slice's partial
    state from an empty state; merging the partial states gives each slice its actual initial state.
    """
    slices = slice_hot_keys(
        df, keys, order, hot_keys if function.state.merge else HotKeys(), distinct=True
    )
    state_field = StructField(STATE_COLUMN, StructType.fromDDL(function.state.schema))
    fields = [
        *_output_fields(df, function, keys, order),
        StructField(SLICE, IntegerType()),
        state_field,
    ]
    fold = _SortedFold(function, StructType(fields), df.columns, keys, order)

    initial_states = None if saved is None else saved.withColumn(SLICE, lit(WHOLE))
    if slices.cut is not None:
        partial_states = (
            fold.run(slices.cut)
            .where(f"{STATE_COLUMN} IS NOT NULL")
            .select(*keys, SLICE, STATE_COLUMN)
        )
        hot_initial_states = fold.opening_states(
            union_all([partial_states, slices.of_hot_keys(initial_states)])
        )
        initial_states = union_all([initial_states, hot_initial_states])
    return FoldResult(fold.run(slices.rows, initial_states), keys)


def read_checkpoint_states(
    spark: SparkSession, checkpoint: str, keys: Sequence[str], schema: str
) -> DataFrame:
    """Read a streaming query's state for the function keyed by ``keys``, without modifying the checkpoint.

    ``schema`` must list all persisted attributes in order. Nested structs may omit fields.
    """
    operators = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .where("operatorName LIKE 'transformWithState%'")
    )
    for operator in operators.select("operatorId").distinct().collect():
        pages = spark.read.load(
            checkpoint,
            "statestore",
            operatorId=operator.operatorId,
            stateVarName=STATE_COLUMN,
        )
        key_schema = pages.schema["key"].dataType
        if key_schema.names == [*keys, lanes.LANE]:
            fields = [*key_schema.fields[:-1], *StructType.fromDDL(schema).fields]
            return _decode_state_pages(
                pages.select(f"user_map_value.{STATE_COLUMN}"), StructType(fields)
            )
    raise ValueError(f"{checkpoint} holds no state by {keys}")


def nulls_first_key(values: Iterable[Any]) -> list[tuple]:
    """Return a Python sort key that matches Spark's nulls-first ordering."""
    return [(value is not None, value) for value in values]


def _output_fields(
    df: DataFrame, function: KeyedFunction, keys: Sequence[str], order: Sequence[str]
) -> list[StructField]:
    passthrough_schema = df.select(*keys, *order).schema.toNullable()
    return [
        *passthrough_schema.fields,
        *StructType.fromDDL(function.output_schema).fields,
    ]


def _snapshot_state(state: Any, field_names: Sequence[str]) -> tuple:
    values = (getattr(state, name) for name in field_names)
    return tuple(
        list(value) if isinstance(value, (set, frozenset)) else value
        for value in values
    )


def _decode_state_pages(pages: DataFrame, schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def decode_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for page in (page.as_py() for batch in batches for page in batch[STATE_COLUMN]):
            for payload in lanes.PagedStateMap.states_on(page):
                for key, _, saved in pickle.loads(payload):
                    yield *key, *(
                        value.asDict() if isinstance(value, Row) else value
                        for value in saved
                    )

    return pages.mapInArrow(
        lambda batches: _to_record_batches(decode_states(batches), arrow_schema), schema
    )


def _to_record_batches(
    rows: Iterator[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ARROW_BATCH_ROWS)):
        columns = zip(zip(*chunk, strict=True), schema, strict=True)
        yield pa.record_batch(
            [pa.array(values, field.type) for values, field in columns], schema=schema
        )


def _copy_containers(values: Iterable[Any]) -> list | dict:
    """Recursively copy lists and dicts, since a function may mutate them after emitting them."""
    if isinstance(values, dict):
        return dict(zip(values, _copy_containers(values.values())))
    return [
        _copy_containers(value) if isinstance(value, (list, dict)) else value
        for value in values
    ]


class _SortedFold:
    """Folds partitions sorted by Spark, so a key's records do not need to fit in memory."""

    def __init__(
        self,
        function: KeyedFunction,
        schema: StructType,
        columns: Sequence[str],
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self._function = function
        self._schema = schema
        self._arrow_schema = to_arrow_schema(schema)
        self._state_names = schema[STATE_COLUMN].dataType.names
        self._columns = list(columns)
        self._keys = list(keys)
        self._order = list(order)
        self._groups = [*keys, SLICE]

    def run(self, df: DataFrame, initial_states: DataFrame | None = None) -> DataFrame:
        """Fold each key and slice, starting from its state in ``initial_states`` if present."""
        state_placeholder = placeholder(self._schema[STATE_COLUMN].dataType)
        if initial_states is not None:
            initial_states = initial_states.withColumn(_IS_RECORD, lit(False))
        df = union_all(
            [
                df.withColumns(
                    {_IS_RECORD: lit(True), STATE_COLUMN: state_placeholder}
                ),
                initial_states,
            ]
        )
        sorted_df = df.repartition(*self._groups).sortWithinPartitions(
            *self._groups, _IS_RECORD, *self._order
        )
        return sorted_df.mapInArrow(self._fold, self._schema)

    def opening_states(self, partial_states: DataFrame) -> DataFrame:
        """Compute each slice's initial state by merging the partial states that precede it."""
        sorted_df = partial_states.repartition(*self._keys).sortWithinPartitions(
            *self._groups
        )
        return sorted_df.mapInArrow(self._accumulate, self._schema).select(
            *self._groups, STATE_COLUMN
        )

    def _fold(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_record = namedtuple("Record", self._columns, rename=True)._make
        process = self._function.process
        make_state = self._function.state.factory
        current_group = state = last_position = None
        for batch in batches:
            values = {
                name: python_values(batch[name])
                for name in [*self._columns, SLICE, _IS_RECORD]
            }
            initial_states = iter(
                python_values(batch[STATE_COLUMN].filter(pc.invert(batch[_IS_RECORD])))
            )
            projections = (
                zip(*(values[name] for name in names))
                for names in (self._groups, self._order, self._columns)
            )
            source_indices = []
            output_rows = []
            final_states = []
            for index, (is_record, group, position, record) in enumerate(
                zip(values[_IS_RECORD], *projections)
            ):
                if group != current_group:
                    if current_group is not None:
                        final_states.append(
                            (*current_group, _snapshot_state(state, self._state_names))
                        )
                    current_group = group
                    state = make_state()
                    last_position = None
                if not is_record:
                    state = make_state(**next(initial_states))
                elif position != last_position:
                    last_position = position
                    for row in process(state, make_record(record)) or ():
                        source_indices.append(index)
                        output_rows.append(row)
            yield self._output_batch(batch, source_indices, output_rows)
            yield self._state_batch(final_states)
        if current_group is not None:
            yield self._state_batch(
                [(*current_group, _snapshot_state(state, self._state_names))]
            )

    def _accumulate(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        make_state = self._function.state.factory
        merge = self._function.state.merge
        current_key = state = None
        for batch in batches:
            for row in batch.to_pylist(maps_as_pydicts="lossy"):
                key = tuple(row[name] for name in self._keys)
                partial_state = make_state(**row[STATE_COLUMN])
                if key == current_key:
                    yield self._state_batch(
                        [(*key, row[SLICE], _snapshot_state(state, self._state_names))]
                    )
                    state = merge(state, partial_state)
                else:
                    current_key, state = key, partial_state

    def _output_batch(
        self,
        records: pa.RecordBatch,
        source_indices: list[int],
        output_rows: list[tuple],
    ) -> pa.RecordBatch:
        passthrough = records.select([*self._keys, *self._order]).take(
            pa.array(source_indices, pa.int64())
        )
        names = self._schema.names[passthrough.num_columns : -2]
        columns = (
            dict(zip(names, zip(*output_rows, strict=True), strict=True))
            if output_rows
            else {}
        )
        return self._batch(
            dict(zip(passthrough.schema.names, passthrough.columns)) | columns,
            len(output_rows),
        )

    def _state_batch(self, states: list[tuple]) -> pa.RecordBatch:
        return self._batch(
            dict(zip([*self._groups, STATE_COLUMN], zip(*states))), len(states)
        )

    def _batch(self, columns: dict[str, Any], n_rows: int) -> pa.RecordBatch:
        arrays = [
            (
                pa.array(columns[field.name], field.type)
                if field.name in columns
                else pa.nulls(n_rows, field.type)
            )
            for field in self._arrow_schema
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self._arrow_schema)


class _StoredFold(StatefulProcessor):
    """Folds one lane's rows in a micro-batch, reading and writing each affected state page once.

    State attributes are pickled because PySpark's typed state does not round-trip nested structs
    and timestamps. Keys with colliding hashes are stored in the same bucket.
    """

    def __init__(
        self,
        function: KeyedFunction,
        schema: StructType,
        columns: Sequence[str],
        n_key_columns: int,
        n_order_columns: int,
        drop_repeats: bool,
    ):
        self._function = function
        self._drop_repeats = drop_repeats
        self._arrow_schema = to_arrow_schema(schema)
        self._state_names = StructType.fromDDL(function.state.schema).names
        self._columns = list(columns)
        self._keys = schema.names[:n_key_columns]
        self._order = schema.names[n_key_columns : n_key_columns + n_order_columns]

    def init(self, handle: StatefulProcessorHandle) -> None:
        prefix_schema = StructType().add("prefix", StringType())
        page_schema = StructType().add(STATE_COLUMN, BinaryType())
        self._stored = handle.getMapState(STATE_COLUMN, prefix_schema, page_schema)
        self._seen = (
            handle.getMapState(_SEEN_POSITIONS, prefix_schema, page_schema)
            if self._drop_repeats
            else None
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: Any
    ) -> Iterator[Row]:
        records = pa.concat_batches(
            [
                lanes.deserialize_batch(row[lanes.PACKED_BATCH_FIELD.name])
                for row in rows
            ]
        )
        if self._drop_repeats:
            records = pa.concat_batches(list(self._unseen(records, self._order[1:])))
        pages = lanes.PagedStateMap(self._stored)
        for batch in _to_record_batches(self._fold(records, pages), self._arrow_schema):
            yield Row(
                **{lanes.PACKED_BATCH_FIELD.name: lanes.serialize_batch(batch, "lz4")}
            )
        pages.save()

    def _unseen(
        self, records: pa.RecordBatch, partition_by: Sequence[str], namespace: str = ""
    ) -> Iterator[pa.RecordBatch]:
        """Yield records at positions not seen in earlier batches, with one integer set per ``partition_by`` value."""
        if not partition_by:
            positions = records[self._order[0]].fill_null(0).to_numpy()
            yield records.filter(
                lanes.PagedIntSet(self._seen, namespace).add(positions)
            )
            return
        column = records[partition_by[0]]
        for value in column.unique():
            matching_records = records.filter(
                pc.equal(column, value) if value.is_valid else column.is_null()
            )
            yield from self._unseen(
                matching_records, partition_by[1:], f"{namespace}/{value.as_py()!r}"
            )

    def _fold(
        self, records: pa.RecordBatch, pages: lanes.PagedStateMap
    ) -> Iterator[tuple]:
        process = self._function.process
        make_state = self._function.state.factory
        field_names = self._state_names
        frozen_output = self._function.frozen_output
        for (key_hash, key), key_records in groupby(
            self._in_order(records), itemgetter(0, 1)
        ):
            page = pages.page_of(key_hash)
            bucket = pickle.loads(page[key_hash]) if key_hash in page else []
            _, last_position, saved = next(
                (entry for entry in bucket if entry[0] == key), (key, None, ())
            )
            state = make_state(**dict(zip(field_names, saved)))
            for _, _, position, record in key_records:
                if position != last_position:
                    last_position = position
                    for row in process(state, record) or ():
                        yield *key, *position, *(
                            row if frozen_output else _copy_containers(row)
                        )
            other_entries = [entry for entry in bucket if entry[0] != key]
            page[key_hash] = pickle.dumps(
                [
                    *other_entries,
                    (key, last_position, _snapshot_state(state, field_names)),
                ]
            )

    def _in_order(self, records: pa.RecordBatch) -> Iterator[tuple]:
        """Yield ``(key_hash, key, position, record)`` for each record, sorted by key and position."""
        make_record = _make_record_type(tuple(self._columns))._make
        sorted_indices = _sort_indices(records.select([*self._keys, *self._order]))
        for start in range(0, len(sorted_indices), _ARROW_BATCH_ROWS):
            batch = records.take(sorted_indices[start : start + _ARROW_BATCH_ROWS])
            values = {name: python_values(batch[name]) for name in batch.schema.names}
            projections = (
                zip(*(values[name] for name in names))
                for names in (self._keys, self._order, self._columns)
            )
            keys, positions, record_values = projections
            keys = keys if self._keys else [()] * len(batch)
            yield from zip(
                values[lanes.KEY_HASH],
                keys,
                positions,
                map(make_record, record_values),
                strict=True,
            )


@cache
def _make_record_type(columns: tuple[str, ...]) -> type:
    return namedtuple("Record", columns, rename=True)


def _sort_indices(batch: pa.RecordBatch) -> pa.Array:
    """Return the batch's sort indices, nulls first. Falls back to Python for nested types, which Arrow cannot sort."""
    if not any(pa.types.is_nested(field.type) for field in batch.schema):
        return pc.sort_indices(
            batch,
            [(name, "ascending") for name in batch.schema.names],
            null_placement="at_start",
        )
    sort_keys = [_to_sort_key(row) for row in zip(*map(python_values, batch.columns))]
    return pa.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__))


def _to_sort_key(value: Any) -> Any:
    elements = tuple(value.values()) if isinstance(value, dict) else value
    return (
        nulls_first_key(map(_to_sort_key, elements))
        if isinstance(elements, (list, tuple))
        else value
    )
