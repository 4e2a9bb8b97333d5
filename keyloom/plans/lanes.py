"""Transfer streaming rows and state to Python in batches that span many keys.

``transformWithState`` converts rows value by value and makes several JVM calls per group. To reduce that overhead,
keys are grouped into hash buckets (*lanes*), rows are serialized as Arrow batches, and state is stored in *pages*.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.stateful_processor import MapState

KEY_HASH = "_key_hash"
LANE = "_lane"
PACKED_BATCH_FIELD = StructField("_parcel", BinaryType())

# State is keyed by lane, so changing this value breaks existing checkpoints.
_NUM_LANES = 1024
_TARGET_BATCH_BYTES = 2**25
_PAGE_BYTES = 2**15
_INTS_PER_PAGE = _PAGE_BYTES // 8


def group_by_lane(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Add :data:`KEY_HASH` to each row, pack the rows into serialized Arrow batches and group them by lane.

    The key columns stay in the grouping key as nulls so that the state store records their names and types.
    """
    key_fields = df.select(*keys).schema.toNullable().fields
    schema = StructType(
        [*key_fields, StructField(LANE, IntegerType()), PACKED_BATCH_FIELD]
    )
    arrow_schema = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            lane_ids = (batch[KEY_HASH].to_numpy() % _NUM_LANES).astype(np.int16)
            sorted_batch = batch.take(lane_ids.argsort(kind="stable"))
            lanes, sizes = np.unique(lane_ids, return_counts=True)
            payloads = [
                serialize_batch(sorted_batch.slice(end - size, size))
                for size, end in zip(sizes, sizes.cumsum())
            ]
            null_keys = [[None] * len(lanes)] * len(keys)
            yield pa.record_batch(
                [*null_keys, lanes.tolist(), payloads], schema=arrow_schema
            )

    return (
        df.withColumn(KEY_HASH, xxhash64(*keys))
        .mapInArrow(pack, schema)
        .groupBy(*keys, LANE)
    )


def unpack_batches(packed_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize packed Arrow batches into rows with the given schema."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch[PACKED_BATCH_FIELD.name]:
                yield deserialize_batch(payload.as_py())

    return packed_df.mapInArrow(unpack, schema)


def serialize_batch(batch: pa.RecordBatch, compression: str | None = None) -> bytes:
    """Serialize a record batch in the Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`serialize_batch`."""
    return pa.ipc.open_stream(payload).read_next_batch()


class PagedStateMap:
    """A map from key hash to state for one lane, stored in a ``MapState`` as pages keyed by hex hash prefix.

    A page that exceeds the size limit is split on the next hex digit. This keeps the I/O per key
    small regardless of how many keys the lane holds.
    """

    def __init__(self, stored: MapState):
        self._stored = stored
        self._opened: dict[str, dict[int, bytes] | None] = {}

    def page_of(self, key_hash: int) -> dict[int, bytes]:
        """Return the page for a key hash. Call :meth:`save` to persist changes to it."""
        hex_hash, prefix = _hash_to_hex(key_hash), ""
        while (page := self._open(prefix)) is None:
            prefix = hex_hash[: len(prefix) + 1]
        return page

    def save(self) -> None:
        """Write all loaded, non-empty pages back to the state store."""
        for prefix, page in self._opened.items():
            if page:
                self._write(prefix, page)

    @staticmethod
    def states_on(serialized_page: bytes) -> list[bytes]:
        """Return the states in a serialized page, or an empty list if the page was split."""
        return list((pickle.loads(serialized_page) or {}).values())

    def _open(self, prefix: str) -> dict[int, bytes] | None:
        if prefix not in self._opened:
            stored = self._stored.getValue((prefix,))
            self._opened[prefix] = {} if stored is None else pickle.loads(stored[0])
        return self._opened[prefix]

    def _write(self, prefix: str, page: dict[int, bytes]) -> None:
        needs_split = len(page) > 1 and sum(map(len, page.values())) > _PAGE_BYTES
        self._stored.updateValue(
            (prefix,), (pickle.dumps(None if needs_split else page),)
        )
        if needs_split:
            for child_prefix, hashes in groupby(
                sorted(page), lambda key_hash: _hash_to_hex(key_hash)[: len(prefix) + 1]
            ):
                self._write(
                    child_prefix, {key_hash: page[key_hash] for key_hash in hashes}
                )


class PagedIntSet:
    """A named integer set for one lane, stored in a ``MapState`` as sorted pages plus an index of their lower bounds.

    Adding monotonically increasing values touches only the last page, regardless of the size of the set.
    """

    def __init__(self, stored: MapState, name: str):
        self._stored = stored
        self._name = name

    def add(self, values: np.ndarray) -> np.ndarray:
        """Add values to the set and return a boolean mask of those not present before this call."""
        page_starts = np.append(np.iinfo(np.int64).min, self._read("starts"))
        sort_order = values.argsort()
        bounds = np.append(values[sort_order].searchsorted(page_starts), len(values))
        is_new = np.empty(len(values), bool)
        split_points = []
        for page_idx in np.diff(bounds).nonzero()[0]:
            indices = sort_order[bounds[page_idx] : bounds[page_idx + 1]]
            page = self._read(page_starts[page_idx])
            is_new[indices] = ~np.isin(values[indices], page)
            merged = np.union1d(page, values[indices])
            first_page, *new_pages = np.split(
                merged, range(_INTS_PER_PAGE, len(merged), _INTS_PER_PAGE)
            )
            self._write(page_starts[page_idx], first_page)
            for new_page in new_pages:
                self._write(new_page[0], new_page)
                split_points.append(new_page[0])
        if split_points:
            self._write("starts", np.union1d(page_starts[1:], split_points))
        return is_new

    def _read(self, suffix: object) -> np.ndarray:
        stored = self._stored.getValue((f"{self._name}/{suffix}",))
        return np.frombuffer(b"" if stored is None else stored[0], "<i8")

    def _write(self, suffix: object, values: np.ndarray) -> None:
        self._stored.updateValue(
            (f"{self._name}/{suffix}",), (values.astype("<i8").tobytes(),)
        )


def _hash_to_hex(key_hash: int) -> str:
    return f"{key_hash + 2**63:016x}"


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach the target size, so that each lane gets many rows per batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
