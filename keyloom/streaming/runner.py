"""Run batch operators on each micro-batch of a stream, storing their state in keyed tables.

A job looks up the state for the batch's keys, passes it to the same operator used for batch
replays, and writes the output and the updated state. A micro-batch can therefore use all of Spark's
batch features, including hot key handling, and may contain a single record or an entire archive.

Writes are idempotent: each is labelled with the job and batch IDs, and lookups ignore the batch's own
writes. When Spark replays a failed batch, it computes the same result and applies only the missing writes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_distinct,
    expr,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from keyloom import session
from keyloom.operators.ordering import with_output_seq, with_replay_rank
from keyloom.operators.records import OUTPUT_SEQ, REJECT_REASON, ValidatedRows
from keyloom.plans.frames import union_all
from keyloom.plans.slices import (
    HotKeys,
    hot_keys_for_unkeyed_rows,
    find_hot_keys,
    no_hot_keys_if_small,
)
from keyloom.sources import files
from keyloom.sources.tables import KeyedTable
from keyloom.sources.topics import RECORD_COLUMNS, FolderTopic, Topic
from keyloom.streaming.positions import PositionTracker
from keyloom.streaming.repeats import DeliveryLog
from keyloom.streaming.settings import (
    JobSettings,
    batch_label,
    open_streams,
    start_query,
)
from keyloom.streaming.steps import split_by_seq_range

_LOG = logging.getLogger(__name__)

# Live seq values start above any captured seq, so a job can switch from a capture to its broker.
_FIRST_LIVE_SEQ = 2**58
_SEQS_PER_BATCH = 2**36
# Without this setting, a small batch would be cached and written with as many partitions as a large one.
_SMALL_BATCHES_IN_FEW_PIECES = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True
}


@dataclass(frozen=True)
class Input:
    """An input topic and its decoder. Without ``decode``, the job receives the raw records."""

    topic: Topic
    decode: Callable[[DataFrame], ValidatedRows] | None = None


class MicroBatch:
    """The processing context for one micro-batch.

    Writes start immediately and run concurrently. The batch completes when all writes have finished.

    Attributes:
        rows: The valid records from all inputs, with the input name in ``source``.
        first_seq: The minimum ``seq`` in the batch, or ``None`` if it is empty.
        reject_range: The minimum and maximum ``seq`` of the rejected records, if any.
        hot_keys: Pass this to operators so they can skip hot key detection when the batch is too
            small to have a hot key.
    """

    def __init__(self, df: DataFrame, label: str, counter: KeyedTable):
        self.spark = df.sparkSession
        self.rows = df
        self.label = label
        self.first_seq: int | None = None
        self.reject_range: tuple[int, int] | None = None
        self.hot_keys: HotKeys | None = None
        self._counter = counter
        self._pool = ThreadPoolExecutor()
        self._writes: list[Future] = []
        self._kept: list[DataFrame] = []

    def __enter__(self) -> MicroBatch:
        self._kept.append(self.rows.persist())
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        self._pool.shutdown()
        for df in reversed(self._kept):
            df.unpersist()
        if exc_type is None:
            self.await_writes()

    def rows_of(self, source: str) -> DataFrame:
        """Return the valid records from one input."""
        return self.rows.filter(col("source") == source)

    def hot_keys_of(self, keys: Sequence[str]) -> HotKeys:
        """Detect hot ``keys`` across all inputs, unless the batch is too small to have any."""
        return (
            find_hot_keys(self.rows, keys) if self.hot_keys is None else self.hot_keys
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and cache it until the batch ends, so multiple writes can reuse it."""
        self._kept.append(df.persist())
        df.select().write.format("noop").mode("append").save()
        return df

    def number(
        self, df: DataFrame, order: Sequence[str], count: str = "1L"
    ) -> DataFrame:
        """Assign each row the ``own_seq`` for its ``count`` output records, and cache the result.

        The sequence continues from earlier batches. Call at most once per batch.
        """
        start_seq = next_output_seq(self.spark, self._counter, self.label)
        needs_sampling = self.hot_keys is None
        numbered_df = with_output_seq(
            self.keep(df) if needs_sampling else df,
            order,
            start_seq,
            count,
            self.hot_keys,
        )
        numbered_df = self.keep(
            numbered_df.repartition(
                session.get_shuffle_task_count(self.spark), OUTPUT_SEQ
            )
        )
        self.replace(
            self._counter,
            numbered_df.selectExpr(
                f"{start_seq} + coalesce(sum({count}), 0) AS next_seq"
            ),
        )
        return numbered_df

    def number_kept(
        self,
        df: DataFrame,
        order: Sequence[str],
        count: str = "1L",
        *,
        n_rows: int | None = None,
    ) -> DataFrame:
        """Like :meth:`number`, for a DataFrame that is already cached and has a deterministic ``order``.

        The other columns are shuffled once and never stored. The result is not cached.
        Pass an approximate row count as ``n_rows`` to skip sampling.
        """
        start_seq = next_output_seq(self.spark, self._counter, self.label)
        self.replace(
            self._counter,
            df.selectExpr(f"{start_seq} + coalesce(sum({count}), 0) AS next_seq"),
        )
        hot_keys = (
            self.hot_keys
            if n_rows is None
            else hot_keys_for_unkeyed_rows(self.spark, n_rows)
        )
        return with_output_seq(df, order, start_seq, count, hot_keys, stored=True)

    def recall(
        self, table: KeyedTable, keys_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Look up ``keys_df`` in the table as of before this batch. Return ``None`` if the table is new."""
        return table.lookup(self.spark, keys_df, before=self.label)

    def publish(self, topic: Topic, records: DataFrame) -> None:
        """Append records to a topic. A batch may publish to each topic at most once."""
        self.write(lambda: topic.append(records, self.label))

    def upsert(self, table: KeyedTable, df: DataFrame) -> None:
        """Upsert rows into a table. A batch may write to each table at most once."""
        self.write(lambda: table.upsert(df, self.label))

    def replace(self, table: KeyedTable, df: DataFrame) -> None:
        """Overwrite a table. A batch may write to each table at most once."""
        self.write(lambda: table.replace(df, self.label))

    def write(self, action: Callable[[], object]) -> None:
        """Submit an asynchronous write. ``action`` must be idempotent."""
        self._writes.append(
            self._pool.submit(inheritable_thread_target(self.spark)(action))
        )

    def await_writes(self) -> None:
        """Wait for the submitted writes, re-raising the exception if one failed."""
        for future in self._writes:
            future.result()


def output_counter(state_folder: str) -> KeyedTable:
    """Return the state table that stores ``next_seq``, the job's next output sequence number."""
    return KeyedTable(files.join(state_folder, "output_counter"), [])


def next_output_seq(spark: SparkSession, counter: KeyedTable, label: str) -> int:
    """Return the next unused ``seq`` as of before the write identified by ``label``."""
    counter_df = counter.lookup(spark, before=label)
    return 0 if counter_df is None else counter_df.first().next_seq


def start_job(
    spark: SparkSession,
    inputs: Mapping[str, Input],
    process: Callable[[MicroBatch], None],
    settings: JobSettings,
    *,
    drop_repeats: bool = False,
    in_order: bool = False,
    interleaved: bool = False,
) -> StreamingQuery:
    """Stream the named inputs, quarantine invalid records, and call ``process`` on each micro-batch.

    Args:
        drop_repeats: Whether to deduplicate captured rows against earlier batches. Duplicates within
            a batch are left to the operators, which drop them without an extra shuffle.
        in_order: Whether the result depends on arrival order. Implies the other two options.
            Batch size limits then split all inputs at the same ``seq``. An out-of-order record
            is treated as a late arrival and logs a warning, or fails the job in strict mode.
        interleaved: Whether live records must be sequenced by timestamp across partitions, which
            requires a sort. Otherwise, order is only preserved within each partition.
    """
    if settings.state_store:
        raise ValueError("This job cannot keep its state in Spark's state store")
    topics = {name: source.topic for name, source in inputs.items()}
    all_captured = all(topic.records_arrival for topic in topics.values())
    use_steps = (
        all_captured
        and in_order
        and bool(settings.step_rows or _get_file_limits(topics))
    )
    job_id, streams = open_streams(
        spark, _remove_file_limits(topics) if use_steps else topics, settings
    )
    delivery_log = (
        DeliveryLog(settings.state_path("delivered"))
        if all_captured and (drop_repeats or in_order)
        else None
    )
    counter = output_counter(settings.state_folder)
    position_tracker = PositionTracker(settings)

    def run_batch(records: DataFrame, label: str, batch_id: int) -> None:
        with MicroBatch(records, label, counter) as batch:
            if not all_captured:
                records = batch.rows = batch.keep(
                    _assign_seq(
                        records, list(inputs), batch_id, in_order or interleaved
                    )
                )
            _quarantine_and_filter(batch, settings, delivery_log)
            if in_order and delivery_log is not None:
                _check_order(batch, delivery_log, settings.strict)
            process(batch)
            if settings.group is not None:
                batch.await_writes()
                position_tracker.save(records, label, batch.reject_range)

    def run_full_batch(records: DataFrame, batch_id: int) -> None:
        run_batch(records, batch_label(job_id, batch_id), batch_id)

    def run_batch_in_steps(raw: DataFrame, batch_id: int) -> None:
        label = batch_label(job_id, batch_id)
        count_steps = partial(
            _count_steps, raw, _get_file_limits(topics), settings.step_rows
        )
        for name, step_df in split_by_seq_range(
            raw.drop("file"),
            count_steps,
            files.join(settings.checkpoint, "steps", label),
        ):
            source_dfs = {
                source: step_df.filter(col("source") == source).drop("source")
                for source in inputs
            }
            run_batch(
                _decode_inputs(source_dfs, inputs, settings),
                f"{label}-{name}",
                batch_id,
            )

    if use_steps:
        raw = union_all(
            stream.withColumn("source", lit(name)) for name, stream in streams.items()
        )
        writer = raw.writeStream.foreachBatch(run_batch_in_steps)
    else:
        writer = _decode_inputs(streams, inputs, settings).writeStream.foreachBatch(
            run_full_batch
        )
    with session.settings(spark, _SMALL_BATCHES_IN_FEW_PIECES):
        return start_query(spark, writer, settings)


def start_stream_job(
    spark: SparkSession,
    inputs: Mapping[str, Input],
    operator: Callable[[DataFrame], DataFrame],
    publish: Callable[[MicroBatch, DataFrame], None],
    settings: JobSettings,
    *,
    mode: str = "append",
    in_order: bool = False,
) -> StreamingQuery:
    """Like :func:`start_job`, but apply ``operator`` directly to the stream, using Spark's state store.

    The operator receives the valid records from all inputs and handles deduplication. ``publish`` is called
    with each batch and the operator's results for it. With ``in_order``, each batch reads all available files.
    """
    topics = {name: source.topic for name, source in inputs.items()}
    all_captured = all(topic.records_arrival for topic in topics.values())
    if in_order and not all_captured:
        raise ValueError(
            "The state store needs the arrival order. Capture live topics with the copy job first"
        )
    job_id, streams = open_streams(
        spark, _remove_file_limits(topics) if in_order else topics, settings
    )
    counter = output_counter(settings.state_folder)
    position_tracker = PositionTracker(settings)
    decoded_df = _decode_inputs(streams, inputs, settings)
    result_df = operator(
        decoded_df.filter(f"{REJECT_REASON} IS NULL").drop(REJECT_REASON)
    )
    # Keep result fields as separate columns, so reads from the cache can use column pruning.
    result_columns = result_df.columns
    aliases = [f"result_{index}" for index in range(len(result_df.columns))]
    result_df = result_df.toDF(*aliases).withColumn("result", lit(True))

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with MicroBatch(batch_df, batch_label(job_id, batch_id), counter) as batch:
            records = batch_df.filter("result IS NULL").drop("result", *aliases)
            records = batch.rows = (
                records
                if all_captured
                else _assign_seq(records, list(inputs), batch_id, False)
            )
            _quarantine_and_filter(batch, settings, None)
            publish(
                batch,
                batch_df.filter("result IS NOT NULL")
                .select(*aliases)
                .toDF(*result_columns),
            )
            if settings.group is not None:
                batch.await_writes()
                position_tracker.save(records, batch.label, batch.reject_range)

    # Union the input records with the results, so the same query also handles quarantine and offset tracking.
    writer = union_all(
        [decoded_df.select("source", *RECORD_COLUMNS, REJECT_REASON), result_df]
    ).writeStream
    with session.settings(spark, _SMALL_BATCHES_IN_FEW_PIECES):
        return start_query(
            spark,
            writer.outputMode(mode).foreachBatch(run_batch),
            settings,
            large_state=True,
        )


def _get_file_limits(topics: Mapping[str, Topic]) -> dict[str, int]:
    folder_topics = {
        name: topic for name, topic in topics.items() if isinstance(topic, FolderTopic)
    }
    return {
        name: topic.files_per_batch
        for name, topic in folder_topics.items()
        if topic.files_per_batch
    }


def _remove_file_limits(topics: Mapping[str, Topic]) -> dict[str, Topic]:
    overrides = {
        name: replace(topics[name], files_per_batch=None, name_files=True)
        for name in _get_file_limits(topics)
    }
    return {**topics, **overrides}


def _count_steps(
    raw: DataFrame, file_limits: Mapping[str, int], step_rows: int | None
) -> int:
    """Return the number of steps needed to satisfy all file and row limits."""
    ratios = [
        count_distinct(when(col("source") == name, col("file"))) / n
        for name, n in file_limits.items()
    ]
    return math.ceil(
        max(raw.agg(F.count("*") / (step_rows or math.inf), *ratios).first())
    )


def _decode_inputs(
    source_dfs: Mapping[str, DataFrame],
    inputs: Mapping[str, Input],
    settings: JobSettings,
) -> DataFrame:
    """Decode and union the inputs, tagging each row with its input name in ``source``."""

    def decode(records: DataFrame, source: Input) -> DataFrame:
        if source.decode is None:
            return records.withColumn(REJECT_REASON, expr("CAST(NULL AS STRING)"))
        # A topic's current contents do not predict the later batches of a long-running job.
        validated = source.decode(
            source.topic.spread(records) if settings.interval is None else records
        )
        return (
            (validated.strict() if settings.strict else validated)
            .without_accepted_values()
            .rows
        )

    return union_all(
        decode(source_dfs[name], source).withColumn("source", lit(name))
        for name, source in inputs.items()
    )


def _assign_seq(
    records: DataFrame, sources: list[str], batch_id: int, interleaved: bool
) -> DataFrame:
    """Assign live records a ``seq`` that follows offset order within each partition and is stable across replays."""
    indexed_df = records.withColumn(
        "_lane", array_position(lit(sources), col("source"))
    )
    partition_keys = ["_lane", "partition_id"]
    if interleaved:
        ranked_df = with_replay_rank(indexed_df, [], partition_keys, ["record_offset"])
        rank = col("replay_rank")
    else:
        # Reserve a seq range the size of each partition's offset range. This needs only one row per partition.
        bounds_df = indexed_df.groupBy(*partition_keys).agg(
            F.min("record_offset").alias("_first"),
            F.max("record_offset").alias("_last"),
        )
        ranges_df = bounds_df.withColumn(
            "_end",
            F.sum(expr("_last - _first + 1")).over(Window.orderBy(*partition_keys)),
        )
        ranked_df = indexed_df.join(broadcast(ranges_df), partition_keys)
        rank = expr("_end - (_last - record_offset)")
    return ranked_df.withColumn(
        "seq", rank + (_FIRST_LIVE_SEQ + batch_id * _SEQS_PER_BATCH)
    ).select(*records.columns)


def _quarantine_and_filter(
    batch: MicroBatch, settings: JobSettings, delivery_log: DeliveryLog | None
) -> None:
    """Move rejected records from the batch to quarantine and, given a delivery log, drop redelivered records."""
    records = batch.rows
    seq_df = records.selectExpr(
        "seq", f"IF({REJECT_REASON} IS NULL, NULL, seq) AS reject"
    )
    stats_df = seq_df.selectExpr(
        "count(*)", "count(seq)", "min(seq)", "max(seq)", "min(reject)", "max(reject)"
    )
    row_count, seq_count, min_seq, max_seq, min_reject_seq, max_reject_seq = (
        stats_df.first()
    )
    if seq_count < row_count:
        raise ValueError(
            f"{row_count - seq_count} captured records have no seq, so their order and copies are unknown"
        )
    if min_reject_seq is not None:
        batch.reject_range = min_reject_seq, max_reject_seq
        rejected_df = records.filter(f"{REJECT_REASON} IS NOT NULL").select(
            "source", *RECORD_COLUMNS, REJECT_REASON
        )
        batch.publish(settings.quarantine_topic, rejected_df.hint("rebalance"))
    valid_df = batch.rows = records.filter(f"{REJECT_REASON} IS NULL").drop(
        REJECT_REASON
    )
    if delivery_log is not None and row_count:
        batch.rows = delivery_log.without_repeats(
            valid_df, batch.label, min_seq, max_seq
        )
        batch.write(lambda: delivery_log.record(valid_df, batch.label, max_seq))
    batch.first_seq, batch.hot_keys = min_seq, no_hot_keys_if_small(
        batch.spark, row_count
    )


def _check_order(batch: MicroBatch, delivery_log: DeliveryLog, strict: bool) -> None:
    last_seq = delivery_log.last_seq(batch.spark, batch.label)
    if last_seq is None or batch.first_seq is None or batch.first_seq >= last_seq:
        return
    late_count = batch.rows.filter(col("seq") < last_seq).count()
    if late_count:
        message = f"Batch {batch.label} has {late_count} records from before seq {last_seq}, which was already processed"
        if strict:
            raise ValueError(message)
        _LOG.warning(message)
