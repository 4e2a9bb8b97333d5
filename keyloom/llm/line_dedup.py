"""Corpus-wide line deduplication that sorts line hashes and returns a keep bitmap per document."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    char_length,
    col,
    collect_list,
    count,
    flatten,
    lit,
    lower,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from keyloom.llm.arrays import find_run_starts
from keyloom.llm.corpus import select_text_bytes
from keyloom.llm.staging import materialize, workspace
from keyloom.plans.frames import union_all

_SORT_ORDER = ("high", "low", "doc_id", "line")


def keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Compute which lines each document keeps, without shuffling any text.

    Texts are split on line feeds; a null or empty text is one empty line. A line's deduplication key is
    the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``min_length`` code points
    is kept only in the document with the minimum ``doc_id`` that contains it, which keeps all of its
    occurrences. Edge-case rows are handled as described in :mod:`keyloom.llm`.

    The keys' 128-bit hashes are range-partitioned and sorted by hash, document and position, so a
    line that most documents share is spread over many tasks. Each task streams its partition and flags
    every line outside its key's first document.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_bitmap``. The bitmap is run-length encoded as
    runs of kept lines, each with a zero-based ``start`` and a ``length``.
    """
    with workspace() as stage:
        lines = stage(_hash_lines(select_text_bytes(documents), min_length))
        sorted_lines = (
            lines.filter("high IS NOT NULL")
            .repartitionByRange(*_SORT_ORDER)
            .sortWithinPartitions(*_SORT_ORDER)
        )
        flagged = stage(
            sorted_lines.mapInArrow(
                _find_duplicates_in_range,
                "doc_id LONG, line INT, high LONG, low LONG, at_edge BOOLEAN",
            )
        )
        first_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
        boundary_duplicates = (
            flagged.filter("at_edge")
            .withColumn("holder", first_doc_id)
            .filter("doc_id > holder")
        )
        dropped = union_all(
            [flagged.filter("NOT at_edge"), boundary_duplicates]
        ).selectExpr("doc_id", "line AS dropped")
        doc_stats = union_all([lines.select("doc_id", "line"), dropped]).groupBy(
            "doc_id"
        )
        doc_stats = doc_stats.agg(
            count("line").alias("n_lines"),
            sort_array(collect_list("dropped")).alias("gaps"),
        )
        bitmap = _runs_between(col("gaps"), col("n_lines").cast("int")).alias(
            "keep_bitmap"
        )
        return materialize(
            doc_stats.select(
                "doc_id",
                "n_lines",
                F.size("gaps").cast("long").alias("n_dropped"),
                bitmap,
            )
        )


def apply_line_bitmap(text: Column, bitmap: Column) -> Column:
    """Return ``text`` with only the lines selected by its keep ``bitmap``. A null text stays null."""

    def select_lines(lines: Column) -> Column:
        return flatten(
            transform(
                bitmap, lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        )

    # Passing the lines in as a one-element array splits the text once, not once per run.
    return array_join(transform(array(split(text, "\n")), select_lines)[0], "\n")


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        "doc_id",
        posexplode(split(col("text").cast("string"), "\n")).alias("line", "content"),
    )
    trimmed = btrim("content", lit(string.whitespace))
    lines = lines.select(
        "doc_id", "line", trimmed.alias("content"), char_length(trimmed).alias("length")
    )
    # On pure ASCII, lower is equivalent to translate and much faster.
    key = when(octet_length("content") == col("length"), lower("content")).otherwise(
        translate("content", string.ascii_uppercase, string.ascii_lowercase)
    )
    keyed = lines.select(
        "doc_id", "line", when(col("length") >= min_length, key).alias("key")
    )
    hash_columns = (
        when(col("key").isNotNull(), xxhash64(lit(name), "key")).alias(name)
        for name in ("high", "low")
    )
    return keyed.select("doc_id", "line", *hash_columns)


def _find_duplicates_in_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a sorted partition that are outside their key's first document.

    A partition's first and last keys may span other partitions. Their first document in this partition
    is also emitted, flagged ``at_edge``, so that it can be compared across partitions.
    """
    first_key = last_key = last_key_first_doc_id = None
    for batch in filter(len, batches):
        high, low, doc_ids = (
            batch[name].to_numpy() for name in ("high", "low", "doc_id")
        )
        run_starts = find_run_starts(high, low)
        first_doc_ids = doc_ids[run_starts]
        if last_key == (high[0], low[0]):
            first_doc_ids[0] = last_key_first_doc_id
        first_key = first_key or (high[0], low[0])
        last_key, last_key_first_doc_id = (high[-1], low[-1]), first_doc_ids[-1]
        is_duplicate = doc_ids != np.repeat(
            first_doc_ids, np.diff(run_starts, append=len(batch))
        )
        at_edge = ~is_duplicate & (high == first_key[0]) & (low == first_key[1])
        flagged = batch.append_column("at_edge", pa.array(at_edge)).filter(
            pa.array(is_duplicate | at_edge)
        )
        yield flagged
    if last_key != first_key:
        yield pa.record_batch(
            [[value] for value in (last_key_first_doc_id, 0, *last_key, True)],
            flagged.schema,
        )


def _runs_between(gaps: Column, size: Column) -> Column:
    """Return the runs of consecutive positions in ``[0, size)``, excluding the sorted positions in ``gaps``."""
    runs = zip_with(
        array_prepend(gaps, -1),
        array_append(gaps, size),
        lambda gap, next_gap: struct(
            (gap + 1).alias("start"), (next_gap - gap - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
