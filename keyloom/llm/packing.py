"""Packing tokenized documents into as few fixed-length sequences as possible.

Spark splits the documents into pieces and counts them by length. The planner needs only that histogram,
which has at most ``capacity`` entries. Spark then assigns row numbers to the pieces of each length and
joins them to the placement table, so packing is optimized across the whole corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from keyloom.llm import arrays
from keyloom.llm.corpus import select_text_bytes
from keyloom.llm.packing_plan import Pattern, plan_sequences
from keyloom.llm.staging import with_row_number, workspace
from keyloom.llm.tokens import Encoder, broadcast_tokenizer

_PIECE_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, ids_crc32 LONG, token_ids ARRAY<INT>"
_PLACEMENT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_documents(
    documents: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it is longer than ``capacity``.

    Every piece after the first has ``capacity`` tokens. ``tokenizer`` is the path of a ``tokenizers`` file.
    A null or empty text yields only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Edge-case rows
    are handled as described in :mod:`keyloom.llm`.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its
    ``length``, its ``token_ids``, and ``ids_crc32``, their checksum as little-endian 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    texts = select_text_bytes(documents).withColumn(
        "text", make_valid_utf8(col("text").cast("string")).cast("binary")
    )
    split_batches = partial(
        _tokenize_and_split,
        broadcast_tokenizer(documents.sparkSession, tokenizer),
        capacity,
        end_id,
    )
    return texts.mapInArrow(split_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    n_groups: int = 256,
    small_share: float = 0.25,
) -> DataFrame:
    """Assign each piece from :func:`split_documents` a ``sequence_id`` and an ``offset`` within it, without gaps.

    Other columns are passed through; drop ``token_ids`` first if only the layout is needed.
    Pieces of equal length are placed in order of ``doc_id`` and ``piece``. For the last two
    parameters see :func:`keyloom.llm.packing_plan.plan_sequences`.
    """
    with workspace() as stage:
        staged = stage(
            pieces.select("length", "doc_id", "piece", struct("*").alias("content"))
        )
        histogram = dict(
            staged.groupBy(least("length", lit(capacity + 1))).count().collect()
        )
        if capacity + 1 in histogram:
            raise ValueError(f"Some pieces do not fit into {capacity} tokens")
        numbered = with_row_number(staged, "length", ["doc_id", "piece"], "number")
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(
            plan_sequences(histogram, capacity, n_groups, small_share)
        )
    )
    packed_pieces = numbered.join(broadcast(placements), "length").filter(
        "number >= first_number AND number < end_number"
    )
    passthrough_columns = (
        col("content")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    )
    return packed_pieces.select(
        *passthrough_columns,
        expr("first_sequence + (number - first_number) DIV copies AS sequence_id"),
        expr("first_offset + (number - first_number) % copies * length AS offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces, returning ``sequence_id``, ``token_ids``, and the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.token_ids) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _tokenize_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in arrays.chunks(batches):
        encoder = encoder or Encoder(tokenizer.value)
        token_ids, bounds = encoder.encode(batch["text"])
        token_ids, bounds = np.insert(
            token_ids, bounds[1:], end_id
        ), bounds + np.arange(len(bounds))
        n_pieces = -(-np.diff(bounds) // capacity)
        row_ids = arrays.bounds_to_group_ids(arrays.sizes_to_bounds(n_pieces))
        piece_indices = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_bounds = np.append(
            0, bounds[row_ids + 1] - (n_pieces[row_ids] - 1 - piece_indices) * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_ids),
                "piece": piece_indices.astype(np.int32),
                "start": piece_bounds[:-1] - bounds[row_ids],
                "length": np.diff(piece_bounds),
                "ids_crc32": [
                    zlib.crc32(token_ids[start:end].astype("<u4"))
                    for start, end in pairwise(piece_bounds.tolist())
                ],
                "token_ids": arrays.lists(token_ids, piece_bounds),
            }
        )


def _build_placement_table(patterns: list[Pattern]) -> pa.Table:
    """Return one row per run of each pattern, with the range of per-length row numbers assigned to that run."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for runs, count in patterns:
        offset = 0
        for length, copies in runs:
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    assigned_counts[length] + copies * count,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += copies * count
            offset += copies * length
        first_sequence += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
