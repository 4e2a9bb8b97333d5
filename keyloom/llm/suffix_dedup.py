"""Deduplication of long byte substrings, using prefix doubling over a sparse suffix array.

Prefix doubling (Manber and Myers, 1993) ranks suffixes by a short prefix, then repeatedly reranks them
by the pair of their own rank and that of a later suffix. Suffixes with a unique rank are discarded
(Dementiev et al., 2008).

One row per byte would make every pass dozens of times larger than the corpus, so only suffixes at
*anchors* are ranked. Anchors are minimizers: positions with the lowest hash in a window of ``spacing``.
Identical text has identical anchors, so no repeat is missed. A final pass extends the tied prefixes to
exactly the threshold at every byte position. With a spacing of 1 this is the standard algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from keyloom.llm import arrays
from keyloom.llm.corpus import select_text_bytes
from keyloom.llm.staging import Stage, materialize, workspace

# Suffixes with the same rank are salted into buckets of about this size to spread them across tasks.
_LANE_SUFFIXES = 1024
_CHUNK_BYTES = 1 << 17
_SUFFIX_SCHEMA = "doc_id LONG, position LONG, hop LONG, rank LONG"
_MARGIN_SCHEMA = "doc_id LONG, rank LONG, ties LONG, start LONG, n_starts LONG, lead LONG, margins BINARY"
_RESULT_SCHEMA = "doc_id LONG, n_bytes LONG, spans ARRAY<STRUCT<start: LONG, end: LONG>>, kept BINARY"


@dataclass(frozen=True)
class _AnchorLayout:
    """Size limits for ranked prefixes, given that a repeat can start up to ``spacing - 1`` bytes before its anchor."""

    min_bytes: int
    spacing: int

    @property
    def gram(self) -> int:
        """Number of bytes hashed to decide whether a position is an anchor."""
        return max(1, min(8, self.min_bytes // 6))

    @property
    def doublings(self) -> int:
        """Number of times a prefix can be doubled without exceeding the threshold."""
        return (self._room // self.spacing).bit_length() - 1

    @property
    def longest_hop(self) -> int:
        """Maximum offset from an anchor to the anchor it is paired with in the first pass."""
        return self._room >> self.doublings

    @property
    def block(self) -> int:
        """Length in bytes of the prefix that determines an anchor's initial rank and hop."""
        return self.longest_hop + self.gram

    @property
    def _room(self) -> int:
        return self.min_bytes - (self.spacing - 1) - self.gram


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, spacing: int = 64
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Texts are read as UTF-8 bytes. Occurrences may be in the same document and may overlap, but never
    cross a document boundary. All occurrences are removed, including the first. ``spacing`` trades
    the number of ranked suffixes against the cost of the final pass and never changes the result.
    Invalid and duplicate rows follow the rules of :mod:`keyloom.llm`, so a duplicate row alone does
    not cause any text to be removed.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``start`` and exclusive ``end``,
    and the ``kept`` bytes. A span may end inside a multi-byte character.
    """
    if min_bytes < 2 or spacing < 1:
        raise ValueError("min_bytes must be at least 2, and spacing at least 1")
    layout = _AnchorLayout(min_bytes, max(1, min(spacing, min_bytes // 6)))
    texts = select_text_bytes(documents)
    with workspace() as stage:
        tied_df = _find_tied_suffixes(texts, layout, stage)
        pieces = _find_repeated_pieces(texts, tied_df, layout, stage)
        removals = materialize(
            pieces.groupBy("doc_id").agg(
                collect_list(struct("start", "end")).alias("pieces")
            )
        )
    joined_df = texts.join(removals, "doc_id", "left").withColumn(
        "pieces", coalesce("pieces", array())
    )
    return joined_df.mapInArrow(_remove_repeated_spans, _RESULT_SCHEMA)


def _find_tied_suffixes(
    texts: DataFrame, layout: _AnchorLayout, keep: Stage
) -> DataFrame:
    """Return the anchors that share their first ``known`` bytes with another anchor, with their common ``rank``."""
    with workspace() as stage:
        anchors = stage(
            texts.mapInArrow(partial(_extract_anchors, layout), _SUFFIX_SCHEMA)
        )
        suffixes = keep(
            _rerank_suffixes(anchors, ["rank"], stage).withColumn(
                "known", lit(layout.block).cast("long")
            )
        )
    for _ in range(layout.doublings):
        if suffixes.isEmpty():
            break
        with workspace() as stage:
            suffixes = keep(
                _rerank_suffixes(
                    stage(_double_prefixes(suffixes)), ["rank", "next_rank"], stage
                )
            )
    return suffixes


def _double_prefixes(suffixes: DataFrame) -> DataFrame:
    """Pair each suffix's rank with the rank one hop ahead.

    If the later suffix was discarded as unique, the pair is also unique and the inner join drops it.
    """
    next_suffixes = suffixes.selectExpr(
        "doc_id", "position AS target", "struct(rank, hop, known) AS next"
    )
    pairs = suffixes.withColumn("target", expr("position + hop")).join(
        next_suffixes, ["doc_id", "target"]
    )
    return pairs.selectExpr(
        "doc_id",
        "position",
        "hop + next.hop AS hop",
        "hop + next.known AS known",
        "rank",
        "next.rank AS next_rank",
    )


def _rerank_suffixes(suffixes: DataFrame, keys: list[str], stage: Stage) -> DataFrame:
    """Rank suffixes by ``keys`` and drop those with a unique key. Only distinct keys are sorted."""
    tied_keys = suffixes.groupBy(*keys).agg(count("*").alias("ties")).filter("ties > 1")
    ranks = stage(
        tied_keys.orderBy(*keys).withColumn("new_rank", monotonically_increasing_id())
    )
    return suffixes.join(ranks, keys).drop(*keys).withColumnRenamed("new_rank", "rank")


def _find_repeated_pieces(
    texts: DataFrame, tied_df: DataFrame, layout: _AnchorLayout, stage: Stage
) -> DataFrame:
    """Find repeated substrings of exactly ``min_bytes`` around tied anchors by comparing rank and both margins."""
    anchors = tied_df.groupBy("doc_id").agg(
        collect_list(struct("position", "known", "rank", "ties")).alias("anchors")
    )
    margins = texts.join(anchors, "doc_id").mapInArrow(
        partial(_extract_margins, layout), _MARGIN_SCHEMA
    )
    salt = pmod(xxhash64("doc_id", "start"), ceil(col("ties") / _LANE_SUFFIXES))
    partitioned_df = margins.repartition("rank", salt).sortWithinPartitions("rank")
    schema = "doc_id LONG, start LONG, end LONG, rank LONG, string LONG"
    candidates = stage(
        partitioned_df.mapInArrow(partial(_compare_strings, layout.min_bytes), schema)
    )
    n_occurrences = count("*").over(Window.partitionBy("rank", "string"))
    cross_batch_repeats = (
        candidates.filter("rank IS NOT NULL")
        .withColumn("sightings", n_occurrences)
        .filter("sightings > 1")
    )
    return candidates.filter("rank IS NULL").unionByName(
        cross_batch_repeats.drop("sightings")
    )


def _find_minimizers(data: np.ndarray, layout: _AnchorLayout) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``spacing`` positions."""
    hashes = (
        arrays.sliding_uint64(data) << np.uint64(64 - 8 * layout.gram)
    ) * np.uint64(arrays.HASH_BASE)
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(data), dtype=np.uint64
    )
    window_size = 1
    while window_size < layout.spacing:
        step = min(window_size, layout.spacing - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return (minima & np.uint64(0xFFFFFFFF)).view(np.int64)


def _extract_anchors(
    layout: _AnchorLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches, _CHUNK_BYTES):
        data, bounds = arrays.flatten_bytes(batch["text"])
        minimizers = _find_minimizers(data, layout)
        anchors = minimizers[arrays.find_run_starts(minimizers)]
        rows = np.searchsorted(bounds, anchors, "right") - 1
        is_valid = (anchors + layout.block <= bounds[rows + 1]) & (
            np.diff(bounds)[rows] >= layout.min_bytes
        )
        anchors, rows = anchors[is_valid], rows[is_valid]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "position": anchors - bounds[rows],
                "hop": minimizers[anchors + layout.longest_hop - (layout.spacing - 1)]
                - anchors,
                "rank": arrays.hash_spans(
                    data, anchors, np.full(len(anchors), layout.block)
                ).view(np.int64),
            }
        )


def _extract_margins(
    layout: _AnchorLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each anchor's margins: the bytes of its ``n_starts`` substrings that lie outside the ranked prefix."""
    for batch in arrays.chunks(batches, _CHUNK_BYTES):
        data, bounds = arrays.flatten_bytes(batch["text"])
        rows = batch["anchors"].value_parent_indices().to_numpy()
        position, prefix_len, rank, ties = (
            field.to_numpy() for field in batch["anchors"].flatten().flatten()
        )
        anchors, minimizers = position + bounds[rows], _find_minimizers(data, layout)
        first_start = np.maximum(np.searchsorted(minimizers, anchors), bounds[rows])
        last_start = np.minimum(
            np.searchsorted(minimizers, anchors, "right") - 1,
            bounds[rows + 1] - layout.min_bytes,
        )
        rows, anchors, prefix_len, rank, ties, first_start, last_start = (
            column[first_start <= last_start]
            for column in (
                rows,
                anchors,
                prefix_len,
                rank,
                ties,
                first_start,
                last_start,
            )
        )
        starts = np.column_stack([first_start, anchors + prefix_len])
        sizes = np.column_stack([anchors, last_start + layout.min_bytes]) - starts
        margins = data[arrays.concat_ranges(starts.ravel(), sizes.ravel())]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "rank": rank,
                "ties": ties,
                "start": first_start - bounds[rows],
                "n_starts": last_start - first_start + 1,
                "lead": anchors - first_start,
                "margins": arrays.pack_binary(
                    margins, arrays.sizes_to_bounds(sizes.sum(axis=1))
                ),
            }
        )


def _compare_strings(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges that repeat within a batch, with a null rank.

    For ranks that may span batches, also yield each distinct substring once for cross-batch comparison.
    """
    for batch in filter(len, batches):
        rank, ties, start, n_starts = (
            batch[name].to_numpy() for name in ("rank", "ties", "start", "n_starts")
        )
        rows = arrays.bounds_to_group_ids(arrays.sizes_to_bounds(n_starts))
        starts = arrays.concat_ranges(start, n_starts)
        hashes = _hash_strings(batch, rows, starts - start[rows])
        order = np.argsort(hashes)
        group_starts = arrays.find_run_starts(hashes[order])
        counts = np.diff(group_starts, append=len(order))
        distinct = order[group_starts]

        repeated = np.delete(np.arange(len(rows)), distinct[counts == 1])
        run_starts = arrays.find_run_starts(rows[repeated])
        nulls = pa.nulls(len(run_starts), pa.int64())
        spans = {
            "start": starts[repeated[run_starts]],
            "end": np.maximum.reduceat(starts[repeated], run_starts) + min_bytes,
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[repeated[run_starts]]),
                **spans,
                "rank": nulls,
                "string": nulls,
            }
        )

        may_span_batches = (
            (ties > _LANE_SUFFIXES) | (rank == rank[0]) | (rank == rank[-1])
        )
        candidates = distinct[may_span_batches[rows[distinct]]]
        spans = {"start": starts[candidates], "end": starts[candidates] + min_bytes}
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[candidates]),
                **spans,
                "rank": rank[rows[candidates]],
                "string": hashes[candidates],
            }
        )


def _hash_strings(
    batch: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Hash each substring from its rank, its anchor's offset within it, and the margin bytes it covers."""
    data, bounds = arrays.flatten_bytes(batch["margins"])
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.cumprod(np.full(len(data), arrays.HASH_BASE, np.uint64)) * data,
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(prefix_sums), pow(arrays.HASH_BASE, -1, 1 << 64), np.uint64)
    )
    starts = bounds[rows] + offsets
    ends = starts + (np.diff(bounds) - batch["n_starts"].to_numpy() + 1)[rows]
    margin_hashes = arrays.mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )
    anchor_offsets = (batch["lead"].to_numpy()[rows] - offsets).view(np.uint64)
    return (
        margin_hashes
        + arrays.mix64(
            arrays.mix64(batch["rank"].to_numpy().view(np.uint64))[rows]
            + anchor_offsets
        )
    ).view(np.int64)


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent byte ranges into spans, and remove them from the text."""
    for batch in arrays.chunks(batches):
        starts, ends = (
            field.to_numpy() for field in batch["pieces"].flatten().flatten()
        )
        bounds = arrays.sizes_to_bounds(batch["pieces"].value_lengths().to_numpy())
        texts = batch["text"].to_pylist()
        n_bytes = [len(text) for text in texts]
        spans = [[] for _ in texts]
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            span_starts, span_ends = (
                np.sort(offsets[bounds[row] : bounds[row + 1]])
                for offsets in (starts, ends)
            )
            has_gap = span_starts[1:] > span_ends[:-1]
            span_starts, span_ends = (
                span_starts[np.append(True, has_gap)].tolist(),
                span_ends[np.append(has_gap, True)].tolist(),
            )
            spans[row] = list(zip(span_starts, span_ends))
            texts[row] = b"".join(
                texts[row][start:end]
                for start, end in zip([0, *span_ends], [*span_starts, None])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "spans": pa.array(
                    spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
                ),
                "kept": pa.array(texts, pa.binary()),
            }
        )
