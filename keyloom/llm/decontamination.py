"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Tiling marks the longest run of words that an item and a document share, then repeats on the words
that are still unmarked in both. The order of the runs does not matter, so an item is detected even
if its sentences are reordered, spread out or partly edited.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from keyloom.llm import arrays, bloom
from keyloom.llm.corpus import select_text_bytes
from keyloom.llm.staging import Stage, materialize, workspace

# The Bloom filter uses one 64-bit word per seed, clamped to this range. Saturation only adds false positives.
_FILTER_WORDS = (1 << 17, 1 << 23)
_FIRST_SEARCH_LENGTH = 20
_MODULUS = (1 << 61) - 1
_TILE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)
_TILING_SCHEMA = "doc_id LONG, item_id LONG, coverage DOUBLE, tiles ARRAY<STRUCT<item_start: LONG, doc_start: LONG, length: LONG>>"

WordHashes = list[int | None]


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the (document, benchmark item) pairs where tiles cover at least ``threshold`` of the item's words.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. A tile has at least
    ``min_match`` words, so shorter items and items without text never match. Items are deduplicated
    by text, keeping the smallest ``item_id``; null or duplicate ids do not cause an item to be dropped.
    See :mod:`keyloom.llm` for null and duplicate handling in ``documents``.

    Document text is not shuffled. Each document emits only the words covered by *seeds*, n-grams of
    ``min_match`` words that pass a Bloom filter built from the benchmark. Seeds are then used as join
    keys, so the benchmark can be any size. Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``,
    longest first, with zero-based word positions.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and the threshold must lie in (0, 1]"
        )
    distinct_items = benchmark.groupBy(
        col("text").cast("string").cast("binary").alias("text")
    )
    distinct_items = distinct_items.agg(
        F.min("item_id").cast("long").alias("item_id")
    ).filter("text IS NOT NULL")
    with workspace() as stage:
        item_schema = "item_id LONG, item_words ARRAY<LONG>, seeds ARRAY<LONG>"
        items = distinct_items.mapInArrow(
            partial(_tokenize_items, min_match), item_schema
        )
        items = stage(items.withColumn("item", monotonically_increasing_id()))
        seed_filter = documents.sparkSession.sparkContext.broadcast(
            _build_seed_bloom_filter(items)
        )
        excerpt_schema = (
            "doc_id LONG, seeds ARRAY<LONG>, words ARRAY<LONG>, places ARRAY<LONG>"
        )
        excerpts = stage(
            select_text_bytes(documents).mapInArrow(
                partial(_extract_candidate_excerpts, seed_filter, min_match),
                excerpt_schema,
            )
        )
        seed_filter.destroy()

        doc_seeds = excerpts.select(
            "doc_id", explode(array_distinct("seeds")).alias("seed")
        )
        matched_seeds = doc_seeds.join(
            _select_informative_seeds(items, min_match, threshold, stage), "seed"
        )
        max_coverage = (count("*") * min_match + F.max("n_stock_words")) / F.max(
            "n_words"
        )
        pairs = stage(
            matched_seeds.groupBy("doc_id", "item")
            .agg(max_coverage.alias("reach"))
            .filter(col("reach") >= threshold)
        )
        pairs = pairs.join(items.drop("seeds"), "item").join(
            excerpts.drop("seeds"), "doc_id"
        )
        tilings = pairs.mapInArrow(partial(_tile_pairs, min_match), _TILING_SCHEMA)
        return materialize(tilings.filter(col("coverage") >= threshold))


def find_greedy_tiles(
    item_words: Sequence[int], doc_words: Sequence[int | None], min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles as ``(item_start, doc_start, length)``, longest first and then leftmost.

    Each pass uses rolling Karp-Rabin hashes to find and mark matches of at least the search length,
    then halves the search length. ``None`` represents a marked or missing word.
    """
    item_words, doc_words, tiles = list(item_words), list(doc_words), []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        queue = sorted(
            (-length, item_start, doc_start)
            for item_start, doc_start, length in _find_maximal_matches(
                item_words, doc_words, search_length
            )
        )
        while queue:
            neg_length, item_start, doc_start = heapq.heappop(queue)
            unmarked = [
                item_words[item_start + offset] is not None
                and doc_words[doc_start + offset] is not None
                for offset in range(-neg_length)
            ]
            if all(unmarked):
                item_words[item_start : item_start + len(unmarked)] = doc_words[
                    doc_start : doc_start + len(unmarked)
                ] = [None] * len(unmarked)
                tiles.append((item_start, doc_start, len(unmarked)))
                continue
            for is_unmarked, run in groupby(range(len(unmarked)), unmarked.__getitem__):
                if is_unmarked and len(offsets := list(run)) >= search_length:
                    heapq.heappush(
                        queue,
                        (
                            -len(offsets),
                            item_start + offsets[0],
                            doc_start + offsets[0],
                        ),
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item_words: WordHashes, doc_words: WordHashes, search_length: int
) -> Iterator[tuple[int, int, int]]:
    def words_match(item_pos: int, doc_pos: int) -> bool:
        return (
            0 <= item_pos < len(item_words)
            and 0 <= doc_pos < len(doc_words)
            and item_words[item_pos] is not None
            and item_words[item_pos] == doc_words[doc_pos]
        )

    starts_by_hash = defaultdict(list)
    for item_start, window_hash in _iter_rolling_hashes(item_words, search_length):
        starts_by_hash[window_hash].append(item_start)
    for doc_start, window_hash in (
        _iter_rolling_hashes(doc_words, search_length) if starts_by_hash else ()
    ):
        for item_start in starts_by_hash.get(window_hash, ()):
            if not words_match(item_start - 1, doc_start - 1):
                length = 0
                while words_match(item_start + length, doc_start + length):
                    length += 1
                if length >= search_length:
                    yield item_start, doc_start, length


def _iter_rolling_hashes(words: WordHashes, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of each window of ``width`` unmarked words."""
    outgoing_weight = pow(arrays.HASH_BASE, width, _MODULUS)
    window_hash = run_length = 0
    for position, word in enumerate(words):
        if word is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * arrays.HASH_BASE
            + word
            - (words[position - width] * outgoing_weight if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield position - width + 1, window_hash


def _tokenize_items(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches):
        words, offsets = arrays.hash_words(
            batch["text"], arrays.PUNCTUATION_TRANSLATION
        )
        seeds, remaining = arrays.hash_ngrams(words, offsets, width)
        seed_starts = np.flatnonzero(remaining >= width)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "item_words": arrays.lists(words.view(np.int64), offsets),
                "seeds": arrays.lists(
                    seeds[seed_starts].view(np.int64),
                    np.searchsorted(seed_starts, offsets),
                ),
            }
        )


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(explode("seeds"))
    bits = np.zeros(np.clip(seeds.count(), *_FILTER_WORDS), np.uint64)
    positions = seeds.mapInArrow(
        partial(_compute_seed_bloom_positions, len(bits)), "word LONG, pattern LONG"
    )
    word_indices, patterns = (
        positions.groupBy("word").agg(bit_or("pattern")).toArrow().columns
    )
    bits[word_indices.to_numpy()] = patterns.to_numpy().view(np.uint64)
    return bits


def _compute_seed_bloom_positions(
    n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_indices, patterns = bloom.places(
            batch[0].to_numpy().view(np.uint64), n_words
        )
        yield pa.record_batch(
            {"word": word_indices, "pattern": patterns.view(np.int64)}
        )


def _extract_candidate_excerpts(
    known: Broadcast, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield documents with Bloom filter hits, with their candidate seeds and the words and positions these cover."""
    for batch in arrays.chunks(batches):
        words, offsets = arrays.hash_words(
            batch["text"], arrays.PUNCTUATION_TRANSLATION
        )
        seeds, remaining = arrays.hash_ngrams(words, offsets, width)
        hits = np.flatnonzero(
            bloom.holds(known.value, seeds, 0, len(known.value)) & (remaining >= width)
        )
        covered = np.unique(hits[:, None] + np.arange(width))
        covered_offsets = np.searchsorted(covered, offsets)
        excerpts = {
            "doc_id": batch["doc_id"],
            "seeds": arrays.lists(
                seeds[hits].view(np.int64), np.searchsorted(hits, offsets)
            ),
            "words": arrays.lists(words[covered].view(np.int64), covered_offsets),
            "places": arrays.lists(
                covered - offsets[arrays.bounds_to_group_ids(covered_offsets)],
                covered_offsets,
            ),
        }
        yield pa.record_batch(excerpts).filter(np.diff(covered_offsets) > 0)


def _select_informative_seeds(
    items: DataFrame, width: int, threshold: float, stage: Stage
) -> DataFrame:
    """Return the seeds to use as join keys, excluding boilerplate that cannot reach the threshold on its own.

    Otherwise every item that shares a question template would join with every document containing that phrase.
    """
    seeds = items.select("item", posexplode("seeds").alias("place", "seed"))
    seed_counts = stage(seeds.groupBy("seed").agg(count("*").alias("uses")))
    sorted_seeds = sort_array(collect_list(struct("place", "seed", "uses"))).alias(
        "seeds"
    )
    seeds_by_item = seeds.join(seed_counts, "seed").groupBy("item").agg(sorted_seeds)
    schema = "item LONG, n_words LONG, n_stock_words LONG, seeds ARRAY<LONG>"
    informative_seeds = seeds_by_item.mapInArrow(
        partial(_drop_boilerplate_seeds, width, threshold), schema
    )
    return stage(
        informative_seeds.select(
            "item", "n_words", "n_stock_words", explode("seeds").alias("seed")
        )
    )


def _drop_boilerplate_seeds(
    width: int, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        n_words = []
        n_boilerplate_words = []
        informative_seeds = []
        for entries in batch["seeds"]:
            _, seeds, seed_counts = (
                field.to_numpy() for field in entries.values.flatten()
            )
            is_boilerplate = np.zeros(len(seeds) + width - 1, bool)
            dropped_positions = []
            for position in np.argsort(-seed_counts, kind="stable")[
                : np.count_nonzero(seed_counts > 1)
            ]:
                if (
                    is_boilerplate.sum()
                    + width
                    - is_boilerplate[position : position + width].sum()
                ) / len(is_boilerplate) < threshold:
                    is_boilerplate[position : position + width] = True
                    dropped_positions.append(position)
            n_words.append(len(is_boilerplate))
            n_boilerplate_words.append(int(is_boilerplate.sum()))
            informative_seeds.append(np.delete(seeds, dropped_positions))
        yield pa.record_batch(
            {
                "item": batch["item"],
                "n_words": n_words,
                "n_stock_words": n_boilerplate_words,
                "seeds": informative_seeds,
            }
        )


def _tile_pairs(
    min_match: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        coverages, tilings = [], []
        for row in zip(batch["item_words"], batch["words"], batch["places"]):
            item_words, excerpt_words, positions = (
                entries.values.to_numpy() for entries in row
            )
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            doc_words, positions = (
                np.insert(excerpt_words.astype(object), gaps, None),
                np.insert(positions, gaps, -1).tolist(),
            )
            tiles = find_greedy_tiles(item_words.tolist(), doc_words, min_match)
            coverages.append(sum(length for _, _, length in tiles) / len(item_words))
            tilings.append(
                [
                    (item_start, positions[excerpt_start], length)
                    for item_start, excerpt_start, length in tiles
                ]
            )
        result_columns = {
            "coverage": coverages,
            "tiles": pa.array(tilings, pa.list_(_TILE)),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "item_id": batch["item_id"], **result_columns}
        )
