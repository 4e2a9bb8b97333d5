"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and the n-gram is inserted into the filter
once per level up to that one. A lookup probes successive levels until one is absent. The filter can
overestimate a count but never underestimates it.

No n-grams are pruned, so the filter grows with the corpus. It is built in shards of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, pmod, xxhash64

from keyloom.llm import arrays, bloom
from keyloom.llm.corpus import select_text_bytes
from keyloom.llm.staging import materialize, workspace
from keyloom.llm.vocabulary import END, Vocabulary, hash_tokens
from keyloom.session import get_shuffle_task_count

# Approximate limits on what a task processes at once: n-grams to count or probe, and bytes of text to hash.
_SHARD_GRAMS = 1 << 21
_PORTION_BYTES = 1 << 22
# Used only to size tasks. The actual token count is at most four times the resulting estimate.
_BYTES_PER_TOKEN = 8
_COUNTED = np.dtype([("gap", "<u8"), ("count", "<u4")])
_ASKED = np.dtype([("gap", "<u8")])
_MESSAGE_SCHEMA = "portion LONG, shard LONG, content BINARY"
_SCORE_SCHEMA = "doc_id LONG, score DOUBLE"


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the n-gram order, the ratio between count levels, and the filter bits per inserted level.

    A history seen ``c`` times gives the next lower order the weight of ``smoothing * c ** 0.75``
    observations. This is Witten-Bell smoothing, with the number of distinct continuations estimated by
    Heaps' law so that the filter only needs to store counts.
    """

    order: int = 3
    level_ratio: float = 1.5
    bits_per_entry: int = 8
    smoothing: float = 10.0

    def __post_init__(self) -> None:
        if (
            min(self.order, self.bits_per_entry) < 1
            or self.level_ratio <= 1
            or self.smoothing <= 0
        ):
            raise ValueError(
                "order, bits_per_entry and smoothing must be positive, and level_ratio above 1"
            )

    def level_floors(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        return np.unique(
            np.ceil(
                self.level_ratio ** np.arange(math.log(2**63, self.level_ratio) + 2)
            )
        )

    def level_type(self) -> np.dtype:
        """Return the smallest integer dtype that can represent every level."""
        return np.min_scalar_type(len(self.level_floors()))

    def level_counts(self) -> np.ndarray:
        """Return the estimated count for each level, starting at level 0: the geometric midpoint of its range."""
        floors = self.level_floors()
        return np.concatenate(
            [[0], np.sqrt(floors[:-1] * (floors[1:] - 1)), floors[-1:]]
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained model: the filter's ``bits`` for each ``shard``, and the exact vocabulary of the training corpus."""

    shards: DataFrame
    n_shards: int
    vocabulary: Vocabulary
    settings: ModelSettings

    @classmethod
    def train(
        cls, documents: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> BloomLanguageModel:
        """Train a model on all n-grams in ``documents``. See :mod:`keyloom.llm` for null and duplicate handling.

        Counts are aggregated map-side before the shuffle, so frequent n-grams do not cause skew.
        A model trained on an empty corpus assigns probability 1 to every text.
        """
        vocabulary = Vocabulary.of(documents)
        n_shards = max(
            1, math.ceil(vocabulary.n_tokens * settings.order / _SHARD_GRAMS)
        )
        count_ngrams = partial(_count_ngrams, settings.order, n_shards)
        counts = select_text_bytes(documents).mapInArrow(
            count_ngrams, "shard LONG, counts BINARY"
        )
        by_shard = counts.repartition(
            get_shuffle_task_count(documents.sparkSession), "shard"
        ).groupBy("shard")
        shards = by_shard.applyInArrow(
            lambda group: _build_shard(group, settings), "shard LONG, bits BINARY"
        )
        return cls(materialize(shards), n_shards, vocabulary, settings)

    def score(self, documents: DataFrame, broadcast_bytes: int = 1 << 28) -> DataFrame:
        """Return ``doc_id`` and ``score``, the log10 probability of the full text including its end token.

        A filter of up to ``broadcast_bytes`` is broadcast. A larger one stays distributed, and the
        n-grams are shuffled to their shards. Both strategies produce the same scores.
        """
        smoother = _Smoother(self.settings, self.vocabulary.smoothed_total)
        (filter_bytes,) = self.shards.agg(F.sum(length("bits"))).first()
        if (filter_bytes or 0) > broadcast_bytes:
            return self._score_at_shards(select_text_bytes(documents), smoother)
        broadcast_filter = documents.sparkSession.sparkContext.broadcast(
            self._gathered()
        )
        scores = materialize(
            select_text_bytes(documents).mapInArrow(
                partial(_score_texts, broadcast_filter, smoother), _SCORE_SCHEMA
            )
        )
        broadcast_filter.destroy()
        return scores

    def _gathered(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect all shards to the driver and return their concatenated bits and the shard offsets."""
        sizes = np.ones(self.n_shards, np.int64)
        for shard, n_bytes in self.shards.select("shard", length("bits")).collect():
            sizes[shard] = n_bytes // 8
        offsets = arrays.sizes_to_bounds(sizes)
        bits = np.zeros(offsets[-1], np.uint64)
        for shard, content in self.shards.toLocalIterator(prefetchPartitions=True):
            bits[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                content, np.uint64
            )
        return bits, offsets

    def _score_at_shards(self, texts: DataFrame, smoother: _Smoother) -> DataFrame:
        """Score texts in hash-partitioned chunks (``portion``), with one batched lookup per chunk and shard.

        N-grams are deduplicated within each chunk, so frequent ones do not create hot shards. When the
        input is much larger than the model, shards are replicated and requests are salted by ``lane``.
        """
        settings = self.settings
        n_shards = self.n_shards
        n_tasks = get_shuffle_task_count(texts.sparkSession)
        n_bytes = texts.agg(F.sum(length("text") + _BYTES_PER_TOKEN)).first()[0] or 1
        n_replicas = math.ceil(
            n_bytes / _BYTES_PER_TOKEN * settings.order / n_shards / _SHARD_GRAMS
        )

        def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
            return df.repartition(n_tasks, *keys).groupBy(*keys)

        chunk_id = pmod(xxhash64("doc_id"), math.ceil(n_bytes / _PORTION_BYTES))
        chunks = repartition_and_group(texts.withColumn("portion", chunk_id), "portion")
        requests = chunks.applyInArrow(
            lambda chunk: _ask(chunk, settings.order, n_shards), _MESSAGE_SCHEMA
        )
        requests = requests.withColumn("lane", col("portion") % n_replicas)
        replicas = self.shards.withColumn(
            "lane", expr(f"explode(sequence(0L, {n_replicas - 1}L))")
        )
        by_replica = repartition_and_group(requests, "shard", "lane").cogroup(
            repartition_and_group(replicas, "shard", "lane")
        )
        with workspace() as stage:
            responses = stage(
                by_replica.applyInArrow(
                    lambda shard_requests, shard: _probe_shard(
                        shard_requests, shard, settings
                    ),
                    _MESSAGE_SCHEMA,
                )
            )
            by_chunk = chunks.cogroup(repartition_and_group(responses, "portion"))
            return materialize(
                by_chunk.applyInArrow(
                    lambda chunk, chunk_responses: _score_chunk(
                        chunk, chunk_responses, smoother
                    ),
                    _SCORE_SCHEMA,
                )
            )


@dataclass(frozen=True)
class _Smoother:
    settings: ModelSettings
    smoothed_total: int

    def scores(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, given the levels of the n-grams from :func:`_hash_ngrams`."""
        level_counts = self.settings.level_counts()
        weights = np.where(
            level_counts > 0, self.settings.smoothing * level_counts**0.75, 1
        )
        ngram_levels = levels[0]
        probabilities = (level_counts[ngram_levels] + 1) / self.smoothed_total
        for probed_levels in levels[1:]:
            history_levels = np.roll(ngram_levels, 1)
            history_levels[offsets[:-1]] = 0
            # An n-gram cannot be more frequent than its prefix or suffix. This cap removes most false positives.
            ngram_levels = np.minimum(
                probed_levels, np.minimum(history_levels, ngram_levels)
            )
            smoothed_counts = (
                level_counts[ngram_levels] + weights[history_levels] * probabilities
            )
            probabilities = smoothed_counts / (level_counts + weights)[history_levels]
        probabilities[offsets[:-1]] = 1
        return np.add.reduceat(np.log10(np.minimum(probabilities, 1)), offsets[:-1])


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash matrix with one row per n-gram order and one column per token, and the per-text offsets.

    An extra end token is prepended to each text as the history of its first word. N-grams that would
    start before that token are set to 0.
    """
    tokens, offsets = hash_tokens(texts)
    tokens = np.insert(tokens, offsets[:-1], END)
    offsets = offsets + np.arange(len(offsets))
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    ngrams = [tokens]
    for history_length in range(1, order):
        ngrams.append(
            np.where(
                positions >= history_length,
                np.roll(ngrams[-1], 1) * np.uint64(arrays.HASH_BASE) + tokens,
                0,
            )
        )
    return np.stack(ngrams), offsets


def _assign_shards(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    return (ngrams >> np.uint64(32)).view(np.int64) * n_shards >> 32


def _count_ngrams(
    order: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct n-grams and their counts for each chunk of text, packed into one row per shard."""
    for chunk in arrays.chunks(batches, _PORTION_BYTES):
        hashed_batches = (
            _hash_ngrams(batch["text"], order) for batch in arrays.chunks([chunk])
        )
        ngrams = np.concatenate(
            [
                np.delete(ngrams, offsets[:-1], axis=1).ravel()
                for ngrams, offsets in hashed_batches
            ]
        )
        ngrams, counts = np.unique(ngrams[ngrams != 0], return_counts=True)
        shards, packed = _pack_ngrams(_COUNTED, n_shards, ngrams, counts)
        yield pa.record_batch({"shard": shards, "counts": packed})


def _pack_ngrams(
    kind: np.dtype, n_shards: int, ngrams: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Delta-encode sorted n-grams and pack them with their ``values``. Return the shard ids and one payload each.

    Records are byte-transposed, which groups the many zero bytes together so that shuffle
    compression can remove them.
    """
    shards = _assign_shards(ngrams, n_shards)
    starts = arrays.find_run_starts(shards)
    deltas = np.diff(ngrams, prepend=np.uint64(0))
    deltas[starts] = ngrams[starts]
    entries = np.frombuffer(
        np.rec.fromarrays([deltas, *values], kind), np.uint8
    ).reshape(-1, kind.itemsize)
    return shards[starts], [part.T.tobytes() for part in np.split(entries, starts[1:])]


def _unpack_ngrams(kind: np.dtype, content: bytes) -> tuple[np.ndarray, ...]:
    entries = np.frombuffer(
        np.frombuffer(content, np.uint8).reshape(kind.itemsize, -1).T.tobytes(), kind
    )
    return np.cumsum(entries["gap"]), *(entries[name] for name in kind.names[1:])


def _build_shard(partial_counts: pa.Table, settings: ModelSettings) -> pa.Table:
    ngrams, counts = map(
        np.concatenate,
        zip(
            *(
                _unpack_ngrams(_COUNTED, packed.as_py())
                for packed in partial_counts["counts"]
            )
        ),
    )
    sort_indices = np.argsort(ngrams)
    ngrams = ngrams[sort_indices]
    counts = counts[sort_indices]
    starts = arrays.find_run_starts(ngrams)
    ngrams = ngrams[starts]
    counts = np.add.reduceat(counts, starts, dtype=np.int64)
    levels = np.searchsorted(settings.level_floors(), counts, "right")
    bits = np.zeros(math.ceil(levels.sum() * settings.bits_per_entry / 64), np.uint64)
    for level in range(levels.max()):
        ngrams = ngrams[levels > level]
        levels = levels[levels > level]
        bloom.add(bits, ngrams + np.uint64(level))
    return pa.table({"shard": partial_counts["shard"][:1], "bits": [bits.tobytes()]})


def _probe_levels(
    ngrams: np.ndarray,
    bits: np.ndarray,
    shard_offsets: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    """Return the number of consecutive levels at which the filter contains each n-gram."""
    codes, ngrams = pd.factorize(ngrams)
    shards = _assign_shards(ngrams, len(shard_offsets) - 1)
    starts = shard_offsets[shards]
    sizes = np.diff(shard_offsets)[shards]
    levels = np.zeros(len(ngrams), np.int32)
    present = np.arange(len(ngrams))
    for level in range(len(settings.level_floors())):
        present = present[
            bloom.holds(
                bits,
                ngrams[present] + np.uint64(level),
                starts[present],
                sizes[present],
            )
        ]
        if not len(present):
            break
        levels[present] = level + 1
    return levels[codes]


def _score_texts(
    whole: Broadcast, smoother: _Smoother, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches):
        ngrams, offsets = _hash_ngrams(batch["text"], smoother.settings.order)
        levels = np.stack(
            [_probe_levels(row, *whole.value, smoother.settings) for row in ngrams]
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": smoother.scores(levels, offsets)}
        )


def _ask(portion: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Build one lookup request per shard from a chunk's distinct n-grams, in ascending order."""
    ngrams = np.sort(
        _hash_ngrams(portion["text"].combine_chunks(), order)[0], axis=None
    )
    shards, packed = _pack_ngrams(
        _ASKED, n_shards, ngrams[arrays.find_run_starts(ngrams)]
    )
    return pa.table(
        {
            "portion": pa.repeat(portion["portion"][0], len(shards)),
            "shard": shards,
            "content": packed,
        }
    )


def _probe_shard(
    requests: pa.Table, shard: pa.Table, settings: ModelSettings
) -> pa.Table:
    """Replace the n-grams in each request with their levels. A missing shard is treated as empty."""
    if not len(requests):
        return requests.drop_columns("lane")
    bits = np.frombuffer(
        shard["bits"][0].as_py() if len(shard) else bytes(8), np.uint64
    )
    request_ngrams = [
        _unpack_ngrams(_ASKED, content.as_py())[0] for content in requests["content"]
    ]
    levels = _probe_levels(
        np.concatenate(request_ngrams), bits, np.array([0, len(bits)]), settings
    ).astype(settings.level_type())
    responses = arrays.pack_binary(
        levels, arrays.sizes_to_bounds(list(map(len, request_ngrams)))
    )
    return requests.select(["portion", "shard"]).append_column("content", responses)


def _score_chunk(
    portion: pa.Table, responses: pa.Table, smoother: _Smoother
) -> pa.Table:
    """Score a chunk. Shards cover ascending hash ranges, so their responses align with the sorted n-grams."""
    ngrams, offsets = _hash_ngrams(
        portion["text"].combine_chunks(), smoother.settings.order
    )
    levels = np.frombuffer(
        b"".join(responses.sort_by("shard")["content"].to_pylist()),
        smoother.settings.level_type(),
    )
    ranks = np.unique(ngrams, return_inverse=True)[1].reshape(ngrams.shape)
    return pa.table(
        {"doc_id": portion["doc_id"], "score": smoother.scores(levels[ranks], offsets)}
    )
