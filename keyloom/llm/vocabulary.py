"""Exact corpus token counts and unigram scoring with add-one (Laplace) smoothing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode

from keyloom.llm import arrays
from keyloom.llm.corpus import select_text_bytes
from keyloom.llm.staging import materialize, workspace
from keyloom.plans.frames import union_all

# Sentinel hash for the end-of-text token.
END = np.uint64(0xE7037ED1A0B428DB)


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` of each ``token`` in a corpus, with the total and distinct token counts.

    Each text is split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
    """

    counts: DataFrame
    n_tokens: int
    n_types: int

    @classmethod
    def of(cls, documents: DataFrame) -> Vocabulary:
        """Count the tokens in ``documents``. See :mod:`keyloom.llm` for how irregular rows are handled."""
        partial_counts = select_text_bytes(documents).mapInArrow(
            _count_tokens, "token LONG, count LONG"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_types = counts.agg(F.sum("count"), count("*")).first()
        return cls(counts, n_tokens or 0, n_types)

    @property
    def smoothed_total(self) -> int:
        """The sum of all counts after add-one smoothing, plus one for unknown tokens."""
        return self.n_tokens + self.n_types + 1

    def score(self, documents: DataFrame, broadcast_tokens: int = 1 << 19) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``base_score``, the text's smoothed log10 probability.

        The ``broadcast_tokens`` most frequent tokens, including all hot keys, are broadcast for a map-side
        lookup. The rest are joined to their counts, so the vocabulary can be of any size.
        """
        top_tokens = (
            self.counts.orderBy(desc("count"), "token")
            .limit(broadcast_tokens)
            .toArrow()
        )
        table = documents.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in top_tokens.columns]
        )
        schema = (
            "doc_id LONG, n_tokens LONG, n_known LONG, gain DOUBLE, rare ARRAY<LONG>"
        )
        with workspace() as stage:
            broadcast_scores = stage(
                select_text_bytes(documents).mapInArrow(
                    partial(_look_up_tokens, table), schema
                )
            )
            rare_tokens = broadcast_scores.select(
                "doc_id", explode("rare").alias("token")
            ).join(self.counts, "token")
            partial_scores = union_all(
                [
                    broadcast_scores,
                    rare_tokens.selectExpr(
                        "doc_id", "1L AS n_known", "log10(count + 1) AS gain"
                    ),
                ]
            )
            base_score = F.sum("gain") - F.sum("n_tokens") * math.log10(
                self.smoothed_total
            )
            totals = (F.sum(name).alias(name) for name in ("n_tokens", "n_known"))
            scores = materialize(
                partial_scores.groupBy("doc_id").agg(
                    *totals, base_score.alias("base_score")
                )
            )
        table.destroy()
        return scores


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes for all texts, and each text's bounds within it."""
    words, bounds = arrays.hash_words(texts, arrays.WHITESPACE_TRANSLATION)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches, 1 << 24):
        tokens = np.concatenate(
            [hash_tokens(chunk["text"])[0] for chunk in arrays.chunks([batch])]
        )
        yield pa.record_batch(
            list(np.unique(tokens.view(np.int64), return_counts=True)),
            names=["token", "count"],
        )


def _look_up_tokens(
    table: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    top_tokens, counts = table.value
    index = pd.Index(top_tokens)
    log_counts = np.append(np.log10(counts + 1), 0)
    for batch in arrays.chunks(batches):
        tokens, bounds = hash_tokens(batch["text"])
        lookup_indices = index.get_indexer(tokens.view(np.int64))
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_bounds = np.searchsorted(rare_indices, bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "n_known": np.diff(bounds) - np.diff(rare_bounds),
                "gain": np.add.reduceat(log_counts[lookup_indices], bounds[:-1]),
                "rare": arrays.lists(tokens[rare_indices].view(np.int64), rare_bounds),
            }
        )
