"""An exact Jaccard self-join on word shingles that treats small and large sets differently.

With shingles ordered by ascending frequency, two similar sets share several shingles among their first
few, their *prefixes*. The join finds overlapping prefixes with the size-aware algorithm of Deng, Tao
and Li ("Overlap set similarity joins with theoretical guarantees", 2018):

- A *light* set enumerates the fixed-size subsets of its prefix and is joined to other light sets on
  those subsets. This produces many blocking keys, but they are selective.
- A *heavy* set would have too many subsets. It scans the inverted lists of its prefix's shingles.

The size boundary between the two is chosen to minimize the estimated cost. Every candidate pair is
verified on the full sets, so neither the estimate nor the boundary can change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
)

from keyloom.llm import arrays
from keyloom.llm.corpus import select_text_bytes
from keyloom.llm.staging import Stage, broadcast_if_small, materialize, workspace
from keyloom.operators.graph import connected_components
from keyloom.plans.salting import salted_grid_join

_SET_SCHEMA = "doc_id LONG, size LONG, digest BINARY, shingles ARRAY<LONG>"
# Cost of scanning one inverted list entry, relative to shuffling one key.
_SCAN_COST = 1 / 256
# Extra fraction of the hash range, above the minimum of 1 - threshold, searched for shingles unique to one document.
_WITNESS_MARGIN = 0.15


@dataclass(frozen=True)
class SimilaritySettings:
    """Join settings. Two documents match when the Jaccard index of their shingle sets is at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all words of a shorter text. A text without words matches nothing.

    Light sets enumerate subsets of ``subset_size``. Sets of at least ``boundary`` shingles are heavy;
    by default the boundary is chosen from cost estimates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.subset_size) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles and subsets cannot be empty"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def overlap(self) -> int:
        """The subset size, capped at the minimum overlap of two distinct matching sets."""
        if self.ratio == 1:
            return self.subset_size
        return min(self.subset_size, math.ceil(self.ratio / (1 - self.ratio)))

    def reached(self, intersection_size: Column, union_size: Column) -> Column:
        """Check whether ``intersection_size / union_size`` meets the threshold, using integer arithmetic."""
        return (
            intersection_size.cast("long") * self.ratio.denominator
            >= union_size.cast("long") * self.ratio.numerator
        )


def similarity_classes(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Duplicate clusters are never expanded into all pairs. Identical sets are deduplicated. Sets that share a
    blocking key are first compared with its leader, then with each other only if not already connected.
    Edge-case rows are handled as described in :mod:`keyloom.llm`.
    """
    with workspace() as stage:
        members, sets = _deduplicate_sets(
            select_text_bytes(documents), similarity, stage
        )
        entries = _build_blocking_keys(sets, similarity, stage)
        leader_candidates = entries.filter(
            _may_reach_threshold(col("entry"), col("leader"), similarity)
        )
        leader_edges = _verified(
            leader_candidates.selectExpr("entry.set_id AS src", "leader.set_id AS dst"),
            sets,
            similarity,
            stage,
        )
        groups = stage(connected_components(leader_edges))
        cross_group_edges = _verified(
            _find_cross_group_candidates(groups, entries, similarity, stage),
            sets,
            similarity,
            stage,
        )
        components = stage(
            connected_components(cross_group_edges.select("src", "dst").union(groups))
        )
        labelled = members.join(components, col("set_id") == col("node"), "left")
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                coalesce("component", "set_id").alias("component_id"),
            )
        )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and the mapping from documents to sets.

    The pairs have ``src`` < ``dst`` and their ``jaccard`` index. The mapping has ``doc_id``,
    ``n_shingles`` and ``set_id``, the minimum ``doc_id`` with the same set. A near-duplicate cluster has
    quadratically many pairs; use :func:`similarity_classes` if only the clusters are needed.
    """
    with workspace() as stage:
        members, sets = _deduplicate_sets(
            select_text_bytes(documents), similarity, stage
        )
        empty_groups = documents.sparkSession.range(0).selectExpr(
            "id AS node", "id AS component"
        )
        pairs = _find_cross_group_candidates(
            empty_groups,
            _build_blocking_keys(sets, similarity, stage),
            similarity,
            stage,
        )
        return materialize(_verified(pairs, sets, similarity, stage)), materialize(
            members
        )


def choose_size_boundary(costs: Iterable[tuple[int, float, float]]) -> int:
    """Return the lowest-cost boundary, where sets of at least that size are treated as heavy.

    ``costs`` holds one ``(max_size, light_cost, heavy_cost)`` tuple per size class.
    """
    costs = sorted(costs)
    extra_costs = accumulate(
        (light_cost - heavy_cost for _, light_cost, heavy_cost in costs), initial=0
    )
    return min(zip(extra_costs, [0, *(size + 1 for size, _, _ in costs)]))[1]


def _deduplicate_sets(
    texts: DataFrame, similarity: SimilaritySettings, keep: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``set_id``, and the distinct sets that may have a match."""
    sizes = _sizes(texts, similarity, keep)
    with workspace() as stage:
        candidates = texts.join(
            broadcast_if_small(sizes.filter("may_link").select("doc_id")),
            "doc_id",
            "semi",
        )
        shingled = stage(
            candidates.mapInArrow(
                partial(_build_shingle_sets, similarity.shingle_words, 1), _SET_SCHEMA
            )
        )
        canonical_ids = stage(
            shingled.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
        )
        sets = shingled.selectExpr("doc_id AS set_id", "size", "shingles").join(
            canonical_ids, "set_id", "semi"
        )
        members = sizes.join(
            shingled.select("doc_id", "digest").join(canonical_ids, "digest"),
            "doc_id",
            "left",
        )
        return keep(
            members.select(
                "doc_id", "n_shingles", coalesce("set_id", "doc_id").alias("set_id")
            )
        ), keep(sets)


def _sizes(texts: DataFrame, similarity: SimilaritySettings, keep: Stage) -> DataFrame:
    """Return ``n_shingles`` and ``may_link``, which is false if a document has too many shingles unique to it.

    Such a document's prefix would contain no shared shingles. A sample of the hash range is usually enough
    to prove this, so only that sample is counted. Documents that it cannot rule out proceed to the join.
    """
    sample_fraction = min(1, 1 - similarity.threshold + _WITNESS_MARGIN)
    with workspace() as stage:
        sets = stage(
            texts.mapInArrow(
                partial(_build_shingle_sets, similarity.shingle_words, sample_fraction),
                _SET_SCHEMA,
            )
        )
        by_shingle = sets.select(
            "doc_id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        singletons = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("holders")
        ).filter("holders = 1")
        counts = (
            sets.select("doc_id", "size")
            .join(singletons.groupBy("doc_id").count(), "doc_id", "left")
            .fillna(0)
        )
        may_link = (col("size") > 0) & similarity.reached(
            col("size") - col("count"), col("size")
        )
        return keep(
            counts.select(
                "doc_id", col("size").alias("n_shingles"), may_link.alias("may_link")
            )
        )


def _build_shingle_sets(
    width: int, share: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and digest, and its sorted shingles in the lowest ``share`` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in arrays.chunks(batches):
        words, bounds = arrays.hash_words(batch["text"], arrays.WHITESPACE_TRANSLATION)
        shingles, remaining_words = arrays.hash_ngrams(words, bounds, width)
        row_ids = arrays.bounds_to_group_ids(bounds)
        is_complete = remaining_words >= np.minimum(np.diff(bounds), width)[row_ids]
        shingles, row_ids = shingles[is_complete], row_ids[is_complete]
        all_row_ids = np.arange(len(bounds))
        for start, end in pairwise(np.searchsorted(row_ids, all_row_ids).tolist()):
            shingles[start:end].sort()
        distinct_indices = arrays.find_run_starts(row_ids, shingles)
        shingles, row_ids = shingles[distinct_indices], row_ids[distinct_indices]
        bounds, in_sample = np.searchsorted(row_ids, all_row_ids), shingles <= max_hash
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(bounds),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(bounds.tolist())
                ],
                "shingles": arrays.lists(
                    shingles[in_sample].view(np.int64),
                    np.searchsorted(row_ids[in_sample], all_row_ids),
                ),
            }
        )


def _build_blocking_keys(
    sets: DataFrame, similarity: SimilaritySettings, keep: Stage
) -> DataFrame:
    """Return an ``entry`` for each set and each blocking key (subset or single shingle) it shares with another set.

    A key's ``leader`` is the entry with the fewest rarer shingles, which is most likely the original.
    """
    with workspace() as stage:
        prefixes = stage(_compute_prefixes(sets, similarity, stage))
        boundary = similarity.boundary
        if boundary is None:
            boundary = choose_size_boundary(
                _estimate_costs(prefixes, similarity.overlap).collect()
            )
        is_heavy = col("size") >= boundary
        subsets = _enumerate_subsets(
            prefixes.filter(~is_heavy), similarity.overlap, probes=lit(True)
        )
        postings = _enumerate_subsets(
            prefixes.filter(similarity.reached(col("size"), lit(boundary))),
            1,
            probes=is_heavy,
        )
        entries = subsets.union(postings)
        keys = entries.groupBy("key").agg(
            expr("min(entry) leader"), expr("count(*) > 1 AND any(entry.probes) met")
        )
        return keep(entries.join(stage(keys.filter("met").drop("met")), "key"))


def _compute_prefixes(
    sets: DataFrame, similarity: SimilaritySettings, stage: Stage
) -> DataFrame:
    """Return each set's prefix. Shingles unique to the set sort first and are only counted, in ``skipped``."""
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = stage(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_shingles = sort_array(collect_list(struct("holders", "shingle")))
    sorted_sets = (
        postings.join(frequencies, "shingle")
        .groupBy("set_id", "size")
        .agg(shared_shingles.alias("shared"))
    )
    ratio = similarity.ratio
    min_overlap = expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    prefix = F.slice(
        "shared", 1, (F.size("shared") - min_overlap + similarity.overlap).cast("int")
    )
    candidates = sorted_sets.filter(F.size("shared") >= min_overlap)
    return candidates.select(
        "set_id",
        "size",
        (col("size") - F.size("shared")).alias("skipped"),
        prefix.alias("prefix"),
    )


def _estimate_costs(prefixes: DataFrame, overlap: int) -> DataFrame:
    """Estimate the light and heavy cost per size class. Classes grow geometrically to keep their number small.

    Subsets help only insofar as they are more selective than an inverted list, and for near-duplicates
    they barely are. Selectivity is measured on the inverted list of each set's first shingle.
    """
    set_stats = prefixes.select(
        "size",
        floor(log2("size") * 8).alias("size_class"),
        col("prefix.shingle")[0].alias("first_shingle"),
        F.slice("prefix.shingle", 1, overlap).alias("first_subset"),
        F.size("prefix").alias("lists"),
        math.prod((F.size("prefix") - i) / (i + 1) for i in range(overlap)).alias(
            "subsets"
        ),
        aggregate(
            "prefix.holders", lit(0.0), lambda acc, frequency: acc + frequency
        ).alias("scanned"),
    )
    common_aggs = [
        F.max("size").alias("size"),
        *(F.sum(name).alias(name) for name in ("lists", "subsets", "scanned")),
    ]
    subset_stats = set_stats.groupBy("size_class", "first_shingle", "first_subset").agg(
        *common_aggs, expr("sum(1D) AS n")
    )
    list_stats = subset_stats.groupBy("size_class", "first_shingle").agg(
        *common_aggs,
        expr("sum(n * (n - 1)) AS subset_pairs"),
        expr("sum(n) * (sum(n) - 1) AS list_pairs"),
    )
    scan_cost = _SCAN_COST * F.sum("scanned") / F.sum("lists")
    selectivity = (F.sum("subset_pairs") + 1) / (F.sum("list_pairs") + 1)
    light_cost = F.sum("subsets") * (1 + selectivity * scan_cost)
    heavy_cost = F.sum("lists") * (1 + scan_cost)
    return (
        list_stats.groupBy("size_class")
        .agg(F.max("size"), light_cost, heavy_cost)
        .drop("size_class")
    )


def _enumerate_subsets(
    prefixes: DataFrame, subset_size: int, probes: Column
) -> DataFrame:
    """Emit a blocking key for each combination of ``subset_size`` prefix shingles, with the number of shingles skipped."""
    subsets = prefixes.select(
        "set_id",
        "size",
        "skipped",
        col("prefix.shingle").alias("rest"),
        lit(0).alias("key"),
    )
    for _ in range(subset_size):
        subsets = subsets.select(
            "*", posexplode("rest").alias("passed", "shingle")
        ).selectExpr(
            "set_id",
            "size",
            "skipped + passed AS skipped",
            "slice(rest, passed + 2, size(rest)) AS rest",
            "xxhash64(key, shingle) AS key",
        )
    return subsets.select(
        "key",
        struct("skipped", "set_id", "size", probes.alias("probes")).alias("entry"),
    )


def _may_reach_threshold(
    left: Column, right: Column, similarity: SimilaritySettings
) -> Column:
    """Check whether two entries could match, assuming their key holds their first shared shingles (positional filter)."""
    max_overlap = least(
        left["size"] - left["skipped"], right["size"] - right["skipped"]
    )
    return (left["probes"] | right["probes"]) & similarity.reached(
        max_overlap, left["size"] + right["size"] - max_overlap
    )


def _find_cross_group_candidates(
    groups: DataFrame, entries: DataFrame, similarity: SimilaritySettings, stage: Stage
) -> DataFrame:
    """Return candidate pairs across groups. The group of a key's leader is probed by the others but never probes."""
    labelled = entries.join(groups, col("entry.set_id") == col("node"), "left")
    labelled = stage(
        labelled.select(
            "key", "entry", coalesce("component", "entry.set_id").alias("group")
        )
    )
    key_stats = labelled.groupBy("key").agg(
        expr("min_by(group, entry) main"),
        expr("count(*) length"),
        expr("min(group) < max(group) mixed"),
    )
    cross_group_entries = stage(labelled.join(stage(key_stats.filter("mixed")), "key"))
    probe_side = cross_group_entries.filter("group != main").select(
        "key", "length", "entry", "group"
    )
    index_side = cross_group_entries.selectExpr(
        "key", "length", "entry AS other", "group AS other_group", "main"
    )
    joined = salted_grid_join(probe_side, index_side, "key", "length").filter(
        "other_group = main OR other_group < group"
    )
    candidates = joined.filter(
        _may_reach_threshold(col("entry"), col("other"), similarity)
    )
    return candidates.selectExpr("entry.set_id AS src", "other.set_id AS dst")


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings, stage: Stage
) -> DataFrame:
    pairs = stage(
        pairs.filter("src != dst")
        .selectExpr("least(src, dst) src", "greatest(src, dst) dst")
        .distinct()
    )
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            sets.selectExpr(
                f"set_id AS {endpoint}", f"shingles AS {endpoint}_shingles"
            ),
            endpoint,
        )
    intersection_size = F.size(array_intersect("src_shingles", "dst_shingles"))
    union_size = F.size("src_shingles") + F.size("dst_shingles") - intersection_size
    return stage(
        pairs.filter(similarity.reached(intersection_size, union_size)).select(
            "src", "dst", (intersection_size / union_size).alias("jaccard")
        )
    )
