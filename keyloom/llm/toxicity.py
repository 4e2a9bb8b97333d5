"""Toxicity scoring based on how well two zstandard dictionaries compress a text.

One dictionary is trained on toxic text and one on non-toxic text. A window counts as a hit if the toxic
dictionary compresses it to significantly fewer bytes, and a document's score is computed from its hits.

Toxic text consists mostly of non-toxic words, so dictionaries trained on raw text differ mainly by noise.
Each is therefore trained only on the discriminative words of its class. Every word is encoded as an
eight-byte hash, so the compression savings do not depend on word length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from keyloom.llm import arrays
from keyloom.llm.corpus import select_text_bytes
from keyloom.llm.staging import workspace
from keyloom.plans.frames import union_all

# Documents scoring at or above this threshold are classified as toxic.
REJECTION_THRESHOLD = 0.3

# A word is discriminative for a class only if its frequency ratio to the other class exceeds this.
_MIN_FREQUENCY_RATIO = 8
# Calibration grid: log-likelihood ratio thresholds for word selection, and minimum bytes saved per hit.
# Ordered safest first, since the earliest candidate within the loss tolerance is selected.
_EVIDENCE_LEVELS = (16, 11, 8)
_MARGINS = range(1, 9)
_LOSS_TOLERANCE = 2
_FOLDS = 3
_RIDGE_PENALTY = 0.05

EncodedTexts = list[np.ndarray]


@dataclass(frozen=True)
class TrainingSettings:
    """Per-class sample limits (in documents and bytes), dictionary size and window size."""

    max_documents: int = 5000
    max_bytes: int = 16 << 20
    dictionary_bytes: int = 32 << 10
    window_words: int = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, the minimum bytes saved per hit, and logistic regression weights for scoring."""

    ordinary: bytes
    toxic: bytes
    window_words: int
    margin: int
    weights: tuple[float, ...]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> ToxicityModel:
        """Fit a model on a bounded sample of whole documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Thresholds and weights are calibrated on documents held out from dictionary training.
        Null labels are ignored, and conflicting labels resolve to 1. If either class has no
        examples, every score is 0. See :mod:`keyloom.llm` for how irregular documents are handled.
        """
        texts, toxic = _encode_sample(
            _sample_labelled_documents(documents, labels, settings)
        )
        pa.default_memory_pool().release_unused()
        if toxic.all() or not toxic.any():
            return cls(
                b"", b"", settings.window_words, _MARGINS[0], (-np.inf, 0.0, 0.0, 0.0)
            )
        llr_threshold, margin, weights = _calibrate(texts, toxic, settings)
        (pair,) = _train_dictionaries(
            texts, [~toxic, toxic], [llr_threshold], settings.dictionary_bytes
        )
        return cls(*pair, settings.window_words, margin, weights)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``n_windows`` and ``n_hits`` over the full text.

        The score depends only on the text. A text without words is scored as having zero hits.
        """
        schema = "doc_id LONG, score DOUBLE, n_windows LONG, n_hits LONG"
        return select_text_bytes(documents).mapInArrow(
            partial(_score_texts, **vars(self)), schema
        )


def _score_texts(
    batches: Iterable[pa.RecordBatch],
    ordinary: bytes,
    toxic: bytes,
    window_words: int,
    margin: int,
    weights: tuple[float, ...],
) -> Iterator[pa.RecordBatch]:
    compressors = [_build_compressor(ordinary), _build_compressor(toxic)]
    for batch in arrays.chunks(batches):
        savings, bounds = _compute_compression_savings(
            *arrays.hash_words(batch["text"], arrays.PUNCTUATION_TRANSLATION),
            compressors,
            window_words,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": _sigmoid(
                    (_build_features(savings, bounds, margin) * weights).sum(axis=1)
                ),
                "n_windows": np.diff(bounds),
                "n_hits": _count_hits(savings, bounds, margin),
            }
        )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Sample whole documents per class in ``doc_id`` hash order, up to the document and byte limits."""
    labels = labels.select(col("doc_id").cast("long"), col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), xxhash64("doc_id").alias("lot")
    )
    texts = select_text_bytes(documents)
    with workspace() as stage:
        labels = stage(labels.join(texts.select("doc_id"), "doc_id", "semi"))
        labels_by_class = (labels.where(col("toxic") == label) for label in (0, 1))
        sampled_labels = union_all(
            df.orderBy("lot").limit(settings.max_documents) for df in labels_by_class
        )
        sample = stage(
            texts.join(broadcast(sampled_labels), "doc_id").where(
                length("text") <= settings.max_bytes
            )
        )
        sizes = (
            sample.select("toxic", "lot", length("text").cast("long").alias("size"))
            .toPandas()
            .sort_values("lot")
        )
        hash_cutoffs = (
            sizes[sizes.groupby("toxic")["size"].cumsum() <= settings.max_bytes]
            .groupby("toxic")["lot"]
            .max()
        )
        predicate = " OR ".join(
            f"toxic = {label} AND lot <= {cutoff}"
            for label, cutoff in hash_cutoffs.items()
        )
        return (
            sample.where(predicate or "false")
            .toArrow()
            .sort_by([("toxic", "ascending"), ("lot", "ascending")])
        )


def _encode_sample(sample: pa.Table) -> tuple[EncodedTexts, np.ndarray]:
    """Return the word hashes of each text, and a boolean mask of the toxic texts."""
    encoded = (
        arrays.hash_words(chunk["text"], arrays.PUNCTUATION_TRANSLATION)
        for chunk in arrays.chunks(sample.to_batches())
    )
    return [
        text for words, bounds in encoded for text in np.split(words, bounds[1:-1])
    ], sample["toxic"].to_numpy() == 1


def _concat_texts(texts: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, np.uint64), *texts]), arrays.sizes_to_bounds(
        list(map(len, texts))
    )


def _calibrate(
    texts: EncodedTexts, toxic: np.ndarray, settings: TrainingSettings
) -> tuple[int, int, tuple[float, ...]]:
    """Select the log-likelihood ratio (LLR) threshold, margin and weights by cross-validated log loss."""
    folds = np.arange(len(texts)) % _FOLDS
    savings = {llr_threshold: [] for llr_threshold in _EVIDENCE_LEVELS}
    for fold in range(_FOLDS):
        train_mask = folds != fold
        pairs = _train_dictionaries(
            texts,
            [train_mask & ~toxic, train_mask & toxic],
            _EVIDENCE_LEVELS,
            settings.dictionary_bytes,
        )
        held_out = _concat_texts(texts[fold::_FOLDS])
        for llr_threshold, pair in zip(_EVIDENCE_LEVELS, pairs):
            savings[llr_threshold].append(
                _compute_compression_savings(
                    *held_out, [*map(_build_compressor, pair)], settings.window_words
                )
            )
    labels = toxic[np.argsort(folds, kind="stable")]
    fits = {
        (llr_threshold, margin): _fit_logistic_regression(
            np.vstack(
                [
                    _build_features(*fold_savings, margin)
                    for fold_savings in savings[llr_threshold]
                ]
            ),
            labels,
        )
        for llr_threshold, margin in product(_EVIDENCE_LEVELS, _MARGINS)
    }
    min_loss = min(loss for loss, _ in fits.values())
    best_params = next(
        params
        for params, (loss, _) in fits.items()
        if loss <= min_loss + _LOSS_TOLERANCE
    )
    return *best_params, fits[best_params][1]


def _train_dictionaries(
    texts: EncodedTexts,
    class_masks: list[np.ndarray],
    llr_thresholds: Sequence[int],
    size: int,
) -> list[tuple[bytes, ...]]:
    """Train one dictionary per class and LLR threshold, using only that class's discriminative words."""
    texts_by_class = [list(compress(texts, mask)) for mask in class_masks]
    word_counts = [
        _count_deduplicated_words(*_concat_texts(class_texts))
        for class_texts in texts_by_class
    ]
    dictionaries = [], []
    for class_dictionaries, class_texts, class_counts, other_counts in zip(
        dictionaries, texts_by_class, word_counts, reversed(word_counts)
    ):
        llr, (words, bounds) = _compute_log_likelihood_ratios(
            class_counts, other_counts
        ), _concat_texts(class_texts)
        for llr_threshold in llr_thresholds:
            selected_indices = np.flatnonzero(
                pd.Index(words, copy=False).isin(llr.index[llr > llr_threshold])
            )
            samples = arrays.pack_binary(
                words[selected_indices], np.searchsorted(selected_indices, bounds)
            ).to_pylist()
            class_dictionaries.append(
                _train_dictionary([sample for sample in samples if sample], size)
            )
    return list(zip(*dictionaries))


def _count_deduplicated_words(words: np.ndarray, bounds: np.ndarray) -> pd.Series:
    """Count a word only where the trigrams it starts and ends are new, so duplicate text cannot inflate counts."""
    trigrams = arrays.hash_ngrams(words, bounds, 3)[0]
    order = np.argsort(trigrams, kind="stable")
    trigrams.sort()
    starts_new_trigram = np.ones(len(words), bool)
    starts_new_trigram[order[1:]] = trigrams[1:] != trigrams[:-1]
    unique_words, counts = np.unique(
        words[starts_new_trigram & np.roll(starts_new_trigram, 2)], return_counts=True
    )
    return pd.Series(counts, unique_words)


def _compute_log_likelihood_ratios(
    class_counts: pd.Series, other_counts: pd.Series
) -> pd.Series:
    """Return the LLR of each word that is much more frequent in ``class_counts`` than in ``other_counts``."""
    if class_counts.empty or other_counts.empty:
        return class_counts[:0]
    prior = class_counts.sum() / (class_counts.sum() + other_counts.sum())
    other_aligned = other_counts.reindex(class_counts.index, fill_value=0)
    totals = class_counts + other_aligned
    llr = class_counts * np.log(class_counts / totals / prior) + other_aligned * np.log(
        other_aligned.clip(1) / totals / (1 - prior)
    )
    return llr[
        class_counts / prior > _MIN_FREQUENCY_RATIO * other_aligned / (1 - prior)
    ]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size] + bytes(8)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a raw-content compressor. The dictionary's entropy tables would affect even windows with no matches."""
    content = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=content)


def _compute_compression_savings(
    words: np.ndarray,
    bounds: np.ndarray,
    compressors: list[zstandard.ZstdCompressor],
    window_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes saved per window by the toxic dictionary over the non-toxic one, and each text's window bounds."""
    n_windows = -(-np.diff(bounds) // window_words)
    starts = (
        np.repeat(bounds[:-1], n_windows)
        + arrays.concat_ranges(np.zeros_like(n_windows), n_windows) * window_words
    )
    # zstandard leaves a block uncompressed unless it can save a few bytes. Zero padding ensures that it can.
    word_bytes, padding = words.tobytes(), bytes(48)
    windows = [
        word_bytes[start:end] + padding
        for start, end in pairwise([*(8 * starts).tolist(), len(word_bytes)])
    ]
    ordinary_sizes, toxic_sizes = (
        np.fromiter(map(len, map(compressor.compress, windows)), np.int64)
        for compressor in compressors
    )
    return ordinary_sizes - toxic_sizes, arrays.sizes_to_bounds(n_windows)


def _count_hits(savings: np.ndarray, bounds: np.ndarray, margin: int) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(savings >= margin), bounds))


def _build_features(savings: np.ndarray, bounds: np.ndarray, margin: int) -> np.ndarray:
    """Build features from each text's hits. The first hit is weighted separately, as a single hit is often noise."""
    hits = _count_hits(savings, bounds, margin)
    return np.column_stack(
        [
            np.ones(len(hits)),
            hits > 0,
            np.log1p(hits),
            np.sqrt(hits / (np.diff(bounds) + 1)),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression using Newton's method and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max() / 2)
    logits = features @ weights
    return float((np.logaddexp(0, logits) - labels * logits).sum()), tuple(
        weights.tolist()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
