"""License detection using templates compiled into word-level finite automata.

A template is license text with three kinds of markup, which may be nested:

- ``[words]`` is optional;
- ``{some words|other words}`` matches one of its alternatives;
- ``<name 1-12>`` is a wildcard that matches any 1 to 12 words.

All other words are required and must match exactly. Text is split into words on non-alphanumeric ASCII
characters, with A-Z lowercased, so punctuation, case and line breaks are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    lit,
    size,
)

from keyloom.llm import arrays
from keyloom.llm.corpus import select_text_bytes
from keyloom.llm.license_templates import BASE_PHRASES, TEMPLATES

_MARKUP = re.compile(r"([\[\]{|}]|<[^<>]*>)")
_REPLACEABLE = re.compile(r"<.* (\d+)-(\d+)>", re.DOTALL)
# A match with this many exactly matched words scores 0.5.
_HALF_SCORE_WORDS = 2
_MATCH_SCHEMA = """doc_id LONG, n_words LONG,
    matches ARRAY<STRUCT<start: LONG, end: LONG, n_exact: LONG, template: LONG, label: STRING>>"""


class Edge(NamedTuple):
    """A transition to a later state. It consumes the word with hash ``word`` or, if unset, ``skip`` arbitrary words."""

    target: int
    word: int | None = None
    skip: int = 0


@dataclass(frozen=True)
class Automaton:
    """An NFA stored as each state's outgoing edges. The first state is the start state, and the last is accepting."""

    edges: list[list[Edge]]

    @classmethod
    def compile(cls, template: str) -> Automaton:
        """Compile a template into an automaton. Every text that it accepts must begin with a literal word."""
        edges: list[list[Edge]] = [[]]
        open_regions: list[tuple[str, int, list[int]]] = []

        def add_state(
            *sources: int, word: int | None = None, skips: Iterable[int] = (0,)
        ) -> None:
            for source in sources:
                edges[source] += [Edge(len(edges), word, skip) for skip in skips]
            edges.append([])

        for part in _MARKUP.split(template):
            current_state = len(edges) - 1
            if part in ("[", "{"):
                open_regions.append(
                    (part, current_state, [current_state] if part == "[" else [])
                )
            elif part in ("]", "|", "}"):
                if not open_regions or open_regions[-1][0] != (
                    "[" if part == "]" else "{"
                ):
                    raise ValueError(f"Stray {part} in the template {template!r}")
                _, entry_state, exit_states = (
                    open_regions[-1] if part == "|" else open_regions.pop()
                )
                exit_states.append(current_state)
                add_state(*([entry_state] if part == "|" else exit_states))
            elif wildcard := _REPLACEABLE.fullmatch(part):
                add_state(
                    current_state, skips=range(int(wildcard[1]), int(wildcard[2]) + 1)
                )
            else:
                for word in arrays.hash_words(
                    pa.array([part.encode()]), arrays.PUNCTUATION_TRANSLATION
                )[0].tolist():
                    add_state(len(edges) - 1, word=word)
        automaton = cls(edges)
        if open_regions or None in automaton.first_words():
            raise ValueError(
                f"The template {template!r} has an open region, or does not begin with a word"
            )
        return automaton

    def first_words(self, state: int = 0) -> set[int | None]:
        """Return the word hashes that can be consumed first from a state, with ``None`` for a wildcard or no word."""
        first_set = set() if self.edges[state] else {None}
        for target, word, skip in self.edges[state]:
            first_set |= (
                self.first_words(target) if word is None and skip == 0 else {word}
            )
        return first_set

    def run(
        self, words: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Run the automaton from all ``starts`` at once. ``limits`` holds the end of each start's document.

        Returns three rows: the accepted start positions, and the end position and exact word count of the
        best match from each.
        """
        pending_paths = defaultdict(
            list, {0: [np.stack([starts, starts, np.zeros_like(starts), limits])]}
        )
        while pending_paths:
            state = min(pending_paths)
            paths = np.concatenate(pending_paths.pop(state), axis=1)
            if not self.edges[state]:
                return _select_best_paths(paths, paths[0])[:3]
            paths = _select_best_paths(paths, paths[0], paths[1])
            for target, word, skip in self.edges[state]:
                n_exact = int(word is not None)
                next_paths = paths + np.array([[0], [skip + n_exact], [n_exact], [0]])
                next_paths = next_paths[:, next_paths[1] <= next_paths[3]]
                next_paths = (
                    next_paths[:, words[next_paths[1] - 1] == word]
                    if n_exact
                    else next_paths
                )
                if next_paths.size:
                    pending_paths[target].append(next_paths)
        return np.zeros((3, 0), np.int64)


def scan_licenses(
    documents: DataFrame,
    phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Scan each document's full text for base ``phrases`` and additional ``templates``, both ``(label, text)`` pairs.

    Requires no shuffle. Edge-case rows are handled as described in :mod:`keyloom.llm`. Returns per document:

    - ``n_words``;
    - ``n_base``, the number of phrase matches, and ``first_word`` and ``last_word``, their first and last
      start positions, zero-based and null if there is no match;
    - ``base_labels`` of the phrases and ``labels`` of all matches, distinct, sorted and comma-separated;
    - ``score``, which is 0 without a match and approaches 1 as the best match's exact word count grows;
    - ``matches`` sorted by position, each spanning the words from ``start`` to ``end`` (exclusive).
    """
    all_templates = [*phrases, *templates]
    automata = [Automaton.compile(template) for _, template in all_templates]
    scanned = select_text_bytes(documents).mapInArrow(
        partial(_scan_batches, automata, [label for label, _ in all_templates]),
        _MATCH_SCHEMA,
    )
    base_matches = F.filter("matches", lambda match: match["template"] < len(phrases))
    n_exact = coalesce(array_max("matches.n_exact"), lit(0))
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _join_labels(base_matches).alias("base_labels"),
        _join_labels(col("matches")).alias("labels"),
        (n_exact / (n_exact + _HALF_SCORE_WORDS)).alias("score"),
        "matches",
    )


def _join_labels(matches: Column) -> Column:
    return array_join(array_sort(array_distinct(matches["label"])), ",")


def _select_best_paths(paths: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Deduplicate paths by ``keys``, keeping the one with the most exact words and, on ties, the shortest."""
    order = np.lexsort((paths[1], -paths[2], *reversed(keys)))
    return paths[:, order[arrays.find_run_starts(*(key[order] for key in keys))]]


def _scan_batches(
    automata: list[Automaton], labels: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_words = [
        np.array(list(automaton.first_words()), np.uint64) for automaton in automata
    ]
    first_word_filter = np.zeros(1 << 16, bool)
    for words in first_words:
        first_word_filter[words.astype(np.uint16)] = True
    for batch in arrays.chunks(batches):
        words, bounds = arrays.hash_words(batch["text"], arrays.PUNCTUATION_TRANSLATION)
        candidate_starts = np.flatnonzero(first_word_filter[words.astype(np.uint16)])
        limits = bounds[np.searchsorted(bounds, candidate_starts, "right")]
        results = [np.zeros((4, 0), np.int64)]
        for template_id, automaton in enumerate(automata):
            is_start = np.isin(words[candidate_starts], first_words[template_id])
            if is_start.any():
                accepted = automaton.run(
                    words, candidate_starts[is_start], limits[is_start]
                )
                results.append(
                    np.vstack([accepted, np.full(accepted.shape[1], template_id)])
                )
        results = np.concatenate(results, axis=1)
        starts, ends, n_exact, template_ids = results[
            :, np.argsort(results[0], kind="stable")
        ]
        match_bounds = np.searchsorted(starts, bounds)
        doc_offsets = bounds[arrays.bounds_to_group_ids(match_bounds)]
        matches = pa.StructArray.from_arrays(
            [
                starts - doc_offsets,
                ends - doc_offsets,
                n_exact,
                template_ids,
                pa.array(labels, pa.string()).take(template_ids),
            ],
            ["start", "end", "n_exact", "template", "label"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(bounds),
                "matches": arrays.lists(matches, match_bounds),
            }
        )
