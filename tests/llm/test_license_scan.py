"""Tests for license template matching against regular expressions. Copyright holders are fictional."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import arrays, queries
from keyloom.llm.license_scan import Automaton, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_dataframe,
    read_document_texts,
    words_at_punctuation,
)
from tests.support import assert_same_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
ISC = """Permission to use, copy, modify, {} distribute {} for any purpose with or without fee is hereby {},
provided that the above copyright notice and this permission notice appear in all copies."""
NOTICES = {
    "Released UNDER the\nMIT-license; cc by nc, CC-BY-NC": "cc-by-nc,mit",
    "under the mit licensed, apache license version 20": "",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "the GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3",
    "GNU GPL v2. Copyright 2031 Example Ltd. All rights reserved.": "all-rights-reserved,gpl-2",
    "CC BY 4.0": "cc-by",
    ISC.format("and/or", "this software", "granted"): "isc",
    ISC.format("and", "these example data files", "granted"): "isc",
    ISC.format("and/or", "this software", "denied"): "",
    ISC.format("and/or", "", "granted"): "",
    "ends with under the": "",
    "mit license begins the next": "",
    "filler " * 100_000 + "under the MIT License": "mit",
}


def expected_base_columns(doc_id, text):
    words = words_at_punctuation(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def regions(parts):
    """Return a strategy for optional and alternation groups as (template, regex) pairs over one-letter words."""
    sequence = st.lists(parts, max_size=3).map(
        lambda pairs: [" ".join(pair[i] for pair in pairs) for i in (0, 1)]
    )
    optional = sequence.map(lambda inner: (f"[{inner[0]}]", f"(?:{inner[1]})?"))
    return optional | st.builds(
        lambda a, b: (f"{{{a[0]}|{b[0]}}}", f"(?:{a[1]}|{b[1]})"), sequence, sequence
    )


PARTS = st.recursive(
    st.sampled_from(
        [("a", "a"), ("b", "b"), ("<any 0-2>", ".{0,2}"), ("<x 2-3>", ".{2,3}")]
    ),
    regions,
)


@given(st.lists(PARTS, max_size=4), st.text("abc", max_size=12))
@settings(deadline=None, max_examples=300)
def test_automaton_matches_equivalent_regex(parts, text):
    template, pattern = (" ".join(["a", *(part[i] for part in parts)]) for i in (0, 1))
    word_hashes, _ = arrays.hash_words(
        pa.array([" ".join(text).encode()]), arrays.PUNCTUATION_TRANSLATION
    )
    starts, ends, _ = Automaton.compile(template).run(
        word_hashes, np.arange(len(text)), np.full(len(text), len(text))
    )
    regex = re.compile(pattern, re.VERBOSE)
    assert starts.tolist() == [
        start for start in range(len(text)) if regex.match(text, start)
    ]
    assert all(regex.fullmatch(text[start:end]) for start, end in zip(starts, ends))


@pytest.mark.parametrize(
    "template", ["", "[a]", "<any 1-2> a", "a [b", "a b]", "a {b]", "a | b"]
)
def test_rejects_malformed_template(template):
    with pytest.raises(ValueError, match="template"):
        Automaton.compile(template)


def test_requires_fixed_wording_and_allows_variable_regions(spark):
    texts = dict(enumerate([*NOTICES, *EDGE_CASE_TEXTS]))
    result = scan_licenses(
        to_dataframe(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    ).orderBy("doc_id")
    rows = result.collect()
    assert [row.labels for row in rows] == [
        *NOTICES.values(),
        *[""] * len(EDGE_CASE_TEXTS),
    ]
    assert all(0 < row.score < 1 if row.labels else row.score == 0 for row in rows)
    assert_same_rows(
        result.select(BASE_COLUMNS).collect(),
        [expected_base_columns(*pair) for pair in texts.items()],
    )


def test_query_counts_all_base_phrases(spark, data_root):
    data_dir = data_root / "sf0.01"
    result = queries.license_labels(spark, str(data_dir))
    expected = [
        expected_base_columns(*pair) for pair in read_document_texts(data_dir).items()
    ]
    assert_same_rows(result.select(BASE_COLUMNS).collect(), expected)
    assert not result.filter("base_labels = '' AND labels = 'gpl-3'").isEmpty()
