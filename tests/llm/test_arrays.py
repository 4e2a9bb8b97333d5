"""Test the array helpers against plain Python string operations."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import arrays
from tests.llm.corpora import EDGE_CASE_TEXTS, words_at_punctuation, words_at_spaces

TEXTS = st.lists(
    st.text("aAbZé😀 \n\x0b\x00.-0", max_size=30)
    | st.sampled_from(EDGE_CASE_TEXTS[1:-1]),
    max_size=8,
)


@pytest.mark.parametrize(
    ("folding", "split"),
    [
        (arrays.WHITESPACE_TRANSLATION, words_at_spaces),
        (arrays.PUNCTUATION_TRANSLATION, words_at_punctuation),
    ],
    ids="sp",
)
@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(folding, split, texts):
    column = pa.array([b"sliced off", *(text.encode() for text in texts)])[1:]
    hashes, bounds = arrays.hash_words(column, folding)
    words = [word for text in texts for word in split(text)]
    assert (
        bounds.tolist()
        == arrays.sizes_to_bounds([len(split(text)) for text in texts]).tolist()
    )
    assert (
        len(set(words))
        == len(set(hashes.tolist()))
        == len(set(zip(words, hashes.tolist())))
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngrams_do_not_cross_text_boundaries(texts, ngram_size):
    hashed_words = arrays.hash_words(
        pa.array([text.encode() for text in texts], pa.binary()),
        arrays.WHITESPACE_TRANSLATION,
    )
    hashes = arrays.hash_ngrams(*hashed_words, ngram_size)[0].tolist()
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in map(words_at_spaces, texts)
        for i in range(len(words))
    ]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_chunks_split_only_at_row_boundaries(kind):
    texts = [b"", b"x" * 25, b"abc", b"", b"defgh", b"y" * 9, b""]
    chunks = list(
        arrays.chunks(
            [
                pa.record_batch({"text": pa.array(values, kind)})
                for values in (texts, [])
            ],
            10,
        )
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert [len(chunk) for chunk in chunks] == [2, 3, 1, 1]
