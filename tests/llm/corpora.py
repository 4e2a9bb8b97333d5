"""Small synthetic text corpora for tests."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

# Covers null, empty and blank text, irregular whitespace, non-ASCII and control characters, and long words and texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO",
    "\n\nÄpfel ÄPFEL äpfel straße İstanbul 😀😀  x\n",
    "nul\x00inside \x1c\x1f \x85 end",
    "w" * 300 + " " + "w" * 301,
    "a " * 20_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def words_at_spaces(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def words_at_punctuation(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(rng, n_words, vocab_size=2000):
    """Generate random text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def edited(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def assign_ids(texts, seed=0):
    """Assign each text a unique random ID, including negative and very large values."""
    ids = random.Random(seed).sample(range(-50, 3 * len(texts)), len(texts))
    return {
        doc_id + 2**60 * (doc_id % 11 == 0): text for doc_id, text in zip(ids, texts)
    }


def to_arrow_table(rows, id_column="doc_id"):
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    return pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def to_dataframe(spark, rows, id_column="doc_id"):
    """Create a multi-partition DataFrame from ``(id, text)`` pairs or a dict of ID to text."""
    return spark.createDataFrame(to_arrow_table(rows, id_column)).repartition(3)


def read_document_texts(folder):
    return dict(
        zip(
            *pq.read_table(folder / "documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
