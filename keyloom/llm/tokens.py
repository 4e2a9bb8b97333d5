"""Tokenization of Arrow batches, with a cache so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from keyloom.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 1 << 24
_WORD_IDS = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_TEXT = 256
# Tokenizer output uses about 100 bytes per token, so encode only a few texts per call.
_TEXTS_PER_CALL = 16
# Words with a split point on both sides can be concatenated without changing their token ids.
_SELF_CONTAINED = re.compile(rb"[ \n].*(?:[!-~]|[\xc3-\xdf].)", re.DOTALL)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """Encodes texts as token ids without adding special tokens.

    A plain byte-level BPE never merges across the start of whitespace, or between a letter and a following
    full stop or comma. For these tokenizers, texts are split at those points and token ids are cached per
    word. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._remembered = _WORD_IDS.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the concatenated token ids and each text's bounds within them."""
        if not self._by_word:
            return self._ask(texts.cast(pa.binary()).to_pylist())
        data, bounds = arrays.flatten_bytes(texts)
        split_points = _find_split_points(data, bounds)
        words = arrays.pack_binary(data, split_points).dictionary_encode()
        ids, word_bounds = arrays.flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.int32),
            word_bounds[np.searchsorted(split_points, bounds)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, tokenizing only cache misses."""
        cache_hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        new_entries = self._learn(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        retained_entries = (
            cache_hits
            if self._remembered.nbytes > _REMEMBERED_BYTES
            else self._remembered
        )
        self._remembered = pa.concat_tables(
            [retained_entries, new_entries]
        ).combine_chunks()
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"]
            .combine_chunks()
            .cast(pa.large_binary())
            .take(pc.index_in(words, lookup["word"]))
        )

    def _learn(self, words: pa.Array) -> pa.Table:
        batchable, unbatchable = [], []
        for word in words.to_numpy(zero_copy_only=False):
            (batchable if _SELF_CONTAINED.fullmatch(word) else unbatchable).append(word)
        texts = [
            b"".join(batchable[i : i + _WORDS_PER_TEXT])
            for i in range(0, len(batchable), _WORDS_PER_TEXT)
        ]
        new_words, (ids, _) = batchable + unbatchable, self._ask(texts + unbatchable)
        bounds = np.searchsorted(
            arrays.sizes_to_bounds(self._token_bytes[ids]),
            arrays.sizes_to_bounds(list(map(len, new_words))),
        )
        return pa.table(
            [pa.array(new_words, pa.binary()), arrays.pack_binary(ids, bounds)],
            schema=_WORD_IDS,
        )

    def _ask(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Spark allocates one core per task, so the tokenizer must not start a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, bounds = array("i"), [0]
        for i in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [text.decode() for text in texts[i : i + _TEXTS_PER_CALL]]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                bounds.append(len(ids))
        return np.array(ids, np.int32), np.array(bounds, np.int64)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(name)
            for name in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"], re.ASCII)
            and not any(token[name] for name in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def _find_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets within each text that no token can span."""
    prev_byte, next_byte = data[:-1], data[1:]
    # Visible ASCII characters and two-byte characters from U+00C0 onwards are never whitespace.
    is_visible = (prev_byte > ord(" ")) & (prev_byte <= ord("~"))
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible & ((next_byte == ord(" ")) | (next_byte == ord("\n")))
    is_split[1:-1] |= is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    is_split[bounds] = True
    return np.flatnonzero(is_split)
