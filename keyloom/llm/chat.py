"""Build training samples from multi-party conversations, one from each participant's point of view."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    format_string,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from keyloom.llm import arrays
from keyloom.llm.staging import with_row_number, workspace
from keyloom.llm.tokens import Encoder, broadcast_tokenizer

SYSTEM = "system"
UNKNOWN = "unknown"

_SAMPLE_SCHEMA = """conv_id LONG, part LONG, speaker STRING, n_turns LONG, text STRING,
    loss_spans ARRAY<STRUCT<start: LONG, end: LONG>>, token_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"""


@dataclass(frozen=True)
class ChatTemplate:
    """The role headers, end-of-turn marker and turn separator. ``%s`` is a placeholder for the user's name."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def render_per_speaker(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
    tokenizer: str | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with that ``speaker`` as the assistant and others as named users.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every
    role except ``system`` is a participant. A conversation longer than ``max_turns`` is split into
    consecutive parts, each rendered for its own speakers, so it is neither truncated nor loaded in
    full by a single task.

    Rows with a null ``conv_id`` and duplicate rows are dropped. A null or blank role becomes
    ``unknown``, null text becomes empty, and null turns sort first. Ties are broken by role and then
    by the SHA-256 of the text. Strings like ``<|marker|>`` in a text or role are escaped with inner
    spaces so they cannot be mistaken for the template's special tokens. Empty input produces no rows.

    Returns ``conv_id``, a zero-based ``part``, ``speaker``, ``n_turns``, ``text`` and ``token_ids``.
    The loss covers the speaker's own text and end markers: ``loss_spans`` in code points with
    exclusive ends, and ``loss_mask`` per token. No token crosses a span boundary.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    with workspace() as stage:
        turns = with_row_number(
            stage(_prepare_turns(conversations)),
            "conv_id",
            ["turn", "role", "digest"],
            "place",
        )
    sorted_turns = sort_array(
        collect_list(
            struct("place", "role", _escape_special_tokens(col("text")).alias("text"))
        )
    )
    parts = turns.groupBy("conv_id", expr(f"place DIV {max_turns} AS part")).agg(
        sorted_turns.alias("turns")
    )
    per_speaker = parts.select(
        "*",
        explode(array_remove(array_distinct("turns.role"), SYSTEM)).alias("speaker"),
    )
    segments = flatten(
        transform(
            "turns", lambda turn, index: _render_turn_segments(turn, index, template)
        )
    ).alias("segments")
    rendered = per_speaker.select(
        "conv_id",
        "part",
        "speaker",
        size("turns").cast("long").alias("n_turns"),
        segments,
    )
    tokenize = partial(
        _tokenize_with_loss_masks,
        broadcast_tokenizer(conversations.sparkSession, tokenizer),
    )
    return rendered.withColumn(
        "text", array_join("segments", "").cast("binary")
    ).mapInArrow(tokenize, _SAMPLE_SCHEMA)


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    role, text = (
        make_valid_utf8(col(name).cast("string")) for name in ("role", "text")
    )
    turns = conversations.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        when(role.rlike(r"\S"), role).otherwise(UNKNOWN).alias("role"),
        coalesce(text, lit("")).alias("text"),
    )
    return (
        turns.filter("conv_id IS NOT NULL")
        .distinct()
        .withColumn("digest", sha2("text", 256))
    )


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\|(\w+)\|>", "<| $1 |>")


def _render_turn_segments(
    turn: Column, index: Column, template: ChatTemplate
) -> Column:
    """Render a turn as two strings: context excluded from the loss, and a training target that may be empty."""
    is_speaker = turn["role"] == col("speaker")
    user_header = format_string(
        template.user, _escape_special_tokens(regexp_replace(turn["role"], r"\s+", "_"))
    )
    header = (
        when(is_speaker, template.assistant)
        .when(turn["role"] == SYSTEM, template.system)
        .otherwise(user_header)
    )
    prefix = concat(when(index > 0, template.separator).otherwise(""), header)
    body = concat(turn["text"], lit(template.end))
    return when(is_speaker, array(prefix, body)).otherwise(
        array(concat(prefix, body), lit(""))
    )


def _tokenize_with_loss_masks(
    tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in arrays.chunks(batches, 1 << 22):
        encoder = encoder or Encoder(tokenizer.value)
        segments = batch["segments"].flatten()
        row_offsets = arrays.sizes_to_bounds(
            batch["segments"].value_lengths().to_numpy()
        )
        char_offsets = arrays.sizes_to_bounds(pc.utf8_length(segments).to_numpy())
        is_target = (np.arange(len(segments)) % 2 == 1) & (np.diff(char_offsets) > 0)
        text_starts = char_offsets[row_offsets[arrays.bounds_to_group_ids(row_offsets)]]
        spans = pa.StructArray.from_arrays(
            [char_offsets[:-1] - text_starts, char_offsets[1:] - text_starts],
            ["start", "end"],
        )
        token_ids, token_offsets = encoder.encode(segments.cast(pa.binary()))
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("conv_id", "part", "speaker", "n_turns")
                },
                "text": batch["text"].cast(pa.string()),
                "loss_spans": arrays.lists(
                    spans.filter(is_target),
                    np.searchsorted(np.flatnonzero(is_target), row_offsets),
                ),
                "token_ids": arrays.lists(token_ids, token_offsets[row_offsets]),
                "loss_mask": arrays.lists(
                    np.repeat(is_target, np.diff(token_offsets)),
                    token_offsets[row_offsets],
                ),
            }
        )
