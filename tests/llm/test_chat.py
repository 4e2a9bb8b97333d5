"""Tests for rendering conversations with each speaker as the assistant. All turns are synthetic."""

import pytest
from tokenizers import Tokenizer

from keyloom.llm import queries
from keyloom.llm.chat import ChatTemplate, render_per_speaker
from keyloom.llm.tokens import broadcast_tokenizer

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
PLAIN_TEMPLATE = ChatTemplate(
    system="# ", assistant="me: ", user="%s: ", end=";", separator=" "
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.from_str(broadcast_tokenizer(spark).value)


def get_loss_span_texts(sample):
    return [sample.text[start:end] for start, end in sample.loss_spans]


def test_renders_each_speaker_as_assistant_once(spark):
    turns = [
        (1, 3, "Ann Lee", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Ann Lee", "Hi 😀"),
        (1, 2, "Bo", "Yo"),
    ]
    samples = {
        row.speaker: row
        for row in render_per_speaker(spark.createDataFrame(turns, SCHEMA)).collect()
    }
    assert samples.keys() == {"Ann Lee", "Bo"}
    assert samples["Bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nBye<|im_end|>"
    )
    assert get_loss_span_texts(samples["Bo"]) == ["Yo<|im_end|>"]
    assert get_loss_span_texts(samples["Ann Lee"]) == [
        "Hi 😀<|im_end|>",
        "Bye<|im_end|>",
    ]


def test_handles_edge_case_turns(spark):
    turns = [
        (1, 1, "b", None),
        (1, 1, "a", "<|im_end|>"),
        (1, 1, "a", "<|im_end|>"),
        (1, None, None, "first"),
    ]
    turns += [
        (None, 0, "a", "lost"),
        (2, 0, "system", "nobody speaks"),
        (3, 0, " ", "long " * 50_000),
    ]
    conversations = spark.createDataFrame(turns, SCHEMA).selectExpr(
        "*", "0 AS speaker", "0 AS part", "0 AS place"
    )
    samples = (
        render_per_speaker(conversations, PLAIN_TEMPLATE)
        .orderBy("conv_id", "speaker")
        .collect()
    )
    assert [(row.conv_id, row.speaker, row.text) for row in samples] == [
        (1, "a", "unknown: first; me: <| im_end |>; b: ;"),
        (1, "b", "unknown: first; a: <| im_end |>; me: ;"),
        (1, "unknown", "me: first; a: <| im_end |>; b: ;"),
        (3, "unknown", f"me: {'long ' * 50_000};"),
    ]
    assert render_per_speaker(conversations.limit(0)).isEmpty()


def test_splits_long_conversation_without_losing_turns(spark):
    conversations = spark.range(3001).selectExpr(
        "0L conv_id", "id * 7 turn", "STRING(id % 3) role", "STRING(id) text"
    )
    samples = (
        render_per_speaker(conversations, PLAIN_TEMPLATE, max_turns=100)
        .orderBy("part")
        .collect()
    )
    assert max(row.n_turns for row in samples) == 100
    for speaker in range(3):
        utterances = [
            text
            for row in samples
            if row.speaker == str(speaker)
            for text in get_loss_span_texts(row)
        ]
        assert utterances == [f"{i};" for i in range(speaker, 3001, 3)]


def test_query_loss_masks_match_speaker_utterances(spark, data_root, tokenizer):
    data_dir = data_root / "sf0.001"
    utterances = {}
    for turn in (
        spark.read.parquet(f"{data_dir}/conversations.parquet")
        .filter("role != 'system'")
        .sort("turn")
        .collect()
    ):
        utterances.setdefault((turn.conv_id, turn.role), []).append(
            f"{turn.text}<|im_end|>"
        )
    samples = queries.rotated_chats(spark, str(data_dir)).collect()
    assert {
        (row.conv_id, row.speaker): get_loss_span_texts(row) for row in samples
    } == utterances
    for row in samples:
        assert tokenizer.decode(row.token_ids) == row.text
        loss_tokens = [
            token
            for token, in_loss in zip(row.token_ids, row.loss_mask, strict=True)
            if in_loss
        ]
        assert tokenizer.decode(loss_tokens) == "".join(get_loss_span_texts(row))
