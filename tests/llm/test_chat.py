"""Tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import os
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm.chat import END, ChatTemplate, format_conversations
from logtally.llm.queries import conversation_digests, read_corpus_table
from logtally.llm.tokens import Encoder, read_vocabulary
from tests.llm.support import (
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    *"\\<[/s> \n😀é",
    "INST]",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS))


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(read_vocabulary())


@pytest.fixture(scope="module")
def encoder(template):
    return Encoder(template.tokenizer)


def make_turns_df(spark, rows):
    turns = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return with_conflicting_columns(turns.repartition(3))


def reference_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, _, *turn in sort_rows(
        (*row[:2], row[2] or "", row[3] or "") for row in rows
    ):
        conversations[conv_id].append(turn)
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256_hex(transcript), len(
            assistant_text
        ), sha256_hex(assistant_text)


@settings(deadline=None, max_examples=300, database=None)
@given(conversations=st.lists(TURNS, min_size=1, max_size=3))
def test_arbitrary_conversations_round_trip(template, conversations):
    for turns, text, ids, mask in zip(
        conversations, *template.encode(conversations), strict=True
    ):
        assert template.parse(text.as_py()) == turns
        assert ids.as_py() == template.tokenizer.encode(text.as_py()).ids
        assert ids.as_py().count(template.tokenizer.token_to_id(END)) == len(turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert template.decode(ids.values.filter(mask.values)) == assistant_text


@settings(deadline=None, max_examples=300, database=None)
@given(text=TEXTS)
def test_offsets_match_tokenizer(template, encoder, text):
    *_, offsets = encoder.encode_with_offsets(pa.array([text]))
    assert list(zip(*offsets)) == template.tokenizer.encode(text).offsets


def test_train_on_end_includes_end_token_in_loss_mask():
    template = ChatTemplate(read_vocabulary(), train_on_end=True)
    (text,), ids, mask = template.encode([[("user", "a</s>"), ("assistant", " yes ")]])
    assert (
        text.as_py()
        == r"<s>[INST]user[/INST]a<\/s></s><s>[INST]assistant[/INST] yes </s>"
    )
    assert template.decode(ids.values.filter(mask.values)) == " yes </s>"


def test_loss_mask_aligns_with_normalizing_tokenizer():
    template = ChatTemplate(
        read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    )
    _, ids, mask = template.encode(
        [[("user", "A  b")], [("assistant", "Three"), ("user", "4")]]
    )
    assert (
        ids.values.filter(mask.values).to_pylist()
        == template.tokenizer.encode("three").ids
    )


def test_sample_conversations_round_trip(spark, medium_dir):
    rows = read_sample_rows(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    digests = conversation_digests(
        read_corpus_table(spark, medium_dir, "conversations")
    )
    assert collect_sorted(digests.drop("formatted_chars")) == list(
        reference_digests(rows)
    )


def test_edge_case_rows_and_long_conversations_round_trip(any_spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, None, "who"),
        (1, None, "assistant", ""),
        (2, 0, "", ""),
    ]
    rows += [(3, 0, "assistant", "twice")] * 2 + [
        (3, 0, "assistant", "tied"),
        (None,) * 4,
    ]
    rows += [
        (4, 0, "assistant", generate_text(1, 30_000)),
        (None, 7, "assistant", "no id"),
    ]
    rows += [(5, turn * 2**50, "assistant", str(turn)) for turn in range(-1500, 1500)]
    rows += [(6, None, "assistant", str(n)) for n in range(2500)] + [
        (5, None, "user", "first")
    ]
    digests = conversation_digests(make_turns_df(any_spark, rows))
    assert collect_sorted(digests.drop("formatted_chars")) == list(
        reference_digests(rows)
    )


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns = make_turns_df(
        spark,
        [(1, n, ["user", "assistant"][n % 2], generate_text(n, 5)) for n in range(50)],
    )
    (unsplit,) = format_conversations(turns).collect()
    parts = format_conversations(turns, max_turns=8).orderBy("part").collect()
    assert unsplit.whole and len(parts) >= 7 and not any(part.whole for part in parts)
    for column in ("text", "ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(conversation_digests(make_turns_df(spark, []))) == []
