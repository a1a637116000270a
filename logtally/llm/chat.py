"""Format conversations for training, with loss masks aligned by character offsets.

Each conversation is rendered in full and tokenized once. Assistant messages and tokens are both
sorted lists of character spans, so a binary search finds the tokens of each message.

A turn is rendered as `<s>[INST]role[/INST]text</s>`. Each control string is a single token, so no
token crosses a message boundary. Control strings inside roles and messages are escaped with a
backslash after their first character, and backslashes are doubled. This prevents a message from
injecting a turn and keeps the rendering reversible.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    struct,
    zeroifnull,
)
from tokenizers import Tokenizer

from logtally.llm.tokens import Encoder, load_tokenizer, read_vocabulary
from logtally.operators.spreading import Lookup
from logtally.session import materialize

BEGIN = "<s>"
END = "</s>"
ROLE = "[INST]"
ROLE_END = "[/INST]"

_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (BEGIN + ROLE, ROLE_END, END))), re.DOTALL
)
_CHARS_PER_BATCH = 2**21
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_TYPE = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)

Turns = Sequence[tuple[str, str]]


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    train_on_end: bool = False,
    max_turns: int = 1024,
) -> DataFrame:
    """Return one row per `conv_id` with its rendered `text`, token `ids` and `loss_mask`.

    `turns` must have the columns `conv_id`, `turn`, `role` and `text`; others are ignored. The mask
    covers `assistant` messages and, if `train_on_end` is set, their end-of-turn tokens.

    A conversation with more than `max_turns` rows is split at turn boundaries and distributed
    across tasks. Its output rows have `whole` set to false, and concatenating them in `part` order
    gives exactly the unsplit result. Individual messages are never split.

    A null role or text is treated as an empty string. Turns are sorted by turn number (nulls
    first), then by role and text. Duplicate rows are kept as separate turns. Rows with a null
    `conv_id` form a single conversation. Empty input produces an empty result.
    """
    keyed_turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_number = col("turn").cast("double")
    turn_stats = keyed_turns.groupBy("conversation").agg(
        count("*").alias("count"),
        F.min(turn_number).alias("first"),
        F.max(turn_number).alias("last"),
    )
    long_conversations = Lookup(
        materialize(turn_stats.filter(col("count") > max_turns)), ["conversation"]
    )
    relative_position = (turn_number - col("first")) / (col("last") - col("first") + 1)
    sorted_turns = (
        long_conversations.join(keyed_turns, spread=col("turn"), how="left")
        .select(
            "conversation.conv_id",
            zeroifnull(floor(relative_position * ceil(col("count") / max_turns))).alias(
                "section"
            ),
            col("count").isNull().alias("whole"),
            *("turn", "role", "text"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    template = ChatTemplate(read_vocabulary(tokenizer_file), train_on_end)
    schema = (
        "conv_id bigint, part bigint, whole boolean, text string, ids array<int>, "
        "loss_mask array<boolean>"
    )
    return sorted_turns.mapInArrow(
        partial(_format_batches, template, max_turns), schema
    )


def decode_conversations(
    formatted: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add the `turns` parsed from each `text`, and the `loss_text` decoded from the masked `ids`.

    With a byte-level vocabulary, both round-trip losslessly.
    """
    template = ChatTemplate(read_vocabulary(tokenizer_file))

    def decode_batch(texts: pa.Array, ids: pa.Array, masks: pa.Array) -> pa.Array:
        rows = [
            (
                template.parse(text.as_py()),
                template.decode(tokens.values.filter(mask.values)),
            )
            for text, tokens, mask in zip(texts, ids, masks)
        ]
        return pa.array(rows, _DECODED_TYPE)

    return_type = (
        "struct<turns: array<struct<role: string, text: string>>, loss_text: string>"
    )
    decoded = arrow_udf(decode_batch, return_type)("text", "ids", "loss_mask")
    return formatted.withColumn("restored", decoded).select(
        *formatted.columns, "restored.*"
    )


class ChatTemplate:
    """Renders, encodes and decodes conversations. The tokenizer is loaded lazily."""

    def __init__(self, vocabulary: str, train_on_end: bool = False) -> None:
        self._vocabulary = vocabulary
        self._untrained_tail = 0 if train_on_end else len(END)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer for the vocabulary, with the control strings added as special tokens."""
        tokenizer = load_tokenizer(self._vocabulary)
        tokenizer.add_special_tokens([BEGIN, END, ROLE, ROLE_END])
        # Disable the post-processor, which may trim whitespace from the token offsets.
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self.tokenizer)

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        special_patterns = (
            re.escape(token.content) for token in added_tokens if token.special
        )
        return re.compile("|".join([r"\\", *special_patterns]))

    def encode(
        self, conversations: Sequence[Turns]
    ) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Encode conversations of (role, text) pairs as rendered texts, token ids and loss masks."""
        rendered, loss_spans, char_offset = [], [], 0
        for turns in conversations:
            text, spans = self._render(turns, char_offset)
            rendered.append(text)
            loss_spans += spans
            char_offset += len(text)
        texts = pa.array(rendered, pa.string())
        ids, list_offsets, (token_starts, token_ends) = (
            self._encoder.encode_with_offsets(texts)
        )
        span_starts, span_ends = np.array(loss_spans, np.int64).reshape(-1, 2).T
        start_indices = np.searchsorted(token_ends, span_starts, "right")
        mask = np.zeros(len(ids), bool)
        for start, stop in zip(
            start_indices, np.searchsorted(token_starts, span_ends, "left")
        ):
            mask[start:stop] = True
        to_list_array = partial(pa.ListArray.from_arrays, list_offsets)
        return texts, to_list_array(ids.astype(np.int32)), to_list_array(mask)

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into (role, text) pairs."""
        return [
            (_unescape(role), _unescape(content))
            for role, content in _TURN_PATTERN.findall(text)
        ]

    def decode(self, ids: pa.Array) -> str:
        """Decode token ids into unescaped text."""
        return _unescape(
            self.tokenizer.decode(ids.to_numpy().tolist(), skip_special_tokens=False)
        )

    def _render(self, turns: Turns, offset: int) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and its loss spans, shifted by `offset` characters."""
        fragments, loss_spans, end = [], [], offset
        for role, text in turns:
            header = BEGIN + ROLE + self._escape(role) + ROLE_END
            body = self._escape(text) + END
            fragments += [header, body]
            end += len(header) + len(body)
            if role == "assistant":
                loss_spans.append((end - len(body), end - self._untrained_tail))
        return "".join(fragments), loss_spans

    def _escape(self, text: str) -> str:
        return self._needs_escape.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


class _Part(NamedTuple):
    conv_id: int | None
    part: int
    whole: bool
    turns: Turns


def _format_batches(
    template: ChatTemplate, max_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    parts = (
        _Part(
            conv_id,
            section * 2**32 + chunk_index,
            is_whole,
            [row[-2:] for row in chunk],
        )
        for (conv_id, section, is_whole), turns in groupby(
            rows, key=lambda row: row[:3]
        )
        for chunk_index, chunk in enumerate(batched(turns, max_turns))
    )
    for part_batch in _batch_by_size(parts):
        *metadata_columns, turns = map(list, zip(*part_batch))
        yield pa.record_batch(
            [*metadata_columns, *template.encode(turns)], schema=_FORMATTED_SCHEMA
        )


def _batch_by_size(parts: Iterator[_Part]) -> Iterator[list[_Part]]:
    """Group consecutive parts into batches of about `_CHARS_PER_BATCH` rendered characters."""
    batch = []
    batch_chars = 0
    turn_overhead = len(BEGIN + ROLE + ROLE_END + END)
    for part in parts:
        batch.append(part)
        batch_chars += sum(
            turn_overhead + len(role) + len(text) for role, text in part.turns
        )
        if batch_chars >= _CHARS_PER_BATCH:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch
