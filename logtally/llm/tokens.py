"""Turning documents into pieces of token ids with a vocabulary of the `tokenizers` library."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from logtally.llm.arrays import (
    texts_from_buffers,
    limit_arrow_batch_size,
    sizes_to_offsets,
    texts_to_buffers,
    iter_text_slices,
    expand_runs,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BLANKS, _STOPS = " \n", ".,"
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 2**17


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file, by default `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.

    The content is sent along with the tasks, so executors don't need the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR to its folder.")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


def load_tokenizer(vocabulary: str) -> Tokenizer:
    """A tokenizer for a task: it keeps to one core, and neither cuts nor pads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize_into_chunks(
    docs: DataFrame,
    max_tokens: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """The ids of each whole text followed by `end_id`, in pieces of at most `max_tokens`.

    Only a longer document is cut, and only its first piece may be short. A row has the `doc_id`,
    the `piece` from 0, the number of the document's ids before its `start`, its `length`, and its
    `ids` as little-endian unsigned 32-bit numbers. A null or empty text is `end_id` alone. Every
    row is a document, also a repeated one or one without an id. An empty table has no pieces.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    cut = partial(
        _tokenize_batches, read_vocabulary(tokenizer_file), max_tokens, end_id
    )
    return texts.mapInArrow(cut, schema)


class Encoder:
    """Encodes many texts at once, giving the ids that the tokenizer gives for each alone.

    A byte-level tokenizer never merges across the end of a word. For such a one the texts are cut
    into words, and each distinct word is encoded only once. The words that come first, among which
    are all frequent ones, are remembered for later calls.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        splitter = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self._by_words = (
            tokenizer.normalizer is None
            and isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(token.content.isascii() for token in added)
            and all(set(token.content).isdisjoint(_BLANKS + _STOPS) for token in added)
            and not any(token.lstrip or token.rstrip for token in added)
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds between the texts."""
        data, bounds = texts_to_buffers(texts)
        if not self._by_words:
            return self._encode_each(texts_from_buffers(data, bounds))
        cuts = _find_word_boundaries(data)
        cuts[bounds] = True
        word_bounds = np.flatnonzero(cuts)
        ids = self._look_up(texts_from_buffers(data, word_bounds))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    def encode_with_offsets(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """`encode`, and two rows with each token's start and end in code points of all texts."""
        if self._by_words:
            ids, bounds = self.encode(texts)
            begun = sizes_to_offsets(texts_to_buffers(texts)[0] & 0xC0 != 0x80)
            edges = sizes_to_offsets(self._token_bytes[ids])
            return ids, bounds, np.stack([begun[edges[:-1] + 1] - 1, begun[edges[1:]]])
        ids, offsets, start = [], [], 0
        for text in texts.fill_null("").to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, _TOKEN_ID_DTYPE))
            offsets.append(np.array(encoding.offsets, np.int64).reshape(-1, 2) + start)
            start += len(text)
        return (
            np.concatenate(ids),
            sizes_to_offsets(list(map(len, ids))),
            np.concatenate(offsets).T,
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """The ids of each word; those that are not remembered are encoded once each."""
        known = len(self._words)
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(coded.dictionary[known:])]
        )
        self._words, self._word_ids = (
            coded.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(coded.indices[known:])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Words go to the tokenizer joined where that is safe; their bytes tell their ids apart."""
        data, bounds = texts_to_buffers(words)
        apart = ~_find_word_boundaries(data)[bounds]
        apart[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(texts_from_buffers(data, bounds[apart]))
        id_bounds = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
        return pa.LargeListArray.from_arrays(id_bounds, ids)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes = []

        def ids_of(text: str) -> list[int]:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
            sizes.append(len(ids))
            return ids

        ids = np.fromiter(
            chain.from_iterable(map(ids_of, texts.to_pylist())), _TOKEN_ID_DTYPE
        )
        return ids, sizes_to_offsets(np.array(sizes))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """For each place in UTF-8 bytes and their end: is it sure to lie between two tokens?

    So is a space or line feed after a visible character, and a full stop or comma after a small
    letter. Only printable ASCII and U+00C0 to U+07FF are taken as visible; fewer cuts are safe.
    """
    before, after = data[:-1], data[1:]
    visible = (before > 0x20) & (before < 0x7F)
    visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    letter = (before >= ord("a")) & (before <= ord("z"))
    blank, stop = (
        (after == ord(one)) | (after == ord(other)) for one, other in (_BLANKS, _STOPS)
    )
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = visible & blank | letter & stop
    return starts


def _tokenize_batches(
    vocabulary: str, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(load_tokenizer(vocabulary))
        for rows in iter_text_slices(batch["text"]):
            ids, bounds = encoder.encode(batch["text"][rows])
            ids = np.insert(ids, bounds[1:], end_id)
            sizes = np.diff(bounds) + 1
            document, piece = expand_runs(-(-sizes // max_tokens))
            end = (sizes[document] - 1) % max_tokens + 1 + piece * max_tokens
            start = np.maximum(end - max_tokens, 0)
            byte_bounds = (
                _TOKEN_ID_DTYPE.itemsize * sizes_to_offsets(end - start)
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_bounds), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(document),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": pa.Array.from_buffers(pa.binary(), len(piece), buffers),
                }
            )
