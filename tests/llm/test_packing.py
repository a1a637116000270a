import bisect
import os
import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logtally.llm.packing import assemble_sequences, pack
from logtally.llm.queries import packed_pieces
from logtally.llm.tokens import Encoder, read_vocabulary, tokenize_into_chunks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

FRAGMENTS = [
    *" \n\t\u00a0\u0085\u2003\u3000\x1c'sañ語😀1.,",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, Encoder(tokenizer)


def reference_chunks(tokenizer, rows, max_tokens):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -max_tokens))):
            start = max(end - max_tokens, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def collect_sequence_lengths(packed_df, capacity):
    """Return each sequence's chunk lengths, asserting the chunks are contiguous and within capacity."""
    sequences = []
    placements = collect_sorted(packed_df, "sequence_id", "offset", "length")
    for sequence_id, rows in groupby(placements, key=lambda row: row[0]):
        _, offsets, lengths = zip(*rows)
        assert sequence_id == len(sequences)
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
        sequences.append(lengths)
    return sequences


def pack_and_collect_lengths(spark, lengths, capacity):
    chunks_df = make_df(
        spark, "length bigint, offset string", [(n, "old") for n in lengths]
    )
    packed_df = pack(with_conflicting_columns(chunks_df.repartition(3)), capacity)
    sequences = collect_sequence_lengths(packed_df, capacity)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    return sequences


@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_sample_matches_reference_chunks_and_packs_close_to_best_fit(
    spark, medium_dir, tokenizer
):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_chunks(tokenizer, rows, 2048)
    ]
    packed_df = packed_pieces(spark, medium_dir)
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    best_fit_count = sequential_best_fit([chunk[3] for chunk in expected], 2048)
    assert len(collect_sequence_lengths(packed_df, 2048)) <= 1.01 * best_fit_count


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    rows = [
        (1, generate_text(1, 20_000)),
        (2, " a" * 15),
        (3, " a" * 16),
        (4, " a" * 31),
        *EDGE_CASE_ROWS,
    ]
    expected = sort_rows(reference_chunks(tokenizer, rows, 16))
    chunks_df = tokenize_into_chunks(documents(spark, rows), max_tokens=16)
    assert collect_sorted(chunks_df) == expected
    unpacked = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in assemble_sequences(
            pack(chunks_df, 16)
        ).collect()
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 16])
    ]
    assert sort_rows(unpacked) == sort_rows((chunk[0], chunk[4]) for chunk in expected)


def test_assigns_each_chunk_to_best_fit_sequence(spark):
    sequences = pack_and_collect_lengths(spark, [70, 60, 55, 51, 40, 29, 29], 100)
    assert sorted(sequences) == [(51,), (55, 29), (60, 40), (70, 29)]


def test_skewed_lengths_across_many_range_partitions(strained_spark):
    session = strained_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(4000)] + [17] * 2000
    assert len(
        pack_and_collect_lengths(session, lengths, 100)
    ) <= 1.02 * sequential_best_fit(lengths, 100)


def test_single_token_chunks_pack_into_fewest_sequences(strained_spark):
    assert len(pack_and_collect_lengths(strained_spark, [1] * 5000, 2048)) == 3


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_and_collect_lengths(spark, [5, length], 100)


def test_empty_table(spark):
    assert collect_sorted(pack(tokenize_into_chunks(documents(spark, [])))) == []
