"""All addresses, numbers and identifiers in this module are synthetic."""

import hashlib
import random
import re

from logtally.llm.personal_data import SEED_KINDS, find_personal_data, redact
from logtally.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_seeds(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def collect_pii_values(spark, texts, **options):
    pii_df = find_personal_data(documents(spark, enumerate(texts)), **options)
    return {
        text[span.start : span.end]: span.kind
        for text, spans in collect_sorted(pii_df, "row.text", "spans")
        for span in spans
    }


def test_sample_matches_reference_regexes(spark, medium_dir, assert_native):
    expected = []
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        seeds = reference_seeds(text)
        serialized = ",".join(":".join(map(str, seed)) for seed in seeds)
        counts = [sum(seed[0] == kind for seed in seeds) for kind in SEED_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result = personal_data_spans(spark, medium_dir)
    # Identifiers in the sample are surrounded by random words, so there is no context pattern to learn.
    assert collect_sorted(result) == sort_rows(expected)
    assert_native(result)


def test_fuzzed_text_matches_reference_regexes(any_spark):
    fragments = "a@b.c|_d@e.f|@|.|-|+| |\n|é|😀|1|255|256|007|1.2|.3.4|+49 (30)|4111 1111|1111-1111"
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(fragments.split("|"), k=60))) for n in range(400)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (None, "x@y.z"),
        (1, "4111 1111 1111 1111 at 0000000000010.0.0.1"),
    ]
    actual = collect_sorted(
        find_personal_data(documents(any_spark, rows)), "row.doc_id", "spans"
    )
    seeds = [
        (n, [span[:3] for span in spans if span.kind in SEED_KINDS])
        for n, spans in actual
    ]
    assert sort_rows(seeds) == sort_rows((n, reference_seeds(text)) for n, text in rows)
    assert {span[0] for _, spans in seeds for span in spans} == set(SEED_KINDS)


def test_bootstrapping_propagates_from_seeds_through_patterns_each_round(spark):
    handles = [f"@user_{letter}" for letter in "abcdef"]
    texts = [f"Please contact name{n}@example.org" for n in range(30)]
    texts += [
        f"{cue} {handle}"
        for handle in handles
        for cue in ("Please contact", "Signed by")
    ]
    texts += ["Signed by K-90210"]
    texts += [f"Shipped on 2024-01-{day}" for day in range(10, 20)] + [
        "Shipped on 10.0.0.1"
    ] * 50
    first_round = collect_pii_values(spark, texts, rounds=1)
    final_round = collect_pii_values(spark, texts)
    assert {
        value for value, kind in first_round.items() if kind == "identifier"
    } == set(handles)
    assert final_round == first_round | {"K-90210": "identifier"}


def test_learns_frequently_repeated_cue_but_not_common_word(any_spark):
    texts = [
        f"of {generate_text(n, 1)} " * 200 + f"of name{n}@example.org"
        for n in range(30)
    ]
    texts += [f"Login: name{n}@example.org" for n in range(30)] + [
        "Login: a@example.org"
    ] * 4000
    pii_values = collect_pii_values(
        any_spark, [*texts, "a total of 1234567", "Login: jo_1234"]
    )
    assert [value for value, kind in pii_values.items() if kind == "identifier"] == [
        "jo_1234"
    ]


def test_duplicate_lines_neither_suppress_cue_nor_promote_common_word(any_spark):
    texts = [f"Login: name{n}@example.org" for n in range(30)]
    texts += [
        f"{generate_text(n, 5)}\nYou need a login to read on" for n in range(4000)
    ]
    texts += [
        f"of {generate_text(n, 1)} " * 200 + f"of name{n}@example.org"
        for n in range(30)
    ]
    texts += [f"{generate_text(n, 5)}\nin care of a@example.org" for n in range(4000)]
    pii_values = collect_pii_values(
        any_spark, [*texts, "a total of 1234567", "Login: jo_1234"]
    )
    assert [value for value, kind in pii_values.items() if kind == "identifier"] == [
        "jo_1234"
    ]


def test_very_long_words_and_numbers(spark):
    address = "x@y" + ".z" * 50_000
    texts = ["a" * 300_000 + " @", "7" * 300_000 + ".", "1 " * 100_000, address]
    assert collect_pii_values(spark, texts) == {address: "email"}


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark):
    docs = documents(
        spark, [(1, "é😀 root@10.0.0.1, or +1 555 010 9999!"), (2, None), (3, "clean")]
    )
    redacted_df = redact(find_personal_data(docs))
    assert redacted_df.dtypes == docs.dtypes
    expected = [(1, "é😀 <email>, or <phone>!"), (2, None), (3, "clean")]
    assert collect_sorted(redacted_df, "doc_id", "text") == expected


def test_empty_table(spark):
    assert collect_sorted(find_personal_data(documents(spark, []))) == []
