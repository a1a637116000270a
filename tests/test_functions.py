"""Tests for the column expressions. The malformed text and bytes are synthetic."""

from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from logtally.functions import clock, offsets, text
from tests.support import make_df


def evaluate(spark, column_fn, values, dtype="string"):
    df = make_df(spark, f"place int, value {dtype}", enumerate(values))
    results = dict(df.select("place", column_fn(col("value"))).collect())
    return {value: results[index] for index, value in enumerate(values)}


def test_split_words_splits_on_single_spaces(spark):
    expected = {
        None: [],
        "": [""],
        " ": [],
        "   ": [],
        "a  ": ["a"],
        " a": ["", "a"],
        "  a  b  ": ["", "", "a", "", "b"],
        "a\tb\nc\xa0d E,": ["a\tb\nc\xa0d", "E,"],
        "a \t": ["a", "\t"],
    }
    assert evaluate(spark, text.split_words, expected) == expected


def test_non_empty_words_ignores_extra_spaces(spark):
    expected = {None: [], "": [], "  ": [], " a  b\tc ": ["a", "b\tc"]}
    assert evaluate(spark, text.non_empty_words, expected) == expected


def test_letter_runs_keeps_only_letters_marks_and_decimal_digits(spark):
    accent = "\N{COMBINING ACUTE ACCENT}"
    expected = {
        None: [],
        "--": [],
        f"it's e{accent}_4\xb2": ["it", "s", f"e{accent}", "4"],
    }
    assert evaluate(spark, text.letter_runs, expected) == expected


def test_split_lines_splits_only_on_lf_crlf_and_cr(spark):
    expected = {
        None: [],
        "": [],
        "\n": [""],
        "a\r\nb\rc\nd": ["a", "b", "c", "d"],
        "a\n\r": ["a", ""],
        "a\x0b\x0c\x85b\r\n": ["a\x0b\x0c\x85b"],
    }
    assert evaluate(spark, text.split_lines, expected) == expected


def test_words_of_lines_handles_very_long_line(spark):
    line = "word " * 200_000
    assert evaluate(spark, text.words_of_lines, [line]) == {line: ["word"] * 200_000}


def test_strips_only_one_leading_byte_order_mark(spark):
    bom = text.BYTE_ORDER_MARK
    expected = {None: None, bom: "", f"{bom}{bom}a": f"{bom}a", f"a{bom}": f"a{bom}"}
    assert evaluate(spark, text.without_byte_order_mark, expected) == expected


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    edge_bytes = b"\x41\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf4\xf5"
    values = [
        bytes(seq) for length in range(5) for seq in product(edge_bytes, repeat=length)
    ]
    decoded = {value: value.decode(errors="replace") for value in values}
    is_valid = {value: decoded[value].encode() == value for value in values}
    assert evaluate(spark, text.decode_utf8, values, "binary") == decoded
    assert evaluate(spark, text.is_utf8, values, "binary") == is_valid


def test_record_problem_reports_first_validation_error(spark):
    expected = {
        " t ,007,00": None,
        None: "fields",
        "t,0": "fields",
        "t,0,1,": "fields",
        ",x,x": "topic",
        "a/b,0,1": "topic",
        "t,-1,x": "partition",
        "t,1234567890,1": "partition",
        "t,0,1\n": "offset",
        "t,0,\N{ARABIC-INDIC DIGIT ONE}": "offset",
        f"t,0,{10**18}": "offset",
    }
    assert evaluate(spark, offsets.record_problem, expected) == expected


def test_parse_partition_name_accepts_only_canonical_form(spark):
    expected = {
        "0": 0,
        "12": 12,
        "00": None,
        "01": None,
        "-1": None,
        "1 ": None,
        "lock": None,
    }
    assert evaluate(spark, offsets.parse_partition_name, expected) == expected


@pytest.mark.parametrize("seconds", [1, 7, 60])
def test_intervals_are_epoch_aligned_in_any_time_zone(strained_spark, seconds):
    epoch = datetime(1970, 1, 1)
    duration = timedelta(seconds=seconds)
    # The last timestamp falls in a DST gap, so it does not exist in the session time zone.
    timestamps = [
        epoch,
        epoch - timedelta(microseconds=1),
        datetime(2025, 10, 5, 2, 15, 59, 999_999),
    ]
    expected = {ts: epoch + (ts - epoch) // duration * duration for ts in timestamps}

    def floor_by_interval_no(ts):
        return clock.interval_start(clock.interval_no(ts, seconds), seconds)

    def floor_by_window(ts):
        return clock.batch_start(ts, seconds)

    assert (
        evaluate(strained_spark, floor_by_interval_no, timestamps, "timestamp_ntz")
        == expected
    )
    assert (
        evaluate(strained_spark, floor_by_window, timestamps, "timestamp_ntz")
        == expected
    )
