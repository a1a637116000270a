"""Tokenizers that split a string column into an array of lines or words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    flatten,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    rtrim,
    split,
    substr,
    transform,
    when,
)

Splitter = Callable[[Column], Column]

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def _empty_string_array() -> Column:
    return array().cast("array<string>")


def split_words(text: Column) -> Column:
    """Split on every space, dropping only trailing empty tokens.

    Leading and consecutive spaces produce empty tokens. An empty string produces one empty token,
    and null or all-space input produces none. Case, punctuation, tabs and newlines are preserved.
    """
    trimmed = rtrim(text)
    return when((trimmed != "") | (text == ""), split(trimmed, " ")).otherwise(
        _empty_string_array()
    )


def non_empty_words(text: Column) -> Column:
    """Split on spaces and drop all empty tokens, so extra spaces don't affect the result."""
    return coalesce(array_remove(split(text, " "), ""), _empty_string_array())


def letter_runs(text: Column) -> Column:
    """Extract maximal runs of Unicode letters, marks and decimal digits as tokens."""
    return coalesce(
        regexp_extract_all(text, lit(_ALPHANUMERIC_PATTERN), 0), _empty_string_array()
    )


def split_lines(text: Column) -> Column:
    """Split on LF, CRLF or CR. A trailing newline adds no line; empty or null input has none."""
    return coalesce(
        regexp_extract_all(text, lit(_LINE_PATTERN), 1), _empty_string_array()
    )


def words_of_lines(text: Column) -> Column:
    """Split each line into words and flatten the result, so newlines also act as delimiters."""
    return flatten(transform(split_lines(text), split_words))


def without_byte_order_mark(text: Column) -> Column:
    """Strip one leading byte order mark (U+FEFF), as text file readers do."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def is_utf8(raw: Column) -> Column:
    """Return whether the bytes are valid UTF-8. Null is treated as valid."""
    return raw.isNull() | is_valid_utf8(raw.cast("string"))
