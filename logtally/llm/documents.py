"""Shared helpers for document operators. Everything here runs in the JVM, without Python UDFs."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    shiftright,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from logtally.operators.offset_sets import offset_mask
from logtally.operators.spreading import Lookup
from logtally.session import materialize

_BLOOM_FILTER_CELLS = 2**21


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def document_key() -> Column:
    """Build the non-null `document` struct key, which distinguishes texts that share a `doc_id`."""
    return struct("doc_id", xxhash64("text").alias("version")).alias("document")


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `results` on the `document` key, nesting each input row in the `row` struct.

    Nesting avoids column name collisions. The texts are not shuffled as long as `results` is small
    enough to broadcast.
    """
    keyed_docs = docs.select(struct("*").alias("row"), document_key())
    return Lookup(materialize(results), ["document"]).join(
        keyed_docs, spread=None, how=how
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on the `document` key."""
    return join_document_results(
        docs, excluded.select("document").distinct(), "anti"
    ).select("row.*")


def slice_window(tokens_col: str) -> Column:
    """Slice up to `width` elements from the array column `tokens_col`, starting at `position`."""
    return F.slice(tokens_col, col("position") + 1, col("width"))


def rolling_windows(df: DataFrame, tokens_col: str, widths: Column) -> DataFrame:
    """Emit a row with a `window_hash` for each `width` in `widths` and `position` in `tokens_col`.

    The position is null if there are no tokens. Project the result before shuffling or writing it:
    the exploded rows share the token array only within a single stage.
    """
    with_width = df.withColumn("width", explode(widths))
    with_position = with_width.select(
        "*", posexplode_outer(tokens_col).alias("position", "token")
    ).drop("token")
    return with_position.withColumn("window_hash", xxhash64(slice_window(tokens_col)))


def pattern_windows(patterns: DataFrame, tokens_col: str, width: int) -> DataFrame:
    """Return the full-width `rolling_windows` of each pattern; a shorter pattern is one window."""
    widths = array(least(lit(width), size(tokens_col)))
    windows = rolling_windows(patterns, tokens_col, widths)
    return windows.filter(col("position") + col("width") <= size(tokens_col))


def bloom_prefilter(
    probe_df: DataFrame,
    build_df: DataFrame,
    key_hash: Column,
    exempt: Column | bool = False,
) -> DataFrame:
    """Keep the rows of `probe_df` that are `exempt` or whose 64-bit `key_hash` may be in `build_df`.

    The Bloom filter is stored as a table of at most two million 64-bit cells, so it can always be
    broadcast. With ten million values, the false positive rate is about 1%.
    """
    mask1, mask2, mask3 = (
        offset_mask(shiftright(key_hash, shift)) for shift in (32, 40, 48)
    )
    cell_index = key_hash.bitwiseAND(_BLOOM_FILTER_CELLS - 1)
    bitmask = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
    bloom_filter = build_df.groupBy(cell_index.alias("cell")).agg(
        bit_or(bitmask).alias("known")
    )
    joined = probe_df.withColumn("cell", cell_index).join(
        broadcast(bloom_filter), "cell", "left"
    )
    return joined.filter((col("known").bitwiseAND(bitmask) == bitmask) | exempt).select(
        *probe_df.columns
    )
