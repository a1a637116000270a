"""Removing the lines that many documents share, with built-in functions only.

Only hashes are shuffled: they are range-partitioned, sorted by document and position, and streamed
through a window that sees each key's first occurrence. What comes back for a document is a
run-length bitmap of the lines to keep, which is then applied to its text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    asc,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    first,
    flatten,
    lag,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logtally.llm.documents import (
    document_key,
    join_document_results,
    let,
    lower_ascii,
    text_or_empty,
)
from logtally.session import materialize

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# Two hashes make a key, since 64 bits would collide among a trillion lines.
_LINE_HASH_KEY = ["high", "low"]
# Keys are split by document if they are among the most frequent in a sample of the occurrences.
_SAMPLE_ONE_IN = 64
_FEWEST_SIGHTINGS = 8
_MOST_CROWDED_KEYS = 2**16


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep_once: bool = False,
) -> DataFrame:
    """For each `document` that loses a line, the runs (`start`, `length`) of the lines to `keep`.

    Texts are split at line feeds. A line's key is the line without ASCII white space at its ends
    and with A to Z in lower case. A key of at least `min_chars` code points that is found under at
    least `min_documents` ids stays only under the largest of them: everywhere in that document, or
    with `keep_once` at its first place there. The null id counts as one id, below all others.
    """
    occurrences = materialize(_get_line_occurrences(docs, min_chars))
    crowded = broadcast(materialize(_find_hot_keys(occurrences)))
    group = [*_LINE_HASH_KEY, "slice"]
    order = [desc("doc_id"), asc("line_no")]
    ranged = (
        occurrences.join(crowded, _LINE_HASH_KEY, "left")
        .withColumn(
            "slice", when(col("crowd").isNotNull(), xxhash64("doc_id", "version"))
        )
        .repartitionByRange(*group)
        .sortWithinPartitions(*group, *order)
    )
    whole = Window.partitionBy(*group)
    stream = whole.orderBy(*order)
    new_document = ~lag(struct("doc_id")).over(stream).eqNullSafe(struct("doc_id"))
    streamed = ranged.withColumns(
        {
            "owner": coalesce("owner", first("doc_id").over(stream)),
            "first_line": first("line_no").over(stream),
            "new_document": new_document.cast("int"),
        }
    ).withColumn("documents", coalesce("crowd", F.sum("new_document").over(whole)))
    stays = col("doc_id").eqNullSafe(col("owner"))
    if keep_once:
        stays &= col("line_no") == col("first_line")
    return (
        streamed.filter((col("documents") >= min_documents) & ~stays)
        .groupBy(struct("doc_id", "version").alias("document"), "n_lines")
        .agg(sort_array(collect_set("line_no")).alias("dropped"))
        .select(
            "document", _get_kept_runs(col("dropped"), col("n_lines")).alias("keep")
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every `row` of `docs` as a struct, with `n_lines`, `n_dropped` and the `kept_text`.

    A null or empty text is one empty line, and a text that loses all lines becomes empty. Repeated
    rows get repeated results, and an empty table gives an empty one.
    """

    def kept_of(lines: Column) -> Column:
        runs = transform(
            "keep", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return array_join(flatten(runs), "\n")

    text = coalesce("row.text", lit(""))
    changed = col("keep").isNotNull()
    n_lines = octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
    n_kept = aggregate("keep", lit(0), lambda total, run: total + run["length"])
    return join_document_results(docs, bitmaps, "left").select(
        "row",
        n_lines.cast("bigint").alias("n_lines"),
        when(changed, n_lines - n_kept).otherwise(0).cast("bigint").alias("n_dropped"),
        when(changed, let(F.split(text, "\n"), kept_of))
        .otherwise(text)
        .alias("kept_text"),
    )


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """All rows and columns of `docs`, with the `keep_bitmaps` applied; null texts stay null."""
    applied = apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_documents))
    text = when(col("row.text").isNotNull(), col("kept_text"))
    return applied.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _get_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """The place and the hashed key of every line that is long enough to be dropped."""
    split = docs.select(document_key(), F.split(text_or_empty(), "\n").alias("lines"))
    counted = split.select("document.*", size("lines").alias("n_lines"), "lines")
    place = ["doc_id", "version", "n_lines"]
    lines = counted.select(*place, posexplode_outer("lines").alias("line_no", "line"))
    trimmed = lines.withColumn("line", btrim("line", lit(_ASCII_WHITESPACE)))
    keys = trimmed.filter(length("line") >= min_chars).withColumn(
        "key", lower_ascii(col("line"))
    )
    hashes = xxhash64("key").alias("high"), xxhash64(lit(1), "key").alias("low")
    return keys.select(*place, "line_no", *hashes)


def _find_hot_keys(occurrences: DataFrame) -> DataFrame:
    """The keys too frequent for one task, with their exact `crowd` of ids and their `owner`.

    The sample only decides where a key's rows are sorted; it has no bearing on the result.
    """
    sample = occurrences.filter(
        pmod(xxhash64("doc_id", "line_no"), lit(_SAMPLE_ONE_IN)) == 0
    )
    frequent = (
        sample.groupBy(*_LINE_HASH_KEY)
        .count()
        .filter(col("count") >= _FEWEST_SIGHTINGS)
    )
    keys = frequent.orderBy(desc("count"), *_LINE_HASH_KEY).limit(_MOST_CROWDED_KEYS)
    holders = (
        occurrences.join(broadcast(keys), _LINE_HASH_KEY, "semi")
        .select(*_LINE_HASH_KEY, "doc_id")
        .distinct()
    )
    return holders.groupBy(*_LINE_HASH_KEY).agg(
        count("*").alias("crowd"), F.max("doc_id").alias("owner")
    )


def _get_kept_runs(dropped: Column, n_lines: Column) -> Column:
    """The non-empty runs of line numbers that the sorted `dropped` ones leave."""
    runs = zip_with(
        array_prepend(dropped, -1),
        array_append(dropped, n_lines),
        lambda before, after: struct(
            (before + 1).alias("start"), (after - before - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
