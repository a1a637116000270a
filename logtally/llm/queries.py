"""Predefined reports that apply each operator to the full tables in a data directory.

They return digests instead of texts and token ids, so that two runs can be compared cheaply.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from logtally.llm import chat, language, licenses, line_dedup, neighbours, personal_data
from logtally.llm.decontamination import find_contamination
from logtally.llm.packing import pack
from logtally.llm.quality import score_quality
from logtally.llm.simhash import find_near_duplicates
from logtally.llm.tokens import tokenize_into_chunks
from logtally.sources.tables import ensure_scan_parallelism, table_path

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` with all of its columns."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return ensure_scan_parallelism(df, path) if name == "documents" else df


def is_held_out() -> Column:
    """Check whether `doc_id` is in the third held out from training; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, excluding itself."""
    vectors = neighbours.get_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=20)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its component at Hamming distance <= 4."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clusters = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a hash of its seed spans, and all of its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    detections = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    kinds = personal_data.SEED_KINDS
    return detections.select(
        "row.doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line counts and text hash after line deduplication.

    A line of at least 40 characters that appears in at least 5 documents is kept in only one.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    bitmaps = line_dedup.build_keep_bitmaps(docs, min_chars=40, min_documents=5)
    return line_dedup.apply_bitmaps(docs, bitmaps).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing benchmark items, with the item count and highest-coverage item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.max(
        struct("coverage", "covered_tokens", "reparameterised", "item_id")
    )
    return (
        find_contamination(docs, items)
        .groupBy("document")
        .agg(count("*").alias("n_items"), best_match.alias("best"))
        .select("document.doc_id", lit(True).alias("contaminated"), "n_items", "best.*")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence name positions and the labels of matched names and notices."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    spans = col("spans")
    name_spans = F.filter(
        spans, lambda span: span["template"] < len(licenses.LICENSE_NAMES)
    )
    return licenses.find_licenses(
        docs, licenses.LICENSE_NAMES + licenses.LICENSE_NOTICES
    ).select(
        "doc_id",
        "n_words",
        size(name_spans).cast("bigint").alias("n_base"),
        array_min(name_spans["start"]).cast("bigint").alias("first_word"),
        array_max(name_spans["start"]).cast("bigint").alias("last_word"),
        format_labels(name_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens and return each chunk's position."""
    chunks = tokenize_into_chunks(
        read_corpus_table(spark, data_dir, "documents"), max_tokens=2048
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and decode conversations, then hash their turns and the text under the loss mask.

    A single-part conversation is hashed in the task that formats it, so only its digests are
    shuffled. The parts of a very long one must share a hash, so they are streamed into it in order.
    """
    parts = chat.decode_conversations(chat.format_conversations(turns))
    serialized_turns = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )

    def hash_if_single_part(text: Column) -> Column:
        return when(col("whole"), sha2(text, 256)).otherwise(text)

    summaries = parts.select(
        *("conv_id", "part", "whole"),
        size("turns").alias("n_turns"),
        hash_if_single_part(array_join(serialized_turns, "")).alias("turns_sha256"),
        length("loss_text").alias("loss_chars"),
        hash_if_single_part(col("loss_text")).alias("loss_sha256"),
        length("text").alias("formatted_chars"),
    )
    sorted_summaries = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )
    return sorted_summaries.mapInArrow(_digest_batches, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training only on the labels that aren't held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(docs, labels.filter(~is_held_out()))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(), "score", predicted)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training only on the documents that aren't held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = (
        _digest_conversation(parts)
        for _, parts in groupby(rows, key=lambda row: row["conv_id"])
    )
    for digest_batch in batched(digests, 2**12):
        yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)


def _digest_conversation(parts: Iterator[dict]) -> dict:
    """Merge a conversation's parts into one row. Multi-part rows hold raw text in the hash columns."""
    first_part = next(parts)
    if first_part["whole"]:
        return first_part
    hashers = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in chain([first_part], parts):
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
        for name in counts:
            counts[name] += part[name]
    return (
        first_part
        | counts
        | {name: hasher.hexdigest() for name, hasher in hashers.items()}
    )
