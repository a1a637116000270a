"""Language identification using cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference text, stored as a suffix automaton. A document is greedily parsed into
the longest phrases that occur in a reference. Each phrase costs the logarithm of the reference
size, which normalizes for reference length, and the language with the lowest total cost is chosen.

Training samples the references and builds the automata in Spark. Prediction is a shuffle-free map
over the documents, with automaton traversal vectorized across the texts in each batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from logtally.llm.arrays import (
    limit_arrow_batch_size,
    texts_to_buffers,
    iter_text_slices,
    expand_runs,
)

UNDETERMINED = "und"

_PASSAGE_CHARS = 128
# Split texts into segments of this many bytes so that parsing a long text is also vectorized.
_SEGMENT_BYTES = 1024
_AUTOMATON_SCHEMA = (
    "lang string, size int, sources binary, symbols binary, targets binary"
)
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model backed by a broadcast table of `automata`, one per language."""

    automata: Broadcast

    def predict(self, text: Column) -> Column:
        """Return a struct with the predicted `lang` of the full `text` and a `score` from 0 to 1.

        The score is the top language's probability multiplied by the fraction of the text's bytes
        that continue a phrase. It is low for both ambiguous texts and unknown scripts. Ties are
        broken by language name. The result is `UNDETERMINED` with a score of 0 if the text is null,
        the text has no letters, or the model has no languages.
        """
        automata = self.automata

        def predict_batch(texts: pa.Array) -> pa.Array:
            chunks = [
                _predict(automata.value, texts[row_slice])
                for row_slice in iter_text_slices(texts)
            ]
            return pa.chunked_array(chunks, _PREDICTION_TYPE).combine_chunks()

        return arrow_udf(predict_batch, "struct<lang: string, score: double>")(
            _normalize_text(text)
        )


def train_language_model(
    docs: DataFrame, passages_per_language: int = 1000, max_passages: int = 2**15
) -> LanguageModel:
    """Train a model to predict `lang` from a random sample of passages of the documents' `text`.

    Each language's reference has at most `passages_per_language` distinct 128-character passages,
    or fewer for multi-byte characters. The `max_passages` budget is shared across languages and
    bounds the model size; a ValueError is raised if there are more languages than that. Rows with a
    null language or no letters are ignored. Empty input produces a model with no languages.
    """
    spark = docs.sparkSession
    labeled_docs = docs.filter(col("lang").isNotNull()).select("doc_id", "text", "lang")
    doc_counts = labeled_docs.groupBy("lang").count().limit(max_passages + 1).toArrow()
    if len(doc_counts) > max_passages:
        raise ValueError(f"There are more than {max_passages} languages to learn.")
    sample_size = min(passages_per_language, max_passages // max(len(doc_counts), 1))
    passages = regexp_extract_all(
        _normalize_text(col("text")), lit(f".{{1,{_PASSAGE_CHARS}}}"), 0
    )
    sample_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")

    def train_group(sampled_passages: pa.Table) -> pa.Table:
        return _train_automaton(
            sampled_passages, max_bytes=sample_size * _PASSAGE_CHARS
        )

    automata = (
        labeled_docs.join(broadcast(spark.createDataFrame(doc_counts)), "lang")
        .filter(pmod(xxhash64("doc_id", "text"), "count") < sample_size)
        .select("lang", explode(passages).alias("passage"))
        .distinct()
        .withColumn("lot", row_number().over(sample_window))
        .filter(col("lot") <= sample_size)
        .groupBy("lang")
        .applyInArrow(train_group, _AUTOMATON_SCHEMA)
    )
    return LanguageModel(
        spark.sparkContext.broadcast(automata.toArrow().sort_by("lang"))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every input row, including duplicates."""
    limit_arrow_batch_size(docs.sparkSession)
    predictions = docs.select("doc_id", model.predict(col("text")).alias("prediction"))
    return predictions.select("doc_id", "prediction.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep rows in a known language with a score of at least `min_score`, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    score = model.predict(col("text"))["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _normalize_text(text: Column) -> Column:
    """Return the lowercased words with one space around each, or null if there are no letters."""
    padded = concat(lit(" "), lower(text), lit(" "))
    # Skip single spaces, which make up most separators and need no replacement.
    separator_pattern = r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]"
    return when(text.rlike(r"\p{L}"), regexp_replace(padded, separator_pattern, " "))


def _train_automaton(passages: pa.Table, max_bytes: int) -> pa.Table:
    """Build one language's automaton as an edge list.

    Passages are joined with a newline, which never occurs in normalized text.
    """
    reference = "\n".join(passages.sort_by("lot")["passage"].to_pylist()).encode()[
        :max_bytes
    ]
    states = _build_suffix_automaton(reference)
    edges = [
        (source, *edge)
        for source, outgoing in enumerate(states)
        for edge in outgoing.items()
    ]
    sources, symbols, targets = np.array(edges, np.int32).T
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "size": pa.array([len(reference)], pa.int32()),
            "sources": [sources.tobytes()],
            "symbols": [symbols.astype(np.uint8).tobytes()],
            "targets": [targets.tobytes()],
        }
    )


def _build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return each state's outgoing edges. Paths from state 0 are exactly the reference's substrings."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for symbol in reference:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges


def _build_transition_table(automaton: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column mapping and a dense, flattened transition table.

    Each entry is twice the next state's row offset, plus one if the byte starts a new phrase. Every
    transition from state 0 starts a new phrase, and a state with no edge for a byte falls back to
    the transition from state 0.
    """
    sources, symbols, targets = (
        np.frombuffer(automaton[name][0].as_buffer(), dtype)
        for name, dtype in (
            ("sources", np.int32),
            ("symbols", np.uint8),
            ("targets", np.int32),
        )
    )
    in_alphabet = np.bincount(symbols, minlength=256) > 0
    byte_to_column = (np.cumsum(in_alphabet) * in_alphabet).astype(np.int32)
    width = in_alphabet.sum() + 1
    root_transitions = np.ones(width, np.int32)
    root_transitions[byte_to_column[symbols[sources == 0]]] += (
        2 * width * targets[sources == 0]
    )
    transitions = np.tile(root_transitions, (targets.max() + 1, 1))
    transitions[sources, byte_to_column[symbols]] = 2 * width * targets + (sources == 0)
    return byte_to_column, transitions.ravel()


def _count_phrases(
    automata: pa.Table, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per language."""
    text_ids, segment_ids = expand_runs(-(-np.diff(offsets) // _SEGMENT_BYTES))
    starts = offsets[text_ids] + segment_ids * _SEGMENT_BYTES
    lengths = np.minimum(offsets[text_ids + 1] - starts, _SEGMENT_BYTES)
    # Sort by descending length so the segments still active at each step form a prefix.
    order = np.argsort(-lengths, kind="stable")
    text_ids, starts = text_ids[order], starts[order]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    symbols_by_step = [
        data[starts[:num_active] + step]
        for step, num_active in enumerate(active_counts)
    ]

    def count_for_language(lang_index: int) -> np.ndarray:
        byte_to_column, transitions = _build_transition_table(
            automata.slice(lang_index, 1)
        )
        row_offsets = np.zeros(len(text_ids), np.int32)
        phrase_counts = np.zeros(len(text_ids), np.int32)
        for symbols in symbols_by_step:
            transition = transitions.take(
                row_offsets[: len(symbols)] + byte_to_column.take(symbols)
            )
            phrase_counts[: len(symbols)] += transition & 1
            row_offsets = transition >> 1
        return np.bincount(text_ids, phrase_counts, len(offsets) - 1)

    return np.column_stack(
        [count_for_language(lang_index) for lang_index in range(len(automata))]
    )


def _predict(automata: pa.Table, texts: pa.Array) -> pa.Array:
    data, offsets = texts_to_buffers(texts)
    labels = pa.array([*automata["lang"].to_pylist(), UNDETERMINED])
    label_ids = np.full(len(texts), len(automata))
    scores = np.zeros(len(texts))
    if len(automata):
        lengths = np.diff(offsets)
        phrase_counts = _count_phrases(automata, data, offsets)[lengths > 0]
        # Each phrase is encoded as either a position in the reference or one of 256 literal bytes.
        bits_per_phrase = np.log2(automata["size"].to_numpy() + 256)
        costs = phrase_counts * bits_per_phrase / bits_per_phrase.max()
        best_ids = costs.argmin(axis=1)
        probability = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        continuation_rate = (
            1 - phrase_counts[np.arange(len(best_ids)), best_ids] / lengths[lengths > 0]
        )
        label_ids[lengths > 0], scores[lengths > 0] = (
            best_ids,
            probability * continuation_rate,
        )
    return pa.StructArray.from_arrays(
        [labels.take(label_ids), pa.array(scores)], type=_PREDICTION_TYPE
    )
