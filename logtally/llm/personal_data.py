"""Detect personal data (PII) by bootstrapped contextual extraction, using only built-in functions.

Validated email addresses, IP addresses, card numbers and phone numbers are the seeds. The words
around them form context patterns, such as "write to _". Patterns and the values they surround form
a bipartite graph whose two sides are scored alternately (after Agichtein and Gravano, "Snowball",
2000): a pattern is trusted if most of its values are, and a value is trusted if a trusted pattern
surrounds it. This discovers identifiers in formats that no rule covers.

Stop words such as "of" or "the" appear next to everything, including seeds. A pattern is therefore
used only if one of its words is specific: a large enough fraction of its occurrences in the corpus
is next to a value. Duplicate lines don't lower a word's specificity, and duplicate values don't
raise it.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    flatten,
    forall,
    format_string,
    inline_outer,
    isnotnull,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from logtally.llm.documents import (
    document_key,
    join_document_results,
    let,
    bloom_prefilter,
)
from logtally.operators.spreading import Lookup
from logtally.session import materialize

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, confidence: double>>"
)
_CONTEXT_CHARS = 48
_CONVERGENCE_TOLERANCE = 1e-3


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 16 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


class _DetectionRule(NamedTuple):
    """A regex `pattern` and a `valid` check for its matches.

    `clue` is a substring that every match contains, used to skip texts that cannot match.
    """

    clue: str
    pattern: str
    valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic
# backtracking and stack overflows on very long words or numbers.
_DETECTION_RULES = {
    "email": _DetectionRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": _DetectionRule(
        ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": _DetectionRule("", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _DetectionRule(
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
    # Candidate identifiers: tokens of six or more characters that contain a digit, "@" or "_".
    DISCOVERED_KIND: _DetectionRule(
        "",
        r"(?<![\p{L}\w@.+/-])(?=[\p{L}.+/-]*+[0-9@_])[@+]?[\p{L}\w]++"
        r"(?:[@.+/-][\p{L}\w]++|(?<=[0-9]) [0-9]++\b)*+",
        lambda value: length(value) >= 6,
    ),
}


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = 0.7,
    rounds: int = 4,
    min_specificity: float = 0.01,
) -> DataFrame:
    """Return each row of `docs` as a `row` struct, with the personal data `spans` in its full text.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `confidence`. Spans
    are sorted by kind (`SEED_KINDS` order, then `DISCOVERED_KIND`) and then by start. Seeds are the
    leftmost matches of each kind that pass validation, and may overlap seeds of other kinds;
    discovered spans never overlap another span. Confidence propagates from a seed through at most
    `rounds` patterns, each of which must reach `min_confidence` and contain a word that reaches
    `min_specificity`.

    Null and empty texts have no spans. A value counts once per pattern, even if rows or passages
    are duplicated. Duplicate rows produce duplicate results, and empty input produces empty output.
    """
    mentions = materialize(_extract_mentions(docs))
    edges = materialize(_build_specific_edges(mentions, docs, min_specificity))
    seeds = (
        mentions.filter("seed")
        .select("value")
        .distinct()
        .withColumn("confidence", lit(1.0))
    )
    confidence_lookup = _bootstrap_confidence(
        edges, materialize(seeds), min_confidence, rounds
    )
    trusted_mentions = confidence_lookup.join(mentions, spread=col("document"))
    kind_order = array_position(lit(list(_DETECTION_RULES)), col("kind")).alias("order")
    span = struct(
        kind_order, struct("kind", "start", "end", "confidence").alias("span")
    )
    doc_spans = trusted_mentions.groupBy("document").agg(
        sort_array(collect_list(span)).alias("found")
    )
    spans = coalesce("found.span", array().cast(_SPANS_TYPE))
    return join_document_results(docs, doc_spans, "left").select(
        "row", spans.alias("spans")
    )


def redact(detections: DataFrame) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, e.g. `<email>`.

    Overlapping spans are merged into one placeholder, and null texts stay null.
    """

    def replace_spans(chars: Column, spans: Column) -> Column:
        def max_end(span_count: Column) -> Column:
            return coalesce(array_max(F.slice(spans, 1, span_count)["end"]), lit(0))

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = format_string("<%s>", span["kind"])
            prefix = slice_text(max_end(index), span["start"])
            return when(span["start"] >= max_end(index), concat(prefix, placeholder))

        suffix = slice_text(max_end(size(spans)), size(chars))
        return concat_ws("", transform(spans, render_segment), suffix)

    sorted_spans = array_sort(
        "spans", lambda left, right: (left["start"] - right["start"]).cast("int")
    )
    redacted_text = let(
        split("row.text", ""),
        lambda chars: let(sorted_spans, lambda spans: replace_spans(chars, spans)),
    )
    text = when(size("spans") > 0, redacted_text).otherwise(col("row.text"))
    return detections.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_rule_matches(kind: str, rule: _DetectionRule) -> Column:
    """Return a rule's matches in `text`, each with its surrounding context.

    `step` is the distance from the end of the previous match to the end of this one.
    """

    def build_matches(gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                index.alias("index"),
                value.alias("value"),
                (length(gaps[index]) + length(value)).alias("step"),
                substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        values = regexp_extract_all("text", lit(rule.pattern), 0)
        return when(size(gaps) > 1, transform(values, build_match))

    return when(
        col("text").contains(rule.clue), let(split("text", rule.pattern), build_matches)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seeds and the candidates that overlap no seed, with their offsets and `patterns`."""
    matches_per_rule = array(
        *(_find_rule_matches(kind, rule) for kind, rule in _DETECTION_RULES.items())
    )
    all_matches = flatten(
        F.filter(matches_per_rule, lambda matches: matches.isNotNull())
    )
    matches = (
        docs.filter(col("text").rlike("[0-9@_]"))
        .select(document_key(), all_matches.alias("matches"))
        .select("document", inline_outer("matches"))
        .filter(col("kind").isNotNull())
        .distinct()
    )
    kind, value = col("kind"), col("value")
    doc_window = Window.partitionBy("document").rowsBetween(
        Window.unboundedPreceding, 0
    )
    kind_window = Window.partitionBy("document", "kind").orderBy("index")
    is_valid = reduce(
        lambda acc, name: when(
            kind == name, _DETECTION_RULES[name].valid(value)
        ).otherwise(acc),
        _DETECTION_RULES,
        lit(False),
    )
    valid_matches = (
        matches.withColumn("end", F.sum("step").over(kind_window))
        .withColumns(
            {"start": col("end") - length(value), "seed": kind != DISCOVERED_KIND}
        )
        .filter(is_valid)
    )
    is_seed = col("seed")
    start = col("start")
    end = col("end")
    overlaps_prev_seed = (
        F.max(when(is_seed, end)).over(doc_window.orderBy(start, is_seed.desc()))
        > start
    )
    overlaps_next_seed = (
        F.min(when(is_seed, start)).over(doc_window.orderBy(start.desc())) < end
    )
    return (
        valid_matches.withColumn(
            "overlaps", (overlaps_prev_seed | overlaps_next_seed).eqNullSafe(True)
        )
        .filter(is_seed | ~col("overlaps"))
        .select(
            "document",
            "kind",
            "start",
            "end",
            "seed",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def _context_patterns() -> Column:
    """Build a value's context patterns: one word before, two before, one each side and two after."""
    before = _words(lower("before"))
    after = _words(lower("after"))
    words = {offset: try_element_at(before, lit(offset)) for offset in (-2, -1)}
    words |= {0: lit("_")} | {
        offset: try_element_at(after, lit(offset)) for offset in (1, 2)
    }
    templates = [(-1, 0), (-2, -1, 0), (-1, 0, 1), (0, 1, 2)]
    # A missing word makes the whole pattern null.
    pattern_parts = [
        [concat(words[offset], lit(" ")) for offset in template]
        for template in templates
    ]
    return array_compact(array(*(concat(*parts) for parts in pattern_parts)))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line as a separate document, with its occurrence count in `copies`."""
    lines = docs.select(explode(split("text", r"[\r\n]")).alias("text"))
    return (
        lines.groupBy("text")
        .agg(count("*").alias("copies"))
        .withColumn("doc_id", lit(0))
    )


def _build_pattern_edges(mentions: DataFrame) -> DataFrame:
    """Count the occurrences of each (`value`, `pattern`) pair."""
    pairs = mentions.select("value", explode("patterns").alias("pattern"))
    return pairs.groupBy("value", "pattern").count()


def _build_specific_edges(
    mentions: DataFrame, docs: DataFrame, min_specificity: float
) -> DataFrame:
    """Return the distinct (`value`, `pattern`) pairs whose pattern contains a specific word.

    A word's specificity is the fraction of its occurrences in distinct lines that belong to the
    pattern, counting each value once. Duplicates of a pattern that spans a line break are only
    visible in the full texts, so the full-text count is used when it is lower.
    """
    lines = materialize(_distinct_lines(docs))
    edges = materialize(_build_pattern_edges(mentions))
    duplicate_count = F.sum(col("count") - 1)
    line_stats = (
        _build_pattern_edges(_extract_mentions(lines))
        .groupBy("pattern")
        .agg(duplicate_count.alias("line_repeats"))
    )
    pattern_words = materialize(
        edges.groupBy("pattern")
        .agg(count("*").alias("values"), duplicate_count.alias("repeats"))
        .join(line_stats.hint("merge"), "pattern", "left")
        .withColumn("word", explode(_words(col("pattern"))))
    )
    words = lines.select("copies", explode_outer(_words(lower("text"))).alias("word"))
    word_counts = materialize(
        bloom_prefilter(words, pattern_words, xxhash64("word"))
        .groupBy("word")
        .agg(F.sum("copies").alias("uses"), count("*").alias("line_uses"))
    )
    deduplicated_count = least(
        col("line_uses") - zeroifnull("line_repeats"), col("uses") - col("repeats")
    )
    specific_patterns = (
        Lookup(word_counts, ["word"])
        .join(pattern_words, spread=col("pattern"))
        .filter(col("values") >= min_specificity * deduplicated_count)
        .select("pattern")
        .distinct()
    )
    return Lookup(materialize(specific_patterns), ["pattern"]).join(
        edges.drop("count"), col("value")
    )


def _bootstrap_confidence(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, rounds: int
) -> Lookup:
    """Compute each trusted `value`'s `confidence`: 1 for a seed, else that of its best pattern.

    A pattern's confidence is the mean over its distinct values, smoothed with one extra
    zero-confidence value so that patterns with little support score low.
    """
    confidence_lookup = Lookup(seeds, ["value"])
    total_confidence = confidence_lookup.row_count
    for _ in range(rounds):
        pattern_scores = (
            confidence_lookup.join(edges, spread=col("pattern"), how="left")
            .groupBy("pattern")
            .agg((F.sum("confidence") / (count("*") + 1)).alias("confidence"))
        )
        trusted_patterns = materialize(
            pattern_scores.filter(col("confidence") >= min_confidence)
        )
        trusted_edges = Lookup(trusted_patterns, ["pattern"]).join(
            edges, spread=col("value")
        )
        candidate_scores = trusted_edges.select("value", "confidence").union(seeds)
        best_scores = materialize(
            candidate_scores.groupBy("value").agg(
                F.max("confidence").alias("confidence")
            )
        )
        confidence_lookup = Lookup(best_scores, ["value"])
        previous_total = total_confidence
        total_confidence = best_scores.agg(zeroifnull(F.sum("confidence"))).first()[0]
        if total_confidence - previous_total < _CONVERGENCE_TOLERANCE:
            break
    return confidence_lookup
