"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined by hash to its occurrences in the templates. A match votes
for a diagonal: its position in the document minus its position in the template. An exact copy puts
all votes on one diagonal, while inserted or deleted words shift later votes to a nearby one.
Nearby diagonals are merged into bands, and each band is verified by word-level edit distance.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    exists,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    levenshtein,
    lit,
    lpad,
    posexplode,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from logtally.llm.documents import (
    document_key,
    lower_ascii,
    pattern_windows,
    rolling_windows,
    bloom_prefilter,
    text_or_empty,
    slice_window,
)
from logtally.operators.spreading import Lookup
from logtally.session import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_TYPE = (
    "array<struct<start: int, end: int, template: int, label: string, score: double>>"
)
# Each distinct template word is encoded as one code point above this base, any other word as "?".
_BASE_CODE_POINT = 0x10000


class LicenseTemplate(NamedTuple):
    """A `text` whose matches get `label` at a similarity of at least `min_score` (1 is exact)."""

    label: str
    text: str
    min_score: float = 0.75


# Names of the most common licenses.
LICENSE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", 1.0),
    LicenseTemplate("apache", "Apache License", 1.0),
    LicenseTemplate("cc-by", "CC BY", 1.0),
    LicenseTemplate("mit", "MIT License", 1.0),
)

# License versions and restrictions, followed by the standard notices (opening sentences first).
LICENSE_NOTICES = (
    LicenseTemplate("gpl-2.0", "General Public License, version 2", 1.0),
    LicenseTemplate("gpl-3.0", "General Public License, version 3", 1.0),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 1.0),
    LicenseTemplate("agpl", "GNU Affero General Public License", 1.0),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("all-rights-reserved", "All rights reserved", 1.0),
    LicenseTemplate(
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "apache-notice",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "bsd-notice",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc-notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "cc-notice",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate(
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
    # The rest of each notice is split by paragraph, since a document may contain only some of them.
    LicenseTemplate(
        "gpl-notice",
        "either version 3 of the License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "gpl-notice",
        "This program is distributed in the hope that it will be useful, but without any "
        "warranty; without even the implied warranty of merchantability or fitness for a "
        "particular purpose. See the GNU General Public License for more details.",
    ),
    LicenseTemplate(
        "gpl-notice",
        "You should have received a copy of the GNU General Public License along with this "
        "program. If not, see <https://www.gnu.org/licenses/>.",
    ),
    LicenseTemplate(
        "gpl-notice",
        "You should have received a copy of the GNU General Public License along with this "
        "program; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth "
        "Floor, Boston, MA 02110-1301 USA.",
    ),
    LicenseTemplate(
        "apache-notice",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "as is" basis, without warranties or conditions of any '
        "kind, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    LicenseTemplate(
        "mit-notice",
        "including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
        "whom the Software is furnished to do so, subject to the following conditions:",
    ),
    LicenseTemplate(
        "mit-notice",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseTemplate(
        "mit-notice",
        'The software is provided "as is", without warranty of any kind, express or implied, '
        "including but not limited to the warranties of merchantability, fitness for a particular "
        "purpose and noninfringement. In no event shall the authors or copyright holders be "
        "liable for any claim, damages or other liability, whether in an action of contract, tort "
        "or otherwise, arising from, out of or in connection with the software or the use or "
        "other dealings in the software.",
    ),
    LicenseTemplate(
        "bsd-notice",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "bsd-notice",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ),
    LicenseTemplate(
        "bsd-notice",
        "All advertising materials mentioning features or use of this software must display the "
        "following acknowledgement: This product includes software developed by",
    ),
    LicenseTemplate(
        "bsd-notice",
        "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    LicenseTemplate(
        "bsd-notice",
        'This software is provided by the copyright holders and contributors "as is" and any '
        "express or implied warranties, including, but not limited to, the implied warranties of "
        "merchantability and fitness for a particular purpose are disclaimed. In no event shall "
        "the copyright holder or contributors be liable for any direct, indirect, incidental, "
        "special, exemplary, or consequential damages (including, but not limited to, procurement "
        "of substitute goods or services; loss of use, data, or profits; or business "
        "interruption) however caused and on any theory of liability, whether in contract, strict "
        "liability, or tort (including negligence or otherwise) arising in any way out of the use "
        "of this software, even if advised of the possibility of such damage.",
    ),
    LicenseTemplate(
        "isc-notice",
        "provided that the above copyright notice and this permission notice appear in all "
        "copies.",
    ),
    LicenseTemplate(
        "isc-notice",
        'The software is provided "as is" and the author disclaims all warranties with regard to '
        "this software including all implied warranties of merchantability and fitness. In no "
        "event shall the author be liable for any special, direct, indirect, or consequential "
        "damages or any damages whatsoever resulting from loss of use, data or profits, whether "
        "in an action of contract, negligence or other tortious action, arising out of or in "
        "connection with the use or performance of this software.",
    ),
    LicenseTemplate(
        "mpl-notice",
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    LicenseTemplate(
        "mpl-notice",
        'This Source Code Form is "Incompatible With Secondary Licenses", as defined by the '
        "Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "cc-notice",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/",
    ),
    LicenseTemplate(
        "cc-notice",
        "or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
    ),
    LicenseTemplate(
        "public-domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this "
        "software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    LicenseTemplate(
        "public-domain",
        "In jurisdictions that recognize copyright laws, the author or authors of this software "
        "dedicate any and all copyright interest in the software to the public domain. We make "
        "this dedication for the benefit of the public at large and to the detriment of our heirs "
        "and successors. We intend this dedication to be an overt act of relinquishment in "
        "perpetuity of all present and future rights to this software under copyright law.",
    ),
    LicenseTemplate(
        "public-domain",
        'The software is provided "as is", without warranty of any kind, express or implied, '
        "including but not limited to the warranties of merchantability, fitness for a particular "
        "purpose and noninfringement. In no event shall the authors be liable for any claim, "
        "damages or other liability, whether in an action of contract, tort or otherwise, arising "
        "from, out of or in connection with the software or the use or other dealings in the "
        "software.",
    ),
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    ngram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and the `spans` that match `templates`.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each
    span has zero-based `start` and exclusive `end` word offsets, a `template` index, a `label` and
    a `score` (1 minus the normalized edit distance). Words only match as part of a run of
    `ngram_size` words, and at most `max_drift` words may be inserted or deleted at one position.
    Each occurrence yields its own span, and spans are sorted by start. Because licenses share
    wording, a span is suppressed if a higher-scoring span covers more than half of it.

    Texts of any length are scanned in full, in a single pass. Null and empty texts have no words
    or spans. Duplicate rows produce duplicate results, and empty input produces empty output.
    """
    catalog = materialize(_build_template_catalog(docs.sparkSession, templates))
    ngrams = materialize(_build_ngram_index(catalog, ngram_size))
    # Safe to collect: there are at most `ngram_size` distinct widths.
    widths = [row[0] for row in ngrams.select(size("gram")).distinct().collect()] or [
        ngram_size
    ]
    tokenized = docs.select(document_key(), _words(text_or_empty()).alias("words"))
    is_doc_start = (col("width") == widths[0]) & (zeroifnull("position") == 0)
    windows = rolling_windows(tokenized, "words", lit(widths)).select(
        "document",
        "position",
        "window_hash",
        slice_window("words").alias("window"),
        when(is_doc_start, size("words")).cast("bigint").alias("n_words"),
    )
    # Keep each row's first window even without a match, so that every row appears in the result.
    is_first = col("n_words").isNotNull()
    hits = materialize(
        bloom_prefilter(windows, ngrams, col("window_hash"), exempt=is_first)
    )
    votes = (
        Lookup(ngrams, ["window_hash"])
        .join(hits, spread=col("document"))
        .filter(col("window") == col("gram"))
        .select("document", "position", inline("places"))
    )
    spans = _verify_bands(_group_diagonal_bands(votes, max_drift), catalog, ngram_size)
    word_counts = hits.filter(is_first).select("document", "n_words")
    return (
        Lookup(materialize(spans), ["document"])
        .join(word_counts, spread=None, how="left")
        .withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))
        .select("document.doc_id", "n_words", "spans")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(_WORD_PATTERN), 0)


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the indexed templates with their `words` and `spelling` (one character per word)."""
    structs = array(*(struct(*map(lit, template)) for template in templates))
    typed = structs.cast(
        "array<struct<label: string, text: string, min_score: double>>"
    )
    indexed = spark.range(1, numPartitions=1).select(
        posexplode(typed).alias("template", "row")
    )
    tokenized = indexed.select(
        "template", "row.label", "row.min_score", _words(col("row.text")).alias("words")
    )

    def encode_word(word: Column) -> Column:
        code_point = array_position("words", word) + _BASE_CODE_POINT
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    return tokenized.withColumn(
        "spelling", array_join(transform("words", encode_word), "")
    )


def _build_ngram_index(catalog: DataFrame, ngram_size: int) -> DataFrame:
    """Build an inverted index from each distinct `gram` to its postings, stored in `places`.

    A posting holds the `template`, its edit budget (`slack`) and the n-gram's `offset` in it.
    """
    max_edits = floor((1 - col("min_score")) * size("words"))
    posting = struct(
        "template", max_edits.alias("slack"), col("position").alias("offset")
    )
    return (
        pattern_windows(catalog, "words", ngram_size)
        .select(
            "window_hash", slice_window("words").alias("gram"), posting.alias("place")
        )
        .groupBy("window_hash", "gram")
        .agg(collect_list("place").alias("places"))
    )


def _group_diagonal_bands(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands, with each band's `votes` sorted by document position."""
    keys = ["document", "template"]
    diagonal = col("diagonal")
    diagonals = votes.groupBy(
        *keys, "slack", (col("position") - col("offset")).alias("diagonal")
    ).agg(collect_set(struct("position", "offset")).alias("votes"))
    window = Window.partitionBy(*keys).orderBy(diagonal)
    is_new_band = diagonal - lag(diagonal).over(window) > least("slack", lit(max_drift))
    return (
        diagonals.withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(window))
        .groupBy(*keys, "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_bands(bands: DataFrame, catalog: DataFrame, ngram_size: int) -> DataFrame:
    """Score bands by edit distance and return each `document`'s `spans` that reach `min_score`."""
    votes = col("votes")
    template_length = length("spelling")
    width = least(template_length, lit(ngram_size))

    def encode_segment(vote: Column, index: Column) -> Column:
        step = coalesce(get(votes, index + 1)["position"] - vote["position"], width)
        matched = substring("spelling", vote["offset"] + 1, least(step, width))
        return concat(matched, repeat(lit("?"), step - width))

    encoded_span = array_join(transform(votes, encode_segment), "")
    score = 1 - levenshtein("found", "spelling") / greatest(
        template_length, length("found")
    )
    start = votes[0]["position"]
    span = struct(
        start.alias("start"),
        (start + length("found")).alias("end"),
        "template",
        "label",
        "score",
    )
    return (
        Lookup(catalog.drop("words"), ["template"])
        .join(bands, spread=col("document"))
        .filter(size(votes) * width >= col("min_score") * template_length)
        .withColumn("found", encoded_span)
        .withColumn("score", score)
        .filter(col("score") >= col("min_score"))
        .groupBy("document")
        .agg(sort_array(collect_list(span)).alias("spans"))
        .withColumn("spans", _suppress_overlapping_spans(col("spans")))
    )


def _suppress_overlapping_spans(spans: Column) -> Column:
    """Drop each span that is more than half covered by a higher-scoring span."""

    def is_suppressed(span: Column) -> Column:
        def suppresses(other: Column) -> Column:
            overlap = least(span["end"], other["end"]) - greatest(
                span["start"], other["start"]
            )
            return (other["score"] > span["score"]) & (
                2 * overlap > span["end"] - span["start"]
            )

        return (span["score"] < 1) & exists(spans, suppresses)

    return F.filter(spans, lambda span: ~is_suppressed(span))
