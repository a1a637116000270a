import random

import pytest

from logtally.llm.licenses import LICENSE_NOTICES, LicenseTemplate, find_licenses
from logtally.llm.queries import license_labels
from logtally.llm.queries_sql import LICENSE_NAMES_SQL
from logtally.sources.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, write_data_dir, collect_sorted

WORDS = [f"w{n}" for n in range(40)]


def collect_license_spans(spark, texts, templates):
    rows = collect_sorted(find_licenses(documents(spark, enumerate(texts)), templates))
    return [
        [(span.label, span.start, span.end, span.score) for span in row[2]]
        for row in rows
    ]


def test_license_names_in_sample_match_sql(spark, medium_dir, assert_native):
    result = license_labels(spark, medium_dir)
    assert (
        assert_matches_sql(
            result.drop("labels", "score"), LICENSE_NAMES_SQL, medium_dir
        )
        > 0
    )
    for base_labels, labels, score in collect_sorted(
        result, "base_labels", "labels", "score"
    ):
        assert not base_labels or set(base_labels.split(",")) <= set(labels.split(","))
        assert 0.75 <= score <= 1 if labels else score == 0
    assert_native(result)


def test_license_names_in_fuzzed_and_edge_case_rows_match_sql(any_spark, tmp_path):
    fragments = (
        "CC|by|-| |\n|é|_|MIT|apache |License|GNU general public |cc by cc by".split(
            "|"
        )
    )
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices(fragments, k=n % 40))) for n in range(300)]
    rows += [(n, "".join(rng.choices(fragments, k=40))) for n in range(300, 400)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[39],
        (None, "cc by"),
        (-1, generate_text(1, 60_000) + " MIT license"),
    ]
    tables = dict.fromkeys(SCHEMAS, ()) | {
        "documents": [(*row, None, None, None) for row in rows]
    }
    data_dir = write_data_dir(tmp_path, **tables)
    result = license_labels(any_spark, data_dir).drop("labels", "score")
    assert assert_matches_sql(result, LICENSE_NAMES_SQL, data_dir) == len(rows)


def test_merges_adjacent_alignment_diagonals_and_verifies_spans(spark):
    texts = [
        ["x", *WORDS, *WORDS],
        [*WORDS[:14], "x", "y", *WORDS[14:26], *WORDS[27:]],
        [*WORDS[:20], "x", *WORDS[21:]],
        [*WORDS[:20], *["x"] * 9, *WORDS[20:]],
        [
            word
            for i in range(0, 40, 8)
            for word in WORDS[i + 4 : i + 8] + WORDS[i : i + 4]
        ],
        WORDS[:29],
    ]
    assert collect_license_spans(
        spark, map(" ".join, texts), [LicenseTemplate("own", " ".join(WORDS))]
    ) == [
        [("own", 1, 41, 1.0), ("own", 41, 81, 1.0)],
        [("own", 0, 41, pytest.approx(1 - 3 / 41))],
        [("own", 0, 40, pytest.approx(1 - 1 / 40))],
        [],
        [],
        [],
    ]


def test_detects_every_notice_inside_block_comment(spark):
    texts = [
        "/* " + notice.text.upper().replace(" ", "\n * ") for notice in LICENSE_NOTICES
    ]
    for notice, spans in zip(
        LICENSE_NOTICES,
        collect_license_spans(spark, texts, LICENSE_NOTICES),
        strict=True,
    ):
        assert (notice.label, 1.0) in [(label, score) for label, _, _, score in spans]


def test_later_paragraph_alone_matches_its_source_notice(spark):
    disclaimer = (
        'The software is provided "as is", without warranty of any kind, express or implied, '
        "including but not limited to the warranties of merchantability, fitness for a particular "
        "purpose and noninfringement. In no event shall the {} be liable for any claim, damages or "
        "other liability, whether in an action of contract, tort or otherwise, arising from, out "
        "of or in connection with the software or the use or other dealings in the software."
    )
    texts = {
        "mit-notice": disclaimer.format("authors or copyright holders"),
        "public-domain": disclaimer.format("authors"),
        "bsd-notice": "1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
        "mpl-notice": "If a copy of the MPL was not distributed with this program, You can obtain "
        "one at http://mozilla.org/MPL/2.0/.",
    }
    actual = collect_license_spans(spark, texts.values(), LICENSE_NOTICES)
    assert [[span[0] for span in spans] for spans in actual] == [
        [label] for label in texts
    ]


def test_empty_documents_or_templates(spark):
    assert collect_sorted(find_licenses(documents(spark, []))) == []
    assert collect_sorted(find_licenses(documents(spark, [(1, "cc by")]), [])) == [
        (1, 2, [])
    ]
