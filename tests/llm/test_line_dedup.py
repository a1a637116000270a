from collections import defaultdict

from logtally.llm.line_dedup import apply_bitmaps, deduplicate_lines, build_keep_bitmaps
from logtally.llm.queries import deduplicated_lines
from logtally.llm.queries_sql import DEDUPLICATED_LINES_SQL
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import assert_matches_sql, get_query_plan, collect_sorted

FOOTER = "Subscribe to our newsletter for more news"


def brute_force_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def assert_matches_brute_force(spark, rows):
    docs = documents(spark, rows)
    result = apply_bitmaps(docs, build_keep_bitmaps(docs))
    actual = collect_sorted(result, "row.doc_id", "n_lines", "n_dropped", "kept_text")
    assert actual == sort_rows(brute_force_dedup(rows))


def test_sample_matches_sql(spark, medium_dir, assert_native):
    result = deduplicated_lines(spark, medium_dir)
    assert assert_matches_sql(result, DEDUPLICATED_LINES_SQL, medium_dir) > 0
    assert_native(result)


def test_threshold_boundaries_and_edge_case_rows(any_spark):
    lines = ["é" * 39, "😀" * 40, "", f" \t{FOOTER.upper()}\r", FOOTER + "\u00a0"]
    rows = [(n, "\n".join(lines)) for n in range(5)]
    rows += [(n, f"{'Éé'[n % 2]}{FOOTER}") for n in range(10, 18)]
    rows += [
        (n, "in four documents, one of them repeated: " * 2)
        for n in (20, 21, 22, 23, 23)
    ]
    rows += [
        (n, "in four documents and in one without an id")
        for n in (30, 31, 32, 33, None)
    ]
    rows += [
        (40, f"{FOOTER}\nown\n{FOOTER}\n"),
        (-1, FOOTER),
        (-1, FOOTER),
        (-1, f"own\n{FOOTER}"),
    ]
    assert_matches_brute_force(any_spark, rows + EDGE_CASE_ROWS)


def test_skewed_line_and_very_long_document(spark):
    rows = [(n, f"{generate_text(n, 8)}\n{FOOTER}") for n in range(3000)]
    rows += [(-1, f"{FOOTER}\nshort\n" * 30_000), (None, FOOTER)]
    rows += [(-2, "frequent, but in no document other than this one\n" * 3000)]
    assert_matches_brute_force(spark, rows)


def test_bitmaps_are_run_length_encoded_and_plan_range_partitions_without_text(
    spark, capsys
):
    rows = [
        (1, f"a\nb\n{FOOTER}\n{FOOTER}\nc"),
        (2, f"{FOOTER}\nd\n{FOOTER}"),
        (3, "e"),
    ]
    bitmaps = build_keep_bitmaps(
        documents(spark, rows), min_documents=2, keep_once=True
    )
    plan = get_query_plan(bitmaps, capsys)
    assert "rangepartitioning(high" in plan and "text#" not in plan
    assert collect_sorted(bitmaps, "document.doc_id", "keep") == [
        (1, [(0, 2), (4, 1)]),
        (2, [(0, 2)]),
    ]


def test_preserves_other_columns(spark):
    docs = documents(spark, [(1, f"a\n{FOOTER}"), (2, FOOTER), (3, None)])
    deduplicated_df = deduplicate_lines(docs, min_documents=2)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(1, "a", "extra"), (2, FOOTER, "extra"), (3, None, "extra")]
    assert collect_sorted(deduplicated_df, "doc_id", "text", "keep") == expected


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])
