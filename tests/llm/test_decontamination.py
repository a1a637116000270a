"""All benchmark questions in this module are synthetic."""

import re

from pyspark.sql.functions import col, xxhash64

from logtally.llm.decontamination import drop_contaminated, find_contamination
from logtally.llm.documents import bloom_prefilter
from logtally.llm.queries import contaminated_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} on the way. If {} then walks {} {} back along the "
    "river, how much farther than {} has {} gone?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", 12, "miles", "Tom", "Anna", 5, "miles", "Tom", "Anna"
)
SHORT_QUESTION = "What is the capital of the moon?"


def benchmark(spark, rows=((1, ORIGINAL_QUESTION), (2, SHORT_QUESTION))):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def collect_leaks(spark, passages):
    rows = [
        (n, f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}")
        for n, passage in enumerate(passages)
    ]
    leaks = find_contamination(documents(spark, rows), benchmark(spark))
    return collect_sorted(
        leaks, "document.doc_id", "item_id", "covered_tokens", "reparameterised"
    )


def test_sample_matches_brute_force_13_gram_search(spark, medium_dir, assert_native):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_sample_rows(medium_dir, "benchmark", "text")
        )
    )
    docs = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id,) for doc_id, text in docs if extract_ngrams(text) & benchmark_ngrams
    ]
    result = contaminated_documents(spark, medium_dir)
    assert expected and collect_sorted(result, "doc_id") == sorted(expected)
    assert_native(result)


def test_reparameterised_question_matches_only_with_consistent_substitutions(any_spark):
    consistent = QUESTION_TEMPLATE.format(
        "Ravi", "3.5", "km", "Li", "Ravi", "two", "km", "Li", "Ravi"
    )
    inconsistent = QUESTION_TEMPLATE.format(
        "Ravi", 3, "km", "Li", "Omar", 2, "hours", "Eve", "Kim"
    )
    many_to_one = QUESTION_TEMPLATE.format(
        "Li", 3, "km", "Li", "Li", 3, "km", "Li", "Li"
    )
    actual = collect_leaks(
        any_spark, [ORIGINAL_QUESTION, consistent, inconsistent, many_to_one]
    )
    assert actual == [(0, 1, 31, False), (1, 1, 31, True)]


def test_detects_case_changes_edits_and_excerpts(spark):
    words = ORIGINAL_QUESTION.split()
    edited = " ".join([*words[:15], "um", *words[15:]])
    passages = [
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.title(),
        edited,
    ]
    passages += [
        " ".join(words[4:17]),
        " ".join(words[4:16]),
        SHORT_QUESTION,
        SHORT_QUESTION.replace("moon", "sun"),
    ]
    expected = [(n, 1, 31, False) for n in range(4)] + [
        (4, 1, 13, False),
        (6, 2, 7, False),
    ]
    assert collect_leaks(spark, passages) == expected


def test_number_sequence_requires_exact_match(spark):
    numbers = [" ".join(map(str, range(start, start + 20))) for start in (0, 100)]
    leaks = find_contamination(
        documents(spark, enumerate(numbers)), benchmark(spark, [(1, numbers[0])])
    )
    assert collect_sorted(leaks, "document.doc_id") == [(0,)]


def test_detects_reparameterised_question_with_many_slots(any_spark):
    template = (
        "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?"
    )
    items = benchmark(any_spark, [(1, template.format("Anna", 5, 20, "Tom", 8, 35))])
    texts = [
        template.format("Ravi", 7, 31, "Maria", 9, 44),
        template.format("Li", 7, 7, "Li", 7, 7),
    ]
    docs = documents(any_spark, enumerate(texts))
    leaks = find_contamination(docs, items)
    assert collect_sorted(
        leaks, "document.doc_id", "covered_tokens", "reparameterised"
    ) == [(0, 18, True)]
    assert collect_sorted(drop_contaminated(docs, items), "doc_id") == [(1,)]


def test_substituted_number_sequence_matches_only_when_aligned_with_question(any_spark):
    original, substituted = (
        " ".join(map(str, range(start, start + 20))) for start in (0, 100)
    )
    template = "What is the median of {}?"
    rows = [
        (None, template.format(substituted)),
        (1, substituted),
        (2, f"a table of {substituted}"),
    ]
    rows += [(3, f"0 1 2 3 4 5 6 7 {substituted}")]
    items = benchmark(any_spark, [(1, template.format(original))])
    leaks = find_contamination(documents(any_spark, rows), items)
    assert collect_sorted(leaks, "document.doc_id", "covered_tokens") == [(None, 25)]


def test_coincidental_repeats_in_number_sequence_do_not_prevent_match(spark):
    template = "{} rolls a die and asks {} to work out the mean of these throws: {}"
    item = template.format("Anna", "Tom", "1 2 3 4 1 2 3 4 1 2 3 4")
    text = template.format("Ravi", "Li", "6 5 4 3 3 3 5 6 4 6 6 5")
    leaks = find_contamination(
        documents(spark, [(0, text)]), benchmark(spark, [(1, item)])
    )
    assert collect_sorted(leaks, "document.doc_id", "covered_tokens") == [(0, 19)]


def test_edge_cases_in_documents_and_benchmark(any_spark):
    items = [
        (5, ORIGINAL_QUESTION),
        (4, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (6, None),
        (7, ""),
        (8, "the same row"),
    ]
    contaminated_rows = [
        (1, generate_text(1, 60_000) + " " + ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (2, SHORT_QUESTION),
        (None, SHORT_QUESTION),
    ]
    docs = documents(
        any_spark, [*contaminated_rows, (9005, ORIGINAL_QUESTION), *EDGE_CASE_ROWS]
    )
    leaks = find_contamination(docs, benchmark(any_spark, items))
    expected = [(None, None), (1, 4), (2, None), (9005, 4)]
    assert collect_sorted(leaks, "document.doc_id", "item_id") == expected
    clean_df = drop_contaminated(docs, benchmark(any_spark, items))
    assert collect_sorted(clean_df) == collect_sorted(
        documents(any_spark, EDGE_CASE_ROWS)
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    windows = spark.range(2_000_000)
    is_member = col("id") % 2 == 0
    filtered_df = bloom_prefilter(windows, windows.filter(is_member), xxhash64("id"))
    counts = dict(collect_sorted(filtered_df.groupBy(is_member).count()))
    assert counts[True] == 1_000_000 and counts[False] < 1000


def test_empty_tables(spark):
    assert (
        collect_sorted(find_contamination(documents(spark, []), benchmark(spark))) == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
