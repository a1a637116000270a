import random
import zlib

import numpy as np
import pytest

from logtally.llm.language import (
    filter_by_language_score,
    identify_languages,
    train_language_model,
)
from logtally.llm.queries import predicted_languages
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import write_data_dir, make_df, collect_sorted

# Synthetic languages. The first two share an alphabet, so only longer matches distinguish them.
SYLLABLES = {
    "open": "ka lo mi ne ru sa".split(),
    "closed": "alk orm ins erk uns aml".split(),
    "eastern": "да не ко ли му ра".split(),
}


def train_model(spark, rows, **options):
    labelled_df = make_df(spark, "doc_id bigint, text string, lang string", rows)
    return train_language_model(with_conflicting_columns(labelled_df), **options)


@pytest.fixture(scope="module")
def model(spark):
    ids_by_lang = {"open": range(300), "closed": range(6), "eastern": range(20)}
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for lang in ids_by_lang
        for n in ids_by_lang[lang]
    ]
    return train_model(
        spark, [*rows, (None, None, "silent"), (1, "123", "silent"), (2, "abc", None)]
    )


def test_held_out_accuracy_on_sample(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = collect_sorted(predicted_languages(spark, medium_dir))
    assert [row[0] for row in rows] == sorted(labels) and all(
        0 <= row[3] <= 1 for row in rows
    )
    assert (
        np.mean([lang == labels[n] for n, held_out, lang, _ in rows if held_out])
        >= 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out = {n: zlib.crc32(str(n).encode()) % 3 == 1 for n in range(30)}
    langs = {n: "closed" if held_out[n] else "open" for n in held_out}
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang, None, None)
        for n, lang in langs.items()
    ]
    result = predicted_languages(spark, write_data_dir(tmp_path, documents=rows))
    assert collect_sorted(result.drop("score")) == [
        (n, held_out[n], "open") for n in held_out
    ]


def test_automaton_matches_naive_substring_search(spark):
    rng = random.Random(1)
    reference = "".join(rng.choices("abc", k=120))
    texts = ["".join(rng.choices("aabbccd", k=length)) for length in range(1, 300, 7)]

    def compute_expected_score(text):
        phrase, n_phrases = "", 0
        for char in text:
            extends_match = phrase and phrase + char in f" {reference} "
            phrase, n_phrases = (
                (phrase + char, n_phrases) if extends_match else (char, n_phrases + 1)
            )
        return 1 - n_phrases / len(text)

    model = train_model(spark, [(1, reference, "only")])
    actual = collect_sorted(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert [row[2] for row in actual] == pytest.approx(
        [compute_expected_score(f" {t} ") for t in texts]
    )


def test_identifies_low_resource_languages_and_scores_full_text(spark, model):
    rows = [
        (n, generate_text(1000 + n, 12, syllables))
        for n, syllables in enumerate(SYLLABLES.values())
    ]
    rows += [
        (
            3,
            generate_text(1, 2000, SYLLABLES["open"])
            + " "
            + generate_text(2, 60_000, SYLLABLES["closed"]),
        )
    ]
    rows += [(None, rows[2][1].upper()), rows[0]]
    actual = collect_sorted(
        identify_languages(documents(spark, rows), model), "doc_id", "lang_pred"
    )
    assert [lang for _, lang in actual] == [
        "eastern",
        "open",
        "open",
        "closed",
        "eastern",
        "closed",
    ]


def test_texts_without_letters_or_in_unknown_scripts_are_rejected(spark, model):
    texts = [
        None,
        "",
        " 12 + 3 \u0301 😀",
        "これは日本語の文章です",
        generate_text(999, 9, SYLLABLES["open"]),
    ]
    docs = documents(spark, enumerate(texts))
    assert collect_sorted(identify_languages(docs, model))[:3] == [
        (n, "und", 0.0) for n in range(3)
    ]
    assert collect_sorted(filter_by_language_score(docs, model)) == collect_sorted(
        docs.filter("doc_id = 4")
    )


def test_ties_break_alphabetically_by_language(spark):
    model = train_model(spark, [(1, "same", "b"), (2, "same", "a")])
    actual = collect_sorted(identify_languages(documents(spark, [(1, "same")]), model))
    assert actual == [(1, "a", pytest.approx(0.5 * 5 / 6))]


def test_max_passages_bounds_model_size(spark):
    rows = [
        (n, generate_text(n, 500, SYLLABLES[lang]), lang)
        for n in range(10)
        for lang in SYLLABLES
    ]
    assert (
        sum(train_model(spark, rows, max_passages=6).automata.value["size"].to_pylist())
        < 6 * 129
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_model(spark, rows, max_passages=2)


def test_empty_tables(spark, model):
    assert collect_sorted(identify_languages(documents(spark, []), model)) == []
    untrained_result = identify_languages(
        documents(spark, [(1, "text")]), train_model(spark, [])
    )
    assert collect_sorted(untrained_result) == [(1, "und", 0.0)]
