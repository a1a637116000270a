"""Tests for the classifier, forecast and theme models, using held-out and synthetic data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from logtally.operators import themes
from logtally.operators.classifier import NaiveBayes
from logtally.operators.forecast import forecast_volumes
from logtally.operators.spreading import BROADCAST_LIMIT_SETTING
from logtally.plans import log, models
from tests.support import (
    at,
    write_data_dir,
    make_df,
    collect_dict,
    message,
    read_message_set,
    overridden,
    reference_split_words,
    collect_sorted,
)

LABELLED_SCHEMA = "label string, text string"


def get_message_words(msg) -> list[str]:
    return [word for word in reference_split_words(msg.msg_value) if word]


def reference_naive_bayes(training_messages):
    """Fit naive Bayes in pure Python; return a function from words to log scores per family."""
    doc_counts = Counter()
    word_counts = defaultdict(Counter)
    for msg in training_messages:
        family = msg.topic.partition(".")[0]
        doc_counts[family] += 1
        word_counts[family].update(get_message_words(msg))
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        family: word_counts[family].total() + len(vocabulary) for family in doc_counts
    }
    return lambda words: {
        family: math.log(doc_counts[family])
        + sum(
            math.log((word_counts[family][word] + 1) / total)
            for word in words
            if word in vocabulary
        )
        for family, total in smoothed_totals.items()
    }


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_classifier_predicts_most_likely_family_for_held_out_messages(
    strained_spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    messages = [msg for msg in read_message_set(data_dir) if get_message_words(msg)]
    held_out = sorted(msg for msg in messages if not msg.msg_offset % 5)
    score_words = reference_naive_bayes(msg for msg in messages if msg.msg_offset % 5)
    predictions = collect_sorted(
        models.topic_family_classifier(strained_spark, data_dir)
    )
    for msg, (*message_id, family, predicted) in zip(
        held_out, predictions, strict=True
    ):
        scores = score_words(get_message_words(msg))
        assert (*message_id, family) == (*msg[:3], msg.topic.partition(".")[0])
        assert scores[predicted] == pytest.approx(max(scores.values()))


def test_reloaded_model_distinguishes_many_labels(spark, folder):
    train_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [(f"label {n}", f"common own{n} own{n}") for n in range(40)],
    )
    NaiveBayes.fit(train_df, "text", "label").save(folder)
    input_df = train_df.withColumnRenamed("label", "truth")
    predictions = collect_sorted(
        NaiveBayes.load(spark, folder).predict(input_df, "text", ["truth"])
    )
    assert predictions == collect_sorted(train_df, "label", "label")


def test_model_fit_on_empty_data_predicts_null(spark):
    model = NaiveBayes.fit(make_df(spark, LABELLED_SCHEMA, []), "text", "label")
    input_df = make_df(spark, "id int, text string", [(1, "a")])
    assert collect_sorted(model.predict(input_df, "text", ["id"])) == [(1, None)]


def test_forecast_is_no_worse_than_recent_mean_baseline(spark, medium_dir):
    forecasts = log.topic_volume_forecast(spark, medium_dir).collect()
    volumes = Counter(
        (msg.topic, msg.appended_at.replace(second=0, microsecond=0))
        for msg in read_message_set(medium_dir)
    )
    last_minute = max(minute for _, minute in volumes)
    test_minutes, recent_minutes = (
        [last_minute - timedelta(minutes=n) for n in lags]
        for lags in (range(5), range(5, 15))
    )
    topics = {topic for topic, minute in volumes if minute not in test_minutes}
    actuals = sorted(
        (t, minute, volumes[t, minute]) for t in topics for minute in test_minutes
    )
    assert sorted(row[:3] for row in forecasts) == actuals
    baseline = {
        topic: sum(volumes[topic, minute] for minute in recent_minutes) / 10
        for topic in topics
    }
    forecast_error = sum(abs(row.actual - row.forecast) for row in forecasts)
    assert forecast_error <= sum(
        abs(row.actual - baseline[row.topic]) for row in forecasts
    )


def test_forecast_follows_trends_but_not_bursts_or_future_data(spark):
    series = {
        "steady": [50] * 10 + [9999],
        "burst": [10] * 9 + [110],
        "rising": range(100, 1100, 100),
        "dying": [900, 700, 500, 300, 100],
        "new": [0] * 10 + [5],
    }
    rows = [(topic, i, n) for topic in series for i, n in enumerate(series[topic]) if n]
    volumes_df = make_df(
        spark, "topic string, interval_no bigint, messages bigint", rows
    )
    forecasts = collect_dict(
        forecast_volumes(volumes_df, 10, 1, decays=[1.0]), "topic", "forecast"
    )
    assert 950 < forecasts.pop("rising") < 1100
    assert forecasts == pytest.approx({"steady": 50, "burst": 20, "dying": 0}, abs=1e-9)


def test_forecast_training_includes_oldest_minute_and_excludes_holdout(spark, tmp_path):
    def run_forecast(name: str, volumes: list[int]) -> list[float]:
        minutes = [
            minute for minute, volume in enumerate(volumes) for _ in range(volume)
        ]
        messages = [
            message(offset, second=60 * minute) for offset, minute in enumerate(minutes)
        ]
        data_dir = write_data_dir(tmp_path / name, log_messages=messages)
        return [
            row[-1]
            for row in collect_sorted(log.topic_volume_forecast(spark, data_dir))
        ]

    assert run_forecast("late rush", [5] * 25 + [900] * 5) == pytest.approx([5] * 5)
    assert min(run_forecast("early rush", [9000] + [5] * 29)) > 5.1


def test_separates_themes_covering_under_two_percent_of_files(spark, tmp_path):
    rng, theme_sizes = Random(7), [38, 38, *[320] * 6]

    def generate_text(theme: int) -> str:
        stems = rng.choices([f"t{theme}w", "common"], k=60)
        return " ".join(f"{stem}{rng.randrange(150)}" for stem in stems)

    files = [
        (f"{t}/{n}", at(0), generate_text(t))
        for t, size in enumerate(theme_sizes)
        for n in range(size)
    ]
    mixtures_df = models.file_themes(spark, write_data_dir(tmp_path, text_files=files))
    dominant_counts = Counter(
        (path[0], theme)
        for path, theme, *_ in mixtures_df.filter("share > 0.5").collect()
    )
    assert sorted(dominant_counts.values()) == theme_sizes
    assert len({theme for _, theme in dominant_counts}) == len(theme_sizes)


def test_recovers_synthetic_themes_and_mixtures(spark, tmp_path):
    rng = Random(6)
    true_themes = ["sea", "farm", "city"]

    def generate_text(*stems: str) -> str:
        choices = [*stems, "the"]
        return " ".join(f"{rng.choice(choices)}{rng.randrange(25)}" for _ in range(90))

    texts = {
        f"{stem}/{n}": generate_text(stem) for stem in true_themes for n in range(30)
    }
    texts |= {
        "both": generate_text("sea", "farm"),
        "lone": "unique",
        "blank": " - ",
        "missing": None,
    }
    data_dir = write_data_dir(
        tmp_path, text_files=[(path, at(0), texts[path]) for path in texts]
    )
    mixtures = defaultdict(Counter)
    for path, _, share, keywords in models.file_themes(
        spark, data_dir, themes=3
    ).collect():
        stem = keywords and keywords.split()[0].rstrip("0123456789")
        mixtures[path][stem] += share

    assert [mixtures[path].total() for path in texts] == pytest.approx(
        [1] * len(mixtures)
    )
    assert all(
        mixtures[f"{stem}/{n}"][stem] > 0.9 for stem in true_themes for n in range(30)
    )
    assert min(mixtures["both"]["sea"], mixtures["both"]["farm"]) > 0.3
    assert mixtures["blank"] == mixtures["missing"] == {None: 1}


@pytest.mark.parametrize("files", [1, 12])
def test_identical_documents_have_single_theme(spark, tmp_path, files):
    data_dir = write_data_dir(
        tmp_path, text_files=[(str(n), at(0), "same words") for n in range(files)]
    )
    assert (
        collect_sorted(models.file_themes(spark, data_dir), "theme", "share")
        == [(0, 1)] * files
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "1000"])
def test_later_iterations_process_only_words_of_reassigned_documents(
    spark, monkeypatch, broadcast_limit
):
    rng = Random(3)
    docs = [
        [f"own{n}", *(f"w{rng.randrange(12)}" for _ in range(4))] for n in range(60)
    ]
    vocabulary = sorted({word for doc in docs for word in doc})
    counts = np.array([[doc.count(word) for word in vocabulary] for doc in docs])
    tfidf = (
        (counts > 0)
        * (1 + np.log(counts.clip(1)))
        * np.log(61 / (counts > 0).sum(axis=0))
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    initial_themes = np.array([0] * 40 + [1] * 15 + [2] * 5)
    expected, reassigned_counts = initial_themes, []
    while not reassigned_counts or reassigned_counts[-1]:
        centroids = np.eye(3)[expected].T @ tfidf
        nearest = (tfidf @ centroids.T / np.linalg.norm(centroids, axis=1)).argmax(
            axis=1
        )
        reassigned_counts.append((nearest != expected).sum())
        expected = nearest
    assert len(reassigned_counts) > 2

    texts = [(n, " ".join(doc)) for n, doc in enumerate(docs)]
    terms_df = themes._compute_tfidf(make_df(spark, "text int, body string", texts))
    initial_df = make_df(
        spark, "text int, theme int", enumerate(initial_themes.tolist())
    )
    assignments_df = (
        terms_df.drop("word", "word_no", "n", "weight")
        .distinct()
        .join(initial_df, "text")
    )
    original_materialize = themes.materialize
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(themes, "materialize", materialize_spy)
    with overridden(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert collect_sorted(
            themes._refine_theme_assignments(terms_df, assignments_df, 3, 0.0)
        ) == list(enumerate(expected))
    first_count, *later_counts = [
        df.count() for df in materialized_dfs if df.columns[0].startswith("word")
    ]
    assert first_count == len(vocabulary)
    assert all(
        count <= 12 + reassigned
        for count, reassigned in zip(later_counts, reassigned_counts[:-1], strict=True)
    )
