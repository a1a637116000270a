import zlib

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm.quality import (
    QUALITY_METRICS,
    fit_weights,
    score_quality,
    log_strength,
)
from logtally.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id bigint, quality int", rows))


def make_mixed_corpus():
    """Return rows with clean text for even IDs and deliberately corrupted text for odd IDs."""
    texts = [(n, generate_text(n, 20 + n)) for n in range(200)]
    return [
        (n, text.upper().replace(" ", "?! ") if n % 2 else text) for n, text in texts
    ]


def test_held_out_accuracy_on_sample(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = collect_sorted(quality_scores(spark, medium_dir))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        is_correct = [
            row[3] == label for row in rows if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_fitted_strengths_recover_pairwise_preference_odds(spark):
    strong = [0.9] * len(QUALITY_METRICS)
    weak = [0.1] * len(QUALITY_METRICS)
    preference_pairs = {
        "better": [strong] * 750 + [weak] * 250,
        "worse": [weak] * 750 + [strong] * 250,
    }
    weights = fit_weights(spark.createDataFrame(pa.table(preference_pairs)))
    metrics_df = spark.createDataFrame(pa.table({"measures": [strong, weak]}))
    (high,), (low,) = metrics_df.select(log_strength(weights)).collect()
    assert np.exp(high - low) == pytest.approx(3, rel=0.01)


def test_edge_case_rows_and_labels(any_spark):
    rows = [*make_mixed_corpus(), (500, generate_text(0, 60_000)), *EDGE_CASE_ROWS]
    labels = [(n, 1 - n % 2) for n in range(0, 200, 3)]
    labels += [(0, 1), (1, 0), (1, 1), (2, None), (None, 0), (777, 0)]
    scores = score_quality(
        documents(any_spark, rows), make_labels_df(any_spark, labels)
    )
    actual = collect_sorted(scores, "doc_id", "score")
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    score_by_id = dict(actual)
    assert [n for n in range(200) if score_by_id[n] >= 0.5] == list(range(0, 200, 2))
    assert score_by_id[9001] == score_by_id[9002] and score_by_id[500] >= 0.5


def test_drop_share_sets_threshold_quantile(spark):
    labels = make_labels_df(spark, [(n, int(n > 100)) for n in range(200)])
    scores = score_quality(
        documents(spark, make_mixed_corpus()), labels, drop_share=0.2
    )
    assert scores.filter("score < 0.5").count() == pytest.approx(40, abs=1)


@pytest.mark.parametrize(("labels", "passing"), [([], 2), ([(1, 1)], 2), ([(1, 0)], 0)])
def test_documents_score_equally_without_preference_pairs(spark, labels, passing):
    scores = score_quality(
        documents(spark, [(1, "a"), (2, "B!")]), make_labels_df(spark, labels)
    )
    assert scores.filter("strength = 0 AND score >= 0.5").count() == passing


def test_empty_table(spark):
    assert (
        collect_sorted(
            score_quality(documents(spark, []), make_labels_df(spark, [(1, 1)]))
        )
        == []
    )
