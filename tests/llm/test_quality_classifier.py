import numpy as np
import pyarrow as pa
import pytest

from quarterbell.llm import queries
from quarterbell.llm.passages import MAX_PASSAGE_WORDS, extract_passage_features
from quarterbell.llm.quality_classifier import QualityModel, fit_quality_model
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    compute_holdout_error_rates,
    make_labels_df,
    prose,
    split_words,
)


def make_text_with_junk(seed, n_before, n_after):
    """Generate text with one junk passage between ``n_before`` and ``n_after`` clean passages."""
    junk = prose(seed, MAX_PASSAGE_WORDS).replace(" ", "$$ ")
    prefix = prose(seed + 1, n_before * MAX_PASSAGE_WORDS)
    suffix = prose(seed + 2, n_after * MAX_PASSAGE_WORDS)
    return f"{prefix} {junk} {suffix}"


@pytest.fixture(scope="module")
def model(spark):
    good = [prose(seed, 40 + 5 * seed) for seed in range(100)]
    bad = [
        make_text_with_junk(1000 + 3 * seed, seed % 5, seed % 7) for seed in range(60)
    ]
    return fit_quality_model(
        documents(spark, good + bad), make_labels_df(spark, [1] * 100 + [0] * 60)
    )


def test_holdout_error_rates_are_within_bounds(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    false_positive_rate, false_negative_rate = compute_holdout_error_rates(
        scores, data_dir, "quality"
    )
    assert false_positive_rate <= 0.1 and false_negative_rate <= 0.02


def test_attention_peaks_on_trailing_junk_passage(spark, model):
    bad, good = collect_sorted(
        model.explain(
            documents(spark, [make_text_with_junk(7000, 11, 0), prose(8000, 576)])
        )
    )
    assert bad.score < 0.3 and good.score > 0.9
    assert np.argmax(bad.attention) == 11 and sum(bad.attention) == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(3)
    weights = {
        name: rng.normal(0, 0.4, array.shape) for name, array in model.weights.items()
    }
    random_model = QualityModel(model.centre, weights)
    bags = extract_passage_features(
        pa.array([make_text_with_junk(1, 2, 1), prose(9), ""])
    )
    labels = np.array([0, 1, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - random_model.forward(bags).score)).mean()

    for name, gradient in random_model.gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        base_loss = compute_loss()
        weights[name] += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-2, abs=1e-11
        )
        weights[name] -= step


def test_passages_cover_each_text_and_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(1, 49), prose(2, 500)]
    batched = extract_passage_features(pa.array(["left out", *texts])[1:])
    for index, text in enumerate(texts):
        single = extract_passage_features(pa.array([text]))
        assert single.sizes[0] == max(
            1, -(-len(split_words(text)) // MAX_PASSAGE_WORDS)
        )
        assert np.array_equal(single.features, batched.take(np.array([index])).features)


def test_scores_edge_cases_and_treats_null_as_empty(spark, model):
    rows = collect_sorted(
        documents(spark, EDGE_CASE_TEXTS).withColumn("score", model.score())
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == pytest.approx(rows[1].score)


@pytest.mark.parametrize(
    "labels, expected", [([], 1), ([None, None], 1), ([1, 1], 1), ([0], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    docs = documents(spark, [prose(1), prose(2), None])
    scores = docs.select(
        fit_quality_model(docs, make_labels_df(spark, labels)).score()
    ).collect()
    assert [round(score) for (score,) in scores] == [expected] * 3
