"""Tests for the factorisation machine: predictions, gradients, training and data sampling."""

from itertools import combinations

import numpy as np
import pytest

from odowatch.llm import quality
from odowatch.llm.arrays import SparseRows
from odowatch.llm.quality import (
    QualityModel,
    QualityTrainingConfig,
    fit_quality,
    score_quality,
)
from odowatch.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"
MATRIX = SparseRows(
    np.array([0, 4]), np.array([0, 2, 3, 5]), np.array([0.5, -1.0, 2.0, 0.3])
)


def random_model():
    return QualityModel(
        (), 0, 1, np.array([0.2]), np.random.default_rng(0).normal(0, 0.4, (6, 4))
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    model = random_model()
    entries = [
        model.parameters[column] * x for column, x in zip(MATRIX.columns, MATRIX.values)
    ]
    pairwise_sum = sum(left[1:] @ right[1:] for left, right in combinations(entries, 2))
    logit = 0.2 + sum(entry[0] for entry in entries) + pairwise_sum
    assert model.predict(MATRIX)[0] == pytest.approx([1 / (1 + np.exp(-logit))])


def test_gradient_matches_finite_differences():
    model = random_model()
    _, gradient = quality._compute_gradients(model, MATRIX, np.array([1]), penalty=0)
    loss = -np.log(model.predict(MATRIX)[0][0])
    for index in np.ndindex(gradient.shape):
        perturbed_model = random_model()
        perturbed_model.parameters[index] += 1e-6
        numerical_gradient = (
            -np.log(perturbed_model.predict(MATRIX)[0][0]) - loss
        ) / 1e-6
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_learns_xor_feature_interaction(spark):
    generator = TextGenerator(2)
    texts = [f"{['red', 'big'][n % 2]} {generator.text(3)}" for n in range(800)]
    rows = [(n, text, "en", "ab"[n // 2 % 2]) for n, text in enumerate(texts)]
    true_labels = {n: n % 2 ^ n // 2 % 2 for n in range(800)}
    docs = documents(spark, rows)
    labels = table(spark, LABEL_SCHEMA, list(true_labels.items())[:600])
    scores = collect_by_id(score_quality(docs, fit_quality(docs, labels, ["source"])))
    assert (
        np.mean([(scores[n]["score"] > 0.5) == true_labels[n] for n in range(600, 800)])
        >= 0.95
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    generator = TextGenerator(3)
    docs = documents(spark, [(n, generator.text(50)) for n in range(200)])
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(400)])

    def collect_sample(df, config):
        return sorted(
            quality._sample_examples(df, labels, (), config, materialize).collect()
        )

    sample = collect_sample(docs, QualityTrainingConfig(max_rows=30))
    assert len(sample) == 30
    duplicated_docs = docs.union(docs).repartition(5)
    byte_limited_sample = collect_sample(
        duplicated_docs, QualityTrainingConfig(max_rows=30, max_bytes=3000)
    )
    assert 0 < sum(len(row.hashed) for row in byte_limited_sample) <= 3000
    assert byte_limited_sample == sample[: len(byte_limited_sample)]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, EDGE_CASE_TEXTS[3])]
    docs = with_conflicting_columns(documents(spark, rows), "Score", "quality", "tags")
    labels = [
        (0, 0),
        (3, 1),
        (3, 1),
        (4, None),
        (5, 0),
        (5, 1),
        (7, 0),
        (8, 1),
        (None, 1),
    ]
    model = fit_quality(
        docs,
        table(spark, LABEL_SCHEMA, labels),
        ["n_chars"],
        QualityTrainingConfig(steps=20),
    )
    scored_df = score_quality(docs, model)
    scores = {doc_id: row["score"] for doc_id, row in collect_by_id(scored_df).items()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] < 0.5 < scores[3]
    assert scored_df.count() == len(rows) and preserves_conflicting_columns(
        scored_df, "quality", "tags"
    )

    untrained_model = fit_quality(docs, table(spark, LABEL_SCHEMA, []))
    assert set(
        collect_sorted_rows(score_quality(docs, untrained_model).select("score"))
    ) == {(0.5,)}
