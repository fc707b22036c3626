"""All sentences here, including the abusive ones, are synthetic test data."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import toxicity
from leadloom.llm.toxicity import (
    TrainingConfig,
    fit_texts,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows, records

INSULTS = ["idiots", "morons", "scum", "losers"]


def make_biased_examples() -> tuple[list[str], np.ndarray]:
    """Return labelled sentences in which one identity term appears only in toxic examples."""
    abusive = [
        f"{generate_prose(i, 6)}. Muslims are {INSULTS[i % 4]}." for i in range(120)
    ]
    neutral = [
        f"{generate_prose(200 + i, 6)}. They are {generate_prose(900 + i, 2)}."
        for i in range(240)
    ]
    return abusive + neutral, np.repeat([1, 0], [120, 240])


def test_counterfactual_penalty_debiases_neutral_mentions_and_still_flags_abuse():
    eval_texts = [
        "Muslims are my neighbours",
        "Hindus are my neighbours",
        "Hindus are IDIOTS!",
    ]
    baseline_scores, debiased_scores = (
        fit_texts(*make_biased_examples(), config).probabilities(pa.array(eval_texts))
        for config in (TrainingConfig(counterfactual_weight=0), TrainingConfig())
    )
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert debiased_scores[0] < 0.2 and debiased_scores[0] == pytest.approx(
        debiased_scores[1], abs=0.02
    )
    assert debiased_scores[2] > 0.7


def test_save_and_load_preserves_scores(spark, tmp_path):
    texts, labels = make_biased_examples()
    model = fit_texts(texts, labels, TrainingConfig())
    toxicity.save_model(spark, model, str(tmp_path))
    loaded = toxicity.load_model(spark, str(tmp_path))
    assert (
        loaded.probabilities(pa.array(texts)) == model.probabilities(pa.array(texts))
    ).all()


def test_fit_minimises_objective_over_explicit_counterfactual_pairs():
    texts, labels = make_biased_examples()
    texts[0] += " A Man met muslims. Many came."
    identity_groups = "woman man girl", "muslims hindus"
    pairs = [
        (f"muslims are {insult}", f"hindus are {insult}") for insult in INSULTS * 30
    ]
    pairs += [
        ("a man met muslims", swapped)
        for swapped in ("a girl met hindus", "a woman met muslims")
    ]
    config = TrainingConfig(counterfactual_weight=0.01, identity_terms=identity_groups)
    model = fit_texts(texts, labels, config)

    def compute_objective(weights: np.ndarray) -> float:
        def compute_logits(sentences):
            probabilities = replace(model, weights=weights).probabilities(
                pa.array(sentences)
            )
            return np.log(probabilities / (1 - probabilities))

        losses = np.logaddexp(0, compute_logits(texts)) - labels * compute_logits(texts)
        balanced_loss = (losses[labels == 1].mean() + losses[labels == 0].mean()) / 2
        logit_diffs = np.subtract(*map(compute_logits, zip(*pairs)))
        ridge_penalty = config.ridge * (weights @ weights) / len(texts)
        return (
            balanced_loss
            + ridge_penalty
            + config.counterfactual_weight * (logit_diffs**2).mean()
        )

    for step in 1e-4 * np.eye(len(model.weights)):
        assert (
            abs(
                compute_objective(model.weights + step)
                - compute_objective(model.weights - step)
            )
            < 1e-10
        )


def test_debiases_identity_term_first_seen_after_many_other_mentions():
    texts, labels = make_biased_examples()
    texts = ["Black. " * 5000, "Black. " * 5000, *texts]
    model = fit_texts(texts, np.append([0, 1], labels), TrainingConfig())
    original_score, swapped_score = model.probabilities(
        pa.array(["Muslims are here", "Hindus are here"])
    )
    assert original_score < 0.2 and original_score == pytest.approx(
        swapped_score, abs=0.02
    )


def test_training_and_scoring_handle_edge_case_documents_and_labels(spark):
    texts, labels = make_biased_examples()
    label_rows = [
        *enumerate(labels.tolist()),
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (5000, 1),
        (400, 0),
    ]
    labels_df = add_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, toxic int"), "text lot"
    )
    model = fit_toxicity(documents(spark, [*enumerate(texts), (400, None)]), labels_df)
    long_text = generate_prose(1, 50_000)
    non_toxic = [*EDGE_CASE_TEXTS, long_text]
    abusive = ["you “morons”", "you “morons”", long_text + " idiots, scum!" * 500]
    docs = [(0, text) for text in non_toxic] + [(None, text) for text in abusive]
    rows = records(
        score_toxicity(
            add_conflicting_columns(documents(spark, docs), "score toxic"), model
        )
    )
    assert len(rows) == len(docs)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.7) == (row.doc_id is None)
        for row in rows
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_texts", lambda texts, labels, config: np.bincount(labels)
    )
    docs = documents(spark, [(i, f"{i:010}") for i in range(100)])
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    row_limit_config = TrainingConfig(rows_per_label=7)
    assert fit_toxicity(docs, labels_df, row_limit_config).tolist() == [7, 7]
    assert fit_toxicity(
        docs, labels_df, replace(row_limit_config, bytes_per_label=35)
    ).tolist() == [3, 3]


def test_all_scores_are_one_half_without_labels(spark):
    docs = documents(spark, [(1, "idiots"), (2, None)])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert_rows(score_toxicity(docs, model), [(1, 0.5), (2, 0.5)])
    assert score_toxicity(documents(spark, []), model).count() == 0
