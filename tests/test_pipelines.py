"""Tests for tuning a custom scaler and classifier: the estimators, and grid search against plain cross-validation."""

import json
from functools import reduce
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewarden.functions.estimators import (
    BlockVotingClassifier,
    LogisticClassifier,
    MinMaxScaler,
    StandardScaler,
)
from sitewarden.jobs.learning import tune_pipeline
from sitewarden.operators import samples
from sitewarden.operators.pipelines import PipelineSearch, search_pipelines
from sitewarden.plans.learning import tune_custom_pipeline
from sitewarden.session import materialize
from sitewarden.sources import outputs
from sitewarden.sources.inputs import TRAINING_ROWS
from tests.brute_force.fleet import group_by_node, group_by, node_of
from tests.support import collect_records


def make_blob_dataset(n_rows, n_features):
    rng = np.random.default_rng(n_features)
    y = rng.choice([2, 5, 9], n_rows)
    x = (
        rng.normal(size=(10, n_features))[y] + rng.normal(size=(n_rows, n_features))
    ) * 10.0 ** np.arange(n_features)
    x[:, 0] = 0.1
    return x, y


def fit_estimator(estimator, x, y, n_blocks=1):
    model, is_final, blocks = None, False, np.array_split(np.arange(len(x)), n_blocks)
    while not is_final:
        summary = reduce(
            estimator.merge,
            (estimator.summarise(model, x[indices], y[indices]) for indices in blocks),
        )
        model, is_final = estimator.update(model, summary)
    return model


@pytest.mark.parametrize("n_blocks", [1, 7])
def test_scalers_fit_on_all_blocks(n_blocks):
    x, y = make_blob_dataset(90, 4)
    x_minmax, x_standard = (
        scaler.apply(fit_estimator(scaler, x, y, n_blocks), x)
        for scaler in (MinMaxScaler(), StandardScaler())
    )
    assert np.allclose([x_minmax.min(axis=0), x_standard.mean(axis=0)], 0)
    assert np.allclose([x_minmax.max(axis=0), x_standard.std(axis=0)], [0, 1, 1, 1])


@pytest.mark.parametrize("penalty", [1, 0.001])
def test_logistic_model_minimises_objective(penalty):
    x, y = make_blob_dataset(120, 3)
    model = fit_estimator(LogisticClassifier(penalty), x, y, n_blocks=4)

    def objective(weights):
        exp_logits = np.exp(x @ weights[:, :-1].T + weights[:, -1])
        true_class_probs = exp_logits[y[:, None] == model.classes] / exp_logits.sum(
            axis=1
        )
        return (
            -np.log(true_class_probs).mean()
            + penalty / 2 * np.square(weights[:, :-1]).sum()
        )

    deltas = 1e-4 * np.eye(model.weights.size).reshape(-1, *model.weights.shape)
    assert objective(model.weights) < min(
        objective(model.weights + delta) for delta in [*deltas, *-deltas]
    )


def test_blockwise_search_matches_plain_cross_validation(spark):
    shapes = {"narrow": (60, 3), "wide": (200, 6)}
    rows = [
        ("site", name, x.tolist(), int(y))
        for name, shape in shapes.items()
        for x, y in zip(*make_blob_dataset(*shape))
    ]
    rows += [
        ("site", "wide", [1.0], 2),
        ("site", "wide", None, 2),
        ("site", "bare", [], 2),
    ]
    rows = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], TRAINING_ROWS.schema
    )
    split_df = materialize(
        samples.split(samples.with_feature_counts(rows), n_features=F.col("n_features"))
    )
    search = PipelineSearch(
        MinMaxScaler(),
        LogisticClassifier(max_steps=3),
        {"classifier__penalty": [1, 0.001]},
    )
    results = collect_records(search_pipelines(split_df, search, block_values=300))
    assert (
        sorted((row.n_features, row.n_train + row.n_test) for row in results)
        == [(3, 60)] * 2 + [(6, 200)] * 2
    )
    fold_by_row_id = {
        row.row_id: row.fold for row in collect_records(samples.assign_folds(split_df))
    }
    samples_by_node = group_by_node(collect_records(split_df))
    for row in results:
        x, y = (
            np.array([sample[name] for sample in samples_by_node[node_of(row)]])
            for name in ("features", "target_class")
        )
        fold = np.array(
            [
                fold_by_row_id.get(sample.row_id, -1)
                for sample in samples_by_node[node_of(row)]
            ]
        )
        scaler, classifier = search.stages(json.loads(row.params))

        def accuracy(train_mask, eval_mask):
            scaled = scaler.apply(
                fit_estimator(scaler, x[train_mask], y[train_mask]), x
            )
            return np.mean(
                classifier.apply(
                    fit_estimator(classifier, scaled[train_mask], y[train_mask]),
                    scaled[eval_mask],
                )
                == y[eval_mask]
            )

        assert row.cv_accuracy == pytest.approx(
            fmean(accuracy((fold >= 0) & (fold != n), fold == n) for n in range(5))
        )
        expected = [
            accuracy(fold >= 0, eval_mask) if row.candidate_no else None
            for eval_mask in (fold >= 0, fold < 0)
        ]
        assert [row.train_accuracy, row.test_accuracy] == pytest.approx(expected)


def test_logistic_search_predicts_held_out_rows(spark, sample):
    rows = collect_records(tune_custom_pipeline(spark, sample.folder))
    cv_means = {
        penalty: fmean(row.cv_accuracy for row in group)
        for penalty, group in group_by(rows, "penalty").items()
    }
    assert (
        sorted(cv_means) == [0.001, 0.01, 0.1, 1]
        and min(cv_means, key=cv_means.get) == 1
    )
    assert fmean(row.test_accuracy for row in rows if row.is_best) > 0.88


def test_tunes_custom_fit_predict_classifier_and_publishes_best_params(
    spark, sample, out
):
    class NearestMean:
        def __init__(self, prefers):
            self.choose = {"near": np.argmin, "far": np.argmax}[prefers]

        def fit(self, x, y):
            self.classes = np.unique(y)
            self.means = np.array(
                [x[y == label].mean(axis=0) for label in self.classes]
            )

        def predict(self, x):
            return self.classes[
                self.choose(np.square(x[:, None] - self.means).sum(axis=2), axis=1)
            ]

    search = PipelineSearch(
        StandardScaler(),
        BlockVotingClassifier(NearestMean),
        {"classifier__prefers": ["far", "near"]},
    )
    store = tune_pipeline(spark, sample.folder, out, search)
    published = [
        json.loads(row.payload)["trained_params"]
        for row in collect_records(store.read(outputs.PIPELINE_OUTBOX))
    ]
    n_nodes = store.read(outputs.PIPELINE_SCORES).where("is_best").count()
    assert published and published == [{"classifier__prefers": "near"}] * n_nodes


@pytest.mark.parametrize("grid", [{"penalty": [1]}, {"classifier__penalty": []}])
def test_rejects_malformed_grid(grid):
    with pytest.raises(ValueError, match="grid"):
        PipelineSearch(MinMaxScaler(), LogisticClassifier(), grid)
