"""Tests for splits, random forests and tuning: invariants on edge-case data and held-out accuracy on sample data."""

import json
import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.jobs import learning as jobs
from sitewarden.operators import forests, grids, logistic, samples, tuning
from sitewarden.operators.grids import FOREST_PARAMS
from sitewarden.plans import learning as plans
from sitewarden.sources import outputs
from sitewarden.sources.inputs import NODE_COLUMNS, NODES, TRAINING_ROWS, Inputs
from sitewarden.sources.text_files import MAX_INT32, load_grid
from tests.brute_force import federation, log
from tests.brute_force import learning as brute_force
from tests.brute_force.fleet import group_by_node, group_by, node_of
from tests.support import assert_rows_equal, collect_records


@pytest.fixture(scope="module")
def training_rows(spark, awkward):
    return Inputs(spark, awkward.folder).read(TRAINING_ROWS)


@pytest.fixture(scope="module")
def trainable(training_rows):
    return tuning.prepare_trainable_samples(training_rows)


@pytest.fixture(scope="module")
def predicted(spark, sample):
    return collect_records(plans.fit_classifier(spark, sample.folder))


@pytest.fixture(scope="module")
def searched(spark, sample):
    return collect_records(plans.grid_search(spark, sample.folder))


def accuracy(rows, split):
    return fmean(
        row.prediction == row.target_class for row in rows if row.split == split
    )


def trainable_nodes(fleet):
    return {
        node
        for node, rows in group_by_node(
            brute_force.get_valid_training_rows(fleet)
        ).items()
        if len(rows) * 4 // 5 >= 10
    }


def test_trees_learn_xor_and_respect_depth_and_leaf_size_limits(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (1500, 3)).tolist()
    params_by_node = {
        "full": (1, 20, 8),
        "stumps": (1, 20, 1),
        "shallow": (1, 1, 2),
        "leafy": (751, 1, 9),
    }
    rows = [
        (
            "site",
            name,
            n,
            point,
            int(point[0] * point[1] > 0),
            "train" if n < 1000 else "test",
            1000,
        )
        for name in params_by_node
        for n, point in enumerate(points)
    ]
    schema = f"{NODE_COLUMNS}, row_id bigint, features array<double>, target_class int, split string, n_train bigint"
    rows = spark.createDataFrame(rows, schema)
    param_rows = [
        ("site", name, 1000, *values) for name, values in params_by_node.items()
    ]
    models_df = tuning.fit_classifiers(
        rows, spark.createDataFrame(param_rows, [*NODE_KEYS, "n_train", *FOREST_PARAMS])
    )
    predictions = group_by(
        collect_records(tuning.classify(rows, models_df)), "device_id"
    )
    n_tree_nodes = {
        model.device_id: len(model.feature) for model in models_df.collect()
    }
    assert accuracy(predictions["full"], "test") > 0.95
    assert accuracy(predictions["stumps"], "test") < 0.7
    assert n_tree_nodes["shallow"] <= 7 and n_tree_nodes["leafy"] == 1


def test_classes_stay_separable_with_outlier_or_long_tail(spark):
    points = {
        "outlier": [(float(n), int(n >= 100)) for n in range(199)] + [(1e30, 1)],
        "tail": [(0.0, 0)] * 190 + [(100.0, 1)] * 5 + [(101.0, 2)] * 5,
    }
    rows = [
        ("site", name, n, [value], label, "train", 200)
        for name, node_points in points.items()
        for n, (value, label) in enumerate(node_points)
    ]
    schema = f"{NODE_COLUMNS}, row_id bigint, features array<double>, target_class int, split string, n_train bigint"
    rows = spark.createDataFrame(rows, schema)
    params_df = spark.createDataFrame(
        [("site", name, 200, 1, 20, 2) for name in points],
        [*NODE_KEYS, "n_train", *FOREST_PARAMS],
    )
    predictions = group_by(
        collect_records(tuning.classify(rows, tuning.fit_classifiers(rows, params_df))),
        "device_id",
    )
    assert {
        name: accuracy(node_rows, "train") for name, node_rows in predictions.items()
    } == {"outlier": 1, "tail": 1}


def test_split_holds_out_one_fifth_of_usable_rows_per_node(spark, awkward):
    rows = collect_records(plans.train_test_split(spark, awkward.folder))
    assert sorted(row.row_id for row in rows) == sorted(
        row.row_id for row in awkward.training_rows
    )
    assert {row.row_id for row in rows if row.usable} == {
        row.row_id for row in brute_force.get_valid_training_rows(awkward)
    }
    assert all(row.usable == (row.split != "unusable") for row in rows)
    for node_rows in group_by_node(row for row in rows if row.usable).values():
        assert sum(row.split == "test" for row in node_rows) == math.ceil(
            len(node_rows) / 5
        )


def test_split_depends_on_seed_but_not_partitioning(training_rows):
    def get_holdout_ids(df, seed):
        return {
            row.row_id
            for row in samples.split(df, seed).where("split = 'test'").collect()
        }

    assert (
        get_holdout_ids(training_rows, 42)
        == get_holdout_ids(training_rows.repartition(5), 42)
        != get_holdout_ids(training_rows, 43)
    )


def test_folds_are_balanced_and_stratified_by_class(trainable):
    rows = collect_records(samples.assign_folds(trainable))
    for group in [
        *group_by_node(rows).values(),
        *group_by(rows, "site_id", "device_id", "target_class").values(),
    ]:
        sizes = [sum(row.fold == fold for row in group) for fold in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_standardised_rows_are_centred_and_scaled_per_node(spark, awkward, out):
    rows = collect_records(
        jobs.fit_scalers(spark, awkward.folder, out).read(outputs.STANDARDISED_ROWS)
    )
    assert len(rows) == len(brute_force.get_valid_training_rows(awkward))
    for node_rows in group_by_node(rows).values():
        features = np.array([row.features for row in node_rows])
        assert np.allclose(features.mean(axis=0), 0)
        assert np.allclose(features.std(axis=0), [len(node_rows) > 1] * 12 + [0])


def test_forests_predict_held_out_rows(predicted, sample):
    expected = [
        row.row_id
        for row in brute_force.get_valid_training_rows(sample)
        if node_of(row) in group_by_node(predicted)
    ]
    assert set(group_by_node(predicted)) == trainable_nodes(sample)
    assert sorted(row.row_id for row in predicted) == sorted(expected)
    assert accuracy(predicted, "test") > 0.88
    assert accuracy(predicted, "train") > 0.97


def test_predictions_are_independent_of_test_labels_other_nodes_and_partitioning(
    trainable,
):
    def fit_predict(df):
        return {
            row.row_id: row.prediction
            for row in tuning.classify(df, tuning.fit_classifiers(df)).collect()
        }

    corrupted_label = F.when(F.col("split") == "test", 99).otherwise(
        F.col("target_class")
    )
    cam1_predictions = fit_predict(
        trainable.where("device_id = 'cam1'")
        .withColumn("target_class", corrupted_label)
        .repartition(3)
    )
    all_predictions = fit_predict(trainable)
    assert cam1_predictions and cam1_predictions.items() < all_predictions.items()
    for node_rows in group_by_node(collect_records(trainable)).values():
        assert {all_predictions[row.row_id] for row in node_rows} <= {
            row.target_class for row in node_rows if row.split == "train"
        }


def test_predictions_are_independent_of_block_size_subforest_size_and_partitioning(
    trainable, monkeypatch
):
    def fit_predict(df, **fit_kwargs):
        predictions_df = tuning.classify(df, tuning.fit_classifiers(df, **fit_kwargs))
        return {row.row_id: row.prediction for row in predictions_df.collect()}

    expected = fit_predict(trainable)
    monkeypatch.setattr(forests, "PAIRS_PER_GROVE", 150)
    assert (
        fit_predict(trainable.repartition(5), block_rows=11) == expected
        and len(expected) == trainable.count()
    )


def test_cv_scores_are_independent_of_block_size_and_depth_once_leaves_are_pure(
    spark, trainable
):
    rows = [
        ("north", "cam1", candidate_no, 1, *size)
        for candidate_no, size in enumerate([(1, 1), (15, 50), (15, MAX_INT32)])
    ]
    candidates_df = spark.createDataFrame(
        rows, ["site_id", "device_id", "candidate_no", *FOREST_PARAMS]
    )
    cv_results = [
        tuning.cross_validate(trainable, candidates_df, block_rows=block_rows)
        .orderBy("candidate_no")
        .collect()
        for block_rows in (10, 1_000)
    ]
    stump, forest, unlimited = cv_results[0]
    assert cv_results[0] == cv_results[1]
    assert (
        stump.cv_accuracy < 0.75
        and forest.cv_accuracy == unlimited.cv_accuracy > 0.8
        and forest.is_best
    )


def test_best_candidate_from_shared_forest_matches_standalone_fit(spark, trainable):
    grid = [(1, 3, 4), (1, 9, 1), (1, 1, 6), (4, 2, 1)]
    rows = [
        ("north", "cam1", candidate_no, *values)
        for candidate_no, values in enumerate(grid)
    ]
    tuned_df = tuning.tune(
        trainable,
        spark.createDataFrame(rows, [*NODE_KEYS, "candidate_no", *FOREST_PARAMS]),
    )
    (best,) = tuned_df.collect()
    standalone_predictions = collect_records(
        tuning.classify(
            trainable, tuning.fit_classifiers(trainable, spark.createDataFrame([best]))
        )
    )
    assert best.train_accuracy == pytest.approx(
        accuracy(standalone_predictions, "train")
    )
    assert best.test_accuracy == pytest.approx(accuracy(standalone_predictions, "test"))


def test_each_forest_is_evaluated_on_every_node_in_its_site(spark, sample, predicted):
    rows = collect_records(plans.cross_node_accuracy(spark, sample.folder))
    test_rows_by_node = group_by_node(row for row in predicted if row.split == "test")
    expected_pairs = [
        (site, model_device, data_device)
        for site, model_device in test_rows_by_node
        for data_site, data_device in test_rows_by_node
        if site == data_site
    ]
    assert sorted(
        (row.site_id, row.model_device, row.data_device) for row in rows
    ) == sorted(expected_pairs)
    for row in rows:
        node_rows = test_rows_by_node[row.site_id, row.data_device]
        assert row.n_test == len(node_rows)
        assert row.model_device != row.data_device or row.accuracy == pytest.approx(
            accuracy(node_rows, "test")
        )
    assert sum(row.n_right for row in rows) > 0.85 * sum(row.n_test for row in rows)


def test_pooled_forest_predicts_held_out_rows(spark, sample):
    rows = collect_records(plans.pooled_classifier(spark, sample.folder))
    test_rows = [row for row in rows if row.split == "test"]
    assert sum(row.n_rows for row in rows) == len(
        brute_force.get_valid_training_rows(sample)
    )
    assert sum(row.n_right for row in test_rows) > 0.88 * sum(
        row.n_rows for row in test_rows
    )


def test_grid_file_is_default_for_nodes_without_grid(spark, tmp_path):
    grid_file = tmp_path / "grid.yaml"
    grid_file.write_text(
        "param_grid: {min_samples_leaf: 4, n_estimators: [5, 7], max_depth: [null]}"
    )
    nodes_df = spark.createDataFrame(
        [{"device_id": "bare"}, {"device_id": "opted out", "param_grid": []}],
        NODES.schema,
    )
    candidates_df = grids.build_forest_candidates(
        grids.with_default_grid(nodes_df, load_grid(str(grid_file)))
    ).drop("site_id")
    assert candidates_df.collect() == [
        ("bare", 0, 4, 5, MAX_INT32),
        ("bare", 1, 4, 7, MAX_INT32),
    ]
    for malformed in (
        "",
        "param_grid: [",
        "param_grid: {n_estimators: [many]}",
        "param_grid: {n_estimators: [null]}",
    ):
        grid_file.write_text(malformed)
        with pytest.raises(ValueError, match="param_grid"):
            load_grid(str(grid_file))


def test_grid_search_scores_all_valid_candidates_and_selects_one_per_node(
    spark, awkward
):
    rows = collect_records(plans.grid_search(spark, awkward.folder))
    tunable_nodes = trainable_nodes(awkward) & {
        node_of(node) for node in awkward.nodes if node.param_grid is not None
    }
    expected = []
    for param_rows in group_by(
        brute_force.grid_candidates(awkward), "site_id", "device_id", "candidate_no"
    ).values():
        values = {row.param: row.param_value for row in param_rows}
        forest_params = {
            name: values.get(f"classifier__{name}") or 0 for name in FOREST_PARAMS
        }
        if node_of(param_rows[0]) in tunable_nodes and min(forest_params.values()) >= 1:
            expected.append(
                param_rows[0].pick(
                    "site_id", "device_id", "candidate_no", **forest_params
                )
            )
    assert_rows_equal([row.pick(*expected[0]) for row in rows], expected)
    for node_rows in group_by_node(rows).values():
        assert [row for row in node_rows if row.is_best] == [
            min(node_rows, key=lambda row: (-row.cv_accuracy, row.candidate_no))
        ]
        assert all(0 <= row.cv_accuracy <= 1 for row in node_rows)


def test_tuning_refits_and_publishes_best_candidates(spark, sample, searched, out):
    store = jobs.tune_nodes(spark, sample.folder, out)
    tuned = collect_records(store.read(outputs.TUNED_NODES))
    columns = ("site_id", "device_id", *FOREST_PARAMS, "cv_accuracy")
    assert_rows_equal(
        [row.pick(*columns) for row in tuned],
        [row.pick(*columns) for row in searched if row.is_best],
    )
    assert {node_of(row): row.n_candidates for row in tuned} == Counter(
        map(node_of, searched)
    )
    assert (
        fmean([row.test_accuracy for row in tuned], [row.n_test for row in tuned])
        > 0.88
    )
    published_params = {
        node_of(row): json.loads(row.payload)["trained_params"]
        for row in collect_records(store.read(outputs.TUNED_OUTBOX))
    }
    assert published_params == {
        node_of(row): {f"classifier__{name}": row[name] for name in FOREST_PARAMS}
        for row in tuned
    }
    n_unusable = len(sample.training_rows) - len(
        brute_force.get_valid_training_rows(sample)
    )
    assert store.read(outputs.quarantine_table(TRAINING_ROWS)).count() == n_unusable


def test_publish_params_routes_by_topology_and_is_idempotent(spark, awkward, out):
    jobs.publish_params(spark, awkward.folder, out)
    store = jobs.publish_params(spark, awkward.folder, out)
    messages = collect_records(store.read(outputs.ROUTED_PARAMS_OUTBOX))
    for row in messages:
        row["payload"] = json.loads(row.payload) | (
            {"ts": None} if row.kind == "agg" else {}
        )
    assert_rows_equal(
        messages,
        list(
            federation.build_param_messages(
                awkward, collect_records(store.read(outputs.TUNED_NODES))
            )
        ),
    )
    assert {(row.kind, row.target_ip is None) for row in messages} >= {
        ("train", True),
        ("train", False),
        ("agg", True),
    }


def test_retuning_centres_grid_on_latest_non_stale_message(spark, awkward):
    grid_rows = group_by(brute_force.adaptive_grid(awkward), "seq", "param")
    latest_ts_by_sender = {}
    expected = {}
    for message in log.get_valid_messages(awkward, "train"):
        grid = [
            row.candidates
            for name in FOREST_PARAMS
            for row in grid_rows[message.seq, f"classifier__{name}"]
        ]
        sender_key = (*node_of(message), message.sender)
        is_valid_grid = len(grid) == 3 and all(
            values and min(values) >= 1 for values in grid
        )
        if is_valid_grid and message.sent_ts > latest_ts_by_sender.get(
            sender_key, -math.inf
        ):
            latest_ts_by_sender[sender_key], expected[node_of(message)] = (
                message.sent_ts,
                (message.seq, grid),
            )
    rows = collect_records(plans.retune_from_aggregates(spark, awkward.folder))
    assert sorted(map(node_of, rows)) == sorted(
        trainable_nodes(awkward) & set(expected)
    )
    for row in rows:
        seq, grid = expected[node_of(row)]
        assert (row.seq, row.n_candidates) == (
            seq,
            math.prod(len(set(values)) for values in grid),
        )
        assert all(
            row[name] in values
            for name, values in zip(FOREST_PARAMS, grid, strict=True)
        )
    assert fmean(row.test_accuracy for row in rows) > 0.7


def test_federated_tuning_resumes_and_centres_next_grid_on_site_mean(
    spark, sample, searched, out
):
    jobs.federated_tuning(spark, sample.folder, out, n_rounds=1)
    rows = collect_records(
        jobs.federated_tuning(spark, sample.folder, out, n_rounds=2).read(
            outputs.TUNING_WINNERS
        )
    )
    first_round = {
        (*node_of(row), row.param): row.best_value for row in rows if row.round_no == 1
    }
    best_candidates = [row for row in searched if row.is_best]
    assert first_round == {
        (*node_of(row), f"classifier__{name}"): row[name]
        for row in best_candidates
        for name in FOREST_PARAMS
    }
    assert len(rows) == 2 * len(first_round)
    groups = group_by(rows, "site_id", "param", "round_no")
    for (site_id, param, round_no), group in groups.items():
        assert {(row.n_nodes, row.site_mean) for row in group} == {
            (len(group), fmean(row.best_value for row in group))
        }
        grid = brute_force.get_neighboring_values(
            groups[site_id, param, 1][0].site_mean
        )
        assert round_no == 1 or all(row.best_value in grid for row in group)
    assert fmean(row.cv_accuracy for row in rows if row.round_no == 2) > 0.88


def test_training_matches_reference_when_nodes_span_multiple_blocks(
    training_rows, awkward
):
    usable_df = samples.usable(training_rows)
    with logistic.packed(
        samples.standardise(usable_df, samples.scalers(usable_df)), block_rows=25
    ) as blocks:
        assert blocks.has_split_nodes
        models_df = logistic.train_round(
            blocks, logistic.init_models(usable_df), n_steps=3, step_size=0.5
        )
        losses = collect_records(
            logistic.compute_losses(blocks, models_df.withColumn("round_no", F.lit(1)))
        )
    assert_rows_equal(
        losses,
        [
            row
            for row in brute_force.federated_training(awkward)
            if row["round_no"] == 1
        ],
    )


def test_federated_training_resumes_after_last_completed_round(
    spark, awkward, out, monkeypatch
):
    jobs.federated_training(spark, awkward.folder, out, n_rounds=2)
    calls, train_round = [], logistic.train_round
    monkeypatch.setattr(
        logistic, "train_round", lambda *args: calls.append(1) or train_round(*args)
    )
    losses = collect_records(
        jobs.federated_training(spark, awkward.folder, out, n_rounds=3).read(
            outputs.TRAINING_LOSSES
        )
    )
    assert len(calls) == 1
    assert_rows_equal(
        losses,
        [
            row
            for row in brute_force.federated_training(awkward)
            if row["round_no"] <= 3
        ],
    )
