"""Queries for training, tuning and evaluating per-node classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.estimators import LogisticClassifier, MinMaxScaler
from sitewarden.jobs import learning as jobs
from sitewarden.operators import grids, messages, samples, tuning
from sitewarden.operators.pipelines import PipelineSearch
from sitewarden.plans.running import run_job
from sitewarden.sources import outputs
from sitewarden.sources.inputs import MESSAGES, NODES, TRAINING_ROWS, Inputs


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to the train or test split, or mark it as unusable."""
    training_df = Inputs(spark, data_dir).read(TRAINING_ROWS)
    usable_df = samples.split(training_df).select(
        "row_id", *NODE_KEYS, F.lit(True).alias("usable"), "split"
    )
    return usable_df.union(
        samples.unusable(training_df).select(
            "row_id", *NODE_KEYS, F.lit(False), F.lit("unusable")
        )
    )


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted mean and scale for each node and feature."""
    return run_job(jobs.fit_scalers, spark, data_dir).read(outputs.SCALERS)


def grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each node's hyperparameter grid into numbered candidates."""
    return grids.explode_candidate_params(Inputs(spark, data_dir).read(NODES))


def adaptive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next candidate values around each aggregated hyperparameter."""
    aggregated_df = messages.parse_messages_of_kind(
        Inputs(spark, data_dir).read(MESSAGES), "train"
    )
    return grids.build_adaptive_candidates(aggregated_df).select(
        "seq", "param", "value_kind", "candidates"
    )


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest per node and return its predictions for that node's samples."""
    samples_df = _load_trainable_samples(spark, data_dir)
    predictions_df = tuning.classify(samples_df, tuning.fit_classifiers(samples_df))
    return predictions_df.select(
        "row_id", *NODE_KEYS, "target_class", "split", "prediction"
    )


def cross_node_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each node's random forest on the test set of every node at the same site."""
    samples_df = _load_trainable_samples(spark, data_dir)
    return tuning.compute_transfer_accuracy(
        samples_df, tuning.fit_classifiers(samples_df)
    )


def pooled_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-node accuracy for the centralised baseline, a single random forest fitted on all nodes' data."""
    return tuning.accuracy(
        tuning.predict_with_pooled_model(Inputs(spark, data_dir).read(TRAINING_ROWS)),
        *NODE_KEYS,
        "split",
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated accuracy of every candidate in each node's grid."""
    candidates_df = grids.build_forest_candidates(Inputs(spark, data_dir).read(NODES))
    return tuning.cross_validate(
        _load_trainable_samples(spark, data_dir), candidates_df
    ).drop("n_train", "n_test")


def tune_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's best candidate and its accuracy after refitting."""
    return run_job(jobs.tune_nodes, spark, data_dir).read(outputs.TUNED_NODES)


def tune_custom_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-node scores for four penalties of a scaled logistic regression, and the best model's accuracy."""
    search = PipelineSearch(
        MinMaxScaler(),
        LogisticClassifier(),
        {"classifier__penalty": [1.0, 0.1, 0.01, 0.001]},
    )
    scores_df = run_job(jobs.tune_pipeline, spark, data_dir, search=search).read(
        outputs.PIPELINE_SCORES
    )
    penalty = F.get_json_object("params", "$.classifier__penalty").cast("double")
    return scores_df.withColumn("params", penalty).withColumnRenamed(
        "params", "penalty"
    )


def publish_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routed messages carrying each node's best parameters and each round's mean parameters."""
    return run_job(jobs.publish_params, spark, data_dir).read(
        outputs.ROUTED_PARAMS_OUTBOX
    )


def retune_from_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's best candidate from a search around the latest aggregated parameters it received."""
    retuned_df = run_job(jobs.retune_nodes, spark, data_dir).read(outputs.RETUNED_NODES)
    return retuned_df.drop("n_train", "n_test", "train_accuracy")


def federated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's best parameter values and the site mean over two tuning rounds."""
    return run_job(jobs.federated_tuning, spark, data_dir).read(outputs.TUNING_WINNERS)


def federated_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's loss under its site's shared model over ten rounds of federated averaging."""
    return run_job(jobs.federated_training, spark, data_dir).read(
        outputs.TRAINING_LOSSES
    )


def _load_trainable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.prepare_trainable_samples(Inputs(spark, data_dir).read(TRAINING_ROWS))
