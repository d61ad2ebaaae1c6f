"""Queries for aggregation rounds, model weights, validation scores and model gating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.jobs import cycle as cycle_jobs
from sitewarden.jobs import detector_gates
from sitewarden.jobs import federation as jobs
from sitewarden.operators import annotations, messages, peers, rounds, scoring, weights
from sitewarden.operators.arrivals import split_into_periods
from sitewarden.plans.running import run_job, run_stream
from sitewarden.session import materialize, new_scratch_folder
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    LABEL_FILES,
    MESSAGES,
    MODEL_UPDATES,
    NODES,
    PREDICTIONS,
    TENSORS,
    Inputs,
)
from sitewarden.sources.store import Store
from sitewarden.streaming.federation import (
    FreshUpdateStream,
    GateStream,
    ParamAggregatorStream,
    WeightAggregatorStream,
)


def quorum_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the receiver of each model message had a quorum of known peers at arrival time."""
    inputs = Inputs(spark, data_dir)
    updates = inputs.read(MODEL_UPDATES).select(*messages.LOG_ID_COLUMNS)
    return peers.with_quorum(updates, _load_rosters(inputs), inputs.read(NODES)).drop(
        "arrival_ts"
    )


def drop_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out replayed and out-of-order model messages."""
    return rounds.drop_stale(Inputs(spark, data_dir).read(MODEL_UPDATES)).drop(
        "arrival_ts"
    )


def stream_drop_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``drop_stale`` over the model messages."""
    return (
        run_stream(FreshUpdateStream, spark, data_dir)
        .read(outputs.FRESH_UPDATES)
        .drop("arrival_ts")
    )


def assign_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model update to an aggregation round."""
    assigned_updates = _assign_weight_rounds(Inputs(spark, data_dir))
    return rounds.filter_round_updates(assigned_updates).select(
        "seq", *NODE_KEYS, "sender", "round_seq", "close_ts"
    )


def replay_safe_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rounds after dropping replayed messages, so that no update is averaged twice."""
    inputs = Inputs(spark, data_dir)
    fresh_updates = materialize(
        rounds.drop_stale(inputs.read(MODEL_UPDATES).where(F.col("kind") == "agg"))
    )
    return rounds.compute_round_sizes(_assign_weight_rounds(inputs, fresh_updates))


def latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update per round and sender, with senders ranked by first appearance."""
    members = rounds.get_round_members(
        _assign_weight_rounds(Inputs(spark, data_dir)), "model_id"
    )
    return members.select(
        "round_seq",
        "sender",
        *NODE_KEYS,
        "seq",
        "ts",
        "model_id",
        "n_updates",
        "node_order",
    )


def round_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of each sender's updates at each aggregator."""
    return rounds.participation(_assign_weight_rounds(Inputs(spark, data_dir)))


def route_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination addresses for each round's result."""
    inputs = Inputs(spark, data_dir)
    round_results = materialize(
        rounds.filter_round_openers(_assign_weight_rounds(inputs)).select(
            *rounds.ROUND_COLUMNS
        )
    )
    routed_results = peers.route_results(
        round_results,
        "close_ts",
        "round_seq",
        "train",
        _load_rosters(inputs),
        inputs.read(NODES),
    )
    return routed_results.select(
        "round_seq", "copy_no", *NODE_KEYS, "target_ip", "topic"
    )


def average_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's averaged model as one row per weight."""
    return weights.elements(
        run_job(jobs.average_weights, spark, data_dir).read(outputs.AVERAGED_MODELS)
    )


def stream_average_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``average_weights`` over the model updates."""
    store = run_stream(WeightAggregatorStream, spark, data_dir, input_dir=data_dir)
    return weights.elements(store.read(outputs.AVERAGED_MODELS))


def deploy_averaged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay each round's averaged model on its aggregator's base model and return all resulting chunks."""
    store = run_job(jobs.deploy_averaged_models, spark, data_dir)
    deployed_chunks = store.read(outputs.DEPLOYED_MODELS).join(
        store.read(outputs.DEPLOYMENTS), "model_id"
    )
    return deployed_chunks.select(
        "round_seq",
        *weights.CHUNK_KEYS,
        "origin",
        "dtype",
        "shape",
        "float_values",
        "int_values",
    )


def weight_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each member's model and its round's average."""
    inputs = Inputs(spark, data_dir)
    members = materialize(
        rounds.get_round_members(_assign_weight_rounds(inputs), "model_id")
    )
    tensors = inputs.read(TENSORS)
    return weights.compute_divergence(
        members, tensors, weights.federated_average(members, tensors).chunks
    )


def model_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-chunk digests of the checkpoints nodes save after overlaying a received model on their base model."""
    checkpoints = run_job(jobs.save_checkpoints, spark, data_dir).read(
        outputs.MODEL_CHECKPOINTS
    )
    return weights.with_chunk_digests(checkpoints).select(
        "seq", *weights.CHUNK_KEYS, "origin", "n_floats", "float_sum", "int_values"
    )


def aggregate_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each hyperparameter per round."""
    return _read_param_means(run_job(jobs.aggregate_params, spark, data_dir))


def stream_aggregate_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``aggregate_params`` over the broker log."""
    return _read_param_means(
        run_stream(ParamAggregatorStream, spark, data_dir, input_dir=data_dir)
    )


def param_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each hyperparameter's value per round by majority vote."""
    majority_params = run_job(
        jobs.aggregate_params, spark, data_dir, aggregator="majority"
    ).read(outputs.COMBINED_PARAMS)
    return majority_params.select(
        "round_seq",
        "param",
        "value_kind",
        "number_value",
        "text_value",
        "n_votes",
        F.col("n_values").alias("n_voters"),
    )


def annotations_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ground-truth boxes with their class names."""
    return run_job(jobs.scan_annotations, spark, data_dir).read(outputs.ANNOTATIONS)


def predict_validation_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each node's detector on its site's validation images and return the predicted boxes."""
    boxes = run_job(cycle_jobs.predict_validation_images, spark, data_dir).read(
        outputs.VALIDATION_PREDICTIONS
    )
    return boxes.select(
        *outputs.VALIDATION_PREDICTIONS.key, *annotations.BOX_COLUMNS, "confidence"
    )


def federated_detector_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's decision on every averaged model it receives over three average-and-validate iterations."""
    return (
        run_job(detector_gates.detector_cycle, spark, data_dir)
        .read(outputs.TURN_DECISIONS)
        .drop("model_id")
    )


def gate_fresh_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run inference with each logged round's averaged model and return every receiving node's gate decision."""
    return (
        run_job(detector_gates.gate_averages, spark, data_dir)
        .read(outputs.FRESH_DECISIONS)
        .drop("model_id")
    )


def match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each predicted box matches a ground-truth validation box."""
    return scoring.match_predictions(*_load_validation_data(spark, data_dir)).select(
        "seq", *scoring.MODEL_KEYS, "iou", "is_hit"
    )


def class_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class average precision at an IoU threshold of 0.5."""
    return scoring.average_precision(*_load_validation_data(spark, data_dir))


def map50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean average precision at an IoU threshold of 0.5."""
    return scoring.compute_mean_average_precision(
        *_load_validation_data(spark, data_dir)
    )


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 by confidence threshold."""
    return scoring.compute_precision_recall(*_load_validation_data(spark, data_dir))


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix.

    Missed detections have predicted class -1, and spurious detections have true class -1.
    """
    return scoring.compute_confusion_matrix(*_load_validation_data(spark, data_dir))


def validate_and_gate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's gate decision on every aggregated model it received."""
    return _read_gate_decisions(run_job(jobs.gate_models, spark, data_dir))


def stream_gate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``validate_and_gate_models`` over the received models."""
    return _read_gate_decisions(
        run_stream(GateStream, spark, data_dir, input_dir=data_dir)
    )


def republish_accepted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox messages that republish accepted models to the aggregators."""
    return (
        run_job(jobs.gate_models, spark, data_dir)
        .read(outputs.ACCEPTED_OUTBOX)
        .drop("arrival_ts")
    )


def best_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the model updates in two incremental loads and return the model each node should be running."""
    store = Store(spark, new_scratch_folder(spark, "registry"))
    for period in split_into_periods(Inputs(spark, data_dir).read(MODEL_UPDATES), 2):
        jobs.update_registry(spark, data_dir, store.root, *period)
    return store.read(outputs.MODEL_REGISTRY)


def _load_rosters(inputs: Inputs) -> DataFrame:
    return peers.logged_rosters(inputs.read(MESSAGES))


def _assign_weight_rounds(
    inputs: Inputs, updates: DataFrame | None = None
) -> DataFrame:
    updates = inputs.read(MODEL_UPDATES) if updates is None else updates
    return rounds.assign_rounds(
        rounds.get_weight_updates(updates, _load_rosters(inputs), inputs.read(NODES))
    )


def _load_validation_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.spread(PREDICTIONS), annotations.get_validation_boxes(
        inputs.read(LABEL_FILES)
    )


def _read_param_means(store: Store) -> DataFrame:
    return store.read(outputs.COMBINED_PARAMS).select(
        "round_seq",
        "param",
        *NODE_KEYS,
        "close_ts",
        "n_nodes",
        "n_values",
        F.col("number_value").alias("mean_value"),
    )


def _read_gate_decisions(store: Store) -> DataFrame:
    return store.read(outputs.GATE_DECISIONS).select(
        "seq", *NODE_KEYS, "model_id", "decision", "score", "best_before"
    )
