"""Federation jobs: aggregate weights and hyperparameters in rounds, then score and gate the aggregated models."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.operators import (
    annotations,
    gating,
    messages,
    params,
    peers,
    rounds,
    scoring,
    weights,
)
from sitewarden.operators.arrivals import Period
from sitewarden.session import materialize, run_concurrently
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
from sitewarden.sources.store import Store, Writes, day_filter_for_period
from sitewarden.sources.text_files import read_label_folder


def average_weights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    round_length: timedelta = rounds.ROUND_LENGTH,
    aggregator: str = "fedavg",
    drop_replays: bool = False,
) -> Store:
    """Group model updates into rounds, aggregate their weights, and save each result before publishing it.

    A replayed update can be averaged again in a later round unless ``drop_replays`` filters it out first.
    """
    aggregate_fn = weights.get_weight_aggregator(aggregator)
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    updates = inputs.read(MODEL_UPDATES).where(F.col("kind") == "agg")
    nodes = inputs.read(NODES)
    candidate_updates = (
        materialize(rounds.drop_stale(updates)) if drop_replays else updates
    )
    weight_updates = rounds.get_weight_updates(
        candidate_updates, peers.logged_rosters(inputs.read(MESSAGES)), nodes
    )
    round_updates = rounds.assign_rounds(weight_updates, round_length)
    model_writes, outbox_writes = build_weight_round_writes(
        round_updates, inputs.read(TENSORS), nodes, aggregate_fn
    )
    store.append_all(
        {
            **model_writes,
            outputs.quarantine_table(MODEL_UPDATES): rounds.filter_invalid_updates(
                updates
            ),
        }
    )
    store.append_all(outbox_writes)
    return store


def build_weight_round_writes(
    round_updates: DataFrame,
    tensors: DataFrame,
    nodes: DataFrame,
    aggregate_fn: weights.Aggregator,
) -> tuple[Writes, Writes]:
    """Return the model writes and the outbox writes for each round.

    Outbox messages reference the round's model ID (null if there is no model), so write the models first.
    """
    members = materialize(rounds.get_round_members(round_updates, "model_id"))
    chunks, tensor_errors = aggregate_fn(members, tensors)
    models = chunks.withColumn("model_id", _format_id("round", "round_seq"))
    closed_rounds = members.where(F.col("node_order") == 0).select(
        *rounds.ROUND_COLUMNS
    )
    results = closed_rounds.join(
        models.select("round_seq", "model_id").distinct(), "round_seq", "left"
    )
    model_writes = {
        outputs.AVERAGED_MODELS: models,
        outputs.AVERAGING_PROBLEMS: tensor_errors,
    }
    return (
        {
            table: df.join(closed_rounds, "round_seq")
            for table, df in model_writes.items()
        },
        {
            outputs.WEIGHTS_OUTBOX: rounds.build_result_messages(
                results, nodes, agg_weights=F.col("model_id")
            )
        },
    )


def deploy_averaged_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    round_length: timedelta = rounds.ROUND_LENGTH,
) -> Store:
    """Average each round's weights and save the result as a complete model in the ``tensors`` format.

    Averaged weights are overlaid on the aggregator's base model. A deployment is recorded only after its model is
    saved.
    """
    inputs = Inputs(spark, input_dir)
    store = average_weights(spark, input_dir, output_dir, round_length)
    averaged = weights.to_tensor_rows(store.read(outputs.AVERAGED_MODELS))
    published = store.read(outputs.WEIGHTS_OUTBOX).select(
        "seq", *NODE_KEYS, _format_id("round", "seq").alias("model_id")
    )
    base_models = inputs.read(NODES).select(*NODE_KEYS, "base_model_id")
    deployments = materialize(
        published.join(averaged, "model_id", "left_semi").join(
            base_models, list(NODE_KEYS)
        )
    )
    chunks, tensor_errors = weights.build_complete_models(
        deployments, averaged, inputs.read(TENSORS)
    )
    id_columns = {"model_id": _format_id("deployed", "seq"), "round_seq": F.col("seq")}
    writes = {
        outputs.DEPLOYED_MODELS: chunks,
        outputs.INCOMPATIBLE_TENSORS: tensor_errors,
    }
    store.append_all(
        {table: df.withColumns(id_columns) for table, df in writes.items()}
    )
    store.append(outputs.DEPLOYMENTS, deployments.withColumns(id_columns))
    return store


def aggregate_params(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    round_length: timedelta = rounds.ROUND_LENGTH,
    aggregator: str = "mean",
) -> Store:
    """Group the nodes' best hyperparameters into rounds, aggregate them and publish each result."""
    aggregate_fn = params.get_param_aggregator(aggregator)
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    message_log = inputs.spread(MESSAGES)
    nodes = inputs.read(NODES)
    decoded, rosters = run_concurrently(
        spark,
        partial(params.decode_updates, message_log),
        partial(peers.logged_rosters, message_log),
    )
    updates = rounds.get_aggregator_updates(
        params.select_valid_updates(decoded), rosters, nodes
    )
    writes = build_param_round_writes(
        rounds.assign_rounds(updates, round_length), nodes, aggregate_fn
    )
    store.append_all({**writes, outputs.REJECTED_MESSAGES: messages.rejected(decoded)})
    return store


def build_param_round_writes(
    round_updates: DataFrame, nodes: DataFrame, aggregate_fn: params.Aggregator
) -> Writes:
    """Return the writes for each round's aggregated parameters and their outbox messages."""
    members = materialize(rounds.get_round_members(round_updates, "params"))
    aggregated = aggregate_fn(members)
    return {
        outputs.COMBINED_PARAMS: aggregated,
        outputs.PARAMS_OUTBOX: params.build_aggregated_messages(
            members, aggregated, nodes
        ),
    }


def save_checkpoints(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Overlay each non-stale aggregated model on the receiving node's base model and save a full checkpoint."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    updates = rounds.drop_stale(
        inputs.read(MODEL_UPDATES).where(F.col("kind") == "train")
    )
    model_pairs = materialize(
        updates.join(inputs.read(NODES), list(NODE_KEYS)).select(
            "seq", "model_id", "base_model_id"
        )
    )
    chunks, tensor_errors = weights.overlay_models(model_pairs, inputs.read(TENSORS))
    model_id = _format_id("checkpoint", "seq")
    store.append_all(
        {
            outputs.MODEL_CHECKPOINTS: chunks.withColumn("model_id", model_id),
            outputs.UNUSABLE_TENSORS: tensor_errors,
        }
    )
    return store


def scan_annotations(
    spark: SparkSession, input_dir: str, output_dir: str, text_files: bool = False
) -> Store:
    """Store valid ground-truth boxes with their class names and quarantine invalid label lines.

    If ``text_files`` is set, ``input_dir`` contains raw label files instead of a label file table.
    """
    label_files = (
        read_label_folder(spark, input_dir)
        if text_files
        else Inputs(spark, input_dir).read(LABEL_FILES)
    )
    store = Store(spark, output_dir)
    store.append_all(
        {
            outputs.ANNOTATIONS: annotations.annotations(label_files),
            outputs.INVALID_LABEL_LINES: annotations.label_lines(label_files).where(
                F.col("reason").isNotNull()
            ),
        }
    )
    return store


def gate_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> Store:
    """Score the aggregated models that arrived in a period, accept or reject each, and republish the accepted ones.

    Each run resumes from the decisions stored before the period, so a node's best score persists across runs. Only
    stored decisions are published, which makes rerunning any period idempotent.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    period = Period(since, until)
    nodes = inputs.read(NODES)
    stored_decisions = store.read(
        outputs.GATE_DECISIONS, day_filter_for_period(None, since)
    )
    rosters, scores = run_concurrently(
        spark,
        partial(peers.logged_rosters, inputs.read(MESSAGES)),
        partial(score_models, inputs, store),
    )
    prior_decisions = gating.compact_decisions(
        Period(until=since).of(stored_decisions) if since else stored_decisions.limit(0)
    )
    candidates = gating.build_model_candidates(
        period.of(inputs.read(MODEL_UPDATES)), scores, rosters, nodes
    )
    store.append(
        outputs.GATE_DECISIONS, gating.evaluate_candidates(candidates, prior_decisions)
    )
    period_decisions = period.of(
        store.read(outputs.GATE_DECISIONS, day_filter_for_period(*period))
    )
    store.append(
        outputs.ACCEPTED_OUTBOX,
        gating.republish_accepted_models(period_decisions, rosters, nodes),
    )
    return store


def score_models(inputs: Inputs, store: Store) -> DataFrame:
    """Evaluate the models that have no stored score yet, and return all stored scores."""
    stored_scores = store.read(outputs.MODEL_SCORES)
    unscored = inputs.spread(PREDICTIONS).join(
        stored_scores, list(scoring.MODEL_KEYS), "left_anti"
    )
    if not unscored.isEmpty():
        ground_truth = annotations.get_validation_boxes(inputs.read(LABEL_FILES))
        store.append(
            outputs.MODEL_SCORES,
            scoring.compute_mean_average_precision(unscored, ground_truth),
        )
    return store.read(outputs.MODEL_SCORES)


def update_registry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> Store:
    """Gate a period's models and upsert the model that each node should run into the registry.

    A node is initially registered with its base model. Only changed entries are written.
    """
    store = gate_models(spark, input_dir, output_dir, since, until)
    baselines = gating.get_baselines(
        Inputs(spark, input_dir).read(NODES), store.read(outputs.MODEL_SCORES)
    )
    entries = gating.build_registry_entries(
        baselines, store.read(outputs.GATE_DECISIONS)
    )
    store.merge(
        outputs.MODEL_REGISTRY, entries.subtract(store.read(outputs.MODEL_REGISTRY))
    )
    return store


def _format_id(prefix: str, seq_col: str) -> Column:
    return F.concat(F.lit(f"{prefix}-"), F.col(seq_col).cast("string"))
