"""Validation gates that evaluate newly averaged detectors, either on the logged rounds or in a closed loop."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewarden.functions.clock import to_epoch_seconds
from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.topics import ip_to_address_id, build_envelope, build_topic
from sitewarden.operators import annotations, cycle, detectors, gating, peers, rounds
from sitewarden.operators.gating import ACCEPTED, REJECTED, UNSCORED
from sitewarden.operators.ordered import Ordering, order_by_time
from sitewarden.session import materialize, materialize_all
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    DETECTOR_WEIGHTS,
    LABEL_FILES,
    MESSAGES,
    MODEL_UPDATES,
    NODES,
    VALIDATION_IMAGES,
    Inputs,
)
from sitewarden.sources.store import Store

DEFAULT_ITERATIONS = 3


def gate_averages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    round_length: timedelta = rounds.ROUND_LENGTH,
) -> Store:
    """Average the detectors in each logged round, route the result, and evaluate it for each recipient.

    Each member contributes the stored detector of the node with its address. A recipient accepts an average that scores
    at least as well as its local detector and every average it accepted earlier, then publishes it in an agg message.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    nodes = inputs.read(NODES)
    rosters = peers.logged_rosters(inputs.read(MESSAGES))
    local_detectors, score_models = _get_local_detectors_and_scorer(inputs)
    local_model_ids = local_detectors.select(*NODE_KEYS, "model_id").distinct()
    updates = rounds.get_weight_updates(inputs.read(MODEL_UPDATES), rosters, nodes)
    members = rounds.get_round_members(
        rounds.assign_rounds(updates, round_length), "model_id"
    ).drop("model_id")
    members = materialize(
        members.withColumn("average_id", F.concat(F.lit("round-"), "round_seq"))
    )

    senders = nodes.groupBy("site_id", ip_to_address_id("ip").alias("sender")).agg(
        F.min("device_id").alias("device_id")
    )
    sender_models = senders.join(local_model_ids, list(NODE_KEYS)).drop("device_id")
    contributors = materialize(members.join(sender_models, ["site_id", "sender"]))
    store.append(
        outputs.AVERAGED_DETECTORS,
        detectors.average_detectors(contributors, local_detectors),
    )
    scores = score_models(
        local_detectors.unionByName(store.read(outputs.AVERAGED_DETECTORS))
    )

    model_counts = contributors.groupBy(
        "round_seq", F.col("average_id").alias("model_id")
    ).agg(F.count("*").alias("n_models"))
    results = members.where(F.col("node_order") == 0).select(*rounds.ROUND_COLUMNS)
    routed_results = peers.route_results(
        results, "close_ts", "round_seq", "train", rosters, nodes
    )
    log_columns = {"seq": F.col("round_seq"), "arrival_ts": F.col("close_ts")}
    arrivals = materialize(
        peers.join_recipient_nodes(
            routed_results, nodes, "round_seq", "close_ts"
        ).withColumns(log_columns)
    )
    skip_reason = F.when(~F.col("passes"), "no_quorum").when(
        F.isnull("model_id"), "no_model"
    )
    candidates = (
        peers.with_quorum(arrivals, rosters, nodes)
        .join(model_counts.join(scores, "model_id", "left"), "round_seq", "left")
        .join(
            _compute_baseline_scores(local_model_ids, scores), list(NODE_KEYS), "left"
        )
        .withColumn("decision", skip_reason.when(F.isnull("score"), UNSCORED))
        .withColumn("score", F.when(F.isnull("decision"), F.col("score")))
    )
    evaluated = gating.with_best_before(
        candidates, order_by_time(NODE_KEYS, "close_ts", "round_seq")
    ).fillna(0, "n_models")
    decision = F.coalesce(
        "decision", F.when(F.col("is_good"), ACCEPTED).otherwise(REJECTED)
    )
    store.append(outputs.FRESH_DECISIONS, evaluated.withColumn("decision", decision))

    accepted = (
        store.read(outputs.FRESH_DECISIONS)
        .where(F.col("decision") == ACCEPTED)
        .join(nodes, list(NODE_KEYS))
    )
    payload = build_envelope(
        ip_to_address_id("ip"), to_epoch_seconds("close_ts"), weights=F.col("model_id")
    )
    store.append(
        outputs.FRESH_OUTBOX,
        accepted.withColumns({"topic": build_topic("ip", "agg"), "payload": payload}),
    )
    return store


def detector_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    n_turns: int = DEFAULT_ITERATIONS,
) -> Store:
    """Run ``n_turns`` iterations of federated averaging from the nodes' local detectors, using their latest rosters.

    Each node sends its local detector in the first iteration, and afterwards the last average it accepted in the previous
    one. Aggregators average the models they receive and publish the result. Each recipient evaluates the average and
    accepts it unless it scores worse than its best model so far. A rerun resumes after the last completed iteration.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    nodes = materialize(
        cycle.with_latest_rosters(
            inputs.read(NODES), peers.logged_rosters(inputs.read(MESSAGES))
        )
    )
    local_detectors, score_models = _get_local_detectors_and_scorer(inputs)
    local_model_ids = local_detectors.select(*NODE_KEYS, "model_id").distinct()

    def build_messages(models: DataFrame, kind: str, body_field: str) -> DataFrame:
        routed = peers.address(
            models.join(nodes.select(*NODE_KEYS, "peers"), list(NODE_KEYS)), kind, nodes
        )
        payload = build_envelope(
            ip_to_address_id("ip"),
            F.lit(time.time()),
            **{body_field: F.col("model_id")},
        )
        return materialize(
            routed.withColumns(
                {"sender": F.col("device_id"), "kind": F.lit(kind), "payload": payload}
            )
        )

    def run_iteration(iteration: int, models: DataFrame) -> None:
        step = store.step(iteration)
        iteration_column = {"turn_no": F.lit(iteration)}
        agg_messages = build_messages(models, "agg", "weights")
        members = peers.join_recipient_nodes(
            agg_messages,
            cycle.filter_listening_nodes(nodes, "agg"),
            "sender",
            "model_id",
        )
        node_order = (
            F.row_number().over(Window.partitionBy(*NODE_KEYS).orderBy("sender")) - 1
        )
        members = members.withColumns(
            {
                "average_id": detectors.build_model_id(f"turn-{iteration}"),
                "node_order": node_order,
            }
        )
        members = materialize(members)
        all_detectors = local_detectors.unionByName(
            store.read(outputs.AVERAGED_DETECTORS)
        )
        step.append(
            outputs.AVERAGED_DETECTORS,
            detectors.average_detectors(members, all_detectors),
        )
        averages = step.read(outputs.AVERAGED_DETECTORS)
        store.append(
            outputs.DETECTOR_SCORES,
            score_models(
                averages.unionByName(local_detectors) if iteration == 1 else averages
            ),
        )

        results = members.groupBy(
            *NODE_KEYS, F.col("average_id").alias("model_id")
        ).agg(F.count("*").alias("n_models"))
        train_messages = build_messages(results, "train", "agg_weights")
        scores = store.read(outputs.DETECTOR_SCORES)
        prior_accepted = store.read(outputs.TURN_DECISIONS).where(
            F.col("accepted") & (F.col("turn_no") < iteration)
        )
        candidates = (
            peers.join_recipient_nodes(
                train_messages,
                cycle.filter_listening_nodes(nodes, "train"),
                "sender",
                "model_id",
                "n_models",
            )
            .join(scores, "model_id", "left")
            .join(
                _compute_baseline_scores(
                    local_model_ids.union(
                        prior_accepted.select(*local_model_ids.columns)
                    ),
                    scores,
                ),
                list(NODE_KEYS),
                "left",
            )
        )
        evaluated = gating.with_best_before(
            candidates, Ordering(NODE_KEYS, ["sender"], F.lit(0))
        )
        outbox = agg_messages.unionByName(train_messages, allowMissingColumns=True)
        step.append(outputs.TURN_OUTBOX, outbox.withColumns(iteration_column))
        column_renames = {"sender": "aggregator", "is_good": "accepted"}
        step.append(
            outputs.TURN_DECISIONS,
            evaluated.withColumnsRenamed(column_renames).withColumns(iteration_column),
        )

    models = local_model_ids
    for iteration in range(1, n_turns + 1):
        if not store.step(iteration).is_written(outputs.TURN_DECISIONS):
            run_iteration(iteration, models)
        accepted = store.step(iteration).read(outputs.TURN_DECISIONS).where("accepted")
        models = accepted.groupBy(*NODE_KEYS).agg(
            F.max_by("model_id", "aggregator").alias("model_id")
        )
    return store


def _get_local_detectors_and_scorer(
    inputs: Inputs,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    local_detectors, images, ground_truth = materialize_all(
        detectors.build_node_detectors(inputs.read(DETECTOR_WEIGHTS)),
        detectors.filter_valid_images(inputs.read(VALIDATION_IMAGES)),
        annotations.get_validation_boxes(inputs.read(LABEL_FILES)),
    )
    return local_detectors, lambda models: materialize(
        detectors.score_detectors(models, images, ground_truth)
    )


def _compute_baseline_scores(node_models: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each node's baseline: the highest score among its models in ``node_models``."""
    return (
        node_models.join(scores, "model_id")
        .groupBy(*NODE_KEYS)
        .agg(F.max("score").alias("baseline"))
    )
