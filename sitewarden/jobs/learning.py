"""Jobs that train on each node's local data: feature scaling, tuning, and federated tuning and training."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.topics import BODY_FIELDS
from sitewarden.operators import (
    grids,
    logistic,
    messages,
    params,
    peers,
    pipelines,
    rounds,
    samples,
    tuning,
)
from sitewarden.operators.ordered import get_latest_arrivals
from sitewarden.operators.pipelines import PipelineSearch
from sitewarden.operators.samples import DEFAULT_SEED
from sitewarden.session import materialize, run_concurrently
from sitewarden.sources import outputs
from sitewarden.sources.inputs import MESSAGES, NODES, TRAINING_ROWS, Inputs
from sitewarden.sources.store import Store
from sitewarden.sources.text_files import load_grid


def fit_scalers(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Fit a standard scaler for each node, and store the scalers and the standardised rows."""
    store = Store(spark, output_dir)
    training_rows = samples.usable(Inputs(spark, input_dir).read(TRAINING_ROWS))
    store.append(outputs.SCALERS, samples.scalers(training_rows))
    store.append(
        outputs.STANDARDISED_ROWS,
        samples.standardise(training_rows, store.read(outputs.SCALERS)),
    )
    return store


def tune_nodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    grid_file: str | None = None,
) -> Store:
    """Run a grid search per node, refit and evaluate the best random forest, and publish its parameters.

    Nodes without their own grid use the one in ``grid_file``, or are skipped if none is given.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    training_rows = inputs.read(TRAINING_ROWS)
    nodes = inputs.read(NODES)
    if grid_file:
        nodes = grids.with_default_grid(nodes, load_grid(grid_file))
    untuned = nodes.join(store.read(outputs.TUNED_NODES), list(NODE_KEYS), "left_anti")
    tuned = tuning.tune(
        tuning.prepare_trainable_samples(training_rows, seed),
        grids.build_forest_candidates(untuned),
        seed,
    )
    store.append_all(
        {
            outputs.TUNED_NODES: tuned,
            outputs.quarantine_table(TRAINING_ROWS): samples.unusable(training_rows),
        }
    )
    store.append(
        outputs.TUNED_OUTBOX,
        tuning.build_best_params_messages(
            store.read(outputs.TUNED_NODES), nodes, time.time()
        ),
    )
    return store


def tune_pipeline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    search: PipelineSearch,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Grid-search a custom scaler and classifier per node, refit and evaluate the best, and publish its parameters.

    A node may have any number of features. Rows that differ from their node's most common feature count are dropped.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    training_rows = materialize(samples.with_feature_counts(inputs.read(TRAINING_ROWS)))
    training_rows = samples.split(training_rows, seed, F.col("n_features")).where(
        F.col("n_train") >= tuning.MIN_TRAINING_ROWS
    )
    store.append(
        outputs.PIPELINE_SCORES,
        pipelines.search_pipelines(materialize(training_rows), search, seed),
    )
    best_candidates = store.read(outputs.PIPELINE_SCORES).where("is_best")
    outbox_messages = tuning.build_best_params_messages(
        best_candidates, inputs.read(NODES), time.time(), F.parse_json("params")
    )
    store.append(outputs.PIPELINE_OUTBOX, outbox_messages)
    return store


def publish_params(
    spark: SparkSession, input_dir: str, output_dir: str, seed: int = DEFAULT_SEED
) -> Store:
    """Route each node's best parameters to its aggregators, and each round's means back, using the site topology.

    Round results go to the peers known when the round closed. Best-parameter messages go to the most recently known
    peers and have a ``round_seq`` of -1, because they belong to no round.
    """
    inputs = Inputs(spark, input_dir)
    message_log = inputs.spread(MESSAGES)
    nodes = inputs.read(NODES)
    store, decoded, rosters = run_concurrently(
        spark,
        partial(tune_nodes, spark, input_dir, output_dir, seed),
        partial(params.decode_updates, message_log),
        partial(peers.logged_rosters, message_log),
    )
    round_updates = rounds.assign_rounds(
        rounds.get_aggregator_updates(
            params.select_valid_updates(decoded), rosters, nodes
        )
    )
    members = materialize(rounds.get_round_members(round_updates, "params"))
    mean_params = params.build_aggregated_messages(
        members, params.mean(members), nodes
    ).withColumnRenamed("seq", "round_seq")
    latest_rosters = get_latest_arrivals(rosters).select(*NODE_KEYS, "peers")
    best_params = (
        store.read(outputs.TUNED_OUTBOX)
        .withColumn("round_seq", F.lit(-1))
        .join(latest_rosters, list(NODE_KEYS), "left")
    )
    routed_by_kind = {
        "train": peers.route_results(
            materialize(mean_params), "close_ts", "round_seq", "train", rosters, nodes
        ),
        "agg": peers.address(best_params, "agg", nodes),
    }
    for kind, df in routed_by_kind.items():
        n_params = F.size(
            F.json_object_keys(F.get_json_object("payload", f"$.{BODY_FIELDS[kind]}"))
        )
        store.append(
            outputs.ROUTED_PARAMS_OUTBOX,
            df.withColumns({"kind": F.lit(kind), "n_params": n_params}),
        )
    return store


def retune_nodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    spread: float = grids.DEFAULT_SPREAD,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Retune each node on a grid centred on its newly received aggregated parameters, and publish the best result."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    latest_grids = grids.build_latest_grids(
        messages.parse_messages_of_kind(inputs.read(MESSAGES), "train"), spread
    )
    pending_grids = materialize(
        latest_grids.join(store.read(outputs.RETUNED_NODES), "seq", "left_anti")
    )
    training_rows = inputs.read(TRAINING_ROWS).join(
        pending_grids, list(NODE_KEYS), "left_semi"
    )
    tuned = tuning.tune(
        tuning.prepare_trainable_samples(training_rows, seed),
        grids.build_forest_candidates(pending_grids),
        seed,
    )
    store.append(outputs.RETUNED_NODES, tuned.join(pending_grids, list(NODE_KEYS)))
    outbox_messages = tuning.build_best_params_messages(
        store.read(outputs.RETUNED_NODES), inputs.read(NODES), time.time()
    )
    store.append(outputs.RETUNED_OUTBOX, outbox_messages)
    return store


def federated_tuning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    n_rounds: int = 2,
    spread: float = grids.DEFAULT_SPREAD,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Run rounds of per-node grid search, centring each site's next grid on the mean of its nodes' best parameters.

    A round is complete once its next grid is stored. A rerun resumes after the last completed round.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    training_rows = tuning.prepare_trainable_samples(inputs.read(TRAINING_ROWS), seed)
    node_grids = inputs.read(NODES)
    for round_no in range(1, n_rounds + 1):
        round_store = store.step(round_no)
        if not round_store.is_written(outputs.TUNING_GRIDS):
            best_candidates = materialize(
                tuning.select_best_candidates(
                    tuning.cross_validate(
                        training_rows, grids.build_forest_candidates(node_grids), seed
                    )
                )
            )
            round_store.append(
                outputs.TUNING_WINNERS,
                tuning.compute_site_means(best_candidates).withColumn(
                    "round_no", F.lit(round_no)
                ),
            )
            next_grids = tuning.build_next_grids(
                round_store.read(outputs.TUNING_WINNERS), spread
            )
            round_store.append(
                outputs.TUNING_GRIDS, next_grids.withColumn("round_no", F.lit(round_no))
            )
        tuned_nodes = (
            round_store.read(outputs.TUNING_WINNERS).select(*NODE_KEYS).distinct()
        )
        node_grids = tuned_nodes.join(round_store.read(outputs.TUNING_GRIDS), "site_id")
    return store


def federated_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    n_rounds: int = 10,
    local_steps: int = 3,
    step_size: float = 0.5,
) -> Store:
    """Run rounds of local gradient descent and unweighted per-site averaging, and store each node's losses.

    Models are checkpointed every round. A rerun resumes after the last completed round.
    """
    store = Store(spark, output_dir)
    training_rows = samples.usable(Inputs(spark, input_dir).read(TRAINING_ROWS))
    models = logistic.init_models(training_rows)
    with logistic.packed(
        samples.standardise(training_rows, samples.scalers(training_rows))
    ) as blocks:
        for round_no in range(1, n_rounds + 1):
            round_store = store.step(round_no)
            if not round_store.is_written(outputs.SITE_MODELS):
                trained = logistic.train_round(blocks, models, local_steps, step_size)
                round_store.append(
                    outputs.SITE_MODELS, trained.withColumn("round_no", F.lit(round_no))
                )
            models = round_store.read(outputs.SITE_MODELS).drop("round_no")
        store.append(
            outputs.TRAINING_LOSSES,
            logistic.compute_losses(blocks, store.read(outputs.SITE_MODELS)),
        )
    return store
