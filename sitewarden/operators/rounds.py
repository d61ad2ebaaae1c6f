"""Assign weight and parameter updates to aggregation rounds.

An *update* is a row of a node's log with a ``sender`` and the sender's timestamp ``ts``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.clock import to_epoch_seconds, timedelta_to_micros
from sitewarden.functions.columns import NODE_KEYS, is_finite
from sitewarden.functions.topics import ip_to_address_id, build_envelope, build_topic
from sitewarden.operators.ordered import order_by_arrival, preceding
from sitewarden.operators.peers import aggregates, with_quorum
from sitewarden.operators.throttle import ROWS_PER_SPLIT, Throttle, with_leaders

ROUND_LENGTH = timedelta(seconds=5)
ROUND_COLUMNS = ("round_seq", *NODE_KEYS, "close_ts")


def update_rejection_reason() -> Column:
    """Return the reason a model update is invalid, or null if it is valid."""
    return (
        F.when(F.isnull("sender"), "no_sender")
        .when(~is_finite("ts"), "no_ts")
        .when(F.isnull("model_id"), "no_model")
    )


def filter_valid_updates(model_updates: DataFrame) -> DataFrame:
    """Return the model updates that have a sender, a finite timestamp and a model ID."""
    return model_updates.where(update_rejection_reason().isNull())


def filter_invalid_updates(model_updates: DataFrame) -> DataFrame:
    """Return the invalid model updates with their rejection ``reason``."""
    return model_updates.withColumn("reason", update_rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def drop_stale(model_updates: DataFrame) -> DataFrame:
    """Keep the valid updates that are newer than all earlier arrivals for the same node, kind and sender."""
    with_max_ts = preceding(
        filter_valid_updates(model_updates),
        order_by_arrival("kind", "sender"),
        newest=(F.max, F.col("ts")),
    )
    return with_max_ts.where(F.isnull("newest") | (F.col("ts") > F.col("newest"))).drop(
        "newest"
    )


def get_aggregator_updates(
    updates: DataFrame, rosters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the updates received by aggregator nodes, with the quorum check result in ``passes``."""
    received = updates.join(nodes.where(aggregates()), list(NODE_KEYS), "left_semi")
    return with_quorum(received, rosters, nodes).select(*updates.columns, "passes")


def get_weight_updates(
    model_updates: DataFrame, rosters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Apply ``get_aggregator_updates`` to the valid model updates that were sent for averaging."""
    return get_aggregator_updates(
        filter_valid_updates(model_updates).where(F.col("kind") == "agg").drop("kind"),
        rosters,
        nodes,
    )


def assign_rounds(
    updates: DataFrame,
    length: timedelta = ROUND_LENGTH,
    piece_rows: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Add ``round_seq``, ``round_no`` and ``close_ts`` to the output of ``get_aggregator_updates``.

    An update opens a round of fixed ``length`` if no round is open, it passes the quorum check, and it is
    newer than the last update from the same sender that opened one. Any update that arrives while a round
    is open joins that round. All other updates get nulls.
    """
    if length <= timedelta(0):
        raise ValueError("the round length must be positive")
    throttle = Throttle(
        keys=NODE_KEYS,
        time="arrival_ts",
        row_id="seq",
        wait_us=F.lit(timedelta_to_micros(length)),
        eligible=F.col("passes"),
        origin=F.col("sender"),
        version=F.col("ts"),
    )
    close_ts = F.timestamp_micros(F.col("leader_us") + timedelta_to_micros(length))
    round_columns = {
        "round_seq": F.col("leader_id"),
        "round_no": F.col("n_leaders").cast("int"),
        "close_ts": close_ts,
    }
    return with_leaders(updates, throttle, piece_rows).select(
        *updates.columns,
        *[
            F.when(F.col("arrival_ts") < close_ts, value).alias(name)
            for name, value in round_columns.items()
        ],
    )


def filter_round_updates(assigned_updates: DataFrame) -> DataFrame:
    """Return the updates that belong to a round."""
    return assigned_updates.where(F.col("round_seq").isNotNull())


def filter_round_openers(assigned_updates: DataFrame) -> DataFrame:
    """Return the update that opened each round."""
    return assigned_updates.where(F.col("round_seq") == F.col("seq"))


def compute_round_sizes(assigned_updates: DataFrame) -> DataFrame:
    """Count the updates and distinct senders in each round."""
    return (
        filter_round_updates(assigned_updates)
        .groupBy("round_seq", *NODE_KEYS, "round_no", "close_ts")
        .agg(
            F.count("*").cast("int").alias("n_updates"),
            F.count_distinct("sender").cast("int").alias("n_senders"),
        )
    )


def get_round_members(assigned_updates: DataFrame, body_column: str) -> DataFrame:
    """Return the latest update and its ``body_column`` per round and sender, breaking ties by earliest arrival.

    ``node_order`` is the zero-based index of each of the round's ``n_nodes`` senders, ordered by first arrival.
    """
    latest_per_sender = (
        filter_round_updates(assigned_updates)
        .groupBy(*ROUND_COLUMNS, "sender")
        .agg(
            F.min_by(
                F.struct("seq", "ts", body_column),
                F.struct(-F.col("ts"), "arrival_ts", "seq"),
            ).alias("kept"),
            F.min(F.struct("arrival_ts", "seq")).alias("first_arrival"),
            F.count("*").cast("int").alias("n_updates"),
        )
    )
    round_window = Window.partitionBy("round_seq")
    return latest_per_sender.select(
        *ROUND_COLUMNS,
        "sender",
        "kept.*",
        "n_updates",
        (F.row_number().over(round_window.orderBy("first_arrival")) - 1).alias(
            "node_order"
        ),
        F.count("*").over(round_window).cast("int").alias("n_nodes"),
    )


def participation(assigned_updates: DataFrame) -> DataFrame:
    """Compute update counts by outcome and the round participation rate per aggregator and sender."""
    n_rounds = F.sum("n_opened").over(Window.partitionBy(*NODE_KEYS))
    return (
        assigned_updates.groupBy(*NODE_KEYS, "sender")
        .agg(
            F.count("*").alias("n_received"),
            F.count_if(F.isnull("round_seq")).alias("n_dropped"),
            F.count_distinct("round_seq").alias("n_used"),
            (F.count("round_seq") - F.count_distinct("round_seq")).alias(
                "n_superseded"
            ),
            F.count_if(F.col("round_seq") == F.col("seq")).alias("n_opened"),
        )
        .withColumn("n_rounds", n_rounds)
        .withColumn("participation", F.try_divide("n_used", "n_rounds"))
    )


def build_result_messages(
    results: DataFrame, nodes: DataFrame, **body_fields: Column
) -> DataFrame:
    """Build one train message per row of ``results``, sent by the aggregator and timestamped at the round's close."""
    return results.join(nodes.select(*NODE_KEYS, "ip"), list(NODE_KEYS)).select(
        F.col("round_seq").alias("seq"),
        *NODE_KEYS,
        "close_ts",
        build_topic("ip", "train").alias("topic"),
        build_envelope(
            ip_to_address_id("ip"), to_epoch_seconds("close_ts"), **body_fields
        ).alias("payload"),
    )
