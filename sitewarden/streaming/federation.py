"""Streaming jobs for federated aggregation and model gating. ``input_dir`` holds the static input tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sitewarden.functions.clock import min_timestamp
from sitewarden.functions.columns import NODE_KEYS, holds
from sitewarden.jobs.federation import (
    build_param_round_writes,
    score_models,
    build_weight_round_writes,
)
from sitewarden.operators import gating, messages, params, peers, rounds, weights
from sitewarden.operators.ordered import get_latest_arrivals
from sitewarden.session import materialize
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    LOG_COLUMNS,
    MESSAGES,
    MODEL_UPDATES,
    NODE_COLUMNS,
    NODES,
    PREDICTIONS,
    TENSORS,
    Inputs,
)
from sitewarden.sources.store import Table, filter_by_keys
from sitewarden.streaming.job import SideInput, MicroBatch, StreamJob
from sitewarden.streaming.state import get_previous_max_by_key

_SENDER_KEYS = (*NODE_KEYS, "kind", "sender")
_ROUND_STATE_SCHEMA = (
    f"{LOG_COLUMNS}, sender string, ts double, passes boolean, is_published boolean"
)


class FreshUpdateStream(StreamJob):
    """Emit only the model updates that are newer than all previous updates from the same sender.

    Spark's state store tracks each sender's latest timestamp and each node's arrival watermark (``frontier``), and
    supplies them for the keys in each micro-batch. The updates themselves bypass the stateful operator, so a
    high-volume sender does not bottleneck on a single task.
    """

    source = MODEL_UPDATES
    ordered_by = ()

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        arrival_us = F.unix_micros("arrival_ts").alias("arrival_us")
        senders_df = rounds.filter_valid_updates(stream_df).select(
            F.lit("sender").alias("mark"), *_SENDER_KEYS, "ts", arrival_us
        )
        nodes_df = stream_df.select(
            F.lit("node"), *NODE_KEYS, F.lit(""), F.lit(""), F.lit(0.0), arrival_us
        )
        watermarks_df = get_previous_max_by_key(
            senders_df.union(nodes_df), ["mark", *_SENDER_KEYS]
        )
        return super().writers(
            stream_df.unionByName(watermarks_df, allowMissingColumns=True)
        )

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        batch_df = materialize(batch_df)
        watermark_type = F.col("mark")
        node_watermarks_df = batch_df.where(watermark_type == "node").select(
            *NODE_KEYS, F.timestamp_micros("arrival_us").alias("frontier")
        )
        updates_df = batch_df.where(watermark_type.isNull()).join(
            node_watermarks_df, list(NODE_KEYS), "left"
        )
        updates_df = updates_df.withColumn(
            "is_in_order", ~holds(F.col("arrival_ts") < F.col("frontier"))
        )
        sender_watermarks_df = batch_df.where(watermark_type == "sender").withColumns(
            {"arrival_ts": min_timestamp(), "model_id": F.lit("")}
        )
        fresh_df = rounds.drop_stale(
            updates_df.unionByName(sender_watermarks_df, allowMissingColumns=True)
        ).where("is_in_order")
        step.write({outputs.FRESH_UPDATES: fresh_df})
        out_of_order_df = updates_df.where(~F.col("is_in_order"))
        if not out_of_order_df.isEmpty():
            step.write({outputs.out_of_order_table(self.source): out_of_order_df})


class WeightAggregatorStream(StreamJob):
    """Average, save and publish each round of model updates once the arrival watermark reaches its close time."""

    source = MODEL_UPDATES
    holds_back = True
    held_back = Table(
        "weight_rounds", f"{_ROUND_STATE_SCHEMA}, model_id string", ("seq",)
    )

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        input_dir: str,
        round_length: timedelta = rounds.ROUND_LENGTH,
        aggregator: str = "fedavg",
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.inputs = Inputs(spark, input_dir)
        self.round_length = round_length
        self.combine = weights.get_weight_aggregator(aggregator)
        self.rosters = SideInput(self.inputs, MESSAGES, peers.logged_rosters)

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        nodes_df = self.inputs.read(NODES)
        state_df = step.carried(self.held_back)
        updates_df = rounds.get_weight_updates(
            batch_df, self.rosters.current(), nodes_df
        )
        closed_df, next_state_df = _advance_rounds(
            state_df, updates_df, step, self.round_length
        )
        tensors_df = filter_by_keys(
            self.inputs.read(TENSORS), closed_df.select("model_id")
        )
        model_writes, outbox_writes = build_weight_round_writes(
            closed_df, tensors_df, nodes_df, self.combine
        )
        invalid_df = rounds.filter_invalid_updates(
            batch_df.where(F.col("kind") == "agg")
        )
        step.write(
            {**model_writes, outputs.quarantine_table(MODEL_UPDATES): invalid_df},
            carry={self.held_back: next_state_df},
        )
        step.write(outbox_writes)


class ParamAggregatorStream(StreamJob):
    """Aggregate and publish each round of hyperparameters from a broker feed that also contains the peer rosters."""

    source = MESSAGES
    holds_back = True
    held_back = Table(
        "param_rounds", f"{_ROUND_STATE_SCHEMA}, params {outputs.PARAMS_TYPE}", ("seq",)
    )
    last_rosters = Table("last_rosters", f"{LOG_COLUMNS}, n_peers int", NODE_KEYS)

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        input_dir: str,
        round_length: timedelta = rounds.ROUND_LENGTH,
        aggregator: str = "mean",
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.inputs = Inputs(spark, input_dir)
        self.round_length = round_length
        self.combine = params.get_param_aggregator(aggregator)

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        nodes_df = self.inputs.read(NODES)
        decoded_df = params.decode_updates(batch_df)
        rosters_df = step.carried(self.last_rosters).union(
            self.last_rosters.conform(peers.logged_rosters(batch_df))
        )
        updates_df = rounds.get_aggregator_updates(
            params.select_valid_updates(decoded_df), rosters_df, nodes_df
        )
        state_df = step.carried(self.held_back)
        closed_df, next_state_df = _advance_rounds(
            state_df, updates_df, step, self.round_length
        )
        step.write(
            {
                **build_param_round_writes(closed_df, nodes_df, self.combine),
                outputs.REJECTED_MESSAGES: messages.rejected(decoded_df),
            },
            carry={
                self.held_back: next_state_df,
                self.last_rosters: get_latest_arrivals(rosters_df),
            },
        )


class GateStream(StreamJob):
    """Accept or reject aggregated models as they arrive at each node, and republish the accepted ones.

    Which scores count depends on the order of a sender's messages, so tasks cannot pre-aggregate them for a state
    store. Instead, decisions are computed first and then upserted into a watermark table, updating only the senders
    seen in the micro-batch.
    """

    source = MODEL_UPDATES
    ordered_by = ()
    marks = Table(
        "ledgers/GateStream",
        f"{NODE_COLUMNS}, sender string, step_no int, marks {gating.WATERMARKS_TYPE}, earlier_marks {gating.WATERMARKS_TYPE}",
        gating.SENDER_KEY,
        revisable=True,
    )

    def __init__(
        self, spark: SparkSession, feed_dir: str, output_dir: str, input_dir: str
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.inputs = Inputs(spark, input_dir)
        self.rosters = SideInput(self.inputs, MESSAGES, peers.logged_rosters)
        self.scores = SideInput(
            self.inputs, PREDICTIONS, lambda _: score_models(self.inputs, self.store)
        )

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        rosters_df = self.rosters.current()
        nodes_df = self.inputs.read(NODES)
        batch_df = batch_df.where(F.col("kind") == "train")
        previous_watermarks_df = self._marks_before(step, batch_df.select(*NODE_KEYS))
        node_watermarks_df = previous_watermarks_df.groupBy(*NODE_KEYS).agg(
            F.max("marks.arrival_ts").alias("frontier")
        )
        updates_df = batch_df.join(node_watermarks_df, list(NODE_KEYS), "left")
        is_out_of_order = holds(F.col("arrival_ts") < F.col("frontier"))
        if not updates_df.where(is_out_of_order).isEmpty():
            step.write(
                {
                    outputs.out_of_order_table(self.source): updates_df.where(
                        is_out_of_order
                    )
                }
            )
            batch_df = self.source.conform(updates_df.where(~is_out_of_order))

        candidates_df = gating.build_model_candidates(
            batch_df, self.scores.current(), rosters_df, nodes_df
        )
        decisions_df = materialize(
            gating.evaluate_candidates(
                candidates_df, gating.watermarks_to_decisions(previous_watermarks_df)
            )
        )
        step.write(
            {
                outputs.GATE_DECISIONS: decisions_df,
                outputs.ACCEPTED_OUTBOX: gating.republish_accepted_models(
                    decisions_df, rosters_df, nodes_df
                ),
            }
        )
        self.store.merge(
            self.marks,
            gating.advance_watermarks(previous_watermarks_df, decisions_df).withColumn(
                "step_no", F.lit(step.number)
            ),
        )

    def _marks_before(self, step: MicroBatch, node_keys_df: DataFrame) -> DataFrame:
        """Return the watermarks for the given nodes as they were before ``step``.

        A retried micro-batch may find watermarks it already wrote, in which case it falls back to ``earlier_marks``.
        """
        watermarks = F.when(F.col("step_no") < step.number, F.col("marks")).otherwise(
            F.col("earlier_marks")
        )
        return materialize(
            self.store.matching(self.marks, node_keys_df).select(
                *gating.SENDER_KEY, watermarks.alias("marks")
            )
        )


def _advance_rounds(
    state_df: DataFrame,
    updates_df: DataFrame,
    step: MicroBatch,
    round_length: timedelta,
) -> tuple[DataFrame, DataFrame]:
    """Return the updates in newly closed rounds and the state for the next micro-batch.

    The state holds the updates in open rounds and each sender's last published round-opening update. Replaying that
    update ahead of the next batch reopens its round, which restores the timestamp the sender's updates must exceed.
    """
    all_updates_df = state_df.unionByName(
        updates_df.withColumn("is_published", F.lit(False))
    )
    assigned_df = materialize(
        step.with_frontier(
            rounds.filter_round_updates(
                rounds.assign_rounds(all_updates_df, round_length)
            )
        )
    )
    is_closed = F.col("close_ts") <= F.col("frontier")
    closed_df = assigned_df.where(is_closed)
    open_df = assigned_df.where(~is_closed)
    latest_openers_df = get_latest_arrivals(
        rounds.filter_round_openers(closed_df), [*NODE_KEYS, "sender"]
    )
    return closed_df.where(~F.col("is_published")), open_df.union(
        latest_openers_df.withColumn("is_published", F.lit(True))
    )
