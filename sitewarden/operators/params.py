"""Aggregate the hyperparameters sent by the members of a round."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.columns import is_finite, coalesce_to_empty_array
from sitewarden.operators.messages import LOG_ID_COLUMNS, decode, with_parsed_bodies
from sitewarden.operators.ordered import first_n_per_key
from sitewarden.operators.rounds import ROUND_COLUMNS, build_result_messages
from sitewarden.session import materialize

VALUE_COLUMNS = ("value_kind", "number_value", "text_value")


def mean(members: DataFrame) -> DataFrame:
    """Average each numeric parameter per round over all ``n_nodes``, treating missing values as 0."""
    return (
        _explode_votes(members)
        .where(F.col("value_kind") == "number")
        .groupBy(*ROUND_COLUMNS, "n_nodes", "param", "value_kind", "text_value")
        .agg(
            (F.sum("number_value") / F.col("n_nodes")).alias("number_value"),
            F.count("*").cast("int").alias("n_values"),
            F.lit(None).cast("int").alias("n_votes"),
        )
    )


def majority(members: DataFrame) -> DataFrame:
    """Select the value with the highest ``n_votes`` per round and parameter, breaking ties by earliest voter."""
    vote_counts = (
        _explode_votes(members)
        .groupBy(*ROUND_COLUMNS, "n_nodes", "param", *VALUE_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("n_votes"),
            F.min("node_order").alias("first_voter"),
        )
        .withColumn(
            "n_values",
            F.sum("n_votes").over(Window.partitionBy("round_seq", "param")).cast("int"),
        )
    )
    return first_n_per_key(
        vote_counts, ["round_seq", "param"], F.desc("n_votes"), "first_voter"
    ).drop("first_voter")


# Reduces members to one row per round and parameter, with the aggregated value and its input count, ``n_values``.
Aggregator = Callable[[DataFrame], DataFrame]
PARAM_AGGREGATORS: dict[str, Aggregator] = {"mean": mean, "majority": majority}


def get_param_aggregator(name: str) -> Aggregator:
    """Look up an aggregator by name in PARAM_AGGREGATORS."""
    if name not in PARAM_AGGREGATORS:
        raise ValueError(
            f"unknown parameter aggregator {name!r}; choose from {sorted(PARAM_AGGREGATORS)}"
        )
    return PARAM_AGGREGATORS[name]


def decode_updates(messages: DataFrame) -> DataFrame:
    """Parse and materialise a log's agg messages. A timestamp that overflows to infinity is treated as missing."""
    reason = F.coalesce("reason", F.when(~is_finite("sent_ts"), "no_ts"))
    return materialize(
        with_parsed_bodies(
            decode(messages, "agg").withColumn("reason", reason), ["agg"]
        )
    )


def select_valid_updates(decoded: DataFrame) -> DataFrame:
    """Select the valid rows from ``decode_updates``, using the column names that the round operators expect."""
    return decoded.where(F.isnull("reason")).select(
        *LOG_ID_COLUMNS, "sender", F.col("sent_ts").alias("ts"), "agg_body.params"
    )


def build_aggregated_messages(
    members: DataFrame, aggregated_params: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build one train message per round with the values in ``agg_params``, including rounds with no parameters."""
    kind = F.col("value_kind")
    value = (
        F.when(kind == "number", F.col("number_value").cast("variant"))
        .when(kind == "boolean", (F.col("text_value") == "true").cast("variant"))
        .otherwise(F.col("text_value").cast("variant"))
    )
    bodies = aggregated_params.groupBy("round_seq").agg(
        F.collect_list(F.struct("param", value)).alias("entries")
    )
    rounds = (
        members.where(F.col("node_order") == 0)
        .select(*ROUND_COLUMNS)
        .join(bodies, "round_seq", "left")
    )
    return build_result_messages(
        rounds, nodes, agg_params=F.map_from_entries(coalesce_to_empty_array("entries"))
    )


def _explode_votes(members: DataFrame) -> DataFrame:
    """Return one row per member and scalar parameter. Integers and floats share a kind, so they compare by value."""
    kind = F.col("value_kind")
    return (
        members.select(*ROUND_COLUMNS, "n_nodes", "node_order", F.inline("params"))
        .where(kind != "nested")
        .withColumn(
            "value_kind",
            F.when(kind.isin("integer", "float"), "number").otherwise(kind),
        )
    )
