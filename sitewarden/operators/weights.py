"""Average, compare and overlay model weights stored as tables of tensor chunks.

No row or group ever holds a full model or even a full tensor, so these operations scale to any model size.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.columns import (
    holds,
    is_finite,
    size_or_zero,
    coalesce_to_empty_array,
)
from sitewarden.operators.skew import join_aggregate
from sitewarden.session import ObservedMetrics, materialize

CHUNK_KEYS = ("tensor", "chunk")

# Rounds with up to this many members collect their chunks and sum them. Larger rounds use map-side partial aggregation.
GATHERED_MEMBERS = 64

# Single-precision weights within a factor of 2^8 of each other are integer multiples of 2^-24 times the smallest one.
_MAGNITUDE_BITS = 8
_FRACTION_BITS = 24


class MergeResult(NamedTuple):
    """Merged tensor chunks and a report of the inputs that could not be merged."""

    chunks: DataFrame
    problems: DataFrame


def join_model_chunks(models: DataFrame, tensors: DataFrame) -> DataFrame:
    """Join each row of ``models`` to its tensor chunks on ``model_id``.

    Chunks are deduplicated first so that the join does not multiply duplicates for frequently referenced models.
    """
    return models.join(tensors.dropDuplicates(["model_id", *CHUNK_KEYS]), "model_id")


def federated_average(members: DataFrame, tensors: DataFrame) -> MergeResult:
    """Compute each round's model as the unweighted mean of its members' weights, in double precision.

    The first member with weights is the *lead* and determines which chunks are output. Float chunks are
    averaged over the members that have them; other chunks are copied from the lead. Tensors whose layout
    differs between members are excluded and reported, as are members without weights.
    """
    models_with_tensors = tensors.select(
        "model_id", F.lit(True).alias("has_tensors")
    ).distinct()
    round_window = Window.partitionBy("round_seq")
    lead_order = F.min(F.when(F.col("has_tensors"), F.col("node_order"))).over(
        round_window
    )
    flagged_members = join_aggregate(
        members, models_with_tensors, ["model_id"], "left"
    ).select(
        "round_seq",
        "model_id",
        "node_order",
        "has_tensors",
        (F.col("node_order") == lead_order).alias("is_lead"),
        (F.count("*").over(round_window) > GATHERED_MEMBERS).alias("is_crowded"),
    )
    round_metrics = ObservedMetrics(has_crowds=F.bool_or("is_crowded"))
    flagged_members = materialize(round_metrics.of(flagged_members))
    sums = _compute_ordered_sums(
        join_model_chunks(flagged_members.where(~F.col("is_crowded")), tensors)
    )
    if round_metrics["has_crowds"]:
        sums = sums.unionByName(
            compute_exact_sums(
                join_model_chunks(flagged_members.where("is_crowded"), tensors)
            )
        )
    layout_metrics = ObservedMetrics(differ=F.bool_or("is_mismatched"))
    chunks = materialize(layout_metrics.of(_average_chunks(sums)))
    mismatched_tensors = (
        chunks.where("is_mismatched").select("round_seq", "tensor").distinct()
    )
    if layout_metrics["differ"]:
        chunks = chunks.join(mismatched_tensors, ["round_seq", "tensor"], "left_anti")
    missing_models = (
        flagged_members.where(F.isnull("has_tensors"))
        .select("round_seq", "model_id")
        .distinct()
    )
    return MergeResult(
        chunks.drop("is_mismatched"),
        mismatched_tensors.withColumn("reason", F.lit("mismatched_tensor")).unionByName(
            missing_models.withColumn("reason", F.lit("no_tensors")),
            allowMissingColumns=True,
        ),
    )


# An aggregator takes the round members and the tensors table.
Aggregator = Callable[[DataFrame, DataFrame], MergeResult]
WEIGHT_AGGREGATORS: dict[str, Aggregator] = {"fedavg": federated_average}


def get_weight_aggregator(name: str) -> Aggregator:
    """Look up an aggregator by name in ``WEIGHT_AGGREGATORS``."""
    if name not in WEIGHT_AGGREGATORS:
        raise ValueError(
            f"unknown weight aggregator {name!r}; choose from {sorted(WEIGHT_AGGREGATORS)}"
        )
    return WEIGHT_AGGREGATORS[name]


def elements(averaged_chunks: DataFrame) -> DataFrame:
    """Explode averaged chunks into one row per weight."""
    zipped_values = F.arrays_zip(
        *[
            coalesce_to_empty_array(name).alias(name)
            for name in ("float_values", "int_values")
        ]
    )
    return averaged_chunks.select(
        "*", F.posexplode(zipped_values).alias("pos", "value")
    ).select(
        "round_seq",
        *CHUNK_KEYS,
        "pos",
        "n_models",
        F.col("value.float_values").alias("mean_value"),
        F.col("value.int_values").alias("int_value"),
    )


def to_tensor_rows(averaged_chunks: DataFrame) -> DataFrame:
    """Convert non-empty averaged chunks to the single-precision schema of the ``tensors`` table."""
    is_float = F.col("dtype").startswith("float")
    return averaged_chunks.where(
        size_or_zero("float_values") + size_or_zero("int_values") > 0
    ).select(
        "model_id",
        *CHUNK_KEYS,
        F.when(is_float, "float32").otherwise(F.col("dtype")).alias("dtype"),
        "shape",
        F.col("float_values").cast("array<float>"),
        "int_values",
    )


def compute_divergence(
    members: DataFrame, tensors: DataFrame, averaged_chunks: DataFrame
) -> DataFrame:
    """Compute the RMS and maximum distance between each member's float weights and its round's average."""
    member_keys = ["round_seq", "sender", "model_id"]
    means = averaged_chunks.select(
        "round_seq", *CHUNK_KEYS, F.col("float_values").alias("means")
    )
    abs_diffs = F.array_compact(
        F.zip_with("float_values", "means", lambda value, mean: F.abs(value - mean))
    )
    chunk_stats = (
        join_model_chunks(members.select(*member_keys), tensors)
        .join(means, ["round_seq", *CHUNK_KEYS])
        .withColumn("gaps", abs_diffs)
        .select(
            *member_keys,
            size_or_zero("gaps").alias("n"),
            F.aggregate(
                "gaps", F.lit(0.0), lambda total, diff: total + diff * diff
            ).alias("squares"),
            F.array_max("gaps").alias("widest"),
        )
    )
    return (
        chunk_stats.unionByName(
            members.select(*member_keys, F.lit(0).alias("n")), allowMissingColumns=True
        )
        .groupBy(*member_keys)
        .agg(
            F.sum("n").alias("n_elements"),
            F.sqrt(F.try_divide(F.sum("squares"), F.sum("n"))).alias("rms_distance"),
            F.max("widest").alias("max_distance"),
        )
    )


def overlay_models(model_loads: DataFrame, tensors: DataFrame) -> MergeResult:
    """Overlay the model ``model_id`` on ``base_model_id`` for each ``seq`` in ``model_loads``.

    The result has exactly the base model's chunks. A tensor is taken from the received model only if it
    is complete and matches the base shape; ``origin`` records which model was used. Received tensors that
    fail validation are reported. Validation uses only layout metadata, before any weights are read.
    """
    pair_keys = ["base_model_id", "model_id"]
    layouts = tensors.select("model_id", *CHUNK_KEYS, "shape").distinct()
    base_layouts = layouts.withColumnsRenamed(
        {"model_id": "base_model_id", "shape": "base_shape"}
    )
    n_received = F.count("shape")
    failure_reason = (
        F.when(n_received == 0, "absent")
        .when(F.bool_or(F.col("shape") != F.col("base_shape")), "wrong_shape")
        .when(n_received < F.count("*"), "incomplete")
    )
    validation_results = materialize(
        model_loads.select(*pair_keys)
        .distinct()
        .join(base_layouts, "base_model_id")
        .join(layouts, ["model_id", *CHUNK_KEYS], "left")
        .groupBy(*pair_keys, "tensor")
        .agg(failure_reason.alias("reason"))
        .join(model_loads.select("seq", *pair_keys), pair_keys)
    )
    use_received = F.isnull("reason")
    chunk_sources = validation_results.join(
        base_layouts, ["base_model_id", "tensor"]
    ).select(
        "seq",
        *CHUNK_KEYS,
        F.when(use_received, "received").otherwise("base").alias("origin"),
        F.when(use_received, F.col("model_id"))
        .otherwise(F.col("base_model_id"))
        .alias("model_id"),
    )
    return MergeResult(
        chunk_sources.join(
            tensors.dropDuplicates(["model_id", *CHUNK_KEYS]), ["model_id", *CHUNK_KEYS]
        ).drop("model_id"),
        validation_results.where(F.col("reason") != "absent").select(
            "seq", "model_id", "tensor", "reason"
        ),
    )


def build_complete_models(
    model_loads: DataFrame, averaged_chunks: DataFrame, tensors: DataFrame
) -> MergeResult:
    """Apply ``overlay_models`` to the averaged models, passing through those that have no base model."""
    overlaid_chunks, problems = overlay_models(
        model_loads, tensors.unionByName(averaged_chunks)
    )
    loads_without_base = model_loads.join(
        tensors.select(F.col("model_id").alias("base_model_id")),
        "base_model_id",
        "left_anti",
    )
    passthrough_chunks = (
        loads_without_base.join(averaged_chunks, "model_id")
        .withColumn("origin", F.lit("received"))
        .select(*overlaid_chunks.columns)
    )
    return MergeResult(
        overlaid_chunks.union(passthrough_chunks).replace(
            "received", "averaged", "origin"
        ),
        problems,
    )


def with_chunk_digests(chunks: DataFrame) -> DataFrame:
    """Add ``n_floats`` and ``float_sum`` (the sum of the finite values) as a cheap fingerprint of each chunk."""
    finite_sum = F.aggregate(
        F.filter("float_values", is_finite),
        F.lit(0.0),
        lambda total, value: total + value,
    )
    return chunks.withColumns(
        {
            "n_floats": size_or_zero("float_values"),
            "float_sum": F.coalesce(finite_sum, F.lit(0.0)),
        }
    )


def compute_exact_sums(member_chunks: DataFrame) -> DataFrame:
    """Compute element-wise ``sums`` per round and chunk for any number of members, pre-aggregating before the shuffle.

    Weights of similar magnitude are summed as integers. This is exact, so results do not depend on partitioning.
    """
    group_keys = ["round_seq", *CHUNK_KEYS]
    value = F.col("value").cast("double")
    magnitude = F.floor(F.coalesce(F.log2(F.abs(value)), F.lit(0)) / _MAGNITUDE_BITS)
    unit = F.when(
        is_finite(value),
        F.pow(F.lit(2.0), magnitude * _MAGNITUDE_BITS - _FRACTION_BITS),
    )
    sorted_partial_sums = F.sort_array(F.collect_list(F.struct("unit", "part")))["part"]
    sums = (
        member_chunks.select(
            *group_keys, F.posexplode("float_values").alias("pos", "value")
        )
        .withColumn("unit", unit)
        .groupBy(*group_keys, "pos", "unit")
        .agg(
            (F.sum((value / F.col("unit")).cast("bigint")) * F.col("unit")).alias(
                "part"
            )
        )
        .repartition(*group_keys)
        .groupBy(*group_keys, "pos")
        .agg(
            F.aggregate(sorted_partial_sums, F.lit(0.0), _add_null_as_nan).alias(
                "total"
            )
        )
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "sums"
            )
        )
    )
    chunk_metadata = member_chunks.groupBy(*group_keys).agg(
        *_chunk_metadata_aggregates()
    )
    return chunk_metadata.join(sums, group_keys, "left").withColumn(
        "sums", coalesce_to_empty_array("sums")
    )


def _compute_ordered_sums(member_chunks: DataFrame) -> DataFrame:
    """Like ``compute_exact_sums``, but for small rounds: sum in ``node_order`` so that results are deterministic."""
    ordered_values = F.sort_array(
        F.collect_list(
            F.struct(
                "node_order", coalesce_to_empty_array("float_values").alias("values")
            )
        )
    )["values"]
    zeros = F.array_repeat(F.lit(0.0), F.size(F.col("parts")[0]))
    sums = F.aggregate(
        "parts",
        zeros,
        lambda total, values: F.zip_with(total, values, _add_null_as_nan),
    )
    collected_chunks = member_chunks.groupBy("round_seq", *CHUNK_KEYS).agg(
        ordered_values.alias("parts"), *_chunk_metadata_aggregates()
    )
    return collected_chunks.withColumn("sums", sums).drop("parts")


def _add_null_as_nan(total: Column, value: Column) -> Column:
    """Add ``value`` to ``total``, treating a null value as NaN."""
    return total + F.coalesce(value, F.lit(float("nan")))


def _chunk_metadata_aggregates() -> list[Column]:
    layout = F.struct("shape", size_or_zero("float_values"))
    return [
        F.count("*").alias("n_models"),
        F.max(F.when(F.col("is_lead"), F.struct("dtype", "shape", "int_values"))).alias(
            "lead"
        ),
        (F.min(layout) != F.max(layout)).alias("layouts_differ"),
    ]


def _average_chunks(sums: DataFrame) -> DataFrame:
    is_float = F.col("lead.dtype").startswith("float")
    means = F.transform(
        "sums", lambda total: F.when(is_finite(total), total / F.col("n_models"))
    )
    return sums.where(F.col("lead").isNotNull()).select(
        "round_seq",
        *CHUNK_KEYS,
        "lead.dtype",
        "lead.shape",
        F.when(is_float, means).alias("float_values"),
        F.when(~is_float, F.col("lead.int_values")).alias("int_values"),
        F.when(is_float, F.col("n_models")).otherwise(1).cast("int").alias("n_models"),
        holds(is_float & F.col("layouts_differ")).alias("is_mismatched"),
    )
