"""Federated averaging and evaluation of the nodes' small object detectors.

A *detector* is the set of rows that share a ``model_id``, in the ``detector_weights`` schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS, is_finite, size_or_zero
from sitewarden.functions.predictors import ConvFilterDetector
from sitewarden.operators import cycle, scoring, weights
from sitewarden.operators.frames import frame_state
from sitewarden.operators.scoring import MODEL_KEYS
from sitewarden.operators.skew import join_aggregate
from sitewarden.session import materialize

# A detector is only a few kilobytes, so roughly this many share a task and its copy of the images.
DETECTORS_PER_TASK = 10


def invalid_weights_reason() -> Column:
    """Return the reason a detector's weights for a class are invalid, or null if they are valid."""
    return (
        F.when(
            size_or_zero("kernel") != ConvFilterDetector.N_WEIGHTS, "wrong_kernel_size"
        )
        .when(~F.forall("kernel", is_finite), "bad_kernel")
        .when(~is_finite("bias"), "bad_bias")
    )


def invalid_image_reason() -> Column:
    """Return the reason an image is not valid detector input, or null if it is valid."""
    return F.coalesce(
        F.nullif(frame_state(), F.lit("ok")),
        F.when(F.col("channels") != 3, "not_three_channels"),
    )


def build_node_detectors(detector_weights: DataFrame) -> DataFrame:
    """Build one detector per node from its valid weights, deduplicated by class."""
    valid_weights = detector_weights.where(
        invalid_weights_reason().isNull()
    ).dropDuplicates([*NODE_KEYS, "class_id"])
    return valid_weights.withColumn("model_id", build_model_id("local"))


def build_model_id(prefix: str) -> Column:
    """Build a model ID from ``prefix`` (the kind of model) and the URL-encoded node keys."""
    return F.concat_ws("/", F.lit(prefix), *map(F.url_encode, NODE_KEYS))


def average_detectors(members: DataFrame, detectors: DataFrame) -> DataFrame:
    """Average the members' detectors per ``average_id``, in single precision, and assign the result to its node.

    The member with the lowest ``node_order`` determines the set of classes.
    """
    # Include the node in the round key to avoid a shuffle to join it back onto the averages.
    owners = members.select("average_id", *NODE_KEYS).distinct()
    members_with_owner = members.drop(*NODE_KEYS).join(owners, "average_id")
    round_key = F.struct(F.col("average_id").alias("model_id"), *NODE_KEYS)
    averaged = weights.federated_average(
        members_with_owner.withColumn("round_seq", round_key),
        detectors_to_tensors(detectors),
    )
    values = F.col("float_values").cast("array<float>")
    return averaged.chunks.select(
        "round_seq.*",
        F.col("tensor").cast("int").alias("class_id"),
        F.slice(values, 1, ConvFilterDetector.N_WEIGHTS).alias("kernel"),
        values[ConvFilterDetector.N_WEIGHTS].alias("bias"),
    )


def score_detectors(
    detectors: DataFrame, images: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Compute each detector's ``score``: its mean average precision on its site's ``images``.

    A detector with no detections scores 0, and one whose site has no ground-truth boxes is omitted. Only classes in the
    site's ground truth affect the score, so only those are run. Detectors at a site that have identical weights for
    those classes are deduplicated before inference.
    """
    join_keys = ["site_id", "class_id"]
    class_fields = ["class_id", "kernel", "bias"]
    true_classes = ground_truth.select(*join_keys).distinct()
    relevant_weights = materialize(
        join_aggregate(
            detectors.select(*MODEL_KEYS, *class_fields),
            true_classes,
            join_keys,
            "left_semi",
        )
    )
    sorted_weights = F.sort_array(F.collect_list(F.struct(*class_fields)))
    digests = materialize(
        relevant_weights.groupBy(*MODEL_KEYS).agg(
            F.sha2(F.to_json(sorted_weights), 256).alias("digest")
        )
    )
    unique_models = materialize(
        digests.groupBy("site_id", "digest").agg(F.min("model_id").alias("model_id"))
    )
    boxes = cycle.run_models(
        unique_models.select(*MODEL_KEYS),
        detectors_to_tensors(relevant_weights),
        images,
        ConvFilterDetector,
        DETECTORS_PER_TASK,
    )
    scores = unique_models.join(
        scoring.compute_mean_average_precision(materialize(boxes), ground_truth),
        list(MODEL_KEYS),
    ).drop("model_id")
    scorable_models = (
        detectors.select(*MODEL_KEYS)
        .distinct()
        .join(true_classes, "site_id", "left_semi")
    )
    scored = scorable_models.join(
        digests.join(scores, ["site_id", "digest"]), list(MODEL_KEYS), "left"
    )
    return scored.select("model_id", F.coalesce("map50", F.lit(0.0)).alias("score"))


def detectors_to_tensors(detectors: DataFrame) -> DataFrame:
    """Convert detectors to the ``tensors`` schema, with one tensor per class: the kernel followed by the bias."""
    return detectors.select(
        "model_id",
        F.col("class_id").cast("string").alias("tensor"),
        F.lit(0).alias("chunk"),
        F.lit("float32").alias("dtype"),
        F.lit([ConvFilterDetector.N_WEIGHTS + 1]).alias("shape"),
        F.array_append("kernel", F.col("bias")).alias("float_values"),
        F.lit(None).cast("array<bigint>").alias("int_values"),
    )


def filter_valid_images(images: DataFrame) -> DataFrame:
    """Return the valid three-channel images, deduplicated by site and image ID."""
    return images.where(invalid_image_reason().isNull()).dropDuplicates(
        ["site_id", "image_id"]
    )
