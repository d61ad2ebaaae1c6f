"""Jobs that run models on validation images: each node's local detector once, or any network in a federated loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.predictors import ConvFilterDetector, Network
from sitewarden.operators import (
    annotations,
    cycle,
    detectors,
    gating,
    messages,
    scoring,
    weights,
)
from sitewarden.operators.scoring import MODEL_KEYS
from sitewarden.session import materialize, materialize_all
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    DETECTOR_WEIGHTS,
    LABEL_FILES,
    MESSAGES,
    NODES,
    TENSORS,
    VALIDATION_IMAGES,
    Inputs,
)
from sitewarden.sources.store import Store

DEFAULT_CYCLES = 2


def predict_validation_images(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Store:
    """Run each node's local detector on its site's validation images, and write the boxes to ``predictions``.

    Invalid weights and images are quarantined.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    local_detectors = detectors.build_node_detectors(inputs.read(DETECTOR_WEIGHTS))
    models = materialize(local_detectors.select(*NODE_KEYS, "model_id").distinct())
    images = detectors.filter_valid_images(inputs.read(VALIDATION_IMAGES))
    boxes = cycle.run_models(
        models.select(*MODEL_KEYS),
        detectors.detectors_to_tensors(local_detectors),
        images,
        ConvFilterDetector,
    )
    class_window = Window.partitionBy(*MODEL_KEYS, "image_id", "class_id").orderBy(
        "box_no"
    )
    numbered_boxes = boxes.withColumns(
        {"seq": F.xxhash64("seq"), "box_no": F.row_number().over(class_window) - 1}
    )
    writes = {
        outputs.VALIDATION_PREDICTIONS: numbered_boxes.join(models, list(MODEL_KEYS))
    }
    for table, reason in (
        (DETECTOR_WEIGHTS, detectors.invalid_weights_reason()),
        (VALIDATION_IMAGES, detectors.invalid_image_reason()),
    ):
        invalid_rows = (
            inputs.read(table).withColumn("reason", reason).dropna(subset="reason")
        )
        writes[outputs.quarantine_table(table)] = invalid_rows.dropDuplicates(
            list(table.key)
        )
    store.append_all(writes)
    return store


def weight_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    network: Network,
    n_cycles: int = DEFAULT_CYCLES,
) -> Store:
    """Run federated averaging with ``network`` from the base models in ``tensors``, and write each node's model state.

    In each cycle, aggregators average the weights their peers publish, and each average is evaluated on the site's
    validation images. A node accepts the best candidate it receives unless it scores worse than its current model.
    Cycle 0 scores the base models. A rerun skips completed cycles.
    """
    inputs = Inputs(spark, input_dir)
    nodes, base_tensors, images = map(inputs.read, (NODES, TENSORS, VALIDATION_IMAGES))
    store = Store(spark, output_dir)
    rosters = messages.parse_messages_of_kind(inputs.read(MESSAGES), "peers")
    ground_truth, agg_links, train_links = materialize_all(
        annotations.get_validation_boxes(inputs.read(LABEL_FILES)),
        cycle.links(nodes, rosters, "agg"),
        cycle.links(nodes, rosters, "train"),
    )

    def evaluate_models(models: DataFrame, tensors: DataFrame) -> DataFrame:
        predictions = materialize(cycle.run_models(models, tensors, images, network))
        return scoring.compute_mean_average_precision(predictions, ground_truth)

    def build_initial_states() -> DataFrame:
        base_models = (
            nodes.select("site_id", F.col("base_model_id").alias("model_id"))
            .dropna()
            .distinct()
        )
        return cycle.init_model_states(
            gating.get_baselines(nodes, evaluate_models(base_models, base_tensors))
        )

    def run_cycle(cycle_no: int) -> DataFrame:
        step = store.step(cycle_no)
        model_states = store.step(cycle_no - 1).read(outputs.CYCLE_STANDINGS)
        members = materialize(
            cycle.build_cycle_members(model_states, agg_links, cycle_no)
        )
        averaged = weights.federated_average(
            members, base_tensors.union(store.read(outputs.CYCLE_TENSORS))
        )
        step.append(
            outputs.CYCLE_TENSORS,
            averaged.chunks.withColumnRenamed("round_seq", "model_id"),
        )
        candidates = members.where(F.col("node_order") == 0).select(
            *NODE_KEYS, F.col("round_seq").alias("model_id")
        )
        scores = evaluate_models(
            candidates.select(*MODEL_KEYS), step.read(outputs.CYCLE_TENSORS)
        )
        return cycle.accept_best_candidates(
            model_states, candidates.join(scores, list(MODEL_KEYS)), train_links
        )

    for cycle_no in range(n_cycles + 1):
        if not store.step(cycle_no).is_written(outputs.CYCLE_STANDINGS):
            model_states = run_cycle(cycle_no) if cycle_no else build_initial_states()
            store.step(cycle_no).append(
                outputs.CYCLE_STANDINGS,
                model_states.withColumn("cycle_no", F.lit(cycle_no)),
            )
    return store
