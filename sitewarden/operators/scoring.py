"""Object detection metrics for each model on its site's validation images.

Predictions are matched as in PASCAL VOC (Everingham et al., 2010), and the precision envelope is
averaged at the 101 recall levels of COCO (Lin et al., 2014).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.columns import all_of, is_finite, record
from sitewarden.operators.annotations import BOX_COLUMNS
from sitewarden.operators.ordered import Ordering, first_n_per_key, preceding
from sitewarden.operators.skew import join_aggregate
from sitewarden.session import ObservedMetrics, materialize

MODEL_KEYS = ("site_id", "model_id")
MIN_IOU = 0.5
MIN_CONFIDENCE = 0.25
NO_CLASS = -1
RECALL_STEPS = 100
THRESHOLD_PERCENTS = range(0, 100, 10)

# An image with more candidate ground-truth boxes than this is partitioned into a spatial grid.
UNCROWDED_BOXES = 64

# Predictions are ranked in this many confidence buckets per model and class.
_CONFIDENCE_BLOCKS = 16


def match_predictions(
    predictions: DataFrame, truth: DataFrame, min_overlap: float = MIN_IOU
) -> DataFrame:
    """Return each valid prediction with its best ``iou`` and a true positive flag, ``is_hit``.

    A prediction is matched to the ground-truth box of the same image and class with the highest IoU. Among a
    model's matches to one box that reach ``min_overlap``, only the most confident is a true positive.
    """
    matches = _match_predictions(
        predictions, truth, ("site_id", "image_id", "class_id"), min_overlap
    )
    return matches.select("seq", *MODEL_KEYS, "class_id", "confidence", "iou", "is_hit")


def compute_confusion_matrix(
    predictions: DataFrame, truth: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Count boxes per model, ``true_class`` and ``predicted_class``, using NO_CLASS for the missing side of a match.

    Predictions with at least ``min_confidence`` are matched as in ``match_predictions``, but regardless of class.
    """
    truth = materialize(truth)
    class_counts = truth.groupBy(
        "site_id", F.col("class_id").alias("true_class")
    ).count()
    matches = _match_predictions(
        predictions.where(F.col("confidence") >= min_confidence),
        truth,
        ("site_id", "image_id"),
    )
    true_class = F.when(F.col("is_hit"), F.col("claimed_class")).otherwise(NO_CLASS)
    # Every ground-truth box starts as a false negative, and each match subtracts one from that count.
    count_deltas = F.array(
        record(true_class=true_class, predicted_class=F.col("class_id"), n_boxes=1),
        record(
            true_class=true_class,
            predicted_class=NO_CLASS,
            n_boxes=-F.col("is_hit").cast("int"),
        ),
    )
    detected = matches.join(class_counts, "site_id", "left_semi").select(
        *MODEL_KEYS, F.inline(count_deltas)
    )
    expected = predictions.select(*MODEL_KEYS).distinct().join(class_counts, "site_id")
    return (
        detected.union(
            expected.select(*MODEL_KEYS, "true_class", F.lit(NO_CLASS), "count")
        )
        .groupBy(*MODEL_KEYS, "true_class", "predicted_class")
        .agg(F.sum("n_boxes").alias("n_boxes"))
        .where(F.col("n_boxes") > 0)
    )


def _match_predictions(
    predictions: DataFrame,
    truth: DataFrame,
    place: tuple[str, ...],
    min_overlap: float = MIN_IOU,
) -> DataFrame:
    """Match each valid prediction to its best ground-truth box, using the ``place`` columns as join keys."""
    prediction_columns = ("seq", *MODEL_KEYS, "class_id", "confidence")
    valid_predictions = predictions.where(
        F.col("class_id").isNotNull()
        & all_of(map(is_finite, (*BOX_COLUMNS, "confidence")))
    )
    pred_boxes = valid_predictions.select(
        *prediction_columns, "image_id", _box_extent().alias("found")
    )
    # Deduplicate ground-truth boxes before the join, since only the first of identical boxes can be matched.
    true_boxes = first_n_per_key(
        truth, [*place, *BOX_COLUMNS], "file_path", "line_no"
    ).select(
        *place,
        "file_path",
        "line_no",
        F.col("class_id").alias("claimed_class"),
        _box_extent().alias("actual"),
    )
    grid_metrics = ObservedMetrics(n_places=F.count("*"))
    grids = materialize(grid_metrics.of(_compute_spatial_grids(truth, place)))
    if grid_metrics["n_places"]:
        pred_boxes = _in_cells(pred_boxes, "found", grids, place)
        true_boxes = _in_cells(true_boxes, "actual", grids, place)
        place = (*place, "cell_x", "cell_y")
    true_boxes = true_boxes.withColumnsRenamed({name: f"true_{name}" for name in place})
    intersection = _axis_overlap("x") * _axis_overlap("y")
    iou = F.try_divide(
        intersection, F.col("found.area") + F.col("actual.area") - intersection
    )
    candidate = F.when(
        iou.isNotNull(),
        F.struct(-iou, "file_path", "line_no", "claimed_class", iou.alias("iou")),
    )
    # Join only overlapping boxes, and reduce to the best match before the next shuffle.
    matches = materialize(
        pred_boxes.join(
            true_boxes,
            [
                *[F.col(name) == F.col(f"true_{name}") for name in place],
                intersection > 0,
            ],
            "left",
        )
        .groupBy(*prediction_columns)
        .agg(F.min(candidate).alias("best"))
        .select(
            *prediction_columns,
            "best.file_path",
            "best.line_no",
            "best.claimed_class",
            "best.iou",
        )
        .withColumn("iou", F.coalesce("iou", F.lit(0.0)))
    )
    true_positives = first_n_per_key(
        matches.where(F.col("iou") >= min_overlap),
        ["model_id", "file_path", "line_no"],
        F.desc("confidence"),
        "seq",
    )
    return matches.join(
        true_positives.select("seq", F.lit(True).alias("is_hit")), "seq", "left"
    ).fillna(False, "is_hit")


def _compute_spatial_grids(truth: DataFrame, place: tuple[str, ...]) -> DataFrame:
    """Compute the number of grid cells per axis for each ``place`` group with more than UNCROWDED_BOXES boxes.

    Cells are about the size of a typical ground-truth box, with their total capped at roughly the box count.
    """

    def cells_per_axis(size_column: str) -> Column:
        rms_size = F.sqrt(F.avg(F.col(size_column) * F.col(size_column)))
        return F.greatest(
            F.ceil(F.least(F.sqrt(F.count("*")), F.try_divide(F.lit(1.0), rms_size))),
            F.lit(1),
        )

    grids = truth.groupBy(*place).agg(
        F.count("*").alias("n"),
        cells_per_axis("w").alias("n_x"),
        cells_per_axis("h").alias("n_y"),
    )
    return grids.where(F.col("n") > UNCROWDED_BOXES).drop("n")


def _in_cells(
    boxes: DataFrame, extent: str, grids: DataFrame, place: tuple[str, ...]
) -> DataFrame:
    """Explode each box into one row per grid cell it covers, so that overlapping boxes share a cell.

    Coordinates outside the grid are clamped to the edge cells.
    """

    def explode_cells(axis: str) -> Column:
        n_cells = F.coalesce(f"n_{axis}", F.lit(1))
        edges = [F.col(f"{extent}.{axis}{side}") * n_cells for side in (1, 2)]
        return F.explode(
            F.sequence(
                *[
                    F.floor(F.greatest(F.least(edge, n_cells - 1), F.lit(0)))
                    for edge in edges
                ]
            )
        )

    with_grid = join_aggregate(boxes, grids, place, "left")
    return (
        with_grid.withColumn("cell_x", explode_cells("x"))
        .withColumn("cell_y", explode_cells("y"))
        .drop("n_x", "n_y")
    )


def average_precision(
    predictions: DataFrame, truth: DataFrame, min_overlap: float = MIN_IOU
) -> DataFrame:
    """Compute average precision per model for each class with ground-truth boxes at the model's site."""
    group_keys = [*MODEL_KEYS, "class_id"]
    truth = materialize(truth)
    class_counts = truth.groupBy("site_id", "class_id").agg(
        F.count("*").alias("n_true")
    )
    # Average precision is undefined for a class without ground truth, so skip matching its predictions.
    scorable_predictions = join_aggregate(
        predictions, class_counts, ["site_id", "class_id"], "left_semi"
    )
    matches = join_aggregate(
        match_predictions(scorable_predictions, truth, min_overlap),
        class_counts,
        ["site_id", "class_id"],
    )
    neg_confidence = -F.col("confidence")
    ranked = preceding(
        materialize(matches),
        Ordering(
            group_keys,
            (neg_confidence, "seq"),
            block=F.rint(neg_confidence * _CONFIDENCE_BLOCKS),
        ),
        n_above=(F.sum, F.lit(1)),
        n_hits_above=(F.sum, F.col("is_hit").cast("int")),
    )

    # Precision peaks only at true positives, and each maps to one integer recall level, so a group
    # reduces to at most 101 levels.
    cumulative_hits = F.coalesce("n_hits_above", F.lit(0)) + 1
    recall_level = F.when(
        F.col("is_hit"),
        F.call_function("div", cumulative_hits * RECALL_STEPS, F.col("n_true")),
    )
    precision_by_level = ranked.groupBy(*group_keys, recall_level.alias("level")).agg(
        F.count("*").alias("n"),
        F.max(cumulative_hits / (F.coalesce("n_above", F.lit(0)) + 1)).alias(
            "precision"
        ),
    )
    recall_desc_window = Window.partitionBy(*group_keys).orderBy(F.desc("level"))
    n_levels_covered = F.col("level") - F.coalesce(
        F.lead("level").over(recall_desc_window), F.lit(-1)
    )
    scores = (
        precision_by_level.withColumn(
            "area", F.max("precision").over(recall_desc_window) * n_levels_covered
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_predictions"),
            F.sum(F.when(F.col("level").isNotNull(), F.col("n"))).alias("n_hits"),
            (F.sum("area") / (RECALL_STEPS + 1)).alias("average_precision"),
        )
    )
    return (
        predictions.select(*MODEL_KEYS)
        .distinct()
        .join(class_counts, "site_id")
        .join(scores, group_keys, "left")
        .fillna(0)
    )


def compute_mean_average_precision(
    predictions: DataFrame, truth: DataFrame
) -> DataFrame:
    """Compute each model's ``map50``, the mean of its per-class average precision."""
    return (
        average_precision(predictions, truth)
        .groupBy(*MODEL_KEYS)
        .agg(
            F.count("*").cast("int").alias("n_classes"),
            F.sum("n_true").alias("n_true"),
            F.sum("n_hits").alias("n_hits"),
            F.avg("average_precision").alias("map50"),
        )
    )


def compute_precision_recall(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute each model's precision, recall and F1 at each confidence threshold."""
    truth = materialize(truth)
    models = predictions.select(*MODEL_KEYS).distinct()

    def count_at_threshold(threshold_pct: int) -> Column:
        meets_threshold = F.col("confidence") >= threshold_pct / 100
        n_hits = F.count_if(meets_threshold & F.col("is_hit"))
        return record(
            threshold_pct=threshold_pct,
            n_predictions=F.count_if(meets_threshold),
            n_hits=n_hits,
        )

    curves = (
        match_predictions(predictions, truth)
        .unionByName(models, allowMissingColumns=True)
        .groupBy(*MODEL_KEYS)
        .agg(F.array(*map(count_at_threshold, THRESHOLD_PERCENTS)).alias("curve"))
    )
    n_hits = F.col("n_hits")
    n_predictions = F.col("n_predictions")
    n_true = F.col("count")
    return (
        join_aggregate(curves, truth.groupBy("site_id").count(), ["site_id"])
        .select(*MODEL_KEYS, "count", F.inline("curve"))
        .withColumns(
            {
                "precision": F.try_divide(n_hits, n_predictions),
                "recall": n_hits / n_true,
                "f1": 2 * n_hits / (n_predictions + n_true),
            }
        )
        .drop("count")
    )


def _box_extent() -> Column:
    """Convert a box's centre and size to corner coordinates and area. Negative sizes are clamped to zero."""
    w, h = (F.greatest(name, F.lit(0.0)) for name in ("w", "h"))
    cx, cy = F.col("cx"), F.col("cy")
    return record(
        x1=cx - w / 2, x2=cx + w / 2, y1=cy - h / 2, y2=cy + h / 2, area=w * h
    )


def _axis_overlap(axis: str) -> Column:
    low = F.greatest(f"found.{axis}1", f"actual.{axis}1")
    high = F.least(f"found.{axis}2", f"actual.{axis}2")
    return F.greatest(high - low, F.lit(0.0))
