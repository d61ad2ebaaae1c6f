"""Label detections using either a fleet-wide rule file or per-node rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions import conditions
from sitewarden.functions.columns import NODE_KEYS, all_of, deduplicate_keep_last
from sitewarden.rules import Area, LocalRule, Pose

DETECTION_KEY = ("seq", *NODE_KEYS, "ts")

# Possible outcomes of applying a node's rule to a detection, in condition evaluation order.
OUTCOMES = ("wrong_type", "low_confidence", "outside_area", "wrong_pose", "fired")
_FIRED_INDEX = OUTCOMES.index("fired")


def flatten_boxes(detections: DataFrame) -> DataFrame:
    """Replace the ``bbox_coords`` struct with the four flat columns that rules and raw tables use."""
    box_columns = {
        name: F.col(f"bbox_coords.{name.removeprefix('box_')}")
        for name in conditions.BOX_COLUMNS
    }
    return detections.withColumns(box_columns).drop("bbox_coords")


def with_nested_boxes(flat_detections: DataFrame) -> DataFrame:
    """Rebuild the ``bbox_coords`` struct from the columns produced by ``flatten_boxes``."""
    box_fields = [
        F.col(name).alias(name.removeprefix("box_")) for name in conditions.BOX_COLUMNS
    ]
    return flat_detections.withColumn("bbox_coords", F.struct(*box_fields))


def satisfies_rule(rule: LocalRule) -> Column:
    """Return whether a flattened detection meets all the conditions of ``rule``."""
    predicates = []
    if rule.label_type is not None:
        predicates.append(conditions.has_type(rule.label_type))
    if rule.confidence_min is not None:
        predicates.append(conditions.has_min_confidence(F.lit(rule.confidence_min)))
    if rule.area is not None:
        predicates.append(conditions.is_centred_in(*map(F.lit, rule.area)))
    if rule.pose is not None:
        predicates.append(conditions.has_keypoints_within(*map(F.lit, rule.pose)))
    return all_of(predicates)


def apply_rules(
    flat_detections: DataFrame,
    rules: Sequence[LocalRule],
    keep: Sequence[Column | str] = DETECTION_KEY,
) -> DataFrame:
    """Select the ``keep`` columns of flattened detections plus one 0/1 column per rule. Does not shuffle."""
    return flat_detections.select(
        *keep, *[satisfies_rule(rule).cast("int").alias(rule.column) for rule in rules]
    )


def label_detections(detections: DataFrame, rules: Sequence[LocalRule]) -> DataFrame:
    """Label each distinct detection. Deduplication runs after labelling, so keypoints are never shuffled."""
    return apply_rules(flatten_boxes(detections), rules).distinct()


def explode_node_rules(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``label`` with its ``rule``, keeping the last rule for duplicate labels."""
    effective_rules = deduplicate_keep_last(F.col("local_rules"), "label")
    return nodes.select(
        *NODE_KEYS, F.explode(effective_rules).alias("rule")
    ).withColumn("label", F.col("rule.label"))


def evaluate_node_rules(flat_detections: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per distinct detection and rule of its node, with ``outcome`` as an index into OUTCOMES."""
    joined = flat_detections.join(explode_node_rules(nodes), list(NODE_KEYS))
    return joined.select(
        "seq", "label", *NODE_KEYS, _rule_outcome(F.col("rule")).alias("outcome")
    ).distinct()


def compute_node_rule_flags(flat_detections: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the rows of ``evaluate_node_rules`` with ``outcome`` replaced by a 0/1 ``flag``."""
    return (
        evaluate_node_rules(flat_detections, nodes)
        .withColumn("flag", (F.col("outcome") == _FIRED_INDEX).cast("int"))
        .drop("outcome")
    )


def compute_active_labels(flat_detections: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each distinct detection with ``labels_on``, the labels assigned by its node's rules."""
    rules = explode_node_rules(nodes).withColumnsRenamed(
        {name: f"rule_{name}" for name in NODE_KEYS}
    )
    join_conditions = [F.col(name) == F.col(f"rule_{name}") for name in NODE_KEYS]
    with_fired_rules = flat_detections.join(
        rules, [*join_conditions, _rule_outcome(F.col("rule")) == _FIRED_INDEX], "left"
    )
    return with_fired_rules.groupBy(*DETECTION_KEY).agg(
        F.collect_set("label").alias("labels_on")
    )


def audit_conditions(flat_detections: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the detections rejected by each condition, per node and rule."""
    return (
        evaluate_node_rules(flat_detections, nodes)
        .unionByName(explode_node_rules(nodes).drop("rule"), allowMissingColumns=True)
        .groupBy(*NODE_KEYS, "label")
        .agg(
            F.count("outcome").alias("n_detections"),
            *[
                F.count_if(F.col("outcome") == index).alias(f"n_{name}")
                for index, name in enumerate(OUTCOMES)
            ],
        )
    )


def _rule_outcome(rule: Column) -> Column:
    predicates = {
        "label_type": conditions.has_type(rule["label_type"]),
        "confidence_min": conditions.has_min_confidence(rule["confidence_min"]),
        "area": conditions.is_centred_in(
            *[rule["area"][edge] for edge in Area._fields]
        ),
        "pose": conditions.has_keypoints_within(
            *[rule["pose"][field] for field in Pose._fields]
        ),
    }
    failures = [
        F.when(rule[name].isNotNull() & ~predicate, index)
        for index, (name, predicate) in enumerate(predicates.items())
    ]
    return F.coalesce(*failures, F.lit(_FIRED_INDEX))
