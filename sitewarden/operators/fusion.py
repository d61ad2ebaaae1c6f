"""Multi-camera fusion: align a site's labelled rows by timestamp and derive a single status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.clock import timedelta_to_micros, add_duration
from sitewarden.functions.columns import NODE_KEYS, all_of, holds, named, record
from sitewarden.operators.labels import DETECTION_KEY, apply_rules, flatten_boxes
from sitewarden.operators.nearest import (
    AlignmentSpec,
    gap_us,
    join_nearest_sources,
    join_nearest_peers,
)
from sitewarden.operators.skew import join_aggregate
from sitewarden.rules import NEVER_WINS, SAFE, GlobalRule, SiteRules
from sitewarden.session import materialize
from sitewarden.sources.store import key_range_filter

# Minimum number of cameras needed to corroborate one another.
MIN_DEVICES = 3


def fuse_cameras(
    labelled: DataFrame,
    rules: SiteRules,
    id_columns: Sequence[str] = ("seq",),
    n_rows: int | None = None,
) -> DataFrame:
    """Return the anchor camera's labelled rows that have a match on every peer, with the site's ``global_status``.

    Each label becomes one ``<label>_<device>`` column per camera, and ``<peer>_<id>`` identifies the matched row.
    """
    alignment = AlignmentSpec(
        identity=id_columns, tolerance=rules.tolerance, n_rows=n_rows
    )
    matched = join_nearest_peers(
        labelled, alignment, rules.anchor, rules.peers, carry=rules.labels
    )
    peer_matches = {peer: F.col("matches")[peer] for peer in rules.peers}
    return (
        matched.where(all_of(match.isNotNull() for match in peer_matches.values()))
        .select(
            *[name for name in labelled.columns if name not in rules.labels],
            *[
                match[id_columns[0]].alias(f"{peer}_{id_columns[0]}")
                for peer, match in peer_matches.items()
            ],
            *[named(label).alias(f"{label}_{rules.anchor}") for label in rules.labels],
            *[
                match[label].alias(f"{label}_{peer}")
                for peer, match in peer_matches.items()
                for label in rules.labels
            ],
        )
        .withColumn(
            "global_status",
            F.coalesce(winning_rule_attribute(rules, "name"), F.lit(SAFE)),
        )
    )


def winning_rule_attribute(rules: SiteRules, attribute: str) -> Column:
    """Return ``attribute`` of the global rule with the lowest priority value that matches a fused row, or null."""
    eligible_rules = [
        rule
        for rule in rules.global_rules
        if rule.priority < NEVER_WINS and set(rule.needs) <= set(rules.devices)
    ]
    sorted_rules = sorted(eligible_rules, key=lambda rule: rule.priority)
    branches = [
        F.when(_matches_global_rule(rule, rules), getattr(rule, attribute))
        for rule in sorted_rules
    ]
    return F.coalesce(*branches, F.lit(None).cast("string"))


def partner_ids(rules: SiteRules) -> Column:
    """Return an array with the ``seq`` of each peer's matched detection in a fused row."""
    return F.array(*[named(f"{peer}_seq") for peer in rules.peers]).cast(
        "array<bigint>"
    )


def fuse_finalized(
    labelled: DataFrame,
    n_rows: int,
    watermark: Column,
    rules: SiteRules,
    id_columns: Sequence[str] = ("seq",),
) -> tuple[DataFrame, DataFrame]:
    """Return the statuses that rows at or after ``watermark`` cannot change, and the rows needed for later statuses."""
    finalized_before = add_duration(watermark, -rules.tolerance)
    is_anchor = F.col("device_id") == rules.anchor
    retain_from = F.when(is_anchor, finalized_before).otherwise(
        add_duration(finalized_before, -rules.tolerance)
    )
    statuses = fuse_cameras(labelled, rules, id_columns, n_rows).where(
        F.col("ts") < finalized_before
    )
    return statuses, labelled.where(F.col("ts") >= retain_from)


def filter_detections_near_blocks(
    detections: DataFrame, affected_blocks: DataFrame, rules: SiteRules
) -> DataFrame:
    """Return the fused cameras' detections in or adjacent to ``affected_blocks``, pruning the scan by site and time."""
    alignment = AlignmentSpec(tolerance=rules.tolerance)
    required_blocks = affected_blocks.select(
        "site_id",
        F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)).alias("block"),
    )
    block_bounds = [
        F.timestamp_micros(
            (F.col("block") + offset) * timedelta_to_micros(alignment.block_width)
        )
        for offset in (0, 1)
    ]
    range_filter = key_range_filter(
        required_blocks.select("site_id", F.explode(F.array(*block_bounds)).alias("ts"))
    )
    nearby = detections.where(F.col("device_id").isin(*rules.devices) & range_filter)
    return nearby.withColumn("block", alignment.block()).join(
        required_blocks, ["site_id", "block"], "left_semi"
    )


def fuse_affected_blocks(
    detections: DataFrame, changed: DataFrame, rules: SiteRules
) -> DataFrame:
    """Label and fuse only the time blocks that the ``changed`` detections can affect."""
    blocks = F.explode(
        AlignmentSpec(tolerance=rules.tolerance).blocks_in_reach()
    ).alias("block")
    affected_blocks = materialize(changed.select("site_id", blocks).distinct())
    nearby = flatten_boxes(
        filter_detections_near_blocks(detections, affected_blocks, rules)
    )
    labelled = materialize(
        apply_rules(nearby, rules.local_rules, (*DETECTION_KEY, "block")).distinct()
    )
    return (
        fuse_cameras(labelled, rules)
        .join(affected_blocks, affected_blocks.columns, "left_semi")
        .drop("block")
    )


def fuse_all_devices(
    df: DataFrame, carry: Sequence[str] = (), min_devices: int = MIN_DEVICES
) -> DataFrame:
    """Treat every row as an anchor and keep those with a match on every other device at the site.

    ``matches`` maps each of the site's devices to its matched row.
    """
    device_counts = df.groupBy("site_id").agg(
        F.count_distinct("device_id").alias("n_devices")
    )
    eligible_rows = join_aggregate(
        df, device_counts.where(F.col("n_devices") >= min_devices), ["site_id"]
    )
    return join_nearest_sources(
        materialize(eligible_rows),
        AlignmentSpec(),
        carry,
        min_matches=F.col("n_devices"),
    )


def explode_device_matches(fused: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode ``matches`` into one row per anchor and device."""
    return fused.select(
        "*", F.explode("matches").alias("peer_device", "partner")
    ).select(
        F.col("seq").alias("anchor_seq"),
        "peer_device",
        "site_id",
        F.col("device_id").alias("anchor_device"),
        F.col("partner.seq").alias("matched_seq"),
        gap_us(F.col("partner")).alias("gap_us"),
        *extra_columns,
    )


def with_node_status(
    fused: DataFrame, nodes: DataFrame, roster: Column | None = None
) -> DataFrame:
    """Add ``global_status`` and ``priority`` by evaluating the global rules of each row's node.

    Each entry in ``matches`` must include ``labels_on``. A rule can only match if all its devices are in ``roster``,
    which defaults to the keys of ``matches``. A device without a matched row is treated as having no active labels.
    """
    known_devices = F.map_keys("matches") if roster is None else roster

    def is_satisfied(requirement: Column, label: Column) -> Column:
        match = F.col("matches")[requirement["device_id"]]
        label_flag = holds(F.array_contains(match["labels_on"], label)).cast("int")
        is_known = holds(F.array_contains(known_devices, requirement["device_id"]))
        return is_known & (
            requirement["required"].isNull() | (requirement["required"] == label_flag)
        )

    def evaluate_rule(rule: Column, position: Column) -> Column:
        requirements_met = rule["needs"].isNull() | F.forall(
            rule["needs"], lambda requirement: is_satisfied(requirement, rule["label"])
        )
        return F.when(
            (rule["priority"] < NEVER_WINS)
            & rule["rule_name"].isNotNull()
            & requirements_met,
            record(
                priority=rule["priority"], position=position, name=rule["rule_name"]
            ),
        )

    # Hint a shuffle hash join: rules compress so well that Spark's file-size estimate would trigger a broadcast even
    # for a very large fleet.
    return (
        fused.join(
            nodes.select(*NODE_KEYS, "global_rules").hint("shuffle_hash"),
            list(NODE_KEYS),
            "left",
        )
        .withColumn("_winner", F.array_min(F.transform("global_rules", evaluate_rule)))
        .withColumns(
            {
                "global_status": F.coalesce("_winner.name", F.lit(SAFE)),
                "priority": F.col("_winner.priority"),
            }
        )
        .drop("global_rules", "_winner")
    )


def compute_pair_coverage(df: DataFrame) -> DataFrame:
    """Compute the match rate and time gap statistics for each (anchor, peer) pair of a site's devices."""
    pair_keys = ["site_id", "anchor_device", "peer_device"]
    match_stats = materialize(
        explode_device_matches(join_nearest_sources(df, AlignmentSpec()))
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("n_matched"),
            F.avg("gap_us").alias("mean_gap_us"),
            F.max(F.abs("gap_us")).alias("max_abs_gap_us"),
        )
    )
    # Every row matches itself, so pairing a device with itself gives its row count.
    is_self = F.col("anchor_device") == F.col("peer_device")
    devices = match_stats.where(is_self).select(
        "site_id",
        "anchor_device",
        F.col("n_matched").alias("n_rows"),
        F.collect_list("anchor_device")
        .over(Window.partitionBy("site_id"))
        .alias("roster"),
    )
    return (
        devices.select("*", F.explode("roster").alias("peer_device"))
        .where(~is_self)
        .join(match_stats, pair_keys, "left")
        .fillna(0, ["n_matched"])
        .withColumn("match_rate", F.col("n_matched") / F.col("n_rows"))
        .select(
            *pair_keys,
            "n_rows",
            "n_matched",
            "match_rate",
            "mean_gap_us",
            "max_abs_gap_us",
        )
    )


def compute_status_disagreement(statuses: DataFrame) -> DataFrame:
    """Count, per device pair, the matched rows whose ``with_node_status`` statuses differ."""
    statuses = materialize(statuses)
    peer_statuses = statuses.select(
        F.col("seq").alias("matched_seq"), F.col("global_status").alias("peer_status")
    )
    anchor_status = F.col("global_status")
    peer_status = F.col("peer_status")
    return (
        explode_device_matches(statuses, "global_status")
        .where(F.col("peer_device") != F.col("anchor_device"))
        .join(peer_statuses, "matched_seq")
        .groupBy("site_id", "anchor_device", "peer_device")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if(anchor_status != peer_status).alias("n_different"),
            F.count_if((anchor_status == SAFE) & (peer_status != SAFE)).alias(
                "n_missed"
            ),
        )
    )


def _matches_global_rule(rule: GlobalRule, rules: SiteRules) -> Column:
    """Check whether a fused row matches ``rule``. A label that no local rule produces is 0 for every device."""
    label_column = {
        local_rule.label: local_rule.column for local_rule in rules.local_rules
    }.get(rule.label)
    return all_of(
        (named(f"{label_column}_{device}") if label_column else F.lit(0)) == required
        for device, required in rule.needs.items()
        if required is not None
    )
