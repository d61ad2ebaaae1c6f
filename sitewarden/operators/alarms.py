"""Each camera's debounced person alarm.

A *tick* is one frame time of a camera, and a *hit* is a tick with a person. The alarm starts off.
Any hit turns it on; it stays on through ``hold`` clear ticks and goes off at the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.clock import to_epoch_seconds
from sitewarden.functions.columns import NODE_KEYS, record
from sitewarden.functions.conditions import PERSON_LABEL, has_type
from sitewarden.operators.ordered import (
    Ordering,
    order_by_time,
    first_n_per_key,
    numbered,
    preceding,
)
from sitewarden.operators.skew import group_size_metrics, is_crowded
from sitewarden.rules import SAFE
from sitewarden.session import materialize, materialize_all

DEFAULT_HOLD_TICKS = 10
TICK_KEY = (*NODE_KEYS, "ts")


def aggregate_camera_ticks(detections: DataFrame) -> DataFrame:
    """One row per tick, with the number of distinct people in it."""
    person = F.when(has_type(PERSON_LABEL), F.col("seq"))
    return detections.groupBy(*TICK_KEY).agg(
        F.count_distinct(person).cast("int").alias("n_people")
    )


def find_alarm_releases(ticks: DataFrame, hold: int = DEFAULT_HOLD_TICKS) -> DataFrame:
    """The ticks at which a camera reports that it is off, of ``kind`` initial or off."""
    if hold < 0:
        raise ValueError("the hold must not be negative")
    is_hit = F.col("n_people") > 0
    history = preceding(
        ticks,
        order_by_time(NODE_KEYS, "ts"),
        previous_ts=(F.max, F.col("ts")),
        last_hit_ts=(F.max, F.when(is_hit, F.col("ts"))),
    )
    is_first = F.col("previous_ts").isNull()
    clear_stretch = Window.partitionBy(*NODE_KEYS, "last_hit_ts").orderBy("ts")
    return (
        history.where(is_first | (~is_hit & F.col("last_hit_ts").isNotNull()))
        .withColumn("n_clear", F.row_number().over(clear_stretch))
        # Stated on its own, this limit is applied before the shuffle, so a long quiet stretch stays small.
        .where(F.col("n_clear") <= hold + 1)
        .where(is_first | (F.col("n_clear") > hold))
        .select(
            *ticks.columns, F.when(is_first, "initial").otherwise("off").alias("kind")
        )
    )


def recent_ticks(ticks: DataFrame, hold: int = DEFAULT_HOLD_TICKS) -> DataFrame:
    """The last ticks of each camera: all that later releases depend on."""
    return first_n_per_key(ticks, NODE_KEYS, F.desc("ts"), n=hold + 1)


def build_incremental_telemetry(
    detections: DataFrame,
    earlier_ticks: DataFrame | None = None,
    hold: int = DEFAULT_HOLD_TICKS,
) -> tuple[DataFrame, DataFrame]:
    """The records for ``detections`` that follow ``earlier_ticks``, and the ``recent_ticks`` to go on from.

    There is an ON record for each distinct person and an OFF record for each release, with its JSON ``payload``.
    """
    sizes = group_size_metrics("n_people")
    ticks = aggregate_camera_ticks(detections).withColumn("is_new", F.lit(True))
    if earlier_ticks is not None:
        ticks = ticks.unionByName(earlier_ticks, allowMissingColumns=True)
    ticks = materialize(sizes.of(ticks))
    people = _number_distinct_people(
        detections, is_crowded(detections.sparkSession, sizes)
    )
    return _build_telemetry_records(
        people, find_alarm_releases(ticks, hold).where("is_new")
    ), recent_ticks(ticks, hold)


def _number_distinct_people(detections: DataFrame, has_crowded_tick: bool) -> DataFrame:
    people = detections.where(has_type(PERSON_LABEL))
    if has_crowded_tick:
        return numbered(
            people.dropDuplicates(["seq"]),
            Ordering(TICK_KEY, ["seq"], block=F.lit(0)),
            "polygon_id",
        )
    in_tick = Window.partitionBy("ts", *NODE_KEYS).orderBy("seq")
    ranked = people.withColumns(
        {
            "polygon_id": F.dense_rank().over(in_tick) - 1,
            "before": F.lag("seq").over(in_tick),
        }
    )
    return ranked.where(~F.col("seq").eqNullSafe(F.col("before")))


def _build_telemetry_records(people: DataFrame, releases: DataFrame) -> DataFrame:
    details = (
        F.col("polygon_id").alias("polygonID"),
        to_epoch_seconds("ts").alias("ts"),
        "roi_id",
        "label_type",
        "confidence",
        F.array("bbox_coords.*").alias("bbox_coords"),
        "keypoints",
    )
    raised = people.withColumns(
        {"kind": F.lit("on"), "status": F.lit(True)}
    ).withColumn("payload", _build_payload(*details))
    released = releases.withColumns(
        {"polygon_id": F.lit(-1), "status": F.lit(False)}
    ).withColumn("payload", _build_payload())
    return raised.unionByName(released, allowMissingColumns=True).select(
        *TICK_KEY,
        "kind",
        "polygon_id",
        "status",
        F.unix_millis("ts").alias("ts_ms"),
        "seq",
        "roi_id",
        "payload",
    )


def build_alarm_episodes(ticks: DataFrame, hold: int = DEFAULT_HOLD_TICKS) -> DataFrame:
    """One row per time that a camera's alarm was on, from its first hit to its release."""
    hits = ticks.where(F.col("n_people") > 0).withColumn("hit_ts", F.col("ts"))
    offs = (
        find_alarm_releases(ticks, hold)
        .where(F.col("kind") == "off")
        .select(*TICK_KEY, F.col("ts").alias("off_ts"))
    )
    events = materialize(hits.unionByName(offs, allowMissingColumns=True))
    # The hits of an episode and the release that ends it all follow the same earlier release.
    return (
        preceding(
            events, order_by_time(NODE_KEYS, "ts"), earlier_off=(F.max, F.col("off_ts"))
        )
        .groupBy(*NODE_KEYS, "earlier_off")
        .agg(
            F.min("hit_ts").alias("on_ts"),
            F.max("off_ts").alias("off_ts"),
            F.max("hit_ts").alias("last_hit_ts"),
            F.count("hit_ts").alias("n_hits"),
            F.max("n_people").alias("max_people"),
        )
        .drop("earlier_off")
    )


def with_confirmation_counts(episodes: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``n_confirmed``: the site's unsafe statuses from an episode's first hit to its last.

    It is the difference of a running count at the two ends, which needs no range join.
    """
    episodes, statuses = materialize_all(
        episodes, statuses.select("site_id", "ts", "global_status")
    )
    episode = F.struct(*episodes.columns).alias("episode")
    ends = F.array(
        record(ts=F.col("on_ts"), side=-1), record(ts=F.col("last_hit_ts"), side=1)
    )
    hazards = statuses.where(F.col("global_status") != SAFE).select(
        "site_id", "ts", F.lit(0).alias("side")
    )
    timeline = episodes.select("site_id", episode, F.inline(ends)).unionByName(
        hazards, allowMissingColumns=True
    )
    counted = preceding(
        timeline,
        order_by_time(["site_id"], "ts", "side"),
        so_far=(F.sum, (F.col("side") == 0).cast("int")),
    )
    return (
        counted.where(F.col("side") != 0)
        .groupBy("episode")
        .agg(F.sum(F.col("side") * F.col("so_far")).alias("n_confirmed"))
        .select("episode.*", "n_confirmed")
    )


def _build_payload(*values: Column | str) -> Column:
    return F.to_json(
        record(ts=F.unix_millis("ts"), values=F.struct("status", *values)),
        {"ignoreNullFields": "false"},
    )
