"""Queries for labels, fusion, statuses and alarms. All use the bundled rules unless stated otherwise."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.clock import utc_day
from sitewarden.functions.columns import NODE_KEYS, named
from sitewarden.jobs import safety as jobs
from sitewarden.operators import fusion, labels, recordings
from sitewarden.operators.alarms import TICK_KEY
from sitewarden.operators.arrivals import MAX_DELAY, split_into_periods
from sitewarden.operators.labels import DETECTION_KEY
from sitewarden.operators.nearest import AlignmentSpec, gap_us, join_nearest_peers
from sitewarden.operators.ordered import order_by_time, first_n_per_key, numbered
from sitewarden.operators.poses import BOX_KEYS
from sitewarden.plans.running import run_job, run_stream
from sitewarden.rules import load_local_rules, load_site_rules, shipped_file
from sitewarden.session import materialize, run_concurrently, new_scratch_folder
from sitewarden.sources import outputs
from sitewarden.sources.inputs import DETECTIONS, MESSAGES, NODES, Inputs
from sitewarden.sources.store import Store
from sitewarden.streaming.live_site import FullRecordingStream, LiveSiteStream
from sitewarden.streaming.safety import (
    AlarmStream,
    LabelCountStream,
    LabelStream,
    SiteStatusStream,
)

_STATUS_COLUMNS = ("seq", "site_id", "ts", "cam2_seq", "cam3_seq", "global_status")


def label_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled detections table, which has one 0/1 column per rule."""
    return run_job(jobs.label_and_store, spark, data_dir).read(
        outputs.labelled_table(load_local_rules())
    )


def stream_label_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``label_and_store`` by replaying the detections."""
    return run_stream(LabelStream, spark, data_dir).read(
        outputs.labelled_table(load_local_rules())
    )


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and rule matches per camera and minute from a stream of detections."""
    table = outputs.label_counts_table(load_local_rules())
    return run_stream(LabelCountStream, spark, data_dir).read(table).drop("last_step")


def label_with_node_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 flag for each detection and each rule configured on its camera."""
    inputs = Inputs(spark, data_dir)
    return labels.compute_node_rule_flags(
        labels.flatten_boxes(inputs.read(DETECTIONS)), inputs.read(NODES)
    )


def asof_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each cam1 detection to the nearest cam2 detection within the tolerance, if any."""
    cam2_match = F.col("matches.cam2")
    return join_nearest_peers(
        detection_times(spark, data_dir), AlignmentSpec(), "cam1", ["cam2"]
    ).select(
        "seq",
        "site_id",
        "ts",
        cam2_match["seq"].alias("matched_seq"),
        gap_us(cam2_match).alias("gap_us"),
    )


def fuse_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-camera matches for each detection that is matched by all cameras at its site."""
    fused_df = fusion.fuse_all_devices(detection_times(spark, data_dir))
    return fusion.explode_device_matches(fused_df).withColumnRenamed(
        "peer_device", "device_id"
    )


def node_rule_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site status as computed by each camera, using the rules configured on the nodes."""
    return node_views(spark, data_dir).select(
        *DETECTION_KEY, "global_status", "priority"
    )


def site_safety_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's safety status at every timestamp matched by all three cameras, numbered in time order."""
    statuses_df = run_job(jobs.site_status, spark, data_dir).read(
        outputs.status_table(load_site_rules())
    )
    timeline_df = numbered(
        statuses_df.select(*_STATUS_COLUMNS),
        order_by_time(["site_id"], "ts", "seq"),
        "row_no",
    )
    return timeline_df.select(
        "seq", "site_id", "row_no", "ts", "cam2_seq", "cam3_seq", "global_status"
    )


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per site, UTC day and status in a status table built by three incremental loads."""
    store = Store(spark, new_scratch_folder(spark, "status-loads"))
    for since, until in split_into_periods(
        Inputs(spark, data_dir).read(DETECTIONS), 3, "ts"
    ):
        jobs.site_status(spark, data_dir, store.root, since=since, until=until)
    statuses_df = store.read(outputs.status_table(load_site_rules())).withColumn(
        "day", utc_day("ts")
    )
    return statuses_df.groupBy("site_id", "day", "global_status").agg(
        F.count("*").alias("n_instants")
    )


def align_camera_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clock offset for each camera that maximises label agreement with the anchor camera."""
    return run_job(jobs.align_clocks, spark, data_dir).read(outputs.CLOCK_SHIFTS)


def stream_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site statuses from a stream of detections, dropping detections more than a minute late."""
    store = run_stream(SiteStatusStream, spark, data_dir)
    return store.read(outputs.status_table(load_site_rules())).select(*_STATUS_COLUMNS)


def late_detections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving detections into the status table and return each row with its merge outcome."""
    rules = load_site_rules()
    store = run_job(jobs.site_status, spark, data_dir, max_delay=MAX_DELAY)
    jobs.merge_late_detections(spark, data_dir, store.root)
    return (
        store.read(outputs.status_table(rules))
        .withColumn("partners", fusion.partner_ids(rules))
        .join(
            store.read(outputs.STATUS_CORRECTIONS).drop("ts"),
            ["seq", "partners"],
            "left",
        )
        .select(
            *_STATUS_COLUMNS,
            F.coalesce("outcome", F.lit("unchanged")).alias("outcome"),
            F.nvl2("outcome", "old_status", "global_status").alias("old_status"),
        )
    )


def relabel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored history with the recalibrated rules and return the statuses that change."""
    output_dir = new_scratch_folder(spark, "relabel")
    run_concurrently(
        spark,
        *[
            partial(job, spark, data_dir, output_dir)
            for job in (jobs.label_and_store, jobs.site_status)
        ],
    )
    store = jobs.relabel(spark, output_dir, shipped_file("recalibrated_rules.yaml"))
    return store.read(outputs.STATUS_CHANGES).drop("rules_version")


def recordings_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's status during its recordings from commands, frames and stored model output."""
    table = outputs.status_table(load_site_rules(), outputs.RAW_RECORDINGS)
    statuses_df = run_job(jobs.recordings_to_status, spark, data_dir).read(table)
    return statuses_df.select(
        *BOX_KEYS,
        "site_id",
        "run_seq",
        "ts",
        "cam2_frame_id",
        "cam3_frame_id",
        "global_status",
    )


def video_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every person detected in the colour cameras' recorded frames, with their flag count and site status."""
    store = run_job(jobs.video_to_status, spark, data_dir)
    rules = load_site_rules()
    join_keys = list(BOX_KEYS)
    labelled_df = store.read(
        outputs.labelled_table(rules.local_rules, outputs.RAW_RECORDINGS)
    )
    statuses_df = store.read(outputs.status_table(rules, outputs.RAW_RECORDINGS))
    return (
        store.read(outputs.RAW_RECORDINGS)
        .join(
            labelled_df.select(
                *join_keys, sum(map(named, rules.labels)).alias("n_flags")
            ),
            join_keys,
        )
        .join(
            statuses_df.select(
                *join_keys, "cam2_frame_id", "cam3_frame_id", "global_status"
            ),
            join_keys,
            "left",
        )
    )


def stream_publish_full_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording in a live frame stream, whether it hit its batch limit, and the resulting message."""
    store = run_stream(FullRecordingStream, spark, data_dir, input_dir=data_dir)
    return read_recording_outcomes(store, Inputs(spark, data_dir))


def read_recording_outcomes(store: Store, inputs: Inputs) -> DataFrame:
    """Build the ``stream_publish_full_recordings`` result from the stream's output tables."""
    rules = load_local_rules()
    n_flags = F.sum(sum(named(rule.column) for rule in rules)).alias("n_flags")
    flag_counts_df = (
        store.read(outputs.labelled_table(rules, outputs.RAW_RECORDINGS))
        .groupBy("run_seq")
        .agg(n_flags)
    )
    run_ends_df = recordings.get_run_boundaries(
        recordings.commands(inputs.read(MESSAGES))
    ).select("run_seq", "end")
    published_df = store.read(outputs.RECORDING_OUTBOX).select(
        "run_seq", "last_ts", "topic", "payload"
    )
    full_runs_df = published_df.unionByName(
        store.read(outputs.OVERSIZED_RECORDINGS).select("run_seq"),
        allowMissingColumns=True,
    )
    state = F.coalesce(
        "state", F.when(F.isnull("end"), "open").otherwise("cut_short")
    ).alias("state")
    return (
        store.read(outputs.RAW_RECORDINGS)
        .groupBy("run_seq", *NODE_KEYS)
        .agg(F.max("batch_no").alias("n_batches"), F.count("*").alias("n_rows"))
        .join(inputs.read(NODES), list(NODE_KEYS), "left_semi")
        .join(flag_counts_df, "run_seq")
        .join(run_ends_df, "run_seq")
        .join(
            full_runs_df.withColumn("state", F.lit("full")).withColumnRenamed(
                "last_ts", "published_ts"
            ),
            "run_seq",
            "left",
        )
        .select(
            "run_seq",
            *NODE_KEYS,
            state,
            "n_batches",
            "n_rows",
            "n_flags",
            "published_ts",
            "topic",
            "payload",
        )
    )


def stream_frames_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row recorded from a live frame stream with its flag count, alarm, dataset position and status."""
    return read_live_outcomes(
        run_stream(LiveSiteStream, spark, data_dir, input_dir=data_dir)
    )


def read_live_outcomes(store: Store) -> DataFrame:
    """Build the ``stream_frames_to_status`` result from the stream's five output tables."""
    rules = load_site_rules()
    join_keys = list(BOX_KEYS)
    raw_df = store.read(outputs.RAW_RECORDINGS)
    labelled_df = store.read(
        outputs.labelled_table(rules.local_rules, outputs.RAW_RECORDINGS)
    )
    statuses_df = store.read(outputs.status_table(rules, outputs.RAW_RECORDINGS))
    telemetry_df = store.read(outputs.RECORDING_TELEMETRY).select(
        *TICK_KEY, "seq", F.col("kind").alias("alarm")
    )
    alarm_on_df = telemetry_df.where(F.col("alarm") == "on").select("seq.*", "alarm")
    alarm_off_df = first_n_per_key(
        raw_df.join(telemetry_df.where(F.col("alarm") == "off"), list(TICK_KEY)),
        TICK_KEY,
        *join_keys,
    )
    published_df = store.read(outputs.RECORDING_OUTBOX).select(
        F.posexplode("row_ids").alias("place", "id")
    )
    return (
        raw_df.select(*join_keys, *NODE_KEYS, "run_seq", "ts")
        .join(
            labelled_df.select(
                *join_keys, sum(map(named, rules.labels)).alias("n_flags")
            ),
            join_keys,
        )
        .join(
            alarm_on_df.union(alarm_off_df.select(*join_keys, "alarm")),
            join_keys,
            "left",
        )
        .join(
            published_df.select(
                "id.*", F.col("place").cast("bigint").alias("dataset_row_no")
            ),
            join_keys,
            "left",
        )
        .join(statuses_df.select(*join_keys, "global_status"), join_keys, "left")
    )


def alarm_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's alarm records: an initial OFF, an ON per person and a debounced OFF."""
    return (
        run_job(jobs.alarm_telemetry, spark, data_dir)
        .read(outputs.TELEMETRY)
        .drop("payload")
    )


def stream_alarm_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarm records from a stream of detections, dropping detections more than a minute late."""
    return (
        run_stream(AlarmStream, spark, data_dir).read(outputs.TELEMETRY).drop("payload")
    )


def detection_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated detection keys, which include each detection's camera and timestamp."""
    return materialize(
        Inputs(spark, data_dir).read(DETECTIONS).select(*DETECTION_KEY).distinct()
    )


def node_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``node_rule_status`` rows with the matched peer detections used to compute each status."""
    inputs = Inputs(spark, data_dir)
    nodes_df = inputs.read(NODES)
    labelled_df = materialize(
        labels.compute_active_labels(
            labels.flatten_boxes(inputs.read(DETECTIONS)), nodes_df
        )
    )
    return fusion.with_node_status(
        fusion.fuse_all_devices(labelled_df, carry=["labels_on"]), nodes_df
    )
