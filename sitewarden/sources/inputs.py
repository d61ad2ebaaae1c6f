"""Input table definitions and schemas for the data a device fleet produces.

A *site* is one deployment and a *node* is one device at a site. In log tables, the node is the receiver,
``arrival_ts`` comes from its clock and ``seq`` is the tiebreaker; ``ts`` always comes from the producer's clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.session import configure
from sitewarden.sources.store import Table

NODE_COLUMNS = "site_id string, device_id string"
LOG_COLUMNS = f"seq bigint, {NODE_COLUMNS}, arrival_ts timestamp"
KEYPOINTS_TYPE = "array<array<double>>"
REGIONS_TYPE = "array<struct<roi_name: string, x1: int, x2: int, y1: int, y2: int>>"

DETECTIONS = Table(
    "detections",
    f"""seq bigint, {NODE_COLUMNS}, ts timestamp, arrival_ts timestamp, roi_id int, label_type string,
        confidence double, bbox_coords struct<x1: int, y1: int, x2: int, y2: int>,
        keypoints {KEYPOINTS_TYPE}""",
    key=("seq",),
)
FRAMES = Table(
    "frames",
    f"frame_id bigint, {NODE_COLUMNS}, ts timestamp, height int, width int, channels int, pixels binary",
    key=("frame_id",),
)
VIDEO_FRAMES = Table("video_frames", FRAMES.schema, FRAMES.key)
POSE_RESULTS = Table(
    "pose_results",
    f"""frame_id bigint, roi_id int, cls array<int>, conf array<double>, xyxy array<array<double>>,
        keypoints array<{KEYPOINTS_TYPE}>""",
    key=("frame_id", "roi_id"),
)
ROI_UPLOADS = Table("roi_uploads", f"{LOG_COLUMNS}, rois {REGIONS_TYPE}", key=("seq",))
NODES = Table(
    "nodes",
    f"""{NODE_COLUMNS}, ip string, node_id int, run_mode string, central_id int, min_peers int,
        agg_targets array<int>, train_targets array<int>, frame_width int, frame_height int,
        base_model_id string, subscriptions array<string>,
        local_rules array<struct<label: string, label_type: string, confidence_min: double,
                                 area: struct<x1: int, x2: int, y1: int, y2: int>,
                                 pose: struct<point_a: int, point_b: int, max_dist: double>>>,
        global_rules array<struct<rule_name: string, label: string, priority: int,
                                  needs: array<struct<device_id: string, required: int>>>>,
        param_grid array<struct<param: string, choices: array<int>>>""",
    key=NODE_KEYS,
)
MESSAGES = Table(
    "messages", f"{LOG_COLUMNS}, topic string, payload string", key=("seq",)
)
ANNOUNCEMENTS = Table(
    "announcements", f"{LOG_COLUMNS}, source_ip string, datagram string", key=("seq",)
)
MODEL_UPDATES = Table(
    "model_updates",
    f"{LOG_COLUMNS}, kind string, sender string, ts double, model_id string",
    key=("seq",),
)
TENSORS = Table(
    "tensors",
    """model_id string, tensor string, chunk int, dtype string, shape array<int>,
       float_values array<float>, int_values array<bigint>""",
    key=("model_id", "tensor", "chunk"),
)
TRAINING_ROWS = Table(
    "training_rows",
    f"row_id bigint, {NODE_COLUMNS}, features array<double>, target_class int",
    key=("row_id",),
)
LABEL_FILES = Table(
    "label_files",
    "file_path string, site_id string, file_text string",
    key=("file_path",),
)
PREDICTIONS = Table(
    "predictions",
    """seq bigint, site_id string, model_id string, image_id string, class_id int,
       cx double, cy double, w double, h double, confidence double""",
    key=("seq",),
)
VALIDATION_IMAGES = Table(
    "validation_images",
    "site_id string, image_id string, height int, width int, channels int, pixels binary",
    key=("site_id", "image_id"),
)
DETECTOR_WEIGHTS = Table(
    "detector_weights",
    f"{NODE_COLUMNS}, class_id int, kernel array<float>, bias float",
    key=(*NODE_KEYS, "class_id"),
)


class Inputs:
    """Reader for a directory that stores each input table as ``<name>.parquet`` (a file or a directory)."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self.spark = configure(spark)
        self.folder = input_dir

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def n_splits(self, table: Table) -> int:
        """Return the number of input partitions Spark uses to read a table."""
        return self.read(table).rdd.getNumPartitions()

    def spread(self, table: Table) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it if it has fewer partitions than cores."""
        df = self.read(table)
        n_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(n_cores, *table.key)
            if self.n_splits(table) < n_cores
            else df
        )
