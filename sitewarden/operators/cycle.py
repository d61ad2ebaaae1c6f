"""Steps of the closed-loop weight update cycle: message routing, validation inference and model acceptance.

A node's *model state* is its current model, that model's score, and whether it ``publishes`` it in the next cycle.
"""

from __future__ import annotations

from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitewarden.functions.columns import (
    NODE_KEYS,
    holds,
    size_or_zero,
    coalesce_to_empty_array,
    record,
)
from sitewarden.functions.predictors import Network
from sitewarden.operators.frames import FRAME_SHAPE_COLUMNS, frame_state
from sitewarden.operators.gating import SCORE_TOLERANCE
from sitewarden.operators.ordered import get_latest_arrivals
from sitewarden.operators.peers import aggregates, target_addresses
from sitewarden.operators.scoring import MODEL_KEYS
from sitewarden.operators.skew import cogroup_in_shards, join_aggregate
from sitewarden.operators.weights import CHUNK_KEYS, join_model_chunks

# Approximate maximum number of images per task for one model. Divided by the model count when a task runs several.
IMAGES_PER_TASK = 200

_PREDICTED_BOXES_SCHEMA = """site_id string, model_id string, image_id string, box_no int, class_id int,
                  cx double, cy double, w double, h double, confidence double"""


def links(nodes: DataFrame, rosters: DataFrame, kind: str) -> DataFrame:
    """Return the links from each ``sender`` to the nodes that process its ``kind`` messages, using the latest rosters.

    A message is routed to the sender's targets or, if it has none, to the sender and all its peers. A node processes
    it only if it has quorum and, for agg messages, only if it is an aggregator.
    """
    node_rosters = with_latest_rosters(nodes, rosters)
    target_ips = target_addresses(F.col("peers"), kind)
    all_ips = F.array_append(coalesce_to_empty_array("peers.peer_ip"), F.col("ip"))
    routes = node_rosters.select(
        "site_id",
        F.col("device_id").alias("sender"),
        F.explode(
            F.array_distinct(
                F.when(size_or_zero(target_ips) > 0, target_ips).otherwise(all_ips)
            )
        ).alias("ip"),
    )
    return routes.join(
        filter_listening_nodes(node_rosters, kind).select(*NODE_KEYS, "ip"),
        ["site_id", "ip"],
    ).drop("ip")


def compute_connectivity(nodes: DataFrame, rosters: DataFrame, kind: str) -> DataFrame:
    """Count each node's ``links`` from and to other nodes, setting ``cut_off_reason`` if it has no inbound links."""
    peer_links = links(nodes, rosters, kind).where(
        F.col("sender") != F.col("device_id")
    )
    endpoints = F.array(
        *[
            record(device_id=F.col(col_name), is_heard=col_name != "sender")
            for col_name in ("device_id", "sender")
        ]
    )
    link_counts = (
        peer_links.select("site_id", F.inline(endpoints))
        .groupBy(*NODE_KEYS)
        .agg(
            F.count_if("is_heard").alias("n_senders"),
            F.count_if(~F.col("is_heard")).alias("n_receivers"),
        )
    )
    reason = F.coalesce(
        _ignore_reason(kind), F.when(F.col("n_senders") == 0, "nobody_sends")
    )
    joined = with_latest_rosters(nodes, rosters).join(
        link_counts, list(NODE_KEYS), "left"
    )
    joined = joined.fillna(0, ["n_senders", "n_receivers"])
    return joined.select(
        *NODE_KEYS,
        F.lit(kind).alias("kind"),
        "n_senders",
        "n_receivers",
        reason.alias("cut_off_reason"),
    )


def build_cycle_members(
    model_states: DataFrame, agg_links: DataFrame, cycle_no: int
) -> DataFrame:
    """Build one round per aggregator that receives a new model, listing the current model of each of its senders.

    The round key, ``round_seq``, is also the ID of the model that the round produces.
    """
    sender_models = model_states.select(
        "site_id", F.col("device_id").alias("sender"), "model_id", "publishes"
    )
    aggregator_window = Window.partitionBy(*NODE_KEYS)
    return (
        agg_links.join(sender_models, ["site_id", "sender"])
        .withColumns(
            {
                "round_seq": F.concat_ws(
                    "/", F.lit(f"cycle-{cycle_no}"), *map(F.url_encode, NODE_KEYS)
                ),
                "node_order": F.row_number().over(aggregator_window.orderBy("sender"))
                - 1,
                "has_news": F.bool_or("publishes").over(aggregator_window),
            }
        )
        .where("has_news")
    )


def run_models(
    models: DataFrame,
    tensors: DataFrame,
    images: DataFrame,
    network: Network,
    models_per_task: int = 1,
) -> DataFrame:
    """Run each model on its site's valid images and return the predicted boxes in the ``predictions`` schema.

    A site's models are grouped into buckets (``team``) of about ``models_per_task``, and each image is shuffled once per
    bucket. Prefer one model per task for large models, since a task holds all of its bucket's weights in memory.
    """
    valid_images = images.where(frame_state() == "ok")
    bucket_keys = ["site_id", "team"]
    image_counts = valid_images.groupBy("site_id").agg(F.count("*").alias("n_images"))
    bucketed_models = join_aggregate(
        _with_model_buckets(models, models_per_task), image_counts, ["site_id"]
    )
    bucketed_images = valid_images.join(
        bucketed_models.select(*bucket_keys, "n_images").distinct(), "site_id"
    )
    weights = join_model_chunks(bucketed_models, tensors)
    schema = to_arrow_schema(StructType.fromDDL(_PREDICTED_BOXES_SCHEMA))

    def predict_shard(shard: pa.Table, chunks: pa.Table) -> pa.Table:
        if not chunks.num_rows or not shard.num_rows:
            return schema.empty_table()
        predictors = {
            model_id: network(state_dict)
            for model_id, state_dict in _assemble_tensors(chunks).items()
        }
        outputs = []
        image_rows = shard.select(["pixels", *FRAME_SHAPE_COLUMNS]).to_pylist()
        for (model_idx, predict), (image_idx, image) in product(
            enumerate(predictors.values()), enumerate(image_rows)
        ):
            preds = predict(
                np.frombuffer(image["pixels"], np.uint8).reshape(
                    [image[dim] for dim in FRAME_SHAPE_COLUMNS]
                )
            )
            (xy_min, xy_max), image_size = np.reshape(preds.boxes, (-1, 2, 2)).swapaxes(
                0, 1
            ), (image["width"], image["height"])
            indices = (
                np.full(len(xy_min), model_idx),
                np.full(len(xy_min), image_idx),
                np.arange(len(xy_min)),
            )
            box_coords = (
                *((xy_min + xy_max) / 2 / image_size).T,
                *((xy_max - xy_min) / image_size).T,
            )
            outputs.append(
                (
                    *indices,
                    np.asarray(preds.classes, int),
                    *box_coords,
                    np.asarray(preds.scores, float),
                )
            )
        model_indices, image_indices, *columns = map(
            np.concatenate, zip(*outputs, strict=True)
        )
        site_ids, image_ids = (
            shard.select(["site_id", "image_id"]).take(image_indices).columns
        )
        return pa.table(
            [
                site_ids,
                pa.array(list(predictors)).take(model_indices),
                image_ids,
                *columns,
            ],
            schema=schema,
        )

    rows_per_shard = max(IMAGES_PER_TASK // models_per_task, 1)
    shards = cogroup_in_shards(
        bucketed_images,
        weights,
        bucket_keys,
        "image_id",
        rows_per_shard,
        n_rows=F.col("n_images"),
    )
    return shards.applyInArrow(predict_shard, _PREDICTED_BOXES_SCHEMA).withColumn(
        "seq", F.struct(*MODEL_KEYS, "image_id", "box_no")
    )


def accept_best_candidates(
    model_states: DataFrame, results: DataFrame, train_links: DataFrame
) -> DataFrame:
    """Return the next model states: each node accepts the best of the ``results`` it receives, unless its score regresses."""
    candidates = results.select(
        "site_id",
        F.col("device_id").alias("sender"),
        F.struct("map50", "model_id").alias("offer"),
    )
    best_candidates = (
        train_links.join(candidates, ["site_id", "sender"])
        .groupBy(*NODE_KEYS)
        .agg(F.count("*").alias("n_offers"), F.max("offer").alias("best"))
    )
    is_accepted = holds(F.col("best.map50") >= F.col("score") - SCORE_TOLERANCE)
    return (
        model_states.select(*NODE_KEYS, "model_id", "score")
        .join(best_candidates, list(NODE_KEYS), "left")
        .select(
            *NODE_KEYS,
            F.coalesce("n_offers", F.lit(0)).alias("n_offers"),
            F.col("best.model_id").alias("offered_model_id"),
            F.col("best.map50").alias("offered_score"),
            is_accepted.alias("publishes"),
            F.when(is_accepted, F.col("best.model_id"))
            .otherwise(F.col("model_id"))
            .alias("model_id"),
            F.greatest("score", "best.map50").alias("score"),
        )
    )


def init_model_states(baselines: DataFrame) -> DataFrame:
    """Return the initial model states, in which every node with a base model runs and publishes it."""
    return baselines.where(F.col("base_model_id").isNotNull()).select(
        *NODE_KEYS,
        F.lit(0).alias("n_offers"),
        F.lit(None).cast("string").alias("offered_model_id"),
        F.lit(None).cast("double").alias("offered_score"),
        F.lit(True).alias("publishes"),
        F.col("base_model_id").alias("model_id"),
        F.col("baseline").alias("score"),
    )


def filter_listening_nodes(node_rosters: DataFrame, kind: str) -> DataFrame:
    """Filter the output of ``with_latest_rosters`` to the nodes that process messages of ``kind``."""
    return node_rosters.where(_ignore_reason(kind).isNull())


def with_latest_rosters(nodes: DataFrame, rosters: DataFrame) -> DataFrame:
    """Join each node to the ``peers`` in its latest roster."""
    return nodes.join(get_latest_arrivals(rosters), list(NODE_KEYS), "left").fillna(
        0, ["n_peers", "min_peers"]
    )


def _ignore_reason(kind: str) -> Column:
    """Return the reason a node ignores all messages of ``kind``, or null if it processes them."""
    lacks_aggregator_role = ~aggregates() & F.lit(kind == "agg")
    return F.when(lacks_aggregator_role, "does_not_aggregate").when(
        F.col("n_peers") < F.col("min_peers"), "no_quorum"
    )


def _with_model_buckets(models: DataFrame, size: int) -> DataFrame:
    """Assign each model to a per-site bucket (``team``) of about ``size`` models."""
    if size == 1:
        return models.withColumn("team", F.col("model_id"))
    bucket_counts = models.groupBy("site_id").agg(
        F.ceil(F.count("*") / size).alias("team")
    )
    return join_aggregate(models, bucket_counts, ["site_id"]).withColumn(
        "team", F.pmod(F.xxhash64("model_id"), "team")
    )


def _assemble_tensors(chunks: pa.Table) -> dict[str, dict[str, np.ndarray]]:
    """Reassemble each model's tensors from their chunks, skipping incomplete tensors."""
    sorted_chunks = chunks.sort_by(
        [(name, "ascending") for name in ("model_id", *CHUNK_KEYS)]
    )
    models = {}
    columns = [
        sorted_chunks[name].to_numpy()
        for name in ("model_id", "tensor", "shape", "float_values", "int_values")
    ]
    for (model_id, name), tensor_chunks in groupby(
        zip(*columns, strict=True), itemgetter(0, 1)
    ):
        _, _, (shape, *_), floats, integers = zip(*tensor_chunks, strict=True)
        weights = models.setdefault(model_id, {})
        arrays = [values for values in (*floats, *integers) if values is not None]
        if (
            name is not None
            and arrays
            and (shape >= 0).all()
            and sum(map(len, arrays)) == shape.prod()
        ):
            weights[name] = np.concatenate(arrays).reshape(shape.astype(int))
    return models
