"""Distributed training of many standardised random forests at once.

A node's rows are binned once and stored in blocks, at one byte per feature. A *tree group* is a batch of trees from one
forest. Once the rows of a branch fit in a single task, they are shuffled to that task, which grows the entire subtree
with no further passes. For most nodes this already applies at the roots.

For larger nodes, the upper levels of each tree (its *top tree*) are grown first, one level per pass. The blocks stay in
their partitions and the top trees are joined to them. Each task sums the histograms of its blocks, and a tree reduction
merges these partial histograms. A branch stops splitting as soon as it is small enough, so a top tree has only a few
branches per task's worth of rows. The rows are then keyed by (tree, branch), and each *subtree* is grown in one task
and stored as its own row, so a large tree is never assembled in one place. The size threshold does not affect the
resulting trees, which grow until their leaves are pure or they reach ``max_depth``.

Each forest bins a feature at the exact quantiles of its distinct training values. Centring and scaling preserve the
order of those values and therefore their bins, so both steps can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitewarden.functions import trees
from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.records import map_cogroups, map_records, batches_to_records
from sitewarden.functions.trees import TreeEnsemble
from sitewarden.operators.grids import FOREST_PARAMS
from sitewarden.operators.ordered import Ordering, numbered
from sitewarden.operators.skew import (
    cogroup_in_shards,
    join_aggregate,
    repartition_and_group,
)
from sitewarden.session import ObservedMetrics, materialize, get_shuffle_partitions

BLOCK_ROWS = 100_000
# Maximum size, in blocks, of a branch that is grown to completion in a single task.
BLOCKS_PER_BRANCH = 4
# Target number of (tree, row) pairs per tree group, counting only the rows processed at one time.
PAIRS_PER_GROVE = 400_000
# A forest with at most this many (tree, row) pairs is small enough to send to a single task in full.
PAIRS_PER_WHOLE_FOREST = 4_000_000
TREES_PER_GROUP = 512
# A task flushes its partial histograms once they exceed this many cells.
CELLS_PER_TASK = 4_000_000
# Maximum number of upstream tasks whose histograms are merged by one task of the tree reduction.
FAN_IN = 64

FOREST_KEY = (*NODE_KEYS, "min_samples_leaf", "held_out")
# Sentinel ``root`` value for a row that holds top trees rather than the subtree below one branch.
TOP_TREE_ROOT = -1

_TRAINING_SET_KEY = (*NODE_KEYS, "held_out")
_TRAINING_SET_KEY_SCHEMA = "site_id string, device_id string, held_out int"
_TREE_GROUP_KEY = (*FOREST_KEY, "first_tree")
_TREE_GROUP_KEY_SCHEMA = "site_id string, device_id string, min_samples_leaf int, held_out int, first_tree int"
_SUBTREE_METADATA_SCHEMA = f"{_TREE_GROUP_KEY_SCHEMA}, root int, depth int, max_depth int, n_trees int, classes array<int>, n_features int"
_TREE_GROUP_SCHEMA = f"""{_SUBTREE_METADATA_SCHEMA}, edges array<double>, is_whole boolean, seeds array<bigint>, feature array<int>,
    cut array<int>, left array<int>, is_open array<boolean>, counts array<bigint>, is_growing boolean"""
_BINNING_SCHEMA = f"{_TRAINING_SET_KEY_SCHEMA}, n_train bigint, classes array<int>, edges array<double>"
_BLOCK_SCHEMA = f"{_TRAINING_SET_KEY_SCHEMA}, block bigint, rows binary"
_HISTOGRAM_SCHEMA = f"{_TREE_GROUP_KEY_SCHEMA}, source bigint, cells array<bigint>, totals array<bigint>"
_ROUTED_ROWS_SCHEMA = f"{_SUBTREE_METADATA_SCHEMA}, seeds array<bigint>, drawn_by array<bigint>, rows binary"


def fit_forests(
    samples: DataFrame, forest_specs: DataFrame, seed: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Fit one forest per row of ``forest_specs`` and return its tree groups and subtrees.

    The result is keyed by FOREST_KEY, ``first_tree`` and ``root``. Each row of ``forest_specs`` specifies a node,
    FOREST_PARAMS, the node's row count ``n_train``, and the ``fold`` of ``samples`` that is ``held_out``. Predictions
    do not depend on ``block_rows`` or on partitioning.
    """
    branch_rows = BLOCKS_PER_BRANCH * block_rows
    forest_specs = forest_specs.select(*_TRAINING_SET_KEY, *FOREST_PARAMS, "n_train")
    samples = samples.select(
        *NODE_KEYS, "n_train", "row_id", "fold", "target_class", "features"
    )
    max_n_train = max(
        [row.n_train for row in forest_specs.orderBy(F.desc("n_train")).take(1)],
        default=0,
    )
    training_sets = forest_specs.select(*_TRAINING_SET_KEY, "n_train")
    fits_one_block = F.col("n_train") <= block_rows
    single_block_nodes = _cogroup_by_block(
        samples.where(fits_one_block), training_sets.where(fits_one_block), block_rows
    )
    binning = map_cogroups(
        single_block_nodes, _compute_single_block_binning, _BINNING_SCHEMA
    )
    if max_n_train > block_rows:
        binning = binning.unionByName(
            _compute_binning(samples, training_sets.where(~fits_one_block))
        )
    binning = materialize(binning)
    blocks = map_cogroups(
        _cogroup_by_block(samples, binning, block_rows), _bin_block, _BLOCK_SCHEMA
    )

    fits_one_task = F.col("n_train") <= branch_rows
    n_trees = F.ceil(
        PAIRS_PER_GROVE / F.when(fits_one_task, F.col("n_train")).otherwise(block_rows)
    )
    initial_columns = {
        "n_trees": F.least(n_trees, F.col("n_estimators") - F.col("first_tree")),
        "root": F.lit(TOP_TREE_ROOT),
        "depth": F.lit(0),
        "n_features": (F.size("edges") / (trees.N_BINS - 1)).cast("int"),
        "is_whole": fits_one_task
        & (F.col("n_train") * F.col("n_estimators") <= PAIRS_PER_WHOLE_FOREST),
        "is_growing": ~fits_one_task,
        **dict.fromkeys(TreeEnsemble._fields, F.lit(None)),
    }
    tree_groups = (
        forest_specs.join(binning.drop("n_train"), list(_TRAINING_SET_KEY))
        .withColumn(
            "first_tree",
            F.explode(F.sequence(F.lit(0), F.col("n_estimators") - 1, n_trees)),
        )
        .withColumns(initial_columns)
        .to(StructType.fromDDL(_TREE_GROUP_SCHEMA))
    )
    if max_n_train <= branch_rows:
        return _fit_subtrees(tree_groups.join(blocks, list(_TRAINING_SET_KEY)), seed)

    n_blocks = -(-max_n_train // block_rows)
    blocks = materialize(blocks)
    partitioned_blocks = blocks.repartition(
        get_shuffle_partitions(samples.sparkSession), *_TRAINING_SET_KEY, "block"
    ).persist()
    try:
        top_trees = _grow_top_trees(
            tree_groups.where("is_growing"),
            partitioned_blocks,
            n_blocks,
            branch_rows,
            seed,
        )
        root_inputs = tree_groups.where(~F.col("is_growing")).join(
            blocks, list(_TRAINING_SET_KEY)
        )
        branch_inputs = map_records(
            _join_blocks_with_top_trees(partitioned_blocks, top_trees),
            _route_rows_to_leaves,
            _ROUTED_ROWS_SCHEMA,
        )
        return top_trees.union(
            _fit_subtrees(
                root_inputs.unionByName(branch_inputs, allowMissingColumns=True), seed
            )
        )
    finally:
        partitioned_blocks.unpersist()


def forest_size() -> Column:
    """Return a struct that limits prediction to a forest's first ``n_estimators`` trees, truncated at ``max_depth``."""
    return F.struct("n_estimators", "max_depth")


def tree_group_from_record(record: dict, seed: int = 0) -> TreeEnsemble:
    """Deserialise the trees in a ``fit_forests`` row, or initialise them if the row has none yet."""
    if record["seeds"] is None:
        return trees.init_trees(
            trees.generate_tree_seeds(seed, record["first_tree"], record["n_trees"]),
            len(record["classes"]),
        )
    return TreeEnsemble(*[record[field] for field in TreeEnsemble._fields])


def to_binned_rows(rows: pa.Table, edges: np.ndarray) -> np.ndarray:
    """Convert a table's ``row_id`` and ``features`` to an array of ``trees.binned_row_dtype``."""
    edges = edges.reshape(-1, trees.N_BINS - 1)
    binned = np.zeros(len(rows), trees.binned_row_dtype(len(edges)))
    binned["id"] = rows["row_id"].to_numpy()
    binned["bins"] = trees.bin_features(
        pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(edges)), edges
    )
    return binned


def fit_with_mllib(
    samples: DataFrame,
    min_samples_leaf: int,
    n_estimators: int,
    max_depth: int,
    seed: int,
) -> PipelineModel:
    """Fit a single standardised forest on all of ``samples``, which is the case that MLlib supports."""
    stages = [
        StringIndexer(
            inputCol="target_class",
            outputCol="class_index",
            stringOrderType="alphabetAsc",
        ),
        StandardScaler(inputCol="vector", outputCol="scaled", withMean=True),
        RandomForestClassifier(
            featuresCol="scaled",
            labelCol="class_index",
            minInstancesPerNode=min_samples_leaf,
            numTrees=n_estimators,
            maxDepth=max_depth,
            maxBins=trees.N_BINS,
            featureSubsetStrategy="sqrt",
            seed=seed,
        ),
    ]
    return Pipeline(stages=stages).fit(
        samples.withColumn("vector", array_to_vector(F.col("features")))
    )


def predict_with_mllib(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` column using a model from ``fit_with_mllib``."""
    indexer, scaler, forest = model.stages
    scored = forest.transform(
        scaler.transform(rows.withColumn("vector", array_to_vector(F.col("features"))))
    )
    classes = F.lit([int(label) for label in indexer.labels])
    return scored.select(
        *rows.columns,
        F.get(classes, F.col("prediction").cast("int")).alias("prediction"),
    )


def repartition_deterministically(samples: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort by ``row_id``. MLlib draws random numbers per partition, so this makes it reproducible."""
    return materialize(
        samples.repartition(n_partitions, "row_id").sortWithinPartitions("row_id")
    )


def _cogroup_by_block(
    samples: DataFrame, sets: DataFrame, block_rows: int
) -> PandasCogroupedOps:
    return cogroup_in_shards(
        samples, sets, NODE_KEYS, "row_id", block_rows, n_rows=F.col("n_train")
    )


def _compute_single_block_binning(samples: pa.Table, sets: pa.Table) -> Iterator[dict]:
    """Compute the equivalent of ``_compute_binning`` in memory, for a node whose rows fit in one block."""
    for held_out, training_set in {
        row["held_out"]: row for row in sets.to_pylist()
    }.items():
        train_samples = samples.filter(samples["fold"].to_numpy() != held_out)
        for node in train_samples.select(NODE_KEYS).slice(0, 1).to_pylist():
            features = (
                pc.list_flatten(train_samples["features"])
                .to_numpy()
                .reshape(len(train_samples), -1)
            )
            edges = np.concatenate(list(map(trees.bin_edges, features.T)))
            yield {
                **training_set,
                **node,
                "classes": np.unique(train_samples["target_class"].to_numpy()),
                "edges": edges,
            }


def _compute_binning(samples: DataFrame, training_sets: DataFrame) -> DataFrame:
    """Compute each training set's classes and bin edges, excluding its held-out fold, for nodes of any size."""
    key = list(_TRAINING_SET_KEY)
    folds = training_sets.groupBy(*NODE_KEYS).agg(
        F.collect_set("held_out").alias("held_out")
    )
    train_samples = join_aggregate(samples, folds, NODE_KEYS).withColumn(
        "held_out", F.explode("held_out")
    )
    train_samples = train_samples.where(F.col("fold") != F.col("held_out"))
    classes = train_samples.groupBy(*key, "n_train").agg(
        F.sort_array(F.collect_set("target_class")).alias("classes")
    )
    return classes.join(_compute_bin_edges(train_samples, key), key)


def _compute_bin_edges(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``trees.bin_edges`` per key by ranking values in Spark, and concatenate them in feature order."""
    feature_key = [*key, "feature_no"]
    values = materialize(
        rows.select(
            *key, F.posexplode("features").alias("feature_no", "value")
        ).distinct()
    )
    ranked = numbered(
        values, Ordering(feature_key, ["value"], F.signum("value")), "rank"
    )
    bins = (
        join_aggregate(ranked, values.groupBy(*feature_key).count(), feature_key)
        .groupBy(*feature_key, F.floor(F.col("rank") * trees.N_BINS / F.col("count")))
        .agg(
            F.struct(F.min("value").alias("low"), F.max("value").alias("high")).alias(
                "span"
            )
        )
        .groupBy(*feature_key)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )

    def edge_at(index: Column) -> Column:
        return F.coalesce(
            F.get("spans", index - 1)["high"] / 2 + F.get("spans", index)["low"] / 2,
            F.lit(np.inf),
        )

    edges = F.transform(F.sequence(F.lit(1), F.lit(trees.N_BINS - 1)), edge_at)
    sorted_by_feature = F.sort_array(F.collect_list(F.struct("feature_no", "edges")))
    return (
        bins.withColumn("edges", edges)
        .groupBy(*key)
        .agg(F.flatten(sorted_by_feature["edges"]).alias("edges"))
    )


def _bin_block(samples: pa.Table, preparations: pa.Table) -> Iterator[dict]:
    """Bin one block of a node's rows, once for each of the node's training sets."""
    for block_key in (
        samples.select([*NODE_KEYS, "_shard"])
        .slice(0, 1)
        .rename_columns([*NODE_KEYS, "block"])
        .to_pylist()
    ):
        for binning in batches_to_records(preparations.to_batches()):
            train_samples = samples.filter(
                samples["fold"].to_numpy() != binning["held_out"]
            )
            rows = to_binned_rows(train_samples, binning["edges"])
            rows["label"] = np.searchsorted(
                binning["classes"], train_samples["target_class"].to_numpy()
            )
            yield {**block_key, "held_out": binning["held_out"], "rows": rows.tobytes()}


def _join_blocks_with_top_trees(blocks: DataFrame, top_trees: DataFrame) -> DataFrame:
    """Join each block with batches of the top trees trained on it, preserving the blocks' partitioning."""
    tree_batches = top_trees.groupBy(
        *_TRAINING_SET_KEY,
        F.floor(F.col("first_tree") / TREES_PER_GROUP).alias("party"),
    )
    tree_batches = tree_batches.agg(
        F.collect_list(F.struct(*top_trees.drop("edges").columns)).alias("crowns")
    )
    batches_by_block = join_aggregate(
        blocks.select(*_TRAINING_SET_KEY, "block"), tree_batches, _TRAINING_SET_KEY
    )
    return blocks.join(batches_by_block.hint("merge"), [*_TRAINING_SET_KEY, "block"])


def _grow_top_trees(
    active_groups: DataFrame,
    blocks: DataFrame,
    n_blocks: int,
    branch_rows: int,
    seed: int,
) -> DataFrame:
    finished_groups = []
    while True:
        histograms = map_records(
            _join_blocks_with_top_trees(blocks, active_groups),
            partial(_compute_partial_histograms, seed, branch_rows),
            _HISTOGRAM_SCHEMA,
        )
        n_sources = n_blocks
        while n_sources > FAN_IN:
            grouped = histograms.withColumn(
                "source", F.floor(F.col("source") / FAN_IN)
            ).groupBy(*_TREE_GROUP_KEY, "source")
            histograms = map_records(grouped, _merge_histograms, _HISTOGRAM_SCHEMA)
            n_sources = n_sources // FAN_IN + 1
        by_tree_group = repartition_and_group(
            active_groups.unionByName(histograms, allowMissingColumns=True),
            *_TREE_GROUP_KEY,
        )
        metrics = ObservedMetrics(n_growing=F.count_if("is_growing"))
        updated_groups = materialize(
            metrics.of(
                map_records(
                    by_tree_group,
                    partial(_split_top_trees, seed, branch_rows),
                    _TREE_GROUP_SCHEMA,
                )
            )
        )
        finished_groups.append(updated_groups.where(~F.col("is_growing")))
        if not metrics["n_growing"]:
            return reduce(DataFrame.union, finished_groups)
        active_groups = updated_groups.where("is_growing")


def _large_branch_mask(
    top_trees: TreeEnsemble, depth: int, branch_rows: int
) -> np.ndarray:
    return top_trees.is_open & (
        (trees.count_samples_per_node(top_trees) > branch_rows) | (depth == 0)
    )


def _compute_partial_histograms(
    seed: int, branch_rows: int, visits: Iterator[dict]
) -> Iterator[dict]:
    """Compute the histograms of the large branches, summed over the blocks in a task."""
    histograms, n_cells = {}, 0
    for block in visits:
        for record in block["crowns"]:
            top_trees = tree_group_from_record(record, seed)
            rows = np.frombuffer(
                block["rows"], trees.binned_row_dtype(record["n_features"])
            )
            top_trees = top_trees._replace(
                is_open=_large_branch_mask(top_trees, record["depth"], branch_rows)
            )
            cells, totals = trees.compute_histogram(top_trees, record["n_trees"], rows)
            key = {name: record[name] for name in _TREE_GROUP_KEY}
            if existing := histograms.get(tuple(key.values())):
                cells, totals = trees.merge_histograms(
                    (cells, totals), (existing["cells"], existing["totals"])
                )
                n_cells -= len(existing["cells"])
            histograms[tuple(key.values())] = {
                **key,
                "source": block["block"],
                "cells": cells,
                "totals": totals,
            }
            if (n_cells := n_cells + len(cells)) > CELLS_PER_TASK:
                yield from histograms.values()
                histograms, n_cells = {}, 0
    yield from histograms.values()


def _merge_histograms(records: Iterator[dict]) -> Iterator[dict]:
    """Merge a tree group's records into one. Histograms are summed incrementally, so only the total stays in memory."""
    fields, (cells, totals) = {}, np.zeros((2, 0), np.int64)
    for record in records:
        if record["cells"] is None or not fields:
            fields = record
        if record["cells"] is not None:
            cells, totals = trees.merge_histograms(
                (cells, totals), (record["cells"], record["totals"])
            )
    yield {**fields, "cells": cells, "totals": totals}


def _split_top_trees(
    seed: int, branch_rows: int, records: Iterator[dict]
) -> Iterator[dict]:
    (state,) = _merge_histograms(records)
    histogram = (state["cells"], state["totals"])
    depth = state["depth"] + 1
    top_trees = trees.split(
        tree_group_from_record(state, seed),
        *histogram,
        state["n_features"],
        state["min_samples_leaf"],
    )
    if state["depth"]:
        previous = tree_group_from_record(state)
        top_trees.is_open[: len(previous.seeds)] = (
            previous.is_open
            & ~_large_branch_mask(previous, state["depth"], branch_rows)
        )
    top_trees.is_open[
        trees.compute_node_depths(top_trees, state["n_trees"]) >= state["max_depth"]
    ] = False
    is_growing = bool(_large_branch_mask(top_trees, depth, branch_rows).any())
    yield {**state, **top_trees._asdict(), "depth": depth, "is_growing": is_growing}


def _route_rows_to_leaves(visits: Iterator[dict]) -> Iterator[dict]:
    """Route each tree's in-bag rows from a block to the open leaves of its top tree."""
    for block in visits:
        for record in block["crowns"]:
            top_trees = tree_group_from_record(record)
            rows = np.frombuffer(
                block["rows"], trees.binned_row_dtype(record["n_features"])
            )
            depths = trees.compute_node_depths(top_trees, record["n_trees"])
            for tree_index, tree_seed in enumerate(
                top_trees.seeds[: record["n_trees"]]
            ):
                for leaf, leaf_rows in trees.group_rows_by_open_leaf(
                    top_trees, tree_index, trees.get_in_bag_rows(tree_seed, rows)
                ):
                    subtree_spec = {
                        "root": leaf,
                        "depth": depths[leaf],
                        "n_trees": 1,
                        "seeds": [top_trees.seeds[leaf]],
                    }
                    yield {
                        **record,
                        **subtree_spec,
                        "drawn_by": [tree_seed],
                        "rows": leaf_rows.tobytes(),
                    }


def _fit_subtrees(deliveries: DataFrame, seed: int) -> DataFrame:
    return materialize(
        map_records(
            repartition_and_group(deliveries, *_TREE_GROUP_KEY, "root"),
            partial(_grow_subtree, seed),
            _TREE_GROUP_SCHEMA,
        )
    )


def _grow_subtree(seed: int, deliveries: Iterator[dict]) -> Iterator[dict]:
    subtree_spec = next(deliveries)
    row_bytes = b"".join(
        [subtree_spec["rows"], *(record["rows"] for record in deliveries)]
    )
    if subtree_spec["root"] == TOP_TREE_ROOT:
        seeds = bootstrap_seeds = trees.generate_tree_seeds(
            seed, subtree_spec["first_tree"], subtree_spec["n_trees"]
        )
    else:
        seeds = subtree_spec["seeds"]
        bootstrap_seeds = subtree_spec["drawn_by"]
    rows = np.frombuffer(row_bytes, trees.binned_row_dtype(subtree_spec["n_features"]))
    n_levels = subtree_spec["max_depth"] - subtree_spec["depth"]
    initial_trees = trees.init_trees(seeds, len(subtree_spec["classes"]))
    fitted_trees = trees.grow_subtrees(
        initial_trees, bootstrap_seeds, rows, subtree_spec["min_samples_leaf"], n_levels
    )
    yield {
        **subtree_spec,
        **fitted_trees._asdict(),
        "is_whole": bool(subtree_spec["is_whole"]),
        "is_growing": False,
    }
