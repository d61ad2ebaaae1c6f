"""Distributed prediction with the forests from ``forests.fit_forests``.

A small forest is replicated to each shard of its input rows. A large forest stays partitioned: blocks of binned rows
are joined to one tree group at a time, rows that reach an open leaf in the top levels are routed to its subtree, and
votes are summed per block. Votes are integers, so both strategies produce identical predictions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitewarden.functions import trees
from sitewarden.functions.records import map_cogroups, map_records, batches_to_records
from sitewarden.operators.forests import (
    BLOCK_ROWS,
    TOP_TREE_ROOT,
    to_binned_rows,
    tree_group_from_record,
)
from sitewarden.operators.skew import (
    cogroup_in_shards,
    join_aggregate,
    repartition_and_group,
)
from sitewarden.session import materialize, get_shuffle_partitions

SHARD_ROWS = 20_000
# Number of salt buckets used to spread the tree groups joined to one block across tasks.
LANES = 8

# A record holds either ``rows`` routed to the subtree at ``root``, or ``votes`` with shape (size, row, class)
# for the row indices ``places`` within a block.
_VOTE_TASK_SCHEMA = """block bigint, first_tree int, root int, tree int, n_rows int, rows binary, places array<bigint>,
    votes array<bigint>, n_sizes int, classes array<int>, row_ids array<bigint>"""


def predict(
    rows: DataFrame,
    tree_groups: DataFrame,
    keys: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Replace ``features`` with ``predictions`` from the forest matching on ``keys``, dropping unmatched rows.

    There is one prediction per entry in the tree groups' ``sizes``, an array of ``forests.forest_size()`` structs.
    ``row_id`` must be unique within each key.
    """
    passthrough_df = rows.drop("features")
    cogrouped_shards = cogroup_in_shards(
        rows, tree_groups.where("is_whole"), keys, "row_id", SHARD_ROWS
    )
    passthrough_columns = passthrough_df.columns
    shard_predictions = cogrouped_shards.applyInArrow(
        lambda shard, forest: _predict_shard(shard, forest, passthrough_columns),
        _extend_schema(passthrough_df, "predictions array<int>"),
    )
    partitioned_forests = tree_groups.where(~F.col("is_whole"))
    if partitioned_forests.isEmpty():
        return shard_predictions
    return shard_predictions.unionByName(
        passthrough_df.join(
            _predict_in_blocks(rows, partitioned_forests, list(keys), block_rows),
            [*keys, "row_id"],
        )
    )


def _extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)])


def _get_relative_forest_sizes(
    record: dict, tree_index: int = 0, depth: int = 0
) -> list[tuple[int, int]]:
    """Return each forest size as (tree count, depth) remaining from the group's ``tree_index`` and below ``depth``."""
    return [
        (
            (
                size["n_estimators"] - record["first_tree"] - tree_index,
                size["max_depth"] - depth,
            )
            if size["max_depth"] > depth
            else (0, 0)
        )
        for size in record["sizes"]
    ]


def _predict_shard(
    rows: pa.Table, tree_groups: pa.Table, passthrough_columns: list[str]
) -> pa.Table:
    """Predict the class with the most votes across one forest's tree groups, for each row and forest size."""
    if not rows.num_rows or not tree_groups.num_rows:
        return (
            rows.select(passthrough_columns)
            .slice(0, 0)
            .append_column("predictions", pa.array([], pa.list_(pa.int32())))
        )
    records = list(batches_to_records(tree_groups.to_batches()))
    bins = to_binned_rows(rows, records[0]["edges"])["bins"]
    votes = sum(
        trees.sum_tree_votes(
            tree_group_from_record(record),
            record["n_trees"],
            bins,
            _get_relative_forest_sizes(record),
        )
        for record in records
    )
    predicted_classes = records[0]["classes"][votes.argmax(axis=2)].T
    predictions = pa.FixedSizeListArray.from_arrays(
        pa.array(predicted_classes.ravel()), len(votes)
    ).cast(pa.list_(pa.int32()))
    return rows.select(passthrough_columns).append_column("predictions", predictions)


def _predict_in_blocks(
    rows: DataFrame, tree_groups: DataFrame, keys: list[str], block_rows: int
) -> DataFrame:
    keys_df = rows.select(*keys)
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    top_trees = tree_groups.where(F.col("root") == TOP_TREE_ROOT)
    subtrees = tree_groups.where(F.col("root") != TOP_TREE_ROOT)
    edges = top_trees.where(F.col("first_tree") == 0).select(*keys, "edges")
    cogrouped_blocks = cogroup_in_shards(
        rows.select(*keys, "row_id", "features"), edges, keys, "row_id", block_rows
    )
    blocks = map_cogroups(
        cogrouped_blocks,
        partial(_bin_block, keys),
        _extend_schema(keys_df, "block bigint, rows binary"),
    )
    blocks = materialize(blocks)

    join_keys = [*keys, "block", "lane"]
    salted_blocks = blocks.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    )
    trees_per_block = join_aggregate(
        top_trees.drop("edges"), blocks.select(*keys, "block"), keys
    )
    trees_per_block = trees_per_block.withColumn(
        "lane", F.pmod(F.hash("first_tree"), LANES)
    )
    block_tree_pairs = salted_blocks.repartition(n_partitions, *join_keys).join(
        trees_per_block.hint("merge"), join_keys
    )
    task_schema = _extend_schema(keys_df, _VOTE_TASK_SCHEMA)
    vote_tasks = materialize(
        map_records(block_tree_pairs, _vote_in_top_levels, task_schema)
    )

    subtree_keys = [*keys, "first_tree", "root"]
    subtree_inputs = subtrees.unionByName(
        vote_tasks.where(F.col("root") != TOP_TREE_ROOT), allowMissingColumns=True
    )
    sorted_subtree_inputs = subtree_inputs.repartition(
        n_partitions, *subtree_keys
    ).sortWithinPartitions(*subtree_keys, F.asc_nulls_first("block"))
    partial_votes = vote_tasks.where(F.col("root") == TOP_TREE_ROOT).union(
        map_records(sorted_subtree_inputs, _vote_in_subtrees, task_schema)
    )
    result_schema = _extend_schema(
        keys_df, "row_ids array<bigint>, n_sizes int, chosen array<int>"
    )
    block_predictions = map_records(
        repartition_and_group(partial_votes, *keys, "block"),
        _count_votes,
        result_schema,
    )

    def build_prediction_struct(row_id: Column, row_index: Column) -> Column:
        row_predictions = F.slice(
            "chosen", row_index * F.col("n_sizes") + 1, F.col("n_sizes")
        )
        return F.struct(row_id.alias("row_id"), row_predictions.alias("predictions"))

    return block_predictions.select(
        *keys, F.inline(F.transform("row_ids", build_prediction_struct))
    )


def _bin_block(keys: list[str], rows: pa.Table, edges: pa.Table) -> Iterator[dict]:
    block_keys = (
        rows.select([*keys, "_shard"])
        .slice(0, 1)
        .rename_columns([*keys, "block"])
        .to_pylist()
    )
    for block_key, forest in zip(block_keys, batches_to_records(edges.to_batches())):
        yield {**block_key, "rows": to_binned_rows(rows, forest["edges"]).tobytes()}


def _vote_in_top_levels(meetings: Iterator[dict]) -> Iterator[dict]:
    """Yield the votes for each (block, tree group) pair, followed by the rows to route to subtrees.

    Routed rows use their index within the block as their ID.
    """
    for pair in meetings:
        tree_group = tree_group_from_record(pair)
        n_trees = pair["n_trees"]
        rows = np.frombuffer(
            pair.pop("rows"), trees.binned_row_dtype(pair["n_features"])
        ).copy()
        row_ids = None if pair["first_tree"] else rows["id"].copy()
        rows["id"] = np.arange(len(rows))
        votes = trees.sum_tree_votes(
            tree_group, n_trees, rows["bins"], _get_relative_forest_sizes(pair)
        )
        row_indices = np.flatnonzero(votes.any(axis=(0, 2)))
        base_task = {**pair, "n_rows": len(rows), "n_sizes": len(votes)}
        yield {
            **base_task,
            "places": row_indices,
            "votes": votes[:, row_indices].ravel(),
            "row_ids": row_ids,
        }
        for tree_index in range(n_trees if tree_group.is_open.any() else 0):
            for leaf, leaf_rows in trees.group_rows_by_open_leaf(
                tree_group, tree_index, rows
            ):
                yield {
                    **base_task,
                    "root": leaf,
                    "tree": tree_index,
                    "rows": leaf_rows.tobytes(),
                }


def _vote_in_subtrees(records: Iterator[dict]) -> Iterator[dict]:
    for record in records:
        if record["block"] is None:
            subtree = record
        else:
            rows = np.frombuffer(
                record.pop("rows"), trees.binned_row_dtype(subtree["n_features"])
            )
            sizes = _get_relative_forest_sizes(
                subtree, record["tree"], subtree["depth"]
            )
            votes = trees.sum_tree_votes(
                tree_group_from_record(subtree), 1, rows["bins"], sizes
            )
            yield {**record, "places": rows["id"].copy(), "votes": votes.ravel()}


def _count_votes(ballots: Iterator[dict]) -> Iterator[dict]:
    totals = row_ids = None
    for record in ballots:
        n_sizes = record["n_sizes"]
        row_indices = record["places"]
        classes = record["classes"]
        if totals is None:
            totals = np.zeros((n_sizes, record["n_rows"], len(classes)), np.int64)
        totals[:, row_indices] += record["votes"].reshape(
            n_sizes, len(row_indices), len(classes)
        )
        row_ids = row_ids if record["row_ids"] is None else record["row_ids"]
    yield {
        **record,
        "row_ids": row_ids,
        "chosen": classes[totals.argmax(axis=2)].T.ravel(),
    }
