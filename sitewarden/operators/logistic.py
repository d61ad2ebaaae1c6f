"""Federated averaging (McMahan et al., 2017) of one multinomial logistic model per site.

A model consists of sorted ``classes`` and flattened ``weights``: one weight per feature plus a bias for each class.
Each node's rows are packed once into cached blocks of bounded size, so training shuffles only the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.operators.samples import N_FEATURES
from sitewarden.session import materialize, get_shuffle_partitions

# About 10 MB of features.
BLOCK_ROWS = 100_000
_BLOCK_KEY = [*NODE_KEYS, "block_no"]


@dataclass(frozen=True)
class TrainingBlocks:
    """Training rows packed into blocks, with a small ``index`` used to join model weights to them."""

    rows: DataFrame
    index: DataFrame
    has_split_nodes: bool

    def beside(
        self, models: DataFrame, keys: list[str], where: Column | None = None
    ) -> DataFrame:
        """Join each block to the model of its site or node."""
        index = self.index if where is None else self.index.where(where)
        return self.rows.join(index.join(models, keys), _BLOCK_KEY)


@contextmanager
def packed(
    standardised: DataFrame, block_rows: int = BLOCK_ROWS
) -> Iterator[TrainingBlocks]:
    """Pack standardised samples into checkpointed ``TrainingBlocks`` that stay cached until the context exits."""
    n_blocks = F.ceil(F.col("n_rows") / block_rows)
    blocks = materialize(
        standardised.groupBy(
            *NODE_KEYS,
            "n_rows",
            F.pmod(F.xxhash64("row_id"), n_blocks).alias("block_no"),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("row_id", "features", "target_class"))
            ).alias("samples")
        )
        .select(
            *_BLOCK_KEY,
            (F.size("samples") / F.col("n_rows")).alias("share"),
            F.flatten("samples.features").alias("x"),
            F.col("samples.target_class").alias("y"),
        )
    )
    index = materialize(blocks.select(*_BLOCK_KEY, "share"))
    rows = (
        blocks.drop("share")
        .repartition(get_shuffle_partitions(blocks.sparkSession), *_BLOCK_KEY)
        .persist()
    )
    try:
        yield TrainingBlocks(
            rows, index, has_split_nodes=not index.where(F.col("share") < 1).isEmpty()
        )
    finally:
        rows.unpersist()


def init_models(samples: DataFrame) -> DataFrame:
    """Create a zero-initialised model for each site over the classes in its samples."""
    site_classes = samples.groupBy("site_id").agg(
        F.sort_array(F.collect_set("target_class")).alias("classes")
    )
    return site_classes.withColumn(
        "weights", F.array_repeat(F.lit(0.0), F.size("classes") * (N_FEATURES + 1))
    )


def train_round(
    blocks: TrainingBlocks, models: DataFrame, n_steps: int, step_size: float
) -> DataFrame:
    """Run ``n_steps`` of gradient descent on each node from its site's model, then average the models per site.

    Single-block nodes run all steps in one pass. Multi-block nodes run one step per pass: the mean
    of the per-block updates, weighted by row count, is exactly the full-batch update.
    """

    def train_steps(n: int) -> Column:
        return _apply_per_block(
            lambda x, y, weights: _run_gradient_descent(x, y, weights, n, step_size),
            "array<double>",
        )

    is_single_block = F.col("share") == 1
    trained = blocks.beside(models, ["site_id"], is_single_block).select(
        *NODE_KEYS, "classes", train_steps(n_steps).alias("weights")
    )
    if blocks.has_split_nodes:
        local_models = (
            blocks.index.where(~is_single_block)
            .select(*NODE_KEYS)
            .distinct()
            .join(models, "site_id")
        )
        for _ in range(n_steps):
            block_models = blocks.beside(local_models, list(NODE_KEYS)).withColumn(
                "weights", train_steps(1)
            )
            local_models = _aggregate_models(
                block_models, list(NODE_KEYS), F.sum(F.col("weight") * F.col("share"))
            )
        trained = trained.unionByName(local_models)
    return _aggregate_models(trained, ["site_id"], F.avg("weight"))


def compute_losses(blocks: TrainingBlocks, models: DataFrame) -> DataFrame:
    """Compute the mean cross-entropy and L2 weight norm of the site's model for each node and ``round_no``."""
    norm = F.sqrt(
        F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    return (
        blocks.beside(models.withColumn("weight_norm", norm), ["site_id"])
        .withColumn("loss", _apply_per_block(_mean_loss, "double") * F.col("share"))
        .groupBy(*NODE_KEYS, "round_no")
        .agg(
            F.sum(F.size("y")).alias("n_rows"),
            F.sum("loss").alias("loss"),
            F.max("weight_norm").alias("weight_norm"),
        )
    )


def _aggregate_models(
    models: DataFrame, keys: list[str], weight_agg: Column
) -> DataFrame:
    """Aggregate weights element-wise per key, which avoids collecting all of a key's models in one task."""
    return (
        models.select("*", F.posexplode("weights").alias("position", "weight"))
        .groupBy(*keys, "classes", "position")
        .agg(weight_agg.alias("weight"))
        .groupBy(*keys, "classes")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "weight")))[
                "weight"
            ].alias("weights")
        )
    )


def _apply_per_block(
    func: Callable[[np.ndarray, np.ndarray, np.ndarray], object], result_type: str
) -> Column:
    """Apply ``func`` to each block's features (with a bias column of ones), class indices and weights."""

    def process_block(
        x: np.ndarray, y: np.ndarray, classes: np.ndarray, weights: np.ndarray
    ) -> object:
        features = np.column_stack([x.reshape(len(y), -1), np.ones(len(y))])
        return func(
            features, np.searchsorted(classes, y), weights.reshape(len(classes), -1)
        )

    @F.pandas_udf(result_type)
    def process_blocks_udf(
        x: pd.Series, y: pd.Series, classes: pd.Series, weights: pd.Series
    ) -> pd.Series:
        return pd.Series(list(map(process_block, x, y, classes, weights)))

    return process_blocks_udf("x", "y", "classes", "weights")


def _log_softmax(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = x @ weights.T
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _run_gradient_descent(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, n_steps: int, step_size: float
) -> np.ndarray:
    for _ in range(n_steps):
        errors = np.exp(_log_softmax(x, weights))
        errors[np.arange(len(y)), y] -= 1
        weights = weights - step_size * (errors.T @ x) / len(y)
    return weights.ravel()


def _mean_loss(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    return abs(_log_softmax(x, weights)[np.arange(len(y)), y].mean())
