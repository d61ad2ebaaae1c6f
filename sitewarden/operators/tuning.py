"""Grid search and evaluation of per-node classifiers.

``samples`` always refers to the output of ``prepare_trainable_samples``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.topics import build_envelope, build_topic
from sitewarden.operators import forests, voting
from sitewarden.operators.forests import BLOCK_ROWS, FOREST_KEY
from sitewarden.operators.grids import (
    DEFAULT_SPREAD,
    FOREST_PARAMS,
    PARAM_PREFIX,
    neighboring_values,
)
from sitewarden.operators.samples import DEFAULT_SEED, N_FOLDS, assign_folds, split
from sitewarden.session import materialize, run_concurrently, get_shuffle_partitions

# Minimum number of training rows required to fit a classifier for a node.
MIN_TRAINING_ROWS = 10
NO_FOLD = -1
# Hyperparameters used when no tuned settings are available.
DEFAULT_FOREST_PARAMS = {"min_samples_leaf": 1, "n_estimators": 50, "max_depth": 10}

# Candidates that share these keys form a family and differ only in tree count and depth.
_FAMILY_KEYS = [*NODE_KEYS, "min_samples_leaf"]


def prepare_trainable_samples(
    training_rows: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split rows into train and test sets, keep nodes with enough training rows, and materialize for reuse."""
    return materialize(
        split(training_rows, seed).where(F.col("n_train") >= MIN_TRAINING_ROWS)
    )


def count_node_samples(samples: DataFrame) -> DataFrame:
    """Return ``n_train`` and ``n_test`` for each node."""
    return samples.select(*NODE_KEYS, "n_train", "n_test").distinct()


def cross_validate(
    samples: DataFrame,
    candidates: DataFrame,
    seed: int = DEFAULT_SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cross-validate the candidates of nodes that have samples, adding ``cv_accuracy`` and ``is_best``.

    Candidates that differ only in tree count and depth share one forest per fold: the largest is fitted,
    and the others are evaluated by truncating it.
    """
    return _score_candidates(
        *_fit_families(samples, candidates, range(N_FOLDS), seed, block_rows)
    )


def _fit_families(
    samples: DataFrame,
    candidates: DataFrame,
    held_out_folds: Sequence[int],
    seed: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit one forest per candidate family and held-out fold.

    Returns the candidates of nodes that have samples, each family's validation rows, and the fitted tree groups.
    """
    family_window = Window.partitionBy(*_FAMILY_KEYS).orderBy(forests.forest_size())
    indexed_candidates = (
        candidates.withColumns(
            {name: F.col(name).cast("int") for name in FOREST_PARAMS}
        )
        .join(count_node_samples(samples), list(NODE_KEYS))
        .withColumn("size_no", F.dense_rank().over(family_window) - 1)
    )
    candidates, fold_samples = run_concurrently(
        samples.sparkSession,
        lambda: materialize(indexed_candidates),
        lambda: materialize(assign_folds(samples, seed)),
    )
    families = materialize(
        candidates.groupBy(*_FAMILY_KEYS, "n_train").agg(
            F.max("n_estimators").alias("n_estimators"),
            F.max("max_depth").alias("max_depth"),
            F.sort_array(F.collect_set(forests.forest_size())).alias("sizes"),
        )
    )
    fit_specs = families.withColumn("held_out", F.explode(F.lit(list(held_out_folds))))
    tree_groups = forests.fit_forests(fold_samples, fit_specs, seed, block_rows).join(
        families.select(*_FAMILY_KEYS, "sizes"), _FAMILY_KEYS
    )
    validation_rows = fold_samples.withColumnRenamed("fold", "held_out").join(
        families.select(*_FAMILY_KEYS), list(NODE_KEYS)
    )
    return candidates, validation_rows, tree_groups


def _score_candidates(
    candidates: DataFrame, validation_rows: DataFrame, tree_groups: DataFrame
) -> DataFrame:
    predictions = voting.predict(
        validation_rows.select(*FOREST_KEY, "row_id", "features", "target_class"),
        tree_groups,
        FOREST_KEY,
    )
    # Aggregate as decimals so that tied scores stay tied regardless of fold order.
    scores = (
        predictions.select(
            *FOREST_KEY,
            "target_class",
            F.posexplode("predictions").alias("size_no", "prediction"),
        )
        .groupBy(*FOREST_KEY, "size_no")
        .agg(F.avg(_is_correct().cast("int")).cast("decimal(16,15)").alias("accuracy"))
        .groupBy(*_FAMILY_KEYS, "size_no")
        .agg(F.round(F.avg("accuracy"), 12).cast("double").alias("cv_accuracy"))
    )
    rank_window = Window.partitionBy(*NODE_KEYS).orderBy(
        F.desc("cv_accuracy"), "candidate_no"
    )
    return (
        candidates.join(scores, [*_FAMILY_KEYS, "size_no"])
        .select(
            *candidates.columns,
            "cv_accuracy",
            (F.row_number().over(rank_window) == 1).alias("is_best"),
        )
        .drop("size_no")
    )


def select_best_candidates(scored_candidates: DataFrame) -> DataFrame:
    """Return each node's best row from ``cross_validate``, with the number of candidates searched."""
    n_candidates = F.count("*").over(Window.partitionBy(*NODE_KEYS)).cast("int")
    return (
        scored_candidates.withColumn("n_candidates", n_candidates)
        .where("is_best")
        .drop("is_best", "candidate_no")
    )


def fit_classifiers(
    samples: DataFrame,
    settings: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit one forest per node on all its training rows, using ``settings`` if given or ``DEFAULT_FOREST_PARAMS``."""
    if settings is None:
        settings = count_node_samples(samples).withColumns(
            {name: F.lit(value) for name, value in DEFAULT_FOREST_PARAMS.items()}
        )
    train_rows = samples.where(F.col("split") == "train").withColumn("fold", F.lit(0))
    tree_groups = forests.fit_forests(
        train_rows, settings.withColumn("held_out", F.lit(NO_FOLD)), seed, block_rows
    )
    return tree_groups.join(
        settings.select(*NODE_KEYS, F.array(forests.forest_size()).alias("sizes")),
        list(NODE_KEYS),
    )


def classify(rows: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Replace each row's features with the ``prediction`` of its node's classifier."""
    predictions = voting.predict(rows, classifiers, NODE_KEYS)
    return predictions.withColumn("prediction", F.col("predictions")[0]).drop(
        "predictions"
    )


def tune(
    samples: DataFrame, candidates: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each node's best candidate with its ``train_accuracy`` and ``test_accuracy`` after refitting.

    Each family fits a forest on all training rows alongside the per-fold forests, and the best candidate is obtained
    by truncating it. This costs 25% more counting than the folds alone but avoids a second series of training passes.
    """
    candidates, validation_rows, tree_groups = _fit_families(
        samples, candidates, [*range(N_FOLDS), NO_FOLD], seed, BLOCK_ROWS
    )
    is_refit = F.col("held_out") == NO_FOLD
    best_candidates = materialize(
        select_best_candidates(
            _score_candidates(candidates, validation_rows, tree_groups.where(~is_refit))
        )
    )
    best_sizes = best_candidates.select(
        *_FAMILY_KEYS, F.array(forests.forest_size()).alias("sizes")
    )
    classifiers = (
        tree_groups.where(is_refit).drop("sizes").join(best_sizes, _FAMILY_KEYS)
    )
    accuracy_aggs = [
        F.avg(F.when(F.col("split") == split_name, _is_correct().cast("int"))).alias(
            f"{split_name}_accuracy"
        )
        for split_name in ("train", "test")
    ]
    return best_candidates.join(
        classify(samples, classifiers).groupBy(*NODE_KEYS).agg(*accuracy_aggs),
        list(NODE_KEYS),
    )


def accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, number of correct predictions and accuracy per key."""
    counts = predictions.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.count_if(_is_correct()).alias("n_right")
    )
    return counts.withColumn("accuracy", F.col("n_right") / F.col("n_rows"))


def compute_transfer_accuracy(samples: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Compute the accuracy of each node's classifier on the test rows of every node at the same site."""
    test_rows = samples.where(F.col("split") == "test").select(
        "site_id",
        F.col("device_id").alias("data_device"),
        "row_id",
        "features",
        "target_class",
    )
    predictions = classify(
        test_rows.join(count_node_samples(samples).select(*NODE_KEYS), "site_id"),
        classifiers,
    )
    pairwise_accuracy = accuracy(predictions, *NODE_KEYS, "data_device")
    return pairwise_accuracy.withColumnsRenamed(
        {"device_id": "model_device", "n_rows": "n_test"}
    )


def predict_with_pooled_model(
    training_rows: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit one forest on the pooled training rows of all nodes and add its ``prediction`` to every usable row."""
    samples = forests.repartition_deterministically(
        split(training_rows, seed), get_shuffle_partitions(training_rows.sparkSession)
    )
    train_rows = samples.where(F.col("split") == "train")
    if train_rows.isEmpty():
        return train_rows.withColumn("prediction", F.col("target_class"))
    return forests.predict_with_mllib(
        forests.fit_with_mllib(train_rows, **DEFAULT_FOREST_PARAMS, seed=seed), samples
    )


def compute_site_means(best_candidates: DataFrame) -> DataFrame:
    """Return each node's best value per ``param``, with the unweighted mean over its site's ``n_nodes`` nodes."""
    best_values = best_candidates.unpivot(
        [*NODE_KEYS, "cv_accuracy"], list(FOREST_PARAMS), "param", "best_value"
    ).withColumn("param", F.concat(F.lit(PARAM_PREFIX), "param"))
    site_means = best_values.groupBy("site_id", "param").agg(
        F.count("*").alias("n_nodes"), F.avg("best_value").alias("site_mean")
    )
    return best_values.join(site_means, ["site_id", "param"])


def build_next_grids(
    site_means: DataFrame, spread: float = DEFAULT_SPREAD
) -> DataFrame:
    """Build each site's next ``param_grid``, centered on the means from ``compute_site_means``."""
    grid_entry = F.struct(
        F.replace("param", F.lit(PARAM_PREFIX)).alias("param"),
        F.array_distinct(neighboring_values(F.col("site_mean"), spread))
        .try_cast("array<int>")
        .alias("choices"),
    )
    return site_means.groupBy("site_id").agg(
        F.sort_array(F.collect_set(grid_entry)).alias("param_grid")
    )


def build_best_params_messages(
    best_candidates: DataFrame,
    nodes: DataFrame,
    sent_ts: float,
    params: Column | None = None,
) -> DataFrame:
    """Build the ``agg`` message that publishes each node's best ``params`` (the forest hyperparameters by default).

    The sender falls back to the device ID when the node's IP address is unknown.
    """
    sender = F.coalesce("ip", "device_id")
    if params is None:
        params = F.struct(
            *[F.col(name).alias(PARAM_PREFIX + name) for name in FOREST_PARAMS]
        )
    return best_candidates.join(
        nodes.select(*NODE_KEYS, "ip"), list(NODE_KEYS), "left"
    ).withColumns(
        {
            "topic": build_topic(sender, "agg"),
            "payload": build_envelope(sender, F.lit(sent_ts), trained_params=params),
        }
    )


def _is_correct() -> Column:
    return F.col("prediction") == F.col("target_class")
