"""Validation, train/test splitting, fold assignment and feature scaling for each node's training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS, is_finite, size_or_zero
from sitewarden.operators.ordered import Ordering, numbered
from sitewarden.operators.skew import join_aggregate

N_FEATURES = 13
DEFAULT_SEED = 42
TEST_PERCENT = 20
N_FOLDS = 5

# Randomly ordered rows are ranked in 2^12 blocks, keyed by the leading bits of their hash.
_BLOCK_SHIFT = 64 - 12


def sample_rejection_reason(n_features: Column | int = N_FEATURES) -> Column:
    """Return the reason a training row is invalid, or null if it is valid."""
    return (
        F.when(size_or_zero("features") != n_features, "wrong_feature_count")
        .when(~F.forall("features", is_finite), "bad_feature")
        .when(F.isnull("target_class"), "no_class")
    )


def usable(
    training_rows: DataFrame, n_features: Column | int = N_FEATURES
) -> DataFrame:
    """Return the rows that have a target class and exactly ``n_features`` features, all finite."""
    return training_rows.where(sample_rejection_reason(n_features).isNull())


def unusable(training_rows: DataFrame) -> DataFrame:
    """Return the invalid training rows with their rejection ``reason``."""
    return training_rows.withColumn("reason", sample_rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def with_feature_counts(training_rows: DataFrame) -> DataFrame:
    """Add each node's most common non-zero feature count as ``n_features``, preferring the larger on a tie.

    Nodes without any features are dropped.
    """
    length_counts = (
        training_rows.groupBy(*NODE_KEYS, size_or_zero("features").alias("n"))
        .count()
        .where(F.col("n") > 0)
    )
    modal_lengths = length_counts.groupBy(*NODE_KEYS).agg(
        F.max_by("n", F.struct("count", "n")).alias("n_features")
    )
    return join_aggregate(training_rows, modal_lengths, NODE_KEYS)


def split(
    training_rows: DataFrame,
    seed: int = DEFAULT_SEED,
    n_features: Column | int = N_FEATURES,
) -> DataFrame:
    """Assign each valid row to the train or test ``split``, and add its node's ``n_train`` and ``n_test``.

    The test set is the 20% of a node's rows (rounded up) with the lowest ID hashes. The split depends only
    on the IDs and the seed, not on row order, file layout or cluster size.
    """
    samples = usable(training_rows, n_features)
    n_test = F.ceil(F.count("*") * TEST_PERCENT / 100)
    split_sizes = samples.groupBy(*NODE_KEYS).agg(
        (F.count("*") - n_test).alias("n_train"), n_test.alias("n_test")
    )
    return (
        join_aggregate(
            numbered(samples, _random_ordering(seed), "draw"), split_sizes, NODE_KEYS
        )
        .withColumn(
            "split", F.when(F.col("draw") < F.col("n_test"), "test").otherwise("train")
        )
        .drop("draw")
    )


def assign_folds(samples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the training rows from ``split`` with a ``fold``, assigned round-robin by class to stratify the folds."""
    ranked = numbered(
        samples.where(F.col("split") == "train"),
        _random_ordering(seed, "target_class"),
        "fold",
    )
    return ranked.withColumn("fold", (F.col("fold") % N_FOLDS).cast("int"))


def scalers(
    samples: DataFrame, keys: Sequence[str] = NODE_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Compute the mean, population standard deviation (1 if constant) and any ``extra_aggs`` per key and feature."""
    scale = F.when(
        F.min("value") < F.max("value"), F.nullif(F.stddev_pop("value"), F.lit(0.0))
    )
    return (
        samples.select("*", F.posexplode("features").alias("feature_no", "value"))
        .groupBy(*keys, "feature_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean_value"),
            F.coalesce(scale, F.lit(1.0)).alias("scale"),
            *extra_aggs,
        )
    )


def standardise(samples: DataFrame, scaler_stats: DataFrame) -> DataFrame:
    """Centre and scale each sample's features using its node's statistics, and add the node's ``n_rows``."""
    node_scalers = scaler_stats.groupBy(*NODE_KEYS, "n_rows").agg(
        F.sort_array(
            F.collect_list(F.struct("feature_no", "mean_value", "scale"))
        ).alias("scaler")
    )
    scaled = F.zip_with(
        "features",
        "scaler",
        lambda value, stats: (value - stats["mean_value"]) / stats["scale"],
    )
    return (
        samples.join(node_scalers, list(NODE_KEYS))
        .withColumn("features", scaled)
        .drop("scaler")
    )


def _random_ordering(seed: int, *leading_columns: str) -> Ordering:
    row_hash = F.xxhash64(F.lit(seed), "row_id")
    return Ordering(
        NODE_KEYS,
        (*leading_columns, row_hash, "row_id"),
        F.struct(*leading_columns, F.shiftright(row_hash, _BLOCK_SHIFT)),
    )
