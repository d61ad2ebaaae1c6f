"""Tests for random forest training on devices with too much data for one task.

Training top trees and subtrees separately must produce the same trees, with linear shuffle cost.
"""

import pytest
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.operators import forests, voting
from sitewarden.operators.grids import FOREST_PARAMS
from sitewarden.session import materialize
from tests.support import counted_jobs, get_shuffle_write_bytes

SIZES = [(6, 20), (6, 1), (1, 3), (3, 5)]


def make_noisy_samples(spark, **n_rows_by_device):
    """Generate samples per device whose class depends on two of five features, with label noise in every fifth row."""
    nodes_df = spark.createDataFrame(
        [("site", *entry) for entry in n_rows_by_device.items()],
        [*NODE_KEYS, "n_train"],
    )
    rows_df = nodes_df.withColumn("row_id", F.explode(F.sequence(F.lit(1), "n_train")))
    features = F.array(
        *[F.pmod(F.xxhash64("row_id", F.lit(n)), 50) / 50 for n in range(5)]
    )
    label = F.when(F.col("row_id") % 5 == 0, F.pmod(F.hash("row_id"), 3)).otherwise(
        features[0] + 2 * features[1]
    )
    return materialize(
        rows_df.withColumns(
            {"features": features, "target_class": label.cast("int"), "fold": F.lit(0)}
        )
    )


def fit(samples_df, hyperparams, block_rows):
    param_columns = dict(
        zip([*FOREST_PARAMS, "held_out"], map(F.lit, [*hyperparams, -1]), strict=True)
    )
    return forests.fit_forests(
        samples_df,
        samples_df.select(*NODE_KEYS, "n_train").distinct().withColumns(param_columns),
        7,
        block_rows,
    )


def predictions(samples_df, forests_df, sizes, **predict_kwargs):
    sizes = F.array(
        *[
            F.struct(F.lit(n).alias("n_estimators"), F.lit(depth).alias("max_depth"))
            for n, depth in sizes
        ]
    )
    predictions_df = voting.predict(
        samples_df, forests_df.withColumn("sizes", sizes), NODE_KEYS, **predict_kwargs
    )
    return {
        (row.device_id, row.row_id): row.predictions for row in predictions_df.collect()
    }


@pytest.mark.parametrize(
    "settings", [(1, 6, 20), (40, 6, 3)], ids=["deep", "stopped within the crown"]
)
def test_distributed_training_matches_single_task_predictions(
    spark, monkeypatch, settings
):
    samples_df = make_noisy_samples(spark, large=1500, small=150)
    sizes = [(n, min(depth, settings[2])) for n, depth in SIZES]
    single_task_df = fit(samples_df, settings, block_rows=10_000)
    limits = {
        "PAIRS_PER_GROVE": 200,
        "CELLS_PER_TASK": 3000,
        "FAN_IN": 8,
        "PAIRS_PER_WHOLE_FOREST": 1,
    }
    for name, value in limits.items():
        monkeypatch.setattr(forests, name, value)
    distributed_df = fit(samples_df, settings, block_rows=60)
    assert predictions(
        samples_df, distributed_df, sizes, block_rows=400
    ) == predictions(samples_df, single_task_df, sizes)
    assert single_task_df.where(F.col("root") != forests.TOP_TREE_ROOT).isEmpty()
    subtrees = distributed_df.where(F.col("root") != forests.TOP_TREE_ROOT).collect()
    assert subtrees and all(
        sum(subtree.counts[:3]) <= 60 * forests.BLOCKS_PER_BRANCH
        for subtree in subtrees
    )


def test_shuffle_bytes_scale_linearly_with_row_count(spark):
    shuffle_bytes = []
    for n_rows in (10_000, 40_000):
        samples_df = make_noisy_samples(spark, hot=n_rows)
        with counted_jobs(spark) as job_ids:
            forests_df = fit(samples_df, (1, 8, 20), block_rows=1000)
            assert (
                len(predictions(samples_df, forests_df, [(8, 20)], block_rows=1000))
                == n_rows
            )
        shuffle_bytes.append(get_shuffle_write_bytes(spark, job_ids))
    assert shuffle_bytes[1] <= 5 * shuffle_bytes[0]
