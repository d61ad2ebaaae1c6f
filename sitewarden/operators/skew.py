"""Detect and mitigate data skew, where one site, node, model or timestamp has a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from sitewarden.session import ObservedMetrics, get_shuffle_partitions

# A group of up to this many rows is never treated as skewed, since a single task can process it quickly.
UNCROWDED_ROWS = 100_000


def group_size_metrics(size: str) -> ObservedMetrics:
    """Build the metrics that ``is_crowded`` needs, for a table with one row per group and a ``size`` column."""
    return ObservedMetrics(largest=F.max(size), total=F.sum(size))


def is_crowded(spark: SparkSession, sizes: ObservedMetrics) -> bool:
    """Return whether the largest group exceeds both UNCROWDED_ROWS and twice the mean shuffle partition size."""
    max_group_size = sizes["largest"] or 0
    return max_group_size > UNCROWDED_ROWS and max_group_size > 2 * sizes[
        "total"
    ] / get_shuffle_partitions(spark)


def has_skewed_group(
    rows: DataFrame, *keys: Column | str, n_rows: int | None = None
) -> bool:
    """Return whether any group of ``rows`` is skewed, as defined by ``is_crowded``.

    This triggers a pass over the data, unless ``n_rows`` is given and is small enough to rule out skew.
    """
    if n_rows is not None and n_rows <= UNCROWDED_ROWS:
        return False
    sizes = group_size_metrics("count")
    sizes.of(rows.groupBy(*keys).count()).write.format("noop").mode("append").save()
    return is_crowded(rows.sparkSession, sizes)


def join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate that was grouped by the same ``keys``.

    By default the join would reuse the aggregate's partitioning, which prevents adaptive query
    execution from splitting a hot key. Rebalancing the small side lets Spark split the key, or
    broadcast the summary if its runtime size allows.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group ``rows`` across twice the usual partitions, for small groups with long and uneven processing times."""
    return rows.repartition(
        2 * get_shuffle_partitions(rows.sparkSession), *keys
    ).groupBy(*keys)


def cogroup_in_shards(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    row_id: str,
    shard_rows: int,
    n_rows: Column | None = None,
) -> PandasCogroupedOps:
    """Hash each key's ``rows`` into shards of about ``shard_rows`` and cogroup each with a copy of the key's model.

    Rows are counted per key unless ``n_rows`` provides that count on both sides.
    """
    if n_rows is None:
        shard_counts = rows.groupBy(*keys).agg(
            F.ceil(F.count("*") / shard_rows).alias("_shard")
        )
        rows, models = (join_aggregate(df, shard_counts, keys) for df in (rows, models))
    else:
        rows, models = (
            df.withColumn("_shard", F.ceil(n_rows / shard_rows))
            for df in (rows, models)
        )
    sharded_rows = rows.withColumn("_shard", F.pmod(F.xxhash64(row_id), "_shard") + 1)
    replicated_models = models.withColumn(
        "_shard", F.explode(F.sequence(F.lit(1), "_shard"))
    )
    # Both sides often derive from the same table. Spark would prune a shared column from the right side, so
    # re-alias all of that side's columns.
    key_aliases = {key: f"_model_{key}" for key in keys}
    replicated_models = replicated_models.select(
        *[
            F.col(name).alias(key_aliases.get(name, name))
            for name in replicated_models.columns
        ]
    )
    model_groups = repartition_and_group(
        replicated_models, *key_aliases.values(), "_shard"
    )
    return repartition_and_group(sharded_rows, *keys, "_shard").cogroup(model_groups)
