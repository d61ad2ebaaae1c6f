"""Expand hyperparameter grids into candidates and build new grids centred on aggregated values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.columns import (
    NODE_KEYS,
    all_of,
    deduplicate_keep_last,
    size_or_zero,
    coalesce_to_empty_array,
    record,
)
from sitewarden.operators.ordered import first_n_per_key, get_latest_arrivals

# Parameter names in messages are prefixed with the name of their pipeline stage.
PARAM_PREFIX = "classifier__"
FOREST_PARAMS = ("min_samples_leaf", "n_estimators", "max_depth")

# Fallback for nodes that do not define a grid.
DEFAULT_PARAM_GRID = {
    "min_samples_leaf": [1, 2, 4, 5],
    "n_estimators": [50, 100, 200, 500],
    "max_depth": [10, 20, 50],
}

DEFAULT_SPREAD = 0.2
# Aggregated values at or above this magnitude are rejected as implausible hyperparameters.
_MAX_PARAM_MAGNITUDE = 1e15


def with_default_grid(nodes: DataFrame, grid: Mapping[str, list[int]]) -> DataFrame:
    """Fill null ``param_grid`` values with ``grid``."""
    default_grid = F.array(
        *[record(param=name, choices=F.lit(choices)) for name, choices in grid.items()]
    )
    return nodes.withColumn("param_grid", F.coalesce("param_grid", default_grid))


def candidates(grids: DataFrame) -> DataFrame:
    """Expand each ``param_grid`` into its Cartesian product, with a ``candidate_no`` and ``settings`` map per row.

    Parameters are sorted by name and the last varies fastest, so ``candidate_no`` is a mixed-radix
    number whose digits index each parameter's choices.
    """

    def count_combinations(entries: Column) -> Column:
        return F.aggregate(
            entries, F.lit(1), lambda acc, entry: acc * size_or_zero(entry["choices"])
        )

    def select_choice(entry: Column, position: Column) -> Column:
        stride = count_combinations(F.slice("entries", position + 2, F.size("entries")))
        return F.get(
            entry["choices"],
            (F.col("candidate_no") / stride).cast("int") % F.size(entry["choices"]),
        )

    n_candidates = count_combinations(F.col("entries"))
    candidate_numbers = F.when(
        (F.size("entries") > 0) & (n_candidates > 0),
        F.sequence(F.lit(0), n_candidates - 1),
    )
    return (
        with_default_grid(grids, DEFAULT_PARAM_GRID)
        .select(
            *NODE_KEYS,
            F.sort_array(deduplicate_keep_last(F.col("param_grid"), "param")).alias(
                "entries"
            ),
        )
        .withColumn("candidate_no", F.explode(candidate_numbers))
        .withColumn(
            "settings",
            F.map_from_arrays("entries.param", F.transform("entries", select_choice)),
        )
        .drop("entries")
    )


def explode_candidate_params(grids: DataFrame) -> DataFrame:
    """Explode the result of ``candidates`` into one row per candidate and parameter."""
    return (
        candidates(grids)
        .select(
            *NODE_KEYS,
            "candidate_no",
            F.explode_outer("settings").alias("param", "param_value"),
        )
        .withColumn("param", F.concat(F.lit(PARAM_PREFIX), "param"))
    )


def build_forest_candidates(grids: DataFrame) -> DataFrame:
    """Return the valid forest candidates from non-null grids, with a column for each of FOREST_PARAMS."""
    return (
        candidates(grids.where(F.col("param_grid").isNotNull()))
        .select(
            *NODE_KEYS,
            "candidate_no",
            *[F.col("settings")[name].alias(name) for name in FOREST_PARAMS],
        )
        .where(all_of(F.col(name) >= 1 for name in FOREST_PARAMS))
    )


def neighboring_values(value: Column, spread: float = DEFAULT_SPREAD) -> Column:
    """Return ``value`` scaled by ``1 - spread``, 1 and ``1 + spread`` as integers. The outer two are at least 1."""
    if not 0 <= spread <= 1:
        raise ValueError("the spread must lie between 0 and 1")
    low, high = (
        F.greatest((value * factor).cast("bigint"), F.lit(1))
        for factor in (1 - spread, 1 + spread)
    )
    return F.array(low, value.cast("bigint"), high)


def build_adaptive_candidates(
    train_messages: DataFrame, spread: float = DEFAULT_SPREAD
) -> DataFrame:
    """Return the ``candidates`` to try next for each parameter of parsed train messages, or null if there are none."""
    kind = F.col("value_kind")
    number = F.col("number_value")
    text = F.col("text_value")
    choices = (
        F.when(F.abs(number) >= _MAX_PARAM_MAGNITUDE, None)
        .when(
            kind == "integer",
            F.sort_array(F.array_distinct(neighboring_values(number, spread))),
        )
        .when(kind == "float", neighboring_values(number, spread))
        .when(kind == "boolean", F.array((text == "true").cast("bigint")))
        .when(text.rlike(r"\A\d{1,9}\z"), F.array(text.try_cast("bigint")))
    )
    reported_kind = (
        F.when(F.isnull("candidates"), "rejected")
        .when(number.isNotNull(), kind)
        .otherwise("other")
    )
    return (
        train_messages.select("*", F.inline(coalesce_to_empty_array("params")))
        .withColumn("candidates", choices)
        .withColumn("value_kind", reported_kind)
        .drop("params", "number_value", "text_value")
    )


def build_latest_grids(
    train_messages: DataFrame, spread: float = DEFAULT_SPREAD
) -> DataFrame:
    """Build each node's ``param_grid`` from its latest non-stale train message (``seq``) with valid forest parameters.

    Settings are 32-bit integers, so larger choices are capped at 2,147,483,647 in both the search and the results.
    """
    choices = F.transform(
        F.array_distinct("candidates"),
        lambda choice: F.least(choice, F.lit(2**31 - 1)).cast("int"),
    )
    entry = record(param=F.replace("param", F.lit(PARAM_PREFIX)), choices=choices)
    grids = (
        build_adaptive_candidates(train_messages, spread)
        .where(
            F.col("param").isin([PARAM_PREFIX + name for name in FOREST_PARAMS])
            & (F.array_min("candidates") >= 1)
        )
        .groupBy("seq", *NODE_KEYS, "arrival_ts", "sender", "sent_ts")
        .agg(F.collect_list(entry).alias("param_grid"))
        .where(F.size("param_grid") == len(FOREST_PARAMS))
    )
    # A sender's latest non-stale message is the first to arrive with its maximum sent_ts.
    latest_per_sender = first_n_per_key(
        grids, [*NODE_KEYS, "sender"], F.desc("sent_ts"), "arrival_ts", "seq"
    )
    return get_latest_arrivals(latest_per_sender).select(
        "seq", *NODE_KEYS, "param_grid"
    )
