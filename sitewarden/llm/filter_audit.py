"""Audit how document filters interact by counting what each one removes under every possible filter order.

The outcome for a document depends only on its *mask*, the bitmask of filters it fails. Spark therefore aggregates each
part's documents by mask, which reduces even the largest part to a few dozen rows. The masks form a matrix with 0 for a
failure and infinity for a pass, and the orders form a matrix of filter positions (the inverse permutations).
Their min-plus product gives the step at which each mask is removed in each order, and every metric is a weighted count
grouped by that step.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.columns import holds
from sitewarden.llm.tables import materialize_to_parquet
from sitewarden.session import configure

# Seven filters have 5,040 permutations. With more filters, the caller must list the orders to audit.
MAX_FILTERS_TO_PERMUTE = 7

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPERCASE_PERCENT = 5
MARKUP_CHAR_PATTERN = "[#$%&*|]"
# Maps the letter used in a filter order to the corresponding output column of ``apply_basic_filters``.
BASIC_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_markup",
    "E": "is_copy",
}


def apply_basic_filters(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and one failure flag per BASIC_FILTERS entry, using the full ``text``.

    Null text is treated as empty. ``is_copy`` is true if a smaller doc_id has the same text, so duplicate rows get the
    same flags. A row with a null id is never a copy and never makes another row one. Other columns are dropped.
    """
    configure(docs.sparkSession)
    text_df = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    n_words = F.size("words")
    n_distinct = F.size(F.array_distinct("words"))
    n_chars = F.length("text")
    n_uppercase = F.regexp_count("text", F.lit("[A-Z]"))
    flags_df = text_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        "source",
        (n_words < MIN_WORDS).alias("is_short"),
        (
            _scale_count(100, n_distinct) < _scale_count(MIN_DISTINCT_PERCENT, n_words)
        ).alias("is_repetitive"),
        (
            _scale_count(100, n_uppercase)
            > _scale_count(MAX_UPPERCASE_PERCENT, n_chars)
        ).alias("is_shouting"),
        F.col("text").rlike(MARKUP_CHAR_PATTERN).alias("has_markup"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    materialized_df = materialize_to_parquet(flags_df, "filter-verdicts")
    # Include doc_id in the join key to avoid skew: duplicates of one text would otherwise all land in one task.
    originals_df = materialized_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_original")
    )
    is_copy = F.col("doc_id").isNotNull() & F.isnull("is_original")
    joined_df = materialized_df.join(originals_df, ["doc_id", "digest"], "left")
    return joined_df.withColumn("is_copy", is_copy).drop("digest", "is_original")


def audit_basic_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``audit_filters`` for BASIC_FILTERS by ``source``, reporting ``good_lost`` and ``toxic_lost`` at each step.

    A document is good if any of its rows in ``labels`` has ``quality`` = 1, and toxic if any has ``toxic`` = 1.
    Documents with no label or a null id are neither.
    """
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    return audit_filters(
        apply_basic_filters(docs).join(doc_labels_df, "doc_id", "left"),
        {letter: F.col(name) for letter, name in BASIC_FILTERS.items()},
        part=F.col("source"),
        losses={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    orders: Sequence[str] | None = None,
) -> DataFrame:
    """Return filter metrics with one row per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``fail_conditions`` maps each filter's letter to the condition under which a row fails it. ``orders`` lists
    permutations of those letters and defaults to all of them. The metrics are:

    - ``kept``: rows remaining after this step, and ``removed``: rows dropped at this step;
    - ``redundant``: rows that fail this step's filter but were dropped earlier;
    - ``unique_fails``: rows that fail only this filter;
    - one column per entry in ``losses``: that boolean or integer (e.g. a length) summed over the removed rows;
    - ``shapley``: rows removed by this filter, summed over all orders. Over all n! orders this is n! times the
      filter's Shapley value.

    A null condition counts as a pass, a null loss as 0 and a null part as the empty string. Duplicate rows each count.
    Columns of ``df`` cannot collide with the output columns, and empty input yields no rows.
    """
    letters = list(fail_conditions)
    losses = dict(losses or {})
    orders = _validate_orders(letters, orders)
    mask = sum(
        F.shiftleft(holds(condition).cast("bigint"), bit)
        for bit, condition in enumerate(fail_conditions.values())
    )
    weights = [F.lit(1), *losses.values()]
    by_mask_df = (
        df.select(
            F.coalesce(part.cast("string"), F.lit("")).alias("part"),
            mask.alias("mask"),
            F.array(
                *[F.coalesce(weight.cast("bigint"), F.lit(0)) for weight in weights]
            ).alias("weights"),
        )
        .groupBy("part", "mask")
        .agg(
            F.array(
                "mask", *[F.sum(F.col("weights")[i]) for i in range(len(weights))]
            ).alias("tally")
        )
    )
    metric_cols = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    schema = f"part string, filter_order string, step int, {', '.join(f'{name} bigint' for name in metric_cols)}"
    by_part_df = by_mask_df.groupBy("part").agg(
        F.flatten(F.collect_list("tally")).alias("tallies")
    )
    return by_part_df.mapInArrow(
        partial(_audit_parts, letters, orders, list(losses)), schema
    )


def find_cheapest_orders(audit_df: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return each ``part``'s cheapest ``filter_order``, its ``cost``, and the ``worst_cost`` across all orders.

    All orders keep the same rows, but a filter only incurs cost for the rows that reach it. ``costs`` maps each letter
    to its per-row cost, and missing filters cost 0. Ties go to the alphabetically first order, and an empty audit
    yields no rows.
    """
    step_letter = F.substring("filter_order", F.col("step"), F.lit(1))
    unit_cost = F.coalesce(
        *[F.when(step_letter == letter, float(cost)) for letter, cost in costs.items()],
        F.lit(0.0),
    )
    # Sort before summing so that equal terms give equal sums and floating-point rounding cannot break a tie.
    step_costs = F.sort_array(
        F.collect_list(unit_cost * (F.col("kept") + F.col("removed")))
    )
    cost = F.aggregate(step_costs, F.lit(0.0), lambda acc, x: acc + x)
    by_order_df = audit_df.groupBy("part", "filter_order").agg(cost.alias("cost"))
    best = F.min(F.struct("cost", "filter_order")).alias("best")
    by_part_df = by_order_df.groupBy("part").agg(
        best, F.max("cost").alias("worst_cost")
    )
    return by_part_df.select("part", "best.filter_order", "best.cost", "worst_cost")


def compute_removal_steps(
    failure_matrix: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the (mask, order) min-plus product of ``failure_matrix`` (mask, filter) and ``positions`` (order, filter).

    Steps are zero-based. A mask that passes every filter gets the number of filters as a sentinel.
    """
    never_removed = failure_matrix.shape[1]
    costs = np.where(failure_matrix, 0, never_removed)
    return (costs[:, None, :] + positions[None, :, :]).min(axis=2)


def _audit_parts(
    letters: list[str],
    orders: list[str],
    losses: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filter_indices = np.array(
        [[letters.index(letter) for letter in order] for order in orders]
    )
    key_columns = {
        "filter_order": np.repeat(orders, len(letters)),
        "step": np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders)),
    }
    for batch in batches:
        for part, mask_totals in zip(batch["part"], batch["tallies"], strict=True):
            mask_totals = mask_totals.values.to_numpy().reshape(-1, 2 + len(losses))
            failure_matrix = (mask_totals[:, :1] >> np.arange(len(letters))) & 1 == 1
            metrics = _compute_step_counts(
                failure_matrix,
                mask_totals[:, 1],
                dict(zip(losses, mask_totals[:, 2:].T, strict=True)),
                filter_indices,
            )
            metric_columns = {name: values.ravel() for name, values in metrics.items()}
            yield pa.record_batch(
                {
                    "part": pa.repeat(part, filter_indices.size),
                    **key_columns,
                    **metric_columns,
                }
            )


def _compute_step_counts(
    failure_matrix: np.ndarray,
    row_counts: np.ndarray,
    losses: dict[str, np.ndarray],
    filter_indices: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute each metric for one part as an (order, step) matrix from its per-mask row counts and losses."""
    n_orders, n_filters = filter_indices.shape
    positions = filter_indices.argsort(axis=1)
    removal_steps = compute_removal_steps(failure_matrix, positions)

    def sum_by_step(weights: np.ndarray) -> np.ndarray:
        totals = np.zeros((n_orders, n_filters + 1), np.int64)
        np.add.at(totals, (np.arange(n_orders), removal_steps), weights[:, None])
        return totals[:, :n_filters]

    removed = sum_by_step(row_counts)
    is_redundant = failure_matrix[:, filter_indices] & (
        removal_steps[:, :, None] < np.arange(n_filters)
    )
    return {
        "kept": row_counts.sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": np.tensordot(row_counts, is_redundant, axes=1),
        "unique_fails": (
            (row_counts * (failure_matrix.sum(axis=1) == 1)) @ failure_matrix
        )[filter_indices],
        **{name: sum_by_step(weights) for name, weights in losses.items()},
        "shapley": np.take_along_axis(removed, positions, axis=1).sum(axis=0)[
            filter_indices
        ],
    }


def _validate_orders(letters: list[str], orders: Sequence[str] | None) -> list[str]:
    if not 0 < len(letters) < 64 or any(len(letter) != 1 for letter in letters):
        raise ValueError("there must be 1 to 63 filters, each named by one character")
    if orders is None:
        if len(letters) > MAX_FILTERS_TO_PERMUTE:
            raise ValueError(
                f"list the orders to audit for more than {MAX_FILTERS_TO_PERMUTE} filters"
            )
        return ["".join(order) for order in permutations(letters)]
    if not orders or any(sorted(order) != sorted(letters) for order in orders):
        raise ValueError("every order must name each filter once")
    return list(orders)


def _scale_count(factor: int, count: Column) -> Column:
    return factor * count.cast("bigint")
