"""Grid search over a user-supplied scaler and classifier, run for all nodes in parallel.

A *fit* is one combination of node, candidate and held-out fold. Each node's rows are packed into size-bounded blocks,
and its fits are joined to them. A single-block node completes each fit within one task. For larger nodes, every
estimator pass is a Spark job: blocks are summarised without being shuffled, and a shuffle by fit merges the summaries.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, product
from operator import itemgetter
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.estimators import Estimator
from sitewarden.functions.records import map_records
from sitewarden.operators.samples import DEFAULT_SEED, N_FOLDS, assign_folds
from sitewarden.operators.tuning import NO_FOLD
from sitewarden.session import (
    ObservedMetrics,
    materialize,
    materialize_all,
    get_shuffle_partitions,
)

# Approximate number of feature values per block, regardless of the number of features per row.
BLOCK_VALUES = 1_000_000

_TEST_SET_FOLD = -2
_FIT_KEYS = (*NODE_KEYS, "candidate_no", "held_out")
_FIT_COLUMNS = "site_id string, device_id string, candidate_no int, held_out int"
_FIT_STATE_SCHEMA = f"{_FIT_COLUMNS}, n_blocks bigint, block bigint, progress binary, summary binary, is_done boolean"
_ACCURACY_COUNTS_SCHEMA = (
    f"{_FIT_COLUMNS}, is_test boolean, n_rows bigint, n_right bigint"
)


@dataclass(frozen=True)
class PipelineSearch:
    """A scaler, a classifier and a parameter grid with keys of the form ``scaler__NAME`` or ``classifier__NAME``."""

    scaler: Estimator
    classifier: Estimator
    grid: Mapping[str, Sequence[Any]]

    def __post_init__(self) -> None:
        if not self.candidates or not all(
            name.startswith(("scaler__", "classifier__")) for name in self.grid
        ):
            raise ValueError(
                "every name of the grid needs a choice, and must begin with scaler__ or classifier__"
            )

    @property
    def candidates(self) -> list[dict[str, Any]]:
        """All parameter combinations. Names are sorted alphabetically, and the last varies fastest."""
        names = sorted(self.grid)
        return [
            dict(zip(names, values, strict=True))
            for values in product(*map(self.grid.get, names))
        ]

    def stages(self, candidate: Mapping[str, Any]) -> list[Estimator]:
        """Return the scaler and the classifier configured with one candidate's parameters."""

        def get_stage_params(prefix: str) -> dict[str, Any]:
            return {
                name.removeprefix(prefix): value
                for name, value in candidate.items()
                if name.startswith(prefix)
            }

        scaler = self.scaler.with_settings(**get_stage_params("scaler__"))
        return [
            scaler,
            self.classifier.with_settings(**get_stage_params("classifier__")),
        ]


@dataclass(frozen=True)
class _FitState:
    """The state of a fit: the models of the ``finished`` stages and the ``current`` model of the stage in progress."""

    stages: Sequence[Estimator]
    finished: tuple = ()
    current: Any = None

    @classmethod
    def of(cls, pipelines: list[list[Estimator]], record: dict) -> _FitState:
        progress = cloudpickle.loads(record["progress"]) if record["progress"] else ()
        return cls(pipelines[record["candidate_no"]], *progress)

    @property
    def is_done(self) -> bool:
        return len(self.finished) == len(self.stages)

    def fields(self) -> dict:
        return {
            "progress": cloudpickle.dumps((self.finished, self.current)),
            "summary": None,
            "is_done": self.is_done,
        }

    def apply(self, x: np.ndarray) -> np.ndarray:
        for stage, model in zip(self.stages, self.finished):
            x = stage.apply(model, x)
        return x

    def summarise(self, x: np.ndarray, y: np.ndarray) -> Any:
        return self.stages[len(self.finished)].summarise(self.current, self.apply(x), y)

    def advanced(self, summaries: Iterator[Any]) -> _FitState:
        stage = self.stages[len(self.finished)]
        model, is_final = stage.update(self.current, reduce(stage.merge, summaries))
        return (
            _FitState(self.stages, (*self.finished, model))
            if is_final
            else replace(self, current=model)
        )


def search_pipelines(
    samples: DataFrame,
    search: PipelineSearch,
    seed: int = DEFAULT_SEED,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Cross-validate every candidate per node, returning its JSON ``params``, ``cv_accuracy`` and ``is_best`` flag.

    ``samples`` must have a train/test split and the node's ``n_features``. Both stages are fitted from scratch for every
    fold. The best candidate is refitted on all training rows and also reports ``train_accuracy`` and ``test_accuracy``.
    """
    n_partitions = get_shuffle_partitions(samples.sparkSession)
    pipelines = list(map(search.stages, search.candidates))
    n_values = (F.col("n_train") + F.col("n_test")) * F.col("n_features")
    samples = samples.withColumn("n_blocks", F.ceil(n_values / block_values))
    test_samples = samples.where(F.col("split") == "test").withColumn(
        "fold", F.lit(_TEST_SET_FOLD)
    )
    nodes, blocks = materialize_all(
        samples.select(
            *NODE_KEYS, "n_features", "n_train", "n_test", "n_blocks"
        ).distinct(),
        _pack_sample_blocks(assign_folds(samples, seed).unionByName(test_samples)),
    )
    params = F.lit(
        [json.dumps(candidate, default=str) for candidate in search.candidates]
    )
    candidates = nodes.select("*", F.posexplode(params).alias("candidate_no", "params"))
    held_out = F.explode(F.lit([*range(N_FOLDS), NO_FOLD])).alias("held_out")
    fits = candidates.select(
        *NODE_KEYS,
        "candidate_no",
        held_out,
        "n_blocks",
        F.lit(None).cast("binary").alias("progress"),
    )

    blocks = blocks.repartition(n_partitions, *NODE_KEYS, "block").persist()
    try:
        fitted = _fit_pipelines(fits, blocks, pipelines, n_partitions)
        accuracy_counts = materialize(
            map_records(
                _join_fits_to_blocks(fitted, blocks),
                partial(_count_correct_predictions, pipelines),
                _ACCURACY_COUNTS_SCHEMA,
            )
        )
    finally:
        blocks.unpersist()
    return _rank_candidates(candidates.drop("n_blocks"), accuracy_counts)


def _pack_sample_blocks(samples: DataFrame) -> DataFrame:
    rows = F.sort_array(
        F.collect_list(F.struct("row_id", "fold", "target_class", "features"))
    ).alias("rows")
    packed = samples.groupBy(
        *NODE_KEYS, F.pmod(F.xxhash64("row_id"), "n_blocks").alias("block")
    ).agg(rows)
    return packed.select(
        *NODE_KEYS,
        "block",
        "rows.fold",
        "rows.target_class",
        F.flatten("rows.features").alias("features"),
    )


def _join_fits_to_blocks(fits: DataFrame, blocks: DataFrame) -> DataFrame:
    fits_per_block = fits.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    return blocks.join(fits_per_block.hint("merge"), [*NODE_KEYS, "block"])


def _fit_pipelines(
    fits: DataFrame,
    blocks: DataFrame,
    pipelines: list[list[Estimator]],
    n_partitions: int,
) -> DataFrame:
    completed_fits = []
    while True:
        summaries = map_records(
            _join_fits_to_blocks(fits, blocks),
            partial(_summarise_blocks, pipelines),
            _FIT_STATE_SCHEMA,
        )
        # Merge summaries in block order so that floating-point rounding is deterministic.
        sorted_summaries = summaries.repartition(
            n_partitions, *_FIT_KEYS
        ).sortWithinPartitions(*_FIT_KEYS, "block")
        metrics = ObservedMetrics(n_open=F.count_if(~F.col("is_done")))
        fits = materialize(
            metrics.of(
                map_records(
                    sorted_summaries,
                    partial(_advance_fits, pipelines),
                    _FIT_STATE_SCHEMA,
                )
            )
        )
        completed_fits.append(fits.where("is_done"))
        if not metrics["n_open"]:
            return reduce(DataFrame.union, completed_fits)
        fits = fits.where(~F.col("is_done"))


def _select_features_and_targets(
    record: dict, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        record["features"].reshape(len(chosen), -1)[chosen],
        record["target_class"][chosen],
    )


def _summarise_blocks(
    pipelines: list[list[Estimator]], visits: Iterator[dict]
) -> Iterator[dict]:
    for record in visits:
        x, y = _select_features_and_targets(
            record, ~np.isin(record["fold"], [record["held_out"], _TEST_SET_FOLD])
        )
        fit = _FitState.of(pipelines, record)
        if record["n_blocks"] == 1:
            while not fit.is_done:
                fit = fit.advanced(iter([fit.summarise(x, y)]))
            yield record | fit.fields()
        elif len(x):
            yield record | {
                "summary": cloudpickle.dumps(fit.summarise(x, y)),
                "is_done": False,
            }


def _advance_fits(
    pipelines: list[list[Estimator]], records: Iterator[dict]
) -> Iterator[dict]:
    for _, group in groupby(records, itemgetter(*_FIT_KEYS)):
        first = next(group)
        summaries = (
            cloudpickle.loads(record["summary"])
            for part in ([first], group)
            for record in part
        )
        yield (
            first
            if first["is_done"]
            else first | _FitState.of(pipelines, first).advanced(summaries).fields()
        )


def _count_correct_predictions(
    pipelines: list[list[Estimator]], visits: Iterator[dict]
) -> Iterator[dict]:
    """Evaluate each cross-validation fit on its held-out fold, and each refit on the training and test sets."""
    for record in visits:
        fit = _FitState.of(pipelines, record)
        test_mask = record["fold"] == _TEST_SET_FOLD
        eval_masks = (
            [~test_mask, test_mask]
            if record["held_out"] == NO_FOLD
            else [record["fold"] == record["held_out"]]
        )
        for is_test, (x, y) in zip(
            (False, True),
            map(partial(_select_features_and_targets, record), eval_masks),
        ):
            if len(x):
                yield record | {
                    "is_test": is_test,
                    "n_rows": len(x),
                    "n_right": int((fit.apply(x) == y).sum()),
                }


def _rank_candidates(candidates: DataFrame, accuracy_counts: DataFrame) -> DataFrame:
    def accuracy_when(condition: Column) -> Column:
        return F.when(condition, F.col("share"))

    is_refit = F.col("held_out") == NO_FOLD
    is_test = F.col("is_test")
    scores = (
        accuracy_counts.groupBy(*_FIT_KEYS, "is_test")
        .agg((F.sum("n_right") / F.sum("n_rows")).alias("share"))
        .groupBy(*NODE_KEYS, "candidate_no")
        .agg(
            # Average as decimals so that tied scores stay tied regardless of fold order.
            F.round(F.avg(accuracy_when(~is_refit).cast("decimal(16,15)")), 12)
            .cast("double")
            .alias("cv_accuracy"),
            F.max(accuracy_when(is_refit & ~is_test)).alias("train_accuracy"),
            F.max(accuracy_when(is_test)).alias("test_accuracy"),
        )
    )
    is_best = (
        F.row_number().over(
            Window.partitionBy(*NODE_KEYS).orderBy(
                F.desc("cv_accuracy"), "candidate_no"
            )
        )
        == 1
    )
    best_scores = {
        name: F.when(F.col("is_best"), F.col(name))
        for name in ("train_accuracy", "test_accuracy")
    }
    return (
        candidates.join(scores, [*NODE_KEYS, "candidate_no"])
        .withColumn("is_best", is_best)
        .withColumns(best_scores)
    )
