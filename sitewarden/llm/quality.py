"""A multiple-instance quality classifier that learns passage attention from document-level labels.

Executors split each text into passages and featurize them (``passages``). A gated attention network (``attention``)
pools a document's passages and scores the result, so a single bad passage can determine the score of a long text.
The network is trained on a bounded sample of the labelled documents, then shipped to executors in the task closure.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewarden.functions.columns import nan_to_null
from sitewarden.llm import attention
from sitewarden.llm.arrays import RaggedArray, iter_bounded_batches, iter_bounded_slices
from sitewarden.llm.passages import N_FEATURES, extract_passage_features
from sitewarden.llm.tables import select_id_and_text, materialize_to_parquet
from sitewarden.llm.words import to_python_strings
from sitewarden.session import configure

MAX_BATCH_TEXT_BYTES = 1 << 20
# Per-row overhead used in batch sizing, since even an empty text produces a feature row.
_ROW_OVERHEAD_BYTES = 512
# Maximum fraction of the sample's passage budget that a single document may use.
_MAX_DOC_FRACTION = 0.1
# Added to each feature's standard deviation so that scaling does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.1
_MODEL_ARRAY_NAMES = (*attention.Network._fields, "centre", "spread")


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample takes the ``max_documents`` labelled documents with the lowest id hashes, capped at ``max_passages``
    passages in total. Documents exceeding a tenth of that cap are skipped. Only their features are collected to the
    driver, at about 400 bytes per passage.
    """

    max_documents: int = 10_000
    max_passages: int = 100_000
    width: int = 24
    n_steps: int = 800
    batch_documents: int = 64
    step_size: float = 0.01
    penalty: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An attention network with the mean (``centre``) and scale (``spread``) used to standardize its features."""

    network: attention.Network
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def from_table(cls, model_df: DataFrame) -> QualityModel:
        """Load a model serialized by ``to_table``. Raise ``ValueError`` on missing, duplicate or incompatible arrays."""
        rows = model_df.collect()
        arrays = {row.name: np.reshape(row.weights, row.shape) for row in rows}
        if sorted(row.name for row in rows) != sorted(_MODEL_ARRAY_NAMES) or arrays[
            "centre"
        ].shape != (N_FEATURES,):
            raise ValueError(f"not a quality model for {N_FEATURES} features")
        *layers, mean, scale = (arrays[name] for name in _MODEL_ARRAY_NAMES)
        return cls(attention.Network(*layers), mean, scale)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per array, so later corpora can be scored consistently without labels."""
        arrays = zip(
            _MODEL_ARRAY_NAMES, [*self.network, self.centre, self.spread], strict=True
        )
        rows = [
            (name, list(array.shape), array.ravel().tolist()) for name, array in arrays
        ]
        return spark.createDataFrame(
            rows, "name string, shape array<int>, weights array<double>"
        )

    def scaled(self, bags: RaggedArray) -> RaggedArray:
        """Standardize passage features for input to the network."""
        return RaggedArray((bags.values - self.centre) / self.spread, bags.offsets)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        return attention.read(
            self.network, self.scaled(extract_passage_features(texts).features)
        ).scores.round(9)


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels_df`` (doc_id, quality) from ``docs_df`` (doc_id, text), ignoring other columns.

    Only labels of 0 or 1 are used, and multiple labels for a document are averaged. Null text is treated as empty, and
    ``docs_df`` is not deduplicated. The result is independent of partitioning. If there are no labelled documents, the
    model scores every text 0.5.
    """
    sample = _build_training_sample(
        select_id_and_text(docs_df), labels_df, config
    ).toArrow()
    if not len(sample):
        network = attention.init_network(
            N_FEATURES, config.width, 0.5, np.random.default_rng(config.seed)
        )
        return QualityModel(network, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    sample = sample.sort_by([("doc_id", "ascending"), ("features", "ascending")])
    flat_features = RaggedArray.of_binary(sample["features"].combine_chunks(), "<f2")
    bags = RaggedArray(
        flat_features.values.reshape(-1, N_FEATURES),
        flat_features.offsets // N_FEATURES,
    )
    return fit_on_bags(bags, sample["quality"].to_numpy(), config)


def fit_on_bags(
    bags: RaggedArray, labels: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Train a model on one bag of passage features per document, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    network = attention.init_network(
        N_FEATURES, config.width, (labels.sum() + 1) / (len(labels) + 2), rng
    )
    mean = bags.values.mean(axis=0, dtype=np.float64)
    variance = np.square(bags.values).mean(axis=0, dtype=np.float64) - mean**2
    model = QualityModel(network, mean, np.sqrt(variance.clip(0)) + _MIN_FEATURE_SCALE)
    optimiser = attention.Adam(network, config.penalty)
    for learning_rate in np.linspace(
        config.step_size, 0, config.n_steps, endpoint=False
    ):
        batch_indices = rng.integers(len(bags), size=config.batch_documents)
        optimiser.step(
            model.scaled(bags.take(batch_indices)), labels[batch_indices], learning_rate
        )
    return model


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed from all passages of ``text`` and no other column.

    Null text is scored as empty text, which is a single passage with no words. All rows are preserved, identical texts
    get identical scores, and any existing ``score`` column is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(texts, MAX_BATCH_TEXT_BYTES, _ROW_OVERHEAD_BYTES)
        return pa.array(
            np.concatenate(
                [
                    model.scores(to_python_strings(texts[row_slice]))
                    for row_slice in slices
                ]
            )
        )

    configure(docs_df.sparkSession)
    # Wrap the UDF in explode so it is evaluated only once, even if a downstream filter uses its result.
    return docs_df.drop("score").select(
        "*", F.explode(F.array(score(F.col("text").cast("string")))).alias("score")
    )


def compute_passage_attention(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Explain document scores by returning each passage's ``doc_id``, ``start``, ``end`` and ``attention`` weight.

    Offsets are zero-based character positions, and a text's passages are contiguous. A null or empty text has
    one empty passage. Input rows are not deduplicated.
    """
    schema = "doc_id bigint, start bigint, end bigint, attention double"
    return select_id_and_text(docs_df).mapInArrow(
        partial(_compute_attention_batches, model), schema
    )


def build_threshold_report(
    scored_df: DataFrame, labels_df: DataFrame, n_steps: int = 20
) -> DataFrame:
    """Evaluate filtering ``scored_df`` (doc_id, score) at each minimum ``threshold`` 0, 1 / ``n_steps``, ..., 1.

    ``n_kept`` counts all retained rows; ``n_good`` and ``n_bad`` count the labelled ones, averaging multiple labels per
    document. ``precision`` and ``recall`` treat good as the positive class and are null when the denominator is zero.
    Pass only held-out labels. Rows are not deduplicated, a row without a score is never retained, other columns are
    ignored, and empty input yields zero counts.
    """
    thresholds = F.lit([step / n_steps for step in range(n_steps + 1)])
    thresholds_met = F.filter(
        thresholds, lambda threshold: threshold <= nan_to_null(F.col("score"))
    )
    count_exprs = {
        "n_kept": F.lit(1),
        "n_good": F.col("quality"),
        "n_bad": 1 - F.col("quality"),
    }
    joined_df = scored_df.select("doc_id", "score").join(
        _average_labels(labels_df), "doc_id", "left"
    )
    bins_df = joined_df.groupBy(F.array_max(thresholds_met).alias("threshold")).agg(
        *[F.sum(expr).alias(name) for name, expr in count_exprs.items()]
    )
    # Both unpartitioned windows see only one row per threshold.
    thresholds_df = scored_df.sparkSession.range(1).select(
        F.explode(thresholds).alias("threshold")
    )
    cumulative_window = Window.orderBy(F.desc_nulls_last("threshold"))
    totals_df = thresholds_df.join(bins_df, "threshold", "full").fillna(
        0, list(count_exprs)
    )
    totals_df = totals_df.select(
        "threshold",
        *[F.sum(name).over(cumulative_window).alias(name) for name in count_exprs],
    )
    precision = F.try_divide("n_good", F.col("n_good") + F.col("n_bad"))
    recall = F.try_divide("n_good", F.max("n_good").over(Window.partitionBy()))
    return totals_df.withColumns({"precision": precision, "recall": recall}).dropna(
        subset="threshold"
    )


def _average_labels(labels_df: DataFrame) -> DataFrame:
    labels_by_doc = labels_df.where(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    )
    return labels_by_doc.agg(F.avg("quality").alias("quality"))


def _build_training_sample(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample and featurize labelled documents. Both broadcasts and the window have at most ``max_documents`` rows."""
    sample_order = [F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id"]
    matched_labels_df = _average_labels(labels_df).join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = materialize_to_parquet(
        matched_labels_df.orderBy(*sample_order).limit(config.max_documents),
        "quality-labels",
    )
    texts_df = docs_df.join(F.broadcast(sampled_labels_df), "doc_id")
    schema = "doc_id bigint, quality double, n_passages bigint, features binary"
    features_df = materialize_to_parquet(
        texts_df.mapInArrow(_featurize_batches, schema), "quality-sample"
    )
    sizes_df = features_df.groupBy("doc_id").agg(F.sum("n_passages").alias("size"))
    within_budget_df = (
        sizes_df.where(F.col("size") <= config.max_passages * _MAX_DOC_FRACTION)
        .withColumn("total", F.sum("size").over(Window.orderBy(*sample_order)))
        .where(F.col("total") <= config.max_passages)
    )
    return features_df.join(F.broadcast(within_budget_df), "doc_id", "left_semi")


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(
        batches, "text", MAX_BATCH_TEXT_BYTES, _ROW_OVERHEAD_BYTES
    ):
        bags = extract_passage_features(to_python_strings(batch["text"])).features
        features = RaggedArray(
            bags.values.ravel(), bags.offsets * N_FEATURES
        ).to_binary("<f2")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "quality": batch["quality"],
                "n_passages": bags.sizes,
                "features": features,
            }
        )


def _compute_attention_batches(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(
        batches, "text", MAX_BATCH_TEXT_BYTES, _ROW_OVERHEAD_BYTES
    ):
        bags, lengths = extract_passage_features(to_python_strings(batch["text"]))
        starts = np.cumsum(lengths) - lengths
        starts -= starts[bags.offsets[:-1]][bags.owners]
        weights = (
            attention.read(model.network, model.scaled(bags)).attention[:, 0].round(9)
        )
        doc_ids = batch["doc_id"].take(bags.owners)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "end": starts + lengths,
                "attention": weights,
            }
        )
