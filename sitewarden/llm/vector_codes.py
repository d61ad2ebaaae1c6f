"""Compress embeddings to a few bytes each with product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into subvectors (parts), and each subvector is replaced by the index of the nearest centroid
(entry) in that part's codebook. Codebooks are trained on all rows with Lloyd's k-means algorithm in integer arithmetic,
so results do not depend on partitioning.

Each iteration is a single pass that shuffles no vectors. It reads the points and their distance bounds (see
``nearest_entries``) and checkpoints them to the shared folder with updated bounds, plus a column of per-batch partial
sums for each centroid. Spark aggregates only that column, and the driver collects only the codebook-sized totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitewarden.functions.columns import is_finite
from sitewarden.llm.arrays import RaggedArray
from sitewarden.llm.nearest_entries import (
    BOUNDS_DTYPE,
    assign_nearest_entries,
    squared_errors,
)
from sitewarden.llm.tables import IterationCheckpointer, materialize_to_parquet
from sitewarden.session import configure

CODEBOOK_SCHEMA = (
    "part int, entry int, components array<bigint>, dimensions int, scale bigint"
)


@dataclass(frozen=True)
class QuantiserConfig:
    """Product quantisation settings. Each component x is first converted to the integer floor(``scale`` * x)."""

    n_parts: int = 8
    n_entries: int = 16
    n_rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if (
            self.n_parts < 1
            or self.scale < 1
            or not 1 <= self.n_entries <= 256
            or not 0 <= self.n_rounds <= 255
        ):
            raise ValueError(
                "it takes a positive scale and number of parts, 1 to 256 entries and 0 to 255 rounds"
            )


@dataclass(frozen=True)
class CompressionResult:
    """Encoded rows, their ``codebooks`` (part, entry, component) and the subvector rescan count per iteration."""

    codes: DataFrame
    codebooks: np.ndarray
    dimensions: int
    scale: int
    rescans: tuple[int, ...] = ()

    def codebook_table(self) -> DataFrame:
        """Return one row per (part, entry), to store alongside the codes and pass to ``apply_codebooks``."""
        indices = np.ndindex(self.codebooks.shape[:2])
        entries = [
            (*index, self.codebooks[index].tolist(), self.dimensions, self.scale)
            for index in indices
        ]
        return self.codes.sparkSession.createDataFrame(entries, CODEBOOK_SCHEMA)

    def decoded(self, code: Column) -> Column:
        """Reconstruct the vector for ``code``, using the midpoint of each centroid component's quantisation bin."""
        if not self.dimensions:
            return F.lit(None).cast("array<double>")
        n_parts, n_entries, subvector_dim = self.codebooks.shape
        lookup_table = F.lit((self.codebooks.ravel() + 0.5) / self.scale)

        def decode_part(part: Column) -> Column:
            entry_index = F.conv(
                F.hex(F.substring(code, part + 1, F.lit(1))), 16, 10
            ).cast("int")
            return F.slice(
                lookup_table,
                (part * n_entries + entry_index) * subvector_dim + 1,
                subvector_dim,
            )

        return F.slice(
            F.flatten(
                F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), decode_part)
            ),
            1,
            self.dimensions,
        )


def compress_vectors(
    vectors_df: DataFrame,
    keep: Sequence[str] = (),
    quantiser: QuantiserConfig = QuantiserConfig(),
) -> CompressionResult:
    """Train codebooks on all of ``vectors_df`` (vec_id, embedding) and encode every row.

    The output has ``vec_id``, the ``keep`` columns, a ``code`` of one byte per part, and the squared ``error``.
    Codebooks are initialised from the first ``n_entries`` vectors ordered by id (nulls last) and then by value, and are
    smaller if there are fewer vectors. Distance ties go to the lowest centroid index. Each centroid is updated to the
    floored mean of its assigned subvectors, or left unchanged if it has none.

    Rows with a null vector, or a null or non-finite component, are dropped. Rows are not deduplicated. Vectors that are
    empty or not of the most common length are excluded from training and get a null code and error. Vectors are
    zero-padded to a multiple of ``n_parts``. Empty input produces no rows and empty codebooks. Raises ``ValueError`` if
    a component is large enough for the squared error to overflow 64 bits.
    """
    finite_df = _filter_finite_vectors(vectors_df, keep)
    dimensions, point_type = _infer_dimensions_and_type(finite_df, quantiser.scale)
    is_encodable = (F.size("point") == dimensions) & F.lit(dimensions > 0)
    unencoded_df = _with_null_codes(finite_df.where(~is_encodable))
    if not dimensions:
        return CompressionResult(
            unencoded_df,
            np.zeros((quantiser.n_parts, 0, 0), np.int64),
            0,
            quantiser.scale,
        )

    state_df = finite_df.where(is_encodable)
    row_field = finite_df.schema["row"]
    seed_vectors = (
        state_df.orderBy(F.asc_nulls_last("row.vec_id"), "point")
        .limit(quantiser.n_entries)
        .toArrow()
    )
    history = _to_integer_subvectors(
        seed_vectors["point"].combine_chunks(), quantiser
    ).swapaxes(0, 1)[:, None]
    checkpointer = IterationCheckpointer(vectors_df.sparkSession, "vector-bounds")
    rescans = []
    for _ in range(quantiser.n_rounds):
        schema = StructType(
            [
                row_field,
                *StructType.fromDDL("point binary, bounds binary, tally array<bigint>"),
            ]
        )
        state_df = checkpointer.save(
            state_df.mapInArrow(
                partial(_train_partition, quantiser, point_type, history), schema
            )
        )
        codebooks, n_rescans = _update_codebooks(state_df, history[:, -1])
        history = np.concatenate([history, codebooks[:, None]], axis=1)
        rescans.append(n_rescans)
    schema = StructType([row_field, *StructType.fromDDL("code binary, error bigint")])
    encoded_df = materialize_to_parquet(
        state_df.mapInArrow(partial(_encode, quantiser, point_type, history), schema),
        "vector-codes",
    )
    checkpointer.release()
    codes_df = encoded_df.select("row.*", "code", "error").union(unencoded_df)
    return CompressionResult(
        codes_df, history[:, -1], dimensions, quantiser.scale, tuple(rescans)
    )


def apply_codebooks(
    vectors_df: DataFrame, codebooks_df: DataFrame, keep: Sequence[str] = ()
) -> CompressionResult:
    """Encode ``vectors_df`` with a stored ``CompressionResult.codebook_table``, without a shuffle.

    Output columns, tie-breaking and invalid row handling match ``compress_vectors``. Vectors that do not match the
    codebook dimensions, or whose squared error could overflow 64 bits, get a null code and error. If the codebooks are
    empty, all codes and errors are null.
    """
    finite_df = _filter_finite_vectors(vectors_df, keep)
    entries = sorted(codebooks_df.to(StructType.fromDDL(CODEBOOK_SCHEMA)).collect())
    if not entries:
        return CompressionResult(
            _with_null_codes(finite_df),
            np.zeros((0, 0, 0), np.int64),
            0,
            QuantiserConfig.scale,
        )
    last_entry = entries[-1]
    quantiser = QuantiserConfig(
        last_entry.part + 1, last_entry.entry + 1, 0, last_entry.scale
    )
    shape = (quantiser.n_parts, quantiser.n_entries)
    if [entry[:2] for entry in entries] != list(np.ndindex(shape)):
        raise ValueError("the codebooks must hold every part and entry once")
    codebooks = np.array([entry.components for entry in entries], np.int64).reshape(
        *shape, -1
    )
    is_in_range = F.forall(
        "point",
        lambda x: F.abs(x) * last_entry.scale + 1
        < _max_safe_magnitude(last_entry.dimensions),
    )
    is_encodable = (F.size("point") == last_entry.dimensions) & is_in_range
    schema = StructType(
        [finite_df.schema["row"], *StructType.fromDDL("code binary, error bigint")]
    )
    encoded_df = finite_df.where(is_encodable).mapInArrow(
        partial(_encode, quantiser, "<i4", codebooks[:, None]), schema
    )
    codes_df = encoded_df.select("row.*", "code", "error").union(
        _with_null_codes(finite_df.where(~is_encodable))
    )
    return CompressionResult(
        codes_df, codebooks, last_entry.dimensions, last_entry.scale
    )


def _filter_finite_vectors(vectors_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select finite vectors as ``point``, nesting passthrough columns in a ``row`` struct to avoid name collisions."""
    configure(vectors_df.sparkSession)
    passthrough_cols = [
        "vec_id",
        *(name for name in keep if name not in ("vec_id", "code", "error")),
    ]
    points_df = vectors_df.select(
        F.struct(*passthrough_cols).alias("row"),
        F.col("embedding").cast("array<double>").alias("point"),
    )
    return points_df.where(F.forall("point", is_finite))


def _with_null_codes(df: DataFrame) -> DataFrame:
    return df.select(
        "row.*",
        F.lit(None).cast("binary").alias("code"),
        F.lit(None).cast("bigint").alias("error"),
    )


def _max_safe_magnitude(dimensions: int) -> float:
    """Return the integer component magnitude below which the squared distance between two vectors fits in 64 bits."""
    return 2**30.5 / math.sqrt(dimensions)


def _infer_dimensions_and_type(df: DataFrame, scale: int) -> tuple[int, str]:
    """Return the most common non-zero vector length and an integer dtype that fits the scaled components.

    Ties go to the greater length. The length is 0 if there are no non-empty vectors.
    """
    max_abs = F.max(F.greatest(F.array_max("point"), -F.array_min("point"))).alias(
        "largest"
    )
    length_stats_df = df.groupBy(F.size("point").alias("length")).agg(
        F.count("*").alias("n_rows"), max_abs
    )
    most_common = (
        length_stats_df.where(F.col("length") > 0)
        .orderBy(F.desc("n_rows"), F.desc("length"))
        .first()
    )
    if most_common is None:
        return 0, "<i2"
    max_magnitude = most_common.largest * scale + 1
    if max_magnitude >= _max_safe_magnitude(most_common.length):
        raise ValueError(
            f"a component of {most_common.largest} is too large for the scale {scale}"
        )
    return most_common.length, "<i2" if max_magnitude < 2**15 else "<i4"


def _update_codebooks(
    state_df: DataFrame, codebooks: np.ndarray
) -> tuple[np.ndarray, int]:
    """Aggregate the per-batch partial sums and return the updated codebooks and the rescan count."""
    exploded_df = state_df.select(F.posexplode("tally").alias("place", "term"))
    totals = (
        exploded_df.groupBy("place")
        .agg(F.sum("term").alias("total"))
        .toArrow()
        .sort_by("place")["total"]
        .to_numpy()
    )
    centroid_totals = totals[1:].reshape(*codebooks.shape[:2], -1)
    counts = centroid_totals[..., :1]
    sums = centroid_totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks), int(
        totals[0]
    )


def _to_integer_subvectors(vectors: pa.Array, quantiser: QuantiserConfig) -> np.ndarray:
    """Scale equal-length vectors to integers, zero-pad them and reshape to (row, part, component)."""
    points = (
        np.floor(vectors.flatten().to_numpy() * quantiser.scale)
        .astype(np.int64)
        .reshape(len(vectors), -1)
    )
    padded = np.pad(points, [(0, 0), (0, -points.shape[1] % quantiser.n_parts)])
    return padded.reshape(len(vectors), quantiser.n_parts, -1)


def _assign_centroids(
    quantiser: QuantiserConfig,
    point_type: str,
    history: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, int]]:
    """Assign subvectors to their nearest centroids and yield each batch's rows, points, bounds and rescan count.

    Uses the latest codebooks in ``history``, which is indexed by (part, iteration, entry, component).
    """
    for batch in filter(len, batches):
        shape = (len(batch), quantiser.n_parts)
        if "bounds" in batch.column_names:
            points = (
                RaggedArray.of_binary(batch["point"], point_type)
                .values.astype(np.int64)
                .reshape(*shape, -1)
            )
            bounds = (
                RaggedArray.of_binary(batch["bounds"], BOUNDS_DTYPE)
                .values.reshape(shape)
                .copy()
            )
        else:
            points, bounds = _to_integer_subvectors(
                batch["point"], quantiser
            ), np.zeros(shape, BOUNDS_DTYPE)
        n_rescans = sum(
            assign_nearest_entries(points[:, part], bounds[:, part], history[part])
            for part in range(quantiser.n_parts)
        )
        yield batch["row"], points, bounds, n_rescans


def _train_partition(
    quantiser: QuantiserConfig,
    point_type: str,
    history: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_parts, _, n_entries, subvector_dim = history.shape
    for rows, points, bounds, n_rescans in _assign_centroids(
        quantiser, point_type, history, batches
    ):
        centroid_indices = (bounds["entry"] + np.arange(n_parts) * n_entries).ravel()
        totals = np.zeros((1 + subvector_dim, n_parts * n_entries), np.int64)
        for total, values in zip(
            totals, [1, *points.reshape(-1, subvector_dim).T], strict=True
        ):
            np.add.at(total, centroid_indices, values)
        partial_sums = pa.array([np.append(n_rescans, totals.T)])
        yield pa.record_batch(
            {
                "row": rows,
                "point": _rows_to_binary(points, point_type),
                "bounds": _rows_to_binary(bounds, BOUNDS_DTYPE),
                "tally": pa.concat_arrays(
                    [partial_sums, pa.nulls(len(rows) - 1, partial_sums.type)]
                ),
            }
        )


def _encode(
    quantiser: QuantiserConfig,
    point_type: str,
    history: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, points, bounds, _ in _assign_centroids(
        quantiser, point_type, history, batches
    ):
        errors = squared_errors(
            points, history[np.arange(quantiser.n_parts), -1, bounds["entry"]]
        ).sum(axis=1)
        yield pa.record_batch(
            {
                "row": rows,
                "code": _rows_to_binary(bounds["entry"], "u1"),
                "error": errors,
            }
        )


def _rows_to_binary(values: np.ndarray, dtype: str | np.dtype) -> pa.Array:
    return RaggedArray.of_sizes(
        values.ravel(), np.full(len(values), values[0].size)
    ).to_binary(dtype)
