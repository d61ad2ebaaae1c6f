"""Corpus table definitions, materialization of intermediate results, and small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitewarden.llm.arrays import SLICE_BYTES
from sitewarden.session import configure, new_scratch_folder
from sitewarden.sources.folders import ManagedFolders
from sitewarden.sources.store import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
PAGES = Table("pages", "page_id bigint, url string, html string", ("page_id",))
BENCHMARK = Table("benchmark", "item_id bigint, text string", ("item_id",))
CONVERSATIONS = Table(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int", ("doc_id",))
EMBEDDINGS = Table(
    "embeddings", "vec_id bigint, embedding array<float>, label int", ("vec_id",)
)

ROWS_PER_BATCH = 2048


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so input columns cannot collide with an operator's internal columns."""
    configure(docs_df.sparkSession)
    return docs_df.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def materialize_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back, so it is computed only once.

    Unlike a checkpoint, the result is compressed, supports column pruning, and gives the planner accurate size statistics.
    """
    return _write_and_reload(df, new_scratch_folder(df.sparkSession, name))


class IterationCheckpointer:
    """Checkpoints loop state to the shared scratch directory, deleting each checkpoint once the next is written."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._parent = new_scratch_folder(spark, name)
        self._folders = ManagedFolders(spark)
        self._n_saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as ``materialize_to_parquet`` does. The previous call's result becomes unreadable."""
        self._n_saved += 1
        checkpoint_dir = f"{self._parent}/{self._n_saved}"
        self._folders.make(checkpoint_dir)
        checkpoint_df = _write_and_reload(df, f"{checkpoint_dir}/rows")
        self._folders.keep_only_latest(1)
        return checkpoint_df

    def release(self) -> None:
        """Delete the remaining checkpoint."""
        self._folders.keep_only_latest(0)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of dicts, buffering only one bounded batch at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            n_bytes += sum(
                len(value)
                for value in result.values()
                if isinstance(value, (str, bytes))
            )
            if n_bytes >= SLICE_BYTES or len(buffer) >= ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
