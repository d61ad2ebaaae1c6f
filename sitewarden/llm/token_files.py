"""Read and write a tokenised corpus as binary files compressed with Stream VByte.

Token ids are replaced by their frequency rank, so the most common ones take one byte. Folder layout::

    ranking.u32         the token id of each rank, most frequent first
    tokens-NNNNNN.svb   documents in ascending doc_id order, within and across files
    manifest/           Parquet, written last: each file's name, doc_id range and counts

A token file is a sequence of blocks with the following little-endian layout::

    "SVB1", document count (u32), control byte count (u64), data byte count (u64)
    per document: doc_id (i64), token count (i64), doc_id null flag (u8)
    the control bytes of all documents in the block, then their data bytes
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewarden.llm import stream_vbyte
from sitewarden.llm.arrays import RaggedArray, iter_bounded_batches
from sitewarden.llm.files import new_file, open_file
from sitewarden.llm.tables import select_id_and_text, materialize_to_parquet
from sitewarden.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, Vocabulary
from sitewarden.session import get_shuffle_partitions
from sitewarden.sources import folders

MAGIC = b"SVB1"
BLOCK_HEADER_FORMAT = "<4sIQQ"
INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("is_null", "?")])
BLOCK_BYTES = 1 << 19
TOKENS_PER_FILE = 1 << 24
MANIFEST_SCHEMA = "file_no int, file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise ``docs_df`` (doc_id, text) once, rank token ids by corpus frequency, and write them to ``folder``.

    Frequency ties are broken by token id. Null or empty text encodes to just the end-of-document id. Documents are
    never split, regardless of length. Duplicate rows are kept, null doc_ids sort first, and other columns are ignored.
    Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs_df.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    n_ids = vocabulary.n_ids()
    id_dtype = np.min_scalar_type(n_ids - 1).str
    tokenise = partial(_tokenise_batches, vocabulary, id_dtype)
    tokens_df = materialize_to_parquet(
        select_id_and_text(docs_df).mapInArrow(tokenise, "doc_id bigint, ids binary"),
        "tokens",
    )

    counts = _count_token_ids(tokens_df, n_ids, id_dtype)
    ranking = np.argsort(-counts, kind="stable").astype(TOKEN_ID_DTYPE)
    with new_file(f"{folder}/ranking.u32") as stream:
        stream.write(ranking.tobytes())

    # Compress before sorting so that the shuffle is no larger than the output files.
    compress = partial(
        _compress_batches, np.argsort(ranking).astype(TOKEN_ID_DTYPE), id_dtype
    )
    compressed_df = tokens_df.mapInArrow(
        compress, "doc_id bigint, n_tokens bigint, control binary, data binary"
    )
    partitioned_df = compressed_df.repartitionByRange(
        int(counts.sum()) // tokens_per_file + 1, "doc_id"
    )
    manifest_df = partitioned_df.sortWithinPartitions(
        *compressed_df.columns
    ).mapInArrow(partial(_write_file, folder), MANIFEST_SCHEMA)
    manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: doc_id, ``start`` (its token offset in the corpus), n_tokens and ``ids``.

    ``ids`` holds the original token ids as little-endian uint32 values. A corrupt file fails the read.
    """
    folder = folders.qualify_path(spark, folder)
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    start = F.sum("n_tokens").over(Window.orderBy("file_no")) - F.col("n_tokens")
    files_df = manifest_df.select("file", "n_tokens", start.alias("start")).repartition(
        get_shuffle_partitions(spark)
    )
    return files_df.mapInArrow(
        partial(_read_files, folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _tokenise_batches(
    vocabulary: Vocabulary, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in iter_bounded_batches(batches, "text"):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder(batch["text"]).to_binary(dtype)}
        )


def _count_token_ids(tokens_df: DataFrame, n_ids: int, dtype: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(n_ids, np.int64)
        for batch in iter_bounded_batches(batches, "ids", BLOCK_BYTES):
            partial_counts += np.bincount(
                RaggedArray.of_binary(batch["ids"], dtype).values, minlength=n_ids
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "n": partial_counts[partial_counts > 0],
            }
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compress_batches(
    rank_of_id: np.ndarray, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches, "ids", BLOCK_BYTES):
        ids = RaggedArray.of_binary(batch["ids"], dtype)
        control, data = stream_vbyte.encode(
            RaggedArray(rank_of_id.take(ids.values), ids.offsets)
        )
        columns = [
            batch["doc_id"],
            ids.sizes,
            control.to_binary("u1"),
            data.to_binary("u1"),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "control", "data"])


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = iter_bounded_batches(batches, "data", BLOCK_BYTES)
    first_block = next(blocks, None)
    if first_block is None:
        return
    file_no = TaskContext.get().partitionId()
    file_name = f"tokens-{file_no:06d}.svb"
    n_docs = 0
    n_tokens = 0
    with new_file(f"{folder}/{file_name}") as stream:
        for block in chain([first_block], blocks):
            _write_block(stream, block)
            n_docs += len(block)
            n_tokens += block["n_tokens"].sum().as_py()
    yield pa.record_batch(
        {
            "file_no": pa.array([file_no], pa.int32()),
            "file": [file_name],
            "first_doc_id": first_block["doc_id"][:1],
            "last_doc_id": block["doc_id"][-1:],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def _write_block(stream: BinaryIO, block: pa.RecordBatch) -> None:
    index = np.empty(len(block), INDEX_ENTRY_DTYPE)
    index["doc_id"] = block["doc_id"].fill_null(0)
    index["n_tokens"] = block["n_tokens"]
    index["is_null"] = block["doc_id"].is_null()
    control, data = (
        RaggedArray.of_binary(block[name], "u1").values for name in ("control", "data")
    )
    stream.write(
        struct.pack(BLOCK_HEADER_FORMAT, MAGIC, len(index), len(control), len(data))
    )
    for section in (index, control, data):
        stream.write(section.tobytes())


def _read_blocks(stream: BinaryIO) -> Iterator[tuple[pa.Array, RaggedArray]]:
    while header := stream.read(struct.calcsize(BLOCK_HEADER_FORMAT)):
        magic, n_docs, *section_sizes = struct.unpack(BLOCK_HEADER_FORMAT, header)
        if magic != MAGIC:
            raise ValueError("not the start of a token block")
        index = np.frombuffer(
            stream.read(n_docs * INDEX_ENTRY_DTYPE.itemsize), INDEX_ENTRY_DTYPE, n_docs
        )
        control, data = (
            np.frombuffer(stream.read(size), np.uint8, size) for size in section_sizes
        )
        doc_ids = pa.array(index["doc_id"].copy(), mask=index["is_null"].copy())
        yield doc_ids, stream_vbyte.decode(control, data, index["n_tokens"])


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{folder}/ranking.u32") as stream:
        ranking = np.frombuffer(stream.read(), TOKEN_ID_DTYPE)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["start"]
        with open_file(f"{folder}/{entry['file']}") as stream:
            for doc_ids, ranks in _read_blocks(stream):
                ids = RaggedArray(ranking.take(ranks.values), ranks.offsets)
                columns = [
                    doc_ids,
                    start + ids.offsets[:-1],
                    ids.sizes,
                    ids.to_binary(TOKEN_ID_DTYPE),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += len(ids.values)
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(
                f"{entry['file']} does not hold the {entry['n_tokens']} ids that the manifest lists"
            )
