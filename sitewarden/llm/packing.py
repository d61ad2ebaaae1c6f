"""Harmonic bin packing (Lee and Lee, 1985) of tokenised documents into training sequences.

A chunk longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class ``k``, and a sequence of that
class holds exactly ``k`` chunks. Each task keeps one open sequence per class and runs independently of other tasks, so
packing needs no shuffle and uses bounded memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.llm.arrays import iter_bounded_batches
from sitewarden.llm.tables import select_id_and_text
from sitewarden.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, Vocabulary

NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
SEQUENCES_PER_TASK = 1 << 32
SEQUENCES_PER_BATCH = 512


class DocumentChunk(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPacker:
    """Splits documents into chunks and packs them into sequences.

    Chunks in size class ``n_classes`` or higher are short enough to share one sequence, which is closed when the next
    chunk does not fit. ``min_fill`` trades extra splits for less padding: a chunk that fills less than this fraction of
    its slot is split so that its prefix exactly fills the next smaller slot. At 0, only documents longer than a
    sequence are split.
    """

    capacity: int = 2048
    n_classes: int = 24
    min_fill: float = 0.96

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.n_classes < 1 or not 0 <= self.min_fill <= 1:
            raise ValueError(
                "capacity and n_classes must be positive, and min_fill between 0 and 1"
            )

    def cut(self, n_tokens: int) -> Iterator[int]:
        """Yield the chunk lengths for a document of ``n_tokens`` tokens."""
        while n_tokens:
            length = min(n_tokens, self.capacity)
            size_class = self.capacity // length
            if size_class < self.n_classes and length < self.min_fill * (
                self.capacity // size_class
            ):
                length = self.capacity // (size_class + 1)
            yield length
            n_tokens -= length

    def pack(self, chunks: Iterable[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        """Yield sequences as they fill up, then repack the leftover chunks with first-fit decreasing."""
        open_sequences: dict[int, list[DocumentChunk]] = defaultdict(list)
        short_chunk_tokens = 0
        for chunk in chunks:
            size_class = min(self.capacity // len(chunk.ids), self.n_classes)
            if size_class == self.n_classes:
                if short_chunk_tokens + len(chunk.ids) > self.capacity:
                    yield open_sequences.pop(size_class)
                    short_chunk_tokens = 0
                short_chunk_tokens += len(chunk.ids)
            open_sequences[size_class].append(chunk)
            if len(open_sequences[size_class]) == size_class < self.n_classes:
                yield open_sequences.pop(size_class)
        yield from self._first_fit(
            [chunk for sequence in open_sequences.values() for chunk in sequence]
        )

    def _first_fit(self, chunks: list[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        chunks = sorted(chunks, key=lambda chunk: -len(chunk.ids))
        while chunks:
            sequence = []
            unpacked = []
            remaining_capacity = self.capacity
            for chunk in chunks:
                if len(chunk.ids) <= remaining_capacity:
                    sequence.append(chunk)
                    remaining_capacity -= len(chunk.ids)
                else:
                    unpacked.append(chunk)
            yield sequence
            chunks = unpacked


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenise ``docs_df`` (doc_id, text) and assign every token to exactly one chunk of one sequence.

    Returns one row per chunk: doc_id, ``start`` within the document, length, doc_tokens, sequence_id, ``offset`` within
    the sequence, and ``ids`` as little-endian uint32 values. Sequence ids are unique but not consecutive.
    Each partition is packed in doc_id order, so task retries produce the same output.

    A null or empty text produces only the end token, and a very long text spans multiple sequences. Duplicate rows and
    rows with a null id are packed like any other. Other columns are ignored, and empty input produces no chunks.
    """
    schema = ", ".join(f"`{name}` bigint" for name in NUMERIC_COLUMNS) + ", ids binary"
    sorted_df = select_id_and_text(docs_df).sortWithinPartitions("doc_id", "text")
    return sorted_df.mapInArrow(partial(_pack_partition, vocabulary, packer), schema)


def build_padded_sequences(
    chunks_df: DataFrame, capacity: int = HarmonicPacker.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and ``piece_lengths`` for the attention mask.

    ``chunks_df`` is the output of ``pack_documents``, which guarantees that (sequence_id, offset) is unique and
    non-null. Other columns are ignored, and empty input produces no sequences.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_bytes = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * len(pad_bytes), F.lit(pad_bytes)).alias(
                "ids"
            ),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def _iter_document_chunks(
    encoder: Encoder, packer: HarmonicPacker, batches: Iterator[pa.RecordBatch]
) -> Iterator[DocumentChunk]:
    for batch in iter_bounded_batches(batches, "text"):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder(batch["text"])
        ):
            start = 0
            for length in packer.cut(len(token_ids)):
                # Copy the slice so that a buffered chunk does not keep its whole batch in memory.
                yield DocumentChunk(
                    doc_id,
                    start,
                    len(token_ids),
                    token_ids[start : start + length].copy(),
                )
                start += length


def _pack_partition(
    vocabulary: Vocabulary, packer: HarmonicPacker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
    sequences = enumerate(
        packer.pack(_iter_document_chunks(Encoder(vocabulary), packer, batches)),
        first_sequence_id,
    )
    schema = pa.schema(
        [*((name, pa.int64()) for name in NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    while sequence_batch := list(islice(sequences, SEQUENCES_PER_BATCH)):
        rows = []
        for sequence_id, sequence in sequence_batch:
            offset = 0
            for doc_id, start, doc_tokens, token_ids in sequence:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(token_ids),
                        doc_tokens,
                        sequence_id,
                        offset,
                        token_ids.tobytes(),
                    )
                )
                offset += len(token_ids)
        yield pa.record_batch(list(zip(*rows)), schema=schema)
