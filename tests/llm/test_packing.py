"""Tests for harmonic sequence packing: size classes, document chunking and token ID round trips."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitewarden.llm.packing import (
    HarmonicPacker,
    DocumentChunk,
    pack_documents,
    build_padded_sequences,
)
from sitewarden.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)


def packed_lengths(packer, doc_lengths):
    chunks = (
        DocumentChunk(0, 0, n, np.zeros(length))
        for n in doc_lengths
        for length in packer.cut(n)
    )
    return [[len(chunk.ids) for chunk in sequence] for sequence in packer.pack(chunks)]


def test_sequence_of_size_class_k_holds_k_chunks():
    packer = HarmonicPacker(capacity=12, n_classes=4, min_fill=0)
    assert packed_lengths(packer, [5, 4, 7, 4, 6, 4, 15, 5]) == [
        [7],
        [5, 6],
        [4, 4, 4],
        [12],
        [5, 3],
    ]


@settings(deadline=None)
@given(
    st.integers(1, 300),
    st.integers(1, 40),
    st.floats(0, 1),
    st.lists(st.integers(1, 700), max_size=60),
)
def test_packing_preserves_token_count_and_respects_capacity(
    capacity, n_classes, min_fill, lengths
):
    sequences = packed_lengths(HarmonicPacker(capacity, n_classes, min_fill), lengths)
    assert sum(map(sum, sequences)) == sum(lengths)
    assert all(0 < sum(sequence) <= capacity for sequence in sequences)


@settings(deadline=None)
@given(st.lists(st.integers(7, 60), max_size=80))
def test_full_sequences_match_reference_harmonic_packer(lengths):
    full_sequences, remainder = [], []
    for k in range(1, 9):
        class_lengths = [
            length for length in lengths if 60 / (k + 1) < length <= 60 / k
        ]
        full_sequences += [
            class_lengths[start : start + k]
            for start in range(0, len(class_lengths) - k + 1, k)
        ]
        remainder += class_lengths[len(class_lengths) // k * k :]
    sequences = packed_lengths(
        HarmonicPacker(capacity=60, n_classes=9, min_fill=0), lengths
    )
    assert sorted(sequences[: len(full_sequences)]) == sorted(full_sequences)
    assert sorted(sum(sequences[len(full_sequences) :], [])) == sorted(remainder)


@pytest.mark.parametrize(
    "lengths",
    [[1025] * 3000, [683] * 3000, random.Random(0).choices(range(1, 5000), k=3000)],
)
def test_padding_stays_small_even_just_above_a_class_boundary(lengths):
    assert sum(lengths) / (2048 * len(packed_lengths(HarmonicPacker(), lengths))) > 0.98


def test_documents_round_trip_through_padded_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(60_000, 0),
        *(random_text(11 * n, n) for n in range(60)),
    ]
    docs = (
        documents(spark, texts)
        .repartition(3)
        .withColumns({"length": F.lit(1), "ids": F.lit("x")})
    )
    chunks = pack_documents(docs, Vocabulary.load())
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(chunks, pad_id=77_777).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in chunks.orderBy("start").collect():
        assert chunk.start == len(reconstructed[chunk.doc_id])
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        reconstructed[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert [reconstructed[n] for n in range(len(texts))] == reference_token_ids(texts)
    for row in sequences.values():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == 2048 and (ids[sum(row.piece_lengths) :] == 77_777).all()


def test_duplicate_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(None, "a"), (1, "a"), (1, "a")], DOCS_SCHEMA
    ).coalesce(1)
    chunks = pack_documents(docs, Vocabulary.load()).select(
        "doc_id", "sequence_id", "offset", "doc_tokens"
    )
    assert chunks.collect() == [(None, 0, 0, 2), (1, 0, 2, 2), (1, 0, 4, 2)]
    assert pack_documents(documents(spark, []), Vocabulary.load()).count() == 0
