"""Tests for tokenization, Stream VByte encoding and token file round trips."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitewarden.llm import stream_vbyte
from sitewarden.llm.arrays import RaggedArray
from sitewarden.llm.token_files import read_token_files, write_token_files
from sitewarden.llm.tokenizing import Encoder, Vocabulary
from sitewarden.llm.words import WordCache, to_python_strings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    tokenizer_path,
)

FRAGMENTS = [*"aBsÉßÿ×'.,!<|>1 \n ́̇Σ", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def both_encoders():
    return Encoder(Vocabulary.load()), Tokenizer.from_file(tokenizer_path())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(name):
    ids = Encoder(Vocabulary.load(tokenizer_path(name)))(pa.array(EDGE_CASE_TEXTS))
    assert [row.tolist() for row in ids] == reference_token_ids(EDGE_CASE_TEXTS, name)


@settings(max_examples=300, deadline=None)
@given(
    text=st.one_of(
        st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    )
)
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, text):
    encode, tokenizer = both_encoders
    assert encode(pa.array([text])).values.tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]


@pytest.mark.parametrize(("max_bytes", "times_asked"), [(1000, 1), (4, 2)])
def test_word_cache_size_is_bounded(max_bytes, times_asked):
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(to_python_strings(words))
        return RaggedArray.of_binary(words, "u1")

    cache = WordCache(encode_words, max_bytes)
    for _ in range(2):
        assert [row.tobytes() for row in cache(pa.array([" ab c ab", None]))] == [
            b"abcab",
            b"",
        ]
    assert cache_misses.count("ab") == times_asked


def test_control_bytes_encode_value_lengths():
    control, data = stream_vbyte.encode(
        RaggedArray.of_sizes(np.array([1, 256, 65536, 2**24, 7]), [5])
    )
    assert control.values.tolist() == [0b11_10_01_00, 0]
    assert data.values.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=11), max_size=6))
def test_stream_vbyte_round_trip(rows):
    numbers = RaggedArray.of_sizes(
        np.array([n for row in rows for n in row], "<u4"), [len(row) for row in rows]
    )
    control, data = stream_vbyte.encode(numbers)
    assert [
        row.tolist()
        for row in stream_vbyte.decode(control.values, data.values, numbers.sizes)
    ] == rows


def test_token_files_round_trip_all_documents_in_id_order(spark, out):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(200_000, 0),
        *(random_text(3000, seed) for seed in range(1, 40)),
    ]
    rows = [
        (None, "no id"),
        (-(2**62), "twice"),
        (-(2**62), "twice"),
        *((7 * n, text) for n, text in enumerate(texts)),
    ]
    docs_df = spark.createDataFrame(rows[::-1], DOCS_SCHEMA).withColumns(
        {"ids": F.lit(1), "start": F.lit("x")}
    )
    write_token_files(docs_df, out, Vocabulary.load(), tokens_per_file=250_000)

    stored_rows = read_token_files(spark, out).orderBy("start").collect()
    expected = reference_token_ids([text for _, text in rows])
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )
    assert len(list(Path(out).glob("*.svb"))) > 2

    token_counts = Counter(token_id for ids in expected for token_id in ids)
    ranking = np.fromfile(f"{out}/ranking.u32", "<u4").tolist()
    assert ranking == sorted(
        range(len(ranking)), key=lambda token_id: -token_counts[token_id]
    )


def test_empty_table_writes_empty_corpus_that_cannot_be_overwritten(spark, out):
    write_token_files(documents(spark, []), out, Vocabulary.load())
    assert read_token_files(spark, out).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["more"]), out, Vocabulary.load())


def test_reading_truncated_file_fails(spark, out):
    write_token_files(documents(spark, ["some text"]), out, Vocabulary.load())
    next(Path(out).glob("*.svb")).write_bytes(b"")
    with pytest.raises(PythonException, match="manifest lists"):
        read_token_files(spark, out).collect()
