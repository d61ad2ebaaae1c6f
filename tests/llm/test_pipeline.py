"""Tests for the corpus pipeline with injected cases. All texts and the email address are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitewarden.llm.tables import BENCHMARK, DOCUMENTS, materialize_to_parquet
from tests.llm.corpus import reference_token_ids, random_text, words

EMAIL_ADDRESS = "made.up@example.org"
CLEAN_DOCS = {n: random_text(150, n) for n in range(20)} | {20: random_text(60_000, 20)}
INJECTED_DOCS = {
    30: None,
    31: "",
    32: "12 345 !!",
    33: random_text(80, 33, letters="αβγδεζηθ"),
    40: CLEAN_DOCS[0],
    41: " ".join(words(150, 1)[:125]),
    50: f"{random_text(90, 50)} {random_text(30, 99)} {random_text(90, 51)}",
    60: f"{random_text(90, 60)} {EMAIL_ADDRESS}",
}
DROPPED_IDS_BY_STAGE = {
    "language_id": {30, 31, 32, 33},
    "near_dedup": {40, 41},
    "decontamination": {50},
    "pii": set(),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, random_text(30, 99))], BENCHMARK.schema).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    DOCUMENTS.empty(spark).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_drops_only_its_target_documents(spark, folder):
    rows = [
        (n, text, "xx" if n < 10 else None, None, len(text or ""))
        for n, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    docs_df, expected_ids = spark.createDataFrame(
        rows + rows[:2], DOCUMENTS.schema
    ), set(CLEAN_DOCS | INJECTED_DOCS)
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "item_id", "n_entities", "ids"], F.lit("extra")
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize_to_parquet(
            stage(spark, docs_df.withColumns(conflicting_columns), folder), name
        )
        expected_ids -= DROPPED_IDS_BY_STAGE[name]
        assert (
            docs_df.schema == DOCUMENTS.struct
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    *clean_rows, redacted_row = docs_df.orderBy("doc_id").collect()
    assert clean_rows == [
        (n, text, "xx", None, len(text)) for n, text in CLEAN_DOCS.items()
    ]
    assert EMAIL_ADDRESS not in redacted_row.text and redacted_row.text.startswith(
        random_text(90, 60)
    )
    chunks = (
        pack_stage(spark, docs_df.withColumns(conflicting_columns), folder)
        .orderBy("doc_id", "start")
        .collect()
    )
    packed_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4")
    assert np.array_equal(
        packed_ids,
        np.concatenate(reference_token_ids([*CLEAN_DOCS.values(), redacted_row.text])),
    )


def test_short_texts_are_dropped_only_without_known_script_letters(spark, folder):
    valid_texts = {100: "Avec.", 101: "A.", 102: "Ñ", 103: "12 - zyx, qq!"}
    invalid_texts = {
        110: "Ναι.",
        111: "日本",
        112: "12.",
        113: None,
        114: random_text(80, 1, letters="qxyz"),
    }
    texts = {n: CLEAN_DOCS[n] for n in range(10)} | valid_texts | invalid_texts
    rows = [
        (n, text, "xx" if n <= 100 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(rows, DOCUMENTS.schema), folder
    )
    assert {row.doc_id: row.lang for row in filtered_df.collect()} == dict.fromkeys(
        texts.keys() - invalid_texts.keys(), "xx"
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 0
