"""Tests for hyperdimensional language identification: profile encoding, held-out accuracy and edge cases."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewarden.llm import language, queries
from sitewarden.llm.language import (
    HypervectorSpace,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "aeiklmn", "bb": "aeorstn", "cc": "абвгдеж"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_text(80, seed, letters=letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(8)
    ]
    return spark.createDataFrame(
        [*rows, (None, "xx"), ("123", "yy"), ("unlabelled", None)], LABELLED_SCHEMA
    )


def test_profile_is_weighted_sum_of_trigram_hypervectors():
    space = HypervectorSpace(256, seed=3)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        random_text(400, 1),
        "ab ab ab ab ab",
    ]
    texts.append("".join(map(chr, range(0x4E00, 0x5200))))

    def encode_letter(char):
        return 1 - 2 * np.unpackbits(space.letter_bits(np.array([ord(char)]))).astype(
            int
        )

    for text, profile in zip(texts, space.bundle(texts, np.arange(len(texts)))):
        letters = re.sub(
            " +",
            " ",
            "".join(char.lower()[0] if char.isalpha() else " " for char in f" {text} "),
        )
        expected = np.zeros(256)
        for (a, b, c), n in Counter(zip(letters, letters[1:], letters[2:])).items():
            expected += (
                n.bit_length()
                * np.roll(encode_letter(a), 16)
                * np.roll(encode_letter(b), 8)
                * encode_letter(c)
            )
        assert np.array_equal(profile, expected)


def test_accuracy_on_held_out_documents(spark, sample):
    ground_truth = spark.read.parquet(f"{sample.folder}/documents.parquet")
    held_out = (
        queries.predicted_languages(spark, sample.folder)
        .where("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert 0.2 < len(held_out) / ground_truth.count() < 0.3
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98


def test_query_matches_cosine_similarity_to_reference_prototypes(spark, tmp_path):
    rows = [
        (n, random_text(5 + n, n, letters=letters), lang)
        for n, (lang, letters) in enumerate([*ALPHABETS.items()] * 9)
    ]
    spark.createDataFrame(rows, f"doc_id bigint, {LABELLED_SCHEMA}").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n, _, _ in rows]
    profiles = [
        HypervectorSpace().bundle([text], np.zeros(1, int))[0].astype(float)
        for _, text, _ in rows
    ]
    training_set = [(lang, profiles[n]) for n, _, lang in rows if not held_out[n]]
    prototypes = {
        name: sum(profile for lang, profile in training_set if lang == name)
        for name in ALPHABETS
    }
    for row in queries.predicted_languages(spark, str(tmp_path)).collect():
        unit_profile = profiles[row.doc_id] / np.linalg.norm(profiles[row.doc_id])
        score, lang = max(
            (unit_profile @ vector / np.linalg.norm(vector), lang)
            for lang, vector in prototypes.items()
        )
        assert row[1:] == (held_out[row.doc_id], lang, pytest.approx(score))


def test_score_threshold_increases_smoothly_with_text_length(labelled):
    model = fit_language_model(labelled)
    scores = np.linspace(0, 0.1, 201)
    thresholds = [
        scores[model.recognises(["a" * n] * len(scores), scores)].min()
        for n in range(1, 300)
    ]
    assert thresholds[0] == 0 < 0.06 < thresholds[-1]
    assert 0 <= np.diff(thresholds).min() <= np.diff(thresholds).max() < 0.003


def test_model_is_independent_of_partitioning(labelled):
    coalesced_model = fit_language_model(labelled.coalesce(1))
    repartitioned_model = fit_language_model(labelled.repartition(7))
    assert (
        coalesced_model.languages == repartitioned_model.languages == tuple(ALPHABETS)
    )
    assert np.array_equal(coalesced_model.prototypes, repartitioned_model.prototypes)


def test_predictions_for_edge_case_rows(spark, labelled):
    mixed_language_text = (
        random_text(3, 1, letters=ALPHABETS["aa"])
        + " "
        + random_text(300_000, 2, letters=ALPHABETS["bb"])
    )
    duplicate_row = (random_text(20, 99, letters=ALPHABETS["cc"]).upper(), "cc")
    rows = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 🙂", "und"),
        duplicate_row,
        duplicate_row,
        (mixed_language_text, "bb"),
    ]
    docs = spark.createDataFrame(rows, LABELLED_SCHEMA).withColumn(
        "score", F.lit("old")
    )
    predictions = identify_languages(docs, fit_language_model(labelled)).collect()
    assert [row.lang_pred for row in predictions] == [lang for _, lang in rows]
    assert all(
        row.score == 0 if row.lang == "und" else 0.3 < row.score <= 1
        for row in predictions
    )


def test_ties_are_broken_alphabetically(spark):
    docs = spark.createDataFrame(
        [("same words", "zz"), ("same words", "mm")], LABELLED_SCHEMA
    )
    assert (
        identify_languages(docs, fit_language_model(docs))
        .select("lang_pred", "score")
        .collect()
        == [("mm", 1.0)] * 2
    )


def test_empty_tables(spark, labelled):
    empty_docs = spark.createDataFrame([], LABELLED_SCHEMA)
    assert identify_languages(empty_docs, fit_language_model(labelled)).count() == 0
    assert {
        row.lang_pred
        for row in identify_languages(
            labelled, fit_language_model(empty_docs)
        ).collect()
    } == {"und"}


def test_rejects_too_many_languages(labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(labelled)
