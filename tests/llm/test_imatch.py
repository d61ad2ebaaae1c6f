"""Tests for I-Match: the lexicon's IDF band, fingerprint invariance and similarity under edits."""

import math
import random
import re
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from sitewarden.llm import imatch
from sitewarden.llm.imatch import (
    IMatchConfig,
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, random_text, words

SETTINGS = IMatchConfig(min_idf=math.log(3), max_idf=math.log(60))
VOCABULARY = words(3000, 0)
TEXTS = [
    " ".join(["the", "of", f"typo{n}", *random.Random(n).sample(VOCABULARY, 200)])
    for n in range(100)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS), SETTINGS)


def collect_fingerprints(spark, lexicon, texts):
    return (
        compute_fingerprints(documents(spark, texts), lexicon, SETTINGS)
        .orderBy("doc_id")
        .collect()
    )


def test_only_terms_in_idf_band_are_counted(spark, lexicon):
    frequencies = Counter(term for text in TEXTS for term in set(text.split()))
    band_terms = {term for term, n in frequencies.items() if 3 <= len(TEXTS) / n <= 60}
    assert lexicon.count() == len(band_terms)
    assert [row.n_terms for row in collect_fingerprints(spark, lexicon, TEXTS)] == [
        len(band_terms & set(t.split())) for t in TEXTS
    ]


def lexicon_entries(row):
    return [
        entry
        for entry in row.fingerprint.split()
        if not entry.startswith(imatch.WIDE_BAND_PREFIX)
    ]


def test_hashes_ignore_order_and_case_and_lexicon_hashes_ignore_stop_words_and_typos(
    spark, lexicon
):
    terms = TEXTS[0].split()
    typos = random_text(200_000, 9, letters="qxyz")
    variants = [
        TEXTS[0],
        ", ".join(terms[::-1] * 2).upper(),
        " ".join(terms[3:] * 2),
        f"{TEXTS[0]} {typos}",
    ]
    rows = collect_fingerprints(spark, lexicon, variants)
    assert rows[0].fingerprint == rows[1].fingerprint
    assert all(lexicon_entries(row) == lexicon_entries(rows[0]) != [] for row in rows)


def test_fingerprints_and_similarity_match_reference_subset_comparison(spark, lexicon):
    base_terms = TEXTS[0].split()
    other_terms = TEXTS[1].split()
    texts = [
        " ".join(base_terms[:n] + other_terms[:m])
        for n, m in [(200, 0), (199, 0), (100, 100), (12, 0), (4, 1), (2, 0)]
    ]
    term_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(0)), 1)
    membership = F.array(
        F.lit(True), *(F.xxhash64(term_hash, F.lit(n)) % 3 != 0 for n in range(1, 8))
    )
    term_info = {
        row[0]: row[1:]
        for row in documents(spark, base_terms + other_terms)
        .select("text", term_hash, membership)
        .collect()
    }
    frequencies = Counter(term for text in TEXTS for term in set(text.split()))

    def build_subsets(text):
        subsets = {}
        in_band = {
            term for term in text.split() if 3 <= len(TEXTS) / frequencies[term] <= 60
        }
        for prefix, terms in (("", in_band), ("w", set(text.split()))):
            for n in range(8 if terms else 0):
                subsets[f"{prefix}b{n}"] = {
                    term for term in terms if term_info[term][1][n]
                } or terms
            for term in terms:
                subsets.setdefault(
                    f"{prefix}{int((63 - math.log2(term_info[term][0] + 1)) * 16)}",
                    set(),
                ).add(term)
        return subsets

    rows, (base, *variants) = collect_fingerprints(spark, lexicon, texts), map(
        build_subsets, texts
    )
    assert [
        {entry.split(":")[0] for entry in row.fingerprint.split()} for row in rows[1:]
    ] == list(map(set, variants))
    compared_names = [
        [name for name in base | variant if not re.search("b[1-7]", name)]
        for variant in variants
    ]
    expected = [
        fmean(base.get(name) == variant.get(name) for name in names)
        for variant, names in zip(variants, compared_names)
    ]
    assert similarity_to_first(spark, rows) == pytest.approx(expected)


def test_randomised_lexicons_tolerate_term_deletion_that_changes_base_signature(
    spark, lexicon
):
    before = collect_fingerprints(spark, lexicon, TEXTS)
    after = collect_fingerprints(
        spark, lexicon, [text.rpartition(" ")[0] for text in TEXTS]
    )
    assert sum(a.signatures[0] == b.signatures[0] for a, b in zip(before, after)) < 5
    assert (
        sum(bool(set(a.signatures) & set(b.signatures)) for a, b in zip(before, after))
        > 85
    )
    assert len(
        {signature for row in before for signature in row.signatures}
    ) == 16 * len(TEXTS)


def test_similarity_decreases_as_more_terms_are_replaced(spark, lexicon):
    base_terms = TEXTS[0].split()
    other_terms = TEXTS[1].split()
    rows = collect_fingerprints(
        spark,
        lexicon,
        [
            " ".join(other_terms[:n] + base_terms[n:])
            for n in (0, 20, 100, len(base_terms))
        ],
    )
    scores = spark.range(1).select(
        *(
            fingerprint_similarity(F.lit(rows[0].fingerprint), F.lit(row.fingerprint))
            for row in rows
        )
    )
    identical, few_replaced, half_replaced, unrelated = scores.first()
    assert 1 == identical > few_replaced > half_replaced > 0.05 > unrelated


def test_out_of_lexicon_texts_get_distinct_fingerprints(spark, lexicon):
    fingerprints = [
        row.fingerprint for row in collect_fingerprints(spark, lexicon, EDGE_CASE_TEXTS)
    ]
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )


def similarity_to_first(spark, rows):
    pairs = spark.createDataFrame(
        [(rows[0].fingerprint, row.fingerprint) for row in rows[1:]], ["one", "other"]
    )
    return [
        score
        for (score,) in pairs.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


def test_detects_near_duplicates_that_make_up_a_third_of_the_corpus(spark):
    original = random_text(200, 7)
    duplicates = [
        original,
        *(f"{original} {word}" for word in VOCABULARY[:25] + words(24, 8)),
    ]
    rows = collect_fingerprints(
        spark,
        build_lexicon(documents(spark, duplicates + TEXTS), IMatchConfig()),
        [*duplicates, random_text(200, 9)],
    )
    *duplicate_matches, unrelated_match = (
        bool(set(rows[0].signatures) & set(row.signatures)) for row in rows[1:]
    )
    *duplicate_scores, unrelated_score = similarity_to_first(spark, rows)
    assert (
        rows[0].n_terms == 0
        and sum(duplicate_matches) > 0.85 * len(duplicate_matches)
        and not unrelated_match
    )
    assert min(duplicate_scores) > 0.8 and unrelated_score == 0


def test_similarity_to_heavily_duplicated_text_decreases_gradually(spark):
    base_terms = words(200, 7)
    other_terms = TEXTS[1].split()[3:]
    lexicon = build_lexicon(documents(spark, [" ".join(base_terms)] * 50 + TEXTS))
    edited_docs = documents(
        spark,
        [" ".join(other_terms[:n] + base_terms[n:]) for n in (0, 1, 8, 30, 100, 200)],
    )
    scores = similarity_to_first(
        spark, compute_fingerprints(edited_docs, lexicon).orderBy("doc_id").collect()
    )
    one_word, eight_words, thirty_words, half, unrelated = scores
    assert 1 > one_word > eight_words > thirty_words > half > 0.05 > unrelated


def test_near_duplicates_stay_similar_after_adding_one_lexicon_term(spark, lexicon):
    rows = collect_fingerprints(
        spark, lexicon, [" ".join(TEXTS[0].split()[:n]) for n in range(6, 18)]
    )
    assert (
        rows[0].n_terms < 5
        and rows[-1].n_terms > 10
        and {len(row.signatures) for row in rows} == {16}
    )
    pairs = spark.createDataFrame(
        [(a.fingerprint, b.fingerprint) for a, b in zip(rows, rows[1:])],
        ["one", "other"],
    )
    assert (
        pairs.select(
            F.min(fingerprint_similarity(F.col("one"), F.col("other")))
        ).first()[0]
        > 0.25
    )


def test_unrelated_single_words_share_no_signature(spark, lexicon):
    rows = collect_fingerprints(spark, lexicon, words(30, 8))
    assert len({signature for row in rows for signature in row.signatures}) == 8 * len(
        rows
    )


def test_fingerprints_are_identical_without_lexicon_broadcast(
    spark, lexicon, monkeypatch
):
    expected = collect_fingerprints(spark, lexicon, TEXTS)
    monkeypatch.setattr(imatch, "BROADCAST_TERMS", 0)
    assert collect_fingerprints(spark, lexicon.hint("merge"), TEXTS) == expected


def test_duplicate_rows_null_ids_conflicting_columns_and_empty_tables(spark, lexicon):
    docs = spark.createDataFrame(
        [(1, TEXTS[0]), (1, TEXTS[0]), (None, TEXTS[0])], DOCS_SCHEMA
    )
    rows = compute_fingerprints(
        docs.withColumns({"term": F.lit(1), "terms": F.lit(2)}), lexicon, SETTINGS
    ).collect()
    assert {row.doc_id for row in rows} == {1, None} and len(
        {row.fingerprint for row in rows}
    ) == 1
    empty_docs = documents(spark, [])
    assert compute_fingerprints(empty_docs, lexicon).count() == 0
    assert [
        row.n_terms
        for row in compute_fingerprints(docs, build_lexicon(empty_docs)).collect()
    ] == [0, 0]
