"""Tests for min-max hashing, connected components and near-duplicate grouping against an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewarden.functions.hashing import mix64
from sitewarden.llm.components import connected_components
from sitewarden.llm.minmax import MinMaxHash
from sitewarden.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, random_text, words


def shingles(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_duplicate_groups(texts):
    shingle_sets = list(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 185 * len(x & y) >= 85 * (len(x) + len(y))
    ]
    roots = find_component_roots(range(len(texts)), edges)
    return [
        (n, len(doc_shingles), roots[n], roots[n] == n)
        for n, doc_shingles in shingle_sets
    ]


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for position in rng.sample(range(len(tokens)), n_edits):
        edited[position] = rng.choice(["left", "right", f"new{rng.random()}"])
    return edited


@pytest.fixture(scope="module")
def texts():
    """Return clusters of edited copies with and without their original, sliding windows, a shared passage and borderline pairs."""
    rng = random.Random(5)
    token_lists = [
        words(150, 1),
        *(apply_random_edits(words(150, 1), rng.randint(0, 5), rng) for _ in range(70)),
    ]
    token_lists += [apply_random_edits(words(150, 2), 2, rng) for _ in range(70)]
    token_lists += [words(400, 3)[start : start + 100] for start in range(0, 300, 7)]
    token_lists += [
        words(90, 4) + words(rng.randint(5, 40), 100 + n) for n in range(60)
    ]
    token_lists += [
        words(104, 5),
        words(104, 5)[:89],
        words(104, 6),
        words(104, 6)[:88],
    ]
    token_lists += [
        words(40_000, 7),
        apply_random_edits(words(40_000, 7), 300, rng),
        words(40_000, 7)[:20_000],
    ]
    corpus = [
        *map(" ".join, token_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c ",
        "É b c",
        "é b c",
        "a " * 9,
        "a " * 5,
    ]
    rng.shuffle(corpus)
    return corpus


def test_min_max_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    unions = mix64(rng.integers(2**62, size=(3000, 4)))
    hasher = MinMaxHash(bands=4, permutations_per_band=2)
    estimates = (
        hasher.signatures(list(unions[:, :3])) == hasher.signatures(list(unions[:, 1:]))
    ).mean(axis=(1, 2))
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / 16


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(-40, 0)] + [(500, n) for n in range(400, 600)]
    edges += [(rng.randrange(10, 200), rng.randrange(10, 200)) for _ in range(120)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert sorted(actual.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(
    "settings", [NearDedupConfig(), NearDedupConfig(block_shingles=1500, block_docs=6)]
)
def test_groups_match_brute_force_regardless_of_block_size(spark, texts, settings):
    actual = find_near_duplicate_groups(documents(spark, texts), settings)
    assert sorted(actual.collect()) == brute_force_duplicate_groups(texts)


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = random_text(50, 0)
    rows = [
        (3, text),
        (3, text),
        (4, text),
        (4, text),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"kept": F.lit("x"), "hub": F.lit(1), "root": F.lit(2)}
    )
    groups = (
        find_near_duplicate_groups(docs)
        .orderBy("doc_id")
        .select("component_id", "kept")
    )
    assert groups.collect() == [
        (None, True),
        (3, True),
        (3, True),
        (3, False),
        (3, False),
        (5, True),
        (6, True),
    ]
    deduplicated = drop_near_duplicates(docs).orderBy("doc_id")
    assert deduplicated.columns == docs.columns and [
        row.doc_id for row in deduplicated.collect()
    ] == [None, 3, 5, 6]


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
