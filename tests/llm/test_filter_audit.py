"""Tests for the filter audit against a brute-force reference that applies every filter order to every document."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from sitewarden.llm import queries
from sitewarden.llm.filter_audit import (
    apply_basic_filters,
    audit_basic_filters,
    audit_filters,
    find_cheapest_orders,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, run_duckdb_query, words
from tests.support import assert_rows_equal, collect_records

DOCS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def failed_filters(doc_id, text, docs):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and other_id is not None
    ]
    failures = {
        "A": len(tokens) < 50,
        "B": 100 * len(set(tokens)) < 65 * len(tokens),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": doc_id is not None and doc_id > min(same_text_ids),
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def reference_audit(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated = [
        (doc_id, source or "", failed_filters(doc_id, text, docs))
        for doc_id, text, source in docs
    ]
    rows, shapley = [], Counter()
    for part in {part for _, part, _ in evaluated}:
        part_docs = [
            (doc_id, failures)
            for doc_id, source, failures in evaluated
            if source == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = part_docs, []
            for step, filter_id in enumerate(order, 1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": sum(
                        filter_id in failures for _, failures in already_removed
                    ),
                    "unique_fails": sum(
                        failures == {filter_id} for _, failures in part_docs
                    ),
                    "good_lost": sum(doc_id in good_ids for doc_id, _ in removed),
                    "toxic_lost": sum(doc_id in toxic_ids for doc_id, _ in removed),
                }
                rows.append(
                    {"part": part, "filter_order": order, "step": step, **counts}
                )
                already_removed += removed
                shapley[part, filter_id] += len(removed)
    return [
        {**row, "shapley": shapley[row["part"], row["filter_order"][row["step"] - 1]]}
        for row in rows
    ]


def test_audit_matches_reference_on_edge_cases_and_threshold_boundaries(spark):
    boundary_texts = [
        random_text(49, 1),
        random_text(50, 2),
        " ".join(words(65, 3) + words(35, 3)),
        " ".join(words(64, 4) + words(36, 4)),
        "A" + "é" * 19,
        "A" + "é" * 18,
        random_text(200_000, 5) + " #",
        *(random_text(60, 6).upper() + symbol for symbol in "#$%&*|@"),
        "SAME | " * 60,
    ]
    texts = (EDGE_CASE_TEXTS + boundary_texts) * 2
    docs = [
        (100 - n, text, [None, "", "a", "b", "a"][n % 5])
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[-1],
        docs[-1],
        (docs[-1][0], boundary_texts[1], "b"),
        (None, boundary_texts[0], "c"),
        (None, random_text(70, 9), "c"),
    ]
    labels = [
        (n, [1, 0, None][n % 3], [0, 1, None, 1][n % 4]) for n in range(50, 95)
    ] + [(60, 0, 1), (None, 1, 1)]
    conflicting_columns = {
        name: F.lit("x")
        for name in ("words", "digest", "part", "mask", "toxic", "good", "is_copy")
    }
    audit = audit_basic_filters(
        spark.createDataFrame(docs, DOCS_SCHEMA).withColumns(conflicting_columns),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert_rows_equal(collect_records(audit), reference_audit(docs, labels))


def test_query_matches_reference_sql(spark, sample):
    expected = run_duckdb_query(
        queries.FILTER_INTERACTIONS_SQL, sample.folder, "documents", "labels"
    )
    assert_rows_equal(
        collect_records(queries.filter_interactions(spark, sample.folder)), expected
    )


def test_custom_filters_orders_and_weights(spark):
    id_col = F.col("id")
    failures = {
        "2": id_col % 2 == 0,
        "3": id_col % 3 == 0,
        "?": F.lit(None).cast("boolean"),
    }
    audit = audit_filters(
        spark.range(12), failures, F.lit(None), {"total": id_col}, orders=["23?", "?32"]
    )
    actual = (
        audit.orderBy("filter_order", "step")
        .select("kept", "removed", "redundant", "total", "shapley")
        .collect()
    )
    assert actual == [
        *[(6, 6, 0, 30, 10), (4, 2, 2, 12, 6), (4, 0, 0, 0, 0)],
        *[(12, 0, 0, 0, 0), (8, 4, 0, 18, 6), (4, 4, 2, 24, 10)],
    ]


def test_cheapest_order_matches_row_by_row_evaluation(spark):
    divisors = {"a": 2, "b": 3, "c": 5, "d": 7}
    costs = {"a": 4, "b": 1.5, "c": 1.5}
    failures = {
        filter_id: F.col("id") % divisor == 0 for filter_id, divisor in divisors.items()
    }
    audit = audit_filters(spark.range(200), failures, F.col("id") % 2)

    def row_cost(row_id, order):
        return bool(order) and costs.get(order[0], 0) + bool(
            row_id % divisors[order[0]]
        ) * row_cost(row_id, order[1:])

    expected = []
    for part in (0, 1):
        totals = [
            (sum(row_cost(n, order) for n in range(part, 200, 2)), "".join(order))
            for order in permutations("abcd")
        ]
        expected.append((str(part), *min(totals)[::-1], max(totals)[0]))
    assert sorted(find_cheapest_orders(audit, costs).collect()) == expected
    assert find_cheapest_orders(audit.limit(0), {}).count() == 0


@pytest.mark.parametrize(
    ("letters", "orders"),
    [("", None), ("abcdefgh", None), ("ab", ["aa"]), (["ab"], None)],
)
def test_rejects_invalid_filters_and_orders(spark, letters, orders):
    with pytest.raises(ValueError, match="filter"):
        audit_filters(
            spark.range(1),
            dict.fromkeys(letters, F.lit(True)),
            F.lit(""),
            orders=orders,
        )


def test_empty_tables(spark):
    empty_docs = spark.createDataFrame([], DOCS_SCHEMA)
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    assert (
        apply_basic_filters(empty_docs).count()
        == audit_basic_filters(empty_docs, empty_labels).count()
        == 0
    )
    unlabelled = audit_basic_filters(
        spark.createDataFrame([(1, "a", "s")], DOCS_SCHEMA), empty_labels
    )
    assert unlabelled.agg(
        F.count("*"), F.sum("removed"), F.sum("good_lost")
    ).first() == (600, 120, 0)
