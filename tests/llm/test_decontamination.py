"""Tests for benchmark decontamination: verbatim leaks, re-parameterised leaks and near misses. All questions are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from sitewarden.llm import decontamination, queries
from sitewarden.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    find_leaked_passages,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, random_text, words

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} walks {} {} every morning and {} walks {} {} more than {} does. How far does {} walk before {} rests?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", 12, "miles", "Ben", "three", "miles", "Anna", "Ben", "he"
)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (2, random_text(60, 2)),
    (3, "Name the longest river flowing north"),
    (4, "Yes it is"),
    (5, None),
    (6, random_text(60, 2)),
    (7, "小明每天早上走十二公里去学校然后再回家"),
]
CASES = {
    "verbatim": (ORIGINAL_QUESTION, 1),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", "!! "), 1),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Zoë", "7.5", "km", "Ravi", "1,200", "km", "Zoë", "Ravi", "she"
        ),
        1,
    ),
    "values that disagree": (
        QUESTION_TEMPLATE.format(
            "Zoë", 7, "km", "Ravi", 9, "grams", "Ingo", "Malik", "she"
        ),
        None,
    ),
    "two people as one": (
        QUESTION_TEMPLATE.format(
            "Zoë", 7, "km", "Zoë", 9, "hours", "Zoë", "Zoë", "she"
        ),
        None,
    ),
    "one word changed": (
        " ".join(words(60, 2)[:30] + ["two", "others"] + words(60, 2)[31:]),
        2,
    ),
    "thirteen words": (" ".join(words(60, 2)[20:33]), 2),
    "nine words": (" ".join(words(60, 2)[20:29]), None),
    "short item": ("name the longest river flowing north?", 3),
    "item too short to tell": ("Yes it is", None),
    "no spaces": ("据说小明每天早上走十二公里去学校然后再回家了", 7),
    "only numbers and names": ("Anna 12 miles Ben three miles Anna Ben " * 3, None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK + BENCHMARK[:1], ITEMS_SCHEMA)


@pytest.fixture(scope="module")
def verdicts(spark, benchmark):
    texts = [
        f"{random_text(30, 50 + n)} {text} {random_text(30, 90 + n)}"
        for n, (text, _) in enumerate(CASES.values())
    ]
    return dict(
        zip(
            CASES,
            flag_contaminated(documents(spark, texts), benchmark)
            .orderBy("doc_id")
            .collect(),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_contamination_flag_and_matched_item(verdicts, case):
    assert (verdicts[case].contaminated, verdicts[case].item_id) == (
        CASES[case][1] is not None,
        CASES[case][1],
    )


def test_changed_slots_are_counted(verdicts):
    assert (verdicts["verbatim"].coverage, verdicts["verbatim"].changed_slots) == (1, 0)
    assert (
        verdicts["other values"].coverage,
        verdicts["other values"].changed_slots,
    ) == (1, 8)


def test_keeps_clean_edge_case_rows_and_drops_leak_at_end_of_long_text(
    spark, benchmark
):
    halves = [" ".join(words(60, 2)[:7]), " ".join(words(60, 2)[7:14])]
    clean = [
        *enumerate([*EDGE_CASE_TEXTS, *halves]),
        (50, "twice"),
        (50, "twice"),
        (61, "another text"),
    ]
    clean.insert(0, (None, "without an id"))
    leaks = [
        (60, f"{random_text(300_000, 0)} {ORIGINAL_QUESTION}"),
        (None, ORIGINAL_QUESTION),
        (61, ORIGINAL_QUESTION),
        (61, ORIGINAL_QUESTION),
    ]
    docs = (
        spark.createDataFrame(clean + leaks, DOCS_SCHEMA)
        .coalesce(1)
        .withColumns({"key": F.lit(1), "item_id": F.lit(2)})
    )
    assert drop_contaminated(docs, benchmark).orderBy("doc_id").collect() == [
        (*row, 1, 2) for row in clean
    ]


def test_template_shared_by_many_items_and_documents_is_aligned_once(
    spark, monkeypatch
):
    hit_counts = []
    original_passages = decontamination._passages
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda *args: hit_counts.append(args[0].count()) or original_passages(*args),
    )
    items = spark.createDataFrame(
        [(n, ORIGINAL_QUESTION.replace("12", str(n))) for n in range(40)], ITEMS_SCHEMA
    )
    texts = [f"{random_text(n % 50, n)} {ORIGINAL_QUESTION}" for n in range(600)]
    flagged = (
        flag_contaminated(documents(spark, texts), items)
        .groupBy("n_items", "item_id")
        .count()
    )
    assert flagged.collect() == [(40, 0, 600)]
    positions = (
        find_leaked_passages(documents(spark, texts[:3]), items)
        .select("doc_id", "first_token")
        .distinct()
    )
    assert sorted(positions.collect()) == [(0, 0), (1, 1), (2, 2)]
    assert hit_counts[0] == hit_counts[1]


def test_re_parameterised_leaks_match_reference_and_hit_count_is_independent_of_item_count(
    spark, monkeypatch
):
    hit_counts = []
    original_passages = decontamination._passages
    rng = random.Random(0)
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda *args: hit_counts.append(args[0].count()) or original_passages(*args),
    )
    names = ["Zoë", "Ravi"]
    numbers = [7, 9]
    units = ["km", "miles"]
    variants = [
        list(
            map(
                rng.choice, [names, numbers, units, names, numbers, units, names, names]
            )
        )
        for _ in range(150)
    ]

    def count_conflicts(item_slots, doc_slots):
        name_pairs = {(item_slots[n], doc_slots[n]) for n in (0, 3, 6, 7)}
        return (
            len(set(zip(item_slots, doc_slots)))
            - len(set(item_slots))
            + len(name_pairs)
            - len({value for _, value in name_pairs})
        )

    for n_items in (4, 60):
        items = [
            ["Anna", 100 + n, "feet", "Ben", 3, "feet", ["Anna", "Cleo"][n % 2], "Ben"]
            for n in range(n_items)
        ]
        benchmark = spark.createDataFrame(
            [
                (n, QUESTION_TEMPLATE.format(*item, "he"))
                for n, item in enumerate(items)
            ],
            ITEMS_SCHEMA,
        )
        docs = documents(
            spark,
            [
                QUESTION_TEMPLATE.format(*variant, "he")
                for variant in [*variants, items[3]]
            ],
        )
        *actual, verbatim_row = (
            flag_contaminated(docs, benchmark).orderBy("doc_id").collect()
        )
        leaks = [
            [
                n
                for n, item in enumerate(items)
                if 1 - count_conflicts(item, variant) / 8 >= 0.85
            ]
            for variant in variants
        ]
        assert [(row.n_items, row.item_id) for row in actual] == [
            (len(item_ids), min(item_ids, default=None)) for item_ids in leaks
        ]
        assert len(set(map(len, leaks))) == 3 and verbatim_row.quoted_item_id == 3
    assert hit_counts[0] == hit_counts[1]


def test_empty_tables(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [ORIGINAL_QUESTION]),
            spark.createDataFrame([], ITEMS_SCHEMA),
        ).count()
        == 1
    )


def test_query_matches_substring_search_on_sample(spark, sample):
    items, docs = sample.benchmark, sample.documents
    expected = {
        doc.doc_id
        for doc in docs
        if any(item.text.casefold() in doc.text.casefold() for item in items)
    }
    flagged = queries.contaminated_documents(spark, sample.folder).where("contaminated")
    assert {row.doc_id for row in flagged.collect()} == expected != set()
