"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Each text is tokenised into two views. The *literal* view folds case and drops punctuation. The *template* view also
replaces numbers, names, units and pronouns with typed placeholders, whose original values are its *slots*. Token
windows (n-grams) from both views are hash-joined with the benchmark's, and neighbouring hits are merged into passages.
A re-parameterised question fills its slots consistently: a repeated value has the same replacement throughout, and
distinct names stay distinct. Text that only shares the template does not.

Items with the same template and the same pattern of repeated slots form a *family*: a re-parameterisation of one is a
re-parameterisation of all. A document's *excerpt* is the set of windows it shares with the benchmark. Each distinct
excerpt is aligned once per family, so duplicate passages and items that share a template do not multiply the work.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.hashing import mix64
from sitewarden.llm.arrays import RaggedArray, iter_bounded_batches, rolling_hashes
from sitewarden.llm.sieve import HashPrefilter
from sitewarden.llm.tables import select_id_and_text, materialize_to_parquet
from sitewarden.llm.words import WordCache, hash_words, to_python_strings
from sitewarden.operators.skew import join_aggregate

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)
SLOT_KINDS = (NUMBER, NAME, UNIT)

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half twice""".split()
UNIT_SYMBOLS = "$ € £ ¥ ₹ mm cm km ft mi mg kg lb lbs oz ml mph kph kwh feet inches percent celsius fahrenheit".split()
UNIT_NOUNS = """dollar euro pound cent rupee yen millimeter centimeter centimetre meter metre kilometer kilometre inch
    foot yard mile acre hectare gram kilogram ounce ton tonne milliliter liter litre gallon cup second minute hour day
    week month year degree watt volt joule""".split()
PRONOUNS = "he she him her his hers himself herself".split()
# Words that are capitalised at the start of a sentence and should not be treated as names.
SENTENCE_STARTERS = """a an the this that these those there it its i we you they if when while after before then so and
    but or in on at of for from to by with as each every all some how what which who whose where why is are was were do
    does did can could will would find compute calculate solve suppose given let""".split()
TOKEN_KIND_BY_WORD = {
    **dict.fromkeys(SENTENCE_STARTERS, WORD),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **dict.fromkeys(
        [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)], UNIT
    ),
    **dict.fromkeys(PRONOUNS, PRONOUN),
}

# A token is a word, a number, one character of a script written without spaces, or a currency symbol next to a number.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
TOKEN_PATTERN = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}]--[{UNSPACED_SCRIPTS}]]+"
    r"|\d+(?:[.,/:]\d+)*|\p{L}|\p{Sc}(?=\d)|(?<=\d)\p{Sc}"
)

WINDOWS_SCHEMA = """id bigint, n_tokens bigint, is_template boolean, key bigint, position bigint,
    family bigint, kinds array<bigint>, `values` array<bigint>"""
_METRIC_COLUMNS = ("coverage", "changed_slots", "quoted_item_id")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for classifying a passage as a benchmark leak.

    The passage's windows must cover at least ``min_tokens`` of an item's tokens or a ``min_coverage`` fraction of
    them, and at least a ``min_consistency`` fraction of its slots must be conflict-free. An item shorter than a window
    is matched in full. A window needs ``min_fixed`` non-placeholder tokens to be specific enough to the item.
    """

    window: int = 8
    min_fixed: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.85


def find_leaked_passages(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best passage for each document (doc_id, text) and each family of items (item_id, text) it leaks.

    Returns doc_id, the family's smallest ``item_id`` and its ``n_items``, the item ``coverage``, the slot
    ``consistency``, and the passage's ``first_token`` and ``end_token`` in the document. A verbatim match sets
    ``quoted_item_id``; otherwise, ``changed_slots`` counts the values that differ from those of the family's first
    item. Ties go to the earliest passage. Edge cases are handled as in ``flag_contaminated``.
    """
    doc_excerpts, leaks = _match_excerpts(docs, benchmark, matching)
    position_cols = [
        (F.col("origin") + F.col(name)).alias(name)
        for name in ("first_token", "end_token")
    ]
    doc_leaks = join_aggregate(doc_excerpts, leaks, ["excerpt"]).join(
        docs.select("doc_id", _row_key().alias("id")), "id"
    )
    return doc_leaks.select(
        "doc_id", "item_id", "n_items", "consistency", *_METRIC_COLUMNS, *position_cols
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, ``contaminated``, ``n_items`` and the best leaked passage's metrics for each row of ``docs``.

    See ``find_leaked_passages`` for the metrics. Null and empty texts are clean, and very long texts are scanned in
    full. Items that are null or have fewer than ``min_fixed`` tokens match nothing, as does an empty benchmark. Ties
    on coverage are broken by preferring verbatim matches, then the smallest item id. Each row is evaluated on its own
    text, even if its doc_id is null or duplicated. Other columns are ignored.
    """
    doc_excerpts, leaks = _match_excerpts(docs, benchmark, matching)
    sortable_metrics = F.struct(
        -F.col("coverage"), "is_template", "item_id", *_METRIC_COLUMNS
    )
    excerpt_summary = leaks.groupBy("excerpt").agg(
        F.sum("n_items").alias("n_items"), F.min(sortable_metrics).alias("best")
    )
    doc_leaks = join_aggregate(doc_excerpts, excerpt_summary, ["excerpt"])
    return (
        docs.select("doc_id", _row_key().alias("id"))
        .join(doc_leaks, "id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            *[f"best.{name}" for name in _METRIC_COLUMNS],
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, preserving all columns."""
    doc_excerpts, leaks = _match_excerpts(docs, benchmark, matching)
    contaminated_ids = materialize_to_parquet(
        join_aggregate(
            doc_excerpts, leaks.select("excerpt").distinct(), ["excerpt"]
        ).select("id"),
        "leaked",
    )
    return docs.join(
        contaminated_ids, _row_key() == contaminated_ids["id"], "left_anti"
    )


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def _match_excerpts(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's (``id``) ``excerpt`` and start token (``origin``), and each excerpt's best passage per family."""
    index = _build_family_index(benchmark, matching)
    windows = materialize_to_parquet(
        _find_shared_windows(docs, index), "shared-windows"
    )
    hits = windows.drop("id", "origin").distinct().join(index, ["is_template", "key"])
    passages = _passages(hits, matching).where(
        (
            (F.col("n_covered") >= matching.min_tokens)
            | (F.col("coverage") >= matching.min_coverage)
        )
        & (F.col("consistency") >= matching.min_consistency)
    )
    rank_window = Window.partitionBy("excerpt", "family").orderBy(
        F.desc("coverage"), "changed_slots", "is_template", "first_token"
    )
    best_passages = passages.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") == 1
    )
    return windows.select("id", "excerpt", "origin").distinct(), best_passages


def _build_family_index(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Index each family's distinct windows, with the number of items containing each and the first item's values."""
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("id"), F.col("text").cast("string")
    ).distinct()
    windows = materialize_to_parquet(
        items.mapInArrow(partial(_iter_item_windows, matching), WINDOWS_SCHEMA),
        "benchmark-windows",
    )
    families = windows.groupBy("family").agg(
        F.min("id").alias("item_id"), F.count_distinct(F.struct("id")).alias("n_items")
    )
    distinct_windows = windows.groupBy(
        "family", "n_tokens", "is_template", "key", "position", "kinds"
    ).agg(
        F.min(F.struct("id", "values"))["values"].alias("values"),
        F.struct(F.count("*").alias("n_items"), F.min("id").alias("first_id")).alias(
            "holders"
        ),
    )
    return materialize_to_parquet(
        join_aggregate(distinct_windows, families, ["family"]), "family-windows"
    )


def _find_shared_windows(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return the document windows found in ``index``, with ``at`` as the offset from the document's first match."""
    widths = [width for (width,) in index.select(F.size("kinds")).distinct().collect()]
    scan = partial(
        _iter_document_windows, widths, HashPrefilter.of(index, F.col("key"))
    )
    candidates = (
        select_id_and_text(docs)
        .select(_row_key().alias("id"), "text")
        .mapInArrow(scan, WINDOWS_SCHEMA)
    )
    origin = F.min("position").over(Window.partitionBy("id"))
    matched_windows = candidates.join(
        index, ["is_template", "key"], "left_semi"
    ).select(
        "id",
        "is_template",
        "key",
        origin.alias("origin"),
        (F.col("position") - origin).alias("at"),
        "values",
    )
    excerpt_hash = F.sum(
        F.xxhash64("is_template", "key", "at", "values").cast("decimal(19,0)")
    )
    with_excerpt = matched_windows.withColumn(
        "excerpt", excerpt_hash.over(Window.partitionBy("id"))
    )
    return with_excerpt.withColumnRenamed("values", "found")


def _canonicalise_words(words: pa.Array) -> RaggedArray:
    """Tokenise each word into pairs of (case-folded token hash, token kind)."""
    tokens_by_word = [
        (
            (word,)
            if word.isascii() and word.isalpha()
            else TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word))
        )
        for word in to_python_strings(words)
    ]
    tokens = list(chain.from_iterable(tokens_by_word))
    casefolded = list(map(str.casefold, tokens))
    default_kinds = (
        NUMBER if token[0].isdigit() else NAME if token.istitle() else WORD
        for token in tokens
    )
    kinds = np.fromiter(
        map(TOKEN_KIND_BY_WORD.get, casefolded, default_kinds), np.uint64, len(tokens)
    )
    return RaggedArray.of_sizes(
        np.column_stack([hash_words(casefolded), kinds]), list(map(len, tokens_by_word))
    )


def _iter_token_views(tokens: RaggedArray) -> Iterator[tuple[bool, np.ndarray]]:
    values, kinds = tokens.values.T
    placeholders = mix64(np.arange(PRONOUN + 1))
    yield False, np.ascontiguousarray(values)
    yield True, np.where(kinds == WORD, values, placeholders.take(kinds.view(np.int64)))


def _compute_family_hashes(tokens: RaggedArray) -> np.ndarray:
    """Hash each item's template together with its pattern of repeated slot values."""
    templates = RaggedArray(dict(_iter_token_views(tokens))[True], tokens.offsets)
    hashes = []
    for template, item_tokens in zip(templates, tokens, strict=True):
        slots = item_tokens[np.isin(item_tokens[:, 1], SLOT_KINDS), 0]
        _, first_indices, inverse = np.unique(
            slots, return_index=True, return_inverse=True
        )
        hashes.append(
            xxhash.xxh3_64_intdigest(
                template.tobytes() + first_indices[inverse].tobytes()
            )
        )
    return np.array(hashes, np.uint64).view(np.int64)


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: RaggedArray,
    is_template: bool,
    keys: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build a record batch of the windows at ``starts`` that lie within a single row of ``batch`` (id, family)."""
    row_indices = np.searchsorted(tokens.offsets, starts, side="right") - 1
    is_within_row = starts + width <= tokens.offsets[row_indices + 1]
    starts = starts[is_within_row]
    row_indices = row_indices[is_within_row]
    values, kinds = (
        tokens.values[(starts[:, None] + np.arange(width)).ravel()].view(np.int64).T
    )
    list_offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    return pa.record_batch(
        {
            "id": batch["id"].take(row_indices),
            "n_tokens": tokens.sizes[row_indices],
            "is_template": np.full(len(starts), is_template),
            "key": keys[starts].view(np.int64),
            "position": starts - tokens.offsets[row_indices],
            "family": batch["family"].take(row_indices),
            "kinds": pa.ListArray.from_arrays(list_offsets, kinds * is_template),
            "values": pa.ListArray.from_arrays(list_offsets, values.copy()),
        }
    )


def _iter_item_windows(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    canonicalise = WordCache(_canonicalise_words)
    for batch in iter_bounded_batches(batches, "text"):
        tokens = canonicalise(batch["text"])
        batch = batch.append_column("family", _compute_family_hashes(tokens))
        width_by_token = np.minimum(tokens.sizes, matching.window)[tokens.owners]
        for is_template, hashes in _iter_token_views(tokens):
            fixed_cumsum = np.append(0, np.cumsum(hashes == tokens.values[:, 0]))
            for width in np.unique(width_by_token).tolist():
                keys = rolling_hashes(hashes, width)
                has_min_fixed = (
                    fixed_cumsum[width:] - fixed_cumsum[:-width] >= matching.min_fixed
                )
                starts = np.flatnonzero(
                    has_min_fixed & (width_by_token[: len(keys)] == width)
                )
                yield _build_window_batch(
                    batch, tokens, is_template, keys, starts, width
                )


def _iter_document_windows(
    widths: list[int], sieve: HashPrefilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    canonicalise = WordCache(_canonicalise_words)
    for batch in iter_bounded_batches(batches, "text"):
        tokens = canonicalise(batch["text"])
        batch = batch.append_column("family", pa.nulls(len(batch), pa.int64()))
        for is_template, hashes in _iter_token_views(tokens):
            for width in widths:
                keys = rolling_hashes(hashes, width)
                yield _build_window_batch(
                    batch,
                    tokens,
                    is_template,
                    keys,
                    np.flatnonzero(sieve.passes(keys)),
                    width,
                )


def _passages(hits: DataFrame, matching: MatchConfig) -> DataFrame:
    """Merge hits with similar alignment offsets into passages, and compute their coverage and slot consistency."""
    keys = ["excerpt", "family", "is_template"]
    offset = F.col("at") - F.col("position")
    offset_window = Window.partitionBy(*keys).orderBy(offset)
    is_new_passage = offset - F.lag(offset).over(offset_window) >= matching.min_fixed
    aligned_tokens = F.transform(
        "kinds",
        lambda kind, i: F.struct(
            (F.col("position") + i).alias("position"),
            kind.alias("kind"),
            F.col("values")[i].alias("was"),
            F.col("found")[i].alias("now"),
        ),
    )
    with_passage_id = hits.withColumn("is_break", is_new_passage).withColumn(
        "passage", F.count_if("is_break").over(offset_window)
    )
    passages = with_passage_id.groupBy(
        *keys, "passage", "item_id", "n_items", "n_tokens"
    ).agg(
        F.flatten(F.collect_list(aligned_tokens)).alias("tokens"),
        # Identify the quoted item by the window shared by the fewest items, which is the most selective.
        F.min(F.when(~F.col("is_template"), F.col("holders")))["first_id"].alias(
            "quoted_item_id"
        ),
        F.min("at").alias("first_token"),
        F.max(F.col("at") + F.size("kinds")).alias("end_token"),
    )

    slots = F.filter("tokens", lambda token: token["kind"].isin(*SLOT_KINDS))
    names = F.filter("tokens", lambda token: token["kind"] == NAME)
    n_value_conflicts = _count_distinct(slots, "was", "now") - _count_distinct(
        slots, "was"
    )
    n_name_collisions = _count_distinct(names, "was", "now") - _count_distinct(
        names, "now"
    )
    n_covered = _count_distinct(F.col("tokens"), "position")
    return passages.withColumns(
        {
            "n_covered": n_covered,
            "coverage": n_covered / F.col("n_tokens"),
            "consistency": 1
            - (n_value_conflicts + n_name_collisions)
            / F.greatest(_count_distinct(slots, "position"), F.lit(1)),
            "changed_slots": _count_distinct(
                F.filter(slots, lambda slot: slot["was"] != slot["now"]), "position"
            ),
        }
    )


def _count_distinct(tokens: Column, *fields: str) -> Column:
    return F.size(
        F.array_distinct(
            F.transform(
                tokens, lambda token: F.xxhash64(*(token[name] for name in fields))
            )
        )
    )
