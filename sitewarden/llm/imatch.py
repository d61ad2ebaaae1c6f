"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004), in pure Spark SQL.

The *lexicon* contains the terms in a mid-range IDF band, i.e. neither common nor rare in the corpus. A document's
sorted, distinct lexicon terms are hashed once for each of many random subsets of the lexicon:

- *Broad* subsets are the full lexicon plus variants that each drop a random third of it. A small edit leaves some of
  these hashes unchanged, so they serve as blocking keys for near-duplicate lookup.
- *Narrow* subsets partition the lexicon into progressively smaller buckets. For any text length, some contain only one
  or two of its terms, so the fraction of matching hashes falls gradually as more of the text changes.

The lexicon gives little signal for very short texts, or for texts duplicated so often that all their terms are common.
Every text is therefore hashed a second time in the same way over the widest band, which includes all terms. These are
its *wide* hashes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.columns import named
from sitewarden.llm.tables import let, materialize_to_parquet

TERM_DELIMITER_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Prefix for subset names in the wide (all-terms) band. It appears nowhere else in a fingerprint.
WIDE_BAND_PREFIX = "w"

# Broadcast lexicons with up to this many 8-byte terms. Larger ones use a shuffle join.
BROADCAST_TERMS = 2_000_000


@dataclass(frozen=True)
class IMatchConfig:
    """Settings for the IDF band and the random subsets, where IDF is ln(documents / documents with the term)."""

    min_idf: float = math.log(10)
    max_idf: float = math.log(20_000)
    broad_lexicons: int = 8
    narrow_lexicons_per_halving: int = 16
    seed: int = 0


def build_lexicon(
    docs: DataFrame, settings: IMatchConfig = IMatchConfig()
) -> DataFrame:
    """Return the hashes (``term``) of the terms whose inverse document frequency is within the configured band.

    All rows of ``docs`` count, including duplicate and empty ones. Each lexicon term must occur in a fixed minimum
    fraction of the rows, so the lexicon does not grow with the corpus.
    """
    terms_df = docs.select(
        F.explode_outer(_extract_terms(F.col("text"))).alias("term")
    ).dropna()
    doc_freq_df = terms_df.groupBy(
        _hash_term(F.col("term"), settings).alias("term")
    ).count()
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    return materialize_to_parquet(
        doc_freq_df.where(idf.between(settings.min_idf, settings.max_idf)).select(
            "term"
        ),
        "lexicon",
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    settings: IMatchConfig = IMatchConfig(),
    keys: Sequence[str] = ("doc_id",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each document's ``keys``, passthrough columns (``carry``), lexicon term count (``n_terms``) and hashes.

    ``signatures`` holds the broad hashes, lexicon band first. ``fingerprint`` lists ``subset:hash`` for every subset
    that contains a term of the text. Case, punctuation, word order and repetition are ignored, and terms outside the
    lexicon affect only wide hashes. Null and empty texts share one fingerprint, and long texts are not truncated.
    Rows are deduplicated by keys and terms, including rows with null keys. Other columns are ignored, and an empty
    input or lexicon is allowed.
    """
    lookup_df = lexicon.select("term", F.lit(True).alias("is_known"))
    if lookup_df.count() <= BROADCAST_TERMS:
        lookup_df = F.broadcast(lookup_df)
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    term_hashes = F.sort_array(
        F.transform(
            _extract_terms(F.col("text")), lambda term: _hash_term(term, settings)
        )
    )
    terms_df = docs.select(
        *map(named, keys), F.struct(*map(named, carry)), term_hashes
    ).toDF(*key_aliases, "carried", "terms")
    in_band_df = _with_terms_in_band(terms_df, lookup_df, key_aliases)
    in_band_terms = F.col("in_band")
    all_terms = F.col("terms")
    broad_hashes = F.when(
        F.size(in_band_terms) > 0, _hash_broad_subsets(in_band_terms, settings, 0)
    ).otherwise(F.array())
    hashed_df = in_band_df.withColumns(
        {
            "broad": broad_hashes,
            "wide_broad": _hash_broad_subsets(all_terms, settings, 1),
        }
    )
    entries = [
        _build_band_entries("", in_band_terms, F.col("broad"), settings),
        _build_band_entries(WIDE_BAND_PREFIX, all_terms, F.col("wide_broad"), settings),
    ]
    return hashed_df.select(
        *(F.col(key_alias).alias(key) for key_alias, key in zip(key_aliases, keys)),
        *(F.col("carried")[name].alias(name) for name in carry),
        F.size(in_band_terms).alias("n_terms"),
        F.concat("broad", "wide_broad").alias("signatures"),
        F.concat_ws(" ", *entries).alias("fingerprint"),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction (0 to 1) of the subsets listed in either fingerprint that have the same hash in both.

    Only each band's first broad subset counts, because broad subsets overlap and one new term would change most of them.
    """
    extra_broad_pattern = rf" {WIDE_BAND_PREFIX}?b[1-9]\S+"
    entries = [
        F.split(F.regexp_replace(fingerprint, extra_broad_pattern, ""), " ")
        for fingerprint in (first, second)
    ]
    subsets = [
        F.transform(entry_array, lambda entry: F.substring_index(entry, ":", 1))
        for entry_array in entries
    ]
    return F.size(F.array_intersect(*entries)) / F.size(F.array_union(*subsets))


def _with_terms_in_band(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Join ``terms`` against the lexicon and add the matching terms as the ``in_band`` column.

    Matches are aggregated into a bitmap of 64-bit words, which avoids sorting the terms. A document's first term gets
    its own word, and only that row carries the remaining columns.
    """

    def get_bit_position(pos: Column) -> tuple[Column, Column]:
        return F.shiftright(pos + 63, 6), (pos + 63).bitwiseAND(63)

    word_idx, bit_idx = get_bit_position(F.coalesce("place", F.lit(0)))
    bit_mask = F.when(
        F.col("is_known"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit")),
    ).otherwise(0)
    payload = F.when(word_idx == 0, F.struct("carried", "terms"))
    bitmap_words = F.sort_array(F.collect_list(F.struct("number", "flags")))
    bitmap_df = (
        rows.withColumn("content", F.xxhash64("terms"))
        .select("*", F.posexplode_outer("terms").alias("place", "term"))
        .select(
            *keys,
            "content",
            "term",
            word_idx.alias("number"),
            bit_idx.alias("bit"),
            payload.alias("rest"),
        )
        .join(lookup_df, "term", "left")
        .where(F.col("is_known") | F.col("bit").isin(0, 63))
        .groupBy(*keys, "content", "number", "rest")
        .agg(F.bit_or(bit_mask).alias("flags"))
        .groupBy(*keys, "content")
        .agg(
            F.first("rest", ignorenulls=True).alias("rest"),
            F.array_distinct(bitmap_words)["flags"].alias("flags"),
        )
    )

    def is_in_band(_: Column, pos: Column) -> Column:
        word_idx, bit_idx = get_bit_position(pos)
        return F.getbit(F.col("flags")[word_idx], bit_idx) == 1

    return bitmap_df.select(
        *keys, "rest.*", F.filter("rest.terms", is_in_band).alias("in_band")
    )


def _extract_terms(text: Column) -> Column:
    return F.array_remove(
        F.array_distinct(
            F.split(F.lower(F.coalesce(text, F.lit(""))), TERM_DELIMITER_PATTERN)
        ),
        "",
    )


def _hash_term(term: Column, settings: IMatchConfig) -> Column:
    return F.shiftrightunsigned(F.xxhash64(term, F.lit(settings.seed)), 1)


def _build_band_entries(
    prefix: str, terms: Column, broad_hashes: Column, settings: IMatchConfig
) -> Column:
    """Build the ``subset:hash`` entries for one band."""
    broad_entries = F.transform(
        broad_hashes,
        lambda value, i: F.concat(F.lit(f"{prefix}b"), i, F.lit(":"), F.hex(value)),
    )
    return F.concat(broad_entries, _hash_narrow_subsets(prefix, terms, settings))


def _hash_broad_subsets(terms: Column, settings: IMatchConfig, band_idx: int) -> Column:
    """Hash each broad subset. An empty subset would match unrelated texts, so it falls back to all terms."""

    def sample_subset(i: int) -> Column:
        sampled_terms = F.filter(
            terms, lambda term: F.xxhash64(term, F.lit(i)) % 3 != 0
        )
        return (
            let(
                sampled_terms,
                lambda sample: F.when(F.size(sample) > 0, sample).otherwise(terms),
            )
            if i
            else terms
        )

    return F.array(
        *(
            F.xxhash64(F.lit(band_idx), F.lit(i), sample_subset(i))
            for i in range(settings.broad_lexicons)
        )
    )


def _hash_narrow_subsets(prefix: str, terms: Column, settings: IMatchConfig) -> Column:
    """Hash each narrow subset: a range of the 63-bit term hashes, and so a contiguous run of the sorted array."""

    def hash_runs(subset_ids: Column, ends: Column) -> Column:
        def build_entry(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1), F.lit(0))
            short_hash = F.shiftrightunsigned(
                F.xxhash64(F.slice(terms, start + 1, end - start)), 40
            )
            return F.concat(
                F.lit(prefix), subset_ids[start], F.lit(":"), F.hex(short_hash)
            )

        return F.transform(ends, build_entry)

    def find_run_ends(subset_ids: Column) -> Column:
        ends = F.transform(
            subset_ids,
            lambda subset_id, i: F.when(
                ~subset_id.eqNullSafe(F.get(subset_ids, i + 1)), i + 1
            ),
        )
        return F.filter(ends, lambda end: end.isNotNull())

    def get_subset_id(term: Column) -> Column:
        return ((63 - F.log2(term + 1.0)) * settings.narrow_lexicons_per_halving).cast(
            "int"
        )

    return let(
        F.transform(terms, get_subset_id),
        lambda subset_ids: let(
            find_run_ends(subset_ids), lambda ends: hash_runs(subset_ids, ends)
        ),
    )
