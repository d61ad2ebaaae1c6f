"""Near-duplicate detection with min-max hash LSH, verifying every match on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. The remaining documents are assigned one LSH bucket per signature band. The best-connected document of each shared
   bucket becomes its *hub*, and all buckets of a hub form its *candidate group*. Every candidate pair therefore falls
   within a group, without the pairs being materialised.
3. Each group is split into task-sized blocks, with the hub replicated to every block. A task compares its block
   exactly and emits at most one edge per document. This fully resolves single-block groups.
4. In larger groups, near duplicates of the hub are now in its component. Documents that only share a passage are
   pruned with an upper bound on their overlap, and those still outside the component are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.llm.arrays import iter_bounded_batches
from sitewarden.llm.components import connected_components
from sitewarden.llm.minmax import MinMaxHash, compute_shingle_sets, find_spanning_edges
from sitewarden.llm.sieve import HashPrefilter
from sitewarden.llm.tables import select_id_and_text, materialize_to_parquet
from sitewarden.operators.skew import join_aggregate

SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
)


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity settings and per-task block sizes. The block sizes do not affect the result."""

    percent: int = 85
    shingle_words: int = 5
    hashing: MinMaxHash = MinMaxHash()
    block_shingles: int = 1 << 19
    block_docs: int = 2048


def find_near_duplicate_groups(
    docs_df: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of ``docs_df`` (doc_id, text).

    Two documents match if 100 * intersection >= percent * union of their shingle sets. ``component_id`` is the
    smallest doc_id in the connected component, and ``kept`` is true only for that document.

    Null, empty or blank texts have no shingles and never match; long texts are not truncated. Rows sharing a doc_id are
    treated as one document and get the same result. Rows with a null id are kept and have a null component. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts_df = select_id_and_text(docs_df)
    signatures_df = materialize_to_parquet(
        texts_df.mapInArrow(partial(_compute_signatures, settings), SIGNATURE_SCHEMA),
        "signatures",
    )
    valid_df = signatures_df.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_duplicates_df = materialize_to_parquet(
        _find_exact_duplicates(valid_df), "copies"
    )
    groups_df = materialize_to_parquet(
        _build_candidate_groups(
            valid_df.join(exact_duplicates_df, "doc_id", "left_anti"), settings
        ),
        "neighbourhoods",
    )
    members_df = materialize_to_parquet(
        groups_df.join(
            texts_df.where(_build_membership_prefilter(groups_df)), "doc_id"
        ),
        "candidates",
    )

    components_df = connected_components(
        _compare_within_blocks(_assign_hub_blocks(members_df), settings).union(
            exact_duplicates_df
        )
    )
    multi_block_df = members_df.where(F.col("n_blocks") > 1)
    if not multi_block_df.isEmpty():
        tiles_df = _build_comparison_tiles(
            _find_unresolved_members(multi_block_df, components_df, settings), settings
        )
        cross_block_edges_df = materialize_to_parquet(
            _compare_within_blocks(tiles_df, settings), "links"
        )
        if not cross_block_edges_df.isEmpty():
            components_df = connected_components(
                components_df.union(cross_block_edges_df)
            )

    component_id = F.coalesce("root", "doc_id")
    return signatures_df.join(
        components_df, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep only the smallest doc_id of each near-duplicate group, and deduplicate rows with the same id and text."""
    counts_df = (
        find_near_duplicate_groups(docs_df, settings).groupBy("doc_id", "kept").count()
    )
    duplicates_df = materialize_to_parquet(
        counts_df.where(~F.col("kept") | (F.col("count") > 1)), "dropped"
    )
    may_be_duplicate = _build_membership_prefilter(duplicates_df)
    retained_df = docs_df.where(may_be_duplicate).join(
        duplicates_df.where(~F.col("kept")), "doc_id", "left_anti"
    )
    return docs_df.where(~may_be_duplicate).unionByName(
        retained_df.dropDuplicates(["doc_id", "text"])
    )


def _build_membership_prefilter(ids_df: DataFrame) -> Column:
    """Build a predicate that is false for most documents not in ``ids_df``, to avoid shuffling their text."""
    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    return HashPrefilter.of(ids_df, id_hash).admits(id_hash)


def _compute_signatures(
    settings: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches, "text"):
        shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": list(settings.hashing.buckets(shingle_sets)),
            }
        )


def _find_exact_duplicates(signatures_df: DataFrame) -> DataFrame:
    digests_df = signatures_df.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    joined_df = join_aggregate(
        signatures_df, digests_df.where(F.col("original") < F.col("last")), ["digest"]
    )
    return joined_df.where(F.col("doc_id") > F.col("original")).select(
        "doc_id", "original"
    )


def _block_load_fraction(settings: NearDedupConfig) -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    return F.greatest(
        F.col("n_shingles") / settings.block_shingles, F.lit(1 / settings.block_docs)
    )


def _build_candidate_groups(
    signatures_df: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return (hub, doc_id, n_shingles, n_blocks) for documents that share an LSH bucket with another document."""
    doc_buckets_df = signatures_df.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_sizes_df = doc_buckets_df.groupBy("bucket").count().where(F.col("count") > 1)
    collisions_df = (
        join_aggregate(doc_buckets_df, bucket_sizes_df, ["bucket"])
        .groupBy("doc_id", "n_shingles")
        .agg(F.sum("count").alias("reach"), F.collect_set("bucket").alias("buckets"))
    )
    shared_buckets_df = materialize_to_parquet(collisions_df, "buckets").withColumn(
        "bucket", F.explode("buckets")
    )
    hubs_df = shared_buckets_df.groupBy("bucket").agg(
        F.min(F.struct(-F.col("reach"), "doc_id"))["doc_id"].alias("hub")
    )
    members_df = (
        join_aggregate(shared_buckets_df, hubs_df, ["bucket"])
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )
    n_blocks = F.least(F.ceil(F.sum(_block_load_fraction(settings))), F.count("*") - 1)
    return join_aggregate(
        members_df,
        members_df.groupBy("hub").agg(n_blocks.alias("n_blocks")).where("n_blocks > 0"),
        ["hub"],
    )


def _assign_hub_blocks(members_df: DataFrame) -> DataFrame:
    hashed_block = F.array(F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    block_ids = F.when(
        F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), F.col("n_blocks") - 1)
    ).otherwise(hashed_block)
    return members_df.select(
        "hub", F.explode(block_ids).alias("block"), "doc_id", "text"
    )


def _compare_within_blocks(
    blocks_df: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    def find_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        shingle_sets = compute_shingle_sets(
            block["text"].combine_chunks(), settings.shingle_words
        )
        edges = np.array(
            list(find_spanning_edges(shingle_sets, settings.percent)), np.int64
        ).reshape(-1, 2)
        root_ids, member_ids = block["doc_id"].to_numpy()[edges.T]
        return pa.table({"first": root_ids, "other": member_ids})

    return blocks_df.groupBy("hub", "block").applyInArrow(
        find_edges, "first bigint, other bigint"
    )


def _find_unresolved_members(
    members_df: DataFrame, components_df: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return members that could still match another component. ``is_outside`` flags those not in the hub's component.

    A cross-component match can only involve the hub's shingles or shingles that occur in multiple components. Their
    count is an upper bound on the overlap, which must reach percent / (100 + percent) of the combined set sizes.
    """

    def subtract_hub_shingles(block: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(
            block["text"].combine_chunks(), settings.shingle_words
        )
        hub_shingles = shingle_sets[block["doc_id"].index(block["hub"][0]).as_py()]
        non_hub_shingles = [
            np.setdiff1d(shingles, hub_shingles, assume_unique=True).view(np.int64)
            for shingles in shingle_sets
        ]
        return block.select(["hub", "doc_id"]).append_column(
            "extras", pa.array(non_hub_shingles, pa.list_(pa.int64()))
        )

    def with_component(df: DataFrame, join_key: str, output_col: str) -> DataFrame:
        return df.join(
            components_df.toDF(join_key, output_col), join_key, "left"
        ).withColumn(output_col, F.coalesce(output_col, join_key))

    non_hub_df = _assign_hub_blocks(members_df).groupBy("hub", "block")
    non_hub_df = non_hub_df.applyInArrow(
        subtract_hub_shingles, "hub bigint, doc_id bigint, extras array<bigint>"
    )
    non_hub_df = materialize_to_parquet(
        with_component(non_hub_df, "doc_id", "component"), "extras"
    )
    doc_shingles_df = non_hub_df.select(
        "hub", "doc_id", "component", F.explode("extras").alias("shingle")
    )
    shingle_flags_df = doc_shingles_df.groupBy("hub", "shingle").agg(
        (F.min("component") != F.max("component")).alias("crosses")
    )
    single_component_df = join_aggregate(
        doc_shingles_df,
        shingle_flags_df.where("crosses"),
        ["hub", "shingle"],
        "left_anti",
    )

    counts_df = members_df.join(
        single_component_df.groupBy("hub", "doc_id").count(), ["hub", "doc_id"], "left"
    )
    max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    candidates_df = materialize_to_parquet(
        counts_df.where(100 * max_overlap >= settings.percent * F.col("n_shingles")),
        "candidates",
    )
    min_sizes_df = candidates_df.groupBy("hub").agg(
        F.min("n_shingles").alias("smallest")
    )
    candidates_df = join_aggregate(candidates_df, min_sizes_df, ["hub"]).where(
        (100 + settings.percent) * max_overlap
        >= settings.percent * (F.col("n_shingles") + F.col("smallest"))
    )
    labelled_df = with_component(
        with_component(candidates_df, "doc_id", "component"), "hub", "hub_component"
    )
    return labelled_df.withColumn(
        "is_outside", F.col("component") != F.col("hub_component")
    )


def _build_comparison_tiles(
    members_df: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Pair each half-size block of members outside the hub's component with every other half-size block.

    Members inside the hub's component are already connected, so their blocks are not paired with each other.
    """
    is_outside = F.col("is_outside")
    block_counts_df = members_df.groupBy("hub").agg(
        F.ceil(
            2 * F.sum(F.when(is_outside, _block_load_fraction(settings)).otherwise(0))
        ).alias("n_outside"),
        F.ceil(
            2 * F.sum(F.when(~is_outside, _block_load_fraction(settings)).otherwise(0))
        ).alias("n_inside"),
    )
    n_outside = F.col("n_outside")
    n_total = F.col("n_outside") + F.col("n_inside")
    id_hash = F.xxhash64("doc_id")
    block_id = F.when(is_outside, F.pmod(id_hash, n_outside)).otherwise(
        n_outside + F.pmod(id_hash, "n_inside")
    )
    paired_block_ids = F.sequence(
        F.lit(0), F.when(is_outside, n_total).otherwise(n_outside) - 1
    )
    tile_ids = F.transform(
        paired_block_ids,
        lambda other_id: F.least(block_id, other_id) * n_total
        + F.greatest(block_id, other_id),
    )
    joined_df = join_aggregate(
        members_df, block_counts_df.where(n_outside > 0), ["hub"]
    )
    return joined_df.select("hub", F.explode(tile_ids).alias("block"), "doc_id", "text")
