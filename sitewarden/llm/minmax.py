"""Word shingling, min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013), and exact Jaccard comparison."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sitewarden.functions.hashing import mix64
from sitewarden.llm.arrays import RaggedArray, rolling_hashes
from sitewarden.llm.words import hash_words, to_python_strings

SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class MinMaxHash:
    """MinHash variant that keeps both the minimum and the maximum of a set under each permutation.

    Each value collides between two sets with probability equal to their Jaccard similarity, so a permutation gives two
    unbiased rows for one hash evaluation per shingle. The two are negatively correlated, which lowers the variance.
    With 32 LSH bands of 6 rows, the false negative rate at similarity 0.85 is about one in three million.
    """

    bands: int = 32
    permutations_per_band: int = 3
    seed: int = 0

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum and maximum (last axis) of each set under each permutation."""
        n_permutations = self.bands * self.permutations_per_band
        multipliers, offsets = (
            mix64(np.arange(2 * n_permutations) + (self.seed << 32))
            .astype(np.uint32)
            .reshape(2, n_permutations, 1)
        )
        multipliers |= 1
        min_hashes = np.full(
            (len(shingle_sets), n_permutations), np.iinfo(np.uint32).max, np.uint32
        )
        max_hashes = np.zeros_like(min_hashes)
        for shingles, set_min, set_max in zip(shingle_sets, min_hashes, max_hashes):
            for start in range(0, len(shingles), SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[
                    start : start + SHINGLES_PER_BATCH
                ].astype(np.uint32)
                permuted += offsets
                np.minimum(set_min, permuted.min(axis=1), out=set_min)
                np.maximum(set_max, permuted.max(axis=1), out=set_max)
        return np.stack([min_hashes, max_hashes], axis=2)

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket key for each set and band: a hash of the band's index and rows."""
        band_rows = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.bands, 2 * self.permutations_per_band
        )
        keys = mix64(np.arange(self.bands))
        for row in np.moveaxis(band_rows, 2, 0):
            keys = mix64(keys ^ row)
        return keys.view(np.int64)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words produces a single shingle, and a text without words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    n_words = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
    )
    word_hashes = hash_words(to_python_strings(words.dictionary))[
        words.indices.to_numpy()
    ]
    padded = RaggedArray.of_sizes(
        np.insert(word_hashes, np.repeat(np.cumsum(n_words), shingle_size - 1), 0),
        n_words + shingle_size - 1,
    )
    shingle_hashes = mix64(rolling_hashes(padded.values, shingle_size))
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    return [
        _deduplicate_sorted(shingle_hashes[start : start + n])
        for start, n in zip(padded.offsets.tolist(), n_shingles.tolist())
    ]


def find_spanning_edges(
    shingle_sets: list[np.ndarray], threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield (root, member) index pairs that span each connected component of the similarity graph.

    Two sets are connected if their exact Jaccard similarity is at least ``threshold_percent``, and the root is the
    first set of its component. Sets already in the same component are not compared, and the number of edges never
    exceeds the number of sets.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingle_ids = pd.factorize(np.concatenate(shingle_sets))[0]
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    is_candidate = (
        100 * np.bincount(set_ids[is_shared], minlength=len(shingle_sets))
        >= threshold_percent * sizes
    ) & (sizes > 0)
    if is_candidate.sum() < 2:
        return
    in_bitset = is_shared & is_candidate[set_ids]
    bit_positions = pd.factorize(shingle_ids[in_bitset])[0]
    bitsets = np.zeros((bit_positions.max() // 64 + 1, len(shingle_sets)), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (bit_positions // 64, set_ids[in_bitset]),
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )

    unvisited = np.flatnonzero(is_candidate)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            current = frontier.pop()
            rows = np.flatnonzero(bitsets[:, current])[:, None]
            intersection = np.bitwise_count(
                bitsets[rows, unvisited] & bitsets[rows, current]
            ).sum(axis=0, dtype=np.int64)
            is_match = 100 * intersection >= threshold_percent * (
                sizes[current] + sizes[unvisited] - intersection
            )
            matches, unvisited = unvisited[is_match].tolist(), unvisited[~is_match]
            frontier += matches
            yield from ((root, member) for member in matches)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
