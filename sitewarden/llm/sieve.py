"""A fixed-size bitmap prefilter that drops most non-matching rows before a highly selective join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap is shipped in the task closure and is always 8 MB. More keys only raise the false positive rate.
PREFILTER_BITS = 26


@dataclass(frozen=True)
class HashPrefilter:
    """A Bloom-style filter indexed by the leading bits of 64-bit hashes. It has no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column) -> HashPrefilter:
        """Build a prefilter from the ``hash_col`` values in ``df``."""
        bits_df = df.select(
            F.shiftrightunsigned(hash_col, 64 - PREFILTER_BITS).cast("int").alias("bit")
        )
        nonzero_words = (
            bits_df.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
            .toArrow()
        )
        words = np.zeros(1 << (PREFILTER_BITS - 6), np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        bit_indices = (hashes.view(np.uint64) >> np.uint64(64 - PREFILTER_BITS)).view(
            np.int64
        )
        return ((self.words.take(bit_indices >> 6) >> (bit_indices & 63)) & 1).astype(
            bool
        )

    def admits(self, hash_col: Column) -> Column:
        """Apply ``passes`` to a column. Only the hashes are sent to the Python workers."""

        @F.arrow_udf("boolean")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.passes(hashes.to_numpy()))

        return might_contain(hash_col)
