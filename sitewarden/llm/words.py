"""Split texts into words and cache expensive per-word computations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sitewarden.llm.arrays import RaggedArray

MAX_CACHE_BYTES = 16 << 20


class WordCache:
    """Split texts on ASCII whitespace and apply a memoized function to each word.

    ``expand`` returns one row of values per input word, and must return an empty row for the empty string. Results are
    cached until the cached words exceed ``max_bytes``, at which point the cache is cleared.
    """

    def __init__(
        self,
        expand: Callable[[pa.Array], RaggedArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._expand = expand
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated values of each text's words. A null text produces an empty row."""
        if self._words.nbytes > self._max_bytes:
            self._forget()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        n_cached = len(self._words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words.flatten()]))
        self._words = encoded.dictionary
        self._answers = self._answers.extended(self._expand(self._words[n_cached:]))
        word_results = self._answers.take(encoded.indices.to_numpy()[n_cached:])
        return RaggedArray(
            word_results.values, word_results.offsets[words.offsets.to_numpy()]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._answers = self._expand(self._words)


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list, replacing nulls with empty strings."""
    return values.fill_null("").to_numpy(zero_copy_only=False).tolist()


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
