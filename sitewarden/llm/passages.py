"""Split texts into passages of a few dozen words and extract a frequency-based feature vector for each.

The features need no vocabulary and work for any script: character-class bigrams, punctuation and word-length
frequencies, hashed words, and repetition rates within the passage and relative to earlier text.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sitewarden.functions.hashing import mix64
from sitewarden.llm.arrays import RaggedArray, concat_ranges, rolling_hashes

PASSAGE_WORDS = 64
# Texts are processed in sections of this many characters, which also limits the lookback for repetition detection.
SECTION_CHARS = 1 << 18

_SPACE, _LINE_BREAK, _SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SIGN, _OTHER = range(9)
_N_KINDS = 9
_N_PUNCTUATION_CHARS = len(string.punctuation)
_N_LENGTHS = 16
_N_WORD_BUCKETS = 64
_REPEAT_WIDTHS = (1, 2, 4, 8)
_N_SIZE_FEATURES = 4
N_FEATURES = (
    _N_KINDS**2
    + _N_PUNCTUATION_CHARS
    + _N_LENGTHS
    + _N_WORD_BUCKETS
    + 1
    + len(_REPEAT_WIDTHS)
    + _N_SIZE_FEATURES
)


class PassageFeatures(NamedTuple):
    """One ``features`` row per passage, grouped by text, and the passage ``lengths`` in characters."""

    features: RaggedArray
    lengths: np.ndarray


def extract_passage_features(texts: Sequence[str]) -> PassageFeatures:
    """Split ``texts`` into contiguous passages and featurize them. Even an empty text yields one passage."""
    sections_by_text = [
        [text[i : i + SECTION_CHARS] for i in range(0, len(text) or 1, SECTION_CHARS)]
        for text in texts
    ]
    sections = RaggedArray.of_sizes(
        np.array([part for parts in sections_by_text for part in parts], object),
        list(map(len, sections_by_text)),
    )
    batch_ids = (
        np.cumsum([len(section) + 1 for section in sections.values]) // SECTION_CHARS
    )
    batch_offsets = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
    batch_results = [
        _featurize_sections(sections.values[start:end])
        for start, end in pairwise(batch_offsets)
    ]
    features, lengths, n_passages = map(
        np.concatenate, zip(*batch_results, strict=True)
    )
    return PassageFeatures(
        RaggedArray.of_sizes(
            features, np.add.reduceat(n_passages, sections.offsets[:-1])
        ),
        lengths,
    )


def _featurize_sections(
    sections: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each passage, and the number of passages in each section."""
    chars = np.frombuffer(
        "".join(f"{section}\n" for section in sections).encode("utf-32-le"), "<u4"
    )
    section_offsets = np.cumsum([0, *(len(section) + 1 for section in sections)])
    char_classes, punct_ids, lowercase = _classify_chars(chars)
    word_starts, word_ends = (
        np.flatnonzero(np.diff(char_classes > _LINE_BREAK, prepend=False))
        .reshape(-1, 2)
        .T
    )
    word_offsets = np.searchsorted(word_starts, section_offsets)
    n_words = np.diff(word_offsets)

    # Distribute each section's words evenly across its passages to avoid a very short final passage.
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    section_ids = np.repeat(np.arange(len(sections)), n_passages)
    position = concat_ranges(np.zeros_like(n_passages), n_passages)
    first_word_idx = (
        word_offsets[section_ids]
        + position * n_words[section_ids] // n_passages[section_ids]
    )
    starts = np.where(
        position > 0,
        np.append(word_starts, 0)[first_word_idx],
        section_offsets[section_ids],
    )
    lengths = np.diff(starts, append=len(chars))
    word_counts = np.diff(first_word_idx, append=len(word_starts))
    char_to_passage = np.repeat(np.arange(len(starts)), lengths)
    word_to_passage = np.repeat(np.arange(len(starts)), word_counts)

    def sqrt_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, n_values: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_values + values, minlength=len(starts) * n_values
        ).reshape(-1, n_values)
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    word_hashes = _hash_words(lowercase, word_starts, word_ends - word_starts)
    repeat_masks = [
        _is_repeated_ngram(word_hashes, word_to_passage, 1),
        *(
            _is_repeated_ngram(word_hashes, section_ids[word_to_passage], n)
            for n in _REPEAT_WIDTHS
        ),
    ]
    is_last = position == n_passages[section_ids] - 1
    features = [
        sqrt_frequencies(
            char_to_passage,
            np.roll(char_classes, 1) * _N_KINDS + char_classes,
            _N_KINDS**2,
        ),
        sqrt_frequencies(char_to_passage, punct_ids, _N_PUNCTUATION_CHARS + 1)[:, 1:],
        sqrt_frequencies(
            word_to_passage,
            np.minimum(word_ends - word_starts, _N_LENGTHS) - 1,
            _N_LENGTHS,
        ),
        sqrt_frequencies(
            word_to_passage,
            (word_hashes % _N_WORD_BUCKETS).astype(np.int64),
            _N_WORD_BUCKETS,
        ),
        *(
            sqrt_frequencies(word_to_passage, is_repeat, 2)[:, 1]
            for is_repeat in repeat_masks
        ),
        np.log1p(word_counts) / np.log1p(PASSAGE_WORDS),
        np.log1p(n_words[section_ids]) / np.log1p(PASSAGE_WORDS),
        position == 0,
        is_last,
    ]
    return np.column_stack(features).astype(np.float16), lengths - is_last, n_passages


def _classify_chars(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's class, 1-based ASCII punctuation index (0 if none), and lowercase code point."""
    code_points = np.flatnonzero(np.bincount(chars))
    char_classes, punct_ids, lowercase = (
        np.zeros(code_points[-1] + 1, dtype)
        for dtype in (np.uint8, np.uint8, np.uint64)
    )
    alphabet = list(map(chr, code_points))
    char_classes[code_points] = list(map(_kind, alphabet))
    punct_ids[code_points] = [string.punctuation.find(char) + 1 for char in alphabet]
    lowercase[code_points] = [ord(char.lower()[0]) for char in alphabet]
    return char_classes.take(chars), punct_ids.take(chars), lowercase.take(chars)


def _kind(char: str) -> int:
    if char.isspace():
        return _LINE_BREAK if char == "\n" else _SPACE
    if char in ".!?。":
        return _STOP
    if char in ",;:、":
        return _PAUSE
    class_by_category = {
        "L": _CAPITAL if char.isupper() else _SMALL,
        "M": _SMALL,
        "N": _DIGIT,
        "P": _SIGN,
        "S": _SIGN,
    }
    return class_by_category.get(unicodedata.category(char)[0], _OTHER)


def _hash_words(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    terms = (
        chars[positions + np.repeat(starts, lengths)]
        * mix64(np.arange(lengths.max(initial=0)))[positions]
    )
    return mix64(np.add.reduceat(terms, np.cumsum(lengths) - lengths))


def _is_repeated_ngram(
    word_hashes: np.ndarray, scope_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return whether the n-gram starting at each word already occurred in the same scope."""
    ngram_hashes = rolling_hashes(word_hashes ^ mix64(scope_ids), ngram_size)
    is_repeat = np.arange(len(word_hashes)) < len(ngram_hashes)
    is_repeat[np.unique(ngram_hashes, return_index=True)[1]] = False
    return is_repeat
