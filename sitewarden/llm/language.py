"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random +1/-1 vector. A trigram's vector is the element-wise product of its letter vectors,
each rotated by its position. A text's profile is the sum of its trigram vectors, and a language's prototype is the sum
of its texts' profiles. The predicted language is the one whose prototype has the highest cosine similarity to the text.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.hashing import mix64
from sitewarden.llm.arrays import RaggedArray, iter_bounded_batches, iter_bounded_slices
from sitewarden.llm.tables import materialize_to_parquet
from sitewarden.llm.words import to_python_strings
from sitewarden.session import configure

UNDETERMINED = "und"
NGRAM_SIZE = 3

# Prototypes are serialized into the task closure, so their number is capped: 16 MB at 4,096 dimensions.
MAX_LANGUAGES = 1024

# The cosine similarity of an n-letter text to its language's prototype grows like sqrt(n / (n + TYPICAL_LETTER_COUNT)).
# A text is recognised if its score reaches this fraction of that value, minus twice the noise of the random vectors.
MIN_EXPECTED_SCORE_RATIO = 0.11
TYPICAL_LETTER_COUNT = 100

# Batch size limits on the texts and distinct trigrams in each matrix multiplication.
TEXTS_PER_BATCH = 256
TEXT_BYTES_PER_BATCH = 1 << 20
NGRAMS_PER_BATCH = 256


@dataclass(frozen=True)
class HypervectorSpace:
    """Random letter vectors, derived deterministically from the seed and code point so that every script is covered."""

    dimensions: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions <= 0 or self.dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return each letter's vector as packed bits, where a set bit represents -1."""
        letter_seeds = mix64(code_points + (self.seed << 21))
        random_words = mix64(
            letter_seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        return random_words.astype("<u8").view(np.uint8)

    def bundle(self, texts: list[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the profiles of ``texts`` by ``group_ids``, returning one row per group.

        A trigram's weight in a text is 1 + floor(log2(occurrences)), so a repeated line does not dominate the profile.
        """
        alphabet, ngrams, text_indices, counts = _count_ngrams(texts)
        unique_ngrams, offsets, col_indices = np.unique(
            ngrams, return_index=True, return_inverse=True
        )
        offsets = np.append(offsets, len(ngrams))
        weights = np.frexp(counts)[1]
        row_indices = group_ids[text_indices]
        letter_vectors = self.letter_bits(alphabet)
        rotated_vectors = [
            np.roll(letter_vectors, NGRAM_SIZE - 1 - pos, axis=1)
            for pos in range(NGRAM_SIZE)
        ]
        n_rows = group_ids.max() + 1
        negative_weights = np.zeros((n_rows, self.dimensions), np.float32)
        for start in range(0, len(unique_ngrams), NGRAMS_PER_BATCH):
            ngram_batch = unique_ngrams[start : start + NGRAMS_PER_BATCH]
            letter_indices = np.unravel_index(
                ngram_batch, (len(alphabet),) * NGRAM_SIZE
            )
            ngram_bits = np.bitwise_xor.reduce(
                [vectors[idx] for vectors, idx in zip(rotated_vectors, letter_indices)]
            )
            batch_slice = slice(offsets[start], offsets[start + len(ngram_batch)])
            flat_indices = (
                row_indices[batch_slice] * len(ngram_batch)
                + col_indices[batch_slice]
                - start
            )
            weight_matrix = np.bincount(
                flat_indices, weights[batch_slice], n_rows * len(ngram_batch)
            ).reshape(n_rows, -1)
            negative_weights += weight_matrix.astype(np.float32) @ np.unpackbits(
                ngram_bits, axis=1
            ).astype(np.float32)
        return (
            np.bincount(row_indices, weights, n_rows).astype(np.float32)[:, None]
            - 2 * negative_weights
        )


@dataclass(frozen=True)
class LanguageModel:
    """One prototype vector per language, sorted alphabetically by language, and the scripts those languages use."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray
    scripts: frozenset[str]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest language for each text and its cosine similarity."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        profiles = self.space.bundle(texts, np.arange(len(texts)))
        similarities = _normalize_rows(profiles) @ _normalize_rows(self.prototypes).T
        nearest = np.array(self.languages)[similarities.argmax(axis=1)]
        return np.where(profiles.any(axis=1), nearest, UNDETERMINED), similarities.max(
            axis=1
        ).clip(0, 1).round(9)

    def recognises(self, texts: list[str], scores: np.ndarray) -> np.ndarray:
        """Return whether each text has a letter from a known script and meets the score threshold for its length."""
        padded = _to_code_points(texts)
        is_letter, is_known_script = np.zeros((2, padded.values.max() + 1), bool)
        for code_point, script in _get_letter_scripts(padded.values).items():
            is_letter[code_point], is_known_script[code_point] = (
                True,
                script in self.scripts,
            )
        n_letters = np.add.reduceat(
            is_letter.take(padded.values), padded.offsets[:-1], dtype=np.int64
        )
        expected_scores = np.sqrt(n_letters / (n_letters + TYPICAL_LETTER_COUNT))
        thresholds = MIN_EXPECTED_SCORE_RATIO * expected_scores - 2 / np.sqrt(
            self.space.dimensions
        )
        return np.logical_or.reduceat(
            is_known_script.take(padded.values), padded.offsets[:-1]
        ) & (scores >= thresholds)


def fit_language_model(
    labelled_df: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguageModel:
    """Fit one prototype per language from all rows of ``labelled_df`` (text, lang).

    Rows with a null label or no letters are ignored, and duplicate rows each count. The sums are integers, so the
    model does not depend on the partitioning. Each task shuffles one vector per language.
    """
    configure(labelled_df.sparkSession)
    training_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    schema = "lang string, vector array<bigint>, scripts array<string>"
    partial_sums_df = materialize_to_parquet(
        training_df.mapInArrow(partial(_sum_language_vectors, space), schema),
        "language-profiles",
    )
    if partial_sums_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    exploded_df = partial_sums_df.select(
        "lang", F.posexplode("vector").alias("dimension", "total")
    )
    totals_df = exploded_df.groupBy("lang", "dimension").agg(
        F.sum("total").alias("total")
    )
    table = totals_df.toArrow().sort_by(
        [("lang", "ascending"), ("dimension", "ascending")]
    )
    prototypes = (
        table["total"].to_numpy().reshape(-1, space.dimensions).astype(np.float32)
    )
    scripts = frozenset(
        script
        for (script,) in partial_sums_df.select(F.explode("scripts"))
        .distinct()
        .collect()
    )
    return LanguageModel(
        space, tuple(table["lang"].unique().to_pylist()), prototypes, scripts
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) to ``docs``, based only on the full ``text``.

    ``is_recognised`` flags whether the text resembles the predicted language at all, using one rule for all lengths.
    Null texts and texts without letters get ``und`` with score 0 and are not recognised, as does every text if the
    model has no languages. Ties go to the alphabetically first language. All rows are preserved, including duplicates,
    and existing columns with these three names are replaced.
    """
    output_cols = ["lang_pred", "score", "is_recognised"]

    def classify_batch(texts: list[str]) -> tuple[np.ndarray, ...]:
        languages, scores = model.predict(texts)
        return languages, scores, model.recognises(texts, scores)

    @F.arrow_udf("lang_pred string, score double, is_recognised boolean")
    def predict(texts: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(
            texts, TEXT_BYTES_PER_BATCH, TEXT_BYTES_PER_BATCH // TEXTS_PER_BATCH
        )
        results = [
            classify_batch(to_python_strings(texts[batch_slice]))
            for batch_slice in slices
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate(chunks) for chunks in zip(*results)], output_cols
        )

    # Wrap the UDF in a generator expression so it is evaluated only once, even if a downstream filter uses its result.
    prediction = F.inline(F.array(predict(F.col("text").cast("string"))))
    return docs.drop(*output_cols).select("*", prediction)


def _to_code_points(texts: list[str]) -> RaggedArray:
    """Return each text's code points, padded with a leading and a trailing space."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    return RaggedArray.of_sizes(code_points, [len(text) + 2 for text in texts])


def _get_letter_scripts(code_points: np.ndarray) -> dict[int, str]:
    """Map each letter in ``code_points`` to its script: the first word of its Unicode name, such as LATIN or CJK."""
    letters = filter(str.isalpha, map(chr, np.flatnonzero(np.bincount(code_points))))
    return {
        ord(letter): unicodedata.name(letter, "").partition(" ")[0]
        for letter in letters
    }


def _count_ngrams(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and (trigram, text index, count) arrays in trigram order. Non-letter runs become one space."""
    padded = _to_code_points(texts)
    code_points = padded.values
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    case_folded = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, unique_code_points)
    ]
    alphabet, alphabet_indices = np.unique(case_folded, return_inverse=True)
    key_dtype = (
        np.int32 if len(alphabet) ** NGRAM_SIZE * len(texts) < 2**31 else np.int64
    )
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, key_dtype)
    symbol_lookup[unique_code_points] = alphabet_indices
    symbols = symbol_lookup.take(code_points)

    keep_mask = (symbols | np.roll(symbols, 1)) > 0
    keep_mask[padded.offsets[:-1]] = True
    symbols = symbols[keep_mask]
    text_indices = padded.owners[keep_mask]
    n_windows = max(len(symbols) - NGRAM_SIZE + 1, 0)
    keys = np.zeros(n_windows, key_dtype)
    for pos in range(NGRAM_SIZE):
        keys = keys * len(alphabet) + symbols[pos : pos + n_windows]
    keys = keys * len(texts) + text_indices[:n_windows]
    keys, counts = np.unique(
        keys[text_indices[:n_windows] == text_indices[NGRAM_SIZE - 1 :]],
        return_counts=True,
    )
    return alphabet, *np.divmod(keys, len(texts)), counts


def _sum_language_vectors(
    space: HypervectorSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
    scripts = set()
    for batch in iter_bounded_batches(
        batches, "text", TEXT_BYTES_PER_BATCH, TEXT_BYTES_PER_BATCH // TEXTS_PER_BATCH
    ):
        labels = batch["lang"].dictionary_encode()
        texts = to_python_strings(batch["text"])
        scripts.update(_get_letter_scripts(_to_code_points(texts).values).values())
        for language, vector in zip(
            to_python_strings(labels.dictionary),
            space.bundle(texts, labels.indices.to_numpy()),
        ):
            totals[language] += vector.astype(np.int64)
    for language, vector in totals.items():
        if vector.any():
            yield pa.record_batch(
                {"lang": [language], "vector": [vector], "scripts": [sorted(scripts)]}
            )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
