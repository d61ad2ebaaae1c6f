"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sitewarden.llm.arrays import RaggedArray
from sitewarden.llm.words import WordCache, to_python_strings

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Token ids are passed between operators as packed little-endian uint32 values.
TOKEN_ID_DTYPE = "<u4"

# Latin-1 letters followed by optional ASCII punctuation. Unicode normalisation leaves both unchanged.
PLAIN_WORD_PATTERN = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@]*)$"
STEMS_PER_LINE = 256

# Used to check that a tokenizer ignores case and whitespace, and splits punctuation from words.
PROBE_TEXT = " The  QUICK, fox's\tÉté...\r\n(12.5%)\x0b日本語\x0cé ́x 's end?! "


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer definition that is shipped with each task, and the end-of-document token id."""

    definition: str
    end_id: int = 1

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 1) -> Vocabulary:
        """Load a tokenizer file. Defaults to the word-level BPE in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path
                or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_text("utf-8"),
            end_id,
        )

    def n_ids(self) -> int:
        """Return the maximum token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )


class Encoder:
    """Per-task text encoder that does not add the tokenizer's special tokens.

    A lowercasing BPE with an end-of-word suffix encodes each word independently, so results are cached per distinct
    word. This is several times faster and produces the same ids. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._end_id = vocabulary.end_id
        tokenizer = _create_task_tokenizer(vocabulary)
        # The caches must not reference self: the cycle would keep them alive after the task ends in a reused worker.
        self._encode = partial(_encode_texts, tokenizer)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            word_ends = np.array(
                [
                    id_
                    for token, id_ in tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            )
            stem_cache = WordCache(partial(_encode_stems, tokenizer, word_ends))
            word_cache = WordCache(partial(_encode_words, tokenizer, stem_cache))
            probe = pa.array([PROBE_TEXT])
            if np.array_equal(word_cache(probe).values, self._encode(probe).values):
                self._encode = word_cache

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Encode each text and append the end-of-document id. Null text is treated as empty."""
        ids = self._encode(texts)
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.sizes + 1
        )


def _create_task_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    """Create a single-threaded tokenizer with its built-in word cache disabled.

    The library would otherwise retain one cache per thread and model until the process exits.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


def _encode_words(
    tokenizer: Tokenizer, by_stem: WordCache, words: pa.Array
) -> RaggedArray:
    """Encode words, reusing cached stem ids for plain words that differ only in case or trailing punctuation."""
    is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(words.filter(is_plain), PLAIN_WORD_PATTERN, r"\1 \2")
    )
    ids = _encode_texts(tokenizer, words.filter(~is_plain)).extended(
        by_stem(normalised)
    )
    return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))


def _encode_stems(
    tokenizer: Tokenizer, word_ends: np.ndarray, stems: pa.Array
) -> RaggedArray:
    """Encode many stems per line, then split the ids on end-of-word tokens.

    Each stem should have exactly one such token, at its end. If the counts differ, stems are encoded individually.
    """
    words = to_python_strings(stems)
    lines = [
        " ".join(words[start : start + STEMS_PER_LINE])
        for start in range(0, len(words), STEMS_PER_LINE)
    ]
    ids = _encode_texts(tokenizer, pa.array(lines, pa.string())).values
    ends = np.flatnonzero(np.isin(ids, word_ends)) + 1
    return (
        RaggedArray(ids, np.append(0, ends))
        if len(ends) == len(words)
        else _encode_texts(tokenizer, stems)
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            to_python_strings(texts), add_special_tokens=False
        )
    ]
    return RaggedArray.of_sizes(
        np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), list(map(len, ids))
    )
