"""Synthetic text data and helpers for testing the corpus operators."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

DOCS_SCHEMA = "doc_id bigint, text string"

# Synthetic parser edge cases: unusual whitespace, combining marks, multiple scripts and tokenizer special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345,6 ... !!",
    "It's O'Neil's: WE'LL see... 'S 's (ÉTÉ), Straße; ÿÞ×÷",
    "é ́a İ İstanbul J̌ ΟΔΟΣ. ǅ",
    "a b c\x1fd\x85e f\x00g",
    "日本語のテキスト 🙂👩‍👩‍👧 مرحبا",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> word.<|endoftext|>",
]


def words(n, seed, letters="abcdefghijklmnoprstuvw"):
    """Generate ``n`` random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(n)]


def random_text(n, seed, **options):
    """Return ``n`` random words joined by spaces."""
    return " ".join(words(n, seed, **options))


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, filename="word_bpe_49k.json"):
    """Encode each full text directly with the tokenizer and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def run_duckdb_query(query, data_dir, *tables):
    """Run a DuckDB query over the given Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(query)).to_pylist()
