"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.llm import (
    decontamination,
    filter_audit,
    language,
    main_text,
    near_duplicates,
    packing,
    quality,
    surrogates,
    token_files,
    vector_codes,
)
from sitewarden.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from sitewarden.llm.tokenizing import Vocabulary
from sitewarden.operators.skew import join_aggregate
from sitewarden.session import new_scratch_folder
from sitewarden.sources.inputs import Inputs

# Documents scoring below this threshold are classified as low quality.
MIN_QUALITY = 0.3

# DuckDB SQL equivalents of two queries, over views named after the tables. Tests compare them with the Spark versions.
FILTER_INTERACTIONS_SQL = (
    Path(__file__).with_name("filter_interactions.sql").read_text(encoding="utf-8")
)
COMPRESSED_EMBEDDINGS_SQL = (
    Path(__file__).with_name("compressed_embeddings.sql").read_text(encoding="utf-8")
)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained without the 25% marked ``held_out``."""
    docs_df = (
        Inputs(spark, data_dir)
        .spread(DOCUMENTS)
        .withColumn("held_out", _is_in_fold(2, n_folds=4))
    )
    model = language.fit_language_model(docs_df.where(~F.col("held_out")))
    return language.identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read them back and return each document's offset and checksum."""
    output_dir = new_scratch_folder(spark, "token-files")
    token_files.write_token_files(
        Inputs(spark, data_dir).spread(DOCUMENTS), output_dir, Vocabulary.load()
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks_df = packing.pack_documents(
        Inputs(spark, data_dir).read(DOCUMENTS), Vocabulary.load()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return near_duplicates.find_near_duplicate_groups(
        Inputs(spark, data_dir).spread(DOCUMENTS)
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    docs_df = Inputs(spark, data_dir).read(DOCUMENTS).select("doc_id", "text")
    return surrogates.replace_personal_data(docs_df, surrogates.get_secret_key(spark))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different values."""
    inputs = Inputs(spark, data_dir)
    return decontamination.flag_contaminated(
        inputs.spread(DOCUMENTS), inputs.read(BENCHMARK)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = main_text.extract_main_text(Inputs(spark, data_dir).spread(PAGES))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source removals and losses for each of the five basic filters, under every filter ordering."""
    inputs = Inputs(spark, data_dir)
    return filter_audit.audit_basic_filters(
        inputs.spread(DOCUMENTS), inputs.read(LABELS)
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code and quantization error, the total error for its label, and a codebook digest."""
    compression = vector_codes.compress_vectors(
        Inputs(spark, data_dir).read(EMBEDDINGS), keep=["label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    codes_df = compression.codes.withColumn("label", F.struct("label"))
    label_errors_df = codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, compression.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return join_aggregate(codes_df, label_errors_df, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the labels of the 20% marked ``held_out``."""
    inputs = Inputs(spark, data_dir)
    is_held_out = _is_in_fold(0, n_folds=5)
    docs_df = inputs.spread(DOCUMENTS)
    scored_df = quality.score_quality(
        docs_df,
        quality.fit_quality_model(docs_df, inputs.read(LABELS).where(~is_held_out)),
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
