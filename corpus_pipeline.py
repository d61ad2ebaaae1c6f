"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last return only the ``documents`` columns. Empty input produces
empty output, texts are never truncated, and duplicate rows are removed only by the second stage, which keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    surrogates,
)
from sitewarden.llm.tables import BENCHMARK, DOCUMENTS, materialize_to_parquet
from sitewarden.llm.tokenizing import Vocabulary
from sitewarden.sources.inputs import Inputs

NEAR_DEDUP_CONFIG = near_duplicates.NearDedupConfig(percent=80)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no labelled language, and fill null ``lang`` with the prediction.

    If no document is labelled, there are no languages to match against, so only documents without letters are dropped.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return DOCUMENTS.conform(docs.where(F.col("text").rlike(r"\p{L}")))
    recognised_df = language.identify_languages(docs, model).where("is_recognised")
    return DOCUMENTS.conform(
        recognised_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster. Texts without words are not clustered and are kept."""
    return near_duplicates.drop_near_duplicates(
        DOCUMENTS.conform(docs), NEAR_DEDUP_CONFIG
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        DOCUMENTS.conform(docs), Inputs(spark, sf_dir).read(BENCHMARK)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and rows without PII are unchanged."""
    pseudonymised_df = surrogates.replace_personal_data(
        DOCUMENTS.conform(docs), surrogates.get_secret_key(spark)
    )
    n_chars = F.when(F.col("n_entities") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return DOCUMENTS.conform(pseudonymised_df.withColumn("n_chars", n_chars))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their chunks, each with its token ids and position in a packed sequence."""
    return packing.pack_documents(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output to Parquet for the next."""
    docs = Inputs(spark, sf_dir).spread(DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
