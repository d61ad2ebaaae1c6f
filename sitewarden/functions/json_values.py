"""Strictly typed JSON accessors built on Spark's VARIANT type.

Senders may use the wrong types, and ``from_json`` does not distinguish ``"12"`` from ``12``.
Each accessor returns null unless the value has exactly the requested JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.session import configure

_JSON_OBJECT_TYPE = "map<string, variant>"
_JSON_ARRAY_TYPE = "array<variant>"
_MAX_COUNT = 999_999_999


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``json_object`` and ``json_array`` columns, each null unless ``json_col`` is exactly one value of that type.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel, which must parse as the second element.
    """
    configure(df.sparkSession)
    sentinel = F.xxhash64(json_col)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        return F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel,
            F.struct(
                F.try_variant_get(parsed, "$[0]", _JSON_OBJECT_TYPE).alias(
                    "json_object"
                ),
                F.try_variant_get(parsed, "$[0]", _JSON_ARRAY_TYPE).alias("json_array"),
            ),
        )

    # The generator blocks predicate pushdown, so the JSON is parsed once instead of again in every downstream filter.
    return df.select(
        "*", F.inline_outer(F.transform(F.array(wrapped), validate_and_unwrap))
    )


def json_type_of(value: Column) -> Column:
    """Return the JSON type name: integer (no decimal point or exponent), float, string, boolean, null or nested."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "BIGINT", "integer")
        .when(spark_type.startswith("DECIMAL") | (spark_type == "DOUBLE"), "float")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.isNotNull(), "nested")
    )


def as_string(value: Column) -> Column:
    """Extract a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def as_count(value: Column) -> Column:
    """Extract a non-negative JSON integer of at most nine digits."""
    number = value.try_cast("int")
    return F.when(
        (F.schema_of_variant(value) == "BIGINT") & number.between(0, _MAX_COUNT), number
    )


def as_object(value: Column) -> Column:
    """Extract a JSON object as a map of variants."""
    return value.try_cast(_JSON_OBJECT_TYPE)


def as_array(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return value.try_cast(_JSON_ARRAY_TYPE)


def is_non_empty_array(value: Column) -> Column:
    """Check whether a value is a non-empty JSON array without deserialising the whole array."""
    return F.try_variant_get(value, "$[0]", "variant").isNotNull()
