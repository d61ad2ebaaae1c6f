"""Ground-truth boxes, from one text file per image with a line ``class cx cy w h`` per object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions import json_values as json
from sitewarden.functions.columns import all_of

BOX_COLUMNS = ("cx", "cy", "w", "h")
VALIDATION_SPLIT = "val"

# ROOT/labels/SPLIT/IMAGE.txt holds the boxes, and ROOT/names.json the class names.
LABEL_PATH_PATTERN = r"(?s)\A(.*)/labels/([^/]+)/([^/]+)\.txt\z"
NAMES_FILE = "/names.json"
_FIELD_PATTERN = r"[^ \t\r]+"
_CLASS_PATTERN = r"\A\d{1,9}\z"
_NUMBER_PATTERN = r"\A(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def label_lines(label_files: DataFrame) -> DataFrame:
    """Every non-blank line of the label files, with its values or the ``reason`` why it is invalid."""
    root, split, image = (
        F.regexp_extract("file_path", LABEL_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    files = label_files.select(
        "*", root.alias("root"), split.alias("split"), image.alias("image_id")
    )
    fields = [F.get("fields", i) for i in range(1 + len(BOX_COLUMNS))]
    in_range = (
        all_of(F.col(name) <= 1 for name in BOX_COLUMNS)
        & (F.col("w") > 0)
        & (F.col("h") > 0)
    )
    reason = (
        F.when(F.size("fields") != len(fields), "wrong_field_count")
        .when(~fields[0].rlike(_CLASS_PATTERN), "bad_class")
        .when(
            ~all_of(field.rlike(_NUMBER_PATTERN) for field in fields[1:]), "bad_number"
        )
        .when(~in_range, "out_of_range")
    )
    return (
        files.where(F.col("split") != "")
        .select("*", F.posexplode(F.split("file_text", "\n")).alias("position", "line"))
        # Behind a generator a line is split once, not again by every test of a field.
        .withColumn(
            "fields",
            F.explode(F.array(F.regexp_extract_all("line", F.lit(_FIELD_PATTERN), 0))),
        )
        .where(F.size("fields") > 0)
        .withColumns(
            {
                name: field.try_cast("double")
                for name, field in zip(BOX_COLUMNS, fields[1:], strict=True)
            }
        )
        .select(
            "file_path",
            (F.col("position") + 1).alias("line_no"),
            "site_id",
            "root",
            "split",
            "image_id",
            fields[0].try_cast("int").alias("class_id"),
            *BOX_COLUMNS,
            "line",
            reason.alias("reason"),
        )
    )


def annotations(label_files: DataFrame) -> DataFrame:
    """The valid lines, each with the ``class_name`` that the names file beside its folder gives it."""
    names_files = json.with_parsed_json(
        label_files.where(F.col("file_path").endswith(NAMES_FILE)), "file_text"
    )
    names = names_files.select(
        F.col("file_path").alias("names_path"), F.explode("json_object")
    ).select(
        "names_path",
        F.col("key").alias("class_key"),
        json.as_string(F.col("value")).alias("class_name"),
    )
    return (
        label_lines(label_files)
        .where(F.isnull("reason"))
        .withColumns(
            {
                "names_path": F.concat("root", F.lit(NAMES_FILE)),
                "class_key": F.col("class_id").cast("string"),
            }
        )
        .join(names, ["names_path", "class_key"], "left")
        .select(
            "file_path",
            "line_no",
            "site_id",
            "split",
            "image_id",
            "class_id",
            "class_name",
            *BOX_COLUMNS,
        )
    )


def get_validation_boxes(label_files: DataFrame) -> DataFrame:
    """The true boxes against which models are scored."""
    lines = label_lines(label_files).where(
        (F.col("split") == VALIDATION_SPLIT) & F.isnull("reason")
    )
    return lines.select(
        "file_path", "line_no", "site_id", "image_id", "class_id", *BOX_COLUMNS
    )
