"""Readers for the text files stored on the cameras: ground-truth labels, regions and hyperparameter grids."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.sources import folders
from sitewarden.sources.inputs import REGIONS_TYPE

# Sentinel for a null (unlimited) max_depth in a grid file.
MAX_INT32 = 2**31 - 1

_EDGES = ("x1", "x2", "y1", "y2")


def read_label_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``SITE/labels/SPLIT/IMAGE.txt`` and ``SITE/names.json`` files as ``label_files`` rows."""
    return _read_site_files(spark, input_dir, "*.{txt,json}").drop("modified_ts")


def read_region_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``SITE/DEVICE.yaml`` files as ``roi_uploads`` rows, setting ``reason`` for malformed files.

    Each file maps region names to ``x1``, ``x2``, ``y1`` and ``y2``. Its modification time is used as ``arrival_ts``.
    """

    @F.pandas_udf(REGIONS_TYPE)
    def parse_regions_udf(texts: pd.Series) -> pd.Series:
        return texts.map(_parse_regions)

    uploads_df = _read_site_files(spark, input_dir, "*.yaml").select(
        F.xxhash64("file_path", "modified_ts").alias("seq"),
        "site_id",
        F.regexp_extract("file_path", r"([^/]*)\.yaml\z", 1).alias("device_id"),
        F.col("modified_ts").alias("arrival_ts"),
        parse_regions_udf("file_text").alias("rois"),
    )
    return uploads_df.withColumn("reason", F.when(F.isnull("rois"), "bad_file"))


def load_grid(path: str) -> dict[str, list[int]]:
    """Load and validate the ``param_grid`` of a YAML file. Each parameter maps to a single value or a list."""
    document = _parse_yaml_mapping(Path(path).read_text(encoding="utf-8"))
    raw_grid = document and document.get("param_grid")
    if not raw_grid or not isinstance(raw_grid, dict):
        raise ValueError(f"{path} has no param_grid")
    grid = {}
    for name, raw_value in raw_grid.items():
        choices = raw_value if isinstance(raw_value, list) else [raw_value]
        grid[name] = [
            MAX_INT32 if choice is None and name == "max_depth" else choice
            for choice in choices
        ]
        if not choices or not all(map(_is_int32, grid[name])):
            raise ValueError(
                f"the choices of {name} in the param_grid of {path} must be whole numbers"
            )
    return grid


def _read_site_files(
    spark: SparkSession, input_dir: str, glob_pattern: str
) -> DataFrame:
    files_df = spark.read.load(
        input_dir,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=glob_pattern,
    )
    relative_path = F.substr(
        "path", F.lit(len(folders.qualify_path(spark, input_dir).rstrip("/") + "/") + 1)
    )
    return files_df.select(
        relative_path.alias("file_path"),
        F.substring_index(relative_path, "/", 1).alias("site_id"),
        F.col("content").cast("string").alias("file_text"),
        F.col("modificationTime").alias("modified_ts"),
    )


def _parse_regions(text: str) -> list[dict] | None:
    document = _parse_yaml_mapping(text)
    if document is None:
        return None
    regions = []
    for name, bounds in document.items():
        if not isinstance(bounds, dict) or not all(
            _is_int32(bounds.get(edge)) for edge in _EDGES
        ):
            return None
        regions.append(
            {"roi_name": str(name), **{edge: bounds[edge] for edge in _EDGES}}
        )
    return regions


def _parse_yaml_mapping(text: str) -> dict | None:
    try:
        document = yaml.safe_load(text)
    except yaml.YAMLError:
        return None
    return document if isinstance(document, dict) else None


def _is_int32(value: object) -> bool:
    return (
        isinstance(value, int)
        and not isinstance(value, bool)
        and abs(value) <= MAX_INT32
    )
