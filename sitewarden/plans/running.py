"""Helpers that run a query's job, writing its output to a new scratch folder under the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from sitewarden.session import new_scratch_folder
from sitewarden.sources.inputs import Inputs
from sitewarden.sources.store import Store
from sitewarden.streaming.job import FeedJob
from sitewarden.streaming.replay import replay


def run_job(
    job: Callable[..., Store], spark: SparkSession, data_dir: str, **job_kwargs: Any
) -> Store:
    """Run a batch job over ``data_dir``."""
    return job(spark, data_dir, new_scratch_folder(spark, job.__name__), **job_kwargs)


def run_stream(
    job_cls: type[FeedJob], spark: SparkSession, data_dir: str, **job_kwargs: Any
) -> Store:
    """Run a streaming job to completion by replaying its source table from ``data_dir``."""
    scratch_dir = new_scratch_folder(spark, job_cls.__name__)
    stream = job_cls(
        spark, f"{scratch_dir}/feed", f"{scratch_dir}/output", **job_kwargs
    )
    return replay(stream, Inputs(spark, data_dir).spread(job_cls.source))
